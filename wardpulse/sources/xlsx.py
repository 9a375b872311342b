"""Extract the named columns of one XLSX file as text. Casting and validation happen in Spark.

This module is serialized to executors by value, so it imports only the standard library.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

READABLE = "ok"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"

# The XLSX row limit, which also bounds memory usage per workbook.
MAX_ROWS = 1_048_576

# Exceptions raised by a corrupt archive, malformed XML or a reference to a missing part.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)


def read_columns(
    content: bytes, headers: Sequence[str]
) -> tuple[str, list[str], list[tuple]]:
    """Read the first sheet and return a status, the missing ``headers``, and ``(row_number, *values)`` per data row."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_path, shared = _find_first_sheet(archive)
            missing, col_numbers, rows = list(headers), [], []
            for row_number, cells in _iter_sheet_rows(archive, sheet_path):
                if row_number == 1:
                    col_by_header = {
                        _get_cell_text(cells[col], shared): col
                        for col in sorted(cells, reverse=True)
                    }
                    missing = [name for name in headers if name not in col_by_header]
                    col_numbers = (
                        [] if missing else [col_by_header[name] for name in headers]
                    )
                elif col_numbers:
                    rows.append(
                        (
                            row_number,
                            *[
                                _get_cell_text(cells.get(col), shared)
                                for col in col_numbers
                            ],
                        )
                    )
    except _DAMAGE:
        return UNREADABLE, [], []
    return READABLE if col_numbers else MISSING_COLUMN, missing, rows


def _find_first_sheet(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet and the workbook's shared strings."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    string_items = (
        _stream_elements(archive, rels["sharedStrings"], "si")
        if "sharedStrings" in rels
        else ()
    )
    return rels[rel_id], [_extract_rich_text(item) for item in string_items]


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_path: str
) -> Iterator[tuple[int, dict[int, Element]]]:
    """Yield each row's number and its cells by column. A row or cell without a reference follows the previous one."""
    row_number = 0
    for row in _stream_elements(archive, sheet_path, "row"):
        row_number = int(row.get("r", row_number + 1))
        col_number = 0
        cells = {}
        if row_number > MAX_ROWS:
            raise ValueError("A tab cannot have this many rows")
        for cell in row:
            col_number = _parse_column_number(cell.get("r", "")) or col_number + 1
            cells[col_number] = cell
        yield row_number, cells


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target path of each of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _stream_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    suffix = f"}}{tag}"
    with archive.open(part_path) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _get_cell_text(cell: Element | None, shared: list[str]) -> str | None:
    if cell is None:
        return None
    namespace = cell.tag.removesuffix("c")
    raw_value = cell.findtext(f"{namespace}v")
    match cell.get("t"):
        case "s" if raw_value:
            return shared[int(raw_value)]
        case "inlineStr":
            return "".join(map(_extract_rich_text, cell.findall(f"{namespace}is")))
        case "b" if raw_value:
            return "TRUE" if raw_value == "1" else "FALSE"
        case "e":
            return None
    return raw_value


def _extract_rich_text(item: Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
