"""Test data builders. All patients, readings and malformed files are synthetic."""

import io
import json
import math
import random
import re
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wardpulse.operators import ordering, timeline
from wardpulse.schemas import PATIENT_HEADER, RATE_HEADER
from wardpulse.settings import STANDARD_GRID

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINE_FIELDS = {
    "line_id": pa.int64(),
    "file_name": pa.string(),
    "line_text": pa.string(),
}
TABLE_SCHEMAS = {
    "hr_readings": {
        "reading_id": pa.int64(),
        "patient_id": pa.int64(),
        "heart_rate": pa.float64(),
        "event_time": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "delivery_no": pa.int32(),
    },
    "tick_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "landed_at": _TIMESTAMP_TYPE,
        "line_text": pa.string(),
    },
    "source_workbooks": {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "xlsx_bytes": pa.binary(),
    },
    "sheet_rows": {
        "row_id": pa.int64(),
        "source_file": pa.string(),
        "source_row": pa.int64(),
        "heart_rate_text": pa.string(),
    },
    "pooled_csv_lines": _LINE_FIELDS,
    "alert_log_lines": _LINE_FIELDS,
    "artifact_labels": {"reading_id": pa.int64(), "is_artifact": pa.bool_()},
    "monitor_rules": {
        "rule_id": pa.int64(),
        "window_seconds": pa.int32(),
        "watermark_seconds": pa.int32(),
        "threshold": pa.float64(),
        "consecutive": pa.int32(),
    },
    "events": {"user_id": pa.int64(), "value": pa.float64(), "ts": pa.timestamp("us")},
}

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def patch_small_block_sizes(monkeypatch: pytest.MonkeyPatch) -> None:
    """Shrink timeline blocks and sort ranges so that small inputs cross many partition boundaries."""
    monkeypatch.setattr(timeline, "BLOCK_SLOTS", 7)
    monkeypatch.setattr(ordering, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(ordering, "MIN_SAMPLES_PER_RANGE", 2)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after tick 0."""
    return (
        None
        if seconds is None
        else STANDARD_GRID.base_time + timedelta(seconds=seconds)
    )


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect sorted rows, converting timestamps to seconds after tick 0."""

    def normalize_value(value):
        return (value - at(0)).total_seconds() if isinstance(value, datetime) else value

    rows = [
        tuple(map(normalize_value, row.values())) for row in df.toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def readings(spark: SparkSession, *deliveries: Iterable[tuple]) -> DataFrame:
    """Build an ``hr_readings`` DataFrame from one list of ``(patient, rate, seconds)`` per delivery."""
    flattened = [
        (delivery_no, *row)
        for delivery_no, delivery in enumerate(deliveries, 1)
        for row in delivery
    ]
    rows = [
        (i, patient_id, rate, at(seconds), at(delivery_no), delivery_no)
        for i, (delivery_no, patient_id, rate, seconds) in enumerate(flattened)
    ]
    return spark.createDataFrame(make_arrow_table("hr_readings", rows))


def lines(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Build a ``tick_lines`` DataFrame from the raw lines of one file."""
    return spark.createDataFrame(
        make_arrow_table(
            "tick_lines", [(i, "file", at(0), text) for i, text in enumerate(texts)]
        )
    )


def make_tick_line(
    patient_id: int | None, rate: float | None, seconds: float | None
) -> str:
    """Serialize one reading as a JSON line."""
    event_time = None if seconds is None else at(seconds).isoformat()
    return json.dumps(
        {"patient_id": patient_id, "heart_rate": rate, "event_time": event_time}
    )


def write_tick_file(folder: Path, file_name: str, rows: Iterable[tuple]) -> None:
    """Write ``(patient, rate, seconds)`` readings as a JSON Lines file."""
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_text(
        "".join(make_tick_line(*row) + "\n" for row in rows)
    )


def read_text_lines(folder: Path | str) -> list[str]:
    """Read the lines of all non-hidden files under ``folder``, in path order."""
    paths = sorted(path for path in Path(folder).rglob("[!._]*") if path.is_file())
    return [line for path in paths for line in path.read_text().splitlines()]


class RawCell(str):
    """Raw XML for a cell's attributes and content, inserted after the cell reference."""


def workbook(
    rows: Sequence[Sequence | None], shared: bool = True, addressed: bool = True
) -> bytes:
    """Build an XLSX file with ``rows`` in its first sheet and a decoy sheet stored earlier in the archive.

    Rows and cells that are None are omitted. Text uses shared strings if ``shared`` is set, otherwise inline strings.
    """
    shared_strings: list[str] = []

    def render_cell(col_index: int, row_number: int, value) -> str:
        col_letters = ("" if col_index < 26 else chr(64 + col_index // 26)) + chr(
            65 + col_index % 26
        )
        ref_attr = f' r="{col_letters}{row_number}"' if addressed else ""
        if isinstance(value, RawCell):
            return f"<c{ref_attr}{value}</c>"
        if not isinstance(value, str):
            return f"<c{ref_attr}><v>{value!r}</v></c>"
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c{ref_attr} t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c{ref_attr} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(sheet_rows: Sequence) -> str:
        body = ""
        for row_number, row in enumerate(sheet_rows, 1):
            if row is not None:
                cells = "".join(
                    render_cell(col_index, row_number, value)
                    for col_index, value in enumerate(row)
                    if value is not None
                )
                body += (
                    f'<row r="{row_number}">{cells}</row>'
                    if addressed
                    else f"<row>{cells}</row>"
                )
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    sheets_xml = '<sheets><sheet name="Vitals" r:id="r1"/><sheet name="Decoy" r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            [(PATIENT_HEADER, RATE_HEADER), (0, 999)]
        ),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_rate_workbook(rates: Iterable) -> bytes:
    """Build a workbook with the two required columns and one row per rate."""
    return workbook([(PATIENT_HEADER, RATE_HEADER), *enumerate(rates, 1)])


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of table ``name``."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def write_tables(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write every table as three Parquet files and return the directory. Tables not in ``rows_by_table`` are empty."""
    for name in TABLE_SCHEMAS:
        rows = rows_by_table.get(name, [])
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            part_rows = rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3]
            pq.write_table(
                make_arrow_table(name, part_rows),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random tables with many edge-case values, for ``write_tables``."""
    rng = random.Random(seed)
    reading_rows = _make_edge_case_readings(rng)
    valid_rates = [
        "100",
        "100.115",
        "100.025",
        " 99.995 ",
        "+1.2e2",
        "-0",
        ".5",
        "7.",
        "1E-3",
        "130.25",
        "72",
    ]
    invalid_rates = [
        "",
        " ",
        "NA",
        "n/a",
        "nan",
        "None",
        "1e999",
        "72,5",
        "88 bpm",
        "0x10",
        "1d",
        "٧٢",
        "Infinity",
        "\t80",
    ]
    cells = [*valid_rates, *invalid_rates, None]
    patient_ids = ["1", "1", "1", "2", ' "3" ', "+4", str(-(2**63))]
    csv_lines = [
        f"{rng.choice(patient_ids)},{rng.choice(valid_rates * 4 + invalid_rates)}{rng.choice(['', '\r'])}"
        for _ in range(400)
    ]
    csv_lines += [
        "patient_id,heart_rate\r",
        "  ",
        "\r",
        f"{2**63},80",
        "1.0,80",
        '"1,80',
        "1,80,",
        ",80",
        '2,"101"',
    ]
    timestamps = [
        f"2026-03-0{day}T02:{minute}:00" for day in (7, 8) for minute in (10, 12, 14)
    ] + ["2026-02-30T00:00:00"]
    log_lines = [
        ",".join(
            [
                str(rng.randrange(14)),
                *rng.choices(timestamps, k=2),
                rng.choice(valid_rates),
            ]
        )
        for _ in range(400)
    ]
    log_lines = [
        rng.choice([line, line, line + "\r", line[: rng.randrange(len(line))]])
        for line in log_lines
    ]
    tick_rows = []
    for line_id, (_, patient_id, rate, event_time, _, _) in enumerate(reading_rows):
        seconds = event_time and (event_time - at(0)).total_seconds()
        line = make_tick_line(
            patient_id, None if rate in (math.inf, -math.inf) else rate, seconds
        )
        timestamp_variants = [
            line.replace("+00:00", ""),
            line.replace(":00+", "+"),
            re.sub('T[^"]*', "", line),
        ]
        line = rng.choice(
            [line] * 25 + [*timestamp_variants, line[:-9], line + line, "", "[1]"]
        )
        file_name = rng.choice(
            ["a.json", "A.json", ".a.json", "_b.json", *(f"{n}.json" for n in range(9))]
        )
        tick_rows.append(
            (
                line_id * 3,
                file_name,
                at(rng.choice([0, 0, 0, 0, 0, 0, len(file_name) * 100.5])),
                line,
            )
        )
    return {
        "hr_readings": reading_rows,
        "tick_lines": tick_rows,
        "events": [
            (patient_id, rate and rate / 2, event_time)
            for _, patient_id, rate, event_time, *_ in reading_rows
        ],
        "sheet_rows": [
            (n**5, rng.choice("aAb"), 900 - n, rng.choice(cells))
            for n in range(-99, 300)
        ],
        "pooled_csv_lines": [
            (n * 7 - 99, "pool", line)
            for n, line in enumerate(rng.sample(csv_lines, len(csv_lines)))
        ],
        "alert_log_lines": [(n, "log", line) for n, line in enumerate(log_lines)],
        "artifact_labels": [
            (row[0], rng.choice([True, False, False, None]))
            for row in rng.choices(reading_rows, k=900)
        ],
        "monitor_rules": [
            (1, 120, 240, 100.0, 2),
            (2, 120, 0, 100.0, 1),
            (2**40, 45, 600, 99.5, 9),
            (4, 420, -1, 100.0, 3),
            (5, 0, 0, 100.0, 2),
            (6, 120, 240, 100.0, 0),
            (7, 120, 240, math.nan, 1),
        ],
    }


def _make_edge_case_readings(rng: random.Random) -> list[tuple]:
    """Generate two hours of readings around midnight in five deliveries, one of which has only null patient ids."""
    rates = [100.0, 100.25, 99.75, 112.5, 130.0, 104.0, 104.0, 70.0] * 12
    rates += [None] * 6 + [math.nan, math.inf, -math.inf, 0.0]
    rows = []
    for i in range(1500):
        patient_id = rng.choice(
            [7, 7, 7, 7, 1, 2, 3, 0, -5, 2**62, rng.randrange(10, 40), None]
        )
        arrival = 82_800 + i * 4.8
        seconds = (
            arrival // 30 * 30
            - rng.choice([0] * 12 + [-60, 300, 1800, 3600])
            + rng.choice([0, 0, -1e-6, 7.25])
        )
        event_time = rng.choice(
            [at(seconds)] * 99 + [None, at(seconds + 480), at(seconds % 600 - 8e8)]
        )
        delivery_no = (-3, 2, 9, 10, 11)[i // 300]
        rate = rng.choice([45.0, 55.0, 54.75, 0.0] if patient_id == 3 else rates)
        row = (
            None if delivery_no == 9 else patient_id,
            rate,
            event_time,
            at(arrival // 60 * 60),
            delivery_no,
        )
        reading_id = rng.getrandbits(63) - 2**62
        rows += [(reading_id, *row)] * rng.choice([1] * 20 + [2, 9])
        if rng.random() < 0.05:
            earlier_row = rng.choice(rows)
            rows.append(
                (
                    reading_id + 1,
                    None if delivery_no == 9 else earlier_row[1],
                    *earlier_row[2:4],
                    *row[3:],
                )
            )
    # Simulate a monitor that repeatedly gets stuck on one value, with gaps of around two minutes.
    stuck_rng = random.Random(len(rows))
    seconds, rate = 82_800, 104.0
    for reading_id in range(70):
        seconds += stuck_rng.choice([0, 30, 30, 30, 60, 120, 120, 120.000001])
        rate = stuck_rng.choice([rate] * 9 + [0.0, 104.0])
        rows.append((reading_id, 8, rate, at(seconds), at(89_940), 11))
    return rows
