"""Tests for workbook scanning, validation and the end-to-end alert pipeline. The corrupt files are synthetic."""

import html
import io
import re
import zipfile
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import RawCell, make_rate_workbook, rows_of, workbook, write_tables
from wardpulse.functions.numbers import MISSING_MARKERS
from wardpulse.plans import monitoring, preparation
from wardpulse.schemas import PATIENT_HEADER, RATE_HEADER


def uploads(folder, *contents):
    return write_tables(
        folder,
        source_workbooks=[
            (n, "upload.xlsx", content) for n, content in enumerate(contents)
        ],
    )


def rewrite_workbook_part(content, part_suffix, transform):
    rewritten = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        rewritten, "w"
    ) as target:
        for part in source.namelist():
            target.writestr(
                part,
                (
                    transform(source.read(part))
                    if part.endswith(part_suffix)
                    else source.read(part)
                ),
            )
    return rewritten.getvalue()


def test_scan_reads_all_cell_types(spark, tmp_path):
    rich_text = RawCell(
        ' t="inlineStr"><is><r><t>8</t></r><r><t>8</t></r><rPh><t>9</t></rPh></is>'
    )
    rows = [
        (RATE_HEADER, "Remark", RATE_HEADER, *[None] * 25, PATIENT_HEADER),
        (80.125, "calm", 1, *[None] * 25, 11),
        None,
        (" 91.5 ",),
        (RawCell("><f>192.8/2</f><v>96.4</v>"), *[None] * 27, 12.5),
        (RawCell(' t="e"><v>#DIV/0!</v>'), *[None] * 27, " 13 "),
        ("NA", "nothing numeric in the two columns", 5),
        (rich_text,),
        (RawCell(' t="str"><f>"7"</f><v>7</v>'),),
        (RawCell(' t="b"><v>1</v>'),),
    ]
    actual = rows_of(
        preparation.workbook_scan(
            spark, uploads(tmp_path, workbook(rows), workbook(rows, shared=False))
        )
    )
    expected = [
        (2, 11, 80.125),
        (4, None, 91.5),
        (5, None, 96.4),
        (6, 13, None),
        (8, None, 88.0),
        (9, None, 7.0),
    ]
    assert actual == [(workbook_id, *row) for workbook_id in (0, 1) for row in expected]


def test_validation_assigns_first_matching_status(spark, tmp_path):
    valid_workbook = make_rate_workbook([80, "n/a", None, " 81 "])
    null_metrics = (None, None, None)
    missing_rate_workbook = workbook([("Pulse", PATIENT_HEADER), (80, 1)])
    cases = [
        (valid_workbook, ("ok", 2, 0, None)),
        (make_rate_workbook([]), ("ok", 0, 0, None)),
        (
            workbook(
                [(PATIENT_HEADER, RATE_HEADER), (1, 80), (2, 90)], addressed=False
            ),
            ("ok", 2, 0, None),
        ),
        (
            make_rate_workbook([80, "88 bpm", 70, RawCell(' t="b"><v>0</v>')]),
            ("bad_rate", 2, 2, 3),
        ),
        (missing_rate_workbook, ("missing_column", *null_metrics)),
        (workbook([]), ("missing_column", *null_metrics)),
        (
            workbook([None, (PATIENT_HEADER, RATE_HEADER)]),
            ("missing_column", *null_metrics),
        ),
        (
            workbook([(PATIENT_HEADER, RATE_HEADER + " ")]),
            ("missing_column", *null_metrics),
        ),
        (b"", ("unreadable", *null_metrics)),
        (b"upload failed", ("unreadable", *null_metrics)),
        (valid_workbook[:-30], ("unreadable", *null_metrics)),
        (
            rewrite_workbook_part(
                missing_rate_workbook, "sheet2.xml", lambda xml: xml[:-20]
            ),
            ("unreadable", *null_metrics),
        ),
        (
            rewrite_workbook_part(
                valid_workbook, "sharedStrings.xml", lambda _: b"<sst/>"
            ),
            ("unreadable", *null_metrics),
        ),
    ]
    validation_df = preparation.workbook_validation(
        spark, uploads(tmp_path, *(content for content, _ in cases))
    )
    assert [row[1:] for row in rows_of(validation_df)] == [
        expected for _, expected in cases
    ]


def test_scan_reports_skipped_workbooks(spark, tmp_path, caplog):
    data_dir = uploads(tmp_path, b"", b"", workbook([]), workbook([(PATIENT_HEADER,)]))
    assert preparation.workbook_scan(spark, data_dir).isEmpty()
    assert "2 workbook(s) skipped as unreadable" in caplog.text
    assert "2 workbook(s) skipped as missing_column" in caplog.text
    skipped_df = spark.read.json(caplog.messages[-1].rpartition("see ")[2])
    assert [
        row[1:]
        for row in rows_of(
            skipped_df.select("workbook_id", "status", "missing_headers")
        )
    ] == [
        *[("unreadable", None)] * 2,
        ("missing_column", f"{PATIENT_HEADER}, {RATE_HEADER}"),
        ("missing_column", RATE_HEADER),
    ]


def number(text):
    try:
        return None if text.strip() in MISSING_MARKERS else float(text)
    except ValueError:
        return None


def parse_workbook_with_regex(content):
    """Return a sample workbook's rows as ``(row, patient text, rate text)``, or its error status if parsing fails."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable"
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet = parts[
        "xl/"
        + re.search(
            rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(
        r"<t [^>]*>([^<]*)<", parts.get("xl/sharedStrings.xml", "")
    )
    cells_by_row = {}
    for column, row, cell_type, body in re.findall(
        r'<c r="([A-Z])(\d+)"(?: t="(\w+)")?>(.*?)</c>', sheet
    ):
        text = re.sub(r"<f>.*?</f>|<[^>]*>", "", body)
        text = (
            shared_strings[int(text)]
            if cell_type == "s"
            else "" if cell_type == "e" else text
        )
        cells_by_row.setdefault(int(row), {})[column] = html.unescape(text)
    columns = {text: column for column, text in reversed(cells_by_row.pop(1).items())}
    if not {PATIENT_HEADER, RATE_HEADER} <= set(columns):
        return "missing_column"
    patient_col = columns[PATIENT_HEADER]
    rate_col = columns[RATE_HEADER]
    return [
        (row, cells.get(patient_col, ""), cells.get(rate_col, ""))
        for row, cells in cells_by_row.items()
    ]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, data_root):
    """Compute the expected scan rows, validation results and accepted rates, one sample workbook at a time."""
    data_dir = data_root / request.param
    scanned_rows = []
    validation_rows = []
    rates = []
    for upload in (
        pq.read_table(data_dir / "source_workbooks.parquet")
        .sort_by("workbook_id")
        .to_pylist()
    ):
        rows, workbook_id = (
            parse_workbook_with_regex(upload["xlsx_bytes"]),
            upload["workbook_id"],
        )
        if isinstance(rows, str):
            validation_rows.append((workbook_id, rows, None, None, None))
            continue
        parsed_rows = [
            (workbook_id, row, number(patient), number(rate))
            for row, patient, rate in rows
        ]
        scanned_rows += [row for row in parsed_rows if row[2:] != (None, None)]
        workbook_rates = [rate for *_, rate in parsed_rows if rate is not None]
        bad_rows = [
            row
            for row, _, rate in rows
            if number(rate) is None and rate.strip() not in MISSING_MARKERS
        ]
        validation_rows.append(
            (
                workbook_id,
                "bad_rate" if bad_rows else "ok",
                len(workbook_rates),
                len(bad_rows),
                min(bad_rows, default=None),
            )
        )
        rates += [] if bad_rows else workbook_rates
    return {
        "dir": str(data_dir),
        "scanned": scanned_rows,
        "verdicts": validation_rows,
        "rates": np.round(rates, 2),
    }


def test_sample_scan(spark, sample):
    assert rows_of(preparation.workbook_scan(spark, sample["dir"])) == sample["scanned"]


def test_sample_validation(spark, sample):
    assert (
        rows_of(preparation.workbook_validation(spark, sample["dir"]))
        == sample["verdicts"]
    )


def test_sample_preparation(spark, sample):
    expected = [
        (position, position % 30 + 1, rate)
        for position, rate in enumerate(sample["rates"])
    ]
    assert rows_of(preparation.prepare_readings(spark, sample["dir"])) == expected


def test_sample_alert_pipeline(spark, sample):
    n_ticks = len(sample["rates"]) // 30
    hundredths = (
        np.rint(sample["rates"][: n_ticks * 30] * 100).astype(int).reshape(n_ticks, 30)
    )
    averages = {
        (patient + 1, 30 * tick): Fraction(int(window.sum()), 100 * len(window))
        for tick in range(0, n_ticks, 4)
        for patient, window in enumerate(hundredths[tick : tick + 4].T)
    }
    breaches = {window for window, average in averages.items() if average > 100}
    alerts = rows_of(monitoring.workbooks_to_alerts(spark, sample["dir"]))
    expected = [
        (patient, start - 120, start)
        for patient, start in sorted(breaches)
        if (patient, start - 120) in breaches
    ]
    assert [row[:3] for row in alerts] == expected
    assert alerts and all(
        abs(value - averages[patient, start]) < 0.005001
        for patient, _, start, value in alerts
    )
