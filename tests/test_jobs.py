"""End-to-end tests that run the jobs on files through the CLI. Malformed lines and corrupt files are synthetic."""

import gzip
import json
import math
import os
from pathlib import Path

import pytest

from tests.builders import (
    at,
    write_tick_file,
    make_rate_workbook,
    rows_of,
    read_text_lines,
    make_tick_line,
    write_tables,
)
from tests.cases import EDGE_ALERTS, EDGE_READINGS
from tests.compare import assert_same_rows, run_sql
from wardpulse.cli import main, get_named_queries
from wardpulse.jobs import deliveries, ingest
from wardpulse.jobs.monitor import summarise_run
from wardpulse.jobs.retention import RetentionStore
from wardpulse.plans import alerting_sql, stored_tables_sql
from wardpulse.sources.csv_lines import read_alert_log, read_pooled_readings
from wardpulse.storage.outputs import resolve_latest_version
from wardpulse.streaming.rules import read_rule_alerts

pytestmark = pytest.mark.usefixtures("few_partitions")

RATES = [80, None, 101.456, 99, 120, 100, 70, 130]
ALERT_HEADER = "patient_id,prev_window_start,curr_window_start,avg_hr"


def run(*args):
    return main([str(arg) for arg in args])


def read_current_lines(spark, folder):
    return read_text_lines(resolve_latest_version(spark, str(folder)))


@pytest.fixture
def workbooks(tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "b.xlsx").write_bytes(make_rate_workbook(RATES[3:]))
    (upload_dir / "a.xlsx").write_bytes(make_rate_workbook(RATES[:3]))
    (upload_dir / "ab.xlsx").write_bytes(make_rate_workbook([60, "abc"]))
    (upload_dir / "notes.txt").write_text("not a workbook")
    return upload_dir


def test_prepare_pools_readings_reports_rejects_and_overwrites_output(
    spark, workbooks, tmp_path, caplog
):
    assert run("prepare", workbooks, tmp_path / "out", "--pool-size", 3) == 0
    assert read_current_lines(spark, tmp_path / "out/readings") == [
        "row_idx,patient_id,heart_rate",
        *(
            "0,1,80.0",
            "1,2,101.46",
            "2,3,99.0",
            "3,1,120.0",
            "4,2,100.0",
            "5,3,70.0",
            "6,1,130.0",
        ),
    ]
    assert (
        "7 readings of 3 patients, mean 100.1 bpm, 42.9% above 100 bpm" in caplog.text
    )
    (rejected,) = map(json.loads, read_current_lines(spark, tmp_path / "out/rejected"))
    assert Path(rejected["file_name"]).name == "ab.xlsx"
    assert (rejected["status"], rejected["first_bad_row"]) == ("bad_rate", 3)

    assert run("prepare", workbooks / "a.xlsx", tmp_path / "out") == 0
    assert run("prepare", workbooks, tmp_path / "out", "--strict") == 1
    assert rows_of(read_pooled_readings(spark, f"{tmp_path}/out/readings")) == [
        (0, 1, 80.0),
        (1, 2, 101.46),
    ]


@pytest.mark.parametrize(
    "command",
    ["prepare", "export", "export-recorded", "run", "backfill", "ingest", "merge"],
)
def test_missing_input_fails_with_clear_error(tmp_path, caplog, command):
    assert run(command, tmp_path / "absent", tmp_path / "out") == 1
    assert f"at {tmp_path}/absent" in caplog.text
    assert not (tmp_path / "out").exists()


def test_export_writes_aligned_ordered_ticks_and_flush_records(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "patient_id,heart_rate\n2,90\n1,80\n1,81\n2,?\n2,91.5\n1,82\n2,92\n1,83\n"
    )
    options = [
        "--quarantine",
        tmp_path / "bad",
        "--tick-seconds",
        10,
        "--max-ticks",
        2,
        "--slice-rows",
        2,
    ]
    assert run("export", tmp_path / "in.csv", tmp_path / "feed", *options) == 0
    ticks = [(1, 80.0, 0), (2, 90.0, 0), (1, 81.0, 10), (2, 91.5, 10)]
    for subdir, rows in (("ticks", ticks), ("flush", [(1, 70.0, 610), (2, 70.0, 610)])):
        assert read_text_lines(tmp_path / "feed" / subdir) == [
            make_tick_line(*row).replace(" ", "") for row in rows
        ]
    part_files = sorted(tmp_path.glob("feed/ticks/part*")) + sorted(
        tmp_path.glob("feed/flush/part*")
    )
    mtimes = [path.stat().st_mtime for path in part_files]
    assert len(mtimes) == 3 and mtimes == sorted(set(mtimes))
    assert rows_of(
        spark.read.parquet(resolve_latest_version(spark, f"{tmp_path}/bad")).select(
            "line_text"
        )
    ) == [("2,?",)]
    assert run("export", tmp_path / "in.csv", tmp_path / "feed", *options) == 1


def test_export_detects_schema_per_file_and_rejects_mixed_schemas(tmp_path, caplog):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\nrow_idx,patient_id,heart_rate\n1,1,81\n0,1,80\n"
    )
    (tmp_path / "in/blank.csv").write_text("\n")
    assert (
        run(
            "export",
            tmp_path / "in",
            tmp_path / "feed",
            "--quarantine",
            tmp_path / "bad",
        )
        == 0
    )
    assert [
        json.loads(line)["heart_rate"]
        for line in read_text_lines(tmp_path / "feed/ticks")
    ] == [80, 81]
    (tmp_path / "in/b.csv").write_text("patient_id,heart_rate\n2,90\n")
    assert (
        run(
            "export",
            tmp_path / "in",
            tmp_path / "mixed",
            "--quarantine",
            tmp_path / "bad",
        )
        == 1
    )
    assert "a.csv has row_idx but" in caplog.text and not (tmp_path / "mixed").exists()


def test_flush_records_are_ordered_across_part_files(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "".join(f"{patient},80\n" for patient in range(200))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert run("export", tmp_path / "in.csv", tmp_path / "feed") == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.glob("feed/flush/part*"))) > 1
    assert [
        json.loads(line)["patient_id"]
        for line in read_text_lines(tmp_path / "feed/flush")
    ] == list(range(200))


def test_rate_rounded_to_infinity_can_be_read_back(spark, tmp_path):
    (tmp_path / "in.xlsx").write_bytes(make_rate_workbook([80, 1e307, -1e307]))
    assert run("prepare", tmp_path / "in.xlsx", tmp_path / "out") == 0
    pooled_df = read_pooled_readings(spark, f"{tmp_path}/out/readings")
    assert rows_of(pooled_df) == [(0, 1, 80.0), (1, 2, math.inf), (2, 3, -math.inf)]
    assert run("export", tmp_path / "out/readings", tmp_path / "feed") == 0


def test_export_without_quarantine_publishes_nothing_on_malformed_line(tmp_path):
    (tmp_path / "in.csv").write_text("1,80\n1,lead off\n")
    with pytest.raises(Exception, match="Invalid CSV line"):
        run("export", tmp_path / "in.csv", tmp_path / "feed")
    assert not (tmp_path / "feed").exists()


def test_each_pipeline_run_starts_with_clean_state(spark, tmp_path, caplog):
    (tmp_path / "in.xlsx").write_bytes(make_rate_workbook([110, 80] * 9 + [200]))
    for run_number in (1, 2):
        assert run("run", tmp_path / "in.xlsx", tmp_path / "out", "--pool-size", 2) == 0
        assert (
            read_text_lines(tmp_path / f"out/run-00000{run_number}/alerts")[0]
            == ALERT_HEADER
        )
        alerts_df = read_alert_log(
            spark, f"{tmp_path}/out/run-00000{run_number}/alerts"
        )
        assert rows_of(alerts_df) == [(1, 0, 120, 110.0), (1, 120, 240, 110.0)]
        template = "  *** CLINICAL ALERT *** patient 1: avg HR > 100 bpm in two consecutive windows ({}), latest avg {}"
        assert caplog.messages[-8:-1] == [
            "micro-batches that finalized windows: 1",
            "clinical alerts fired: 2",
            "--- batch headers ---",
            "===== batch 1: 6 finalized window(s) =====",
            "--- clinical alerts (first 15) ---",
            template.format("00:00-00:02", "110.0 bpm"),
            template.format("00:02-00:04", "110.0 bpm"),
        ]


@pytest.fixture
def recorded(tmp_path):
    rows = [
        (n, patient, rate, at(time), at(0), n % 2)
        for n, (patient, rate, time) in enumerate(EDGE_READINGS)
    ]
    return write_tables(
        tmp_path / "tables", hr_readings=[row for row in rows if row[1] != 10]
    )


def test_monitor_replays_recorded_readings_one_file_per_batch(
    spark, recorded, tmp_path, caplog
):
    assert (
        run("export-recorded", f"{recorded}/hr_readings.parquet", tmp_path / "feed")
        == 0
    )
    assert (
        run(
            "monitor",
            tmp_path / "feed",
            tmp_path / "out",
            "--drain",
            "--max-files-per-batch",
            1,
        )
        == 0
    )
    assert rows_of(read_alert_log(spark, f"{tmp_path}/out/alerts")) == EDGE_ALERTS
    assert caplog.text.count("CLINICAL ALERT") == len(EDGE_ALERTS)
    assert run("summary", tmp_path / "out") == 0
    assert "clinical alerts fired: 6" in caplog.text
    assert summarise_run(spark, f"{tmp_path}/out").n_windows == 22


@pytest.mark.parametrize(
    ("job", "n_rows"), [("alerts", 5), ("board", 9), ("unique", 29)]
)
def test_stream_jobs_process_readings_directory(spark, recorded, tmp_path, job, n_rows):
    options = ["--drain", "--watermark-seconds", 0]
    assert (
        run(
            "stream", f"{recorded}/hr_readings.parquet", tmp_path / "out", job, *options
        )
        == 0
    )
    output_df = spark.read.parquet(f"{tmp_path}/out/rows")
    assert (
        output_df.select("patient_id").distinct() if job == "board" else output_df
    ).count() == n_rows
    if job == "alerts":
        assert min(output_df.select("message").collect()).message.endswith(
            "(00:00-00:02), latest avg 105.0 bpm"
        )


def test_rules_are_read_from_a_table(spark, tmp_path):
    rules_path = (
        write_tables(tmp_path / "tables", monitor_rules=[(8, 120, 0, 100.0, 3)])
        + "/monitor_rules.parquet"
    )
    write_tick_file(tmp_path / "feed", "0.json", EDGE_READINGS)
    assert (
        run("monitor-rules", tmp_path / "feed", rules_path, tmp_path / "out", "--drain")
        == 0
    )
    assert rows_of(read_rule_alerts(spark, f"{tmp_path}/out")) == [
        (8, 5, 0, 240, 112.0)
    ]


def test_text_report_is_ordered_across_part_files(
    spark, recorded, tmp_path, tiny_blocks
):
    assert run("report", f"{recorded}/hr_readings.parquet", tmp_path / "out") == 0
    assert len(list(tmp_path.glob("out/*/part*"))) > 1
    expected = (
        run_sql(alerting_sql.WINDOW_REPORT, recorded)
        .sort_by("line_no")["report_line"]
        .to_pylist()
    )
    assert read_current_lines(spark, tmp_path / "out") == expected


def test_merge_is_idempotent(spark, recorded, tmp_path):
    for _ in range(2):
        assert run("merge", f"{recorded}/hr_readings.parquet", tmp_path / "out") == 0
    assert (
        run(
            "merge",
            f"{recorded}/hr_readings.parquet",
            tmp_path / "out",
            "--threshold",
            90,
        )
        == 1
    )
    df = deliveries.get_alert_table(spark, f"{tmp_path}/out/alerts").read()
    assert [row[:3] for row in rows_of(df)] == [
        (patient, start, value) for patient, _, start, value in EDGE_ALERTS
    ]


def test_retain_stores_each_reading_in_exactly_one_tier(spark, recorded, tmp_path):
    assert run("retain", f"{recorded}/hr_readings.parquet", tmp_path / "out") == 0
    hourly_stats = RetentionStore(spark, f"{tmp_path}/out").read_hours().toArrow()
    assert_same_rows(
        hourly_stats, run_sql(stored_tables_sql.READING_RETENTION, recorded)
    )


def test_queries_are_listed_and_run_by_name(spark, recorded, tmp_path, capsys):
    assert run("queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    assert run("query", "sustained_alerts", recorded, "--output", tmp_path / "out") == 0
    assert (
        rows_of(spark.read.parquet(resolve_latest_version(spark, f"{tmp_path}/out")))
        == EDGE_ALERTS
    )
    assert run("query", "no_such_query", recorded) == 1


def test_backfill_overwrites_previous_output(spark, tmp_path):
    write_tick_file(tmp_path / "archive", "1.json", EDGE_READINGS)
    write_tick_file(tmp_path / "archive", ".1.json", [(1, 0, 0)])
    assert run("backfill", tmp_path / "archive", tmp_path / "out") == 0
    assert rows_of(read_alert_log(spark, f"{tmp_path}/out/alerts")) == EDGE_ALERTS
    write_tick_file(tmp_path / "archive", "2.json", [(1, 0, 0)])
    assert run("backfill", tmp_path / "archive", tmp_path / "out") == 0
    assert rows_of(read_alert_log(spark, f"{tmp_path}/out/alerts")) == EDGE_ALERTS[1:]


def test_ingest_loads_each_file_name_once(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    table = str(tmp_path / "table")
    write_tick_file(landing_dir, "1.json", [(1, 80, 0), (None, 80, 0)])
    os.utime(landing_dir / "1.json", (1e9, 1e9))
    assert run("ingest", landing_dir, table) == 0
    assert ingest.ingest_tick_files(spark, str(landing_dir), table) == 0
    write_tick_file(landing_dir, "1.json", [(1, 99, 0)])
    write_tick_file(landing_dir, "2.json", [(2, None, 30)])
    assert ingest.ingest_tick_files(spark, str(landing_dir), table) == 2
    assert [
        row[2:] for row in rows_of(ingest.read_ingested_readings(spark, table))
    ] == [(1, 80.0, 0), (2, None, 30)]
    ingest_log = rows_of(ingest.read_landings(spark, table))
    assert [row[2:] for row in ingest_log] == [
        ("read", 2, 1),
        ("reused", 1, 0),
        ("read", 1, 1),
    ]


def test_ingest_does_not_reopen_processed_files(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    table = str(tmp_path / "table")
    landing_dir.mkdir()
    # The second payload is deliberately corrupt but keeps the same name and mtime, so reopening the file would fail.
    for content, n_new in (
        (gzip.compress(make_tick_line(1, 80, 0).encode()), 1),
        (b"damaged", 0),
    ):
        (landing_dir / "1.json.gz").write_bytes(content)
        os.utime(landing_dir / "1.json.gz", (1e9, 1e9))
        assert ingest.ingest_tick_files(spark, str(landing_dir), table) == n_new
    write_tick_file(landing_dir, "unit [2] 100%.json", [(2, 90, 30)])
    assert ingest.ingest_tick_files(spark, str(landing_dir), table) == 1
    assert [
        row[2:] for row in rows_of(ingest.read_ingested_readings(spark, table))
    ] == [(1, 80.0, 0), (2, 90.0, 30)]


def test_compaction_keeps_last_duplicate_and_is_idempotent(spark, tmp_path):
    windows = "2026-06-14T00:00:00,2026-06-14T00:02:00"
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs/1.csv").write_text(
        f"{ALERT_HEADER}\r\n1,{windows},101.0\r\n2,{windows},102.0\r\n3,2026-06"
    )
    (tmp_path / "logs/2.csv").write_text(
        f"{ALERT_HEADER}\n1,{windows},109.0\n1,{windows},105.5\n"
    )
    assert run("compact-log", tmp_path / "logs", tmp_path / "once") == 0
    assert run("compact-log", tmp_path / "once/alerts", tmp_path / "twice") == 0
    for output_dir in ("once", "twice"):
        assert sorted(read_current_lines(spark, tmp_path / output_dir / "alerts")) == [
            f"1,{windows},105.5",
            f"2,{windows},102.0",
            ALERT_HEADER,
        ]
    truncated_df = spark.read.parquet(
        resolve_latest_version(spark, f"{tmp_path}/once/torn")
    )
    assert rows_of(truncated_df.select("line_text")) == [("3,2026-06",)]
