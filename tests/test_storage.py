"""Tests for atomic outputs, scratch space and keyed tables."""

import shutil
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import at, readings, rows_of
from wardpulse.jobs import deliveries
from wardpulse.jobs.retention import RetentionStore
from wardpulse.storage import files, scratch, tables
from wardpulse.storage.manifests import Manifest
from wardpulse.storage.outputs import resolve_latest_version, replace_output
from wardpulse.storage.tables import KeyedTable

SCHEMA = "key long, time timestamp, value double"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        f"{tmp_path}/table",
        SCHEMA,
        ["key", "time"],
        "time",
        is_deleted=F.col("value").isNull(),
    )


@pytest.fixture
def split():
    """Yield a function that splits readings into a list of deliveries, valid until test teardown."""
    with ExitStack() as stack:
        yield lambda readings_df: list(
            stack.enter_context(deliveries.split_deliveries(readings_df))
        )


def crash(*_, **__):
    raise RuntimeError("lost before the next commit")


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    with replace_output(spark, str(tmp_path)) as staging_path:
        spark.range(2).write.parquet(staging_path)
    with pytest.raises(RuntimeError), replace_output(
        spark, str(tmp_path)
    ) as staging_path:
        spark.range(5).write.parquet(staging_path)
        raise RuntimeError("lost before the output was published")
    assert spark.read.parquet(resolve_latest_version(spark, str(tmp_path))).count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["edition-000001"]


def test_scratch_folder_is_created_under_shared_checkpoint_dir(spark):
    folder = scratch.create_scratch_folder(spark, "test")
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_materialized_files_are_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3), "test") as df:
        file_path = df.inputFiles()[0]
        assert df.count() == 3 and files.exists(spark, file_path)
    assert not files.exists(spark, file_path)


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(3, True), (4, False)])
def test_broadcast_hint_respects_row_limit(
    spark, monkeypatch, capsys, n_rows, is_broadcast
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 3)
    scratch.broadcast_if_small(spark.range(n_rows)).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_wide_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)
    assert scratch.is_small(
        spark.range(3).withColumn("path", F.repeat(F.lit("x"), 100))
    )
    assert not scratch.is_small(
        spark.range(3).withColumn("path", F.repeat(F.lit("x"), 400))
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark, "test")


def test_upserts_and_deletes_survive_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 3)
    loads = [{1: 1.0, 2: 2.0}, {}, {1: None, 3: 3.0}, {2: 2.5}, {1: 1.5, 3: None}]
    expected = {}
    for load_no, changes in enumerate(loads):
        rows = [(key, at(key * 86_400), value) for key, value in changes.items()]
        table.commit(f"load-{load_no}", spark.createDataFrame(rows, SCHEMA))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(rows_of(table.read().drop("time"))) == expected
    reopened = KeyedTable(spark, table.path, SCHEMA, table.key, "time")
    assert (
        reopened.has("load-0") and reopened.has("load-1") and not reopened.has("load-5")
    )
    assert rows_of(reopened.versions().groupBy("key").count()) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert reopened.history().count() == sum(map(len, loads))


def test_write_amplification_is_bounded_over_a_day_of_five_second_commits():
    folder_sizes = []
    n_written = 0
    max_folders = 0
    manifest = Manifest()
    for batch_no in range(17_280):
        manifest.add(f"batch-{batch_no}")
        folder_sizes.append(1)
        if compacted_sizes := folder_sizes[
            tables.find_compaction_start(folder_sizes) :
        ]:
            folder_sizes[-len(compacted_sizes) :] = [sum(compacted_sizes)]
        n_written = n_written + 1 + sum(compacted_sizes)
        max_folders = max(max_folders, len(folder_sizes))
    assert n_written <= 6 * 17_280 and max_folders <= 64
    assert manifest.loads == {"batch-": [[0, 17_279]]}


def test_deleting_superseded_folders_preserves_committed_data(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 3)

    def commit_batches(writer, batch_numbers):
        for batch_no in batch_numbers:
            writer.commit(
                f"batch-{batch_no}",
                spark.sql(f"SELECT {batch_no} AS key, now() AS time, 1 AS value"),
            )

    commit_batches(table, range(4))
    resumed = KeyedTable(spark, table.path, SCHEMA, table.key, "time")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Manifest, "publish", crash)
        commit_batches(resumed, [99])
    commit_batches(resumed, range(4, 9))
    superseded_paths = resumed.superseded()
    resumed.free_superseded()
    assert resumed.superseded() == superseded_paths
    # A writer deletes only the files it wrote. The table owner must clean up the rest.
    resumed.free_superseded(grace_seconds=0)
    assert 0 < len(resumed.superseded()) < len(superseded_paths)
    for path in map(Path, resumed.superseded()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert spark.read.parquet(table.path).count() == 9
    reopened = KeyedTable(spark, table.path, SCHEMA, table.key, "time")
    assert rows_of(reopened.read().select("key")) == [
        (batch_no,) for batch_no in range(9)
    ]
    assert (
        reopened.has("batch-0")
        and reopened.has("batch-8")
        and not reopened.has("batch-99")
    )


def test_table_without_time_column_shuffles_only_lookup_keys(spark, tmp_path):
    keyed_table = KeyedTable(spark, f"{tmp_path}/board", "id long, value long", ["id"])
    keyed_table.commit("first", spark.range(100).withColumn("value", F.col("id")))
    assert rows_of(keyed_table.versions(keyed_table.keys_of(spark.range(98, 102)))) == [
        (98, 98, 0),
        (99, 99, 0),
    ]


def test_retention_rolls_up_expired_hours_once_and_deletes_raw_files(
    spark, tmp_path, monkeypatch, split
):
    received_at = F.lit([at(0), at(89_999), at(90_000), at(0)])[
        F.col("delivery_no") - 1
    ]
    loads = (
        [(1, 80, 0), (1, None, 1), (1, 70, 3600)],
        [(1, 90, 3599)],
        [(1, 70, 3600)],
        [(1, 100, 5)],
    )
    store = RetentionStore(spark, str(tmp_path))
    tiers = []
    for delivery in split(
        readings(spark, *loads).withColumn("received_at", received_at)
    ):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(store.recent, "commit", crash)
            store.load(delivery)
        store.load(delivery)
        RetentionStore(spark, str(tmp_path)).load(delivery)
        tiers.append(rows_of(store.read_hours())[0][2])
    assert tiers == ["raw", "raw", "summary", "summary"]
    assert rows_of(store.read_hours()) == [
        (1, 0, "summary", 4, 3, 90.0, 80.0, 100.0),
        (1, 3600, "raw", 2, 2, 70.0, 70.0, 70.0),
    ]
    assert spark.read.parquet(f"{tmp_path}/recent").count() == 2


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_lookup_prunes_day_partitions(spark, table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", broadcast_limit)
    table.commit(
        "first",
        spark.createDataFrame(
            [(1, at(0), 1.0), (2, at(0), 2.0), (1, at(-86_400), 3.0)], SCHEMA
        ),
    )
    # Corrupt the earlier day's files so the lookup fails unless that partition is pruned.
    for path in min(Path(table.path).glob("*/*/day=*")).glob("*.parquet"):
        path.write_bytes(b"damaged")
    requested_df = spark.createDataFrame(
        [(1, at(0)), (9, at(5))], "key int, time timestamp"
    )
    result_df = table.with_stored(requested_df, table.keys_of(requested_df)).select(
        "key", "stored.value"
    )
    assert rows_of(result_df) == [(1, 1.0), (9, None)]


@pytest.mark.parametrize(("broadcast_limit", "n_shuffled"), [(2, 2), (1, 91), (0, 100)])
def test_late_keys_filter_stored_rows_within_broadcast_limit(
    spark, table, monkeypatch, broadcast_limit, n_shuffled
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", broadcast_limit)
    table.commit(
        "first",
        spark.createDataFrame(
            [(key, at(key * 360), 1.0) for key in range(100)], SCHEMA
        ),
    )
    requested_df = spark.createDataFrame(
        [(key, at(key * 360), 2.0) for key in (3, 15, *range(100, 200))], SCHEMA
    )
    keys = table.keys_of(requested_df)
    assert table.versions(keys).count() == n_shuffled
    assert rows_of(table.with_stored(requested_df, keys).dropna().select("key")) == [
        (3,),
        (15,),
    ]


def test_alert_is_inserted_updated_deleted_and_reinserted(
    spark, tmp_path, monkeypatch, split
):
    readings_df = readings(
        spark,
        [(1, 110, -1), (1, 110, 0)],
        [(1, 120, 1)],
        [(1, 80, -2)],
        [(1, 140, -3)],
        [(1, 115, 2)],
    )
    alert_table = deliveries.get_alert_table(spark, f"{tmp_path}/alerts")
    window_table = deliveries.get_window_table(spark, f"{tmp_path}/windows")
    for delivery in split(readings_df):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(window_table, "commit", crash)
            deliveries.repair_alerts(alert_table, window_table, delivery)
        deliveries.repair_alerts(alert_table, window_table, delivery)
        deliveries.repair_alerts(alert_table, window_table, delivery)
        deliveries.merge_windows(window_table, delivery)
    assert rows_of(deliveries.get_alert_changelog(alert_table)) == [
        (1, 1, 0, "insert", None, 110.0),
        (2, 1, 0, "update", 110.0, 115.0),
        (3, 1, 0, "delete", 115.0, None),
        (4, 1, 0, "insert", None, 115.0),
    ]
    assert rows_of(alert_table.read().select("curr_window_start", "avg_hr")) == [
        (0, 115.0)
    ]
    assert rows_of(window_table.read().select("window_start", "n", "n_deliveries")) == [
        (-120, 3, 3),
        (0, 3, 3),
    ]


def test_corrections_are_independent_of_delivery_order(spark, tmp_path, split):
    first, second = split(
        readings(spark, [(1, 80, 0), (1, 81, 0), (1, 90, 30)], [(1, None, 0)])
    )
    assert first.readings.inputFiles() and not set(first.readings.inputFiles()) & set(
        second.readings.inputFiles()
    )
    for name, order in {
        "forward": (first, second, first),
        "backward": (second, first, second),
    }.items():
        table = deliveries.get_corrected_reading_table(spark, f"{tmp_path}/{name}")
        for delivery in order:
            deliveries.merge_corrections(table, delivery)
        assert rows_of(
            table.read().select("event_time", "heart_rate", "n_versions")
        ) == [(0, None, 3), (30, 90.0, 1)]
