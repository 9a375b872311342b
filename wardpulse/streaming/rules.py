"""Evaluate multiple alert rules on one stream, each with its own watermark.

A Spark query has a single watermark, so there is one checkpointed query for each *clock*: a distinct pair of window
duration and watermark delay. Rules with the same clock share one windowed aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from wardpulse import schemas
from wardpulse.functions.arrays import array_literal
from wardpulse.functions.numbers import exceeds
from wardpulse.operators.alerts import round_for_alert_log
from wardpulse.operators.rules import to_rule_alerts
from wardpulse.settings import AlertRule, require
from wardpulse.storage import files
from wardpulse.storage.outputs import (
    append_batch,
    record_or_validate_settings,
    read_published,
)
from wardpulse.storage.scratch import FREE_SHUFFLE_FILES
from wardpulse.streaming.queries import (
    BULK_STATE_SETTINGS,
    DataOnlyTrigger,
    for_each_batch,
    consume_batch,
    require_checkpoint,
)
from wardpulse.streaming.windows import (
    explode_into_spans,
    aggregate_watermarked_windows,
)

_RULE_SCHEMA = "rule_id long, threshold double, consecutive int"


def start_rule_monitor(
    readings: DataFrame,
    rules: Mapping[int, AlertRule],
    output_dir: str,
    trigger_seconds: int | None,
) -> list[StreamingQuery]:
    """Start or resume the queries that append each rule's alerts exactly once, when their last window closes.

    Raises:
        ValueError: If ``output_dir`` was initialized with different rules, whose state would be incompatible.
    """
    require(
        all(rule.decimals is None for rule in rules.values()),
        "rules evaluated together cannot set decimals",
    )
    record_or_validate_settings(
        readings.sparkSession, output_dir, {"rules": sorted(rules.items())}
    )
    rules_by_clock = defaultdict(dict)
    for rule_id, rule in rules.items():
        rules_by_clock[AlertRule(rule.window_seconds, rule.watermark_seconds)][
            rule_id
        ] = rule
    queries = []
    with ExitStack() as cleanup_stack:
        for clock, clock_rules in rules_by_clock.items():
            folder = f"{output_dir}/window-{clock.window_seconds}-watermark-{clock.watermark_seconds}"
            queries.append(
                _start_alert_log_stream(
                    _build_alerts_for_clock(readings, clock, clock_rules),
                    folder,
                    trigger_seconds,
                )
            )
            cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    return queries


def read_rule_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the alerts that ``start_rule_monitor`` has appended so far."""
    schema = StructType([StructField("rule_id", LongType()), *schemas.ALERT.fields])
    return read_published(spark, f"{output_dir}/window-*/alerts", schema)


def _build_alerts_for_clock(
    readings: DataFrame, clock: AlertRule, rules: Mapping[int, AlertRule]
) -> DataFrame:
    rule_records = (
        {"rule_id": rule_id} | asdict(rule) for rule_id, rule in rules.items()
    )
    breaches = (
        aggregate_watermarked_windows(readings, clock)
        .select(
            "patient_id",
            "window",
            "slot",
            "avg_hr",
            F.inline(array_literal(rule_records, StructType.fromDDL(_RULE_SCHEMA))),
        )
        .filter(exceeds(F.col("avg_hr"), F.col("threshold")))
    )
    spans, last_slot = explode_into_spans(
        breaches, clock, max(rule.consecutive for rule in rules.values())
    )
    breach_runs = (
        spans.filter(F.col("slot") > last_slot - F.col("consecutive"))
        .groupBy("rule_id", "consecutive", "patient_id", "span")
        .agg(
            F.count("*").alias("n_breaches"), F.max_by("avg_hr", "slot").alias("avg_hr")
        )
        .filter("n_breaches = consecutive")
        .withColumns({"slot": last_slot, "window_seconds": F.lit(clock.window_seconds)})
    )
    return round_for_alert_log(to_rule_alerts(breach_runs))


def _start_alert_log_stream(
    alerts: DataFrame, folder: str, trigger_seconds: int | None
) -> StreamingQuery:
    spark = alerts.sparkSession
    log_path = f"{folder}/alerts"
    checkpoint = f"{folder}/checkpoint"
    require_checkpoint(spark, checkpoint, has_output=files.exists(spark, log_path))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not append_batch(spark, log_path, batch_id, batch_df.write.parquet):
            consume_batch(batch_df)

    # Each query shuffles and stores all of its windows, and a replay batch evicts nearly all of that state.
    settings = FREE_SHUFFLE_FILES | (
        BULK_STATE_SETTINGS if isinstance(trigger_seconds, DataOnlyTrigger) else {}
    )
    return for_each_batch(
        alerts, write_batch, checkpoint, trigger_seconds, settings=settings
    )
