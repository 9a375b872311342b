"""Inactivity-triggered events: an alarm clears, or a monitor stops reporting.

Both use session windows, which the watermark closes even if no more readings arrive for the patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.times import session_window_until, slot_start
from wardpulse.operators.windows import filter_valid_readings
from wardpulse.settings import STANDARD_RULE, AlertRule
from wardpulse.streaming.windows import (
    WATERMARK_TIME,
    get_watermark_slot_offset,
    aggregate_watermarked_windows,
    with_watermark,
)


def alarm_changes(readings: DataFrame, rule: AlertRule = STANDARD_RULE) -> DataFrame:
    """Emit ``raised`` when a run of breaches first alerts, and ``cleared`` at the end of the window after the run.

    A single aggregation assigns each finalized breach window to two kinds of session. The *run* session stays
    open until a window passes without a breach. There is also one *probe* session for the breach's own window
    and for each of the next ``rule.consecutive`` windows. A probe closes with its window, and raises an alarm if
    it contains exactly ``rule.consecutive`` adjacent breaches ending at that window, and no earlier one.
    """
    window_seconds = rule.window_seconds
    min_breaches = rule.consecutive
    slot = F.col("slot")
    probe = F.col("probe")
    first_slot = F.col("first_slot")
    n_windows = F.col("n_windows")
    session_end = (
        F.coalesce(probe, slot + 1) + 1 + get_watermark_slot_offset(rule)
    ) * window_seconds
    sessions_df = (
        aggregate_watermarked_windows(readings, rule)
        .filter("is_breach")
        .select("patient_id", "slot", F.window_time("window").alias("window_time"))
        .withColumn(
            "probe",
            F.explode(
                F.array(
                    F.lit(None), *(slot + offset for offset in range(min_breaches + 1))
                )
            ),
        )
        .groupBy(
            "patient_id", "probe", session_window_until("window_time", session_end)
        )
        .agg(F.min(slot).alias("first_slot"), F.count("*").alias("n_windows"))
    )
    is_cleared = probe.isNull() & (n_windows >= min_breaches)
    is_raised = (n_windows == min_breaches) & (first_slot == probe - min_breaches + 1)
    return sessions_df.filter(is_cleared | is_raised).select(
        "patient_id",
        slot_start(
            first_slot + n_windows + is_cleared.cast("int"), window_seconds
        ).alias("changed_at"),
        F.when(is_cleared, "cleared").otherwise("raised").alias("change_kind"),
        slot_start(first_slot, window_seconds).alias("run_start"),
        n_windows,
    )


def silences(
    readings: DataFrame, rule: AlertRule = STANDARD_RULE, silence_seconds: int = 240
) -> DataFrame:
    """Emit each patient's session of finite readings after an inactivity gap of ``silence_seconds``."""
    return (
        with_watermark(filter_valid_readings(readings), rule)
        .groupBy(
            "patient_id", F.session_window(WATERMARK_TIME, f"{silence_seconds} seconds")
        )
        .agg(
            F.max("event_time").alias("last_seen"),
            F.min("event_time").alias("first_seen"),
            F.count("*").alias("n_readings"),
        )
        .drop("session_window")
    )
