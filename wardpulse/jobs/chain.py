"""Run the prepare, export and monitor jobs as one pipeline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardpulse.jobs.export import export_pooled_readings
from wardpulse.jobs.monitor import RunSummary, start_monitor, summarise_run
from wardpulse.jobs.prepare import prepare_readings
from wardpulse.settings import (
    POOL_SIZE,
    STANDARD_GRID,
    STANDARD_RULE,
    AlertRule,
    TickGrid,
)
from wardpulse.sources.csv_lines import read_pooled_readings
from wardpulse.storage.outputs import get_latest_number, numbered_path
from wardpulse.streaming.queries import DRAIN

RUN_PREFIX = "run"
FEED_DIR = "feed"


def run_alert_pipeline(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output_dir: str,
    pool_size: int = POOL_SIZE,
    grid: TickGrid = STANDARD_GRID,
    max_ticks: int | None = None,
    rule: AlertRule = STANDARD_RULE,
) -> tuple[str, RunSummary]:
    """Convert workbooks to the readings CSV, export it as JSON tick files and stream those to produce the alert log.

    Each call uses a new ``run-N`` directory under ``output_dir``, isolating it from earlier checkpoints and output.

    Returns:
        The run directory and the run summary.
    """
    grid.check_flush(rule)
    run_dir = numbered_path(
        output_dir, RUN_PREFIX, get_latest_number(spark, output_dir, RUN_PREFIX) + 1
    )
    prepare_result = prepare_readings(spark, workbooks, run_dir, pool_size)
    pooled_df = read_pooled_readings(spark, prepare_result.readings_path)
    profile = prepare_result.profile
    export_pooled_readings(
        pooled_df,
        profile.n_readings,
        profile.n_patients,
        f"{run_dir}/{FEED_DIR}",
        grid,
        max_ticks,
    )
    # Prepared rates are rounded to two decimal places, so their averages can be computed exactly.
    start_monitor(
        spark, f"{run_dir}/{FEED_DIR}", run_dir, replace(rule, decimals=2), DRAIN
    ).awaitTermination()
    return run_dir, summarise_run(spark, run_dir)
