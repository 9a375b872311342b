"""Prepare heart-rate readings, feed them to a monitor, and alert on sustained high rates."""

from __future__ import annotations

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardpulse import plans
from wardpulse.functions.times import HOUR
from wardpulse.jobs.backfill import backfill
from wardpulse.jobs.chain import run_alert_pipeline
from wardpulse.jobs.compact_log import compact_alert_logs
from wardpulse.jobs.deliveries import merge_deliveries, split_deliveries
from wardpulse.jobs.export import export_recorded_readings, export_tick_files
from wardpulse.jobs.ingest import ingest_tick_files
from wardpulse.jobs.monitor import start_monitor, summarise_run
from wardpulse.jobs.prepare import prepare_readings
from wardpulse.jobs.retention import RetentionStore
from wardpulse.jobs.streams import STREAM_JOBS, start_stream_job
from wardpulse.operators.reports import build_window_report
from wardpulse.session import build_session
from wardpulse.settings import (
    POOL_SIZE,
    STANDARD_GRID,
    STANDARD_RULE,
    TRIGGER_SECONDS,
    AlertRule,
    TickGrid,
    require,
)
from wardpulse.sinks.reports import write_window_report
from wardpulse.sources.tables import read_rules, with_origin
from wardpulse.sources.ticks import watch_tick_files
from wardpulse.storage import files
from wardpulse.storage.outputs import replace_output
from wardpulse.streaming.progress import ProgressLogger
from wardpulse.streaming.queries import DRAIN
from wardpulse.streaming.rules import start_rule_monitor

log = logging.getLogger("wardpulse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries in ``wardpulse.plans``, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _prepare(args: Namespace) -> None:
    """Convert XLSX workbooks to the pooled readings CSV."""
    prepare_readings(
        build_session(), args.workbooks, args.output, args.pool_size, args.strict
    )


def _export(args: Namespace) -> None:
    """Export CSV readings as timestamped JSON tick files, followed by flush rows."""
    export_tick_files(
        build_session(),
        args.readings_csv,
        args.feed,
        args.quarantine,
        _grid_from_args(args),
        args.max_ticks,
        args.slice_rows,
    )


def _export_recorded(args: Namespace) -> None:
    """Export a Parquet table of readings as JSON tick files, preserving event times."""
    export_recorded_readings(
        with_origin(_read_parquet(args.readings)), args.feed, _grid_from_args(args)
    )


def _monitor(args: Namespace) -> None:
    """Stream JSON tick files from a directory, report finalized windows and log alerts."""
    options = {
        "keep_late": args.keep_late,
        "show_lines": args.show,
        "max_files_per_batch": args.max_files_per_batch,
    }
    _run_streaming_queries(
        partial(start_monitor, **options),
        build_session(),
        args.feed,
        args.output,
        _rule_from_args(args),
        _trigger_from_args(args),
    )


def _monitor_rules(args: Namespace) -> None:
    """Stream JSON tick files from a directory and evaluate every rule in a Parquet table."""
    spark = build_session()
    rules = read_rules(_read_parquet(args.rules, "rule table"))
    _run_streaming_queries(
        start_rule_monitor,
        watch_tick_files(spark, args.feed),
        rules,
        args.output,
        _trigger_from_args(args),
    )


def _stream(args: Namespace) -> None:
    """Stream Parquet readings from a directory to maintain a log or table, such as alarms or the status board."""
    _run_streaming_queries(
        start_stream_job,
        build_session(),
        args.job,
        args.readings,
        args.output,
        _rule_from_args(args),
        _trigger_from_args(args),
    )


def _report(args: Namespace) -> None:
    """Write a text report of all windows for a Parquet table of readings."""
    write_window_report(
        build_window_report(_read_parquet(args.readings), _rule_from_args(args)),
        args.output,
    )


def _summary(args: Namespace) -> None:
    """Show the totals and first alerts from a monitor's output directory."""
    summarise_run(build_session(), args.output)


def _run(args: Namespace) -> None:
    """Run the prepare, export and monitor steps end to end."""
    run_dir, _ = run_alert_pipeline(
        build_session(),
        args.workbooks,
        args.output,
        args.pool_size,
        _grid_from_args(args),
        args.max_ticks,
        _rule_from_args(args),
    )
    log.info("The output is in %s", run_dir)


def _backfill(args: Namespace) -> None:
    """Rebuild the window table and the alert log from archived JSON files."""
    backfill(build_session(), args.archive, args.output, _rule_from_args(args))


def _ingest(args: Namespace) -> None:
    """Append newly landed JSON files to a readings table."""
    ingest_tick_files(build_session(), args.landed, args.table)


def _compact_log(args: Namespace) -> None:
    """Merge alert logs into a single deduplicated log."""
    compact_alert_logs(build_session(), args.logs, args.output)


def _merge(args: Namespace) -> None:
    """Merge new deliveries into the stored tables of windows, alerts and corrected readings."""
    merge_deliveries(_read_parquet(args.readings), args.tables, _rule_from_args(args))


def _retain(args: Namespace) -> None:
    """Load new deliveries into a table of recent readings, and roll up expired hours into summaries."""
    store = RetentionStore(build_session(), args.tables, args.keep_hours * HOUR)
    with split_deliveries(_read_parquet(args.readings)) as deliveries:
        for delivery in deliveries:
            store.load(delivery)
    for path in store.recent.superseded():
        log.info("No longer needed: %s", path)


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(get_named_queries().items()):
        print(f"{name:28} {inspect.getdoc(query)}")


def _query(args: Namespace) -> None:
    """Run a built-in query over a directory of Parquet tables."""
    queries = get_named_queries()
    require(
        args.name in queries,
        f"There is no query {args.name}; the command 'queries' lists them",
    )
    result_df = queries[args.name](build_session(), args.data)
    if args.output:
        with replace_output(result_df.sparkSession, args.output) as staging_path:
            result_df.write.parquet(staging_path)
    else:
        result_df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        positionals: Sequence[str],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            parents=parents,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.description = handler.__doc__
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional, type=lambda text: text.rstrip("/"))
        return subparser

    rule_parser = _build_rule_parser()
    grid_parser = _build_grid_parser()
    pool_parser, limit_parser, trigger_parser = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    pool_parser.add_argument(
        "--pool-size",
        type=int,
        default=POOL_SIZE,
        help="patients to deal the readings onto",
    )
    limit_parser.add_argument(
        "--max-ticks", type=int, help="export at most this many readings per patient"
    )
    trigger_parser.add_argument(
        "--trigger-seconds",
        type=int,
        default=TRIGGER_SECONDS,
        help="how often to look for input",
    )
    trigger_parser.add_argument(
        "--drain", action="store_true", help="process what is there and end"
    )

    prepare_parser = add_command(
        "prepare", _prepare, ["workbooks", "output"], pool_parser
    )
    prepare_parser.add_argument(
        "--strict", action="store_true", help="fail if any workbook is rejected"
    )
    export_parser = add_command(
        "export", _export, ["readings_csv", "feed"], grid_parser, limit_parser
    )
    export_parser.add_argument(
        "--quarantine", help="keep lines that do not parse here instead of failing"
    )
    export_parser.add_argument(
        "--slice-rows", type=int, help="put at most this many readings in a file"
    )
    add_command("export-recorded", _export_recorded, ["readings", "feed"], grid_parser)
    monitor_parser = add_command(
        "monitor", _monitor, ["feed", "output"], rule_parser, trigger_parser
    )
    monitor_parser.add_argument(
        "--max-files-per-batch",
        type=int,
        help="work off a backlog this many files at a time",
    )
    monitor_parser.add_argument(
        "--keep-late", action="store_true", help="keep readings that come too late"
    )
    monitor_parser.add_argument(
        "--show",
        type=int,
        help="print only this many lines of each batch, and count the rest",
    )
    add_command(
        "monitor-rules", _monitor_rules, ["feed", "rules", "output"], trigger_parser
    )
    add_command(
        "stream", _stream, ["readings", "output"], rule_parser, trigger_parser
    ).add_argument("job", choices=STREAM_JOBS)
    add_command("report", _report, ["readings", "output"], rule_parser)
    add_command("summary", _summary, ["output"])
    add_command(
        "run",
        _run,
        ["workbooks", "output"],
        pool_parser,
        grid_parser,
        limit_parser,
        rule_parser,
    )
    add_command("backfill", _backfill, ["archive", "output"], rule_parser)
    add_command("ingest", _ingest, ["landed", "table"])
    add_command("compact-log", _compact_log, ["logs", "output"])
    add_command("merge", _merge, ["readings", "tables"], rule_parser)
    retain_parser = add_command("retain", _retain, ["readings", "tables"])
    retain_parser.add_argument(
        "--keep-hours", type=int, default=24, help="how long readings stay as they came"
    )
    add_command("queries", _list_queries, [])
    add_command("query", _query, ["name", "data"]).add_argument(
        "--output", help="write Parquet here instead of printing"
    )
    return parser


def _build_rule_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--window-seconds",
        type=int,
        default=STANDARD_RULE.window_seconds,
        help="length of a window",
    )
    add(
        "--watermark-seconds",
        type=int,
        default=STANDARD_RULE.watermark_seconds,
        help="wait for late readings",
    )
    add(
        "--threshold",
        type=float,
        default=STANDARD_RULE.threshold,
        help="a higher window average is a breach",
    )
    add(
        "--consecutive",
        type=int,
        default=STANDARD_RULE.consecutive,
        help="adjacent breaches that make an alert",
    )
    add("--decimals", type=int, help="sum rates of this many decimals exactly")
    return parser


def _build_grid_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--base-time",
        type=datetime.fromisoformat,
        default=STANDARD_GRID.base_time,
        help="time of tick 0, with offset",
    )
    add(
        "--tick-seconds",
        type=int,
        default=STANDARD_GRID.tick_seconds,
        help="time from one tick to the next",
    )
    add(
        "--flush-gap-seconds",
        type=int,
        default=STANDARD_GRID.flush_gap_seconds,
        help="time before the flush rows",
    )
    add(
        "--flush-rate",
        type=float,
        default=STANDARD_GRID.flush_rate,
        help="heart rate of the flush rows",
    )
    return parser


def _rule_from_args(args: Namespace) -> AlertRule:
    return AlertRule(
        args.window_seconds,
        args.watermark_seconds,
        args.threshold,
        args.consecutive,
        args.decimals,
    )


def _grid_from_args(args: Namespace) -> TickGrid:
    return TickGrid(
        args.base_time, args.tick_seconds, args.flush_gap_seconds, args.flush_rate
    )


def _run_streaming_queries(
    start_queries: Callable[..., StreamingQuery | list[StreamingQuery]], *args
) -> None:
    """Start one or more streaming queries and log their progress until all terminate or one fails."""
    query_manager, listener, active_queries = (
        build_session().streams,
        ProgressLogger(),
        [],
    )
    query_manager.addListener(listener)
    try:
        started = start_queries(*args)
        active_queries = started if isinstance(started, list) else [started]
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
        query_manager.removeListener(listener)


def _trigger_from_args(args: Namespace) -> int | None:
    return DRAIN if args.drain else args.trigger_seconds


def _read_parquet(path: str, description: str = "readings table") -> DataFrame:
    spark = build_session()
    files.require_input(spark, path, description)
    return spark.read.parquet(path)
