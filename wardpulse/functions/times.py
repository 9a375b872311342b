"""Epoch-aligned time slots, and UTC timestamp parsing and formatting.

A *slot* is the index of a fixed-length time bucket, counted from the epoch. Adjacent windows have
consecutive slots, so gaps-and-islands detection reduces to integer arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardpulse.settings import TickGrid

HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000
# Sentinel in epoch seconds, earlier than any valid timestamp.
MIN_TIME_SENTINEL = -(2**62)

# ISO-8601 patterns: the alert log format, and the formats accepted from monitors.
LOG_TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_COMMON_TIME_PATTERN = rf"{LOG_TIME_PATTERN}(?:\.[0-9]+)?"
_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_ISO_PATTERN = (
    r"\A(\d{4})(-?)(\d\d)\2(\d\d)"
    rf"(?:[T ](\d\d)(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?({_OFFSET_PATTERN})?)?\z"
)


def time_to_slot(time: Column, seconds: Column | int) -> Column:
    """Return the slot containing ``time``, for slots of length ``seconds``."""
    return F.floor(F.unix_seconds(time) / seconds)


def slot_start(slot: Column, seconds: Column | int) -> Column:
    """Return the start timestamp of a slot of length ``seconds``."""
    return F.timestamp_seconds(slot * seconds)


def floor_time(time: Column, seconds: int) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned interval of length ``seconds``."""
    return slot_start(time_to_slot(time, seconds), seconds)


def utc_date(time: Column) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(time_to_slot(time, DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(time: Column, seconds: int) -> Column:
    """Add elapsed seconds to ``time``, independent of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def session_window_until(time: str, end_epoch_seconds: Column) -> Column:
    """Build a session window from ``time`` to ``end_epoch_seconds``, finalized when the watermark reaches its end."""
    gap_micros = end_epoch_seconds * MICROS_PER_SECOND - F.unix_micros(time)
    return F.session_window(
        time, F.make_interval(secs=F.lit(Decimal(1) / MICROS_PER_SECOND)) * gap_micros
    )


def tick_time(tick: Column, grid: TickGrid) -> Column:
    """Return the timestamp of ``tick`` on ``grid``."""
    return F.timestamp_seconds(
        tick.cast("long") * grid.tick_seconds + grid.base_seconds
    )


def time_to_tick(time: Column, grid: TickGrid) -> Column:
    """Return the last tick of ``grid`` at or before ``time``. Ticks before the grid's base time are negative."""
    return F.floor((F.unix_seconds(time) - grid.base_seconds) / grid.tick_seconds)


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without time zone as UTC."""
    return F.timestamp_seconds((timestamp_ntz - _ntz_epoch()).cast("decimal(18,6)"))


def parse_utc_time(text: Column) -> Column:
    """Parse a timestamp string without an offset as UTC. Invalid dates return null."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no offset. Invalid input returns null."""

    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_PATTERN, group), F.lit("")),
            F.lit(default),
        )

    date_part = F.regexp_replace(text, _ISO_PATTERN, "$1-$3-$4T")
    time_part = F.concat_ws(
        ":", extract_group(5, "00"), extract_group(7, "00"), extract_group(8, "00")
    )
    normalized = F.concat(
        date_part, time_part, F.lit("."), extract_group(9, "0"), extract_group(10, "Z")
    )
    return (
        F.when(
            text.rlike(rf"\A{_COMMON_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
            text.try_cast("timestamp"),
        )
        .when(text.rlike(rf"\A{_COMMON_TIME_PATTERN}\z"), parse_utc_time(text))
        .when(text.rlike(_ISO_PATTERN), normalized.try_cast("timestamp"))
    )


def iso_text(time: Column, *, offset: bool = True) -> Column:
    """UTC text like ``2026-06-14T00:00:30+00:00``, with six fraction digits unless the fraction is zero."""
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    whole_seconds = F.replace(_format_utc(time), F.lit(" "), F.lit("T"))
    return F.concat(whole_seconds, fraction, F.lit("+00:00" if offset else ""))


def clock_text(time: Column, *, seconds: bool = True) -> Column:
    """Format the UTC time of day as ``HH:MM:SS``, or as ``HH:MM`` if ``seconds`` is false."""
    return F.substring(
        _format_utc(time), -len("HH:MM:SS"), len("HH:MM:SS" if seconds else "HH:MM")
    )


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _format_utc(time: Column) -> Column:
    return F.timestamp_add("SECOND", F.unix_seconds(time), _ntz_epoch()).cast("string")
