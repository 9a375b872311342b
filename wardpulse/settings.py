"""Validated settings shared by the batch and streaming code."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

POOL_SIZE = 30
TRIGGER_SECONDS = 5
PREVIEW_ALERTS = 15
COOLDOWN_SECONDS = 600


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError(message)`` unless ``condition`` holds."""
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class AlertRule:
    """Threshold and duration criteria for raising an alert on a time series.

    Attributes:
        window_seconds: Length of the tumbling, epoch-aligned windows.
        watermark_seconds: How long a stream waits for late data before closing a window.
        threshold: A window is a breach if its average is strictly greater than this value.
        consecutive: Number of consecutive breaches required for an alert.
        decimals: Number of decimal places in the values, if fixed. Values are then summed as scaled
            integers, so floating-point error cannot turn an average equal to the threshold into a breach.
    """

    window_seconds: int = 120
    watermark_seconds: int = 240
    threshold: float = 100.0
    consecutive: int = 2
    decimals: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "threshold", float(self.threshold))
        require(self.window_seconds > 0, "window_seconds must be positive")
        require(self.watermark_seconds >= 0, "watermark_seconds must not be negative")
        require(self.consecutive > 0, "consecutive must be positive")
        require(
            self.decimals is None or 0 <= self.decimals <= 6,
            "decimals must be between 0 and 6",
        )

    def parts(self, *names: str) -> dict[str, object]:
        """Return the named attributes as a dict."""
        return {name: getattr(self, name) for name in names}


@dataclass(frozen=True)
class SeriesColumns:
    """Input column names of a keyed time series, and the output column name for its window average."""

    key: str = "patient_id"
    value: str = "heart_rate"
    time: str = "event_time"
    average: str = "avg_hr"


@dataclass(frozen=True)
class TickGrid:
    """Settings for a feed's event times and its trailing flush rows.

    Attributes:
        base_time: Event time of tick 0.
        tick_seconds: Interval between consecutive ticks.
        flush_gap_seconds: Event-time gap between the last reading and the flush rows.
        flush_rate: Non-alerting placeholder heart rate for the flush rows.
    """

    base_time: datetime = datetime(2026, 6, 14, tzinfo=timezone.utc)
    tick_seconds: int = 30
    flush_gap_seconds: int = 600
    flush_rate: float = 70.0

    def __post_init__(self) -> None:
        require(self.base_time.tzinfo is not None, "base_time needs a time zone")
        require(self.base_time.microsecond == 0, "base_time must be a whole second")
        require(self.tick_seconds > 0, "tick_seconds must be positive")
        require(self.flush_gap_seconds > 0, "flush_gap_seconds must be positive")

    @property
    def base_seconds(self) -> int:
        """The time of tick 0 in seconds since the epoch."""
        return int(self.base_time.timestamp())

    def check_flush(self, rule: AlertRule) -> None:
        """Validate that the flush rows advance the watermark of ``rule`` past every window with real readings."""
        min_gap_seconds = rule.watermark_seconds + rule.window_seconds
        require(
            self.flush_gap_seconds >= min_gap_seconds,
            f"flush_gap_seconds must be at least {min_gap_seconds} for this rule",
        )


STANDARD_RULE = AlertRule()
STANDARD_GRID = TickGrid()
HEART_RATE = SeriesColumns()
