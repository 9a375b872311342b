"""PySpark alerting on sustained high heart rates in batch and streaming bedside readings."""

from wardpulse.settings import AlertRule, SeriesColumns, TickGrid

__all__ = ["AlertRule", "SeriesColumns", "TickGrid"]
__version__ = "0.2.0"
