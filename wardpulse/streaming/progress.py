"""Logging for late rows dropped by the watermark."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Log query start and termination, and warn whenever a batch drops late data.

    Spark counts dropped rows after aggregating readings per window, so the count is a lower bound.
    Register an instance with ``spark.streams.addListener``.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("Query %s is watching for input", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if n_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            log.warning(
                "Batch %d dropped at least %d late reading(s)",
                progress.batchId,
                n_dropped,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("Query %s has %s", event.id, "failed" if event.exception else "ended")
