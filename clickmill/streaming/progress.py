"""Logging of the records that streaming queries drop."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clickmill.operators.parsing import log_reject_counts

log = logging.getLogger(__name__)

# Observed metric names for invalid messages and for activities with implausible timestamps.
REJECTS, MISTIMED = "rejects", "mistimed"


def count_late_rows(progress: StreamingQueryProgress) -> int:
    """Count the rows dropped by the watermark. For aggregations, each row is a per-key sum."""
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def log_progress(progress: StreamingQueryProgress) -> None:
    """Log the dropped record counts for one micro-batch."""
    batch_label = f"stream {progress.name or progress.id} batch {progress.batchId}"
    metrics = progress.observedMetrics
    if REJECTS in metrics:
        log_reject_counts(batch_label, metrics[REJECTS].asDict())
    if MISTIMED in metrics and metrics[MISTIMED][0]:
        log.warning(
            "%s ignored %d activities with implausible times",
            batch_label,
            metrics[MISTIMED][0],
        )
    if count_late_rows(progress):
        log.warning(
            "%s dropped %d late updates", batch_label, count_late_rows(progress)
        )


class ProgressLogListener(StreamingQueryListener):
    """Logs the progress of long-running queries. Register with ``spark.streams.addListener``."""

    def onQueryStarted(self, event) -> None:
        log.info("stream %s started", event.name or event.id)

    def onQueryProgress(self, event) -> None:
        log_progress(event.progress)

    def onQueryTerminated(self, event) -> None:
        log.info("stream %s stopped", event.id)
