"""Log per-delivery progress metrics for monitoring a scheduled sliding detector."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.clock import to_micros
from clicksieve.session import default_conf
from clicksieve.sinks.tables import AppendTable
from clicksieve.streaming.detectors import SlidingDetector

_SCHEMA = (
    "delivery_date date, query_name string, input_rows bigint, rejected_rows bigint, "
    "watermark timestamp, closed_windows bigint, open_windows bigint"
)

# A query keeps only its last 100 progress updates, and a rate-limited source may run more batches.
_RETAIN_ALL_PROGRESS_CONF = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}


class ProgressLog:
    """Runs a detector and logs its queries' progress metrics without rereading the input."""

    def __init__(self, detector: SlidingDetector, path: str) -> None:
        self.detector = detector
        self.table = AppendTable(detector.spark, path, _SCHEMA)

    def run(self, raw_stream: DataFrame, delivery_date: date) -> None:
        """Process the available input and append one metrics row, unless there was no new input."""
        spark = self.detector.spark
        with default_conf(spark, _RETAIN_ALL_PROGRESS_CONF):
            input_query, agg_query = self.detector.run(raw_stream)
        batches = [
            progress for progress in input_query.recentProgress if progress.numInputRows
        ]
        if not batches:
            return
        input_metrics = [progress.observedMetrics["input"] for progress in batches]
        state_ops = [
            op
            for progress in agg_query.recentProgress
            for op in progress.stateOperators
        ]

        delay = to_micros(self.detector.settings.allowed_delay)
        (previous,) = self.table.read().agg(F.max(F.unix_micros("watermark"))).first()
        watermarks = [
            m.latest_event - delay for m in input_metrics if m.latest_event is not None
        ]
        watermark = max(
            watermarks if previous is None else [previous, *watermarks], default=None
        )
        row = {
            "delivery_date": delivery_date,
            "query_name": batches[-1].name,
            "input_rows": sum(progress.numInputRows for progress in batches),
            "rejected_rows": sum(m.rejected_rows for m in input_metrics),
            "watermark": F.timestamp_micros(F.lit(watermark)),
            "closed_windows": sum(op.numRowsRemoved for op in state_ops),
            "open_windows": state_ops[-1].numRowsTotal,
        }
        log_df = spark.range(1, numPartitions=1).withColumns(
            {k: F.lit(v) for k, v in row.items()}
        )
        self.table.append(log_df, batches[-1].batchId)
