"""Start, monitor and stop the streaming queries of a job."""

import json
import logging
import math
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roomtone.session import settings
from roomtone.sources.endpoints import Sink
from roomtone.sources.files import Folder
from roomtone.sources.store import LoadId, Table

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, LoadId], object]

# Callback that receives a completed batch's id and metrics, and may correct the metrics in place.
Audit = Callable[[int, Counter[str]], object]

# For state that grows with traffic: store it off-heap and use changelog checkpointing.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of keys would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a job.

    With ``every`` (such as ``"10 seconds"``) the job runs until it is stopped. Otherwise it
    processes the available input and exits. Either way the next run resumes from ``checkpoint``.
    """

    checkpoint: str
    every: str | None = None

    def for_stage(self, name: str) -> "Schedule":
        """Return a copy of this schedule with a checkpoint subdirectory for the given stage."""
        return Schedule(f"{self.checkpoint}/{name}", self.every)


class StreamJob:
    """A group of named streaming queries that stop together, including when one fails."""

    def __init__(self, schedule: Schedule):
        self._schedule = schedule
        self._last_batches: dict[str, int] = {}
        self._audits: dict[str, Audit] = {}
        self.queries: dict[str, StreamingQuery] = {}
        self.totals: Counter[str] = Counter()

    def append(
        self, name: str, df: DataFrame, sink: Sink, audit: Audit | None = None
    ) -> Self:
        """Start a query that appends rows to a sink. `wait` calls ``audit`` after each batch."""
        if audit:
            self._audits[name] = audit
        return self._start(
            name, df.sparkSession, sink.stream_writer(df), large_state=False
        )

    def include(self, other: "StreamJob") -> Self:
        """Add another job's running queries to this job."""
        self.queries |= other.queries
        self._audits |= other._audits
        return self

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        *,
        once_per: Table | None = None,
        mode: str = "append",
        large_state: bool = False,
    ) -> Self:
        """Start a query that calls ``handler`` with each micro-batch and its `LoadId`.

        After a crash Spark replays the last batch with the same load id. It is skipped if the
        ``once_per`` table already has that load, and a table written under another checkpoint is
        rejected. ``mode`` is the output mode: ``update`` or ``complete`` for an aggregation.
        """
        checkpoint = self._schedule.for_stage(name).checkpoint

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint restarts batch ids at 0, but it also has a new query id.
            metadata = Folder(batch_df.sparkSession, checkpoint).read_text("metadata")
            load = LoadId(json.loads(metadata)["id"], batch_id)
            if once_per is not None:
                once_per.require_sole_writer(load)
            if once_per is None or not once_per.has(load):
                handler(batch_df, load)
            elif mode != "append":
                # Aggregation state only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self._start(name, df.sparkSession, writer, large_state)

    def wait(self, seconds: float | None = None) -> Counter[str]:
        """Block until the job ends, or stop it after ``seconds``. Query errors are re-raised.

        Returns the `totals` of this run: the sums of all observed metrics, and ``late_drops``,
        the number of rows that stateful operators dropped for being behind the watermark.
        """
        deadline = math.inf if seconds is None else time.monotonic() + seconds
        try:
            while (active_queries := self._poll()) and time.monotonic() < deadline:
                active_queries[0].awaitTermination(1)
        finally:
            self.stop()
        return self.totals

    def catch_up(self) -> None:
        """Block until each query, in start order, has processed all available input."""
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. Any in-flight batch is reprocessed on the next run."""
        for query in self.queries.values():
            query.stop()

    def _poll(self) -> list[StreamingQuery]:
        """Log and record new progress, raise any query error, and return the active queries."""
        active_queries = [query for query in self.queries.values() if query.isActive]
        for name, query in self.queries.items():
            self._note_progress(name, query)
            if error := query.exception():
                raise error
        return active_queries

    def _start(
        self,
        name: str,
        spark: SparkSession,
        writer: DataStreamWriter,
        large_state: bool,
    ) -> Self:
        stage = self._schedule.for_stage(name)
        trigger = (
            {"processingTime": stage.every} if stage.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", stage.checkpoint).trigger(
            **trigger
        )
        defaults = _ROCKSDB_STATE_CONFIG if large_state else {}
        unset = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        try:
            # A query keeps the settings that it started with.
            with settings(spark, unset):
                self.queries[name] = writer.start()
        except Exception:
            self.stop()
            raise
        return self

    def _note_progress(self, name: str, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            batch_executed = "addBatch" in progress.durationMs
            if not batch_executed or progress.batchId <= self._last_batches.get(
                name, -1
            ):
                continue
            self._last_batches[name] = progress.batchId
            metrics: Counter[str] = Counter()
            for observed in progress.observedMetrics.values():
                metrics.update(observed.asDict())
            for state_operator in progress.stateOperators:
                metrics["late_drops"] += state_operator.numRowsDroppedByWatermark
            if name in self._audits:
                self._audits[name](progress.batchId, metrics)
            self.totals.update(metrics)
            logger.info(
                "%s: batch %d read %d rows %s",
                name,
                progress.batchId,
                progress.numInputRows,
                dict(metrics) or "",
            )


def get_late_event_watermark(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> Column:
    """Return the watermark that stateful operators use to identify late rows in a batch."""
    if batch_id == 0:
        return timestamp_millis(lit(0))
    _, metadata, *_ = (
        Folder(spark, checkpoint).read_text(f"offsets/{batch_id - 1}").splitlines()
    )
    return timestamp_millis(lit(json.loads(metadata)["batchWatermarkMs"]))
