"""End-to-end pipelines from client events through the topic and scored store to charts."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roomtone.functions.times import utc_day
from roomtone.jobs.dashboard import read_dashboard
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.merging import sum_by_key, cached
from roomtone.reports.charts import room_heatmap
from roomtone.sources import schemas
from roomtone.sources.endpoints import Sink
from roomtone.sources.store import BUCKETS, LoadId, Table
from roomtone.sources.topics import read_topic, topic_folder_sink
from roomtone.streaming.dashboard import start_charts
from roomtone.streaming.ingestion import start_ingestion
from roomtone.streaming.job import Schedule, StreamJob
from roomtone.streaming.scoring import start_scoring

_REPORT_SCHEMA = "hour_start timestamp, channel string, label string, messages bigint, chatters bigint"


class _PipelineStages(ABC):
    """Base pipeline of ingestion, scoring and reporting stages that write under one ``root``.

    Each stage is incremental and resumes from its own checkpoint, so the pipeline can be
    stopped at any point and restarted.
    """

    def __init__(self, events: DataFrame, lexicon: Lexicon, root: str):
        self._events = events
        self._lexicon = lexicon
        self._root = root
        self._spark = events.sparkSession
        self._topic = topic_folder_sink(f"{root}/topic")
        self._store = Sink.by_day(f"{root}/store")

    def drain(self) -> None:
        """Process all available events, running the stages sequentially."""
        schedule = Schedule(f"{self._root}/checkpoints")
        for stage in (self._ingest, self._score, self._refresh):
            stage(schedule).wait()

    def start(self, every: str) -> StreamJob:
        """Run all stages concurrently until the job is stopped. The store lags behind the topic."""
        schedule = Schedule(f"{self._root}/checkpoints", every)
        job = StreamJob(schedule)
        try:
            for stage in (self._ingest, self._score, self._refresh):
                job.include(stage(schedule))
        except Exception:
            job.stop()
            raise
        return job

    def _records(self) -> DataFrame:
        return read_topic(self._spark, self._topic.as_source(), streaming=True)

    def _ingest(self, schedule: Schedule) -> StreamJob:
        return start_ingestion(
            self._events, self._topic, Sink(f"{self._root}/rejects"), schedule
        )

    def _score(self, schedule: Schedule) -> StreamJob:
        return start_scoring(self._records(), self._lexicon, self._store, schedule)

    @abstractmethod
    def _refresh(self, schedule: Schedule) -> StreamJob:
        """Start the reporting stage, which reads from the scored store."""


class LiveDashboard(_PipelineStages):
    """Pipeline from client events to all charts. Per-chatter series are hashed into ``buckets``."""

    def __init__(
        self, events: DataFrame, lexicon: Lexicon, root: str, buckets: int = BUCKETS
    ):
        super().__init__(events, lexicon, root)
        self._buckets = buckets

    def charts(self) -> DataFrame:
        """Return the latest published data points for all charts."""
        return read_dashboard(self._spark, f"{self._root}/charts")

    def _refresh(self, schedule: Schedule) -> StreamJob:
        messages = self._store.as_source().stream(self._spark, schemas.SCORED_MESSAGES)
        return start_charts(messages, f"{self._root}/charts", schedule, self._buckets)


class HeatmapPipeline(_PipelineStages):
    """Pipeline from client events to per-channel heatmaps.

    ``balance`` holds reconciliation counts: messages ``published`` to the topic and ``stored``.
    """

    def __init__(self, events: DataFrame, lexicon: Lexicon, root: str):
        super().__init__(events, lexicon, root)
        self._report = Table(
            self._spark, f"{root}/report", "day", f"{_REPORT_SCHEMA}, day date"
        )
        self.balance = Table(
            self._spark, f"{root}/balance", schema="published long, stored long"
        )

    def report(self) -> DataFrame:
        """Return the latest published message and chatter counts per hour, channel and band."""
        return self._report.read().drop("day")

    def drain(self) -> None:
        """Process all available events, then reconcile the published and stored counts."""
        super().drain()
        for published, stored in self.balance.read().collect():
            if published != stored:
                raise RuntimeError(
                    f"{published} messages were published, but {stored} are stored"
                )

    def _refresh(self, schedule: Schedule) -> StreamJob:
        """Count new topic and store records, and recompute the days with newly stored messages."""
        published_df = self._records().selectExpr(
            "1L AS published", "0L AS stored", "date(NULL) day"
        )
        stored_df = self._store.as_source().stream(
            self._spark, "ts timestamp, day date"
        )
        increments_df = published_df.union(
            stored_df.select(lit(0), lit(1), utc_day("ts"))
        )

        def refresh_report(batch_df: DataFrame, load_id: LoadId) -> None:
            with cached(sum_by_key(batch_df, "day")) as counts:
                if affected_days := [row.day for row in counts.collect() if row.day]:
                    messages = self._store.as_source().read(
                        self._spark, schemas.SCORED_MESSAGES
                    )
                    heatmap_df = room_heatmap(
                        messages.filter(col("day").isin(affected_days))
                    )
                    heatmap_df = heatmap_df.withColumn("day", utc_day("hour_start"))
                    self._report.overwrite_partitions(self._report.arrange(heatmap_df))
                combined_counts = self.balance.read().unionByName(counts.drop("day"))
                self.balance.overwrite(sum_by_key(combined_counts), load_id)

        job = StreamJob(schedule)
        return job.for_each_batch(
            "report", increments_df, refresh_report, once_per=self.balance
        )
