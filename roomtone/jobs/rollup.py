"""Daily sentiment rollup per channel, updated incrementally from newly indexed entries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from roomtone.functions import bands
from roomtone.functions.times import (
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
    utc_day,
    week_start,
)
from roomtone.operators.filters import filter_not_null
from roomtone.operators.merging import sum_by_key, merge_partitions
from roomtone.sources.store import LoadId, Table

_WRITER = "indexed_at"
_ROLLUP_SCHEMA = (
    "day date, channel string, week date, messages bigint, scored bigint, toxic bigint, "
    "score_sum double"
)


class DailyRollup:
    """The daily rollup table. Each load is committed together with its high-water mark."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, "week", _ROLLUP_SCHEMA)

    def loaded_until(self) -> datetime | None:
        """Return the high-water mark: the rollup covers exactly the entries indexed before it."""
        watermark_micros = self._table.progress(_WRITER)
        return None if watermark_micros is None else from_epoch_micros(watermark_micros)

    def load(self, entries: DataFrame, until: datetime) -> None:
        """Add the entries indexed from `loaded_until` (inclusive) to ``until`` (exclusive).

        The index must be complete up to ``until``. Entries are counted by event date, however late
        they arrive. A load that does not advance the high-water mark is a no-op.
        """
        load_id = LoadId(_WRITER, epoch_micros(until))
        if self._table.has(load_id):
            return
        new_entries = filter_not_null(entries, "ts").filter(
            col("indexed_at") < timestamp_literal(until)
        )
        if since := self.loaded_until():
            new_entries = new_entries.filter(
                col("indexed_at") >= timestamp_literal(since)
            )
        daily_totals = new_entries.groupBy(utc_day("ts").alias("day"), "channel").agg(
            bands.message_count(),
            bands.scored_count(),
            bands.toxic_count(),
            bands.score_sum(),
        )
        changes = daily_totals.withColumn("week", week_start("day"))
        merge_partitions(
            self._table,
            changes,
            lambda df: sum_by_key(df, "day", "channel", "week"),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return total, scored and toxic message counts and mean score per UTC day and channel."""
        mean_score = try_divide("score_sum", "scored")
        return (
            self._table.read()
            .withColumn("mean_score", mean_score)
            .drop("week", "score_sum")
        )
