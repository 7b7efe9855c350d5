"""Streaming counts over ten-minute tumbling windows.

All jobs except `start_closed_windows` accept arbitrarily late posts, so they never evict window
state. `start_closed_windows` drops late posts, which keeps its state bounded.

Each result has 144 rows per day regardless of traffic, so every batch overwrites it in full.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    sha2,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from roomtone.functions import bands
from roomtone.functions.times import (
    TEN_MINUTES,
    format_interval,
    duration_micros,
    period_start,
)
from roomtone.operators.merging import cached, max_by_key
from roomtone.operators.records import with_valid_event_time
from roomtone.operators.repeats import deduplicate_stream
from roomtone.reports.activity import accumulate_windows, window_estimates
from roomtone.sources.endpoints import Sink, Source
from roomtone.sources.store import LoadId, Table
from roomtone.streaming.job import BatchHandler, Schedule, StreamJob

CLOSED_WINDOWS_SCHEMA = "window_start timestamp, messages bigint"

_YEAR_ONE_TO_EPOCH = date(1970, 1, 1) - date.min


def counts_table(spark: SparkSession, path: str) -> Table:
    """Return the table that `start_counts` maintains."""
    schema = "window_start timestamp, messages bigint, scored bigint, cumulative_scored bigint"
    return Table(spark, path, schema=schema)


def start_counts(
    posts: DataFrame, table: Table, schedule: Schedule, width: timedelta = TEN_MINUTES
) -> StreamJob:
    """Maintain per-window counts of all posts and of posts with text to score.

    The latter also has a running total, so a late post raises the total of every later window.
    """
    counts = (
        with_valid_event_time(posts)
        .groupBy(period_start("ts", width).alias("window_start"))
        .agg(bands.message_count(), count("message").alias("scored"))
    )

    def overwrite_counts(batch_df: DataFrame, load: LoadId) -> None:
        with cached(batch_df):
            table.overwrite(accumulate_windows(batch_df, "scored"), load)

    return StreamJob(schedule).for_each_batch(
        "counts", counts, overwrite_counts, once_per=table, mode="complete"
    )


def unique_table(spark: SparkSession, path: str) -> Table:
    """Return the table that `start_unique` maintains."""
    schema = "window_start timestamp, unique_messages bigint, unique_chatters bigint"
    return Table(spark, path, schema=schema)


def start_unique(
    posts: DataFrame, table: Table, schedule: Schedule, width: timedelta = TEN_MINUTES
) -> StreamJob:
    """Maintain exact distinct counts of message texts and chatters per window.

    The SHA-256 of each value in a window is a separate state key, so a hot window is distributed
    across the cluster. That state grows without bound; `start_estimates` avoids per-value state.
    """
    digests = [unhex(sha2(name, 256)).alias(name) for name in ("message", "username")]
    hashed_values = (
        with_valid_event_time(posts)
        .select(period_start("ts", width).alias("window_start"), *digests)
        .unpivot("window_start", ["message", "username"], "field", "value")
    )

    def count_values(field: str) -> Column:
        return count(when(col("field") == field, col("value")))

    counts = (
        deduplicate_stream(hashed_values, hashed_values.columns)
        .groupBy("window_start")
        .agg(
            count_values("message").alias("unique_messages"),
            count_values("username").alias("unique_chatters"),
        )
    )
    return StreamJob(schedule).for_each_batch(
        "unique",
        counts,
        _make_window_upsert_handler(table),
        once_per=table,
        mode="update",
        large_state=True,
    )


def estimates_table(spark: SparkSession, path: str) -> Table:
    """Return the table that `start_estimates` maintains."""
    schema = "window_start timestamp, messages bigint, unique_estimate bigint"
    return Table(spark, path, schema=schema)


def start_estimates(
    posts: DataFrame, table: Table, schedule: Schedule, width: timedelta = TEN_MINUTES
) -> StreamJob:
    """Maintain message counts and approximate distinct text counts, using one sketch per window."""
    estimates = window_estimates(with_valid_event_time(posts), width)
    return StreamJob(schedule).for_each_batch(
        "estimates",
        estimates,
        _make_window_upsert_handler(table),
        once_per=table,
        mode="update",
    )


def start_closed_windows(
    posts: DataFrame,
    output: Sink,
    schedule: Schedule,
    width: timedelta = TEN_MINUTES,
    watermark_delay: timedelta = TEN_MINUTES,
) -> StreamJob:
    """Append each window's final count once event time is ``watermark_delay`` past its end.

    The window's state is then evicted, and later posts for it are dropped. They are counted in
    the job's ``late_drops`` total, and per batch in the `late_drops_log`.
    """
    spark, name = posts.sparkSession, "close"
    # The watermark starts at the epoch, so shift all timestamps past it by whole windows.
    shift_us = duration_micros((_YEAR_ONE_TO_EPOCH // width + 1) * width)

    def shift_timestamp(column: str, offset_us: int) -> Column:
        return timestamp_micros(unix_micros(column) + offset_us)

    counts = (
        with_valid_event_time(posts)
        .select(shift_timestamp("ts", shift_us).alias("ts"))
        .observe("arrived", count("*").alias("posts"))
        .withWatermark("ts", format_interval(watermark_delay))
        .groupBy(window("ts", format_interval(width)))
        .agg(bands.message_count())
        .select(
            shift_timestamp("window.start", -shift_us).alias("window_start"), "messages"
        )
        .observe("closed", zeroifnull(F.sum("messages")).alias("closed_posts"))
    )

    def count_posts_in_state(batch_id: int) -> int:
        if batch_id < 0:
            return 0
        state = spark.read.load(
            schedule.for_stage(name).checkpoint, "statestore", batchId=batch_id
        )
        return state.agg(zeroifnull(F.sum("value.count"))).first()[0]

    def record_late_drops(batch_id: int, metrics: Counter[str]) -> None:
        """Count and log posts that reached no window, as Spark only counts dropped partial sums."""
        if metrics["late_drops"]:
            state_delta = count_posts_in_state(batch_id) - count_posts_in_state(
                batch_id - 1
            )
            metrics["late_drops"] = (
                metrics["posts"] - metrics["closed_posts"] - state_delta
            )
            late_drops_df = spark.range(1, numPartitions=1).select(
                lit(metrics["late_drops"])
            )
            path = f"{late_drops_log(output, schedule).path}/batch={batch_id}"
            late_drops_df.toDF("late_drops").write.json(path, mode="ignore")

    return StreamJob(schedule).append(name, counts, output, audit=record_late_drops)


def late_drops_log(output: Sink, schedule: Schedule) -> Source:
    """Return the log of ``late_drops`` per ``batch``, which `start_closed_windows` writes on drops."""
    return Source(
        f"{(output.path or schedule.checkpoint).rstrip('/')}-late-drops", "json"
    )


def _make_window_upsert_handler(table: Table) -> BatchHandler:
    def upsert_batch(batch_df: DataFrame, load: LoadId) -> None:
        table.overwrite(
            max_by_key(table.read().unionByName(batch_df), "window_start"), load
        )

    return upsert_batch
