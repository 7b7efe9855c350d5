"""Streaming sentiment aggregates: the heat map, score counts, toxicity alerts and chatter profiles.

The heat map and score counts are small, so each batch is added directly to their tables. Alerts and
profiles deduplicate posts: Spark's state store holds the seen ids and the running totals, and a
batch rewrites only the table partitions in which a total has changed.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from roomtone.functions import bands
from roomtone.functions.bands import SCORE
from roomtone.functions.times import HOUR, TEN_MINUTES, period_start, utc_day
from roomtone.operators.filters import filter_not_null
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.merging import sum_by_key, upsert_by_key
from roomtone.operators.records import with_valid_event_time
from roomtone.operators.repeats import deduplicate_stream
from roomtone.operators.sentiment import with_score
from roomtone.reports.charts import messages_per_score
from roomtone.sources.store import BUCKETS, BucketedChatterTable, LoadId, Table
from roomtone.streaming.job import Schedule, StreamJob


@dataclass(frozen=True)
class AlertRule:
    """The minimum message count and toxic share that trigger an alert for a channel and window."""

    width: timedelta = TEN_MINUTES
    min_messages: int = 5
    min_toxic_share: float = 0.25

    def holds(self) -> Column:
        """Return whether a window's ``messages`` and ``toxic`` counts meet the alert thresholds."""
        messages = col("messages")
        return (messages >= self.min_messages) & (
            col("toxic") >= self.min_toxic_share * messages
        )


def heatmap_table(spark: SparkSession, path: str) -> Table:
    """Return the table that `start_heatmap` maintains."""
    schema = "hour_start timestamp, label string, messages bigint, score_sum double, mean_score double"
    return Table(spark, path, schema=schema)


def start_heatmap(
    posts: DataFrame, lexicon: Lexicon, table: Table, schedule: Schedule
) -> StreamJob:
    """Maintain the post count and mean score per UTC hour and band, including duplicates.

    The table has at most 120 rows per day, regardless of traffic.
    """

    def merge_batch(batch_df: DataFrame, load: LoadId) -> None:
        deltas = _score_posts(batch_df, lexicon).select(
            period_start("ts", HOUR).alias("hour_start"),
            bands.label().alias("label"),
            lit(1).alias("messages"),
            col(SCORE).alias("score_sum"),
        )
        cells = sum_by_key(
            table.read().drop("mean_score").unionByName(deltas), "hour_start", "label"
        )
        table.overwrite(
            cells.withColumn("mean_score", expr("score_sum / messages")), load
        )

    return StreamJob(schedule).for_each_batch(
        "heatmap", posts, merge_batch, once_per=table
    )


def score_counts_table(spark: SparkSession, path: str) -> Table:
    """Return the table that `start_score_counts` maintains."""
    return Table(spark, path, schema="sentiment_score float, messages bigint")


def start_score_counts(
    posts: DataFrame, lexicon: Lexicon, table: Table, schedule: Schedule
) -> StreamJob:
    """Maintain the post count per exact score, ignoring event time and including duplicates."""

    def merge_batch(batch_df: DataFrame, load: LoadId) -> None:
        counts = messages_per_score(with_score(batch_df, lexicon))
        table.overwrite(sum_by_key(table.read().unionByName(counts), SCORE), load)

    return StreamJob(schedule).for_each_batch(
        "scores", posts, merge_batch, once_per=table
    )


def alerts_table(spark: SparkSession, path: str) -> Table:
    """Return the table that `start_alerts` maintains."""
    schema = (
        "channel string, window_start timestamp, messages bigint, toxic bigint, "
        "worst_score float, day date"
    )
    return Table(spark, path, "day", schema)


def start_alerts(
    posts: DataFrame,
    lexicon: Lexicon,
    alerts: Table,
    schedule: Schedule,
    rule: AlertRule = AlertRule(),
) -> StreamJob:
    """Maintain the channels and windows that match ``rule``, based on deduplicated posts.

    A late post can raise or retract an alert for a past window.
    """
    window_stats = (
        _score_and_deduplicate(filter_not_null(posts, "channel"), lexicon, "channel")
        .groupBy("channel", period_start("ts", rule.width).alias("window_start"))
        .agg(
            bands.message_count(),
            bands.toxic_count(),
            F.min(SCORE).alias("worst_score"),
        )
    )

    def upsert_batch(batch_df: DataFrame, load: LoadId) -> None:
        updates = batch_df.withColumn("day", utc_day("window_start"))
        upsert_by_key(
            alerts, updates, ["channel", "window_start"], load, keep=rule.holds()
        )

    return StreamJob(schedule).for_each_batch(
        "alerts",
        window_stats,
        upsert_batch,
        once_per=alerts,
        mode="update",
        large_state=True,
    )


def profiles_table(
    spark: SparkSession, path: str, buckets: int = BUCKETS
) -> BucketedChatterTable:
    """Return the table that `start_profiles` maintains."""
    schema = (
        "username string, messages bigint, toxic bigint, mean_score double, last_ts timestamp, "
        "last_channel string, last_score float"
    )
    return BucketedChatterTable(spark, path, schema, buckets)


def start_profiles(
    posts: DataFrame,
    lexicon: Lexicon,
    profiles: BucketedChatterTable,
    schedule: Schedule,
) -> StreamJob:
    """Maintain each chatter's totals and latest post by event time, based on deduplicated posts."""
    latest_post = F.max(struct("ts", "msg_id", "channel", SCORE))
    totals = (
        _score_and_deduplicate(
            filter_not_null(posts, "username"), lexicon, "username", "channel"
        )
        .groupBy("username")
        .agg(
            bands.message_count(),
            bands.toxic_count(),
            bands.mean_score(),
            latest_post["ts"].alias("last_ts"),
            latest_post["channel"].alias("last_channel"),
            latest_post[SCORE].alias("last_score"),
        )
    )

    def upsert_batch(batch_df: DataFrame, load: LoadId) -> None:
        upsert_by_key(profiles, profiles.with_bucket(batch_df), ["username"], load)

    return StreamJob(schedule).for_each_batch(
        "profiles",
        totals,
        upsert_batch,
        once_per=profiles,
        mode="update",
        large_state=True,
    )


def _score_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return with_score(with_valid_event_time(filter_not_null(posts, "message")), lexicon)


def _score_and_deduplicate(
    posts: DataFrame, lexicon: Lexicon, *columns: str
) -> DataFrame:
    """Score posts and deduplicate by ``msg_id``. Scoring comes first to avoid shuffling text."""
    scored = _score_posts(posts, lexicon).select("msg_id", "ts", SCORE, *columns)
    return deduplicate_stream(scored, ["msg_id"])
