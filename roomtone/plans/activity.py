"""Queries for chat activity by user and over time."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roomtone.operators.filters import between
from roomtone.plans import sql
from roomtone.reports import activity
from roomtone.sources.scratch import new_scratch_path, write_and_read
from roomtone.sources.tables import read_index


def top_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most active chatters and their share of messages."""
    return activity.top_chatters(read_index(spark, data_dir))


TOP_CHATTERS_SQL = sql.top(
    """SELECT username, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share
    FROM indexed_messages WHERE username IS NOT NULL GROUP BY username""",
    order="messages DESC, username",
    k=100,
)


def top_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent messages with their distinct chatter counts."""
    return activity.top_messages(read_index(spark, data_dir))


TOP_MESSAGES_SQL = sql.top(
    """SELECT message, count(*) AS uses, count(DISTINCT username) AS chatters
    FROM indexed_messages WHERE message IS NOT NULL GROUP BY message""",
    order="uses DESC, message",
    k=10,
)


def range_chatters(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1, 12, tzinfo=UTC),
    end: datetime = datetime(2024, 3, 8, 12, tzinfo=UTC),
) -> DataFrame:
    """Return each chatter's activity from ``start`` (inclusive) to ``end`` (exclusive).

    The filter is pushed down to the scan, pruning partitions if the index is partitioned by day.
    """
    return activity.chatter_activity(between(read_index(spark, data_dir), start, end))


RANGE_CHATTERS_SQL = f"""
SELECT username, count(*) AS messages, count(*) FILTER ({sql.TOXIC}) AS toxic, max(ts) AS last_ts
FROM {sql.INDEX}
WHERE username IS NOT NULL AND ts >= '2024-03-01 12:00:00' AND ts < '2024-03-08 12:00:00'
GROUP BY username
"""


def cumulative_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative message counts for each chatter."""
    return activity.chatter_growth(read_index(spark, data_dir))


CUMULATIVE_USER_MESSAGES_SQL = f"""
SELECT DISTINCT username, ts::DATE AS day,
    count(*) OVER (PARTITION BY username, ts::DATE) AS messages,
    count(*) OVER (PARTITION BY username ORDER BY ts::DATE) AS cumulative
FROM {sql.INDEX} WHERE username IS NOT NULL AND ts IS NOT NULL
"""


def cumulative_community_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily running totals of messages and distinct chatters."""
    return activity.community_growth(read_index(spark, data_dir))


CUMULATIVE_COMMUNITY_GROWTH_SQL = f"""
WITH dated AS (
    SELECT username, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY username) AS debut
    FROM {sql.INDEX} WHERE ts IS NOT NULL),
days AS (
    SELECT day, count(*) AS messages, count(DISTINCT username) FILTER (day = debut) AS new_chatters
    FROM dated GROUP BY day)
SELECT *, sum(messages) OVER (ORDER BY day)::BIGINT AS cumulative_messages,
    sum(new_chatters) OVER (ORDER BY day)::BIGINT AS cumulative_chatters
FROM days
"""


def ten_minute_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct messages and cumulative scores per 10-minute window, including empty ones."""
    return activity.timeline(read_index(spark, data_dir))


TEN_MINUTE_TIMELINE_SQL = f"""
WITH dated AS (SELECT *, {sql.WINDOW} AS window_start FROM {sql.INDEX}),
axis AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 MINUTE))
        AS window_start
    FROM dated)
SELECT window_start, count(entry_id) AS messages, count(DISTINCT message) AS unique_messages,
    count(sentiment_score) AS scores,
    sum(count(sentiment_score)) OVER (ORDER BY window_start)::BIGINT AS cumulative_scores
FROM axis LEFT JOIN dated USING (window_start) GROUP BY window_start
"""


def ten_minute_unique_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and approximate distinct message counts per 10-minute window."""
    return activity.window_estimates(read_index(spark, data_dir))


def active_chatters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per channel and day, and estimate daily and weekly chatters from them."""
    sketches = activity.chatter_sketches(read_index(spark, data_dir))
    return activity.active_chatters(
        write_and_read(sketches, new_scratch_path(spark, "chatter-sketches"))
    )
