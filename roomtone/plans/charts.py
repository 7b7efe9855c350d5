"""Queries for the dashboard and score distribution charts."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.functions import bands
from roomtone.jobs.dashboard import read_dashboard, refresh_dashboard
from roomtone.plans import sql
from roomtone.reports import charts
from roomtone.sources.scratch import new_scratch_path
from roomtone.sources.tables import read_index


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all chart tables and return their data points."""
    output_path = new_scratch_path(spark, "dashboard")
    refresh_dashboard(read_index(spark, data_dir), output_path)
    return read_dashboard(spark, output_path)


DASHBOARD_REFRESH_SQL = f"""
WITH entries AS (SELECT *, {sql.label()} AS label, {sql.WINDOW} AS window_start FROM {sql.INDEX}),
dated AS (FROM entries WHERE ts IS NOT NULL)
SELECT 'heatmap' AS chart, label AS item, {sql.HOUR} AS bucket, NULL::FLOAT AS score,
    count(*) AS amount
FROM dated WHERE label IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'scores', NULL, NULL, if(sentiment_score = 0, 0, sentiment_score), count(*)
FROM entries WHERE sentiment_score IS NOT NULL GROUP BY sentiment_score
UNION ALL
SELECT DISTINCT 'growth', username, ts::DATE::TIMESTAMP, NULL,
    count(*) OVER (PARTITION BY username ORDER BY ts::DATE)
FROM dated WHERE username IS NOT NULL
UNION ALL
(SELECT 'keywords', token, NULL, NULL, count(*) AS uses
FROM (SELECT unnest({sql.TOKENS}) AS token FROM entries)
GROUP BY token ORDER BY uses DESC, token LIMIT 10)
UNION ALL
(SELECT 'chatters', username, NULL, NULL, count(*) AS messages
FROM entries WHERE username IS NOT NULL
GROUP BY username ORDER BY messages DESC, username LIMIT 100)
UNION ALL
SELECT 'unique', NULL, window_start, NULL, count(DISTINCT message) FROM dated GROUP BY window_start
UNION ALL
SELECT DISTINCT 'cumulative', NULL, window_start, NULL,
    count(sentiment_score) OVER (ORDER BY window_start)
FROM dated
"""


def label_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment label for each entry."""
    return read_index(spark, data_dir).select("entry_id", bands.label().alias("label"))


LABEL_MESSAGES_SQL = f"SELECT entry_id, {sql.label()} AS label FROM indexed_messages"


def heatmap_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per hour and sentiment label, with each label's share of the hourly total."""
    return charts.heatmap_by_hour(read_index(spark, data_dir))


HEATMAP_BY_HOUR_SQL = f"""
SELECT *, messages / sum(messages) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT {sql.HOUR} AS hour_start, {sql.label()} AS label, count(*) AS messages
    FROM {sql.INDEX} WHERE ts IS NOT NULL AND {sql.SCORED} GROUP BY ALL)
"""


def heatmap_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per channel, pivoted by sentiment label."""
    return charts.heatmap_by_channel(read_index(spark, data_dir))


HEATMAP_BY_CHANNEL_SQL = f"""
SELECT channel, count(*) FILTER (label = 'toxic') AS toxic,
    count(*) FILTER (label = 'not nice') AS not_nice,
    count(*) FILTER (label = 'neutral') AS neutral,
    count(*) FILTER (label = 'somewhat nice') AS somewhat_nice,
    count(*) FILTER (label = 'nice') AS nice, count(*) FILTER (label IS NULL) AS unlabelled
FROM (SELECT channel, {sql.label()} AS label FROM indexed_messages) GROUP BY channel
"""


def score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per distinct score, with the cumulative share at or below that score."""
    return charts.score_counts(read_index(spark, data_dir))


SCORE_COUNTS_SQL = f"""
SELECT DISTINCT score AS sentiment_score, count(*) OVER (PARTITION BY score) AS messages,
    cume_dist() OVER (ORDER BY score) AS share_at_or_below
FROM (
    SELECT if(sentiment_score = 0, 0, sentiment_score) AS score
    FROM indexed_messages WHERE {sql.SCORED})
"""


def score_histogram(
    spark: SparkSession, data_dir: str, bin_width: float = 0.125
) -> DataFrame:
    """Count messages per score bin over the fixed range [-1, 1]."""
    return charts.score_histogram(read_index(spark, data_dir), bin_width)


SCORE_HISTOGRAM_SQL = f"""
SELECT bin_start, (
    SELECT count(*) FROM indexed_messages
    WHERE {sql.SCORED} AND sentiment_score >= bin_start
        AND (sentiment_score < bin_start + 0.125 OR bin_start = 0.875)) AS messages
FROM (SELECT range / 8 AS bin_start FROM range(-8, 8))
"""
