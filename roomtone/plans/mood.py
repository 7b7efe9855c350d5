"""Sentiment and toxicity metrics, overall and by channel, time and user."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.plans import sql
from roomtone.reports import mood
from roomtone.sources.tables import read_index

_COUNTS = (
    f"count(*) FILTER ({sql.SCORED}) AS scored, count(*) FILTER ({sql.TOXIC}) AS toxic"
)
_SHARE = "toxic / nullif(scored, 0) AS toxic_share"
_MEAN = f"avg(sentiment_score) FILTER ({sql.SCORED}) AS mean_score"


def mood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity rate and mean score overall, per channel and per user."""
    return mood.mood_summary(read_index(spark, data_dir))


_SUMMARY = f"count(*) AS messages, {_COUNTS}, {_SHARE}, {_MEAN} FROM indexed_messages"

MOOD_SUMMARY_SQL = f"""
SELECT 'all' AS level, NULL::VARCHAR AS name, {_SUMMARY}
UNION ALL SELECT 'channel', channel, {_SUMMARY} GROUP BY channel
UNION ALL SELECT 'user', username, {_SUMMARY} GROUP BY username
"""


def room_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each channel's toxicity rate differs significantly from the overall rate."""
    return mood.room_verdicts(read_index(spark, data_dir))


ROOM_VERDICTS_SQL = f"""
WITH rooms AS (
    SELECT channel, {_COUNTS}, {_SHARE} FROM indexed_messages WHERE {sql.SCORED} GROUP BY channel),
roots AS (
    SELECT *, scored + 9 AS a, 2 * toxic + 9 AS b, sqrt(b * b - 4 * a * toxic * toxic_share) AS d,
        sum(toxic) OVER () / sum(scored) OVER () AS overall
    FROM rooms)
SELECT channel, scored, toxic, toxic_share, (b - d) / (2 * a) AS low, (b + d) / (2 * a) AS high,
    CASE WHEN low > overall THEN 'worse' WHEN high < overall THEN 'better' ELSE 'unclear' END
        AS verdict
FROM roots WHERE channel IS NOT NULL
"""


def mood_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by weekday and hour, for planning moderator shifts."""
    return mood.mood_by_weekday_hour(read_index(spark, data_dir))


MOOD_BY_WEEKDAY_HOUR_SQL = f"""
SELECT weekday, hour_of_day, {_COUNTS}, {_SHARE}, {_MEAN}
FROM (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour_of_day FROM range(168))
LEFT JOIN {sql.INDEX} ON weekday = isodow(ts) AND hour_of_day = hour(ts)
GROUP BY weekday, hour_of_day
"""


def daily_mood_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily channel sentiment with the prior day's mean and 7-day rolling toxicity rate."""
    return mood.daily_mood_trend(read_index(spark, data_dir))


DAILY_MOOD_TREND_SQL = f"""
WITH days AS (
    SELECT channel, ts::DATE AS day, {_COUNTS}, {_MEAN}
    FROM {sql.INDEX} WHERE {sql.SCORED} AND ts IS NOT NULL AND channel IS NOT NULL GROUP BY ALL)
SELECT *,
    (SELECT mean_score FROM days WHERE channel = own.channel AND day = own.day - 1)
        AS previous_mean,
    (SELECT sum(toxic) / sum(scored) FROM days
        WHERE channel = own.channel AND day BETWEEN own.day - 6 AND own.day) AS week_toxic_share
FROM days AS own
"""


def most_toxic_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 regular users by toxicity rate, with their lowest-scoring messages."""
    return mood.most_toxic_chatters(read_index(spark, data_dir))


MOST_TOXIC_CHATTERS_SQL = sql.top(
    f"""SELECT username, {_COUNTS}, {_SHARE},
        first(entry_id ORDER BY sentiment_score, entry_id) AS worst_entry_id,
        first(message ORDER BY sentiment_score, entry_id) AS worst_message
    FROM indexed_messages WHERE {sql.SCORED} AND username IS NOT NULL
    GROUP BY username HAVING scored >= 20 AND toxic > 0""",
    order="toxic_share DESC, toxic DESC, username",
    k=100,
)


def toxicity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of toxic messages sent by the top N% of users by toxic message count."""
    return mood.toxicity_concentration(read_index(spark, data_dir))


TOXICITY_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT count(*) FILTER ({sql.TOXIC}) AS own, row_number() OVER (ORDER BY own DESC) AS place
    FROM indexed_messages WHERE {sql.SCORED} AND username IS NOT NULL GROUP BY username),
cuts AS (
    SELECT top_percent, ceil((SELECT count(*) FROM ranked) * top_percent / 100)::BIGINT AS chatters
    FROM unnest([1, 5, 10, 25, 50, 100]) AS percents(top_percent)),
sums AS (
    SELECT *, (SELECT coalesce(sum(own), 0) FROM ranked WHERE place <= chatters)::BIGINT AS toxic
    FROM cuts)
SELECT *, toxic / (SELECT nullif(sum(own), 0) FROM ranked) AS share FROM sums
"""


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each channel's non-neutral scores."""
    return mood.score_quantiles(read_index(spark, data_dir))
