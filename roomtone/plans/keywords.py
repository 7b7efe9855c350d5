"""Queries for keyword analysis and message search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomtone.functions import bands
from roomtone.plans import sql
from roomtone.reports import keywords
from roomtone.reports.search import best_matches
from roomtone.sources.tables import read_index, read_table

_TOKEN_USES = f"(SELECT *, {sql.label()} AS label, unnest({sql.TOKENS}) AS token FROM {sql.INDEX})"
_KEYWORD_USES = f"(FROM {_TOKEN_USES} WHERE {sql.NOT_STOP_WORD})"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrence, message and chatter counts for every token."""
    return keywords.vocabulary(read_index(spark, data_dir))


TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS uses, count(DISTINCT entry_id) AS messages,
    count(DISTINCT username) AS chatters
FROM {_TOKEN_USES} GROUP BY token
"""


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent tokens, excluding stop words."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return keywords.top_keywords(read_index(spark, data_dir), stop_words)


TOP_KEYWORDS_SQL = sql.top(
    f"SELECT token, count(*) AS uses FROM {_KEYWORD_USES} GROUP BY token",
    order="uses DESC, token",
    k=10,
)


def top_keywords_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent keywords per sentiment label."""
    labelled = read_index(spark, data_dir).withColumn("label", bands.label())
    return keywords.top_keywords_by(
        labelled, "label", read_table(spark, data_dir, "stop_words")
    )


TOP_KEYWORDS_BY_LABEL_SQL = sql.top(
    f"SELECT label, token, count(*) AS uses FROM {_KEYWORD_USES} WHERE {sql.SCORED} GROUP BY ALL",
    order="uses DESC, token",
    k=10,
    by="label",
)


def top_keywords_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent keywords per channel."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return keywords.top_keywords_by(read_index(spark, data_dir), "channel", stop_words)


TOP_KEYWORDS_BY_CHANNEL_SQL = sql.top(
    f"""SELECT channel, token, count(*) AS uses
    FROM {_KEYWORD_USES} WHERE channel IS NOT NULL GROUP BY ALL""",
    order="uses DESC, token",
    k=10,
    by="channel",
)


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 10 keywords by day-over-day increase in occurrences."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return keywords.trending_keywords(read_index(spark, data_dir), stop_words)


TRENDING_KEYWORDS_SQL = sql.top(
    f"""WITH daily AS (
        SELECT ts::DATE AS day, token, count(*) AS n FROM {_KEYWORD_USES} GROUP BY ALL)
    SELECT today.day, today.token, today.n AS uses, coalesce(yesterday.n, 0) AS previous_uses
    FROM daily AS today
    LEFT JOIN daily AS yesterday ON yesterday.token = today.token AND yesterday.day = today.day - 1
    WHERE uses > previous_uses
        AND today.day > (SELECT min(ts)::DATE FROM {sql.INDEX} WHERE message IS NOT NULL)""",
    order="uses - previous_uses DESC, token",
    k=10,
    by="day",
)


def toxic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens associated with toxic messages and whether each is in the lexicon."""
    words = read_table(spark, data_dir, "mood_words")
    return keywords.toxic_keywords(read_index(spark, data_dir), words)


TOXIC_KEYWORDS_SQL = f"""
WITH taken AS (FROM indexed_messages WHERE message IS NOT NULL AND {sql.SCORED})
SELECT token, count(DISTINCT entry_id) FILTER ({sql.TOXIC}) AS toxic_messages,
    count(DISTINCT entry_id) FILTER (NOT {sql.TOXIC}) AS other_messages,
    ((toxic_messages + 1) / (SELECT count(*) + 2 FROM taken WHERE {sql.TOXIC}))
        / ((other_messages + 1) / (SELECT count(*) + 2 FROM taken WHERE NOT {sql.TOXIC})) AS lift,
    token IN (SELECT word FROM mood_words) AS listed
FROM (SELECT *, unnest({sql.TOKENS}) AS token FROM taken)
GROUP BY token HAVING toxic_messages >= 5
"""


def frequent_keywords_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that account for at least 0.2% of all occurrences, using bounded memory."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return keywords.frequent_keywords(read_index(spark, data_dir), stop_words)


def search_messages(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ("stupid", "idiot")
) -> DataFrame:
    """Return the 100 messages most relevant to the search terms, with their author and channel."""
    return best_matches(read_index(spark, data_dir).drop("indexed_at"), terms)


SEARCH_MESSAGES_SQL = sql.top(
    f"""WITH uses AS (
        SELECT entry_id, token, count(*) AS n, count(*) OVER (PARTITION BY token) AS holders,
            length(any_value(message))
                / (SELECT avg(length(message)) FROM indexed_messages) AS relative_length
        FROM {_TOKEN_USES} WHERE token IN ('stupid', 'idiot') GROUP BY entry_id, token),
    matches AS (
        SELECT entry_id, sum(
            ln((SELECT count(message) + 1 FROM indexed_messages) / (holders + 0.5))
                * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * relative_length))) AS relevance
        FROM uses GROUP BY entry_id)
    SELECT entry_id, username, message, ts, channel, sentiment_score, relevance
    FROM {sql.INDEX} JOIN matches USING (entry_id)""",
    order="relevance DESC, entry_id",
    k=100,
)
