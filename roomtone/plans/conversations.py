"""Queries for patterns in message sequences."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.plans import sql
from roomtone.reports import conversations
from roomtone.sources.tables import read_index

_TALK = f"(FROM {sql.INDEX} WHERE username IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL)"


def _sessions_sql(source_sql: str, keys: str, gap: str) -> str:
    return f"""(
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {keys} ORDER BY ts) AS session
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY {keys} ORDER BY ts) + INTERVAL {gap} AS opens
        FROM ({source_sql})))"""


def toxic_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each channel's toxic messages into episodes that moderators can review as incidents."""
    return conversations.toxic_episodes(read_index(spark, data_dir))


_TOXIC_TALK = (
    f"FROM {sql.INDEX} WHERE {sql.TOXIC} AND ts IS NOT NULL AND channel IS NOT NULL"
)

TOXIC_EPISODES_SQL = f"""
SELECT channel, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS toxic,
    count(DISTINCT username) AS chatters, min(sentiment_score) AS worst_score
FROM {_sessions_sql(_TOXIC_TALK, 'channel', '10 MINUTE')}
GROUP BY channel, session HAVING toxic >= 3
"""


def chatter_session_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chatter's sessions with their first and last sentiment scores."""
    return conversations.chatter_sessions(read_index(spark, data_dir))


_SCORED_TALK = (
    f"FROM {sql.INDEX} WHERE {sql.SCORED} AND ts IS NOT NULL AND username IS NOT NULL"
)

CHATTER_SESSION_MOOD_SQL = f"""
SELECT username, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS messages,
    count(*) FILTER ({sql.TOXIC}) AS toxic,
    first(sentiment_score ORDER BY ts, entry_id) AS first_score,
    last(sentiment_score ORDER BY ts, entry_id) AS last_score
FROM {_sessions_sql(_SCORED_TALK, 'username', '30 MINUTE')} GROUP BY username, session
"""


def message_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts in which a chatter repeatedly posts the same message."""
    return conversations.message_floods(read_index(spark, data_dir))


_LINES = f"SELECT DISTINCT username, channel, message, ts FROM {_TALK} WHERE message IS NOT NULL"

MESSAGE_FLOODS_SQL = f"""
SELECT username, channel, message, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS posts
FROM {_sessions_sql(_LINES, 'username, channel, message', '60 SECOND')}
GROUP BY username, channel, message, session HAVING posts >= 3
"""


def mood_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment label transitions between consecutive messages from different chatters."""
    return conversations.mood_transitions(read_index(spark, data_dir))


MOOD_TRANSITIONS_SQL = f"""
WITH pairs AS (
    SELECT lag({sql.label()}) OVER room AS previous_label, {sql.label()} AS next_label
    FROM {_TALK} WHERE {sql.SCORED}
    WINDOW room AS (PARTITION BY channel ORDER BY ts, entry_id)
    QUALIFY lag(username) OVER room <> username AND ts <= lag(ts) OVER room + INTERVAL 10 MINUTE)
SELECT previous_label, next_label, count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_label) AS share
FROM pairs GROUP BY previous_label, next_label
"""


def newcomer_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention of new chatters with and without early exposure to toxic messages."""
    return conversations.newcomer_return(read_index(spark, data_dir))


NEWCOMER_RETURN_SQL = f"""
WITH talk AS {_TALK},
debuts AS (FROM talk QUALIFY row_number() OVER (PARTITION BY username ORDER BY ts, entry_id) = 1),
fates AS (
    SELECT ts::DATE AS debut_day,
        EXISTS (FROM talk WHERE channel = debut.channel AND username <> debut.username
            AND {sql.TOXIC} AND ts > debut.ts AND ts <= debut.ts + INTERVAL 10 MINUTE
        ) AS met_toxicity,
        EXISTS (FROM talk
            WHERE username = debut.username AND ts::DATE - debut.ts::DATE BETWEEN 1 AND 7
        ) AS came_back
    FROM debuts AS debut)
SELECT debut_day, met_toxicity, count(*) AS newcomers, count(*) FILTER (came_back) AS returned
FROM fates GROUP BY ALL
"""
