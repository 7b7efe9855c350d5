"""Shared DuckDB SQL fragments for the ``*_SQL`` reference queries in this package.

The queries favour readability over speed and share no code with the Spark jobs they validate.
Timestamps are returned in UTC without a time zone.
"""

SCORED = "(sentiment_score BETWEEN -1 AND 1)"
TOXIC = "(sentiment_score >= -1 AND sentiment_score < -0.5)"
TOKENS = r"regexp_extract_all(lower(message), '[\p{L}'']+')"
NOT_STOP_WORD = "token NOT IN (SELECT lower(word) FROM stop_words)"


def label(score_col: str = "sentiment_score") -> str:
    """Build a CASE expression that maps a score to its sentiment band."""
    return f"""CASE
        WHEN {score_col} >= -1 AND {score_col} < -0.5 THEN 'toxic'
        WHEN {score_col} >= -0.5 AND {score_col} < 0 THEN 'not nice'
        WHEN {score_col} = 0 THEN 'neutral'
        WHEN {score_col} > 0 AND {score_col} < 0.5 THEN 'somewhat nice'
        WHEN {score_col} >= 0.5 AND {score_col} <= 1 THEN 'nice' END"""


def utc(column: str) -> str:
    """Build an expression that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


HOUR = "date_trunc('hour', ts)"
WINDOW = "time_bucket(INTERVAL 10 MINUTE, ts)"

_PARSED_TIME = r"""CASE
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
    THEN try_cast("timestamp" AS TIMESTAMP) END"""

INDEX = f"(SELECT * REPLACE ({utc('ts')} AS ts) FROM indexed_messages)"
EVENTS = f"(SELECT * REPLACE ({utc('received_at')} AS received_at) FROM chat_events)"
POSTS = f"""(
    SELECT * REPLACE ({utc('arrived_at')} AS arrived_at), {_PARSED_TIME} AS ts FROM chat_posts)"""
DISTINCT_POSTS = f"(SELECT DISTINCT * FROM {POSTS})"

# DuckDB replaces invalid UTF-8 bytes with "?", so escape literal question marks before decoding.
_UTF8_TEXT = r"""replace(
    decode(replace(value::VARCHAR, '?', '\x5Cu003f')::BLOB, 'replace'), '?', chr(65533))"""

RECORDS = f"""(
    WITH texts AS (SELECT *, {_UTF8_TEXT} AS text FROM topic_records),
    objects AS (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts),
    payloads AS (
        SELECT log_partition, log_offset, {utc('broker_ts')} AS broker_ts, value, object,
            object ->> '$.username' AS username, object ->> '$.message' AS message,
            object ->> '$.timestamp' AS "timestamp", object ->> '$.channel' AS channel
        FROM objects)
    SELECT *, {_PARSED_TIME} AS ts FROM payloads)"""
DISTINCT_RECORDS = f"(SELECT DISTINCT * FROM {RECORDS})"


def hits(relation: str, lexicon: str = "mood_words") -> str:
    """Build a subquery of lexicon matches per distinct ``message``, ``value`` scaled by 1e9."""
    return f"""(
    WITH texts AS (SELECT message, {TOKENS} AS tokens FROM (SELECT DISTINCT message FROM {relation})),
    placed AS (
        SELECT message, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts),
    context AS (
        SELECT message, word, kind, weight, lag(weight) OVER line AS weight_before,
            coalesce(lag(kind) OVER line, '') AS kind_before,
            coalesce(lag(kind, 2) OVER line, '') AS kind_two_before
        FROM placed LEFT JOIN {lexicon} USING (word)
        WINDOW line AS (PARTITION BY message ORDER BY place))
    SELECT message, word, kind_before = 'intensifier' AS intensified,
        kind_before = 'negator' OR (intensified AND kind_two_before = 'negator') AS negated,
        greatest(-1000000, least(1000000, weight * if(intensified, weight_before, 1000)))
            * if(negated, -500, 1000) AS value
    FROM context WHERE kind = 'polarity')"""


def scored(relation: str, lexicon: str = "mood_words") -> str:
    """Build a subquery adding each message's ``hits`` and ``sentiment_score`` to ``relation``."""
    return f"""(
    SELECT given.*, if(message IS NULL, NULL, coalesce(n, 0)) AS hits,
        if(message IS NULL, NULL, coalesce(total / (n * 1e9), 0))::FLOAT AS sentiment_score
    FROM {relation} AS given LEFT JOIN (
        SELECT message AS hit_text, count(*) AS n, sum(value)::DOUBLE AS total
        FROM {hits(relation, lexicon)} GROUP BY 1) ON message = hit_text)"""


def top(query: str, order: str, k: int, by: str = "") -> str:
    """Wrap ``query`` to select its top ``k`` rows with ``rank``, overall or per ``by`` group."""
    rank_expr = f"row_number() OVER ({by and f'PARTITION BY {by} '}ORDER BY {order})::INT AS rank"
    columns = f"{by}, {rank_expr}, * EXCLUDE ({by})" if by else f"{rank_expr}, *"
    return f"SELECT {columns} FROM ({query}) QUALIFY rank <= {k}"
