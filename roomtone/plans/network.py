"""Graph analysis of messages addressed from one user to another."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.plans import sql
from roomtone.reports import network
from roomtone.sources.tables import read_index

_PAIRS = f"""(
    SELECT username AS sender, split_part(message, ':', 1) AS addressee, count(*) AS messages,
        count(*) FILTER ({sql.TOXIC}) AS toxic
    FROM indexed_messages
    WHERE contains(message, ':') AND addressee NOT IN ('', username)
        AND addressee IN (SELECT username FROM indexed_messages)
    GROUP BY ALL)"""


def address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per sender-addressee pair, with toxic counts in both directions."""
    return network.address_pairs(read_index(spark, data_dir))


ADDRESS_PAIRS_SQL = f"""
WITH pairs AS {_PAIRS}
SELECT forth.*, coalesce(back.toxic, 0) AS toxic_back
FROM pairs AS forth
LEFT JOIN pairs AS back ON back.sender = forth.addressee AND back.addressee = forth.sender
"""


def hostile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by toxic messages."""
    return network.hostile_groups(read_index(spark, data_dir))


HOSTILE_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([sender, addressee]) AS here, unnest([addressee, sender]) AS there
    FROM {_PAIRS} WHERE toxic > 0),
reached(username, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = username WHERE origin < there)
SELECT username, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY username
"""


def chatter_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank influence score and toxic message count."""
    return network.chatter_influence(read_index(spark, data_dir))


def _influence_step_sql(step: int) -> str:
    previous_cte = f"step_{step - 1}"
    return f"""step_{step} AS MATERIALIZED (
    SELECT username, 0.15 / count(*) OVER () + 0.85 * (
        (SELECT coalesce(sum(share * influence), 0)
            FROM links JOIN {previous_cte} ON sender = username WHERE addressee = own.username)
        + coalesce(sum(influence) FILTER (username NOT IN (SELECT sender FROM links)) OVER (), 0)
            / count(*) OVER ()) AS influence
    FROM {previous_cte} AS own)"""


CHATTER_INFLUENCE_SQL = f"""
WITH links AS MATERIALIZED (
    SELECT *, messages / sum(messages) OVER (PARTITION BY sender) AS share FROM {_PAIRS}),
step_0 AS (
    SELECT username, 1 / count(*) OVER () AS influence
    FROM (SELECT sender AS username FROM links UNION SELECT addressee FROM links)),
{", ".join(_influence_step_sql(step) for step in range(1, 11))}
SELECT *, (SELECT count(*) FROM indexed_messages WHERE username = own.username AND {sql.TOXIC})
    AS toxic
FROM step_10 AS own
"""
