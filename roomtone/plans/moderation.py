"""Evaluation of sentiment scores against moderator labels."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.plans import sql
from roomtone.reports import moderation
from roomtone.sources.tables import read_index, read_table

_JUDGED = """(
    FROM indexed_messages JOIN (
        SELECT entry_id, count(*) FILTER (toxic = 1) - count(*) FILTER (toxic = 0) AS margin
        FROM message_reviews GROUP BY entry_id) USING (entry_id))"""


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize majority-vote moderator labels for each sentiment band."""
    reviews = read_table(spark, data_dir, "message_reviews")
    return moderation.review_agreement(read_index(spark, data_dir), reviews)


REVIEW_AGREEMENT_SQL = f"""
SELECT {sql.label()} AS label, count(*) FILTER (margin > 0) AS abusive,
    count(*) FILTER (margin < 0) AS fine, count(*) FILTER (margin = 0) AS undecided,
    abusive / nullif(abusive + fine, 0) AS abusive_share
FROM {_JUDGED} GROUP BY label
"""


def moderator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inter-rater agreement among moderators, an upper bound on scorer performance."""
    return moderation.moderator_agreement(
        read_table(spark, data_dir, "message_reviews")
    )


MODERATOR_AGREEMENT_SQL = """
WITH votes AS (
    SELECT entry_id, reviewer AS moderator, sum(2 * toxic - 1) AS margin
    FROM message_reviews WHERE toxic IN (0, 1) GROUP BY ALL),
judged AS (
    SELECT *, (
        SELECT nullif(sum(margin), 0) FROM votes
        WHERE entry_id = own.entry_id AND moderator IS DISTINCT FROM own.moderator) AS rest
    FROM votes AS own WHERE moderator IS NOT NULL AND margin <> 0)
SELECT moderator, count(*) AS judged, avg((margin > 0)::INT) AS abusive_share,
    count(rest) AS compared, avg((margin * rest > 0)::INT) AS agreement
FROM judged GROUP BY moderator
"""


def toxic_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against moderator labels at every toxicity threshold."""
    reviews = read_table(spark, data_dir, "message_reviews")
    return moderation.threshold_curve(read_index(spark, data_dir), reviews)


TOXIC_THRESHOLD_CURVE_SQL = f"""
SELECT DISTINCT if(sentiment_score = 0, 0, sentiment_score) AS threshold,
    count(*) OVER (ORDER BY sentiment_score) AS flagged,
    count(*) FILTER (margin > 0) OVER (ORDER BY sentiment_score) AS caught,
    caught / flagged AS "precision",
    caught / nullif(count(*) FILTER (margin > 0) OVER (), 0) AS recall
FROM {_JUDGED} WHERE margin <> 0 AND {sql.SCORED}
"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 unreviewed messages per sentiment band for moderators to spot-check."""
    reviews = read_table(spark, data_dir, "message_reviews")
    return moderation.review_sample(read_index(spark, data_dir), reviews)
