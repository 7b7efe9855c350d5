"""Maintenance and evaluation of the sentiment lexicon."""

from pyspark.sql import DataFrame, SparkSession

from roomtone.jobs.word_list import publish_word_list
from roomtone.operators.lexicon import Lexicon
from roomtone.operators.word_edits import apply_edits, validate_edits
from roomtone.plans import sql
from roomtone.reports import word_list
from roomtone.sources import schemas
from roomtone.sources.scratch import new_scratch_path
from roomtone.sources.tables import read_index, read_table

_CHECKED_EDITS = r"""(
    SELECT *, trim(lower(word), ' ') AS clean_word, CASE
        WHEN (edit_type IN ('put', 'drop')) IS NOT TRUE THEN 'bad_type'
        WHEN regexp_full_match(clean_word, '[\p{L}'']+') IS NOT TRUE THEN 'bad_word'
        WHEN edit_type = 'drop' THEN 'ok'
        WHEN (kind IN ('polarity', 'intensifier', 'negator')) IS NOT TRUE THEN 'bad_kind'
        WHEN kind = 'polarity' AND weight BETWEEN -1000 AND 1000 THEN 'ok'
        WHEN kind = 'intensifier' AND weight > 0 THEN 'ok'
        WHEN kind = 'negator' AND weight = -500 THEN 'ok'
        ELSE 'bad_weight' END AS status
    FROM word_edits)"""


def validate_word_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proposed edit's normalized word and first validation error, if any."""
    edits = validate_edits(read_table(spark, data_dir, "word_edits"))
    return edits.select("edit_id", "clean_word", "status")


VALIDATE_WORD_EDITS_SQL = f"SELECT edit_id, clean_word, status FROM {_CHECKED_EDITS}"


def merge_word_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lexicon with the valid edits applied and return the new version."""
    words, edits = (
        read_table(spark, data_dir, name) for name in ("mood_words", "word_edits")
    )
    version_dir = publish_word_list(words, edits, new_scratch_path(spark, "word-list"))
    return spark.read.schema(f"{schemas.MOOD_WORDS}, edit_id bigint").parquet(
        f"{version_dir}/words"
    )


MERGE_WORD_EDITS_SQL = f"""
WITH last_edits AS (
    FROM {_CHECKED_EDITS} WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY clean_word ORDER BY edited_at DESC, edit_id DESC) = 1)
SELECT clean_word AS word, kind, weight, edit_id FROM last_edits WHERE edit_type = 'put'
UNION ALL
SELECT word, kind, weight, NULL FROM mood_words
WHERE word NOT IN (SELECT clean_word FROM last_edits)
"""


def word_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that the proposed edits would move between sentiment bands."""
    words, edits = (
        read_table(spark, data_dir, name) for name in ("mood_words", "word_edits")
    )
    posts = read_table(spark, data_dir, "chat_posts")
    return word_list.change_impact(
        posts, Lexicon(words), Lexicon(apply_edits(words, edits))
    )


WORD_EDIT_IMPACT_SQL = f"""
SELECT {sql.label('was.sentiment_score')} AS old_label,
    {sql.label('will.sentiment_score')} AS new_label, count(*) AS messages,
    count(*) FILTER (was.sentiment_score <> will.sentiment_score) AS rescored
FROM {sql.scored(sql.DISTINCT_POSTS)} AS was
JOIN {sql.scored(sql.DISTINCT_POSTS, f'({MERGE_WORD_EDITS_SQL})')} AS will USING (msg_id)
WHERE was.message IS NOT NULL GROUP BY ALL
"""


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon scores with the scores stored in the index, by sentiment band."""
    lexicon = Lexicon(read_table(spark, data_dir, "mood_words"))
    return word_list.scorer_agreement(read_index(spark, data_dir), lexicon)


_STORED = f"""(
    SELECT message, sentiment_score::DOUBLE AS stored
    FROM indexed_messages WHERE message IS NOT NULL AND {sql.SCORED})"""

SCORER_AGREEMENT_SQL = f"""
SELECT *, messages / sum(messages) OVER (PARTITION BY stored_label) AS share
FROM (
    SELECT {sql.label('stored')} AS stored_label, {sql.label()} AS list_label, count(*) AS messages,
        avg(abs(sentiment_score - stored)) AS mean_gap
    FROM {sql.scored(_STORED)} GROUP BY ALL)
"""


def mood_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched, intensified and negated counts and the total value per polarity word."""
    posts, words = (
        read_table(spark, data_dir, name) for name in ("chat_posts", "mood_words")
    )
    return word_list.word_usage(posts, words)


MOOD_WORD_USAGE_SQL = f"""
SELECT word, count(value) AS hits, count(*) FILTER (intensified) AS intensified,
    count(*) FILTER (negated) AS negated, coalesce(sum(value), 0) / 1e9 AS total_value
FROM mood_words
LEFT JOIN (FROM {sql.DISTINCT_POSTS} JOIN {sql.hits('chat_posts')} USING (message)) USING (word)
WHERE kind = 'polarity' GROUP BY word
"""


def neutral_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's lexicon coverage and its zero-score post counts by cause."""
    posts, words = (
        read_table(spark, data_dir, name) for name in ("chat_posts", "mood_words")
    )
    return word_list.neutral_breakdown(posts, Lexicon(words))


NEUTRAL_BREAKDOWN_SQL = f"""
SELECT channel, count(*) FILTER (tokens = 0) AS no_tokens,
    count(*) FILTER (tokens > 0 AND hits = 0) AS no_hits,
    count(*) FILTER (hits > 0 AND sentiment_score = 0) AS balanced,
    count(*) FILTER (sentiment_score <> 0) AS polar, sum(hits) / nullif(sum(tokens), 0) AS coverage
FROM (SELECT *, len({sql.TOKENS}) AS tokens FROM {sql.scored(sql.DISTINCT_POSTS)})
WHERE message IS NOT NULL GROUP BY channel
"""
