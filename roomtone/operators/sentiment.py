"""Lexicon-based sentiment scoring.

Every polarity word in a message is a *hit*. An immediately preceding intensifier scales its
value, which is then clamped to [-1, 1]. A negator before the word, or before its intensifier,
flips the sign and halves the value. The score is the mean over the hits, or 0 if there are none.

Values are fixed-point integers (billionths) until the final division, so a score does not depend
on summation order, and hits that cancel give exactly 0.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from roomtone.functions.bands import SCORE
from roomtone.functions.evaluation import let, evaluate_once
from roomtone.functions.lookup import InlineMap
from roomtone.functions.text import tokens
from roomtone.operators.lexicon import NEGATOR_WEIGHT, WEIGHT_SCALE, Lexicon

VALUE_SCALE = WEIGHT_SCALE**3


def with_score(df: DataFrame, lexicon: Lexicon, output_col: str = SCORE) -> DataFrame:
    """Add the sentiment score of each row's ``message``, or null for a null message."""
    scored = with_sentiment(df, lexicon)
    return scored.withColumn(output_col, col("sentiment.score")).drop("sentiment")


def with_sentiment(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``sentiment``, a struct of the ``tokens``, ``hits`` and ``score`` of each ``message``.

    Uses a single expression with no shuffle or Python UDF, and supports streaming DataFrames.
    """
    return df.withColumn("sentiment", evaluate_once(_inline_sentiment(lexicon.inline)))


def explode_hits(df: DataFrame, roles: DataFrame, key: str) -> DataFrame:
    """Return one row per hit.

    The columns are ``key``, ``position``, ``word``, ``value``, ``intensified`` and ``negated``.
    ``value`` is in units of 1 / `VALUE_SCALE`. Spark broadcasts the lexicon if its files are
    small; otherwise it uses a shuffle join and splits partitions skewed by common words.
    """
    position = col("position")
    tokens_with_context = (
        df.select(key, tokens("message").alias("tokens"))
        .select(key, "tokens", posexplode_outer("tokens").alias("position", "word"))
        .withColumn("word_before", get("tokens", position - 1))
        .withColumn("word_two_before", get("tokens", position - 2))
        .drop("tokens")
    )
    has_polarity = isnotnull("role.polarity")
    modifiers = roles.filter(~has_polarity)
    hits = (
        tokens_with_context.join(roles.filter(has_polarity), "word")
        .join(modifiers.toDF("word_before", "before"), "word_before", "left")
        .join(
            modifiers.toDF("word_two_before", "two_before"), "word_two_before", "left"
        )
    )
    role = col("role")
    prev_role = col("before")
    prev2_role = col("two_before")
    return hits.select(
        key,
        "position",
        "word",
        _hit_value(role, prev_role, prev2_role).alias("value"),
        prev_role["factor"].isNotNull().alias("intensified"),
        _is_negated(prev_role, prev2_role).alias("negated"),
    )


def _is_negated(prev_role: Column, prev2_role: Column) -> Column:
    has_negated_intensifier = (
        prev_role["factor"].isNotNull() & prev2_role["negates"].isNotNull()
    )
    return prev_role["negates"].isNotNull() | has_negated_intensifier


def _hit_value(role: Column, prev_role: Column, prev2_role: Column) -> Column:
    scaled = role["polarity"] * coalesce(prev_role["factor"], lit(WEIGHT_SCALE))
    clamped = greatest(
        lit(-WEIGHT_SCALE * WEIGHT_SCALE),
        least(lit(WEIGHT_SCALE * WEIGHT_SCALE), scaled),
    )
    return clamped * when(_is_negated(prev_role, prev2_role), NEGATOR_WEIGHT).otherwise(
        WEIGHT_SCALE
    )


def _build_sentiment_struct(
    token_count: Column, hit_count: Column, total: Column
) -> Column:
    score = when(hit_count > 0, total / (hit_count * float(VALUE_SCALE))).otherwise(0.0)
    return struct(
        token_count.cast("bigint").alias("tokens"),
        hit_count.cast("bigint").alias("hits"),
        score.cast("float").alias("score"),
    )


# Cached to avoid rebuilding the expression for every micro-batch.
@lru_cache(maxsize=4)
def _inline_sentiment(words: InlineMap) -> Column:
    def compute_sentiment(roles: Column) -> Column:
        def score_token(role: Column, index: Column) -> Column:
            value = _hit_value(role, get(roles, index - 1), get(roles, index - 2))
            return when(role["polarity"].isNotNull(), value)

        def aggregate_hits(values: Column) -> Column:
            total = aggregate(
                values, lit(0).cast("bigint"), lambda acc, value: acc + value
            )
            return _build_sentiment_struct(size(roles), size(values), total)

        return let(F.filter(transform(roles, score_token), isnotnull), aggregate_hits)

    roles = transform(tokens("message"), words.get)
    return when(isnotnull("message"), let(roles, compute_sentiment))
