"""Validation and application of manual lexicon edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, trim, when

from roomtone.functions.text import is_token
from roomtone.operators.lexicon import (
    INTENSIFIER,
    KINDS,
    NEGATOR_WEIGHT,
    POLARITY,
    WEIGHT_SCALE,
)

VALID = "ok"


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))


def validate_edits(edits: DataFrame) -> DataFrame:
    """Add each edit's ``clean_word`` and a ``status``: its first validation error, or ``ok``."""
    edit_type = col("edit_type")
    kind = col("kind")
    weight = col("weight")
    is_valid_weight = (
        when(kind == POLARITY, weight.between(-WEIGHT_SCALE, WEIGHT_SCALE))
        .when(kind == INTENSIFIER, weight > 0)
        .otherwise(weight == NEGATOR_WEIGHT)
    )
    status = (
        when(_is_false_or_null(edit_type.isin("put", "drop")), "bad_type")
        .when(_is_false_or_null(is_token("clean_word")), "bad_word")
        .when(edit_type == "drop", VALID)
        .when(_is_false_or_null(kind.isin(*KINDS)), "bad_kind")
        .when(_is_false_or_null(is_valid_weight), "bad_weight")
        .otherwise(VALID)
    )
    return edits.withColumn("clean_word", trim(lower("word"))).withColumn(
        "status", status
    )


def apply_edits(words: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each word's latest valid edit to the lexicon, recording the ``edit_id`` of upserts."""
    latest_edits = (
        validate_edits(edits)
        .filter(col("status") == VALID)
        .groupBy(col("clean_word").alias("word"))
        .agg(
            F.max(struct("edited_at", "edit_id", "edit_type", "kind", "weight")).alias(
                "edit"
            )
        )
    )
    upserts = latest_edits.filter(col("edit.edit_type") == "put")
    unchanged = words.select("word", "kind", "weight").join(
        latest_edits, "word", "left_anti"
    )
    return unchanged.unionByName(
        upserts.select("word", "edit.kind", "edit.weight", "edit.edit_id"),
        allowMissingColumns=True,
    )
