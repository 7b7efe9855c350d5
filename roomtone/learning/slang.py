"""Infer the polarity of out-of-lexicon words from token co-occurrence.

Texts are hash-partitioned into blocks of a target size. Each iteration cogroups a block with the
values of its own tokens, computes partial sums within the block, and aggregates them by token.
Nothing is broadcast, a word in every text costs one row per block, and no word pairs are built.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    split,
    xxhash64,
    zeroifnull,
)

from roomtone.functions.text import distinct_tokens
from roomtone.operators.filters import filter_not_null, remove_stop_words
from roomtone.operators.lexicon import POLARITY, WEIGHT_SCALE
from roomtone.operators.merging import sum_by_key
from roomtone.session import register_module_by_value
from roomtone.sources.scratch import Scratch

register_module_by_value(__name__)

_BLOCK_BYTES = 32 * 2**20
_SUMS_SCHEMA = "token string, texts bigint, total double"


def propagate_polarity(
    messages: DataFrame,
    words: DataFrame,
    stop_words: DataFrame | None = None,
    iterations: int = 5,
    min_texts: int = 5,
) -> DataFrame:
    """Suggest a ``polarity`` for out-of-lexicon tokens in at least ``min_texts`` distinct texts.

    Polarity words keep their lexicon value, and all other tokens start at 0. Each iteration sets
    every text to the mean of its tokens, then every unlabelled token to the mean of its texts.
    """
    if iterations < 1:
        raise ValueError("polarity needs at least one iteration to spread")
    spark = messages.sparkSession
    with Scratch(spark, "polarity") as scratch:
        texts = scratch.save(_build_text_blocks(messages))
        block_tokens = scratch.save(_get_block_tokens(texts, words, stop_words))
        values = block_tokens.withColumn("value", zeroifnull("listed"))
        for _ in range(iterations):
            blocks = texts.groupBy("text_block").cogroup(values.groupBy("block"))
            sums = sum_by_key(
                blocks.applyInArrow(_sum_text_means, _SUMS_SCHEMA), "token"
            )
            means = scratch.save(
                sums.selectExpr("token", "texts", "total / texts AS polarity")
            )
            value = coalesce("listed", "polarity").alias("value")
            values = block_tokens.join(means, "token").select("block", "token", value)

        frequent_tokens = means.filter(col("texts") >= min_texts)
        suggestions = frequent_tokens.join(
            words, col("token") == col("word"), "left_anti"
        )
        return Scratch(spark, "suggestions").save(suggestions)


def _build_text_blocks(messages: DataFrame) -> DataFrame:
    """Return each distinct text's ``text_block`` and its distinct, space-separated ``tokens``."""
    total_bytes = messages.agg(F.sum(octet_length("message"))).first()[0] or 0
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    block_count = max(math.ceil(total_bytes / _BLOCK_BYTES), 2 * parallelism)
    block_id = pmod(xxhash64("message"), lit(block_count))
    texts = filter_not_null(messages, "message").select("message").distinct()
    tokens = array_join(distinct_tokens("message"), " ")
    return texts.select(block_id.alias("text_block"), tokens.alias("tokens"))


def _get_block_tokens(
    texts: DataFrame, words: DataFrame, stop_words: DataFrame | None
) -> DataFrame:
    """Return each distinct ``token`` per ``block``, with any lexicon polarity as ``listed``."""
    block_tokens = texts.filter(col("tokens") != "").select(
        col("text_block").alias("block"), explode(split("tokens", " ")).alias("token")
    )
    seed_polarities = words.filter(col("kind") == POLARITY).select(
        col("word").alias("token"), (col("weight") / WEIGHT_SCALE).alias("listed")
    )
    return remove_stop_words(block_tokens.distinct(), stop_words).join(
        seed_polarities, "token", "left"
    )


def _sum_text_means(texts: pa.Table, values: pa.Table) -> pa.Table:
    """For each token in a block, count the texts containing it and sum their mean values."""
    tokens = pc.split_pattern(texts["tokens"].combine_chunks(), " ")
    match_indices = pc.index_in(tokens.flatten(), values["token"])
    # One element per token occurrence. Stop words have no value, so they are dropped here.
    token_indices = match_indices.drop_null().to_numpy()
    text_indices = (
        pc.list_parent_indices(tokens).filter(match_indices.is_valid()).to_numpy()
    )

    token_values = values["value"].to_numpy()[token_indices]
    text_means = (
        np.bincount(text_indices, token_values)[text_indices]
        / np.bincount(text_indices)[text_indices]
    )
    return (
        values.select(["token"])
        .append_column("texts", [np.bincount(token_indices, minlength=len(values))])
        .append_column(
            "total", [np.bincount(token_indices, text_means, len(values)).astype(float)]
        )
    )
