"""Row filters that support predicate pushdown."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lower

from roomtone.functions.times import timestamp_literal, utc_day


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this pushes down to Parquet."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def between(
    messages: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter messages to ``start <= ts < end``. None leaves that side unbounded.

    If the table is partitioned by ``day``, partitions outside the range are pruned.
    """
    if start is not None:
        messages = messages.filter(col("ts") >= timestamp_literal(start))
        if "day" in messages.columns:
            messages = messages.filter(col("day") >= utc_day(timestamp_literal(start)))
    if end is not None:
        messages = messages.filter(col("ts") < timestamp_literal(end))
        if "day" in messages.columns:
            messages = messages.filter(
                col("day") <= utc_day(timestamp_literal(end - timedelta.resolution))
            )
    return messages


def remove_stop_words(df: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Drop rows whose ``token`` is a stop word. Stop words are lowercased before matching."""
    if stop_words is None:
        return df
    normalized_stop_words = stop_words.select(lower("word").alias("stop_word"))
    return df.join(normalized_stop_words, col("token") == col("stop_word"), "left_anti")
