"""Ordered processing of each key's rows without shuffling them all to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, struct, unix_micros

from roomtone.operators.ranges import range_bounds, range_index
from roomtone.session import get_shuffle_partitions


def with_blocks(
    df: DataFrame, time_col: str, tiebreak_col: str, num_blocks: int | None = None
) -> DataFrame:
    """Add a ``block`` index that range-partitions rows evenly by time and tiebreaker.

    ``num_blocks`` defaults to the number of shuffle partitions. This spreads a hot key across
    the cluster, even when many rows share one timestamp.
    """
    sort_key = struct(
        unix_micros(time_col).alias("time"), col(tiebreak_col).cast("long").alias("id")
    )
    bounds = range_bounds(
        df, sort_key, num_blocks or get_shuffle_partitions(df.sparkSession)
    )
    block = range_index(
        sort_key, [bound.asDict() for bound in bounds], "struct<time: long, id: long>"
    )
    return df.withColumn("block", block)


def pair_consecutive_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str
) -> DataFrame:
    """Pair each key's consecutive rows from `with_blocks` as ``previous`` and ``next`` structs.

    Pairs within a block come from a window over that block. Pairs across block boundaries need
    only each block's first and last row.
    """
    other_cols = [
        name
        for name in df.columns
        if name not in (*keys, "block", time_col, tiebreak_col)
    ]
    row = struct(time_col, tiebreak_col, *other_cols)
    df = df.repartition(*keys, "block")

    block_window = Window.partitionBy(*keys, "block").orderBy(time_col, tiebreak_col)
    within_block_pairs = df.select(
        *keys, lag(row).over(block_window).alias("previous"), row.alias("next")
    )

    key_window = Window.partitionBy(*keys).orderBy("block")
    boundary_rows = df.groupBy(*keys, "block").agg(
        F.min(row).alias("next"), F.max(row).alias("last")
    )
    cross_block_pairs = boundary_rows.select(
        *keys, lag("last").over(key_window).alias("previous"), "next"
    )

    return within_block_pairs.unionByName(cross_block_pairs).filter(
        isnotnull("previous")
    )
