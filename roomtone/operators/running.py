"""Running totals and exact quantiles for series too large for a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    shiftright,
    struct,
    when,
    zeroifnull,
)

# Each block used for `exact_quantiles` spans 2^20 integers, which bounds the rows a task sorts.
_QUANTILE_BLOCK_BITS = 20


def running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_col: str,
    block: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``cumulative_<name>`` and ``total_<name>`` for each value column, per ``by`` group.

    ``order_col`` must be non-null and unique within a group, and ``block`` must be non-decreasing
    in that order. Blocks are summed in parallel; only the last row of each is used to compute
    the offsets from preceding blocks.
    """
    keys = [*by, "_block"]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = df.withColumn("_block", block).withColumns(
        {f"cumulative_{name}": F.sum(name).over(running_window) for name in value_cols}
    )

    # Spark computes ``df`` once for both sides of the join only if their plans match. Selecting
    # the whole last row keeps their columns the same, and a struct join key adds no null filters.
    join_key = struct(*keys).alias("_key")
    last_rows = partial_sums.groupBy(*keys).agg(
        max_by(struct("*"), order_col).alias("row")
    )
    group_window = Window.partitionBy(*by).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {name: F.sum(f"row.cumulative_{name}") for name in value_cols}
    offsets = last_rows.select(
        join_key,
        struct(
            *[sums[name].over(preceding_window).alias(name) for name in value_cols]
        ).alias("_earlier"),
        *[sums[name].over(full_window).alias(f"total_{name}") for name in value_cols],
    )

    cumulative_cols = {
        f"cumulative_{name}": col(f"cumulative_{name}") + zeroifnull(f"_earlier.{name}")
        for name in value_cols
    }
    added_cols = [*cumulative_cols, *(f"total_{name}" for name in value_cols)]
    joined = partial_sums.select("*", join_key).join(offsets, "_key")
    return joined.withColumns(cumulative_cols).select(*df.columns, *added_cols)


def cumulative_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``rows``, ``cumulative_rows`` and ``total_rows`` per group and integer value.

    Aggregate the result with `exact_quantiles`.
    """
    counts = df.groupBy(*by, value_col).agg(count("*").alias("rows"))
    return running_totals(
        counts, ["rows"], value_col, shiftright(value_col, _QUANTILE_BLOCK_BITS), by
    )


def exact_quantiles(
    value_col: str, probabilities: Mapping[str, Fraction]
) -> list[Column]:
    """Build quantile aggregates over the output of `cumulative_value_counts`.

    Each quantile is the smallest value whose cumulative fraction of rows reaches its probability.
    """

    def quantile(probability: Fraction) -> Column:
        scaled_count = col("cumulative_rows") * probability.denominator
        return F.min(
            when(
                scaled_count >= col("total_rows") * probability.numerator,
                col(value_col),
            )
        )

    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
