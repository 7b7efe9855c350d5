"""Top-k rankings. Each task keeps only its local top k rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the top ``k`` rows by a total order, with a 1-based ``rank`` as the first column."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, *order: Column | str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with ``rank`` after the grouping columns.

    Spark applies the group limit on the map side for ``k`` up to 1000.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        col("rank") <= k
    )
