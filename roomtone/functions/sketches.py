"""Approximate distinct counts in bounded memory, using Spark's HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    when,
    xxhash64,
)

# 2^14 registers: at most about 16 KB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(col_name: str) -> Column:
    """Aggregate the non-null values of a column into a sketch that can be stored and merged.

    The values are hashed first because the sketch would ignore an empty string.
    """
    return hll_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), _LOG_REGISTERS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch uses a running estimate that depends on input order. Merging the sketch
    with itself forces a register-based estimate, which is order-independent.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
