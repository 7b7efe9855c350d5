"""Deterministic range partitioning with bounds computed before the shuffle.

Spark's built-in range partitioning resamples on every run and does not expose its bounds. Here the
range index is a regular column, so downstream steps can group by it reproducibly.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, get, lit, pmod, when, xxhash64

_SAMPLE_HASH_BUCKETS = 1 << 52
_SAMPLES_PER_RANGE = 20


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def range_index(key: Column, bounds: Sequence, element_type: str) -> Column:
    """Return the number of ascending ``bounds`` at or below ``key``, using binary search."""
    bounds_array = constant_array(bounds, element_type)
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(constant_array(steps, "int"), lit(0), advance)


def draw(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_SAMPLE_HASH_BUCKETS)) / _SAMPLE_HASH_BUCKETS


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int, hash_cols: Sequence[str]
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` rows by hash, independent of partitioning."""
    fraction = (1.1 * max_rows + 50) / max(total_rows, 1)
    return (
        df.filter(draw(*hash_cols) < fraction).orderBy(draw(*hash_cols)).limit(max_rows)
    )


def range_bounds(df: DataFrame, key: Column, max_ranges: int) -> list:
    """Return ascending key bounds that split ``df`` into at most ``max_ranges`` balanced ranges."""
    keys = df.select(key.alias("key"))
    sample = bounded_sample(
        keys, max_ranges * _SAMPLES_PER_RANGE, keys.count(), ["key"]
    )
    values = sorted({row.key for row in sample.collect()})
    step = max(-(-len(values) // max_ranges), 1)
    return values[step::step]
