"""Join strategies for skewed keys and for inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 100_000

# The hot key list is broadcast at 16 bytes per key. A key beyond this limit holds less than
# 1 / _MAX_HOT_KEYS of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000

# Maximum batch size, in rows, for which keys are broadcast as 8-byte hashes.
MAX_PREFILTER_ROWS = 2_000_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join ``df`` to ``lookup``, salting hot keys to reduce skew.

    ``lookup`` must have one row per key, with the key's row count in the column named by ``size``.
    A hot key's rows are distributed across salts by a hash of the ``spread_by`` column, and its
    lookup row is replicated for each salt.
    """
    key_hash = xxhash64(*keys).alias("_route")
    salt_count = least(ceil(F.sum(size) / rows_per_salt), lit(_MAX_SALTS)).alias(
        "_salts"
    )
    skewed_keys = (
        lookup.filter(col(size) > rows_per_salt).groupBy(key_hash).agg(salt_count)
    )
    hot_keys = broadcast(
        skewed_keys.orderBy(desc("_salts"), "_route").limit(_MAX_HOT_KEYS)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.select("*", key_hash)
            .join(hot_keys, "_route", "left")
            .fillna({"_salts": 1})
        )

    row_salt = pmod(xxhash64(spread_by), "_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted_df = with_salt_count(df).select(*df.columns, row_salt.alias("_salt"))
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")


def adaptive_skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) broadcasts a side that turns out to be small, and otherwise
    splits skewed partitions across tasks. Splitting requires both sides to come directly from a
    shuffle, which is not the case for a lookup just aggregated on the same keys. Adding a
    redundant join key forces a new shuffle on both sides.
    """
    key_hash = xxhash64(*keys)
    hashed_df = df.withColumn("_route", key_hash)
    hashed_lookup = lookup.withColumn("_route", key_hash)
    return hashed_df.join(hashed_lookup, [*keys, "_route"], how).drop("_route")


def prefilter_by_keys(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], batch_rows: int
) -> DataFrame:
    """Prefilter ``existing_df`` with a broadcast semi join on the key hashes of ``batch_df``.

    This needs no shuffle, though hash collisions may let a few unmatched rows through. A later
    join of the two then shuffles about as many rows as the batch has, rather than the full
    history. If the batch is too large to broadcast, ``existing_df`` is returned unfiltered.
    """
    if batch_rows > MAX_PREFILTER_ROWS:
        return existing_df
    key_hashes = broadcast(batch_df.select(xxhash64(*keys).alias("_hash")))
    return existing_df.join(key_hashes, xxhash64(*keys) == col("_hash"), "left_semi")
