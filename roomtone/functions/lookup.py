"""Key-value lookups in a small table without a join."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    from_json,
    lit,
    pmod,
    to_json,
    try_element_at,
)
from pyspark.sql.types import ArrayType, MapType

# Maximum number of entries to inline in the query plan, at about 40 bytes each.
MAX_INLINE_ENTRIES = 250_000


class TooLargeToInlineError(ValueError):
    """Raised when a table has too many rows to inline in the query plan."""


class InlineMap:
    """A lookup table with unique string keys, embedded in the query plan as a literal.

    Unlike a join, a lookup works inside array lambdas and on streams, so a message's tokens need
    not be exploded and regrouped. Spark scans map literals linearly, so the keys are hashed into
    an array of small maps to make lookup cost independent of table size.
    """

    def __init__(self, buckets: Column, bucket_count: int):
        self._buckets = buckets
        self._bucket_count = bucket_count

    @classmethod
    def of(cls, df: DataFrame, max_entries: int = MAX_INLINE_ENTRIES) -> Self:
        """Build a map from a (key, value) DataFrame, reading at most ``max_entries`` + 1 rows."""
        key_field, value_field = df.schema
        entry_json = to_json(create_map(key_field.name, value_field.name))
        entries = df.select(F.hash(key_field.name), entry_json).take(max_entries + 1)
        if len(entries) > max_entries:
            raise TooLargeToInlineError(f"the table has over {max_entries} entries")

        buckets: list[list[str]] = [[] for _ in range(len(entries) + 1)]
        for key_hash, entry in entries:
            buckets[key_hash % len(buckets)].append(
                entry.removeprefix("{").removesuffix("}")
            )
        buckets_json = (
            "[" + ",".join("{" + ",".join(bucket) + "}" for bucket in buckets) + "]"
        )
        schema = ArrayType(MapType(key_field.dataType, value_field.dataType))
        return cls(from_json(lit(buckets_json), schema), len(buckets))

    def get(self, key: Column) -> Column:
        """Return the value for a key, or null if the key is missing."""
        bucket = F.get(self._buckets, pmod(F.hash(key), lit(self._bucket_count)))
        return try_element_at(bucket, key)
