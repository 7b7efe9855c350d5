"""Remove duplicate index entries caused by replays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct, when

from roomtone.operators.joins import salted_join, prefilter_by_keys
from roomtone.sources.store import Table

_DEDUP_KEYS = ("ts", "username", "message", "channel")


def deduplicate_entries(
    entries: DataFrame, output_table: Table, audit_table: Table
) -> None:
    """Write each message's first entry to ``output_table`` and log duplicates in ``audit_table``.

    Duplicates share a non-null timestamp and the same username, text and channel. ``output_table``
    has all input columns plus ``copies``, the number of entries each row represents.
    ``audit_table`` maps each removed ``entry_id`` to its ``kept_entry_id``. Duplicates are
    aggregated map-side, regardless of group size.
    """
    value_columns = [
        name
        for name in entries.columns
        if name not in (*_DEDUP_KEYS, "entry_id", "copies")
    ]
    # Entries without a timestamp are never duplicates, so group each one by its own ID.
    null_ts_key = when(isnull("ts"), col("entry_id"))
    deduplicated = entries.groupBy(*_DEDUP_KEYS, null_ts_key).agg(
        F.min("entry_id").alias("entry_id"),
        *[min_by(name, "entry_id").alias(name) for name in value_columns],
        count("*").alias("copies"),
    )
    output_table.overwrite(
        deduplicated.select(*entries.drop("copies").columns, "copies")
    )

    # Key columns may be null, so join on a struct, which compares its fields null-safely.
    dedup_key = struct(*_DEDUP_KEYS).alias("identity")
    originals = (
        output_table.read()
        .filter(col("copies") > 1)
        .select(col("entry_id").alias("kept_entry_id"), "copies", dedup_key)
    )
    join_keys = ["identity"]
    candidates = prefilter_by_keys(
        entries.select("entry_id", dedup_key), originals, join_keys, originals.count()
    )
    matched = salted_join(
        candidates, originals, join_keys, size="copies", spread_by="entry_id"
    )
    duplicates = matched.filter(col("entry_id") != col("kept_entry_id"))
    audit_table.overwrite(duplicates.select("entry_id", "kept_entry_id"))
