"""Merge and upsert operations for stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, struct

from roomtone.operators.joins import prefilter_by_keys
from roomtone.sources.store import LoadId, Table

Reducer = Callable[[DataFrame], DataFrame]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def sum_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns. Null keys are grouped together."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums)


def max_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Take the maximum of each non-key column per key: the latest value of a monotonic counter."""
    maxima = [F.max(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*maxima)


def merge_partitions(
    table: Table, changes: DataFrame, reducer: Reducer, load_id: LoadId | None = None
) -> None:
    """Overwrite the affected partitions with ``reducer`` applied to their rows plus ``changes``."""
    with cached(changes):
        partition_dirs = table.folders(table.partitions_of(changes))
        merged_df = reducer(table.read(partition_dirs).unionByName(changes))
        table.replace(partition_dirs, table.arrange(merged_df), load_id)


def upsert_by_key(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    load_id: LoadId,
    keep: Column | None = None,
) -> None:
    """Upsert ``changes`` by key, rewriting only the affected partitions.

    A change that fails the ``keep`` predicate deletes the existing row and is not inserted.
    """
    with cached(changes):
        partition_dirs = table.folders(table.partitions_of(changes))
        unchanged_df = table.read(partition_dirs).join(changes, list(keys), "left_anti")
        upserts = changes if keep is None else changes.filter(keep)
        table.replace(
            partition_dirs, table.arrange(unchanged_df.unionByName(upserts)), load_id
        )


def upsert(
    table: Table, rows: DataFrame, keys: Sequence[str], mutable: Sequence[str] = ()
) -> None:
    """Upsert rows with unique keys into a partitioned table that is too large to rewrite.

    A key must always map to the same partition, and only its ``mutable`` columns may differ
    between batches. New keys are appended and duplicates of existing rows are skipped. A partition
    is rewritten only if one of its existing rows changes. ``rows`` is read more than once.
    """
    if not table.exists():
        table.append(table.arrange(rows))
        return

    compared_values = struct(table.partition_by, *mutable)
    existing_df = read_candidate_rows(table, rows, keys).select(
        *keys, compared_values.alias("_stored")
    )
    is_new_or_updated = ~col("_stored").eqNullSafe(compared_values)

    def detect_changes(incoming_df: DataFrame) -> DataFrame:
        return incoming_df.join(existing_df, list(keys), "left").filter(
            is_new_or_updated
        )

    # Compare without the payload columns, since most batches are all duplicates or all inserts.
    payload_cols = set(rows.columns) - {*keys, table.partition_by, *mutable}
    with cached(detect_changes(rows.drop(*payload_cols))) as changes:
        counts = count("*"), count("_stored")
        partition_stats = changes.groupBy(table.partition_name()).agg(*counts).collect()
        if not partition_stats:
            return
        updated_partitions = {
            partition for partition, _, update_count in partition_stats if update_count
        }
        if not payload_cols:
            _write_changes(table, changes, keys, updated_partitions)
            return

    if (
        not updated_partitions
        and sum(insert_count for _, insert_count, _ in partition_stats) == rows.count()
    ):
        _write_changes(table, rows, keys, updated_partitions)
    else:
        with cached(detect_changes(rows)) as changes:
            _write_changes(table, changes, keys, updated_partitions)


def _write_changes(
    table: Table, rows: DataFrame, keys: Sequence[str], updated_partitions: set[str]
) -> None:
    """Write ``rows``, replacing existing rows with the same keys in ``updated_partitions``."""
    partition_dirs = table.folders(updated_partitions)
    unchanged_df = table.read(partition_dirs).join(rows, list(keys), "left_anti")
    merged_df = unchanged_df.unionByName(rows.drop("_stored"), allowMissingColumns=True)
    table.replace(partition_dirs, table.arrange(merged_df))


def read_candidate_rows(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read all existing rows whose keys appear in ``rows``, possibly with some false positives.

    Only the partitions and key ranges of ``rows`` are read. Parquet statistics allow most files
    to be skipped when keys increase over time, as offsets do.
    """
    if not table.exists():
        return table.read()
    key_ranges = [array(F.min(key), F.max(key)) for key in keys]
    batch_stats = rows.agg(count("*"), collect_set(table.partition_name()), *key_ranges)
    row_count, partitions, *bounds = batch_stats.first()
    existing_df = table.read(table.folders(set(partitions)))
    for key, (low, high) in zip(keys, bounds, strict=True):
        existing_df = existing_df.filter(col(key).between(low, high))
    return prefilter_by_keys(existing_df, rows, keys, row_count)
