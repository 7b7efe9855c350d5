"""Compact the small files created by frequent appends to a partitioned table."""

from collections.abc import Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    xxhash64,
)

from roomtone.sources.store import Table

TARGET_FILE_BYTES = 256 * 2**20

# Keep runs of 2^16 consecutive rows together so Parquet page statistics stay selective.
_RUN_BITS = 16


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, partitions_per_commit: int = 31
) -> int:
    """Compact the small files in each partition and return the number of partitions compacted.

    Folders whose average file size is at least half of ``target_bytes`` are neither read nor
    rewritten. New files are committed only after their row counts are validated. Readers see the
    old files until then, and a stream can keep appending throughout.
    """
    candidates = sorted(_find_partitions_to_compact(table, target_bytes).collect())
    for batch in batched(candidates, partitions_per_commit):
        old_folders = [folder for partition in batch for folder in partition.folders]
        staged = table.write_draft(
            _repartition_for_output(table, table.read(old_folders), batch)
        )
        if not _row_counts_match(table, old_folders, staged.folders):
            raise RuntimeError(
                f"compaction would change the row counts of {table.path}"
            )
        table.commit(staged, old_folders)
    return len(candidates)


def _find_partitions_to_compact(table: Table, target_bytes: int) -> DataFrame:
    """Return each ``partition`` whose small-file ``folders`` contain more files than ``needed``."""
    return (
        table.files()
        .groupBy("partition", "folder")
        .agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
        .filter(col("bytes") / col("files") < target_bytes / 2)
        .groupBy("partition")
        .agg(
            collect_list("folder").alias("folders"),
            F.sum("files").alias("files"),
            ceil(F.sum("bytes") / target_bytes).alias("needed"),
        )
        .filter(col("needed") < col("files"))
    )


def _repartition_for_output(
    table: Table, df: DataFrame, partitions: Sequence[Row]
) -> DataFrame:
    """Distribute each table partition's rows evenly, with one task per output file."""
    names = [row.partition for row in partitions]
    file_counts = [row.needed for row in partitions]

    def lookup_by_partition(values: list[int]) -> Column:
        return map_from_arrays(lit(names), lit(values))[table.partition_name()]

    # Hash the row's file position rather than its contents so identical rows do not cause skew.
    position_hash = xxhash64(
        "_metadata.file_path", shiftright("_metadata.row_index", _RUN_BITS)
    )
    task_id = lookup_by_partition([0, *accumulate(file_counts[:-1])]) + pmod(
        position_hash, lookup_by_partition(file_counts)
    )
    assigned = df.withColumn("_task", task_id.cast("int"))
    return assigned.repartitionById(sum(file_counts), "_task").drop("_task")


def _row_counts_match(
    table: Table, old_folders: Sequence[str], new_folders: Sequence[str]
) -> bool:
    removed = table.read(old_folders).select(
        table.partition_by, lit(-1).alias("change")
    )
    added = table.read(new_folders).select(table.partition_by, lit(1).alias("change"))
    count_deltas = (
        removed.union(added)
        .groupBy(table.partition_by)
        .agg(F.sum("change").alias("change"))
    )
    return count_deltas.filter(col("change") != 0).isEmpty()
