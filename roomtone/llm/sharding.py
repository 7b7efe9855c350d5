"""Split documents into equal-sized shards by histogram sort, using only built-in Spark functions.

Based on Kale and Krishnan, "A comparison based parallel sorting algorithm" (1993). Each round
counts the exact bytes and rows below a set of probe keys, and the next refines the ranges where no
probe is close enough to a target boundary. The rounds read only keys and sizes. The documents are
shuffled once, after all boundaries are known.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    get,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from roomtone.llm.columns import temp_column_name
from roomtone.operators.ranges import constant_array, range_index
from roomtone.session import get_shuffle_partitions
from roomtone.sources.scratch import Scratch

TOLERANCE = 0.001
PART_BYTES = 256 << 20

# Probes per round, spread over the unresolved ranges. Each range gets at least four buckets.
_NUM_PROBES = 4096
_MIN_CUTS = 4

_ID_BITS = 24


class _Probe(NamedTuple):
    """Cumulative ``bytes`` and ``rows`` below ``key``, and the max key before the next probe."""

    key: int
    bytes: int
    rows: int
    last_key: int


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one for a separator."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def shuffle_key() -> Column:
    """Build a pseudorandom sort key that keeps identical texts adjacent, with ties broken by id."""
    text_hash = shiftleft(xxhash64("text"), _ID_BITS)
    return text_hash.bitwiseOR(shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS))


def _refine_probes(sizes: DataFrame, ranges: Sequence[_Probe]) -> list[_Probe]:
    """Subdivide the given ascending key ranges into finer probes in a single pass."""
    num_buckets = max(_NUM_PROBES // len(ranges), _MIN_CUTS)
    bucket_widths = [
        (probe.last_key - probe.key) // num_buckets + 1 for probe in ranges
    ]

    def lookup_by_range(values: list[int]) -> Column:
        return get(constant_array(values, "bigint"), col("range"))

    range_col = range_index(col("key"), [probe.key for probe in ranges], "bigint") - 1
    histogram = (
        sizes.withColumn("range", range_col)
        .filter(col("key") <= lookup_by_range([probe.last_key for probe in ranges]))
        .groupBy(
            "range", call_function("div", col("key"), lookup_by_range(bucket_widths))
        )
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    running_totals = [(probe.bytes, probe.rows) for probe in ranges]
    probes = []
    for range_id, _, key, last_key, size, num_rows in sorted(histogram.collect()):
        probes.append(_Probe(key, *running_totals[range_id], last_key))
        running_totals[range_id] = (probes[-1].bytes + size, probes[-1].rows + num_rows)
    return probes


def _find_splitters(
    sizes: DataFrame,
    full_range: _Probe,
    end: _Probe,
    targets: Sequence[tuple[float, float]],
) -> list[_Probe]:
    """Find a probe within tolerance of each (bytes, tolerance) target, or the nearest possible."""
    probes = [full_range, end]
    while True:
        splitters, unresolved = [], set()
        for target, tolerance_bytes in targets:
            upper_index = bisect_right(probes, target, key=lambda probe: probe.bytes)
            low, high = probes[upper_index - 1 : upper_index + 1]
            splitters.append(low if target - low.bytes <= high.bytes - target else high)
            if (
                abs(splitters[-1].bytes - target) > tolerance_bytes
                and low.key < low.last_key
            ):
                unresolved.add(low)
        if not unresolved:
            return splitters
        probes = sorted(
            {*probes} - unresolved | {*_refine_probes(sizes, sorted(unresolved))}
        )


def _find_part_boundaries(
    docs: DataFrame, key: Column, num_shards: int, tolerance: float, part_bytes: int
) -> tuple[list[_Probe], int]:
    """Return the start boundary of each partition and the number of partitions per shard."""
    spark = docs.sparkSession
    with Scratch(spark, "sizes") as scratch:
        sizes, (min_key, max_key, total_bytes, num_rows) = scratch.save_and_measure(
            docs.select(key.alias("key"), document_size().alias("size")),
            struct(F.min("key"), F.max("key"), F.sum("size"), count("*")),
        )
        if not num_rows:
            return [], 1
        parts_per_shard = (
            max(total_bytes // part_bytes, get_shuffle_partitions(spark)) // num_shards
            + 1
        )
        part_size = total_bytes / num_shards / parts_per_shard
        # Only shard boundaries need to be precise; partitions within a shard just add parallelism.
        targets = [
            (
                i * part_size,
                (
                    part_size / 4
                    if i % parts_per_shard
                    else tolerance * total_bytes / num_shards
                ),
            )
            for i in range(num_shards * parts_per_shard)
        ]
        full_range = _Probe(min_key, 0, 0, max_key)
        end = _Probe(max_key + 1, total_bytes, num_rows, max_key + 1)
        starts = _find_splitters(sizes, full_range, end, targets)
    return starts[: bisect_left(starts, end)], parts_per_shard


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = TOLERANCE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (consecutive from 0), ordered by an integer key.

    Each boundary is within ``tolerance`` times the mean shard size of its ideal position, or as
    close as possible without splitting a key. A shard is therefore empty only if key groups are
    too few or too large. With the default `shuffle_key`, identical texts share a shard unless
    balancing requires a split. Rows with the same key, such as duplicate rows, always share a
    shard and get consecutive slots. A null key is treated as 0. Each shard is sorted in partitions
    of about ``part_bytes``, one per task.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = zeroifnull((shuffle_key() if key is None else key).cast("bigint"))
    starts, parts_per_shard = _find_part_boundaries(
        docs, key, num_shards, tolerance, part_bytes
    )
    slot_offsets = [
        start.rows - starts[i - i % parts_per_shard].rows
        for i, start in enumerate(starts)
    ]

    sort_col = temp_column_name()
    part_col = temp_column_name()
    part_id = range_index(col(sort_col), [start.key for start in starts[1:]], "bigint")
    keyed_docs = docs.withColumn(sort_col, key).withColumn(part_col, part_id)
    repartitioned = keyed_docs.repartitionById(max(len(starts), 1), part_col)
    row_index = (
        row_number().over(Window.partitionBy(part_col).orderBy(sort_col, "doc_id")) - 1
    )
    output_columns = {
        "size": document_size(),
        "shard": floor(col(part_col) / parts_per_shard).cast("int"),
        "slot": get(constant_array(slot_offsets, "bigint"), col(part_col)) + row_index,
    }
    return repartitioned.withColumns(output_columns).drop(sort_col, part_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
