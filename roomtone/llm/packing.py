"""Pack documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). Only the
length histogram, with one entry per possible length, is collected to the driver. Packing it yields
*patterns*: lists of lengths, each with the number of sequences that use it. The n-th piece of a
given length is then assigned to the n-th slot of that length in the patterns.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    get,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    xxhash64,
)

from roomtone.llm.columns import (
    get_bytes_and_offsets,
    from_bytes,
    chunk_by_bytes,
    to_valid_text,
)
from roomtone.llm.tokens import ID_TYPE, CHUNK_BYTES, Encoder, pack_ids
from roomtone.operators.ranges import constant_array
from roomtone.session import get_shuffle_partitions
from roomtone.sources.scratch import Scratch

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)

# Approximate limit on the number of same-length pieces ranked by a single task.
_MAX_RANK_BUCKET_ROWS = 1_000_000


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split into pieces that fit a sequence.

    Returns only ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian
    uint32). Only documents longer than ``capacity`` are split. Null or empty text yields a single
    piece containing just ``eos_id``. Duplicate rows are tokenized separately.
    """

    def tokenize_chunk(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        encoded = encoder.encode(texts)
        id_bytes, id_offsets = get_bytes_and_offsets(encoded.ids)
        text_offsets = id_offsets[encoded.text_bounds] // ID_TYPE.itemsize
        ids = np.insert(id_bytes.view(ID_TYPE), text_offsets[1:], eos_id)

        doc_lengths = np.diff(text_offsets) + 1
        doc_idx = np.repeat(np.arange(len(doc_lengths)), -(-doc_lengths // capacity))
        starts = (
            np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
        ) * capacity
        lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
        piece_offsets = (
            np.cumulative_sum(lengths, include_initial=True) * ID_TYPE.itemsize
        )
        pieces = from_bytes(ids.view(np.uint8), piece_offsets).cast(pa.binary())
        columns = [doc_ids.take(doc_idx), starts, lengths, doc_lengths[doc_idx], pieces]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], CHUNK_BYTES):
                yield tokenize_chunk(*batch[chunk].columns)

    texts = docs.select(col("doc_id").cast("bigint"), to_valid_text().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


class Pattern(NamedTuple):
    """Layout of ``(length, repeats)`` runs shared by ``sequences`` sequences of ``used`` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> "Pattern":
        """Return a pattern for ``num_sequences`` sequences with a piece of ``length`` appended."""
        *prefix, (last, repeats) = self.runs
        runs = (
            (*prefix, (last, repeats + 1))
            if last == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, num_sequences)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Compute packing patterns that exactly cover a histogram of piece lengths.

    Pieces are placed longest first, each into the least-filled sequences. If a piece fits none,
    new sequences are opened and filled with as many pieces of that length as fit. Each length adds
    at most three patterns, so the pattern count is bounded regardless of corpus size.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    patterns: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, assigned))
            if assigned < shortest.sequences:
                heapq.heappush(
                    patterns, shortest._replace(sequences=shortest.sequences - assigned)
                )
            remaining -= assigned
        while remaining:
            repeats = min(capacity // length, remaining)
            num_sequences, remaining = divmod(remaining, repeats)
            heapq.heappush(
                patterns, Pattern(length * repeats, ((length, repeats),), num_sequences)
            )
    return sorted(patterns, reverse=True)


def _places(patterns: list[Pattern]) -> Iterator[dict[str, int]]:
    """Yield a placement for each run of each pattern, with its range of piece ranks."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.sequences
            placement = (
                length,
                first_rank,
                next_rank[length],
                repeats,
                sequence_id,
                offset,
            )
            yield dict(zip(_PLACEMENT_COLUMNS, placement, strict=True))
            offset += length * repeats
        sequence_id += pattern.sequences


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Rank each ``piece`` within its ``length``, salting frequent lengths to avoid skew."""
    num_partitions = get_shuffle_partitions(pieces.sparkSession)
    target_rows = (
        min(sum(histogram.values()) // num_partitions, _MAX_RANK_BUCKET_ROWS) + 1
    )
    target_tokens = (
        sum(length * count for length, count in histogram.items()) // num_partitions + 1
    )
    counts = [histogram.get(length, 0) for length in range(capacity + 1)]
    bucket_counts = [
        max(n // target_rows, n * length // target_tokens) + 1
        for length, n in enumerate(counts)
    ]
    num_buckets = get(
        constant_array(bucket_counts, "bigint"), col("length").cast("int")
    )
    salt = pmod(xxhash64("doc_id", "start"), num_buckets).alias("lot")
    salted = pieces.select("length", salt, struct("*").alias("piece"))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    sizes = salted.groupBy("length", "lot").count()
    offsets = sizes.select(
        "length", "lot", (running_total - col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "piece.doc_id", "piece.start"
    )
    rank = col("earlier") + row_number().over(bucket_window) - 1
    return salted.join(offsets, ["length", "lot"]).select(
        "length", "piece", rank.alias("rank")
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``start``, ``length``).

    Sequences are numbered from 0, hold at most ``capacity`` tokens, and have no gaps. The order of
    equal-length pieces is determined by ``doc_id`` and ``start``, and duplicate rows are placed
    separately. Other columns pass through a single shuffle.
    """
    spark = pieces.sparkSession
    pieces = Scratch(spark, "pieces").save(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    placements = pa.Table.from_pylist(
        list(_places(shortest_pack_first(histogram, capacity))),
        pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64())),
    )

    # The broadcast is bounded: at most 3 * capacity patterns of under sqrt(2 * capacity) runs each.
    ranked = _rank_within_length(pieces, histogram, capacity)
    joined = ranked.join(broadcast(spark.createDataFrame(placements)), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS `offset`",
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Build one row per ``sequence_id`` with padded ``ids``, ``doc_ids`` and piece ``lengths``.

    Trainers need the lengths to mask attention across document boundaries.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    grouped = placed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        rpad(ids, capacity * ID_TYPE.itemsize, lit(pack_ids([pad_id]))).alias("ids"),
    )
