"""Detect benchmark contamination in training documents.

Both sides are winnowed and joined on their fingerprints, and each match is extended word by word
in both directions. Winnowing guarantees a match in every shared window and the extension compares
the actual words, so the result is exact. A bounded-size Bloom filter drops nearly all non-matching
corpus fingerprints before the join; the benchmark itself can be any size.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from roomtone.llm.columns import (
    to_utf8_bytes,
    document_key,
    make_chunked_udf,
    temp_column_name,
)
from roomtone.llm.winnowing import Words
from roomtone.sources.scratch import Scratch

WINDOW = 10

_FINGERPRINTS_SCHEMA = """struct<n_words: bigint, prints: array<struct<
    span: int, fingerprint: bigint, first: bigint, last: bigint,
    gram: binary, before: array<binary>, after: array<binary>>>>"""

# Texts are winnowed in chunks of about this size, which still fits in the CPU cache.
_CHUNK_BYTES = 1 << 18

# The Bloom filter has 2^16 to 2^22 cells of 64 bits (at most 32 MB). A fingerprint's low bits
# select the cell, and its six bits at each of these offsets select a bit within that cell.
_BLOOM_CELL_BITS = (16, 22)
_BLOOM_OFFSETS = (32, 38, 44, 50)

# Maps (span, fingerprint hashes, word counts of their texts) to a mask of fingerprints to keep.
_Selector = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def _compute_fingerprints(spans: Sequence[int], selector: _Selector) -> Column:
    """Compute a text's word count and its selected fingerprints, each with its context."""

    def winnow(texts: pa.Array) -> Iterator[tuple]:
        words = Words(texts.to_pylist())
        fingerprints: list[list[dict]] = [[] for _ in words.counts]
        for span in spans:
            word_indices, hashes = words.winnow(span)
            text_indices = words.owners(word_indices)
            for i in np.flatnonzero(selector(span, hashes, words.counts[text_indices])):
                context = words.context(word_indices[i], text_indices[i], span)
                fingerprints[text_indices[i]].append(
                    {"span": span, "fingerprint": hashes[i], **context}
                )
        return zip(words.counts.tolist(), fingerprints, strict=True)

    return make_chunked_udf(winnow, _FINGERPRINTS_SCHEMA, _CHUNK_BYTES)(to_utf8_bytes())


def _build_bloom_filter(fingerprints_df: DataFrame, count: int) -> _Selector:
    """Build and broadcast a Bloom filter of ``count`` fingerprints; return its membership test."""
    cells = np.zeros(1 << int(np.clip(count.bit_length(), *_BLOOM_CELL_BITS)), np.int64)
    cell_mask = len(cells) - 1
    bits_sql = " | ".join(
        f"(1L << int((fingerprint >> {offset}) & 63))" for offset in _BLOOM_OFFSETS
    )
    cell = col("fingerprint").bitwiseAND(cell_mask).alias("cell")
    nonzero_cells = (
        fingerprints_df.groupBy(cell)
        .agg(bit_or(expr(bits_sql)).alias("bits"))
        .toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_cells = fingerprints_df.sparkSession.sparkContext.broadcast(cells)

    def might_contain(
        _span: int, hashes: np.ndarray, _word_counts: np.ndarray
    ) -> np.ndarray:
        bit_masks = np.bitwise_or.reduce(
            [1 << (hashes >> offset & 63) for offset in _BLOOM_OFFSETS]
        )
        return broadcast_cells.value[hashes & cell_mask] & bit_masks == bit_masks

    return might_contain


def _count_matching_words(side: str) -> Column:
    """Count the consecutive words a document and an item share on one side of a matched n-gram."""
    matches = zip_with(
        f"doc.{side}", f"item.{side}", lambda left, right: left.eqNullSafe(right)
    )
    return array_position(array_append(matches, False), False) - 1


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for all documents, and ``hit`` word indices and ``items`` for matches."""
    scratch = Scratch(docs.sparkSession, "overlaps")

    def is_item_span(
        span: int, _hashes: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        return np.minimum(word_counts, window) == span

    item_fingerprints = _compute_fingerprints(range(1, window + 1), is_item_span)[
        "prints"
    ]
    items_df, (count, spans) = scratch.save_and_measure(
        benchmark.select("item_id", inline(item_fingerprints))
        .drop("first", "last")
        .distinct(),
        struct(F.count("*"), collect_set("span")),
    )
    doc_fingerprints = _compute_fingerprints(
        spans, _build_bloom_filter(items_df, count)
    )
    scanned_df = docs.select(
        document_key().alias("key"), doc_fingerprints.alias("scan")
    )
    scanned_df = scratch.save(scanned_df.select("key", "scan.*"))

    candidates_df = scanned_df.select("key", inline("prints")).alias("doc")
    matches_df = candidates_df.join(
        items_df.alias("item"), ["fingerprint", "span", "gram"]
    )
    first = col("first") - _count_matching_words("before")
    last = col("last") + _count_matching_words("after")
    hits_df = (
        matches_df.filter(last - first + 1 >= col("span"))
        .select("key", "item_id", explode(sequence(first, last)).alias("word"))
        .groupBy("key")
        .agg(
            sort_array(collect_set("word")).alias("hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    return scanned_df.select("key", "n_words"), hits_df


def _find_consecutive_ranges(indices: Column) -> Column:
    """Collapse an ascending array into maximal consecutive [``start``, ``end``) ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            indices, lambda x, i: ~get(indices, i + step).eqNullSafe(x + step)
        )

    def make_range(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("end"))

    return zip_with(find_boundaries(-1), find_boundaries(1), make_range)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Find the words in each document that overlap benchmark items (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A word is a hit
    if it is part of a match of ``window`` consecutive item words, or of an entire shorter item.

    Returns one row per input row, with only ``doc_id``, ``n_words``, ``n_hit``, the maximal hit
    ``spans`` (word indices, end exclusive) and the distinct ``items``. Null or empty text has no
    words in either input. An item with a null id produces hits but is omitted from ``items``.
    """
    word_counts_df, hits_df = _find_overlaps(docs, benchmark, window)
    spans_df = hits_df.select(
        "key",
        "items",
        size("hit").alias("n"),
        _find_consecutive_ranges(col("hit")).alias("runs"),
    )
    return word_counts_df.join(spans_df, "key", "left").select(
        "key.doc_id",
        "n_words",
        zeroifnull("n").cast("bigint").alias("n_hit"),
        coalesce("runs", array()).alias("spans"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop documents with any `find_contamination` hit, preserving all input columns."""
    _, hits_df = _find_overlaps(docs, benchmark, window)
    key_col = temp_column_name()
    # Saving the keys tells Spark their size, so it can broadcast them if they are small and avoid
    # shuffling the documents.
    keys_df = Scratch(docs.sparkSession, "contaminated").save(
        hits_df.select(col("key").alias(key_col))
    )
    return docs.join(keys_df, document_key() == col(key_col), "left_anti")
