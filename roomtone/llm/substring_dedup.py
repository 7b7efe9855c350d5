"""Exact substring deduplication using suffix arrays.

Based on Lee et al., "Deduplicating training data makes language models better" (2022).
A single corpus-wide suffix array cannot be built in parallel, and arbitrary sharding would miss
cross-shard duplicates. Texts are therefore split into spans (see `stretches`) and sharded by
anchor, which puts all occurrences of a window in the same shard. Each shard is sorted by
`induced_sort`, and a window is repeated if its suffix has a longest common prefix (LCP) of at least
the window length with an adjacent suffix.

Three steps keep the shards small and balanced. Spans whose anchor occurs only once are filtered
out. Identical spans are deduplicated by 128-bit digest and weighted by their copy count. Spans of
a skewed anchor are split again using longer n-grams until no anchor is skewed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    length,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from roomtone.llm.columns import (
    get_bytes_and_offsets,
    to_utf8_bytes,
    document_key,
    make_row_udf,
    temp_column_name,
    expand_struct,
)
from roomtone.llm.shard_repeats import Span, find_shard_repeats, iter_shards
from roomtone.llm.spill import Workspace
from roomtone.llm.stretches import SpanSplitter
from roomtone.operators.joins import adaptive_skew_join
from roomtone.session import get_shuffle_partitions
from roomtone.sources.scratch import Scratch

_REMOVAL_RESULT_SCHEMA = (
    "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>"
)


@dataclass(frozen=True)
class SortConfig:
    """Performance settings for `remove_duplicate_substrings`. They do not affect the result.

    A task sorts about ``shard_bytes`` at a time, with ``block`` tuples in each step of a pass. An
    anchor is skewed if its spans alone exceed the shard size. A shard's text, queues and arrays
    spill to anonymous files in ``spill_dir``, so it need not fit in memory. The default is a
    directory under ``spark.checkpoint.dir``. If that is not a mounted path and ``spill_dir`` is
    unset, they stay in memory, using about 40 bytes per byte of the shard.
    """

    shard_bytes: int = 4 << 20
    block: int = 1 << 16
    spill_dir: str | None = None


def _split_into_spans(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield the offsets, anchors and digests of each text's spans, without their contents."""
    splitter = SpanSplitter(window, gram)
    for batch in filter(len, batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        if span_batches := list(splitter.cut(data, offsets[1:])):
            starts, ends, anchors, recurs = map(
                np.concatenate, zip(*span_batches, strict=True)
            )
            digests = [
                xxh3_128_digest(data[a:b]) for a, b in zip(starts, ends, strict=True)
            ]
            row_indices = np.searchsorted(offsets, starts, side="right") - 1
            columns = {
                name: batch[name].take(row_indices) for name in ("key", "copies")
            } | {
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "end": (ends - offsets[row_indices]).astype(np.int32),
                "anchor": anchors,
                "recurs": recurs,
                "digest": pa.array(digests, pa.binary()),
            }
            yield pa.record_batch(columns)


def _find_candidate_spans(
    texts: DataFrame, window: int, gram: int, scratch: Scratch
) -> DataFrame:
    """Return the locations of spans whose anchor occurs more than once in the corpus."""
    schema = f"""key {texts.schema["key"].dataType.simpleString()}, copies bigint,
        start int, end int, anchor bigint, recurs boolean, digest binary"""
    with Scratch(texts.sparkSession, "stretches") as span_scratch:
        spans = span_scratch.save(
            texts.mapInArrow(
                partial(_split_into_spans, window=window, gram=gram), schema
            )
        )
        occurrences = F.sum(col("copies") + col("recurs").cast("int")).alias(
            "sightings"
        )
        repeated_anchors = (
            spans.groupBy("anchor")
            .agg(occurrences)
            .filter("sightings > 1")
            .select("anchor")
        )
        return scratch.save(
            adaptive_skew_join(
                spans.drop("recurs"), repeated_anchors, ["anchor"], "left_semi"
            )
        )


def _deduplicate_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct span with its digest (``key``), ``copies`` and contents (``text``)."""
    representative = F.min(struct("key", "start", "end")).alias("example")
    unique_spans = candidates.groupBy("digest", "anchor").agg(
        F.sum("copies").alias("copies"), representative
    )
    span_list = collect_list(
        struct("digest", "anchor", "copies", "example.start", "example.end")
    )
    spans_by_text = unique_spans.groupBy(col("example.key").alias("key")).agg(
        span_list.alias("wanted")
    )

    def extract_spans(text: bytes, spans: list[dict]) -> list[tuple]:
        return [
            (*metadata, text[start:end])
            for *metadata, start, end in map(dict.values, spans)
        ]

    return_type = (
        "array<struct<key: binary, anchor: bigint, copies: bigint, text: binary>>"
    )
    source_texts = (
        texts.select("key", "text").dropDuplicates(["key"]).join(spans_by_text, "key")
    )
    return source_texts.select(
        inline(make_row_udf(extract_spans, return_type)("text", "wanted"))
    )


def _find_span_repeats(spans: DataFrame, window: int, config: SortConfig) -> DataFrame:
    """Return the repeated range (``key``, ``start``, ``end``) of each span that has one."""
    schema = pa.schema({"key": pa.binary(), "start": pa.int32(), "end": pa.int32()})

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        workspace = Workspace(config.spill_dir, config.block)
        partition_spans = (
            Span(**row) for batch in batches for row in batch.to_pylist()
        )
        for shard in iter_shards(partition_spans, config.shard_bytes):
            for repeats in batched(
                find_shard_repeats(shard, window, workspace), config.block
            ):
                yield pa.RecordBatch.from_pylist(repeats, schema)

    # Suffix sorting costs far more per byte than most stages, so avoid coalescing small partitions.
    repartitioned = spans.repartition(
        get_shuffle_partitions(spans.sparkSession), "anchor"
    )
    sorted_spans = repartitioned.sortWithinPartitions("anchor", "copies")
    return sorted_spans.mapInArrow(
        find_partition_repeats, "key binary, start int, end int"
    )


def _find_repeated_ranges(
    texts: DataFrame,
    window: int,
    gram_sizes: Sequence[int],
    config: SortConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return ranges (``key``, ``start``, ``end``) that together cover all repeated windows."""
    candidates = _find_candidate_spans(texts, window, gram_sizes[0], scratch)
    spans = scratch.save(_deduplicate_spans(texts, candidates))
    anchor_sizes = spans.groupBy("anchor").agg(F.sum(length("text")).alias("size"))
    skewed_anchors, num_skewed = scratch.save_and_measure(
        anchor_sizes.filter(col("size") > config.shard_bytes), count("*")
    )
    if num_skewed and len(gram_sizes) > 1:
        skewed_spans = spans.join(skewed_anchors, "anchor", "left_semi").drop("anchor")
        repeats = _find_span_repeats(
            spans.join(skewed_anchors, "anchor", "left_anti"), window, config
        )
        repeats = repeats.unionByName(
            _find_repeated_ranges(skewed_spans, window, gram_sizes[1:], config, scratch)
        )
    else:
        repeats = _find_span_repeats(spans, window, config)
    matches = candidates.join(
        scratch.save(repeats).toDF("digest", "low", "high"), "digest"
    )
    return matches.selectExpr("key", "start + low AS start", "start + high AS `end`")


def _remove_ranges(text: bytes, ranges: list[dict] | None) -> tuple[list[tuple], bytes]:
    """Merge sorted ranges that overlap or touch, and return them with the text outside them."""
    merged_ranges, kept_chunks, offset = [], [], 0
    for byte_range in ranges or ():
        if not merged_ranges or byte_range["start"] > offset:
            kept_chunks.append(text[offset : byte_range["start"]])
            merged_ranges.append((byte_range["start"], offset))
        offset = max(offset, byte_range["end"])
        merged_ranges[-1] = (merged_ranges[-1][0], offset)
    return merged_ranges, b"".join([*kept_chunks, text[offset:]])


def _resolve_mount_path(uri: str) -> str | None:
    """Return the path of a ``file:`` URI, where tasks can memory-map files, or None otherwise."""
    return uri.removeprefix("file:") if uri.startswith("file:") else None


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 400, config: SortConfig | None = None
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Matches may be in the same document, even overlapping, or in a duplicate row. All occurrences
    are removed, and matches never cross document boundaries. Adds the maximal removed ``spans``
    (UTF-8 byte offsets, end exclusive) and the ``kept`` bytes, which may start or end
    mid-character. A null text is treated as empty, and a text shorter than the window is unchanged.
    """
    spark = docs.sparkSession
    config = config or SortConfig()
    key_col = temp_column_name()
    ranges_col = temp_column_name()
    texts = docs.select(document_key(), expr("1L"), to_utf8_bytes()).toDF(
        "key", "copies", "text"
    )
    # When the n-gram size equals the window size, all spans with the same anchor are identical.
    gram_sizes = sorted(
        {window - window * 2 // 3, window - window // 6, window - window // 25, window}
    )
    with Scratch(spark, "repeats") as scratch:
        config = replace(
            config, spill_dir=config.spill_dir or _resolve_mount_path(scratch.address)
        )
        repeats = _find_repeated_ranges(texts, window, gram_sizes, config, scratch)
        ranges_by_text = repeats.groupBy("key").agg(
            sort_array(collect_set(struct("start", "end")))
        )
        ranges_to_remove = Scratch(spark, "removed").save(
            ranges_by_text.toDF(key_col, ranges_col)
        )
    joined = docs.join(ranges_to_remove, document_key() == col(key_col), "left")
    return expand_struct(
        joined,
        make_row_udf(_remove_ranges, _REMOVAL_RESULT_SCHEMA)(
            to_utf8_bytes(), ranges_col
        ),
    ).drop(key_col, ranges_col)
