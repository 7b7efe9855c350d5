"""Near-duplicate detection using SimHash, with exact tiled comparison of fingerprints.

Flipping a bit changes the popcount of one bit field of a fingerprint by one. Fingerprints are
therefore bucketed into tiles by their per-field popcounts, and two tiles are compared (XOR, then
popcount) only if those counts differ in total by at most the Hamming radius. No match is missed.
Larger corpora use more fields, which keeps the work per fingerprint nearly constant.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roomtone.llm.columns import (
    to_utf8_bytes,
    document_key,
    make_row_udf,
    temp_column_name,
)
from roomtone.operators.graphs import connected_components, label_local_components
from roomtone.operators.joins import adaptive_skew_join
from roomtone.operators.ranges import constant_array
from roomtone.sources.scratch import Scratch

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TILE_ROWS = 1024

_HASH_SEED = 42
_MAX_FIELDS = 12

# Matches up to 64 KB of text, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield word shingles in chunks to limit memory use on very large texts."""
    words, is_short_text = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= width:
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(width)), strict=False),
            )
            words, is_short_text = words[len(words) - width + 1 :], False
    if words and is_short_text:
        yield [b" ".join(words)]


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, with the bits set in over half of the shingle hashes."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` over the XXH64 of its word shingles, including duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a
    single shingle. A null text or one without words has the fingerprint 0.
    """
    return make_row_udf(partial(simhash, shingle_words=shingle_words), "bigint")(
        to_utf8_bytes()
    )


def _choose_field_widths(num_fingerprints: int, tile_rows: int) -> list[int]:
    """Return widths for the fewest fields at which a cell of random fingerprints fits one tile."""
    for num_fields in range(1, _MAX_FIELDS + 1):
        widths = [
            b - a
            for a, b in pairwise(64 * n // num_fields for n in range(num_fields + 1))
        ]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if num_fingerprints * collision_prob <= tile_rows:
            break
    return widths


def _build_cell_keys(widths: list[int], radius: int) -> tuple[Column, list[int]]:
    """Return a mixed-radix key of field popcounts and non-negative offsets to cells in range."""
    cell_key, shift, place_value, flip_deltas = lit(0), 0, 1, {0}
    for width in widths:
        field = shiftleft(shiftrightunsigned("fingerprint", shift), 64 - width)
        cell_key += bit_count(field).cast("bigint") * place_value
        flip_deltas |= {place_value, -place_value}
        shift = shift + width
        place_value = place_value * (width + 1)
    offsets = {0}
    for _ in range(radius):
        offsets = {offset + delta for offset in offsets for delta in flip_deltas}
    return cell_key, sorted(offset for offset in offsets if offset >= 0)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield enough edges per tile pair to connect all fingerprints within the Hamming radius.

    The edges depend only on the tile pair, so task retries are deterministic.
    """
    for batch in filter(len, batches):
        edges = []
        for left, right in zip(batch["left"], batch["right"], strict=True):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            matches = np.stack([left[rows], right[columns]])
            matches = matches[:, matches[0] != matches[1]]
            edges.append(
                matches
                if matches.shape[1] <= len(left)
                else _build_spanning_forest(matches)
            )
        sources, targets = np.concatenate(edges, axis=1)
        yield pa.record_batch({"source": sources, "target": targets})


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges connecting each node to the minimum node of its component, minus self-loops."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[label_local_components(len(nodes), *endpoints.reshape(2, -1))]
    return np.stack([nodes, roots])[:, nodes != roots]


def find_similarity_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``radius``.

    The input must contain ``num_fingerprints`` distinct ``fingerprint`` values.
    """
    cell_key, offsets = _build_cell_keys(
        _choose_field_widths(num_fingerprints, tile_rows), radius
    )
    bucketed = fingerprints.select("fingerprint", cell_key.alias("cell"))
    tile_counts = bucketed.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    tiles = (
        adaptive_skew_join(bucketed, tile_counts, ["cell"])
        .groupBy("cell", pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("right"))
    )
    probes = tiles.select("*", explode(constant_array(offsets, "bigint")).alias("step"))
    probes = probes.selectExpr(
        "cell + step AS cell", "step", "tile AS own", "right AS left"
    )
    tile_pairs = adaptive_skew_join(probes, tiles, ["cell"]).filter(
        "step > 0 OR own <= tile"
    )
    compare = partial(_compare_tiles, radius=radius)
    return tile_pairs.select("left", "right").mapInArrow(
        compare, "source bigint, target bigint"
    )


def _find_representatives(
    fingerprints: DataFrame, radius: int, tile_rows: int, scratch: Scratch
) -> DataFrame:
    """Map each ``fingerprint`` to the smallest document ``key`` in its group, null ids last."""
    null_ids_last = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    min_keys = fingerprints.groupBy("fingerprint").agg(
        F.min(null_ids_last).alias("first")
    )
    min_keys, num_fingerprints = scratch.save_and_measure(min_keys, count("*"))

    components = connected_components(
        find_similarity_edges(min_keys, num_fingerprints, radius, tile_rows)
    )
    members = min_keys.join(components.toDF("fingerprint", "component"), "fingerprint")
    component_keys = members.groupBy("component").agg(F.min("first").alias("lowest"))
    representatives = adaptive_skew_join(
        components.toDF("fingerprint", "component"), component_keys, ["component"]
    )
    representative_key = coalesce("lowest", "first")["key"].alias("key")
    return min_keys.join(representatives, "fingerprint", "left").select(
        "fingerprint", representative_key
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return only ``doc_id``, `fingerprint` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``radius`` bits. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Texts
    without words, including nulls, are duplicates of each other. Fingerprints are deduplicated
    before comparison, so groups of exact duplicates can be arbitrarily large.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    fingerprints = scratch.save(_fingerprint_documents(docs, shingle_words))
    representatives = _find_representatives(fingerprints, radius, tile_rows, scratch)
    groups = representatives.select(
        "fingerprint", col("key.doc_id").alias("component_id")
    )
    members = adaptive_skew_join(
        fingerprints.select("key.doc_id", "fingerprint"), groups, ["fingerprint"]
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep one full row with the smallest ``doc_id`` per `find_near_duplicate_groups` group."""
    scratch = Scratch(docs.sparkSession, "fingerprints")
    key_col = temp_column_name()
    representatives = _find_representatives(
        _fingerprint_documents(docs, shingle_words), radius, TILE_ROWS, scratch
    )
    unique_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return unique_docs.join(
        representatives.select(col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)
