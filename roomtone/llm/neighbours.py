"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Based on Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling curves"
(2001). Each curve range-partitions all vectors into blocks. A query probes a window of blocks
around its key on every curve, and the candidates are merged and ranked by exact score.

How well the curves preserve locality depends on the data, so the window size is calibrated
empirically. Clustered vectors get narrow windows. Unstructured vectors get wide ones, in which
case the search costs about as much as brute force.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    dense_rank,
    desc,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from roomtone.llm.hilbert import HilbertCurves
from roomtone.operators.ranges import bounded_sample, constant_array
from roomtone.sources.scratch import Scratch

_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"

_MIN_BLOCKS = 16
_LANDMARKS_PER_BLOCK = 64
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for `nearest_neighbours`.

    ``recall`` is the fraction of true neighbours that the windows must cover, measured against
    brute force on up to ``trial_queries`` queries. The curves are fitted on up to ``sample_rows``
    vectors. A task compares about ``block_rows`` vectors with at most about as many queries.
    """

    k: int = 20
    curves: int = 4
    recall: float = 0.96
    trial_queries: int = 256
    sample_rows: int = 200_000
    block_rows: int = 8192


def _prepare_vectors(
    df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int, int, float]:
    """Return one valid ``vector`` per ``id``, with the row count, max dimension and max norm."""
    norm_sq = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    renamed = df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    valid = renamed.filter(
        col("id").isNotNull() & (norm_sq > 0) & (norm_sq < float("inf"))
    )
    saved, stats = scratch.save_and_measure(
        valid.groupBy("id").agg(F.min("vector").alias("vector")),
        struct(count("*"), F.max(F.size("vector")), sqrt(F.max(norm_sq))),
    )
    return saved, *stats


def _unpack_vectors(
    batch: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow rows to an id array and a zero-padded matrix of doubles."""
    vectors = pa.table(batch)["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return batch["id"].to_numpy(), matrix


def _rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position in its run of equal values. Input must be sorted."""
    return np.arange(len(values)) - np.searchsorted(values, values)


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return row indices of the k + 1 lowest ids per distinct vector, as one may be the query."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    return order[_rank_in_run(group_ids[order]) <= k]


def _brute_force_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return query indices, vector indices and scores of the top ``k``, excluding self-matches."""
    row_idx = _prune_duplicate_vectors(ids, vectors, k)
    ids, vectors = ids[row_idx], np.asfortranarray(vectors[row_idx])
    tolerance = (
        1e-12 * np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(queries, axis=1)
    )
    cutoff_idx = max(len(row_idx) - k - 1, 0)
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = queries[batch] @ vectors.T
        cutoff = (
            np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx]
            - tolerance[batch]
        )
        q_idx, v_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (query_ids[batch, None] != ids)
        )
        q_idx += start
        # Sum one dimension at a time so a pair's score is bit-identical in every block.
        scores = sum(
            queries[q_idx, dim] * vectors[v_idx, dim] for dim in range(queries.shape[1])
        )
        order = np.lexsort((ids[v_idx], -scores, q_idx))
        order = order[_rank_in_run(q_idx[order]) < k]
        results.append((q_idx[order], row_idx[v_idx[order]], scores[order]))
    return tuple(np.concatenate(column) for column in zip(*results, strict=True))


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates with their ``rank``, deduplicated across curves.

    Duplicates share a dense rank, so each task keeps only its top ``k`` before the single shuffle.
    """
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", dense_rank().over(score_window))
    return ranked.filter(col("rank") <= k).distinct()


def _calibrate_search_radius(
    vectors: DataFrame,
    query_sample: pa.Table,
    curves: HilbertCurves,
    width: int,
    config: SearchConfig,
) -> float:
    """Return the window radius needed to meet the target recall on the sampled queries."""
    query_ids, queries = _unpack_vectors(query_sample, width)
    query_positions = curves.places_of_queries(queries)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, matrix = _unpack_vectors(batch, width)
            q_idx, v_idx, scores = _brute_force_top_k(
                query_ids, queries, ids, matrix, config.k
            )
            block_midpoints = curves.blocks_of(ids[v_idx], matrix[v_idx]) + 0.5
            distances = (
                np.abs(block_midpoints - query_positions[:, q_idx]).min(axis=0) - 0.5
            )
            candidates = {
                "query_id": query_ids[q_idx],
                "vec_id": ids[v_idx],
                "score": scores,
            }
            yield pa.record_batch(candidates | {"gap": distances})

    ground_truth = _merge_top_k(
        vectors.mapInArrow(scan, f"{_CANDIDATES_SCHEMA}, gap double"), config.k
    )
    distances = [row.gap for row in ground_truth.collect()] or [0.0]
    # Covering k sampled vectors besides the query guarantees at least k results.
    spacing = curves.landmark_spacing
    return max(
        np.quantile(distances, config.recall) + spacing / 2, (config.k + 2) * spacing
    )


def _assign_blocks(
    df: DataFrame, curves: HilbertCurves, width: int, reach: float | None
) -> DataFrame:
    """Replicate each row to every ``block`` within ``reach``, or only its own blocks if unset.

    Block ids are unique across curves.
    """

    @arrow_udf("array<array<bigint>>")
    def get_ranges(id_column: pa.Array, vector_column: pa.Array) -> pa.Array:
        ids, matrix = _unpack_vectors(
            pa.table({"id": id_column, "vector": vector_column}), width
        )
        bounds = (
            curves.windows(matrix, reach)
            if reach
            else [curves.blocks_of(ids, matrix)] * 2
        )
        global_bounds = (
            np.array(bounds) + curves.blocks * np.arange(curves.count)[:, None]
        )
        return pa.array(global_bounds.T.tolist(), pa.list_(pa.list_(pa.int64())))

    blocks = transform(
        get_ranges("id", "vector"), lambda bounds: sequence(bounds[0], bounds[1])
    )
    return df.select("id", "vector", explode(flatten(blocks)).alias("block"))


def _estimate_block_load(
    curves: HilbertCurves, queries: np.ndarray, reach: float
) -> np.ndarray:
    """Return the fraction of the given queries that probe each block."""
    deltas = np.zeros((curves.count, curves.blocks + 1))
    first, last = curves.windows(queries, reach)
    curve_idx = np.arange(curves.count)[:, None]
    np.add.at(deltas, (curve_idx, first), 1)
    np.add.at(deltas, (curve_idx, last + 1), -1)
    return deltas.cumsum(axis=1)[:, :-1].ravel() / len(queries)


def _compare_in_blocks(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    slices: int,
    lanes: list[int],
    width: int,
    k: int,
) -> DataFrame:
    """Return the top candidates in each block for every query that probes it.

    A block's vectors are salted into ``slices`` buckets and its queries into ``lanes[block]``.
    Each pair of buckets forms its own cogroup, so neither side of a group grows with the data.
    """
    query_buckets = get(constant_array(lanes, "bigint"), col("block").cast("int"))
    bucket_counts = {"slice": lit(slices).cast("bigint"), "lane": query_buckets}

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        df = df.withColumn(salt_col, pmod(xxhash64("id"), bucket_counts[salt_col]))
        return df.withColumn(
            replica_col, explode(sequence(lit(0), bucket_counts[replica_col] - 1))
        )

    def search_group(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        (ids, matrix), (query_ids, query_matrix) = _unpack_vectors(
            vectors, width
        ), _unpack_vectors(queries, width)
        if not len(ids) or not len(query_ids):
            return pa.table(
                {"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)}
            )
        q_idx, v_idx, scores = _brute_force_top_k(
            query_ids, query_matrix, ids, matrix, k
        )
        return pa.table(
            {"query_id": query_ids[q_idx], "vec_id": ids[v_idx], "score": scores}
        )

    group_keys = ("block", "slice", "lane")
    vectors = salt_and_replicate(vectors_df, "slice", "lane").groupBy(*group_keys)
    queries = salt_and_replicate(queries_df, "lane", "slice").groupBy(*group_keys)
    return vectors.cogroup(queries).applyInArrow(search_group, _CANDIDATES_SCHEMA)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig | None = None
) -> DataFrame:
    """Find each query's approximate nearest neighbours by maximum inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based, ties to the smaller id), ``vec_id`` and the exact double-precision ``score``.
    Each query gets ``k`` rows, or all vectors if there are fewer, excluding its own id.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Duplicate ids keep the first vector in sort order. Shorter vectors are zero-padded.
    The result is empty if there are no vectors or no queries.
    """
    spark = vectors.sparkSession
    config = config or SearchConfig()
    scratch = Scratch(spark, "vectors")
    vectors, vector_count, width, max_norm = _prepare_vectors(vectors, scratch)
    queries, query_count, query_width, _ = _prepare_vectors(queries, scratch)
    if not vector_count or not query_count:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )
    width = max(width, query_width)

    def collect_sample(df: DataFrame, size: int, total: int) -> pa.Table:
        return bounded_sample(df, size, total, ["id"]).toArrow()

    num_blocks = min(
        vector_count // config.block_rows, config.sample_rows // _LANDMARKS_PER_BLOCK
    )
    num_blocks = max(num_blocks, _MIN_BLOCKS)
    sample_size = min(num_blocks * _LANDMARKS_PER_BLOCK, config.sample_rows)
    landmarks = _unpack_vectors(
        collect_sample(vectors, sample_size, vector_count), width
    )
    curves = HilbertCurves(*landmarks, max_norm, config.curves, num_blocks)

    query_sample = collect_sample(
        queries, max(sample_size, config.trial_queries), query_count
    )
    reach = _calibrate_search_radius(
        vectors, query_sample[: config.trial_queries], curves, width, config
    )
    queries_per_block = (
        _estimate_block_load(curves, _unpack_vectors(query_sample, width)[1], reach)
        * query_count
    )
    candidates = _compare_in_blocks(
        _assign_blocks(vectors, curves, width, reach=None),
        _assign_blocks(queries, curves, width, reach),
        slices=max(round(vector_count / num_blocks / config.block_rows), 1),
        lanes=(queries_per_block // config.block_rows + 1).astype(int).tolist(),
        width=width,
        k=config.k,
    )
    return _merge_top_k(candidates, config.k).select(
        "query_id", "rank", "vec_id", "score"
    )
