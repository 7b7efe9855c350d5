"""Tests for Hilbert curve nearest neighbour search against a brute-force reference."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from roomtone.llm import queries
from roomtone.llm.hilbert import HilbertCurves, hilbert_keys
from roomtone.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.support import sample_table
from tests.support import make_df, rows


def embeddings(spark, data):
    vectors_df = make_df(
        spark, data, "vec_id bigint, embedding array<float>"
    ).repartition(3)
    return vectors_df.withColumns(
        dict.fromkeys(["id", "vector", "block", "score"], lit("extra"))
    )


def recall(
    results: list[tuple], data: list[tuple], query_ids: list[int], k: int
) -> float:
    """Assert that ranks and scores are correct, and return recall@k."""
    ids = np.array([row[0] for row in data])
    matrix = np.array([row[1] for row in data], float)
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(results):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert sorted(neighbours_by_query) == sorted(query_ids)

    hits = 0
    for query_id, ranked in neighbours_by_query.items():
        scores = dict(
            zip(ids.tolist(), matrix @ matrix[ids == query_id][0], strict=True)
        )
        del scores[query_id]
        assert len(ranked) == k and ranked == sorted(set(ranked))
        assert [-score for score, _ in ranked] == pytest.approx(
            [scores[i] for _, i in ranked]
        )
        exact_top_k = sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:k]
        hits += len({i for _, i in ranked} & set(exact_top_k))
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_blocks_preserve_locality_and_balance_duplicate_vectors():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(50, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.02, (2000, 32)
    )
    ids = np.arange(2000)
    blocks = HilbertCurves(ids, points, 10.0, count=4, blocks=25).blocks_of(ids, points)
    assert (np.abs(blocks[:, ::2] - blocks[:, 1::2]).min(axis=0) <= 1).mean() > 0.99

    duplicates = np.ones((2000, 32))
    blocks = HilbertCurves(ids, duplicates, 10.0, count=1, blocks=25).blocks_of(
        ids, duplicates
    )
    assert np.bincount(blocks[0]).max() <= 81


def test_query_recall_is_at_least_90_percent(spark, data_dir):
    data = sample_table(data_dir, "embeddings", "vec_id", "embedding")
    results = rows(queries.similar_embeddings(spark, data_dir))
    assert recall(results, data, [i for i, _ in data if i % 20 == 0], 20) >= 0.9


def test_recall_holds_beyond_trial_queries_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[2000:] = matrix[0]
    data = list(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = embeddings(spark, data)

    # Small blocks and a small sample force a block's queries and candidates to split across tasks.
    config = SearchConfig(k=5, trial_queries=100, sample_rows=1024, block_rows=90)
    results = rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 10 = 0"), config)
    )
    assert recall(results, data, list(range(0, 3000, 10)), 5) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (-4, [-1.0, 1.0]),
    ]
    vectors_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )

    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert rows(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, -4, -1.0)]


@pytest.mark.parametrize("data", [[], [(0, [1.0])]])
def test_returns_no_rows_for_fewer_than_two_vectors(spark, data):
    assert (
        rows(nearest_neighbours(embeddings(spark, data), embeddings(spark, data))) == []
    )
