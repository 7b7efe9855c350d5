"""Tests for histogram sort sharding: shard balance, contiguous slots and the physical plan."""

import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from roomtone.llm import queries
from roomtone.llm.__main__ import main
from roomtone.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose, sample_table
from tests.support import assert_same_rows, get_physical_plan, rows


def shard_sizes(sharded_df) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    sizes, next_slot = Counter(), Counter()
    for shard, slot, size in sorted(rows(sharded_df, "shard", "slot", "size")):
        assert slot == next_slot[shard]
        next_slot[shard] += 1
        sizes[shard] += size
    return sizes


def test_splits_skewed_duplicate_texts_to_balance_shards(spark):
    data = [(doc_id, prose(doc_id if doc_id % 3 else 0, 3)) for doc_id in range(20_000)]
    sizes = shard_sizes(assign_shards(documents(spark, data), 8, part_bytes=20_000))
    assert sorted(sizes) == list(range(8))
    assert all(
        size == pytest.approx(sizes.total() / 8, rel=0.002) for size in sizes.values()
    )


def test_zero_tolerance_finds_optimal_boundaries(spark):
    keys = [-(2**63), *range(-50, 50), *(3**power for power in range(4, 39)), 2**63 - 1]
    data = [(key, "x" * (key % 37)) for key in keys]
    sizes = shard_sizes(
        assign_shards(documents(spark, data), 5, col("doc_id"), tolerance=0)
    )

    prefix_sums = list(accumulate(len(text) + 1 for _, text in data))
    for shard, boundary in enumerate(
        accumulate(sizes[shard] for shard in range(5)), start=1
    ):
        target = prefix_sums[-1] * shard / 5
        assert abs(boundary - target) == pytest.approx(
            min(abs(total - target) for total in prefix_sums)
        )


@pytest.mark.parametrize("data", [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:1], []])
def test_handles_edge_case_single_row_and_empty_inputs(spark, data):
    sharded_df = assign_shards(documents(spark, data), 8)
    assert set(shard_sizes(sharded_df)) <= set(range(8))
    expected = [(*row, len((row[1] or "").encode()) + 1, "extra") for row in data]
    assert_same_rows(rows(sharded_df, "doc_id", "text", "size", "key"), expected)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, EDGE_CASE_DOCUMENTS), 3)
    write_shards(sharded_df, f"{tmp_path}/shards")
    columns = ("shard", "slot", "doc_id", "text")
    assert rows(spark.read.parquet(f"{tmp_path}/shards"), *columns) == rows(
        sharded_df, *columns
    )


def test_query_shards_all_documents_with_one_shuffle_and_no_python_udfs(
    spark, data_dir
):
    result_df = queries.balanced_shards(spark, data_dir)
    plan = get_physical_plan(result_df)
    sizes = shard_sizes(result_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan

    data = sample_table(data_dir, "documents", "doc_id", "text")
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in data
    ]
    assert_same_rows(rows(result_df, "doc_id", "size", "text_crc32"), expected)
    max_doc_size = max(size for _, size, _ in expected)
    assert all(
        abs(sizes[shard] - sizes.total() / 8) <= max_doc_size for shard in range(8)
    )


def test_cli_writes_full_result(spark, data_dir, tmp_path):
    main(["balanced_shards", "--data", data_dir, "--output", f"{tmp_path}/result"])
    written_df = spark.read.parquet(f"{tmp_path}/result")
    assert rows(written_df) == rows(queries.balanced_shards(spark, data_dir))
