"""Tests of generic operators against brute force, with low thresholds to trigger skew handling."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from roomtone.operators import graphs
from roomtone.operators.graphs import connected_components, page_rank
from roomtone.operators.joins import (
    MAX_PREFILTER_ROWS,
    salted_join,
    prefilter_by_keys,
    adaptive_skew_join,
)
from roomtone.operators.merging import cached
from roomtone.operators.running import (
    exact_quantiles,
    cumulative_value_counts,
    running_totals,
)
from roomtone.operators.sequences import pair_consecutive_rows, with_blocks
from roomtone.operators.sessions import aggregate_sessions, session_slots
from roomtone.plans.conversations import MOOD_TRANSITIONS_SQL
from roomtone.plans.delivery import COLLECTOR_OUTAGES_SQL
from roomtone.reports.conversations import mood_transitions
from roomtone.reports.delivery import collector_outages
from roomtone.session import settings
from roomtone.sources.tables import read_index, read_table
from tests.samples import START, at, naive_at
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_physical_plan,
    rows,
)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and auto-broadcast so even small inputs shuffle across tasks."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 8,
    }
    with settings(spark, conf):
        yield


def test_connected_components_on_long_chain_star_and_pairs(spark, many_tasks):
    nodes = random.Random(1).sample([f"n{i}" for i in range(900)], 900)
    components = [nodes[:500], nodes[500:896], nodes[896:898], nodes[898:]]
    star_edges = [(leaf, components[1][0]) for leaf in components[1][1:]]
    redundant_edges = [
        tuple(components[2]),
        tuple(components[2][::-1]),
        (components[2][0],) * 2,
    ]
    edges = [
        *pairwise(components[0]),
        *star_edges,
        *redundant_edges,
        tuple(components[3]),
    ]

    actual: dict[str, list[str]] = {}
    graph = make_df(spark, edges, "source string, target string")
    for node, component in rows(connected_components(graph)):
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, components))


@pytest.mark.parametrize("links_per_lane", [1, 1000])
def test_page_rank_matches_power_iteration(spark, links_per_lane):
    weights = np.array([[0, 3, 1, 0], [1, 0, 0, 0], [0, 0, 0, 0], [0, 0, 5, 0]])
    edges = [
        (str(a), str(b), int(weight))
        for (a, b), weight in np.ndenumerate(weights)
        if weight
    ]
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(4, 0.25) for row in weights]
    )
    expected = np.full(4, 0.25)
    for _ in range(3):
        expected = 0.2 / 4 + 0.8 * expected @ transition_matrix

    graph = make_df(spark, edges, "source string, target string, weight bigint")
    ranks = rows(
        page_rank(graph, iterations=3, damping=0.8, links_per_lane=links_per_lane)
    )
    assert_same_rows(ranks, list(zip("0123", expected.tolist(), strict=True)))


def test_page_rank_salts_hub_edges_and_avoids_reshuffling_them(spark, many_tasks):
    edges = spark.range(4000).selectExpr(
        "if(id < 3000, 0, id) source", "id target", "1L weight"
    )
    nodes = graphs.compute_out_weights(edges, links_per_lane=50)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), cached(
        graphs.build_salted_edges(edges, nodes)
    ) as salted_edges:
        assert (
            max(Counter(rows(salted_edges.select(spark_partition_id()))).values())
            < 1000
        )
        inflows = graphs.inflows(
            salted_edges, nodes.withColumn("rank", lit(1.0)), damping=1.0
        )
        assert sum(inflow for _, inflow in rows(inflows)) == pytest.approx(1001)
        join_to_scan_plan = (
            get_physical_plan(inflows)
            .partition("InMemoryTableScan")[0]
            .rpartition("Join")[2]
        )
    assert "Exchange" not in join_to_scan_plan and "Sort" not in join_to_scan_plan


def test_page_rank_recovers_from_cache_eviction(spark, monkeypatch):
    edges = spark.range(200).selectExpr(
        "id % 17 source", "id % 23 target", "1 + id % 3 weight"
    )
    expected = rows(page_rank(edges, iterations=3, damping=0.8))
    original_inflows = graphs.inflows
    evicted_rdd_ids = []

    def inflows_after_eviction(*args):
        jvm_context = spark.sparkContext._jsc.sc()
        for rdd_info in jvm_context.getRDDStorageInfo():
            jvm_context.env().blockManager().master().removeRdd(rdd_info.id(), True)
            evicted_rdd_ids.append(rdd_info.id())
        return original_inflows(*args)

    monkeypatch.setattr(graphs, "inflows", inflows_after_eviction)
    assert_same_rows(rows(page_rank(edges, iterations=3, damping=0.8)), expected)
    assert evicted_rdd_ids


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, many_tasks):
    key = when(col("id") < 3000, 0).otherwise(col("id"))
    left = spark.range(4000).withColumn("key", key)
    key_counts = left.groupBy("key").count()
    joined = salted_join(
        left, key_counts, ["key"], size="count", spread_by="id", rows_per_salt=50
    )

    result = rows(joined.select("id", "count", spark_partition_id()))
    assert sorted(row[:2] for row in result) == [
        (n, 3000 if n < 3000 else 1) for n in range(4000)
    ]
    assert max(Counter(row[2] for row in result).values()) < 1000


def test_adaptive_skew_join_lets_aqe_split_skewed_partition(spark, many_tasks):
    key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    left = spark.range(40_000, numPartitions=8).withColumn("key", key)
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        joined = adaptive_skew_join(left, left.groupBy("key").count(), ["key"])
        assert "skew=true" in get_physical_plan(joined, run=True)


def test_prefilter_broadcasts_small_batch_and_is_skipped_for_large_batch(
    spark, many_tasks
):
    stored = spark.range(1000)
    batch = spark.range(998, 1002)
    filtered = prefilter_by_keys(stored, batch, ["id"], batch_rows=4)
    assert rows(filtered) == [
        (998,),
        (999,),
    ] and "hashpartitioning" not in get_physical_plan(filtered)
    assert (
        prefilter_by_keys(
            stored, batch, ["id"], batch_rows=MAX_PREFILTER_ROWS + 1
        ).count()
        == 1000
    )


def test_running_totals_accumulate_across_blocks_per_group(spark):
    rng = random.Random(2)
    data = [
        (key, n, rng.randrange(9))
        for key in ("a", None)
        for n in rng.sample(range(99), 40)
    ]
    expected = [
        (
            key,
            n,
            value,
            sum(v for k, m, v in data if k == key and m <= n),
            sum(v for k, _, v in data if k == key),
        )
        for key, n, value in data
    ]
    series = make_df(spark, data, "key string, n int, value int")
    totals = running_totals(series, ["value"], "n", floor(col("n") / 7), by=["key"])
    assert_same_rows(rows(totals), expected)


def test_exact_quantiles_on_skewed_values_across_many_blocks(spark):
    rng = random.Random(3)
    values = sorted([5] * 300 + [rng.randrange(-(2**24), 2**24) for _ in range(601)])
    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    cumulative_counts = cumulative_value_counts(
        make_df(spark, [(value,) for value in values], "x bigint"), "x", by=[]
    )

    expected = tuple(values[math.ceil(q * len(values)) - 1] for q in quantiles.values())
    assert rows(cumulative_counts.agg(*exact_quantiles("x", quantiles))) == [expected]


def test_inactivity_equal_to_gap_does_not_end_session(spark):
    event_times = ["00:09", "00:19", "00:19", "00:29", "00:39:00.000001", "05:00"]
    events = make_df(
        spark,
        [("ann", at(event_time)) for event_time in event_times],
        "username string, ts timestamp",
    )
    slots = session_slots(events, ["username"], timedelta(minutes=10))
    assert sorted(
        rows(aggregate_sessions(slots, ["username"]), "started_at", "ended_at")
    ) == [
        (naive_at("00:09"), naive_at("00:29")),
        (naive_at("00:39:00.000001"),) * 2,
        (naive_at("05:00"),) * 2,
    ]


def test_same_timestamp_rows_split_into_blocks_without_losing_pairs(spark, many_tasks):
    burst = make_df(
        spark, [("#a", START, n) for n in range(800)], "key string, ts timestamp, n int"
    )
    blocked = with_blocks(burst, "ts", "n")

    assert max(count for _, count in rows(blocked.groupBy("block").count())) <= 200
    pairs = pair_consecutive_rows(blocked, ["key"], "ts", "n").select(
        col("previous.n").alias("m"), "next.n"
    )
    assert sorted(rows(pairs)) == list(pairwise(range(800)))


def test_transitions_match_sql_with_many_small_blocks(spark, awkward_dir, many_tasks):
    result = mood_transitions(read_index(spark, awkward_dir), blocks=100)
    assert_matches_sql(result, awkward_dir, MOOD_TRANSITIONS_SQL)


def test_outages_match_sql_with_many_small_blocks(spark, awkward_dir, many_tasks):
    result = collector_outages(
        read_table(spark, awkward_dir, "chat_events"), blocks=100
    )
    assert_matches_sql(result, awkward_dir, COLLECTOR_OUTAGES_SQL)
