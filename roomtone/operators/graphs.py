"""Connected components and PageRank implemented as iterative joins.

Every step is checkpointed to shared storage, so losing an executor costs at most the current step.
Skew from high-degree nodes is handled by map-side aggregation and by splitting joins across tasks.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from roomtone.operators.merging import cached
from roomtone.session import register_module_by_value, get_shuffle_partitions
from roomtone.sources.scratch import Scratch

register_module_by_value(__name__)

# Number of Arrow batches a task processes at a time: a million edges by default.
_BATCHES_AT_ONCE = 100

LINKS_PER_LANE = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` of an edge list of ``source`` and ``target``.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). Each node is hashed and merged into the lowest-hash node it is known
    to be connected to, and this repeats on the contracted graph until no edges remain. The
    candidates always include a node's neighbors, so each iteration removes a constant fraction
    of the nodes, and even a long chain needs only a logarithmic number of iterations.
    """
    spark = edges.sparkSession
    with Scratch(spark, "contraction") as scratch:
        mappings: list[DataFrame] = []
        edges, edge_count = scratch.save_and_measure(
            _simplify_edges(edges), F.count("*")
        )
        while edge_count or not mappings:
            mappings.append(
                scratch.save(_select_representatives(edges, seed=len(mappings)))
            )
            edges, edge_count = scratch.save_and_measure(
                _contract_edges(edges, mappings[-1]), F.count("*")
            )

        components = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = components.toDF("leader", "final")
            components = mapping.join(final_labels, "leader", "left").select(
                "node", coalesce("final", "leader").alias("leader")
            )
        return Scratch(spark, "components").save(components.toDF("node", "component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, ignoring direction."""
    endpoints = ("source", "target")
    non_loop_edges = edges.filter(col("source") != col("target"))
    return (
        non_loop_edges.select(least(*endpoints), greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hash_cols = {
        f"{endpoint}_draw": xxhash64(lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    node_type = edges.schema["source"].dataType.simpleString()
    candidates = edges.withColumns(hash_cols).mapInArrow(
        _propose_representatives, f"node {node_type}, leader {node_type}, draw bigint"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("draw", "leader"))["leader"].alias("leader")
    )


def _propose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, map every node to the lowest-hash node in its local component."""
    for chunk in batched(batches, _BATCHES_AT_ONCE):
        edges = pa.Table.from_batches(chunk)
        endpoints = [
            pa.table({"node": edges[endpoint], "draw": edges[f"{endpoint}_draw"]})
            for endpoint in ("source", "target")
        ]
        nodes = (
            pa.concat_tables(endpoints)
            .group_by(["node", "draw"])
            .aggregate([])
            .sort_by("draw")
        )
        sources = pc.index_in(edges["source"], nodes["node"]).to_numpy()
        targets = pc.index_in(edges["target"], nodes["node"]).to_numpy()
        roots = nodes.take(label_local_components(len(nodes), sources, targets))
        candidates = {
            "node": nodes["node"],
            "leader": roots["node"],
            "draw": roots["draw"],
        }
        yield from pa.table(candidates).to_batches()


def label_local_components(
    count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with its component's lowest index, using hooking and pointer jumping."""
    root = np.arange(count)
    while (root[sources] != root[targets]).any():
        low, high = np.sort([root[sources], root[targets]], axis=0)
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(representatives.toDF(endpoint, "leader"), endpoint).drop(
            endpoint
        )
        edges = edges.withColumnRenamed("leader", endpoint)
    return _simplify_edges(edges)


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    links_per_lane: int = LINKS_PER_LANE,
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from distinct ``source``, ``target``, ``weight`` edges.

    Ranks start uniform and always sum to 1. In each iteration, a node distributes its rank in
    proportion to its outgoing edge weights. Dangling nodes distribute it evenly to all nodes.

    Edges are partitioned once and cached, so only ranks are shuffled for the join. The edges of a
    high-degree node are salted into buckets of about ``links_per_lane``, and its rank is
    replicated to each bucket.
    """
    spark = edges.sparkSession
    with Scratch(spark, "page-rank") as scratch:
        edges = scratch.save(edges)
        nodes, node_count = scratch.save_and_measure(
            compute_out_weights(edges, links_per_lane), F.count("*")
        )

        ranked = nodes.withColumn("rank", lit(1.0 / max(node_count, 1)))
        with cached(build_salted_edges(edges, nodes)) as salted_edges:
            for _ in range(iterations if node_count else 0):
                node_inflows, total_inflow = scratch.save_and_measure(
                    inflows(salted_edges, ranked, damping), F.sum("inflow")
                )
                # Redistribute the remaining rank (teleportation and dangling nodes) uniformly.
                rank = zeroifnull("inflow") + (1.0 - total_inflow) / node_count
                ranked = nodes.join(node_inflows, "node", "left").withColumn(
                    "rank", rank
                )
        return Scratch(spark, "ranks").save(ranked.select("node", "rank"))


def compute_out_weights(edges: DataFrame, links_per_lane: int) -> DataFrame:
    """Return each ``node`` with its total ``out_weight`` and salt bucket count (``lanes``)."""
    sources = edges.select(col("source").alias("node"), "weight")
    targets = edges.select(col("target").alias("node"), lit(None).alias("weight"))
    salt_count = ceil(F.count("weight") / links_per_lane).alias("lanes")
    return (
        sources.union(targets)
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"), salt_count)
    )


def build_salted_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Salt, partition and sort edges for `inflows`, with each one's ``share`` of the out-weight."""
    salt = pmod(xxhash64("target"), greatest("lanes", lit(1))).alias("lane")
    share = (col("weight") / col("out_weight")).alias("share")
    return (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .select("source", salt, "target", share)
        .repartition(get_shuffle_partitions(edges.sparkSession), "source", "lane")
        .sortWithinPartitions("source", "lane")
    )


def inflows(links: DataFrame, ranked: DataFrame, damping: float) -> DataFrame:
    """Sum the damped rank contributions to each ``node`` as ``inflow``.

    ``ranked`` is the output of `compute_out_weights` with an added ``rank`` column.
    """
    all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    source_ranks = ranked.filter("lanes > 0").select(
        col("node").alias("source"), all_salts, "rank"
    )
    inflow = (damping * F.sum(col("rank") * col("share"))).alias("inflow")
    contributions = links.join(source_ranks, ["source", "lane"])
    return contributions.groupBy(col("target").alias("node")).agg(inflow)
