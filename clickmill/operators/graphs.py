"""Iterative graph algorithms using joins and aggregations, checkpointed to shared storage."""

from collections.abc import Iterator
from itertools import batched
from math import log, ulp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, stack, when, zeroifnull

from clickmill.operators.joins import MAX_BROADCAST_ROWS, join_as_struct
from clickmill.scratch import cached, cut_lineage, limit_partitions, materialize
from clickmill.session import get_shuffle_partition_count

# Number of PageRank iterations planned and run as one job between checkpoints.
STEPS_PER_CHECKPOINT = 6
# Number of Arrow batches that a task contracts at a time: one million edges by default.
CHUNK_BATCHES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component`` (the minimum node id).

    Each task first contracts its local edges. Alternating large-star and small-star steps (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014) then turn each component into a
    star in a logarithmic number of passes, without increasing the number of edges.
    """
    stars = materialize(
        limit_partitions(_contract_local_components(edges).distinct()), "links"
    )
    while not _is_star_forest(stars):
        stars = materialize(limit_partitions(_small_star(_large_star(stars))), "links")
    centres = stars.select("peer", "peer").distinct()
    return stars.union(centres).toDF("node", "component")


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Connect each ``node`` to ``peer``, the minimum node reachable within one chunk of edges."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, CHUNK_BATCHES):
            ids = [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            nodes, endpoints = np.unique(np.stack(ids), return_inverse=True)
            endpoints = endpoints.reshape(2, -1)
            parents = np.arange(len(nodes))
            while np.ptp(roots := parents[endpoints], axis=0).any():
                np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
            is_child = nodes != nodes[parents]
            yield pa.record_batch(
                {"node": nodes[is_child], "peer": nodes[parents][is_child]}
            )

    return edges.mapInArrow(contract_partition, "node long, peer long")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "peer", "peer", "node").alias("node", "peer")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("peer"))
    return join_as_struct(edges, min_neighbours, ["node"], "least").withColumn(
        "least", col("least.peer")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        col("peer") > col("node")
    )
    return larger_neighbours.select(
        col("peer").alias("node"), least("node", "least").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    return (
        _with_min_neighbour(edges)
        .select(new_node, "least")
        .toDF("node", "peer")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbour_aggs = F.min("peer").alias("least"), count("*").alias("degree")
    nodes = _symmetrize_edges(edges).groupBy("node").agg(*neighbour_aggs)
    return nodes.where((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``in_weight`` and a normalized ``score``.

    ``edges`` has one row per ``source`` and ``target`` with a ``weight``, which may be 0. The walk
    follows an edge with probability ``damping``; otherwise, or at a dangling node, it teleports to
    a random node. Iteration stops once a step's total (L1) score change is within ``tolerance``.

    Scores are proportional to the solution of ``visits = 1 + inflow``, which needs no global sum
    between steps, so several steps run as one job.
    """
    edges = materialize(edges, "links")
    endpoints = stack(
        lit(2), "source", "weight", lit(None), "target", lit(None), "weight"
    )
    nodes = materialize(
        edges.select(endpoints.alias("node", "out_weight", "in_weight"))
        .groupBy("node")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("out_weight", "in_weight")
            )
        ),
        "nodes",
    )
    node_count = nodes.count()
    # If the ranks are small enough to broadcast, partition edges by target so that a step needs no
    # shuffle. Otherwise partition by source. A node has at most one edge to each other node.
    # Every step broadcasts the ranks again, so the limit applies to the total across all steps.
    max_steps = max(-log(max(tolerance, ulp(1))) / (1 - damping), STEPS_PER_CHECKPOINT)
    can_broadcast = node_count * max_steps <= MAX_BROADCAST_ROWS
    partitioned = _transition_probabilities(edges, nodes, damping).repartition(
        get_shuffle_partition_count(edges.sparkSession),
        "target" if can_broadcast else "source",
    )
    ranks = nodes.select("node", lit(1 / (1 - damping)).alias("visits"))
    with cached(partitioned) as transitions:
        converged = transitions.count() == 0
        while not converged:
            for _ in range(STEPS_PER_CHECKPOINT):
                ranks = _pagerank_step(
                    transitions,
                    ranks.hint("broadcast" if can_broadcast else "shuffle_hash"),
                )
            ranks, residual = _checkpoint_ranks(ranks, node_count)
            converged = residual <= tolerance

    score = col("visits") / ranks.agg(F.sum("visits")).scalar()
    return nodes.join(ranks, "node").select("node", "in_weight", score.alias("score"))


def _checkpoint_ranks(ranks: DataFrame, node_count: int) -> tuple[DataFrame, float]:
    """Checkpoint and rescale the ranks; return them with the last step's relative L1 change."""
    observation = Observation()
    observed = ranks.observe(
        observation,
        F.sum("visits").alias("visits"),
        F.sum("before").alias("before"),
        F.sum(F.abs(col("visits") - col("before"))).alias("moved"),
    )
    checkpointed = cut_lineage(observed)
    metrics = observation.get
    # At convergence teleport outflow equals inflow; enforcing it removes the slowest-decaying error.
    scale = node_count / (metrics["before"] - metrics["visits"] + node_count)
    rescaled = checkpointed.select(
        "node", (1 + (col("visits") - 1) * scale).alias("visits")
    )
    return rescaled, metrics["moved"] / metrics["visits"]


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute damped transition probabilities, adding a zero-probability self-loop per node."""
    probability = col("weight") / col("out_weight") * damping
    weighted_edges = edges.where(col("weight") > 0).join(
        nodes, col("source") == col("node")
    )
    self_loops = nodes.select("node", "node", lit(0.0))
    return weighted_edges.select("source", "target", probability.alias("share")).union(
        self_loops
    )


def _pagerank_step(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    contributions = transitions.join(ranks, col("source") == col("node"))
    return contributions.groupBy(col("target").alias("node")).agg(
        (1 + F.sum(col("share") * col("visits"))).alias("visits"),
        F.max(when(col("source") == col("target"), col("visits"))).alias("before"),
    )
