"""Community detection: groups of nodes more densely connected than their degrees would predict."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from clickmill.scratch import limit_partitions, materialize
from clickmill.session import observing

# Update only a fraction of nodes per iteration so that neighbours do not swap labels indefinitely.
MOVE_FRACTION = 0.6


def communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign each ``node`` a ``community`` using modularity-based label propagation.

    ``edges`` must contain each ``source``/``target`` edge in both directions, with a positive
    ``weight`` and no self-loops. Every edge contributes to the label scores. Iteration stops when
    the recent or potential modularity improvement is at most ``tolerance``.
    """
    edges = materialize(edges, "links")
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes = materialize(
        limit_partitions(degrees.withColumn("community", col("node"))), "communities"
    )
    total_weight = nodes.agg(F.sum("degree")).first()[0]
    history = [-1.0] * 3
    for iteration in count() if total_weight else ():
        with observing(edges.sparkSession) as observation:
            metrics = (
                F.sum(col(name) / total_weight).alias(name)
                for name in ("gain", "best_gain")
            )
            best_moves = _find_best_moves(edges, nodes, total_weight).observe(
                observation, *metrics
            )
            should_move = (
                xxhash64("node", lit(iteration)) / 2.0**64 + 0.5 < MOVE_FRACTION
            )
            community = when(should_move, col("best")).otherwise(col("community"))
            updated_nodes = best_moves.select(
                "node", "degree", community.alias("community")
            )
            nodes = materialize(limit_partitions(updated_nodes), "communities")
        modularity = observation.get["gain"]
        if (
            min(modularity - history[-3], observation.get["best_gain"] - modularity)
            <= tolerance
        ):
            break
        history.append(modularity)
    return nodes.select("node", "community")


def _find_best_moves(
    edges: DataFrame, nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Compute each node's modularity ``gain`` in its current and its ``best`` community."""
    size_aggs = F.sum("degree").alias("volume"), F.count("*").alias("members")
    volumes = nodes.groupBy(col("community").alias("option")).agg(*size_aggs)
    candidates = (
        edges.join(nodes, col("target") == col("node"))
        .select("source", "community", "weight")
        .union(nodes.select("node", "community", lit(0)))
        .toDF("node", "option", "weight")
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    is_current = col("option") == col("community")
    degree = col("degree")
    gain = col("weight") - degree / total_weight * (
        col("volume") - when(is_current, degree).otherwise(0)
    )
    # A single transition is indistinguishable from noise, so degree-1 nodes keep their community.
    # Between two singletons, only the node with the larger id moves, to prevent label swaps.
    both_singletons = (col("members") == 1) & (col("community") == col("node"))
    is_eligible = is_current | (degree > 1) & ~(
        both_singletons & (col("option") > col("node"))
    )
    best = F.max(when(is_eligible, struct(gain.alias("gain"), is_current, "option")))
    return (
        candidates.join(nodes, "node")
        .join(volumes, "option")
        .groupBy(*nodes.columns)
        .agg(
            F.max(when(is_current, gain)).alias("gain"),
            best["gain"].alias("best_gain"),
            best["option"].alias("best"),
        )
    )
