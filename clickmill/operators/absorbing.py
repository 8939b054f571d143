"""Expected visit counts for a large, sparse absorbing Markov chain with won and lost end states.

A chain has columns ``source``, ``target`` and ``p``, where a null target is the won state. Its
fundamental matrix is dense, but only the diagonal and the won column are needed. States are split
into a few high-traffic *hubs* and a long tail. The tail is eliminated (a Schur complement) by
iteratively applying its sparse matrix, which is never multiplied by itself; only the small hub
matrix is inverted.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, getbit, lit, when, xxhash64

from clickmill.operators.joins import MAX_BROADCAST_ROWS
from clickmill.scratch import materialize, new_scratch_path
from clickmill.session import get_shuffle_partition_count

# The join-based solver splits walks by source state to stay below this many rows.
MAX_WALK_ROWS = 200_000_000

_MATRIX_SCHEMA = "source string, target string, p double"


def solve_absorbing_chain(
    chain: DataFrame, states: DataFrame, hubs: Sequence[str], tolerance: float
) -> DataFrame:
    """Compute the win probability (``wins``) and ``returns`` for each ``source`` in ``states``.

    ``returns`` is the expected number of visits to the starting state, including the first. Tail
    walks are truncated once the remainder could add less than ``tolerance`` to any probability.
    """
    chain = materialize(chain, "chain")
    tail = states.where(~col("source").isin(hubs))
    tail_size = tail.count()
    if not tail_size:
        visits = _hub_fundamental_matrix(chain, hubs)
    elif tail_size + chain.count() <= MAX_BROADCAST_ROWS:
        tail_states = [row.source for row in tail.collect()]
        return _solve_in_tasks(chain, hubs, tail_states, tolerance)
    else:
        visits = _solve_by_joins(chain, tail, hubs, tolerance / tail_size)
    return visits.groupBy("source").agg(
        F.sum(when(col("target").isNull(), col("p")).otherwise(0.0)).alias("wins"),
        F.sum(when(col("target") == col("source"), col("p"))).alias("returns"),
    )


def _solve_in_tasks(
    chain: DataFrame, hubs: Sequence[str], tail: Sequence[str], tolerance: float
) -> DataFrame:
    """Solve the fundamental matrix column by column, with the sparse chain copied to each task."""
    names = [*hubs, None, *tail]
    dense_size = len(hubs) + 1
    state_index = {name: index for index, name in enumerate(names)}
    edges = chain.toArrow()
    sources, targets = (
        np.array([state_index[n] for n in edges[i].to_pylist()], int) for i in (0, 1)
    )
    size = len(names)
    probabilities = edges["p"].to_numpy()

    def make_matvec(mask: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        rows = sources[mask]
        cols = targets[mask]
        weights = probabilities[mask]
        return lambda vector: np.bincount(rows, weights * vector[cols], size)

    step_from_hubs = make_matvec(sources < dense_size)
    step_from_tail = make_matvec(sources >= dense_size)
    step_within_tail = make_matvec((sources >= dense_size) & (targets >= dense_size))
    # If at least half the walks from each state exit the tail in n steps, the mean exit time <= 2n.
    survival_probs, exit_time_bound = np.ones(size), 0
    while survival_probs.max() > 0.5:
        survival_probs, exit_time_bound = (
            step_within_tail(survival_probs),
            exit_time_bound + 2,
        )

    def propagate_through_tail(vector: np.ndarray) -> np.ndarray:
        """Weight ``vector`` by the expected visits of walks that pass only through the tail."""
        total = vector.copy()
        term = step_from_tail(vector)
        while term.max() * exit_time_bound > tolerance:
            total += term
            term = step_within_tail(term)
        return total

    def compute_visits_to(state: int) -> np.ndarray:
        return propagate_through_tail(np.eye(1, size, state)[0])

    spark = chain.sparkSession
    hub_columns = _map_states(
        spark,
        dense_size,
        lambda hub: step_from_hubs(compute_visits_to(hub))[:dense_size],
    )
    hub_transitions = np.array(
        [column for _, column in sorted(hub_columns.collect())]
    ).T
    hub_visits = _invert_matrix(np.identity(dense_size) - hub_transitions)
    win_probs = propagate_through_tail(np.pad(hub_visits[:, -1], (0, len(tail))))

    def solve_state(state: int) -> list[float]:
        if state < dense_size:
            return [win_probs[state], hub_visits[state, state]]
        direct_visits = compute_visits_to(state)
        visits_from_hubs = (
            hub_visits * step_from_hubs(direct_visits)[:dense_size]
        ).sum(axis=1)
        visits_via_hubs = propagate_through_tail(
            np.pad(visits_from_hubs, (0, len(tail)))
        )
        return [win_probs[state], direct_visits[state] + visits_via_hubs[state]]

    state_lookup = spark.createDataFrame(
        pa.table({"id": range(size), "source": names})
    ).dropna()
    solved = _map_states(spark, size, solve_state).join(state_lookup, "id")
    return solved.select("source", *(solved.values[i] for i in (0, 1))).toDF(
        "source", "wins", "returns"
    )


def _map_states(
    spark: SparkSession, count: int, compute: Callable[[int], Sequence]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [compute(state) for state in batch["id"].to_pylist()]
            yield batch.append_column(
                "values", pa.array(values, pa.list_(pa.float64()))
            )

    states = spark.range(count, numPartitions=get_shuffle_partition_count(spark))
    return states.mapInArrow(map_batches, "id long, values array<double>")


def _solve_by_joins(
    chain: DataFrame, tail: DataFrame, hubs: Sequence[str], tolerance: float
) -> DataFrame:
    """Return terms that sum to the fundamental matrix's full diagonal and full won column."""
    from_hub = col("source").isin(hubs)
    is_won = col("target").isNull()
    to_hub = is_won | col("target").isin(hubs)
    hub_to_tail = chain.where(from_hub & ~to_hub)
    tail_to_hub = chain.where(~from_hub & to_hub)

    # Keep only the tail walks that return to their source, or that start or end at a hub.
    path = new_scratch_path(chain.sparkSession, "tail-walks")
    for walks in _iter_walk_distributions(
        tail, chain.where(~from_hub & ~to_hub), tolerance
    ):
        closed_walks = walks.where(col("source") == col("target"))
        tail_terms = closed_walks.union(_multiply_matrices(walks, tail_to_hub)).union(
            _multiply_matrices(hub_to_tail, walks)
        )
        tail_terms.write.mode("append").parquet(path)
    tail_terms = materialize(
        _sum_matrix_entries(
            chain.sparkSession.read.schema(_MATRIX_SCHEMA).parquet(path)
        ),
        "tail",
    )
    exit_terms = tail_terms.where(to_hub)
    entry_terms = tail_terms.where(from_hub)
    hub_visits = _hub_fundamental_matrix(
        chain.where(from_hub & to_hub).union(
            _multiply_matrices(hub_to_tail, exit_terms)
        ),
        hubs,
    )

    # A walk from the tail reaches a hub, moves between hubs, then wins or returns to its source.
    return_terms = (
        exit_terms.toDF("state", "source", "out")
        .join(entry_terms.toDF("target", "state", "back"), "state")
        .join(hub_visits, ["source", "target"])
        .select("state", "state", col("out") * col("p") * col("back"))
    )
    return (
        hub_visits.union(tail_terms)
        .union(_multiply_matrices(exit_terms, hub_visits.where(is_won)))
        .union(return_terms)
    )


def _iter_walk_distributions(
    states: DataFrame, edges: DataFrame, tolerance: float
) -> Iterator[DataFrame]:
    """Yield each source state's walk distribution after every step, in batches of sources."""
    pending = [(states.select("source", "source", lit(1.0)).toDF(*edges.columns), 0)]
    while pending:
        walks, split_depth = pending.pop()
        walks = materialize(walks, "walks")
        row_count = walks.count()
        if row_count > MAX_WALK_ROWS and split_depth < 64:
            hash_bit = getbit(xxhash64("source"), lit(split_depth))
            pending += [
                (walks.where(hash_bit == bit), split_depth + 1) for bit in (0, 1)
            ]
        elif row_count:
            yield walks
            pending.append(
                (
                    _multiply_matrices(walks, edges).where(col("p") > tolerance),
                    split_depth,
                )
            )


def _hub_fundamental_matrix(chain: DataFrame, hubs: Sequence[str]) -> DataFrame:
    """Compute the fundamental matrix of a chain over the hubs and the won state."""
    states = [*hubs, None]
    state_index = {state: index for index, state in enumerate(states)}
    matrix = np.identity(len(states))
    for source, target, p in _sum_matrix_entries(chain).collect():
        matrix[state_index[source], state_index[target]] -= p
    visits = _invert_matrix(matrix)[: len(hubs)]
    sources, targets = np.nonzero(visits > 0)
    names = pa.array(states, pa.string())
    entries = {"source": names.take(sources), "target": names.take(targets)}
    return chain.sparkSession.createDataFrame(
        pa.table(entries | {"p": visits[sources, targets]})
    )


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a diagonally dominant matrix by Gauss-Jordan elimination; no pivoting is needed.

    ``np.linalg.inv`` can deadlock in OpenBLAS once the process has forked to start Spark.
    """
    inverse = matrix.copy()
    for index in range(len(inverse)):
        pivot = inverse[index, index]
        factors = inverse[:, index].copy()
        inverse[:, index], inverse[index, index], factors[index] = 0.0, 1.0, 0.0
        inverse[index] /= pivot
        inverse -= np.outer(factors, inverse[index])
    return inverse


def _sum_matrix_entries(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("source", "target").agg(F.sum("p").alias("p"))


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices with columns ``source``, ``target`` and ``p``."""
    terms = left.toDF("source", "via", "first").join(
        right.toDF("via", "target", "second"), "via"
    )
    return _sum_matrix_entries(terms.withColumn("p", col("first") * col("second")))
