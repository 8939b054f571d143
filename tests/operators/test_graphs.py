from contextlib import redirect_stdout
from io import StringIO
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from clickmill.operators import graphs
from clickmill.operators.journeys import SESSION_GAP_MS
from clickmill.plans.shoppers.queries import product_browse_rank
from tests.support import make_df, read_rows, collect_sorted_rows

EDGE_SCHEMA = "source long, target long, weight long"


def compute_stationary_distribution(weights, damping):
    n = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        weights, out_weights, out=np.full((n, n), 1 / n), where=out_weights > 0
    )
    probs = np.full(n, 1 / n)
    for _ in range(500):
        probs = (
            damping * (probs[:, None] * transition_matrix).sum(axis=0)
            + (1 - damping) / n
        )
    return probs.tolist()


def test_connected_components_merge_long_paths_across_partitions(spark):
    nodes = Random(0).sample(range(-300, 300), 600)
    paths = [nodes[:400], nodes[400:598], nodes[598:]]
    edges_df = make_df(
        spark, "a long, b long", [edge for path in paths for edge in pairwise(path)]
    )

    components_df = graphs.connected_components(edges_df.repartition(8))

    assert collect_sorted_rows(components_df) == sorted(
        (node, min(path)) for path in paths for node in path
    )


def test_empty_graph_has_no_components(spark):
    assert (
        collect_sorted_rows(
            graphs.connected_components(make_df(spark, "a long, b long", []))
        )
        == []
    )


def test_browse_rank_matches_stationary_distribution(spark, odd_store):
    rows = [
        row for row in read_rows(odd_store, "activities") if row["action_code"] == 0
    ]
    views = sorted(
        (row["user_id"], row["time_stamp"], row["product_id"]) for row in rows
    )
    products = sorted({product for *_, product in views})
    weights = np.zeros((len(products), len(products)))
    for (user, view_ms, source), (next_user, next_view_ms, target) in pairwise(views):
        if (
            user == next_user
            and source != target
            and next_view_ms - view_ms <= SESSION_GAP_MS
        ):
            weights[products.index(source), products.index(target)] += 1

    actual_products, in_weights, scores = zip(
        *collect_sorted_rows(product_browse_rank(spark, odd_store))
    )

    assert list(actual_products) == products
    assert list(in_weights) == weights.sum(axis=0).tolist()
    assert scores == pytest.approx(
        compute_stationary_distribution(weights, 0.85), abs=1e-9
    )


def test_pagerank_shuffle_join_fallback_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_ROWS", 0)
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (3, 3, 0)]
    weights = np.zeros((4, 4))
    for source, target, weight in edges:
        weights[source, target] = weight

    ranks_df = graphs.pagerank(make_df(spark, EDGE_SCHEMA, edges), damping=0.2)

    scores = [score for *_, score in collect_sorted_rows(ranks_df)]
    assert scores == pytest.approx(
        compute_stationary_distribution(weights, 0.2), abs=1e-9
    )


def test_pagerank_uses_shuffle_join_when_rows_across_iterations_exceed_broadcast_limit(
    spark, monkeypatch
):
    plans = []
    original_cut_lineage = graphs.cut_lineage

    def cut_lineage_and_record_plan(df):
        checkpointed_df = original_cut_lineage(df)
        with redirect_stdout(StringIO()) as plan:
            df.explain()
        plans.append(plan.getvalue())
        return checkpointed_df

    monkeypatch.setattr(graphs, "cut_lineage", cut_lineage_and_record_plan)
    monkeypatch.setattr(graphs, "MAX_BROADCAST_ROWS", 100)
    cycle_edges = [(node, (node + 1) % 50, 1) for node in range(50)]

    ranks_df = graphs.pagerank(make_df(spark, EDGE_SCHEMA, cycle_edges))

    assert [score for *_, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        [1 / 50] * 50
    )
    assert (
        min(plan.count("ShuffledHashJoin") for plan in plans)
        >= graphs.STEPS_PER_CHECKPOINT
    )
