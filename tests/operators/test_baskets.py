from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from clickmill.functions.buckets import DAY_MS
from clickmill.operators import baskets
from clickmill.operators.baskets import find_copurchased_pairs, find_purchase_groups
from tests.odd_store import make_edge_case_activities
from tests.support import activities, activity, collect_sorted_rows


def count_joint_buyers(rows, min_share_pct=0):
    daily_baskets = defaultdict(set)
    product_buyers = defaultdict(set)
    pair_buyers = defaultdict(set)
    for row in rows:
        if row["action_code"] == 2:
            daily_baskets[row["user_id"], row["time_stamp"] // DAY_MS].add(
                row["product_id"]
            )
            product_buyers[row["product_id"]].add(row["user_id"])
    for (user, _), products in daily_baskets.items():
        for pair in combinations(sorted(products), 2):
            pair_buyers[pair].add(user)
    return sorted(
        (*pair, len(users))
        for pair, users in pair_buyers.items()
        if 100 * len(users)
        >= max(200, *(min_share_pct * len(product_buyers[product]) for product in pair))
    )


def make_purchases(user, products, day=0):
    return [
        activity(day * DAY_MS, user_id=user, product_id=product, action_code=2)
        for product in products
    ]


@pytest.mark.parametrize("tile_products", [1, 3])
def test_tiled_pair_counts_match_brute_force(spark, tile_products):
    rows = make_edge_case_activities(Random(3), 4000)

    pairs_df = find_copurchased_pairs(activities(spark, rows), tile_products)

    assert (
        collect_sorted_rows(pairs_df, "product_a", "product_b", "pair_buyers")
        == count_joint_buyers(rows)
        != []
    )


@pytest.mark.parametrize("min_share_pct", [0, 3, 10])
def test_finds_all_pairs_with_multiple_large_basket_accounts(
    spark, monkeypatch, min_share_pct
):
    monkeypatch.setattr(baskets, "WIDE_BASKET", 8)
    rng, rows = Random(min_share_pct), []
    for user in range(900):
        rows += make_purchases(user, rng.choices(range(40), range(1, 41), k=2))
    for user in range(-6, 0):
        rows += make_purchases(user, rng.sample(range(40), 25))
        rows += make_purchases(user, rng.sample(range(40), 9), day=1)

    pairs_df = find_copurchased_pairs(
        activities(spark, rows), min_share_pct=min_share_pct
    )

    expected = count_joint_buyers(rows, min_share_pct)
    assert (
        collect_sorted_rows(pairs_df, "product_a", "product_b", "pair_buyers")
        == expected
        != []
    )


def test_counts_full_catalogue_basket_without_pair_explosion(spark):
    """Enumerating every pair in this basket would produce 20 billion rows."""
    small_basket_df = activities(spark, make_purchases(2, [3, 8]))
    product_ids = explode(sequence(lit(1), lit(200_000)))
    large_basket_df = activities(spark, [activity(action_code=2)]).withColumn(
        "product_id", product_ids
    )

    assert collect_sorted_rows(
        find_copurchased_pairs(small_basket_df.union(large_basket_df))
    ) == [(3, 8, 2, 2, 2, 1.0)]


def test_large_basket_avoids_pair_explosion_when_daily_buyer_has_more_products(spark):
    product_ids = explode(sequence(lit(1), lit(100_000)))
    large_basket_df = activities(spark, make_purchases(1, [0])).withColumn(
        "product_id", product_ids
    )
    daily_buyer_columns = {
        "user_id": lit(2),
        "time_stamp": col("product_id").cast("long") * -DAY_MS,
    }
    daily_buyer_df = large_basket_df.withColumns(daily_buyer_columns).union(
        activities(spark, make_purchases(2, [3, 8]))
    )

    assert collect_sorted_rows(
        find_copurchased_pairs(large_basket_df.union(daily_buyer_df)),
        "product_a",
        "product_b",
    ) == [(3, 8)]


def test_groups_products_only_with_at_least_three_percent_buyer_overlap(spark):
    rows = make_purchases(100, [3])
    for user in range(100):
        basket_size = 2 if user < 3 else 1
        rows += make_purchases(user, [1, 2][:basket_size]) + make_purchases(
            user, [3, 4][:basket_size], day=1
        )

    groups_df = find_purchase_groups(activities(spark, rows))

    assert collect_sorted_rows(groups_df) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 1),
    ]
