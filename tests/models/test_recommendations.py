import logging
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from clickmill.functions.buckets import to_millis
from clickmill.models import recommendations
from clickmill.models.recommendations import Recommender
from clickmill.plans.estimates.queries import product_recommendations
from tests.support import activities, activity, read_rows, collect_sorted_rows


def test_recommendations_exclude_seen_products_and_outperform_popularity(
    spark, medium_store, caplog
):
    caplog.set_level(logging.INFO, "clickmill")
    seen = defaultdict(set)
    held_out = defaultdict(set)
    split_ms = to_millis("2025-03-24")
    for row in read_rows(medium_store, "activities"):
        if 0 <= row["action_code"] <= 2:
            (seen if row["time_stamp"] < split_ms else held_out)[row["user_id"]].add(
                row["product_id"]
            )
    user_counts = Counter(product for products in seen.values() for product in products)
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    eligible = {
        user: [p for p in by_popularity if p not in seen[user]] for user in seen
    }
    relevant = {
        user: unseen
        for user in seen
        if (unseen := held_out[user].intersection(eligible[user]))
    }

    recommended = defaultdict(list)
    scores = defaultdict(list)
    for user, rank_no, product, score in collect_sorted_rows(
        product_recommendations(spark, medium_store)
    ):
        recommended[user].append(product)
        scores[user].append(score)
        assert rank_no == len(recommended[user])

    assert recommended.keys() <= seen.keys()
    for user, products in eligible.items():
        assert (
            len(set(recommended[user]) & set(products))
            == len(recommended[user])
            == len(products[:10])
        )
        assert scores[user] == sorted(scores[user], reverse=True)
    hit_rates = [
        fmean(
            not products.isdisjoint(rankings[user][:10])
            for user, products in relevant.items()
        )
        for rankings in (recommended, eligible)
    ]
    assert len(relevant) >= 500 and hit_rates[0] > hit_rates[1]
    logged_hit_rates = re.search(
        r"hit rate: model ([\d.]+), baseline ([\d.]+)", caplog.text
    ).groups()
    assert list(map(float, logged_hit_rates)) == pytest.approx(hit_rates)


def test_coviewed_products_rank_above_popular_products(spark):
    histories = {
        1: [10, 11],
        2: [10, 11],
        3: [10],
        4: [12],
        5: [12],
        6: [12],
        7: [10, 11, 12],
    }
    rows = [
        activity(step, user_id=user, product_id=product)
        for user, products in histories.items()
        for step, product in enumerate(products)
    ]

    result_df = (
        Recommender.fit(activities(spark, rows)).recommend().where("user_id IN (3, 7)")
    )

    assert collect_sorted_rows(result_df, "user_id", "rank_no", "product_id") == [
        (3, 1, 11),
        (3, 2, 12),
    ]


def test_recommends_equally_weighted_neighbours_of_high_degree_product(spark):
    hub = 1
    neighbours = range(100, 180)
    popular = range(200, 215)
    histories = [[hub], *([hub, neighbour] for neighbour in neighbours)] * 20
    histories += [[product] for product in popular] * 21
    rows = [
        activity(step, user_id=user, product_id=product)
        for user, products in enumerate(histories)
        for step, product in enumerate(products)
    ]
    recommender = Recommender.fit(activities(spark, rows))

    def collect_first_user_products(df):
        return {
            product
            for (product,) in collect_sorted_rows(df.where("user_id = 0"), "product_id")
        }

    assert collect_first_user_products(recommender.most_popular()) == set(popular[:10])
    assert collect_first_user_products(recommender.recommend()) == set(neighbours[:10])


def test_partition_count_scales_with_candidates_without_changing_results(
    spark, monkeypatch
):
    histories = [range(60), *(range(user % 70, user % 70 + 3) for user in range(400))]
    rows = [
        activity(step, user_id=user, product_id=product)
        for user, products in enumerate(histories)
        for step, product in enumerate(products)
    ]
    recommender = Recommender.fit(activities(spark, rows))
    expected = collect_sorted_rows(recommender.recommend())
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 300)
    monkeypatch.setattr(recommendations, "_PAGE_SIZE", 16)

    actual = recommender.recommend().selectExpr("*", "spark_partition_id()").collect()

    assert sorted(row[:-1] for row in actual) == expected and len(expected) == 4010
    assert max(Counter(row[-1] for row in actual).values()) <= 300
