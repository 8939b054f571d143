"""Compare sketch estimates with exact results. The large store forces every sketch to approximate."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from clickmill.plans.estimates import queries
from tests.support import connect_duckdb

DAY_MS_SQL = "floor(time_stamp / 86400000)::BIGINT * 86400000"


@pytest.fixture(params=["large_store", "odd_store"])
def store(request):
    return request.getfixturevalue(request.param)


def query_duckdb(store, sql):
    return connect_duckdb(store).sql(sql).fetchall()


def test_visitor_estimates_are_within_tolerance_at_every_grain(spark, store):
    week_ms_sql = "epoch_ms(date_trunc('week', epoch_ms(time_stamp)))"
    expected = {
        (product_id, grain, period_ms): counts
        for grain, period_sql in {
            "day": DAY_MS_SQL,
            "week": week_ms_sql,
            "all": "NULL",
        }.items()
        for product_id, period_ms, *counts in query_duckdb(
            store,
            f"""SELECT product_id, {period_sql}, count(*), count(DISTINCT user_id)
                FROM activities GROUP BY ALL""",
        )
    }

    actual = queries.approx_visitor_rollup(spark, store).collect()

    assert len(actual) == len(expected)
    within_tolerance = defaultdict(list)
    for row in actual:
        activity_count, visitor_count = expected[row[:3]]
        assert row.activity_count == activity_count
        assert row.visitor_estimate == pytest.approx(visitor_count, rel=0.2, abs=3)
        within_tolerance[row.grain].append(
            row.visitor_estimate == pytest.approx(visitor_count, rel=0.05, abs=1)
        )
    assert min(map(fmean, within_tolerance.values())) >= 0.95


def test_audience_overlap_is_within_tolerance_for_significant_referrer_pairs(
    spark, store
):
    audiences_sql = """SELECT referrer, list(DISTINCT user_id) FROM activities
        WHERE referrer IS NOT NULL GROUP BY ALL
        HAVING count(*) * 1000 >= (SELECT count(*) FROM activities)"""
    audiences = {
        referrer: set(user_ids)
        for referrer, user_ids in query_duckdb(store, audiences_sql)
    }

    actual = queries.approx_referrer_audience_overlap(spark, store).collect()

    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for referrer_a, referrer_b, union_estimate, intersection_estimate in actual:
        union_size = len(audiences[referrer_a] | audiences[referrer_b])
        tolerance = max(0.08 * union_size, 3)
        assert abs(union_estimate - union_size) <= tolerance
        assert (
            abs(
                intersection_estimate
                - len(audiences[referrer_a] & audiences[referrer_b])
            )
            <= tolerance
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, store):
    paid_price_sql = (
        "retail_price * (100 - product_discount_pct::BIGINT - cart_discount_pct)"
    )
    grouped_prices_sql = f"""SELECT (referrer, {DAY_MS_SQL}), list_sort(list({paid_price_sql}))
        FROM activities WHERE action_code = 2 GROUP BY ALL"""
    prices_by_group = dict(query_duckdb(store, grouped_prices_sql))

    actual = queries.approx_paid_price_quantiles(spark, store).collect()

    assert len(actual) == len(prices_by_group)
    for row in actual:
        prices = prices_by_group[row[:2]]
        assert row.purchase_count == len(prices)
        assert row.p50_cents <= row.p90_cents <= row.p99_cents
        for quantile, price_cents in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert price_cents in prices
            assert bisect_left(prices, price_cents) / len(prices) <= quantile + 0.005
            assert bisect_right(prices, price_cents) / len(prices) >= quantile - 0.005


def test_reports_all_heavy_users_and_excludes_light_users(spark, store):
    user_counts_sql = f"""SELECT (day_ms, user_id), (count(*), sum(count(*)) OVER (PARTITION BY day_ms))
        FROM (SELECT *, {DAY_MS_SQL} AS day_ms FROM activities) GROUP BY day_ms, user_id"""
    expected = dict(query_duckdb(store, user_counts_sql))

    actual = {
        row[:2]: row[2:] for row in queries.approx_heavy_users(spark, store).collect()
    }

    assert actual.keys() >= {
        key for key, (count, day_total) in expected.items() if count * 200 >= day_total
    }
    for key, (estimate, actual_day_total) in actual.items():
        count, day_total = expected[key]
        assert actual_day_total == day_total
        assert count * 400 >= day_total >= abs(estimate - count) * 400
