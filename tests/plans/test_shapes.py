"""Check physical plans for the optimizations that keep queries fast on large tables."""

import re

import pytest

from clickmill.plans.catalog import get_all_queries
from clickmill.session import configured
from clickmill.sources import tables


@pytest.fixture
def plan_of(spark, small_store, capsys, monkeypatch):
    """Return a function that explains a query without auto-broadcast or small-table repartitioning."""
    monkeypatch.setattr(tables, "SMALL_FEED_BYTES_PER_CORE", 0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }

    def get_physical_plan(name):
        with configured(spark, conf):
            get_all_queries()[name](spark, small_store).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "hourly_activity_history",
        "hourly_activity_local_zone",
        "promo_conversion_lift",
        "promo_revenue_and_margin",
        "discount_and_margin_audit",
        "product_discount_response_model",
        "approx_paid_price_quantiles",
        "approx_heavy_users",
        "arrival_delay_profile",
    ],
)
def test_summary_query_shuffles_once_after_partial_aggregation(plan_of, name):
    _, pre_shuffle_plan = plan_of(name).split("Exchange")
    assert "partial_" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("promo_revenue_and_margin", "EqualTo(action_code,2)"),
        ("serving_view", "LessThan(time_stamp,"),
        ("batch_speed_reconciliation", "GreaterThanOrEqual(epoch_hour,"),
        ("hourly_traffic_spikes", "GreaterThanOrEqual(time_stamp,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: \[.*?\]", plan_of(name))
    )


def test_unused_columns_are_pruned(plan_of):
    expected_columns = (
        "time_stamp:bigint,product_id:bigint,referrer:string,action_code:int"
    )
    assert f"ReadSchema: struct<{expected_columns}>" in plan_of(
        "hourly_activity_history"
    )


def test_validation_regex_is_evaluated_once(plan_of):
    assert plan_of("running_totals_history").count("RLIKE") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of("top_products_by_referrer")
    )
    assert "TakeOrderedAndProject" in plan_of("first_ten_hourly_totals")


@pytest.mark.parametrize(
    "name",
    [
        "shopper_sessions",
        "ordered_purchase_funnel",
        "cart_abandonment",
        "last_touch_attribution",
        "promo_cohort_retention",
        "rolling_weekly_visitors",
        "message_provenance",
        "snapshot_reset_recovery",
        "offset_log_gaps_and_overlaps",
        "skipped_and_replayed_messages",
    ],
)
def test_window_and_range_queries_avoid_python_udfs_nested_loops_and_single_partition(
    plan_of, name
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )
