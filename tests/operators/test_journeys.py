from clickmill.functions.buckets import DAY_MS, HOUR_MS, WEEK_MS
from clickmill.operators import journeys
from clickmill.operators.journeys import SESSION_GAP_MS
from tests.support import MIDNIGHT_MS, activities, activity, collect_sorted_rows


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    gap_ms = SESSION_GAP_MS
    rows = [
        activity(0),
        activity(gap_ms),
        activity(2 * gap_ms, action_code=2),
        activity(3 * gap_ms + 1),
    ]

    sessions_df = journeys.sessions(activities(spark, rows))

    assert collect_sorted_rows(
        sessions_df, "start_ms", "end_ms", "activity_count", "purchase_count"
    ) == [
        (MIDNIGHT_MS, MIDNIGHT_MS + 2 * gap_ms, 3, 1),
        (MIDNIGHT_MS + 3 * gap_ms + 1, MIDNIGHT_MS + 3 * gap_ms + 1, 1, 0),
    ]


def test_entry_referrer_is_min_non_null_referrer_at_session_start(spark):
    tied_rows = [activity(referrer=referrer) for referrer in (None, "b", "a")]
    null_entry_rows = [activity(user_id=2, referrer=None), activity(1, user_id=2)]

    sessions_df = journeys.sessions(activities(spark, tied_rows + null_entry_rows))

    assert collect_sorted_rows(sessions_df, "user_id", "entry_referrer") == [
        (1, "a"),
        (2, None),
    ]


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(spark):
    steps_by_product = {
        1: [(0, 0), (0, 1), (0, 2)],
        2: [(0, 1), (1, 0), (2, 2), (HOUR_MS, 1)],
        3: [(0, 1), (1, 0), (2, 1), (WEEK_MS, 2)],
        4: [(0, 1), (1, 2)],
        5: [(0, 9)],
    }
    rows = [
        activity(offset_ms, product_id=product, action_code=action_code)
        for product, steps in steps_by_product.items()
        for offset_ms, action_code in steps
    ]
    assert collect_sorted_rows(
        journeys.compute_purchase_funnel(activities(spark, rows))
    ) == [
        (1, 1, 1, 1, 0),
        (2, 1, 1, 0, 1),
        (3, 1, 1, 1, 0),
        (4, 0, 0, 0, 1),
        (5, 0, 0, 0, 0),
    ]


def test_cart_add_is_abandoned_unless_purchased_within_one_day(spark):
    delays_ms = [-1, 0, DAY_MS, DAY_MS + 1]
    rows = [activity(product_id=delay_ms, action_code=1) for delay_ms in delays_ms]
    rows += [
        activity(delay_ms, product_id=delay_ms, action_code=2) for delay_ms in delays_ms
    ]

    result_df = journeys.count_abandoned_carts(activities(spark, rows))

    assert collect_sorted_rows(result_df, "product_id", "abandoned_count") == list(
        zip(delays_ms, [1, 0, 0, 1])
    )


def test_last_touch_attribution_uses_one_week_lookback_window(spark):
    touchpoints = [
        activity(-1, referrer="a"),
        activity(referrer="c"),
        activity(referrer="b"),
    ]
    purchases = [
        activity(WEEK_MS + offset_ms, action_code=2, referrer=None)
        for offset_ms in (0, 0, 1)
    ]

    result_df = journeys.compute_last_touch_attribution(
        activities(spark, touchpoints + purchases)
    )

    assert collect_sorted_rows(result_df, "credited_referrer", "purchase_count") == [
        ("b", 2),
        ("site", 1),
    ]
