from clickmill.functions.buckets import DAY_MS
from clickmill.operators.visitors import count_rolling_visitors
from clickmill.plans.traffic.queries import (
    hourly_distinct_visitors,
    visitor_count_sample,
)
from tests.support import MIDNIGHT_MS, activities, activity, collect_sorted_rows


def test_rolling_visitor_window_spans_seven_calendar_days(spark):
    visits = [(0, 1), (0, 2), (3, 2), (6, 3), (7, 3), (20, 1)]
    activities_df = activities(
        spark, [activity(day * DAY_MS, user_id=user_id) for day, user_id in visits]
    )

    expected = {0: (2, 2, 2), 3: (1, 0, 2), 6: (1, 1, 3), 7: (1, 0, 2), 20: (1, 0, 1)}
    assert collect_sorted_rows(count_rolling_visitors(activities_df)) == [
        (1001, MIDNIGHT_MS + day * DAY_MS, *counts) for day, counts in expected.items()
    ]


def test_visitor_count_sample_has_exact_counts_for_distinct_keys(spark, odd_store):
    all_rows = collect_sorted_rows(
        hourly_distinct_visitors(spark, odd_store).drop("activity_count")
    )

    sample = collect_sorted_rows(visitor_count_sample(spark, odd_store))

    assert len(set(sample)) == len(sample) == 100
    assert set(sample) < set(all_rows)
    assert (
        collect_sorted_rows(
            visitor_count_sample(spark, odd_store, size=len(all_rows) + 1)
        )
        == all_rows
    )
