from clickmill.functions.buckets import DAY_MS, hour_floor
from clickmill.operators import totals
from tests.support import MIDNIGHT_MS, activities, activity, collect_sorted_rows


def test_key_with_only_unknown_action_codes_has_zero_counts(spark):
    totals_df = totals.compute_activity_totals(
        activities(spark, [activity(action_code=3)]), hour_floor()
    )
    assert collect_sorted_rows(totals_df) == [(1001, "site", MIDNIGHT_MS, 0, 0, 0)]


def test_grand_total_is_zero_for_empty_input(spark):
    cube_df = totals.build_conversion_cube(activities(spark, []))
    assert collect_sorted_rows(cube_df) == [("all", None, None, 0, 0, 0, None, None)]


def test_spike_baseline_uses_same_hour_of_previous_seven_days(spark):
    views_by_days_ago = {0: 6, 1: 6, 7: 7, 8: 100}
    rows = [
        activity(-days_ago * DAY_MS)
        for days_ago, views in views_by_days_ago.items()
        for _ in range(views)
    ]

    def collect_spikes(rows):
        return collect_sorted_rows(
            totals.detect_traffic_spikes(
                activities(spark, rows), MIDNIGHT_MS, MIDNIGHT_MS + DAY_MS
            )
        )

    assert collect_spikes(rows) == [(1001, MIDNIGHT_MS, 6, 13, 42 / 13)]
    assert collect_spikes([*rows, activity(-DAY_MS)]) == []
