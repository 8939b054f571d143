from collections import Counter

import numpy as np
import pytest

from clickmill.functions.buckets import DAY_MS, HOUR_MS
from clickmill.models.forecast import forecast_day
from clickmill.plans.estimates.queries import hourly_view_forecast
from tests.support import (
    MIDNIGHT_MS,
    activities,
    activity,
    read_rows,
    collect_sorted_rows,
)


def test_forecast_outperforms_mean_baseline(spark, medium_store):
    hourly_views = Counter(
        (row["product_id"], (row["time_stamp"] - MIDNIGHT_MS) // HOUR_MS)
        for row in read_rows(medium_store, "activities")
        if 0 <= row["action_code"] <= 2
    )
    training_views = Counter(
        product for product, hour in hourly_views.elements() if -648 <= hour < 0
    )
    keys = [(product, hour) for product in sorted(training_views) for hour in range(24)]

    result_rows = collect_sorted_rows(hourly_view_forecast(spark, medium_store))

    assert [row[:3] for row in result_rows] == [
        (product, MIDNIGHT_MS + hour * HOUR_MS, hourly_views[product, hour])
        for product, hour in keys
    ]
    actual, forecast = (
        np.reshape([row[index] for row in result_rows], (-1, 24)) for index in (2, 3)
    )
    baseline = np.array(
        [[training_views[product] / 648] for product in sorted(training_views)]
    )
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()
    assert ((forecast - actual).sum(0) ** 2).sum() <= (
        (baseline - actual).sum(0) ** 2
    ).sum() / 2


def test_forecast_captures_daily_seasonality_without_target_day_leakage(spark):
    morning_views = [activity(9 * HOUR_MS - days * DAY_MS) for days in range(1, 8)]
    activities_df = activities(
        spark, morning_views + [activity(), activity(product_id=5)] * 50
    )

    forecast_df = forecast_day(activities_df, MIDNIGHT_MS, training_days=7)

    hourly_forecast = [
        views
        for _, views in collect_sorted_rows(forecast_df, "hour_ms", "forecast_views")
    ]
    assert hourly_forecast == pytest.approx([0] * 9 + [1] + [0] * 14)


def test_burst_is_damped_only_when_burst_factor_is_set(spark):
    hourly_views = [activity(-hours * HOUR_MS) for hours in range(1, 7 * 24 + 1)]
    activities_df = activities(spark, hourly_views + [activity(-HOUR_MS)] * 5000)

    damped_df = forecast_day(
        activities_df, MIDNIGHT_MS, training_days=7, burst_factor=10
    )
    undamped_df = forecast_day(activities_df, MIDNIGHT_MS, training_days=7)

    assert all(0.9 < row.forecast_views < 3 for row in damped_df.collect())
    assert max(row.forecast_views for row in undamped_df.collect()) == pytest.approx(
        24 * 5007 / 5168
    )
