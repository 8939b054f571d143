"""Next-day forecast of hourly views per product, using store-wide daily and weekly seasonality."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, least, lit, log, posexplode, zeroifnull

from clickmill.functions.buckets import DAY_MS, HOUR_MS
from clickmill.models.evaluation import BaselineComparison
from clickmill.operators.totals import hourly_views
from clickmill.scratch import materialize


def forecast_day(
    activities: DataFrame,
    day_ms: int,
    training_days: int,
    burst_factor: float | None = None,
) -> DataFrame:
    """Forecast the 24 hours from ``day_ms`` for every product viewed in the training period.

    Most products have too few views to estimate their own seasonality, so the store-wide total is
    forecast and then allocated by each product's share of training views. Rows also include
    ``baseline_views`` (the product's hourly mean) and the ``actual_views`` observed so far.

    If ``burst_factor`` is set, hourly training counts are capped at that multiple of the product's
    geometric mean, so a single bot cannot skew the forecast. Otherwise all views are counted.
    """
    start_ms = day_ms - training_days * DAY_MS
    views = materialize(
        hourly_views(activities, start_ms, day_ms + DAY_MS), "hourly-views"
    )
    adjusted_views = (
        col("view_count") if burst_factor is None else _capped_views(burst_factor)
    )
    training = views.where(col("hour_ms") < day_ms).withColumn("steady", adjusted_views)

    totals = np.zeros(training_days * 24)
    for hour_ms, count in training.groupBy("hour_ms").sum("steady").collect():
        totals[(hour_ms - start_ms) // HOUR_MS] = count
    hourly_factors = _predict_next_day(totals.reshape(training_days, 24)) / max(
        totals.sum(), 1
    )

    hours = posexplode(lit(hourly_factors.tolist())).alias("hour", "factor")
    forecasts = (
        training.groupBy("product_id")
        .agg(F.sum("view_count").alias("views"), F.sum("steady").alias("steady"))
        .select("*", hours)
        .withColumn("hour_ms", col("hour").cast("long") * HOUR_MS + day_ms)
    )
    actuals = views.where(col("hour_ms") >= day_ms)
    return forecasts.join(actuals, ["product_id", "hour_ms"], "left").select(
        "product_id",
        "hour_ms",
        zeroifnull("view_count").alias("actual_views"),
        (col("steady") * col("factor")).alias("forecast_views"),
        (col("views") / totals.size).alias("baseline_views"),
    )


def evaluate_forecast(forecasts: DataFrame) -> BaselineComparison:
    """Compare the sum of squared errors of ``forecast_day`` with the hourly-mean baseline."""
    errors = [
        F.sum((col(name) - col("actual_views")) ** 2)
        for name in ("forecast_views", "baseline_views")
    ]
    return BaselineComparison("squared forecast error", *forecasts.agg(*errors).first())


def _capped_views(burst_factor: float) -> Column:
    geometric_mean = exp(avg(log("view_count")).over(Window.partitionBy("product_id")))
    return least("view_count", geometric_mean * burst_factor)


def _predict_next_day(history: np.ndarray) -> np.ndarray:
    """Scale the overall hourly profile by the mean daily total for the same weekday."""
    same_weekday = history[-7::-7] if len(history) >= 7 else history
    return history.sum(axis=0) / max(history.sum(), 1) * same_weekday.sum(axis=1).mean()
