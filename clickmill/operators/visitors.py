"""Exact counts of distinct visitors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from clickmill.functions.buckets import DAY_MS, floor_div
from clickmill.operators.joins import MAX_BROADCAST_ROWS, null_safe_semi_join


def count_distinct_visitors(activities: DataFrame, bucket: Column) -> DataFrame:
    """Count distinct users and rows per product, referrer and time bucket, across all actions."""
    return activities.groupBy("product_id", "referrer", bucket).agg(
        count_distinct("user_id").alias("visitor_count"),
        count("*").alias("activity_count"),
    )


def sample_visitor_counts(
    activities: DataFrame, bucket: Column, num_keys: int
) -> DataFrame:
    """Count distinct visitors for ``num_keys`` arbitrary keys, shuffling only those keys' users."""
    visits = activities.select("product_id", "referrer", bucket, "user_id")
    key = visits.columns[:3]
    sampled_keys = visits.select(*key).distinct().limit(num_keys)
    if num_keys <= MAX_BROADCAST_ROWS:
        sampled_keys = broadcast(sampled_keys)
    return count_distinct_visitors(
        null_safe_semi_join(visits, sampled_keys, key), col(key[-1])
    )


def count_rolling_visitors(activities: DataFrame, days: int = 7) -> DataFrame:
    """Count daily, first-time and trailing-window visitors per product and active day.

    Each visit counts its user until it leaves the trailing window or the user visits again.
    A user's spans never overlap, so they are aggregated first and only the counts are exploded
    across the days they cover.
    """
    day = floor_div("time_stamp", DAY_MS).alias("day")
    visits = activities.select("product_id", "user_id", day).distinct()
    window = Window.partitionBy("product_id", "user_id").orderBy("day")
    spans = (
        visits.withColumn(
            "span", least(lead("day").over(window) - col("day"), lit(days))
        )
        .withColumn("is_first", lag("day").over(window).isNull())
        .groupBy("product_id", "day", "span")
        .agg(count("*").alias("users"), count_if("is_first").alias("new_users"))
    )
    span_days = spans.withColumn("later", explode(sequence(lit(0), col("span") - 1)))
    day_ms = ((col("day") + col("later")) * DAY_MS).alias("day_ms")
    is_visit_day = col("later") == 0
    return (
        span_days.groupBy("product_id", day_ms)
        .agg(
            F.sum(when(is_visit_day, col("users"))).alias("day_visitors"),
            F.sum(when(is_visit_day, col("new_users"))).alias("new_visitors"),
            F.sum("users").alias("week_visitors"),
        )
        .where(col("day_visitors").isNotNull())
    )
