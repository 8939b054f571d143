"""Queries that aggregate traffic over the typed activity history."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.actions import ViewRule
from clickmill.functions.buckets import (
    DAY_MS,
    epoch_hour,
    hour_floor,
    hour_label,
    to_millis,
)
from clickmill.operators import totals, visitors
from clickmill.sources.tables import read_activities


def hourly_activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart-adds and purchases per product, referrer and clock hour."""
    return totals.compute_activity_totals(
        read_activities(spark, data_dir), hour_floor()
    )


def hourly_counts_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities per epoch hour, excluding cart-adds and purchases from views."""
    activities = read_activities(spark, data_dir)
    return totals.compute_activity_totals(activities, epoch_hour(), ViewRule.EXCLUSIVE)


def hourly_activity_local_zone(
    spark: SparkSession, data_dir: str, zone: str = "+05:30"
) -> DataFrame:
    """Count activities per referrer and hour in a store's local time zone."""
    return totals.compute_local_hourly_totals(read_activities(spark, data_dir), zone)


def first_ten_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten rows of the hourly report in key order."""
    report = totals.compute_activity_totals(
        read_activities(spark, data_dir), hour_label()
    )
    return totals.get_first_n_rows(report, ("product_id", "referrer", "hour_label"), 10)


def view_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four view-counting rules; their differences reveal unknown action codes."""
    return totals.compare_view_rules(read_activities(spark, data_dir))


def time_bucket_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hour labels to epoch hours, clock hours and days so that the layers can be joined."""
    return totals.build_bucket_crosswalk(read_activities(spark, data_dir))


def activity_by_input_prop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities and visitors by free-form tag, such as campaign or device."""
    return totals.compute_totals_by_tag(read_activities(spark, data_dir))


def referrer_conversion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart and purchase rates by product and referrer, with subtotals and a grand total."""
    return totals.build_conversion_cube(read_activities(spark, data_dir))


def top_products_by_referrer(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the best-selling products per referrer and day."""
    return totals.rank_best_sellers(read_activities(spark, data_dir), top_n)


def hourly_traffic_spikes(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2025-03-10",
    last_day: str = "2025-03-30",
) -> DataFrame:
    """Detect spikes in a product's hourly views relative to the same hour in the previous week."""
    activities = read_activities(spark, data_dir)
    return totals.detect_traffic_spikes(
        activities, to_millis(first_day), to_millis(last_day) + DAY_MS
    )


def hourly_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct visitor counts per product, referrer and hour label."""
    return visitors.count_distinct_visitors(
        read_activities(spark, data_dir), hour_label()
    )


def visitor_count_sample(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return exact visitor counts for an arbitrary sample of keys, as a spot check."""
    sample = visitors.sample_visitor_counts(
        read_activities(spark, data_dir), hour_label(), size
    )
    return sample.drop("activity_count")


def rolling_weekly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, first-time and trailing seven-day distinct visitors per product."""
    return visitors.count_rolling_visitors(read_activities(spark, data_dir))
