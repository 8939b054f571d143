"""View, cart-add and purchase counts by product, referrer, time and tag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode_outer,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    stack,
    struct,
    try_divide,
    when,
)

from clickmill.functions import buckets
from clickmill.functions.actions import (
    ViewRule,
    action_counts,
    is_known_action,
    is_purchase,
    is_view,
    sum_action_counts,
)
from clickmill.functions.buckets import DAY_MS, day_floor, hour_floor
from clickmill.operators.joins import join_as_struct
from clickmill.schemas import COUNT_COLUMNS


def compute_activity_totals(
    activities: DataFrame, bucket: Column, rule: ViewRule = ViewRule.STRICT
) -> DataFrame:
    """Compute action counts per product, referrer and time bucket, for batch or streaming input.

    Nothing is filtered before grouping, so a key with only unknown codes gives a row of zeros.
    """
    return activities.groupBy("product_id", "referrer", bucket).agg(
        *action_counts(rule)
    )


def compute_totals_with_visitors(
    activities: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute action counts and the exact number of distinct users per key.

    The first shuffle key includes ``user_id``, which spreads a hot key across all tasks.
    """
    per_user = activities.groupBy(*key, "user_id").agg(*action_counts())
    return per_user.groupBy(*key).agg(
        *sum_action_counts(), count("*").alias("visitor_count")
    )


def compute_totals_by_tag(activities: DataFrame) -> DataFrame:
    """Compute action and visitor counts per tag, grouping untagged activities under a null tag."""
    tag = explode_outer("input_props").alias("prop_key", "prop_value")
    tagged = activities.select(tag, "user_id", "action_code")
    return compute_totals_with_visitors(tagged, ("prop_key", "prop_value"))


def compute_local_hourly_totals(activities: DataFrame, timezone: str) -> DataFrame:
    """Compute action counts per referrer and local hour, including each hour's local day."""
    hour = buckets.local_hour_start("time_stamp", timezone).alias("hour_ms")
    totals = activities.groupBy("referrer", hour).agg(*action_counts())
    return totals.select(
        "referrer",
        "hour_ms",
        buckets.local_day_start("hour_ms", timezone).alias("day_ms"),
        buckets.local_hour_of_day("hour_ms", timezone).alias("local_hour"),
        *COUNT_COLUMNS,
    )


def get_first_n_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order with ``row_no``. No task sorts more rows."""
    first_rows = df.orderBy(*order).limit(n)
    other_cols = [name for name in df.columns if name not in order]
    sorted_rows = sort_array(collect_list(struct(*order, *other_cols)))
    numbered = first_rows.select(posexplode(sorted_rows).alias("position", "row"))
    return numbered.select(
        (col("position") + 1).alias("row_no"), *(f"row.{name}" for name in df.columns)
    )


def build_conversion_cube(activities: DataFrame) -> DataFrame:
    """Compute cart and purchase rates per product and referrer, with subtotals and a grand total.

    Levels are rolled up from the finest grain to avoid duplicating the activities for each level.
    The grand total row is present even for empty input.
    """
    product = col("product_id")
    referrer = col("referrer")
    null = lit(None)
    key = ("level", "product_id", "referrer")
    levels = stack(
        lit(4),
        *(lit("product_referrer"), product, referrer),
        *(lit("product"), product, null),
        *(lit("referrer"), null, referrer),
        *(lit("all"), null, null),
    )
    zero_total = activities.sparkSession.sql("VALUES ('all', NULL, NULL, 0, 0, 0)")
    return (
        activities.groupBy(product, referrer)
        .agg(*action_counts())
        .select(levels.alias(*key), *COUNT_COLUMNS)
        .union(zero_total)
        .groupBy(*key)
        .agg(*sum_action_counts())
        .withColumn("cart_rate", try_divide("cart_count", "view_count"))
        .withColumn("purchase_rate", try_divide("purchase_count", "view_count"))
    )


def rank_best_sellers(activities: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the most purchased products per referrer and day, with their share of purchases.

    The window computes only the rank, so each task can prune to its local top N
    before the shuffle; group totals are joined afterwards.
    """
    group_key = ("referrer", "day_ms")
    order = (desc("purchase_count"), desc("view_count"), "product_id")
    top_products = (
        compute_activity_totals(activities, day_floor())
        .where(col("purchase_count") > 0)
        .withColumn(
            "rank_no", row_number().over(Window.partitionBy(*group_key).orderBy(*order))
        )
        .where(col("rank_no") <= top_n)
    )
    purchase_totals = (
        activities.where(is_purchase()).groupBy("referrer", day_floor()).count()
    )
    return join_as_struct(
        top_products, purchase_totals, group_key, "whole", "inner"
    ).select(
        *group_key,
        "rank_no",
        "product_id",
        "purchase_count",
        "view_count",
        (col("purchase_count") / col("whole.count")).alias("purchase_share"),
    )


def hourly_views(activities: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Count views per product and clock hour in a time range, omitting hours with no views."""
    views = activities.where(
        is_view() & buckets.in_time_range("time_stamp", start_ms, end_ms)
    )
    return views.groupBy("product_id", hour_floor()).agg(count("*").alias("view_count"))


def detect_traffic_spikes(
    activities: DataFrame,
    start_ms: int,
    end_ms: int,
    min_views: int = 5,
    factor: int = 3,
    baseline_days: int = 7,
) -> DataFrame:
    """Find hours in a range whose views exceed ``factor`` times that hour's mean on prior days."""
    lookback_ms = baseline_days * DAY_MS
    baseline_window = (
        Window.partitionBy("product_id", pmod("hour_ms", lit(DAY_MS)))
        .orderBy("hour_ms")
        .rangeBetween(-lookback_ms, -DAY_MS)
    )
    baseline = coalesce(F.sum("view_count").over(baseline_window), lit(0))
    scaled_views = col("view_count") * baseline_days
    return (
        hourly_views(activities, start_ms - lookback_ms, end_ms)
        .withColumn("baseline_views", baseline)
        .where((col("hour_ms") >= start_ms) & (col("view_count") >= min_views))
        .where(scaled_views > col("baseline_views") * factor)
        .withColumn("ratio", try_divide(scaled_views, "baseline_views"))
    )


def compare_view_rules(activities: DataFrame) -> DataFrame:
    """Count views per product and day under each ``ViewRule``, listing any unknown action codes."""
    # Pre-aggregate by action code so collect_list does not run over the raw rows.
    per_code = activities.groupBy("product_id", day_floor(), "action_code").count()
    view_aggs = [
        F.sum(when(is_view(rule), col("count")).otherwise(0)).alias(
            f"{rule.value}_views"
        )
        for rule in ViewRule
    ]
    unknown_codes = collect_list(when(~is_known_action(), col("action_code")))
    return per_code.groupBy("product_id", "day_ms").agg(
        *view_aggs, sort_array(unknown_codes).alias("unknown_codes")
    )


def build_bucket_crosswalk(activities: DataFrame) -> DataFrame:
    """Count rows for each observed combination of hour label, epoch hour and clock hour."""
    combinations = activities.groupBy(
        buckets.hour_label(), buckets.epoch_hour(), hour_floor()
    )
    labels = collect_set("hour_label").over(Window.partitionBy("hour_ms"))
    return combinations.count().select(
        "hour_label",
        "epoch_hour",
        "hour_ms",
        day_floor("hour_ms"),
        col("count").alias("activity_count"),
        size(labels).cast("long").alias("labels_in_hour"),
    )
