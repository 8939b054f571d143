"""Promotion effectiveness and cost metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    row_number,
    try_divide,
    when,
)

from clickmill.functions import pricing
from clickmill.functions.actions import is_purchase, is_view
from clickmill.functions.buckets import WEEK_MS, day_floor, trunc_div


def compute_conversion_lift(activities: DataFrame) -> DataFrame:
    """Compare the purchase rates of promoted and non-promoted traffic for each product."""
    promoted = pricing.is_promoted()
    return (
        activities.where(is_view())
        .groupBy("product_id")
        .agg(
            count_if(promoted).alias("promo_views"),
            count_if(promoted & is_purchase()).alias("promo_purchases"),
            count_if(~promoted).alias("plain_views"),
            count_if(~promoted & is_purchase()).alias("plain_purchases"),
        )
        .withColumn("promo_rate", try_divide("promo_purchases", "promo_views"))
        .withColumn("plain_rate", try_divide("plain_purchases", "plain_views"))
        .withColumn("lift", try_divide("promo_rate", "plain_rate"))
    )


def compute_revenue_and_margin(activities: DataFrame) -> DataFrame:
    """Compute discount, revenue and margin in cents per product, referrer and day."""
    return (
        activities.where(is_purchase())
        .groupBy("product_id", "referrer", day_floor())
        .agg(
            count("*").alias("purchase_count"),
            F.sum(pricing.discount_cents()).alias("discount_cents"),
            F.sum(pricing.paid_cents()).alias("revenue_cents"),
            F.sum(pricing.margin_cents()).alias("margin_cents"),
            count_if(pricing.margin_cents() < 0).alias("loss_count"),
        )
    )


def compare_discount_levels(activities: DataFrame, min_views: int = 20) -> DataFrame:
    """Compute margin per view for each product and discount level, and flag the best level.

    A level needs a sample of at least ``min_views`` to be eligible; ties go to the lower discount.
    """
    levels = (
        activities.where(is_view())
        .groupBy("product_id", pricing.total_discount_pct().alias("total_discount_pct"))
        .agg(
            count("*").alias("view_count"),
            count_if(is_purchase()).alias("purchase_count"),
            F.sum(when(is_purchase(), pricing.margin_cents()).otherwise(0)).alias(
                "margin_cents"
            ),
        )
        .withColumn("margin_per_view", col("margin_cents") / col("view_count"))
    )
    is_eligible = col("view_count") >= min_views
    rank_window = Window.partitionBy("product_id").orderBy(
        is_eligible.desc(), desc("margin_per_view"), "total_discount_pct"
    )
    return levels.withColumn(
        "is_best", is_eligible & (row_number().over(rank_window) == 1)
    )


def compute_cohort_retention(activities: DataFrame) -> DataFrame:
    """Compute weekly retention by first purchase day and whether that purchase was discounted.

    A day overlaps at most two of a buyer's retention weeks, given by its first and last purchase.
    Purchases are therefore pre-aggregated to one row per buyer and day before windowing by user.
    """
    event_ms = col("time_stamp")
    daily = (
        activities.where(is_purchase())
        .groupBy("user_id", day_floor())
        .agg(
            F.min(event_ms).alias("first_ms"),
            F.max(event_ms).alias("last_ms"),
            F.min(when(pricing.is_discounted(), event_ms)).alias("first_discounted_ms"),
        )
    )
    user_window = Window.partitionBy("user_id")
    acquired_ms = col("won_ms")
    weeks = [
        trunc_div(col(name) - acquired_ms, WEEK_MS) for name in ("first_ms", "last_ms")
    ]
    buyer_weeks = (
        daily.withColumn("won_ms", F.min("first_ms").over(user_window))
        .withColumn(
            "won_by_discount",
            acquired_ms.eqNullSafe(F.min("first_discounted_ms").over(user_window)),
        )
        .withColumn("week_no", explode(array(*weeks)))
        .select(
            "user_id",
            day_floor(acquired_ms).alias("cohort_day_ms"),
            "won_by_discount",
            "week_no",
        )
        .distinct()
    )
    # Week 0 includes every buyer in the cohort, so the maximum count is the cohort size.
    cohort_size = F.max("buyer_count").over(
        Window.partitionBy("cohort_day_ms", "won_by_discount")
    )
    return (
        buyer_weeks.groupBy("cohort_day_ms", "won_by_discount", "week_no")
        .agg(count("*").alias("buyer_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("buyer_count") / col("cohort_size"))
    )
