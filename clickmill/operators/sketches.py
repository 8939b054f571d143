"""Estimates from mergeable sketches: tasks aggregate locally, and only sketches are shuffled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    stack,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from clickmill.functions.actions import is_purchase
from clickmill.functions.buckets import day_floor, week_floor
from clickmill.functions.pricing import paid_cents
from clickmill.scratch import materialize

# 2**13 HyperLogLog registers: at most 8 kB per sketch, for a standard error of about 1.1%.
HLL_PRECISION = 13
# 2**12 hashes in a Theta sketch: at most 64 kB, for a standard error of about 1.6%.
THETA_PRECISION = 12
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def visitor_sketches(activities: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``visitors`` sketch per product and day."""
    return activities.groupBy("product_id", day_floor()).agg(
        count("*").alias("activity_count"),
        hll_sketch_agg("user_id", HLL_PRECISION).alias("visitors"),
    )


def estimate_visitor_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly and all-time visitor estimates per product."""
    periods = stack(
        lit(3),
        *(lit("day"), "day_ms"),
        *(lit("week"), week_floor("day_ms")),
        *(lit("all"), lit(None)),
    )
    return (
        sketches.select("*", periods.alias("grain", "period_ms"))
        .groupBy("product_id", "grain", "period_ms")
        .agg(
            F.sum("activity_count").alias("activity_count"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("visitor_estimate"),
        )
    )


def estimate_audience_overlap(
    activities: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of significant referrers.

    A significant referrer has at least ``1 / share_denominator`` of all rows, so at most
    ``share_denominator`` qualify at any data size. Only these are broadcast, sketched and paired.
    """
    counts = materialize(activities.groupBy("referrer").count(), "referrer-rows")
    is_significant = (
        col("count") * share_denominator >= counts.agg(F.sum("count")).scalar()
    )
    sorted_referrers = posexplode(sort_array(collect_list("referrer")))
    referrer_ids = (
        counts.where(is_significant).select(sorted_referrers).toDF("number", "referrer")
    )
    audiences = materialize(
        activities.join(broadcast(referrer_ids), "referrer")
        .groupBy("number", "referrer")
        .agg(theta_sketch_agg("user_id", THETA_PRECISION).alias("users")),
        "audiences",
    )
    preceding_ids = explode(sequence(lit(0), col("number") - 1))
    pairs = (
        audiences.toDF("number", "referrer_b", "users_b")
        .where(col("number") > 0)
        .withColumn("number", preceding_ids)
        .join(audiences.toDF("number", "referrer_a", "users_a"), "number")
    )
    union = theta_sketch_estimate(theta_union("users_a", "users_b", THETA_PRECISION))
    overlap = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return pairs.select(
        "referrer_a",
        "referrer_b",
        union.alias("union_estimate"),
        overlap.alias("shared_estimate"),
    ).withColumn("shared_estimate", least("shared_estimate", "union_estimate"))


def estimate_paid_price_quantiles(
    activities: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the price paid after discounts, in cents, per referrer and day."""
    quantiles = percentile_approx(
        paid_cents(), [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    summary = (
        activities.where(is_purchase())
        .groupBy("referrer", day_floor())
        .agg(count("*").alias("purchase_count"), quantiles.alias("quantiles"))
    )
    quantile_cols = {
        f"p{pct}_cents": col("quantiles")[i] for i, pct in enumerate(percentiles)
    }
    return summary.withColumns(quantile_cols).drop("quantiles")


def find_heavy_hitters(activities: DataFrame, share: float = 0.005) -> DataFrame:
    """Find all users with at least ``share`` of a day's rows, and none below ``share / 2``.

    A frequent-items sketch with ``m`` counters has an error below ``4 / m`` of the row count. It is
    sized to keep that error under ``share / 4``, and the reporting threshold is ``share * 3 / 4``.
    """
    threshold = share * 3 / 4
    k = math.ceil(2 / share)
    num_counters = math.ceil(16 / share)
    top_k = call_function("approx_top_k", col("user_id"), lit(k), lit(num_counters))
    daily = activities.groupBy(day_floor()).agg(
        top_k.alias("top"), count("*").alias("day_rows")
    )
    users = daily.select(
        "day_ms", inline("top").alias("user_id", "row_estimate"), "day_rows"
    )
    return users.where(col("row_estimate") >= col("day_rows") * threshold)
