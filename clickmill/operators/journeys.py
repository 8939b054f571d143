"""User journey analytics: sessions, funnels, cart abandonment and last-touch attribution.

Shared accounts and bots can heavily skew the data, so no operator here shuffles all of a user's raw
rows to one task. Rows are pre-aggregated per time bucket, and only the aggregates are combined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    bitwise_not,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lit,
    stack,
    struct,
    when,
)

from clickmill.functions import pricing
from clickmill.functions.actions import ViewRule, is_cart_add, is_purchase, is_view
from clickmill.functions.buckets import (
    DAY_MS,
    MINUTE_MS,
    WEEK_MS,
    day_floor,
    floor_div,
    is_within_gap,
)
from clickmill.operators.joins import join_as_struct
from clickmill.operators.ordered import (
    time_block,
    with_lag_and_lead,
    with_running_aggregate,
)

SESSION_GAP_MS = 30 * MINUTE_MS


def sessions(activities: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per user session, splitting on inactivity longer than ``gap_ms``.

    A session cannot split within a ``gap_ms`` time slice, so slices are sessionized instead of rows.
    """
    entry = struct("time_stamp", col("referrer").isNull().alias("is_null"), "referrer")
    slices = activities.groupBy(
        "user_id", floor_div("time_stamp", gap_ms).alias("slice")
    ).agg(
        F.min(entry).alias("entry"),
        F.max("time_stamp").alias("end_ms"),
        count("*").alias("activity_count"),
        count_if(is_cart_add()).alias("cart_count"),
        count_if(is_purchase()).alias("purchase_count"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slice")
    is_same_session = is_within_gap(
        col("entry.time_stamp"), lag("end_ms").over(user_window), gap_ms
    )
    return (
        slices.withColumn("begins", ~is_same_session)
        .withColumn("session_no", count_if("begins").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("entry.time_stamp").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.min("entry")["referrer"].alias("entry_referrer"),
            F.sum("activity_count").alias("activity_count"),
            F.sum("cart_count").alias("cart_count"),
            F.sum("purchase_count").alias("purchase_count"),
        )
        .drop("session_no")
    )


def compute_purchase_funnel(activities: DataFrame) -> DataFrame:
    """Count users per product at each ordered funnel stage: view, cart-add, purchase.

    The qualifying cart-add is the first at or after the user's first view. Each time block needs
    only two candidates: the first cart-add at or after its own first view, and its first cart-add
    overall (used if the view was in an earlier block). A block holds at most one timestamp per
    millisecond, which bounds the collected set.
    """
    timestamp = col("time_stamp")
    blocks = activities.groupBy(
        "product_id", "user_id", time_block().alias("block")
    ).agg(
        F.min(when(is_view(ViewRule.EXCLUSIVE), timestamp)).alias("viewed_ms"),
        collect_set(when(is_cart_add(), timestamp)).alias("cart_instants"),
        F.max(when(is_purchase(), timestamp)).alias("bought_ms"),
    )
    carts_after_view = F.filter(
        "cart_instants", lambda cart_ms: cart_ms >= col("viewed_ms")
    )
    candidates = blocks.withColumns(
        {
            "first_cart_ms": array_min("cart_instants"),
            "next_cart_ms": array_min(carts_after_view),
        }
    ).drop("cart_instants")

    first_view_ms = F.min("viewed_ms").over(Window.partitionBy("product_id", "user_id"))
    carted_ms = when(col("first_cart_ms") >= first_view_ms, col("first_cart_ms"))
    user_funnels = (
        candidates.withColumn("carted_ms", carted_ms.otherwise(col("next_cart_ms")))
        .groupBy("product_id", "user_id")
        .agg(
            F.min("viewed_ms").alias("viewed_ms"),
            F.min("carted_ms").alias("carted_ms"),
            F.max("bought_ms").alias("bought_ms"),
        )
    )
    buyer_count = count_if(col("bought_ms") >= col("carted_ms"))
    return user_funnels.groupBy("product_id").agg(
        count("viewed_ms").alias("viewers"),
        count("carted_ms").alias("carters"),
        buyer_count.alias("buyers"),
        (count("bought_ms") - buyer_count).alias("other_buyers"),
    )


def count_abandoned_carts(activities: DataFrame, grace_ms: int = DAY_MS) -> DataFrame:
    """Count cart-adds with no purchase by the same user within ``grace_ms``, per product and day.

    Time is bucketed into periods of ``grace_ms``, so each cart-add is checked against only two
    purchases: the last in its own period and the first in the next.
    """
    timestamp = col("time_stamp")
    join_keys = ("user_id", "product_id", "period")
    period = floor_div(timestamp, grace_ms)
    null = lit(None)
    period_rows = stack(
        lit(2), *(period, timestamp, null), *(period - 1, null, timestamp)
    )
    purchases = (
        activities.where(is_purchase())
        .select(
            "user_id", "product_id", period_rows.alias("period", "own_ms", "next_ms")
        )
        .groupBy(*join_keys)
        .agg(F.max("own_ms").alias("own_ms"), F.min("next_ms").alias("next_ms"))
    )
    carts = (
        activities.where(is_cart_add())
        .groupBy(
            "user_id",
            "product_id",
            timestamp,
            pricing.is_discounted().alias("discounted"),
        )
        .agg(count("*").alias("adds"), F.sum("retail_price").alias("value"))
        .withColumn("period", period)
    )
    is_converted = (col("bought.own_ms") >= timestamp) | is_within_gap(
        col("bought.next_ms"), timestamp, grace_ms
    )
    return (
        join_as_struct(carts, purchases, join_keys, "bought")
        .groupBy("product_id", day_floor(), "discounted")
        .agg(
            F.sum("adds").alias("cart_count"),
            F.sum(when(is_converted, 0).otherwise(col("adds"))).alias(
                "abandoned_count"
            ),
            F.sum(when(is_converted, 0).otherwise(col("value"))).alias(
                "abandoned_value"
            ),
        )
    )


def compute_last_touch_attribution(
    activities: DataFrame, lookback_ms: int = WEEK_MS
) -> DataFrame:
    """Attribute daily purchases and revenue to each user's latest external referrer.

    The store itself is credited if the lookback window has no touch; ties go to the smallest referrer.
    """
    is_touch = col("referrer") != pricing.OWN_SITE
    events = (
        activities.where(is_touch | is_purchase())
        .groupBy(
            "user_id", "time_stamp", when(is_touch, col("referrer")).alias("touch")
        )
        .agg(
            count_if(is_purchase()).alias("purchase_count"),
            F.sum(when(is_purchase(), pricing.paid_cents())).alias("revenue_cents"),
        )
    )
    # The minimum sort key is the latest touch, with ties broken by the smallest referrer.
    touch_sort_key = when(
        col("touch").isNotNull(),
        struct(bitwise_not("time_stamp").alias("age"), "touch"),
    )
    order_by = ["time_stamp", asc_nulls_last("touch")]
    with_last_touch = with_running_aggregate(
        events, ["user_id"], time_block(), order_by, F.min, touch_sort_key
    )
    is_recent = is_within_gap(
        col("time_stamp"), bitwise_not("running.age"), lookback_ms
    )
    credited_referrer = when(is_recent, col("running.touch")).otherwise(
        pricing.OWN_SITE
    )
    return (
        with_last_touch.where(col("purchase_count") > 0)
        .groupBy(credited_referrer.alias("credited_referrer"), day_floor())
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )


def count_product_transitions(
    activities: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Count direct user transitions from product ``source`` to product ``target``.

    A row that does not follow another product adds a self-loop with ``weight`` 0, so that every
    product in ``activities`` appears as a target.
    """
    order_by = ["time_stamp", "product_id"]
    events = activities.select("user_id", *order_by).distinct()
    with_previous = with_lag_and_lead(
        events, ["user_id"], time_block(), order_by, struct(*order_by)
    )
    is_same_session = is_within_gap(
        col("time_stamp"), col("previous.time_stamp"), gap_ms
    )
    source = when(is_same_session, col("previous.product_id")).otherwise(
        col("product_id")
    )
    transitions = with_previous.select(
        source.alias("source"), col("product_id").alias("target")
    )
    return transitions.groupBy("source", "target").agg(
        count_if(col("source") != col("target")).alias("weight")
    )
