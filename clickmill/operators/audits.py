"""Validate the product catalogue and activities against the pricing rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from clickmill.functions import pricing
from clickmill.functions.actions import is_cart_add, is_purchase
from clickmill.functions.buckets import day_floor


def apply_pricing_rules(products: DataFrame) -> DataFrame:
    """Compute each product's discount, margin and price ceiling, and validate its list price."""
    return products.select(
        "product_id",
        "list_price",
        pricing.rule_discount_pct().alias("discount_pct"),
        pricing.rule_margin_pct().alias("margin_pct"),
        pricing.price_ceiling().alias("price_ceiling"),
        pricing.is_allowed_price("list_price").alias("price_ok"),
    )


def find_invalid_prices(activities: DataFrame, products: DataFrame) -> DataFrame:
    """Find retail prices that are out of range, have no list price, or differ from the list price.

    Activities are aggregated by product and price before the join to avoid skew from hot products.
    """
    price_counts = activities.groupBy("product_id", "retail_price").agg(
        count("*").alias("activity_count"),
        count_if(is_purchase()).alias("purchase_count"),
    )
    problem = (
        when(~pricing.is_allowed_price("retail_price"), "out_of_range")
        .when(col("list_price").isNull(), "unlisted")
        .when(col("retail_price") != col("list_price"), "off_list")
    )
    audited = price_counts.join(products, "product_id", "left").select(
        "product_id",
        "retail_price",
        "list_price",
        pricing.price_ceiling().alias("price_ceiling"),
        problem.alias("problem"),
        "activity_count",
        "purchase_count",
    )
    return audited.where(col("problem").isNotNull())


def price_alerts(activities: DataFrame, products: DataFrame) -> DataFrame:
    """Return cart-adds and purchases not at the list price, adding ``list_price`` and ``alert``.

    ``activities`` may be a stream. Spark broadcasts the catalogue only while its files are small.
    """
    alert = (
        when(col("list_price").isNull(), "unlisted")
        .when(col("retail_price") < col("list_price"), "underpriced")
        .when(col("retail_price") > col("list_price"), "overpriced")
    )
    return (
        activities.where(is_cart_add() | is_purchase())
        .join(products, "product_id", "left")
        .withColumn("alert", alert)
        .where(col("alert").isNotNull())
    )


def find_missed_forced_purchases(activities: DataFrame) -> DataFrame:
    """Find non-purchase activities whose discount exceeds the forced-purchase threshold."""
    discount = pricing.total_discount_pct()
    return activities.where(
        (discount > pricing.FORCED_PURCHASE_PCT) & ~is_purchase()
    ).select(
        "time_stamp",
        "product_id",
        "user_id",
        "referrer",
        "action_code",
        discount.alias("total_discount_pct"),
    )


def find_rule_violations(activities: DataFrame) -> DataFrame:
    """Count discount and margin rule violations per product and day, omitting groups with none."""
    is_promoted = pricing.is_promoted()
    invalid_discount = is_promoted & (
        col("product_discount_pct") != pricing.rule_discount_pct()
    )
    invalid_cart_discount = is_promoted & ~pricing.is_allowed_cart_discount()
    invalid_margin = col("margin_pct") != pricing.rule_margin_pct()
    return (
        activities.where(invalid_discount | invalid_cart_discount | invalid_margin)
        .groupBy("product_id", day_floor())
        .agg(
            count_if(invalid_discount).alias("bad_discount_rows"),
            count_if(invalid_cart_discount).alias("bad_cart_rows"),
            count_if(invalid_margin).alias("bad_margin_rows"),
        )
    )
