"""Queries on pricing rules and promotion effectiveness."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import audits, promotions
from clickmill.sources.tables import read_activities, read_table


def product_pricing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's discount, margin and price ceiling, and validate its list price."""
    return audits.apply_pricing_rules(read_table(spark, data_dir, "products"))


def retail_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find displayed prices that are outside the product's range or differ from the catalogue."""
    products = read_table(spark, data_dir, "products")
    return audits.find_invalid_prices(read_activities(spark, data_dir), products)


def forced_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-purchase activities with a combined discount above 25 percent."""
    return audits.find_missed_forced_purchases(read_activities(spark, data_dir))


def discount_and_margin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activities that violate the discount or margin rules, per product and day."""
    return audits.find_rule_violations(read_activities(spark, data_dir))


def promo_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion lift of promoted traffic over regular site traffic, per product."""
    return promotions.compute_conversion_lift(read_activities(spark, data_dir))


def promo_revenue_and_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, discount amount and remaining margin per product, referrer and day."""
    return promotions.compute_revenue_and_margin(read_activities(spark, data_dir))


def best_discount_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's discount levels and flag the one with the highest margin per view."""
    return promotions.compare_discount_levels(read_activities(spark, data_dir))


def promo_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention between buyers acquired with a discount and those who paid full price."""
    return promotions.compute_cohort_retention(read_activities(spark, data_dir))
