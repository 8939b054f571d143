"""Queries on shopper behaviour over time."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.actions import ViewRule, is_view
from clickmill.operators import attribution, baskets, graphs, journeys
from clickmill.sources.tables import read_activities


def shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their entry referrer and outcome."""
    return journeys.sessions(read_activities(spark, data_dir))


def ordered_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the ordered view, cart-add and purchase funnel, per product."""
    return journeys.compute_purchase_funnel(read_activities(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discounted and full-price cart-adds not followed by a purchase within a day."""
    return journeys.count_abandoned_carts(read_activities(spark, data_dir))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the user's last external referrer in a one-week lookback window."""
    return journeys.compute_last_touch_attribution(read_activities(spark, data_dir))


def referrer_chain_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each referrer by its removal effect: the purchases that would be lost without it."""
    return attribution.removal_effects(read_activities(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that the same shoppers buy on the same day."""
    return baskets.find_copurchased_pairs(read_activities(spark, data_dir))


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.find_purchase_groups(read_activities(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over the transitions between product views."""
    views = read_activities(spark, data_dir).where(is_view(ViewRule.EXCLUSIVE))
    scores = graphs.pagerank(journeys.count_product_transitions(views))
    return scores.withColumnRenamed("node", "product_id")
