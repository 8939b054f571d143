"""Queries that compute estimates from sketches or fitted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.buckets import to_millis
from clickmill.models import discount_response, forecast, propensity, segments, uplift
from clickmill.models.recommendations import Recommender
from clickmill.operators import sketches
from clickmill.scratch import materialize
from clickmill.sources.tables import read_activities, read_table
from clickmill.warehouse import Warehouse


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time visitors per product from stored daily sketches."""
    sketch_table = Warehouse.in_scratch(spark).visitor_sketches
    sketch_table.replace(sketches.visitor_sketches(read_activities(spark, data_dir)))
    return sketches.estimate_visitor_rollup(sketch_table.read())


def approx_referrer_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shoppers shared by each pair of significant referrers."""
    return sketches.estimate_audience_overlap(read_activities(spark, data_dir))


def approx_paid_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the price paid, per referrer and day."""
    return sketches.estimate_paid_price_quantiles(read_activities(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in each day's traffic, such as shared accounts and bots."""
    return sketches.find_heavy_hitters(read_activities(spark, data_dir))


def product_discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each discount point on purchase probability, per product."""
    return discount_response.fit_discount_response(read_activities(spark, data_dir))


def purchase_propensity_model(
    spark: SparkSession, data_dir: str, split: str = "2025-03-24"
) -> DataFrame:
    """Score offers from ``split`` onward with a propensity model trained on earlier activities."""
    train_df, test_df = _split_by_time(spark, data_dir, split)
    model = propensity.PropensityModel.fit(train_df)
    scored = materialize(model.score(propensity.offer_counts(test_df)), "scored-offers")
    model.evaluate(scored).report()
    return scored


def hourly_view_forecast(
    spark: SparkSession, data_dir: str, day: str = "2025-03-30", training_days: int = 27
) -> DataFrame:
    """Return forecast and actual views per product for every hour of ``day``."""
    activities = read_activities(spark, data_dir)
    forecasts = forecast.forecast_day(activities, to_millis(day), training_days)
    forecast.evaluate_forecast(forecasts).report()
    return forecasts.drop("baseline_views")


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shoppers into four segments by activity, purchases and discount usage."""
    shoppers = segments.segment_shoppers(read_activities(spark, data_dir))
    segments.log_segments(shoppers)
    return shoppers


def product_recommendations(
    spark: SparkSession, data_dir: str, split: str = "2025-03-24"
) -> DataFrame:
    """Recommend ten new products per shopper, training on activities before ``split``."""
    train_df, test_df = _split_by_time(spark, data_dir, split)
    recommender = Recommender.fit(train_df)
    recommendations = materialize(recommender.recommend(), "recommendations")
    recommender.evaluate(recommendations, test_df).report()
    return recommendations


def promo_uplift_model(
    spark: SparkSession, data_dir: str, split: str = "2025-03-24"
) -> DataFrame:
    """Estimate a promotion's purchase uplift per shopper and whether it is profitable.

    The model is first evaluated on trial impressions from ``split`` onward, then refit on all data.
    """
    train_df, test_df = _split_by_time(spark, data_dir, split, "promo_trials")
    shoppers = read_table(spark, data_dir, "shoppers")
    uplift.evaluate_uplift(uplift.estimate_uplift(train_df, shoppers), test_df).report()
    return uplift.estimate_uplift(read_table(spark, data_dir, "promo_trials"), shoppers)


def _split_by_time(
    spark: SparkSession, data_dir: str, cutoff: str, table: str = "activities"
) -> tuple[DataFrame, DataFrame]:
    df = read_table(spark, data_dir, table)
    is_before_cutoff = col("time_stamp") < to_millis(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)
