"""Batch reports over the JSON Lines landing files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from clickmill.functions.buckets import hour_label
from clickmill.jobs.loading import reporting_rejects
from clickmill.operators.totals import compute_activity_totals
from clickmill.scratch import materialize
from clickmill.settings import Settings
from clickmill.sources.landing import read_lines

# Name of the temp view that exposes the parsed activities to SQL.
ACTIVITY_VIEW = "parsed_activities"

_WATCHED_PRODUCTS_REPORT = """
    SELECT product_id, referrer, hour_label,
           count_if(action_code >= 0) AS view_count,
           count_if(action_code = 1) AS cart_count,
           count_if(action_code = 2) AS purchase_count
    FROM IDENTIFIER(:activities)
    WHERE array_contains(:watched, product_id)
    GROUP BY ALL
"""


def hourly_report(spark: SparkSession, settings: Settings) -> DataFrame:
    """Count activities in the landing files, grouped and sorted by product, referrer and hour label."""
    with reporting_rejects(
        "hourly report", read_lines(spark, settings.landing())
    ) as activities:
        report = materialize(
            compute_activity_totals(activities, hour_label()), "hourly-report"
        )
    return report.orderBy("product_id", "referrer", "hour_label")


def filter_watched_products(report: DataFrame, product_ids: Sequence[int]) -> DataFrame:
    """Filter a report to the given product IDs."""
    return report.where(col("product_id").isin(*product_ids))


def print_rows(report: DataFrame) -> None:
    """Print a report's rows in order as tab-separated text, fetching one partition at a time."""
    print(*report.columns, sep="\t")
    for row in report.toLocalIterator():
        print(*row, sep="\t")


def watched_products_report(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run the watched products SQL report, which counts every non-negative action code as a view."""
    watched_ids = array(
        *(expr(f"{product_id:d}L") for product_id in settings.watched_products)
    )
    with reporting_rejects(
        "SQL report", read_lines(spark, settings.landing())
    ) as activities:
        register_activities(activities)
        sql_params = {"activities": ACTIVITY_VIEW, "watched": watched_ids}
        report = materialize(
            spark.sql(_WATCHED_PRODUCTS_REPORT, sql_params), "watched-report"
        )
    return report.orderBy("product_id", "referrer", "hour_label")


def register_activities(activities: DataFrame, view_name: str = ACTIVITY_VIEW) -> None:
    """Register activities and their ``hour_label`` as a temp view for ``spark.sql``."""
    activities.select("*", hour_label()).createOrReplaceTempView(view_name)
