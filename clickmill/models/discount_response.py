"""Per-product change in purchase probability for each percentage point of discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regr_intercept, regr_r2, regr_slope, when

from clickmill.functions.actions import is_known_action, is_purchase
from clickmill.functions.pricing import total_discount_pct


def fit_discount_response(activities: DataFrame) -> DataFrame:
    """Fit a per-product OLS regression of purchase (0 or 1) on total discount in one aggregation.

    Coefficients are null if the discount is constant; ``r_squared`` is null if either variable is.
    """
    discount = total_discount_pct()
    purchased = is_purchase().cast("double")
    discount_varies = F.min(discount) < F.max(discount)
    both_vary = discount_varies & (F.min(purchased) < F.max(purchased))
    return (
        activities.where(is_known_action())
        .groupBy("product_id")
        .agg(
            count("*").alias("row_count"),
            when(discount_varies, regr_slope(purchased, discount)).alias("slope"),
            when(discount_varies, regr_intercept(purchased, discount)).alias(
                "intercept"
            ),
            when(both_vary, regr_r2(purchased, discount)).alias("r_squared"),
        )
    )
