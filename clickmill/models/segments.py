"""K-means shopper segmentation on activity count, purchase share and discount share."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, exp, lit

from clickmill.functions.actions import is_purchase
from clickmill.functions.pricing import is_discounted
from clickmill.scratch import materialize

log = logging.getLogger(__name__)


def shopper_profiles(activities: DataFrame) -> DataFrame:
    """Return each user's activity count and the shares of purchases and discounted activities."""
    activity_count = count("*")
    return activities.groupBy("user_id").agg(
        activity_count.alias("activity_count"),
        (count_if(is_purchase()) / activity_count).alias("purchase_share"),
        (count_if(is_discounted()) / activity_count).alias("discount_share"),
    )


def segment_shoppers(
    activities: DataFrame, num_segments: int = 4, restarts: int = 2
) -> DataFrame:
    """Return ``shopper_profiles`` with a 0-based ``segment`` from the lowest-cost k-means run."""
    profiles = materialize(shopper_profiles(activities), "shopper-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))

    features = array(F.log("activity_count"), "purchase_share", "discount_share")
    unscaled = profiles.withColumn("traits", array_to_vector(features))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled = scaler.fit(unscaled).transform(unscaled)
    models = (
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(scaled)
        for seed in range(restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*profiles.columns, "segment")


def log_segments(shoppers: DataFrame) -> None:
    """Log the size and centroid of each segment."""
    centroids = shoppers.groupBy("segment").agg(
        count("*"),
        exp(avg(F.log("activity_count"))),
        avg("purchase_share"),
        avg("discount_share"),
    )
    for centroid in sorted(centroids.collect()):
        log.info(
            "segment %d: %d shoppers around %.1f activities, %.3f purchases, %.3f discounted",
            *centroid,
        )
