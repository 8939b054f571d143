"""Logistic regression model of the probability that an offer converts to a purchase."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    stack,
    xxhash64,
)

from clickmill.functions.actions import is_known_action, is_purchase
from clickmill.functions.pricing import FORCED_PURCHASE_PCT, total_discount_pct
from clickmill.models.evaluation import BaselineComparison
from clickmill.scratch import cached, new_scratch_path

OFFER_COLUMNS = (
    "product_id",
    "referrer",
    "retail_price",
    "product_discount_pct",
    "cart_discount_pct",
)

# Feature hashing keeps the model size fixed regardless of product and referrer cardinality.
NUM_FEATURES = 1 << 15
# Convergence tolerance: training stops only once the relative loss improvement is at most this.
TOLERANCE = 1e-4
# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-4


def offer_counts(activities: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``purchase_count`` for each distinct offer."""
    return (
        activities.where(is_known_action())
        .groupBy(*OFFER_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_if(is_purchase()).alias("purchase_count"),
        )
    )


@dataclass(frozen=True)
class PropensityModel:
    """Purchase propensity model. ``regression`` is None unless training data had both classes."""

    base_rate: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, activities: DataFrame, prior_weight: float = 10.0
    ) -> "PropensityModel":
        """Train on weighted distinct offers, which are far fewer than the activities.

        ``prior_weight`` is the L2 penalty. Features are not standardized, so coefficients of rare
        values stay close to zero.
        """
        with cached(offer_counts(activities)) as offers:
            num_rows, num_purchases = offers.agg(
                F.sum("row_count"), F.sum("purchase_count")
            ).first()
            if not num_purchases or num_purchases == num_rows:
                return cls(num_purchases / num_rows if num_rows else 0.5, None)
            non_purchases = col("row_count") - col("purchase_count")
            outcomes = stack(
                lit(2), lit(1.0), "purchase_count", lit(0.0), non_purchases
            )
            examples = offers.select(
                *OFFER_COLUMNS, outcomes.alias("label", "weight")
            ).where("weight > 0")
            estimator = LogisticRegression(
                weightCol="weight",
                regParam=prior_weight / num_rows,
                standardization=False,
                tol=TOLERANCE,
                maxIter=2**31 - 1,
            )
            model = estimator.fit(_with_features(examples))
        # Save and reload the model to drop its training summary, which references the session and
        # cannot always be serialized to executors.
        path = new_scratch_path(activities.sparkSession, "propensity-model")
        model.save(path)
        return cls(num_purchases / num_rows, LogisticRegressionModel.load(path))

    def score(self, offers: DataFrame) -> DataFrame:
        """Add ``probability``. Unseen products and referrers are scored by the other features."""
        if self.regression is None:
            return offers.withColumn(
                "probability", _clip_probability(lit(self.base_rate))
            )
        scored = self.regression.transform(_with_features(offers))
        probability = _clip_probability(vector_to_array("probability")[1])
        return scored.select(*offers.columns, probability.alias("probability"))

    def evaluate(self, scored: DataFrame) -> BaselineComparison:
        """Compare log loss on scored ``offer_counts`` with always predicting the base rate."""
        losses = scored.agg(
            _log_loss(col("probability")),
            _log_loss(_clip_probability(lit(self.base_rate))),
        )
        return BaselineComparison("held-out log loss", *losses.first())


def _with_features(offers: DataFrame) -> DataFrame:
    discount = total_discount_pct()
    inputs = {
        "product": col("product_id").cast("string"),
        "source": xxhash64("referrer").cast("string"),
        "discounts": concat_ws("+", "product_discount_pct", "cart_discount_pct"),
        "price_band": floor(log2(greatest("retail_price", lit(1)))).cast("string"),
        "discount_share": greatest(least(discount, lit(100)), lit(0)) / 100,
        "forces_purchase": (discount > FORCED_PURCHASE_PCT).cast("double"),
    }
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=NUM_FEATURES
    )
    return hasher.transform(offers.withColumns(inputs))


def _clip_probability(probability: Column) -> Column:
    return greatest(
        least(probability, lit(1 - PROBABILITY_EPSILON)), lit(PROBABILITY_EPSILON)
    )


def _log_loss(probability: Column) -> Column:
    purchases = col("purchase_count")
    non_purchases = col("row_count") - purchases
    log_likelihood = purchases * log(probability) + non_purchases * log1p(-probability)
    return -F.sum(log_likelihood) / F.sum("row_count")
