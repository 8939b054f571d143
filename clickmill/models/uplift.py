"""Estimate a promotion's effect on each shopper's purchase probability from a randomised trial.

A ridge regression predicts the treatment effect from shopper and offer features. Each shopper's
observed effect (treatment minus control conversion rate) is then shrunk toward that prediction,
according to the residual between-shopper variance relative to sampling noise (empirical Bayes).
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    trim,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from clickmill.models.evaluation import BaselineComparison
from clickmill.scratch import materialize, new_scratch_path

# Feature hashing keeps the model size fixed regardless of tier and interest cardinality.
NUM_FEATURES = 1 << 13
# The ridge penalty, expressed as a pseudo-count of views in which a feature had no effect.
PRIOR_VIEWS = 200


def estimate_uplift(views: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Estimate the ``uplift`` in per-view purchase probability for every shopper in either table.

    ``promote`` is true if the incremental purchases outweigh the discount given on all purchases.
    If no shopper has both treatment and control views, every uplift is 0.
    """
    user_stats = _aggregate_by_treatment(views)
    enriched = user_stats.join(shoppers, "user_id", "full").select(
        *user_stats.columns, _shopper_features()
    )
    user_stats = materialize(enriched, "shopper-looks")
    predictions = materialize(_with_expected_effect(user_stats), "expected-effects")

    residual = _observed_effect() - col("expected")
    weight = _inverse_variance_weight()
    base_rate, mean_offer_pct, noise_var, residual_var, mean_weight = predictions.agg(
        *map(
            zeroifnull,
            (_conversion_rate("plain"), avg("offer_pct"), _conversion_variance()),
        ),
        zeroifnull(avg(weight * residual**2)),
        coalesce(avg(weight), lit(1.0)),
    ).first()
    prior_var = max(residual_var - noise_var, 0.0) / mean_weight
    reliability = try_divide(weight * prior_var, weight * prior_var + noise_var)
    uplift = col("expected") + zeroifnull(reliability * residual)
    uplift = greatest(least(uplift, lit(1.0)), lit(-1.0))
    price_factor = 1 - coalesce("offer_pct", lit(mean_offer_pct)) / 100
    return predictions.select(
        "user_id",
        "promo_views",
        "plain_views",
        uplift.alias("uplift"),
        ((base_rate + uplift) * price_factor > base_rate).alias("promote"),
    ).fillna(0, ["promo_views", "plain_views"])


def evaluate_uplift(estimates: DataFrame, holdout: DataFrame) -> BaselineComparison:
    """Compare weighted MSE on held-out observed effects with a constant-effect baseline."""
    effect = _observed_effect()
    weight = _inverse_variance_weight()
    predictions = (col("uplift"), lit(estimates.agg(avg("uplift")).first()[0]))
    errors = [
        F.sum(weight * (effect - pred) ** 2) / F.sum(weight) for pred in predictions
    ]
    joined = _aggregate_by_treatment(holdout).join(
        estimates.select("user_id", "uplift"), "user_id"
    )
    return BaselineComparison(
        "held-out squared uplift error", *joined.agg(*errors).first()
    )


def _aggregate_by_treatment(views: DataFrame) -> DataFrame:
    """Return each shopper's view and purchase counts per trial arm, and mean offer and price."""
    aggregates = [
        avg("offer_pct").alias("offer_pct"),
        avg("retail_price").alias("retail_price"),
    ]
    for arm, in_arm in {"promo": col("promoted"), "plain": ~col("promoted")}.items():
        aggregates.append(count_if(in_arm).alias(f"{arm}_views"))
        aggregates.append(count_if(in_arm & col("bought")).alias(f"{arm}_purchases"))
    return views.groupBy("user_id").agg(*aggregates)


def _shopper_features() -> Column:
    """Encode shopper features as string tokens, treating a missing value as its own category."""

    def log2_bucket(col_name: str) -> Column:
        return floor(log2(col_name))

    features = {
        "tier": lower(trim("loyalty_tier")),
        "device": col("profile.device"),
        "newsletter": col("profile.newsletter"),
        "membership": log2_bucket("profile.member_days"),
        "offer": F.round(col("offer_pct") / 5),
        "price": log2_bucket("retail_price"),
    }
    tokens = (concat_ws("=", lit(name), value) for name, value in features.items())
    interests = array_distinct(array_compact(coalesce("interests", array())))
    return concat(array(*tokens), interests).alias("traits")


def _with_expected_effect(user_stats: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
    )
    # Bound the weight: a shared account has many views but represents only one feature vector.
    weight = 1 / (1 / _inverse_variance_weight() + 4 / PRIOR_VIEWS)
    examples = hasher.transform(user_stats).withColumns(
        {"label": _observed_effect(), "weight": weight}
    )
    total_weight, mean, variance = examples.agg(
        F.sum("weight"), avg("label"), var_pop("label")
    ).first()
    if not variance:
        return user_stats.withColumn("expected", lit(mean or 0.0))
    estimator = LinearRegression(
        weightCol="weight",
        predictionCol="expected",
        regParam=PRIOR_VIEWS / 4 / total_weight * variance**0.5,
        standardization=False,
        maxIter=2**31 - 1,
    )
    # Save and reload to drop the training summary, which cannot always be serialized to executors.
    path = new_scratch_path(user_stats.sparkSession, "uplift-model")
    estimator.fit(examples.where(col("label").isNotNull())).save(path)
    return (
        LinearRegressionModel.load(path)
        .transform(examples)
        .select(*user_stats.columns, "expected")
    )


def _observed_effect() -> Column:
    """Return a shopper's treatment minus control conversion rate; null if either has no views."""
    treatment_rate = try_divide("promo_purchases", "promo_views")
    return treatment_rate - try_divide("plain_purchases", "plain_views")


def _inverse_variance_weight() -> Column:
    """Return per-view variance divided by that of ``_observed_effect``; null if the effect is."""
    n_treated = col("promo_views").cast("double")
    n_control = col("plain_views")
    return when(
        n_treated * n_control > 0, n_treated * n_control / (n_treated + n_control)
    )


def _conversion_rate(arm: str) -> Column:
    return try_divide(F.sum(f"{arm}_purchases"), F.sum(f"{arm}_views"))


def _conversion_variance() -> Column:
    return (
        sum(
            _conversion_rate(arm) * (1 - _conversion_rate(arm))
            for arm in ("promo", "plain")
        )
        / 2
    )
