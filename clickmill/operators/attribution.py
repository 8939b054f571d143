"""Markov-chain attribution: how many purchases would be lost without each referrer.

Journeys define a random walk over referrers that ends won (converted) or lost. Given its
fundamental matrix ``N`` (expected visits between states), the share of won walks visiting ``r`` is

    exits(r) * N[r, won] / (N[r, r] * won journeys).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide, when

from clickmill.functions.actions import is_known_action, is_purchase
from clickmill.operators.absorbing import solve_absorbing_chain
from clickmill.operators.joins import join_as_struct
from clickmill.operators.ordered import time_block, with_lag_and_lead
from clickmill.scratch import materialize

# Maximum number of highest-traffic referrers in the dense part of the chain.
MAX_HUBS = 512
# Bound on the total error from truncating walks through tail referrers, as a fraction of a journey.
NEGLIGIBLE_PROBABILITY = 1e-11


def journey_steps(activities: DataFrame) -> DataFrame:
    """Count the transitions (``steps``) from each ``source`` referrer to each ``target``.

    A null ``target`` ends the journey: ``won`` after a purchase, otherwise lost. Self-transitions
    are dropped because they do not affect the probability of passing through a referrer.
    """
    order_by = ["time_stamp", "action_code", "referrer"]
    valid_activities = activities.where(is_known_action() & col("referrer").isNotNull())
    activity_counts = valid_activities.groupBy("user_id", *order_by).count()
    with_next = with_lag_and_lead(
        activity_counts, ["user_id"], time_block(), order_by, col("referrer")
    )
    return (
        with_next.where(is_purchase() | ~col("next").eqNullSafe(col("referrer")))
        .groupBy(
            col("referrer").alias("source"),
            when(~is_purchase(), col("next")).alias("target"),
            is_purchase().alias("won"),
        )
        .agg(F.sum(when(is_purchase(), col("count")).otherwise(1)).alias("steps"))
    )


def removal_effects(activities: DataFrame, max_hubs: int = MAX_HUBS) -> DataFrame:
    """Compute ``removal_effect`` and ``credit_share`` per referrer; null if nothing was bought."""
    steps = materialize(journey_steps(activities), "journey-steps")
    referrers = steps.groupBy("source").agg(F.sum("steps").alias("exits"))
    hubs = [
        row.source for row in referrers.orderBy(desc("exits"), "source").take(max_hubs)
    ]
    step_count = steps.agg(F.sum("steps")).first()[0] or 1

    # From here on a null target means a won journey; transitions to the lost state are dropped.
    chain = join_as_struct(steps, referrers, ["source"], "all").where(
        "won OR target IS NOT NULL"
    )
    chain = chain.select(
        "source", "target", (col("steps") / col("all.exits")).alias("p")
    )
    tolerance = NEGLIGIBLE_PROBABILITY / (step_count * (max_hubs + 1))
    absorption_stats = solve_absorbing_chain(
        chain, referrers.select("source"), hubs, tolerance
    )
    won_walks = referrers.join(absorption_stats, "source").select(
        col("source").alias("referrer"),
        (col("exits") * col("wins") / col("returns")).alias("won_walks"),
    )
    won_walks = materialize(won_walks, "won-walks")
    won_journeys = steps.where("won").agg(F.sum("steps")).scalar()
    return won_walks.select(
        "referrer",
        try_divide("won_walks", won_journeys).alias("removal_effect"),
        try_divide("won_walks", won_walks.agg(F.sum("won_walks")).scalar()).alias(
            "credit_share"
        ),
    )
