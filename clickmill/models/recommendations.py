"""Recommend unseen products to each user, based on co-browsing and popularity.

Products are clustered into aisles by community detection on the product transition graph. A
product's score is the user's affinity for its aisle, times its popularity within the aisle. Since
the ranking within an aisle is the same for every user, the exact top N can be computed without
cross joining users with the whole catalogue.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    signum,
    stack,
    struct,
    try_divide,
    xxhash64,
)

from clickmill.functions.actions import is_known_action
from clickmill.models.evaluation import BaselineComparison
from clickmill.operators.communities import communities
from clickmill.operators.joins import MAX_BROADCAST_ROWS, join_as_struct
from clickmill.operators.journeys import count_product_transitions
from clickmill.operators.ordered import with_global_row_number
from clickmill.scratch import materialize

# Candidates are much larger in memory than in a shuffle, so tasks are sized by row count.
CANDIDATES_PER_TASK = 400_000

# Positions are exploded in pages, because a shared account's candidates can span the catalogue.
_PAGE_SIZE = 4096
_USER_PRODUCT_KEY = ["user_id", "product_id"]


@dataclass(frozen=True)
class Recommender:
    history: DataFrame
    # Each product's share of the history and its popularity rank, overall and within its aisle.
    products: DataFrame
    # Prior weight: a pseudo-count added to each user's history, split by overall aisle popularity.
    prior: float
    # Number of distinct products in the history per user and aisle.
    visits: DataFrame

    @classmethod
    def fit(cls, activities: DataFrame) -> "Recommender":
        known_actions = activities.where(is_known_action())
        history = materialize(
            known_actions.select(*_USER_PRODUCT_KEY).distinct(), "history"
        )
        products = (
            history.groupBy("product_id")
            .agg((F.count("*") / max(history.count(), 1)).alias("popularity"))
            .join(
                communities(_count_product_transitions(known_actions)).toDF(
                    "product_id", "aisle"
                ),
                "product_id",
                "left",
            )
            .withColumn("aisle", coalesce("aisle", "product_id"))
        )
        popularity_order = [desc("popularity"), asc("product_id")]
        products = with_global_row_number(products, popularity_order).withColumnRenamed(
            "position", "overall"
        )
        products = materialize(
            with_global_row_number(products, [asc("aisle"), *popularity_order]),
            "products",
        )
        aisle_stats = products.groupBy("aisle").agg(
            F.min("position").alias("first"),
            F.sum("popularity").alias("aisle_popularity"),
        )
        rank_in_aisle = col("position") - col("first") + 1
        ranked_products = products.join(aisle_stats, "aisle").withColumn(
            "in_aisle", rank_in_aisle
        )
        products = materialize(ranked_products.drop("position", "first"), "aisles")
        visits = materialize(_count_aisle_visits(history, products), "visits")
        return cls(history, products, _estimate_prior_weight(visits, products), visits)

    def recommend(self, count: int = 10) -> DataFrame:
        """Return ``rank_no``, ``product_id`` and ``score`` for each user's top unseen products."""
        affinity = col("visits") / col("aisle_popularity") + self.prior
        score = col("popularity") * affinity / (col("shopper.count") + self.prior)
        user_totals = self._shoppers()
        user_aisles = join_as_struct(self.visits, user_totals, ["user_id"], "shopper")
        user_aisles = user_aisles.withColumn("visits", col("count"))
        prior_only = user_totals.withColumns(
            {"visits": lit(0), "shopper": struct("count")}
        )
        aisle_candidates = self._leaders(
            user_aisles, ["aisle", "in_aisle"], score, count
        )
        popular_candidates = self._leaders(prior_only, ["overall"], score, count)
        return self._best_unseen(aisle_candidates.union(popular_candidates), count)

    def most_popular(self, count: int = 10) -> DataFrame:
        """Like ``recommend``, but rank by popularity alone."""
        popular_candidates = self._leaders(
            self._shoppers(), ["overall"], col("popularity"), count
        )
        return self._best_unseen(popular_candidates, count)

    def evaluate(
        self, recommendations: DataFrame, holdout: DataFrame, count: int = 10
    ) -> BaselineComparison:
        """Compare the hit rate of ``recommendations`` with the popularity baseline.

        Among known users who interact with known products new to them in ``holdout``, the hit
        rate is the fraction who were recommended at least one of those products.
        """
        new_interactions = (
            holdout.where(is_known_action())
            .select(*_USER_PRODUCT_KEY)
            .distinct()
            .join(self.history, _USER_PRODUCT_KEY, "left_anti")
            .join(self.history.select("user_id").distinct(), "user_id", "left_semi")
            .join(self.products, "product_id", "left_semi")
        )
        rankings = {"model": recommendations, "baseline": self.most_popular(count)}
        for name, ranking in rankings.items():
            new_interactions = join_as_struct(
                new_interactions,
                ranking.select(*_USER_PRODUCT_KEY, "rank_no"),
                _USER_PRODUCT_KEY,
                name,
            )
        hits = new_interactions.groupBy("user_id").agg(
            *(F.count(name).alias(name) for name in rankings)
        )
        hit_rates = hits.agg(*(avg(signum(name)) for name in rankings))
        return BaselineComparison("hit rate", *hit_rates.first())

    def _shoppers(self) -> DataFrame:
        return self.visits.groupBy("user_id").agg(F.sum("count").alias("count"))

    def _leaders(
        self,
        seen_counts: DataFrame,
        rank_keys: Sequence[str],
        score: Column,
        count: int,
    ) -> DataFrame:
        """Score the top n + ``count`` products per row, where n is the number already seen.

        This depth is enough to include the top ``count`` unseen products.
        """
        max_rank = col("count") + count
        page_end = least(col("page") + (_PAGE_SIZE - 1), max_rank)
        join_strategy = (
            "broadcast"
            if self.products.count() <= MAX_BROADCAST_ROWS
            else "shuffle_hash"
        )
        return (
            seen_counts.withColumn(
                "page", explode(sequence(lit(1), max_rank, lit(_PAGE_SIZE)))
            )
            .withColumn(rank_keys[-1], explode(sequence("page", page_end)))
            .join(self.products.hint(join_strategy), list(rank_keys))
            .select(*_USER_PRODUCT_KEY, score.alias("score"))
        )

    def _best_unseen(self, candidates: DataFrame, count: int) -> DataFrame:
        """Return each user's top unseen candidates, sharding long lists to limit skew."""
        num_shards = ceil(col("count") / _PAGE_SIZE).alias("shards")
        skewed_users = (
            self._shoppers().select("user_id", num_shards).where("shards > 1")
        )
        estimated_rows = 3 * self.history.count() + 2 * count * self.visits.count()
        parallelism = candidates.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, estimated_rows // CANDIDATES_PER_TASK)
        unseen = (
            candidates.unionByName(self.history, allowMissingColumns=True)
            .join(broadcast(skewed_users), "user_id", "left")
            .select(
                *_USER_PRODUCT_KEY,
                "score",
                pmod(xxhash64("product_id"), "shards").alias("shard"),
            )
            .repartition(num_partitions, "user_id", "shard")
            .groupBy(*_USER_PRODUCT_KEY, "shard")
            .agg(F.max("score").alias("best"), bool_or(isnull("score")).alias("seen"))
            .where("not seen")
            .withColumnRenamed("best", "score")
        )
        top_per_shard = _top_n_per_user(unseen, ["user_id", "shard"], count)
        return _top_n_per_user(
            top_per_shard.repartition(num_partitions, "user_id"), ["user_id"], count
        )


def _count_aisle_visits(history: DataFrame, products: DataFrame) -> DataFrame:
    return history.join(products, "product_id").groupBy("user_id", "aisle").count()


def _estimate_prior_weight(visits: DataFrame, products: DataFrame) -> float:
    """Estimate the Dirichlet prior's weight by the method of moments, clamped to [1, 99].

    The more often two of a user's products share an aisle, the lower the weight.
    """
    product_count = col("count")
    popularity = col("popularity")
    same_aisle_rate = try_divide(
        F.sum(product_count * (product_count - 1)),
        F.sum(product_count) * (F.sum(product_count) - 1),
    )
    observed_rate = (
        visits.groupBy("user_id")
        .agg(same_aisle_rate.alias("rate"))
        .agg(avg("rate"))
        .first()[0]
        or 0
    )
    pair_probabilities = F.sum(
        popularity * (col("aisle_popularity") - popularity)
    ), F.sum(popularity * (1 - popularity))
    chance_rate = products.agg(try_divide(*pair_probabilities)).first()[0] or 0
    correlation = (
        (observed_rate - chance_rate) / (1 - chance_rate) if chance_rate < 1 else 0
    )
    return 1 / min(max(correlation, 0.01), 0.5) - 1


def _count_product_transitions(activities: DataFrame) -> DataFrame:
    """Count transitions between each pair of products, summed over both directions."""
    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    transitions = (
        count_product_transitions(activities)
        .where(col("weight") > 0)
        .select(both_directions, "weight")
    )
    return transitions.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _top_n_per_user(scored: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    score_window = Window.partitionBy(*key).orderBy(desc("score"), "product_id")
    rank = row_number().over(score_window).alias("rank_no")
    return scored.select("user_id", rank, "product_id", "score").where(
        col("rank_no") <= count
    )
