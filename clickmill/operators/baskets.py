"""Market basket analysis of products bought by the same user on the same day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.functions.actions import is_purchase
from clickmill.functions.buckets import day_floor, trunc_div
from clickmill.operators.graphs import connected_components
from clickmill.operators.joins import join_as_struct
from clickmill.scratch import materialize

# Approximate number of products per tile side when generating a basket's pairs.
TILE_PRODUCTS = 512
# Users with a basket larger than this skip pair generation where possible and are looked up later.
WIDE_BASKET = 64

_BASKET_KEY = ["user_id", "day_ms"]
_BUYER_KEY = ["user_id", "product_id"]
_PAIR_KEY = ["product_a", "product_b"]


def find_copurchased_pairs(
    activities: DataFrame, tile_size: int = TILE_PRODUCTS, min_share_pct: int = 0
) -> DataFrame:
    """Return the exact set of same-day product pairs that meet minimum support, with their lift.

    A pair needs at least two joint buyers and ``min_share_pct`` of each product's buyers.
    Enumerating every pair is infeasible for a shared account whose basket covers most of the
    catalogue, so prefix filtering is used: if a product needs n joint buyers, the lowest-weight
    one cannot be among its n - 1 highest-weight buyers, where weight reflects the number of pairs
    a user's baskets would generate. Those buyers are excluded from candidate generation and only
    looked up afterwards for the candidate pairs.
    """
    purchases = activities.where(is_purchase()).select(
        "user_id", day_floor(), "product_id"
    )
    items = materialize(purchases.distinct(), "basket-items")
    buyers = materialize(_weight_buyers(items), "buyers")
    products = buyers.groupBy("product_id").agg(
        count("*").alias("buyers"), F.max("heft")
    )
    products = materialize(
        products.toDF("product_id", "buyers", "heaviest"), "product-buyers"
    )
    excluded_buyers = materialize(
        _select_heaviest_buyers(buyers, products, min_share_pct), "left-out"
    )

    candidates = _generate_basket_pairs(
        items.join(excluded_buyers, _BUYER_KEY, "left_anti"), tile_size
    )
    pairs = candidates.groupBy(*_PAIR_KEY).agg(
        count_distinct("user_id").alias("pair_buyers")
    )
    min_excluded_weights = excluded_buyers.groupBy("product_id").agg(F.min("heft"))
    cutoffs = products.drop("heaviest").join(min_excluded_weights, "product_id")
    for side in "ab":
        side_cutoffs = cutoffs.toDF(f"product_{side}", f"buyers_{side}", f"cut_{side}")
        pairs = pairs.join(side_cutoffs, f"product_{side}")
    min_support = _min_support(greatest("buyers_a", "buyers_b"), min_share_pct)
    pairs = materialize(
        pairs.where(least("buyers_a", "buyers_b") >= min_support), "proposed-pairs"
    )

    total_buyers = buyers.agg(count_distinct("user_id").cast("double")).scalar()
    lift_denominator = col("buyers_a").cast("double") * col("buyers_b")
    return (
        pairs.join(
            _count_excluded_buyers(pairs, excluded_buyers, buyers), _PAIR_KEY, "left"
        )
        .withColumn("pair_buyers", col("pair_buyers") + zeroifnull("count"))
        .where(col("pair_buyers") >= min_support)
        .select(*_PAIR_KEY, "pair_buyers", "buyers_a", "buyers_b")
        .withColumn("lift", col("pair_buyers") * total_buyers / lift_denominator)
    )


def find_purchase_groups(activities: DataFrame, min_share_pct: int = 3) -> DataFrame:
    """Assign each purchased product to its connected component in the co-purchase graph.

    Two products share an edge if joint buyers are at least ``min_share_pct`` of each one's buyers.
    """
    edges = find_copurchased_pairs(activities, min_share_pct=min_share_pct)
    components = connected_components(edges.select(*_PAIR_KEY)).toDF(
        "product_id", "group_id"
    )
    sizes = components.groupBy("group_id").count()
    purchased = activities.where(is_purchase()).select("product_id").distinct()
    grouped = purchased.join(
        join_as_struct(components, sizes, ["group_id"], "size"), "product_id", "left"
    )
    return grouped.select(
        "product_id",
        coalesce("group_id", "product_id").alias("group_id"),
        coalesce("size.count", lit(1)).alias("group_size"),
    )


def _min_support(buyer_count: Column, min_share_pct: int) -> Column:
    return greatest(trunc_div(buyer_count * min_share_pct + 99, 100), lit(2))


def _weight_buyers(items: DataFrame) -> DataFrame:
    """Collect purchase ``days`` per user and product, with a sortable user weight (``heft``)."""
    basket_size = col("count")
    weight_aggs = (
        (F.max(basket_size) > WIDE_BASKET).alias("wide"),
        F.sum(basket_size * basket_size),
        F.max("user_id"),
    )
    user_weights = (
        items.groupBy(*_BASKET_KEY).count().groupBy("user_id").agg(*weight_aggs)
    )
    purchase_days = items.groupBy(*_BUYER_KEY).agg(collect_list("day_ms").alias("days"))
    return join_as_struct(
        purchase_days,
        user_weights.toDF("user_id", "wide", "pairs", "id"),
        ["user_id"],
        "heft",
    )


def _select_heaviest_buyers(
    buyers: DataFrame, products: DataFrame, min_share_pct: int
) -> DataFrame:
    """Select each product's top-weight buyer and wide-basket buyers, capped at min support - 1."""
    rank = row_number().over(Window.partitionBy("product_id").orderBy(desc("heft")))
    return (
        join_as_struct(buyers, products, ["product_id"], "product")
        .where(col("heft.wide") | (col("heft") == col("product.heaviest")))
        .withColumn("rank", rank)
        .where(col("rank") < _min_support(col("product.buyers"), min_share_pct))
        .select(*buyers.columns)
    )


def _generate_basket_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    """Return ``user_id`` and ``product_a`` < ``product_b`` for each pair of items in a basket.

    A basket's products are hashed into buckets, and each pair of buckets forms a tile, so no task
    holds or explodes more than one tile at a time, regardless of basket size.
    """
    basket_sizes = items.groupBy(*_BASKET_KEY).count().where(col("count") > 1)
    bucket_count = ceil(col("basket.count") / tile_size)
    bucketed_items = (
        join_as_struct(items, basket_sizes, _BASKET_KEY, "basket", "inner")
        .withColumn("strip", pmod(xxhash64("product_id"), bucket_count))
        .withColumn("facing", explode(sequence(lit(0), bucket_count - 1)))
    )
    bucket = col("strip")
    other_bucket = col("facing")
    product = col("product_id")
    tiles = bucketed_items.groupBy(
        *_BASKET_KEY,
        least(bucket, other_bucket).alias("row"),
        greatest(bucket, other_bucket).alias("column"),
    ).agg(
        collect_list(when(bucket <= other_bucket, product)).alias("row_products"),
        collect_list(when(bucket >= other_bucket, product)).alias("column_products"),
    )
    return (
        tiles.withColumn("one", explode("row_products"))
        .withColumn("other", explode("column_products"))
        .where((col("row") < col("column")) | (col("one") < col("other")))
        .select(
            "user_id",
            least("one", "other").alias("product_a"),
            greatest("one", "other").alias("product_b"),
        )
    )


def _count_excluded_buyers(
    pairs: DataFrame, excluded_buyers: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Return the ``count`` of each pair's joint buyers excluded from candidate generation.

    Their weights are at or above the lower cutoff, so the product with that cutoff excluded them all.
    """
    a, b = map(col, _PAIR_KEY)
    pair_by_cutoff = when(col("cut_a") <= col("cut_b"), array(a, b)).otherwise(
        array(b, a)
    )
    other_purchases = buyers.select(*_BUYER_KEY, "days").toDF(
        "user_id", "other", "other_days"
    )
    return (
        pairs.select(
            *_PAIR_KEY,
            pair_by_cutoff[0].alias("product_id"),
            pair_by_cutoff[1].alias("other"),
        )
        .join(excluded_buyers, "product_id")
        .join(other_purchases, ["user_id", "other"])
        .where(arrays_overlap("days", "other_days"))
        .groupBy(*_PAIR_KEY)
        .count()
    )
