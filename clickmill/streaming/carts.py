"""Streaming jobs that track open carts and cart-to-purchase conversions."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickmill.functions.actions import is_cart_add, is_purchase
from clickmill.functions.buckets import MINUTE_MS, arrival_ms, floor_div
from clickmill.session import get_shuffle_partition_count
from clickmill.storage import Storage, join
from clickmill.streaming.events import (
    pre_aggregate_batches,
    deduplicate_within_watermark,
    parse_activity_stream,
    parse_on_time_activities,
)
from clickmill.streaming.runner import (
    append_batches,
    to_interval_string,
    for_each_batch,
)
from clickmill.warehouse import Warehouse

_CART_KEY_COLUMNS = ("user_id", "product_id")
_CART_AGGS = {"add_count": "sum", "first_added_ms": "min", "max_price": "max"}
_SHARD_STATE_SCHEMA = ", ".join(
    f"{name} array<long>" for name in (*_CART_KEY_COLUMNS, *_CART_AGGS)
)

# Each Python call costs about 1 ms, so limit a task to roughly this many calls per batch.
SHARDS_PER_PARTITION = 512


def open_carts(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track open carts by user and product: a cart-add upserts an entry, a purchase deletes it.

    Entries are looked up in the state store (disk-backed on a cluster), and only changed entries
    are written to the table. Spark calls Python once per state key, so entries are grouped into
    shards, and a batch loads only the shards it touches. The shard count is derived from the
    shuffle partition count on the first run; allow one partition per 100,000 open entries.
    """
    checkpoint = warehouse.settings.checkpoint("open_carts")
    actions = parse_activity_stream(messages).where(is_cart_add() | is_purchase())
    value_columns = (
        arrival_ms(),
        is_purchase().cast("long"),
        lit(1),
        "time_stamp",
        "retail_price",
    )
    cart_events = actions.select(*_CART_KEY_COLUMNS, *value_columns).toDF(
        *_CART_KEY_COLUMNS, "at", "bought", *_CART_AGGS
    )
    cart_events = cart_events.withColumn("add_count", col("add_count").cast("long"))
    pre_aggregated_df = pre_aggregate_batches(
        cart_events, (*_CART_KEY_COLUMNS, "at"), {"bought": "max"} | _CART_AGGS
    )

    shard = pmod(
        xxhash64(*_CART_KEY_COLUMNS),
        lit(_get_or_init_shard_count(warehouse.spark, checkpoint)),
    )
    event_columns = (*_CART_KEY_COLUMNS, "at", "bought")
    payload = when(col("bought") == 1, array(*event_columns)).otherwise(
        array(*event_columns, *_CART_AGGS)
    )
    # Serialize to two string columns, because Spark converts every column to pandas once per key.
    serialized_df = pre_aggregated_df.select(
        shard.cast("string").alias("shard"), to_json(payload).alias("arrival")
    )
    changes = serialized_df.groupBy("shard").applyInPandasWithState(
        _make_cart_state_func(),
        "row string",
        _SHARD_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    updates = changes.select(from_json("row", "array<long>").alias("row")).select(
        *(
            get("row", index).alias(name)
            for index, name in enumerate((*_CART_KEY_COLUMNS, *_CART_AGGS))
        )
    )
    updates = updates.withColumn("deleted", col("add_count").isNull())
    return for_each_batch(updates, checkpoint, warehouse.open_carts.upsert)


def _get_or_init_shard_count(spark: SparkSession, checkpoint: str) -> int:
    """Return the shard count, checkpointed to keep shards stable across restarts and clusters."""
    storage = Storage(spark, checkpoint)
    path = join(checkpoint, "shards.json")
    if not storage.exists(path):
        storage.create_json(
            path, {"count": SHARDS_PER_PARTITION * get_shuffle_partition_count(spark)}
        )
    return storage.read_json(path)["count"]


def _make_cart_state_func() -> Callable[..., Iterator[pd.DataFrame]]:
    """Build the state update function as a closure, so executors do not need this package."""

    def update_shard_state(
        shard_key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        events_by_key = defaultdict(list)
        for pdf in pdf_iter:
            for user_id, product_id, *event in map(json.loads, pdf["arrival"]):
                events_by_key[user_id, product_id].append(tuple(event))

        carts = {row[:2]: row[2:] for row in zip(*state.get)} if state.exists else {}
        changes = []
        for cart_key, cart_events in events_by_key.items():
            cart = previous_cart = carts.pop(cart_key, ())
            # Purchases sort last on ties, so they also clear cart-adds with the same arrival time.
            for _, purchased, *agg_values in sorted(cart_events):
                if purchased:
                    cart = ()
                else:
                    count, added_ms, price = agg_values
                    previous_count, first_ms, max_price = cart or (0, added_ms, price)
                    cart = (
                        previous_count + count,
                        min(first_ms, added_ms),
                        max(max_price, price),
                    )
            if cart:
                carts[cart_key] = cart
            if cart or previous_cart:
                changes.append(json.dumps(cart_key + cart))
        if not changes:
            return

        if carts:
            state.update(
                tuple(zip(*(cart_key + cart for cart_key, cart in carts.items())))
            )
        else:
            state.remove()
        yield pd.DataFrame({"row": changes})

    return update_shard_state


def cart_conversions(
    messages: DataFrame, warehouse: Warehouse, horizon_ms: int = 30 * MINUTE_MS
) -> DataStreamWriter:
    """Join on-time cart-adds to purchases with the same user and product within ``horizon_ms``.

    The join key includes a time bucket of ``horizon_ms``, which spreads a hot key's state across
    buckets and compares a purchase only with cart-adds close in time. Watermarks evict state that
    can no longer match.
    """
    settings = warehouse.settings
    on_time_df = parse_on_time_activities(messages, settings)
    time_bucket = floor_div("time_stamp", horizon_ms)
    cart_adds = (
        deduplicate_within_watermark(
            on_time_df.where(is_cart_add()).select(*_CART_KEY_COLUMNS, "time_stamp"),
            settings,
        )
        .withColumn("period", explode(array(time_bucket, time_bucket + 1)))
        .withColumnsRenamed({"time_stamp": "cart_ms", "stamped_at": "carted_at"})
    )
    purchases = (
        deduplicate_within_watermark(
            on_time_df.where(is_purchase()).select(*_CART_KEY_COLUMNS, "time_stamp"),
            settings,
        )
        .withColumn("period", time_bucket)
        .withColumnsRenamed({"time_stamp": "purchase_ms", "stamped_at": "bought_at"})
    )
    deadline = col("carted_at") + expr(f"INTERVAL {to_interval_string(horizon_ms)}")
    conversions = (
        cart_adds.join(purchases, [*_CART_KEY_COLUMNS, "period"])
        .where(col("bought_at").between(col("carted_at"), deadline))
        .withColumn("wait_ms", col("purchase_ms") - col("cart_ms"))
    )
    checkpoint = settings.checkpoint("cart_conversions")
    return append_batches(conversions, checkpoint, warehouse.cart_conversions)
