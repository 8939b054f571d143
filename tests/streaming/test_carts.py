from clickmill.functions.buckets import DAY_MS, MINUTE_MS
from clickmill.session import configured, get_shuffle_partition_count
from clickmill.sinks.folder import ParquetFolder
from clickmill.sinks.keyed import KeyedTable
from clickmill.streaming import carts
from tests.support import (
    MIDNIGHT_MS,
    crashing_after,
    line,
    collect_sorted_rows,
    get_state_row_counts,
)

HORIZON_MS = 30 * MINUTE_MS


def cart_add(user_id, after_ms=0, **fields):
    return line(after_ms, user_id=user_id, action_code=1, **fields)


def purchase(user_id, after_ms=0, **fields):
    return line(after_ms, user_id=user_id, action_code=2, **fields)


def test_cart_entries_are_updated_deleted_and_reopened_across_restarts(
    warehouse, broker
):
    updated_user = 1
    purchased_user = 2
    reopened_user = 3
    tied_user = 4
    broker.send(
        *(
            cart_add(user_id, retail_price=50)
            for user_id in (updated_user, purchased_user, reopened_user)
        )
    )
    broker.run(carts.open_carts)
    broker.send(
        purchase(purchased_user),
        purchase(reopened_user),
        purchase(tied_user),
        cart_add(tied_user),
        after_ms=1,
    )
    broker.send(
        cart_add(updated_user, -5),
        cart_add(reopened_user, 9),
        line(user_id=purchased_user),
        after_ms=2,
    )

    query = broker.run(carts.open_carts)

    assert get_state_row_counts(query) == [2]
    assert collect_sorted_rows(warehouse.open_carts.read()) == [
        (updated_user, 1001, 2, MIDNIGHT_MS - 5, 50),
        (reopened_user, 1001, 1, MIDNIGHT_MS + 9, 10),
    ]


def test_cart_state_is_sharded_and_only_changed_entries_are_written(
    spark, warehouse, broker
):
    bot_user, product_ids = 1, range(5000)
    broker.send(
        *(cart_add(bot_user, product_id=product_id) for product_id in product_ids)
    )
    (shard_count,) = get_state_row_counts(broker.run(carts.open_carts))
    previous_version = warehouse.open_carts.version()
    broker.send(cart_add(bot_user, product_id=7), purchase(2), after_ms=1)

    query = broker.run(carts.open_carts)

    assert get_shuffle_partition_count(spark) < shard_count < len(product_ids) / 4
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    changed_df = warehouse.open_carts.read_outcomes(previous_version).where(
        "outcome != 'kept'"
    )
    assert collect_sorted_rows(changed_df) == [
        (bot_user, 7, 2, MIDNIGHT_MS, 10, "updated")
    ]


def test_purchased_entries_are_evicted_after_restart_with_more_partitions(
    spark, warehouse, broker
):
    open_cart_user, *purchased_users = range(3000)
    broker.send(*map(cart_add, (open_cart_user, *purchased_users)))
    broker.run(carts.open_carts)
    broker.send(cart_add(open_cart_user), *map(purchase, purchased_users), after_ms=1)

    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        query = broker.run(carts.open_carts)

    assert get_state_row_counts(query) == [1]
    assert collect_sorted_rows(warehouse.open_carts.read()) == [
        (open_cart_user, 1001, 2, MIDNIGHT_MS, 10)
    ]


def test_counts_duplicates_and_boundary_values_but_ignores_invalid_messages(
    warehouse, broker
):
    min_long, max_long = -(2**63), 2**63 - 1
    boundary_message = cart_add(
        max_long, product_id=min_long, time_stamp=max_long, retail_price=-(2**31)
    )
    zero_message = cart_add(0, product_id=0, time_stamp=0, retail_price=0)
    # Synthetic malformed messages.
    broker.send(None, "", "{", cart_add(None), cart_add(1, product_id=None))
    broker.run(carts.open_carts)
    assert collect_sorted_rows(warehouse.open_carts.read()) == []

    broker.send(boundary_message, boundary_message, zero_message, after_ms=1)
    with crashing_after(KeyedTable, "upsert"):
        broker.run(carts.open_carts)
    broker.send(
        boundary_message,
        zero_message,
        purchase(max_long - 1, product_id=min_long),
        after_ms=2,
    )
    broker.run(carts.open_carts)

    assert collect_sorted_rows(warehouse.open_carts.read()) == [
        (0, 0, 2, 0, 0),
        (max_long, min_long, 3, max_long, -(2**31)),
    ]


def test_conversions_match_across_batches_and_expired_state_is_evicted(
    warehouse, broker
):
    broker.send(cart_add(1), purchase(2, 7))
    broker.run(carts.cart_conversions)
    purchases = [
        purchase(1, wait_ms) for wait_ms in (-1, 0, HORIZON_MS, HORIZON_MS + 1)
    ]
    broker.send(*purchases, cart_add(1), cart_add(2), after_ms=HORIZON_MS)
    broker.send(purchase(3, DAY_MS), after_ms=DAY_MS)

    query = broker.run(carts.cart_conversions, idle_batches=True)

    matches = collect_sorted_rows(
        warehouse.cart_conversions.read(), "user_id", "wait_ms"
    )
    assert matches == [(1, 0), (1, HORIZON_MS), (2, 7)]
    # Only the last purchase remains, in both the join state and the recent-purchases state.
    assert sorted(get_state_row_counts(query)) == [0, 1, 1]


def test_replayed_conversion_batch_is_written_once_and_retains_state(warehouse, broker):
    broker.send(cart_add(1), purchase(1, 5))
    with crashing_after(ParquetFolder, "publish"):
        broker.run(carts.cart_conversions)
    broker.send(purchase(1, 9))

    broker.run(carts.cart_conversions)

    assert collect_sorted_rows(warehouse.cart_conversions.read(), "wait_ms") == [
        (5,),
        (9,),
    ]
