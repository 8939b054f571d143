"""Stateful hourly running totals that evict idle keys.

Built-in aggregations can only evict state by event time, so this is the only place where a Python
function manages state. It receives a few pre-aggregated rows per key and batch, not raw activities.
"""

import json
from collections.abc import Callable, Iterator
from enum import Enum

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    from_json,
    lit,
    struct,
    timestamp_millis,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType

from clickmill.functions.actions import is_cart_add, is_purchase, is_view
from clickmill.functions.buckets import arrival_ms, epoch_hour, floor_div
from clickmill.schemas import (
    ACTION_COUNTS,
    HOURLY_KEY_COLUMNS,
    COUNT_COLUMNS,
    HOURLY_KEY,
    LONG,
    STRING,
    record,
)
from clickmill.streaming.events import pre_aggregate_batches
from clickmill.streaming.runner import to_interval_string

_UPDATE_SCHEMA = record(
    record(key=STRING), ACTION_COUNTS, run_count=LONG, expired=BooleanType()
)
_STATE_SCHEMA = record(record(last_ms=LONG), ACTION_COUNTS)


class TimeoutClock(Enum):
    """The clock used for idle timeouts: processing time or message arrival time."""

    WALL = GroupStateTimeout.ProcessingTimeTimeout
    ARRIVAL = GroupStateTimeout.EventTimeTimeout


def compute_running_totals(
    activities: DataFrame,
    idle_timeout_ms: int,
    clock: TimeoutClock = TimeoutClock.WALL,
    skew_ms: int = 0,
) -> DataFrame:
    """Return a stream of updated totals, at most one per product, referrer, epoch hour and batch.

    Counts cover the key's current run; a new run starts from zero once the key has been idle for
    longer than the timeout. ``run_count`` is the number of runs started in this batch. When a
    key's state is evicted, its final counts are emitted again with ``expired`` set.
    """
    # Spark converts each column to pandas separately for every key, so serialize the columns into
    # two JSON strings.
    json_columns = [
        to_json(struct(*HOURLY_KEY_COLUMNS)).alias("key"),
        to_json(array("first_ms", "last_ms", *COUNT_COLUMNS)).alias("period"),
    ]
    if clock is TimeoutClock.ARRIVAL:
        periods = (
            _pre_aggregate_by_period(activities, arrival_ms(), idle_timeout_ms)
            .select(*json_columns, timestamp_millis("last_ms").alias("seen_at"))
            .withWatermark("seen_at", to_interval_string(skew_ms + 1))
        )
    else:
        periods = _pre_aggregate_by_period(activities, lit(0), idle_timeout_ms).select(
            *json_columns
        )
    updates = periods.groupBy("key").applyInPandasWithState(
        _make_totals_state_func(idle_timeout_ms, clock),
        _UPDATE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        clock.value,
    )
    parsed_updates = updates.withColumn("key", from_json("key", HOURLY_KEY))
    return parsed_updates.select("key.*", *COUNT_COLUMNS, "run_count", "expired")


def _pre_aggregate_by_period(
    activities: DataFrame, seen_ms: Column, idle_timeout_ms: int
) -> DataFrame:
    """Compute partial counts per key and timeout-length period, within which no run can expire."""
    action_flags = zip(
        COUNT_COLUMNS, (is_view(), is_cart_add(), is_purchase()), strict=True
    )
    flagged_df = activities.select(
        "product_id",
        "referrer",
        epoch_hour(),
        floor_div(seen_ms, idle_timeout_ms).alias("period"),
        seen_ms.alias("first_ms"),
        seen_ms.alias("last_ms"),
        *(flag.cast("long").alias(name) for name, flag in action_flags),
    )
    aggregations = {"first_ms": "min", "last_ms": "max"} | dict.fromkeys(
        COUNT_COLUMNS, "sum"
    )
    return pre_aggregate_batches(
        flagged_df, (*HOURLY_KEY_COLUMNS, "period"), aggregations
    )


def _make_totals_state_func(
    idle_timeout_ms: int, clock: TimeoutClock
) -> Callable[..., Iterator[pd.DataFrame]]:
    """Build the state update function.

    The closure captures only plain values, so executors do not need this package installed.
    """
    use_arrival_time = clock is TimeoutClock.ARRIVAL
    columns = pd.Index(_UPDATE_SCHEMA.names)

    def update_state(
        key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_ms, *counts = state.get if state.exists else (None, 0, 0, 0)
        run_count = 0
        if state.hasTimedOut:
            state.remove()
        else:
            periods = sorted(
                json.loads(period) for pdf in pdf_iter for period in pdf["period"]
            )
            for start_ms, end_ms, *deltas in periods:
                if last_ms is None or start_ms - last_ms > idle_timeout_ms:
                    last_ms, counts, run_count = end_ms, [0, 0, 0], run_count + 1
                last_ms = max(last_ms, end_ms)
                counts = [
                    count + delta for count, delta in zip(counts, deltas, strict=True)
                ]
            state.update((last_ms, *counts))
            if use_arrival_time:
                expiry_ms = max(
                    last_ms + idle_timeout_ms, state.getCurrentWatermarkMs() + 1
                )
                state.setTimeoutTimestamp(expiry_ms)
            else:
                state.setTimeoutDuration(idle_timeout_ms)
        row = [*key, *counts, run_count, state.hasTimedOut]
        yield pd.DataFrame(np.array([row], dtype=object), columns=columns, dtype=object)

    return update_state
