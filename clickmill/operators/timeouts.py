"""Backtest idle state timeouts against historical traffic."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    when,
    zeroifnull,
)

from clickmill.functions.actions import is_view
from clickmill.functions.buckets import HOUR_MS, arrival_ms, epoch_hour, floor_div
from clickmill.schemas import HOURLY_KEY_COLUMNS


def compare_idle_timeouts(
    activities: DataFrame, timeouts_ms: Collection[int]
) -> DataFrame:
    """Simulate idle timeouts on activities with arrival times, returning one row per timeout.

    A key that reappears after state eviction restarts from zero and overwrites its stored row.
    ``reset_keys`` and ``lost_views`` measure that data loss. ``state_hours``, the total state
    retention time across all keys, measures the cost of avoiding it.
    """
    timeout = col("timeout_ms")
    gap = col("pause_ms")
    candidates = explode(lit(sorted(set(timeouts_ms))).cast("array<long>"))
    key_stats = (
        _aggregate_bursts(activities, min(timeouts_ms))
        .withColumn("timeout_ms", candidates)
        .groupBy(*HOURLY_KEY_COLUMNS, "timeout_ms")
        .agg(
            F.max("views_so_far").alias("views"),
            F.max(when(gap > timeout, col("views_so_far"))).alias("lost_views"),
            F.sum(col("last_ms") - col("first_ms") + least(gap, timeout)).alias(
                "held_ms"
            ),
        )
    )
    summary = key_stats.groupBy("timeout_ms").agg(
        count("*").alias("key_count"),
        count("lost_views").alias("reset_keys"),
        F.sum("views").alias("view_count"),
        zeroifnull(F.sum("lost_views")).alias("lost_views"),
        (F.sum("held_ms") / HOUR_MS).alias("state_hours"),
    )
    return summary.orderBy("timeout_ms")


def _aggregate_bursts(activities: DataFrame, period_ms: int) -> DataFrame:
    """Aggregate each key over periods too short to time out, adding the idle gap after each."""
    period = floor_div(arrival_ms(), period_ms).alias("period")
    bursts = activities.groupBy("product_id", "referrer", epoch_hour(), period).agg(
        F.min(arrival_ms()).alias("first_ms"),
        F.max(arrival_ms()).alias("last_ms"),
        count_if(is_view()).alias("views"),
    )
    key_window = Window.partitionBy(*HOURLY_KEY_COLUMNS).orderBy("period")
    return bursts.withColumns(
        {
            "views_so_far": F.sum("views").over(key_window),
            "pause_ms": lead("first_ms").over(key_window) - col("last_ms"),
        }
    )
