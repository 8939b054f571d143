"""Build and query snapshot logs of running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from clickmill.functions.actions import action_counts, sum_action_counts
from clickmill.functions.buckets import arrival_ms, batch_end, epoch_hour, floor_to
from clickmill.operators.ordered import time_block, with_lag_and_lead
from clickmill.schemas import HOURLY_KEY_COLUMNS, COUNT_COLUMNS


def build_snapshot_log(activities: DataFrame, interval_ms: int) -> DataFrame:
    """Build a consumer's snapshot log from activities with arrival times, assuming no state loss.

    Pre-aggregation limits the window input to one row per key and batch, even for hot keys.
    """
    batch = batch_end(arrival_ms(), interval_ms)
    deltas = activities.groupBy(batch, "product_id", "referrer", epoch_hour()).agg(
        *action_counts()
    )
    running_window = Window.partitionBy(*HOURLY_KEY_COLUMNS).orderBy("batch_ms")
    return deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in COUNT_COLUMNS}
    )


def get_latest_snapshots(
    snapshots: DataFrame, key: Sequence[str] = HOURLY_KEY_COLUMNS
) -> DataFrame:
    """Return each key's latest ``batch_ms`` and counts, even if earlier counts were higher."""
    return snapshots.groupBy(*key).agg(*_latest_snapshot_aggs())


def get_current_state(snapshots: DataFrame) -> DataFrame:
    """Return each key's latest snapshot and the number of batches in which the key appeared."""
    batch_count = count_distinct("batch_ms").alias("snapshot_count")
    return snapshots.groupBy(*HOURLY_KEY_COLUMNS).agg(
        *_latest_snapshot_aggs(), batch_count
    )


def get_peak_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the counts of each key's highest snapshot by views, then cart-adds, then purchases."""
    peaks = snapshots.groupBy(*HOURLY_KEY_COLUMNS).agg(
        F.max(struct(*COUNT_COLUMNS)).alias("peak")
    )
    return peaks.select(*HOURLY_KEY_COLUMNS, "peak.*")


def assign_sliding_windows(
    snapshots: DataFrame, window_ms: int, slide_ms: int
) -> DataFrame:
    """Explode each snapshot into one row per containing window. Window ends are inclusive."""
    first_end = floor_to(col("batch_ms") + (slide_ms - 1), slide_ms)
    last_end = floor_to(col("batch_ms") + (window_ms - 1), slide_ms)
    window_ends = when(
        first_end <= last_end, sequence(first_end, last_end, lit(slide_ms))
    )
    return snapshots.withColumn("window_end_ms", explode(window_ends))


def recover_totals_after_resets(
    snapshots: DataFrame, idle_timeout_ms: int
) -> DataFrame:
    """Sum each key's totals across state resets and count the views lost to overwrites.

    A reset is detected when the next snapshot has a lower count or arrives after the idle timeout.
    """
    snapshot = struct("batch_ms", *COUNT_COLUMNS)
    with_neighbors = with_lag_and_lead(
        snapshots.distinct(),
        HOURLY_KEY_COLUMNS,
        time_block("batch_ms"),
        ["batch_ms"],
        snapshot,
    )
    is_last = col("next").isNull()
    is_run_end = is_last | (col("next.batch_ms") - col("batch_ms") > idle_timeout_ms)
    for name in COUNT_COLUMNS:
        is_run_end |= col(f"next.{name}") < col(name)
    return (
        with_neighbors.where(is_run_end)
        .groupBy(*HOURLY_KEY_COLUMNS)
        .agg(
            count_if(~is_last).alias("reset_count"),
            *sum_action_counts(),
            F.sum(when(is_last, 0).otherwise(col("view_count"))).alias("lost_views"),
        )
    )


def _latest_snapshot_aggs() -> list[Column]:
    """Return one ``max_by`` per column, since aggregating a struct would sort all snapshots."""
    return [
        max_by(name, "batch_ms").alias(name) for name in ("batch_ms", *COUNT_COLUMNS)
    ]
