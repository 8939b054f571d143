"""Streaming jobs for sliding-window counts and snapshots of running totals."""

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_millis, unix_millis, window
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.actions import action_counts, sum_action_counts
from clickmill.functions.buckets import arrival_ms, floor_to
from clickmill.operators.snapshots import assign_sliding_windows, get_latest_snapshots
from clickmill.schemas import COUNT_COLUMNS
from clickmill.sinks.folder import CommitId
from clickmill.sinks.keyed import KeyedTable
from clickmill.streaming.events import parse_activity_stream
from clickmill.streaming.runner import to_interval_string, for_each_batch
from clickmill.warehouse import Warehouse


def sliding_counts(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count actions per product in sliding arrival-time windows, including open windows.

    Each batch increments the stored counts, so a message is counted however late it is read.
    """
    window_ms, slide_ms = warehouse.settings.sliding_window()
    # Window boundaries never fall inside a pane, so pre-aggregate before expanding into windows.
    pane = timestamp_millis(floor_to(arrival_ms(), gcd(window_ms, slide_ms))).alias(
        "pane"
    )

    def write_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        counts = (
            batch_df.groupBy(pane, "product_id")
            .agg(*action_counts())
            .groupBy(
                window(
                    "pane", to_interval_string(window_ms), to_interval_string(slide_ms)
                ),
                "product_id",
            )
            .agg(*sum_action_counts())
            .select(
                unix_millis("window.start").alias("window_start_ms"),
                "product_id",
                *COUNT_COLUMNS,
            )
        )
        warehouse.sliding_counts.add(counts, COUNT_COLUMNS, commit_id)

    activities = parse_activity_stream(messages).select(
        "appended_at", "product_id", "action_code"
    )
    return for_each_batch(
        activities, warehouse.settings.checkpoint("sliding_counts"), write_batch
    )


def upsert_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each key's latest snapshot into the hourly totals, regardless of arrival order."""

    def write_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        latest_df = get_latest_snapshots(batch_df).withColumnRenamed(
            "batch_ms", "last_batch_ms"
        )
        with warehouse.changing_totals() as totals:
            _upsert_if_newer(totals, latest_df, "last_batch_ms", commit_id)

    return for_each_batch(
        snapshots, warehouse.settings.checkpoint("snapshot_upsert"), write_batch
    )


def last_snapshot_per_window(
    snapshots: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert the latest snapshot for each key and sliding window.

    Snapshots can be arbitrarily out of order, so no watermark could safely evict streaming state.
    The target table holds the state instead.
    """
    window_ms, slide_ms = warehouse.settings.sliding_window()
    table = warehouse.window_snapshots

    def write_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        latest_df = get_latest_snapshots(
            assign_sliding_windows(batch_df, window_ms, slide_ms), table.key
        )
        _upsert_if_newer(table, latest_df, "batch_ms", commit_id)

    return for_each_batch(
        snapshots, warehouse.settings.checkpoint("window_snapshots"), write_batch
    )


def _upsert_if_newer(
    table: KeyedTable, updates: DataFrame, timestamp_col: str, commit_id: CommitId
) -> None:
    stored_timestamp = col(f"stored.{timestamp_col}")
    is_newer = stored_timestamp.isNull() | (col(timestamp_col) > stored_timestamp)
    table.merge(updates, lambda joined_df: joined_df.where(is_newer), commit_id)
