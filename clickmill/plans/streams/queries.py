"""Queries that run one streaming job over a table and return its final output.

Time-dependent jobs get the messages replayed in arrival order; the others read them in place.
"""

from collections import deque

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.actions import ViewRule
from clickmill.plans.staging import (
    SHORT_SLICE_SETTINGS,
    copy_hourly_totals,
    replay_messages,
    stage_landing_files,
)
from clickmill.schemas import HOURLY_TOTALS
from clickmill.settings import Settings
from clickmill.sources.landing import stream_lines
from clickmill.sources.tables import read_table, stream_messages, stream_table
from clickmill.streaming import archive, carts, hourly, windows
from clickmill.streaming.runner import run_available_now
from clickmill.warehouse import Warehouse


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route unparseable messages to the dead-letter table with the failure reason."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        spark, archive.route_dead_letters(stream_messages(spark, data_dir), warehouse)
    )
    return warehouse.dead_letters.read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each cart-add or purchase whose price differs from the catalogue."""
    warehouse = Warehouse.in_scratch(spark)
    products = read_table(spark, data_dir, "products")
    run_available_now(
        spark,
        archive.raise_price_alerts(
            stream_messages(spark, data_dir), products, warehouse
        ),
    )
    return warehouse.price_alerts.read()


def stream_offset_logging(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Log the offset range consumed from each partition in each batch interval."""
    warehouse = Warehouse.in_scratch(spark, settings)
    messages = stream_table(spark, data_dir, "topic_messages")
    run_available_now(spark, archive.log_arrival_ranges(messages, warehouse))
    return warehouse.arrival_ranges.read()


def stream_landing_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the landing folder, load each file once and return the ingestion ledger by file."""
    warehouse = Warehouse.in_scratch(spark, stage_landing_files(spark, data_dir))
    lines = stream_lines(spark, warehouse.settings.landing())
    run_available_now(spark, archive.ingest_landing_files(lines, warehouse))
    return archive.summarize_ledger_by_file(warehouse)


def stream_hourly_counts_every_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history into running hourly totals, counting every activity as a view."""
    warehouse = Warehouse.in_scratch(spark)
    activities = stream_table(spark, data_dir, "activities")
    run_available_now(
        spark, hourly.unexpiring_totals(activities, warehouse, ViewRule.EVERY_ROW)
    )
    return warehouse.unexpiring_totals.read()


def stream_totals_idle_timeout(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute hourly totals, evicting idle state, and return each key's last run and run count."""
    warehouse = Warehouse.in_scratch(spark, settings)
    replay = replay_messages(warehouse, data_dir)
    replay.run(hourly.idle_timeout_totals(replay.stream(), warehouse))
    return warehouse.hourly_totals.read().select(*HOURLY_TOTALS.names, "run_count")


def stream_live_state_feed(
    spark: SparkSession, data_dir: str, settings: Settings = SHORT_SLICE_SETTINGS
) -> DataFrame:
    """Return the last published snapshot of all live running totals."""
    warehouse = Warehouse.in_scratch(spark, settings)
    replay = replay_messages(warehouse, data_dir)
    snapshot_buffer = deque([warehouse.live_totals.read()], 1)
    replay.run(
        hourly.publish_live_state(
            replay.stream(), warehouse, publish=snapshot_buffer.append
        )
    )
    return snapshot_buffer.pop()


def stream_watermarked_totals(
    spark: SparkSession, data_dir: str, settings: Settings = SHORT_SLICE_SETTINGS
) -> DataFrame:
    """Compute hourly totals with state bounded by a watermark; late events may be dropped."""
    warehouse = Warehouse.in_scratch(spark, settings)
    replay = replay_messages(warehouse, data_dir)
    replay.run(hourly.watermarked_totals(replay.stream(), warehouse))
    return warehouse.watermarked_totals.read()


def stream_closed_hours(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Emit each hour's totals once, when its window closes."""
    warehouse = Warehouse.in_scratch(spark, settings)
    replay = replay_messages(warehouse, data_dir)
    replay.run(hourly.closed_hours(replay.stream(), warehouse))
    return warehouse.closed_hours.read()


def stream_deduplicated_totals(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute hourly totals after deduplicating resent activities."""
    warehouse = Warehouse.in_scratch(spark, settings)
    replay = replay_messages(warehouse, data_dir)
    replay.run(hourly.deduplicated_totals(replay.stream(), warehouse))
    return warehouse.deduplicated_totals.read()


def stream_approx_hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per product, referrer and hour, with bounded state per key."""
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        spark, hourly.estimated_visitors(stream_messages(spark, data_dir), warehouse)
    )
    return warehouse.hourly_visitors.read()


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count live traffic per product in sliding windows over arrival time."""
    warehouse = Warehouse.in_scratch(spark, settings)
    replay = replay_messages(warehouse, data_dir)
    replay.run(windows.sliding_counts(replay.stream(), warehouse))
    return warehouse.sliding_counts.read()


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of snapshots into the serving table, keeping the latest per key."""
    warehouse = Warehouse.in_scratch(spark)
    copy_hourly_totals(warehouse, data_dir)
    snapshots = stream_table(spark, data_dir, "state_snapshots")
    run_available_now(spark, windows.upsert_snapshots(snapshots, warehouse))
    return warehouse.hourly_totals.read().select(*HOURLY_TOTALS.names, "last_batch_ms")


def stream_snapshot_window_last(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the latest snapshot per key in each sliding window."""
    warehouse = Warehouse.in_scratch(spark, settings)
    snapshots = stream_table(spark, data_dir, "state_snapshots")
    run_available_now(spark, windows.last_snapshot_per_window(snapshots, warehouse))
    return warehouse.window_snapshots.read()


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart entries that have not been closed by a purchase."""
    warehouse = Warehouse.in_scratch(spark)
    replay = replay_messages(warehouse, data_dir)
    replay.run(carts.open_carts(replay.stream(), warehouse))
    return warehouse.open_carts.read()


def stream_cart_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Join cart-adds to the purchases that follow within 30 minutes."""
    warehouse = Warehouse.in_scratch(spark, settings)
    replay = replay_messages(warehouse, data_dir)
    replay.run(carts.cart_conversions(replay.stream(), warehouse))
    return warehouse.cart_conversions.read()
