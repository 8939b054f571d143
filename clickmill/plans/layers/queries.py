"""Queries that build, merge and repair the batch and speed layers."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.buckets import MINUTE_MS, to_millis
from clickmill.jobs import serving
from clickmill.operators import layers, snapshots, timeouts
from clickmill.operators.parsing import parse_valid_activities
from clickmill.plans.staging import copy_hourly_totals, stage_landing_files
from clickmill.schemas import HOURLY_TOTALS
from clickmill.settings import Settings
from clickmill.sources.tables import read_activities, read_feed, read_table
from clickmill.warehouse import Warehouse


def daily_batch_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily action and visitor counts per product and referrer from the activity history."""
    warehouse = Warehouse.in_scratch(spark)
    serving.rebuild_days(read_activities(spark, data_dir), warehouse)
    return warehouse.daily_totals.read()


def daily_layer_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new landing files into the daily table and return each row with its merge outcome."""
    warehouse = Warehouse.in_scratch(spark, stage_landing_files(spark, data_dir))
    serving.rebuild_days(read_activities(spark, data_dir), warehouse, visitors=False)
    base_version = warehouse.daily_totals.version()
    serving.merge_landing_files(warehouse)
    return warehouse.daily_totals.read_outcomes(base_version).drop("visitor_count")


def serving_view(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-31"
) -> DataFrame:
    """Build a daily view using the batch layer before ``cutoff`` and the speed layer otherwise."""
    hourly = read_table(spark, data_dir, "hourly_totals")
    return layers.merge_batch_and_speed_layers(
        read_activities(spark, data_dir), hourly, to_millis(cutoff)
    )


def hourly_totals_age_out(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-31"
) -> DataFrame:
    """Roll up closed days into daily rows and return them with the remaining hourly totals."""
    warehouse = Warehouse.in_scratch(spark)
    copy_hourly_totals(warehouse, data_dir)
    serving.age_out(warehouse, to_millis(cutoff))
    return layers.union_daily_and_hourly(
        warehouse.aged_totals.read(), warehouse.hourly_totals.read()
    )


def batch_speed_reconciliation(
    spark: SparkSession, data_dir: str, day: str = "2025-03-30"
) -> DataFrame:
    """Reconcile a closed day's stored hourly totals with totals recomputed from the history."""
    hourly = read_table(spark, data_dir, "hourly_totals")
    return layers.reconcile_day(
        read_activities(spark, data_dir), hourly, to_millis(day)
    )


def hourly_totals_repair(
    spark: SparkSession, data_dir: str, day: str = "2025-03-30"
) -> DataFrame:
    """Overwrite one closed day with recomputed totals and return the serving table."""
    warehouse = Warehouse.in_scratch(spark)
    copy_hourly_totals(warehouse, data_dir)
    serving.repair_day(read_activities(spark, data_dir), warehouse, to_millis(day))
    is_recounted = layers.is_hour_in_day(to_millis(day)).alias("recounted")
    return warehouse.hourly_totals.read().select(*HOURLY_TOTALS.names, is_recounted)


def guarded_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots into the serving table without letting reset counts overwrite its totals."""
    warehouse = Warehouse.in_scratch(spark)
    copy_hourly_totals(warehouse, data_dir)
    base_version = warehouse.hourly_totals.version()
    serving.merge_peak_snapshots(
        read_table(spark, data_dir, "state_snapshots"), warehouse
    )
    return warehouse.hourly_totals.read_outcomes(base_version).select(
        *HOURLY_TOTALS.names, "outcome"
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the full current state from the append-only log of running totals."""
    return snapshots.get_current_state(read_table(spark, data_dir, "state_snapshots"))


def snapshot_reset_recovery(
    spark: SparkSession, data_dir: str, idle_timeout_ms: int = Settings.idle_timeout_ms
) -> DataFrame:
    """Detect resets in the running totals and recover the counts lost to overwrites."""
    return snapshots.recover_totals_after_resets(
        read_table(spark, data_dir, "state_snapshots"), idle_timeout_ms
    )


def running_totals_history(
    spark: SparkSession, data_dir: str, interval_ms: int = Settings.batch_interval_ms
) -> DataFrame:
    """Recompute each key's running totals from the messages, as of each batch that updated it."""
    return snapshots.build_snapshot_log(
        _read_topic_activities(spark, data_dir), interval_ms
    )


def idle_timeout_comparison(
    spark: SparkSession,
    data_dir: str,
    minutes: Collection[int] = (15, 30, 90, 180, 360, 720),
) -> DataFrame:
    """Compare candidate idle timeouts by lost views and state size."""
    timeouts_ms = [timeout * MINUTE_MS for timeout in minutes]
    return timeouts.compare_idle_timeouts(
        _read_topic_activities(spark, data_dir), timeouts_ms
    )


def _read_topic_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_activities(
        read_feed(spark, data_dir, "topic_messages"), "msg_value"
    )
