"""Queries that load, read and compact the activity lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clickmill.functions.buckets import HOUR_MS, to_millis
from clickmill.jobs import lake as lake_jobs
from clickmill.jobs.serving import restore_day_from_lake
from clickmill.plans.staging import (
    SHORT_SLICE_SETTINGS,
    copy_hourly_totals,
    replay_messages,
    stage_landing_files,
)
from clickmill.schemas import HOURLY_TOTALS
from clickmill.settings import Settings
from clickmill.sinks.lake import LAKE_PARTITION_COLUMNS
from clickmill.sources.tables import stream_messages
from clickmill.streaming.archive import append_to_lake
from clickmill.streaming.runner import run_available_now
from clickmill.warehouse import Warehouse


def stream_lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid streamed activity to the lake and return its contents."""
    return _build_streamed_lake(spark, data_dir).lake.read()


def lake_partition_read(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03-31T06:00",
    end: str = "2025-03-31T12:00",
    products: Sequence[int] = Settings.watched_products,
) -> DataFrame:
    """Read archived activities for the given hours and products using partition pruning."""
    hours = range(to_millis(start) // HOUR_MS, to_millis(end) // HOUR_MS)
    return _build_streamed_lake(spark, data_dir).lake.read_partitions(hours, products)


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the same landing files twice to show idempotency, and summarize the partitions."""
    warehouse = Warehouse.in_scratch(spark, stage_landing_files(spark, data_dir))
    lake_jobs.backfill(warehouse)
    lake_jobs.backfill(warehouse)
    return lake_jobs.partition_summary(warehouse.lake.read()).drop("file_count")


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a streamed lake's partitions with file counts before and after compaction."""
    warehouse = Warehouse.in_scratch(spark, SHORT_SLICE_SETTINGS)
    replay = replay_messages(warehouse, data_dir)
    replay.run(append_to_lake(replay.stream(), warehouse))
    original_files = lake_jobs.compact(warehouse.lake)
    counts_before = original_files.groupBy(*LAKE_PARTITION_COLUMNS).agg(
        count("*").alias("files_before")
    )
    summary = lake_jobs.partition_summary(warehouse.lake.read()).join(
        counts_before, list(LAKE_PARTITION_COLUMNS)
    )
    return summary.withColumn("files_after", col("file_count")).drop("file_count")


def lake_totals_restore(
    spark: SparkSession, data_dir: str, day: str = "2025-03-31"
) -> DataFrame:
    """Recompute one day's totals from the lake and return the serving table."""
    warehouse = _build_streamed_lake(spark, data_dir)
    copy_hourly_totals(warehouse, data_dir)
    restore_day_from_lake(warehouse, to_millis(day))
    return warehouse.hourly_totals.read().select(*HOURLY_TOTALS.names)


def _build_streamed_lake(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    run_available_now(
        spark, append_to_lake(stream_messages(spark, data_dir), warehouse)
    )
    return warehouse
