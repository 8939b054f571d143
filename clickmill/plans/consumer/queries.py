"""Queries that run the activity consumer over archived messages in each startup scenario."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from clickmill.functions.buckets import HOUR_MS, arrival_ms, batch_end, to_millis
from clickmill.jobs import serving
from clickmill.plans.staging import copy_hourly_totals, replay_messages
from clickmill.schemas import (
    DAILY_KEY_COLUMNS,
    HOURLY_KEY_COLUMNS,
    TOPIC_PARTITION_COLUMNS,
    COUNT_COLUMNS,
    HOURLY_TOTALS,
)
from clickmill.settings import Settings
from clickmill.sinks.external import ExternalTable
from clickmill.sinks.mirror import FOLDER
from clickmill.sources.tables import read_activities, read_table
from clickmill.sources.topics import ArchivedTopics, collect_offsets
from clickmill.streaming.consumer import ActivityConsumer
from clickmill.streaming.positions import log_offset_ranges
from clickmill.streaming.runner import run_available_now
from clickmill.warehouse import Warehouse


def stream_activity_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all messages and return the hourly totals with the lake row count per key."""
    warehouse = Warehouse.in_scratch(spark, Settings(skip_backlog=False))
    replay_messages(warehouse, data_dir).run(ActivityConsumer(warehouse).job())
    return _join_totals_with_lake_counts(warehouse)


def stream_consumer_restart(
    spark: SparkSession, data_dir: str, stop: str = "2025-03-31T09:30"
) -> DataFrame:
    """Return the totals after a stop, a restart, and a second restart with no new input."""
    warehouse = Warehouse.in_scratch(spark)
    replay = replay_messages(warehouse, data_dir, pauses_ms=[to_millis(stop)])
    replay.run(ActivityConsumer(warehouse).job(), until_ms=to_millis(stop))
    views = col("view_count").alias("views_at_stop")
    totals_at_stop = warehouse.hourly_totals.read().select(*HOURLY_KEY_COLUMNS, views)
    replay.run(ActivityConsumer(warehouse).job())
    replay.run(ActivityConsumer(warehouse).job())
    final_totals = _join_totals_with_lake_counts(warehouse).join(
        totals_at_stop, list(HOURLY_KEY_COLUMNS), "left"
    )
    return final_totals.select(
        *HOURLY_KEY_COLUMNS, "views_at_stop", *COUNT_COLUMNS, "lake_rows"
    )


def stream_fresh_start_at_newest(
    spark: SparkSession, data_dir: str, start: str = "2025-03-31T00:00"
) -> DataFrame:
    """Summarize the offset log per partition after starting with a backlog and no saved offsets."""
    warehouse = Warehouse.in_scratch(spark)
    replay = replay_messages(warehouse, data_dir, pauses_ms=[to_millis(start)])
    replay.run(until_ms=to_millis(start))
    replay.run(ActivityConsumer(warehouse).job())
    offset_ranges = warehouse.offset_log.read()
    return offset_ranges.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("from_offset").alias("start_offset"),
        F.max("until_offset").alias("next_offset"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("message_count", "activity_count")
        ),
    )


def stream_resume_from_offset_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the end of the offset log without a checkpoint and return the hourly totals."""
    warehouse = Warehouse.in_scratch(spark)
    _resume_consumer(warehouse, data_dir)
    return warehouse.hourly_totals.read().select(*HOURLY_TOTALS.names)


def stream_resume_onto_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the offset log, add to the stored totals and return the serving table."""
    warehouse = Warehouse.in_scratch(spark, Settings(continue_stored_totals=True))
    copy_hourly_totals(warehouse, data_dir)
    base_version = warehouse.hourly_totals.version()
    _resume_consumer(warehouse, data_dir)
    return warehouse.hourly_totals.read_outcomes(base_version).select(
        *HOURLY_TOTALS.names, "outcome"
    )


def stream_silent_partition_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every partition's offset range per batch, logged before and after checkpoint loss."""
    warehouse = Warehouse.in_scratch(spark)
    settings = warehouse.settings
    messages = read_table(spark, data_dir, "topic_messages")
    earliest_offsets = messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("oldest")
    )
    first_batch_end = F.min(batch_end(arrival_ms(), settings.batch_interval_ms))
    stop_ms = messages.agg(zeroifnull(first_batch_end)).first()[0]

    replay = replay_messages(warehouse, data_dir, [stop_ms])
    job = log_offset_ranges(
        warehouse, replay.topics, collect_offsets(earliest_offsets, "oldest")
    )
    replay.run(job, until_ms=stop_ms)
    restarted_warehouse = Warehouse(
        spark, replace(settings, checkpoint_path=settings.table("new_checkpoints"))
    )
    replay.run(log_offset_ranges(restarted_warehouse, replay.topics, first={}))
    return warehouse.position_log.read()


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-03-31",
    first_close: str = "2025-03-31T01:30",
) -> DataFrame:
    """Close completed days twice, consuming in between, and return the daily and hourly totals."""
    warehouse = Warehouse.in_scratch(spark)
    replay = replay_messages(warehouse, data_dir, [to_millis(first_close)])
    replay.run(ActivityConsumer(warehouse).job(), until_ms=to_millis(first_close))
    serving.close_days(warehouse, to_millis(cutoff))
    views = col("view_count").alias("views_at_first_close")
    first_close_totals = warehouse.daily_totals.read().select(*DAILY_KEY_COLUMNS, views)
    replay.run(ActivityConsumer(warehouse).job())
    serving.close_days(warehouse, to_millis(cutoff))

    def build_key_columns(grain: str, start: Column) -> list[Column | str]:
        return [
            "product_id",
            "referrer",
            lit(grain).alias("grain"),
            start.alias("period_ms"),
        ]

    daily = warehouse.daily_totals.read().join(
        first_close_totals, list(DAILY_KEY_COLUMNS), "left"
    )
    daily = daily.select(
        *build_key_columns("day", daily.day_ms),
        *daily.columns[len(DAILY_KEY_COLUMNS) :],
    )
    hourly = warehouse.hourly_totals.read()
    hourly = hourly.select(
        *build_key_columns("hour", hourly.epoch_hour * HOUR_MS), *COUNT_COLUMNS
    )
    return daily.unionByName(hourly, allowMissingColumns=True)


def totals_mirror_catch_up(
    spark: SparkSession,
    data_dir: str,
    stop: str = "2025-03-31T09:30",
    day: str = "2025-03-30",
) -> DataFrame:
    """Return the external mirror's totals after a missed write, a restart and a one-day repair."""
    unmirrored_warehouse = Warehouse.in_scratch(spark)
    settings = unmirrored_warehouse.settings
    stop_ms = to_millis(stop)
    mirror = ExternalTable(FOLDER, {"path": settings.table("mirror")})
    warehouse = Warehouse(spark, replace(settings, totals_mirror=mirror))
    replay = replay_messages(warehouse, data_dir, [stop_ms])

    last_batch_ms = (stop_ms - 1) // settings.replay_slice_ms * settings.replay_slice_ms
    replay.run(ActivityConsumer(warehouse).job(), until_ms=last_batch_ms)
    replay.run(ActivityConsumer(unmirrored_warehouse).job(), until_ms=stop_ms)
    replay.run(ActivityConsumer(warehouse).job(), until_ms=stop_ms)
    views = col("view_count").alias("views_after_restart")
    totals_after_restart = warehouse.totals_mirror.read().select(
        *HOURLY_KEY_COLUMNS, views
    )
    replay.run(ActivityConsumer(warehouse).job())
    serving.repair_day(read_activities(spark, data_dir), warehouse, to_millis(day))
    return warehouse.totals_mirror.read().join(
        totals_after_restart, list(HOURLY_KEY_COLUMNS), "left"
    )


def _resume_consumer(warehouse: Warehouse, data_dir: str) -> None:
    consumer = ActivityConsumer(warehouse, ArchivedTopics(data_dir))
    consumer.import_offsets(read_table(warehouse.spark, data_dir, "offset_log"))
    run_available_now(warehouse.spark, consumer.job())


def _join_totals_with_lake_counts(warehouse: Warehouse) -> DataFrame:
    lake_counts = warehouse.lake.read().groupBy(*HOURLY_KEY_COLUMNS).count()
    joined = warehouse.hourly_totals.read().join(
        lake_counts, list(HOURLY_KEY_COLUMNS), "left"
    )
    return joined.select(*HOURLY_TOTALS.names, zeroifnull("count").alias("lake_rows"))
