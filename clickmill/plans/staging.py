"""Helpers that stage a data folder's tables in the formats the jobs read in production."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from clickmill.functions.buckets import HOUR_MS
from clickmill.scratch import new_scratch_path
from clickmill.settings import Settings
from clickmill.sources.landing import restore_landing_folder
from clickmill.sources.tables import read_feed, read_table
from clickmill.streaming.replay import Replay
from clickmill.warehouse import Warehouse

# For queries that need at least three micro-batches to exercise their job.
SHORT_SLICE_SETTINGS = Settings(replay_slice_ms=8 * HOUR_MS)


def stage_landing_files(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> Settings:
    """Rebuild the landing files from ``activity_lines`` and return settings that point to them."""
    lines = read_table(spark, data_dir, "activity_lines")
    landing_path = restore_landing_folder(lines, new_scratch_path(spark, "landing"))
    return replace(settings, landing_path=landing_path)


def stage_unordered_landing_files(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> Settings:
    """Like ``stage_landing_files``, but without sorting lines. For jobs that ignore file names."""
    landing_path = new_scratch_path(spark, "landing")
    read_feed(spark, data_dir, "activity_lines").select("line_text").write.text(
        landing_path
    )
    return replace(settings, landing_path=landing_path)


def replay_messages(
    warehouse: Warehouse, data_dir: str, pauses_ms: Sequence[int] = ()
) -> Replay:
    """Create a replay of ``topic_messages`` into the warehouse's topic folder."""
    messages = read_feed(warehouse.spark, data_dir, "topic_messages")
    settings = warehouse.settings
    return Replay(
        messages, settings.message_topics(), settings.replay_slice_ms, pauses_ms
    )


def copy_hourly_totals(warehouse: Warehouse, data_dir: str) -> None:
    """Overwrite the warehouse's serving table with ``hourly_totals``."""
    warehouse.hourly_totals.replace(
        read_table(warehouse.spark, data_dir, "hourly_totals")
    )
