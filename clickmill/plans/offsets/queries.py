"""Queries over the offset log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.operators import offsets
from clickmill.sources.tables import read_table


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume offset for each partition.

    ``legacy_resume_offset`` is where a consumer that treats the end offset as inclusive would
    start, skipping a message. ``sources.topics.collect_offsets`` converts either column to the
    starting offsets of a stream.
    """
    positions = offsets.resume_positions(read_table(spark, data_dir, "offset_log"))
    return positions.withColumn("legacy_resume_offset", col("resume_offset") + 1)


def offset_log_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that were skipped or consumed more than once across restarts."""
    return offsets.find_gaps_and_overlaps(read_table(spark, data_dir, "offset_log"))


def skipped_and_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retained messages that earlier runs skipped or consumed more than once."""
    messages = read_table(spark, data_dir, "topic_messages")
    return offsets.find_skipped_or_replayed_messages(
        messages, read_table(spark, data_dir, "offset_log")
    )


def miscounted_totals_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deltas that correct each hourly total for skipped and replayed messages."""
    return offsets.compute_hourly_corrections(
        skipped_and_replayed_messages(spark, data_dir)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per partition, in messages and in time."""
    messages = read_table(spark, data_dir, "topic_messages")
    return offsets.compute_partition_lag(
        messages, read_table(spark, data_dir, "offset_log")
    )
