"""Offset tracking that lets streams resume without their checkpoints."""

import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, greatest, least, lit
from pyspark.sql.streaming import DataStreamWriter

from clickmill.operators.offsets import compute_batch_offset_ranges, resume_positions
from clickmill.schemas import TOPIC_PARTITION_COLUMNS, MESSAGE_ID_COLUMNS
from clickmill.scratch import cached
from clickmill.sinks.folder import CommitId
from clickmill.sources.topics import Offsets, StartPosition, Topics, collect_offsets
from clickmill.storage import Storage, join
from clickmill.streaming.runner import for_each_batch
from clickmill.warehouse import Warehouse


def get_resume_offsets(offset_log: DataFrame) -> Offsets:
    """Return the offsets to resume from, based on an offset log."""
    return collect_offsets(resume_positions(offset_log), "resume_offset")


def get_max_offsets(*offset_maps: Offsets) -> Offsets:
    """Merge offset maps, keeping the maximum offset for each partition."""
    merged: Offsets = {}
    for topic, partitions in (
        entry for offsets in offset_maps for entry in offsets.items()
    ):
        topic_offsets = merged.setdefault(topic, {})
        topic_offsets |= {
            partition_id: max(offset, topic_offsets.get(partition_id, offset))
            for partition_id, offset in partitions.items()
        }
    return merged


def get_or_init_start_position(
    spark: SparkSession,
    checkpoint: str,
    resolve_start: Callable[[], StartPosition | None],
) -> StartPosition | None:
    """Return the start position, resolved once per checkpoint so that replays are deterministic."""
    storage = Storage(spark, checkpoint)
    path = join(checkpoint, "start.json")
    if not storage.exists(path):
        initial_position = resolve_start()
        storage.create_json(path, initial_position and asdict(initial_position))
    start = storage.read_json(path)
    return start and StartPosition(**start)


def log_offset_ranges(
    warehouse: Warehouse, topics: Topics, first: Offsets
) -> DataStreamWriter:
    """Log every partition's offset range for each batch interval in which any had a message.

    Without a checkpoint the job resumes from its log, and without a log it starts at ``first``.
    """
    spark, position_log = warehouse.spark, warehouse.position_log
    checkpoint, saved_offsets = warehouse.settings.checkpoint(
        "positions"
    ), get_resume_offsets(position_log.read())
    current_offsets = saved_offsets or first
    start = get_or_init_start_position(
        spark,
        checkpoint,
        lambda: StartPosition(current_offsets, resumed=bool(saved_offsets)),
    )

    def write_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        nonlocal current_offsets
        end_offsets = topics.positions(spark, checkpoint, commit_id.number)
        # Initialize newly discovered partitions to their end offset for this batch.
        known_offsets = {
            topic: end_offsets.get(topic, {}) | current_offsets.get(topic, {})
            for topic in end_offsets | current_offsets
        }
        with cached(
            compute_batch_offset_ranges(batch_df, warehouse.settings.batch_interval_ms)
        ) as ranges:
            if consumed_offsets := get_resume_offsets(ranges):
                position_log.append(
                    _fill_idle_partitions(ranges, known_offsets), commit_id
                )
        current_offsets = get_max_offsets(known_offsets, end_offsets, consumed_offsets)

    messages = topics.stream(spark, start).select(*MESSAGE_ID_COLUMNS, "appended_at")
    return for_each_batch(messages, checkpoint, write_batch)


def _fill_idle_partitions(ranges: DataFrame, offsets: Offsets) -> DataFrame:
    """Return contiguous offset ranges for every partition and interval, starting at ``offsets``."""
    offset_map = from_json(lit(json.dumps(offsets)), "map<string, map<string, long>>")
    partition_intervals = (
        ranges.select("batch_ms")
        .distinct()
        .select("batch_ms", explode(offset_map).alias("topic", "partitions"))
        .select(
            "batch_ms", "topic", explode("partitions").alias("partition_id", "position")
        )
        .withColumn("partition_id", col("partition_id").cast("long"))
    )
    partition_window = Window.partitionBy(*TOPIC_PARTITION_COLUMNS)
    preceding_window = partition_window.orderBy("batch_ms").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = least("position", F.min("from_offset").over(partition_window))
    value_columns = "position", "from_offset", "until_offset", "message_count"
    return (
        ranges.unionByName(partition_intervals, allowMissingColumns=True)
        .groupBy(*TOPIC_PARTITION_COLUMNS, "batch_ms")
        .agg(*(F.max(name).alias(name) for name in value_columns))
        .withColumn(
            "from_offset",
            greatest(start_offset, F.max("until_offset").over(preceding_window)),
        )
        .withColumn("until_offset", greatest("from_offset", "until_offset"))
        .fillna({"message_count": 0})
    )
