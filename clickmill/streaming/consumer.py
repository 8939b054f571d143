"""Consumer that writes activity messages to the lake, the hourly totals and an offset log."""

import time

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.buckets import epoch_hour
from clickmill.functions.strict_json import REASONS
from clickmill.operators.offsets import offset_range_aggs
from clickmill.operators.parsing import (
    validate_activities,
    is_valid,
    reject_count_aggs,
    log_reject_counts,
)
from clickmill.operators.totals import compute_activity_totals
from clickmill.schemas import (
    ACTIVITY_SCALARS,
    TOPIC_PARTITION_COLUMNS,
    COUNT_COLUMNS,
    MESSAGE_ID_COLUMNS,
    OFFSET_RANGE,
)
from clickmill.scratch import cached
from clickmill.sinks.folder import CommitId
from clickmill.sources.topics import Offsets, StartPosition, Topics, offsets_to_df
from clickmill.streaming.positions import (
    get_max_offsets,
    get_or_init_start_position,
    get_resume_offsets,
)
from clickmill.streaming.runner import for_each_batch
from clickmill.warehouse import LAST_BATCH, Warehouse


class ActivityConsumer:
    """Consumes the activity topics into the lake, the hourly totals and the offset log.

    A single query with one checkpoint parses each message once and writes to all three sinks,
    keeping them consistent. A batch's lake rows and offsets are staged, and published only after
    its totals are committed, which is the batch's commit point. After any restart, a batch is in
    either all sinks or none, even if the checkpoint is lost.

    The stored totals are the only running state. A key idle for longer than the timeout keeps its
    row, but its counts reset on its next activity unless ``continue_stored_totals`` is set.
    """

    def __init__(self, warehouse: Warehouse, topics: Topics | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.settings = warehouse.settings
        self.topics = topics or self.settings.message_topics()
        self._checkpoint = self.settings.checkpoint("consumer")
        self._positions: Offsets = {}

    def job(self) -> DataStreamWriter:
        """Build the job, resuming from the checkpoint or else the offset log, if either exists."""
        self.warehouse.finish_last_change()
        self._positions = get_resume_offsets(self.warehouse.offset_log.read())
        start = get_or_init_start_position(
            self.spark, self._checkpoint, self._choose_start
        )
        self._positions = get_max_offsets(
            self._positions, start.offsets if start else {}
        )
        validated_df = validate_activities(
            self.topics.stream(self.spark, start), "msg_value"
        )
        stream_df = validated_df.select(
            *MESSAGE_ID_COLUMNS, "reason", *ACTIVITY_SCALARS.names
        )
        return for_each_batch(stream_df, self._checkpoint, self.store_batch)

    def import_offsets(self, ranges: DataFrame) -> None:
        """Append externally consumed offset ranges to the offset log."""
        offset_log = self.warehouse.offset_log
        offset_log.append(ranges.to(offset_log.schema), offset_log.recover("import"))

    def store_batch(self, messages: DataFrame, commit_id: CommitId) -> None:
        """Write one micro-batch to all sinks idempotently."""
        summary_aggs = *offset_range_aggs(), count_if(is_valid()).alias(
            "activity_count"
        )
        with cached(messages) as batch_df:
            partition_stats = (
                batch_df.groupBy(*TOPIC_PARTITION_COLUMNS)
                .agg(*summary_aggs, *reject_count_aggs())
                .collect()
            )
            end_offsets = self.topics.positions(
                self.spark, self._checkpoint, commit_id.number
            )
            consumed_offsets = (
                {row.topic: {str(row.partition_id): row.until_offset}}
                for row in partition_stats
            )
            offsets = get_max_offsets(self._positions, end_offsets, *consumed_offsets)
            if not partition_stats and offsets == self._positions:
                return
            reject_counts = {
                reason: sum(row[reason] for row in partition_stats)
                for reason in REASONS
            }
            log_reject_counts(f"consumer batch {commit_id.number}", reject_counts)

            ranges = self._ranges(partition_stats, offsets)
            self.warehouse.lake.stage_activities(batch_df.where(is_valid()), commit_id)
            self.warehouse.offset_log.stage(ranges, commit_id)
            batch_totals = compute_activity_totals(
                batch_df.where(is_valid()), epoch_hour()
            )
            self.warehouse.hourly_totals.merge(
                batch_totals, self._carry_on, commit_id, {LAST_BATCH: commit_id}
            )
        self._positions = offsets
        self.warehouse.finish_last_change()
        if self.settings.offsets_mirror:
            self.settings.offsets_mirror.write(ranges.select(*OFFSET_RANGE.names))

    def _carry_on(self, joined_df: DataFrame) -> DataFrame:
        """Add the stored counts to the batch counts for keys that have not expired."""
        now_ms, stored = time.time_ns() // 1_000_000, col("stored")
        if not self.settings.continue_stored_totals:
            is_expired = stored["seen_ms"] < now_ms - self.settings.idle_timeout_ms
            stored = when(is_expired, None).otherwise(stored)
        updated_counts = {
            name: col(name) + zeroifnull(stored[name]) for name in COUNT_COLUMNS
        }
        return joined_df.withColumns(updated_counts | {"seen_ms": lit(now_ms)})

    def _ranges(self, partition_stats: list[Row], offsets: Offsets) -> DataFrame:
        """Build a batch's offset ranges, adding empty ones so idle partitions also resume."""
        schema = to_arrow_schema(self.warehouse.offset_log.schema)
        ranges = {
            (topic, int(partition_id)): (offset, offset, 0, 0)
            for topic, partitions in offsets.items()
            for partition_id, offset in partitions.items()
        } | {row[:2]: row[2:] for row in partition_stats}
        rows = [dict(zip(schema.names, key + values)) for key, values in ranges.items()]
        return self.spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(
            1
        )

    def _choose_start(self) -> StartPosition | None:
        saved_offsets = self._positions
        if not saved_offsets and self.settings.offsets_mirror:
            saved_offsets = get_resume_offsets(
                self.settings.offsets_mirror.read(self.spark)
            )
        if saved_offsets:
            return StartPosition(saved_offsets, resumed=True)
        if not self.settings.skip_backlog:
            return None

        start = self.topics.newest(self.spark)
        if start.offsets:
            start_offsets_df = offsets_to_df(self.spark, start.offsets, "from_offset")
            self.import_offsets(
                start_offsets_df.withColumn("until_offset", col("from_offset"))
            )
        return start
