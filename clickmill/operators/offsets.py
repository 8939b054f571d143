"""Offset range tracking: consumed, skipped and replayed messages, and resume offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    stack,
    when,
)

from clickmill.functions.actions import is_cart_add, is_purchase, is_view
from clickmill.functions.buckets import arrival_ms, batch_end, epoch_hour, trunc_div
from clickmill.operators.joins import join_as_struct
from clickmill.operators.ordered import with_lag_and_lead, with_running_aggregate
from clickmill.operators.parsing import parse_valid_activities
from clickmill.schemas import TOPIC_PARTITION_COLUMNS, MESSAGE_ID_COLUMNS, OFFSET_RANGE
from clickmill.scratch import materialize

# Block size used to split the scan of a topic partition's offsets across tasks.
OFFSETS_PER_BLOCK = 1 << 15


def offset_range_aggs() -> list[Column]:
    """Return aggregates for ``from_offset``, ``until_offset`` and ``message_count``."""
    return [
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        count("*").alias("message_count"),
    ]


def compute_batch_offset_ranges(messages: DataFrame, interval_ms: int) -> DataFrame:
    """Compute the offset range per partition and epoch-aligned arrival interval."""
    batch = batch_end(arrival_ms(), interval_ms)
    return messages.groupBy(*TOPIC_PARTITION_COLUMNS, batch).agg(*offset_range_aggs())


def with_provenance(messages: DataFrame, interval_ms: int) -> DataFrame:
    """Parse valid activities and tag them with their topic, partition and batch offset range."""
    activities = parse_valid_activities(messages, "msg_value").withColumn(
        "batch_ms", batch_end(arrival_ms(), interval_ms)
    )
    ranges = compute_batch_offset_ranges(messages, interval_ms).drop("message_count")
    # Map each provenance tag to its source column.
    tag_cols = {
        "topic": "topic",
        "kafkaPartition": "partition_id",
        "fromOffset": "batch.from_offset",
        "untilOffset": "batch.until_offset",
    }
    existing_tags = map_filter("input_props", lambda key, _: ~key.isin(*tag_cols))
    provenance_tags = map_from_arrays(
        lit(list(tag_cols)),
        array(*(col(name).cast("string") for name in tag_cols.values())),
    )
    return (
        join_as_struct(
            activities, ranges, (*TOPIC_PARTITION_COLUMNS, "batch_ms"), "batch", "inner"
        )
        .withColumn("input_props", map_concat(existing_tags, provenance_tags))
        .drop("batch", "batch_ms")
    )


def resume_positions(log: DataFrame) -> DataFrame:
    """Return ``resume_offset``, the next offset to read, for each logged partition."""
    return log.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.max("until_offset").alias("resume_offset")
    )


def compute_partition_lag(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Compute consumer lag per partition: the pending message count and the age of the oldest."""
    positions = _materialize_resume_positions(log)
    is_pending = col("msg_offset") >= coalesce("resume_offset", "msg_offset")
    partition_stats = (
        messages.join(positions, list(TOPIC_PARTITION_COLUMNS), "left")
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_if(is_pending).alias("pending_count"),
            F.min(when(is_pending, arrival_ms())).alias("oldest_pending_ms"),
        )
    )
    latest_arrival_ms = messages.agg(F.max(arrival_ms())).scalar()
    return partition_stats.join(
        positions, list(TOPIC_PARTITION_COLUMNS), "full"
    ).select(
        *TOPIC_PARTITION_COLUMNS,
        "resume_offset",
        "end_offset",
        coalesce("pending_count", lit(0)).alias("pending_count"),
        coalesce(latest_arrival_ms - col("oldest_pending_ms"), lit(0)).alias("lag_ms"),
    )


def find_gaps_and_overlaps(
    log: DataFrame, block_offsets: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find maximal offset intervals covered by no logged range (gaps) or by several (overlaps)."""
    block = trunc_div("msg_offset", block_offsets)
    depths = _compute_coverage_depth(_get_range_boundaries(log), block)
    kind = _classify_coverage(col("depth"))
    prev_kind = _classify_coverage(col("depth") - col("step"))
    transitions = depths.where(~kind.eqNullSafe(prev_kind)).select(
        *MESSAGE_ID_COLUMNS, kind.alias("kind")
    )
    transitions = materialize(transitions, "coverage-turns")
    intervals = with_lag_and_lead(
        transitions, TOPIC_PARTITION_COLUMNS, block, ["msg_offset"], col("msg_offset")
    )
    return intervals.dropna(subset=["kind", "next"]).select(
        *TOPIC_PARTITION_COLUMNS,
        col("msg_offset").alias("from_offset"),
        col("next").alias("until_offset"),
        "kind",
        (col("next") - col("msg_offset")).alias("offset_count"),
    )


def find_skipped_or_replayed_messages(
    messages: DataFrame, log: DataFrame, block_offsets: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find messages below their partition's resume offset that were not consumed exactly once.

    Message offsets are unioned with the range boundaries and scanned once, so the cost stays linear
    regardless of range length. Payloads are joined back afterwards, only for the few matches.
    """
    before_resume = messages.join(
        _materialize_resume_positions(log), list(TOPIC_PARTITION_COLUMNS)
    ).where(col("msg_offset") < col("resume_offset"))
    steps = before_resume.select(*MESSAGE_ID_COLUMNS, lit(0).alias("step")).unionByName(
        _get_range_boundaries(log)
    )
    depths = _compute_coverage_depth(steps, trunc_div("msg_offset", block_offsets))
    return before_resume.join(
        depths.where(col("depth") != 1), list(MESSAGE_ID_COLUMNS)
    ).select(*MESSAGE_ID_COLUMNS, col("depth").alias("times_consumed"), "msg_value")


def compute_hourly_corrections(miscounted_messages: DataFrame) -> DataFrame:
    """Compute deltas to the hourly totals from the output of ``find_skipped_or_replayed_messages``.

    A skipped activity adds one and a replayed one subtracts its duplicates, so each counts once.
    """
    correction = 1 - col("times_consumed")
    filters = {
        "view_delta": is_view(),
        "cart_delta": is_cart_add(),
        "purchase_delta": is_purchase(),
    }
    return (
        parse_valid_activities(miscounted_messages, "msg_value")
        .groupBy("product_id", "referrer", epoch_hour())
        .agg(
            count_if(correction > 0).alias("skipped_count"),
            count_if(correction < 0).alias("replayed_count"),
            *(
                F.sum(correction * cond.cast("long")).alias(name)
                for name, cond in filters.items()
            ),
        )
    )


def _materialize_resume_positions(log: DataFrame) -> DataFrame:
    """Materialize ``resume_positions`` so its known size lets joins avoid shuffling messages."""
    return materialize(resume_positions(log), "resume-positions")


def _get_range_boundaries(log: DataFrame) -> DataFrame:
    """Emit a ``step`` of +1 at the start and -1 at the end of each distinct, non-empty range."""
    ranges = log.where(col("from_offset") < col("until_offset")).select(
        *OFFSET_RANGE.names
    )
    bounds = stack(lit(2), "from_offset", lit(1), "until_offset", lit(-1))
    return ranges.distinct().select(
        *TOPIC_PARTITION_COLUMNS, bounds.alias("msg_offset", "step")
    )


def _compute_coverage_depth(steps: DataFrame, block: Column) -> DataFrame:
    """Return one row per offset in ``steps``, with the number of covering ranges as ``depth``."""
    net_steps = steps.groupBy(*MESSAGE_ID_COLUMNS).agg(F.sum("step").alias("step"))
    running = with_running_aggregate(
        net_steps, TOPIC_PARTITION_COLUMNS, block, ["msg_offset"], F.sum, col("step")
    )
    return running.withColumnRenamed("running", "depth")


def _classify_coverage(depth: Column) -> Column:
    return when(depth == 0, "gap").when(depth > 1, "overlap")
