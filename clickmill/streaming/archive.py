"""Streaming jobs that persist activities, dead letters, alerts, offset ranges and landing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from clickmill.operators.audits import price_alerts
from clickmill.operators.offsets import compute_batch_offset_ranges
from clickmill.operators.parsing import (
    validate_activities,
    is_valid,
    reject_count_aggs,
    get_rejected_rows,
)
from clickmill.schemas import ACTIVITY_SCALARS, MESSAGE_ID_COLUMNS
from clickmill.scratch import cached
from clickmill.sinks.folder import CommitId
from clickmill.streaming.events import parse_activity_stream
from clickmill.streaming.progress import REJECTS
from clickmill.streaming.runner import append_batches, for_each_batch
from clickmill.warehouse import Warehouse


def append_to_lake(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each valid activity to its event-hour lake partition, regardless of lateness."""
    activities = parse_activity_stream(messages).select(*ACTIVITY_SCALARS.names)
    return for_each_batch(
        activities, warehouse.settings.checkpoint("lake"), warehouse.lake.archive
    )


def route_dead_letters(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Write invalid messages to the dead-letter table with their rejection reason."""
    rejected_df = get_rejected_rows(messages, "msg_value").observe(
        REJECTS, *reject_count_aggs()
    )
    checkpoint = warehouse.settings.checkpoint("dead_letters")
    return append_batches(rejected_df, checkpoint, warehouse.dead_letters)


def raise_price_alerts(
    messages: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Write an alert for each cart-add or purchase whose price does not match the catalogue."""
    alerts = price_alerts(parse_activity_stream(messages), products)
    checkpoint = warehouse.settings.checkpoint("price_alerts")
    return append_batches(alerts, checkpoint, warehouse.price_alerts)


def log_arrival_ranges(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Log each partition's offset range per batch interval, based on broker arrival time.

    An interval may span several micro-batches, so new ranges are merged into the stored range.
    """
    merge_exprs = {
        "from_offset": least("from_offset", "stored.from_offset"),
        "until_offset": greatest("until_offset", "stored.until_offset"),
        "message_count": col("message_count") + zeroifnull("stored.message_count"),
    }

    def write_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        ranges = compute_batch_offset_ranges(
            batch_df, warehouse.settings.batch_interval_ms
        )
        warehouse.arrival_ranges.merge(
            ranges, lambda df: df.withColumns(merge_exprs), commit_id
        )

    offsets_df = messages.select(*MESSAGE_ID_COLUMNS, "appended_at")
    return for_each_batch(
        offsets_df, warehouse.settings.checkpoint("arrival_ranges"), write_batch
    )


def ingest_landing_files(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append valid landing-file activities to a typed table, and per-file stats to the ledger."""
    valid_timestamp = when(is_valid(), col("time_stamp"))

    def write_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        with cached(batch_df) as validated_df:
            file_stats = validated_df.groupBy("file_name").agg(
                count("*").alias("line_count"),
                count_if(is_valid()).alias("valid_count"),
                count("reason").alias("invalid_count"),
                F.min(valid_timestamp).alias("min_time_stamp"),
                F.max(valid_timestamp).alias("max_time_stamp"),
            )
            warehouse.landed_activities.append(
                validated_df.where(is_valid()), commit_id
            )
            warehouse.landing_ledger.append(file_stats, commit_id)

    validated_df = validate_activities(lines, "line_text").drop("line_text")
    checkpoint = warehouse.settings.checkpoint("landing")
    return for_each_batch(
        validated_df.observe(REJECTS, *reject_count_aggs()), checkpoint, write_batch
    )


def summarize_ledger_by_file(warehouse: Warehouse) -> DataFrame:
    """Aggregate the ledger to one row per landing file, even if a file spans several batches."""
    ledger_df = warehouse.landing_ledger.read()
    return ledger_df.groupBy("file_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("line_count", "valid_count", "invalid_count")
        ),
        F.min("min_time_stamp").alias("min_time_stamp"),
        F.max("max_time_stamp").alias("max_time_stamp"),
    )
