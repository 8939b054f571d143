"""Shared transformations for activity streams."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, lit, timestamp_millis

from clickmill.functions.buckets import arrival_ms
from clickmill.operators.parsing import parse_valid_activities
from clickmill.settings import Settings
from clickmill.streaming.progress import MISTIMED, REJECTS
from clickmill.streaming.runner import to_interval_string

# 9999-01-01, which leaves room for a window before Spark's maximum timestamp.
_MAX_EVENT_TIME_MS = 253_370_764_800_000


def parse_activity_stream(messages: DataFrame) -> DataFrame:
    """Parse valid activities from a message stream, counting rejects in the query progress."""
    return parse_valid_activities(messages, "msg_value", REJECTS)


def clamp_event_time_ms() -> Column:
    """Clamp ``time_stamp`` to the range that watermarks and windows support."""
    return greatest(least("time_stamp", lit(_MAX_EVENT_TIME_MS)), lit(1))


def drop_implausible_timestamps(
    activities: DataFrame, is_plausible: Column
) -> DataFrame:
    """Drop activities with implausible timestamps, counting them in the query progress."""
    return activities.observe(MISTIMED, count_if(~is_plausible)).where(is_plausible)


def parse_on_time_activities(messages: DataFrame, settings: Settings) -> DataFrame:
    """Return valid activities whose event time is within the allowed lateness of their arrival."""
    earliest = arrival_ms() - settings.lateness_ms
    latest = arrival_ms() + settings.lateness_ms
    is_on_time = col("time_stamp").between(earliest, latest)
    return drop_implausible_timestamps(parse_activity_stream(messages), is_on_time)


def deduplicate_within_watermark(
    on_time_df: DataFrame, settings: Settings
) -> DataFrame:
    """Drop duplicate rows, with a watermark on ``stamped_at`` (derived from ``time_stamp``).

    An on-time activity may be ahead of broker time by the allowed lateness, and a resent duplicate
    behind it by the same amount, so state is retained for twice that long.
    """
    watermark_delay_ms = 2 * settings.lateness_ms + settings.arrival_skew_ms + 1
    return (
        pre_aggregate_batches(on_time_df, on_time_df.columns, {})
        .withColumn("stamped_at", timestamp_millis("time_stamp"))
        .withWatermark("stamped_at", to_interval_string(watermark_delay_ms))
        .dropDuplicates()
    )


def pre_aggregate_batches(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, str]
) -> DataFrame:
    """Aggregate each Arrow batch map-side, for stateful operators without partial aggregation.

    ``aggs`` maps every column not in ``keys`` to 'min', 'max' or 'sum'. The output may still have
    several rows per key, but a hot key sends thousands of times fewer rows to the shuffle.
    """
    result_columns = [
        name if name in keys else f"{name}_{aggs[name]}" for name in df.columns
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(list(aggs.items()))
            )
            yield from groups.select(result_columns).rename_columns(
                batch.schema.names
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema.toNullable())
