"""Streaming hourly totals with different late-data and state eviction policies."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    timestamp_millis,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.actions import ViewRule, action_counts, sum_action_counts
from clickmill.functions.buckets import (
    HOUR_MS,
    arrival_ms,
    epoch_hour,
    floor_div,
    hour_floor,
)
from clickmill.operators.parsing import validate_activities, is_valid, reject_count_aggs
from clickmill.operators.sketches import HLL_PRECISION
from clickmill.operators.totals import compute_activity_totals
from clickmill.schemas import ACTIVITY_SCALARS, COUNT_COLUMNS, MESSAGE_ID_COLUMNS
from clickmill.scratch import cached
from clickmill.sinks.folder import CommitId
from clickmill.streaming import events
from clickmill.streaming.progress import REJECTS
from clickmill.streaming.runner import to_interval_string, for_each_batch
from clickmill.streaming.running_totals import TimeoutClock, compute_running_totals
from clickmill.warehouse import Warehouse

_FIRST_OPEN_HOUR = "first_open_hour"


def unexpiring_totals(
    activities: DataFrame, warehouse: Warehouse, rule: ViewRule = ViewRule.STRICT
) -> DataStreamWriter:
    """Maintain totals over all activities regardless of lateness. State grows without bound."""
    totals = compute_activity_totals(activities, epoch_hour(), rule)
    checkpoint = warehouse.settings.checkpoint("unexpiring_totals")
    return for_each_batch(totals, checkpoint, warehouse.unexpiring_totals.upsert)


def idle_timeout_totals(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain totals that reset when a key exceeds the idle timeout, measured in broker time.

    The stored row is kept after the state expires and tracks the key's run count.
    """
    settings = warehouse.settings
    updates = compute_running_totals(
        events.parse_activity_stream(messages),
        settings.idle_timeout_ms,
        TimeoutClock.ARRIVAL,
        settings.arrival_skew_ms,
    )

    def write_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        with warehouse.changing_totals() as totals:
            totals.add(batch_df, ["run_count"], commit_id)

    active_updates = updates.where(~col("expired"))
    return for_each_batch(
        active_updates, settings.checkpoint("idle_timeout_totals"), write_batch
    )


def publish_live_state(
    messages: DataFrame,
    warehouse: Warehouse,
    publish: Callable[[DataFrame], None] | None = None,
) -> DataStreamWriter:
    """Upsert the live totals table and pass it to ``publish`` after every micro-batch.

    Keys are deleted when they exceed the idle timeout in processing time. Each table version is a
    full snapshot, but a micro-batch writes only the changes.
    """

    def write_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        warehouse.live_totals.upsert(
            batch_df.withColumnRenamed("expired", "deleted"), commit_id
        )
        if publish:
            publish(warehouse.live_totals.read())

    settings = warehouse.settings
    updates = compute_running_totals(
        events.parse_activity_stream(messages), settings.idle_timeout_ms
    )
    return for_each_batch(updates, settings.checkpoint("live_totals"), write_batch)


def watermarked_totals(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain totals, evicting an hour's state once event time passes it by the allowed lateness.

    Future-dated activities are dropped first, because a single bad clock would advance the
    watermark and evict every hour.
    """
    settings = warehouse.settings
    is_plausible = col("time_stamp") <= arrival_ms() + settings.lateness_ms
    totals = (
        events.drop_implausible_timestamps(
            events.parse_activity_stream(messages), is_plausible
        )
        .withColumn("stamped_at", timestamp_millis(events.clamp_event_time_ms()))
        .withWatermark("stamped_at", to_interval_string(settings.lateness_ms))
        .groupBy("product_id", "referrer", hour_floor(), window("stamped_at", "1 hour"))
        .agg(*action_counts())
    )
    checkpoint = settings.checkpoint("watermarked_totals")
    return for_each_batch(totals, checkpoint, warehouse.watermarked_totals.upsert)


def deduplicated_totals(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain totals over on-time activities, deduplicated on all nine fields."""
    settings = warehouse.settings
    on_time_df = events.parse_on_time_activities(messages, settings).select(
        *ACTIVITY_SCALARS.names
    )
    totals = (
        events.deduplicate_within_watermark(on_time_df, settings)
        .groupBy("product_id", "referrer", epoch_hour(), window("stamped_at", "1 hour"))
        .agg(*action_counts())
    )
    checkpoint = settings.checkpoint("deduplicated_totals")
    return for_each_batch(totals, checkpoint, warehouse.deduplicated_totals.upsert)


def closed_hours(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each hour's totals once, when it closes, and route late data to a separate table.

    An hour closes when broker time passes its end by the allowed lateness. Every message, valid or
    not, advances broker time. Until an hour closes, its totals accumulate in ``open_hours``. An
    activity goes to ``late_activities`` if it arrived after its hour closed, or was read from a
    lagging partition after its hour was published. ``arrival_skew_ms`` delays publishing to wait
    for such partitions.
    """
    settings = warehouse.settings
    open_hours = warehouse.open_hours
    hour = floor_div("time_stamp", HOUR_MS)
    is_on_time = hour >= floor_div(arrival_ms() - settings.lateness_ms, HOUR_MS)

    def write_batch(batch_df: DataFrame, commit_id: CommitId) -> None:
        prev_version = open_hours.version()
        with cached(batch_df) as validated_df:
            max_arrival_ms = validated_df.agg(F.max(arrival_ms())).first()[0]
            if max_arrival_ms is None or prev_version.includes(commit_id):
                return
            prev_first_open_hour = prev_version.notes.get(_FIRST_OPEN_HOUR, -(2**63))
            watermark_ms = (
                max_arrival_ms - settings.lateness_ms - settings.arrival_skew_ms
            )
            first_open_hour = max(prev_first_open_hour, watermark_ms // HOUR_MS)

            activities = validated_df.where(is_valid())
            is_accepted = is_on_time & (hour >= prev_first_open_hour)
            warehouse.late_activities.append(activities.where(~is_accepted), commit_id)
            closing_totals, open_totals = (
                compute_activity_totals(
                    activities.where(is_accepted & hour_filter), hour_floor()
                )
                for hour_filter in (hour < first_open_hour, hour >= first_open_hour)
            )
            stored_totals = open_hours.read(
                range(prev_first_open_hour, first_open_hour)
            )
            final_totals = (
                stored_totals.union(closing_totals)
                .groupBy(*open_hours.key)
                .agg(*sum_action_counts())
            )
            warehouse.closed_hours.append(final_totals, commit_id)
            open_hours.add(
                open_totals,
                COUNT_COLUMNS,
                commit_id,
                {_FIRST_OPEN_HOUR: first_open_hour},
            )
        if published_partitions := [
            partition
            for partition in open_hours.partitions()
            if partition < first_open_hour
        ]:
            open_hours.detach(published_partitions, "published")

    validated_df = validate_activities(messages, "msg_value").observe(
        REJECTS, *reject_count_aggs()
    )
    stream_df = validated_df.select(
        *MESSAGE_ID_COLUMNS, "appended_at", "reason", *ACTIVITY_SCALARS.names
    )
    return for_each_batch(stream_df, settings.checkpoint("closed_hours"), write_batch)


def estimated_visitors(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count rows and estimate distinct users per key. State is one bounded HLL sketch per key."""
    visitor_estimate = hll_sketch_estimate(hll_sketch_agg("user_id", HLL_PRECISION))
    estimates = (
        events.parse_activity_stream(messages)
        .groupBy("product_id", "referrer", epoch_hour())
        .agg(
            count("*").alias("activity_count"),
            visitor_estimate.alias("visitor_estimate"),
        )
    )
    checkpoint = warehouse.settings.checkpoint("hourly_visitors")
    return for_each_batch(estimates, checkpoint, warehouse.hourly_visitors.upsert)
