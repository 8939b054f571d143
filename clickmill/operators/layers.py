"""Merge and reconcile the batch layer (daily history) and the speed layer (stored hourly totals)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from clickmill.functions.actions import sum_action_counts
from clickmill.functions.buckets import (
    DAY_MS,
    HOUR_MS,
    day_floor,
    epoch_hour,
    in_time_range,
)
from clickmill.operators.totals import compute_activity_totals
from clickmill.schemas import DAILY_KEY_COLUMNS, HOURLY_KEY_COLUMNS, COUNT_COLUMNS


def to_epoch_day(midnight_ms: int) -> int:
    """Return days since 1970. Requires UTC midnight, as the layers cut over on day boundaries."""
    days, remainder = divmod(midnight_ms, DAY_MS)
    if remainder:
        raise ValueError(f"{midnight_ms} is not the start of a UTC day")
    return days


def get_epoch_hours(day_ms: int) -> range:
    """Return the epoch hours of a UTC day."""
    first_hour = to_epoch_day(day_ms) * 24
    return range(first_hour, first_hour + 24)


def is_hour_in_day(day_ms: int) -> Column:
    """Return whether ``epoch_hour`` falls within the given UTC day."""
    hours = get_epoch_hours(day_ms)
    return in_time_range("epoch_hour", hours.start, hours.stop)


def roll_up_to_daily(hourly: DataFrame) -> DataFrame:
    """Sum hourly totals per UTC day, with the input row count in ``hour_rows``."""
    day = day_floor(col("epoch_hour") * HOUR_MS)
    return hourly.groupBy("product_id", "referrer", day).agg(
        *sum_action_counts(), F.count("*").alias("hour_rows")
    )


def merge_batch_and_speed_layers(
    activities: DataFrame, hourly: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Return daily totals from the batch layer before the cutoff and the speed layer from then on."""
    batch_totals = compute_activity_totals(
        activities.where(col("time_stamp") < cutoff_ms), day_floor()
    )
    speed_totals = roll_up_to_daily(
        hourly.where(col("epoch_hour") >= get_epoch_hours(cutoff_ms).start)
    )
    return batch_totals.select(
        *DAILY_KEY_COLUMNS, lit("batch").alias("layer"), *COUNT_COLUMNS
    ).unionByName(
        speed_totals.select(
            *DAILY_KEY_COLUMNS, lit("speed").alias("layer"), *COUNT_COLUMNS
        )
    )


def recompute_hourly_totals(activities: DataFrame, day_ms: int) -> DataFrame:
    """Recompute one day's hourly totals, excluding null referrers to match the speed layer."""
    is_included = (
        in_time_range("time_stamp", day_ms, day_ms + DAY_MS)
        & col("referrer").isNotNull()
    )
    return compute_activity_totals(activities.where(is_included), epoch_hour())


def reconcile_day(activities: DataFrame, hourly: DataFrame, day_ms: int) -> DataFrame:
    """Return stored minus recomputed totals for each key in a day, with a ``status``."""
    joined = _pack_counts(hourly.where(is_hour_in_day(day_ms)), "stored").join(
        _pack_counts(recompute_hourly_totals(activities, day_ms), "recounted"),
        list(HOURLY_KEY_COLUMNS),
        "full",
    )
    status = (
        when(col("stored").isNull(), "missing")
        .when(col("recounted").isNull(), "extra")
        .when(col("stored") == col("recounted"), "equal")
        .otherwise("differs")
    )
    return joined.select(
        *HOURLY_KEY_COLUMNS, *map(_count_diff, COUNT_COLUMNS), status.alias("status")
    )


def union_daily_and_hourly(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Union the rolled-up daily rows and the remaining hourly rows, labelled by ``grain``."""

    def to_period_schema(
        df: DataFrame, grain: str, period_start: Column, hour_rows: Column
    ) -> DataFrame:
        return df.select(
            "product_id",
            "referrer",
            lit(grain).alias("grain"),
            period_start.alias("period_ms"),
            *COUNT_COLUMNS,
            hour_rows.alias("hour_rows"),
        )

    return to_period_schema(daily, "day", col("day_ms"), col("hour_rows")).unionByName(
        to_period_schema(hourly, "hour", col("epoch_hour") * HOUR_MS, lit(1))
    )


def _pack_counts(totals: DataFrame, struct_name: str) -> DataFrame:
    return totals.select(*HOURLY_KEY_COLUMNS, struct(*COUNT_COLUMNS).alias(struct_name))


def _count_diff(count: str) -> Column:
    difference = zeroifnull(f"stored.{count}") - zeroifnull(f"recounted.{count}")
    return difference.alias(count.replace("_count", "_diff"))
