"""Jobs that build and repair the serving tables. Every job is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from clickmill.functions.buckets import DAY_MS, HOUR_MS, day_floor
from clickmill.jobs.loading import load_new_files
from clickmill.operators.layers import (
    to_epoch_day,
    roll_up_to_daily,
    get_epoch_hours,
    recompute_hourly_totals,
)
from clickmill.operators.snapshots import get_peak_snapshots
from clickmill.operators.totals import (
    compute_activity_totals,
    compute_totals_with_visitors,
)
from clickmill.schemas import DAILY_KEY_COLUMNS, COUNT_COLUMNS
from clickmill.sinks.folder import CommitId
from clickmill.warehouse import Warehouse

_DAILY_MERGE = "daily_merge"
_DAY_CLOSE = "day_close"
_AGE_OUT = "age_out"


def rebuild_days(
    activities: DataFrame, warehouse: Warehouse, visitors: bool = True
) -> None:
    """Overwrite the daily totals for each day in ``activities``, which must hold complete days.

    Set ``visitors=False`` to skip the distinct user count and avoid the larger shuffle.
    """
    if visitors:
        daily_totals = compute_totals_with_visitors(
            activities.select("*", day_floor()), DAILY_KEY_COLUMNS
        )
    else:
        daily_totals = compute_activity_totals(activities, day_floor())
    warehouse.daily_totals.replace(daily_totals)


def merge_landing_files(warehouse: Warehouse) -> int:
    """Add counts from unmerged landing files to the daily totals and return the file count."""
    table = warehouse.daily_totals

    def add_to_daily_totals(activities: DataFrame, commit_id: CommitId) -> None:
        table.add(
            compute_activity_totals(activities, day_floor()), COUNT_COLUMNS, commit_id
        )

    merge_number = table.version().notes.get(_DAILY_MERGE, -1) + 1
    return load_new_files(
        warehouse, CommitId(_DAILY_MERGE, merge_number), add_to_daily_totals
    )


def repair_day(activities: DataFrame, warehouse: Warehouse, day_ms: int) -> None:
    """Recompute and overwrite one day of hourly totals, dropping keys with no activity."""
    with warehouse.changing_totals() as totals:
        totals.replace(
            recompute_hourly_totals(activities, day_ms), [to_epoch_day(day_ms)]
        )


def restore_day_from_lake(warehouse: Warehouse, day_ms: int) -> None:
    """Like ``repair_day``, but read from the lake, which unlike the history has the open day."""
    with warehouse.changing_totals() as totals:
        archived = warehouse.lake.read_partitions(get_epoch_hours(day_ms))
        totals.replace(
            compute_activity_totals(archived, col("epoch_hour")), [to_epoch_day(day_ms)]
        )


def close_days(warehouse: Warehouse, cutoff_ms: int) -> None:
    """Move the days before the cutoff from the hourly totals to the daily totals.

    Each day is recomputed from the lake, including visitors, before its hourly rows are removed.
    Late-arriving data recreates hourly rows, so the next close recomputes that day.
    """
    cutoff_day = to_epoch_day(cutoff_ms)
    with warehouse.changing_totals() as totals:
        if days_to_close := [day for day in totals.partitions() if day < cutoff_day]:
            hours = (
                hour for day in days_to_close for hour in get_epoch_hours(day * DAY_MS)
            )
            archived = warehouse.lake.read_partitions(hours)
            timestamped = archived.withColumn("time_stamp", col("epoch_hour") * HOUR_MS)
            rebuild_days(timestamped, warehouse)
            totals.detach(days_to_close, _DAY_CLOSE)


def merge_peak_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Upsert snapshots into the hourly totals, replacing a stored row only with a greater one."""
    is_greater = col("stored").isNull() | (
        struct(*COUNT_COLUMNS) > struct(*(f"stored.{name}" for name in COUNT_COLUMNS))
    )
    with warehouse.changing_totals() as totals:
        totals.merge(get_peak_snapshots(snapshots), lambda df: df.where(is_greater))


def age_out(warehouse: Warehouse, cutoff_ms: int) -> None:
    """Roll up hourly totals for the days before the cutoff into daily rows of the aged totals.

    The partitions are first detached from the hourly table, which keeps track of them. If a run
    fails between the two commits, the next run completes it, regardless of any writes to either
    table in the meantime.
    """
    cutoff_day = to_epoch_day(cutoff_ms)
    _roll_up_detached_days(warehouse)
    with warehouse.changing_totals() as totals:
        if expired_days := [day for day in totals.partitions() if day < cutoff_day]:
            totals.detach(expired_days, _AGE_OUT)
            _roll_up_detached_days(warehouse)


def _roll_up_detached_days(warehouse: Warehouse) -> None:
    hourly = warehouse.hourly_totals
    aged = warehouse.aged_totals
    detached = hourly.detached(_AGE_OUT)
    commit_id = CommitId(_AGE_OUT, detached.number)
    if detached.layers and not aged.version().includes(commit_id):
        aged.add(
            roll_up_to_daily(hourly.read(version=detached)),
            (*COUNT_COLUMNS, "hour_rows"),
            commit_id,
        )
