import pytest

from clickmill.functions.buckets import DAY_MS
from clickmill.jobs import serving
from clickmill.schemas import COUNT_COLUMNS, HOURLY_TOTALS, STATE_SNAPSHOT
from clickmill.sinks.keyed import KeyedTable
from tests.support import (
    FIRST_HOUR,
    MIDNIGHT_MS,
    activities,
    activity,
    crashing,
    make_df,
    line,
    reopen_warehouse,
    collect_sorted_rows,
    write_lines,
)

NEXT_DAY_MS = MIDNIGHT_MS + DAY_MS


def upsert_hourly_views(warehouse, views_by_hour):
    rows = [
        (1001, "site", FIRST_HOUR + hour, views, 0, 0)
        for hour, views in views_by_hour.items()
    ]
    warehouse.hourly_totals.upsert(make_df(warehouse.spark, HOURLY_TOTALS, rows))


def read_hourly_views(warehouse):
    rows = collect_sorted_rows(
        warehouse.hourly_totals.read(), "epoch_hour", "view_count"
    )
    return [(hour - FIRST_HOUR, views) for hour, views in rows]


def test_rebuild_days_overwrites_only_affected_days(spark, warehouse):
    serving.rebuild_days(
        activities(spark, [activity(product_id=5), activity(DAY_MS)]), warehouse
    )

    serving.rebuild_days(activities(spark, [activity(), activity()]), warehouse)

    assert collect_sorted_rows(warehouse.daily_totals.read()) == [
        (1001, "site", MIDNIGHT_MS, 2, 0, 0, 1),
        (1001, "site", NEXT_DAY_MS, 1, 0, 0, 1),
    ]


def test_each_landing_file_is_merged_exactly_once(spark, warehouse, landing):
    serving.rebuild_days(activities(spark, [activity()]), warehouse)
    write_lines(landing / "first", line(), line(DAY_MS))
    assert serving.merge_landing_files(warehouse) == 1
    write_lines(landing / "only-rejects", "")
    assert serving.merge_landing_files(warehouse) == 1

    assert serving.merge_landing_files(reopen_warehouse(warehouse)) == 0
    assert collect_sorted_rows(warehouse.ledger("daily_merge").read()) == [
        ("first", 0),
        ("only-rejects", 1),
    ]
    merged = collect_sorted_rows(warehouse.daily_totals.read(), "day_ms", "view_count")
    assert merged == [(MIDNIGHT_MS, 2), (NEXT_DAY_MS, 1)]


def test_repair_day_is_idempotent(spark, warehouse):
    upsert_hourly_views(warehouse, {-1: 9, 0: 9, 23: 9, 24: 9})
    history_df = activities(spark, [activity(-1), activity(), activity(referrer=None)])

    for _ in range(2):
        serving.repair_day(history_df, warehouse, MIDNIGHT_MS)
        assert read_hourly_views(warehouse) == [(-1, 9), (0, 1), (24, 9)]


def test_repair_day_deletes_rows_when_day_has_no_activity(spark, warehouse):
    upsert_hourly_views(warehouse, {0: 9, 24: 9})

    serving.repair_day(activities(spark, []), warehouse, MIDNIGHT_MS)

    assert read_hourly_views(warehouse) == [(24, 9)]


def test_snapshot_merge_never_decreases_or_mixes_stored_counts(spark, warehouse):
    upsert_hourly_views(warehouse, {0: 5, 1: 5})
    snapshots = [(0, 4, 4, 0), (1, 5, 1, 0), (1, 2, 0, 2)]
    rows = [
        (i, 1001, "site", FIRST_HOUR + hour, *counts)
        for i, (hour, *counts) in enumerate(snapshots)
    ]

    for _ in range(2):
        serving.merge_peak_snapshots(make_df(spark, STATE_SNAPSHOT, rows), warehouse)
        assert collect_sorted_rows(warehouse.hourly_totals.read(), *COUNT_COLUMNS) == [
            (5, 0, 0),
            (5, 1, 0),
        ]


def test_age_out_is_idempotent(warehouse):
    upsert_hourly_views(warehouse, {0: 1, 23: 2, 24: 4})

    for _ in range(2):
        serving.age_out(warehouse, NEXT_DAY_MS)
        assert read_hourly_views(warehouse) == [(24, 4)]
        assert collect_sorted_rows(warehouse.aged_totals.read()) == [
            (1001, "site", MIDNIGHT_MS, 3, 0, 0, 2)
        ]


def test_interrupted_age_out_recovers_after_intervening_writes(warehouse):
    upsert_hourly_views(warehouse, {0: 1, 24: 4})
    with crashing(KeyedTable, "add"):
        serving.age_out(warehouse, NEXT_DAY_MS)
    upsert_hourly_views(warehouse, {5: 2})

    serving.age_out(reopen_warehouse(warehouse), NEXT_DAY_MS)

    assert read_hourly_views(warehouse) == [(24, 4)]
    assert collect_sorted_rows(
        warehouse.aged_totals.read(), "view_count", "hour_rows"
    ) == [(3, 2)]


def test_age_out_rejects_cutoff_not_on_day_boundary(warehouse):
    with pytest.raises(ValueError, match="not the start of a UTC day"):
        serving.age_out(warehouse, MIDNIGHT_MS + 1)
