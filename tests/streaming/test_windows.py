import pytest

from clickmill.schemas import STATE_SNAPSHOT
from clickmill.streaming import windows
from clickmill.streaming.runner import run_available_now
from tests.support import (
    FIRST_HOUR,
    MIDNIGHT_MS,
    append_file,
    line,
    collect_sorted_rows,
    get_state_row_counts,
)


def test_windows_use_configured_duration_and_slide(warehouse, broker):
    for arrival_ms in (7999, 7999, 16_000):
        broker.send(line(), after_ms=arrival_ms)
        query = broker.run(
            windows.sliding_counts, True, window_ms=16_000, slide_ms=8000
        )

    assert collect_sorted_rows(
        warehouse.sliding_counts.read(), "window_start_ms", "view_count"
    ) == [
        (MIDNIGHT_MS - 8000, 2),
        (MIDNIGHT_MS, 2),
        (MIDNIGHT_MS + 8000, 1),
        (MIDNIGHT_MS + 16_000, 1),
    ]
    assert get_state_row_counts(query) == []


def test_sliding_counts_include_lagging_partition(warehouse, broker):
    for partition, arrival_ms in [(0, 60_000), (0, 90_000), (1, 40_000), (1, 60_000)]:
        broker.send(line(), after_ms=arrival_ms, partition=partition)
        broker.run(windows.sliding_counts, idle_batches=True)

    counts = collect_sorted_rows(
        warehouse.sliding_counts.read(), "window_start_ms", "view_count"
    )
    assert [views for _, views in counts] == [1, 1, 1, 2, 2, 2, 1, 1, 1]


def test_window_duration_must_be_multiple_of_batch_interval(broker):
    with pytest.raises(ValueError, match="multiples of batch_interval_ms"):
        broker.run(windows.sliding_counts, window_ms=10_000)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def append_snapshot_and_run(job, batch_ms, views):
        snapshot_dir = tmp_path / "snapshots"
        append_file(
            snapshot_dir,
            STATE_SNAPSHOT,
            [(batch_ms, 1001, "site", FIRST_HOUR, views, 0, 0)],
        )
        run_available_now(
            spark,
            job(
                spark.readStream.schema(STATE_SNAPSHOT).parquet(str(snapshot_dir)),
                warehouse,
            ),
        )

    return append_snapshot_and_run


def test_older_snapshot_does_not_overwrite_newer_snapshot(warehouse, deliver):
    for batch_ms, views in [(8000, 5), (12_000, 1), (4000, 9)]:
        deliver(windows.upsert_snapshots, batch_ms, views)

    assert collect_sorted_rows(
        warehouse.hourly_totals.read(), "last_batch_ms", "view_count"
    ) == [(12_000, 1)]


def test_late_snapshot_updates_only_windows_without_newer_snapshot(warehouse, deliver):
    for batch_ms, views in [(8000, 1), (4000, 9)]:
        deliver(windows.last_snapshot_per_window, batch_ms, views)

    actual = collect_sorted_rows(
        warehouse.window_snapshots.read(), "window_end_ms", "view_count"
    )
    assert actual == [(4000, 9), (8000, 1), (12_000, 1), (16_000, 1)]
