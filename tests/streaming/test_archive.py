import os
import time

import pytest

from clickmill.schemas import PRODUCT
from clickmill.sinks.folder import ParquetFolder
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.landing import stream_lines
from clickmill.streaming import archive
from clickmill.streaming.runner import run_available_now
from tests.support import (
    MIDNIGHT_MS,
    crashing_after,
    make_df,
    line,
    collect_sorted_rows,
    write_lines,
)


def raise_price_alerts(messages, warehouse):
    return archive.raise_price_alerts(
        messages, make_df(warehouse.spark, PRODUCT, []), warehouse
    )


@pytest.mark.parametrize(
    ("job", "table", "last_step"),
    [
        (archive.append_to_lake, "lake", (ParquetFolder, "publish")),
        (archive.route_dead_letters, "dead_letters", (ParquetFolder, "publish")),
        (raise_price_alerts, "price_alerts", (ParquetFolder, "publish")),
        (archive.log_arrival_ranges, "arrival_ranges", (KeyedTable, "upsert")),
    ],
)
def test_replaying_written_batch_is_idempotent(
    warehouse, broker, job, table, last_step
):
    broker.send(line(action_code=2), None)
    with crashing_after(*last_step):
        broker.run(job)
    rows_before_replay = collect_sorted_rows(getattr(warehouse, table).read())

    replay_query = broker.run(job)

    assert replay_query.recentProgress[0].batchId == 0
    assert len(rows_before_replay) == 1
    assert collect_sorted_rows(getattr(warehouse, table).read()) == rows_before_replay


def test_arrival_ranges_for_same_interval_merge_across_batches(warehouse, broker):
    broker.send(None, None)
    broker.run(archive.log_arrival_ranges)
    broker.send(None, after_ms=3999)
    broker.send(None, after_ms=4000)

    broker.run(archive.log_arrival_ranges)

    assert collect_sorted_rows(warehouse.arrival_ranges.read()) == [
        ("web", 0, MIDNIGHT_MS + 4000, 0, 3, 3),
        ("web", 0, MIDNIGHT_MS + 8000, 3, 4, 1),
    ]


def test_landing_files_are_not_reingested_after_restart(spark, warehouse, landing):
    for name, lines in {"first": [line(5), "", line(2)], "second": ["{"]}.items():
        write_lines(landing / name, *lines)
        run_available_now(
            spark,
            archive.ingest_landing_files(stream_lines(spark, str(landing)), warehouse),
        )

    assert warehouse.landed_activities.read().count() == 2
    assert collect_sorted_rows(archive.summarize_ledger_by_file(warehouse)) == [
        ("first", 3, 2, 1, MIDNIGHT_MS + 2, MIDNIGHT_MS + 5),
        ("second", 1, 0, 1, None, None),
    ]


def test_late_arriving_files_with_old_mtime_are_ingested(spark, warehouse, landing):
    for name, age_days in [("fresh", 0), ("eight days", 8), ("years", 4000)]:
        write_lines(landing / name, line())
        os.utime(landing / name, (time.time() - age_days * 86_400,) * 2)
        run_available_now(
            spark,
            archive.ingest_landing_files(stream_lines(spark, str(landing)), warehouse),
        )

    assert (
        collect_sorted_rows(archive.summarize_ledger_by_file(warehouse), "valid_count")
        == [(1,)] * 3
    )
