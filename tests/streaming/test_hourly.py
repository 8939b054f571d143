"""Tests for hourly totals. Each ``broker.run`` restarts the query from its checkpointed state."""

from statistics import fmean

import pytest

from clickmill.functions.buckets import DAY_MS, HOUR_MS
from clickmill.plans.catalog import expand_sql
from clickmill.plans.streams import queries
from clickmill.session import configured
from clickmill.settings import Settings
from clickmill.sinks.keyed import KeyedTable
from clickmill.streaming import hourly
from clickmill.streaming.events import parse_activity_stream
from clickmill.streaming.runner import CLUSTER_DEFAULTS
from tests.support import (
    MIDNIGHT_MS,
    crashing,
    crashing_after,
    line,
    collect_sorted_rows,
    get_state_row_counts,
    connect_duckdb,
)

TIMEOUT_MS = Settings.idle_timeout_ms
LATENESS_MS = Settings.lateness_ms


def test_unexpiring_totals_include_late_events(warehouse, broker):
    def job(messages, warehouse):
        return hourly.unexpiring_totals(parse_activity_stream(messages), warehouse)

    for arrival_ms in (0, 30 * DAY_MS):
        broker.send(line(), after_ms=arrival_ms)
        broker.run(job)

    assert collect_sorted_rows(warehouse.unexpiring_totals.read(), "view_count") == [
        (2,)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (hourly.watermarked_totals, "watermarked_totals"),
        (hourly.idle_timeout_totals, "hourly_totals"),
    ],
)
def test_state_recovers_after_replaying_upserted_batch(warehouse, broker, job, table):
    broker.send(line())
    with crashing_after(KeyedTable, "upsert"):
        broker.run(job)
    broker.send(line())

    broker.run(job)

    assert collect_sorted_rows(getattr(warehouse, table).read(), "view_count") == [(2,)]


def test_state_expires_only_after_idle_timeout_is_exceeded(warehouse, broker):
    def send_and_run(product_id, after_ms, **fields):
        broker.send(line(product_id=product_id, **fields), after_ms=after_ms)
        return broker.run(hourly.idle_timeout_totals, idle_batches=True)

    def read_totals():
        return collect_sorted_rows(
            warehouse.hourly_totals.read(), "product_id", "view_count", "run_count"
        )

    broker.send(line(product_id=1), line(product_id=1))
    send_and_run(2, TIMEOUT_MS)
    assert get_state_row_counts(send_and_run(1, TIMEOUT_MS, action_code=9)) == [2]
    assert read_totals() == [(1, 2, 1), (2, 1, 1)]

    assert get_state_row_counts(send_and_run(1, 2 * TIMEOUT_MS + 2)) == [1]
    assert read_totals() == [(1, 1, 2), (2, 1, 1)]


def test_live_state_publishes_all_unexpired_keys(broker):
    published_dfs = []

    def job(messages, warehouse):
        return hourly.publish_live_state(messages, warehouse, published_dfs.append)

    for product_id, timeout_ms in [(1, TIMEOUT_MS), (2, 1), (3, TIMEOUT_MS)]:
        broker.send(line(product_id=product_id))
        broker.run(job, idle_timeout_ms=timeout_ms)

    snapshots = [collect_sorted_rows(df, "product_id") for df in published_dfs]
    assert snapshots == [[(1,)], [(1,), (2,)], [(1,), (3,)]]


def test_watermark_evicts_old_hours_and_logs_late_events(warehouse, broker, caplog):
    broker.send(line(), line(365 * DAY_MS))
    broker.send(line(3 * HOUR_MS), after_ms=3 * HOUR_MS)
    broker.run(hourly.watermarked_totals, idle_batches=True)
    broker.send(line(), line(2 * HOUR_MS), after_ms=3 * HOUR_MS)

    query = broker.run(hourly.watermarked_totals)

    assert get_state_row_counts(query) == [2]
    assert collect_sorted_rows(
        warehouse.watermarked_totals.read(), "hour_ms", "view_count"
    ) == [(MIDNIGHT_MS + hour * HOUR_MS, 1) for hour in (0, 2, 3)]
    assert "ignored 1 activities with implausible times" in caplog.text
    assert "dropped 1 late updates" in caplog.text


@pytest.mark.parametrize("store_name", ["small_store", "odd_store"])
def test_watermarked_totals_include_all_on_time_events(spark, request, store_name):
    store = request.getfixturevalue(store_name)
    flagged_events_sql = """SELECT *, {{hour_floor}} AS hour_ms,
            hour_ms + 9000000 > max(time_stamp) OVER (ORDER BY arrival_ms) AS safe
        FROM ({{valid_messages}}) WHERE time_stamp <= arrival_ms + 5400000"""

    def get_expected_counts(condition):
        select_clause = "SELECT product_id, referrer, hour_ms, {{action_counts}}"
        statement = expand_sql(
            f"{select_clause} FROM ({flagged_events_sql}) WHERE {condition} GROUP BY ALL"
        )
        return {
            row[:3]: row[3:] for row in connect_duckdb(store).sql(statement).fetchall()
        }

    actual = {
        row[:3]: row[3:]
        for row in queries.stream_watermarked_totals(spark, store).collect()
    }

    lower_bounds = get_expected_counts("safe")
    upper_bounds = get_expected_counts("true")
    assert lower_bounds.keys() <= actual.keys() <= upper_bounds.keys()
    for key, counts in actual.items():
        counts_with_bounds = zip(
            lower_bounds.get(key, (0, 0, 0)), counts, upper_bounds[key], strict=True
        )
        assert all(low <= count <= high for low, count, high in counts_with_bounds)


@pytest.mark.parametrize("conf", [{}, CLUSTER_DEFAULTS], ids=["heap", "rocksdb"])
def test_resent_events_are_deduplicated_within_allowed_lateness(
    spark, warehouse, broker, conf
):
    deliveries = [(line(), -LATENESS_MS), (line(input_props={"try": "2"}), LATENESS_MS)]
    with configured(spark, conf):
        for value, arrival_ms in [*deliveries, (line(DAY_MS), DAY_MS)]:
            broker.send(value, after_ms=arrival_ms)
            query = broker.run(hourly.deduplicated_totals, idle_batches=True)

    assert collect_sorted_rows(warehouse.deduplicated_totals.read(), "view_count") == [
        (1,),
        (1,),
    ]
    assert get_state_row_counts(query) == [1, 1]


def test_hour_is_published_once_when_it_closes(warehouse, broker):
    def send_and_read_closed_hours(value, arrival_ms):
        broker.send(value, after_ms=arrival_ms)
        broker.run(hourly.closed_hours, idle_batches=True)
        return collect_sorted_rows(
            warehouse.closed_hours.read(), "hour_ms", "view_count"
        )

    close_ms = HOUR_MS + LATENESS_MS
    broker.send(line())

    assert send_and_read_closed_hours(line(), close_ms - 1) == []
    assert send_and_read_closed_hours(None, close_ms) == [(MIDNIGHT_MS, 2)]
    assert send_and_read_closed_hours(line(user_id=7), close_ms) == [(MIDNIGHT_MS, 2)]
    assert collect_sorted_rows(warehouse.late_activities.read(), "user_id") == [(7,)]
    assert warehouse.open_hours.partitions() == []


def test_event_read_after_hour_is_published_goes_to_late_activities(warehouse, broker):
    close_ms = HOUR_MS + LATENESS_MS
    broker.send(line())
    broker.send(None, after_ms=close_ms)
    with crashing(KeyedTable, "add"):
        broker.run(hourly.closed_hours)
    broker.send(line(user_id=7), after_ms=close_ms - 1000, partition=1)

    broker.run(hourly.closed_hours)

    assert collect_sorted_rows(warehouse.closed_hours.read(), "view_count") == [(1,)]
    assert collect_sorted_rows(warehouse.late_activities.read(), "user_id") == [(7,)]


def test_visitor_estimate_deduplicates_users_across_batches(warehouse, broker):
    for user_ids in (range(20_000), range(10_000, 30_000)):
        broker.send(*(line(user_id=user_id) for user_id in user_ids))
        broker.run(hourly.estimated_visitors)

    estimates = collect_sorted_rows(
        warehouse.hourly_visitors.read(), "activity_count", "visitor_estimate"
    )
    assert estimates == [(40_000, pytest.approx(30_000, rel=0.05))]


def test_hourly_visitor_estimates_are_within_tolerance(spark, medium_store):
    exact_counts_sql = """SELECT (product_id, referrer, time_stamp // 3600000),
            (count(*), count(DISTINCT user_id))
        FROM ({{valid_messages}}) GROUP BY ALL"""
    expected = dict(
        connect_duckdb(medium_store).sql(expand_sql(exact_counts_sql)).fetchall()
    )

    actual = queries.stream_approx_hourly_visitors(spark, medium_store).collect()

    assert sorted(row[:4] for row in actual) == sorted(
        (*key, n) for key, (n, _) in expected.items()
    )
    pairs = [(row.visitor_estimate, expected[row[:3]][1]) for row in actual]
    assert all(
        estimate == pytest.approx(exact, rel=0.2, abs=3) for estimate, exact in pairs
    )
    assert (
        fmean(
            estimate == pytest.approx(exact, rel=0.05, abs=1)
            for estimate, exact in pairs
        )
        >= 0.95
    )
