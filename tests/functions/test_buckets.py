from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from clickmill.functions import buckets
from clickmill.functions.buckets import DAY_MS, HOUR_MS, MINUTE_MS, to_millis
from tests.support import make_df


def evaluate(spark, timestamps, *columns):
    df = make_df(spark, "time_stamp long", [(ts,) for ts in timestamps])
    return [tuple(row) for row in df.select(*columns).collect()]


@pytest.mark.parametrize(
    ("instant", "label", "epoch_hour", "hour_ms"),
    [
        (1484614800000, 1484614793673, 412393, 1484614800000),
        (1484617212345, 1484614793673, 412393, 1484614800000),
        (1484618399999, 1484614793673, 412393, 1484614800000),
        (-1, -3589641, 0, -3600000),
        (-3600001, -7189281, -1, -7200000),
    ],
)
def test_hour_buckets(spark, instant, label, epoch_hour, hour_ms):
    columns = buckets.hour_label(), buckets.epoch_hour(), buckets.hour_floor()
    assert evaluate(spark, [instant], *columns) == [(label, epoch_hour, hour_ms)]


def test_hour_label_can_change_within_an_hour(spark):
    labels = evaluate(spark, [1484643600791, 1484643600792], buckets.hour_label())
    assert labels == [(1484643590793,), (1484643600792,)]


def test_day_and_week_buckets_round_down(spark):
    timestamps = [-1, to_millis("2025-03-31") - 1, to_millis("2025-03-31")]
    assert evaluate(spark, timestamps, buckets.day_floor(), buckets.week_floor()) == [
        (-DAY_MS, to_millis("1969-12-29")),
        (to_millis("2025-03-30"), to_millis("2025-03-24")),
        (to_millis("2025-03-31"), to_millis("2025-03-31")),
    ]


def test_extreme_timestamps_do_not_raise(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    assert evaluate(
        spark, [min_long, max_long], buckets.hour_floor(), buckets.epoch_hour()
    ) == [
        (None, -(-min_long // HOUR_MS)),
        (max_long - max_long % HOUR_MS, max_long // HOUR_MS),
    ]


def test_batch_interval_is_start_inclusive_and_labeled_by_end(spark):
    batch_ends = evaluate(spark, [3999, 4000], buckets.batch_end("time_stamp", 4000))
    assert batch_ends == [(4000,), (8000,)]


def local_bucket_columns(zone):
    functions = (
        buckets.local_hour_start,
        buckets.local_day_start,
        buckets.local_hour_of_day,
    )
    return [function("time_stamp", zone) for function in functions]


@pytest.mark.parametrize(
    ("zone", "expected"),
    [("+05:30", (-1800000, -19800000, 5)), ("-00:30", (-1800000, -84600000, 23))],
)
def test_local_buckets_at_a_fixed_offset(spark, zone, expected):
    assert evaluate(spark, [0], *local_bucket_columns(zone)) == [expected]


@pytest.mark.parametrize("change", ["2025-03-30", "2025-10-26"])
def test_local_buckets_across_dst_transitions(spark, change):
    timestamps = range(
        to_millis(change) - DAY_MS, to_millis(change) + DAY_MS, 25 * MINUTE_MS
    )
    local_times = [
        datetime.fromtimestamp(ts / 1000, ZoneInfo("Europe/Berlin"))
        for ts in timestamps
    ]
    assert evaluate(spark, timestamps, *local_bucket_columns("Europe/Berlin")) == [
        (
            local_time.replace(minute=0).timestamp() * 1000,
            local_time.replace(hour=0, minute=0).timestamp() * 1000,
            local_time.hour,
        )
        for local_time in local_times
    ]


def test_to_millis_assumes_utc_unless_offset_is_given():
    assert to_millis("1970-01-02") == DAY_MS
    assert to_millis("1970-01-01T02:00+01:00") == HOUR_MS
