import pytest

from clickmill.operators import offsets
from clickmill.schemas import OFFSET_RANGE, TOPIC_MESSAGE
from clickmill.sources.topics import collect_offsets
from tests.support import FIRST_HOUR, MIDNIGHT_MS, make_df, line, collect_sorted_rows

RANGES = [(0, 4), (0, 4), (4, 6), (8, 20), (10, 12), (11, 14), (7, 7), (22, 22)]


@pytest.fixture
def log(spark):
    return make_df(spark, OFFSET_RANGE, [("web", 0, *bounds) for bounds in RANGES])


@pytest.fixture
def messages(spark):
    rows = [
        ("web", 0, offset, None, line(action_code=2), MIDNIGHT_MS)
        for offset in range(25)
    ]
    return make_df(
        spark, TOPIC_MESSAGE, [*rows, ("web", 1, 3, None, None, MIDNIGHT_MS - 500)]
    )


def test_resume_offset_is_max_end_offset_including_empty_ranges(log):
    assert collect_offsets(offsets.resume_positions(log), "resume_offset") == {
        "web": {"0": 22}
    }


@pytest.mark.parametrize("block_offsets", [1, 5])
def test_gaps_and_overlaps_are_merged_across_blocks(log, block_offsets):
    result_df = offsets.find_gaps_and_overlaps(log, block_offsets)
    assert collect_sorted_rows(result_df, "from_offset", "until_offset", "kind") == [
        (6, 8, "gap"),
        (10, 14, "overlap"),
    ]


def test_large_offset_ranges_are_not_exploded(spark):
    log_df = make_df(spark, OFFSET_RANGE, [("web", 0, 0, 2**60), ("web", 0, 5, 2**61)])
    assert collect_sorted_rows(offsets.find_gaps_and_overlaps(log_df)) == [
        ("web", 0, 5, 2**60, "overlap", 2**60 - 5)
    ]


def test_corrections_compensate_for_skipped_and_replayed_messages(messages, log):
    miscounted_df = offsets.find_skipped_or_replayed_messages(
        messages, log, block_offsets=5
    )

    times_consumed = dict(
        collect_sorted_rows(miscounted_df, "msg_offset", "times_consumed")
    )
    assert times_consumed == {6: 0, 7: 0, 10: 2, 11: 3, 12: 2, 13: 2, 20: 0, 21: 0}
    corrections_df = offsets.compute_hourly_corrections(miscounted_df)
    assert collect_sorted_rows(corrections_df) == [
        (1001, "site", FIRST_HOUR, 4, 4, -1, 0, -1)
    ]


def test_lag_counts_all_messages_in_unlogged_partition_as_pending(messages, log):
    assert collect_sorted_rows(offsets.compute_partition_lag(messages, log)) == [
        ("web", 0, 22, 25, 3, 0),
        ("web", 1, None, 4, 1, 500),
    ]
