from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from clickmill.functions.buckets import trunc_div
from clickmill.operators.joins import join_as_struct, null_safe_semi_join
from clickmill.operators.ordered import (
    with_lag_and_lead,
    with_global_row_number,
    with_running_aggregate,
)
from tests.support import make_df, collect_sorted_rows

SERIES = {
    None: [4],
    "hot": sorted(Random(0).sample(range(-200, 200), 150)),
    "sparse": [-90, 1, 70],
}


@pytest.fixture
def series(spark):
    rows = [
        (key, ts) for key, timestamps in SERIES.items() for ts in reversed(timestamps)
    ]
    return make_df(spark, "key string, at long", rows)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_lag_and_lead_are_independent_of_block_size(series, block_size):
    result_df = with_lag_and_lead(
        series, ["key"], trunc_div("at", block_size), ["at"], col("at")
    )
    assert collect_sorted_rows(result_df) == [
        (key, *row)
        for key, timestamps in SERIES.items()
        for row in zip(timestamps, [None, *timestamps], [*timestamps[1:], None])
    ]


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_sums_are_independent_of_block_size(series, block_size):
    result_df = with_running_aggregate(
        series, ["key"], trunc_div("at", block_size), ["at"], F.sum, col("at")
    )
    assert collect_sorted_rows(result_df) == [
        (key, *row)
        for key, timestamps in SERIES.items()
        for row in zip(timestamps, accumulate(timestamps))
    ]


def test_global_row_number_follows_sort_order(spark):
    numbered_df = with_global_row_number(spark.range(500), [desc("id")])
    assert collect_sorted_rows(numbered_df) == [
        (value, 500 - value) for value in range(500)
    ]


def test_null_keys_match_in_joins(spark):
    left_df = make_df(spark, "key string", [(None,), ("",), ("a",)])
    right_df = make_df(spark, "key string, value int", [(None, 1), ("a", 2)])

    joined_df = join_as_struct(left_df, right_df, ["key"], "found")

    assert collect_sorted_rows(joined_df, "key", "found.value") == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]
    assert collect_sorted_rows(null_safe_semi_join(left_df, right_df, ["key"])) == [
        (None,),
        ("a",),
    ]
