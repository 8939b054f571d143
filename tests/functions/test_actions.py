import pytest

from clickmill.functions.actions import ViewRule, action_counts
from tests.support import activities, activity, collect_sorted_rows

ACTION_CODES = [-1, 0, 1, 2, 3]


@pytest.mark.parametrize(
    ("rule", "views"),
    [
        (ViewRule.EXCLUSIVE, [0, 1, 0, 0, 0]),
        (ViewRule.STRICT, [0, 1, 1, 1, 0]),
        (ViewRule.NON_NEGATIVE, [0, 1, 1, 1, 1]),
        (ViewRule.EVERY_ROW, [1, 1, 1, 1, 1]),
    ],
)
def test_view_rule_only_affects_view_counts(spark, rule, views):
    df = activities(spark, [activity(action_code=code) for code in ACTION_CODES])

    counts = df.groupBy("action_code").agg(*action_counts(rule))

    assert collect_sorted_rows(counts) == list(
        zip(ACTION_CODES, views, [0, 0, 1, 0, 0], [0, 0, 0, 1, 0])
    )
