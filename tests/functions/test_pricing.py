import pytest

from clickmill.functions import pricing
from tests.support import activities, activity


def evaluate(spark, row, *columns):
    return tuple(activities(spark, [row]).select(*columns).first())


@pytest.mark.parametrize(
    ("product_id", "expected"),
    [
        (1000, (20, 30, 50)),
        (1001, (25, 10, 100)),
        (1002, (10, 30, 100)),
        (1003, (0, 10, 100)),
        (1005, (20, 25, 20)),
        (1011, (10, 15, 100)),
        (1050, (25, 30, 10)),
        (-1005, (20, 25, 20)),
    ],
)
def test_discount_margin_and_ceiling_use_first_matching_tier(
    spark, product_id, expected
):
    rules = (
        pricing.rule_discount_pct(),
        pricing.rule_margin_pct(),
        pricing.price_ceiling(),
    )
    assert evaluate(spark, activity(product_id=product_id), *rules) == expected


@pytest.mark.parametrize(
    ("fields", "promoted"),
    [
        ({}, False),
        ({"referrer": None}, True),
        ({"referrer": "Site"}, True),
        ({"product_discount_pct": -5, "cart_discount_pct": 5}, True),
    ],
)
def test_is_promoted_is_false_only_for_undiscounted_site_traffic(
    spark, fields, promoted
):
    assert evaluate(spark, activity(**fields), pricing.is_promoted()) == (promoted,)


def test_monetary_amounts_do_not_overflow_int32(spark):
    price = 2**31 - 1
    row = activity(
        retail_price=price, product_discount_pct=25, cart_discount_pct=5, margin_pct=10
    )
    amount_columns = (
        pricing.discount_cents(),
        pricing.paid_cents(),
        pricing.margin_cents(),
    )
    assert evaluate(spark, row, *amount_columns) == (
        price * 30,
        price * 70,
        price * -20,
    )
