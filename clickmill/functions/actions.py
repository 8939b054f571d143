"""Action codes and the rules for counting them as views, cart-adds and purchases."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from clickmill.schemas import COUNT_COLUMNS

# The known action codes; any other value is unknown.
VIEW, CART_ADD, PURCHASE = 0, 1, 2


class ViewRule(Enum):
    """Rules for which activities count as a view, from most to least restrictive."""

    EXCLUSIVE = "exclusive"
    STRICT = "strict"
    NON_NEGATIVE = "nonneg"
    EVERY_ROW = "all"


def is_known_action() -> Column:
    return col("action_code").between(VIEW, PURCHASE)


def is_cart_add() -> Column:
    return col("action_code") == CART_ADD


def is_purchase() -> Column:
    return col("action_code") == PURCHASE


def is_view(rule: ViewRule = ViewRule.STRICT) -> Column:
    """Check whether an activity counts as a view under ``rule``.

    By default every known action is a view, because it displays the product.
    """
    match rule:
        case ViewRule.EXCLUSIVE:
            return col("action_code") == VIEW
        case ViewRule.STRICT:
            return is_known_action()
        case ViewRule.NON_NEGATIVE:
            return col("action_code") >= VIEW
        case ViewRule.EVERY_ROW:
            return lit(True)
    raise ValueError(f"unknown view rule: {rule!r}")


def action_counts(rule: ViewRule = ViewRule.STRICT) -> list[Column]:
    """Return the ``view_count``, ``cart_count`` and ``purchase_count`` aggregate expressions."""
    return [
        count_if(is_view(rule)).alias("view_count"),
        count_if(is_cart_add()).alias("cart_count"),
        count_if(is_purchase()).alias("purchase_count"),
    ]


def sum_action_counts() -> list[Column]:
    """Return expressions that sum the three count columns of pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]
