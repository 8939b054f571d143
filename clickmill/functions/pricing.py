"""The store's pricing rules and per-activity discount, revenue and margin expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Referrer value for internal traffic, which originates in the store itself.
OWN_SITE = "site"
# A combined discount above this percentage must result in a purchase.
FORCED_PURCHASE_PCT = 25

# (divisor, percentage) tiers: the first whose divisor divides the product ID applies.
DISCOUNT_TIERS = ((7, 25), (5, 20), (3, 10), (1, 0))
MARGIN_TIERS = ((2, 30), (5, 25), (3, 15), (1, 10))
CART_DISCOUNT_TIERS = ((5, (10,)), (1, (0, 5)))
# (divisor, price) ceilings: the first whose divisor does not divide the product ID applies.
PRICE_CEILINGS = ((5, 100), (3, 50), (2, 20))
LOWEST_PRICE_CEILING = 10


def _product_id_divisible_by(divisor: int) -> Column:
    return col("product_id") % divisor == 0


def _tier_value(tiers: Sequence[tuple[int, Column | int]]) -> Column:
    return coalesce(
        *(when(_product_id_divisible_by(divisor), value) for divisor, value in tiers)
    )


def rule_discount_pct() -> Column:
    """Return the promotional discount percentage for ``product_id``."""
    return _tier_value(DISCOUNT_TIERS)


def rule_margin_pct() -> Column:
    """Return the margin percentage for ``product_id``."""
    return _tier_value(MARGIN_TIERS)


def price_ceiling() -> Column:
    """Return the maximum allowed price for ``product_id``."""
    ceilings = [
        when(~_product_id_divisible_by(divisor), price)
        for divisor, price in PRICE_CEILINGS
    ]
    return coalesce(*ceilings, lit(LOWEST_PRICE_CEILING))


def is_allowed_price(price_col: str) -> Column:
    """Check whether ``price_col`` is between 1 and the product's price ceiling, inclusive."""
    return col(price_col).between(1, price_ceiling())


def is_allowed_cart_discount() -> Column:
    """Check whether ``cart_discount_pct`` is an allowed promotional discount for ``product_id``."""
    cart_discount = col("cart_discount_pct")
    return _tier_value(
        [
            (divisor, cart_discount.isin(*allowed))
            for divisor, allowed in CART_DISCOUNT_TIERS
        ]
    )


def total_discount_pct() -> Column:
    """Return the sum of the product and cart discount percentages as a long."""
    return col("product_discount_pct").cast("long") + col("cart_discount_pct")


def is_discounted() -> Column:
    return total_discount_pct() > 0


def is_promoted() -> Column:
    """Check whether an activity has a non-zero discount or an external or null referrer."""
    return (
        (col("product_discount_pct") != 0)
        | (col("cart_discount_pct") != 0)
        | ~col("referrer").eqNullSafe(OWN_SITE)
    )


def discount_cents() -> Column:
    """Return the discount in cents: the price in whole currency units times the percentage."""
    return col("retail_price") * total_discount_pct()


def paid_cents() -> Column:
    """Return the price after product and cart discounts, in cents."""
    return col("retail_price") * (100 - total_discount_pct())


def margin_cents() -> Column:
    """Return the margin after product and cart discounts, in cents."""
    return col("retail_price") * (col("margin_pct") - total_discount_pct())
