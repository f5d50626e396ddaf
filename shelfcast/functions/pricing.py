"""Price and promotion expressions.

Prices are DECIMAL(18,4). A trailing base price is carried as its exact decimal sum ``s``
and count ``n`` so that comparisons against it stay exact: ``p < s / n`` is tested as
``p * n < s``. With binary doubles the mean of equal prices can exceed the price itself and
invent promotions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast import schemas

# Food-benefit flag column per state; any other state, NULL included, uses the last one.
SNAP_COLUMN_BY_STATE = {"CA": "snap_CA", "TX": "snap_TX"}
SNAP_FALLBACK_COLUMN = "snap_WI"


def snap_flag(state: Column, calendar_prefix: str = "") -> Column:
    """The day's food-benefit flag for the row's state (exact, case-sensitive match)."""
    expr = None
    for st, col in SNAP_COLUMN_BY_STATE.items():
        cond = state == F.lit(st)
        value = F.col(calendar_prefix + col)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.col(calendar_prefix + SNAP_FALLBACK_COLUMN))


def revenue(units: Column, price: Column) -> Column:
    """units times price as DECIMAL(38,4); NULL when either is NULL."""
    return (units.cast("decimal(20,0)") * price).cast(schemas.REVENUE)


def change_ratio(price: Column, base: Column) -> Column:
    """(price - base) / base as a double; 0 when base is NULL or 0, NULL when price is."""
    b = base.cast("double")
    return F.when(base.isNull() | (base == 0), F.lit(0.0)).otherwise(
        (price.cast("double") - b) / b
    )


def promo_flag(price: Column, base_sum: Column, base_count: Column) -> Column:
    """1 when the trailing base exists, is non-zero and the price is below it exactly."""
    has_base = (base_count > 0) & (base_sum != 0)
    below = price * base_count < base_sum
    return F.when(has_base & below, F.lit(1)).otherwise(F.lit(0)).cast("int")


def discount_pct(price: Column, base: Column, flag: Column) -> Column:
    """(base - price) / base when the promotion flag is set, else 0."""
    b = base.cast("double")
    return F.when(flag == 1, (b - price.cast("double")) / b).otherwise(F.lit(0.0))


def signed_deviation(price: Column, base: Column) -> Column:
    """(price - base) / base, NULL when price or base is NULL or base is 0."""
    b = base.cast("double")
    return F.when(price.isNotNull() & base.isNotNull() & (base != 0), (price.cast("double") - b) / b)


def at_least_below(
    price: Column, base_sum: Column, base_count: Column, fraction: tuple[int, int] = (1, 20)
) -> Column:
    """True when the price is at least ``fraction`` below the trailing base, exactly.

    With base = s / n and fraction a / b: (p - base) / base <= -a/b  <=>  b*p*n <= (b-a)*s
    for a positive base.
    """
    a, b = fraction
    valid = price.isNotNull() & (base_count > 0) & (base_sum > 0)
    return valid & (F.lit(b) * price * base_count <= F.lit(b - a) * base_sum)
