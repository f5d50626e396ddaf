"""Column expressions shared by the operators; all JVM-side built-in functions."""

from shelfcast.functions.pricing import (
    snap_flag,
    revenue,
    change_ratio,
    promo_flag,
    discount_pct,
    signed_deviation,
    at_least_below,
)

__all__ = [
    "snap_flag",
    "revenue",
    "change_ratio",
    "promo_flag",
    "discount_pct",
    "signed_deviation",
    "at_least_below",
]
