"""Shared inputs of the jobs: raw tables of a source folder and its derived frames.

A job takes ``(spark, source_dir)``, reads the raw tables it needs by name, checked and
cast, and derives the weekly fact or features in the same plan. Tables a job writes go
to a warehouse folder for that source, below the session's shared checkpoint folder.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import baskets, retail
from shelfcast.sources.tables import read_table
from shelfcast.sources.warehouse import Warehouse

# Version of the warehouse layout; tables and stream state written under another
# version are never read, so a change of table layout starts from a clean folder.
LAYOUT_VERSION = "v4"


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse folder of one source folder, below the shared checkpoint folder."""
    name = re.sub(r"[^A-Za-z0-9]+", "_", source_dir.strip("/")) or "root"
    tag = f"{name}_{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
    return Warehouse.under_checkpoint(spark, "warehouse", LAYOUT_VERSION, tag)


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return retail.daily_sales(raw(spark, source_dir, "unit_sales_wide"))


def fact(spark: SparkSession, source_dir: str, events: str = "max", series: DataFrame | None = None) -> DataFrame:
    """The weekly fact of all series, or of those whose item and store ``series`` names."""
    wide, prices = raw(spark, source_dir, "unit_sales_wide"), raw(spark, source_dir, "sell_prices")
    if series is not None:
        # Filtered as one row per series, before the days become rows of their own.
        wide = wide.join(series, retail.SERIES_KEYS, "left_semi")
        prices = prices.join(series, retail.SERIES_KEYS, "left_semi")
    return retail.weekly_fact(retail.daily_sales(wide), raw(spark, source_dir, "retail_calendar"), prices, events)


def features(spark: SparkSession, source_dir: str, series: DataFrame | None = None) -> DataFrame:
    """Weekly features of all series, or of those whose item and store ``series`` names."""
    return retail.weekly_features(fact(spark, source_dir, series=series))


def prior_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.prior_order_lines(
        raw(spark, source_dir, "basket_orders"), raw(spark, source_dir, "order_lines_prior")
    )


def product_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_period_base(prior_lines(spark, source_dir), raw(spark, source_dir, "products"))
