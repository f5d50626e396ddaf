"""Retail warehouse jobs: ingest, daily sales, weekly fact and features, and reports.

Every function takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that build a
warehouse table write it (replacing any earlier copy) and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import approx, quality, reports, retail
from shelfcast.plans import inputs
from shelfcast.session import checkpointed
from shelfcast.sources.tables import TableSpec, cast_to_spec, require_sources
from shelfcast.sources.warehouse import Warehouse

RETAIL_SOURCES = ["retail_calendar", "sell_prices", "unit_sales_wide"]


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


def _reference_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """calendar, prices and series_meta, read by name and cast strictly."""
    src = require_sources(spark, source_dir, RETAIL_SOURCES, fmt)
    calendar = cast_to_spec(src["retail_calendar"], TableSpec.of("retail_calendar"))
    calendar = calendar.withColumnsRenamed({"snap_CA": "snap_ca", "snap_TX": "snap_tx", "snap_WI": "snap_wi"})
    prices = cast_to_spec(src["sell_prices"], TableSpec.of("sell_prices"))
    wide = src["unit_sales_wide"]
    meta_spec = TableSpec("series_meta", tuple(schemas.WIDE_ID_COLUMNS))
    series_meta = cast_to_spec(wide.select(*schemas.SERIES_ID_COLUMNS), meta_spec)
    return {"calendar": calendar, "prices": prices, "series_meta": series_meta}


def ingest_retail_reference_into(
    spark: SparkSession, source_dir: str, warehouse: Warehouse, fmt: str = "parquet"
) -> DataFrame:
    """Write calendar, prices and series_meta to ``warehouse``; rows written per table.

    ``fmt`` is the source format: ``parquet`` or headered ``csv`` (``<table>.csv``).
    """
    rows = [(name, warehouse.write(df, name)) for name, df in _reference_tables(spark, source_dir, fmt).items()]
    return _counts(spark, rows)


def ingest_retail_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the calendar, weekly prices and series metadata, replacing earlier loads."""
    return ingest_retail_reference_into(spark, source_dir, inputs.warehouse_for(spark, source_dir))


def daily_sales_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot the wide daily unit file and write it as the daily sales table."""
    wh = inputs.warehouse_for(spark, source_dir)
    wh.write(inputs.daily(spark, source_dir), "daily_sales")
    return wh.read(spark, "daily_sales")


def merge_sales_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered series into those delivered before, and write their daily rows.

    ``sales_deliveries`` keeps one wide row per series and takes in every run's delivery by key;
    ``merged_daily_sales`` is its daily form.
    """
    wh = inputs.warehouse_for(spark, source_dir)
    wh.merge(inputs.raw(spark, source_dir, "unit_sales_wide"), "sales_deliveries", retail.merge_deliveries)
    wh.write(retail.daily_sales(wh.read(spark, "sales_deliveries")), "merged_daily_sales")
    return wh.read(spark, "merged_daily_sales")


def suspected_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches without a sale that a series' usual demand makes unlikely."""
    merged = retail.merge_deliveries(inputs.raw(spark, source_dir, "unit_sales_wide"))
    return retail.suspected_stockouts(merged, inputs.raw(spark, source_dir, "retail_calendar"))


def promotion_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extra units and revenue of every past promotion, and the weeks after it."""
    fact = reports.one_row_per_week(inputs.fact(spark, source_dir))
    return reports.promotion_results(retail.weekly_features(fact))


def daily_sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units with calendar date, week, events and the state's food-benefit flag."""
    return retail.daily_sales_enriched(
        inputs.daily(spark, source_dir), inputs.raw(spark, source_dir, "retail_calendar")
    )


def weekly_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the default weekly fact (largest event value per column)."""
    wh = inputs.warehouse_for(spark, source_dir)
    wh.write(inputs.fact(spark, source_dir, "max"), "weekly_fact")
    return wh.read(spark, "weekly_fact")


def weekly_fact_first_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the in-memory variant of the weekly fact (first event of the week)."""
    wh = inputs.warehouse_for(spark, source_dir)
    wh.write(inputs.fact(spark, source_dir, "first"), "weekly_fact_first_event")
    return wh.read(spark, "weekly_fact_first_event")


def weekly_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the weekly fact, then the weekly feature table from it."""
    wh = inputs.warehouse_for(spark, source_dir)
    wh.write(inputs.fact(spark, source_dir, "max"), "weekly_fact")
    features = retail.weekly_features(wh.read(spark, "weekly_fact"))
    wh.write(features, "weekly_features")
    return wh.read(spark, "weekly_features")


def weekly_fact_variant_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series weeks where the two weekly fact definitions disagree."""
    calendar = inputs.raw(spark, source_dir, "retail_calendar")
    return retail.weekly_fact_variant_diff(retail.weekly_unit_partials(inputs.daily(spark, source_dir), calendar), calendar)


def refresh_retail_warehouse(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Rebuild all six retail tables in dependency order; row counts per table.

    Each step reads the tables written by the steps before it (never the table it
    writes), which also cuts the lineage between steps. A rerun after a stop at any step
    rebuilds every table from the raw files, so no row is ever doubled.
    """
    counts = []
    for name, df in _reference_tables(spark, source_dir).items():
        counts.append((name, warehouse.write(df, name)))
    wide = cast_to_spec(
        require_sources(spark, source_dir, ["unit_sales_wide"])["unit_sales_wide"], TableSpec.of("unit_sales_wide")
    )
    counts.append(("daily_sales", warehouse.write(retail.daily_sales(wide), "daily_sales")))
    calendar = warehouse.read(spark, "calendar").withColumnsRenamed(
        {"snap_ca": "snap_CA", "snap_tx": "snap_TX", "snap_wi": "snap_WI"}
    )
    fact = retail.weekly_fact(warehouse.read(spark, "daily_sales"), calendar, warehouse.read(spark, "prices"))
    counts.append(("weekly_fact", warehouse.write(fact, "weekly_fact")))
    features = retail.weekly_features(warehouse.read(spark, "weekly_fact"))
    counts.append(("weekly_features", warehouse.write(features, "weekly_features")))
    return _counts(spark, counts)


def retail_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole retail warehouse from the raw files."""
    return refresh_retail_warehouse(spark, source_dir, inputs.warehouse_for(spark, source_dir))


def retail_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated keys in the raw price, wide sales and calendar tables."""
    return quality.key_violations(
        {
            "sell_prices": (inputs.raw(spark, source_dir, "sell_prices"), ["store_id", "item_id", "wm_yr_wk"]),
            "unit_sales_wide": (inputs.raw(spark, source_dir, "unit_sales_wide"), ["id"]),
            "retail_calendar": (inputs.raw(spark, source_dir, "retail_calendar"), ["d"]),
        },
        n_keys=3,
    )


def unpriced_weeks_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store, fact rows without a price and the units they carry."""
    return reports.unpriced_weeks_by_store(inputs.fact(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs with per-row averages."""
    return reports.kpi_summary(inputs.fact(spark, source_dir), "row")


def kpi_summary_weekly_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs with averages of weekly totals and zero for missing."""
    return reports.kpi_summary(inputs.fact(spark, source_dir), "week")


def weekly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain-wide revenue and units per week."""
    return reports.weekly_totals(inputs.fact(spark, source_dir))


def promo_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 25 series by weeks priced below the trailing base."""
    return reports.promo_diagnostics(inputs.features(spark, source_dir), 25, "flag")


def promo_pressure_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 25 series by weeks priced at least 5% below the trailing base."""
    return reports.promo_diagnostics(inputs.features(spark, source_dir), 25, "threshold")


def promo_rollup_by_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both promotion measures for every series."""
    return reports.promo_rollup_by_series(inputs.features(spark, source_dir))


def price_step_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular (non-promotional) shelf-price changes of every series."""
    return reports.price_step_changes(inputs.fact(spark, source_dir))


def price_elasticity_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly weekly units react to shelf price, per category and department."""
    return reports.price_elasticity_by_category(inputs.fact(spark, source_dir))


def revenue_bridge_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department's revenue change over a year, by price, volume, new and lost series."""
    return reports.revenue_bridge_by_department(checkpointed(inputs.fact(spark, source_dir)))


def store_weekly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and active items per store and week."""
    return reports.store_weekly_kpis(inputs.fact(spark, source_dir))


def category_weekly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and mean price per category, department and week."""
    return reports.category_weekly_kpis(inputs.fact(spark, source_dir))


def snap_week_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly units per state with and without a food-benefit day."""
    return reports.snap_week_units(inputs.fact(spark, source_dir))


def promo_week_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series, units in promotion weeks against regular weeks."""
    return reports.promo_week_lift(inputs.features(spark, source_dir))


def event_week_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units in weeks with each calendar event against weeks without one."""
    return reports.event_week_units(inputs.fact(spark, source_dir))


def series_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intermittency and variability of weekly demand per series."""
    return reports.series_demand_profile(inputs.fact(spark, source_dir))


def top_series_by_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue items of each store."""
    return reports.top_series_by_store_revenue(inputs.fact(spark, source_dir), 10)


def approx_weekly_units_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of weekly units per series."""
    return approx.approx_weekly_units_quantiles(inputs.fact(spark, source_dir))


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct items, stores, series, products, users and ordered orders."""
    return approx.approx_distinct_counts(
        inputs.raw(spark, source_dir, "unit_sales_wide").select(*schemas.SERIES_ID_COLUMNS),
        inputs.raw(spark, source_dir, "order_lines_prior"),
        inputs.raw(spark, source_dir, "basket_orders"),
    )


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 products in the most prior order lines."""
    return approx.approx_top_products(inputs.raw(spark, source_dir, "order_lines_prior"), 20)


def split_summary_of(split: DataFrame) -> DataFrame:
    """Rows and first and last week and date of each split present."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("wm_yr_wk").alias("first_week"),
        F.max("wm_yr_wk").alias("last_week"),
        F.min("week_start_date").alias("first_date"),
        F.max("week_start_date").alias("last_date"),
    )
