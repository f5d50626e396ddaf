"""Reports over the weekly fact and weekly features: KPIs, promotions, profiles.

Every report is one or two hash aggregations with map-side partial aggregation; rankings
use a top-k (``TakeOrderedAndProject``, or a per-group limit pushed below the shuffle), so
no report moves more than its grouped rows across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions import pricing

SERIES = ["item_id", "store_id"]


def _double(c):
    return c.cast("double")


def _mean(name: str) -> F.Column:
    """Mean of the non-NULL values as a double, computed on doubles.

    Spark's decimal mean at precision 38 keeps too few decimal places, so decimal
    columns are averaged as doubles.
    """
    return F.avg(F.col(name).cast("double"))


def kpi_summary(fact: DataFrame, average: str = "row") -> DataFrame:
    """Headline KPIs in one row.

    ``average="row"``: weekly averages are means over fact rows, and sums and means are
    NULL on empty input, as the dashboard serves them.
    ``average="week"``: averages are means of per-week totals, and any NULL becomes 0, as
    the KPI service defines them.
    """
    totals = fact.agg(
        F.sum("revenue").cast(schemas.REVENUE).alias("total_revenue"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
        _mean("revenue").alias("avg_weekly_revenue"),
        _double(F.avg("units_sold")).alias("avg_weekly_units"),
        F.count_distinct("item_id").alias("unique_items"),
        F.count_distinct("store_id").alias("unique_stores"),
    )
    if average == "row":
        return totals
    if average != "week":
        raise ValueError("average must be 'row' or 'week'")
    weekly = fact.groupBy("wm_yr_wk").agg(
        F.sum("revenue").alias("week_revenue"), F.sum("units_sold").alias("week_units")
    )
    weekly_avg = weekly.agg(
        _mean("week_revenue").alias("avg_weekly_revenue"),
        _double(F.avg("week_units")).alias("avg_weekly_units"),
        F.lit(1).alias("_one"),
    )
    # Both sides are single-row aggregates; join them on a constant key.
    both = totals.drop("avg_weekly_revenue", "avg_weekly_units").withColumn("_one", F.lit(1))
    out = both.join(weekly_avg, "_one")
    return out.select(
        F.coalesce("total_revenue", F.lit(0).cast(schemas.REVENUE)).alias("total_revenue"),
        F.coalesce("total_units", F.lit(0).cast("bigint")).alias("total_units"),
        F.coalesce("avg_weekly_revenue", F.lit(0.0)).alias("avg_weekly_revenue"),
        F.coalesce("avg_weekly_units", F.lit(0.0)).alias("avg_weekly_units"),
        F.coalesce("unique_items", F.lit(0).cast("bigint")).alias("unique_items"),
        F.coalesce("unique_stores", F.lit(0).cast("bigint")).alias("unique_stores"),
    )


def weekly_totals(fact: DataFrame) -> DataFrame:
    """Chain-wide revenue, units, rows and priced rows per week."""
    return fact.groupBy("wm_yr_wk").agg(
        F.min("week_start_date").alias("week_start_date"),
        F.sum("revenue").cast(schemas.REVENUE).alias("weekly_revenue"),
        F.sum("units_sold").cast("bigint").alias("weekly_units"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("sell_price").alias("priced_rows"),
    )


def _promo_measures(features: DataFrame) -> DataFrame:
    """Per series: both promotion measures and the unit and revenue means."""
    dev = pricing.signed_deviation(F.col("sell_price"), F.col("rolling_4w_price_mean"))
    deep = pricing.at_least_below(
        F.col("sell_price"), F.col("price_sum_4w"), F.col("price_count_4w")
    )
    return features.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("total_weeks"),
        F.count_if(F.col("promo_flag") == 1).alias("flag_promo_weeks"),
        F.avg("discount_pct").alias("avg_discount_depth"),
        F.count_if(deep).alias("threshold_promo_weeks"),
        F.avg(dev).alias("avg_price_deviation"),
        _double(F.avg("units_sold")).alias("avg_units"),
        _mean("revenue").alias("avg_revenue"),
    )


def promo_rollup_by_series(features: DataFrame) -> DataFrame:
    """Both promotion measures for every series, unranked."""
    return _promo_measures(features).select(
        *SERIES,
        "total_weeks",
        "flag_promo_weeks",
        "avg_discount_depth",
        "threshold_promo_weeks",
        "avg_price_deviation",
        "avg_units",
        "avg_revenue",
    )


def promo_diagnostics(
    features: DataFrame, limit: int = 25, rule: str = "flag"
) -> DataFrame:
    """Rank series by promotion weeks; keep the top ``limit``.

    ``rule="flag"``: a promotion week has ``promo_flag`` 1 and the depth is the mean
    ``discount_pct``; ties break by the depth descending, then ids ascending.
    ``rule="threshold"``: a promotion week is priced at least 5% below the trailing base,
    and the depth is the mean signed deviation, ranked ascending with NULL last and set to
    0 only after ranking.
    """
    m = _promo_measures(features)
    if rule == "flag":
        ranked = m.select(
            *SERIES,
            "total_weeks",
            F.col("flag_promo_weeks").alias("promo_weeks"),
            F.col("avg_discount_depth").alias("avg_discount_pct"),
            "avg_units",
            "avg_revenue",
        )
        order = [
            F.desc("promo_weeks"),
            F.desc(F.round("avg_discount_pct", 9)),
            F.asc("item_id"),
            F.asc("store_id"),
        ]
    elif rule == "threshold":
        ranked = m.select(
            *SERIES,
            "total_weeks",
            F.col("threshold_promo_weeks").alias("promo_weeks"),
            F.col("avg_price_deviation").alias("avg_discount_pct"),
            "avg_units",
            "avg_revenue",
        )
        order = [
            F.desc("promo_weeks"),
            F.asc_nulls_last(F.round("avg_discount_pct", 9)),
            F.asc("item_id"),
            F.asc("store_id"),
        ]
    else:
        raise ValueError("rule must be 'flag' or 'threshold'")
    top = ranked.orderBy(*order).limit(limit)
    # The top rows are few; number them with a window over the already-limited rows.
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cols = [
        "rank",
        *SERIES,
        "total_weeks",
        "promo_weeks",
        "avg_discount_pct",
        "avg_units",
        "avg_revenue",
    ]
    if rule == "threshold":
        numbered = numbered.withColumn(
            "avg_discount_pct", F.coalesce("avg_discount_pct", F.lit(0.0))
        ).withColumn("avg_units", F.coalesce("avg_units", F.lit(0.0))).withColumn(
            "avg_revenue", F.coalesce("avg_revenue", F.lit(0.0))
        )
    return numbered.select(*cols)


def store_weekly_kpis(fact: DataFrame) -> DataFrame:
    """Units, revenue, active items and rows per store and week."""
    return fact.groupBy("store_id", "wm_yr_wk").agg(
        F.min("week_start_date").alias("week_start_date"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("revenue").cast(schemas.REVENUE).alias("revenue"),
        F.count_distinct(F.when(F.col("units_sold") > 0, F.col("item_id"))).alias("active_items"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def category_weekly_kpis(fact: DataFrame) -> DataFrame:
    """Units, revenue, mean price and rows per category, department and week."""
    return fact.groupBy("cat_id", "dept_id", "wm_yr_wk").agg(
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("revenue").cast(schemas.REVENUE).alias("revenue"),
        _mean("sell_price").alias("avg_price"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


def snap_week_units(fact: DataFrame) -> DataFrame:
    """Rows, mean and total units per state and food-benefit flag."""
    return fact.groupBy("state_id", "snap_flag").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        _double(F.avg("units_sold")).alias("avg_units"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
    )


def promo_week_lift(features: DataFrame) -> DataFrame:
    """Per series, mean units in promotion weeks against regular weeks."""
    promo = F.col("promo_flag") == 1
    regular = F.col("promo_flag") == 0
    m = features.groupBy(*SERIES).agg(
        F.count_if(promo).alias("promo_weeks"),
        F.count_if(regular).alias("regular_weeks"),
        _double(F.avg(F.when(promo, F.col("units_sold")))).alias("promo_avg_units"),
        _double(F.avg(F.when(regular, F.col("units_sold")))).alias("regular_avg_units"),
    )
    return m.withColumn(
        "lift",
        F.when(
            F.col("regular_avg_units") != 0,
            F.col("promo_avg_units") / F.col("regular_avg_units"),
        ),
    )


def event_week_units(fact: DataFrame) -> DataFrame:
    """Weeks, rows and units per first event name; NULL groups the weeks without one."""
    return fact.groupBy("event_name_1").agg(
        F.count_distinct("wm_yr_wk").alias("weeks"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
        _double(F.avg("units_sold")).alias("avg_units"),
    )


def series_demand_profile(fact: DataFrame) -> DataFrame:
    """Per series: rows, NULL and zero weeks, mean and deviation, zero share, first sale."""
    m = fact.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(F.col("units_sold").isNull()).alias("null_weeks"),
        F.count_if(F.col("units_sold") == 0).alias("zero_weeks"),
        _double(F.avg("units_sold")).alias("mean_units"),
        F.stddev_pop("units_sold").alias("std_units"),
        F.min(F.when(F.col("units_sold") > 0, F.col("wm_yr_wk"))).alias("first_sale_week"),
    )
    valued = F.col("weeks") - F.col("null_weeks")
    return m.select(
        *SERIES,
        "weeks",
        "null_weeks",
        "zero_weeks",
        "mean_units",
        "std_units",
        F.when(valued != 0, F.col("zero_weeks") / valued).alias("zero_share"),
        F.col("first_sale_week").cast("int").alias("first_sale_week"),
    )


def top_series_by_store_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest total revenue in each store.

    Revenue is summed per store and item first; the per-store ranking then runs on those
    totals, and Spark pushes the ``rank <= k`` limit below the shuffle.
    """
    per_item = (
        fact.groupBy("store_id", "item_id")
        .agg(
            F.sum("revenue").cast(schemas.REVENUE).alias("total_revenue"),
            F.sum("units_sold").cast("bigint").alias("total_units"),
        )
        .where(F.col("total_revenue").isNotNull())
    )
    w = Window.partitionBy("store_id").orderBy(F.desc("total_revenue"), F.asc("item_id"))
    ranked = per_item.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "store_id", F.col("rank").cast("int").alias("rank"), "item_id", "total_revenue", "total_units"
    )


def unpriced_weeks_by_store(fact: DataFrame) -> DataFrame:
    """Per store: fact rows, rows without a price, their units and share."""
    unpriced = F.col("sell_price").isNull()
    m = fact.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(unpriced).alias("unpriced_rows"),
        F.coalesce(F.sum(F.when(unpriced, F.col("units_sold"))), F.lit(0))
        .cast("bigint")
        .alias("unpriced_units"),
    )
    return m.withColumn("unpriced_share", F.col("unpriced_rows") / F.col("fact_rows"))


def price_step_changes(fact: DataFrame, cut_weeks: int = 6) -> DataFrame:
    """Regular shelf-price changes of every series, promotions left out.

    A price below the earlier one is a temporary cut when a price at least as high returns
    within ``cut_weeks`` priced weeks; the regular price stays at the higher level meanwhile.
    A cut that lasts longer is a regular change from its first week on. A cut in the latest
    weeks is reported once it has lasted that long. Repeated prices of a week count as the
    highest; weeks without a price above 0 are passed over.
    """
    weekly = (
        fact.where("sell_price > 0")
        .groupBy(*SERIES, "wm_yr_wk")
        .agg(F.min("week_start_date").alias("week_start_date"), F.max("sell_price").alias("price"))
    )
    w = Window.partitionBy(*SERIES).orderBy("wm_yr_wk")
    highest = weekly.withColumn("highest", F.max("price").over(w.rowsBetween(-cut_weeks, 0)))
    regular = highest.withColumn("new_price", F.min("highest").over(w.rowsBetween(0, cut_weeks)))
    steps = regular.withColumn("old_price", F.lag("new_price").over(w)).where("old_price != new_price")
    old, new = F.col("old_price").cast("double"), F.col("new_price").cast("double")
    return steps.select(
        *SERIES, "wm_yr_wk", "week_start_date", "old_price", "new_price", ((new - old) / old).alias("change_pct")
    )


def price_elasticity_by_category(fact: DataFrame) -> DataFrame:
    """Least-squares slope of log units on log price per category and department.

    Every series has its own intercept, so only price changes within a series count, not
    price differences between items. Rows without units or price above 0 are not used. The
    slope is NULL where no series changed its price; the most negative one ranks first.
    """
    used = (F.col("units_sold") > 0) & (F.col("sell_price") > 0)
    x = F.when(used, F.log(F.col("sell_price").cast("double")))
    y = F.when(used, F.log(F.col("units_sold").cast("double")))
    price = F.when(used, F.col("sell_price"))
    series = fact.groupBy("cat_id", "dept_id", *SERIES).agg(
        F.count(x).alias("n"),
        (F.count(x) * F.covar_pop(x, y)).alias("xy"),
        (F.count(x) * F.var_pop(x)).alias("xx"),
        (F.min(price) < F.max(price)).alias("moved"),
    )
    groups = series.groupBy("cat_id", "dept_id").agg(
        F.sum("n").alias("observations"),
        F.count_if(F.col("n") > 0).alias("series"),
        F.try_divide(F.sum(F.when(F.col("moved"), F.col("xy"))), F.sum(F.when(F.col("moved"), F.col("xx")))).alias("elasticity"),
    )
    order = Window.orderBy(F.asc_nulls_last(F.round("elasticity", 9)), F.asc_nulls_first("cat_id"), F.asc_nulls_first("dept_id"))
    return groups.select(
        F.row_number().over(order).alias("rank"), "cat_id", "dept_id", "observations", "series", "elasticity"
    )


def revenue_bridge_by_department(fact: DataFrame, weeks: int = 52) -> DataFrame:
    """Revenue of the latest ``weeks`` weeks against the ones before, explained per department.

    Price: current units at the price change of series sold in both years. New and lost: the
    revenue change of series sold in one year only. Volume: the rest. ``fact`` is read twice.
    """
    latest = Window.orderBy(F.desc("wm_yr_wk"))
    years = fact.select("wm_yr_wk").distinct().withColumn("_place", F.row_number().over(latest))
    now = F.col("_place") <= weeks
    sold = fact.join(years.where(F.col("_place") <= 2 * weeks), "wm_yr_wk")
    counted = F.col("revenue").isNotNull()

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when & counted, F.col(column))), F.lit(0))

    series = sold.groupBy("cat_id", "dept_id", *SERIES).agg(
        total("units_sold", now).alias("u1"),
        total("units_sold", ~now).alias("u0"),
        total("revenue", now).cast(schemas.REVENUE).alias("r1"),
        total("revenue", ~now).cast(schemas.REVENUE).alias("r0"),
    )
    r1, r0, u1, u0 = (F.col(c).cast("double") for c in ("r1", "r0", "u1", "u0"))
    change = F.col("r1") - F.col("r0")

    def money(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(schemas.REVENUE)

    groups = series.groupBy("cat_id", "dept_id").agg(
        money(F.col("r0")).alias("previous_revenue"),
        money(F.col("r1")).alias("current_revenue"),
        F.coalesce(F.sum(F.when((u1 > 0) & (u0 > 0), r1 - u1 * F.try_divide(r0, u0))), F.lit(0.0)).alias("price_effect"),
        money(F.when((u1 > 0) & (u0 <= 0), change)).alias("new_effect"),
        money(F.when((u1 <= 0) & (u0 > 0), change)).alias("lost_effect"),
    )
    rest = F.col("current_revenue") - F.col("previous_revenue") - F.col("new_effect") - F.col("lost_effect")
    return groups.select(
        "cat_id", "dept_id", "previous_revenue", "current_revenue", "price_effect",
        (rest.cast("double") - F.col("price_effect")).alias("volume_effect"), "new_effect", "lost_effect",
    )


def one_row_per_week(fact: DataFrame) -> DataFrame:
    """Per series and week the fact row with the highest price, then the most units; NULL is lowest."""
    row = F.struct(*(F.col(c) for c in fact.columns))
    rank = F.struct("sell_price", "units_sold", *(c for c in fact.columns if c not in ("sell_price", "units_sold")))
    best = fact.groupBy("item_id", "store_id", "week_start_date").agg(F.max_by(row, rank).alias("_row"))
    return best.select("_row.*")


def promotion_results(features: DataFrame, after_weeks: int = 4) -> DataFrame:
    """What every past promotion brought, and whether sales sagged afterwards.

    ``features`` has one row per series and week. A promotion is a longest run of a series' rows
    with the promotion flag; missing weeks do not end it. Extra units and revenue are measured
    against the trailing means before its first week. ``after_units`` is the mean of the up to
    ``after_weeks`` rows that follow it before the next one.
    """
    series = Window.partitionBy("item_id", "store_id").orderBy("week_start_date")
    promoted = F.col("promo_flag") == 1
    starts = promoted & (F.coalesce(F.lag("promo_flag").over(series), F.lit(0)) != 1)
    rows = features.withColumns({"_place": F.row_number().over(series), "_starts": starts.cast("int")})
    rows = rows.withColumns({
        "_episode": F.sum("_starts").over(series),
        "_since": F.col("_place") - F.max(F.when(promoted, F.col("_place"))).over(series),
    })
    inside = lambda c: F.when(F.col("_since") == 0, F.col(c))
    start = F.min_by(F.struct("week_start_date", "rolling_4w_units_mean", "rolling_4w_price_mean"), "week_start_date")
    found = rows.where(F.col("_since") <= after_weeks).groupBy("item_id", "store_id", "_episode").agg(
        start.alias("_first"),
        F.count_if(F.col("_since") == 0).alias("weeks"),
        F.count(inside("units_sold")).alias("_n"),
        F.sum(inside("units_sold")).cast("bigint").alias("units"),
        F.sum(inside("revenue")).cast("decimal(38,4)").alias("revenue"),
        F.avg(F.when(F.col("_since") > 0, F.col("units_sold"))).alias("after_units"),
    )
    usual, price = F.col("_first.rolling_4w_units_mean"), F.col("_first.rolling_4w_price_mean")
    known = lambda value: F.when(F.col("_n") > 0, F.round(value, 6))
    return found.select(
        "item_id",
        "store_id",
        F.col("_first.week_start_date").alias("first_week_start_date"),
        "weeks",
        "units",
        "revenue",
        usual.alias("baseline_units"),
        price.alias("base_price"),
        known(F.col("units") - F.col("_n") * usual).alias("extra_units"),
        known(F.col("revenue").cast("double") - F.col("_n") * usual * price).alias("extra_revenue"),
        "after_units",
    )
