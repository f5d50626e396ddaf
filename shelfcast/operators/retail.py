"""Store-sales building blocks: daily unpivot, weekly fact and weekly features.

Plan shape at scale: the wide file is narrowed to an array right after the scan and
exploded, the day calendar is broadcast (its size is checked), units are partially
aggregated to weeks before the only shuffle of the daily rows, prices join the much
smaller weekly rows, and every feature window shares one shuffle and sort by series.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions import pricing
from shelfcast.operators.common import ROWS_PER_TASK, broadcast_if_small, split_by_key, tasks_for
from shelfcast.sources.tables import day_columns

GROUP_KEYS = ["item_id", "dept_id", "cat_id", "store_id", "state_id", "wm_yr_wk"]
SERIES_KEYS = ["item_id", "store_id"]
PRICE_KEYS = ["store_id", "item_id", "wm_yr_wk"]
# Order of a series' weekly rows: by week start, then by the remaining fact columns, so
# rows sharing a week start (repeated or corrected prices, NULL-key variants of a group)
# always come in the same order.
SERIES_ORDER = [
    "week_start_date",
    "sell_price",
    "units_sold",
    "dept_id",
    "cat_id",
    "state_id",
    "wm_yr_wk",
    *schemas.EVENT_COLUMNS,
    "snap_flag",
]


def series_order(descending: bool = False) -> list:
    """Sort expressions of :data:`SERIES_ORDER`; descending is its exact reverse."""
    if descending:
        return [F.desc_nulls_last(c) for c in SERIES_ORDER]
    return [F.asc_nulls_first(c) for c in SERIES_ORDER]


def daily_sales(wide: DataFrame, spread: bool = True) -> DataFrame:
    """One row per wide row and day column: the six ids, ``d`` and ``units_sold``.

    Day columns are found by their ``d_<n>`` names. NULL and zero cells stay, and repeated
    wide rows give repeated daily rows. The day values are packed into one array and
    exploded with their position, which is much cheaper than a generic unpivot over
    hundreds of columns; the day name is looked up by that position. With ``spread`` off, the
    rows stay in the partitions they come in.
    """
    days = day_columns(wide.columns)
    if not days:
        raise ValueError("the wide sales table has no d_<n> day columns")
    ids = schemas.SERIES_ID_COLUMNS
    names = F.array(*[F.lit(c) for c in days])
    packed = wide.select(*ids, F.array(*[F.col(c) for c in days]).alias("_units"))
    packed = spread_if_few_partitions(packed) if spread else packed
    exploded = packed.select(*ids, F.posexplode("_units").alias("pos", "units_sold"))
    return exploded.select(
        *ids,
        F.element_at(names, F.col("pos") + 1).alias("d"),
        F.col("units_sold").cast("bigint").alias("units_sold"),
    )


def merge_deliveries(wide: DataFrame) -> DataFrame:
    """One wide row per ``id``: the largest non-NULL value of every other column.

    Deliveries carry no time, so the larger value stands, text in byte order. Merging a delivery
    again, in any order or split, changes nothing. Series delivered once stay in place; one
    delivered very often is reduced in every task before the shuffle.
    """
    others = [c for c in wide.columns if c != "id"]
    repeated = wide.groupBy("id").count().where("count > 1")
    again, once = split_by_key(wide, repeated, "id")
    return once.select("id", *others).unionByName(again.groupBy("id").agg(*(F.max(F.col(c)).alias(c) for c in others)))


def suspected_stockouts(merged: DataFrame, calendar: DataFrame, usual_days: int = 28, least_lost: int = 10) -> DataFrame:
    """Stretches of days without a sale that the days before them make unlikely.

    ``merged`` has one wide row per series. A stretch is a longest run of consecutive days with 0
    units; a NULL day ends it. Its usual units are the mean of the known units in the
    ``usual_days`` days right before it, and stretches that lost at least ``least_lost`` units by
    that measure are returned. The test multiplies whole numbers, so it is exact.
    """
    days = day_columns(merged.columns)
    number = F.regexp_extract("d", r"(\d+)$", 1).cast("int")
    # Dealt out by series as wide rows, so the daily rows need no shuffle of their own.
    dealt = merged.repartition(tasks_for(merged, ROWS_PER_TASK // len(days)), "id")
    day = daily_sales(dealt, spread=False).withColumn("day", number)
    by_day = Window.partitionBy("id").orderBy("day")
    before = by_day.rangeBetween(-usual_days, -1)
    zero = F.col("units_sold").eqNullSafe(0)
    # Within a run of zeros the day and the number of zeros so far grow alike.
    run = F.col("day") - F.count_if(zero).over(by_day)
    marked = day.select(
        "id", "item_id", "store_id", "d", "day", zero.alias("zero"), run.alias("run"),
        F.sum("units_sold").over(before).alias("known_units"), F.count("units_sold").over(before).alias("known_days"),
    )
    first = F.min(F.struct("day", "d", "known_units", "known_days"))
    runs = marked.where("zero").groupBy("id", "item_id", "store_id", "run").agg(first.alias("first"), F.max("day").alias("last"), F.count(F.lit(1)).alias("days"))
    units, known = F.col("first.known_units"), F.col("first.known_days")
    dates = calendar.groupBy("d").agg(F.min("date").alias("first_date"))
    found = runs.where((known > 0) & (units * F.col("days") >= least_lost * known)).withColumn("d", F.col("first.d"))
    return found.join(broadcast_if_small(dates), "d", "left").select(
        "id",
        "item_id",
        "store_id",
        F.col("d").alias("first_d"),
        "first_date",
        "days",
        (units / known).alias("usual_units"),
        (units * F.col("days") / known).alias("lost_units"),
        (F.col("last") == max(int(c.rpartition("_")[2]) for c in days)).cast("int").alias("ongoing"),
    )


def spread_if_few_partitions(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer partitions than cores.

    Each wide row explodes into hundreds of daily rows, so a wide file read as one or
    two splits (a single Parquet row group) would leave most cores idle. Only the packed
    rows, one array per series, are redistributed; a large input already arrives in many
    splits and is left as it is.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's own splits.
        return df
    if current < target:
        return df.repartition(target)
    return df


def _calendar_days(calendar: DataFrame) -> DataFrame:
    cols = ["d", "date", "wm_yr_wk", *schemas.EVENT_COLUMNS, "snap_CA", "snap_TX", "snap_WI"]
    return broadcast_if_small(calendar.select(*cols))


def daily_sales_enriched(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily rows with their date, week, events and the state's food-benefit flag.

    Days without a calendar row drop; repeats stay.
    """
    joined = daily.join(_calendar_days(calendar), "d", "inner")
    return joined.select(
        *schemas.SERIES_ID_COLUMNS,
        "d",
        "date",
        "wm_yr_wk",
        "units_sold",
        *schemas.EVENT_COLUMNS,
        pricing.snap_flag(F.col("state_id")).cast("int").alias("snap_flag"),
    )


def _week_calendar(calendar: DataFrame, events: str) -> DataFrame:
    """Per week and set of present weekdays: first date, events and food-benefit maxima.

    A series week's date, events and flags depend only on which calendar days of the week
    it has rows for. That set is a 7-bit mask, so this table has at most 127 rows per week
    and is built from the calendar alone, whatever the size of the sales data.
    """
    days = calendar.select(
        "wm_yr_wk",
        "date",
        F.expr("shiftleft(1, wday - 1)").alias("bit"),
        *schemas.EVENT_COLUMNS,
        "snap_CA",
        "snap_TX",
        "snap_WI",
    )
    masks = days.select("wm_yr_wk").distinct().select(
        "wm_yr_wk", F.explode(F.sequence(F.lit(1), F.lit(127))).alias("day_mask")
    )
    member = masks.join(days, "wm_yr_wk").where((F.col("day_mask").bitwiseAND(F.col("bit"))) != 0)
    if events == "first":
        event_aggs = [
            F.min_by(F.col(e), F.when(F.col(e).isNotNull(), F.col("date"))).alias(e)
            for e in schemas.EVENT_COLUMNS
        ]
    else:
        event_aggs = [F.max(e).alias(e) for e in schemas.EVENT_COLUMNS]
    return member.groupBy("wm_yr_wk", "day_mask").agg(
        F.min("date").alias("week_start_date"),
        *event_aggs,
        F.max("snap_CA").alias("snap_CA"),
        F.max("snap_TX").alias("snap_TX"),
        F.max("snap_WI").alias("snap_WI"),
    )


def _day_map(calendar: DataFrame) -> DataFrame:
    return broadcast_if_small(
        calendar.select("d", "wm_yr_wk", F.expr("shiftleft(1, wday - 1)").alias("bit"))
    )


def weekly_unit_partials(daily: DataFrame, calendar: DataFrame, drop_null_keys: bool = False) -> DataFrame:
    """Per series week: the sum of non-NULL units (NULL if none) and the weekday bitmask.

    Both measures merge by plain aggregation (``sum`` and ``bit_or``), so partials of
    separate batches of daily rows combine into the same result as one pass over all of
    them. Days without a calendar row drop; ``drop_null_keys`` drops rows with a NULL key.
    """
    days = daily.join(_day_map(calendar), "d", "inner")
    if drop_null_keys:
        keys_present = None
        for k in GROUP_KEYS[:-1]:
            c = F.col(k).isNotNull()
            keys_present = c if keys_present is None else keys_present & c
        days = days.where(keys_present)
    return days.groupBy(*GROUP_KEYS).agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"), F.bit_or("bit").alias("day_mask")
    )


def merge_unit_partials(partials: DataFrame) -> DataFrame:
    """Combine weekly unit partials of several batches into one row per series week."""
    return partials.groupBy(*GROUP_KEYS).agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"), F.bit_or("day_mask").alias("day_mask")
    )


def finish_weeks(partials: DataFrame, calendar: DataFrame, events: str = "max") -> DataFrame:
    """Series weeks with date, events and food-benefit flag from the per-week calendar."""
    weeks = partials.join(
        broadcast_if_small(_week_calendar(calendar, events)), ["wm_yr_wk", "day_mask"], "inner"
    )
    units = F.col("units_sold")
    if events == "first":
        units = F.coalesce(units, F.lit(0)).cast("bigint")
    return weeks.select(
        *GROUP_KEYS,
        "week_start_date",
        units.alias("units_sold"),
        *schemas.EVENT_COLUMNS,
        pricing.snap_flag(F.col("state_id")).cast("int").alias("snap_flag"),
    )


def weekly_units(daily: DataFrame, calendar: DataFrame, events: str = "max") -> DataFrame:
    """Roll daily rows up to series weeks, before prices.

    ``events="max"``: NULL keys form groups, units are the sum of non-NULL cells (NULL if
    none), and each event column takes its largest value on its own.
    ``events="first"``: rows with any NULL key drop, NULL cells count as 0, and each event
    column takes its non-NULL value from the earliest day of the week that has one.

    Days without a calendar row drop. The daily rows are reduced with a hash aggregate of
    the unit sum and a bitmask of the weekdays present; dates, events and the state's
    food-benefit flag then come from the small per-week calendar table keyed by that mask.
    """
    if events not in ("max", "first"):
        raise ValueError("events must be 'max' or 'first'")
    partials = weekly_unit_partials(daily, calendar, drop_null_keys=events == "first")
    return finish_weeks(partials, calendar, events)


def attach_prices(weeks: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join weekly rows to every price row of the same store, item and week.

    Repeated price rows repeat the week; an unpriced week keeps a NULL price and revenue. Prices
    are merged, never broadcast: a few MB of their compressed files hold millions of rows.
    """
    p = prices.select(*PRICE_KEYS, F.col("sell_price").cast(schemas.PRICE).alias("sell_price"))
    joined = weeks.join(p.hint("merge"), PRICE_KEYS, "left")
    return joined.select(
        *GROUP_KEYS[:-1],
        "wm_yr_wk",
        "week_start_date",
        "units_sold",
        "sell_price",
        pricing.revenue(F.col("units_sold"), F.col("sell_price")).alias("revenue"),
        *schemas.EVENT_COLUMNS,
        "snap_flag",
    )


def weekly_fact(
    daily: DataFrame, calendar: DataFrame, prices: DataFrame, events: str = "max"
) -> DataFrame:
    """The weekly fact: series weeks with events, food-benefit flag, price and revenue.

    ``events="max"`` is the default (warehouse) definition; ``events="first"`` is the
    in-memory variant, see :func:`weekly_units`.
    """
    return attach_prices(weekly_units(daily, calendar, events), prices)


def _series_windows(fact: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Window columns of the feature build; all windows share one shuffle and sort."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy(*series_order())
    prev4 = w.rowsBetween(-4, -1)
    whole = Window.partitionBy(*SERIES_KEYS)
    return fact.select(
        *schemas.WEEKLY_FACT_COLUMNS,
        *carried,
        F.lag("units_sold", 1).over(w).alias("lag_1_units"),
        F.lag("units_sold", 2).over(w).alias("lag_2_units"),
        F.lag("units_sold", 4).over(w).alias("lag_4_units"),
        F.avg("units_sold").over(prev4).alias("rolling_4w_units_mean"),
        F.stddev_pop("units_sold").over(prev4).alias("rolling_4w_units_std"),
        F.lag("sell_price", 1).over(w).alias("lag_1_price"),
        F.sum("sell_price").over(prev4).alias("price_sum_4w"),
        F.count("sell_price").over(prev4).alias("price_count_4w"),
        F.min("sell_price").over(whole).alias("historical_min_price"),
        F.max("sell_price").over(whole).alias("historical_max_price"),
    )


def weekly_features(fact: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Demand and price features for every weekly fact row after a series' first.

    Offsets count rows of the series ordered by ``week_start_date`` (ties broken by the
    other fact columns, see :data:`SERIES_ORDER`), not calendar weeks, and trailing
    frames are the up to four rows before the current one. The trailing base price is
    kept as its exact decimal sum and count. Historical price bounds span the whole
    series, later weeks included, so they are reporting columns, never model inputs.

    A series has one row per week and price row, so its windows are bounded by the calendar.
    The ``carried`` columns of the fact are kept, after all others.
    """
    price = F.col("sell_price")
    base = F.col("rolling_4w_price_mean")
    with_base = _series_windows(fact, carried).withColumn(
        "rolling_4w_price_mean",
        F.try_divide(F.col("price_sum_4w").cast("double"), F.col("price_count_4w").cast("double")),
    )
    flag = pricing.promo_flag(price, F.col("price_sum_4w"), F.col("price_count_4w"))
    out = with_base.select(
        *schemas.WEEKLY_FACT_COLUMNS,
        "lag_1_units",
        "lag_2_units",
        "lag_4_units",
        "rolling_4w_units_mean",
        "rolling_4w_units_std",
        "lag_1_price",
        F.col("price_sum_4w").cast(schemas.PRICE_SUM).alias("price_sum_4w"),
        "price_count_4w",
        "rolling_4w_price_mean",
        "historical_min_price",
        "historical_max_price",
        pricing.change_ratio(price, F.col("lag_1_price")).alias("price_change_pct_1w"),
        pricing.change_ratio(price, base).alias("price_vs_rolling_4w_pct"),
        flag.alias("promo_flag"),
        pricing.discount_pct(price, base, flag).alias("discount_pct"),
        *carried,
    )
    return out.where(F.col("lag_1_units").isNotNull())


def next_week_rows(fact: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """The feature row that each series would have in the week after its last one.

    The last four rows of a series and a new row without units go through the feature build, so
    every lag and trailing value is what :func:`weekly_features` gives once that week has come.
    The new row has the week's shelf price (the highest, if the file holds several), or else the
    latest price, and the food-benefit flag of the week's days. Series in the calendar's last
    week, and those whose last week has no units, are left out. Adds ``last_week_start_date``.
    """
    newest = Window.partitionBy(*SERIES_KEYS).orderBy(*series_order(descending=True))
    recent = fact.withColumn("_age", F.row_number().over(newest)).where(F.col("_age") <= 4)
    weeks = _week_calendar(calendar, "max").where("day_mask = 127")
    # One row per calendar week, so one ordered task is enough.
    ahead = weeks.select(
        F.lag("wm_yr_wk").over(Window.orderBy("wm_yr_wk")).alias("_week"),
        F.col("wm_yr_wk").alias("_next"),
        F.col("week_start_date").alias("_start"),
        "snap_CA",
        "snap_TX",
        "snap_WI",
    )
    known = prices.select(*PRICE_KEYS, F.col("sell_price").cast(schemas.PRICE).alias("_price")).groupBy(*PRICE_KEYS).agg(F.max("_price").alias("_price"))
    last = recent.where("_age = 1").join(broadcast_if_small(ahead), F.col("wm_yr_wk") == F.col("_week"))
    new = last.drop("wm_yr_wk").withColumnRenamed("_next", "wm_yr_wk").join(known.hint("merge"), PRICE_KEYS, "left")
    made = {
        "week_start_date": F.col("_start"),
        "units_sold": F.lit(None).cast("bigint"),
        "sell_price": F.coalesce("_price", "sell_price"),
        "revenue": F.lit(None).cast(schemas.REVENUE),
        "snap_flag": pricing.snap_flag(F.col("state_id")).cast("int"),
        **{c: F.lit(None).cast("string") for c in schemas.EVENT_COLUMNS},
    }
    new = new.select(*(made.get(c, F.col(c)).alias(c) for c in schemas.WEEKLY_FACT_COLUMNS), F.col("week_start_date").alias("last_week_start_date"))
    both = new.unionByName(recent.select(*schemas.WEEKLY_FACT_COLUMNS), allowMissingColumns=True)
    return weekly_features(both, carried=("last_week_start_date",)).where("last_week_start_date is not null")


def weekly_fact_variant_diff(partials: DataFrame, calendar: DataFrame) -> DataFrame:
    """Series weeks where the two weekly fact definitions disagree, from their common partials.

    The first-event variant lacks weeks with a NULL key, counts NULL units as 0, and takes the
    week's first events instead of the largest. Both come from the same row per series week, so
    they are compared in place: the calendar tells for every week and set of days whether the
    events differ. Price columns are ignored.
    """
    week = ["wm_yr_wk", "day_mask"]
    first = _week_calendar(calendar, "first").select(*week, *(F.col(e).alias(f"first_{e}") for e in schemas.EVENT_COLUMNS))
    same = reduce(and_, (F.col(e).eqNullSafe(F.col(f"first_{e}")) for e in schemas.EVENT_COLUMNS))
    events = _week_calendar(calendar, "max").join(first, week).select(*week, (~same).alias("_events"))
    in_both = reduce(and_, (F.col(k).isNotNull() for k in GROUP_KEYS))
    out = partials.join(broadcast_if_small(events), week).select(
        *GROUP_KEYS,
        F.when(in_both, F.lit("both")).otherwise(F.lit("max_only")).alias("present_in"),
        (in_both & F.col("units_sold").isNull()).cast("int").alias("units_differ"),
        (in_both & F.col("_events")).cast("int").alias("events_differ"),
    )
    return out.where("present_in != 'both' or units_differ = 1 or events_differ = 1")
