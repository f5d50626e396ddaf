"""Merged deliveries, stockouts and promotions against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fixtures import flat_price_fact
from shelfcast.operators import reports, retail
from shelfcast.sources.tables import read_table
from shelfcast.sources.warehouse import Warehouse

WIDE = "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string, "


def test_deliveries_merge_by_key(spark, scratch):
    first = [("A", "a", None, "c", "s", "CA", 1, None, 5), ("A", "a", "D", "c", "s", "CA", 2, None, 4), ("B", "b", "D", "c", "s", "TX", 0, 0, 0)]
    later = [("A", "a", "D", "c", "s", "CA", 1, 7, None), ("a", "a", "D", "c", "s", "CA", 1, 1, 1)]
    days = ", ".join(f"d_{i} bigint" for i in (1, 2, 3))
    warehouse = Warehouse(f"{scratch}/wh")
    rows = lambda: sorted(map(tuple, warehouse.read(spark, "sales").collect()))
    one, two = spark.createDataFrame(first, WIDE + days), spark.createDataFrame(later, WIDE + days)
    for delivery in (one, one.limit(2), two):
        warehouse.merge(delivery, "sales", retail.merge_deliveries)
    want = [("A", "a", "D", "c", "s", "CA", 2, 7, 5), ("B", "b", "D", "c", "s", "TX", 0, 0, 0), ("a", "a", "D", "c", "s", "CA", 1, 1, 1)]
    assert rows() == want
    warehouse.merge(two, "sales", retail.merge_deliveries)
    warehouse.merge(one, "sales", retail.merge_deliveries)
    assert rows() == want
    # A delivery with a new day gives every series that day.
    warehouse.merge(one.limit(1).withColumn("d_4", F.lit(3)), "sales", retail.merge_deliveries)
    assert retail.daily_sales(warehouse.read(spark, "sales")).count() == 3 * 4


def test_stockouts_match_a_plain_loop(spark, small_dir):
    merged = retail.merge_deliveries(read_table(spark, small_dir, "unit_sales_wide"))
    calendar = read_table(spark, small_dir, "retail_calendar")
    dates = {r.d: r.date for r in calendar.collect()}
    days, want = [c for c in merged.columns if c.startswith("d_")], {}
    for row in merged.collect():
        units, start = [row[d] for d in days], None
        for i in range(len(units) + 1):
            if i < len(units) and units[i] == 0:
                start = i if start is None else start
            elif start is not None:
                known = [u for u in units[max(0, start - 28) : start] if u is not None]
                if known and sum(known) * (i - start) >= 10 * len(known):
                    usual = sum(known) / len(known)
                    want[row.id, days[start]] = (row.item_id, row.store_id, dates.get(days[start]), i - start, usual, int(i == len(units)))
                start = None
    found = {(r.id, r.first_d): r for r in retail.suspected_stockouts(merged, calendar).collect()}
    assert want and found.keys() == want.keys()
    for key, r in found.items():
        assert (r.item_id, r.store_id, r.first_date, r.days, r.usual_units, r.ongoing) == want[key]
        assert math.isclose(r.lost_units, r.usual_units * r.days)


def test_promotions(spark):
    """Weeks 3 and 4 are cheaper than before, and so is week 8."""
    fact = flat_price_fact(spark, ["2.00", "2.00", "1.00", "1.00", "2.00", "2.00", "2.00", "1.00", "2.00"])
    again = fact.where("wm_yr_wk = 3").withColumns({"sell_price": F.lit("0.50").cast("decimal(18,4)"), "units_sold": F.lit(99).cast("bigint")})
    fact = fact.withColumn("units_sold", F.expr("case wm_yr_wk when 3 then 9 when 6 then null else 5 end").cast("bigint")).union(again)
    fact = fact.withColumn("revenue", (F.col("units_sold") * F.col("sell_price")).cast("decimal(38,4)"))
    features = retail.weekly_features(reports.one_row_per_week(fact))
    first, second = reports.promotion_results(features).orderBy("first_week_start_date").collect()
    assert (first.first_week_start_date, first.weeks, first.units, float(first.revenue)) == (dt.date(2020, 1, 18), 2, 14, 14.0)
    assert (first.baseline_units, first.base_price, first.extra_units, first.extra_revenue) == (5.0, 2.0, 4.0, -6.0)
    # Week 6 has no units and week 7, which follows it, has no lag and so no row.
    assert first.after_units == 5.0
    assert (second.weeks, second.units, second.after_units) == (1, 5, 5.0)
    assert second.base_price == pytest.approx(1.75)
