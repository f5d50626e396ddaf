"""Next-week forecasts and best prices, with a fixed linear scorer in place of the trained model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfcast.operators import retail
from shelfcast.plans import inputs
from shelfcast.sources.tables import read_table

FEATURES = ["sell_price", "snap_flag", "lag_1_units", "lag_2_units", "lag_4_units", "rolling_4w_units_mean",
            "rolling_4w_units_std", "lag_1_price", "rolling_4w_price_mean", "promo_flag", "discount_pct", "price_vs_rolling_4w_pct"]


def test_next_week_rows_are_what_the_feature_build_gives_later(spark, small_dir):
    """The last week is cut off and forecast again from the weeks before it."""
    fact = inputs.fact(spark, small_dir).dropDuplicates(["item_id", "store_id", "wm_yr_wk"])
    calendar, prices = read_table(spark, small_dir, "retail_calendar"), read_table(spark, small_dir, "sell_prices")
    last = fact.agg(F.max("wm_yr_wk")).first()[0]
    made = retail.next_week_rows(fact.where(F.col("wm_yr_wk") < last), calendar, prices).where(F.col("wm_yr_wk") == last)
    priced = prices.where(f"wm_yr_wk = {last} and sell_price is not null").groupBy("item_id", "store_id").agg(F.max("sell_price").alias("sell_price"))
    known = fact.drop("sell_price").join(priced, ["item_id", "store_id"]).select(*fact.columns)
    later = retail.weekly_features(fact.where(F.col("wm_yr_wk") < last).union(known.where(F.col("wm_yr_wk") == last)))
    later = later.where(F.col("wm_yr_wk") == last).join(priced, ["item_id", "store_id"], "left_semi")
    made = made.join(priced, ["item_id", "store_id"], "left_semi")
    # The last sales week is partial, so its flag may miss days that the calendar knows.
    columns = ["item_id", "store_id", *(c for c in FEATURES if c != "snap_flag")]
    want, got = (sorted(map(tuple, df.select(*columns).collect())) for df in (later, made))
    assert len(want) > 10 and [r[:2] for r in want] == [r[:2] for r in got]
    for a, b in zip(want, got, strict=True):
        assert [None if x is None else float(x) for x in a[2:]] == pytest.approx([None if x is None else float(x) for x in b[2:]])


def test_next_week_prices_are_merged_not_broadcast(spark, small_dir):
    """A price file of a few MB holds millions of rows, too many to send to every task."""
    calendar, prices = read_table(spark, small_dir, "retail_calendar"), read_table(spark, small_dir, "sell_prices")
    rows = retail.next_week_rows(inputs.fact(spark, small_dir), calendar, prices)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "store_id" in line]


def test_requested_series_are_filtered_before_their_days_are_unpivoted(spark, small_dir):
    series = spark.createDataFrame([("x", "y")], "item_id string, store_id string")
    plan = inputs.fact(spark, small_dir, series=series)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("LeftSemi")
