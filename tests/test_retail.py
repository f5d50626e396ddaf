"""Daily-to-weekly roll-up, weekly features, KPI and promotion reports on hand-sized data."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fixtures import flat_price_fact, one_price, three_day_calendar, three_store_wide, two_item_fact
from shelfcast.operators import modeling, reports, retail


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_unpivot_keeps_every_cell(spark):
    daily = retail.daily_sales(three_store_wide(spark))
    assert daily.count() == 12
    assert daily.where(F.col("units_sold").isNull()).count() == 4
    assert set(r["d"] for r in daily.select("d").distinct().collect()) == {"d_1", "d_2", "d_3", "d_4"}


def test_weekly_fact_largest_event(spark):
    daily = retail.daily_sales(three_store_wide(spark))
    fact = retail.weekly_fact(daily, three_day_calendar(spark), one_price(spark), "max")
    rows = _by(fact.collect(), "store_id")
    assert rows["CA_1"]["units_sold"] == 6
    assert float(rows["CA_1"]["revenue"]) == 12.0
    assert rows["CA_1"]["snap_flag"] == 1
    assert rows["TX_1"]["units_sold"] is None and rows["TX_1"]["revenue"] is None
    assert rows["TX_1"]["snap_flag"] == 0
    assert rows["NY_1"]["units_sold"] == 4 and rows["NY_1"]["revenue"] is None
    assert rows["NY_1"]["snap_flag"] == 1  # states other than CA and TX read the WI flag
    for r in rows.values():
        assert (r["event_name_1"], r["event_type_1"]) == ("Zulu", "Sporting")
        assert str(r["week_start_date"]) == "2020-01-04"


def test_weekly_fact_first_event(spark):
    daily = retail.daily_sales(three_store_wide(spark))
    fact = retail.weekly_fact(daily, three_day_calendar(spark), one_price(spark), "first")
    rows = _by(fact.collect(), "store_id")
    assert rows["TX_1"]["units_sold"] == 0
    assert rows["CA_1"]["units_sold"] == 6
    for r in rows.values():
        assert (r["event_name_1"], r["event_type_1"]) == ("Alpha", "Sporting")


def test_first_event_drops_null_keys(spark):
    wide = three_store_wide(spark).withColumn(
        "dept_id", F.when(F.col("store_id") == "NY_1", F.lit(None)).otherwise(F.col("dept_id"))
    )
    daily = retail.daily_sales(wide)
    first = retail.weekly_fact(daily, three_day_calendar(spark), one_price(spark), "first")
    largest = retail.weekly_fact(daily, three_day_calendar(spark), one_price(spark), "max")
    assert first.count() == 2 and largest.count() == 3
    calendar = three_day_calendar(spark)
    diff = retail.weekly_fact_variant_diff(retail.weekly_unit_partials(daily, calendar), calendar).collect()
    present = sorted((r["store_id"], r["present_in"]) for r in diff)
    assert ("NY_1", "max_only") in present
    both = [r for r in diff if r["present_in"] == "both"]
    assert all(r["events_differ"] == 1 for r in both)


EXPECTED_FEATURES = {
    # week: lags 1, 2, 4, units mean, units std, lag price, price mean, change, vs mean, promo, discount
    2: (10, None, None, 10, 0, 2.00, 2, 0, 0, 0, 0),
    3: (20, 10, None, 15, 5, 2.00, 2, -0.05, -0.05, 1, 0.05),
    5: (30, 20, None, 20, 8.164966, 1.90, 1.966667, None, None, 0, 0),
    6: (0, 30, 10, 15, 11.180340, None, 1.966667, 0, -0.033898, 1, 0.033898),
    7: (40, 0, 20, 22.5, 14.790199, 1.90, 1.933333, 0.157895, 0.137931, 0, 0),
}
FEATURE_COLS = [
    "lag_1_units", "lag_2_units", "lag_4_units", "rolling_4w_units_mean", "rolling_4w_units_std",
    "lag_1_price", "rolling_4w_price_mean", "price_change_pct_1w", "price_vs_rolling_4w_pct",
    "promo_flag", "discount_pct",
]


def test_weekly_features_values(spark):
    feats = retail.weekly_features(two_item_fact(spark))
    rows = feats.collect()
    assert {(r["item_id"], r["wm_yr_wk"]) for r in rows} == {("A", w) for w in EXPECTED_FEATURES}
    for r in rows:
        for col, want in zip(FEATURE_COLS, EXPECTED_FEATURES[r["wm_yr_wk"]]):
            got = r[col]
            if want is None:
                assert got is None, (r["wm_yr_wk"], col, got)
            else:
                assert got is not None and math.isclose(float(got), want, abs_tol=1e-6), (r["wm_yr_wk"], col, got)
        assert float(r["historical_min_price"]) == 1.90 and float(r["historical_max_price"]) == 2.20


def test_flat_prices_are_never_a_promotion(spark):
    feats = retail.weekly_features(flat_price_fact(spark, ["0.10"] * 6))
    assert feats.where(F.col("promo_flag") == 1).count() == 0


def test_five_percent_drop_counts_exactly(spark):
    feats = retail.weekly_features(flat_price_fact(spark, ["3.00", "3.00", "3.00", "2.85"]))
    top = reports.promo_diagnostics(feats, 25, "threshold").first()
    assert top["promo_weeks"] == 1


def test_kpi_definitions(spark):
    fact = two_item_fact(spark)
    row = reports.kpi_summary(fact, "row").first()
    assert float(row["total_revenue"]) == 309 and row["total_units"] == 156
    assert math.isclose(row["avg_weekly_revenue"], 51.5) and math.isclose(row["avg_weekly_units"], 22.285714, abs_tol=1e-6)
    assert (row["unique_items"], row["unique_stores"]) == (2, 1)
    week = reports.kpi_summary(fact, "week").first()
    assert math.isclose(week["avg_weekly_revenue"], 61.8) and math.isclose(week["avg_weekly_units"], 26)


def test_kpis_on_empty_fact(spark):
    empty = two_item_fact(spark).limit(0)
    row = reports.kpi_summary(empty, "row").first()
    assert row["total_revenue"] is None and row["avg_weekly_units"] is None and row["unique_items"] == 0
    week = reports.kpi_summary(empty, "week").first()
    assert float(week["total_revenue"]) == 0 and week["avg_weekly_revenue"] == 0 and week["total_units"] == 0


@pytest.mark.parametrize(
    "rule, promo_weeks, depth", [("flag", 2, 0.016780), ("threshold", 1, 0.013508)]
)
def test_promo_rules(spark, rule, promo_weeks, depth):
    feats = retail.weekly_features(two_item_fact(spark))
    rows = reports.promo_diagnostics(feats, 25, rule).collect()
    assert len(rows) == 1
    a = rows[0]
    assert (a["rank"], a["item_id"], a["total_weeks"], a["promo_weeks"]) == (1, "A", 5, promo_weeks)
    assert math.isclose(a["avg_discount_pct"], depth, abs_tol=1e-6)
    assert math.isclose(a["avg_units"], 28) and math.isclose(a["avg_revenue"], 70.75)


def test_time_split_and_naive_baseline(spark):
    feats = retail.weekly_features(two_item_fact(spark))
    split = modeling.time_split(feats)
    labels = {r["wm_yr_wk"]: r["split"] for r in split.select("wm_yr_wk", "split").distinct().collect()}
    assert labels == {2: "train", 3: "train", 5: "train", 6: "train", 7: "test"}
    cutoff = modeling.train_cutoff_week(feats).first()
    assert (cutoff["total_weeks"], cutoff["train_weeks"], cutoff["max_train_week"]) == (5, 4, 6)
    naive = modeling.naive_baseline_metrics(split).first()
    assert (naive["test_rows"], naive["mae"], naive["rmse"]) == (1, 10.0, 10.0)


def test_single_week_gives_no_split(spark):
    feats = retail.weekly_features(two_item_fact(spark, last_week=2))
    assert modeling.train_cutoff_week(feats).first()["max_train_week"] is None
    assert modeling.time_split(feats).count() == 0


def test_price_step_changes(spark):
    # Made-up prices: a temporary cut (2.00 -> 1.60 -> 2.00) and a regular step to 2.40.
    feats = retail.weekly_features(flat_price_fact(spark, ["2.00", "2.00", "2.00", "2.00", "1.60", "2.00", "2.00", "2.40", "2.40"]))
    rows = reports.price_step_changes(feats).collect()
    assert [(r["wm_yr_wk"], float(r["old_price"]), float(r["new_price"])) for r in rows] == [(8, 2.0, 2.4)]
    assert math.isclose(rows[0]["change_pct"], 0.2)


def _steps(spark, prices):
    rows = reports.price_step_changes(flat_price_fact(spark, prices)).orderBy("wm_yr_wk").collect()
    return [(r["wm_yr_wk"], float(r["old_price"]), float(r["new_price"])) for r in rows]


def test_a_lasting_cut_is_a_regular_price_change(spark):
    assert _steps(spark, ["2.00"] * 3 + ["1.50"] * 8) == [(4, 2.0, 1.5)]
    assert _steps(spark, ["2.00"] * 3 + ["1.50"] * 6 + ["2.00"] * 3) == []
    assert _steps(spark, ["2.00"] * 3 + ["1.50"]) == []


def test_elasticity_ignores_price_levels_between_series(spark):
    # Made-up weeks: units fall with the square of the price in both series.
    base = flat_price_fact(spark, ["1.00", "2.00", "4.00"])
    one = base.withColumn("units_sold", (64 / F.col("sell_price") ** 2).cast("bigint"))
    other = one.withColumn("item_id", F.lit("other")).withColumn("sell_price", (F.col("sell_price") * 10).cast("decimal(18,4)"))
    row = reports.price_elasticity_by_category(one.unionByName(other)).first()
    assert (row["rank"], row["observations"], row["series"]) == (1, 6, 2)
    assert math.isclose(row["elasticity"], -2)
    assert reports.price_elasticity_by_category(flat_price_fact(spark, ["1.00"] * 3)).first()["elasticity"] is None


def test_revenue_bridge_adds_up(spark):
    # Made-up weeks with two weeks a year: one series in both years, one only in the second.
    fact = flat_price_fact(spark, ["1.00", "1.00", "2.00", "2.00"])
    new = fact.where("wm_yr_wk >= 3").withColumn("item_id", F.lit("new"))
    fact = fact.unionByName(new).withColumn("units_sold", F.lit(10).cast("bigint"))
    fact = fact.withColumn("revenue", (F.col("units_sold") * F.col("sell_price")).cast("decimal(38,4)"))
    row = reports.revenue_bridge_by_department(fact, weeks=2).first()
    names = ["previous_revenue", "current_revenue", "price_effect", "volume_effect", "new_effect", "lost_effect"]
    assert [float(row[n]) for n in names] == [20, 80, 20, 0, 40, 0]


def test_prices_are_merged_and_not_sent_to_every_task(spark):
    weeks = retail.weekly_units(retail.daily_sales(three_store_wide(spark)), three_day_calendar(spark))
    plan = retail.attach_prices(weeks, one_price(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [store_id" in plan
