"""Approximate counts, quantiles and heavy hitters against brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shelfcast.operators import approx
from shelfcast.plans import inputs, retail_jobs


def test_distinct_counts_within_five_percent(spark, small_dir):
    est = retail_jobs.approx_distinct_counts(spark, small_dir).first()
    wide = spark.read.parquet(f"{small_dir}/unit_sales_wide.parquet")
    lines = spark.read.parquet(f"{small_dir}/order_lines_prior.parquet")
    orders = spark.read.parquet(f"{small_dir}/basket_orders.parquet")
    exact = {
        "items": wide.select("item_id").distinct().count(),
        "stores": wide.select("store_id").distinct().count(),
        "series": wide.select("id").distinct().count(),
        "products": lines.select("product_id").distinct().count(),
        "users": orders.select("user_id").distinct().count(),
        "ordered_orders": lines.select("order_id").distinct().count(),
    }
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v, (k, est[k], v)


def test_quantile_positions(spark, small_dir):
    fact = inputs.fact(spark, small_dir)
    got = {(r["item_id"], r["store_id"]): r for r in approx.approx_weekly_units_quantiles(fact).collect()}
    values = {}
    for r in fact.where(F.col("units_sold").isNotNull()).select("item_id", "store_id", "units_sold").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["weeks"] == n
        for q, col in [(0.5, "p50_units"), (0.9, "p90_units")]:
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert positions and min(abs(p - target) for p in positions) <= slack, (key, col)


def test_top_products_brute_force(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines_prior.parquet")
    got = {r["product_id"]: r["est_lines"] for r in approx.approx_top_products(lines, 20).collect()}
    exact = {r["product_id"]: r["count"] for r in lines.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[min(19, len(ranked) - 1)]
    assert len(got) <= 20
    assert 13 in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
        assert exact[p] >= kth - 0.002 * n
    # Every product above 1% of lines must appear when it ranks above the 20th count; with
    # fewer than about a hundred products more than twenty can exceed 1%.
    for p, c in exact.items():
        if c > 0.01 * n and c > kth:
            assert p in got
