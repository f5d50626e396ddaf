"""Approximate catalogue sizes, per-series unit quantiles and the most-ordered products.

Each is one pass with mergeable partial state: HyperLogLog++ sketches for distinct counts,
Greenwald-Khanna summaries for quantiles (``percentile_approx``), and a map-side-combined
count per product for the heavy hitters. The product count is keyed by the catalogue, so
its state is bounded by the number of products however skewed the lines are, and the
counts it reports are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counts(wide: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row of estimated distinct items, stores, series, products, users and orders."""

    def est(c: str) -> F.Column:
        return F.approx_count_distinct(c, DISTINCT_RSD).cast("double")

    a = wide.agg(est("item_id").alias("items"), est("store_id").alias("stores"), est("id").alias("series"))
    b = lines.agg(est("product_id").alias("products"), est("order_id").alias("ordered_orders"))
    c = orders.agg(est("user_id").alias("users"))
    one = F.lit(1).alias("_one")
    out = a.select("*", one).join(b.select("*", one), "_one").join(c.select("*", one), "_one")
    return out.select("items", "stores", "series", "products", "users", "ordered_orders")


def approx_weekly_units_quantiles(fact: DataFrame) -> DataFrame:
    """Per series with valued weeks: exact week count, estimated median and 90th percentile."""
    valued = fact.where(F.col("units_sold").isNotNull())
    q = F.percentile_approx("units_sold", [0.5, 0.9], QUANTILE_ACCURACY)
    m = valued.groupBy("item_id", "store_id").agg(F.count(F.lit(1)).alias("weeks"), q.alias("_q"))
    return m.select(
        "item_id",
        "store_id",
        "weeks",
        F.col("_q")[0].cast("bigint").alias("p50_units"),
        F.col("_q")[1].cast("bigint").alias("p90_units"),
    )


def approx_top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products in the most lines, with their line counts.

    Lines are counted per product with map-side partial aggregation, so a product holding
    a tenth of all lines reaches the shuffle as one row per task; the top ``k`` are then
    taken with a bounded top-k.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
    return counts.orderBy(F.desc("est_lines"), F.asc("product_id")).limit(k)
