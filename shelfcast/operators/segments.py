"""Group customers by how often, how much and how loyally they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.baskets import PRIOR, user_order_cadence
from shelfcast.session import checkpointed

#: What customers are compared by.
HABITS = ["orders", "mean_days_between", "lines_per_order", "reorder_share"]
#: Fits from other starting points that are tried if a segment stays without customers.
MOST_FITS = 20


def customer_habits(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per customer with the columns of :data:`HABITS`.

    Lines count as often as they occur, those of prior orders only. A customer without any has
    NULL in the last two columns.
    """
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("reordered").alias("_reordered"))
    prior = orders.where(F.col("eval_set") == F.lit(PRIOR)).select("order_id", "user_id")
    bought = prior.join(per_order, "order_id").groupBy("user_id").agg(
        (F.sum("_lines") / F.count(F.lit(1))).alias("lines_per_order"),
        (F.sum("_reordered") / F.sum("_lines")).alias("reorder_share"),
    )
    return user_order_cadence(orders).select("user_id", *HABITS[:2]).join(bought, "user_id", "left")


def customer_segments(habits: DataFrame, segments: int = 5, seed: int = 17) -> DataFrame:
    """Add ``segment``, from 1 for the largest group of similar customers.

    Habits are scaled to mean 0 and standard deviation 1 and grouped by k-means; a NULL counts
    as the mean, and a habit that all customers share does not count. With fewer different
    customers than ``segments`` there are fewer segments.
    """
    habits = checkpointed(habits)
    spread = habits.agg(*(F.struct(F.avg(c), F.stddev_pop(c)) for c in HABITS)).first()
    scaled = [
        (F.coalesce((F.col(c) - mean) / deviation, F.lit(0.0)) if deviation else F.lit(0.0)).alias(f"_{c}")
        for c, (mean, deviation) in zip(HABITS, spread, strict=True)
    ]
    points = habits.select("*", *scaled)
    different = points.select(*(f"_{c}" for c in HABITS)).distinct().limit(segments).count()
    if different < 2:
        return habits.select("user_id", F.lit(1).alias("segment"), *HABITS)
    points = VectorAssembler(inputCols=[f"_{c}" for c in HABITS], outputCol="_point").transform(points)
    best = None
    for attempt in range(MOST_FITS):
        start = "random" if attempt % 2 else "k-means||"
        fit = KMeans(k=different, seed=seed + attempt, initMode=start, maxIter=300, tol=1e-6, featuresCol="_point", predictionCol="_group").fit(points)
        filled = sum(size > 0 for size in fit.summary.clusterSizes)
        if best is None or filled > best[0]:
            best = filled, fit
        if filled == different:
            break
    grouped = best[1].transform(points)
    sizes = grouped.groupBy("_group").count()
    ranked = sizes.select("_group", F.row_number().over(Window.orderBy(F.desc("count"), "_group")).alias("segment"))
    return grouped.join(F.broadcast(ranked), "_group").select("user_id", "segment", *HABITS)
