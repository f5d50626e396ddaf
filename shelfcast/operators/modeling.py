"""Time split, seeded sampling, naive baseline and the model input matrix.

The split is by week: the first ``floor(0.8 * n)`` distinct weeks train and the rest test.
The distinct-week list has one row per calendar week, so ranking it in a single task and
broadcasting it back to the feature rows is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.vectors import feature_array
from shelfcast.session import checkpointed

# Train and test row caps and seed of the bounded-memory training sample.
SAMPLE_CAPS = {"train": 300_000, "test": 80_000}
SAMPLE_SEED = 42
# Equal ranges that the sampling keys are counted by; one small row each and split.
SAMPLE_RANGES = 1 << 14


def distinct_weeks_ranked(features: DataFrame) -> DataFrame:
    """Distinct non-NULL weeks with their ascending rank and the number of weeks."""
    weeks = features.select("wm_yr_wk").where(F.col("wm_yr_wk").isNotNull()).distinct()
    # One row per calendar week: a single ordered task is bounded by the calendar length.
    return weeks.select(
        "wm_yr_wk",
        F.dense_rank().over(Window.orderBy("wm_yr_wk")).cast("int").alias("wk_rank"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total_weeks"),
    )


def _train_weeks(total: F.Column, train_fraction: float) -> F.Column:
    """floor(fraction * total) in exact decimal arithmetic."""
    frac = F.lit(Decimal(str(train_fraction)))
    return F.floor(total.cast("decimal(20,0)") * frac).cast("bigint")


def train_cutoff_week(features: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """One row: number of weeks, training weeks and the last training week.

    ``max_train_week`` is NULL when fewer than two weeks leave no training week.
    """
    ranked = distinct_weeks_ranked(features)
    train_weeks = _train_weeks(F.col("total_weeks"), train_fraction)
    out = ranked.agg(
        F.count(F.lit(1)).alias("total_weeks"),
        F.max(F.when(F.col("wk_rank") == train_weeks, F.col("wm_yr_wk"))).alias("max_train_week"),
    )
    return out.select(
        "total_weeks",
        _train_weeks(F.col("total_weeks"), train_fraction).alias("train_weeks"),
        F.col("max_train_week").cast("int").alias("max_train_week"),
    )


def week_labels(features: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Each distinct week labelled 'train' or 'test'; empty with no training week."""
    ranked = distinct_weeks_ranked(features)
    train_weeks = _train_weeks(F.col("total_weeks"), train_fraction)
    return ranked.where(train_weeks >= 1).select(
        "wm_yr_wk",
        F.when(F.col("wk_rank") <= train_weeks, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def time_split(features: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Every feature row with its split label, keeping the modelling columns.

    Test weeks are all later than train weeks. The week labels join back by broadcast:
    they have one row per distinct week.
    """
    labels = F.broadcast(week_labels(features, train_fraction))
    joined = features.join(labels, "wm_yr_wk", "inner")
    return joined.select(*schemas.SPLIT_COLUMNS, "split")


def _uniform_key(cols: list[str], occurrence: F.Column, seed: int) -> F.Column:
    """A seeded pseudo-random number in [0, 1) from the row's content and occurrence."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], occurrence)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sampled_training_set(
    split: DataFrame, caps: dict[str, int] | None = None, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A seeded uniform sample without replacement of at most ``caps[s]`` rows per split.

    Each occurrence of a row gets its own key from a hash of the row, its occurrence
    number and the seed, so a rerun draws the same rows and a repeated row can be drawn as
    often as it occurs. The rows with the smallest keys are drawn. Keys are counted by
    narrow ranges first, which tells how many rows to take from each range: all, none, or in
    a single range per split the smallest few. So no task ever ranks more than one range.
    A split without a cap is kept whole.
    """
    caps = SAMPLE_CAPS if caps is None else caps
    cols = split.columns
    counted = split.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    occurrences = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("_occ"))
    keyed = occurrences.withColumn("_key", _uniform_key(cols, F.col("_occ"), seed))
    keyed = checkpointed(keyed.withColumn("_range", F.floor(F.col("_key") * SAMPLE_RANGES).cast("int")))

    ranges = keyed.groupBy("split", "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("split").orderBy("_range")) - F.col("_rows")
    cap = F.coalesce(*(F.when(F.col("split") == name, F.lit(n)) for name, n in caps.items()), F.lit(2**62))
    room = ranges.select("split", "_range", (cap - before).alias("_room")).where("_room > 0")
    place = F.row_number().over(Window.partitionBy("split", "_range").orderBy("_key", "_occ", *cols))
    drawn = keyed.join(F.broadcast(room), ["split", "_range"]).withColumn("_place", place)
    return drawn.where("_place <= _room").select(*cols)


def evaluate(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows used, mean absolute error and root mean squared error, in one row."""
    used = df.where(F.col(label).isNotNull())
    e = F.col(label).cast("double") - F.col(prediction).cast("double")
    return used.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def naive_baseline_metrics(split: DataFrame) -> DataFrame:
    """Errors of predicting last week's units (NULL as 0) on the test rows."""
    test = split.where(F.col("split") == "test").select(
        F.col("units_sold").alias("label"),
        F.coalesce(F.col("lag_1_units"), F.lit(0)).alias("prediction"),
    )
    m = evaluate(test)
    return m.select(F.col("rows").alias("test_rows"), "mae", "rmse")


def demand_feature_matrix(split: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per split row: ids, week, split, the features array (missing as 0) and the label."""
    names = list(schemas.DEMAND_FEATURES if features is None else features)
    return split.select(
        "item_id",
        "store_id",
        "wm_yr_wk",
        "split",
        feature_array(names).alias("features"),
        F.col("units_sold").cast("double").alias("label"),
    )
