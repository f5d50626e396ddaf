"""Time split, demand model training, scoring, forecasts and price what-ifs.

Training writes the labelled split to the warehouse first and fits from that table, so
the boosted-tree iterations never recompute the feature plan. The model is saved with
its feature order, metrics and a training note; every scoring job loads it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import forecasting, modeling, retail, scenarios
from shelfcast.operators.forecasting import ModelArtifact
from shelfcast.plans import inputs
from shelfcast.plans.retail_jobs import split_summary_of
from shelfcast.sources.warehouse import Warehouse

MODEL_TABLE = "demand_model"


def distinct_weeks_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct feature weeks with their rank and the number of weeks."""
    return modeling.distinct_weeks_ranked(inputs.features(spark, source_dir))


def train_cutoff_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last training week of the 80/20 time split."""
    return modeling.train_cutoff_week(inputs.features(spark, source_dir))


def time_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature row labelled train or test by week."""
    return modeling.time_split(inputs.features(spark, source_dir))


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and first and last week of each split."""
    return split_summary_of(modeling.time_split(inputs.features(spark, source_dir)))


def sampled_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded sample of at most 300,000 train and 80,000 test rows."""
    return modeling.sampled_training_set(modeling.time_split(inputs.features(spark, source_dir)))


def naive_baseline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the last-week forecast on the test weeks."""
    return modeling.naive_baseline_metrics(modeling.time_split(inputs.features(spark, source_dir)))


def demand_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 13-feature model input and label of every split row."""
    return modeling.demand_feature_matrix(modeling.time_split(inputs.features(spark, source_dir)))


def model_path(warehouse: Warehouse) -> str:
    return warehouse.path(MODEL_TABLE)


def train_and_save(
    spark: SparkSession, split: DataFrame, warehouse: Warehouse, features: list[str] | None = None, **params
) -> DataFrame:
    """Fit the demand model on the train rows, evaluate it on the test rows and save it.

    Fails with a clear error, saving nothing, when either split has no labelled row.
    Returns one row: the cutoff week, rows used, and naive and model errors.
    """
    names = list(schemas.DEMAND_FEATURES if features is None else features)
    warehouse.write(split, "time_split")
    split = warehouse.read(spark, "time_split")
    labelled = split.withColumn("label", F.col("units_sold").cast("double")).where(F.col("label").isNotNull())
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    if train.limit(1).count() == 0 or test.limit(1).count() == 0:
        raise ValueError("cannot train the demand model: the train or test split is empty")

    model = forecasting.fit(train, names, "label", **params)
    artifact = ModelArtifact(model, names)
    scored = forecasting.predict(test, artifact, "prediction")
    m = modeling.evaluate(scored, "label", "prediction").first()
    naive = modeling.naive_baseline_metrics(split).first()
    cutoff = split.where(F.col("split") == "train").agg(F.max("wm_yr_wk")).first()[0]
    train_rows = train.count()
    metrics = {
        "max_train_week": cutoff,
        "train_rows": train_rows,
        "test_rows": m["rows"],
        "naive_mae": naive["mae"],
        "naive_rmse": naive["rmse"],
        "model_mae": m["mae"],
        "model_rmse": m["rmse"],
    }
    artifact.metrics = metrics
    artifact.note = (
        "boosted regression trees on squared error over all training weeks, "
        f"{model.stages[-1].getNumTrees} trees; test = weeks after {cutoff}"
    )
    artifact.save(spark, model_path(warehouse))
    return spark.createDataFrame(
        [tuple(metrics[k] for k in metrics)],
        "max_train_week INT, train_rows BIGINT, test_rows BIGINT, naive_mae DOUBLE, "
        "naive_rmse DOUBLE, model_mae DOUBLE, model_rmse DOUBLE",
    )


def train_demand_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, evaluate and save the demand model of a source folder."""
    wh = inputs.warehouse_for(spark, source_dir)
    return train_and_save(spark, modeling.time_split(inputs.features(spark, source_dir)), wh)


def demand_model(spark: SparkSession, source_dir: str) -> ModelArtifact:
    """The saved demand model of a source folder; FileNotFoundError when none is saved."""
    return ModelArtifact.load(spark, model_path(inputs.warehouse_for(spark, source_dir)))


def model_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split counts and gain shares of the saved model's features."""
    artifact = demand_model(spark, source_dir)
    return forecasting.feature_importance(spark, artifact, model_path(inputs.warehouse_for(spark, source_dir)))


def score_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted units for every weekly feature row."""
    scored = forecasting.predict(inputs.features(spark, source_dir), demand_model(spark, source_dir))
    return scored.select("item_id", "store_id", "wm_yr_wk", "week_start_date", "predicted_units")


def forecast_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual against predicted units for every series week."""
    return scenarios.forecast_history(inputs.features(spark, source_dir), demand_model(spark, source_dir))


def forecast_history_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each series' history as one JSON record in date order."""
    history = scenarios.forecast_history(inputs.features(spark, source_dir), demand_model(spark, source_dir))
    return scenarios.forecast_history_records(history)


def _latest_requested(spark: SparkSession, source_dir: str, requests: DataFrame) -> DataFrame:
    """The latest feature row of the requested series; no other series is computed."""
    return scenarios.latest_feature_row(inputs.features(spark, source_dir, requests.select("item_id", "store_id")))


def latest_feature_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent feature row of every series."""
    return scenarios.latest_feature_row(inputs.features(spark, source_dir))


def forecast_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted units for the latest week of every requested series."""
    model, requests = demand_model(spark, source_dir), inputs.raw(spark, source_dir, "price_requests")
    return scenarios.forecast_latest(requests, _latest_requested(spark, source_dir, requests), model)


def price_request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status, bands and history check of every price request."""
    requests = inputs.raw(spark, source_dir, "price_requests")
    return scenarios.price_request_validation(requests, _latest_requested(spark, source_dir, requests))


def scenario_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baseline and scenario feature arrays of every valid price request."""
    requests = inputs.raw(spark, source_dir, "price_requests")
    return scenarios.scenario_feature_rows(requests, _latest_requested(spark, source_dir, requests))


def price_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer every price what-if request with the saved model."""
    model, requests = demand_model(spark, source_dir), inputs.raw(spark, source_dir, "price_requests")
    return scenarios.price_scenarios(requests, _latest_requested(spark, source_dir, requests), model)


def forecast_next_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted units of every series for the week after its last observed one."""
    model = demand_model(spark, source_dir)
    calendar, prices = (inputs.raw(spark, source_dir, name) for name in ("retail_calendar", "sell_prices"))
    return scenarios.forecast_next_week(retail.next_week_rows(inputs.fact(spark, source_dir), calendar, prices), model)


def best_price_per_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every series, the allowed price that the saved model expects to earn the most."""
    model = demand_model(spark, source_dir)
    return scenarios.best_price_per_series(scenarios.latest_feature_row(inputs.features(spark, source_dir)), model)
