"""Basket warehouse jobs: ingest, staging lines, product-period base and features,
basket reports and the product-period demand model.

Every function takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators import baskets, forecasting, modeling, next_basket, quality, segments
from shelfcast.operators.forecasting import ModelArtifact
from shelfcast.plans import inputs
from shelfcast.session import checkpointed
from shelfcast.sources.tables import TableSpec, cast_to_spec, require_sources
from shelfcast.sources.warehouse import Warehouse

# Source table -> warehouse table of the basket load, with the primary key to enforce.
BASKET_TABLES = {
    "basket_orders": ("raw_orders", "order_id"),
    "order_lines_prior": ("raw_order_products_prior", None),
    "order_lines_train": ("raw_order_products_train", None),
    "products": ("raw_products", "product_id"),
    "aisles": ("raw_aisles", "aisle_id"),
    "departments": ("raw_departments", "department_id"),
}

# Smaller boosted-tree settings for the product-period model, whose table is much
# smaller than the store-sales feature table.
BASKET_MODEL_PARAMS = {"maxIter": 100, "maxDepth": 5}


def _check_primary_key(df: DataFrame, table: str, key: str) -> None:
    bad = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))
    first = bad.limit(1).collect()
    if first:
        raise ValueError(f"{table}.{key} has NULL or repeated values, e.g. {first[0][key]!r}")


def load_baskets(spark: SparkSession, source_dir: str, warehouse: Warehouse, fmt: str = "parquet") -> DataFrame:
    """Check all six basket sources, enforce their primary keys, write six raw tables.

    ``fmt`` is the source format: ``parquet`` or headered ``csv`` (``<table>.csv``).
    """
    src = require_sources(spark, source_dir, list(BASKET_TABLES), fmt)
    typed = {name: cast_to_spec(df, TableSpec.of(name)) for name, df in src.items()}
    for name, (table, key) in BASKET_TABLES.items():
        if key is not None:
            _check_primary_key(typed[name], table, key)
    rows = [(table, warehouse.write(typed[name], table)) for name, (table, _) in BASKET_TABLES.items()]
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


def ingest_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six basket sources into typed warehouse tables."""
    return load_baskets(spark, source_dir, inputs.warehouse_for(spark, source_dir))


def basket_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated keys of the basket tables and repeated cart positions."""
    def r(name: str) -> DataFrame:
        return inputs.raw(spark, source_dir, name)

    return quality.key_violations(
        {
            "basket_orders": (r("basket_orders"), ["order_id"]),
            "products": (r("products"), ["product_id"]),
            "aisles": (r("aisles"), ["aisle_id"]),
            "departments": (r("departments"), ["department_id"]),
            "order_lines_prior": (r("order_lines_prior"), ["order_id", "add_to_cart_order"]),
            "order_lines_train": (r("order_lines_train"), ["order_id", "add_to_cart_order"]),
        },
        n_keys=2,
    )


def prior_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior order lines with their order bucket, written as the staging table."""
    wh = inputs.warehouse_for(spark, source_dir)
    wh.write(inputs.prior_lines(spark, source_dir), "order_features_prior")
    return wh.read(spark, "order_features_prior")


def product_period_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-period base, written as a table."""
    wh = inputs.warehouse_for(spark, source_dir)
    wh.write(inputs.product_base(spark, source_dir), "product_week_base")
    return wh.read(spark, "product_week_base")


def build_product_features(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """The basket feature-store build: staging lines, base and features, with row counts.

    Each step reads the table the step before it wrote. Returns the feature table; the
    row counts of the three tables are kept in ``feature_store_counts``.
    """
    counts = []
    counts.append(("order_features_prior", warehouse.write(inputs.prior_lines(spark, source_dir), "order_features_prior")))
    base = baskets.product_period_base(
        warehouse.read(spark, "order_features_prior"), inputs.raw(spark, source_dir, "products")
    )
    counts.append(("product_week_base", warehouse.write(base, "product_week_base")))
    feats = baskets.product_period_features(warehouse.read(spark, "product_week_base"))
    counts.append(("feature_product_weekly", warehouse.write(feats, "feature_product_weekly")))
    warehouse.write(
        spark.createDataFrame(counts, "table_name STRING, row_count BIGINT"), "feature_store_counts"
    )
    return warehouse.read(spark, "feature_product_weekly")


def product_period_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the basket feature store and return the product-period feature rows."""
    return build_product_features(spark, source_dir, inputs.warehouse_for(spark, source_dir))


def order_line_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines naming a missing order or product."""
    return baskets.order_line_orphans(
        {
            "order_lines_prior": inputs.raw(spark, source_dir, "order_lines_prior"),
            "order_lines_train": inputs.raw(spark, source_dir, "order_lines_train"),
        },
        inputs.raw(spark, source_dir, "basket_orders"),
        inputs.raw(spark, source_dir, "products"),
    )


def department_period_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, reorders and products per department and order bucket."""
    return baskets.department_period_units(
        inputs.product_base(spark, source_dir), inputs.raw(spark, source_dir, "departments")
    )


def product_reorder_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, the share of prior lines that were reorders."""
    return baskets.product_reorder_rate(inputs.prior_lines(spark, source_dir), inputs.raw(spark, source_dir, "products"))


def user_product_reorder_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often, how recently and how loyally each user bought each product."""
    return baskets.user_product_reorder_features(
        inputs.raw(spark, source_dir, "basket_orders"), inputs.raw(spark, source_dir, "order_lines_prior")
    )


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together more often than chance would have it."""
    return baskets.product_pair_affinity(inputs.prior_lines(spark, source_dir), inputs.raw(spark, source_dir, "products"))


def next_basket_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the reorder model on known next orders, save it and predict the unknown ones.

    The saved model's ``metrics`` tell its error on held-out users; ``next_basket_metrics`` in
    the warehouse holds them as a table.
    """
    warehouse = inputs.warehouse_for(spark, source_dir)
    orders = inputs.raw(spark, source_dir, "basket_orders")
    candidates = checkpointed(next_basket.reorder_candidates(orders, inputs.raw(spark, source_dir, "order_lines_prior")))
    labelled = next_basket.labelled_candidates(candidates, orders, inputs.raw(spark, source_dir, "order_lines_train"))
    model = next_basket.train_reorder_model(checkpointed(labelled), warehouse.path("reorder_model"))
    schema = "fitted_pairs BIGINT, repeat_share DOUBLE, held_out_pairs BIGINT, held_out_log_loss DOUBLE, constant_log_loss DOUBLE"
    warehouse.write(spark.createDataFrame([tuple(model.metrics.values())], schema), "next_basket_metrics")
    return next_basket.next_basket_predictions(candidates, orders, model)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five groups of customers who buy alike, for targeted offers."""
    habits = segments.customer_habits(inputs.raw(spark, source_dir, "basket_orders"), inputs.raw(spark, source_dir, "order_lines_prior"))
    return segments.customer_segments(habits)


def order_time_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per day of week and hour."""
    return baskets.order_time_profile(inputs.raw(spark, source_dir, "basket_orders"))


def user_order_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, order count, gaps and the last order's label."""
    return baskets.user_order_cadence(inputs.raw(spark, source_dir, "basket_orders"))


def basket_size_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, basket size, distinct products, reorders and deepest cart position."""
    return baskets.basket_size_by_order(inputs.raw(spark, source_dir, "order_lines_prior"))


def _basket_split(features: DataFrame) -> DataFrame:
    """Product-period rows labelled by order bucket: the first 80% of buckets train."""
    weeks = features.select(F.col("week_id").alias("wm_yr_wk"))
    labels = modeling.week_labels(weeks).withColumnRenamed("wm_yr_wk", "week_id")
    return features.join(F.broadcast(labels), "week_id", "inner")


def basket_model_path(warehouse: Warehouse) -> str:
    return warehouse.path("basket_demand_model")


def train_basket_model(spark: SparkSession, features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit, evaluate and save the product-period demand model; one row of metrics."""
    split = _basket_split(features).withColumn("label", F.col("units_sold").cast("double"))
    warehouse.write(split, "basket_split")
    split = warehouse.read(spark, "basket_split")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    if train.limit(1).count() == 0 or test.limit(1).count() == 0:
        raise ValueError("cannot train the basket model: the train or test split is empty")
    model = forecasting.fit(train, schemas.BASKET_FEATURES, "label", **BASKET_MODEL_PARAMS)
    artifact = ModelArtifact(model, list(schemas.BASKET_FEATURES))
    scored = forecasting.predict(test, artifact, "prediction")
    m = modeling.evaluate(scored, "label", "prediction").first()
    naive = modeling.evaluate(
        test.withColumn("prediction", F.coalesce("lag_1_units", F.lit(0.0))), "label", "prediction"
    ).first()
    last_train = train.agg(F.max("week_id")).first()[0]
    metrics = {
        "max_train_period": last_train,
        "train_rows": train.count(),
        "test_rows": m["rows"],
        "naive_mae": naive["mae"],
        "naive_rmse": naive["rmse"],
        "model_mae": m["mae"],
        "model_rmse": m["rmse"],
    }
    artifact.metrics = metrics
    artifact.note = f"product-period units from the basket forecast request features; test = periods after {last_train}"
    artifact.save(spark, basket_model_path(warehouse))
    return spark.createDataFrame(
        [tuple(metrics.values())],
        "max_train_period INT, train_rows BIGINT, test_rows BIGINT, naive_mae DOUBLE, naive_rmse DOUBLE, "
        "model_mae DOUBLE, model_rmse DOUBLE",
    )


def train_basket_demand_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the product-period demand model of a source folder."""
    wh = inputs.warehouse_for(spark, source_dir)
    feats = baskets.product_period_features(inputs.product_base(spark, source_dir))
    return train_basket_model(spark, feats, wh)


def score_basket_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score product-period rows shaped like the basket forecast request with the saved model."""
    artifact = ModelArtifact.load(spark, basket_model_path(inputs.warehouse_for(spark, source_dir)))
    feats = baskets.product_period_features(inputs.product_base(spark, source_dir))
    requests = feats.select("week_id", "product_id", *schemas.BASKET_FEATURES)
    scored = forecasting.predict(requests, artifact, "predicted_units")
    return scored.select("product_id", "week_id", *schemas.BASKET_FEATURES, "predicted_units")
