"""Loading raw tables by name: strict casts, reruns that replace, key enforcement."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfcast.plans.basket_jobs import load_baskets
from shelfcast.plans.retail_jobs import ingest_retail_reference_into, refresh_retail_warehouse
from shelfcast.sources.tables import TableSpec, cast_to_spec, read_source
from shelfcast.sources.warehouse import Warehouse


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_retail_reference_rerun_replaces(spark, small_dir, scratch):
    wh = Warehouse(scratch)
    first = _counts(ingest_retail_reference_into(spark, small_dir, wh))
    second = _counts(ingest_retail_reference_into(spark, small_dir, wh))
    assert first == second
    assert first["calendar"] == 759
    assert first["series_meta"] == spark.read.parquet(f"{small_dir}/unit_sales_wide.parquet").count()
    cal = wh.read(spark, "calendar")
    assert {"snap_ca", "snap_tx", "snap_wi"} <= set(cal.columns)
    assert dict(cal.dtypes)["date"] == "date"
    assert wh.read(spark, "prices").count() == first["prices"]


def test_refresh_rebuilds_all_tables(spark, small_dir, scratch):
    wh = Warehouse(scratch)
    a = _counts(refresh_retail_warehouse(spark, small_dir, wh))
    b = _counts(refresh_retail_warehouse(spark, small_dir, wh))
    assert a == b
    assert set(a) == {"calendar", "prices", "series_meta", "daily_sales", "weekly_fact", "weekly_features"}
    assert a["daily_sales"] == a["series_meta"] * 731


def test_baskets_missing_source_named(spark, small_dir, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    for t in ["basket_orders", "order_lines_prior", "order_lines_train", "products", "aisles"]:
        shutil.copy(f"{small_dir}/{t}.parquet", f"{src}/{t}.parquet")
    with pytest.raises(FileNotFoundError, match="departments"):
        load_baskets(spark, src, Warehouse(f"{scratch}/wh"))
    assert not os.path.exists(f"{scratch}/wh")


def test_baskets_repeated_key_rejected(spark, small_dir, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    for t in ["basket_orders", "order_lines_prior", "order_lines_train", "aisles", "departments"]:
        shutil.copy(f"{small_dir}/{t}.parquet", f"{src}/{t}.parquet")
    products = spark.read.parquet(f"{small_dir}/products.parquet")
    products.unionByName(products.limit(1)).write.parquet(f"{src}/products.parquet")
    with pytest.raises(ValueError, match="product_id"):
        load_baskets(spark, src, Warehouse(f"{scratch}/wh"))


def test_baskets_counts_match_sources(spark, small_dir, scratch):
    counts = _counts(load_baskets(spark, small_dir, Warehouse(scratch)))
    assert counts["raw_order_products_prior"] == spark.read.parquet(f"{small_dir}/order_lines_prior.parquet").count()
    assert len(counts) == 6


def test_csv_read_by_name_and_cast(spark, scratch):
    path = f"{scratch}/prices.csv"
    with open(path, "w") as f:
        # Made-up price rows: columns out of order, a missing value and a quoted id.
        f.write('wm_yr_wk,sell_price,item_id,store_id\n11101,2.5000,"A ""x""",CA_1\n11102,NA,B,CA_1\n')
    df = cast_to_spec(read_source(spark, path, "csv"), TableSpec.of("sell_prices"))
    rows = sorted(df.collect(), key=lambda r: r["wm_yr_wk"])
    assert df.columns == ["store_id", "item_id", "wm_yr_wk", "sell_price"]
    assert rows[0]["item_id"] == 'A "x"' and float(rows[0]["sell_price"]) == 2.5
    assert rows[1]["sell_price"] is None


def test_strict_cast_rejects_bad_values(spark, scratch):
    bad = spark.createDataFrame([("x", "y", "not a week", "1.0")], "store_id string, item_id string, wm_yr_wk string, sell_price string")
    with pytest.raises(Exception):
        cast_to_spec(bad, TableSpec.of("sell_prices")).collect()


def test_missing_column_named(spark):
    df = spark.createDataFrame([("a", 1)], "store_id string, wm_yr_wk int")
    with pytest.raises(ValueError, match="item_id"):
        cast_to_spec(df.withColumn("x", F.lit(1)), TableSpec.of("sell_prices"))


def test_empty_typed_tables_then_append(spark, small_dir, scratch):
    from shelfcast.plans.warehouse_setup import create_raw_tables, raw_schema

    wh = Warehouse(scratch)
    created = [r["table_name"] for r in create_raw_tables(spark, wh, days=3).collect()]
    assert "sell_prices" in created and "unit_sales_wide" in created
    assert wh.read(spark, "sell_prices").count() == 0
    assert wh.read(spark, "sell_prices").schema == raw_schema("sell_prices")
    prices = cast_to_spec(read_source(spark, f"{small_dir}/sell_prices.parquet"), TableSpec.of("sell_prices"))
    n = wh.append(prices, "sell_prices")
    assert wh.read(spark, "sell_prices").count() == n == prices.count()


def test_csv_sources_load_like_parquet(spark, small_dir, scratch):
    src = f"{scratch}/csv"
    os.makedirs(src)
    for t in ["basket_orders", "order_lines_prior", "order_lines_train", "products", "aisles", "departments"]:
        tmp = f"{scratch}/tmp_{t}"
        (
            spark.read.parquet(f"{small_dir}/{t}.parquet").coalesce(1).write.option("header", True)
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(tmp)
        )
        part = [f for f in os.listdir(tmp) if f.endswith(".csv")][0]
        shutil.copy(f"{tmp}/{part}", f"{src}/{t}.csv")
    from_csv = Warehouse(f"{scratch}/wh_csv")
    from_parquet = Warehouse(f"{scratch}/wh_parquet")
    assert _counts(load_baskets(spark, src, from_csv, "csv")) == _counts(load_baskets(spark, small_dir, from_parquet))
    for table in ["raw_orders", "raw_products", "raw_order_products_prior"]:
        a = from_csv.read(spark, table)
        b = from_parquet.read(spark, table)
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_reload_keeps_schema(spark, small_dir, scratch):
    from shelfcast.plans.warehouse_setup import create_raw_tables, raw_schema

    wh = Warehouse(scratch)
    create_raw_tables(spark, wh)
    # Made-up rows with columns in another order and wider types than the table's.
    rows = spark.createDataFrame([(11101, "A", "S", 2.5), (11102, "B", "S", None)],
                                 "wm_yr_wk bigint, item_id string, store_id string, sell_price double")
    assert wh.reload(spark, rows, "sell_prices") == 2
    assert wh.reload(spark, rows.limit(1), "sell_prices") == 1
    table = wh.read(spark, "sell_prices")
    assert table.schema == raw_schema("sell_prices") and table.count() == 1
