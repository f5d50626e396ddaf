"""Create the raw warehouse tables empty, with their declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast import schemas
from shelfcast.sources.warehouse import Warehouse


def raw_schema(name: str, days: int = 0) -> T.StructType:
    """Declared schema of a raw table; the wide file gets ``days`` day columns."""
    if name == "unit_sales_wide":
        cols = list(schemas.WIDE_ID_COLUMNS) + [(f"{schemas.DAY_PREFIX}{i}", schemas.DAY_TYPE) for i in range(1, days + 1)]
    else:
        cols = schemas.RAW_COLUMNS[name]
    return T.StructType([T.StructField(c, t, True) for c, t in cols])


def create_raw_tables(spark: SparkSession, warehouse: Warehouse, days: int = 0) -> DataFrame:
    """Create every raw table empty and typed; returns the tables created."""
    names = list(schemas.RAW_COLUMNS) + (["unit_sales_wide"] if days else [])
    for name in names:
        warehouse.create_empty(spark, name, raw_schema(name, days))
    return spark.createDataFrame([(n,) for n in names], "table_name STRING")
