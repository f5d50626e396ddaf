"""Read raw tables by column name, check them and cast them strictly.

Sources are Parquet (the default) or headered CSV. A missing column or source is an error
naming it. Casting uses Spark's ANSI casts, so a value that does not fit its declared type
fails the job instead of silently becoming NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast import schemas

# Text tokens read as missing in CSV input, as spreadsheet and pandas exports write them.
CSV_NULL_TOKENS = ["", "NA", "NaN", "nan", "NULL", "null", "None"]


@dataclass(frozen=True)
class TableSpec:
    """A raw table: its name and declared columns; ``day_prefix`` marks the wide file."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    day_prefix: str | None = None

    @staticmethod
    def of(name: str) -> "TableSpec":
        if name == "unit_sales_wide":
            return TableSpec(name, tuple(schemas.WIDE_ID_COLUMNS), schemas.DAY_PREFIX)
        return TableSpec(name, tuple(schemas.RAW_COLUMNS[name]))


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` in a folder of raw files (``<dir>/<name>.<fmt>``)."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def day_columns(columns: list[str], prefix: str = schemas.DAY_PREFIX) -> list[str]:
    """The day columns of a wide file: names of the form ``d_<number>``, in file order."""
    return [c for c in columns if c.startswith(prefix) and c[len(prefix):].isdigit()]


def check_columns(df: DataFrame, spec: TableSpec) -> None:
    """Fail naming the table and columns when declared columns are missing."""
    present = set(df.columns)
    missing = [c for c, _ in spec.columns if c not in present]
    if missing:
        raise ValueError(f"table {spec.name!r} lacks columns {missing}")
    if spec.day_prefix is not None and not day_columns(df.columns, spec.day_prefix):
        raise ValueError(f"table {spec.name!r} has no {spec.day_prefix}<n> day columns")


def _strict_cast(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return col
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        # A text date must parse as yyyy-MM-dd; to_date raises under ANSI mode otherwise.
        return F.to_date(col, "yyyy-MM-dd")
    return col.cast(target)


def cast_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by name, in declared order, cast strictly.

    For the wide file, the day columns follow the id columns in file order, as BIGINT.
    """
    check_columns(df, spec)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = [_strict_cast(F.col(c), types[c], t).alias(c) for c, t in spec.columns]
    if spec.day_prefix is not None:
        cols += [
            _strict_cast(F.col(c), types[c], schemas.DAY_TYPE).alias(c)
            for c in day_columns(df.columns, spec.day_prefix)
        ]
    return df.select(*cols)


def read_source(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw file as it is: Parquet, or CSV with a header row.

    CSV is read as text with doubled quotes as escapes and the usual missing-value tokens
    turned into NULL, so that typing happens once, by name, in :func:`cast_to_spec`.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, escape='"', inferSchema=False)
        return raw.select(
            *[
                F.when(F.col(c).isin(CSV_NULL_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c)
                for c in raw.columns
            ]
        )
    raise ValueError(f"unsupported source format {fmt!r}")


def require_sources(
    spark: SparkSession, source_dir: str, names: list[str], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Open every named source before anything is written; a missing one is an error."""
    frames: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        try:
            df = read_source(spark, source_path(source_dir, name, fmt), fmt)
            df.schema  # resolves the files now, so a missing source fails here
            frames[name] = df
        except AnalysisException:
            missing.append(name)
    if missing:
        raise FileNotFoundError(f"missing source tables in {source_dir}: {missing}")
    return frames


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table of an external database in ``num_partitions`` parallel range reads.

    The partition column must be numeric, date or timestamp; each task reads one stride
    between the bounds, so no single connection carries the whole table.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def read_table(
    spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read raw table ``name`` from ``source_dir``, checked and cast to its declaration."""
    df = require_sources(spark, source_dir, [name], fmt)[name]
    return cast_to_spec(df, TableSpec.of(name))
