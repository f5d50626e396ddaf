"""Warehouse tables: Parquet folders under one shared root.

Every write of a table goes to a new version folder, and a line in the table's ``versions``
list then makes it the current one. A frame read earlier keeps its own version, and a write
that stops midway changes nothing. Earlier versions stay until their owner removes them.

The shared root comes from the session's ``spark.checkpoint.dir``: on a cluster that names
a folder every executor can reach, which is where intermediate tables must live.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.session import shared_folder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables; see :func:`shelfcast.session.shared_folder`."""
    return shared_folder(spark)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite"
) -> int:
    """Write ``df`` as the Parquet table at ``path``; return the rows written.

    ``mode="overwrite"`` replaces the table, ``mode="append"`` adds the rows to it. The
    count is taken by an observation on the write itself, so no second pass runs.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


@dataclass(frozen=True)
class Warehouse:
    """A folder of named Parquet tables."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the new version of table ``name``; return the rows written."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows = write_table(df, f"{self.path(name)}/{version}", partition_by)
        listed = df.sparkSession.createDataFrame([(version,)], "version STRING")
        listed.coalesce(1).write.mode("append").parquet(f"{self.path(name)}/versions")
        return rows

    def current(self, spark: SparkSession, name: str) -> str:
        """The folder of the table's current version."""
        versions = spark.read.schema("version STRING").parquet(f"{self.path(name)}/versions")
        return f"{self.path(name)}/{versions.agg(F.max('version')).first()[0]}"

    def append(self, df: DataFrame, name: str) -> int:
        """Add rows to the current version, or start the table with them."""
        try:
            path = self.current(df.sparkSession, name)
        except AnalysisException:
            return self.write(df, name)
        return write_table(df, path, mode="append")

    def merge(self, rows: DataFrame, name: str, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Merge ``rows`` by key into table ``name``: ``combine`` gets old and new rows together.

        A column that only one side has is NULL in the other's rows. If combining a row with
        itself changes nothing, then neither does merging the same rows again, also after a stop.
        """
        try:
            rows = self.read(rows.sparkSession, name).unionByName(rows, allowMissingColumns=True)
        except AnalysisException:
            pass  # the first rows of the table
        return self.write(combine(rows), name)

    def reload(self, spark: SparkSession, df: DataFrame, name: str) -> int:
        """Empty table ``name`` and load ``df`` into it, keeping the table's schema.

        The rows are matched to the existing columns by name, in the table's column order,
        and cast strictly to the table's types; the existing table is read only for its
        schema, so the overwrite never reads the data it replaces.
        """
        schema = self.read(spark, name).schema
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"rows for {name!r} lack columns {missing}")
        shaped = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.write(shaped, name)

    def create_empty(self, spark: SparkSession, name: str, schema: T.StructType) -> None:
        """Create (or reset) table ``name`` as an empty table with the given columns."""
        self.write(spark.createDataFrame([], schema), name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.current(spark, name))

    @staticmethod
    def under_checkpoint(spark: SparkSession, *parts: str) -> "Warehouse":
        """A warehouse folder below the session's shared checkpoint folder."""
        return Warehouse("/".join([checkpoint_root(spark), *parts]))
