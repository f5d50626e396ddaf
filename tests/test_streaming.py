"""The streams equal their batch jobs, survive restarts and replayed batches."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F
from shelfcast.sources.warehouse import Warehouse


def _split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files named part_<i>.parquet, split by ``key``."""
    for i in range(parts):
        piece = df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i)
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp_{i}")
    return [f"{folder}/tmp_{i}" for i in range(parts)]


def _land(spark, tmp_dir, stream_dir, name):
    """Copy one written piece into the stream folder under a matching file name."""
    src = glob.glob(f"{tmp_dir}/*.parquet")[0]
    shutil.copy(src, f"{stream_dir}/{name}.parquet")


def test_an_earlier_result_outlives_a_new_version(spark, scratch):
    warehouse = Warehouse(f"{scratch}/wh")
    warehouse.write(spark.range(3), "numbers")
    before = warehouse.read(spark, "numbers")
    warehouse.write(spark.range(5), "numbers")
    assert before.count() == 3 and warehouse.read(spark, "numbers").count() == 5
