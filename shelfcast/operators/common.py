"""Small helpers shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table that is shipped whole to every task instead of shuffled.
# The day calendar (one row per day) and the distinct-week list stay far below it.
BROADCAST_MAX_ROWS = 200_000

# Most hashed keys that are shipped whole to every task, at about 50 bytes each.
BROADCAST_MAX_KEYS = 4_000_000

# Rows that one task sorts or aggregates at a time.
ROWS_PER_TASK = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when it has at most ``max_rows`` rows.

    The row count is checked first (a metadata read for a Parquet dimension); larger
    inputs are returned unmarked, so the planner falls back to a shuffled join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Into how many tasks to deal the rows of ``df`` so that each fits in memory.

    Spark sizes its shuffle partitions by compressed bytes, which say little about tables whose
    columns repeat a few values. For a Parquet table the count is a metadata read.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))


def merge_dealt(left: DataFrame, right: DataFrame, keys: list[str], tasks: int, how: str = "inner") -> DataFrame:
    """Join two tables by merging them, both dealt out by their ``keys`` to so many tasks."""
    return left.repartition(tasks, *keys).join(right.repartition(tasks, *keys).hint("merge"), keys, how)


def split_by_key(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be one of ``keys``, and those whose key is surely none.

    Only a hash of each key is sent to the tasks, so wide rows are told apart without a shuffle,
    also where ``keys`` itself is too large to be sent. Two keys can have one hash, so the first
    part still needs an exact join.
    """
    hashes = broadcast_if_small(keys.select(F.xxhash64(key).alias("_hash")).distinct(), BROADCAST_MAX_KEYS)
    hashed = df.withColumn("_hash", F.xxhash64(key))
    found, other = (hashed.join(hashes, "_hash", how).drop("_hash") for how in ("left_semi", "left_anti"))
    return found, other
