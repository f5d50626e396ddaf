"""Data-quality checks: NULL or repeated keys in raw tables.

The keys are counted first. Only rows whose key is NULL or repeated are then compared by a digest
of the whole row; the number of distinct digests tells identical repeats (1) from conflicting
re-sends (more than 1).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.common import split_by_key
from shelfcast.session import checkpointed


def key_violations(
    tables: dict[str, tuple[DataFrame, list[str]]], n_keys: int
) -> DataFrame:
    """Keys that are NULL in any column or occur in more than one row.

    ``tables`` maps a table name to its frame and key columns. Output: ``table_name``,
    ``key_1`` .. ``key_<n_keys>`` as text (NULL where the key is shorter or the value is
    NULL), ``occurrences`` and ``distinct_rows``.
    """
    key_names = [f"key_{i + 1}" for i in range(n_keys)]
    parts = []
    for name, (df, keys) in tables.items():
        key_cols = [F.col(f"_key.{k}").cast("string").alias(f"key_{i + 1}") for i, k in enumerate(keys)]
        key_cols += [F.lit(None).cast("string").alias(k) for k in key_names[len(keys):]]
        any_null = reduce(or_, (F.col(f"_key.{k}").isNull() for k in keys))
        keyed = df.select(F.struct(*keys).alias("_key"), F.struct(*df.columns).alias("_row"))
        wrong = (F.col("occurrences") > 1) | any_null
        found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).select(F.struct(*keys).alias("_key"), "occurrences")
        # Rows of one key share its hash, so every key that is found again has all its rows.
        again, _ = split_by_key(keyed, checkpointed(found.where(wrong)), "_key")
        digest = F.sha2(F.to_json("_row"), 256)
        counts = again.select("_key", digest.alias("_row")).groupBy("_key").agg(
            F.count(F.lit(1)).alias("occurrences"), F.count_distinct("_row").alias("distinct_rows")
        )
        bad = counts.where(wrong).select(*key_cols, "occurrences", "distinct_rows")
        parts.append(bad.select(F.lit(name).alias("table_name"), *key_names, "occurrences", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
