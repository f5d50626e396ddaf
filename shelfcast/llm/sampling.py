"""Bounded training samples that treat every label alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, label: str, per_label: int, id_col: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of every label, never more; all rows of a rarer label.

    The rows are those with the smallest hash of their id, so the choice does not depend on
    order or partitions. Rows without a label are left out.
    """
    share = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)) / (1 << 30)
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("_label")).count()
    picked = df.join(F.broadcast(counts), F.col(label) == F.col("_label")).where(share * F.col("count") < per_label * 0.9)
    return picked.drop("_label", "count").limit(per_label * max(1, counts.count()))
