"""Hard negatives for contrastive training: near rows that carry another label.

Vectors are compared as whole numbers, so scores are exact and the same on every machine.
All anchors meet all rows, in blocks of bounded size that are dealt out over the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import checkpointed

#: Whole numbers up to this many bits are exact in a double, where matrix products are fast.
EXACT_BITS = 53
#: Rows and anchors that one task compares at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 4_096


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row, exactly, for whole-number vectors.

    The components are shifted to be at least 0. Those of several rows then lie side by side
    in the fields of one wide number, wide enough for a whole sum, so that one product by an
    anchor's component serves all of them. The sums are cut apart again and shifted back.
    """
    low_a, low_r = int(anchors.min(initial=0)), int(rows.min(initial=0))
    a, r = anchors - low_a, rows - low_r
    bits = max(1, (a.shape[1] * int(a.max(initial=0)) * int(r.max(initial=0))).bit_length())
    kind = np.float64 if bits <= EXACT_BITS else object
    fields = max(1, EXACT_BITS // bits)
    r = np.pad(r, ((0, -len(r) % fields), (0, 0)))
    wide = sum((r[k::fields].astype(kind) * 2 ** (bits * k) for k in range(fields)), start=0)
    sums = a.astype(kind) @ wide.T
    sums = sums.astype(np.int64) if kind is np.float64 else sums
    found = np.stack([(sums >> (bits * k)) & ((1 << bits) - 1) for k in range(fields)], axis=2).reshape(len(a), -1)[:, : len(rows)]
    return (found + low_r * a.sum(axis=1)[:, None] + low_a * rows.sum(axis=1)[None, :]).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest allowed scores; of equal ones the first come first."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], len(at) - count)[len(at) - count]]
    return at[np.argsort(-scores[at], kind="stable")[:count]]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), -1)


def _compare(rows: DataFrame, anchors: DataFrame, pick, schema: str) -> DataFrame:
    """Let ``pick`` choose from the scores of each block of anchors against each block of rows."""

    def run(found: pa.Table, asked: pa.Table) -> pa.Table:
        made = []
        if len(found) and len(asked):
            found = found.sort_by("id")
            ids, labels = found["id"].to_numpy(), found["label"].to_numpy()
            vectors, wanted = _matrix(found["vector"]), asked.drop_columns(["vector"]).to_pylist()
            for start in range(0, len(asked), 256):
                scores = packed_scores(_matrix(asked["vector"].slice(start, 256)), vectors)
                for anchor, row in zip(wanted[start : start + 256], scores, strict=True):
                    made += pick(anchor, ids, labels, row)
        return pa.Table.from_pandas(pd.DataFrame(made, columns=names), schema=arrow, preserve_index=False)

    names = [field.split()[0] for field in schema.split(", ")]
    arrow = pa.schema([(name, pa.int64()) for name in names])
    blocks = [max(1, math.ceil(frame.count() / size)) for frame, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS))]
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("_r", deal(blocks[0])).withColumn("_a", every(blocks[1]))
    anchors = anchors.withColumn("_a", deal(blocks[1])).withColumn("_r", every(blocks[0]))
    pair = lambda frame: frame.toDF(*frame.columns).groupBy("_r", "_a")
    return pair(rows).cogroup(pair(anchors)).applyInArrow(run, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest of other labels.

    Components become ``floor(scale * x)``; a row's score is its inner product with the anchor,
    and higher scores are nearer, ties by smaller id. A negative's score must lie between
    ``least`` and ``most`` percent of the positive's, so that it is hard but not a row of the
    same meaning with a wrong label. ``anchors`` names the ids to mine for.

    Rows without id, label or vector, with a null or non-finite component, or whose vector has
    an uncommon length take no part. Rows that share an id count as one, the one with the
    smallest label and vector. All vectors equal is no special case. Other columns are not read.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("v"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & finite)
    usual = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = usable.where(F.size("v") == (usual.n if usual else 0)).select("id", F.struct("label", whole.alias("vector")).alias("row"))
    rows = checkpointed(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector"))
    asked = rows.join(anchors.select(F.col(id_col).cast("long").alias("id")), "id", "left_semi")

    def near(anchor, ids, labels, scores):
        best = _best(scores, (labels == anchor["label"]) & (ids != anchor["id"]), positives)
        return [(anchor["id"], ids[i], scores[i]) for i in best]

    def far(anchor, ids, labels, scores):
        other, made = labels != anchor["label"], []
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            fits = other & (100 * scores >= least * score) & (100 * scores <= most * score)
            made += [(anchor["id"], positive["positive_id"], score, ids[i], scores[i]) for i in _best(scores, fits, negatives)]
        return made

    def first(frame: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    same = first(_compare(rows, asked, near, "id long, positive_id long, positive_score long"), ["id"], "positive", positives)
    same = same.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    fields = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _compare(rows, checkpointed(asked.join(same, "id")), far, fields)
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
