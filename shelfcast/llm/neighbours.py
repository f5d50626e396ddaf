"""Approximate nearest neighbours with a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Tree:
    """A full binary tree of hyperplanes; node i has the children 2i + 1 and 2i + 2."""

    normals: np.ndarray
    offsets: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        while len(self.offsets) and node[0] < len(self.offsets):
            side = (vectors * self.normals[node]).sum(axis=1) > self.offsets[node]
            node = 2 * node + 1 + side
        return node


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Split the sample in halves ``depth`` times, each part along its own random direction."""
    normals = np.zeros((2**depth - 1, sample.shape[1]), np.float32)
    offsets = np.zeros(2**depth - 1, np.float32)
    parts = {0: np.arange(len(sample))}
    for node in range(len(offsets)):
        rows = parts.pop(node)
        direction = rng.normal(size=sample.shape[1])
        if len(rows) > 1:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            direction = direction * 0.1 + (a - b) * 3
        normals[node] = direction / np.linalg.norm(direction)
        along = sample[rows] @ normals[node]
        offsets[node] = np.median(along) if len(rows) else 0
        parts[2 * node + 1], parts[2 * node + 2] = rows[along <= offsets[node]], rows[along > offsets[node]]
    return Tree(normals, offsets)


def nearest_leaves(trees: list[Tree], vector: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` most promising leaves (tree, node) over all trees.

    One queue serves the whole forest: it holds open branches by how far, in squares, the
    vector lies on the wrong side of the hyperplanes on the way there.
    """
    sides = [t.normals @ vector - t.offsets for t in trees]
    queue, found = [(0.0, i, 0) for i in range(len(trees))], []
    while queue and len(found) < count:
        wrong, tree, node = heapq.heappop(queue)
        side = sides[tree]
        while node < len(side):
            near = 2 * node + 1 + int(side[node] > 0)
            heapq.heappush(queue, (wrong + float(side[node]) ** 2, tree, 4 * node + 3 - near))
            node = near
        found.append((tree, node))
    return found


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return (vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))).astype(np.float32)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 12,
    leaf_rows: int = 400,
    visited: float = 0.07,
    sample_rows: int = 50_000,
    seed: int = 11,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query, its ``k`` nearest other vectors by cosine.

    The forest's hyperplanes are fitted on at most ``sample_rows`` vectors; every vector is
    then sorted into one leaf of each tree. A query visits the most promising leaves of the
    forest, at least 96 and the share ``visited`` of all, and ranks their vectors exactly, in
    double precision. A share keeps recall steady as tables grow even for vectors without
    clusters; clustered ones need a much smaller share.

    Equal vectors are indexed and searched once, with their ``k + 1`` smallest ids, which is
    all a query can need of them. ``queries`` are rows of ``vectors``. Null or zero vectors,
    vectors with a null or non-finite component and vectors of an uncommon length take no
    part. Returns ``query_id``, ``rank`` from 1, the id and ``score``; ties go to the smaller
    id. Repeated ids count as one row. Other columns are not read.
    """
    spark = vectors.sparkSession
    finite = F.forall("_v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("_v", lambda x: x != 0)
    read = lambda df: df.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_v")).where(F.col("_id").isNotNull() & finite)
    usual = read(vectors).groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length, total = usual or (0, 0)
    valid = read(vectors).where(F.size("_v") == length)
    by_id = Window.partitionBy("_v").orderBy("_id")
    points = valid.withColumn("_n", F.dense_rank().over(by_id)).where(F.col("_n") <= k + 1)
    points = points.groupBy("_v").agg(F.sort_array(F.collect_set("_id")).alias("ids"))

    share = min(1.0, sample_rows * 0.95 / max(1, total))
    sample = valid.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < share * (1 << 30)).limit(sample_rows).orderBy("_id").toPandas()
    depth = max(0, int(np.ceil(np.log2(max(1, total) / leaf_rows))))
    depth = min(depth, max(0, int(np.log2(max(1, len(sample) / 8)))))
    leaves = max(96, int(visited * trees * 2**depth))
    rng = np.random.default_rng(seed)
    forest = spark.sparkContext.broadcast([grow_tree(_unit(sample["_v"]), depth, rng) for _ in range(trees)] if len(sample) else [])

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            unit = _unit(frame["_v"])
            for i, tree in enumerate(forest.value):
                yield frame.assign(leaf=(i << 40) + tree.leaves(unit))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[(t << 40) + n for t, n in nearest_leaves(forest.value, v, leaves)] for v in _unit(frame["_v"])]
            yield frame.assign(leaf=found)[["_point", "_v", "leaf"]]

    def rank(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(found) and len(asked):
            at, first = np.stack(found["_v"].to_numpy()).astype(np.float64), found["ids"].str[0].to_numpy()
            norms = np.sqrt((at * at).sum(axis=1))
            for start in range(0, len(asked), 256):
                some = asked.iloc[start : start + 256]
                wanted = np.stack(some["_v"].to_numpy()).astype(np.float64)
                rough = (wanted / np.sqrt((wanted * wanted).sum(axis=1, keepdims=True))) @ (at / norms[:, None]).T
                last = max(0, len(at) - k - 1)
                limit = np.partition(rough, last, axis=1)[:, last] - 1e-9
                for point, v, near in zip(some["_point"], wanted, rough >= limit[:, None], strict=True):
                    near = np.flatnonzero(near)
                    score = (at[near] * v).sum(axis=1) / (norms[near] * np.sqrt((v * v).sum()))
                    for i in np.lexsort((first[near], -score))[: k + 1]:
                        rows.append((point, found["ids"].iloc[near[i]], score[i]))
        return pd.DataFrame(rows, columns=["_point", "ids", "score"])

    ids = f"array<{dict(points.dtypes)['ids'][6:-1]}>"
    vector, key = dict(points.dtypes)["_v"], dict(valid.dtypes)["_id"]
    indexed = points.mapInPandas(index, f"_v {vector}, ids {ids}, leaf long")
    wanted = read(queries).where(F.size("_v") == length).distinct()
    asked = wanted.groupBy("_v").agg(F.min("_id").alias("_point"))
    visits = asked.mapInPandas(search, f"_point {key}, _v {vector}, leaf array<long>").withColumn("leaf", F.explode("leaf"))
    near = indexed.groupBy("leaf").cogroup(visits.groupBy("leaf")).applyInPandas(rank, f"_point {key}, ids {ids}, score double")
    best = Window.partitionBy("_point").orderBy(F.desc("score"), "_id")
    near = near.groupBy("_point", "ids").agg(F.max("score").alias("score")).select("_point", "score", F.explode("ids").alias("_id"))
    near = near.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
    lists = near.groupBy("_point").agg(F.sort_array(F.collect_list(F.struct("_n", "_id", "score"))).alias("_near"))

    others = F.slice(F.filter("_near", lambda x: x["_id"] != F.col("query_id")), 1, k)
    return (
        wanted.join(asked, "_v")
        .select(F.col("_id").alias("query_id"), "_point")
        .join(lists, "_point")
        .select("query_id", F.posexplode(others).alias("_place", "_hit"))
        .select("query_id", (F.col("_place") + 1).alias("rank"), F.col("_hit._id").alias(id_col), F.col("_hit.score").alias("score"))
    )
