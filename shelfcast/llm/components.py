"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import checkpointed


def _moves(edges: DataFrame, turn: int) -> DataFrame:
    """Where each node moves in this round: to its lowest neighbour, or on to that one's.

    Nodes are ordered by themselves in the first round, by a fresh hash later. Two nodes can
    be each other's lowest neighbour; then the lower one stays.
    """

    def height(node: str) -> Column:
        return F.xxhash64(F.lit(turn), node) if turn else F.col(node)

    both = edges.union(edges.select("b", "a")).select(F.col("a").alias("node"), F.col("b").alias("next"))
    lowest = F.min(F.struct(height("next"), F.col("next")))["next"] if turn else F.min("next")
    first = checkpointed(both.groupBy("node").agg(lowest.alias("next")))
    onward = first.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
    stays = (F.col("beyond") == F.col("node")) & (height("node") < height("next"))
    target = F.when(stays, F.col("node")).when(height("beyond") > height("next"), F.col("next")).otherwise(F.col("beyond"))
    return first.join(onward, "next").select("node", target.alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (``a``, ``b``) with one node of its component.

    Repeated edges count once; tasks that see the same group may each report it. In each round
    the nodes move and take their edges along, until no edge is left. Stars
    vanish in a round or two, and long chains shrink by a constant factor each time. Minima
    are combined before the shuffle, so a node with very many neighbours does not gather
    them in one task. Returns ``node`` and ``component``, for nodes that have an edge to
    another node.
    """
    edges, rounds = checkpointed(edges.where("a != b").select("a", "b").distinct()), []
    while not rounds or edges.count():
        moved = checkpointed(_moves(edges, len(rounds)))
        rounds.append(moved)
        ends = [moved.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")) for end in ("a", "b")]
        edges = checkpointed(
            edges.join(ends[0], "a").join(ends[1], "b").where("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct()
        )
    labels = rounds.pop()
    for moved in reversed(rounds):
        later = labels.select(F.col("node").alias("component"), F.col("component").alias("_last"))
        labels = moved.join(later, "component", "left").select("node", F.coalesce("_last", "component").alias("component"))
    return labels
