"""Helpers shared by the operators."""

from __future__ import annotations

from shelfcast.operators import quality, retail
from shelfcast.operators.common import split_by_key


def test_rows_are_told_apart_by_key_without_moving_them(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, text string")
    found, other = split_by_key(rows, spark.createDataFrame([(1,), (1,), (7,)], "k long"), "k")
    assert sorted(r.text for r in found.collect()) == ["a", "b"]
    assert sorted(r.text for r in other.collect()) == ["c", "d"]
    for part in (found, other):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_rows_of_wrong_keys_are_compared(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (None, "e")], "k long, text string")
    found = quality.key_violations({"t": (rows, ["k"])}, n_keys=1)
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.key_1, r.occurrences, r.distinct_rows) for r in found.collect()} == {("2", 2, 1), ("3", 2, 2), (None, 1, 1)}


def test_series_delivered_once_stay_in_place(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 5)], "id string, d_1 long")
    merged = retail.merge_deliveries(rows)
    assert "LeftAnti" in merged._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 5)]
