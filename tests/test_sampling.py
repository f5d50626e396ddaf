"""Laws of the seeded training sample."""

from __future__ import annotations

from collections import Counter

from shelfcast.operators import modeling


def _split(spark):
    # Made-up split rows with repeats: ten copies of one row, and distinct others.
    rows = [("A", 1, "train")] * 10 + [(f"I{i}", i, "train") for i in range(40)] + [(f"T{i}", i, "test") for i in range(15)]
    return spark.createDataFrame(rows, "item_id string, wm_yr_wk int, split string")


def test_sample_sizes_subset_and_rerun(spark):
    split = _split(spark)
    caps = {"train": 20, "test": 100}
    a = modeling.sampled_training_set(split, caps, seed=42)
    rows = [tuple(r) for r in a.collect()]
    sizes = Counter(r[2] for r in rows)
    assert sizes == {"train": 20, "test": 15}
    source = Counter(tuple(r) for r in split.collect())
    drawn = Counter(rows)
    assert all(drawn[k] <= source[k] for k in drawn)
    b = modeling.sampled_training_set(split.repartition(5), caps, seed=42)
    assert sorted(rows) == sorted(tuple(r) for r in b.collect())
    c = modeling.sampled_training_set(split, caps, seed=7)
    assert sorted(rows) != sorted(tuple(r) for r in c.collect())


def test_uncapped_split_is_kept_whole(spark):
    split = _split(spark)
    out = modeling.sampled_training_set(split, {"train": 1000, "test": 1000})
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in split.collect())


def test_the_smallest_keys_are_drawn_exactly(spark, monkeypatch):
    """With very few key ranges, one of them is taken in part."""
    split = _split(spark)
    whole = modeling.sampled_training_set(split, {"train": 17}).collect()
    monkeypatch.setattr(modeling, "SAMPLE_RANGES", 3)
    few = modeling.sampled_training_set(split, {"train": 17}).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, few)) and Counter(r.split for r in few) == {"train": 17, "test": 15}
    assert modeling.sampled_training_set(split.limit(0)).count() == 0
