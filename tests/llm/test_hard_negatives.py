"""Hard negatives against a plain search over all rows; all vectors are made up for these tests."""

from __future__ import annotations

import math

import numpy as np

from shelfcast.llm import hard_negatives
from shelfcast.llm.hard_negatives import mine_hard_negatives, packed_scores

ROWS = "vec_id long, embedding array<float>, label int, rank string"


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for most in (1, 3, 150, 5_000, 10**7):
        anchors, rows = rng.integers(-most, most + 1, (5, 16)), rng.integers(-most, most + 1, (11, 16))
        assert (packed_scores(anchors, rows) == anchors @ rows.T).all()
    assert packed_scores(np.zeros((2, 3), np.int64), np.zeros((1, 3), np.int64)).tolist() == [[0], [0]]


def test_negatives_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=4), 1)], int(rng.integers(3))) for i in range(200)]
    rows += [(200 + i, rows[5][1], i % 3) for i in range(60)]
    odd = [(300, None, 1), (301, [1.0, None, 0.0, 0.0], 1), (302, [math.nan] * 4, 1), (303, [1.0] * 4, None), (304, [1.0], 1), (305, [], 1), (None, [1.0] * 4, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:3]], ROWS)
    found = mine_hard_negatives(table, table.where("vec_id % 10 = 0"), positives=3, negatives=4)

    whole = np.array([[math.floor(256 * float(np.float32(x))) for x in v] for _, v, _ in rows])
    labels, want = np.array([label for *_, label in rows]), set()
    for i in range(0, len(rows), 10):
        scores = whole @ whole[i]
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], j))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:3]:
            fits = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            want |= {(i, p, n, j, scores[p], scores[j]) for n, j in enumerate(fits[:4], 1)}
    got = [tuple(r) for r in found.collect()]
    assert set(got) == want and len(got) == len(want)


def test_empty_table(spark):
    table = spark.createDataFrame([], ROWS)
    assert mine_hard_negatives(table, table).count() == 0
