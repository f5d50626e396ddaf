"""Customer segments on small baskets made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfcast.operators import segments
from shelfcast.plans import basket_jobs

HABITS = "user_id long, orders long, mean_days_between double, lines_per_order double, reorder_share double"


def test_habits_count_lines_of_prior_orders(spark):
    orders = [(1, 7, "prior", 1, None), (2, 7, "prior", 2, 4.0), (3, 7, "train", 3, 8.0), (4, 8, "test", 1, None), (5, 7, "prior", 4, 6.0)]
    lines = [(1, 0), (1, 0), (1, 1), (2, 1), (3, 1), (99, 1)]
    found = segments.customer_habits(
        spark.createDataFrame(orders, "order_id long, user_id long, eval_set string, order_number int, days_since_prior_order double"),
        spark.createDataFrame(lines, "order_id long, reordered int"),
    )
    assert {tuple(r) for r in found.collect()} == {(7, 4, 6.0, 2.0, 0.5), (8, 1, None, None, None)}


def test_similar_customers_share_a_segment(spark):
    rng = random.Random(3)
    rows = [(100 * g + i, 10 * g + 5, 3.0 * (5 - g) + rng.random(), 4.0 * (g % 3) + rng.random(), 0.5) for g in range(5) for i in range(10 + 5 * g)]
    found = segments.customer_segments(spark.createDataFrame(rows, HABITS)).collect()
    assert {(r.user_id // 100, r.segment) for r in found} == {(g, 5 - g) for g in range(5)}


@pytest.mark.parametrize("different", [0, 1, 3])
def test_few_different_customers(spark, different):
    rows = [(i, 1 + i % different, None, None, None) for i in range(12)] if different else []
    found = segments.customer_segments(spark.createDataFrame(rows, HABITS)).collect()
    assert len(found) == len(rows) and len({r.segment for r in found}) == different


def test_customers_lie_nearest_to_their_own_segment(spark, small_dir):
    found = basket_jobs.customer_segments(spark, small_dir).toPandas()
    values = found[segments.HABITS].astype(float)
    scaled = ((values - values.mean()) / values.std(ddof=0)).fillna(0.0)
    centres = scaled.groupby(found["segment"]).mean()
    away = np.linalg.norm(scaled.to_numpy()[:, None] - centres.to_numpy(), axis=2)
    assert sorted(centres.index) == [1, 2, 3, 4, 5] and found["user_id"].is_unique
    assert (centres.index[away.argmin(axis=1)] != found["segment"]).sum() <= max(1, len(found) // 100)
    assert found["segment"].value_counts().sort_index().is_monotonic_decreasing
