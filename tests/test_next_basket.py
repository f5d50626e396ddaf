"""Product pairs and the reorder model on small baskets made up for these tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfcast.operators import baskets

ORDERS = "order_id long, user_id long, eval_set string, order_number int, days_since_prior_order double"
LINES = "order_id long, product_id long, add_to_cart_order int, reordered int"


@pytest.mark.parametrize("part_size", [3, 200])
def test_pairs_match_a_plain_count(spark, part_size):
    rng = random.Random(4)
    held = {order: set(rng.sample(range(12), rng.randint(1, 6))) for order in range(30)} | {99: set(range(12))}
    lines = [(o, p) for o, ps in held.items() for p in ps for _ in range(rng.randint(1, 3))]
    # Product 11 is missing from the catalogue, which lists product 0 twice.
    products = spark.createDataFrame([(p,) for p in [0, *range(11)]], "product_id long")
    found = baskets.product_pair_affinity(spark.createDataFrame(lines, "order_id long, product_id long"), products, part_size)

    held = {o: kept for o, ps in held.items() if (kept := ps - {11})}
    alone = Counter(p for ps in held.values() for p in ps)
    together = Counter(pair for ps in held.values() for pair in combinations(sorted(ps), 2))
    rows = found.collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in rows} == together and len(rows) == len(together)
    for r in rows:
        a, b, n = alone[r.product_a], alone[r.product_b], r.orders_together
        assert (r.share_of_a, r.share_of_b, r.lift) == pytest.approx((n / a, n / b, n * len(held) / (a * b)))


def _baskets(spark):
    """60 users who always rebuy product 1 and never product 2; the last order of half is unknown."""
    orders, lines = [], []
    for user in range(60):
        for number in range(1, 5):
            order = user * 10 + number
            orders.append((order, user, "prior" if number < 4 else ("train", "test")[user % 2], number, 7.0))
            lines += [(order, 1, 1, int(number > 1))] + ([(order, 2 + user % 3, 2, 0)] if number == 1 else [])
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES)
