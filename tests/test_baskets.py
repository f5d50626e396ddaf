"""Prior order lines, product-period base and features on a hand-sized basket fixture."""

from __future__ import annotations

import math

from shelfcast.operators import baskets

ORDERS = [
    # order_id, user_id, eval_set, order_number, dow, hour, days_since_prior_order
    (1, 1, "prior", 1, 0, 9, None),
    (2, 1, "prior", 4, 1, 9, 7.0),
    (3, 1, "prior", 5, 2, 9, 3.0),
    (4, 1, "prior", 9, 3, 9, 10.0),
    (5, 1, "train", 10, 4, 9, 2.0),
    (6, 2, "prior", 5, 5, 9, 5.0),
    (7, 2, "Prior", 6, 5, 9, 5.0),
]
LINES = [
    (1, 7, 1, 0), (1, 99, 2, 0), (2, 7, 3, 1), (3, 7, 2, 1), (4, 7, 1, 1), (5, 7, 1, 1),
    (6, 7, 4, 0), (6, 7, 5, 0), (7, 7, 1, 1), (42, 7, 1, 0),
]


def _tables(spark):
    orders = spark.createDataFrame(
        ORDERS,
        "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double",
    )
    lines = spark.createDataFrame(LINES, "order_id bigint, product_id bigint, add_to_cart_order int, reordered int")
    products = spark.createDataFrame([(7, "Seven", 3, 1)], "product_id bigint, product_name string, aisle_id int, department_id int")
    return orders, lines, products


def test_prior_lines_match_exact_label(spark):
    orders, lines, _ = _tables(spark)
    prior = baskets.prior_order_lines(orders, lines)
    ids = sorted(r["order_id"] for r in prior.collect())
    assert ids == [1, 1, 2, 3, 4, 6, 6]  # 'Prior', the train order and the orphan line drop
    assert {r["order_id"]: r["week_id"] for r in prior.collect()} == {1: 0, 2: 0, 3: 1, 4: 2, 6: 1}


def test_product_period_base_and_features(spark):
    orders, lines, products = _tables(spark)
    base = baskets.product_period_base(baskets.prior_order_lines(orders, lines), products)
    rows = {r["week_id"]: r for r in base.collect()}
    assert set(rows) == {0, 1, 2}
    assert (rows[0]["units_sold"], rows[0]["reorder_units"], rows[0]["order_count"]) == (2, 1, 2)
    assert rows[0]["avg_add_to_cart_order"] == 2 and rows[0]["avg_days_since_prior_order"] == 7
    assert (rows[1]["units_sold"], rows[1]["reorder_units"], rows[1]["order_count"]) == (3, 1, 2)
    assert math.isclose(rows[1]["avg_add_to_cart_order"], 11 / 3)
    assert math.isclose(rows[1]["avg_days_since_prior_order"], 13 / 3)
    feats = {r["week_id"]: r for r in baskets.product_period_features(base).collect()}
    assert set(feats) == {1, 2}
    assert (feats[1]["lag_1_units"], feats[1]["lag_2_units"], feats[1]["rolling_4w_mean"], feats[1]["rolling_4w_std"]) == (2, None, 2, 0)
    assert (feats[2]["lag_1_units"], feats[2]["lag_2_units"], feats[2]["rolling_4w_mean"]) == (3, 2, 2.5)
    assert math.isclose(feats[2]["rolling_4w_std"], 0.707107, abs_tol=1e-6)


def test_partials_merge_to_the_same_base(spark):
    orders, lines, products = _tables(spark)
    prior = baskets.prior_order_lines(orders, lines)
    whole = baskets.product_period_base(prior, products)
    first, second = prior.where("order_id <= 3"), prior.where("order_id > 3")
    parts = baskets.product_order_partials(first, products).unionByName(baskets.product_order_partials(second, products))
    merged = baskets.base_from_partials(parts)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, merged.select(*whole.columns).collect()))


def test_orphans_and_cadence(spark):
    orders, lines, products = _tables(spark)
    orphans = {(r["line_table"], r["reason"]): (r["lines"], r["distinct_ids"])
               for r in baskets.order_line_orphans({"prior": lines}, orders, products).collect()}
    assert orphans == {("prior", "missing_order"): (1, 1), ("prior", "missing_product"): (1, 1)}
    cadence = {r["user_id"]: r for r in baskets.user_order_cadence(orders).collect()}
    assert cadence[1]["last_eval_set"] == "train" and cadence[1]["last_order_number"] == 10
    assert cadence[2]["orders"] == 2 and cadence[2]["last_eval_set"] == "Prior"


def test_user_product_reorder_features(spark):
    # Made-up orders: the product is repeated within order 1 and bought again in order 2.
    orders = spark.createDataFrame(
        [(1, 7, "prior", 1), (2, 7, "prior", 6), (3, 7, "train", 7)], "order_id LONG, user_id LONG, eval_set STRING, order_number INT"
    )
    lines = spark.createDataFrame([(1, 5, 0), (1, 5, 0), (2, 5, 1), (3, 5, 1)], "order_id LONG, product_id LONG, reordered LONG")
    row = baskets.user_product_reorder_features(orders, lines).first()
    assert (row["user_id"], row["product_id"], row["orders"], row["last_week_id"]) == (7, 5, 2, 1)
    assert abs(row["reorder_share"] - 1 / 3) < 1e-12


def test_distinct_orders_need_no_second_shuffle_of_the_lines(spark):
    orders = spark.createDataFrame([(1, 7, 1, "prior", None)], "order_id long, user_id long, order_number int, eval_set string, days_since_prior_order double")
    lines = spark.createDataFrame([(1, 5, 1, 0), (1, 5, 2, 1)], "order_id long, product_id long, add_to_cart_order int, reordered int")
    found = baskets.user_product_reorder_features(orders, lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and plan.count("Exchange hashpartitioning") == 3
    assert [tuple(r) for r in found.collect()] == [(7, 5, 1, 0, 0.5)]


def test_product_pairs_meet_in_tasks_of_bounded_size(spark):
    """Both sides of the pair join are dealt out by a number of rows, not by compressed bytes."""
    lines = spark.createDataFrame([(i // 3, i % 5) for i in range(30)], "order_id long, product_id long")
    products = spark.createDataFrame([(i,) for i in range(5)], "product_id long")
    plan = baskets.product_pair_affinity(lines, products)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line and "_a#" in line and "_b#" in line]
    assert len(dealt) == 2
