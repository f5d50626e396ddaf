"""Online-grocery basket building blocks.

Order lines are the largest table and one product holds about a tenth of them. Every
aggregation here combines map-side first, so the hot product reaches the shuffle as one
partial row per task; the distinct order count is planned by Spark as a two-step
aggregation keyed first by (group, order), which spreads the hot product across tasks.
The product-period windows run on the aggregated rows, which per product are bounded by
the number of order buckets, not by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.common import BROADCAST_MAX_KEYS, ROWS_PER_TASK, broadcast_if_small, merge_dealt, tasks_for
from shelfcast.session import checkpointed

PRIOR = "prior"
PRODUCT_PERIOD_KEYS = ["week_id", "product_id", "department_id", "aisle_id"]


def bucket_of_order() -> Column:
    """Four consecutive orders of a user share a bucket."""
    return F.expr("(order_number - 1) div 4").cast("int")


def lines_of_orders(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to their orders; both are dealt out by order, about equally many lines to a task.

    The rows stay dealt that way, so counting the distinct orders of a group needs no further
    shuffle of the lines.
    """
    return merge_dealt(lines, orders, ["order_id"], tasks_for(lines), how)


def prior_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of orders whose ``eval_set`` is exactly 'prior', with the order bucket.

    ``week_id`` is ``(order_number - 1) div 4``: a bucket of four consecutive orders of the
    user, not a calendar week. Lines without a matching order drop; repeats stay.
    """
    prior = orders.where(F.col("eval_set") == F.lit(PRIOR)).select(
        "order_id",
        bucket_of_order().alias("week_id"),
        "days_since_prior_order",
    )
    joined = lines_of_orders(lines, prior)
    return joined.select(
        "order_id",
        "week_id",
        "days_since_prior_order",
        "product_id",
        "add_to_cart_order",
        "reordered",
    )


def product_period_base(prior_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll prior lines up to product and order bucket; unknown products drop.

    The lines are aggregated before the product join, so a product in a tenth of all lines
    meets its catalogue row as one row per bucket.
    """
    periods = prior_lines.groupBy("week_id", "product_id").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("reordered").cast("bigint").alias("reorder_units"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg("add_to_cart_order").cast("double").alias("avg_add_to_cart_order"),
        F.avg("days_since_prior_order").cast("double").alias("avg_days_since_prior_order"),
    )
    # A product listed twice in the catalogue counts its lines twice, as a plain join would.
    listed = products.groupBy("product_id", "department_id", "aisle_id").agg(F.count(F.lit(1)).alias("_listed"))
    return periods.join(listed, "product_id").select(
        *PRODUCT_PERIOD_KEYS,
        (F.col("units_sold") * F.col("_listed")).alias("units_sold"),
        (F.col("reorder_units") * F.col("_listed")).alias("reorder_units"),
        "order_count",
        "avg_add_to_cart_order",
        "avg_days_since_prior_order",
    )


def user_product_reorder_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user and product of prior orders: orders with it, latest order bucket, reorder share.

    The rows are dealt out by user, about equally many lines to a task.
    """
    users = orders.where(F.col("eval_set") == F.lit(PRIOR)).select("order_id", "user_id", bucket_of_order().alias("week_id"))
    held = lines_of_orders(lines, users).groupBy("user_id", "product_id", "order_id").agg(
        F.max("week_id").alias("week_id"), F.sum("reordered").alias("reordered"), F.count(F.lit(1)).alias("lines")
    )
    return (
        held.repartition(tasks_for(lines, ROWS_PER_TASK // 4), "user_id")
        .groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.max("week_id").alias("last_week_id"),
            (F.sum("reordered") / F.sum("lines")).alias("reorder_share"),
        )
    )


def product_pair_affinity(prior_lines: DataFrame, products: DataFrame, part_size: int = 200) -> DataFrame:
    """Pairs of products bought together, and how much more often than chance.

    An order holds a product or not: repeated lines and cart positions do not matter. Products
    missing from the catalogue are left out. ``lift`` is the number of orders with both products
    against the number expected if they were bought independently.

    The products of an order meet in parts of about ``part_size``, each pair of parts on its own,
    so the pairs of a huge order are counted by many tasks. Both sides are dealt out about equally
    many rows to a task.
    """
    known = products.select("product_id").distinct()
    held = prior_lines.select("order_id", "product_id").distinct().join(broadcast_if_small(known), "product_id", "left_semi")
    held = checkpointed(held)
    bought = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = held.select("order_id").distinct().count()

    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / part_size).cast("int")
    tasks, meeting = tasks_for(held), ["order_id", "_a", "_b"]
    dealt = held.repartition(tasks, "order_id").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("product_id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    a = dealt.select("order_id", F.col("part").alias("_a"), F.col("other").alias("_b"), F.col("product_id").alias("product_a"))
    b = dealt.select("order_id", F.col("other").alias("_a"), F.col("part").alias("_b"), F.col("product_id").alias("product_b"))
    pairs = a.repartition(tasks, *meeting).join(b.repartition(tasks, *meeting).hint("merge"), meeting).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))

    counts = broadcast_if_small(bought)
    for side in ("a", "b"):
        together = together.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"_{side}")), f"product_{side}")
    n = F.col("orders_together").cast("double")
    return together.select(
        "product_a",
        "product_b",
        "orders_together",
        (n / F.col("_a")).alias("share_of_a"),
        (n / F.col("_b")).alias("share_of_b"),
        (n * all_orders / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
    )


def product_period_features(base: DataFrame) -> DataFrame:
    """Unit lags and trailing mean and sample deviation per product over order buckets.

    Offsets count rows of the product ordered by ``week_id``. The trailing frame is the up
    to four rows before the current one; the deviation of a single value is 0. Each
    product's first row, the only one without ``lag_1_units``, is dropped.
    """
    w = Window.partitionBy("product_id").orderBy("week_id")
    prev4 = w.rowsBetween(-4, -1)
    units = F.col("units_sold").cast("double")
    out = base.select(
        *schemas.PRODUCT_BASE_COLUMNS,
        F.lag(units, 1).over(w).alias("lag_1_units"),
        F.lag(units, 2).over(w).alias("lag_2_units"),
        F.lag(units, 4).over(w).alias("lag_4_units"),
        F.avg(units).over(prev4).alias("rolling_4w_mean"),
        F.coalesce(F.stddev_samp(units).over(prev4), F.lit(0.0)).alias("rolling_4w_std"),
    )
    return out.where(F.col("lag_1_units").isNotNull())


def order_line_orphans(
    line_tables: dict[str, DataFrame], orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Lines naming an order or a product that does not exist, per line table and reason."""
    order_ids = orders.select("order_id")
    product_ids = broadcast_if_small(products.select("product_id").distinct(), BROADCAST_MAX_KEYS)
    parts = []
    for name, lines in line_tables.items():
        missing_order = lines_of_orders(lines.select("order_id"), order_ids, "left_anti").select(
            F.lit(name).alias("line_table"),
            F.lit("missing_order").alias("reason"),
            F.col("order_id").alias("missing_id"),
        )
        missing_product = lines.join(product_ids, "product_id", "left_anti").select(
            F.lit(name).alias("line_table"),
            F.lit("missing_product").alias("reason"),
            F.col("product_id").alias("missing_id"),
        )
        parts += [missing_order, missing_product]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("line_table", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("missing_id").alias("distinct_ids")
    )


def department_period_units(base: DataFrame, departments: DataFrame) -> DataFrame:
    """Units, reorders, products and reorder share per department and order bucket."""
    m = base.groupBy("department_id", "week_id").agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("reorder_units").cast("bigint").alias("reorder_units"),
        F.count_distinct("product_id").alias("products"),
    )
    names = departments.select("department_id", "department")
    joined = m.join(names, "department_id", "left")
    return joined.select(
        "department_id",
        "week_id",
        "department",
        "units_sold",
        "reorder_units",
        "products",
        (F.col("reorder_units") / F.col("units_sold")).alias("reorder_share"),
    )


def product_reorder_rate(prior_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: lines, reordered lines, orders and reorder rate; names as stored."""
    m = prior_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").cast("bigint").alias("reordered_lines"),
        F.count_distinct("order_id").alias("orders"),
    )
    joined = m.join(products.select("product_id", "product_name"), "product_id", "inner")
    return joined.select(
        "product_id",
        "product_name",
        "lines",
        "reordered_lines",
        "orders",
        (F.col("reordered_lines") / F.col("lines")).alias("reorder_rate"),
    )


def order_time_profile(orders: DataFrame) -> DataFrame:
    """Orders and prior orders per day of week and hour, with the share of all orders."""
    m = orders.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("eval_set") == F.lit(PRIOR)).alias("prior_orders"),
    )
    # The slot table has at most 7 x 24 rows; the grand total is a window over it.
    total = F.sum("orders").over(Window.partitionBy())
    return m.withColumn("share", F.col("orders") / total)


def user_order_cadence(orders: DataFrame) -> DataFrame:
    """Per user: orders, last order number, mean gap, capped gaps, last order's label."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_number").alias("last_order_number"),
        F.avg("days_since_prior_order").cast("double").alias("mean_days_between"),
        F.count_if(F.col("days_since_prior_order") == 30).alias("capped_gaps"),
        # Largest order number first, then the smallest label in byte order.
        F.min(F.struct(F.negative(F.col("order_number")), F.col("eval_set"))).alias("_last"),
    ).select(
        "user_id",
        "orders",
        "last_order_number",
        "mean_days_between",
        "capped_gaps",
        F.col("_last.eval_set").alias("last_eval_set"),
    )


def basket_size_by_order(lines: DataFrame) -> DataFrame:
    """Per order: lines, distinct products, reordered lines, deepest cart position."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("reordered").cast("bigint").alias("reordered_lines"),
        F.max("add_to_cart_order").alias("max_cart_position"),
    )


def product_order_partials(prior_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product period and order: line, reorder, cart and day sums and counts.

    These merge by plain sums, so batches of lines combine into the same product-period
    base as one pass; the distinct order count is the number of merged (period, order)
    rows.
    """
    partials = prior_lines.groupBy("week_id", "product_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").cast("bigint").alias("reorders"),
        F.sum("add_to_cart_order").cast("bigint").alias("cart_sum"),
        F.count("add_to_cart_order").alias("cart_n"),
        F.sum("days_since_prior_order").alias("days_sum"),
        F.count("days_since_prior_order").alias("days_n"),
    )
    return partials.join(products.select("product_id", "department_id", "aisle_id"), "product_id")


def merge_order_partials(partials: DataFrame) -> DataFrame:
    """Combine (period, order) partials of several batches into one row per product and order."""
    sums = ["lines", "reorders", "cart_sum", "cart_n", "days_sum", "days_n"]
    return partials.groupBy(*PRODUCT_PERIOD_KEYS, "order_id").agg(*(F.sum(c).alias(c) for c in sums))


def base_from_partials(partials: DataFrame) -> DataFrame:
    """The product-period base from (period, order) partials of any number of batches."""
    m = merge_order_partials(partials).groupBy(*PRODUCT_PERIOD_KEYS).agg(
        F.sum("lines").cast("bigint").alias("units_sold"),
        F.sum("reorders").cast("bigint").alias("reorder_units"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("cart_sum").alias("cart_sum"),
        F.sum("cart_n").alias("cart_n"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"),
    )
    return m.select(
        *PRODUCT_PERIOD_KEYS,
        "units_sold",
        "reorder_units",
        "order_count",
        F.try_divide(F.col("cart_sum").cast("double"), F.col("cart_n").cast("double")).alias(
            "avg_add_to_cart_order"
        ),
        F.try_divide(F.col("days_sum"), F.col("days_n").cast("double")).alias("avg_days_since_prior_order"),
    )
