"""Declared column types of the raw inputs and of the derived tables.

Raw tables are matched to these declarations by column name, never by position, and cast
strictly (ANSI casts raise on values that do not fit). The wide daily unit table has a
fixed set of id columns followed by one column per day whose names start with ``d_``.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
REVENUE = T.DecimalType(38, 4)
PRICE_SUM = T.DecimalType(28, 4)

# Series id columns of the wide daily unit file, in file order.
SERIES_ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
# Prefix of the day columns of the wide file (d_1, d_2, ...), matching the calendar's d.
DAY_PREFIX = "d_"

RAW_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "retail_calendar": [
        ("date", T.DateType()),
        ("wm_yr_wk", T.IntegerType()),
        ("weekday", T.StringType()),
        ("wday", T.IntegerType()),
        ("month", T.IntegerType()),
        ("year", T.IntegerType()),
        ("d", T.StringType()),
        ("event_name_1", T.StringType()),
        ("event_type_1", T.StringType()),
        ("event_name_2", T.StringType()),
        ("event_type_2", T.StringType()),
        ("snap_CA", T.IntegerType()),
        ("snap_TX", T.IntegerType()),
        ("snap_WI", T.IntegerType()),
    ],
    "sell_prices": [
        ("store_id", T.StringType()),
        ("item_id", T.StringType()),
        ("wm_yr_wk", T.IntegerType()),
        ("sell_price", PRICE),
    ],
    "price_requests": [
        ("request_id", T.LongType()),
        ("item_id", T.StringType()),
        ("store_id", T.StringType()),
        ("new_price", PRICE),
    ],
    "basket_orders": [
        ("order_id", T.LongType()),
        ("user_id", T.LongType()),
        ("eval_set", T.StringType()),
        ("order_number", T.IntegerType()),
        ("order_dow", T.IntegerType()),
        ("order_hour_of_day", T.IntegerType()),
        ("days_since_prior_order", T.DoubleType()),
    ],
    "order_lines_prior": [
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("add_to_cart_order", T.IntegerType()),
        ("reordered", T.IntegerType()),
    ],
    "order_lines_train": [
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("add_to_cart_order", T.IntegerType()),
        ("reordered", T.IntegerType()),
    ],
    "products": [
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("aisle_id", T.IntegerType()),
        ("department_id", T.IntegerType()),
    ],
    "aisles": [("aisle_id", T.IntegerType()), ("aisle", T.StringType())],
    "departments": [("department_id", T.IntegerType()), ("department", T.StringType())],
}

# The wide file: its id columns; day columns are found by prefix and typed BIGINT.
WIDE_ID_COLUMNS: list[tuple[str, T.DataType]] = [(c, T.StringType()) for c in SERIES_ID_COLUMNS]
DAY_TYPE = T.LongType()

EVENT_COLUMNS = ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]

# Weekly fact columns, in table order.
WEEKLY_FACT_COLUMNS = [
    "item_id",
    "dept_id",
    "cat_id",
    "store_id",
    "state_id",
    "wm_yr_wk",
    "week_start_date",
    "units_sold",
    "sell_price",
    "revenue",
    *EVENT_COLUMNS,
    "snap_flag",
]

# Columns the weekly feature build adds, in table order.
WEEKLY_FEATURE_EXTRA_COLUMNS = [
    "lag_1_units",
    "lag_2_units",
    "lag_4_units",
    "rolling_4w_units_mean",
    "rolling_4w_units_std",
    "lag_1_price",
    "price_sum_4w",
    "price_count_4w",
    "rolling_4w_price_mean",
    "historical_min_price",
    "historical_max_price",
    "price_change_pct_1w",
    "price_vs_rolling_4w_pct",
    "promo_flag",
    "discount_pct",
]
WEEKLY_FEATURE_COLUMNS = WEEKLY_FACT_COLUMNS + WEEKLY_FEATURE_EXTRA_COLUMNS

# The demand model's 13 inputs, in their fixed order. Historical price bounds use later
# weeks and are never features; ids, events and calendar columns are not features either.
DEMAND_FEATURES = [
    "lag_1_units",
    "lag_2_units",
    "lag_4_units",
    "rolling_4w_units_mean",
    "rolling_4w_units_std",
    "sell_price",
    "lag_1_price",
    "rolling_4w_price_mean",
    "price_change_pct_1w",
    "price_vs_rolling_4w_pct",
    "promo_flag",
    "discount_pct",
    "snap_flag",
]

# Columns kept by the time split, in order, before the split label.
SPLIT_COLUMNS = [
    "item_id",
    "dept_id",
    "cat_id",
    "store_id",
    "state_id",
    "wm_yr_wk",
    "week_start_date",
    "units_sold",
    "sell_price",
    "lag_1_units",
    "lag_2_units",
    "lag_4_units",
    "rolling_4w_units_mean",
    "rolling_4w_units_std",
    "lag_1_price",
    "rolling_4w_price_mean",
    "price_change_pct_1w",
    "price_vs_rolling_4w_pct",
    "promo_flag",
    "discount_pct",
    "snap_flag",
]

# Product-period base columns, in table order.
PRODUCT_BASE_COLUMNS = [
    "week_id",
    "product_id",
    "department_id",
    "aisle_id",
    "units_sold",
    "reorder_units",
    "order_count",
    "avg_add_to_cart_order",
    "avg_days_since_prior_order",
]
PRODUCT_FEATURE_COLUMNS = PRODUCT_BASE_COLUMNS + [
    "lag_1_units",
    "lag_2_units",
    "lag_4_units",
    "rolling_4w_mean",
    "rolling_4w_std",
]

# Inputs of the basket demand model, in the order of the basket forecast request: the
# product's department and aisle, the period's order and reorder measures, and the lag and
# trailing statistics of earlier periods.
BASKET_FEATURES = [
    "department_id",
    "aisle_id",
    "order_count",
    "reorder_units",
    "avg_add_to_cart_order",
    "avg_days_since_prior_order",
    "lag_1_units",
    "lag_2_units",
    "lag_4_units",
    "rolling_4w_mean",
    "rolling_4w_std",
]
