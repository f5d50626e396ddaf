"""DuckDB SQL stating the results of the queries that plain SQL can state.

Every constant below is written against the raw tables, registered as views under their
own names (``unit_sales_wide``, ``retail_calendar``, ``sell_prices``, ``price_requests``,
``basket_orders``, ``order_lines_prior``, ``order_lines_train``, ``products``,
``departments``), and is an independent statement of what the Spark job of the same name
returns. Shared steps are written once as CTE fragments and composed.

Conventions that keep both engines exact: integer sums are cast to BIGINT; the trailing
base price is compared through its decimal sum and count; ranking measures are rounded
to 9 places; NULL ordering is always spelled out.
"""

from __future__ import annotations

# Daily rows, the calendar join, the weekly roll-up (largest event per column) and prices.
_FACT = """
daily AS (
    SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, CAST(units_sold AS BIGINT) AS units_sold
    FROM unit_sales_wide UNPIVOT INCLUDE NULLS (units_sold FOR d IN (COLUMNS('^d_[0-9]+$')))
),
days AS (
    SELECT dl.*, c.date, c.wm_yr_wk, c.event_name_1, c.event_type_1, c.event_name_2, c.event_type_2,
           CASE WHEN dl.state_id = 'CA' THEN c.snap_CA WHEN dl.state_id = 'TX' THEN c.snap_TX
                ELSE c.snap_WI END AS snap_flag
    FROM daily dl JOIN retail_calendar c ON dl.d = c.d
),
weeks AS (
    SELECT item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk,
           MIN(date) AS week_start_date, CAST(SUM(units_sold) AS BIGINT) AS units_sold,
           MAX(event_name_1) AS event_name_1, MAX(event_type_1) AS event_type_1,
           MAX(event_name_2) AS event_name_2, MAX(event_type_2) AS event_type_2,
           MAX(snap_flag) AS snap_flag
    FROM days GROUP BY item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk
),
fact AS (
    SELECT w.item_id, w.dept_id, w.cat_id, w.store_id, w.state_id, w.wm_yr_wk, w.week_start_date,
           w.units_sold, p.sell_price, CAST(w.units_sold * p.sell_price AS DECIMAL(38,4)) AS revenue,
           w.event_name_1, w.event_type_1, w.event_name_2, w.event_type_2, w.snap_flag
    FROM weeks w LEFT JOIN sell_prices p
      ON w.store_id = p.store_id AND w.item_id = p.item_id AND w.wm_yr_wk = p.wm_yr_wk
)"""

_FACT_FIRST = """
weeks_first AS (
    SELECT item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk,
           MIN(date) AS week_start_date, CAST(COALESCE(SUM(units_sold), 0) AS BIGINT) AS units_sold,
           arg_min(event_name_1, date) FILTER (WHERE event_name_1 IS NOT NULL) AS event_name_1,
           arg_min(event_type_1, date) FILTER (WHERE event_type_1 IS NOT NULL) AS event_type_1,
           arg_min(event_name_2, date) FILTER (WHERE event_name_2 IS NOT NULL) AS event_name_2,
           arg_min(event_type_2, date) FILTER (WHERE event_type_2 IS NOT NULL) AS event_type_2,
           MAX(snap_flag) AS snap_flag
    FROM days
    WHERE item_id IS NOT NULL AND dept_id IS NOT NULL AND cat_id IS NOT NULL
      AND store_id IS NOT NULL AND state_id IS NOT NULL
    GROUP BY item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk
),
fact_first AS (
    SELECT w.item_id, w.dept_id, w.cat_id, w.store_id, w.state_id, w.wm_yr_wk, w.week_start_date,
           w.units_sold, p.sell_price, CAST(w.units_sold * p.sell_price AS DECIMAL(38,4)) AS revenue,
           w.event_name_1, w.event_type_1, w.event_name_2, w.event_type_2, w.snap_flag
    FROM weeks_first w LEFT JOIN sell_prices p
      ON w.store_id = p.store_id AND w.item_id = p.item_id AND w.wm_yr_wk = p.wm_yr_wk
)"""

# Series order: week start, then the other fact columns, NULLs first.
_SERIES_ORDER = (
    "week_start_date ASC NULLS FIRST, sell_price ASC NULLS FIRST, units_sold ASC NULLS FIRST, "
    "dept_id ASC NULLS FIRST, cat_id ASC NULLS FIRST, state_id ASC NULLS FIRST, wm_yr_wk ASC NULLS FIRST, "
    "event_name_1 ASC NULLS FIRST, event_type_1 ASC NULLS FIRST, event_name_2 ASC NULLS FIRST, "
    "event_type_2 ASC NULLS FIRST, snap_flag ASC NULLS FIRST"
)
_SERIES_ORDER_DESC = _SERIES_ORDER.replace("ASC NULLS FIRST", "DESC NULLS LAST")
_LATEST_ORDER = _SERIES_ORDER_DESC + ", " + ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "lag_1_units", "lag_2_units", "lag_4_units", "rolling_4w_units_mean", "rolling_4w_units_std",
        "lag_1_price", "price_sum_4w", "price_count_4w", "historical_min_price", "historical_max_price",
    ]
)

_FEATURES = f"""
feat_windows AS (
    SELECT f.*,
           LAG(units_sold, 1) OVER w AS lag_1_units,
           LAG(units_sold, 2) OVER w AS lag_2_units,
           LAG(units_sold, 4) OVER w AS lag_4_units,
           AVG(units_sold) OVER w4 AS rolling_4w_units_mean,
           STDDEV_POP(units_sold) OVER w4 AS rolling_4w_units_std,
           LAG(sell_price, 1) OVER w AS lag_1_price,
           CAST(SUM(sell_price) OVER w4 AS DECIMAL(28,4)) AS price_sum_4w,
           COUNT(sell_price) OVER w4 AS price_count_4w,
           MIN(sell_price) OVER (PARTITION BY item_id, store_id) AS historical_min_price,
           MAX(sell_price) OVER (PARTITION BY item_id, store_id) AS historical_max_price
    FROM fact f
    WINDOW w AS (PARTITION BY item_id, store_id ORDER BY {_SERIES_ORDER}),
           w4 AS (PARTITION BY item_id, store_id ORDER BY {_SERIES_ORDER}
                  ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
feat_base AS (
    SELECT *, CASE WHEN price_count_4w > 0 THEN CAST(price_sum_4w AS DOUBLE) / price_count_4w END
              AS rolling_4w_price_mean,
           CASE WHEN price_count_4w > 0 AND price_sum_4w <> 0
                 AND sell_price * price_count_4w < price_sum_4w THEN 1 ELSE 0 END AS promo_flag
    FROM feat_windows
),
features AS (
    SELECT item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk, week_start_date, units_sold,
           sell_price, revenue, event_name_1, event_type_1, event_name_2, event_type_2, snap_flag,
           lag_1_units, lag_2_units, lag_4_units, rolling_4w_units_mean, rolling_4w_units_std,
           lag_1_price, price_sum_4w, price_count_4w, rolling_4w_price_mean,
           historical_min_price, historical_max_price,
           CASE WHEN lag_1_price IS NULL OR lag_1_price = 0 THEN 0.0
                ELSE (CAST(sell_price AS DOUBLE) - CAST(lag_1_price AS DOUBLE)) / CAST(lag_1_price AS DOUBLE)
           END AS price_change_pct_1w,
           CASE WHEN rolling_4w_price_mean IS NULL OR rolling_4w_price_mean = 0 THEN 0.0
                ELSE (CAST(sell_price AS DOUBLE) - rolling_4w_price_mean) / rolling_4w_price_mean
           END AS price_vs_rolling_4w_pct,
           promo_flag,
           CASE WHEN promo_flag = 1
                THEN (rolling_4w_price_mean - CAST(sell_price AS DOUBLE)) / rolling_4w_price_mean
                ELSE 0.0 END AS discount_pct
    FROM feat_base
    WHERE lag_1_units IS NOT NULL
)"""

_WEEKS_RANKED = """
weeks_ranked AS (
    SELECT wm_yr_wk, CAST(DENSE_RANK() OVER (ORDER BY wm_yr_wk) AS INTEGER) AS wk_rank,
           COUNT(*) OVER () AS total_weeks
    FROM (SELECT DISTINCT wm_yr_wk FROM features WHERE wm_yr_wk IS NOT NULL)
),
cutoff AS (
    SELECT COUNT(*) AS total_weeks, CAST(FLOOR(0.8 * COUNT(*)) AS BIGINT) AS train_weeks
    FROM weeks_ranked
),
split_rows AS (
    SELECT f.item_id, f.dept_id, f.cat_id, f.store_id, f.state_id, f.wm_yr_wk, f.week_start_date,
           f.units_sold, f.sell_price, f.lag_1_units, f.lag_2_units, f.lag_4_units,
           f.rolling_4w_units_mean, f.rolling_4w_units_std, f.lag_1_price, f.rolling_4w_price_mean,
           f.price_change_pct_1w, f.price_vs_rolling_4w_pct, f.promo_flag, f.discount_pct, f.snap_flag,
           CASE WHEN r.wk_rank <= c.train_weeks THEN 'train' ELSE 'test' END AS split
    FROM features f JOIN weeks_ranked r ON f.wm_yr_wk = r.wm_yr_wk CROSS JOIN cutoff c
    WHERE c.train_weeks >= 1
)"""

_LATEST = f"""
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id, store_id ORDER BY {_LATEST_ORDER}) AS rn
        FROM features
    ) WHERE rn = 1
)"""

_PRIOR = """
prior_lines AS (
    SELECT l.order_id, CAST((o.order_number - 1) // 4 AS INTEGER) AS week_id, o.days_since_prior_order,
           l.product_id, l.add_to_cart_order, l.reordered
    FROM order_lines_prior l JOIN basket_orders o ON l.order_id = o.order_id
    WHERE o.eval_set = 'prior'
),
base AS (
    SELECT pl.week_id, pl.product_id, p.department_id, p.aisle_id,
           COUNT(*) AS units_sold, CAST(SUM(pl.reordered) AS BIGINT) AS reorder_units,
           COUNT(DISTINCT pl.order_id) AS order_count,
           AVG(pl.add_to_cart_order) AS avg_add_to_cart_order,
           AVG(pl.days_since_prior_order) AS avg_days_since_prior_order
    FROM prior_lines pl JOIN products p ON pl.product_id = p.product_id
    GROUP BY pl.week_id, pl.product_id, p.department_id, p.aisle_id
)"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(fragments) + "\n"


DAILY_SALES_LONG = _with(_FACT.split("),\ndays AS")[0] + ")") + "SELECT * FROM daily"

DAILY_SALES_ENRICHED = _with(_FACT) + """
SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, date, wm_yr_wk, units_sold,
       event_name_1, event_type_1, event_name_2, event_type_2, snap_flag
FROM days"""

WEEKLY_FACT = _with(_FACT) + "SELECT * FROM fact"

WEEKLY_FACT_FIRST_EVENT = _with(_FACT, _FACT_FIRST) + "SELECT * FROM fact_first"

WEEKLY_FEATURES = _with(_FACT, _FEATURES) + "SELECT * FROM features"

WEEKLY_FACT_VARIANT_DIFF = _with(_FACT, _FACT_FIRST) + """
, a AS (SELECT DISTINCT item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk, units_sold,
                event_name_1, event_type_1, event_name_2, event_type_2 FROM fact),
b AS (SELECT DISTINCT item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk, units_sold,
                event_name_1, event_type_1, event_name_2, event_type_2 FROM fact_first),
j AS (
    SELECT a.item_id AS a_item, b.item_id AS b_item, a.wm_yr_wk AS a_wk, b.wm_yr_wk AS b_wk,
           COALESCE(a.item_id, b.item_id) AS item_id0, a.*, b.units_sold AS b_units,
           b.event_name_1 AS b_e1, b.event_type_1 AS b_t1, b.event_name_2 AS b_e2, b.event_type_2 AS b_t2,
           b.dept_id AS b_dept, b.cat_id AS b_cat, b.store_id AS b_store, b.state_id AS b_state,
           (a.wm_yr_wk IS NOT NULL) AS in_a, (b.wm_yr_wk IS NOT NULL) AS in_b
    FROM a FULL OUTER JOIN b
      ON a.item_id IS NOT DISTINCT FROM b.item_id AND a.dept_id IS NOT DISTINCT FROM b.dept_id
     AND a.cat_id IS NOT DISTINCT FROM b.cat_id AND a.store_id IS NOT DISTINCT FROM b.store_id
     AND a.state_id IS NOT DISTINCT FROM b.state_id AND a.wm_yr_wk IS NOT DISTINCT FROM b.wm_yr_wk
),
r AS (
    SELECT CASE WHEN in_a THEN item_id ELSE b_item END AS item_id,
           CASE WHEN in_a THEN dept_id ELSE b_dept END AS dept_id,
           CASE WHEN in_a THEN cat_id ELSE b_cat END AS cat_id,
           CASE WHEN in_a THEN store_id ELSE b_store END AS store_id,
           CASE WHEN in_a THEN state_id ELSE b_state END AS state_id,
           CASE WHEN in_a THEN a_wk ELSE b_wk END AS wm_yr_wk,
           CASE WHEN in_a AND in_b THEN 'both' WHEN in_a THEN 'max_only' ELSE 'first_only' END AS present_in,
           CAST(CASE WHEN in_a AND in_b AND units_sold IS DISTINCT FROM b_units THEN 1 ELSE 0 END AS INTEGER)
               AS units_differ,
           CAST(CASE WHEN in_a AND in_b AND (event_name_1 IS DISTINCT FROM b_e1 OR event_type_1 IS DISTINCT FROM b_t1
                     OR event_name_2 IS DISTINCT FROM b_e2 OR event_type_2 IS DISTINCT FROM b_t2) THEN 1 ELSE 0 END
                AS INTEGER) AS events_differ
    FROM j
)
SELECT * FROM r WHERE present_in <> 'both' OR units_differ = 1 OR events_differ = 1"""

KPI_SUMMARY = _with(_FACT) + """
SELECT CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(SUM(units_sold) AS BIGINT) AS total_units,
       CAST(AVG(revenue) AS DOUBLE) AS avg_weekly_revenue, CAST(AVG(units_sold) AS DOUBLE) AS avg_weekly_units,
       COUNT(DISTINCT item_id) AS unique_items, COUNT(DISTINCT store_id) AS unique_stores
FROM fact"""

KPI_SUMMARY_WEEKLY_AVG = _with(_FACT) + """
, wk AS (SELECT wm_yr_wk, SUM(revenue) AS r, SUM(units_sold) AS u FROM fact GROUP BY wm_yr_wk)
SELECT COALESCE(CAST((SELECT SUM(revenue) FROM fact) AS DECIMAL(38,4)), 0) AS total_revenue,
       COALESCE(CAST((SELECT SUM(units_sold) FROM fact) AS BIGINT), 0) AS total_units,
       COALESCE(CAST((SELECT AVG(r) FROM wk) AS DOUBLE), 0) AS avg_weekly_revenue,
       COALESCE(CAST((SELECT AVG(u) FROM wk) AS DOUBLE), 0) AS avg_weekly_units,
       (SELECT COUNT(DISTINCT item_id) FROM fact) AS unique_items,
       (SELECT COUNT(DISTINCT store_id) FROM fact) AS unique_stores"""

WEEKLY_TOTALS = _with(_FACT) + """
SELECT wm_yr_wk, MIN(week_start_date) AS week_start_date, CAST(SUM(revenue) AS DECIMAL(38,4)) AS weekly_revenue,
       CAST(SUM(units_sold) AS BIGINT) AS weekly_units, COUNT(*) AS fact_rows, COUNT(sell_price) AS priced_rows
FROM fact GROUP BY wm_yr_wk"""

_PROMO = """
, promo AS (
    SELECT item_id, store_id, COUNT(*) AS total_weeks,
           CAST(COUNT(*) FILTER (WHERE promo_flag = 1) AS BIGINT) AS flag_promo_weeks,
           AVG(discount_pct) AS avg_discount_depth,
           CAST(COUNT(*) FILTER (WHERE sell_price IS NOT NULL AND price_count_4w > 0 AND price_sum_4w <> 0
                 AND 20 * sell_price * price_count_4w <= 19 * price_sum_4w) AS BIGINT) AS threshold_promo_weeks,
           AVG(CASE WHEN sell_price IS NOT NULL AND rolling_4w_price_mean IS NOT NULL AND rolling_4w_price_mean <> 0
                    THEN (CAST(sell_price AS DOUBLE) - rolling_4w_price_mean) / rolling_4w_price_mean END)
               AS avg_price_deviation,
           CAST(AVG(units_sold) AS DOUBLE) AS avg_units, CAST(AVG(revenue) AS DOUBLE) AS avg_revenue
    FROM features GROUP BY item_id, store_id
)"""

PROMO_ROLLUP_BY_SERIES = _with(_FACT, _FEATURES) + _PROMO + """
SELECT item_id, store_id, total_weeks, flag_promo_weeks, avg_discount_depth, threshold_promo_weeks,
       avg_price_deviation, avg_units, avg_revenue FROM promo"""

PROMO_DIAGNOSTICS = _with(_FACT, _FEATURES) + _PROMO + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY flag_promo_weeks DESC, ROUND(avg_discount_depth, 9) DESC NULLS LAST,
                                        item_id ASC, store_id ASC) AS INTEGER) AS rank,
       item_id, store_id, total_weeks, flag_promo_weeks AS promo_weeks, avg_discount_depth AS avg_discount_pct,
       avg_units, avg_revenue
FROM promo
ORDER BY rank LIMIT 25"""

PROMO_PRESSURE_THRESHOLD = _with(_FACT, _FEATURES) + _PROMO + """
, ranked AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY threshold_promo_weeks DESC,
                                            ROUND(avg_price_deviation, 9) ASC NULLS LAST,
                                            item_id ASC, store_id ASC) AS INTEGER) AS rank, *
    FROM promo
)
SELECT rank, item_id, store_id, total_weeks, threshold_promo_weeks AS promo_weeks,
       COALESCE(avg_price_deviation, 0) AS avg_discount_pct, COALESCE(avg_units, 0) AS avg_units,
       COALESCE(avg_revenue, 0) AS avg_revenue
FROM ranked WHERE rank <= 25"""

STORE_WEEKLY_KPIS = _with(_FACT) + """
SELECT store_id, wm_yr_wk, MIN(week_start_date) AS week_start_date, CAST(SUM(units_sold) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue,
       COUNT(DISTINCT CASE WHEN units_sold > 0 THEN item_id END) AS active_items, COUNT(*) AS fact_rows
FROM fact GROUP BY store_id, wm_yr_wk"""

CATEGORY_WEEKLY_KPIS = _with(_FACT) + """
SELECT cat_id, dept_id, wm_yr_wk, CAST(SUM(units_sold) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue, CAST(AVG(sell_price) AS DOUBLE) AS avg_price,
       COUNT(*) AS fact_rows
FROM fact GROUP BY cat_id, dept_id, wm_yr_wk"""

SNAP_WEEK_UNITS = _with(_FACT) + """
SELECT state_id, snap_flag, COUNT(*) AS fact_rows, CAST(AVG(units_sold) AS DOUBLE) AS avg_units,
       CAST(SUM(units_sold) AS BIGINT) AS total_units
FROM fact GROUP BY state_id, snap_flag"""

PROMO_WEEK_LIFT = _with(_FACT, _FEATURES) + """
, m AS (
    SELECT item_id, store_id, COUNT(*) FILTER (WHERE promo_flag = 1) AS promo_weeks,
           COUNT(*) FILTER (WHERE promo_flag = 0) AS regular_weeks,
           CAST(AVG(CASE WHEN promo_flag = 1 THEN units_sold END) AS DOUBLE) AS promo_avg_units,
           CAST(AVG(CASE WHEN promo_flag = 0 THEN units_sold END) AS DOUBLE) AS regular_avg_units
    FROM features GROUP BY item_id, store_id
)
SELECT item_id, store_id, CAST(promo_weeks AS BIGINT) AS promo_weeks, CAST(regular_weeks AS BIGINT) AS regular_weeks,
       promo_avg_units, regular_avg_units,
       CASE WHEN regular_avg_units <> 0 THEN promo_avg_units / regular_avg_units END AS lift
FROM m"""

EVENT_WEEK_UNITS = _with(_FACT) + """
SELECT event_name_1, COUNT(DISTINCT wm_yr_wk) AS weeks, COUNT(*) AS fact_rows,
       CAST(SUM(units_sold) AS BIGINT) AS total_units, CAST(AVG(units_sold) AS DOUBLE) AS avg_units
FROM fact GROUP BY event_name_1"""

SERIES_DEMAND_PROFILE = _with(_FACT) + """
, m AS (
    SELECT item_id, store_id, COUNT(*) AS weeks, COUNT(*) FILTER (WHERE units_sold IS NULL) AS null_weeks,
           COUNT(*) FILTER (WHERE units_sold = 0) AS zero_weeks, CAST(AVG(units_sold) AS DOUBLE) AS mean_units,
           STDDEV_POP(units_sold) AS std_units, MIN(CASE WHEN units_sold > 0 THEN wm_yr_wk END) AS first_sale_week
    FROM fact GROUP BY item_id, store_id
)
SELECT item_id, store_id, weeks, CAST(null_weeks AS BIGINT) AS null_weeks, CAST(zero_weeks AS BIGINT) AS zero_weeks,
       mean_units, std_units,
       CASE WHEN weeks - null_weeks <> 0 THEN zero_weeks / (weeks - null_weeks) END AS zero_share,
       CAST(first_sale_week AS INTEGER) AS first_sale_week
FROM m"""

TOP_SERIES_BY_STORE_REVENUE = _with(_FACT) + """
, per_item AS (
    SELECT store_id, item_id, CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_revenue,
           CAST(SUM(units_sold) AS BIGINT) AS total_units
    FROM fact GROUP BY store_id, item_id HAVING SUM(revenue) IS NOT NULL
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY total_revenue DESC, item_id ASC) AS INTEGER)
              AS rank
    FROM per_item
)
SELECT store_id, rank, item_id, total_revenue, total_units FROM ranked WHERE rank <= 10"""

UNPRICED_WEEKS_BY_STORE = _with(_FACT) + """
SELECT store_id, COUNT(*) AS fact_rows, CAST(COUNT(*) FILTER (WHERE sell_price IS NULL) AS BIGINT) AS unpriced_rows,
       CAST(COALESCE(SUM(CASE WHEN sell_price IS NULL THEN units_sold END), 0) AS BIGINT) AS unpriced_units,
       COUNT(*) FILTER (WHERE sell_price IS NULL) / COUNT(*) AS unpriced_share
FROM fact GROUP BY store_id"""

DISTINCT_WEEKS_RANKED = _with(_FACT, _FEATURES, _WEEKS_RANKED) + "SELECT * FROM weeks_ranked"

TRAIN_CUTOFF_WEEK = _with(_FACT, _FEATURES, _WEEKS_RANKED) + """
SELECT c.total_weeks, c.train_weeks,
       CAST((SELECT MAX(wm_yr_wk) FROM weeks_ranked r WHERE r.wk_rank = c.train_weeks) AS INTEGER) AS max_train_week
FROM cutoff c"""

TIME_SPLIT = _with(_FACT, _FEATURES, _WEEKS_RANKED) + "SELECT * FROM split_rows"

SPLIT_SUMMARY = _with(_FACT, _FEATURES, _WEEKS_RANKED) + """
SELECT split, COUNT(*) AS row_count, MIN(wm_yr_wk) AS first_week, MAX(wm_yr_wk) AS last_week,
       MIN(week_start_date) AS first_date, MAX(week_start_date) AS last_date
FROM split_rows GROUP BY split"""

NAIVE_BASELINE_METRICS = _with(_FACT, _FEATURES, _WEEKS_RANKED) + """
, e AS (SELECT CAST(units_sold AS DOUBLE) - CAST(COALESCE(lag_1_units, 0) AS DOUBLE) AS e
        FROM split_rows WHERE split = 'test' AND units_sold IS NOT NULL)
SELECT COUNT(*) AS test_rows, AVG(ABS(e)) AS mae, SQRT(AVG(e * e)) AS rmse FROM e"""

LATEST_FEATURE_ROW = _with(_FACT, _FEATURES, _LATEST) + "SELECT * FROM latest"

PRICE_REQUEST_VALIDATION = _with(_FACT, _FEATURES, _LATEST) + """
, j AS (
    SELECT r.request_id, r.item_id, r.store_id, r.new_price, l.sell_price AS cur,
           l.historical_min_price AS hmin0, l.historical_max_price AS hmax0, (l.item_id IS NOT NULL) AS found,
           CAST(ROUND(l.sell_price * 0.85, 4) AS DECIMAL(18,4)) AS lo,
           CAST(ROUND(l.sell_price * 1.15, 4) AS DECIMAL(18,4)) AS hi
    FROM price_requests r LEFT JOIN latest l ON r.item_id = l.item_id AND r.store_id = l.store_id
),
s AS (
    SELECT *, CASE WHEN new_price IS NULL THEN 'invalid_request' WHEN NOT found THEN 'not_found'
                   WHEN cur IS NULL OR cur <= 0 THEN 'invalid_price'
                   WHEN new_price < lo OR new_price > hi THEN 'out_of_band' ELSE 'ok' END AS status
    FROM j
)
SELECT request_id, item_id, store_id, new_price, status,
       CASE WHEN status NOT IN ('not_found', 'invalid_request') THEN cur END AS current_price,
       CASE WHEN status IN ('out_of_band', 'ok') THEN lo END AS allowed_min_price,
       CASE WHEN status IN ('out_of_band', 'ok') THEN hi END AS allowed_max_price,
       CASE WHEN status IN ('out_of_band', 'ok') THEN COALESCE(hmin0, cur) END AS historical_min_price,
       CASE WHEN status IN ('out_of_band', 'ok') THEN COALESCE(hmax0, cur) END AS historical_max_price,
       CAST(CASE WHEN status = 'ok' AND (new_price < COALESCE(hmin0, cur) OR new_price > COALESCE(hmax0, cur))
                 THEN 1 ELSE 0 END AS INTEGER) AS outside_history
FROM s"""

RETAIL_KEY_VIOLATIONS = """
WITH sp AS (
    SELECT 'sell_prices' AS table_name, store_id AS key_1, item_id AS key_2, CAST(wm_yr_wk AS VARCHAR) AS key_3,
           COUNT(*) AS occurrences, COUNT(DISTINCT (store_id, item_id, wm_yr_wk, sell_price)) AS distinct_rows
    FROM sell_prices GROUP BY store_id, item_id, wm_yr_wk
    HAVING COUNT(*) > 1 OR store_id IS NULL OR item_id IS NULL OR wm_yr_wk IS NULL
),
usw AS (
    SELECT 'unit_sales_wide' AS table_name, id AS key_1, CAST(NULL AS VARCHAR) AS key_2, CAST(NULL AS VARCHAR) AS key_3,
           COUNT(*) AS occurrences, COUNT(DISTINCT unit_sales_wide) AS distinct_rows
    FROM unit_sales_wide GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
),
cal AS (
    SELECT 'retail_calendar' AS table_name, d AS key_1, CAST(NULL AS VARCHAR) AS key_2, CAST(NULL AS VARCHAR) AS key_3,
           COUNT(*) AS occurrences, COUNT(DISTINCT retail_calendar) AS distinct_rows
    FROM retail_calendar GROUP BY d HAVING COUNT(*) > 1 OR d IS NULL
)
SELECT * FROM sp UNION ALL SELECT * FROM usw UNION ALL SELECT * FROM cal"""

PRIOR_ORDER_LINES = _with(_PRIOR) + "SELECT * FROM prior_lines"

PRODUCT_PERIOD_BASE = _with(_PRIOR) + "SELECT * FROM base"

PRODUCT_PERIOD_FEATURES = _with(_PRIOR) + """
, w AS (
    SELECT *, CAST(LAG(units_sold, 1) OVER o AS DOUBLE) AS lag_1_units,
           CAST(LAG(units_sold, 2) OVER o AS DOUBLE) AS lag_2_units,
           CAST(LAG(units_sold, 4) OVER o AS DOUBLE) AS lag_4_units,
           AVG(CAST(units_sold AS DOUBLE)) OVER o4 AS rolling_4w_mean,
           COALESCE(STDDEV_SAMP(CAST(units_sold AS DOUBLE)) OVER o4, 0.0) AS rolling_4w_std
    FROM base
    WINDOW o AS (PARTITION BY product_id ORDER BY week_id),
           o4 AS (PARTITION BY product_id ORDER BY week_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM w WHERE lag_1_units IS NOT NULL"""

ORDER_LINE_ORPHANS = """
WITH lines AS (
    SELECT 'order_lines_prior' AS line_table, order_id, product_id FROM order_lines_prior
    UNION ALL SELECT 'order_lines_train', order_id, product_id FROM order_lines_train
),
miss AS (
    SELECT line_table, 'missing_order' AS reason, order_id AS missing_id FROM lines
    WHERE order_id NOT IN (SELECT order_id FROM basket_orders)
    UNION ALL
    SELECT line_table, 'missing_product', product_id FROM lines
    WHERE product_id NOT IN (SELECT product_id FROM products)
)
SELECT line_table, reason, COUNT(*) AS lines, COUNT(DISTINCT missing_id) AS distinct_ids
FROM miss GROUP BY line_table, reason"""

DEPARTMENT_PERIOD_UNITS = _with(_PRIOR) + """
, m AS (
    SELECT department_id, week_id, CAST(SUM(units_sold) AS BIGINT) AS units_sold,
           CAST(SUM(reorder_units) AS BIGINT) AS reorder_units, COUNT(DISTINCT product_id) AS products
    FROM base GROUP BY department_id, week_id
)
SELECT m.department_id, m.week_id, d.department, m.units_sold, m.reorder_units, m.products,
       m.reorder_units / m.units_sold AS reorder_share
FROM m LEFT JOIN departments d ON m.department_id = d.department_id"""

PRODUCT_REORDER_RATE = _with(_PRIOR) + """
SELECT p.product_id, p.product_name, COUNT(*) AS lines, CAST(SUM(pl.reordered) AS BIGINT) AS reordered_lines,
       COUNT(DISTINCT pl.order_id) AS orders, SUM(pl.reordered) / COUNT(*) AS reorder_rate
FROM prior_lines pl JOIN products p ON pl.product_id = p.product_id
GROUP BY p.product_id, p.product_name"""

ORDER_TIME_PROFILE = """
SELECT order_dow, order_hour_of_day, COUNT(*) AS orders,
       CAST(COUNT(*) FILTER (WHERE eval_set = 'prior') AS BIGINT) AS prior_orders,
       COUNT(*) / (SELECT COUNT(*) FROM basket_orders) AS share
FROM basket_orders GROUP BY order_dow, order_hour_of_day"""

USER_ORDER_CADENCE = """
SELECT user_id, COUNT(*) AS orders, MAX(order_number) AS last_order_number,
       AVG(days_since_prior_order) AS mean_days_between,
       CAST(COUNT(*) FILTER (WHERE days_since_prior_order = 30) AS BIGINT) AS capped_gaps,
       arg_min(eval_set, (-order_number, eval_set)) AS last_eval_set
FROM basket_orders GROUP BY user_id"""

BASKET_SIZE_BY_ORDER = """
SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS distinct_products,
       CAST(SUM(reordered) AS BIGINT) AS reordered_lines, MAX(add_to_cart_order) AS max_cart_position
FROM order_lines_prior GROUP BY order_id"""

BASKET_KEY_VIOLATIONS = """
WITH v AS (
    SELECT 'basket_orders' AS table_name, CAST(order_id AS VARCHAR) AS key_1, CAST(NULL AS VARCHAR) AS key_2,
           COUNT(*) AS occurrences, COUNT(DISTINCT basket_orders) AS distinct_rows
    FROM basket_orders GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
    UNION ALL
    SELECT 'products', CAST(product_id AS VARCHAR), NULL, COUNT(*), COUNT(DISTINCT products)
    FROM products GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL
    UNION ALL
    SELECT 'aisles', CAST(aisle_id AS VARCHAR), NULL, COUNT(*), COUNT(DISTINCT aisles)
    FROM aisles GROUP BY aisle_id HAVING COUNT(*) > 1 OR aisle_id IS NULL
    UNION ALL
    SELECT 'departments', CAST(department_id AS VARCHAR), NULL, COUNT(*), COUNT(DISTINCT departments)
    FROM departments GROUP BY department_id HAVING COUNT(*) > 1 OR department_id IS NULL
    UNION ALL
    SELECT 'order_lines_prior', CAST(order_id AS VARCHAR), CAST(add_to_cart_order AS VARCHAR), COUNT(*),
           COUNT(DISTINCT order_lines_prior)
    FROM order_lines_prior GROUP BY order_id, add_to_cart_order
    HAVING COUNT(*) > 1 OR order_id IS NULL OR add_to_cart_order IS NULL
    UNION ALL
    SELECT 'order_lines_train', CAST(order_id AS VARCHAR), CAST(add_to_cart_order AS VARCHAR), COUNT(*),
           COUNT(DISTINCT order_lines_train)
    FROM order_lines_train GROUP BY order_id, add_to_cart_order
    HAVING COUNT(*) > 1 OR order_id IS NULL OR add_to_cart_order IS NULL
)
SELECT * FROM v"""


PRICE_STEP_CHANGES = _with(_FACT) + """
, prices AS (
    SELECT item_id, store_id, wm_yr_wk, MIN(week_start_date) AS week_start_date, MAX(sell_price) AS price
    FROM fact WHERE sell_price > 0 GROUP BY item_id, store_id, wm_yr_wk
), highest AS (
    SELECT *, MAX(price) OVER (PARTITION BY item_id, store_id ORDER BY wm_yr_wk
                               ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS top FROM prices
), regular AS (
    SELECT *, MIN(top) OVER (PARTITION BY item_id, store_id ORDER BY wm_yr_wk
                             ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS new_price FROM highest
), steps AS (
    SELECT *, LAG(new_price) OVER (PARTITION BY item_id, store_id ORDER BY wm_yr_wk) AS old_price FROM regular
)
SELECT item_id, store_id, wm_yr_wk, week_start_date, old_price, new_price,
       (CAST(new_price AS DOUBLE) - CAST(old_price AS DOUBLE)) / CAST(old_price AS DOUBLE) AS change_pct
FROM steps WHERE old_price <> new_price"""


_FEATURE_LIST = [
    "lag_1_units", "lag_2_units", "lag_4_units", "rolling_4w_units_mean", "rolling_4w_units_std",
    "sell_price", "lag_1_price", "rolling_4w_price_mean", "price_change_pct_1w", "price_vs_rolling_4w_pct",
    "promo_flag", "discount_pct", "snap_flag",
]


def _array_of(exprs: list[str]) -> str:
    return "[" + ", ".join(f"COALESCE(CAST({e} AS DOUBLE), 0.0)" for e in exprs) + "]"


DEMAND_FEATURE_MATRIX = _with(_FACT, _FEATURES, _WEEKS_RANKED) + f"""
SELECT item_id, store_id, wm_yr_wk, split, {_array_of(_FEATURE_LIST)} AS features,
       CAST(units_sold AS DOUBLE) AS label
FROM split_rows"""

_SCENARIO_EXPRS = [
    "lag_1_units", "lag_2_units", "lag_4_units", "rolling_4w_units_mean", "rolling_4w_units_std",
    "new_price", "lp", "b", "(CAST(new_price AS DOUBLE) - lp) / lp", "(CAST(new_price AS DOUBLE) - b) / b",
    "promo", "CASE WHEN promo = 1 THEN (b - CAST(new_price AS DOUBLE)) / b ELSE 0.0 END", "snap_flag",
]

SCENARIO_FEATURE_ROWS = _with(_FACT, _FEATURES, _LATEST) + f"""
, ok AS (
    SELECT r.request_id, r.new_price, l.*
    FROM price_requests r JOIN latest l ON r.item_id = l.item_id AND r.store_id = l.store_id
    WHERE r.new_price IS NOT NULL AND l.sell_price IS NOT NULL AND l.sell_price > 0
      AND r.new_price >= CAST(ROUND(l.sell_price * 0.85, 4) AS DECIMAL(18,4))
      AND r.new_price <= CAST(ROUND(l.sell_price * 1.15, 4) AS DECIMAL(18,4))
),
sc AS (
    SELECT *,
           CAST(CASE WHEN lag_1_price IS NULL OR lag_1_price <= 0 THEN sell_price ELSE lag_1_price END AS DOUBLE) AS lp,
           CASE WHEN rolling_4w_price_mean IS NULL OR rolling_4w_price_mean <= 0 THEN CAST(sell_price AS DOUBLE)
                ELSE rolling_4w_price_mean END AS b,
           CASE WHEN rolling_4w_price_mean IS NULL OR rolling_4w_price_mean <= 0
                THEN CASE WHEN new_price < sell_price THEN 1 ELSE 0 END
                ELSE CASE WHEN new_price * price_count_4w < price_sum_4w THEN 1 ELSE 0 END END AS promo
    FROM ok
)
SELECT request_id, 'baseline' AS kind, {_array_of(_FEATURE_LIST)} AS features FROM ok
UNION ALL
SELECT request_id, 'scenario' AS kind, {_array_of(_SCENARIO_EXPRS)} AS features FROM sc"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query stated here."""
    return {
        "daily_sales_long": DAILY_SALES_LONG,
        "daily_sales_enriched": DAILY_SALES_ENRICHED,
        "weekly_fact": WEEKLY_FACT,
        "weekly_fact_first_event": WEEKLY_FACT_FIRST_EVENT,
        "weekly_features": WEEKLY_FEATURES,
        "weekly_fact_variant_diff": WEEKLY_FACT_VARIANT_DIFF,
        "kpi_summary": KPI_SUMMARY,
        "kpi_summary_weekly_avg": KPI_SUMMARY_WEEKLY_AVG,
        "weekly_totals": WEEKLY_TOTALS,
        "promo_diagnostics": PROMO_DIAGNOSTICS,
        "promo_pressure_threshold": PROMO_PRESSURE_THRESHOLD,
        "promo_rollup_by_series": PROMO_ROLLUP_BY_SERIES,
        "store_weekly_kpis": STORE_WEEKLY_KPIS,
        "price_step_changes": PRICE_STEP_CHANGES,
        "category_weekly_kpis": CATEGORY_WEEKLY_KPIS,
        "snap_week_units": SNAP_WEEK_UNITS,
        "promo_week_lift": PROMO_WEEK_LIFT,
        "event_week_units": EVENT_WEEK_UNITS,
        "series_demand_profile": SERIES_DEMAND_PROFILE,
        "top_series_by_store_revenue": TOP_SERIES_BY_STORE_REVENUE,
        "unpriced_weeks_by_store": UNPRICED_WEEKS_BY_STORE,
        "distinct_weeks_ranked": DISTINCT_WEEKS_RANKED,
        "train_cutoff_week": TRAIN_CUTOFF_WEEK,
        "time_split": TIME_SPLIT,
        "split_summary": SPLIT_SUMMARY,
        "naive_baseline_metrics": NAIVE_BASELINE_METRICS,
        "demand_feature_matrix": DEMAND_FEATURE_MATRIX,
        "scenario_feature_rows": SCENARIO_FEATURE_ROWS,
        "latest_feature_row": LATEST_FEATURE_ROW,
        "price_request_validation": PRICE_REQUEST_VALIDATION,
        "retail_key_violations": RETAIL_KEY_VIOLATIONS,
        "prior_order_lines": PRIOR_ORDER_LINES,
        "product_period_base": PRODUCT_PERIOD_BASE,
        "product_period_features": PRODUCT_PERIOD_FEATURES,
        "order_line_orphans": ORDER_LINE_ORPHANS,
        "department_period_units": DEPARTMENT_PERIOD_UNITS,
        "product_reorder_rate": PRODUCT_REORDER_RATE,
        "order_time_profile": ORDER_TIME_PROFILE,
        "user_order_cadence": USER_ORDER_CADENCE,
        "basket_size_by_order": BASKET_SIZE_BY_ORDER,
        "basket_key_violations": BASKET_KEY_VIOLATIONS,
    }
