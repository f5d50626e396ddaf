"""Hand-sized input tables with known results.

Every table here is made up for the tests: three calendar days, a few series and prices
chosen so each rule (gaps, NULL prices, ties, threshold edges, conflicting definitions)
shows in the expected values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.sources.tables import TableSpec, cast_to_spec

D = Decimal

CALENDAR_COLUMNS = ", ".join(f"{c} {t.simpleString()}" for c, t in schemas.RAW_COLUMNS["retail_calendar"])
PRICE_COLUMNS = "store_id string, item_id string, wm_yr_wk int, sell_price decimal(18,4)"
FACT_SCHEMA = (
    "item_id string, dept_id string, cat_id string, store_id string, state_id string, wm_yr_wk int, "
    "week_start_date date, units_sold bigint, sell_price decimal(18,4), revenue decimal(38,4), "
    "event_name_1 string, event_type_1 string, event_name_2 string, event_type_2 string, snap_flag int"
)


def three_day_calendar(spark: SparkSession) -> DataFrame:
    """Days d_1..d_3 of week 1; d_2 and d_3 carry events; d_4 has no calendar row."""
    rows = [
        (dt.date(2020, 1, 4), 1, "Saturday", 1, 1, 2020, "d_1", None, None, None, None, 1, 0, 0),
        (dt.date(2020, 1, 5), 1, "Sunday", 2, 1, 2020, "d_2", "Alpha", "Sporting", None, None, 0, 0, 0),
        (dt.date(2020, 1, 6), 1, "Monday", 3, 1, 2020, "d_3", "Zulu", "Cultural", None, None, 0, 0, 1),
    ]
    return spark.createDataFrame(rows, CALENDAR_COLUMNS)


def three_store_wide(spark: SparkSession) -> DataFrame:
    """One item in a CA, a TX and an NY store; the TX store has only NULL cells."""
    schema = "id string, item_id string, dept_id string, cat_id string, store_id string, state_id string, " + ", ".join(
        f"d_{i} bigint" for i in range(1, 5)
    )
    rows = [
        ("A_CA_1", "A", "D1", "C1", "CA_1", "CA", 1, 2, 3, 9),
        ("A_TX_1", "A", "D1", "C1", "TX_1", "TX", None, None, None, None),
        ("A_NY_1", "A", "D1", "C1", "NY_1", "NY", 0, 0, 4, 0),
    ]
    return cast_to_spec(spark.createDataFrame(rows, schema), TableSpec.of("unit_sales_wide"))


def one_price(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("CA_1", "A", 1, D("2.00"))], PRICE_COLUMNS)


def two_item_fact(spark: SparkSession, last_week: int = 7) -> DataFrame:
    """Weekly fact of one store: item B has one week, item A weeks 1-7 without week 4.

    Item A's week 5 has no price. Week start dates rise with the week number.
    """
    a = {1: (10, "2.00"), 2: (20, "2.00"), 3: (30, "1.90"), 5: (0, None), 6: (40, "1.90"), 7: (50, "2.20")}
    rows = []
    for wk, (units, price) in a.items():
        if wk > last_week:
            continue
        p = D(price) if price else None
        rows.append(
            ("A", "D1", "C1", "S1", "CA", wk, dt.date(2020, 1, 4) + dt.timedelta(days=7 * (wk - 1)), units, p,
             (p * units) if p is not None else None, None, None, None, None, 0)
        )
    rows.append(("B", "D1", "C1", "S1", "CA", 1, dt.date(2020, 1, 4), 6, D("1.00"), D("6.00"), None, None, None, None, 0))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def flat_price_fact(spark: SparkSession, prices: list[str]) -> DataFrame:
    """One series with the given weekly prices and 5 units a week."""
    rows = []
    for i, price in enumerate(prices):
        p = D(price)
        rows.append(("F", "D1", "C1", "S1", "CA", i + 1, dt.date(2020, 1, 4) + dt.timedelta(days=7 * i), 5, p, p * 5,
                     None, None, None, None, 0))
    return spark.createDataFrame(rows, FACT_SCHEMA)
