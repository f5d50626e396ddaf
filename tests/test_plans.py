"""Plan shape: no Python evaluation, broadcast calendar, one shuffle for the feature windows."""

from __future__ import annotations

import re
from shelfcast.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_scan_reads_only_needed_columns(spark, small_dir):
    df = inputs.raw(spark, small_dir, "unit_sales_wide").select("item_id", "d_1")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "d_2," not in plan and "ReadSchema: struct<item_id:string,d_1:bigint>" in plan
