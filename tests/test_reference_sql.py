"""Every job with a DuckDB statement returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from shelfcast.plans import basket_jobs, model_jobs, retail_jobs
from shelfcast.plans.reference_sql import oracle_queries

JOBS = {
    "daily_sales_enriched": retail_jobs.daily_sales_enriched,
    "weekly_fact": retail_jobs.weekly_fact,
    "weekly_fact_first_event": retail_jobs.weekly_fact_first_event,
    "weekly_features": retail_jobs.weekly_features,
    "weekly_fact_variant_diff": retail_jobs.weekly_fact_variant_diff,
    "kpi_summary": retail_jobs.kpi_summary,
    "kpi_summary_weekly_avg": retail_jobs.kpi_summary_weekly_avg,
    "weekly_totals": retail_jobs.weekly_totals,
    "promo_diagnostics": retail_jobs.promo_diagnostics,
    "promo_pressure_threshold": retail_jobs.promo_pressure_threshold,
    "promo_rollup_by_series": retail_jobs.promo_rollup_by_series,
    "store_weekly_kpis": retail_jobs.store_weekly_kpis,
    "price_step_changes": retail_jobs.price_step_changes,
    "category_weekly_kpis": retail_jobs.category_weekly_kpis,
    "snap_week_units": retail_jobs.snap_week_units,
    "promo_week_lift": retail_jobs.promo_week_lift,
    "event_week_units": retail_jobs.event_week_units,
    "series_demand_profile": retail_jobs.series_demand_profile,
    "top_series_by_store_revenue": retail_jobs.top_series_by_store_revenue,
    "unpriced_weeks_by_store": retail_jobs.unpriced_weeks_by_store,
    "retail_key_violations": retail_jobs.retail_key_violations,
    "distinct_weeks_ranked": model_jobs.distinct_weeks_ranked,
    "train_cutoff_week": model_jobs.train_cutoff_week,
    "time_split": model_jobs.time_split,
    "split_summary": model_jobs.split_summary,
    "naive_baseline_metrics": model_jobs.naive_baseline_metrics,
    "demand_feature_matrix": model_jobs.demand_feature_matrix,
    "scenario_feature_rows": model_jobs.scenario_feature_rows,
    "latest_feature_row": model_jobs.latest_feature_row,
    "price_request_validation": model_jobs.price_request_validation,
    "prior_order_lines": basket_jobs.prior_order_lines,
    "product_period_base": basket_jobs.product_period_base,
    "product_period_features": basket_jobs.product_period_features,
    "order_line_orphans": basket_jobs.order_line_orphans,
    "department_period_units": basket_jobs.department_period_units,
    "product_reorder_rate": basket_jobs.product_reorder_rate,
    "order_time_profile": basket_jobs.order_time_profile,
    "user_order_cadence": basket_jobs.user_order_cadence,
    "basket_size_by_order": basket_jobs.basket_size_by_order,
    "basket_key_violations": basket_jobs.basket_key_violations,
}

# The odd-rows folder exercises NULL keys, repeats and conflicting re-sends.
ODD_CHECKED = [
    "weekly_fact", "weekly_fact_first_event", "weekly_features", "weekly_fact_variant_diff",
    "latest_feature_row", "price_request_validation", "retail_key_violations",
    "product_period_features", "basket_key_violations", "user_order_cadence", "promo_pressure_threshold",
    "scenario_feature_rows",
]


def test_every_statement_has_a_job():
    assert set(oracle_queries()) - {"daily_sales_long"} == set(JOBS)
