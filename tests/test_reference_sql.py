"""Every job that has a plain-SQL statement beside its code must agree with it."""

import pytest

from lakewarden.plans import alerts, bronze, catalog, lineage, merges, metrics, quality, reference_sql, reference_sql_names, refine, runs
from tests.compare import assert_same_rows

JOBS = {
    "bronze_day_rerun": bronze.bronze_day_rerun_job,
    "bronze_schema_merge": bronze.bronze_schema_merge_job,
    "silver_sales": refine.silver_sales_job,
    "silver_customers": refine.silver_customers_job,
    "silver_transactions": refine.silver_transactions_job,
    "sales_rejects": refine.sales_rejects_job,
    "gold_sales_by_region": refine.gold_sales_by_region_job,
    "gold_sales_by_region_day": refine.gold_sales_by_region_day_query,
    "gold_completed_spend": refine.gold_completed_spend_query,
    "gold_customer_metrics": refine.gold_customer_metrics_job,
    "gold_transactions_daily": refine.gold_transactions_daily_query,
    "customer_duplicates_by_hash": refine.customer_duplicates_by_hash_query,
    "profile_table": quality.profile_table_query,
    "profile_columns": quality.profile_columns_query,
    "profile_distinct": quality.profile_distinct_query,
    "check_schema": quality.check_schema_query,
    "check_not_null": quality.check_not_null_query,
    "check_unique": quality.check_unique_query,
    "check_range": quality.check_range_query,
    "check_pattern": quality.check_pattern_query,
    "check_references": quality.check_references_query,
    "check_custom": quality.check_custom_query,
    "check_anomalies": quality.check_anomalies_query,
    "quality_suite_one_pass": quality.quality_suite_one_pass_job,
    "quality_trend": quality.quality_trend_job,
    "drift_volume": quality.drift_volume_query,
    "sales_arrival_lag": quality.sales_arrival_lag_query,
    "drift_nulls": quality.drift_nulls_query,
    "catalog_current": catalog.catalog_current_job,
    "catalog_as_of": catalog.catalog_as_of_query,
    "catalog_lookup": catalog.catalog_lookup_query,
    "catalog_filter": catalog.catalog_filter_query,
    "catalog_search": catalog.catalog_search_query,
    "catalog_search_tags": catalog.catalog_search_tags_query,
    "catalog_stats": catalog.catalog_stats_query,
    "catalog_lineage_gaps": catalog.catalog_lineage_gaps_query,
    "catalog_export": catalog.catalog_export_job,
    "catalog_refresh_from_runs": catalog.catalog_refresh_from_runs_job,
    "alert_rows": alerts.alert_rows_job,
    "lineage_nodes_current": lineage.lineage_nodes_current_query,
    "lineage_edges_dangling": lineage.lineage_edges_dangling_query,
    "lineage_graphs": lineage.lineage_graphs_query,
    "lineage_from_runs": lineage.lineage_from_runs_job,
    "silver_sales_merge_incremental": merges.silver_sales_merge_incremental_job,
    "customers_merge_current": merges.customers_merge_current_job,
    "run_history": runs.run_history_job,
    "runs_failed": runs.runs_failed_query,
    "runs_recent": runs.runs_recent_query,
    "job_status": runs.job_status_query,
    "job_success_rates": runs.job_success_rates_query,
    "run_metrics": runs.run_metrics_query,
    "metric_counters": metrics.metric_counters_query,
    "metric_gauges_current": metrics.metric_gauges_current_query,
    "metric_samples_all": metrics.metric_samples_all_query,
    "metric_exposition": metrics.metric_exposition_job,
    "metric_hourly_rollup": metrics.metric_hourly_rollup_query,
}


def test_every_statement_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("root_name", ["odd", "sf001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, request, root_name, name):
    if name not in reference_sql_names():
        pytest.skip("no statement")
    root = request.getfixturevalue(root_name)
    assert_same_rows(JOBS[name](spark, root), reference_sql(name), root)
