"""Tables that last between runs: two runs add up, and repeating one adds nothing."""

from collections import Counter
from datetime import timedelta

from lakewarden.operators import checks as C
from lakewarden.plans.alerts import alert_rows_job
from lakewarden.plans.catalog import append_changes, register_change, replay_catalog
from lakewarden.plans.lineage import lineage_from_runs_job, walk_from_assets
from lakewarden.plans.metadata import metadata_daily_update_job
from lakewarden.plans.quality import (
    landing_suite, quality_results_history_job, quality_score_job, quality_suite_one_pass_job, quality_trend_job,
)
from lakewarden.plans.refine import DEFAULT_RUN_TIME

LATER = DEFAULT_RUN_TIME + timedelta(days=1)


def rows(df):
    return Counter(map(str, df.collect()))


def test_alerts_and_results_of_each_run_are_kept_once(spark, odd, tmp_path):
    for job in (alert_rows_job, quality_suite_one_pass_job):
        table = str(tmp_path / job.__name__)
        first = rows(job(spark, odd, table))
        assert first and rows(job(spark, odd, table)) == first == rows(job(spark, odd, table, LATER))
        assert spark.read.parquet(table).count() == 2 * first.total()


def test_run_edges_are_recorded_once(spark, odd, tmp_path):
    log = str(tmp_path / "edges")
    first = rows(lineage_from_runs_job(spark, odd, log))
    assert first and rows(lineage_from_runs_job(spark, odd, log)) == first
    seqs = [row.seq for row in spark.read.parquet(log).select("seq").collect()]
    assert len(set(seqs)) == len(seqs)


def test_scores_leave_the_rest_of_a_record_alone(spark, odd, tmp_path):
    log, fields = str(tmp_path / "log"), ["name", "description", "owner", "layer", "tags", "record_count", "size_bytes"]
    full = [(name, f"The {name}", "made up", "made-up owner", "silver", ["daily"], 7, 8) for name in ("silver_sales", "raw_sales", "other")]
    known = spark.createDataFrame(
        full, "dataset_id string, name string, description string, owner string, layer string, tags array<string>, record_count long, size_bytes long"
    )
    append_changes(register_change(known, fields, DEFAULT_RUN_TIME), log)
    scores = {row.dataset_name: row.quality_score for row in quality_score_job(spark, odd, LATER, catalog_log=log).collect()}
    trend = {row.landing_day: row.quality_score for row in quality_trend_job(spark, odd, LATER, catalog_log=log).collect()}
    records = {row.dataset_id: row for row in replay_catalog(spark.read.parquet(log)).collect()}
    assert records.keys() == scores.keys() | {"raw_sales", "other"}
    for row in full:
        assert tuple(records[row[0]][field] for field in fields) == row[1:]
    scores |= {"raw_sales": trend[max(trend)], "other": None}
    assert {name: record.quality_score for name, record in records.items()} == scores


def test_quality_history_holds_every_daily_run_once(spark, odd, tmp_path):
    table = str(tmp_path / "history")
    first = rows(quality_results_history_job(spark, odd, table))
    assert rows(quality_results_history_job(spark, odd, table)) == first
    found = quality_results_history_job(spark, odd, table).filter("dataset_name = 'raw_sales'").collect()
    landed = spark.read.parquet(f"{odd}/raw_sales.parquet")
    day = min(row.run_time for row in found)
    assert (day.hour, day.minute) == (4, 0)
    some = landed.filter(f"landed_at < timestamp'{day:%Y-%m-%d} 00:00:00'")
    expected = C.run_checks(some, "raw_sales", landing_suite(landed))
    assert Counter(tuple(row)[1:] for row in found if row.run_time == day) == Counter(map(tuple, expected.collect()))


def test_metadata_of_the_daily_run_lasts(spark, odd, tmp_path):
    lake = str(tmp_path / "lake")
    first = {row.dataset_id: row for row in metadata_daily_update_job(spark, odd, lake).collect()}
    again = {row.dataset_id: row for row in metadata_daily_update_job(spark, odd, lake, LATER).collect()}
    assert len(first) == 8 and again.keys() == first.keys()
    assert {name: row.depends_on for name, row in first.items()} == {
        **{f"bronze_{name}": [f"raw_{name}"] for name in ("sales", "customers", "transactions")},
        **{f"silver_{name}": [f"bronze_{name}"] for name in ("sales", "customers", "transactions")},
        "gold_sales_by_region": ["silver_sales"], "gold_customer_metrics": ["silver_customers", "silver_transactions"],
    }
    scores = {row.dataset_name: row.quality_score for row in quality_score_job(spark, odd).collect()}
    for name, row in first.items():
        table = spark.read.parquet(f"{lake}/{name.replace('_', '/', 1)}").filter("run_day = '2026-05-01'")
        assert (row.layer, row.record_count, row.quality_score) == (name.split("_")[0], table.count(), scores.get(name))
        assert row.schema == {field.name: field.dataType.simpleString() for field in table.schema.fields}
    # Both runs are in the log, and a walk upstream from gold ends at the landed tables.
    nodes, edges = (spark.read.parquet(f"{lake}/_meta/lineage_{name}") for name in ("nodes", "edges"))
    assert edges.filter("target_id = 'silver_sales'").count() == 2
    walked = walk_from_assets(nodes, edges, "stage", "upstream", -1).filter("root_id = 'gold_customer_metrics'")
    assert {row.entity_id for row in walked.collect()} >= {"raw_customers", "raw_transactions"}
