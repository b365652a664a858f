"""Run history pairing rules and metric series semantics on small logs built here."""

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lakewarden.operators.ordered import last_before
from lakewarden.operators.profile import profile_distinct
from lakewarden.plans import metrics, runs

EVENTS = (
    "seq bigint, execution_id string, kind string, event_time timestamp, pipeline_name string, source string, "
    "target string, status string, records_processed bigint, records_failed bigint, error_message string"
)
T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def event(seq, ex, kind, t, status, pipeline=None, rp=None, err=None):
    return (seq, ex, kind, at(t), pipeline if kind == "start" else None, "ds-a" if kind == "start" else None,
            "ds-b" if kind == "start" else None, status, rp, 0 if kind == "end" else None, err)


def test_history_pairs_latest_start_with_latest_later_end(spark):
    log = spark.createDataFrame([
        event(1, "r1", "start", 0, "running", "p"),
        event(2, "r1", "end", 10.5, "success", rp=5),
        event(3, "r2", "start", 0, "running", "p"),
        event(4, "r3", "end", 3, "failure"),
        event(5, "r4", "start", 0, "running", "p"),
        event(6, "r4", "end", 2, "failure", err="boom\ntrace"),
        event(7, "r4", "start", 5, "running", "p"),
        event(8, "r5", "start", 0, "running", "q"),
        event(9, "r5", "end", 1, "success", rp=1),
        event(10, "r5", "end", 4, "partial_success", rp=2),
    ], EVENTS)
    h = {r.execution_id: r for r in runs.run_history(log).collect()}
    assert set(h) == {"r1", "r2", "r4", "r5"}
    assert (h["r1"].status, h["r1"].duration_seconds, h["r1"].records_processed) == ("success", 10.5, 5)
    assert (h["r2"].status, h["r2"].end_time, h["r2"].records_processed, h["r2"].records_failed) == ("running", None, 0, 0)
    assert h["r4"].status == "running" and h["r4"].start_time == at(5).replace(tzinfo=None)
    assert (h["r5"].status, h["r5"].records_processed) == ("partial_success", 2)
    failed = runs.runs_failed(runs.run_history(log)).collect()
    assert failed == []
    metric_rows = {(r.pipeline_name, r.metric_name): r.value for r in runs.run_metrics(log).collect()}
    assert metric_rows[("p", "pipeline_started_total")] == 4
    assert metric_rows[("p", "pipeline_failure_total")] == 1
    assert metric_rows[("q", "pipeline_duration_seconds_count")] == 2
    assert metric_rows[("q", "records_processed")] == 2
    status = {r.pipeline_name: r for r in runs.job_status(
        runs.run_history(log, keep_seq=True),
        spark.createDataFrame([("p",), ("q",), ("idle",)], "pipeline_name string"),
    ).collect()}
    assert status["idle"].latest_status == "no_executions" and status["idle"].num_runs == 0
    assert status["p"].num_runs == 3 and status["p"].num_running == 2


def test_recent_runs_rank_newest_first_ties_by_start_seq(spark):
    log = spark.createDataFrame([
        event(1, "a", "start", 0, "running", "p"), event(2, "b", "start", 0, "running", "p"),
        event(3, "c", "start", 9, "running", "p"), event(4, "d", "start", 1, "running", "other"),
    ], EVENTS)
    got = [(r.rank, r.execution_id) for r in runs.runs_recent(runs.run_history(log, keep_seq=True), "p", None, 2).collect()]
    assert got == [(1, "c"), (2, "a")]


def test_success_rates_interpolate_percentiles(spark):
    rows = []
    for i, d in enumerate([10, 20, 30, 40]):
        rows.append(event(2 * i + 1, f"r{i}", "start", 0, "running", "p"))
        rows.append(event(2 * i + 2, f"r{i}", "end", d, "success" if i else "failure"))
    r = runs.success_rates(runs.run_history(spark.createDataFrame(rows, EVENTS))).first()
    assert (r.num_finished, r.success_share, r.failure_share) == (4, 0.75, 0.25)
    assert r.median_duration == 25.0 and abs(r.p95_duration - 38.5) < 1e-9


SAMPLES = "seq bigint, name string, metric_type string, value double, labels map<string,string>, sample_time timestamp, unit string"


def test_counters_gauges_and_exposition(spark, tmp_path):
    samples = spark.createDataFrame([
        (1, "c", "counter", 1.0, {"a": "1", "b": "2"}, at(0), "n"),
        (2, "c", "counter", 2.0, {"b": "2", "a": "1"}, at(1), "n"),
        (3, "c", "counter", -0.5, {"a": "1", "b": "2"}, at(2), "n"),
        (4, "g", "gauge", 5.0, None, at(10), None),
        (5, "g", "gauge", float("nan"), {}, at(5), ""),
        (6, "h", "histogram", 3.0, None, at(3600), "s"),
    ], SAMPLES)
    totals = [r.running_total for r in metrics.counters(samples).orderBy("seq").collect()]
    assert totals == [1.0, 3.0, 2.5]
    gauge = metrics.gauges_current(samples).first()
    assert gauge.series_key == "g" and gauge.value != gauge.value and gauge.num_samples == 2
    rows = metrics.exposition_rows(metrics.samples_all(samples, keep_name=True), samples.select("name", "metric_type", "seq"))
    metrics.write_exposition(rows, str(tmp_path / "metrics.txt"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "metrics.txt")).collect()]
    assert "# TYPE c counter" in lines and 'c{a="1",b="2"} 2.5' in lines and "g NaN" in lines
    hourly = {(r.series_key, r.hour_start.hour): r.num_samples for r in metrics.hourly_rollup(samples).collect()}
    assert hourly[("g", 0)] == 1 and hourly[("h", 1)] == 1


def test_running_totals_across_seq_ranges(spark):
    rows = [(i, "s", "counter", 1.0, None, at(i), None) for i in range(1, 40)]
    df = metrics.with_series(spark.createDataFrame(rows, SAMPLES)).select("seq", "series_key", "value")
    got = [r.running_total for r in metrics.running_totals(df, width=7).orderBy("seq").collect()]
    assert got == [float(i) for i in range(1, 40)]



def _nearest_rank_ok(values, p, got):
    values = sorted(values)
    n = len(values)
    if n < 100:
        return got == values[max(0, math.ceil(p * n) - 1)]
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - p * n) <= 0.01 * n for r in ranks)


def test_approximate_quantiles_meet_their_rank_bounds(spark, sf01):
    samples = spark.read.parquet(f"{sf01}/metric_samples.parquet")
    hist = metrics.with_series(samples.filter("metric_type = 'histogram' AND NOT isnan(value)"))
    values = {}
    for r in hist.select("series_key", "value").collect():
        values.setdefault(r.series_key, []).append(r.value)
    for r in metrics.histogram_quantiles_approx(samples).collect():
        vals = values[r.series_key]
        assert r.num_observations == len(vals)
        assert abs(r.sum_value - sum(vals)) <= 1e-9 * max(1.0, abs(sum(vals)))
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _nearest_rank_ok(vals, p, got), (r.series_key, p)
    history = runs.run_history(spark.read.parquet(f"{sf01}/run_events.parquet"))
    durations = {}
    for r in history.filter("status <> 'running'").collect():
        durations.setdefault(r.pipeline_name, []).append(r.duration_seconds)
    for r in runs.duration_quantiles_approx(history).collect():
        for p, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _nearest_rank_ok(durations[r.pipeline_name], p, got), (r.pipeline_name, p)


def test_approximate_distinct_counts_within_bounds(spark, sf01):
    df = spark.read.parquet(f"{sf01}/raw_sales.parquet")
    exact = {r.column_name: r.distinct_count for r in profile_distinct(df).collect()}
    approx = {r.column_name: r for r in profile_distinct(df, approx=True).collect()}
    for name, n in exact.items():
        got = approx[name].distinct_count
        assert approx[name].is_approx
        assert abs(got - n) <= (1 if n < 100 else 0.06 * n), name


def test_last_before_across_ranges(spark):
    rows = [("k", i, f"s{i}" if i % 9 == 0 else None) for i in range(1, 60)] + [("other", 5, "x"), ("other", 6, None)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v string")
    got = {(r.k, r.seq): r.prev for r in last_before(df, "k", "seq", F.col("v"), "prev", width=7).collect()}
    for i in range(1, 60):
        earlier = [j for j in range(1, i) if j % 9 == 0]
        assert got[("k", i)] == (f"s{earlier[-1]}" if earlier else None)
    assert got[("other", 5)] is None and got[("other", 6)] == "x"
