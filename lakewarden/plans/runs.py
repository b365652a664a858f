"""Pipeline runs derived from an append-only log of run start and end events.

``seq`` is the order in which events were recorded. A run's history row is
one aggregation per execution id: its latest start, and its latest end if
that end came after the start. Both are "latest by seq", so the same
aggregation also serves the streaming job and is order-independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewarden.functions import seconds_between, utc_midnight
from lakewarden.operators.ordered import last_before
from lakewarden.operators.quantiles import exact_percentiles
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.sinks import write_table

HISTORY_COLUMNS = [
    "execution_id", "pipeline_name", "status", "start_time", "end_time", "duration_seconds",
    "source", "target", "records_processed", "records_failed", "error_message",
]

# Filters of the registered recent-runs report.
RECENT_PIPELINE, RECENT_STATUS, RECENT_LIMIT = "sales_bronze_ingest", "failure", 100
ALERT_SCORE_THRESHOLD = 80.0


def _start_struct() -> Column:
    return F.struct("seq", "event_time", "pipeline_name", "source", "target")


def _end_struct() -> Column:
    return F.struct("seq", "event_time", "status", "records_processed", "records_failed", "error_message")


def run_state(events: DataFrame) -> DataFrame:
    """Per execution id: its latest start and latest end (by seq), as two structs."""
    is_start = F.col("kind") == "start"
    is_end = F.col("kind") == "end"
    return events.groupBy("execution_id").agg(
        F.max_by(F.when(is_start, _start_struct()), F.when(is_start, F.col("seq"))).alias("_start"),
        F.max_by(F.when(is_end, _end_struct()), F.when(is_end, F.col("seq"))).alias("_end"),
    )


def history_from_state(state: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Run rows from per-execution state; ids without a start give no row."""
    started = state.filter(F.col("_start").isNotNull())
    ended = F.coalesce(F.col("_end.seq") > F.col("_start.seq"), F.lit(False))
    cols = [
        F.col("execution_id"),
        F.col("_start.pipeline_name").alias("pipeline_name"),
        F.when(ended, F.col("_end.status")).otherwise(F.lit("running")).alias("status"),
        F.col("_start.event_time").alias("start_time"),
        F.when(ended, F.col("_end.event_time")).alias("end_time"),
        F.when(ended, seconds_between(F.col("_start.event_time"), F.col("_end.event_time"))).alias("duration_seconds"),
        F.col("_start.source").alias("source"),
        F.col("_start.target").alias("target"),
        F.when(ended, F.col("_end.records_processed")).otherwise(F.lit(0).cast("bigint")).alias("records_processed"),
        F.when(ended, F.col("_end.records_failed")).otherwise(F.lit(0).cast("bigint")).alias("records_failed"),
        F.when(ended, F.col("_end.error_message")).alias("error_message"),
    ]
    if keep_seq:
        cols.append(F.col("_start.seq").alias("start_seq"))
    return started.select(*cols)


def run_history(events: DataFrame, keep_seq: bool = False) -> DataFrame:
    """One row per started execution: status, times, duration, record counts and error."""
    return history_from_state(run_state(events), keep_seq=keep_seq)


def runs_failed(history: DataFrame) -> DataFrame:
    """Runs whose final status is exactly 'failure'."""
    return history.filter(F.col("status") == "failure").select(
        "execution_id", "pipeline_name", "start_time", "end_time", "duration_seconds",
        "records_processed", "records_failed", "error_message",
    )


def runs_recent(history_with_seq: DataFrame, pipeline: str | None, status: str | None, limit: int) -> DataFrame:
    """The newest ``limit`` runs matching optional pipeline and status filters, ranked from 1.

    A top-k sort (``orderBy`` + ``limit``) keeps only ``limit`` rows per task;
    the ranks are numbered over that short result.
    """
    df = history_with_seq
    if pipeline is not None:
        df = df.filter(F.col("pipeline_name") == pipeline)
    if status is not None:
        df = df.filter(F.col("status") == status)
    top = df.orderBy(F.desc("start_time"), F.asc("start_seq")).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.desc("start_time"), F.asc("start_seq")))
    return top.select(
        rank.cast("int").alias("rank"),
        "execution_id", "start_time", "end_time", "duration_seconds", "records_processed", "error_message",
    )


def job_status(history_with_seq: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Per requested pipeline: latest run by start time and run counts by status."""
    st = F.col("status")
    stats = history_with_seq.groupBy("pipeline_name").agg(
        F.max_by(F.struct("execution_id", "status"), F.struct(F.col("start_time"), -F.col("start_seq"))).alias("_latest"),
        F.count(F.lit(1)).alias("num_runs"),
        F.count_if(st == "running").alias("num_running"),
        F.count_if(st == "success").alias("num_success"),
        F.count_if(st == "failure").alias("num_failure"),
        F.count_if(st == "partial_success").alias("num_partial_success"),
    )
    wanted = pipelines.select("pipeline_name").filter(F.col("pipeline_name").isNotNull()).distinct()
    joined = wanted.join(stats, "pipeline_name", "left")
    counts = ["num_runs", "num_running", "num_success", "num_failure", "num_partial_success"]
    return joined.select(
        "pipeline_name",
        F.col("_latest.execution_id").alias("latest_execution_id"),
        F.coalesce(F.col("_latest.status"), F.lit("no_executions")).alias("latest_status"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts],
    )


def finished(history: DataFrame) -> DataFrame:
    return history.filter(F.col("status") != "running")


def success_rates(history: DataFrame) -> DataFrame:
    """Per pipeline: success and failure shares of finished runs, exact median and 95th percentile duration.

    The percentiles are exact (linear interpolation between ranks) but never
    hold a pipeline's durations in one task; see
    :func:`lakewarden.operators.quantiles.exact_percentiles`.
    """
    done = finished(history)
    n = F.count(F.lit(1))
    shares = done.groupBy("pipeline_name").agg(
        n.alias("num_finished"),
        (F.count_if(F.col("status") == "success") / n).alias("success_share"),
        (F.count_if(F.col("status") == "failure") / n).alias("failure_share"),
    )
    pct = exact_percentiles(done, "pipeline_name", "duration_seconds", [0.5, 0.95], ["median_duration", "p95_duration"])
    pct = pct.withColumnRenamed("pipeline_name", "_p")
    joined = shares.join(pct, shares["pipeline_name"].eqNullSafe(pct["_p"]), "left")
    return joined.select("pipeline_name", "num_finished", "success_share", "failure_share", "median_duration", "p95_duration")


def duration_quantiles_approx(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pipeline: approximate p50, p95 and p99 durations of finished runs (rank error about 1/accuracy)."""
    return (
        finished(history)
        .groupBy("pipeline_name")
        .agg(
            F.count(F.lit(1)).alias("num_finished"),
            F.percentile_approx("duration_seconds", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        )
        .select("pipeline_name", "num_finished", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    )


def run_metrics(events: DataFrame) -> DataFrame:
    """Per pipeline: started and per-status counters, duration count and sum, last processed-records gauge.

    An end is matched with the latest start of its execution recorded before
    it, found by :func:`lakewarden.operators.ordered.last_before`, which never
    holds all events of one execution in one task.
    """
    is_start = F.col("kind") == "start"
    ev = last_before(events, "execution_id", "seq", F.when(is_start, F.struct("pipeline_name", "event_time")), "_prev")
    counted = ev.filter(is_start | ((F.col("kind") == "end") & F.col("_prev").isNotNull()))
    processed = F.col("records_processed")
    per_status = counted.groupBy(
        F.when(is_start, F.col("pipeline_name")).otherwise(F.col("_prev.pipeline_name")).alias("pipeline_name"),
        F.when(is_start, F.lit("started")).otherwise(F.col("status")).alias("_status"),
        is_start.alias("_is_start"),
    ).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        F.sum(F.when(~is_start, seconds_between(F.col("_prev.event_time"), F.col("event_time")))).alias("_seconds"),
        F.max(F.when(~is_start & (processed > 0), F.struct("seq", processed.cast("double").alias("value")))).alias("_last"),
    )

    def metric(name: Column | str, value: Column, seq: Column | None = None) -> Column:
        name = F.lit(name) if isinstance(name, str) else name
        return F.struct(name.alias("metric_name"), value.alias("value"), (F.lit(None) if seq is None else seq).cast("bigint").alias("_seq"))

    total = metric(F.concat(F.lit("pipeline_"), F.col("_status"), F.lit("_total")), F.col("_n"))
    of_ends = F.array(
        total,
        metric("pipeline_duration_seconds_count", F.col("_n")),
        metric("pipeline_duration_seconds_sum", F.col("_seconds")),
        metric("records_processed", F.col("_last.value"), F.col("_last.seq")),
    )
    # A row per pipeline and status by now.
    found = per_status.select("pipeline_name", F.inline(F.when(F.col("_is_start"), F.array(total)).otherwise(of_ends)))
    is_gauge = F.col("metric_name") == "records_processed"
    return (
        found.filter(~is_gauge | F.col("_seq").isNotNull() | F.col("metric_name").isNull())
        .groupBy("pipeline_name", "metric_name")
        .agg(F.coalesce(F.max_by("value", "_seq"), F.sum("value")).alias("value"))
    )


def alert_rows(failed: DataFrame, trend: DataFrame, threshold: float = ALERT_SCORE_THRESHOLD) -> DataFrame:
    """Alerts for failed runs and for landing days scoring below ``threshold``; nothing is sent."""
    run_alerts = failed.select(
        F.lit("run_failure").alias("alert_type"),
        F.col("execution_id").alias("subject"),
        "pipeline_name",
        F.col("end_time").alias("alert_time"),
        F.regexp_extract(F.col("error_message"), r"^[^\n]*", 0).alias("detail"),
    )
    quality_alerts = trend.filter(F.col("quality_score") < F.lit(threshold)).select(
        F.lit("low_quality").alias("alert_type"),
        F.lit("raw_sales").alias("subject"),
        F.lit(None).cast("string").alias("pipeline_name"),
        utc_midnight("landing_day").alias("alert_time"),
        F.format_string("%.2f", F.col("quality_score")).alias("detail"),
    )
    return run_alerts.unionByName(quality_alerts)


# ----------------------------------------------------------------- jobs


def history(spark: SparkSession, root: str, keep_seq: bool = False) -> DataFrame:
    return run_history(read_table(spark, root, "run_events"), keep_seq=keep_seq)


def run_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the run history table from the run event log and return it."""
    target = new_run_dir(spark, "run_history")
    write_table(history(spark, root), target)
    return spark.read.parquet(target)


def runs_failed_query(spark: SparkSession, root: str) -> DataFrame:
    """Runs that ended in failure."""
    return runs_failed(history(spark, root))


def runs_recent_query(spark: SparkSession, root: str) -> DataFrame:
    """The newest failed runs of the sales ingest pipeline."""
    return runs_recent(history(spark, root, keep_seq=True), RECENT_PIPELINE, RECENT_STATUS, RECENT_LIMIT)


def job_status_query(spark: SparkSession, root: str) -> DataFrame:
    """Latest run and run counts of every pipeline seen in runs or metric labels."""
    hist = history(spark, root, keep_seq=True)
    labelled = read_table(spark, root, "metric_samples").select(F.col("labels")["pipeline"].alias("pipeline_name"))
    wanted = hist.select("pipeline_name").unionByName(labelled)
    return job_status(hist, wanted)


def job_success_rates_query(spark: SparkSession, root: str) -> DataFrame:
    """Success and failure shares and duration percentiles per pipeline, from the written run history."""
    return success_rates(run_history_job(spark, root))


def run_duration_quantiles_approx_query(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quantiles per pipeline."""
    return duration_quantiles_approx(history(spark, root))


def run_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """Run counters, duration observations and processed-records gauge per pipeline."""
    return run_metrics(read_table(spark, root, "run_events"))
