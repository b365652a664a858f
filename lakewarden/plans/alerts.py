"""The alert table: failed runs and low-scoring landing days, recorded for a notifier to pick up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakewarden.plans.quality import quality_trend
from lakewarden.plans.refine import DEFAULT_RUN_TIME
from lakewarden.plans.runs import alert_rows, history, runs_failed
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.sinks import record_run


def alert_rows_job(spark: SparkSession, root: str, table: str | None = None, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Append failed-run and low-quality alerts to the alert table at ``table`` and return them; nothing is sent.

    Without a table, this run gets one of its own.
    """
    alerts = alert_rows(runs_failed(history(spark, root)), quality_trend(read_table(spark, root, "raw_sales")))
    return record_run(alerts, table or new_run_dir(spark, "alerts"), run_time.isoformat())
