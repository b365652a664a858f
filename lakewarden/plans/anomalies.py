"""Learned volume and NULL-rate anomaly detection for landed tables.

For every dataset and landing day the job measures the row count and the
share of NULL cells. A baseline is learned per dataset from the days before
(a trailing window of ``history_days`` landing days): the mean and standard
deviation of the log row count and of the NULL share. A day is flagged when
it lies more than ``k`` standard deviations from its learned baseline and
the baseline rests on at least ``min_history`` days. Using the log of the
count makes the model symmetric for halved and doubled loads. A day without a
load counts as a load of 0 rows.

The daily measures are one grouped aggregation per table; the learning is a
window over the small per-day result, partitioned by dataset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewarden.functions import utc_day
from lakewarden.session import read_table

# Least standard deviations assumed: of the log row count (about 5 %) and of the NULL share.
LEAST_VOLUME_SPREAD, LEAST_NULL_SPREAD = 0.05, 0.005

LANDED_TABLES = ["raw_sales", "raw_customers", "raw_transactions"]


def daily_measures(df: DataFrame, dataset: str) -> DataFrame:
    """Per landing day: row count and share of NULL cells over the data columns."""
    data_cols = [c for c in df.columns if c not in ("landed_at", "src_file")]
    nulls = reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("int") for c in data_cols])
    return (
        df.groupBy(utc_day("landed_at").alias("landing_day"))
        .agg(F.count(F.lit(1)).alias("num_rows"), F.sum(nulls).alias("_null_cells"))
        .select(
            F.lit(dataset).alias("dataset_name"),
            "landing_day",
            "num_rows",
            (F.col("_null_cells") / (F.col("num_rows") * F.lit(len(data_cols)))).alias("null_share"),
        )
    )


def with_empty_days(measures: DataFrame) -> DataFrame:
    """Add the days on which a dataset had no load, between its first and last one, with 0 rows."""
    span = F.sequence(F.min("landing_day"), F.max("landing_day"))
    days = measures.groupBy("dataset_name").agg(span.alias("_days")).select("dataset_name", F.explode("_days").alias("landing_day"))
    return days.join(measures, ["dataset_name", "landing_day"], "left").withColumn("num_rows", F.coalesce("num_rows", F.lit(0)))


def learn_and_flag(measures: DataFrame, history_days: int = 28, min_history: int = 7, k: float = 3.0) -> DataFrame:
    """Score each day against the baseline learned from the preceding days of its dataset."""
    past = Window.partitionBy("dataset_name").orderBy("landing_day").rowsBetween(-history_days, -1)
    logv = F.log1p(F.col("num_rows").cast("double"))
    scored = with_empty_days(measures).select(
        "*",
        F.count(F.lit(1)).over(past).alias("history_days"),
        F.avg(logv).over(past).alias("_mu_v"),
        F.stddev_samp(logv).over(past).alias("_sd_v"),
        F.avg("null_share").over(past).alias("_mu_n"),
        F.stddev_samp("null_share").over(past).alias("_sd_n"),
    )
    # A steady history has no spread; the floors keep a change after it visible.
    z_v = (logv - F.col("_mu_v")) / F.greatest("_sd_v", F.lit(LEAST_VOLUME_SPREAD))
    z_n = (F.col("null_share") - F.col("_mu_n")) / F.greatest("_sd_n", F.lit(LEAST_NULL_SPREAD))
    enough = F.col("history_days") >= F.lit(min_history)
    return scored.select(
        "dataset_name",
        "landing_day",
        "num_rows",
        "null_share",
        "history_days",
        F.expm1("_mu_v").alias("expected_rows"),
        z_v.alias("volume_z"),
        z_n.alias("null_share_z"),
        (enough & (F.coalesce(F.abs(z_v) > k, F.lit(False)))).alias("volume_anomaly"),
        (enough & (F.coalesce(F.abs(z_n) > k, F.lit(False)))).alias("null_anomaly"),
    )


def learned_volume_anomalies_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume and NULL-share anomalies of the three landed tables."""
    measures = reduce(
        DataFrame.unionByName, [daily_measures(read_table(spark, root, t), t) for t in LANDED_TABLES]
    )
    return learn_and_flag(measures)
