"""Monthly drift of landed tables against stored profiles.

Each month of a table is profiled once (rows, and NULLs in every column) and the
profile is stored. A later month is compared with the stored profile of the
nearest earlier month, so the earlier rows are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewarden.functions import utc_day
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.sinks import write_table

LANDED_TABLES = ["raw_sales", "raw_customers", "raw_transactions"]
VOLUME_THRESHOLD, NULL_THRESHOLD = 0.2, 0.3


def month_profiles(df: DataFrame, dataset_name: str) -> DataFrame:
    """Per month of ``landed_at`` (UTC): a row with column_name '' for the row count and one per column for its NULL percentage."""
    month = F.trunc(utc_day("landed_at"), "month")
    nulls = [F.count_if(F.col(f"`{name}`").isNull()).alias(f"_n{i}") for i, name in enumerate(df.columns)]
    months = df.filter("landed_at is not null").groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("_rows"), *nulls)
    measure = lambda name, value: F.struct(F.lit(name).alias("column_name"), value.cast("double").alias("value"))
    measures = [measure("", F.col("_rows"))]
    measures += [measure(name, F.col(f"_n{i}") * 100.0 / F.col("_rows")) for i, name in enumerate(df.columns)]
    return months.select(F.lit(dataset_name).alias("dataset_name"), "month", F.inline(F.array(*measures)))


def drift_from_profiles(profiles: DataFrame) -> DataFrame:
    """Compare every profiled month with the stored month before it; a column unknown there counts as 0."""
    before = Window.partitionBy("dataset_name").orderBy("month")
    months = profiles.filter("column_name = ''").select("dataset_name", "month", F.lag("month").over(before).alias("_before"))
    stored = profiles.select("dataset_name", F.col("month").alias("_before"), "column_name", F.round("value", 2).alias("_stored"))
    current = profiles.join(months.filter("_before is not null"), ["dataset_name", "month"])
    volume = F.col("column_name") == ""
    compared = current.join(stored, ["dataset_name", "_before", "column_name"], "left").withColumn(
        "baseline_value", F.coalesce("_stored", F.lit(0.0))
    )
    base = F.when(volume, F.col("baseline_value")).otherwise(F.greatest("baseline_value", F.lit(1.0)))
    ratio = F.abs(F.col("value") - F.col("baseline_value")) / base
    return compared.select(
        "dataset_name", "month", F.when(volume, "volume_drift").otherwise("column_drift").alias("drift_type"), "column_name",
        "baseline_value", F.col("value").alias("current_value"), ratio.alias("change_ratio"),
        (ratio > F.when(volume, VOLUME_THRESHOLD).otherwise(NULL_THRESHOLD)).alias("drift_detected"),
    )


def monthly_drift_job(spark: SparkSession, root: str, profile_path: str | None = None) -> DataFrame:
    """Store the monthly profiles of all landed tables and report each month's drift from the stored one before it."""
    path = profile_path or new_run_dir(spark, "profiles")
    for name in LANDED_TABLES:
        write_table(month_profiles(read_table(spark, root, name), name), path, mode="append")
    return drift_from_profiles(spark.read.parquet(path))
