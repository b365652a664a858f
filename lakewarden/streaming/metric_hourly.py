"""Hourly metric rollups on the live sample stream.

Every batch adds one partial row for each series and UTC hour that it has
samples of; reading the rollup combines them. A sample counts however late it
arrives, and an hour is readable as soon as its first sample is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions import series_key


def partial_rollup(samples: DataFrame) -> DataFrame:
    """Per series and hour of one batch: count, sum, min, max, and the first and last sample by seq; NaN samples skipped."""
    keyed = samples.filter(~F.isnan("value")).withColumn("series_key", series_key("name", "labels"))
    return keyed.groupBy("series_key", F.date_trunc("hour", "sample_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("num_samples"),
        F.sum("value").alias("sum_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.struct("seq", "value")).alias("last_sample"),
        F.min(F.struct("seq", "metric_type")).alias("first_sample"),
    )


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """The rollup so far: one row per series and hour."""
    return spark.read.parquet(path).groupBy("series_key", "hour_start").agg(
        F.min("first_sample").getField("metric_type").alias("metric_type"),
        F.sum("num_samples").alias("num_samples"),
        F.sum("sum_value").alias("sum_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max("last_sample").getField("value").alias("last_value"),
    )


def run_hourly_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    output_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 4,
) -> None:
    """Consume every sample file not yet processed and add its partial rows to ``output_path``."""
    samples = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(source_dir)
    query = (
        # A batch that runs again after a stop replaces its own rows.
        samples.writeStream.foreachBatch(
            lambda batch, number: partial_rollup(batch).write.mode("overwrite").parquet(f"{output_path}/batch={number}")
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
