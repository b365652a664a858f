"""Counter running totals kept current from the metric sample stream.

Every batch writes the new total of each of its samples, and one row per
series with what the batch added to it. The next batches start from the sum of
those rows. A batch that runs again after a stop replaces its own rows, so no
sample counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions import series_key
from lakewarden.operators.ordered import running_totals


def add_batch(batch: DataFrame, number: int, path: str) -> None:
    """Write the totals of one batch of samples, continuing those of the batches before it."""
    counters = batch.filter(F.col("metric_type") == "counter").select(
        "seq", series_key("name", "labels").alias("series_key"), "value"
    )
    totals = running_totals(counters).select("seq", "series_key", "running_total")
    if number > 0:
        added = batch.sparkSession.read.parquet(f"{path}/added").filter(F.col("batch") < number)
        carried = added.groupBy("series_key").agg(F.sum("added").alias("_carried"))
        totals = totals.join(carried, "series_key", "left").select(
            "seq", "series_key", (F.coalesce("_carried", F.lit(0.0)) + F.col("running_total")).alias("running_total")
        )
    totals.write.mode("overwrite").parquet(f"{path}/totals/batch={number}")
    sums = counters.groupBy("series_key").agg(F.sum("value").alias("added"))
    sums.write.mode("overwrite").parquet(f"{path}/added/batch={number}")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row per counter sample so far: seq, series_key, running_total."""
    return spark.read.parquet(f"{path}/totals").drop("batch")


def run_counter_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    output_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 4,
) -> None:
    """Consume every sample file not yet processed and write each counter sample's new total."""
    samples = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(source_dir)
    query = (
        samples.writeStream.foreachBatch(lambda batch, number: add_batch(batch, number, output_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
