"""Continuous ingestion of delivered sales files into bronze, dropping exact re-sent copies.

Files are read as they are delivered (declared schema, no inference). A row
equal to an earlier one in all nine raw columns is dropped, however late it
arrives; a re-delivery that differs in any column is kept. ``landed_at`` is one
of the nine columns, so an exact copy has the landing day of the original, and
a batch is compared with the bronze rows of its own landing days only. A batch
that is run again after a stop finds its rows there and adds none twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions import utc_day
from lakewarden.plans.refine import SALES_COLUMNS
from lakewarden.sources.files import SALES_SCHEMA, read_csv_stream

BRONZE_SCHEMA = T.StructType([*SALES_SCHEMA.fields, T.StructField("landing_day", T.DateType())])


def append_new_rows(batch: DataFrame, bronze_path: str) -> None:
    """Append the rows of ``batch`` that bronze doesn't hold yet (NULLs and NaNs compare equal)."""
    rows = batch.select(*SALES_COLUMNS).dropDuplicates().withColumn("landing_day", utc_day("landed_at"))
    try:
        held = batch.sparkSession.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    except AnalysisException:
        held = None
    if held is not None:
        first, last = rows.agg(F.min("landing_day"), F.max("landing_day")).first()
        near = held.filter(F.col("landing_day").isNull() | F.col("landing_day").between(F.lit(first), F.lit(last))).alias("held")
        same = reduce(lambda a, b: a & b, (F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in SALES_COLUMNS))
        rows = rows.alias("new").join(near, same, "left_anti")
    rows.write.mode("append").partitionBy("landing_day").parquet(bronze_path)


def run_sales_bronze_stream(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 4,
) -> None:
    """Process every delivered file not yet processed, then stop; rerun to pick up new files."""
    files = read_csv_stream(spark, source_dir, SALES_SCHEMA, maxFilesPerTrigger=str(max_files_per_trigger))
    query = (
        files.writeStream.foreachBatch(lambda batch, _: append_new_rows(batch, bronze_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
