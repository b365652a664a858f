"""Writing layer tables and counting what a write moved.

A job runs exactly one action, its write. Row counts for the run report are
gathered during that write by ``DataFrame.observe``, so the plan is never
executed a second time just to count it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_MODES = ("overwrite", "append")
RUN_COLUMN = "_run"


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the DataFrame is next written."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write a layer table. ``overwrite`` replaces it, ``append`` adds to it."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; all other partitions stay untouched."""
    (
        df.write.mode("overwrite")
        .format(fmt)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def record_run(rows: DataFrame, path: str, run: str) -> DataFrame:
    """Append the rows of one run to a lasting table and return the run as stored.

    The table is partitioned by run. A run that it holds already stays as it is,
    so repeating one adds nothing.
    """
    spark, schema = rows.sparkSession, T.StructType([*rows.schema.fields, T.StructField(RUN_COLUMN, T.StringType())])
    of_run = lambda: spark.read.schema(schema).parquet(path).filter(F.col(RUN_COLUMN) == run).drop(RUN_COLUMN)
    if stored(spark, path) is None or of_run().isEmpty():
        write_table(rows.withColumn(RUN_COLUMN, F.lit(run)), path, mode="append", partition_by=[RUN_COLUMN])
    return of_run()


def type_conflicts(existing: T.StructType, incoming: T.StructType) -> list[str]:
    """Columns present in both schemas whose types differ (names compare case-insensitively)."""
    have = {f.name.lower(): f.dataType for f in existing.fields}
    return [
        f"{f.name}: {have[f.name.lower()].simpleString()} -> {f.dataType.simpleString()}"
        for f in incoming.fields
        if f.name.lower() in have and have[f.name.lower()] != f.dataType
    ]
