"""Bronze loads: incremental file loads, landing-day reruns and schema-merging appends.

Parquet has no transactions, so every load here is built to be safe to
repeat: a load writes only partitions it owns, in overwrite mode, and never
writes a path it reads.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions import timestamp_literal, utc_day
from lakewarden.plans.refine import SALES_COLUMNS
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.files import SALES_SCHEMA, stamp_ingestion
from lakewarden.sources.sinks import counted, observed_rows, replace_partitions, type_conflicts, write_table

MANIFEST_SCHEMA = "batch_id string, src_file string, landed_at timestamp, state string"
# How far before the newest loaded file a load looks for files that turned up late.
LOOK_BACK = timedelta(days=1)
BATCH_COLUMN = "_ingestion_id"
RERUN_DAY = "2026-02-10"
SCHEMA_SPLIT = datetime.fromisoformat("2026-02-15T00:00:00+00:00")


class SchemaConflict(ValueError):
    """An append would change the type of an existing column."""


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def _write_batch(landing: DataFrame, manifest: DataFrame, batch_id: str, bronze_path: str, run_time: datetime, source_name: str) -> None:
    files = manifest.filter((F.col("batch_id") == batch_id) & (F.col("state") == "pending"))
    bounds = files.agg(F.min("landed_at"), F.max("landed_at")).first()
    # The range prunes the scan to what landed with the batch.
    near = landing.filter(F.col("landed_at").between(*[timestamp_literal(at.astimezone(timezone.utc)) for at in bounds]))
    rows = near.join(files.select("src_file"), "src_file", "left_semi").select(*SALES_COLUMNS)
    stamped = stamp_ingestion(rows, run_time, source_name, batch_id)
    replace_partitions(stamped, bronze_path, [BATCH_COLUMN])


def _commit_batch(spark: SparkSession, manifest_path: str, batch_id: str) -> None:
    """Record every file of a batch as loaded; a file added to the batch later stays pending."""
    files = _read_manifest(spark, manifest_path).filter((F.col("batch_id") == batch_id) & (F.col("state") == "pending"))
    write_table(files.withColumn("state", F.lit("committed")), manifest_path, mode="append")


def incremental_load(
    spark: SparkSession,
    landing: DataFrame,
    bronze_path: str,
    manifest_path: str,
    clock: datetime,
    batch_id: str,
    run_time: datetime | None = None,
    source_name: str = "sales",
    stop_before_commit: bool = False,
    look_back: timedelta | None = LOOK_BACK,
) -> int:
    """Append every delivered file available at ``clock`` and not yet loaded, as batch ``batch_id``.

    A delivered file is the set of landing rows sharing ``src_file``,
    available from its ``landed_at``. The manifest is a write-ahead log:

    1. batches with files recorded as pending but never committed (a run that stopped)
       are written again, replacing their own partition, then committed;
    2. the new files are recorded as pending under ``batch_id``;
    3. their rows are written to the bronze partition of ``batch_id``;
    4. the batch is committed.

    A stop anywhere leaves either nothing, or a pending batch that the next
    run completes, so no file is ever loaded twice or skipped. Returns the
    number of files in the new batch.

    The manifest also keeps when each file landed. Only rows that landed after
    the newest loaded file are scanned, and those up to ``look_back`` before it;
    with None, the whole landing table is searched for files left behind.
    """
    run_time = run_time or clock
    manifest = _read_manifest(spark, manifest_path)
    committed = manifest.filter(F.col("state") == "committed").select("batch_id", "src_file")
    unfinished = [
        r.batch_id
        for r in manifest.filter(F.col("state") == "pending").join(committed, ["batch_id", "src_file"], "left_anti").select("batch_id").distinct().collect()
    ]
    for old in unfinished:
        _write_batch(landing, manifest, old, bronze_path, run_time, source_name)
        _commit_batch(spark, manifest_path, old)

    manifest = _read_manifest(spark, manifest_path)
    available = landing.filter(F.col("landed_at") <= timestamp_literal(clock))
    newest = manifest.agg(F.max("landed_at")).first()[0]
    if newest is not None and look_back is not None:
        available = available.filter(F.col("landed_at") >= timestamp_literal(newest.astimezone(timezone.utc) - look_back))
    files = available.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
    new_files = files.join(manifest.select("src_file"), "src_file", "left_anti")
    pending, recorded = counted(
        new_files.select(F.lit(batch_id).alias("batch_id"), "src_file", "landed_at", F.lit("pending").alias("state")), "pending"
    )
    write_table(pending, manifest_path, mode="append")
    count = observed_rows(recorded)
    if count == 0:
        return 0
    manifest = _read_manifest(spark, manifest_path)
    _write_batch(available, manifest, batch_id, bronze_path, run_time, source_name)
    if stop_before_commit:
        return count
    _commit_batch(spark, manifest_path, batch_id)
    return count


def bronze_incremental_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load landed sales every four weeks by clock, with one run stopping before it commits, and return bronze.

    The stopped run's batch is completed by the next run, so every landed
    row ends up in bronze exactly as often as it was delivered.
    """
    landing = read_table(spark, root, "raw_sales")
    out = new_run_dir(spark, "bronze_incremental")
    bronze, manifest = f"{out}/bronze_sales", f"{out}/_manifest"
    clock = datetime(2026, 1, 8, tzinfo=timezone.utc)
    final = datetime(2026, 7, 1, tzinfo=timezone.utc)
    n = 0
    while clock <= final:
        incremental_load(
            spark, landing, bronze, manifest, clock, f"batch-{n:04d}", stop_before_commit=(n == 2)
        )
        clock += timedelta(days=28)
        n += 1
    incremental_load(spark, landing, bronze, manifest, final + timedelta(days=365), f"batch-{n:04d}")
    return spark.read.parquet(bronze).select(*SALES_COLUMNS, BATCH_COLUMN)


def load_days(landing: DataFrame, bronze_path: str, days: list[str] | None = None) -> None:
    """Load landing rows into bronze stored by UTC landing day, replacing only the days loaded.

    The day filter is written as a range on ``landed_at`` so that it is pushed
    down to the Parquet scan.
    """
    df = landing
    if days:
        cond = F.lit(False)
        for d in days:
            start = datetime.fromisoformat(d).replace(tzinfo=timezone.utc)
            cond = cond | (
                (F.col("landed_at") >= timestamp_literal(start))
                & (F.col("landed_at") < timestamp_literal(start + timedelta(days=1)))
            )
        df = df.filter(cond)
    rows = df.select(*SALES_COLUMNS).withColumn("load_day", utc_day("landed_at"))
    # Gather each day in few tasks, or every task would write a file for every day; Spark splits large days.
    replace_partitions(rows.hint("rebalance", F.col("load_day")), bronze_path, ["load_day"])
    if days:
        found = {str(row.load_day) for row in rows.select("load_day").distinct().collect()}
        for day in set(days) - found:
            # A day that has become empty: nothing above replaced what it held.
            write_table(df.select(*SALES_COLUMNS).limit(0), f"{bronze_path}/load_day={day}")


def read_bronze_by_day(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(SALES_SCHEMA.fields + [T.StructField("load_day", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def bronze_day_rerun_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every landing day, rerun one day twice, and return the whole bronze table."""
    landing = read_table(spark, root, "raw_sales")
    bronze = f"{new_run_dir(spark, 'bronze_by_day')}/bronze_sales"
    load_days(landing, bronze)
    load_days(landing, bronze, [RERUN_DAY])
    load_days(landing, bronze, [RERUN_DAY])
    return read_bronze_by_day(spark, bronze)


def append_merging_schema(df: DataFrame, path: str) -> None:
    """Append ``df`` to a Parquet table, allowing new columns but refusing changed column types.

    The check runs before anything is written, so a refused batch leaves
    the table untouched.
    """
    spark = df.sparkSession
    try:
        existing = spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException:
        existing = None
    if existing is not None:
        conflicts = type_conflicts(existing, df.schema)
        if conflicts:
            raise SchemaConflict("refused batch, column types would change: " + "; ".join(conflicts))
    write_table(df, path, mode="append")


def bronze_schema_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Append an early batch and a later batch with an extra column; refuse a batch with a changed type."""
    landing = read_table(spark, root, "raw_sales").select(*SALES_COLUMNS)
    path = f"{new_run_dir(spark, 'bronze_merge')}/bronze_sales"
    split = timestamp_literal(SCHEMA_SPLIT)
    append_merging_schema(landing.filter(F.col("landed_at") < split), path)
    later = landing.filter(F.col("landed_at") >= split).withColumn("load_day", utc_day("landed_at"))
    append_merging_schema(later, path)
    retyped = later.withColumn("quantity", F.col("quantity").try_cast("bigint"))
    try:
        append_merging_schema(retyped, path)
    except SchemaConflict:
        pass
    else:
        raise RuntimeError("a batch changing a column type was accepted")
    return spark.read.option("mergeSchema", "true").parquet(path).select(*SALES_COLUMNS, "load_day")
