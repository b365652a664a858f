"""Cleaning recipes (bronze to silver) and business aggregates (silver to gold).

Each recipe is a ``DataFrame -> DataFrame`` function in three steps, in this
order: keep one surviving row per business key, type and normalise the
values, then drop rows that fail the layer's rules. The order matters: the
survivor is chosen among raw rows, before any filter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions import fingerprint, parse_whole_number, timestamp_literal, to_money, trim_spaces
from lakewarden.operators.dedup import latest, survivors
from lakewarden.session import new_run_dir, read_table, shared_dir
from lakewarden.sources.sinks import counted, observed_rows, write_table

SALES_COLUMNS = [
    "sales_id", "customer_id", "product_id", "quantity", "amount",
    "sale_date", "region", "src_file", "landed_at",
]
CUSTOMER_COLUMNS = [
    "customer_id", "name", "email", "phone", "country", "created_date", "src_file", "landed_at",
]
TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "amount", "status", "transaction_date", "channel", "src_file", "landed_at",
]

REJECT_REASONS = ["duplicate", "missing_customer", "missing_amount"]
GOLD_SALES_COLUMNS = ["region", "total_amount", "total_quantity", "num_transactions", "avg_transaction_amount"]

# Statuses a silver transaction may carry after trimming and upper-casing.
VALID_TRANSACTION_STATUSES = ["COMPLETED", "PENDING", "FAILED"]

# Fixed clock for reproducible runs of the registered jobs.
DEFAULT_RUN_TIME = datetime.fromisoformat("2026-05-01T00:00:00+00:00")


def stamp_transformation(df: DataFrame, run_time: datetime, transformer_name: str, layer: str) -> DataFrame:
    """Add (or replace) the three transform audit columns."""
    return df.withColumns(
        {
            "_transformation_time": timestamp_literal(run_time),
            "_transformer_name": F.lit(transformer_name),
            "_target_layer": F.lit(layer),
        }
    )


# ---------------------------------------------------------------- sales


def sales_survivors(bronze: DataFrame) -> DataFrame:
    """Step 1 of sales cleaning: the latest landed row of each sales_id (NULL ids are one group)."""
    raw = bronze.select(*SALES_COLUMNS)
    return survivors(raw, ["sales_id"], [latest("landed_at")])


def clean_sales_values(df: DataFrame) -> DataFrame:
    """Step 2 of sales cleaning: type and normalise the values."""
    return df.withColumns(
        {
            "customer_id": parse_whole_number("customer_id", "bigint"),
            "quantity": parse_whole_number("quantity", "int"),
            "amount": to_money("amount"),
            "product_id": F.upper(trim_spaces("product_id")),
            "region": trim_spaces("region"),
        }
    )


def sales_kept() -> Column:
    return F.col("customer_id").isNotNull() & F.col("amount").isNotNull()


def silver_sales(bronze: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Clean bronze sales: one row per sales_id, typed and trimmed, rows without customer or amount removed."""
    cleaned = clean_sales_values(sales_survivors(bronze)).filter(sales_kept())
    return stamp_transformation(cleaned, run_time, "sales_transformer", "silver")


def sales_rejects(bronze: DataFrame) -> DataFrame:
    """Every bronze sales row that cleaning drops, with the raw values and a reason.

    A row that is not the survivor of its sales_id is a ``duplicate``; a
    survivor that fails the rules is ``missing_customer`` or
    ``missing_amount``. Identical raw rows are counted as a group and
    replicated, so no key's rows ever have to sit together in one task.
    """
    raw = bronze.select(*SALES_COLUMNS)
    best = sales_survivors(raw)
    verdict = F.when(F.col("customer_id").isNull(), F.lit("missing_customer")).when(
        F.col("amount").isNull(), F.lit("missing_amount")
    )
    chosen = clean_sales_values(best.withColumn("_survivor", F.struct(*SALES_COLUMNS))).select(
        F.col("sales_id").alias("_key"), "_survivor", verdict.alias("_reason")
    )
    groups = raw.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    joined = groups.join(chosen, groups["sales_id"].eqNullSafe(chosen["_key"]), "left")
    is_survivor = F.coalesce(F.struct(*[groups[c] for c in SALES_COLUMNS]).eqNullSafe(F.col("_survivor")), F.lit(False))
    duplicates = F.col("_copies") - F.when(is_survivor, 1).otherwise(0)
    reasons = F.concat(
        F.array_repeat(F.lit("duplicate"), duplicates.cast("int")),
        F.when(is_survivor & F.col("_reason").isNotNull(), F.array(F.col("_reason"))).otherwise(
            F.array().cast("array<string>")
        ),
    )
    return joined.select(*[groups[c] for c in SALES_COLUMNS], F.explode(reasons).alias("reason"))


# ------------------------------------------------------------ customers


def customer_survivors(bronze: DataFrame) -> DataFrame:
    """The latest landed row of each customer_id text exactly as delivered."""
    raw = bronze.select(*CUSTOMER_COLUMNS)
    return survivors(raw, ["customer_id"], [latest("landed_at")])


def clean_customer_values(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "customer_id": parse_whole_number("customer_id", "bigint"),
            "name": trim_spaces("name"),
            "country": F.upper(trim_spaces("country")),
            "email": F.lower(trim_spaces("email")),
        }
    )


def customer_kept() -> Column:
    return F.col("customer_id").isNotNull() & F.col("name").isNotNull()


def silver_customers(bronze: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Clean bronze customers: one row per delivered id, typed, normalised and fingerprinted."""
    cleaned = clean_customer_values(customer_survivors(bronze)).filter(customer_kept())
    hashed = cleaned.withColumn("customer_hash", fingerprint("name", "email", "country"))
    return stamp_transformation(hashed, run_time, "customer_transformer", "silver")


# --------------------------------------------------------- transactions


def silver_transactions(bronze: DataFrame, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Clean bronze transactions: one row per transaction_id, keeping valid positive transactions."""
    raw = bronze.select(*TRANSACTION_COLUMNS)
    best = survivors(raw, ["transaction_id"], [latest("landed_at")])
    cleaned = best.withColumns(
        {
            "customer_id": F.col("customer_id").cast("bigint"),
            "amount": to_money("amount"),
            "status": F.upper(trim_spaces("status")),
            "channel": F.upper(trim_spaces("channel")),
        }
    )
    kept = cleaned.filter(
        F.col("customer_id").isNotNull()
        & (F.col("amount") > 0)
        & F.col("status").isin(*VALID_TRANSACTION_STATUSES)
    )
    return stamp_transformation(kept, run_time, "transaction_transformer", "silver")


# ----------------------------------------------------------------- gold


def _sales_measures() -> list[Column]:
    total = F.sum("amount")
    count = F.count("sales_id")
    return [
        total.alias("total_amount"),
        F.sum("quantity").alias("total_quantity"),
        count.alias("num_transactions"),
        F.try_divide(total, count).cast("double").alias("avg_transaction_amount"),
    ]


def gold_sales_by_region(silver: DataFrame) -> DataFrame:
    """Per region: total amount, total quantity, number of sales and average sale amount."""
    return silver.groupBy("region").agg(*_sales_measures())


def gold_sales_by_region_day(silver: DataFrame) -> DataFrame:
    """Per region and delivered sale_date text: the measures of :func:`gold_sales_by_region`."""
    return silver.groupBy("region", "sale_date").agg(*_sales_measures())


def gold_completed_spend(silver_txn: DataFrame) -> DataFrame:
    """Per customer, total spend and count of COMPLETED transactions."""
    return (
        silver_txn.filter(F.col("status") == "COMPLETED")
        .groupBy("customer_id")
        .agg(
            F.sum("amount").alias("total_spent"),
            F.count("transaction_id").alias("num_transactions"),
        )
    )


def gold_customer_metrics(silver_cust: DataFrame, silver_txn: DataFrame) -> DataFrame:
    """Every silver customer with its completed spend and count, zero when it has none.

    The spend is aggregated to one row per customer before the join, so the
    join never multiplies customer rows and a hot account costs one row.
    """
    spend = gold_completed_spend(silver_txn)
    joined = silver_cust.select("customer_id", "name", "email", "country", "customer_hash").join(
        spend, "customer_id", "left"
    )
    return joined.select(
        "customer_id", "name", "email", "country", "customer_hash",
        F.coalesce("total_spent", F.lit(0).cast("decimal(20,2)")).alias("total_spent"),
        F.coalesce("num_transactions", F.lit(0).cast("bigint")).alias("num_transactions"),
    )


def transaction_day(c: Column | str) -> Column:
    """The date in the first ten characters of an ISO text as YYYY-MM-DD, NULL if not a valid date."""
    c = F.col(c) if isinstance(c, str) else c
    head = F.substring(c, 1, 10)
    parsed = F.to_date(F.try_to_timestamp(head, F.lit("yyyy-MM-dd")))
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), parsed)


def gold_transactions_daily(silver_txn: DataFrame) -> DataFrame:
    """Count and total of silver transactions by calendar day, channel and status."""
    return (
        silver_txn.withColumn("day", transaction_day("transaction_date"))
        .groupBy("day", "channel", "status")
        .agg(F.count(F.lit(1)).alias("num_transactions"), F.sum("amount").alias("total_amount"))
    )


# ----------------------------------------------------------------- jobs


def transform_job(
    source: DataFrame,
    recipe,
    target_path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> dict:
    """Apply ``recipe`` to ``source`` and write it, counting rows in and out in the one write."""
    source, rows_in = counted(source, "rows_in")
    out, rows_out = counted(recipe(source), "rows_out")
    write_table(out, target_path, mode=mode, partition_by=partition_by)
    return {
        "status": "success",
        "records_in": observed_rows(rows_in),
        "records_out": observed_rows(rows_out),
        "target_path": target_path,
        "columns": out.columns,
    }


def record_counts(spark: SparkSession, job: str, target_path: str, counts: dict[str, int]) -> None:
    """Append what a job counted to the run reports: job, target_path, measure, rows."""
    rows = [(job, target_path, measure, n) for measure, n in counts.items()]
    df = spark.createDataFrame(rows, "job string, target_path string, measure string, rows bigint")
    write_table(df.coalesce(1), run_reports_path(spark), mode="append")


def run_reports_path(spark: SparkSession) -> str:
    """The table that collects the run reports of all jobs."""
    return f"{shared_dir(spark)}/lakewarden/run_reports"


def _refine_query(spark: SparkSession, root: str, table: str, recipe, label: str) -> DataFrame:
    target = new_run_dir(spark, label)
    report = transform_job(read_table(spark, root, table), recipe, target)
    record_counts(spark, label, target, {name: report[name] for name in ("records_in", "records_out")})
    return spark.read.parquet(target)


def silver_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed sales table into silver, write it, and return the written rows."""
    return _refine_query(spark, root, "raw_sales", silver_sales, "silver_sales")


def silver_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed customer table into silver, write it, and return the written rows."""
    return _refine_query(spark, root, "raw_customers", silver_customers, "silver_customers")


def silver_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed transaction table into silver, write it, and return the written rows."""
    return _refine_query(spark, root, "raw_transactions", silver_transactions, "silver_transactions")


def sales_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of sales rows that silver cleaning drops, report their number by reason, return it."""
    target = new_run_dir(spark, "sales_rejects")
    by_reason = Observation("sales_rejects")
    counts = [F.count_if(F.col("reason") == reason).alias(reason) for reason in REJECT_REASONS]
    write_table(sales_rejects(read_table(spark, root, "raw_sales")).observe(by_reason, *counts), target)
    record_counts(spark, "sales_rejects", target, {reason: by_reason.get[reason] for reason in REJECT_REASONS})
    return spark.read.parquet(target)


def gold_sales_by_region_job(spark: SparkSession, root: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Aggregate silver sales per region, write the stamped gold table, return its measures."""
    target = new_run_dir(spark, "gold_sales_by_region")

    def recipe(df: DataFrame) -> DataFrame:
        gold = gold_sales_by_region(silver_sales(df, run_time))
        return stamp_transformation(gold, run_time, "sales_aggregation_transformer", "gold")

    transform_job(read_table(spark, root, "raw_sales"), recipe, target)
    return spark.read.parquet(target).select(*GOLD_SALES_COLUMNS)


def gold_sales_by_region_day_query(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales aggregated per region and sale date."""
    return gold_sales_by_region_day(silver_sales(read_table(spark, root, "raw_sales")))


def gold_completed_spend_query(spark: SparkSession, root: str) -> DataFrame:
    """Completed spend per customer over silver transactions."""
    return gold_completed_spend(silver_transactions(read_table(spark, root, "raw_transactions")))


def gold_customer_metrics_job(spark: SparkSession, root: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Write the gold customer metrics table (every silver customer with its spend) and return it."""
    target = new_run_dir(spark, "gold_customer_metrics")
    metrics = gold_customer_metrics(
        silver_customers(read_table(spark, root, "raw_customers"), run_time),
        silver_transactions(read_table(spark, root, "raw_transactions"), run_time),
    )
    write_table(metrics, target)
    return spark.read.parquet(target)


def gold_transactions_daily_query(spark: SparkSession, root: str) -> DataFrame:
    """Silver transactions counted and totalled by day, channel and status."""
    return gold_transactions_daily(silver_transactions(read_table(spark, root, "raw_transactions")))


def customer_duplicates_by_hash(silver_cust: DataFrame) -> DataFrame:
    """Fingerprints shared by two or more distinct customer ids, with the sorted ids."""
    ids = silver_cust.select("customer_hash", "customer_id").distinct()
    return (
        ids.groupBy("customer_hash")
        .agg(F.count("customer_id").alias("num_customers"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
        .filter(F.col("num_customers") >= 2)
    )


def customer_duplicates_by_hash_query(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers sharing one fingerprint under different ids."""
    return customer_duplicates_by_hash(silver_customers(read_table(spark, root, "raw_customers")))
