"""Quality jobs: profiles, single checks, suites, scores, trends and drift over the landed and silver tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakewarden.functions import parse_whole_number, timestamp_literal, utc_day
from lakewarden.operators import checks as C
from lakewarden.operators.drift import null_rate_drift, volume_drift
from lakewarden.operators.profile import profile_columns, profile_distinct, profile_table
from lakewarden.plans import refine
from lakewarden.plans.catalog import update_records
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.sinks import record_run, stored, write_table

# Expected columns of landed sales for the schema check; 'channel' and the
# differently cased 'Amount' are absent from the table.
SALES_EXPECTED_COLUMNS = [
    "sales_id", "customer_id", "product_id", "quantity", "amount", "sale_date", "region", "channel", "Amount",
]
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
CHANNEL_PATTERN = r"^(online|mobile|in-store|api)$"
AMOUNT_LOW, AMOUNT_HIGH = 0.01, 100000.0
SPEND_RULE = "amount <= quantity * 10000"
CONTACT_RULE = "status IS NOT NULL OR channel IS NOT NULL"
# A sale landing this many days or more after its sale date counts as late.
LATE_AFTER_DAYS = 2
# Standard deviations from the region mean beyond which a sale is flagged.
ANOMALY_K = 3.0
PERIOD_SPLIT = datetime.fromisoformat("2026-02-15T00:00:00+00:00")


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast narrow integer columns to bigint so rule arithmetic cannot overflow."""
    narrow = (T.ByteType, T.ShortType, T.IntegerType)
    return df.withColumns(
        {f.name: F.col(f"`{f.name}`").cast("bigint") for f in df.schema.fields if isinstance(f.dataType, narrow)}
    )


# ------------------------------------------------------------- profiles


def profile_table_query(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of the landed customer table."""
    return profile_table(read_table(spark, root, "raw_customers"), "raw_customers")


def profile_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """Type, NULL counts and NULL percentages of every column of landed sales."""
    return profile_columns(read_table(spark, root, "raw_sales"))


def profile_distinct_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct counts of every column of landed sales."""
    return profile_distinct(read_table(spark, root, "raw_sales"))


def profile_distinct_approx_query(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct counts of every column of landed sales."""
    return profile_distinct(read_table(spark, root, "raw_sales"), approx=True)


# --------------------------------------------------------------- checks


def check_schema_query(spark: SparkSession, root: str) -> DataFrame:
    """Expected sales columns that the landed table lacks (no scan)."""
    return C.schema_check_row(read_table(spark, root, "raw_sales"), "raw_sales", SALES_EXPECTED_COLUMNS)


def check_not_null_query(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required transaction columns, one result row each."""
    df = read_table(spark, root, "raw_transactions")
    cols = ["transaction_id", "customer_id", "amount", "status"]
    return C.run_checks(df, "raw_transactions", [C.NotNull(c) for c in cols])


def check_unique_query(spark: SparkSession, root: str) -> DataFrame:
    """Surplus landed sales rows over sales_id."""
    return C.run_checks(read_table(spark, root, "raw_sales"), "raw_sales", [C.Unique(("sales_id",))])


def check_range_query(spark: SparkSession, root: str) -> DataFrame:
    """Transaction amounts outside 0.01 to 100000."""
    df = read_table(spark, root, "raw_transactions")
    return C.run_checks(df, "raw_transactions", [C.InRange("amount", AMOUNT_LOW, AMOUNT_HIGH)])


def check_pattern_query(spark: SparkSession, root: str) -> DataFrame:
    """Customer e-mail addresses that do not look like one."""
    df = read_table(spark, root, "raw_customers")
    return C.run_checks(df, "raw_customers", [C.Pattern("email", EMAIL_PATTERN)])


def check_references_query(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose customer id matches no landed customer."""
    parents = read_table(spark, root, "raw_customers").select(
        parse_whole_number("customer_id", "bigint").alias("customer_id")
    )
    return C.reference_check(
        read_table(spark, root, "raw_transactions"), "customer_id", parents, "customer_id", "raw_transactions"
    )


def check_custom_query(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales whose amount exceeds ten thousand per unit."""
    silver = widen_integers(refine.silver_sales(read_table(spark, root, "raw_sales")))
    return C.run_checks(silver, "silver_sales", [C.Rule(SPEND_RULE)])


def check_anomalies_query(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales whose amount is more than three standard deviations from their region's mean."""
    silver = refine.silver_sales(read_table(spark, root, "raw_sales")).select("sales_id", "region", "amount")
    return C.deviation_outliers(silver, "region", "amount", ANOMALY_K)


def transaction_suite() -> list[C.Check]:
    return [
        C.NotNull("transaction_id"),
        C.NotNull("amount"),
        C.Unique(("transaction_id",)),
        C.InRange("amount", AMOUNT_LOW, AMOUNT_HIGH),
        C.Pattern("channel", CHANNEL_PATTERN),
        C.Rule(CONTACT_RULE),
    ]


def quality_suite_one_pass_job(
    spark: SparkSession, root: str, table: str | None = None, run_time: datetime = refine.DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the mixed transaction suite in one scan and append its rows to the results table at ``table``.

    Without a table, this run gets one of its own.
    """
    results = C.run_checks(read_table(spark, root, "raw_transactions"), "raw_transactions", transaction_suite())
    return record_run(results, table or new_run_dir(spark, "quality_results"), run_time.isoformat())


# --------------------------------------------------------------- scores


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "silver_sales": refine.silver_sales(read_table(spark, root, "raw_sales")),
        "silver_customers": refine.silver_customers(read_table(spark, root, "raw_customers")),
        "silver_transactions": refine.silver_transactions(read_table(spark, root, "raw_transactions")),
    }


def suite_results(tables: dict[str, DataFrame]) -> DataFrame:
    """Default-suite result rows of several tables, unioned."""
    out = None
    for name, df in tables.items():
        res = C.run_checks(df, name, C.default_suite(df))
        out = res if out is None else out.unionByName(res)
    return out


def quality_score_job(
    spark: SparkSession,
    root: str,
    run_time: datetime = refine.DEFAULT_RUN_TIME,
    results_table: str | None = None,
    catalog_log: str | None = None,
) -> DataFrame:
    """Score each silver table, append the check rows to a results table and put the scores on the catalog records.

    Without a results table or catalog log, this run gets one of its own.
    """
    run_dir = new_run_dir(spark, "quality_score")
    results = suite_results(silver_tables(spark, root))
    scores = C.score_results(record_run(results, results_table or f"{run_dir}/quality_results", run_time.isoformat()))
    write_table(scores, f"{run_dir}/scores")
    scores = spark.read.parquet(f"{run_dir}/scores")
    named = scores.select(F.col("dataset_name").alias("dataset_id"), "quality_score")
    update_records(named, ["quality_score"], run_time, catalog_log or f"{run_dir}/catalog_changes")
    return scores.select("dataset_name", "checks_run", "checks_passed", "quality_score", "passed")


def daily_sales_suite() -> list[C.Check]:
    return [
        C.NotNullAll(("sales_id", "customer_id", "amount")),
        C.Unique(("sales_id",)),
        C.InRange("amount", 0.0, 1_000_000.0),
    ]


def quality_trend(bronze_sales: DataFrame) -> DataFrame:
    """Score each landing day of bronze sales and the change from the nearest earlier day.

    The per-day suite is one grouped aggregation; the day-over-day change is a
    window over the small per-day result, not over the data.
    """
    by_day = bronze_sales.withColumn("landing_day", utc_day("landed_at"))
    results = C.run_checks(by_day, "raw_sales", daily_sales_suite(), by=["landing_day"])
    scores = C.score_results(results, by=["landing_day"])
    prev = F.lag("quality_score").over(Window.orderBy("landing_day"))
    return scores.select(
        "landing_day",
        "checks_passed",
        "quality_score",
        (F.col("quality_score") - prev).alias("score_change"),
    )


def quality_trend_job(
    spark: SparkSession, root: str, run_time: datetime = refine.DEFAULT_RUN_TIME, catalog_log: str | None = None
) -> DataFrame:
    """Write the daily quality trend of landed sales and put the latest score on the catalog record."""
    run_dir = new_run_dir(spark, "quality_trend")
    write_table(quality_trend(read_table(spark, root, "raw_sales")), f"{run_dir}/trend")
    trend = spark.read.parquet(f"{run_dir}/trend")
    latest = trend.orderBy(F.desc("landing_day")).limit(1).select(
        F.lit("raw_sales").alias("dataset_id"), "quality_score"
    )
    update_records(latest, ["quality_score"], run_time, catalog_log or f"{run_dir}/catalog_changes")
    return trend


def landing_suite(df: DataFrame) -> list[C.Check]:
    """Schema, NULLs of every column and repeats of the first column: what each day's landed rows are checked for."""
    return [C.SchemaCheck(tuple(df.columns)), *[C.NotNull(c) for c in df.columns], C.Unique((df.columns[0],))]


def record_landing_checks(landed: DataFrame, dataset_name: str, table: str) -> None:
    """Append the results of every daily quality run over a landed table to a results table.

    A run takes place at 04:00 UTC and checks the rows that landed the day
    before. All missing runs are worked out in one pass; those that the table
    holds already are left alone, so a repeated run leaves one copy.
    """
    days = landed.withColumn("_day", utc_day("landed_at"))
    results = C.run_checks(days, dataset_name, landing_suite(landed), by=["_day"])
    at_four = (F.unix_date("_day") + 1).cast("long") * 86_400 + 4 * 3600
    results = results.select(F.timestamp_seconds(at_four).alias("run_time"), *C.RESULT_COLUMNS)
    history = stored(landed.sparkSession, table)
    if history is not None:
        results = results.join(history.select("run_time", "dataset_name").distinct(), ["run_time", "dataset_name"], "left_anti")
    write_table(results, table, mode="append")


def quality_results_history_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bring the quality results of all landed tables up to date and return their whole history."""
    table = table or new_run_dir(spark, "quality_history")
    for name in ("raw_sales", "raw_customers", "raw_transactions"):
        record_landing_checks(read_table(spark, root, name), name, table)
    return spark.read.parquet(table).select("run_time", *C.RESULT_COLUMNS)


# ------------------------------------------------------------ freshness


def business_date(c: str) -> Column:
    """A delivered date text as a date: ``YYYY-MM-DD`` or ``MM/DD/YYYY``; anything else gives NULL."""
    col = F.col(c)
    iso = F.to_date(F.try_to_timestamp(col, F.lit("yyyy-MM-dd")))
    us = F.to_date(F.try_to_timestamp(col, F.lit("MM/dd/yyyy")))
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso).when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), us)


def arrival_lag(bronze_sales: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC landing day: rows landed, rows with a readable sale date, rows landed late, and lag statistics.

    The lag of a row is its landing day minus its sale date in days; a row is
    late when the lag is at least ``late_after_days``. One grouped aggregation.
    """
    lag = F.datediff(utc_day("landed_at"), business_date("sale_date"))
    return (
        bronze_sales.withColumn("_lag", lag)
        .groupBy(utc_day("landed_at").alias("landing_day"))
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count("_lag").alias("num_dated"),
            F.count_if(F.col("_lag") >= late_after_days).alias("num_late"),
            F.max("_lag").alias("max_lag_days"),
            F.avg("_lag").alias("avg_lag_days"),
        )
    )


def sales_arrival_lag_query(spark: SparkSession, root: str) -> DataFrame:
    """How late landed sales arrive relative to their sale date, per landing day."""
    return arrival_lag(read_table(spark, root, "raw_sales"))


# ---------------------------------------------------------------- drift


def drift_volume_query(spark: SparkSession, root: str) -> DataFrame:
    """Each landing day's sales volume against the same weekday a week earlier."""
    counts = (
        read_table(spark, root, "raw_sales")
        .groupBy(utc_day("landed_at").alias("landing_day"))
        .agg(F.count(F.lit(1)).alias("current_records"))
    )
    return volume_drift(counts)


def drift_nulls_query(spark: SparkSession, root: str) -> DataFrame:
    """NULL-rate drift of every sales column between the periods before and after the split."""
    df = read_table(spark, root, "raw_sales")
    return null_rate_drift(df, F.col("landed_at") < timestamp_literal(PERIOD_SPLIT))
