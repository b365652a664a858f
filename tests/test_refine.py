import pytest
from pyspark.sql import functions as F

from lakewarden.plans import refine


def test_rejects_account_for_every_raw_row(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_sales.parquet")
    silver = refine.silver_sales(raw).count()
    rejects = refine.sales_rejects(raw)
    assert silver + rejects.count() == raw.count()
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {
        "duplicate", "missing_customer", "missing_amount"
    }


def test_survivor_ignores_row_order(spark):
    rows = [
        (1, "7", "p", "1", 10.0, "2026-01-01", "Asia", "a.csv", "2026-01-02 00:00:00"),
        (1, "8", "p", "1", 11.0, "2026-01-01", "Asia", "b.csv", "2026-01-03 00:00:00"),
        (1, "6", "p", "1", 12.0, "2026-01-01", "Asia", "c.csv", "2026-01-03 00:00:00"),
        (None, "5", "p", "x", 1.0, None, None, "d.csv", "2026-01-01 00:00:00"),
        (None, "5", "p", "x", 1.0, None, None, "d.csv", "2026-01-01 00:00:00"),
    ]
    schema = ("sales_id bigint, customer_id string, product_id string, quantity string, amount double, "
              "sale_date string, region string, src_file string, landed_at string")
    df = spark.createDataFrame(rows, schema).withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    for ordered in (df, df.orderBy(F.desc("src_file")).repartition(3)):
        got = {(r.sales_id, r.customer_id) for r in refine.silver_sales(ordered).collect()}
        assert got == {(1, 6), (None, 5)}
    assert refine.sales_rejects(df).count() == 3


def test_jobs_report_their_row_counts(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_sales.parquet")
    silver = refine.silver_sales_job(spark, sf001)
    rejects = refine.sales_rejects_job(spark, sf001)
    reports = spark.read.parquet(refine.run_reports_path(spark)).collect()
    found = {(r.target_path.rsplit("/")[-1], r.measure): r.rows for r in reports}
    paths = {df.inputFiles()[0].split("/")[-2]: df for df in (silver, rejects)}
    silver_dir, rejects_dir = paths
    assert found[silver_dir, "records_in"] == raw.count()
    assert found[silver_dir, "records_out"] == silver.count()
    by_reason = {r.reason: r["count"] for r in rejects.groupBy("reason").count().collect()}
    assert {reason: found[rejects_dir, reason] for reason in refine.REJECT_REASONS if found[rejects_dir, reason]} == by_reason
