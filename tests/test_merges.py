"""Incremental upserts reach the same table as a full rebuild, whatever the batch order or repeats."""

import pytest
from pyspark.sql import functions as F

from lakewarden.operators import merge
from lakewarden.plans import merges, refine
from lakewarden.session import new_run_dir


def same_multiset(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("root_name", ["odd", "sf001"])
def test_silver_merge_equals_full_silver(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = merges.silver_sales_merge_incremental_job(spark, root).drop("_transformation_time")
    full = refine.silver_sales(spark.read.parquet(f"{root}/raw_sales.parquet")).drop("_transformation_time")
    assert same_multiset(got, full)


@pytest.mark.parametrize("root_name", ["odd", "sf001"])
def test_customer_merge_is_order_free_and_idempotent(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    raw = spark.read.parquet(f"{root}/raw_customers.parquet")
    got = merges.customers_merge_current_job(spark, root)
    full = merges.customers_current_full(raw).select(*merges.CURRENT_CUSTOMER_COLUMNS)
    assert same_multiset(got, full)
    assert got.groupBy("customer_id").count().filter(F.col("count") > 1).isEmpty()


def test_later_survivor_failing_the_rules_removes_the_silver_row(spark):
    schema = ("sales_id bigint, customer_id string, product_id string, quantity string, amount double, "
              "sale_date string, region string, src_file string, landed_at timestamp")
    first = spark.createDataFrame([(1, "7", "p", "1", 5.0, "2026-01-01", "Asia", "a.csv", None)], schema).withColumn(
        "landed_at", F.lit("2026-01-02 00:00:00").cast("timestamp"))
    second = first.withColumn("customer_id", F.lit("n/a")).withColumn(
        "landed_at", F.lit("2026-01-03 00:00:00").cast("timestamp"))
    state = new_run_dir(spark, "merge-test")
    merges.merge_sales(spark, state, first)
    assert merges.silver_from_state(spark, state).count() == 1
    merges.merge_sales(spark, state, second)
    merges.merge_sales(spark, state, first)
    assert merges.silver_from_state(spark, state).count() == 0


def test_batches_merged_before_are_skipped(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_sales.parquet")
    state = new_run_dir(spark, "resume-test")
    early, late = merges.landing_ranges(raw, 60)[:2]
    merges.merge_sales(spark, state, early)
    pending = merge.not_applied(spark, f"{state}/_applied", early.unionByName(late), "landed_at")
    assert same_multiset(pending, late)


def test_compaction_keeps_current_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_customers.parquet")
    state = new_run_dir(spark, "compact-test")
    for landed in merges.landing_ranges(raw, 28):
        merges.merge_customers(state, landed)
    fresh = new_run_dir(spark, "compact-out")
    n = merge.compact(
        spark, f"{state}/current", f"{fresh}/current", ["customer_id"], [merges.latest("landed_at")], merges.CUSTOMER_TIE_BREAK
    )
    before = merges.current_customers(spark, state)
    after = merges.current_customers(spark, fresh)
    assert n == before.count() == spark.read.parquet(f"{fresh}/current").count()
    assert same_multiset(before, after)
