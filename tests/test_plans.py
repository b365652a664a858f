"""Physical plans: filters reach the Parquet scan, projections prune columns, no Python in batch jobs."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakewarden.functions import timestamp_literal
from lakewarden.plans import catalog, medallion, quality, refine
from lakewarden.sources.sinks import replace_partitions


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_range_filter_is_pushed_to_the_scan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_sales.parquet")
    start = datetime(2026, 2, 10, tzinfo=timezone.utc)
    day = raw.filter((F.col("landed_at") >= timestamp_literal(start)) & (F.col("landed_at") < timestamp_literal(start.replace(day=11))))
    plan = plan_of(day.select("sales_id"))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThanOrEqual(landed_at" in plan


def test_gold_reads_only_the_columns_it_needs(spark, sf001):
    gold = refine.gold_sales_by_region(refine.silver_sales(spark.read.parquet(f"{sf001}/raw_sales.parquet")))
    plan = plan_of(gold)
    assert "ReadSchema: struct<sales_id:bigint,customer_id:string,product_id:string,quantity:string,amount:double" in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_survivor_shuffle_is_preceded_by_a_partial_top_one(spark, sf001):
    plan = plan_of(refine.sales_survivors(spark.read.parquet(f"{sf001}/raw_sales.parquet")))
    before_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_exchange


def test_catalog_replay_is_one_aggregation(spark, sf001):
    plan = plan_of(catalog.current(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("FileScan parquet") == 1


def test_profile_is_one_scan(spark, sf001):
    plan = plan_of(quality.profile_columns_query(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_a_write_of_one_day_does_not_sort_by_the_day(spark, sf001, tmp_path, monkeypatch):
    written = []

    def replace(df, *where):
        written.append(df)
        replace_partitions(df, *where)

    monkeypatch.setattr(medallion, "replace_partitions", replace)
    run = medallion.DailyRun(spark, f"{tmp_path}/lake", "2026-05-01", refine.DEFAULT_RUN_TIME)
    sales = spark.read.parquet(f"{sf001}/raw_sales.parquet")
    assert run.write_day(sales, "bronze", "sales") == sales.count() == run.read_day("bronze", "sales").count()
    # Writers order rows by their partition columns, which costs nothing if Spark knows these to be constant.
    assert "Sort" not in plan_of(written[0].sortWithinPartitions(medallion.DAY_COLUMN))
