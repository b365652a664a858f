"""Reading delivered files with declared schemas, audit stamping, the ingest report and schema-merge appends."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakewarden.plans.bronze import SchemaConflict, append_merging_schema, load_days, read_bronze_by_day
from lakewarden.sources import files

RUN = datetime(2026, 5, 1, tzinfo=timezone.utc)


def test_csv_keeps_values_exactly(spark, tmp_path):
    # A made-up delivery: padded text, an empty quoted field, a missing field, NaN and a quoted comma.
    text = (
        "sales_id,customer_id,product_id,quantity,amount,sale_date,region,src_file,landed_at\n"
        '1," 42 ","",1,NaN,2026-01-01,"North America ",a.csv,2026-01-02T03:04:05.123456Z\n'
        '2,,"p, one", 3 ,-1.5,,\tAsia,a.csv,2026-01-02T03:04:05.123456Z\n'
    )
    path = tmp_path / "sales.csv"
    path.write_text(text, encoding="utf-8")
    rows = files.read_csv(spark, str(path), files.SALES_SCHEMA).orderBy("sales_id").collect()
    assert rows[0].customer_id == " 42 " and rows[0].product_id == "" and rows[0].region == "North America "
    assert rows[0].amount != rows[0].amount
    assert rows[0].landed_at.microsecond == 123456
    assert rows[1].customer_id is None and rows[1].product_id == "p, one" and rows[1].quantity == " 3 "
    assert rows[1].sale_date is None and rows[1].region == "\tAsia"


def test_json_lines_fail_or_count_malformed(spark, tmp_path):
    # Made-up transaction records; the second line is deliberately broken.
    path = tmp_path / "txn.jsonl"
    path.write_text(
        '{"transaction_id":"TXN1","customer_id":7,"amount":1.5,"landed_at":"2026-01-02T03:04:05.000000Z"}\n'
        '{"transaction_id":"TXN2","customer_id":"not a number"\n',
        encoding="utf-8",
    )
    with pytest.raises(Exception):
        files.read_json_lines(spark, str(path), files.TRANSACTIONS_SCHEMA).collect()
    kept = files.read_json_lines(spark, str(path), files.TRANSACTIONS_SCHEMA, permissive=True)
    report = files.ingest(kept, str(tmp_path / "bronze"), "transactions", RUN, "b1")
    assert report["records_ingested"] == 2 and report["malformed_records"] == 1
    assert report["columns"][-4:] == files.INGESTION_COLUMNS


def test_ingest_reports_failures_on_request(spark, tmp_path):
    df = spark.range(3).withColumn("check", F.assert_true(F.col("id") < 0))
    report = files.ingest(df, str(tmp_path / "out"), "sales", RUN, "b1", on_error="report")
    assert report["status"] == "failed" and report["error"]
    with pytest.raises(Exception):
        files.ingest(df, str(tmp_path / "out"), "sales", RUN, "b1")


def test_overwrite_then_append(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.range(3).withColumnRenamed("id", "v")
    files.ingest(df, target, "s", RUN, "b1")
    files.ingest(df, target, "s", RUN, "b2")
    assert spark.read.parquet(target).count() == 3
    files.ingest(df, target, "s", RUN, "b3", mode="append")
    got = spark.read.parquet(target).groupBy("_ingestion_id").count().collect()
    assert sorted((r._ingestion_id, r["count"]) for r in got) == [("b2", 3), ("b3", 3)]


def test_schema_merge_adds_columns_and_refuses_type_changes(spark, tmp_path):
    path = str(tmp_path / "t")
    append_merging_schema(spark.createDataFrame([(1, "a")], "id bigint, q string"), path)
    append_merging_schema(spark.createDataFrame([(2, "b", 9)], "id bigint, q string, extra int"), path)
    with pytest.raises(SchemaConflict):
        append_merging_schema(spark.createDataFrame([(3, 4)], "id bigint, q bigint"), path)
    back = spark.read.option("mergeSchema", "true").parquet(path)
    assert sorted((r.id, r.extra) for r in back.collect()) == [(1, None), (2, 9)]


def test_day_rerun_replaces_only_that_day(spark, tmp_path, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_sales.parquet")
    bronze = str(tmp_path / "bronze")
    load_days(raw, bronze)
    before = read_bronze_by_day(spark, bronze)
    other = before.filter(F.col("load_day") != F.lit("2026-02-10").cast("date"))
    snapshot = other.collect()
    load_days(raw, bronze, ["2026-02-10"])
    after = read_bronze_by_day(spark, bronze)
    assert sorted(map(tuple, after.filter(F.col("load_day") != F.lit("2026-02-10").cast("date")).collect()), key=str) == sorted(
        map(tuple, snapshot), key=str
    )
    assert after.count() == raw.count()
