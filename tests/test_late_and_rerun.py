"""Late files, stopped loads, emptied days and unusual loads, on small made-up tables."""

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from lakewarden.functions import parse_whole_number
from lakewarden.operators.checks import SchemaCheck, run_checks
from lakewarden.plans.anomalies import learn_and_flag
from lakewarden.plans import bronze
from lakewarden.plans.bronze import incremental_load, load_days, read_bronze_by_day
from lakewarden.plans.catalog import replay_catalog, update_records
from lakewarden.sources.files import SALES_SCHEMA
from lakewarden.streaming.sales_bronze import append_new_rows

DAY = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)


def sales(spark, rows):
    """Made-up landed sales from (sales_id, file, day number)."""
    values = [(i, "c", "p", "1", float("nan") if i == 1 else 1.0, None, "north", f, DAY + timedelta(days=d)) for i, f, d in rows]
    return spark.createDataFrame(values, SALES_SCHEMA)


def test_files_in_any_order_make_the_same_bronze(spark, tmp_path):
    batches = [[(1, "a", 0), (1, "a", 0), (2, "a", 0)], [(3, "b", 40)], [(1, "a", 0), (4, "c", 5)]]
    found = []
    for name, order in (("forward", batches), ("backward", batches[::-1] + batches[:1])):
        for rows in order:
            append_new_rows(sales(spark, rows), str(tmp_path / name))
        found.append(sorted(row.sales_id for row in spark.read.parquet(str(tmp_path / name)).collect()))
    assert found == [[1, 2, 3, 4]] * 2


def test_two_stops_under_one_batch_id_lose_no_file(spark, tmp_path):
    landing = sales(spark, [(1, "a", 0), (2, "b", 1), (3, "c", 2)])
    paths = str(tmp_path / "bronze"), str(tmp_path / "manifest")
    for day in (0, 1):
        incremental_load(spark, landing, *paths, DAY + timedelta(days=day), "one", stop_before_commit=True)
    incremental_load(spark, landing, *paths, DAY + timedelta(days=9), "two")
    assert sorted(row.sales_id for row in spark.read.parquet(paths[0]).collect()) == [1, 2, 3]


def test_a_load_scans_only_what_landed_since(spark, tmp_path, monkeypatch):
    landed = str(tmp_path / "landed")
    sales(spark, [(1, "a", 0), (2, "b", 10)]).write.parquet(landed)
    paths, read = (str(tmp_path / "bronze"), str(tmp_path / "manifest")), lambda: spark.read.parquet(landed)
    scans, write = [], bronze.replace_partitions
    monkeypatch.setattr(bronze, "replace_partitions", lambda df, *to: (scans.append(df._jdf.queryExecution().toString()), write(df, *to)))
    assert incremental_load(spark, read(), *paths, DAY + timedelta(days=10), "one") == 2
    # One new file, one a little late, and one that only a full search finds.
    sales(spark, [(3, "c", 20), (4, "d", 9), (5, "e", 2)]).write.mode("append").parquet(landed)
    assert incremental_load(spark, read(), *paths, DAY + timedelta(days=20), "two") == 2
    assert re.search(r"landed_at#\d+ >= 2026-01-10", scans[-1]) and "PushedFilters: [IsNotNull(landed_at)" in scans[-1]
    assert incremental_load(spark, read(), *paths, DAY + timedelta(days=20), "three", look_back=None) == 1
    assert sorted(row.sales_id for row in spark.read.parquet(paths[0]).collect()) == [1, 2, 3, 4, 5]


def test_rerun_of_an_emptied_day_clears_it(spark, tmp_path):
    path = str(tmp_path / "bronze")
    landing = sales(spark, [(1, "a", 0), (2, "b", 1)])
    load_days(landing, path)
    load_days(landing.filter("sales_id = 2"), path, ["2026-01-01"])
    assert [row.sales_id for row in read_bronze_by_day(spark, path).collect()] == [2]


def test_unusual_loads_after_a_steady_history(spark):
    days = [("sales", date(2026, 1, 1) + timedelta(days=i), 100, 0.1) for i in range(25) if i != 22]
    days[20], days[21] = (*days[20][:2], 1, 0.9), (*days[21][:2], 100, 0.1)
    flagged = learn_and_flag(spark.createDataFrame(days, "dataset_name string, landing_day date, num_rows long, null_share double"))
    rows = {row.landing_day.day: row for row in flagged.collect()}
    assert rows[21].volume_anomaly and rows[21].null_anomaly
    assert rows[23].num_rows == 0 and rows[23].volume_anomaly
    assert not any(rows[day].volume_anomaly or rows[day].null_anomaly for day in range(1, 21))


def test_schema_check_in_a_suite_names_missing_columns(spark):
    row = run_checks(spark.range(3), "t", [SchemaCheck(("id", "x", "y"))]).first()
    assert (row.target, row.violations, row.passed) == ("x,y", 2, False)


def test_whole_numbers_end_with_the_text(spark):
    texts = spark.createDataFrame([("12",), ("12\u0085",), ("12\n",)], "t string")
    assert [row[0] for row in texts.select(parse_whole_number("t")).collect()] == [12, None, 12]


def test_scores_reach_the_catalog_record(spark, tmp_path):
    log = str(tmp_path / "changes")
    update_records(spark.createDataFrame([("silver", 66.67)], "dataset_id string, quality_score double"), ["quality_score"], DAY, log)
    record = replay_catalog(spark.read.parquet(log)).select("dataset_id", "name", F.round("quality_score", 2)).first()
    assert tuple(record) == ("silver", "silver", 66.67)
