"""Quality checks, profiles and drift on small tables built here, edge rows included."""

from datetime import date

from pyspark.sql import functions as F

from lakewarden.operators import checks as C
from lakewarden.operators.drift import null_rate_drift, volume_drift
from lakewarden.operators.profile import profile_columns, profile_distinct, profile_table
from lakewarden.plans.quality import business_date


def sample(spark):
    return spark.createDataFrame(
        [(1, "Alice", 100.0), (2, "Bob", 250.0), (3, "Charlie", 75.5)], "id bigint, name string, amount double"
    )


def result(df):
    return [tuple(r) for r in df.collect()]


def test_checks_on_clean_sample(spark):
    df = sample(spark)
    rows = {r.validation_type + ":" + r.target: r for r in C.run_checks(df, "t", [
        C.NotNull("id"), C.NotNull("name"), C.Unique(("id",)), C.InRange("amount", 0, 1000),
    ]).collect()}
    assert all(r.passed and r.violations == 0 and r.total_records == 3 for r in rows.values())
    narrow = C.run_checks(df, "t", [C.InRange("amount", 200, 300)]).first()
    assert narrow.violations == 2 and not narrow.passed
    missing = C.schema_check_row(df, "t", ["id", "name", "missing_column"]).first()
    assert missing.target == "missing_column" and missing.violations == 1 and missing.total_records is None


def test_range_bounds_null_and_nan(spark):
    df = spark.createDataFrame([(0.01,), (100000.0,), (None,), (float("nan"),), (0.0,), (100000.01,)], "a double")
    assert C.run_checks(df, "t", [C.InRange("a", 0.01, 100000)]).first().violations == 3


def test_unique_counts_surplus_rows_with_null_key(spark):
    df = spark.createDataFrame([(None,), (None,), (None,), (1,), (1,), (2,)], "k bigint")
    assert C.run_checks(df, "t", [C.Unique(("k",))]).first().violations == 3


def test_pattern_counts_values_that_fail(spark):
    df = spark.createDataFrame([("a",), ("ab",), ("z",), (None,)], "s string")
    assert C.run_checks(df, "t", [C.Pattern("s", "^a")]).first().violations == 1
    assert C.run_checks(df, "t", [C.Pattern("s", "^a", must_match=False)]).first().violations == 2


def test_rule_unknown_passes(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (10, 5)], "a int, b int")
    assert C.run_checks(df, "t", [C.Rule("a <= b")]).first().violations == 1


def test_references_count_each_orphan_row(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "k bigint")
    parent = spark.createDataFrame([(1,), (1,), (3,)], "k bigint")
    row = C.reference_check(child, "k", parent, "k", "child").first()
    assert (row.total_records, row.violations, row.passed) == (5, 3, False)


def test_suite_is_one_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/raw_transactions.parquet")
    suite = C.run_checks(df, "t", [C.NotNull("amount"), C.Unique(("transaction_id",)), C.Pattern("channel", "^a")])
    plan = suite._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_score_needs_all_three_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, None)], "id bigint, v string")
    scored = C.score_results(C.run_checks(df, "t", C.default_suite(df))).first()
    assert (scored.checks_run, scored.checks_passed, scored.quality_score, scored.passed) == (3, 1, 33.33, False)


def test_profiles_nulls_nan_and_empty_tables(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, 1.0), (None, None), (None, 2.0)], "a string, b double")
    cols = {r.column_name: r for r in profile_columns(df).collect()}
    assert (cols["a"].null_count, cols["a"].null_pct, cols["a"].nulls_per_100_non_null) == (4, 100.0, 0.0)
    assert (cols["b"].null_count, cols["b"].non_null_count, cols["b"].null_pct, cols["b"].nulls_per_100_non_null) == (
        1, 3, 25.0, 33.33
    )
    empty = {r.column_name: r for r in profile_columns(df.limit(0)).collect()}
    assert empty["a"].null_pct == 0.0
    assert profile_table(df.limit(0), "x").first().row_count == 0
    distinct = {r.column_name: r.distinct_count for r in profile_distinct(df).collect()}
    assert distinct == {"a": 1, "b": 4}


def test_profile_distinct_counts_nan_once_and_zero_signs_together(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (None,)], "b double")
    assert profile_distinct(df).first().distinct_count == 3


def test_profile_distinct_never_gathers_rows_of_all_columns(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (2, None, None)], "a int, b string, `c.d` double")
    counted = profile_distinct(df)
    assert [tuple(r) for r in counted.collect()] == [("a", 2, False), ("b", 2, False), ("c.d", 1, False)]
    assert "Expand" not in counted._jdf.queryExecution().toString()


def test_volume_drift(spark):
    counts = spark.createDataFrame(
        [(date(2026, 1, 1), 100), (date(2026, 1, 8), 120), (date(2026, 1, 2), 100), (date(2026, 1, 9), 121),
         (date(2026, 1, 3), 5)],
        "landing_day date, current_records bigint",
    )
    got = {r.landing_day.day: (r.change_pct, r.drift_detected) for r in volume_drift(counts).collect()}
    assert got[8] == (20.0, False)
    assert got[9] == (21.0, True)
    assert got[3] == (None, None)


def test_null_rate_drift_uses_rounded_baseline_and_floor_of_one(spark):
    df = spark.createDataFrame(
        [(True, None), (True, "x"), (True, "x"), (False, None), (False, None)], "base boolean, v string"
    )
    row = {r.column_name: r for r in null_rate_drift(df, F.col("base")).collect()}["v"]
    assert row.baseline_null_pct == 33.33
    assert row.current_null_pct == 100.0
    assert abs(row.change_ratio - (100.0 - 33.33) / 33.33) < 1e-9
    assert row.drift_detected


def test_deviation_outliers_edge_groups(spark):
    rows = [(i, "a", 10.0) for i in range(20)] + [(100, "a", 1000.0)]
    rows += [(200, None, 1.0)] + [(201 + i, None, 1.0) for i in range(20)] + [(300, None, 500.0)]
    rows += [(400, "single", 5.0), (500, "flat", 2.0), (501, "flat", 2.0), (600, "a", None)]
    df = spark.createDataFrame(rows, "id bigint, g string, v double")
    got = {(r.id, r.g): round(r.z, 6) for r in C.deviation_outliers(df, "g", "v").collect()}
    assert set(got) == {(100, "a"), (300, None)}
    assert all(z > 3 for z in got.values())


def test_business_date_reads_both_formats_and_rejects_the_rest(spark):
    df = spark.createDataFrame(
        [("2026-01-05",), ("01/05/2026",), ("2026-02-30",), ("02/30/2026",), (" 2026-01-05",), ("2026-1-5",), (None,)],
        "d string",
    )
    got = [r.b for r in df.select(business_date("d").alias("b")).collect()]
    assert [None if v is None else v.isoformat() for v in got] == ["2026-01-05", "2026-01-05", None, None, None, None, None]
