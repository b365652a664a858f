"""Exact percentiles computed in two passes equal Spark's in-memory exact percentile."""

import pytest
from pyspark.sql import functions as F

from lakewarden.operators.quantiles import exact_percentiles

PS = [0.0, 0.5, 0.95, 1.0]
NAMES = ["p0", "p50", "p95", "p100"]


def compare(df):
    got = {r.g: tuple(r[n] for n in NAMES) for r in exact_percentiles(df, "g", "x", PS, NAMES).collect()}
    want = {r.g: tuple(r.p) for r in df.filter(F.col("x").isNotNull()).groupBy("g").agg(F.percentile("x", PS).alias("p")).collect()}
    assert got.keys() == want.keys()
    for g, values in want.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[g], values)), (g, got[g], values)


@pytest.mark.parametrize("seed", [1, 2])
def test_ties_nulls_small_groups_and_a_null_group(spark, seed):
    df = spark.range(20000).select(
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") % 5).cast("string")).alias("g"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.floor(F.rand(seed) * 50)).cast("double").alias("x"),
    ).unionByName(spark.range(3).select(F.lit("tiny").alias("g"), F.col("id").cast("double").alias("x"))).unionByName(
        spark.range(1).select(F.lit("one").alias("g"), F.lit(4.0).alias("x"))
    )
    compare(df)


def test_continuous_values(spark):
    compare(spark.range(50000).select((F.col("id") % 3).cast("string").alias("g"), (F.rand(7) * 1000).alias("x")))
