"""Exact percentiles with linear interpolation, without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a hot group (one pipeline with a third of all runs)
lands in a single task. Here the exact answer comes from two passes:

1. ``percentile_approx`` (a bounded sketch, merged map-side) brackets each
   target rank between two values chosen just below and just above it;
2. one aggregation counts, per group, the values below the bracket and
   equal to each of its ends, and gathers only the values strictly inside
   it, which are a few in a hundred thousand of the group.

The values at the target ranks are read off those counts and the sorted
inside values. A group whose bracket misses a target rank (the sketch's
error bound is tight at the edges) is computed by Spark's exact
``percentile`` instead, so every answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch accuracy; the bracket around each rank is three sketch errors wide on each side.
ACCURACY = 100_000
MARGIN = 3.0 / ACCURACY


def _value_at(rank: Column, below: Column, eq_lo: Column, inside: Column, eq_hi: Column, lo_v: Column, hi_v: Column) -> Column:
    """The value at 0-based ``rank`` from a bracket's counts and sorted inside values; NULL if outside."""
    r = rank - below
    n_inside = F.size(inside)
    return (
        F.when(r < 0, F.lit(None).cast("double"))
        .when(r < eq_lo, lo_v)
        .when(r < eq_lo + n_inside, F.element_at(inside, (r - eq_lo + 1).cast("int")))
        .when(r < eq_lo + n_inside + eq_hi, hi_v)
    )


def exact_percentiles(df: DataFrame, group: str, value: str, ps: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Per ``group`` (NULL is a group): percentiles ``ps`` of ``value``, NULL values ignored.

    With the n sorted values x0..x(n-1), percentile p is the value at
    position p(n-1), interpolated linearly between its two neighbours, as
    Spark's ``percentile`` defines it.
    """
    data = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    probes = []
    for p in ps:
        probes += [max(0.0, p - MARGIN), min(1.0, p + MARGIN)]
    sketch = (
        data.groupBy("_g")
        .agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_x", probes, ACCURACY).alias("_q"))
        .withColumnRenamed("_g", "_gs")
    )
    joined = data.join(sketch, data["_g"].eqNullSafe(sketch["_gs"])).drop("_gs")
    x = F.col("_x")
    aggs = []
    for i in range(len(ps)):
        lo_v, hi_v = F.col("_q")[2 * i], F.col("_q")[2 * i + 1]
        aggs += [
            F.count_if(x < lo_v).alias(f"_below{i}"),
            F.count_if(x == lo_v).alias(f"_eqlo{i}"),
            F.count_if((x == hi_v) & (hi_v != lo_v)).alias(f"_eqhi{i}"),
            F.array_sort(F.collect_list(F.when((x > lo_v) & (x < hi_v), x))).alias(f"_in{i}"),
        ]
    summary = joined.groupBy("_g", "_n", "_q").agg(*aggs)
    cols = []
    for i, p in enumerate(ps):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        lo_v, hi_v = F.col("_q")[2 * i], F.col("_q")[2 * i + 1]
        args = (F.col(f"_below{i}"), F.col(f"_eqlo{i}"), F.col(f"_in{i}"), F.col(f"_eqhi{i}"), lo_v, hi_v)
        a, b = _value_at(lo_rank, *args), _value_at(hi_rank, *args)
        cols.append((a + (b - a) * (pos - lo_rank)).alias(names[i]))
    solved = summary.select("_g", *cols)
    ok = F.lit(True)
    for n in names:
        ok = ok & F.col(n).isNotNull()
    missed = solved.filter(~ok).select(F.col("_g").alias("_gm"))
    fallback = (
        data.join(missed, data["_g"].eqNullSafe(missed["_gm"]), "left_semi")
        .groupBy("_g")
        .agg(F.percentile("_x", [float(p) for p in ps]).alias("_p"))
        .select("_g", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
    )
    return solved.filter(ok).unionByName(fallback).withColumnRenamed("_g", group)
