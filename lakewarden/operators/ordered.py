"""Per-key ordered computations that never put a whole key into one task.

A window partitioned by key sends every row of a key to one task, and one
key may hold a third of all rows. These operators cut the order column
into ranges of ``width``: the work is done within (key, range), and each
range takes what it needs from the ranges before it through a window over
one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Width of the order ranges; the rows of one key within one range are the most any task sorts.
RANGE_WIDTH = 1 << 20


def last_before(df: DataFrame, key: str, order: str, value: Column, name: str, width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among rows of the same ``key`` with a smaller ``order``."""
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(width))).withColumn("_value", value)
    known = F.when(F.col("_value").isNotNull(), F.col(order))
    ranges = ranged.groupBy(key, "_range").agg(F.max_by("_value", known).alias("_range_last"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(key, "_range", F.last("_range_last", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.last("_value", ignorenulls=True).over(within))
    return (
        local.join(carried, [key, "_range"])
        .withColumn(name, F.coalesce("_local", "_carried"))
        .drop("_range", "_value", "_local", "_carried")
    )


def running_totals(
    df: DataFrame,
    key: str = "series_key",
    order: str = "seq",
    value: str = "value",
    width: int = RANGE_WIDTH,
) -> DataFrame:
    """Add ``running_total``: the sum of ``value`` over rows of the same ``key`` up to this ``order``.

    Totals are computed within (key, range), and each range adds the sum of
    the ranges before it, a window over one row per range.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(width)))
    range_sums = ranged.groupBy(key, "_range").agg(F.sum(value).alias("_range_sum"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_sums.select(key, "_range", F.coalesce(F.sum("_range_sum").over(before), F.lit(0.0)).alias("_offset"))
    within = Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(within))
    return (
        local.join(offsets, [key, "_range"])
        .withColumn("running_total", F.col("_offset") + F.col("_local"))
        .drop("_range", "_offset", "_local")
    )
