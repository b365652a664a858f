"""Table and column profiles.

A column profile is one aggregation over the whole table with a few
aggregates per column, reshaped into one row per column by ``inline``. The
table is scanned once, however wide it is. Only exact distinct counts read it
column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _pct(part: Column, whole: Column) -> Column:
    """100 x part / whole rounded half up to 2 places; 0 when ``whole`` is 0."""
    return F.coalesce(F.round(F.try_divide(part * F.lit(100.0), whole), 2), F.lit(0.0))


def profile_table(df: DataFrame, dataset_name: str) -> DataFrame:
    """One row: dataset_name, row_count (repeated rows included), column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(dataset_name).alias("dataset_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type name, NULL and non-NULL counts, and two NULL percentages.

    ``null_pct`` divides by all rows; ``nulls_per_100_non_null`` divides by
    the non-NULL count. NaN is a value, not a NULL.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    summary = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.typeName()).alias("data_type"),
            F.col(f"_n{i}").alias("null_count"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("non_null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return summary.select(F.inline(F.array(*rows))).select(
        "column_name",
        "data_type",
        "null_count",
        "non_null_count",
        _pct(F.col("null_count"), F.col("null_count") + F.col("non_null_count")).alias("null_pct"),
        _pct(F.col("null_count"), F.col("non_null_count")).alias("nulls_per_100_non_null"),
    )


def _comparable(c: str, dtype: T.DataType) -> Column:
    """A value usable in a distinct count: maps become their sorted entries."""
    col = F.col(f"`{c}`")
    if isinstance(dtype, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(col)))
    return col


def _distinct_exact(df: DataFrame, field: T.StructField) -> DataFrame:
    """The number of distinct values of one column; NULL is one of them."""
    values = df.select(_comparable(field.name, field.dataType).alias("value")).distinct()
    return values.agg(F.count(F.lit(1)).alias("distinct_count")).select(
        F.lit(field.name).alias("column_name"), "distinct_count", F.lit(False).alias("is_approx")
    )


def profile_distinct(df: DataFrame, approx: bool = False, log_size: int = 14) -> DataFrame:
    """Per column: the number of distinct values, NULL counting as one more if present.

    Exact by default: every column is read and counted by itself, so that a
    task holds the values of one column, not those of all. ``approx=True`` keeps
    one sketch of ``2 ** log_size`` buckets per column and task, merged map-side,
    so it stays cheap on tables of any size; columns with few values are counted
    nearly exactly by it.
    """
    if not approx:
        return reduce(DataFrame.unionByName, [_distinct_exact(df, f) for f in df.schema.fields])
    aggs = []
    for i, f in enumerate(df.schema.fields):
        value = _comparable(f.name, f.dataType)
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        aggs.append(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, log_size)), F.lit(0)).alias(f"_d{i}"))
        aggs.append(F.max(F.col(f"`{f.name}`").isNull().cast("int")).alias(f"_z{i}"))
    summary = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            (F.col(f"_d{i}") + F.coalesce(F.col(f"_z{i}"), F.lit(0))).cast("bigint").alias("distinct_count"),
            F.lit(True).alias("is_approx"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return summary.select(F.inline(F.array(*rows)))
