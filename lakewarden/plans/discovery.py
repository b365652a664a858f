"""Finding out how tables join, from the values that their columns share.

Values are never compared pair by pair. Every distinct value is reduced to the
set of columns that hold it, and equal sets are counted; there are few of them,
however large the tables. A set is gathered as bits of a few bigints, so that a
task holds little for each value and needn't sort them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakewarden.functions import trim_spaces
from lakewarden.plans.privacy import SCANNED_TABLES
from lakewarden.session import read_table


# Columns in one bigint of a set of columns: its bits without the sign.
SET_BITS = 63


def value_columns(df: DataFrame) -> list[str]:
    """The columns whose values can join: text and bigint."""
    return [field.name for field in df.schema.fields if isinstance(field.dataType, (T.StringType, T.LongType))]


def column_values(df: DataFrame, first: int = 0) -> DataFrame:
    """The values of all text and bigint columns as text, with repeats: ``held`` and value.

    ``held`` is the place of the column among :func:`value_columns`, counted from ``first``.
    Outer spaces don't count, and NULL and empty texts are no values.
    """
    cells = [
        F.struct(F.lit(place).alias("held"), trim_spaces(F.col(f"`{name}`").cast("string")).alias("value"))
        for place, name in enumerate(value_columns(df), first)
    ]
    return df.select(F.inline(F.array(*cells))).filter("value <> ''")


def column_sets(values: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Which columns hold the same values: ``holders`` (dataset, column) and ``n``, the number of values that just these hold.

    One more row for each column has it alone in ``holders``, and in ``num_rows`` the
    number of its rows with a value.
    """
    words = {f"word_{i}": i for i in range(math.ceil(len(columns) / SET_BITS))}
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("held") % SET_BITS)
    in_word = lambda i: F.col("held").between(i * SET_BITS, (i + 1) * SET_BITS - 1)
    gathered = [F.bit_or(F.when(in_word(i), bit).otherwise(F.lit(0).cast("long"))).alias(word) for word, i in words.items()]
    # One pass groups the rows by value, and again by column.
    groups = values.groupingSets([["value"], ["held"]], "value", "held").agg(
        (F.grouping("value") == 1).alias("by_column"), F.count(F.lit(1)).alias("rows"), *gathered
    )
    sets = groups.groupBy("by_column", *words).agg(F.count(F.lit(1)).alias("values"), F.max("rows").alias("rows"))
    in_set = lambda place: F.col(f"word_{place // SET_BITS}").bitwiseAND(F.lit(1 << place % SET_BITS)) != 0
    holders = [
        F.when(in_set(place), F.struct(F.lit(dataset).alias("dataset"), F.lit(column).alias("column")))
        for place, (dataset, column) in enumerate(columns)
    ]
    return sets.select(
        F.array_compact(F.array(*holders)).alias("holders"),
        F.when(~F.col("by_column"), F.col("values")).alias("n"),
        F.when(F.col("by_column"), F.col("rows")).alias("num_rows"),
    )


def joinable_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """For every two columns of different tables with a value in common, how much of the first the second covers.

    Returns dataset_name and column_name, other_dataset and other_column,
    num_values (of the first column), num_shared (those that the other has too),
    shared_pct, and other_unique: whether the other column has no value twice,
    so that a join to it keeps the number of rows.
    """
    columns, values = [], []
    for name, df in tables.items():
        values.append(column_values(df, len(columns)))
        columns += [(name, column) for column in value_columns(df)]
    sets = column_sets(reduce(DataFrame.unionByName, values), columns)
    pairs = sets.withColumn("a", F.explode("holders")).withColumn("b", F.explode("holders"))
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("num_shared"), F.max("num_rows").alias("num_rows"))
    # A column paired with itself shares all its values; these rows hold what is true of the column as a whole.
    itself = F.col("a") == F.col("b")
    whole = counts.withColumns({
        "num_values": F.max(F.when(itself, F.col("num_shared"))).over(Window.partitionBy("a")),
        "other_unique": F.bool_or(itself & (F.col("num_rows") == F.col("num_shared"))).over(Window.partitionBy("b")),
    })
    return whole.filter("a.dataset <> b.dataset").select(
        F.col("a.dataset").alias("dataset_name"), F.col("a.column").alias("column_name"),
        F.col("b.dataset").alias("other_dataset"), F.col("b.column").alias("other_column"),
        "num_values", "num_shared", (F.col("num_shared") * F.lit(100.0) / F.col("num_values")).alias("shared_pct"), "other_unique",
    )


def joinable_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """How the project's tables and logs join."""
    return joinable_columns({name: read_table(spark, root, name) for name in SCANNED_TABLES})
