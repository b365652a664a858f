"""Columns that share values, against sets of values compared pair by pair."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakewarden.plans.discovery import joinable_columns, joinable_columns_query
from lakewarden.plans.privacy import SCANNED_TABLES


def shared_values(tables):
    columns = {}
    for name, df in tables.items():
        rows = df.select(*[f"`{column}`" for column, kind in df.dtypes if kind in ("string", "bigint")]).collect()
        for i, column in enumerate(rows[0].__fields__ if rows else ()):
            texts = (str(row[i]).strip(" ") for row in rows if row[i] is not None)
            columns[name, column] = Counter(text for text in texts if text)
    expected = set()
    for one, values in columns.items():
        for other, others in columns.items():
            if one[0] != other[0] and (shared := len(values.keys() & others.keys())):
                expected.add((*one, *other, len(values), shared, 100.0 * shared / len(values), max(others.values()) == 1))
    return expected


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_joinable_columns(spark, request, table):
    root = request.getfixturevalue(table)
    found = [tuple(row) for row in joinable_columns_query(spark, root).collect()]
    expected = shared_values({name: spark.read.parquet(f"{root}/{name}.parquet") for name in SCANNED_TABLES})
    assert expected and set(found) == expected and len(found) == len(expected)


def test_numbers_join_texts(spark):
    left = spark.createDataFrame([(7, "a"), (7, None), (8, " "), (None, "A")], "id long, `odd.name` string")
    right = spark.createDataFrame([(" 7 ", 1.0), ("8", 2.0), ("09", 7.0), ("a", 8.0)], "key string, amount double")
    found = {tuple(row) for row in joinable_columns({"left": left, "right": right, "none": right.limit(0)}).collect()}
    assert found == {
        ("left", "id", "right", "key", 2, 2, 100.0, True), ("right", "key", "left", "id", 4, 2, 50.0, False),
        ("left", "odd.name", "right", "key", 2, 1, 50.0, True), ("right", "key", "left", "odd.name", 4, 1, 25.0, True),
    }


def test_many_columns_with_gaps_and_repeats(spark):
    number = F.col("id")
    wide = spark.range(4).select(*[F.when(number != i % 5, number % 3 + i).alias(f"c{i}") for i in range(130)])
    texts = spark.createDataFrame([("1", None), (" 64", ""), ("64", "64"), ("131", "x"), (None, "x")], "a string, b string")
    tables = {"wide": wide, "texts": texts, "same": texts.select("b").union(texts.select("b"))}
    found = [tuple(row) for row in joinable_columns(tables).collect()]
    assert set(found) == shared_values(tables) and len(found) == len(set(found))


def test_values_are_neither_listed_nor_sorted(spark, sf001):
    plan = joinable_columns_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Lists of columns for each value would be gathered in sorted runs, which go to disk when values are many.
    assert "collect_list" not in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    assert plan.count("hashpartitioning(value") == 1
