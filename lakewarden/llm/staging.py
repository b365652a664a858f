"""Intermediate tables in the shared folder, and running sums that never gather a key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewarden.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read the same rows however often they run, and a lost
    executor costs a read instead of the work that made the rows.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Put all columns of ``docs`` but those ``used`` into a single one, ``others``.

    An operator can then add columns of its own, whatever the caller's are
    called. Also returns a function that brings a result back to the columns of
    ``docs``, in their order, followed by columns to add.
    """
    rest = {name: f"c{i}" for i, name in enumerate(docs.columns) if name not in used}
    held = F.struct(*[F.col(f"`{name}`").alias(short) for name, short in rest.items()]) if rest else F.lit(0)

    def restore(df: DataFrame, *added: str) -> DataFrame:
        return df.select(*[F.col("others")[rest[name]].alias(name) if name in rest else name for name in docs.columns], *added)

    return docs.select(*used, held.alias("others")), restore


def running_start(df: DataFrame, key: str, part: str, order: list[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``key``.

    Rows are ordered by ``part`` and, inside a part, by ``order``. Windows hold
    one part of a key; whole keys appear as one row per part only. A NULL key
    is a key like any other.
    """
    sums = df.groupBy(key, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(
        F.col(key).alias("_base_key"), F.col(part).alias("_base_part"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base")
    )
    within = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(bases, F.col(key).eqNullSafe(F.col("_base_key")) & (F.col(part) == F.col("_base_part")))
        .withColumn(name, F.col("_base") + F.col("_local"))
        .drop("_base_key", "_base_part", "_base", "_local")
    )


def document_key(text: str = "text", doc_id: str = "doc_id") -> list[Column]:
    """Two 64-bit hashes, ``key1`` and ``key2``, that stand for a row of documents.

    Ids can be NULL or repeated, so the text is part of the key. Rows that
    agree in both count as one document.
    """
    return [F.xxhash64(doc_id, text).alias("key1"), F.xxhash64(text, doc_id).alias("key2")]
