"""Keep one surviving row per key, deterministically.

The survivor is the first row of its key under a total preference order,
written as ``row_number() == 1`` over a window. Spark plans this as a
*partial* top-1 (``WindowGroupLimit``) inside every map task before the
shuffle, then a final top-1 after it, so a hot key, even the NULL key
holding a third of all rows, crosses the shuffle as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Order:
    """One preference: ``column`` ascending (smallest wins) or descending (largest wins), NULLs last."""

    column: str
    descending: bool = False


def latest(column: str) -> Order:
    return Order(column, descending=True)


def _sortable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _sortable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_sortable(f.dataType) for f in dtype.fields)
    return True


def preference(order: Sequence[Order]) -> list[Column]:
    """Sort expressions for a preference order, NULLs last in both directions."""
    return [F.col(o.column).desc_nulls_last() if o.descending else F.col(o.column).asc_nulls_last() for o in order]


def survivors(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[Order],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per value of ``keys`` (NULL keys form one group).

    Rows are compared by ``prefer`` first, then by ``tie_break`` columns
    ascending with NULLs last (default: every other sortable column in table
    order). Rows equal on all of these are interchangeable, so the result is
    deterministic.
    """
    keys = list(keys)
    named = {o.column for o in prefer} | set(keys)
    types = {f.name: f.dataType for f in df.schema.fields}
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in named and _sortable(types[c])]
    order = list(prefer) + [Order(c) for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*preference(order))
    return df.withColumn("_survivor_rank", F.row_number().over(w)).filter(F.col("_survivor_rank") == 1).drop(
        "_survivor_rank"
    )
