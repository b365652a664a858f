"""Upserting batches into a keyed table stored as an append-only Parquet log.

Plain Parquet has no MERGE. A keyed table whose current row per key is the
*preferred* row (latest landing, then a fixed tie-break) can still be kept
incrementally, because "preferred" is a minimum over a total order:

* merging rows appends the preferred row of each key they hold, without
  reading the log;
* the current table is the preferred row per key over the log.

A row that loses to one already in the log does no harm, so merges may be
repeated, may arrive in any order and may hold any number of batches. A
register of applied batches lets a stopped run resume where it left off, and
:func:`compact` rewrites the current rows as a fresh log, to be scheduled
when superseded rows pile up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators.dedup import Order, survivors
from lakewarden.sources.sinks import counted, observed_rows, stored, write_table


def current_rows(
    spark: SparkSession, log_path: str, keys: Sequence[str], prefer: Sequence[Order], tie_break: Sequence[str]
) -> DataFrame | None:
    """The preferred row per key over the log (``None`` before the first merge)."""
    log = stored(spark, log_path)
    return None if log is None else survivors(log, keys, prefer, tie_break)


def not_applied(spark: SparkSession, applied_path: str, landed: DataFrame, batch: str) -> DataFrame:
    """Rows of ``landed`` whose batch (the value of column ``batch``) isn't in the register."""
    applied = stored(spark, applied_path)
    if applied is None:
        return landed
    done = applied.select(F.col(batch).alias("_batch")).distinct()
    return landed.join(done, F.col(batch).eqNullSafe(F.col("_batch")), "left_anti")


def merge_rows(
    rows: DataFrame, log_path: str, keys: Sequence[str], prefer: Sequence[Order], tie_break: Sequence[str]
) -> None:
    """Upsert ``rows`` into the keyed log; the cost depends on ``rows`` alone."""
    write_table(survivors(rows, keys, prefer, tie_break), log_path, mode="append")


def register_applied(landed: DataFrame, applied_path: str, batch: str) -> None:
    """Record every batch in ``landed`` as applied; called once its rows are merged."""
    write_table(landed.select(batch).distinct(), applied_path, mode="append")


def compact(
    spark: SparkSession,
    log_path: str,
    target_log: str,
    keys: Sequence[str],
    prefer: Sequence[Order],
    tie_break: Sequence[str],
) -> int:
    """Write the current rows of a keyed log as a new log at ``target_log``; returns how many there are.

    Later reads touch only current rows. The source log is not modified; the
    caller switches to the new path once this returns. The register of
    applied batches stays valid.
    """
    current = current_rows(spark, log_path, keys, prefer, tie_break)
    if current is None:
        return 0
    observed, written = counted(current, "compacted")
    write_table(observed, target_log)
    return observed_rows(written)
