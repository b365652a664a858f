"""Incremental upserts: silver sales kept current batch by batch, and the current customer table.

Both keep, per key, the preferred row over every batch applied so far, by
the same rules as the full rebuild, using the append-only keyed log of
:mod:`lakewarden.operators.merge`.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions import timestamp_literal
from lakewarden.operators.dedup import latest, survivors
from lakewarden.operators.merge import current_rows, merge_rows, not_applied, register_applied
from lakewarden.plans.refine import (
    CUSTOMER_COLUMNS,
    DEFAULT_RUN_TIME,
    SALES_COLUMNS,
    clean_customer_values,
    clean_sales_values,
    customer_kept,
    sales_kept,
    stamp_transformation,
)
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.sinks import write_table

SALES_TIE_BREAK = [c for c in SALES_COLUMNS if c not in ("sales_id", "landed_at")]
CURRENT_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "phone", "country", "created_date", "landed_at"]
CUSTOMER_TIE_BREAK = ["name", "email", "phone", "country", "created_date"]


def landing_ranges(df: DataFrame, days: int) -> list[DataFrame]:
    """Cut a landed table into ranges of ``days`` landing days, oldest first.

    A range holds whole batches (the rows of one ``landed_at``). It is a
    filter on ``landed_at`` itself, so the scan skips files outside it; rows
    without a landing time are in the first range.
    """
    first, last = df.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is None:
        return [df]
    first, last = first.astimezone(timezone.utc), last.astimezone(timezone.utc)
    at, out = F.col("landed_at"), []
    while first <= last:
        until = first + timedelta(days=days)
        inside = (at >= timestamp_literal(first)) & (at < timestamp_literal(until))
        out.append(df.filter(inside if out else inside | at.isNull()))
        first = until
    return out


def merge_sales(spark: SparkSession, state_dir: str, landed: DataFrame) -> None:
    """Upsert bronze sales: each sales_id keeps its surviving raw row over all batches.

    Batches that were merged before are skipped.
    """
    new = not_applied(spark, f"{state_dir}/_applied", landed, "landed_at")
    merge_rows(new.select(*SALES_COLUMNS), f"{state_dir}/survivors", ["sales_id"], [latest("landed_at")], SALES_TIE_BREAK)
    register_applied(landed, f"{state_dir}/_applied", "landed_at")


def silver_from_state(spark: SparkSession, state_dir: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Silver sales from the surviving raw rows: cleaned, filtered and stamped.

    A key whose new survivor fails the rules drops out here, which is the
    deletion of its earlier silver row.
    """
    best = current_rows(spark, f"{state_dir}/survivors", ["sales_id"], [latest("landed_at")], SALES_TIE_BREAK)
    cleaned = clean_sales_values(best).filter(sales_kept())
    return stamp_transformation(cleaned, run_time, "sales_transformer", "silver")


def silver_sales_merge_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed sales into silver, catching up four landing weeks at a time, and return silver.

    One range comes twice, as after a stop; its batches are known by then.
    """
    raw = read_table(spark, root, "raw_sales")
    state = new_run_dir(spark, "silver_sales_merge")
    ranges = landing_ranges(raw, 28)
    for landed in [*ranges, ranges[len(ranges) // 2]]:
        merge_sales(spark, state, landed)
    out = f"{state}/silver_sales"
    write_table(silver_from_state(spark, state), out)
    return spark.read.parquet(out)


def clean_customer_batch(batch: DataFrame) -> DataFrame:
    """Customer rows cleaned as in silver, without NULL ids or names, in the current table's columns."""
    return clean_customer_values(batch.select(*CUSTOMER_COLUMNS)).filter(customer_kept()).select(*CURRENT_CUSTOMER_COLUMNS)


def merge_customers(state_dir: str, landed: DataFrame) -> None:
    """Upsert landed customers: each numeric id keeps its newest landing, in whatever order they come."""
    merge_rows(clean_customer_batch(landed), f"{state_dir}/current", ["customer_id"], [latest("landed_at")], CUSTOMER_TIE_BREAK)


def current_customers(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_rows(spark, f"{state_dir}/current", ["customer_id"], [latest("landed_at")], CUSTOMER_TIE_BREAK)


def customers_merge_current_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply landed customers newest first, one range of them twice, and return the current table."""
    raw = read_table(spark, root, "raw_customers")
    state = new_run_dir(spark, "customers_current")
    ranges = landing_ranges(raw, 28)
    for landed in [*reversed(ranges), ranges[0]]:
        merge_customers(state, landed)
    out = f"{state}/customers_current"
    write_table(current_customers(spark, state).select(*CURRENT_CUSTOMER_COLUMNS), out)
    return spark.read.parquet(out)


def customers_current_full(raw: DataFrame) -> DataFrame:
    """The current customer table rebuilt from every landed row at once."""
    return survivors(clean_customer_batch(raw), ["customer_id"], [latest("landed_at")], CUSTOMER_TIE_BREAK)
