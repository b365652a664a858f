"""Drift detection: volume per period against a baseline period, and NULL rates between two periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def volume_drift(counts: DataFrame, day: str = "landing_day", lag_days: int = 7, threshold: float = 0.2) -> DataFrame:
    """Compare each day's row count with the count ``lag_days`` earlier.

    ``counts`` holds one row per day with ``current_records``. The ratio
    |current - baseline| / baseline is tested against ``threshold`` before
    rounding; a missing baseline skips the comparison.
    """
    base = counts.select(
        F.date_add(F.col(day), lag_days).alias("_day"), F.col("current_records").alias("baseline_records")
    )
    joined = counts.join(base, F.col(day) == F.col("_day"), "left").drop("_day")
    diff = F.abs(F.col("current_records") - F.col("baseline_records"))
    ratio = F.try_divide(diff.cast("double"), F.col("baseline_records").cast("double"))
    usable = F.col("baseline_records").isNotNull() & (F.col("baseline_records") != 0)
    return joined.select(
        day,
        "current_records",
        "baseline_records",
        F.when(usable, F.round(ratio * 100.0, 2)).alias("change_pct"),
        F.when(usable, ratio > F.lit(threshold)).alias("drift_detected"),
        F.lit(threshold * 100.0).alias("threshold_pct"),
    )


def null_rate_drift(df: DataFrame, is_baseline: Column, threshold: float = 0.3) -> DataFrame:
    """Per column, the change of its NULL percentage from the baseline rows to the other rows.

    One aggregation computes both periods' NULL counts for every column. The
    baseline percentage is rounded half up to 2 places before the ratio
    |current - baseline| / max(baseline, 1) is formed; drift is a ratio
    strictly above ``threshold``.
    """
    flag = F.coalesce(is_baseline, F.lit(False))
    aggs = [F.count_if(flag).alias("_rows_b"), F.count_if(~flag).alias("_rows_c")]
    for i, c in enumerate(df.columns):
        isnull = F.col(f"`{c}`").isNull()
        aggs.append(F.count_if(flag & isnull).alias(f"_b{i}"))
        aggs.append(F.count_if(~flag & isnull).alias(f"_c{i}"))
    summary = df.agg(*aggs)

    def pct(n: str, rows: str) -> Column:
        return F.coalesce(F.try_divide(F.col(n) * F.lit(100.0), F.col(rows)), F.lit(0.0))

    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.round(pct(f"_b{i}", "_rows_b"), 2).alias("baseline_null_pct"),
            pct(f"_c{i}", "_rows_c").alias("current_null_pct"),
        )
        for i, c in enumerate(df.columns)
    ]
    ratio = F.abs(F.col("current_null_pct") - F.col("baseline_null_pct")) / F.greatest(
        F.col("baseline_null_pct"), F.lit(1.0)
    )
    return summary.select(F.inline(F.array(*rows))).select(
        "column_name",
        "baseline_null_pct",
        "current_null_pct",
        ratio.alias("change_ratio"),
        (ratio > F.lit(threshold)).alias("drift_detected"),
    )
