"""Data quality checks fused into one aggregation per suite.

A check supplies aggregate columns; a suite puts every check's aggregates in
one ``agg``, so the table is scanned once however many checks run, and an
optional ``by`` scores every group (a landing day, a batch) in the same pass.
Each check then becomes one result row of a fixed schema::

    dataset_name, validation_type, target, total_records, violations, passed

``validation_type`` takes the values ``schema_validation``, ``null_check``,
``duplicates_check``, ``range_check``, ``pattern_check``,
``referential_integrity`` and ``custom``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["dataset_name", "validation_type", "target", "total_records", "violations", "passed"]


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


@dataclass(frozen=True)
class Check:
    """Base of all checks: ``violations`` is an aggregate over the table."""

    validation_type: str = field(init=False, default="")

    def target(self) -> str:
        raise NotImplementedError

    def target_in(self, df: DataFrame) -> str:
        """What the result row for ``df`` names; a schema check names the missing columns."""
        return self.target()

    def violations(self, df: DataFrame) -> Column:
        raise NotImplementedError

    def scans(self) -> bool:
        return True


@dataclass(frozen=True)
class SchemaCheck(Check):
    """Every expected column is present (case-sensitive; order, types and extra columns ignored)."""

    expected: tuple[str, ...] = ()
    validation_type: str = field(init=False, default="schema_validation")

    def missing(self, df: DataFrame) -> list[str]:
        have = set(df.columns)
        return [c for c in self.expected if c not in have]

    def target(self) -> str:
        return ""

    def target_in(self, df: DataFrame) -> str:
        return ",".join(self.missing(df))

    def violations(self, df: DataFrame) -> Column:
        return F.lit(len(self.missing(df))).cast("bigint")

    def scans(self) -> bool:
        return False


@dataclass(frozen=True)
class NotNull(Check):
    """No NULL in ``column`` (NaN and empty text are values)."""

    column: str = ""
    validation_type: str = field(init=False, default="null_check")

    def target(self) -> str:
        return self.column

    def violations(self, df: DataFrame) -> Column:
        return _count_if(F.col(self.column).isNull())


@dataclass(frozen=True)
class NotNullAll(Check):
    """No NULL in any of ``columns``; one result row for the group of columns."""

    columns: tuple[str, ...] = ()
    validation_type: str = field(init=False, default="null_check")

    def target(self) -> str:
        return ",".join(self.columns)

    def violations(self, df: DataFrame) -> Column:
        total = F.lit(0).cast("bigint")
        for c in self.columns:
            total = total + _count_if(F.col(c).isNull())
        return total


@dataclass(frozen=True)
class Unique(Check):
    """Surplus rows over ``keys``: rows beyond the first per key value, NULL being one value."""

    keys: tuple[str, ...] = ()
    validation_type: str = field(init=False, default="duplicates_check")

    def target(self) -> str:
        return ",".join(self.keys)

    def violations(self, df: DataFrame) -> Column:
        return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in self.keys]))


@dataclass(frozen=True)
class InRange(Check):
    """Values within ``[low, high]`` inclusive; NULL passes, NaN fails."""

    column: str = ""
    low: float | None = None
    high: float | None = None
    validation_type: str = field(init=False, default="range_check")

    def target(self) -> str:
        return self.column

    def violations(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (c >= F.lit(self.low))
        if self.high is not None:
            ok = ok & (c <= F.lit(self.high))
        if self.low is None and self.high is None:
            ok = ~F.isnan(c)
        return _count_if(c.isNotNull() & ~ok)


@dataclass(frozen=True)
class Pattern(Check):
    """Non-NULL values containing no match of a Java regular expression.

    With ``must_match=False`` the count is of values that do match, which
    suits forbidden patterns.
    """

    column: str = ""
    pattern: str = ""
    must_match: bool = True
    validation_type: str = field(init=False, default="pattern_check")

    def target(self) -> str:
        return self.column

    def violations(self, df: DataFrame) -> Column:
        matched = F.col(self.column).rlike(self.pattern)
        return _count_if(~matched if self.must_match else matched)


@dataclass(frozen=True)
class Rule(Check):
    """Rows for which a SQL predicate is false; rows where it is unknown pass."""

    rule: str = ""
    validation_type: str = field(init=False, default="custom")

    def target(self) -> str:
        return self.rule

    def violations(self, df: DataFrame) -> Column:
        return _count_if(~F.expr(self.rule))


def run_checks(df: DataFrame, dataset_name: str, checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """Run ``checks`` over ``df`` in one aggregation and return one result row per check (and group)."""
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [c.violations(df).alias(f"_v{i}") for i, c in enumerate(checks)]
    summary = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c.validation_type).alias("validation_type"),
            F.lit(c.target_in(df)).alias("target"),
            (F.col("_total") if c.scans() else F.lit(None).cast("bigint")).alias("total_records"),
            F.col(f"_v{i}").cast("bigint").alias("violations"),
        )
        for i, c in enumerate(checks)
    ]
    return summary.select(
        *by, F.lit(dataset_name).alias("dataset_name"), F.inline(F.array(*rows))
    ).select(*by, *RESULT_COLUMNS[:-1], (F.col("violations") == 0).alias("passed"))


def schema_check_row(df: DataFrame, dataset_name: str, expected: Sequence[str]) -> DataFrame:
    """The schema check alone: a result row built from the schema, with no scan of the data."""
    missing = SchemaCheck(tuple(expected)).missing(df)
    spark = df.sparkSession
    row = spark.createDataFrame(
        [(dataset_name, "schema_validation", ",".join(missing), None, len(missing), not missing)],
        "dataset_name string, validation_type string, target string, total_records bigint, violations bigint, passed boolean",
    )
    return row


def reference_check(
    child: DataFrame,
    child_key: str,
    parents: DataFrame,
    parent_key: str,
    dataset_name: str,
) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (repeated child rows count each time).

    Both sides are reduced to one row per key first: a key that most child rows
    share weighs no more in the join than any other. Spark broadcasts the
    parents only if their measured size is under the broadcast threshold.
    """
    keys = parents.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    used = child.groupBy(F.col(child_key).alias("_ck")).agg(F.count(F.lit(1)).alias("_rows"))
    unmatched = F.col("_ck").isNotNull() & F.col("_pk").isNull()
    none = F.lit(0).cast("long")
    summary = used.join(keys, F.col("_ck") == F.col("_pk"), "left").agg(
        F.coalesce(F.sum("_rows"), none).alias("total_records"),
        F.coalesce(F.sum(F.when(unmatched, F.col("_rows"))), none).alias("violations"),
    )
    return summary.select(
        F.lit(dataset_name).alias("dataset_name"),
        F.lit("referential_integrity").alias("validation_type"),
        F.lit(child_key).alias("target"),
        "total_records",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def score_results(results: DataFrame, by: Sequence[str] = ("dataset_name",), pass_mark: float = 80.0) -> DataFrame:
    """Score check results: 100 x passed / run, rounded half up to 2 places; passes at ``pass_mark``."""
    by = list(by)
    return (
        results.groupBy(*by)
        .agg(F.count(F.lit(1)).cast("int").alias("checks_run"), F.count_if("passed").cast("int").alias("checks_passed"))
        .withColumn("quality_score", F.round(F.col("checks_passed") * 100.0 / F.col("checks_run"), 2))
        .withColumn("passed", F.col("quality_score") >= F.lit(pass_mark))
    )


def default_suite(df: DataFrame, key: str | None = None) -> list[Check]:
    """Schema against the table's own columns, no NULL anywhere, and unique on ``key`` (default: first column)."""
    return [
        SchemaCheck(tuple(df.columns)),
        NotNullAll(tuple(df.columns)),
        Unique((key or df.columns[0],)),
    ]


def deviation_outliers(df: DataFrame, group: str, value: str, k: float = 3.0) -> DataFrame:
    """Rows whose ``value`` lies more than ``k`` sample standard deviations from their group's mean.

    The mean and standard deviation are taken over the group's non-NULL
    values (NULL is a group of its own). Groups with fewer than two values or
    a standard deviation of 0 flag nothing, and NULL values are never
    flagged. Group statistics are one aggregation, joined back to the rows;
    the statistics side has one row per group.
    """
    x = F.col(value).cast("double")
    stats = df.groupBy(F.col(group).alias("_grp")).agg(
        F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_sd"), F.count(x).alias("_n")
    )
    usable = stats.filter((F.col("_n") >= 2) & (F.col("_sd") > 0))
    joined = df.join(usable, df[group].eqNullSafe(usable["_grp"]))
    z = (x - F.col("_mean")) / F.col("_sd")
    return joined.filter(x.isNotNull() & (F.abs(x - F.col("_mean")) > F.lit(k) * F.col("_sd"))).select(
        *df.columns, F.col("_mean").alias(f"{group}_mean"), F.col("_sd").alias(f"{group}_stddev"), z.alias("z")
    )
