"""Metrics over a log of recorded samples (counters, gauges and histograms).

A series is a metric name plus its label set in any key order; its text key
is built by :func:`lakewarden.functions.series_key`. Counter samples are
increments, shown as running totals; gauge and histogram samples are shown
as recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewarden.functions import series_key, utc_hour_start
from lakewarden.operators.ordered import running_totals
from lakewarden.session import new_run_dir, read_table

def with_series(samples: DataFrame) -> DataFrame:
    return samples.withColumn("series_key", series_key("name", "labels"))


def counters(samples: DataFrame) -> DataFrame:
    """One row per counter sample: seq, series_key and the running total of its series."""
    c = with_series(samples.filter(F.col("metric_type") == "counter")).select("seq", "series_key", "value")
    return running_totals(c).select("seq", "series_key", "running_total")


def gauges_current(samples: DataFrame) -> DataFrame:
    """Per gauge series: value and time of its latest recorded sample, and its number of samples."""
    g = with_series(samples.filter(F.col("metric_type") == "gauge"))
    return g.groupBy("series_key").agg(
        F.max_by(F.struct("value", "sample_time"), "seq").alias("_last"),
        F.count(F.lit(1)).alias("num_samples"),
    ).select("series_key", F.col("_last.value").alias("value"), F.col("_last.sample_time").alias("sample_time"), "num_samples")


def samples_all(samples: DataFrame, keep_name: bool = False) -> DataFrame:
    """Every sample in recording order: counters as running totals, others as recorded."""
    keyed = with_series(samples).select("seq", "name", "series_key", "metric_type", "value", "sample_time", "unit")
    is_counter = F.col("metric_type") == "counter"
    totals = running_totals(keyed.filter(is_counter)).withColumn("value", F.col("running_total")).drop("running_total")
    cols = ["seq", "series_key", "metric_type", "value", "sample_time", "unit"] + (["name"] if keep_name else [])
    return totals.unionByName(keyed.filter(~is_counter | F.col("metric_type").isNull())).select(*cols)


def exposition_rows(all_samples: DataFrame, names: DataFrame, history: bool = False) -> DataFrame:
    """Rows to publish: per series its latest sample (or every sample with ``history``), typed by its name."""
    types = names.groupBy("name").agg(F.min_by("metric_type", "seq").alias("name_type"))
    if history:
        latest = all_samples.select("name", "series_key", "value", "seq")
    else:
        latest = all_samples.groupBy("name", "series_key").agg(
            F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
        )
    return latest.join(types, "name").select(
        "name", F.col("name_type").alias("metric_type"), "series_key", "value", "seq"
    )


def _format_value(v: Column) -> Column:
    return F.when(F.isnan(v), F.lit("NaN")).otherwise(v.cast("string"))


def exposition_lines(rows: DataFrame) -> DataFrame:
    """The plain-text scrape format: HELP and TYPE lines per name, then one line per series."""
    heads = rows.groupBy("name").agg(F.first("metric_type").alias("metric_type")).select(
        "name",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("_part"), F.lit("").alias("_key"), F.concat(F.lit("# HELP "), "name", F.lit(" "), "name").alias("line")),
                F.struct(F.lit(1).alias("_part"), F.lit("").alias("_key"), F.concat(F.lit("# TYPE "), "name", F.lit(" "), "metric_type").alias("line")),
            )
        ),
    )
    body = rows.select(
        "name", F.lit(2).alias("_part"), F.concat_ws("\u0000", "series_key", F.format_string("%020d", "seq")).alias("_key"),
        F.concat(F.col("series_key"), F.lit(" "), _format_value(F.col("value"))).alias("line"),
    )
    return heads.unionByName(body)


def write_exposition(rows: DataFrame, path: str) -> None:
    """Write the scrape text, ordered by name and then series, as text files under ``path``."""
    exposition_lines(rows).orderBy("name", "_part", "_key").select("line").write.mode("overwrite").text(path)


def histogram_quantiles_approx(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per histogram series: exact count and sum, approximate p50, p90 and p99 of its observations."""
    h = with_series(samples.filter((F.col("metric_type") == "histogram") & ~F.isnan("value")))
    return h.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("num_observations"),
        F.sum("value").alias("sum_value"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    ).select("series_key", "num_observations", "sum_value", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """Per series and UTC hour of sample_time: count, sum, min, max and last value; NaN samples skipped.

    Each series is typed by its first sample by seq; that is found from the
    per-hour rows (one window over hours, not over samples).
    """
    keyed = with_series(samples).withColumn("hour_start", utc_hour_start("sample_time"))
    ok = ~F.isnan("value")
    v = F.when(ok, F.col("value"))
    hourly = keyed.groupBy("series_key", "hour_start").agg(
        F.count_if(ok).alias("num_samples"),
        F.sum(v).alias("sum_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.max_by(v, F.when(ok, F.col("seq"))).alias("last_value"),
        F.min_by(F.struct("seq", "metric_type"), "seq").alias("_first"),
    )
    series = Window.partitionBy("series_key")
    first_type = F.min("_first").over(series)["metric_type"]
    return hourly.withColumn("metric_type", first_type).filter(F.col("num_samples") > 0).select(
        "series_key", "metric_type", "hour_start", "num_samples", "sum_value", "min_value", "max_value", "last_value"
    )


# ----------------------------------------------------------------- jobs


def metric_counters_query(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of every counter series."""
    return counters(read_table(spark, root, "metric_samples"))


def metric_gauges_current_query(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every gauge series."""
    return gauges_current(read_table(spark, root, "metric_samples"))


def metric_samples_all_query(spark: SparkSession, root: str) -> DataFrame:
    """Every metric sample, counters as running totals."""
    return samples_all(read_table(spark, root, "metric_samples"))


def metric_exposition_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the scrape text of the latest value of every series and return those values."""
    samples = read_table(spark, root, "metric_samples")
    rows = exposition_rows(samples_all(samples, keep_name=True), samples.select("name", "metric_type", "seq"))
    out = new_run_dir(spark, "metric_exposition")
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_exposition(rows, f"{out}/metrics.txt")
    return rows.select("name", "metric_type", "series_key", "value")


def metric_histogram_quantiles_approx_query(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of every histogram series."""
    return histogram_quantiles_approx(read_table(spark, root, "metric_samples"))


def metric_hourly_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollups of every series."""
    return hourly_rollup(read_table(spark, root, "metric_samples"))
