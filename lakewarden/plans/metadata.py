"""One view of all tables that the daily run keeps: what the catalog says of them and what lineage says they are made from."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.plans.catalog import replay_catalog
from lakewarden.plans.lineage import DEFAULT_GRAPH
from lakewarden.plans.medallion import daily_run
from lakewarden.plans.refine import DEFAULT_RUN_TIME
from lakewarden.session import new_run_dir, read_table


def described_tables(changes: DataFrame, edges: DataFrame, graph_name: str = DEFAULT_GRAPH) -> DataFrame:
    """Every dataset of the catalog log with the datasets that it is made from directly, sorted."""
    inputs = edges.filter(F.col("graph_name") == graph_name).groupBy(F.col("target_id").alias("dataset_id")).agg(
        F.sort_array(F.collect_set("source_id")).alias("depends_on")
    )
    none = F.array().cast("array<string>")
    return replay_catalog(changes).join(inputs, "dataset_id", "left").select(
        "dataset_id", "layer", "record_count", "schema", "quality_score", F.coalesce("depends_on", none).alias("depends_on")
    )


def metadata_daily_update_job(
    spark: SparkSession, root: str, lake: str | None = None, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the daily flow over the landed tables and describe every table that it wrote.

    Catalog and lineage logs stay in ``lake`` between runs; each run adds to
    them. Without a lake, this run gets one of its own.
    """
    lake = lake or new_run_dir(spark, "daily_metadata")
    sources = {name: read_table(spark, root, f"raw_{name}") for name in ("sales", "customers", "transactions")}
    daily_run(spark, sources, lake, run_time.date().isoformat(), run_time)
    return described_tables(spark.read.parquet(f"{lake}/_meta/catalog_changes"), spark.read.parquet(f"{lake}/_meta/lineage_edges"))
