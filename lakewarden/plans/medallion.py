"""The daily flow end to end: bronze, silver, gold, validation, catalog, lineage and run records.

One call runs one daily batch over the three delivered sources. Every table
is stored under ``<lake>/<layer>/<table>`` partitioned by ``run_day``, and a
rerun of a day replaces only that day's partitions. Each stage is recorded
as a run start and end in the run event log; a failing stage records its
failure and raises, so later stages do not run. Catalog registrations and
lineage nodes and edges are appended to their logs in the same formats as the
tables the catalog, lineage and run queries read. A table has one id in all of
them: its layer and name, such as ``silver_sales``.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions import timestamp_literal
from lakewarden.operators import checks as C
from lakewarden.plans import refine
from lakewarden.plans.catalog import CHANGE_SCHEMA
from lakewarden.sources.files import stamp_ingestion
from lakewarden.sources.sinks import counted, observed_rows, replace_partitions, write_table

DAY_COLUMN = "run_day"
RUN_EVENT_SCHEMA = (
    "seq bigint, execution_id string, kind string, event_time timestamp, pipeline_name string, "
    "source string, target string, status string, records_processed bigint, records_failed bigint, "
    "error_message string"
)
NODE_SCHEMA = (
    "seq bigint, graph_name string, entity_id string, entity_type string, name string, asset_type string, "
    "properties map<string,string>, created_at timestamp"
)
EDGE_SCHEMA = (
    "seq bigint, graph_name string, source_id string, target_id string, relationship_type string, "
    "created_at timestamp, metadata map<string,string>"
)


def append_records(df: DataFrame, path: str) -> None:
    """Append a run's few records to a metadata log, in one task and one file."""
    write_table(df.coalesce(1), path, mode="append")


@dataclass
class DailyRun:
    """Paths and bookkeeping of one daily run."""

    spark: SparkSession
    lake: str
    day: str
    run_time: datetime
    written: dict[str, int] = field(default_factory=dict)
    schemas: dict[str, dict[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        start = int(self.run_time.timestamp() * 1_000_000) * 1000
        for log in ("run_events", "catalog_changes", "lineage_nodes", "lineage_edges"):
            try:
                top = self.spark.read.parquet(self.meta(log)).agg(F.max("seq")).first()[0]
            except AnalysisException:
                top = None
            if top is not None:
                start = max(start, top)
        self._seq = itertools.count(start + 1)

    def table(self, layer: str, name: str) -> str:
        return f"{self.lake}/{layer}/{name}"

    def meta(self, name: str) -> str:
        return f"{self.lake}/_meta/{name}"

    def seq(self) -> int:
        """The next sequence number, above everything already in the metadata logs."""
        return next(self._seq)

    def read_day(self, layer: str, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.table(layer, name))
        return df.filter(F.col(DAY_COLUMN) == F.lit(self.day).cast("date")).drop(DAY_COLUMN)

    def write_day(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace this day's partition of a layer table; returns the rows written.

        Rows are counted before they get their day. Above the counter, Spark no longer
        sees that the day is constant and sorts every table by it.
        """
        df, rows = counted(df, name)
        df = df.withColumn(DAY_COLUMN, F.lit(self.day).cast("date"))
        self.schemas[f"{layer}_{name}"] = {column.name: column.dataType.simpleString() for column in df.schema.fields}
        replace_partitions(df, self.table(layer, name), [DAY_COLUMN])
        n = observed_rows(rows)
        self.written[f"{layer}_{name}"] = n
        return n

    def event(self, execution_id: str, kind: str, pipeline: str, source: str | None, target: str | None,
              status: str, processed: int | None = None, error: str | None = None) -> None:
        row = (self.seq(), execution_id, kind, None, pipeline if kind == "start" else None,
               source if kind == "start" else None, target if kind == "start" else None, status,
               processed if processed is not None else 0, 0, error)
        df = self.spark.createDataFrame([row], RUN_EVENT_SCHEMA).withColumn("event_time", timestamp_literal(self.run_time))
        append_records(df, self.meta("run_events"))

    def stage(self, pipeline: str, source: str, target: str, work: Callable[[], int]) -> int:
        """Run one stage between a start and an end event; a failure is recorded and raised."""
        execution_id = f"{pipeline}-{self.day}-{self.seq()}"
        self.event(execution_id, "start", pipeline, source, target, "running")
        try:
            processed = work()
        except Exception as exc:
            self.event(execution_id, "end", pipeline, source, target, "failure", error=f"{type(exc).__name__}: {exc}")
            raise
        self.event(execution_id, "end", pipeline, source, target, "success", processed=processed)
        return processed


def _lineage(run: DailyRun, pairs: list[tuple[str, str, str]]) -> None:
    """Record the tables in ``pairs`` (source, target, relationship) as nodes, then the pairs as edges."""
    targets = {target for _, target, _ in pairs}
    nodes = [
        (run.seq(), "default", name, "dataset", name, "stage" if name in targets else "source", {"run_day": run.day}, None)
        for name in sorted(targets | {source for source, _, _ in pairs})
    ]
    df = run.spark.createDataFrame(nodes, NODE_SCHEMA).withColumn("created_at", timestamp_literal(run.run_time))
    append_records(df, run.meta("lineage_nodes"))
    rows = [(run.seq(), "default", s, t, rel, None, {"run_day": run.day}) for s, t, rel in pairs]
    df = run.spark.createDataFrame(rows, EDGE_SCHEMA).withColumn("created_at", timestamp_literal(run.run_time))
    append_records(df, run.meta("lineage_edges"))


def _register(run: DailyRun, scores: dict[str, float]) -> None:
    rows = []
    for key, count in run.written.items():
        layer, name = key.split("_", 1)
        rows.append({
            "seq": run.seq(), "dataset_id": key, "action": "register", "name": key,
            "description": f"{layer} table {name}", "owner": "data-platform", "layer": layer, "format": "parquet",
            "location": run.table(layer, name), "tags": [layer], "quality_score": scores.get(key),
            "record_count": count, "schema": run.schemas[key],
        })
    df = run.spark.createDataFrame(
        [tuple(r.get(f.name) for f in CHANGE_SCHEMA.fields) for r in rows], CHANGE_SCHEMA
    ).withColumn("changed_at", timestamp_literal(run.run_time))
    append_records(df, run.meta("catalog_changes"))


def daily_run(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    lake: str,
    day: str,
    run_time: datetime,
) -> DataFrame:
    """Run the daily flow over ``sources`` (``sales``, ``customers``, ``transactions`` as delivered).

    Returns the day's gold sales by region.
    """
    run = DailyRun(spark, lake, day, run_time)
    batch_id = f"batch-{day}"
    for name in ("sales", "customers", "transactions"):
        def land(name=name) -> int:
            return run.write_day(stamp_ingestion(sources[name], run_time, name, batch_id), "bronze", name)
        run.stage(f"{name}_bronze_ingest", f"raw_{name}", f"bronze_{name}", land)

    recipes = {
        "sales": refine.silver_sales,
        "customers": refine.silver_customers,
        "transactions": refine.silver_transactions,
    }
    for name, recipe in recipes.items():
        run.stage(
            f"{name}_silver_clean", f"bronze_{name}", f"silver_{name}",
            lambda name=name, recipe=recipe: run.write_day(recipe(run.read_day("bronze", name), run_time), "silver", name),
        )

    run.stage(
        "sales_gold_aggregate", "silver_sales", "gold_sales_by_region",
        lambda: run.write_day(
            refine.stamp_transformation(
                refine.gold_sales_by_region(run.read_day("silver", "sales")), run_time, "sales_aggregation_transformer", "gold"
            ),
            "gold", "sales_by_region",
        ),
    )
    run.stage(
        "customer_metrics_gold", "silver_customers", "gold_customer_metrics",
        lambda: run.write_day(
            refine.gold_customer_metrics(run.read_day("silver", "customers"), run.read_day("silver", "transactions")),
            "gold", "customer_metrics",
        ),
    )

    scores: dict[str, float] = {}

    def validate() -> int:
        results = None
        for name in recipes:
            silver = run.read_day("silver", name)
            res = C.run_checks(silver, f"silver_{name}", C.default_suite(silver)).withColumn(DAY_COLUMN, F.lit(day).cast("date"))
            results = res if results is None else results.unionByName(res)
        replace_partitions(results, run.meta("quality_results"), [DAY_COLUMN])
        stored = spark.read.parquet(run.meta("quality_results")).filter(F.col(DAY_COLUMN) == F.lit(day).cast("date"))
        for r in C.score_results(stored).collect():
            scores[r.dataset_name] = r.quality_score
        return len(scores)

    run.stage("quality_check", "silver", "quality_results", validate)
    run.stage("catalog_register", "lake", "catalog", lambda: _register(run, scores) or len(run.written))
    lineage = [
        (f"raw_{n}", f"bronze_{n}", "ingested") for n in recipes
    ] + [
        (f"bronze_{n}", f"silver_{n}", "cleaned") for n in recipes
    ] + [
        ("silver_sales", "gold_sales_by_region", "aggregated"),
        ("silver_customers", "gold_customer_metrics", "joined"),
        ("silver_transactions", "gold_customer_metrics", "joined"),
    ]
    run.stage("lineage_record", "lake", "lineage", lambda: _lineage(run, lineage) or len(lineage))
    return run.read_day("gold", "sales_by_region").select(*refine.GOLD_SALES_COLUMNS)
