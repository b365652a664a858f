"""What the state of one dataset means for those downstream: failures, new schemas, staleness and personal data.

Each report joins lineage with the run history or the catalog. Walks run for
all starting points at once, as rounds of joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewarden.operators.graph import materialize, materialize_counted, walk
from lakewarden.operators.ordered import last_before
from lakewarden.operators.reach import reach_of_kind
from lakewarden.plans.catalog import append_changes, replay_catalog, update_change
from lakewarden.plans.lineage import DEFAULT_GRAPH, nodes_current
from lakewarden.plans.privacy import PERSONAL_TAG
from lakewarden.plans.refine import DEFAULT_RUN_TIME
from lakewarden.plans.runs import run_history
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.sinks import stored


def failed_run_impact(runs: DataFrame, catalog: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For every failed run, its target and all datasets downstream of it, with their owners.

    ``nodes`` are current registrations. A failure counts as recovered if a
    later run wrote the same target successfully.
    """
    finished = runs.filter(F.col("target").isNotNull())
    failed = finished.filter("status = 'failure'").select("execution_id", "pipeline_name", F.col("end_time").alias("failed_at"), "target")
    healed = finished.filter("status = 'success'").groupBy("target").agg(F.max("end_time").alias("_healed"))
    targets = failed.select(F.col("target").alias("root_id")).distinct()
    reached = walk(edges, nodes, targets, "downstream").filter("entity_type = 'dataset' AND entity_id <> root_id")
    affected = targets.select("root_id", F.col("root_id").alias("dataset_id"), F.lit(0).alias("hops")).unionByName(
        reached.groupBy("root_id", F.col("entity_id").alias("dataset_id")).agg(F.min("hops").alias("hops"))
    )
    owned = affected.join(catalog.select("dataset_id", "owner"), "dataset_id", "left")
    return failed.join(healed, "target", "left").join(owned, F.col("target") == F.col("root_id")).select(
        "execution_id", "pipeline_name", "failed_at", "dataset_id", "hops", "owner",
        F.coalesce(F.col("_healed") > F.col("failed_at"), F.lit(False)).alias("recovered"),
    )


def stale_datasets(runs: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every registered dataset with its newest input; it is stale if that input was written after it.

    Each entity keeps the two newest datasets that lead to it, itself included,
    and passes them on; two are enough to name the newest other one.
    """
    written = runs.filter("status = 'success'").groupBy(F.col("target").alias("dataset_id")).agg(F.max("end_time").alias("last_written"))
    datasets = nodes.filter("entity_type = 'dataset'").select(F.col("entity_id").alias("dataset_id")).join(written, "dataset_id", "left")
    end = lambda name: nodes.select(F.col("entity_id").alias(name))
    steps = edges.select("source_id", "target_id").distinct().join(end("source_id"), "source_id").join(end("target_id"), "target_id")
    newest = Window.partitionBy("node").orderBy(F.desc("at"), "input")
    state = datasets.filter("last_written IS NOT NULL").select(
        F.col("dataset_id").alias("node"), F.col("dataset_id").alias("input"), F.col("last_written").alias("at"), F.lit(True).alias("fresh")
    )
    more = 1
    while more:
        passed = state.filter("fresh").join(steps, F.col("node") == F.col("source_id")).select(
            F.col("target_id").alias("node"), "input", "at", F.lit(True).alias("fresh")
        )
        known = state.withColumn("fresh", F.lit(False))
        merged = known.unionByName(passed).groupBy("node", "input", "at").agg(F.min("fresh").alias("fresh"))
        best = merged.withColumn("_rank", F.row_number().over(newest)).filter("_rank <= 2").drop("_rank")
        state, more = materialize_counted(best, "newest-inputs", F.count_if("fresh"))
    first = state.filter("node <> input").groupBy(F.col("node").alias("dataset_id")).agg(
        F.min_by(F.struct("input", "at"), F.struct(-F.unix_micros("at"), "input")).alias("newest")
    )
    stale = F.col("newest.at").isNotNull() & (F.col("last_written").isNull() | (F.col("newest.at") > F.col("last_written")))
    return datasets.join(first, "dataset_id", "left").select(
        "dataset_id", "last_written", F.col("newest.input").alias("newest_input_id"), F.col("newest.at").alias("newest_input_written"),
        stale.alias("is_stale"),
    )


def untagged_personal_data(catalog: DataFrame, nodes: DataFrame, edges: DataFrame, tag: str = PERSONAL_TAG) -> DataFrame:
    """Catalog datasets that are fed by one tagged ``tag`` without being tagged themselves.

    Returns dataset_id, origin_id (the nearest tagged dataset, the first by id
    of equally near ones), hops and tags with the missing one added.
    """
    marked = F.coalesce(F.exists("tags", lambda t: F.lower(t) == tag), F.lit(False))
    steps = edges.select(F.col("source_id").alias("node"), F.col("target_id").alias("far")).distinct().join(
        nodes.select(F.col("entity_id").alias("far")), "far"
    )
    state = catalog.filter(marked).select(F.col("dataset_id").alias("node"), F.lit(0).alias("hops"), F.col("dataset_id").alias("origin"))
    hops, more = 0, 1
    while more:
        ahead = state.filter(F.col("hops") == hops).join(steps, "node").select(F.col("far").alias("node"), F.lit(hops + 1).alias("hops"), "origin")
        nearest = state.unionByName(ahead).groupBy("node").agg(F.min(F.struct("hops", "origin")).alias("_n")).select("node", "_n.*")
        hops += 1
        state, more = materialize_counted(nearest, "personal-data", F.count_if(F.col("hops") == hops))
    tags = F.array_append(F.coalesce("tags", F.array().cast("array<string>")), F.lit(tag))
    return catalog.filter(~marked).join(state, F.col("dataset_id") == F.col("node")).select(
        "dataset_id", F.col("origin").alias("origin_id"), "hops", tags.alias("tags")
    )


def schema_changes(changes: DataFrame) -> DataFrame:
    """Which columns each catalog call added, removed or retyped.

    A call counts if it sets the schema: a register, or an update after one that
    names it. The first register of a dataset changes nothing. Returns seq,
    dataset_id, changed_at, column_name, change_type, old_type and new_type.
    """
    registers = F.col("action") == "register"
    first = changes.filter(registers).groupBy("dataset_id").agg(F.min("seq").alias("_first"))
    names_it = (F.col("action") == "update") & F.coalesce(F.array_contains("changed_fields", "schema"), F.lit(False))
    empty = F.create_map().cast("map<string,string>")
    calls = changes.filter(registers | names_it).join(first, "dataset_id").filter("seq >= _first").select(
        "seq", "dataset_id", "changed_at", F.coalesce("schema", empty).alias("new")
    )
    # Before a dataset's first call there is no schema, and so nothing to compare.
    compared = last_before(calls, "dataset_id", "seq", F.col("new"), "old").filter("old IS NOT NULL")
    each = compared.select("*", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))).alias("column_name"))
    had, has = F.map_contains_key("old", F.col("column_name")), F.map_contains_key("new", F.col("column_name"))
    old_type, new_type = F.col("old")[F.col("column_name")], F.col("new")[F.col("column_name")]
    change = F.when(~had, "added").when(~has, "removed").when(~old_type.eqNullSafe(new_type), "retyped")
    return each.select(
        "seq", "dataset_id", "changed_at", "column_name", change.alias("change_type"), old_type.alias("old_type"), new_type.alias("new_type")
    ).filter("change_type IS NOT NULL")


def schema_change_impact(changes: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every schema change with num_downstream, the number of registered datasets that it can break."""
    found = materialize(schema_changes(changes), "schema-changes")
    here = F.lit(DEFAULT_GRAPH).alias("graph")
    registered = nodes.select(here, F.col("entity_id").alias("node"), "entity_type")
    # A changed dataset need not be registered, but walks lead through registered entities only.
    starts = registered.select("graph", "node").unionByName(found.select(here, F.col("dataset_id").alias("node")))
    steps = edges.select(here, F.col("source_id").alias("near"), F.col("target_id").alias("far")).join(
        registered.select(F.col("node").alias("far")), "far", "left_semi"
    )
    reached = reach_of_kind(starts, steps, registered.filter("entity_type = 'dataset'")).select(F.col("node").alias("dataset_id"), "reached")
    return found.join(reached, "dataset_id", "left").select(
        "seq", "dataset_id", "changed_at", "column_name", "change_type", "old_type", "new_type",
        F.coalesce("reached", F.lit(0).cast("long")).alias("num_downstream"),
    )


# ----------------------------------------------------------------- jobs


def _lineage(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Current nodes and edges of the default graph."""
    mine = F.col("graph_name") == DEFAULT_GRAPH
    return nodes_current(read_table(spark, root, "lineage_nodes").filter(mine)), read_table(spark, root, "lineage_edges").filter(mine)


def failed_run_impact_query(spark: SparkSession, root: str) -> DataFrame:
    """Whom to warn about which failed run."""
    catalog = replay_catalog(read_table(spark, root, "catalog_changes"))
    return failed_run_impact(run_history(read_table(spark, root, "run_events")), catalog, *_lineage(spark, root))


def schema_change_impact_query(spark: SparkSession, root: str) -> DataFrame:
    """The history of schema changes, with how much hangs on each."""
    return schema_change_impact(read_table(spark, root, "catalog_changes"), *_lineage(spark, root))


def stale_datasets_query(spark: SparkSession, root: str) -> DataFrame:
    """What to rebuild because its inputs have moved on."""
    return stale_datasets(run_history(read_table(spark, root, "run_events")), *_lineage(spark, root))


def pii_tags_downstream_job(
    spark: SparkSession, root: str, update_log: str | None = None, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Tag datasets fed by personal data and return them.

    The updates are appended to ``update_log``, which goes on where the catalog's
    change log ends. Without one, this run gets a log of its own.
    """
    log = update_log or new_run_dir(spark, "catalog_updates")
    changes, earlier = read_table(spark, root, "catalog_changes"), stored(spark, log)
    changes = changes if earlier is None else changes.unionByName(earlier)
    found, _ = materialize_counted(untagged_personal_data(replay_catalog(changes), *_lineage(spark, root)), "personal-data")
    top = changes.agg(F.max("seq")).first()[0] or 0
    append_changes(update_change(found, ["tags"], run_time, top + 1), log)
    return found
