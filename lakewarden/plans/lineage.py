"""Lineage over append-only node and edge logs.

Nodes are registrations ``(graph_name, entity_id, ...)`` ordered by ``seq``;
the latest registration of an id in a graph holds. Edges are kept as
recorded, repeats included, and data flows from ``source_id`` to
``target_id``. Walks, components and cycles are computed by the operators
in :mod:`lakewarden.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.operators.graph import connected_components, strongly_connected, walk, walk_both
from lakewarden.operators.reach import reach_by_hops
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.sinks import stored, write_table

NODE_COLUMNS = ["graph_name", "entity_id", "entity_type", "name", "asset_type", "properties", "created_at", "seq"]
EDGE_COLUMNS = ["graph_name", "source_id", "target_id", "relationship_type", "created_at", "metadata"]
DEFAULT_GRAPH = "default"
# Timestamps in exported JSON: ISO-8601 with microseconds and offset.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def nodes_current(nodes: DataFrame) -> DataFrame:
    """The latest registration (highest seq) of every (graph_name, entity_id)."""
    payload = [c for c in NODE_COLUMNS if c not in ("graph_name", "entity_id")]
    return (
        nodes.groupBy("graph_name", "entity_id")
        .agg(F.max_by(F.struct(*payload), "seq").alias("_n"))
        .select("graph_name", "entity_id", *[F.col(f"_n.{c}").alias(c) for c in payload])
    )


def registered_ids(nodes: DataFrame) -> DataFrame:
    return nodes.select("graph_name", "entity_id").distinct()


def edges_dangling(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edge rows with an endpoint never registered in their graph, and which end is missing."""
    reg = registered_ids(nodes)
    src = reg.select("graph_name", F.col("entity_id").alias("source_id"), F.lit(True).alias("_s"))
    dst = reg.select("graph_name", F.col("entity_id").alias("target_id"), F.lit(True).alias("_t"))
    marked = edges.join(src, ["graph_name", "source_id"], "left").join(dst, ["graph_name", "target_id"], "left")
    miss_s, miss_t = F.col("_s").isNull(), F.col("_t").isNull()
    return marked.filter(miss_s | miss_t).select(
        "seq", "graph_name", "source_id", "target_id", "relationship_type",
        F.when(miss_s & miss_t, "both").when(miss_s, "source").otherwise("target").alias("missing_end"),
    )


def graphs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per graph name: registered node count, edge rows and dangling edge rows."""
    n = nodes.groupBy("graph_name").agg(F.count_distinct("entity_id").alias("num_nodes"))
    e = edges.groupBy("graph_name").agg(F.count(F.lit(1)).alias("num_edges"))
    d = edges_dangling(edges, nodes).groupBy("graph_name").agg(F.count(F.lit(1)).alias("num_dangling_edges"))
    joined = n.join(e, "graph_name", "full").join(d, "graph_name", "left")
    return joined.select(
        "graph_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("num_nodes", "num_edges", "num_dangling_edges")],
    )


def export_rows(nodes: DataFrame, edges: DataFrame, graph_name: str) -> DataFrame:
    """One JSON body per current node and per edge row of one graph."""
    opts = {"timestampFormat": ISO_MICROS, "ignoreNullFields": "false"}
    cur = nodes_current(nodes.filter(F.col("graph_name") == graph_name))
    node_rows = cur.select(
        F.lit("node").alias("kind"),
        "entity_id",
        F.lit(None).cast("bigint").alias("seq"),
        F.to_json(F.struct("entity_id", "entity_type", "name", "asset_type", "properties", "created_at"), opts).alias("body"),
    )
    edge_rows = edges.filter(F.col("graph_name") == graph_name).select(
        F.lit("edge").alias("kind"),
        F.lit(None).cast("string").alias("entity_id"),
        "seq",
        F.to_json(F.struct("source_id", "target_id", "relationship_type", "created_at", "metadata"), opts).alias("body"),
    )
    return node_rows.unionByName(edge_rows)


def edges_from_runs(run_events: DataFrame, graph_name: str = DEFAULT_GRAPH) -> DataFrame:
    """Lineage edges recorded by run starts: source dataset to target dataset, named by the pipeline."""
    starts = run_events.filter(
        (F.col("kind") == "start") & F.col("source").isNotNull() & F.col("target").isNotNull()
    )
    return starts.select(
        F.lit(graph_name).alias("graph_name"),
        F.col("source").alias("source_id"),
        F.col("target").alias("target_id"),
        F.col("pipeline_name").alias("relationship_type"),
        F.col("event_time").alias("created_at"),
        F.create_map(F.lit("execution_id"), F.col("execution_id")).alias("metadata"),
        F.col("seq").alias("_event_seq"),
    )


def append_edges(new_edges: DataFrame, existing: DataFrame, log_path: str) -> None:
    """Append edges of run starts to an edge log, numbering them after the highest recorded seq.

    Starts whose edge is in the log already are left out, so a job can be repeated.
    """
    log = stored(new_edges.sparkSession, log_path)
    if log is not None:
        existing = existing.select("seq").union(log.select("seq"))
        start = lambda df: [df[c] for c in ("graph_name", "source_id", "target_id", "created_at")] + [df["metadata"]["execution_id"]]
        same = [a.eqNullSafe(b) for a, b in zip(start(new_edges), start(log))]
        new_edges = new_edges.join(log, same, "left_anti")
    top = existing.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_top"))
    numbered = new_edges.crossJoin(top).withColumn("seq", F.col("_top") + F.col("_event_seq"))
    write_table(numbered.select("seq", *EDGE_COLUMNS), log_path, mode="append")


def _graph(nodes: DataFrame, edges: DataFrame, graph_name: str) -> tuple[DataFrame, DataFrame]:
    cur = nodes_current(nodes.filter(F.col("graph_name") == graph_name))
    return cur, edges.filter(F.col("graph_name") == graph_name)


def walk_from_assets(
    nodes: DataFrame, edges: DataFrame, asset_type: str, direction: str, depth: int, graph_name: str = DEFAULT_GRAPH
) -> DataFrame:
    """Walk from every node whose current asset type is ``asset_type``."""
    cur, e = _graph(nodes, edges, graph_name)
    roots = cur.filter(F.col("asset_type") == asset_type).select(F.col("entity_id").alias("root_id"))
    return walk(e, cur, roots, direction, depth)


def impact(nodes: DataFrame, edges: DataFrame, asset_type: str = "stage", graph_name: str = DEFAULT_GRAPH) -> DataFrame:
    """Everything upstream and downstream of each root, at unlimited depth, marked by direction.

    Both walks advance in the same rounds.
    """
    cur, e = _graph(nodes, edges, graph_name)
    roots = cur.filter(F.col("asset_type") == asset_type).select(F.col("entity_id").alias("root_id"))
    both = roots.select(F.inline(F.array(
        F.struct(F.lit("upstream").alias("direction"), F.col("root_id")),
        F.struct(F.lit("downstream").alias("direction"), F.col("root_id")),
    )))
    return walk_both(e, cur, both, -1)


def walk_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For every registered entity, how many entities it reaches in exactly so many hops, upstream and downstream."""
    graph = lambda direction: F.struct(F.lit(direction).alias("direction"), "graph_name").alias("graph")
    ends = {"upstream": ("target_id", "source_id"), "downstream": ("source_id", "target_id")}
    entities = [nodes.select(graph(d), F.col("entity_id").alias("node")) for d in ends]
    steps = [edges.select(graph(d), F.col(near).alias("near"), F.col(far).alias("far")) for d, (near, far) in ends.items()]
    found = reach_by_hops(entities[0].union(entities[1]), steps[0].union(steps[1]))
    return found.select(
        "graph.graph_name", F.col("node").alias("root_id"), "graph.direction", "hops", F.col("reached").alias("num_entities")
    )


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected connected components of every graph, registered nodes and edge endpoints alike."""
    return connected_components(registered_ids(nodes), edges.select("graph_name", "source_id", "target_id"))


def cycles(edges: DataFrame) -> DataFrame:
    """Entities on a directed cycle of their graph, with their cycle group."""
    return strongly_connected(edges.select("graph_name", "source_id", "target_id"))


# ----------------------------------------------------------------- jobs


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "lineage_nodes"), read_table(spark, root, "lineage_edges")


def lineage_nodes_current_query(spark: SparkSession, root: str) -> DataFrame:
    """Current registration of every lineage node."""
    return nodes_current(read_table(spark, root, "lineage_nodes"))


def lineage_edges_dangling_query(spark: SparkSession, root: str) -> DataFrame:
    """Edges pointing at unregistered entities."""
    nodes, edges = _tables(spark, root)
    return edges_dangling(edges, nodes)


def lineage_graphs_query(spark: SparkSession, root: str) -> DataFrame:
    """Named graphs with node, edge and dangling edge counts."""
    nodes, edges = _tables(spark, root)
    return graphs(nodes, edges)


def lineage_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the default graph as JSON Lines and return the exported rows."""
    nodes, edges = _tables(spark, root)
    out = new_run_dir(spark, "lineage_export")
    write_table(export_rows(nodes, edges, DEFAULT_GRAPH), f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    rows.select("body").write.mode("overwrite").text(f"{out}/lineage.jsonl")
    return rows


def lineage_from_runs_job(spark: SparkSession, root: str, edge_log: str | None = None) -> DataFrame:
    """Append an edge for every run start with a source and target to the edge log at ``edge_log`` and return the log.

    Without a log, this run gets one of its own.
    """
    new = edges_from_runs(read_table(spark, root, "run_events"))
    out = edge_log or new_run_dir(spark, "lineage_edge_log")
    append_edges(new, read_table(spark, root, "lineage_edges"), out)
    return spark.read.parquet(out).select(*EDGE_COLUMNS)


def lineage_upstream_query(spark: SparkSession, root: str) -> DataFrame:
    """Every edge followed walking upstream from each sink, at unlimited depth."""
    nodes, edges = _tables(spark, root)
    return walk_from_assets(nodes, edges, "sink", "upstream", -1)


def lineage_downstream_query(spark: SparkSession, root: str) -> DataFrame:
    """Every edge followed walking downstream from each source, up to three hops."""
    nodes, edges = _tables(spark, root)
    return walk_from_assets(nodes, edges, "source", "downstream", 3)


def lineage_impact_query(spark: SparkSession, root: str) -> DataFrame:
    """Upstream and downstream impact of every stage."""
    nodes, edges = _tables(spark, root)
    return impact(nodes, edges)


def lineage_components_query(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of entities in every graph."""
    nodes, edges = _tables(spark, root)
    return components(nodes, edges)


def lineage_cycles_query(spark: SparkSession, root: str) -> DataFrame:
    """Entities on directed cycles in every graph."""
    return cycles(read_table(spark, root, "lineage_edges"))


def lineage_walk_depth_query(spark: SparkSession, root: str) -> DataFrame:
    """How deep and wide lineage is around every entity."""
    nodes, edges = _tables(spark, root)
    return walk_depths(nodes, edges)
