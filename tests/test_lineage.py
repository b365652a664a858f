"""Lineage walks, components and cycles against plain-Python versions of the same rules."""

import json
from collections import Counter, defaultdict, deque
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from lakewarden.plans import lineage

NODE_SCHEMA = (
    "seq bigint, graph_name string, entity_id string, entity_type string, name string, "
    "asset_type string, properties map<string,string>, created_at timestamp"
)
EDGE_SCHEMA = (
    "seq bigint, graph_name string, source_id string, target_id string, relationship_type string, "
    "created_at timestamp, metadata map<string,string>"
)


def make_graph(spark, node_ids, edge_pairs, graph="default", assets=None):
    assets = assets or {}
    nodes = spark.createDataFrame(
        [(i, graph, n, "dataset", n.upper(), assets.get(n), None, None) for i, n in enumerate(node_ids)], NODE_SCHEMA
    )
    edges = spark.createDataFrame(
        [(i, graph, s, t, "derived", None, None) for i, (s, t) in enumerate(edge_pairs)], EDGE_SCHEMA
    )
    return nodes, edges


def brute_walk(node_info, edges, roots, direction, depth):
    """Breadth-first walk by shortest distance, one row per followed edge."""
    out = []
    for r in roots:
        dist = {r: 0}
        queue = deque([r])
        order = []
        while queue:
            v = queue.popleft()
            if depth >= 0 and dist[v] >= depth:
                continue
            order.append(v)
            for s, t, rel in edges:
                near, far = (t, s) if direction == "upstream" else (s, t)
                if near != v or far not in node_info:
                    continue
                out.append((r, far, v, rel, dist[v] + 1, *node_info[far]))
                if far not in dist:
                    dist[far] = dist[v] + 1
                    queue.append(far)
    return Counter(out)


def spark_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_diamond_upstream_lists_shared_input_twice(spark):
    nodes, edges = make_graph(spark, ["a", "b", "c", "d"], [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")],
                              assets={"d": "sink"})
    got = lineage.walk_from_assets(nodes, edges, "sink", "upstream", -1)
    assert got.count() == 4
    assert got.filter(F.col("entity_id") == "a").count() == 2


def test_cycle_downstream_reaches_root_again(spark):
    nodes, edges = make_graph(spark, ["a", "b"], [("a", "b"), ("b", "a")], assets={"a": "source"})
    got = [(r.entity_id, r.hops) for r in lineage.walk_from_assets(nodes, edges, "source", "downstream", -1).collect()]
    assert sorted(got) == [("a", 2), ("b", 1)]


def test_unregistered_node_stops_the_walk(spark):
    nodes, edges = make_graph(spark, ["a", "b"], [("a", "x"), ("x", "b")], assets={"a": "source"})
    assert lineage.walk_from_assets(nodes, edges, "source", "downstream", -1).count() == 0


def test_depth_limit_uses_shortest_distance(spark):
    pairs = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("d", "e")]
    nodes, edges = make_graph(spark, list("abcde"), pairs, assets={"a": "source"})
    got = lineage.walk_from_assets(nodes, edges, "source", "downstream", 3)
    assert got.count() == 5
    assert got.filter(F.col("entity_id") == "e").count() == 1
    assert lineage.walk_from_assets(nodes, edges, "source", "downstream", 0).count() == 0


def _real_graph(spark, root):
    nodes = spark.read.parquet(f"{root}/lineage_nodes.parquet")
    edges = spark.read.parquet(f"{root}/lineage_edges.parquet")
    cur = lineage.nodes_current(nodes).filter(F.col("graph_name") == "default").collect()
    info = {r.entity_id: (r.entity_type, r.name) for r in cur}
    assets = defaultdict(list)
    for r in cur:
        assets[r.asset_type].append(r.entity_id)
    e = [(r.source_id, r.target_id, r.relationship_type)
         for r in edges.filter(F.col("graph_name") == "default").collect()]
    return nodes, edges, info, assets, e


@pytest.mark.parametrize("root_name", ["odd", "sf001"])
def test_impact_matches_brute_force(spark, request, root_name):
    nodes, edges, info, assets, e = _real_graph(spark, request.getfixturevalue(root_name))
    found = lineage.impact(nodes, edges)
    columns = ["root_id", "entity_id", "via_id", "relationship_type", "hops", "entity_type", "name"]
    for direction in ("upstream", "downstream"):
        rows = found.filter(F.col("direction") == direction).select(*columns)
        assert spark_rows(rows) == brute_walk(info, e, assets["stage"], direction, -1)


def brute_depths(nodes, edges):
    """Entities by fewest hops around every registered entity, one root at a time."""
    out = []
    known = {(n.graph_name, n.entity_id) for n in nodes}
    for direction in ("upstream", "downstream"):
        after = defaultdict(set)
        for edge in edges:
            near, far = (edge.graph_name, edge.source_id), (edge.graph_name, edge.target_id)
            if near in known and far in known:
                after[near if direction == "downstream" else far].add(far if direction == "downstream" else near)
        for root in known:
            seen, level, hops = {root}, {root}, 0
            while level := {far for near in level for far in after[near]} - seen:
                seen |= level
                hops += 1
                out.append((*root, direction, hops, len(level)))
    return Counter(out)


@pytest.mark.parametrize("root_name", ["odd", "sf001", "sf01"])
def test_walk_depths_match_brute_force(spark, request, root_name):
    nodes, edges = lineage._tables(spark, request.getfixturevalue(root_name))
    found = spark_rows(lineage.walk_depths(nodes, edges))
    assert found == brute_depths(nodes.collect(), edges.collect())
    totals = {d: Counter() for d in ("upstream", "downstream")}
    for graph, _, direction, hops, entities in found:
        totals[direction][graph, hops] += entities
    assert totals["upstream"] == totals["downstream"]


def test_walk_depths_without_edges_and_on_many_cycles(spark):
    nodes, edges = make_graph(spark, ["a", "b"], [("a", "a"), ("a", "x")])
    assert lineage.walk_depths(nodes, edges).count() == 0
    leaves = [f"n{i:03}" for i in range(150)]
    nodes, edges = make_graph(spark, ["hub", *leaves], [pair for leaf in leaves for pair in (("hub", leaf), (leaf, "hub"))] * 2)
    assert spark_rows(lineage.walk_depths(nodes, edges)) == brute_depths(nodes.collect(), edges.collect())


@pytest.mark.parametrize("root_name", ["odd", "sf001", "sf01"])
def test_walks_match_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    nodes, edges, info, assets, e = _real_graph(spark, root)
    up = lineage.walk_from_assets(nodes, edges, "sink", "upstream", -1)
    assert spark_rows(up) == brute_walk(info, e, assets["sink"], "upstream", -1)
    down = lineage.walk_from_assets(nodes, edges, "source", "downstream", 3)
    assert spark_rows(down) == brute_walk(info, e, assets["source"], "downstream", 3)


def brute_components(nodes, edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, n in nodes:
        find((g, n))
    for g, s, t in edges:
        a, b = find((g, s)), find((g, t))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for key in list(parent):
        groups[find(key)].append(key)
    out = {}
    for members in groups.values():
        smallest = min(m[1] for m in members)
        for g, n in members:
            out[(g, n)] = (smallest, len(members))
    return out


def brute_cycles(edges):
    succ = defaultdict(set)
    for g, s, t in edges:
        succ[(g, s)].add((g, t))

    def reach(v):
        seen, stack = set(), [v]
        while stack:
            for w in succ[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        return seen

    nodes = {n for g, s, t in edges for n in ((g, s), (g, t))}
    reached = {v: reach(v) for v in nodes}
    out = {}
    for v in nodes:
        if v in reached[v]:
            group = [w for w in nodes if w in reached[v] and v in reached[w]]
            out[v] = (len(group), min(w[1] for w in group))
    return out


def many_pairs(spark, count=30_000):
    """A chain a, b, c, d beside so many other edges that the steps are too large to send to every task each round."""
    names = F.concat(F.lit("x"), F.col("id"))
    chain = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "source_id string, target_id string")
    edges = chain.union(spark.range(count).select(names, F.concat(F.lit("y"), F.col("id"))))
    nodes = edges.select(F.explode(F.array("source_id", "target_id")).alias("entity_id")).distinct()
    assets = F.when(F.col("entity_id") == "d", "sink").when(F.col("entity_id") == "b", "stage")
    nodes = nodes.select(
        F.lit(1).alias("seq"), F.lit("default").alias("graph_name"), "entity_id", F.lit("dataset").alias("entity_type"),
        F.upper("entity_id").alias("name"), assets.alias("asset_type"), F.lit(None).alias("properties"), F.lit(None).alias("created_at"),
    )
    return nodes, edges.withColumns({"graph_name": F.lit("default"), "relationship_type": F.lit("derived")})



@pytest.mark.parametrize("root_name", ["odd", "sf001", "sf01"])
def test_components_and_cycles_match_brute_force(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    nodes = spark.read.parquet(f"{root}/lineage_nodes.parquet")
    edges = spark.read.parquet(f"{root}/lineage_edges.parquet")
    node_ids = [(r.graph_name, r.entity_id) for r in nodes.select("graph_name", "entity_id").collect()]
    edge_ids = [(r.graph_name, r.source_id, r.target_id) for r in edges.collect()]
    comps = {(r.graph_name, r.entity_id): (r.component_id, r.component_size)
             for r in lineage.components(nodes, edges).collect()}
    assert comps == brute_components(node_ids, edge_ids)
    cyc = {(r.graph_name, r.entity_id): (r.cycle_group_size, r.group_id) for r in lineage.cycles(edges).collect()}
    assert cyc == brute_cycles(edge_ids)


def test_cycles_on_small_graph(spark):
    _, edges = make_graph(spark, [], [("b", "a"), ("a", "b"), ("c", "c"), ("c", "d"), ("d", "e"), ("e", "d"), ("x", "y")])
    got = {r.entity_id: (r.cycle_group_size, r.group_id) for r in lineage.cycles(edges).collect()}
    assert got == {"a": (2, "a"), "b": (2, "a"), "c": (1, "c"), "d": (2, "d"), "e": (2, "d")}


def test_dangling_edges_name_the_missing_end(spark):
    nodes, edges = make_graph(spark, ["a", "b"], [("a", "b"), ("a", "x"), ("y", "b"), ("y", "z")])
    got = {(r.source_id, r.target_id): r.missing_end for r in lineage.edges_dangling(edges, nodes).collect()}
    assert got == {("a", "x"): "target", ("y", "b"): "source", ("y", "z"): "both"}


def test_export_bodies_parse_back_to_the_row_values(spark, odd):
    nodes = spark.read.parquet(f"{odd}/lineage_nodes.parquet")
    edges = spark.read.parquet(f"{odd}/lineage_edges.parquet")
    rows = lineage.export_rows(nodes, edges, "default").collect()
    current = {r.entity_id: r for r in lineage.nodes_current(nodes).filter(F.col("graph_name") == "default").collect()}
    edge_rows = {r.seq: r for r in edges.filter(F.col("graph_name") == "default").collect()}
    assert len(rows) == len(current) + len(edge_rows)

    def instant(text):
        return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)

    for r in rows:
        body = json.loads(r.body)
        if r.kind == "node":
            want = current[r.entity_id]
            for f in ("entity_id", "entity_type", "name", "asset_type"):
                assert body[f] == want[f]
            assert body["properties"] == (None if want.properties is None else dict(want.properties))
            assert instant(body["created_at"]) == want.created_at
        else:
            want = edge_rows[r.seq]
            for f in ("source_id", "target_id", "relationship_type"):
                assert body[f] == want[f]
            assert body["metadata"] == (None if want.metadata is None else dict(want.metadata))
            assert instant(body["created_at"]) == want.created_at
