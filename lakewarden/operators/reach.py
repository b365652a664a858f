"""How many nodes every node of a graph reaches, in all or by fewest hops.

Walking from all nodes at once would make a row for every pair of nodes. Here
a node keeps the nodes that it reaches as bits, 64 to a row, and a round is one
aggregation: what the neighbours reached last is joined to a node's edges,
merged with a bitwise OR and freed of what the node had before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.operators.graph import materialize, materialize_counted

NODE = ["graph", "node"]


def numbered(nodes: DataFrame) -> DataFrame:
    """Add ``block`` and ``bit``, a place of its own for each of the distinct ``nodes`` (graph, node).

    Neighbours in sort order share blocks, so that sets of similar names take few rows.
    """
    ordered = nodes.repartitionByRange(*NODE).sortWithinPartitions(*NODE).withColumn("_id", F.monotonically_increasing_id())
    place = F.expr("shiftleft(1L, int(_id % 64))")
    return materialize(ordered.select(*NODE, F.shiftright("_id", 6).alias("block"), place.alias("bit")), "reach-nodes")


def _rounds(known: DataFrame, edges: DataFrame) -> Iterator[DataFrame]:
    """What every node has reached at the start and after each hop that reached more.

    A state has a row per graph, node and block: ``new`` are the nodes reached in
    exactly as many hops as there were rounds, ``had`` those reached in fewer.
    """
    ends = lambda name: known.select("graph", F.col("node").alias(name))
    steps = materialize(
        edges.select("graph", "near", "far").distinct().join(ends("near"), ["graph", "near"]).join(ends("far"), ["graph", "far"]), "reach-steps"
    )
    state, more = known.select(*NODE, "block", F.lit(0).cast("long").alias("had"), F.col("bit").alias("new")), 1
    while more:
        yield state
        found = (
            state.filter("new <> 0").select("graph", F.col("node").alias("far"), "block", "new")
            .join(steps, ["graph", "far"])
            .groupBy("graph", F.col("near").alias("node"), "block").agg(F.bit_or("new").alias("met"))
        )
        before = state.select(*NODE, "block", F.col("had").bitwiseOR(F.col("new")).alias("had"), F.lit(0).cast("long").alias("met"))
        merged = before.unionByName(found.withColumn("had", F.lit(0).cast("long"))).groupBy(*NODE, "block").agg(
            F.bit_or("had").alias("had"), F.bit_or("met").alias("met")
        )
        new = F.col("met").bitwiseAND(F.bitwise_not("had"))
        state, more = materialize_counted(merged.select(*NODE, "block", "had", new.alias("new")), "reach", F.count_if(F.col("new") != 0))


def reach_by_hops(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For every node and number of hops, how many nodes are exactly so many hops away.

    ``nodes`` has columns graph and node, ``edges`` graph, near and far; an edge
    leads from near to far and counts only if both are among the nodes. Repeated
    rows change nothing, and a node doesn't count as reached by itself. Returns
    graph, node, hops (from 1) and reached (1 or more).
    """
    levels = [
        state.filter("new <> 0").select(*NODE, F.lit(hops).alias("hops"), F.bit_count("new").alias("bits"))
        for hops, state in enumerate(_rounds(numbered(nodes.distinct()), edges))
    ]
    every = reduce(DataFrame.unionByName, levels).filter("hops > 0")
    return every.groupBy(*NODE, "hops").agg(F.sum("bits").alias("reached"))


def reach_of_kind(nodes: DataFrame, edges: DataFrame, wanted: DataFrame) -> DataFrame:
    """For every node, how many other nodes among ``wanted`` (graph, node) it reaches, however far away.

    ``nodes`` and ``edges`` are those of :func:`reach_by_hops`. Returns graph,
    node and reached, without the nodes that reach none.
    """
    known = numbered(nodes.distinct())
    for state in _rounds(known, edges):
        pass
    wanted = known.join(wanted.select(*NODE), NODE, "left_semi")
    masks = wanted.groupBy("graph", "block").agg(F.bit_or("bit").alias("mask"))
    own = wanted.select(*NODE, "block", F.col("bit").alias("own"))
    others = F.col("had").bitwiseOR(F.col("new")).bitwiseAND(F.col("mask")).bitwiseAND(F.bitwise_not(F.coalesce("own", F.lit(0).cast("long"))))
    counts = state.join(masks, ["graph", "block"]).join(own, [*NODE, "block"], "left").groupBy(*NODE).agg(F.sum(F.bit_count(others)).alias("reached"))
    return counts.filter("reached > 0")
