"""Reports that join lineage with runs and the catalog, against walks from one dataset at a time."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakewarden.plans.catalog import replay_catalog
from lakewarden.plans.impact import failed_run_impact_query, pii_tags_downstream_job, schema_change_impact, schema_change_impact_query, stale_datasets_query
from lakewarden.plans.lineage import nodes_current
from lakewarden.plans.runs import run_history


@pytest.fixture(params=["odd", "sf001"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lineage(spark, root):
    """Types of all registered entities, and what follows each entity."""
    mine = F.col("graph_name") == "default"
    types = {row.entity_id: row.entity_type for row in nodes_current(spark.read.parquet(f"{root}/lineage_nodes.parquet").filter(mine)).collect()}
    after = defaultdict(set)
    for row in spark.read.parquet(f"{root}/lineage_edges.parquet").filter(mine).collect():
        if row.target_id in types:
            after[row.source_id].add(row.target_id)
    return types, after


def hops_from(start, after):
    found, level, hops = {start: 0}, {start}, 0
    while level := {far for near in level for far in after[near]} - found.keys():
        hops += 1
        found |= dict.fromkeys(level, hops)
    return found


def test_failed_runs_name_every_dataset_downstream(spark, root, lineage):
    types, after = lineage
    runs = run_history(spark.read.parquet(f"{root}/run_events.parquet")).collect()
    owners = {row.dataset_id: row.owner for row in replay_catalog(spark.read.parquet(f"{root}/catalog_changes.parquet")).collect()}
    wrote, reached, expected = defaultdict(list), {}, Counter()
    for run in runs:
        if run.status == "success" and run.end_time is not None:
            wrote[run.target].append(run.end_time)
    for run in runs:
        if run.status != "failure" or run.target is None:
            continue
        if run.target not in reached:
            reached[run.target] = hops_from(run.target, after)
        recovered = run.end_time is not None and any(at > run.end_time for at in wrote[run.target])
        for dataset, hops in reached[run.target].items():
            if hops == 0 or types[dataset] == "dataset":
                expected[run.execution_id, run.pipeline_name, run.end_time, dataset, hops, owners.get(dataset), recovered] += 1
    assert expected and Counter(map(tuple, failed_run_impact_query(spark, root).collect())) == expected



def test_stale_datasets_have_newer_inputs(spark, root, lineage):
    types, after = lineage
    written = {}
    for run in run_history(spark.read.parquet(f"{root}/run_events.parquet")).collect():
        if run.status == "success" and run.target is not None and run.end_time is not None:
            written[run.target] = max(run.end_time, written.get(run.target, run.end_time))
    best = {}
    for source in sorted(name for name, kind in types.items() if kind == "dataset" and name in written):
        for dataset in hops_from(source, after):
            if dataset != source and (dataset not in best or written[source] > best[dataset][1]):
                best[dataset] = source, written[source]
    expected = Counter()
    for dataset in (name for name, kind in types.items() if kind == "dataset"):
        own, (source, at) = written.get(dataset), best.get(dataset, (None, None))
        expected[dataset, own, source, at, at is not None and (own is None or at > own)] += 1
    assert Counter(map(tuple, stale_datasets_query(spark, root).collect())) == expected


def test_personal_data_is_tagged_downstream(spark, root, lineage, tmp_path):
    _, after = lineage
    changes, log = spark.read.parquet(f"{root}/catalog_changes.parquet"), str(tmp_path / "updates")
    before = {row.dataset_id: row for row in replay_catalog(changes).collect()}
    marked = sorted(name for name, row in before.items() if any(tag and tag.lower() == "pii" for tag in row.tags or []))
    nearest = {}
    for origin in marked:
        for dataset, hops in hops_from(origin, after).items():
            nearest[dataset] = min(nearest.get(dataset, (hops, origin)), (hops, origin))
    expected = {
        (name, nearest[name][1], nearest[name][0], (*(row.tags or []), "pii"))
        for name, row in before.items() if name in nearest and name not in marked
    }
    found = pii_tags_downstream_job(spark, root, log).collect()
    assert {(*tuple(row)[:3], tuple(row.tags)) for row in found} == expected and len(found) == len(expected)
    # The new tags are on the records, nothing else has changed, and a second run has nothing to add.
    later = {row.dataset_id: row for row in replay_catalog(changes.unionByName(spark.read.parquet(log))).collect()}
    tags = {name: list(new) for name, _, _, new in expected}
    for name, row in before.items():
        assert later[name].tags == tags.get(name, row.tags)
        assert all(later[name][field] == row[field] for field in row.asDict() if field not in ("tags", "updated_at"))
    assert pii_tags_downstream_job(spark, root, log).count() == 0


def test_schema_changes_follow_from_a_replay(spark, root, lineage):
    types, after = lineage
    schemas, expected = {}, set()
    for row in sorted(spark.read.parquet(f"{root}/catalog_changes.parquet").collect(), key=lambda row: row.seq):
        old = schemas.get(row.dataset_id)
        if row.action == "register" or (old is not None and row.action == "update" and "schema" in (row.changed_fields or [])):
            new = schemas[row.dataset_id] = row.schema or {}
            reached = {name for name in hops_from(row.dataset_id, after) if name != row.dataset_id and types.get(name) == "dataset"}
            for column in (old.keys() | new.keys()) if old is not None else ():
                kind = "added" if column not in old else "removed" if column not in new else "retyped"
                if kind != "retyped" or old[column] != new[column]:
                    expected.add((row.seq, row.dataset_id, row.changed_at, column, kind, old.get(column), new.get(column), len(reached)))
    found = [tuple(row) for row in schema_change_impact_query(spark, root).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_schema_changes_count_what_they_can_break(spark):
    calls = [
        (1, "a", "update", ["schema"], {"x": "int"}), (2, "a", "register", None, {"x": "int", "y": None}),
        (3, "a", "update", ["owner"], {"z": "int"}), (4, "a", "update", ["schema"], {"y": None, "x": "long", "z": "int"}),
        (5, "a", "register", None, None), (6, "new", "register", None, None), (7, "new", "update", ["schema"], {"k": None}),
    ]
    changes = spark.createDataFrame(
        calls, "seq long, dataset_id string, action string, changed_fields array<string>, schema map<string,string>"
    ).withColumn("changed_at", F.lit("2026-01-01").cast("timestamp"))
    nodes = spark.createDataFrame([("a", "dataset"), ("b", "dataset"), ("job", "process"), ("c", "dataset")], "entity_id string, entity_type string")
    edges = spark.createDataFrame(
        [("a", "job"), ("job", "b"), ("b", "a"), ("b", "lost"), ("lost", "c"), ("new", "c"), ("new", "c")], "source_id string, target_id string"
    )
    found = {(row.seq, *tuple(row)[3:]) for row in schema_change_impact(changes, nodes, edges).collect()}
    assert found == {
        (4, "x", "retyped", "int", "long", 1), (4, "z", "added", None, "int", 1),
        (5, "x", "removed", "long", None, 1), (5, "y", "removed", None, None, 1), (5, "z", "removed", "int", None, 1),
        (7, "k", "added", None, None, 1),
    }
