"""Catalog replay against a sequential replay in plain Python, plus search, stats and export rules."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakewarden.plans import catalog

TEXT = ["name", "description", "owner", "layer", "format", "location"]
FIELDS = TEXT + ["schema", "tags", "properties", "quality_score", "record_count", "size_bytes"]


def python_replay(rows, moment=None):
    """Apply register and update calls one by one in seq order."""
    current = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        if moment is not None and r["changed_at"] > moment:
            continue
        if r["action"] == "register":
            rec = {f: r[f] for f in FIELDS}
            for f in TEXT:
                rec[f] = "" if rec[f] is None else rec[f]
            rec["tags"] = [] if rec["tags"] is None else rec["tags"]
            for f in ("schema", "properties"):
                rec[f] = {} if rec[f] is None else rec[f]
            rec["created_at"] = rec["updated_at"] = r["changed_at"]
            current[r["dataset_id"]] = rec
        elif r["action"] == "update" and r["dataset_id"] in current:
            rec = current[r["dataset_id"]]
            for f in r["changed_fields"] or []:
                if f in FIELDS:
                    rec[f] = r[f]
            rec["updated_at"] = r["changed_at"]
    return current


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def as_dict(df):
    return {r["dataset_id"]: {c: _norm(r[c]) for c in catalog.CATALOG_COLUMNS if c != "dataset_id"} for r in df.collect()}


def expected(rows, moment=None):
    return {k: {c: _norm(v[c]) for c in catalog.CATALOG_COLUMNS if c != "dataset_id"} for k, v in python_replay(rows, moment).items()}


@pytest.mark.parametrize("root_name", ["odd", "sf001", "sf01"])
def test_replay_matches_sequential_replay(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    changes = spark.read.parquet(f"{root}/catalog_changes.parquet")
    rows = [r.asDict() for r in changes.collect()]
    assert as_dict(catalog.replay_catalog(changes)) == expected(rows)
    moment = datetime(2026, 2, 15, tzinfo=timezone.utc)
    got = as_dict(catalog.catalog_as_of(changes, moment))
    want = expected(rows, moment.replace(tzinfo=None))
    assert got == want


SCHEMA = catalog.CHANGE_SCHEMA


def change(seq, ds, action, fields=None, **values):
    row = {f.name: None for f in SCHEMA.fields}
    row.update(seq=seq, dataset_id=ds, action=action, changed_fields=fields,
               changed_at=datetime(2026, 1, 1, 0, 0, seq, tzinfo=timezone.utc), **values)
    return tuple(row[f.name] for f in SCHEMA.fields)


def test_update_can_set_null_and_unknown_fields_only_touch_updated_at(spark):
    changes = spark.createDataFrame([
        change(1, "d1", "update", ["name"], name="early"),
        change(2, "d1", "register", name="Sales Gold", owner="Team-Ledger", tags=["critical"]),
        change(3, "d1", "update", ["owner"], owner=None),
        change(4, "d1", "update", ["no_such_field"]),
        change(5, "d2", "update", ["name"], name="ghost"),
    ], SCHEMA)
    rows = {r.dataset_id: r for r in catalog.replay_catalog(changes).collect()}
    assert set(rows) == {"d1"}
    d1 = rows["d1"]
    assert d1.name == "Sales Gold" and d1.owner is None and d1.description == ""
    assert d1.tags == ["critical"] and d1.schema == {}
    assert d1.updated_at.second == 4 and d1.created_at.second == 2


def test_search_filter_and_tags(spark):
    changes = spark.createDataFrame([
        change(1, "a", "register", name="Daily Sales Gold", owner="team-ledger", layer="silver", tags=["critical", "x"]),
        change(2, "b", "register", name="customers", owner=" team-ledger", layer="silver", tags=["Critical"]),
        change(3, "c", "register", name=None, owner="TEAM-LEDGER", layer="silver", tags=["production"]),
    ], SCHEMA)
    cat = catalog.replay_catalog(changes)

    def ids(df):
        return sorted(r.dataset_id for r in df.collect())

    assert ids(catalog.filter_catalog(cat, "TEAM-LEDGER", "silver", "critical")) == ["a"]
    assert ids(catalog.search(cat, "sales gold")) == ["a"]
    assert ids(catalog.search(cat, "SALES GOLD")) == ["a"]
    assert ids(catalog.search(cat, "")) == ["a", "b", "c"]
    assert ids(catalog.search(cat, "x", "no_such_field")) == []
    assert ids(catalog.search_tags(cat, "CRIT")) == ["a", "b"]
    assert ids(catalog.search_tags(cat, "prod")) == ["c"]
    assert ids(catalog.filter_catalog(cat, tag="prod")) == []


def test_stats_count_values_as_stored_and_total_of_empty(spark):
    changes = spark.createDataFrame([
        change(1, "a", "register", layer="silver", owner="x", format="parquet"),
        change(2, "b", "register", layer="Silver", owner="x", format="parquet"),
    ], SCHEMA)
    got = {(r.dimension, r.value): r.num_datasets for r in catalog.catalog_stats(catalog.replay_catalog(changes)).collect()}
    assert got == {("total", None): 2, ("layer", "silver"): 1, ("layer", "Silver"): 1,
                   ("owner", "x"): 2, ("format", "parquet"): 2}
    empty = catalog.catalog_stats(catalog.replay_catalog(changes.limit(0))).collect()
    assert [(r.dimension, r.value, r.num_datasets) for r in empty] == [("total", None, 0)]


def test_csv_export_round_trip_keeps_commas_quotes_breaks_and_empty_vs_null(spark, tmp_path):
    changes = spark.createDataFrame([
        change(1, "a", "register", name='comma, "quote"\nbreak', owner=None, location=" padded "),
        change(2, "b", "register", name="plain"),
        change(3, "b", "update", ["owner"], owner=None),
    ], SCHEMA)
    cat = catalog.replay_catalog(changes)
    paths = catalog.export_catalog(spark, cat, str(tmp_path / "export"))
    back = {r.dataset_id: r for r in catalog.read_catalog_csv(spark, paths["csv"]).collect()}
    want = {r.dataset_id: r for r in cat.select(*catalog.EXPORT_FIELDS).collect()}
    assert back == want
    assert back["a"].owner == "" and back["b"].owner is None
    lines = [json.loads(row.value) for row in spark.read.text(paths["json"]).collect()]
    records = {line["record"]["dataset_id"]: line["record"] for line in lines if "record" in line}
    assert all(set(record) == set(cat.columns) for record in records.values())
    assert records["b"]["owner"] is None
    assert {"dimension": "total", "value": None, "num_datasets": 2} in [line["statistic"] for line in lines if "statistic" in line]


def test_lineage_gaps_and_refresh(spark):
    changes = spark.createDataFrame([
        change(1, "ds-1", "register", name="one"), change(2, "ds-2", "register", name="two"),
    ], SCHEMA)
    cat = catalog.replay_catalog(changes)
    nodes = spark.createDataFrame(
        [("g", "ds-2", "dataset"), ("g", "ds-3", "dataset"), ("g", "job-1", "process")],
        "graph_name string, entity_id string, entity_type string",
    )
    got = {(r.dataset_id, r.side) for r in catalog.lineage_gaps(cat, nodes).collect()}
    assert got == {("ds-1", "catalog_only"), ("ds-3", "lineage_only")}

    def t(s):
        return datetime(2026, 3, 1, 0, 0, s, tzinfo=timezone.utc)

    runs = spark.createDataFrame([
        ("r1", "success", 10, "ds-1", t(1)), ("r2", "success", 20, "ds-1", t(2)), ("r3", "failure", 30, "ds-1", t(3)),
        ("r4", "success", None, "ds-2", t(4)),
    ], "execution_id string, status string, records_processed bigint, target string, end_time timestamp")
    got = {r.dataset_id: (r.record_count, r.updated_at.second) for r in catalog.refresh_from_runs(cat, runs).collect()}
    assert got == {"ds-1": (20, 2), "ds-2": (None, 2)}


def test_catalog_filter_columns(spark, sf001):
    df = catalog.catalog_filter_query(spark, sf001)
    assert df.columns == ["dataset_id", "name", "owner", "layer", "tags"]
    assert df.filter(~F.array_contains("tags", "critical")).count() == 0


def test_scores_written_to_the_change_log_land_on_the_record(spark, tmp_path):
    log = str(tmp_path / "catalog_changes")
    catalog.append_changes(spark.createDataFrame([
        change(1, "silver_sales", "register", name="silver sales", quality_score=50.0, record_count=7),
    ], SCHEMA), log)
    scores = spark.createDataFrame([("silver_sales", 66.67), ("unknown", 10.0)], "dataset_id string, quality_score double")
    catalog.append_changes(catalog.update_change(scores, ["quality_score"], datetime(2026, 5, 1, tzinfo=timezone.utc)), log)
    rows = {r.dataset_id: r for r in catalog.replay_catalog(spark.read.parquet(log)).collect()}
    assert set(rows) == {"silver_sales"}
    record = rows["silver_sales"]
    assert record.quality_score == 66.67 and record.record_count == 7 and record.name == "silver sales"
    assert record.updated_at == datetime(2026, 5, 1)
