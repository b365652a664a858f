"""The dataset catalog as a query over an append-only change log.

Catalog calls are rows of a change log (``register`` or ``update``, ordered
by ``seq``). The current catalog is not kept in a mutable store; it is
replayed from the log by one aggregation per dataset:

* the latest ``register`` gives the base record;
* for every field, the latest ``update`` naming it wins if it came after
  that register;
* ``updated_at`` is the time of the latest update after the register.

Because every rule reduces to "latest by seq", the replay is a single
``groupBy(dataset_id)`` whose partial aggregates combine map-side, so a
dataset with millions of changes costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions import timestamp_literal
from lakewarden.plans.runs import run_history
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.files import EMPTY_MARK
from lakewarden.sources.sinks import stored, write_table

TEXT_FIELDS = ["name", "description", "owner", "layer", "format", "location"]
MAP_FIELDS = ["schema", "properties"]
STAT_FIELDS = ["quality_score", "record_count", "size_bytes"]
UPDATABLE_FIELDS = TEXT_FIELDS + ["schema", "tags", "properties"] + STAT_FIELDS
CATALOG_COLUMNS = (
    ["dataset_id"] + TEXT_FIELDS + ["created_at", "updated_at", "schema", "tags", "properties"] + STAT_FIELDS
)
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("changed_fields", T.ArrayType(T.StringType())),
        *[T.StructField(f, T.StringType()) for f in TEXT_FIELDS],
        T.StructField("schema", T.MapType(T.StringType(), T.StringType())),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("quality_score", T.DoubleType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

# Search parameters of the registered catalog jobs.
AUDIT_MOMENT = datetime.fromisoformat("2026-02-15T00:00:00+00:00")
FILTER_OWNER, FILTER_LAYER, FILTER_TAG = "TEAM-LEDGER", "silver", "critical"
SEARCH_QUERY, SEARCH_FIELD = "Sales Gold", "name"
TAG_QUERY = "CRIT"
SEARCHABLE_FIELDS = ("name", "owner", "description")


def _register_defaults(field: str, value: Column) -> Column:
    if field in TEXT_FIELDS:
        return F.coalesce(value, F.lit(""))
    if field == "tags":
        return F.coalesce(value, F.array().cast("array<string>"))
    if field in MAP_FIELDS:
        return F.coalesce(value, F.create_map().cast("map<string,string>"))
    return value


def replay_catalog(changes: DataFrame) -> DataFrame:
    """One full record per registered dataset, as the change log leaves it."""
    is_reg = F.col("action") == "register"
    is_upd = F.col("action") == "update"
    reg_payload = F.struct(
        F.col("seq"), F.col("changed_at"), *[F.col(f) for f in UPDATABLE_FIELDS]
    )
    aggs = [
        F.max_by(F.when(is_reg, reg_payload), F.when(is_reg, F.col("seq"))).alias("_reg"),
        F.max_by(F.when(is_upd, F.struct("seq", "changed_at")), F.when(is_upd, F.col("seq"))).alias("_upd"),
    ]
    for f in UPDATABLE_FIELDS:
        names_f = is_upd & F.coalesce(F.array_contains("changed_fields", f), F.lit(False))
        aggs.append(
            F.max_by(F.when(names_f, F.struct(F.col("seq"), F.col(f).alias("v"))), F.when(names_f, F.col("seq"))).alias(
                f"_u_{f}"
            )
        )
    state = changes.groupBy("dataset_id").agg(*aggs).filter(F.col("_reg").isNotNull())
    reg_seq = F.col("_reg.seq")
    out = {
        "dataset_id": F.col("dataset_id"),
        "created_at": F.col("_reg.changed_at"),
        "updated_at": F.when(F.col("_upd.seq") > reg_seq, F.col("_upd.changed_at")).otherwise(F.col("_reg.changed_at")),
    }
    for f in UPDATABLE_FIELDS:
        updated = F.coalesce(F.col(f"_u_{f}.seq") > reg_seq, F.lit(False))
        out[f] = F.when(updated, F.col(f"_u_{f}.v")).otherwise(_register_defaults(f, F.col(f"_reg.{f}")))
    return state.select(*[out[c].alias(c) for c in CATALOG_COLUMNS])


def catalog_as_of(changes: DataFrame, moment: datetime) -> DataFrame:
    """The catalog as it stood at ``moment``: changes after it are ignored."""
    return replay_catalog(changes.filter(F.col("changed_at") <= timestamp_literal(moment)))


def lookup(catalog: DataFrame, ids: DataFrame, id_column: str = "dataset_id") -> DataFrame:
    """Catalog records of the requested ids; unknown ids give nothing, repeated ids one row."""
    return catalog.join(ids.select(F.col(id_column).alias("dataset_id")), "dataset_id", "left_semi")


def filter_catalog(
    catalog: DataFrame, owner: str | None = None, layer: str | None = None, tag: str | None = None
) -> DataFrame:
    """Records matching every given filter: owner ignoring case, exact layer, exact tag element."""
    cond = F.lit(True)
    if owner is not None:
        cond = cond & (F.lower(F.col("owner")) == F.lower(F.lit(owner)))
    if layer is not None:
        cond = cond & (F.col("layer") == F.lit(layer))
    if tag is not None:
        cond = cond & F.coalesce(F.array_contains("tags", tag), F.lit(False))
    return catalog.filter(cond)


def search(catalog: DataFrame, query: str, field: str = "name") -> DataFrame:
    """Literal, case-insensitive substring search in name, owner or description."""
    if field not in SEARCHABLE_FIELDS:
        return catalog.limit(0)
    if query == "":
        return catalog
    return catalog.filter(F.lower(F.col(field)).contains(F.lower(F.lit(query))))


def search_tags(catalog: DataFrame, query: str) -> DataFrame:
    """Records with a tag that contains ``query`` ignoring case."""
    q = F.lower(F.lit(query))
    return catalog.filter(F.coalesce(F.exists("tags", lambda t: F.lower(t).contains(q)), F.lit(False)))


def catalog_stats(catalog: DataFrame) -> DataFrame:
    """Dataset counts: total, and by layer, owner and format value as stored (NULL is its own value)."""
    total = catalog.agg(F.count(F.lit(1)).alias("num_datasets")).select(
        F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"), "num_datasets"
    )
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("layer", "owner", "format")])
    by_dim = catalog.select(F.inline(dims)).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("num_datasets"))
    return total.unionByName(by_dim)


def lineage_gaps(catalog: DataFrame, lineage_nodes: DataFrame) -> DataFrame:
    """Ids known to the catalog only, or to lineage (as dataset nodes) only."""
    cat = catalog.select("dataset_id").distinct().withColumn("_c", F.lit(True))
    lin = (
        lineage_nodes.filter(F.col("entity_type") == "dataset")
        .select(F.col("entity_id").alias("dataset_id"))
        .distinct()
        .withColumn("_l", F.lit(True))
    )
    both = cat.join(lin, "dataset_id", "full")
    return both.filter(F.col("_c").isNull() | F.col("_l").isNull()).select(
        "dataset_id", F.when(F.col("_c").isNull(), "lineage_only").otherwise("catalog_only").alias("side")
    )


def refresh_from_runs(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Each record's row count and update time from the latest successful run that wrote it."""
    latest = (
        runs.filter((F.col("status") == "success") & F.col("records_processed").isNotNull() & F.col("target").isNotNull())
        .groupBy(F.col("target").alias("dataset_id"))
        .agg(
            F.max_by(
                F.struct("records_processed", "end_time"), F.struct("end_time", "execution_id")
            ).alias("_run")
        )
    )
    joined = catalog.join(latest, "dataset_id", "left")
    return joined.select(
        "dataset_id",
        *[c for c in catalog.columns if c not in ("dataset_id", "record_count", "updated_at")],
        F.when(F.col("_run").isNotNull(), F.col("_run.records_processed")).otherwise(F.col("record_count")).alias(
            "record_count"
        ),
        F.when(F.col("_run").isNotNull(), F.col("_run.end_time")).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*CATALOG_COLUMNS)


def register_change(rows: DataFrame, fields: Sequence[str], changed_at: datetime, seq_base: int | None = None) -> DataFrame:
    """Turn rows of (dataset_id, <fields>) into ``register`` change-log rows, right before updates of the same moment."""
    changes = update_change(rows, fields, changed_at, seq_base)
    return changes.withColumns({
        "seq": F.col("seq") - 1, "action": F.lit("register"), "changed_fields": F.lit(None).cast("array<string>"),
    })


def update_change(rows: DataFrame, fields: Sequence[str], changed_at: datetime, seq_base: int | None = None) -> DataFrame:
    """Turn rows of (dataset_id, <fields>) into ``update`` change-log rows naming those fields."""
    stamp = timestamp_literal(changed_at)
    seq = F.lit(seq_base) if seq_base is not None else F.unix_micros(stamp)
    cols = []
    for f in CHANGE_SCHEMA.fields:
        if f.name == "seq":
            cols.append(seq.cast("bigint").alias("seq"))
        elif f.name == "action":
            cols.append(F.lit("update").alias("action"))
        elif f.name == "changed_fields":
            cols.append(F.array(*[F.lit(x) for x in fields]).alias("changed_fields"))
        elif f.name == "changed_at":
            cols.append(stamp.alias("changed_at"))
        elif f.name == "dataset_id" or f.name in fields:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def append_changes(changes: DataFrame, log_path: str) -> None:
    """Append rows to a catalog change log; the log is never rewritten."""
    write_table(changes.select(*[f.name for f in CHANGE_SCHEMA.fields]), log_path, mode="append")


def update_records(rows: DataFrame, fields: Sequence[str], changed_at: datetime, log_path: str) -> None:
    """Set ``fields`` of the records of ``rows`` (dataset_id, <fields>) and leave their other fields alone.

    Datasets that the log doesn't hold yet are registered first, named by their id.
    """
    log = stored(rows.sparkSession, log_path)
    top, new = 0, rows.select("dataset_id")
    if log is not None:
        top = log.agg(F.max("seq")).first()[0] or 0
        new = new.join(log.filter("action = 'register'").select("dataset_id").distinct(), "dataset_id", "left_anti")
    names = new.withColumn("name", F.col("dataset_id"))
    changes = register_change(names, ["name"], changed_at, top + 2).unionByName(update_change(rows, fields, changed_at, top + 2))
    append_changes(changes, log_path)


def add_tag(datasets: DataFrame, tag: str, changed_at: datetime, log_path: str) -> None:
    """Add ``tag`` to the record of every one of ``datasets`` (dataset_id) that lacks it."""
    log = stored(datasets.sparkSession, log_path)
    ids = datasets.select("dataset_id").distinct()
    tags = ids.withColumn("tags", F.array().cast("array<string>"))
    if log is not None:
        known = replay_catalog(log).select("dataset_id", "tags")
        tags = ids.join(known, "dataset_id", "left").withColumn("tags", F.coalesce("tags", F.array().cast("array<string>")))
    lacking = tags.filter(~F.array_contains("tags", tag)).withColumn("tags", F.array_append("tags", F.lit(tag)))
    update_records(lacking, ["tags"], changed_at, log_path)


# ----------------------------------------------------------------- jobs


def catalog_current_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the change log into the current catalog table, write it and return it."""
    target = new_run_dir(spark, "catalog_current")
    write_table(replay_catalog(read_table(spark, root, "catalog_changes")), target)
    return spark.read.parquet(target)


def current(spark: SparkSession, root: str) -> DataFrame:
    return replay_catalog(read_table(spark, root, "catalog_changes"))


def catalog_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    """The catalog as it stood at the audit moment."""
    return catalog_as_of(read_table(spark, root, "catalog_changes"), AUDIT_MOMENT)


def catalog_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records of every dataset that a pipeline run read or wrote."""
    runs = read_table(spark, root, "run_events")
    ids = runs.select(F.inline(F.array(F.struct(F.col("source").alias("dataset_id")), F.struct(F.col("target").alias("dataset_id")))))
    return lookup(current(spark, root), ids.filter(F.col("dataset_id").isNotNull()))


def catalog_filter_query(spark: SparkSession, root: str) -> DataFrame:
    """Silver datasets of the ledger team tagged critical."""
    return filter_catalog(current(spark, root), FILTER_OWNER, FILTER_LAYER, FILTER_TAG).select(
        "dataset_id", "name", "owner", "layer", "tags"
    )


def catalog_search_query(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose name contains the search text."""
    return search(current(spark, root), SEARCH_QUERY, SEARCH_FIELD).select("dataset_id", "name", "owner", "description")


def catalog_search_tags_query(spark: SparkSession, root: str) -> DataFrame:
    """Datasets with a tag containing the search text."""
    return search_tags(current(spark, root), TAG_QUERY).select("dataset_id", "tags")


def catalog_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Dataset counts in total and by layer, owner and format."""
    return catalog_stats(current(spark, root))


def catalog_lineage_gaps_query(spark: SparkSession, root: str) -> DataFrame:
    """Datasets missing from lineage, and lineage datasets missing from the catalog."""
    return lineage_gaps(current(spark, root), read_table(spark, root, "lineage_nodes"))


EXPORT_FIELDS = ["dataset_id", "name", "owner", "layer", "format", "location"]


def export_catalog(spark: SparkSession, catalog: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the catalog as CSV of key fields and as JSON Lines of full records plus statistics.

    A JSON line holds one ``record`` with all fields, NULL or not, or one ``statistic``.

    CSV fields are quoted where needed, so commas, quotes and line breaks
    survive; NULL is an empty field and an empty string is a quoted ``""``.
    """
    csv_path, json_path = f"{out_dir}/catalog_csv", f"{out_dir}/catalog_json"
    (
        catalog.select(*EXPORT_FIELDS)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(csv_path)
    )
    line = lambda name, rows: rows.select(F.to_json(F.struct(F.struct("*").alias(name)), {"ignoreNullFields": "false"}).alias("value"))
    line("record", catalog).union(line("statistic", catalog_stats(catalog))).write.mode("overwrite").text(json_path)
    return {"csv": csv_path, "json": json_path}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export back, keeping empty strings apart from NULLs."""
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("emptyValue", EMPTY_MARK)
        .schema(", ".join(f"{c} string" for c in EXPORT_FIELDS))
        .csv(path)
    )
    return df.select(*[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in EXPORT_FIELDS])


def catalog_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the current catalog and return the CSV export as read back."""
    out = new_run_dir(spark, "catalog_export")
    catalog_path = f"{out}/catalog_current"
    write_table(current(spark, root), catalog_path)
    paths = export_catalog(spark, spark.read.parquet(catalog_path), out)
    return read_catalog_csv(spark, paths["csv"])


def catalog_refresh_from_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Patch row counts and update times from the latest successful runs and write the patched catalog."""
    patched = refresh_from_runs(current(spark, root), run_history(read_table(spark, root, "run_events")))
    target = new_run_dir(spark, "catalog_refreshed")
    write_table(patched, target)
    return spark.read.parquet(target).select("dataset_id", "record_count", "updated_at")
