"""Reading delivered files with declared schemas, stamping audit columns, and the ingest job.

Delivered files are read with a declared schema, never inferred: inference
costs an extra pass over the data and can change types from one delivery to
the next. Values are landed exactly as delivered; cleaning is the silver
layer's job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.functions import timestamp_literal
from lakewarden.sources.sinks import counted, observed_rows, write_table

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def flat_schema(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` text, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


SALES_SCHEMA = flat_schema(
    "sales_id bigint, customer_id string, product_id string, quantity string, amount double, "
    "sale_date string, region string, src_file string, landed_at timestamp"
)
CUSTOMERS_SCHEMA = flat_schema(
    "customer_id string, name string, email string, phone string, country string, "
    "created_date string, src_file string, landed_at timestamp"
)
TRANSACTIONS_SCHEMA = flat_schema(
    "transaction_id string, customer_id bigint, amount double, status string, "
    "transaction_date string, channel string, src_file string, landed_at timestamp"
)

# Timestamps in delivered files: ISO-8601 with microseconds and a UTC offset.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stands for an empty string while CSV text is parsed, so that an empty
# quoted field ("") reads back as '' and an empty unquoted field as NULL.
EMPTY_MARK = "\u0000empty\u0000"

# How delivered CSV files are written: header, RFC 4180 quoting with doubled
# quotes, values kept with their spaces, NULL as an empty field. Text is
# compressed, as it takes several times the space of the tables made from it.
CSV_WRITE_OPTIONS = {
    "compression": "gzip",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_TIMESTAMP,
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_TIMESTAMP,
    "emptyValue": EMPTY_MARK,
    "mode": "FAILFAST",
}
JSON_WRITE_OPTIONS = {"compression": "gzip", "timestampFormat": ISO_TIMESTAMP}
CORRUPT_COLUMN = "_corrupt_record"

INGESTION_COLUMNS = ["_ingestion_time", "_source_name", "_ingestion_layer", "_ingestion_id"]


def _restore_empty(df: DataFrame, schema: T.StructType) -> DataFrame:
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in strings})


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read delivered CSV files with a header and a declared schema, values exactly as delivered."""
    opts = {**CSV_READ_OPTIONS, **options}
    df = spark.read.options(**opts).schema(schema).csv(path)
    return _restore_empty(df, schema)


def read_csv_stream(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """The streaming form of :func:`read_csv`: files are picked up as they are delivered."""
    opts = {**CSV_READ_OPTIONS, **options}
    df = spark.readStream.options(**opts).schema(schema).csv(path)
    return _restore_empty(df, schema)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType, permissive: bool = False) -> DataFrame:
    """Read JSON Lines files with a declared schema.

    A record that does not parse fails the read. With ``permissive`` the
    record is kept with NULL fields and its text in ``_corrupt_record``.
    """
    reader = spark.read.option("timestampFormat", ISO_TIMESTAMP)
    if permissive:
        full = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
        return reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN).schema(full).json(path)
    return reader.option("mode", "FAILFAST").schema(schema).json(path)


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read Parquet files; ``merge_schema`` unions the columns of all files."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC in ``num_partitions`` parallel range queries on ``partition_column``."""
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def stamp_ingestion(df: DataFrame, run_time: datetime, source_name: str, batch_id: str, layer: str = "bronze") -> DataFrame:
    """Add the four ingestion audit columns after the data columns."""
    return df.withColumns(
        {
            "_ingestion_time": timestamp_literal(run_time),
            "_source_name": F.lit(source_name),
            "_ingestion_layer": F.lit(layer),
            "_ingestion_id": F.lit(batch_id),
        }
    )


def ingest(
    source: DataFrame,
    target_path: str,
    source_name: str,
    run_time: datetime,
    batch_id: str,
    mode: str = "overwrite",
    on_error: str = "raise",
    partition_by: list[str] | None = None,
) -> dict:
    """Stamp ``source`` and write it to the bronze table at ``target_path``, in one action.

    Returns a report: source name, status, rows ingested, path and columns,
    and the number of malformed records when the source keeps them. A
    failure raises unless ``on_error='report'``, which returns status
    ``failed`` with the error text.
    """
    try:
        data = source
        malformed = None
        if CORRUPT_COLUMN in data.columns:
            data, malformed = counted_malformed(data)
        stamped, rows = counted(stamp_ingestion(data, run_time, source_name, batch_id), "ingested")
        write_table(stamped, target_path, mode=mode, partition_by=partition_by)
        report = {
            "source_name": source_name,
            "status": "success",
            "records_ingested": observed_rows(rows),
            "target_path": target_path,
            "columns": stamped.columns,
        }
        if malformed is not None:
            report["malformed_records"] = int(malformed.get.get("malformed", 0) or 0)
        return report
    except Exception as exc:
        if on_error != "report":
            raise
        return {
            "source_name": source_name,
            "status": "failed",
            "records_ingested": 0,
            "target_path": target_path,
            "error": f"{type(exc).__name__}: {exc}",
        }


def counted_malformed(df: DataFrame):
    """Count rows whose text did not parse, then drop the raw-text column."""
    obs = Observation("malformed")
    seen = df.observe(obs, F.count_if(F.col(CORRUPT_COLUMN).isNotNull()).alias("malformed"))
    return seen.drop(CORRUPT_COLUMN), obs
