"""Personal data: where it is, and a copy of the customers without it.

Masks are keyed hashes (HMAC with SHA-256) put together from built-in
functions. Without the secret nobody can tell which value a mask stands for,
nor test a guess; with the same secret, equal values keep equal masks, so
masked tables still join and count.
"""

from __future__ import annotations

import hashlib
import secrets
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewarden.plans import refine
from lakewarden.plans.catalog import add_tag
from lakewarden.session import new_run_dir, read_table
from lakewarden.sources.sinks import write_table

SCANNED_TABLES = [
    "raw_sales", "raw_customers", "raw_transactions", "lineage_nodes", "lineage_edges", "catalog_changes", "run_events", "metric_samples",
]
PERSONAL_TAG = "pii"

# An address needs one character before the '@' to be found, however many there are.
_PART = r"[^@ \t\n\x0B\f\r]"
ADDRESS = rf"{_PART}@{_PART}+\.{_PART}"
PHONE_CHARACTERS = r"^[0-9 +().-]*\z"
PHONE_MARKS = r"[+(-]"


def holds_email(value: Column) -> Column:
    """Whether a text contains an email address anywhere."""
    return value.rlike(ADDRESS)


def is_phone(value: Column) -> Column:
    """Whether a text is a phone number: 10 to 15 digits with spaces and marks, one of them '+', '-' or '('."""
    digits = F.length(F.translate(value, " +().-", ""))
    return value.rlike(PHONE_CHARACTERS) & value.rlike(PHONE_MARKS) & digits.between(10, 15)


def scan_text_columns(df: DataFrame, dataset_name: str) -> DataFrame:
    """Count emails and phone numbers in every text column of a table, in one pass.

    Returns a row per column of type string: dataset_name, column_name,
    num_values (not NULL), num_emails, num_phones and has_pii.
    """
    names = [field.name for field in df.schema.fields if isinstance(field.dataType, T.StringType)]
    value = lambda name: F.col(f"`{name}`")
    counts = [
        F.struct(
            F.lit(name).alias("column_name"), F.count(value(name)).alias("num_values"),
            F.count_if(holds_email(value(name))).alias("num_emails"), F.count_if(is_phone(value(name))).alias("num_phones"),
        )
        for name in names
    ]
    found = df.agg(F.array(*counts).alias("found")) if names else df.sparkSession.createDataFrame(
        [], "found array<struct<column_name string, num_values bigint, num_emails bigint, num_phones bigint>>"
    )
    return found.select(F.inline("found")).select(
        F.lit(dataset_name).alias("dataset_name"), "*", (F.col("num_emails") + F.col("num_phones") > 0).alias("has_pii")
    )


def mask(column: str, secret: str) -> Column:
    """A keyed hash of a text column, NULL for NULL; the same text in another column has another mask."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{column}\0".encode()), F.col(column).cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def masked_customers(silver: DataFrame, secret: str) -> DataFrame:
    """Silver customers with masks for name, email and phone; the domain of the email stays readable."""
    return silver.select(
        "customer_id", "country", "created_date",
        F.when(F.contains("email", F.lit("@")), F.substring_index("email", "@", -1)).alias("email_domain"),
        *[mask(column, secret).alias(f"{column}_mask") for column in ("name", "email", "phone")],
    )


# ----------------------------------------------------------------- jobs


def customers_masked_job(spark: SparkSession, root: str, secret: str | None = None, table: str | None = None) -> DataFrame:
    """Write the masked copy of silver customers to ``table`` and return it.

    Without a ``secret`` a random one is drawn and forgotten: masks then agree
    within this copy only.
    """
    target = table or new_run_dir(spark, "customers_masked")
    silver = refine.silver_customers(read_table(spark, root, "raw_customers"))
    write_table(masked_customers(silver, secret or secrets.token_hex(32)), target)
    return spark.read.parquet(target)


def pii_column_scan_job(
    spark: SparkSession, root: str, catalog_log: str | None = None, run_time: datetime = refine.DEFAULT_RUN_TIME
) -> DataFrame:
    """Scan all tables and logs for personal data and tag those that hold some in the catalog log."""
    run_dir = new_run_dir(spark, "pii_scan")
    found = reduce(DataFrame.unionByName, [scan_text_columns(read_table(spark, root, name), name) for name in SCANNED_TABLES])
    write_table(found, f"{run_dir}/columns")
    found = spark.read.parquet(f"{run_dir}/columns")
    tagged = found.filter("has_pii").select(F.col("dataset_name").alias("dataset_id")).distinct()
    add_tag(tagged, PERSONAL_TAG, run_time, catalog_log or f"{run_dir}/catalog_changes")
    return found
