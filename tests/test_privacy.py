"""Masks and the scan for personal data, against Python's hmac and re modules."""

import hmac
import re
from collections import Counter

import pytest
from pyspark.sql import types as T

from lakewarden.plans.catalog import append_changes, register_change, replay_catalog
from lakewarden.plans.privacy import SCANNED_TABLES, customers_masked_job, masked_customers, pii_column_scan_job
from lakewarden.plans.refine import DEFAULT_RUN_TIME, silver_customers


@pytest.mark.parametrize("secret", ["made-up secret", "x" * 100])
def test_masks_are_keyed_hashes(spark, odd, secret):
    silver = silver_customers(spark.read.parquet(f"{odd}/raw_customers.parquet"))
    expected = Counter()
    for row in silver.collect():
        mask = lambda name: row[name] if row[name] is None else hmac.new(secret.encode(), f"{name}\0{row[name]}".encode(), "sha256").hexdigest()
        domain = row.email.rpartition("@")[2] if row.email and "@" in row.email else None
        expected[(row.customer_id, row.country, row.created_date, domain, mask("name"), mask("email"), mask("phone"))] += 1
    assert Counter(map(tuple, masked_customers(silver, secret).collect())) == expected


def test_masked_copy_is_written_without_the_secret(spark, odd, tmp_path):
    secret, table = "made-up secret", tmp_path / "masked"
    first = Counter(map(tuple, customers_masked_job(spark, odd, secret, str(table)).collect()))
    assert Counter(map(tuple, spark.read.parquet(str(table)).collect())) == first
    assert not any(secret.encode() in file.read_bytes() for file in table.iterdir())
    assert Counter(map(tuple, customers_masked_job(spark, odd, secret).collect())) == first
    others = {row.name_mask for row in customers_masked_job(spark, odd).collect()} - {None}
    assert others and not others & {row[4] for row in first}


def by_hand(values):
    part = r"[^@ \t\n\x0b\x0c\r]+"
    texts = [value for value in values if value is not None]
    phones = [v for v in texts if re.fullmatch(r"[0-9 +().-]*", v) and 10 <= len(re.sub("[^0-9]", "", v)) <= 15 and re.search(r"[+(-]", v)]
    return len(texts), sum(bool(re.search(rf"{part}@{part}\.{part}", v)) for v in texts), len(phones)


def test_scan_equals_a_look_at_every_value(spark, odd):
    found = {(row.dataset_name, row.column_name): tuple(row)[2:] for row in pii_column_scan_job(spark, odd).collect()}
    expected = {}
    for name in SCANNED_TABLES:
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        texts = [field.name for field in table.schema.fields if isinstance(field.dataType, T.StringType)]
        rows = table.select(*texts).collect()
        for i, column in enumerate(texts):
            values, emails, phones = by_hand([row[i] for row in rows])
            expected[name, column] = (values, emails, phones, emails + phones > 0)
    assert found == expected


def test_tag_leaves_the_rest_of_the_record(spark, odd, tmp_path):
    log, fields = str(tmp_path / "log"), ["name", "owner", "tags", "record_count"]
    rows = [("raw_customers", "Customers", "made-up owner", ["daily"], 7), ("raw_sales", "Sales", "made-up owner", ["daily"], 8)]
    known = spark.createDataFrame(rows, "dataset_id string, name string, owner string, tags array<string>, record_count long")
    append_changes(register_change(known, fields, DEFAULT_RUN_TIME), log)
    for _ in range(2):
        pii_column_scan_job(spark, odd, catalog_log=log)
    records = {row.dataset_id: row for row in replay_catalog(spark.read.parquet(log)).collect()}
    customers = records["raw_customers"]
    assert (customers["name"], customers.owner, customers.tags, customers.record_count) == ("Customers", "made-up owner", ["daily", "pii"], 7)
    assert records["raw_sales"].tags == ["daily"]
