"""Column functions: number parsing, money, trimming, fingerprints, series keys and UTC buckets."""

import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from lakewarden.functions import (
    fingerprint,
    parse_whole_number,
    series_key,
    timestamp_literal,
    to_money,
    trim_spaces,
    utc_day,
    utc_hour_start,
)


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_parse_whole_number(spark):
    values = [" 12 ", "2.7", "1,000", "-3", "+7", "007", "\t5\n", "three", "", None, "1e3", "5.", "99999999999", "1 "]
    df = one_column(spark, values, "string").select("v", parse_whole_number("v", "int").alias("n"))
    got = {r.v: r.n for r in df.collect()}
    assert got == {
        " 12 ": 12, "2.7": 2, "1,000": None, "-3": -3, "+7": 7, "007": 7, "\t5\n": 5, "three": None, "": None,
        None: None, "1e3": None, "5.": None, "99999999999": None, "1 ": None,
    }
    big = one_column(spark, ["99999999999"], "string").select(parse_whole_number("v", "bigint").alias("n")).first().n
    assert big == 99999999999


def test_money_rounds_half_up_and_nulls_what_does_not_fit(spark):
    df = one_column(spark, [1.005, 2.675, -0.005, 0.004, float("nan"), 1e9, 12.3], "double")
    got = [r.m for r in df.select(to_money("v").alias("m")).collect()]
    assert [None if x is None else float(x) for x in got] == [1.01, 2.68, -0.01, 0.0, None, None, 12.3]


def test_trim_spaces_keeps_tabs_and_no_break_spaces(spark):
    df = one_column(spark, ["  a  ", "\ta ", "a  "], "string")
    assert [r.t for r in df.select(trim_spaces("v").alias("t")).collect()] == ["a", "\ta", "a "]


def test_fingerprint_skips_nulls_unless_null_safe(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    plain = [r.h for r in df.select(fingerprint("x", "y", "z").alias("h")).collect()]
    safe = [r.h for r in df.select(fingerprint("x", "y", "z", null_safe=True).alias("h")).collect()]
    assert plain[0] == plain[1]
    assert safe[0] != safe[1]
    assert plain[0] == hashlib.md5(b"a|b").hexdigest()


def test_series_key_is_order_free_and_escaped(spark):
    df = spark.createDataFrame(
        [
            ("m", {"b": "2", "a": "1"}),
            ("m", {"a": "1", "b": "2"}),
            ("m", None),
            ("m", {}),
            ("m", {"k": 'say "hi" \\ there'}),
        ],
        "name string, labels map<string,string>",
    )
    got = [r.k for r in df.select(series_key("name", "labels").alias("k")).collect()]
    assert got[0] == got[1] == 'm{a="1",b="2"}'
    assert got[2] == got[3] == "m"
    assert got[4] == 'm{k="say \\"hi\\" \\\\ there"}'


def test_utc_buckets_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.range(1).select(timestamp_literal("2026-02-10T23:30:00Z").alias("ts"))
        row = df.select(utc_day("ts").alias("d"), F.unix_micros(utc_hour_start("ts")).alias("h")).first()
        assert row.d.isoformat() == "2026-02-10"
        assert row.h == int(datetime.fromisoformat("2026-02-10T23:00:00+00:00").timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
