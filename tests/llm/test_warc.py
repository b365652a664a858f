"""WARC archives: exact round trips, whatever the byte ranges, and against Python's gzip module."""

import gzip
import io
import random
from base64 import b32encode
from hashlib import sha1

import pytest

from lakewarden.llm.warc import MAGIC, archives, archived_pages, member, members, parse, read_warc, write_warc

# Made up: repeated, empty and long payloads, header-like text, and addresses that would break a header.
ROWS = [
    (5, "http://a.example/x", "<p>same</p>"), (3, "http://a.example/y", "<p>same</p>"), (9, None, "<p>same</p>"), (7, "u", None),
    (-2, "http://b.example/\r\nWARC-Type: metadata", ""), (8, "é b", "WARC/1.1\r\n\r\nétrange 🙂\r\n\r\n"), (11, "x", "long " * 200_000),
    (None, "x", "<p>same</p>"), (None, "x", "no id"), (12, "x", "".join(map(chr, random.Random(2).choices(range(32, 50_000), k=90_000)))),
]


@pytest.fixture
def pages(spark):
    def build(rows):
        return spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, digest string, first int").repartition(2)

    return build


def expected(rows):
    """Page, size, digest, kind and response of each row, by definition."""
    for page_id, _, html in rows:
        ids = [i for i, _, other in rows if (other or "") == (html or "") and i is not None]
        first, data = min(ids, default=None), (html or "").encode()
        kind = ("response", None) if page_id == first else ("revisit", first)
        yield page_id, len(data), b32encode(sha1(data).digest()).decode(), *kind


@pytest.mark.parametrize("range_bytes", [16 << 20, 20_000, 997])
def test_round_trip(spark, pages, tmp_path, range_bytes):
    written = write_warc(pages(ROWS), str(tmp_path / "warc"))
    records = read_warc(written, range_bytes).collect()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    found = [(r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records]
    wanted = [(name(i), size, digest, kind, None if kind == "response" else name(first)) for i, size, digest, kind, first in expected(ROWS)]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert {bytes(r.payload).decode() for r in records if r.payload is not None} == {html or "" for _, _, html in ROWS}
    assert sum(row.records for row in written.collect()) == len(ROWS)
    assert sorted(tuple(row) for row in archives(spark, str(tmp_path / "warc")).selectExpr("length").collect()) == sorted(
        (row.length,) for row in written.collect()
    )


def test_files_are_plain_gzip(pages, tmp_path):
    files = [row.path for row in write_warc(pages(ROWS), str(tmp_path / "warc")).collect()]
    texts = [gzip.open(path).read() for path in files]
    assert sum(text.count(b"WARC/1.1\r\nWARC-Type: ") for text in texts) == len(ROWS)


def test_bytes_that_look_like_a_member_are_no_record():
    # Made up: payloads that hold the first bytes of gzip members, and noise between records.
    rng = random.Random(0)
    parts = [member({"WARC-Type": "resource", "WARC-Record-ID": f"<{i}>"}, rng.randbytes(300) + MAGIC + rng.randbytes(300)) for i in range(40)]
    parts[10] += MAGIC + b"\x00noise" + MAGIC
    parts[20] += gzip.compress(b"no record")
    data = b"".join(parts)
    for width in (1, 13, 500, 10**6):
        found = [parse(content)["record_id"] for at in range(0, len(data), width) for _, content in members(io.BufferedReader(io.BytesIO(data)), at, at + width)]
        assert found == [f"<{i}>" for i in range(40)]


def test_cut_off_record_is_an_error():
    data = member({"WARC-Type": "resource"}, b"x" * 10)
    with pytest.raises(EOFError):
        list(members(io.BufferedReader(io.BytesIO(data[:-3])), 0, 10))


def test_no_pages(pages, tmp_path):
    assert read_warc(write_warc(pages([]), str(tmp_path / "warc"))).count() == 0


def test_pages_of_odd_tables(spark, odd):
    rows = [tuple(row) for row in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, archived_pages(spark, odd).collect()), key=str) == sorted(expected(rows), key=str)
