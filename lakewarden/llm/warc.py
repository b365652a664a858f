"""WARC archives of web pages, written by many tasks and read in byte ranges.

Every record is a gzip member of its own, so reading can begin anywhere: a
task looks for the first bytes of a member in its range, takes a place for one
only if it decodes to a WARC header, and reads all records that begin in its
range, the last one beyond the range's end. No index is needed, and one large
archive is read by many tasks.

Pages with equal payloads are stored once; the others revisit that record.
"""

from __future__ import annotations

import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.staging import staged
from lakewarden.session import new_run_dir, read_table

MAGIC = b"\x1f\x8b\x08"  # a gzip member begins so
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 14
BATCH_BYTES = 8 << 20
COMMON = 1000  # a payload is common if more than this part of all repeats have it, so fewer than this many are
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, length bigint, records bigint"
RECORDS = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
RECORDS_DDL = (
    "path string, offset bigint, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark writes it, and the path inside."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return LocalFileSystem(), "/" + (rest if colon else path).lstrip("/")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def member(fields: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record as a gzip member; fields without a value are left out."""
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    head = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def with_first_page(pages: DataFrame) -> DataFrame:
    """Add ``digest`` (SHA-1 of html, in hex) and ``refers_to``: the smallest page_id with this html, unless it is the row's own."""
    rows = pages.withColumn("digest", F.sha1("html"))
    repeats = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    repeats = staged(repeats, "repeated-payloads")
    total = repeats.agg(F.sum("n")).first()[0] or 0
    common = repeats.filter(F.col("n") * COMMON > total).select("digest", F.col("first").alias("common"), F.lit(True).alias("is_common"))
    # Rows of a common payload know their page already and are dealt one by one, so that no task gets them all.
    key = F.when(F.col("is_common"), F.concat_ws(" ", "digest", "page_id")).otherwise(F.col("digest"))
    known = rows.join(F.broadcast(common), "digest", "left").withColumn("key", key)
    found = known.join(repeats.select(F.col("digest").alias("key"), "first"), "key", "left")
    first = F.coalesce("common", "first", "page_id")
    return found.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(first), first)).drop("key", "common", "is_common", "first")


def write_warc(pages: DataFrame, path: str) -> DataFrame:
    """Write a record for every page (page_id, url, html) to archives in the folder ``path``.

    Returns the table of archives: path, length, records. It names the files of
    tasks that succeeded; a lost task may leave others behind.

    Of pages with equal html the one with the smallest page_id is a response
    with the payload, and the others revisit it. A NULL html is an empty one. A
    NULL page_id comes after all others; rows that repeat the smallest page_id
    are all responses. Other columns are ignored.
    """
    file_system(path)[0].create_dir(file_system(path)[1], recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, records, file = f"{path}/{TaskContext.get().partitionId():05d}-{uuid4().hex}.warc.gz", 0, None
        files, inner = file_system(name)
        for batch in batches:
            file = file or files.open_output_stream(inner, compression=None)
            for page_id, url, digest, size, refers_to, payload in zip(*(column.to_pylist() for column in batch.columns)):
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
                fields = {
                    "WARC-Type": "response" if refers_to is None else "revisit",
                    "WARC-Record-ID": record_id(page_id),
                    "WARC-Date": date,
                    "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
                    "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
                    "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
                    "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
                    "Content-Type": "application/http; msgtype=response",
                }
                file.write(member(fields, http + payload.encode()))
                records += 1
        if file:
            length = file.tell()
            file.close()
            yield pa.RecordBatch.from_pylist([{"path": name, "length": length, "records": records}])

    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    payload = F.when(F.col("refers_to").isNull(), F.col("html")).otherwise("")
    records = with_first_page(rows).select("page_id", "url", "digest", F.octet_length("html"), "refers_to", payload)
    return staged(records.mapInArrow(write, ARCHIVES), "archives")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def archives(spark: SparkSession, path: str) -> DataFrame:
    """All gzipped WARC files in a folder: path, length."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true")
    return files.load(path).select("path", "length")


def members(file: io.BufferedReader, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every WARC record whose gzip member begins in ``[start, stop)``."""
    at = start
    while at < stop:
        file.seek(at)
        block = file.read(READ_BYTES)
        if not block.startswith(MAGIC):
            ahead = block.find(MAGIC, 1)
            if len(block) < len(MAGIC):
                return
            # The last two bytes may begin a member.
            at += ahead if ahead > 0 else len(block) - len(MAGIC) + 1
            continue
        unpack, parts, size = zlib.decompressobj(wbits=31), [], 0
        try:
            while block and not unpack.eof:
                parts.append(unpack.decompress(block))
                size += len(parts[-1])
                if size >= 5 and len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                    break
                block = b"" if unpack.eof else file.read(READ_BYTES)
        except zlib.error:
            if parts and parts[0].startswith(b"WARC/"):
                raise
        content = b"".join(parts)
        if not content.startswith(b"WARC/"):
            at += 1  # these bytes only look like the beginning of a member
            continue
        if not unpack.eof:
            raise EOFError(f"the record at byte {at} is cut off")
        yield at, content
        at = file.tell() - len(unpack.unused_data)


def parse(content: bytes) -> dict:
    """What a record says: its columns in ``RECORDS`` but for path and offset."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", head.decode(errors="replace"), re.MULTILINE))
    fields = {name.lower(): value for name, value in fields.items()}
    payload, size = block[: int(fields["content-length"])], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = re.search(rb"^content-length:\s*(\d+)", http, re.MULTILINE | re.IGNORECASE)
    revisits = fields["warc-type"] == "revisit"
    return {
        "record_type": fields["warc-type"], "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None if revisits else b32encode(sha1(payload).digest()).decode(),
        "payload_bytes": (int(size[1]) if size else None) if revisits else len(payload),
        "payload": None if revisits else payload,
    }


def read_warc(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of gzipped WARC files (path, length), in ranges of ``range_bytes``.

    Returns path, offset, record_type, record_id, refers_to, target_uri,
    payload_digest (bare SHA-1 in base32), payload_bytes and payload. Revisits
    have no payload; its digest and size are those that the record states.
    Archives must hold one record in each gzip member. A damaged record is an
    error. No files give no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                system, inner = file_system(path)
                rows, held = [], 0
                with io.BufferedReader(system.open_input_file(inner), 1 << 20) as file:
                    for offset, content in members(file, start, start + range_bytes):
                        rows.append({"path": path, "offset": offset, **parse(content)})
                        held += len(content)
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    ranges = files.filter("length > 0").select("path", F.expr(f"explode(sequence(0, length - 1, {range_bytes}))").alias("start"))
    # Every range can have a task of its own.
    return ranges.repartition(max(ranges.count(), 1)).mapInArrow(read, RECORDS_DDL)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the archives back: size, digest and kind of every page's record."""
    records = read_warc(write_warc(read_table(spark, root, "pages"), new_run_dir(spark, "warc")))
    page = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).try_cast("long").alias(name)
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
