"""Token ids on disk as compressed byte or bit planes, with an index of chunks.

Documents are sorted by id and cut into chunks of whole documents. The ids of
a chunk are cut into blocks of a fixed number of 32-bit ids; each block is
transposed, so that all lowest bytes (or bits) stand together, then all second
ones, and so on. Every plane of a block is compressed with zstandard on its
own: high planes are nearly constant and all but vanish, and any block can be
read without the others.

A store is a folder with two Parquet tables, so any file system that Spark
reaches can hold it and a write is committed as a whole:

* ``chunks``: shard, chunk, doc_ids, lengths, planes
* ``index``: shard, chunk, n_docs, n_tokens, first_token
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewarden.llm.text import encoder, slices
from lakewarden.session import new_run_dir, read_table

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19
REMEMBERED_TOKENS = 1_000_000  # about 100 MB in each worker, which holds little else here
CHUNKS = "shard int, chunk int, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"
DOCUMENTS = "shard int, chunk int, doc_id bigint, offset bigint, n_tokens bigint, ids binary"


def to_planes(ids: np.ndarray, bits: bool = False, block: int = BLOCK_IDS) -> list[bytes]:
    """Transpose blocks of 32-bit ids into 4 byte planes or 32 bit planes each and compress every plane; the last block may be shorter."""
    compress, planes = zstandard.ZstdCompressor(level=1).compress, []
    for begin in range(0, len(ids), block):
        cells = np.ascontiguousarray(ids[begin : begin + block], "<u4").view(np.uint8).reshape(-1, 4)
        if bits:
            cells = np.packbits(np.unpackbits(cells, axis=1, bitorder="little"), axis=0)
        planes += [compress(plane.tobytes()) for plane in cells.T]
    return planes


def block_ids(planes: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids of one block; the number of its planes tells their kind."""
    expand = zstandard.ZstdDecompressor().decompress
    cells = np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes], axis=1)
    if len(planes) == 32:
        cells = np.packbits(np.unpackbits(cells, axis=0, count=count), axis=1, bitorder="little")
    return np.ascontiguousarray(cells).view("<u4").ravel()


def from_planes(planes: list[bytes], count: int, block: int = BLOCK_IDS) -> np.ndarray:
    """All ``count`` ids of what :func:`to_planes` made."""
    blocks = -(-count // block)
    width = len(planes) // max(blocks, 1)
    found = [block_ids(planes[i * width : (i + 1) * width], min(block, count - i * block)) for i in range(blocks)]
    return np.concatenate(found) if found else np.zeros(0, "<u4")


def _passed(bounds: list[int], passes: Callable[[Column], Column]) -> Column:
    """How many of the sorted ``bounds`` pass a test that smaller ones pass first; looks at few of them."""
    width = math.isqrt(len(bounds)) + 1
    groups = F.lit([bounds[i : i + width] for i in range(0, len(bounds), width)])
    full = F.size(F.filter(groups, lambda group: passes(F.element_at(group, -1))))
    inside = F.size(F.filter(F.get(groups, full), passes))
    return F.when(full * width >= len(bounds), len(bounds)).otherwise(full * width + inside)


def in_id_order(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text) in ascending doc_id order over all partitions.

    The bounds come from the ids alone. ``repartitionByRange`` would read all
    texts an extra time to find them. Rows that share an id are dealt by length
    over all partitions that the id spans, should one id hold very many.
    """
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count)]
    bounds = rows.agg(F.percentile_approx("doc_id", shares, 100 * count)).first()[0] if shares else None
    part = F.lit(0)
    if bounds:
        first = _passed(bounds, lambda bound: bound < F.col("doc_id"))
        last = _passed(bounds, lambda bound: bound <= F.col("doc_id"))
        part = F.when(F.col("doc_id").isNull(), 0).otherwise(first + F.pmod(F.octet_length("text"), last - first + 1))
    return rows.repartitionById(count, part.cast("int")).sortWithinPartitions("doc_id", F.octet_length("text"))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    ``end_id`` closes each document. A NULL text is an empty one; a NULL doc_id
    comes first; repeated rows are stored as often as they occur. Other columns
    are not read. An empty table makes an empty store.
    """
    spark = docs.sparkSession
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, shard, chunk = encoder(tokenizer, REMEMBERED_TOKENS).encode, TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        parts: list[bytes] = []
        held = 0

        def filled() -> pa.RecordBatch:
            row = {
                "shard": shard, "chunk": chunk, "doc_ids": ids, "lengths": [len(part) // 4 for part in parts],
                "planes": to_planes(np.frombuffer(b"".join(parts), "<u4"), bits),
            }
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                for doc_id, data in zip(doc_ids[lo:hi], encode_texts(texts[lo:hi])):
                    ids.append(doc_id)
                    parts.append(data + end)
                    held += len(data) // 4 + 1
                    if held >= CHUNK_IDS:
                        yield filled()
                        ids, parts, held, chunk = [], [], 0, chunk + 1
        if ids:
            yield filled()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    in_id_order(rows).mapInArrow(encode, CHUNKS).write.parquet(f"{path}/chunks")

    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = chunks.select("shard", "chunk", F.size("doc_ids").alias("n_docs"), tokens.alias("n_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard, that is for each task that wrote.
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("_n")).select(
        "shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")
    )
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    index = sizes.withColumn("_local", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(shards, "shard")
    index.select("shard", "chunk", "n_docs", "n_tokens", (F.col("_base") + F.col("_local")).alias("first_token")).write.parquet(
        f"{path}/index"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit, little-endian)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(row["lengths"])
                data = from_planes(row["planes"], int(ends[-1]))
                starts, n = ends - row["lengths"], len(ends)
                # Documents are slices of one buffer.
                places = pa.py_buffer(np.append(0, 4 * ends).astype("<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * n, pa.int32()), pa.array([row["chunk"]] * n, pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["lengths"], pa.int64()),
                        pa.Array.from_buffers(pa.binary(), n, [None, places, pa.py_buffer(data)]),
                    ],
                    names=["shard", "chunk", "doc_id", "offset", "n_tokens", "ids"],
                )

    index = spark.read.parquet(f"{path}/index").select("shard", "chunk", "first_token")
    documents = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").mapInArrow(decode, DOCUMENTS)
    return documents.join(index, ["shard", "chunk"]).select(
        "doc_id", (F.col("first_token") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def token_store_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Store all documents as token ids, read the store back and return place, length and checksum of each."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_run_dir(spark, "token-store")
    write_tokens(read_table(spark, root, "documents"), path, tokenizer, end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
