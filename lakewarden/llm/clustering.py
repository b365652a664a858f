"""K-means over integer vectors, exact to the last unit.

Vectors are cut into blocks of neighbouring components. Within a chunk of
vectors, each block keeps its distinct subvectors once, in a dictionary, and a
code for each vector; nothing is lost. A round works out the distances from
every dictionary entry to the centroids once and adds them up by code. Copies
and repeated values thus cost a lookup, and sums over clusters are counts of
codes times entries.

All numbers are integers, so neither the order of rows nor the cut into chunks
changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.staging import staged
from lakewarden.session import read_table

CHUNK = 1 << 15  # vectors that share dictionaries; at most 2**16, so that codes fit
WIDTH = 2  # components in a block
LARGEST = 1 << 27  # scaled components must stay below, or squared distances might not fit into 64 bits
CODED = "vec_ids array<bigint>, codes binary, sizes array<int>, entries binary"
ASSIGNED = "vec_id bigint, cluster int, distance bigint"


class Clusters(NamedTuple):
    """``vectors``: vec_id, cluster, distance (squared). ``centroids``: cluster, centroid, members, inertia."""

    vectors: DataFrame
    centroids: DataFrame


def dictionary(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of a block and, for each row, the place of its like."""
    codes = np.zeros(len(block), "int64")
    for column in block.T:
        values, places = np.unique(column, return_inverse=True)
        _, first, codes = np.unique(codes * len(values) + places, return_index=True, return_inverse=True)
    return block[first], codes


class Coded:
    """A chunk of vectors as dictionaries and codes, as :func:`encode_vectors` stores it."""

    def __init__(self, row: dict, size: int, width: int):
        self.vec_ids = row["vec_ids"]
        self.codes = np.frombuffer(row["codes"], "<u2").reshape(-1, len(self.vec_ids))
        flat, at = np.frombuffer(row["entries"], "<i4").astype("int64"), 0
        self.columns, self.entries = [slice(i, min(i + width, size)) for i in range(0, size, width)], []
        for columns, count in zip(self.columns, row["sizes"]):
            stop = at + count * (columns.stop - columns.start)
            self.entries.append(flat[at:stop].reshape(count, -1))
            at = stop

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of every vector, the first of equally near ones, and its squared distance."""
        distances = np.zeros((len(self.vec_ids), len(centroids)), "int64")
        for columns, entries, codes in zip(self.columns, self.entries, self.codes):
            partial = ((entries[:, None, :] - centroids[None, :, columns]) ** 2).sum(axis=2)
            distances += partial[codes]
        cluster = distances.argmin(axis=1)
        return cluster, distances[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, count: int) -> np.ndarray:
        """Componentwise sum of the vectors of each cluster."""
        found = []
        for entries, codes in zip(self.entries, self.codes):
            uses = np.bincount(cluster * len(entries) + codes, minlength=count * len(entries))
            found.append(uses.reshape(count, -1) @ entries)
        return np.concatenate(found, axis=1)


def encode_vectors(vectors: DataFrame, size: int, scale: int, width: int = WIDTH) -> DataFrame:
    """Chunks of dictionary-encoded vectors (vec_id, embedding), each component x as floor(scale * x)."""

    def coded(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        flat = np.concatenate([batch.column(1).flatten().to_numpy(zero_copy_only=False) for batch in held])
        values = np.floor(scale * flat.astype("float64")).astype("int32").reshape(-1, size)
        blocks = [dictionary(values[:, i : i + width]) for i in range(0, size, width)]
        row = {
            "vec_ids": [i for batch in held for i in batch.column(0).to_pylist()],
            "codes": b"".join(codes.astype("<u2").tobytes() for _, codes in blocks),
            "sizes": [len(entries) for entries, _ in blocks],
            "entries": b"".join(entries.astype("<i4").tobytes() for entries, _ in blocks),
        }
        types = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for begin in range(0, batch.num_rows, CHUNK):
                part = batch.slice(begin, CHUNK)
                if sum(other.num_rows for other in held) + part.num_rows > CHUNK:
                    yield coded(held)
                    held = []
                held.append(part)
        if held:
            yield coded(held)

    return vectors.select("vec_id", "embedding").mapInArrow(encode, CODED)


def cluster_vectors(vectors: DataFrame, count: int, rounds: int, seed: str, size: int, scale: int = 1024, width: int = WIDTH) -> Clusters:
    """Cluster ``vectors`` (vec_id, embedding) of ``size`` components into at most ``count`` clusters.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``, in that order; vectors without an id come last, and
    equal ids are ordered by their components. Each round assigns every vector
    to its nearest centroid and moves each centroid to the rounded-down mean of
    its vectors; one without vectors stays. After the last round, vectors are
    assigned once more. Rounds end early if no centroid moves.

    Embeddings that are NULL, have another length or hold a component that is
    NULL, not finite or not below ``LARGEST`` once scaled take no part. Repeated
    rows count as often as they occur. Other columns are ignored. Without any
    vectors both tables are empty.
    """
    spark = vectors.sparkSession
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST - 1)
    kept = vectors.select(F.col("vec_id").cast("long"), "embedding").filter((F.size("embedding") == size) & F.forall("embedding", usable))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = kept.orderBy(rank.asc_nulls_last(), "embedding").limit(count).collect()
    centroids = np.array([[int(np.floor(scale * float(x))) for x in row["embedding"]] for row in starts], "int64").reshape(-1, size)
    chunks = staged(encode_vectors(kept, size, scale, width), "vector-codes")

    def totals(centroids: np.ndarray) -> np.ndarray:
        """For each cluster, the sums of its vectors' components and their number."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    chunk = Coded(batch.slice(i, 1).to_pylist()[0], size, width)
                    cluster, _ = chunk.nearest(centroids)
                    members = np.bincount(cluster, minlength=len(centroids))
                    found = np.column_stack([chunk.sums(cluster, len(centroids)), members])
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], names=["place", "total"])

        rows = chunks.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect()
        found = np.zeros(len(centroids) * (size + 1), "int64")
        found[[row["place"] for row in rows]] = [row["total"] for row in rows]
        return found.reshape(-1, size + 1)

    for _ in range(rounds if len(centroids) else 0):
        found = totals(centroids)
        sums, members = found[:, :-1], found[:, -1:]
        moved = np.where(members > 0, sums // np.maximum(members, 1), centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = Coded(batch.slice(i, 1).to_pylist()[0], size, width)
                cluster, distance = chunk.nearest(centroids)
                columns = [pa.array(chunk.vec_ids, pa.int64()), pa.array(cluster.astype("int32")), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    assigned = staged(chunks.mapInArrow(assign, ASSIGNED), "clusters")
    # One row for each cluster.
    sizes = {
        row["cluster"]: row for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()
    }
    rows = [
        (i, centroid, sizes[i]["n"] if i in sizes else 0, sizes[i]["inertia"] if i in sizes else 0)
        for i, centroid in enumerate(centroids.tolist())
    ]
    return Clusters(assigned, spark.createDataFrame(rows, "cluster int, centroid array<bigint>, members bigint, inertia bigint"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Assign every embedding of 64 components to one of 8 clusters found in 10 rounds."""
    vectors, centroids = cluster_vectors(read_table(spark, root, "embeddings"), count=8, rounds=10, seed="3", size=64)
    inertia = centroids.agg(F.sum("inertia").alias("inertia"))
    about = centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    ).crossJoin(inertia)  # one row
    return vectors.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
