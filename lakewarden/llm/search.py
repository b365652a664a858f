"""Exact top-k search by inner product.

Queries and candidates are cut into tiles. A task multiplies the queries it
holds with one tile of candidates after another, keeps the best k of every
product and merges them into its lists; the lists of all tasks are then merged
in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.session import read_table

SCALE = 256
QUERY_TILE = 1 << 14  # queries that a task holds
SHARD = 1 << 16  # candidates that a task sees, about
LEAST_SHARDS = 64
PRODUCT = 1 << 22  # scores that are in memory at a time
FAN_IN = 8  # lists that a step of the tree merges
HIGHEST = np.iinfo(np.int64).max
NONE = np.iinfo(np.int64).min  # score of a pair that doesn't count
LISTS = "query_id bigint, query_key bigint, list int, vec_id bigint, score bigint"


def usable(vector: str) -> Column:
    """Whether a vector has no NULL, NaN or infinite component and isn't NULL itself."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(good, F.lit(False))


def scores_of(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; Python integers where floats could round."""
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if bound < 1 << 24:
        return (queries.astype(np.float32) @ candidates.astype(np.float32).T).astype(np.int64)
    if bound < 1 << 53:
        return (queries @ candidates.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.frompyfunc(lambda x: max(-HIGHEST, min(HIGHEST, x)), 1, 1)(whole(queries) @ whole(candidates).T).astype(np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their ids, ties to the leftmost; ``ids`` name the columns."""
    if scores.shape[1] <= k:
        return scores, np.broadcast_to(ids, scores.shape)
    limit = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
    above, equal = scores > limit, scores == limit
    room = k - above.sum(axis=1, dtype=np.int32)[:, None]
    columns = np.nonzero(above | equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= room))[1].reshape(-1, k)
    return np.take_along_axis(scores, columns, axis=1), ids[columns]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: float = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id and vector. Components count as ``floor(scale * x)``, so
    scores are whole numbers; those beyond the range of a long stay at its end.
    A query is compared with all rows of its length but those with its own id.
    Ties go to the smaller vec_id, and a query with fewer than ``k`` partners
    gets them all. Rows with a NULL id or an unusable vector take no part; a
    repeated query is answered once, a repeated candidate is found repeatedly.
    Returns query_id, rank, vec_id, score.
    """

    def clean(table: DataFrame) -> DataFrame:
        rows = table.filter(F.col("vec_id").isNotNull() & usable("vector"))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))

    vectors, queries = clean(vectors), clean(queries).distinct()
    tiles = max(1, -(-queries.count() // QUERY_TILE))
    shards = max(LEAST_SHARDS, -(-vectors.count() // SHARD))
    length, key = F.size("vector").alias("length"), F.xxhash64("vector").alias("key")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # The key keeps the copies of a frequent vector and of a frequent id apart.
    hashed = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    asked = queries.select(hashed(tiles).alias("tile"), every(shards).alias("shard"), length, F.lit(0).alias("kind"), "vec_id", key, "vector")
    given = vectors.select(every(tiles).alias("tile"), hashed(shards).alias("shard"), length, F.lit(1).alias("kind"), "vec_id", key, "vector")
    dealt = asked.union(given).repartition("tile", "shard").sortWithinPartitions("tile", "shard", "length", "kind", "vec_id")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, tile, ids, keys, best = None, [], [], [], None

        def lists() -> pd.DataFrame:
            scores, found = best
            width = scores.shape[1]
            out = pd.DataFrame({"query_id": np.repeat(ids, width), "query_key": np.repeat(keys, width), "list": place[1],
                                "vec_id": found.ravel(), "score": scores.ravel()})
            return out[out["score"] != NONE]

        for frame in frames:
            for here, rows in frame.groupby(["tile", "shard", "length"], sort=True):
                if here != place:
                    if best:
                        yield lists()
                    place, tile, ids, keys, best = here, np.zeros((0, here[2])), np.zeros(0, int), np.zeros(0, int), None
                matrix = np.floor(np.stack(rows["vector"].to_numpy()).reshape(len(rows), here[2]) * scale)
                cut = int((rows["kind"] == 0).sum())
                row_ids = rows["vec_id"].to_numpy()
                # Queries come first, then the candidates by id.
                tile, ids = np.concatenate([tile, matrix[:cut]]), np.concatenate([ids, row_ids[:cut]])
                keys = np.concatenate([keys, rows["key"].to_numpy()[:cut]])
                candidates, others = matrix[cut:], row_ids[cut:]
                if not len(candidates) or not len(tile):
                    continue
                own = np.flatnonzero(np.isin(others, ids))
                parts, step = [], max(1, PRODUCT // len(candidates))
                for i in range(0, len(tile), step):
                    scores = scores_of(tile[i : i + step], candidates)
                    query, column = np.nonzero(ids[i : i + step, None] == others[own])
                    scores[query, own[column]] = NONE
                    parts.append(best_of(scores, others, k))
                new = [np.concatenate(column) for column in zip(*parts)]
                if best:
                    new = [np.concatenate(pair, axis=1) for pair in zip(best, new)]
                order = np.lexsort((new[1], ~new[0]), axis=-1)[:, :k]
                best = [np.take_along_axis(column, order, axis=1) for column in new]
        if best:
            yield lists()

    # Ascending in (not score, vec_id) is descending in score, without overflow.
    one = F.array(F.struct(F.bitwise_not("score").alias("below"), "vec_id"))
    lists = dealt.mapInPandas(search, LISTS).select("query_id", "query_key", "list", one.alias("best"))
    while True:
        lists = lists.groupBy("query_id", "query_key", F.floor(F.col("list") / FAN_IN).alias("list")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
        shards = -(-shards // FAN_IN)
        if shards == 1:
            break
    ranked = lists.select("query_id", F.posexplode("best").alias("place", "found"))
    return ranked.select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "found.vec_id", F.bitwise_not("found.below").alias("score")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches among all embeddings for every fiftieth of them."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
