"""Clusters of vectors, against a plain loop over all vectors and centroids."""

import random
from hashlib import sha256
from math import floor

import numpy as np
import pytest

from lakewarden.llm import clustering
from lakewarden.llm.clustering import cluster_vectors, dictionary

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"
SIZE = 5


def usable(row):
    return row[1] is not None and len(row[1]) == SIZE and all(x is not None and abs(x) < 1e4 for x in row[1])


def brute_force(rows, count, rounds):
    """Cluster, distance and centroids by definition, in Python's integers."""
    vectors = [(i, tuple(floor(1024 * float(np.float32(x))) for x in v)) for i, v in filter(usable, rows)]
    rank = lambda vector: (vector[0] is None, sha256(f"3:{vector[0]}".encode()).hexdigest(), vector[1])
    centroids = [v for _, v in sorted(vectors, key=rank)[:count]]
    away = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda i: (away(v, centroids[i]), i))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in vectors:
            members[nearest(v)].append(v)
        centroids = [tuple(sum(x) // len(x) for x in zip(*held)) if held else c for held, c in zip(members, centroids)]
    return sorted(((i, nearest(v), away(v, centroids[nearest(v)])) for i, v in vectors), key=str), centroids


@pytest.fixture
def rows():
    """Made up: few distinct values, so that vectors repeat and distances tie, and vectors that can't take part."""
    rng = random.Random(4)
    some = [(i, [rng.choice([-1.5, -0.001, 0.0, 0.25, 7.1]) for _ in range(SIZE)]) for i in range(300)]
    odd = [None, [], [1.0] * (SIZE + 1), [None] + [1.0] * (SIZE - 1), [float("nan")] * SIZE, [float("inf")] * SIZE, [3e38] * SIZE]
    return some + some[:40] + [(None, [0.5] * SIZE)] + [(1000 + i, vector) for i, vector in enumerate(odd)]


@pytest.mark.parametrize("count, width, chunk", [(4, 2, 1 << 15), (4, 1, 50), (7, 3, 7), (400, 2, 100)])
def test_clusters_equal_brute_force(spark, rows, monkeypatch, count, width, chunk):
    monkeypatch.setattr(clustering, "CHUNK", chunk)
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA).repartition(3)
    vectors, centroids = cluster_vectors(table, count, rounds=3, seed="3", size=SIZE, width=width)
    expected, final = brute_force(rows, count, 3)
    assert sorted(map(tuple, vectors.collect()), key=str) == expected
    found = sorted(centroids.collect())
    assert [tuple(row.centroid) for row in found] == final
    for row in found:
        mine = [distance for _, cluster, distance in expected if cluster == row.cluster]
        assert (row.members, row.inertia) == (len(mine), sum(mine))


def test_no_vectors(spark):
    vectors, centroids = cluster_vectors(spark.createDataFrame([(1, None, "x", 0)], SCHEMA), 4, rounds=3, seed="3", size=SIZE)
    assert vectors.count() == centroids.count() == 0


def test_dictionary_loses_nothing():
    block = np.random.default_rng(0).integers(-3, 3, (500, 3), dtype="int32")
    entries, codes = dictionary(block)
    assert (entries[codes] == block).all() and len(entries) == len(set(map(tuple, block.tolist())))
