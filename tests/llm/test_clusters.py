"""Clusters of vectors against a plain version in Python's own integers."""

import hashlib
import math
import random

from shoplake.llm import clusters
from shoplake.sources.tables import load

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, distance string"


def plain(rows, k=8, rounds=10, dims=64):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def place(v):
        return min((sum((x - c) ** 2 for x, c in zip(v, at, strict=True)), j) for j, at in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[place(v)[1]].append(v)
        centroids = [[sum(column) // len(m) for column in zip(*m, strict=True)] if m else c
                     for m, c in zip(members, centroids, strict=True)]
    found = [(i, *place(v)) for i, v in kept]
    inertia = [sum(d for _, d, j in found if j == cluster) for cluster in range(len(centroids))]
    return sorted((i, j, d, inertia[j], sum(inertia), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
                  for i, d, j in found)


def test_all_embeddings_match_plain_version(spark, data_root):
    for sf in ("sf0.001", "odd"):
        rows = [(r.vec_id, r.embedding) for r in load(spark, f"{data_root}/{sf}", "embeddings").collect()]
        assert sorted(map(tuple, clusters.embedding_clusters(spark, f"{data_root}/{sf}").collect())) == plain(rows)


def test_odd_vectors_ties_and_copies(spark):
    rng = random.Random(5)
    grid = [[float(rng.choice([-1.5, 0.25, 2.0])) for _ in range(3)] for _ in range(40)]
    rows = [(i, v) for i, v in enumerate(grid)] + [(3, grid[3])] * 2 + [
        (90, None), (91, []), (92, [1.0, 2.0]), (93, [1.0, None, 2.0]), (94, [math.nan, 0.0, 0.0]),
        (95, [math.inf, 0.0, 0.0]), (96, [0.0, 0.0, -math.inf]), (97, [1.0, 2.0, 3.0, 4.0])]
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    assert sorted(map(tuple, clusters.clustered(df, clusters=4, rounds=3, dimensions=3).collect())) == plain(
        rows, 4, 3, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    few = [(1, [0.5, 0.5]), (2, [0.5, 0.5])]
    df = spark.createDataFrame([(i, v, None, None) for i, v in few], SCHEMA)
    assert sorted(map(tuple, clusters.clustered(df, dimensions=2).collect())) == plain(few, dims=2)
    assert clusters.clustered(df.where("false"), dimensions=2).collect() == []


def test_huge_components_are_limited(spark):
    df = spark.createDataFrame([(1, [3e38, 0.0], None, None), (2, [-3e38, 0.0], None, None)], SCHEMA)
    found = {r.vec_id: r for r in clusters.clustered(df, clusters=1, rounds=1, dimensions=2).collect()}
    assert found[1].distance > 2**58 and found[2].distance > 2**58
