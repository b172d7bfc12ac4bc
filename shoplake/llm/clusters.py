"""Group embedding vectors around centroids, in whole numbers.

Components are scaled and rounded down to integers, so sums and distances are
exact and every run gives the same clusters, however the rows are distributed.
Each round is one pass of built-in expressions: the centroids are literals in
the plan, the nearest one is the smallest of an array of structs, and the new
ones are column sums per cluster.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id, at``: the vectors as arrays of integers.

    Left out are vectors of another length, NULL ones and those with a NULL or
    non-finite component.  Components are limited to the range in which a
    distance fits 64 bits (plus or minus 131,072 for 64 dimensions).
    """
    most = math.isqrt(2**62 // dimensions) // 2

    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is larger than infinity

    def whole(x: Column) -> Column:
        return F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(x.cast("double") * scale)))

    return (vectors.where(F.size("embedding") == dimensions).where(F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", whole).alias("at")))


def nearest(at: Column, centroids: list[list[int]]) -> Column:
    """``distance`` (squared) and number of the nearest centroid as
    ``cluster``; of equally near ones the first."""
    def distance(centroid: list[int]) -> Column:
        there = F.array(*[F.lit(c) for c in centroid]).cast("array<bigint>")
        squares = F.zip_with(at, there, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)
    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids)]))


def fit(whole: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> list[list[int]]:
    """Centroids of ``whole (vec_id, at)``; fewer than ``clusters`` if there
    are fewer vectors.

    They start as the vectors whose ids have the smallest hashes.  Each round
    moves a centroid to the mean of its vectors, rounded down; one without
    vectors stays.  Only one row per cluster reaches the driver.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [r.at for r in whole.orderBy(order.asc_nulls_last(), "at").limit(clusters).collect()]
    for _ in range(rounds if centroids else 0):
        sums = [F.sum(F.col("at")[i]).alias(str(i)) for i in range(len(centroids[0]))]
        placed = whole.select("at", nearest(F.col("at"), centroids)["cluster"].alias("cluster"))
        for cluster, count, *totals in placed.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
            centroids[cluster] = [total // count for total in totals]
    return centroids


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
              scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """Every usable row of ``vectors (vec_id, embedding)`` with its cluster.

    Returns ``vec_id, cluster, distance`` (squared, in scaled units),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all; NULL beyond 64 bits) and ``centroid_sha256``, a digest of the
    centroid's components joined by commas.  Unusable vectors are left out (see
    ``whole_vectors``), repeated rows are each placed, other columns ignored;
    without usable vectors the result is empty.
    """
    whole = stage(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    centroids = fit(whole, clusters, rounds, seed) or [[0] * dimensions]
    placed = stage(whole.select("vec_id", nearest(F.col("at"), centroids).alias("best"))
                   .select("vec_id", "best.cluster", "best.distance"), "clusters")
    digests = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids])
    inertia = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.try_sum("distance")).first()[0]
    return (placed.join(F.broadcast(inertia), "cluster")  # one row per cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
                    F.element_at(digests, F.col("cluster") + 1).alias("centroid_sha256")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters."""
    return clustered(load(spark, data_dir, "embeddings"))
