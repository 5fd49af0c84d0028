"""Centroid clustering in whole numbers, written with Spark's own functions only.

Distances are sums over integer arrays and centroids are integers too, so results are exact and don't
depend on the order in which partitions are added up.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.vectors import integer_vectors
from tidewater.session import saved
from tidewater.tables import read_table

CLUSTERS, ROUNDS, COMPONENTS = 16, 3, 64


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 1) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; of rows with one id, the smaller vector comes first."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [list(row.x) for row in vectors.orderBy(order, "x").limit(clusters).select("x").collect()]


def nearest(x: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid by squared distance; ties go to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        literal = F.expr(f"array({','.join(f'{c}L' for c in centroid)})")
        squares = F.zip_with(x, literal, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Centroids after one round: the floor of every component's mean.  A centroid without vectors stays.

    Each task adds up its own rows first, so only one row per cluster and task is shuffled.
    """
    sums = [F.sum(F.col("x")[i]).alias(f"sum{i}") for i in range(len(centroids[0]))]
    found = (vectors.select(nearest(F.col("x"), centroids)["cluster"].alias("cluster"), "x")
             .groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"), *sums).collect())
    means = {row.cluster: [total // row.rows for total in row[2:]] for row in found}
    return [means.get(i, c) for i, c in enumerate(centroids)]


def cluster(vectors: DataFrame, centroids: list[list[int]], rounds: int = ROUNDS) -> tuple[DataFrame, list[list[int]]]:
    """vec_id, cluster and squared distance of every row of (vec_id, x), and the final centroids.

    Without centroids, which means without vectors, no row comes back.  Repeated rows are counted and
    returned each on its own.
    """
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    near = vectors.select("vec_id", nearest(F.col("x"), centroids).alias("near"))
    return near.select("vec_id", "near.cluster", "near.distance"), centroids


def embedding_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), COMPONENTS)
    assigned, centroids = cluster(vectors, first_centroids(vectors, CLUSTERS))
    assigned = saved(assigned, "clusters")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), "cluster")  # one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
