"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into parts of equal size with few edges between them.  A small
classifier learns which part a vector belongs to; it places every row of the table, and sends each query
to the several parts that it finds most probable, where all candidates are compared exactly.  Parts that
are still large get a sample, a graph and a classifier of their own, so parts do not grow with the table.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import saved
from tidewater.tables import read_table

# Different vectors that one graph and classifier are fitted on, chosen by their hash.
SAMPLE = 16_000
# Rows that a part should have, and parts that one classifier tells apart.
PART_ROWS, MAX_PARTS = 3_000, 128
# Times that parts are split again; what is still large then is compared whole, in blocks.
LEVELS = 5
GRAPH_NEIGHBOURS = 10
# Share of the sample's true neighbours that the probed parts must hold.
TARGET_RECALL = 0.97
# Candidates and queries that one task compares.
BLOCK = 20_000


def graph(vectors: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """Numbers of the k vectors with the largest inner product with each vector."""
    found, vectors = [], vectors.astype(np.float32)
    for start in range(0, len(vectors), 128):
        near = vectors[start:start + 128] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k].copy())  # a view would hold the whole block
    return np.concatenate(found)


def partition(vectors: np.ndarray, edges: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Part of every vertex: halves along principal directions, then moves that keep more edges inside.

    No part grows beyond its equal share by more than a tenth.
    """
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        big = groups.pop(max(range(len(groups)), key=lambda i: len(groups[i])))
        centred = vectors[big] - vectors[big].mean(axis=0)
        order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
        groups += [big[order[:len(big) // 2]], big[order[len(big) // 2:]]]
    part = np.empty(len(vectors), np.int64)
    for i, group in enumerate(groups):
        part[group] = i
    room = int(1.1 * len(vectors) / parts) + 1
    for _ in range(rounds):
        inside = np.zeros((len(vectors), parts), np.int32)
        np.add.at(inside, (np.repeat(np.arange(len(vectors)), edges.shape[1]), part[edges].ravel()), 1)
        np.add.at(inside, (edges.ravel(), np.repeat(part, edges.shape[1])), 1)
        best, sizes = inside.argmax(axis=1), np.bincount(part, minlength=parts)
        gain = inside[np.arange(len(part)), best] - inside[np.arange(len(part)), part]
        moved = 0
        for v in np.argsort(-gain)[:np.count_nonzero(gain > 0)]:
            if sizes[best[v]] < room:
                sizes[part[v]] -= 1
                sizes[best[v]] += 1
                part[v] = best[v]
                moved += 1
        if moved < len(part) // 1000 + 1:
            break
    return part


class Router:
    """A network with one hidden layer that gives the probability of every part."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, parts: int, hidden: int = 128, epochs: int = 40) -> None:
        rng = np.random.default_rng(1)
        sizes = [(vectors.shape[1] + 1, hidden), (hidden + 1, parts)]
        self.layers = [rng.normal(0, 1 / np.sqrt(a), (a, b)) for a, b in sizes]
        means, squares, step = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes], 0
        self.scale = np.sqrt(vectors.shape[1]) / max(1e-12, np.sqrt((vectors ** 2).sum(axis=1)).mean())
        for _ in range(epochs):
            order = rng.permutation(len(vectors))
            for start in range(0, len(order), 512):
                rows = order[start:start + 512]
                x, h, p = self._run(vectors[rows])
                p[np.arange(len(rows)), part[rows]] -= 1
                back = (p @ self.layers[1][:-1].T) * (h[:, :-1] > 0)
                step += 1
                for i, slope in enumerate((x.T @ back / len(rows), h.T @ p / len(rows))):
                    means[i] = 0.9 * means[i] + 0.1 * slope
                    squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
                    self.layers[i] -= 0.003 * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)

    def _run(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.column_stack([vectors * self.scale, np.ones(len(vectors))])
        h = np.column_stack([np.maximum(x @ self.layers[0], 0), np.ones(len(vectors))])
        logs = h @ self.layers[1]
        p = np.exp(logs - logs.max(axis=1, keepdims=True))
        return x, h, p / p.sum(axis=1, keepdims=True)

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """All parts of every vector, the most probable first."""
        return np.argsort(-self._run(vectors)[2], axis=1, kind="stable")


def fit(vectors: np.ndarray, parts: int) -> tuple[Router | None, int]:
    """Router to so many parts, and the number of them that a query visits; none for few different vectors."""
    parts = min(parts, len(vectors) // 50)
    if parts < 2:
        return None, 1
    edges = graph(vectors)
    router = Router(vectors, partition(vectors, edges, parts), parts)
    order = router.parts(vectors)
    rank = np.argsort(order, axis=1)  # place of every part in a vector's order
    visited = np.sort(np.take_along_axis(rank, order[:, 0][edges], axis=1).ravel())
    return router, int(visited[int(TARGET_RECALL * (len(visited) - 1))]) + 1


def usable(table: DataFrame) -> DataFrame:
    """vec_id and vector as doubles, without vectors that are NULL, zero or hold NULL or non-finite components.

    Vectors of another length than most take no part either.
    """
    vector = F.col("embedding").cast("array<double>")
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False)))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return rows.where(F.size("vector") == (size[0]["size"] if size else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def routers(base: DataFrame) -> DataFrame:
    """(part, model, visits) for every part of ``base`` that is large enough to be split."""
    def run(sample: pa.Table) -> pa.Table:
        router, visits = fit(_matrix(sample["vector"]), sample["parts"][0].as_py())
        found = [{"part": sample["part"][0].as_py(), "model": pickle.dumps(router), "visits": visits}] if router else []
        return pa.Table.from_pylist(found, pa.schema([("part", pa.int64()), ("model", pa.binary()), ("visits", pa.int32())]))

    large = base.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 3 * PART_ROWS)
    parts = F.least(F.lit(MAX_PARTS), F.floor(F.col("rows") / PART_ROWS)).cast("int").alias("parts")
    chosen = F.pmod(F.xxhash64("vector"), F.lit(1 << 40)) < F.lit(float(SAMPLE << 40)) / F.col("rows")
    return base.join(large, "part").where(chosen).select("part", parts, "vector").distinct().groupBy("part").applyInArrow(run, "part long, model binary, visits int")


def route(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` (vec_id, vector, part) with every part that has a model replaced by its most probable ``visits`` parts."""
    numbers = MAX_PARTS + 1

    def run(some: pa.Table, model: pa.Table) -> pa.Table:
        if not some.num_rows or not model.num_rows:
            return some.select(["vec_id", "vector", "part"]).slice(0, 0)
        visits = model["visits"][0].as_py()
        parts = pickle.loads(model["model"][0].as_py()).parts(_matrix(some["vector"]))[:, :visits]
        each = some.take(pa.array(np.repeat(np.arange(len(parts)), parts.shape[1])))
        below = some["part"][0].as_py() * numbers + 1 + parts.ravel()
        return pa.table({"vec_id": each["vec_id"], "vector": each["vector"], "part": pa.array(below, pa.int64())})

    sizes = rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    models = models.join(sizes, "part")
    dealt = rows.join(models.select("part", "blocks"), "part").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    copies = models.select("part", "model", "visits", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    routed = dealt.groupBy("part", "block").cogroup(copies.groupBy("part", "block")).applyInArrow(run, "vec_id long, vector array<double>, part long")
    return rows.join(models, "part", "left_anti").select("vec_id", "vector", "part").unionByName(routed)


def search(table: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest rows of ``table`` to each row of ``queries``.

    Both hold (vec_id, vector) as :func:`usable` gives them.  The score is the inner product; ties go to
    the smaller vec_id, and a query's own vec_id is no candidate.  A query that stands in several equal rows
    is searched once, while each row of ``table`` is a candidate of its own.
    """
    whole = F.lit(0).cast("long").alias("part")
    base, asked = saved(table.select("vec_id", "vector", whole), "vectors"), saved(queries.distinct().select("vec_id", "vector", whole), "queries")
    for _ in range(LEVELS):
        models = saved(routers(base), "routers")
        if models.isEmpty():
            break
        base, asked = saved(route(base, models.withColumn("visits", F.lit(1))), "vectors"), saved(route(asked, models), "queries")
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    sizes = blocks(base, "of_base").join(blocks(asked, "of_asked"), "part")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.join(sizes, "part").select("vec_id", "vector", F.xxhash64("vector").alias("key"), "part", F.pmod(F.xxhash64("vec_id"), own).cast("int").alias(own),
                                              F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)))

    def compare(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found = ([], [], [], [])
        if candidates.num_rows and wanted.num_rows:
            ids, vectors = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"])
            for start in range(0, wanted.num_rows, 256):
                part = wanted.slice(start, 256)
                asks = _matrix(part["vector"])
                near = asks @ vectors.T
                for query, key, ask, row in zip(part["vec_id"].to_pylist(), part["key"].to_pylist(), asks, near, strict=True):
                    row[ids == query] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    # Products of a matrix round differently by position: near ties are settled by one exact sum each.
                    top = np.flatnonzero((row >= least - 1e-9 * max(1.0, abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
                    exact = (vectors[top] * ask).sum(axis=1)
                    best = np.lexsort((ids[top], -exact))[:k]
                    found[0].extend([query] * len(best))
                    found[1].extend(ids[top][best].tolist())
                    found[2].extend(exact[best].tolist())
                    found[3].extend([key] * len(best))
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64()), pa.array(found[3], pa.int64())],
                        names=["query_id", "vec_id", "score", "key"])

    keys = ["part", "of_base", "of_asked"]
    near = (dealt(base, "of_base", "of_asked").groupBy(*keys).cogroup(dealt(asked, "of_asked", "of_base").groupBy(*keys))
            .applyInArrow(compare, "query_id long, vec_id long, score double, key long"))
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    table = usable(read_table(spark, folder, "embeddings"))
    return search(table, table.where(F.col("vec_id") % 20 == 0))
