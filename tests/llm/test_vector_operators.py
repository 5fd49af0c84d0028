"""Clustering and whitening of small invented vectors, against plain numpy and Python."""

import hashlib

import numpy as np
import pytest

from tidewater.llm import clustering, vectors, whitening

ODD = [(9000, None), (9001, [float("nan")] + [0.0] * 63), (9002, [None] + [0.0] * 63), (9003, [float("inf")] + [0.0] * 63),
       (9004, [1.0]), (9005, []), (9006, [1e30] + [0.0] * 63)]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(4)
    found = (rng.normal(size=(9, 64))[rng.integers(0, 9, 400)] / 8 + rng.normal(size=(400, 64)) / 30).astype(np.float32)
    found[7] = found[3]
    return found


def write(spark, tmp_path, rows):
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def test_clusters_match_plain_python(spark, points, tmp_path):
    folder = write(spark, tmp_path, [(i, p.tolist()) for i, p in enumerate(points)] + ODD + [(5, points[5].tolist())])
    x = np.floor(np.vstack([points, points[5:6]]).astype(float) * 64).astype(int)
    ids = [*range(400), 5]
    order = sorted(range(401), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:16]]
    for step in range(4):
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if step < 3:
            centroids = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else centroids[c] for c in range(16)])
    distance = distance.min(axis=1)
    want = sorted((ids[i], near[i], distance[i], distance[near == near[i]].sum(), distance.sum(),
                   hashlib.sha256(",".join(map(str, centroids[near[i]])).encode()).hexdigest()) for i in range(401))
    assert sorted(map(tuple, clustering.embedding_clusters_job(spark, folder).collect())) == want


def test_ties_and_empty_centroids(spark):
    rows = spark.createDataFrame([(1, [0, 0]), (2, [4, 0]), (3, [4, 1])], "vec_id long, x array<long>")
    found, centroids = clustering.cluster(rows, [[2, 0], [2, 0], [-50, 0]], 1)
    assert centroids == [[2, 0], [2, 0], [-50, 0]]  # (8 // 3, 1 // 3), none, none
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {1: (0, 4), 2: (0, 4), 3: (0, 5)}


def test_no_vectors(spark, tmp_path):
    folder = write(spark, tmp_path, ODD[:4])
    assert clustering.embedding_clusters_job(spark, folder).count() == 0
    assert whitening.whitened_embeddings_job(spark, folder).count() == 0


def test_cross_products_by_bit_planes():
    rng = np.random.default_rng(5)
    for low, high, rows in ((-3, 4, 1), (-40, 41, 200), (10**6, 10**6 + 3, 64), (-2**27, 2**27, 130), (5, 6, 65)):
        x = rng.integers(low, high, (rows, 5))
        assert whitening.cross_products(x).tolist() == (x.astype(object).T @ x.astype(object)).tolist()


def test_whitened_rows_have_unit_covariance(spark, points, tmp_path):
    folder = write(spark, tmp_path, [(i, p.tolist()) for i, p in enumerate(points)] + ODD)
    found = whitening.whitened_embeddings_job(spark, folder).toPandas()
    x = np.floor(points.astype(float) * 64) + 1_000_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert len(found) == 400 * 32 and set(found.n) == {400} and found.identity_error.max() < 1e-9
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(white.T @ white / 400, np.eye(32), atol=1e-9)
    assert np.allclose(white @ np.diag(np.sqrt(values[:32])) @ np.linalg.pinv(white @ np.diag(np.sqrt(values[:32]))) @ white, white)
    exact = ((400 * x.astype(int) - x.astype(int).sum(axis=0)) ** 2).sum(axis=1)
    assert found.groupby("vec_id").deviation.first().tolist() == exact.tolist()
    assert np.allclose(found.groupby("component").explained.first(), values[:32] / values.sum())
    centred = x - x.mean(axis=0)
    directions = centred.T @ white / 400 / np.sqrt(values[:32])  # covariance times eigenvector over its eigenvalue
    assert np.allclose(np.abs(np.linalg.norm(directions, axis=0)), 1)
    assert np.allclose(centred @ directions / np.sqrt(values[:32]), white)


def test_directions_without_variance(spark):
    rows = spark.createDataFrame([(1, [0, 7, 0]), (2, [4, 7, 0]), (2, [4, 7, 0])], "vec_id long, x array<long>")
    by = whitening.fit(rows)
    found = whitening.whiten(rows, by).collect()
    assert by.rows == 3 and by.explained == [1, 0, 0] and by.identity_error < 1e-12
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in found)
    assert sorted(int(r.deviation) for r in found) == [16, 16, 64]


def test_most_common_size(spark):
    rows = table(spark, [(1, [1.0, 2.0]), (2, [1.0]), (3, [0.5, -0.01]), (4, None)])
    assert {r.vec_id: r.x for r in vectors.integer_vectors(rows).collect()} == {1: [64, 128], 3: [32, -1]}
