"""Whitening of embeddings from exact integer covariances.

Every component is cut into bit planes, and a plane's bits of 64 rows are packed into one word.  The number
of rows that have two bits set is then a popcount of two words' AND, and cross-products are sums of such
counts, weighted by powers of two.  They are whole numbers, so partial sums of any tasks add up exactly
and nothing is lost when they are centred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import row_slices
from tidewater.llm.vectors import integer_vectors
from tidewater.tables import read_table

COMPONENTS = 32


def cross_products(x: np.ndarray) -> np.ndarray:
    """x.T @ x of an integer matrix, by bit planes."""
    rows, dims = x.shape
    low = x.min(axis=0)
    x = x - low  # planes need numbers from zero, and small ones need few planes
    depth = max(1, int(x.max()).bit_length())
    exact = np.int64 if 2 * depth + rows.bit_length() < 62 else object
    bits = ((x[:, :, None] >> np.arange(depth)) & 1).astype(np.uint8).reshape(rows, -1)
    planes = np.packbits(np.pad(bits, ((0, -rows % 64), (0, 0))), axis=0).T.copy().view(np.uint64)
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        counts[i, i:] = np.bitwise_count(plane & planes[i:]).sum(axis=1, dtype=np.int64)
    counts = np.triu(counts) + np.triu(counts, 1).T
    weights = np.array([1 << i for i in range(depth)], exact)
    products = ((counts.astype(exact).reshape(dims, depth, dims, depth) * weights).sum(axis=3) * weights[:, None]).sum(axis=1)
    low, totals = low.astype(object), x.sum(axis=0).astype(object)
    return products.astype(object) + np.outer(low, totals) + np.outer(totals, low) + rows * np.outer(low, low)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cross-products (i, j, total) of a task's rows.  Number 0 is a constant 1, whose products are count and sums."""
    total = 0
    for batch in row_slices(batches, 8192):
        x = _matrix(batch["x"])
        total = total + cross_products(np.column_stack([np.ones(len(x), np.int64), x]))
    if not isinstance(total, int):
        i, j = np.triu_indices(len(total))
        totals = pa.array([Decimal(int(t)) for t in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), totals], names=["i", "j", "total"])


@dataclass
class Whitening:
    """Row count, sums and whitening directions of a table of integer vectors."""

    rows: int
    sums: list[int]
    directions: np.ndarray  # one column per component, its eigenvector over the root of its eigenvalue
    explained: list[float]
    identity_error: float


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal directions of all rows of (vec_id, x), the widest first; None for an empty table.

    Along a direction in which the vectors don't differ nothing can be scaled: its column holds NaN.
    """
    found = vectors.mapInArrow(_products, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not found:
        return None
    size = max(row.i for row in found)
    total = np.zeros((size + 1, size + 1), object)
    for i, j, value in found:
        total[i, j] = total[j, i] = int(value)
    rows, sums = total[0, 0], total[0, 1:]
    covariance = ((rows * total[1:, 1:] - np.outer(sums, sums)) / (rows * rows)).astype(float)
    values, directions = (a[..., ::-1][..., :components] for a in np.linalg.eigh(covariance))
    flat = values <= max(values[0], 0) * size * 1e-15
    directions = directions / np.sqrt(np.where(flat, np.nan, values))
    kept = directions[:, ~flat]
    error = np.abs(kept.T @ covariance @ kept - np.eye(kept.shape[1])).max(initial=0)
    explained = np.where(flat, 0, values) / max(np.trace(covariance), 1e-300)
    return Whitening(rows, sums.tolist(), directions, explained.tolist(), float(error))


def whiten(vectors: DataFrame, by: Whitening) -> DataFrame:
    """vec_id, deviation and whitened of every row of (vec_id, x).

    ``deviation`` is the exact squared distance from the mean, times the square of the row count, and
    ``whitened`` the coordinates along the fitted directions, NULL where the vectors don't differ.
    """
    sums, usable = np.array(by.sums, np.int64), ~np.isnan(by.directions[0])
    directions = np.where(usable, by.directions, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 8192):
            centred = by.rows * _matrix(batch["x"]) - sums
            wide = int(np.abs(centred).max()) ** 2 * len(sums) >= 1 << 62
            deviation = ((centred.astype(object) if wide else centred) ** 2).sum(axis=1)
            whitened = (centred / by.rows) @ directions
            values = pa.array(whitened.ravel(), mask=np.tile(~usable, len(whitened)))
            lists = pa.ListArray.from_arrays(np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1], values)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)), lists],
                                             names=["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every embedding, one row per component, with the fit's own measures."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    by = fit(vectors) or Whitening(0, [], np.zeros((1, 0)), [], 0.0)
    whitened = whiten(vectors, by) if by.rows else vectors.select("vec_id", F.lit(0).alias("deviation"), F.array(F.lit(0.0)).alias("whitened"))
    explained = F.array(*map(F.lit, by.explained)) if by.explained else F.array(F.lit(0.0))
    # A deviation beyond 64 bits, which takes billions of rows, is NULL.
    return (whitened.select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(by.rows).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("place")].alias("explained"), F.lit(by.identity_error).alias("identity_error")))
