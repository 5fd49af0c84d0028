"""Integer vectors shared by the operators on embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components become whole numbers of this fraction.
STEPS = 64
# Larger components take no part: their squares would not fit into 64 bits.
LARGEST = 1 << 21


def most_common_size(vector: Column, table: DataFrame) -> int:
    """Number of components that most vectors have, the smaller of two equally common ones; 0 without vectors."""
    sizes = table.where(vector.isNotNull()).groupBy(F.size(vector).alias("size")).count()
    found = sizes.orderBy(F.desc("count"), "size").limit(1).collect()
    return found[0]["size"] if found else 0


def integer_vectors(table: DataFrame, size: int | None = None) -> DataFrame:
    """vec_id and x, the vector's components as floor(64 * component).

    Vectors that are NULL, hold a NULL, non-finite or very large component, or have another length than
    ``size`` (by default the most common length) take no part.  Repeated rows all stay.
    """
    vector = F.col("embedding")
    size = most_common_size(vector, table) if size is None else size
    good = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))
    return (table.where((F.size(vector) == size) & good)
            .select("vec_id", F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)).alias("x")))
