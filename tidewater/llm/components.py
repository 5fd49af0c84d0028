"""Connected components of large edge lists by alternating star contractions.

Every step is a grouped minimum and a join, so no component is ever gathered in one task.  Each step is
written to shared storage: a lost executor repeats one step at most, and a join of two stored tables can
be split by Spark where a single node has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tidewater.session import saved



def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b); the root is the component's smallest node.

    Loops and repeated edges are harmless; no edges give no rows.  A component of any shape needs a
    number of rounds that grows with the logarithm of its size.
    """
    edges = saved(edges.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = saved(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "lowest")
        large = both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = saved(large, "edges")
        low = saved(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = saved(small.select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
