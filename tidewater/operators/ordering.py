"""Global ordering, numbering and top-n.

Numbering a sorted table does not pull it into one partition: the sort range-partitions the
rows, each partition numbers its own rows, and a table of per-partition counts (one row per
partition, so its size is bounded by the partition count) supplies each partition's offset.
The sorted rows are checkpointed once, so the counts and the numbers come from the very same
partitions (two separate sorts could sample different range bounds).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root
from tidewater.tables import read_table

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort by ``order`` and prepend a 1-based position following that order."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True).withColumn("__mid", F.monotonically_increasing_id())
    ordered = ordered.withColumns({
        "__part": F.shiftright(F.col("__mid"), _LOCAL_BITS),
        "__local": F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    numbered = ordered.join(F.broadcast(offsets), "__part", "left")
    position = (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local") + 1).alias(name)
    return numbered.select(position, *df.columns)


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows after a full ordering (a per-partition top-n merged once, not a full sort)."""
    return df.orderBy(*order).limit(n)


def extreme_rows(df: DataFrame, score: Column, tie_break: Sequence[str]) -> DataFrame:
    """Whole rows with the lowest and the highest non-NULL score, in one aggregate (no sort).

    Ties go to the smallest ``tie_break`` values; the output has ``extreme`` ('lowest' or
    'highest'), ``score`` and the row's columns.  Both rows come out of the same single-row
    aggregate, so the input is scanned once.
    """
    cols = list(df.columns)
    staged = df.select(score.alias("__score"), *cols).where(F.col("__score").isNotNull())
    rest = [F.col(c) for c in tie_break] + [F.col(c) for c in cols if c not in tie_break]
    best = staged.agg(
        F.min(F.struct(F.col("__score").alias("key"), *rest)).alias("lo"),
        F.min(F.struct((-F.col("__score")).alias("key"), *rest)).alias("hi"))
    picked = best.select(F.explode(F.array(
        F.struct(F.lit("lowest").alias("extreme"), F.col("lo.key").alias("score"), F.col("lo").alias("row")),
        F.struct(F.lit("highest").alias("extreme"), (-F.col("hi.key")).alias("score"), F.col("hi").alias("row")),
    )).alias("x")).where(F.col("x.row").isNotNull())
    return picked.select("x.extreme", "x.score", *[F.col(f"x.row.{c}").alias(c) for c in cols])


def extreme_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mark submissions with the lowest and highest total of three marks."""
    marks = read_table(spark, folder, "marks")
    total = F.col("m1") + F.col("m2") + F.col("m3")
    return extreme_rows(marks, total, ["studid", "arrived_at", "m1", "m2", "m3"])


MOVIE_TIE_BREAK = ("movieid", "arrived_at", "moviename", "releaseyear", "duration")


def sort_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies by release year descending, rating ascending, numbered."""
    movies = read_table(spark, folder, "movies")
    order = [F.col("releaseyear").desc_nulls_last(), F.col("rating").asc_nulls_first(),
             *[F.col(c).asc_nulls_first() for c in ("movieid", "arrived_at", "moviename", "duration")]]
    return number_rows(movies, order)


def limit_rows_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n best-rated movies after a full, tie-free ordering."""
    movies = read_table(spark, folder, "movies")
    order = [F.col("rating").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in MOVIE_TIE_BREAK]]
    return top_rows(movies, order, n)


SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY releaseyear DESC NULLS LAST, rating ASC NULLS FIRST, movieid ASC NULLS FIRST,
                          arrived_at ASC NULLS FIRST, moviename ASC NULLS FIRST, duration ASC NULLS FIRST) AS position,
       movieid, moviename, releaseyear, rating, duration, arrived_at
FROM movies
"""

LIMIT_ROWS_SQL = """
SELECT movieid, moviename, releaseyear, rating, duration, arrived_at FROM movies
ORDER BY rating DESC NULLS LAST, movieid ASC NULLS FIRST, arrived_at ASC NULLS FIRST, moviename ASC NULLS FIRST,
         releaseyear ASC NULLS FIRST, duration ASC NULLS FIRST
LIMIT 10
"""

EXTREME_ROWS_SQL = """
WITH t AS (SELECT m1 + m2 + m3 AS score, * FROM marks WHERE m1 + m2 + m3 IS NOT NULL),
lo AS (SELECT 'lowest' AS extreme, * FROM t ORDER BY score ASC, studid, arrived_at, m1, m2, m3 LIMIT 1),
hi AS (SELECT 'highest' AS extreme, * FROM t ORDER BY score DESC, studid, arrived_at, m1, m2, m3 LIMIT 1)
SELECT * FROM lo UNION ALL SELECT * FROM hi
"""
