"""Equi-joins that keep both key columns, and the SQL join of transactions to customers.

No join here forces a strategy: adaptive execution turns a side that proves small at run time
into a broadcast, and splits skewed partitions of a hot key (``spark.sql.adaptive.skewJoin``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.tables import read_table


def outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str) -> DataFrame:
    """Left, right or full outer equi-join built from matched pairs plus the unmatched rows.

    Adaptive execution splits skewed partitions of an inner join on either side and of an anti
    join on its left side, but an outer join only on its preserved side (a full outer join not
    at all).  The right side of each anti join holds every
    key once, so a key holding a large share of either input never lands in one task.  NULL keys never match, as in an outer join.
    """
    if how not in ("left", "right", "full"):
        raise ValueError("how must be left, right or full")
    cond = F.col(f"l.{left_key}") == F.col(f"r.{right_key}")
    l, r = left.alias("l"), right.alias("r")
    left_keys, right_keys = left.select(left_key).distinct().alias("l"), right.select(right_key).distinct().alias("r")
    parts = [l.join(r, cond, "inner").select("l.*", "r.*")]
    if how in ("left", "full"):
        parts.append(l.join(right_keys, cond, "left_anti").select(
            "l.*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]))
    if how in ("right", "full"):
        parts.append(r.join(left_keys, cond, "left_anti").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields], "r.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def full_outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer equi-join whose skewed keys can be split (see :func:`outer_join`)."""
    return outer_join(left, right, left_key, right_key, "full")


def _movie_country_join(spark: SparkSession, folder: str, how: str) -> DataFrame:
    movies = read_table(spark, folder, "movies").select("movieid", "moviename")
    countries = read_table(spark, folder, "movie_countries").select(
        F.col("movieid").alias("country_movieid"), "country")
    if how == "inner":
        return movies.join(countries, F.col("movieid") == F.col("country_movieid"), "inner")
    return outer_join(movies, countries, "movieid", "country_movieid", how)


def join_left_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with their countries, movies without a country kept."""
    return _movie_country_join(spark, folder, "left")


def join_right_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with their countries, country rows without a movie kept."""
    return _movie_country_join(spark, folder, "right")


def join_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies paired with their countries on a join condition, both key columns kept."""
    return _movie_country_join(spark, folder, "inner")


def join_using_job(spark: SparkSession, folder: str) -> DataFrame:
    """Students joined to their mark submissions by the shared key column, kept once."""
    students = read_table(spark, folder, "students")
    marks = read_table(spark, folder, "marks")
    return students.join(marks, "studid", "inner")


def union_all(first: DataFrame, second: DataFrame, by_name: bool = False) -> DataFrame:
    """All rows of both inputs, duplicates kept; columns matched by position unless ``by_name``."""
    return first.unionByName(second) if by_name else first.union(second)


def union_all_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employee history and newly arrived changes as one table of versions."""
    return union_all(read_table(spark, folder, "emp_history"), read_table(spark, folder, "emp_changes"))


def join_full_job(spark: SparkSession, folder: str) -> DataFrame:
    """Students and mark submissions, unmatched rows from both sides kept."""
    students = read_table(spark, folder, "students").select(F.col("studid").alias("student_id"), "studname")
    marks = read_table(spark, folder, "marks").select(F.col("studid").alias("mark_studid"), "m1", "m2", "m3")
    return full_outer_join(students, marks, "student_id", "mark_studid")


# Transactions joined to customer age and profession, first 100 in a complete order.
TXN_CUSTOMER_SQL = """
SELECT t.txnid, t.custid, t.amount, c.age, c.prof
FROM txns t JOIN custs c ON t.custid = c.custid
ORDER BY t.txnid ASC, t.amount ASC NULLS FIRST, c.age ASC NULLS FIRST, c.prof ASC NULLS FIRST,
         t.txndate ASC NULLS FIRST, t.custid ASC NULLS FIRST
LIMIT 100
"""


def join_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the two tables as session views and run the SQL text as written."""
    read_table(spark, folder, "txns").createOrReplaceTempView("txns")
    read_table(spark, folder, "custs").createOrReplaceTempView("custs")
    return spark.sql(TXN_CUSTOMER_SQL)


JOIN_LEFT_SQL = """
SELECT m.movieid, m.moviename, c.movieid AS country_movieid, c.country
FROM movies m LEFT JOIN movie_countries c ON m.movieid = c.movieid
"""

JOIN_RIGHT_SQL = """
SELECT m.movieid, m.moviename, c.movieid AS country_movieid, c.country
FROM movies m RIGHT JOIN movie_countries c ON m.movieid = c.movieid
"""

JOIN_FULL_SQL = """
SELECT s.studid AS student_id, s.studname, m.studid AS mark_studid, m.m1, m.m2, m.m3
FROM students s FULL JOIN marks m ON s.studid = m.studid
"""

JOIN_INNER_SQL = """
SELECT m.movieid, m.moviename, c.movieid AS country_movieid, c.country
FROM movies m JOIN movie_countries c ON m.movieid = c.movieid
"""

JOIN_USING_SQL = """
SELECT s.studid, s.studname, m.m1, m.m2, m.m3, m.arrived_at FROM students s JOIN marks m ON s.studid = m.studid
"""

UNION_ALL_SQL = "SELECT * FROM emp_history UNION ALL SELECT * FROM emp_changes"
