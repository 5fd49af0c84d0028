"""Type 2 history (slowly changing dimension) of employee versions.

Two end-date rules are offered:

* ``scd2_merge``: each version ends at the key's next strictly later effective date, taken
  over history and changes together; the latest version stays open (NULL end date).
* ``scd2_merge_latest_end``: the latest-date rule, where older history versions
  end at the key's latest history date and open versions are closed by every change row.

Skew: the next-date lookup works on the distinct (key, date) pairs, so a key with a huge
number of versions costs at most one row per distinct date in the window step; the join back
to all rows is a plain equi-join that adaptive execution can split when a key is hot.  The
pairing of history rows with change rows is built from inner and anti joins, so a hot key on
either side can be split too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import outer_join
from tidewater.tables import read_table


def scd2_merge(history: DataFrame, changes: DataFrame, key: str = "empid", effective: str = "effectivedt",
               end: str = "enddate") -> DataFrame:
    """All versions from both inputs with ``end`` = the next later effective date of the key."""
    rows = (history.withColumn("source", F.lit("main"))
            .unionByName(changes.withColumn("source", F.lit("change"))))
    dates = rows.where(F.col(effective).isNotNull()).select(key, effective).distinct()
    nexts = dates.withColumn(end, F.lead(effective).over(Window.partitionBy(key).orderBy(effective)))
    cols = [c for c in history.columns]
    return rows.join(nexts, [key, effective], "left").select(*cols, end, "source")


def scd2_merge_latest_end(history: DataFrame, changes: DataFrame, key: str = "empid",
                          effective: str = "effectivedt", end: str = "enddate") -> DataFrame:
    """History versions ended by the key's latest history date, then paired with change rows.

    Per key: with more than one history row, a row ends at the latest non-NULL history date
    unless it is that date.  Each history row is then repeated for every change row of its key,
    an open end taking that change's date.  Change rows are appended open.
    """
    cols = list(history.columns)
    stats = history.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), F.max(effective).alias("__e"))
    change_dates = changes.select(F.col(key).alias("__change_key"), F.col(effective).alias("__change_date"))
    # Keys are paired with their changes first, so that whole history rows are read and joined only once.
    ends = outer_join(stats, change_dates, key, "__change_key", "left").drop("__change_key")
    is_latest = F.coalesce(F.col(effective) == F.col("__e"), F.lit(False))
    first_end = F.when((F.col("__n") > 1) & ~is_latest, F.col("__e"))
    closed = history.join(ends, key).select(*cols, F.coalesce(first_end, "__change_date").alias(end))
    opened = changes.select(*cols, F.lit(None).cast("date").alias(end))
    return closed.unionByName(opened)


def scd2_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history where each version ends at the key's next later effective date."""
    return scd2_merge(read_table(spark, folder, "emp_history"), read_table(spark, folder, "emp_changes"))


def scd2_merge_latest_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history under the latest-date end rule."""
    return scd2_merge_latest_end(read_table(spark, folder, "emp_history"), read_table(spark, folder, "emp_changes"))


SCD2_MERGE_SQL = """
WITH r AS (
  SELECT *, 'main' AS source FROM emp_history UNION ALL SELECT *, 'change' AS source FROM emp_changes
)
SELECT r.empid, r.name, r.employer, r.effectivedt, r.city,
       (SELECT min(x.effectivedt) FROM r x WHERE x.empid = r.empid AND x.effectivedt > r.effectivedt) AS enddate,
       r.source
FROM r
"""

SCD2_MERGE_LATEST_END_SQL = """
WITH s AS (SELECT empid, count(*) AS n, max(effectivedt) AS e FROM emp_history GROUP BY empid),
h AS (
  SELECT h.empid, h.name, h.employer, h.effectivedt, h.city,
         CASE WHEN s.n > 1 THEN CASE WHEN h.effectivedt = s.e THEN NULL ELSE s.e END END AS end0
  FROM emp_history h JOIN s ON h.empid = s.empid
)
SELECT h.empid, h.name, h.employer, h.effectivedt, h.city, coalesce(h.end0, c.effectivedt) AS enddate
FROM h LEFT JOIN emp_changes c ON h.empid = c.empid
UNION ALL
SELECT empid, name, employer, effectivedt, city, CAST(NULL AS DATE) FROM emp_changes
"""
