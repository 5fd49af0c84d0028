"""People per employer over time, from the type 2 employee history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.history import scd2_merge
from tidewater.tables import read_table


def employer_headcount(versions: DataFrame) -> DataFrame:
    """Joiners, leavers and headcount of every employer on each day on which someone joins or leaves.

    ``versions`` holds empid, employer, effectivedt and enddate, as :func:`scd2_merge` gives them.  A
    version that ends on the day on which the next one at the same employer begins is no leaving: the two
    cancel out.  Changes are counted per employer and day before anything is ordered, so the running sum
    goes over an employer's days, not its people.
    """
    stays = versions.where(F.col("effectivedt").isNotNull()).select("empid", "employer", "effectivedt", "enddate").distinct()
    ends = F.array(F.struct(F.col("effectivedt").alias("day"), F.lit(1).alias("step")), F.struct(F.col("enddate").alias("day"), F.lit(-1).alias("step")))
    steps = (stays.select("empid", "employer", F.inline(ends)).where(F.col("day").isNotNull())
             .groupBy("empid", "employer", "day").agg(F.sum("step").alias("step")))
    days = (steps.where(F.col("step") != 0).groupBy("employer", "day")
            .agg(F.count_if(F.col("step") > 0).alias("joiners"), F.count_if(F.col("step") < 0).alias("leavers")))
    so_far = Window.partitionBy("employer").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("headcount", F.sum(F.col("joiners") - F.col("leavers")).over(so_far))


def employer_headcount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount of every employer after each day with a joiner or leaver."""
    return employer_headcount(scd2_merge(read_table(spark, folder, "emp_history"), read_table(spark, folder, "emp_changes")))


EMPLOYER_HEADCOUNT_SQL = """
WITH r AS (SELECT empid, employer, effectivedt FROM emp_history UNION ALL SELECT empid, employer, effectivedt FROM emp_changes),
v AS (
  SELECT DISTINCT empid, coalesce('=' || employer, '') AS e, employer, effectivedt AS first,
         (SELECT min(x.effectivedt) FROM r x WHERE x.empid = r.empid AND x.effectivedt > r.effectivedt) AS gone
  FROM r WHERE effectivedt IS NOT NULL
),
d AS (SELECT DISTINCT empid, e, employer, unnest([first, gone]) AS day FROM v),
w AS (
  SELECT *, EXISTS (SELECT 1 FROM v WHERE v.empid = d.empid AND v.e = d.e AND first <= day AND (gone IS NULL OR gone > day)) AS here,
         EXISTS (SELECT 1 FROM v WHERE v.empid = d.empid AND v.e = d.e AND first < day AND (gone IS NULL OR gone >= day)) AS before
  FROM d WHERE day IS NOT NULL
),
c AS (
  SELECT employer, day, count(*) FILTER (WHERE here AND NOT before) AS joiners, count(*) FILTER (WHERE before AND NOT here) AS leavers
  FROM w GROUP BY employer, day
)
SELECT employer, day, joiners, leavers, sum(joiners - leavers) OVER (PARTITION BY employer ORDER BY day) AS headcount
FROM c WHERE joiners + leavers > 0
"""
