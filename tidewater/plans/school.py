"""Student jobs: the marks report and the course fee report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.files import write_text_report
from tidewater.tables import read_table

FEE_REPORT_HEADER = "CourseName,Taxamount,Totalfee,actualfee,TaxPercent"


def marks_report(students: DataFrame, marks: DataFrame) -> DataFrame:
    """Students joined to their mark submissions, the total of three marks, and extreme flags.

    ``is_lowest`` marks the rows carrying the smallest non-NULL total, ties to the smallest
    student id; ``is_highest`` likewise for the largest total.  The extremes come from one
    global aggregate over the matched marks (a semi join, so repeated students do not multiply
    it), turned into at most two (studid, total) keys; that table of at most two rows is
    broadcast back onto the pairs.
    """
    total = F.col("m1") + F.col("m2") + F.col("m3")
    pairs = (students.select("studid", "studname")
             .join(marks.select("studid", "m1", "m2", "m3"), "studid", "inner")
             .withColumn("total", total))
    matched = (marks.join(students.select("studid"), "studid", "left_semi")
               .select("studid", total.alias("total")).where(F.col("total").isNotNull()))
    ext = matched.agg(F.min(F.struct("total", "studid")).alias("lo"),
                      F.min(F.struct((-F.col("total")).alias("neg"), F.col("studid"))).alias("hi"))
    keys = ext.select(F.explode(F.array(
        F.struct(F.col("lo.studid").alias("studid"), F.col("lo.total").alias("total"),
                 F.lit(True).alias("is_lowest"), F.lit(False).alias("is_highest")),
        F.struct(F.col("hi.studid").alias("studid"), (-F.col("hi.neg")).alias("total"),
                 F.lit(False).alias("is_lowest"), F.lit(True).alias("is_highest")),
    )).alias("k")).select("k.*").where(F.col("total").isNotNull())
    flags = keys.groupBy("studid", "total").agg(F.max("is_lowest").alias("is_lowest"),
                                                F.max("is_highest").alias("is_highest"))
    flagged = pairs.join(F.broadcast(flags), ["studid", "total"], "left")
    return flagged.select("studid", "studname", "m1", "m2", "m3", "total",
                          F.coalesce("is_lowest", F.lit(False)).alias("is_lowest"),
                          F.coalesce("is_highest", F.lit(False)).alias("is_highest"))


def course_fees(courses: DataFrame) -> DataFrame:
    """Integer tax (``fee * pct`` divided by 100, truncated toward zero) and total per course.

    Input columns: course, fee (whole number), taxpercent.  A NULL fee or percent gives NULL.
    """
    staged = courses.select("course", F.col("fee").cast("long").alias("fee"),
                            F.col("taxpercent").cast("int").alias("taxpercent"))
    tax = F.expr("(fee * CAST(taxpercent AS BIGINT)) div 100")
    return staged.select("course", tax.alias("tax"), (F.col("fee") + tax).alias("total"), "fee", "taxpercent")


def write_fee_report(report: DataFrame, path: str, header: str = FEE_REPORT_HEADER) -> None:
    """The fee report as one text file: header line, then course, tax, total, fee, percent per row."""
    write_text_report(report.select("course", "tax", "total", "fee", "taxpercent"), path, header)


def marks_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Students joined to their marks with totals and lowest/highest flags."""
    return marks_report(read_table(spark, folder, "students"), read_table(spark, folder, "marks"))


MARKS_REPORT_SQL = """
WITH p AS (
  SELECT s.studid, s.studname, m.m1, m.m2, m.m3, m.m1 + m.m2 + m.m3 AS total
  FROM students s JOIN marks m ON s.studid = m.studid
), lo AS (
  SELECT total AS lo_total, studid AS lo_id FROM p WHERE total IS NOT NULL ORDER BY total ASC, studid ASC LIMIT 1
), hi AS (
  SELECT total AS hi_total, studid AS hi_id FROM p WHERE total IS NOT NULL ORDER BY total DESC, studid ASC LIMIT 1
)
SELECT p.studid, p.studname, p.m1, p.m2, p.m3, p.total,
       coalesce(p.total = lo_total AND p.studid = lo_id, false) AS is_lowest,
       coalesce(p.total = hi_total AND p.studid = hi_id, false) AS is_highest
FROM p LEFT JOIN lo ON true LEFT JOIN hi ON true
"""
