"""Data-quality reports over the raw feeds: corrected transactions and log volume by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import STAMP, stamp_prefix
from tidewater.session import use_utc
from tidewater.tables import read_table

# Level token that follows the "yyyy-MM-dd HH:mm:ss,SSS" stamp of an application log line.
LEVEL_AFTER_STAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d+ (\S+) "


def txn_corrections(txns: DataFrame) -> DataFrame:
    """Transaction ids loaded with more than one distinct row: how many versions, rows and the amount range.

    Exact repeats (replayed loads) collapse into one version first, so only real corrections
    count; both steps are aggregates that combine map-side.
    """
    cols = txns.columns
    versions = txns.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("txnid")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
            .where(F.col("versions") > 1))


def log_level_by_hour(logs: DataFrame, value_col: str = "value") -> DataFrame:
    """Stamped log lines per hour of their stamp and level token as written (``info`` stays apart)."""
    stamp = stamp_prefix(value_col)
    hour = F.date_trunc("hour", F.try_to_timestamp(stamp, F.lit(STAMP)))
    level = F.regexp_extract(F.col(value_col), LEVEL_AFTER_STAMP, 1)
    return (logs.select(hour.alias("hour"), level.alias("level")).where(F.col("hour").isNotNull() & (F.col("level") != ""))
            .groupBy("hour", "level").agg(F.count(F.lit(1)).alias("lines")))


def late_log_lines(logs: DataFrame, minutes: int = 5, value_col: str = "value") -> DataFrame:
    """Per log file: stamped lines, lines that reached the collector more than ``minutes`` after
    their own stamp, and the largest delay in whole seconds (arrival truncated to the second,
    stamps read as UTC)."""
    stamp = F.try_to_timestamp(stamp_prefix(value_col), F.lit(STAMP))
    delay = F.unix_seconds(F.col("arrived_at")) - F.unix_seconds(stamp)
    lines = logs.select("file_name", delay.alias("delay")).where(F.col("delay").isNotNull())
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("stamped_lines"),
        F.count_if(F.col("delay") > minutes * 60).alias("late_lines"),
        F.max("delay").alias("max_delay_seconds"))


def movie_rating_changes(movies: DataFrame) -> DataFrame:
    """Movies sent with more than one distinct rating: sends, first and latest rating by arrival.

    Only rows with a rating count; arrival ties go to the smaller rating for the first and the
    larger for the latest.  One aggregate per movie, combined map-side.
    """
    rated = movies.where(F.col("rating").isNotNull())
    return (rated.groupBy("movieid")
            .agg(F.count(F.lit(1)).alias("sends"), F.count_distinct("rating").alias("ratings"),
                 F.min(F.struct("arrived_at", "rating")).alias("first"),
                 F.max(F.struct("arrived_at", "rating")).alias("latest"))
            .where(F.col("ratings") > 1)
            .select("movieid", "sends", F.col("first.rating").alias("first_rating"),
                    F.col("latest.rating").alias("latest_rating")))


def late_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: stamped lines, lines arriving over five minutes late, and the largest delay."""
    use_utc(spark)
    return late_log_lines(read_table(spark, folder, "log_lines"))


def movie_rating_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies re-sent with a changed rating, with their first and latest rating."""
    return movie_rating_changes(read_table(spark, folder, "movies"))


def txn_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids loaded with more than one distinct row."""
    return txn_corrections(read_table(spark, folder, "txns"))


def log_level_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stamped log lines per hour and level token."""
    use_utc(spark)
    return log_level_by_hour(read_table(spark, folder, "log_lines"))


TXN_CORRECTIONS_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM txns GROUP BY ALL)
SELECT txnid, count(*) AS versions, sum(copies) AS rows, min(amount) AS min_amount, max(amount) AS max_amount
FROM d GROUP BY txnid HAVING count(*) > 1
"""

LOG_LEVEL_BY_HOUR_SQL = r"""
WITH l AS (
  SELECT date_trunc('hour', try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S')) AS hour,
         regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]+ (\S+) ', 1) AS level
  FROM log_lines
  WHERE regexp_full_match(substr(value, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT hour, level, count(*) AS lines FROM l WHERE hour IS NOT NULL AND level <> '' GROUP BY hour, level
"""

LATE_LOG_LINES_SQL = r"""
WITH l AS (
  SELECT file_name,
         epoch_us(arrived_at) // 1000000
           - epoch_us(try_strptime(substr(value, 1, 19), '%Y-%m-%d %H:%M:%S')) // 1000000 AS delay
  FROM log_lines
  WHERE regexp_full_match(substr(value, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT file_name, count(*) AS stamped_lines, count(*) FILTER (WHERE delay > 300) AS late_lines,
       max(delay) AS max_delay_seconds
FROM l WHERE delay IS NOT NULL GROUP BY file_name
"""

MOVIE_RATING_CHANGES_SQL = """
SELECT movieid, count(*) AS sends,
       first(rating ORDER BY arrived_at ASC, rating ASC) AS first_rating,
       first(rating ORDER BY arrived_at DESC, rating DESC) AS latest_rating
FROM movies WHERE rating IS NOT NULL
GROUP BY movieid HAVING count(DISTINCT rating) > 1
"""
