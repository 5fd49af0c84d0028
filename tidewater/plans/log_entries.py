"""Application log lines put together into entries, each with the stack trace below it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import use_utc
from tidewater.tables import read_table

# Time stamp, level, thread, logger and message of a line that starts an entry.
ENTRY = r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) ([^ :]+) \[([^\]]*)\] ([^ :]+): (.*)"
ENTRY_TIME = "yyyy-MM-dd HH:mm:ss,SSS"
# Line numbers that one task looks at together.
BLOCK_LINES = 100_000


def log_entries(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per entry of every file: its first line's fields, and its further lines as ``trace``.

    A line that starts no entry belongs to the nearest entry above it; lines above a file's first entry
    form an entry 0 without fields.  Empty lines are skipped.

    A file may be larger than any task: it is cut into blocks of lines, and only each block's last entry
    start is carried on to the blocks below it.
    """
    field = lambda i: F.regexp_extract("value", ENTRY, i)
    stamp = F.try_to_timestamp(F.nullif(field(1), F.lit("")), F.lit(ENTRY_TIME))
    rows = (lines.where(F.col("value") != "")
            .select("file_name", "line_no", "value", F.floor(F.col("line_no") / block_lines).alias("block"), stamp.alias("logged_at"))
            .withColumn("start", F.when(F.col("logged_at").isNotNull(), F.col("line_no"))))
    block = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("file_name", "block").agg(F.max("start").alias("last"))
               .select("file_name", "block", F.max("last").over(above).alias("carried")))
    placed = (rows.withColumn("entry", F.max("start").over(block)).join(carried, ["file_name", "block"])
              .withColumn("entry", F.coalesce("entry", "carried", F.lit(0))))
    first = F.max(F.when(F.col("start").isNotNull(), F.struct(
        "logged_at", field(2).alias("level"), field(3).alias("thread"), field(4).alias("logger"), field(5).alias("message"))))
    further = F.array_sort(F.collect_list(F.when(F.col("start").isNull(), F.struct("line_no", "value"))))
    entries = placed.groupBy("file_name", F.col("entry").alias("line_no")).agg(first.alias("first"), further.alias("further"))
    return entries.select("file_name", "line_no", "first.*", F.col("further.value").alias("trace"))


def log_incidents(entries: DataFrame, minutes: int = 30) -> DataFrame:
    """Errors of all files grouped into incidents, which end when no error follows for more than ``minutes``.

    Errors are first gathered in slots of that length, which no incident can part.  So only slots are put in
    order, and their number depends on the time that the logs span, not on how many errors they hold.
    """
    span = minutes * 60_000_000
    errors = (entries.where((F.col("level") == "ERROR") & F.col("logged_at").isNotNull())
              .withColumn("slot", F.floor(F.unix_micros("logged_at") / span)))
    slots = errors.groupBy("slot").agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))
    pause = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(Window.orderBy("slot"))
    opened = F.max(F.when(F.coalesce(pause > span, F.lit(True)), F.col("slot"))).over(Window.orderBy("slot"))
    return (errors.join(slots.select("slot", opened.alias("incident")), "slot").groupBy("incident")
            .agg(F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"), F.count(F.lit(1)).alias("errors"),
                 F.count_distinct("file_name").alias("files"), F.array_sort(F.collect_set("logger")).alias("loggers"),
                 F.min_by("message", F.struct("logged_at", "file_name", "line_no")).alias("first_message")).drop("incident"))


def log_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents among the errors of all log files."""
    return log_incidents(assemble_log_entries_job(spark, folder))


def assemble_log_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Structured log entries with their stack traces."""
    use_utc(spark)
    return log_entries(read_table(spark, folder, "log_lines"))


ASSEMBLE_LOG_ENTRIES_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, value,
         regexp_extract(value, '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) ([^ :]+) \[([^\]]*)\] ([^ :]+): (.*)$',
                        ['at', 'level', 'thread', 'logger', 'message']) AS f
  FROM log_lines WHERE value <> ''
), s AS (
  SELECT *, try_strptime(f.at, '%Y-%m-%d %H:%M:%S,%g') AS logged_at FROM l
), e AS (
  SELECT *, coalesce(max(CASE WHEN logged_at IS NOT NULL THEN line_no END)
                     OVER (PARTITION BY file_name ORDER BY line_no), 0) AS entry
  FROM s
)
SELECT file_name, entry AS line_no, max(logged_at) AS logged_at,
       max(CASE WHEN logged_at IS NOT NULL THEN f.level END) AS level,
       max(CASE WHEN logged_at IS NOT NULL THEN f.thread END) AS thread,
       max(CASE WHEN logged_at IS NOT NULL THEN f.logger END) AS logger,
       max(CASE WHEN logged_at IS NOT NULL THEN f.message END) AS message,
       coalesce(list(value ORDER BY line_no) FILTER (WHERE logged_at IS NULL), []) AS trace
FROM e GROUP BY file_name, entry
"""

LOG_INCIDENTS_SQL = f"""
WITH a AS ({ASSEMBLE_LOG_ENTRIES_SQL}),
e AS (SELECT *, logged_at - lag(logged_at) OVER (ORDER BY logged_at, file_name, line_no) AS pause FROM a WHERE level = 'ERROR'),
i AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > INTERVAL 30 MINUTE) OVER (ORDER BY logged_at, file_name, line_no) AS incident FROM e)
SELECT min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS errors, count(DISTINCT file_name) AS files,
       list_sort(list(DISTINCT logger)) AS loggers, first(message ORDER BY logged_at, file_name, line_no) AS first_message
FROM i GROUP BY incident
"""
