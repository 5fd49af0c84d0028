"""Date and time column expressions.

Strict parsing returns NULL instead of failing; conversions between instants and text use the
session time zone, which jobs set to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import use_utc
from tidewater.tables import read_table

MDY = "MM-dd-yyyy"
MDY_SHAPE = r"^\d{2}-\d{2}-\d{4}$"
STAMP = "yyyy-MM-dd HH:mm:ss"
STAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Text layouts produced from epoch seconds.
EPOCH_LAYOUTS = {
    "as_default": "yyyy-MM-dd HH:mm:ss",
    "as_dmy": "dd/MM/yyyy",
    "as_compact": "yyyyMMdd",
    "as_mdy_hm": "MM-dd-yyyy HH:mm",
    "as_iso": "yyyy-MM-dd'T'HH:mm:ss",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(col: Column | str) -> Column:
    """``MM-dd-yyyy`` text to a date; other layouts, impossible dates and empty text give NULL."""
    col = _col(col)
    return F.when(col.rlike(MDY_SHAPE), F.call_function("try_to_date", col, F.lit(MDY)))


def parse_sale_date(col: Column | str) -> Column:
    """``MM-dd-yyyy`` or ``yyyy-MM-dd`` text to a date, NULL if it names none."""
    col = _col(col)
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.call_function("try_to_date", col, F.lit("yyyy-MM-dd"))).otherwise(parse_mdy(col))


def midnight_utc(date: Column | str) -> Column:
    """The instant of midnight UTC that starts ``date``, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("long") * 86400)


def dmy_text(date: Column | str) -> Column:
    return F.date_format(_col(date), "dd-MM-yyyy")


def days_and_months(date: Column | str, as_of: dt.date) -> tuple[Column, Column]:
    """Whole days and fractional months (31-day months, 8 decimals) from ``date`` to ``as_of``."""
    ref = F.lit(as_of)
    date = _col(date)
    return F.datediff(ref, date), F.months_between(ref, date, roundOff=True)


def stamp_prefix(col: Column | str) -> Column:
    """The first 19 characters when they read ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    head = F.substring(_col(col), 1, 19)
    return F.when(head.rlike(STAMP_SHAPE), head)


def epoch_seconds(stamp_text: Column | str) -> Column:
    """Seconds since the epoch of a ``yyyy-MM-dd HH:mm:ss`` text in the session zone."""
    return F.unix_seconds(F.try_to_timestamp(_col(stamp_text), F.lit(STAMP)))


def audit_columns(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Add load_dt, load_ts and load_epoch from one instant fixed for the whole run.

    ``current_timestamp()`` would be evaluated per query, so two writes of the same rows could
    carry different stamps; a literal taken once keeps every row and every sink identical.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    instant = as_of.astimezone(dt.timezone.utc)
    return df.withColumns({
        "load_dt": F.lit(instant.date()),
        "load_ts": F.lit(instant).cast("timestamp"),
        "load_epoch": F.lit(int(instant.timestamp())).cast("long"),
    })


# ---------------------------------------------------------------- jobs over a table folder

def audit_columns_job(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Customers stamped with the load date, load time and its epoch seconds."""
    return audit_columns(read_table(spark, folder, "custs"), as_of)


DEFAULT_AS_OF = dt.date(2025, 1, 1)


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction date text to a date and to the midnight-UTC timestamp of that date."""
    txns = read_table(spark, folder, "txns")
    date = parse_mdy("txndate")
    return txns.select("txnid", "txndate", date.alias("txn_date"), midnight_utc(date).alias("txn_ts"))


def format_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """History effective dates as dd-MM-yyyy text."""
    hist = read_table(spark, folder, "emp_history")
    return hist.select("empid", "effectivedt", dmy_text("effectivedt").alias("as_text"))


def date_differences_job(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days and fractional months from each history effective date to a fixed date."""
    hist = read_table(spark, folder, "emp_history")
    days, months = days_and_months("effectivedt", as_of)
    return hist.select("empid", "effectivedt", days.alias("days"), months.alias("months"))


def shift_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """History dates plus and minus three months and four days, and the next Sunday."""
    hist = read_table(spark, folder, "emp_history")
    d = F.col("effectivedt")
    return hist.select("empid", "effectivedt",
                       F.add_months(d, 3).alias("plus_3m"), F.add_months(d, -3).alias("minus_3m"),
                       F.date_add(d, 4).alias("plus_4d"), F.date_sub(d, 4).alias("minus_4d"),
                       F.next_day(d, "Sun").alias("next_sunday"))


def date_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields (ISO week included) of each history effective date."""
    hist = read_table(spark, folder, "emp_history")
    d = F.col("effectivedt")
    return hist.select("empid", "effectivedt", F.year(d).alias("year"), F.month(d).alias("month"),
                       F.dayofmonth(d).alias("day"), F.dayofweek(d).alias("day_of_week"),
                       F.dayofyear(d).alias("day_of_year"), F.weekofyear(d).alias("week_of_year"))


def epoch_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leading log timestamps to epoch seconds (UTC) and back into five text layouts."""
    use_utc(spark)
    logs = read_table(spark, folder, "log_lines")
    stamped = logs.select("file_name", "line_no", stamp_prefix("value").alias("stamp_text"))
    stamped = stamped.withColumn("epoch", epoch_seconds("stamp_text"))
    return stamped.select("*", *[F.from_unixtime("epoch", fmt).alias(name) for name, fmt in EPOCH_LAYOUTS.items()])


MDY_DATE_SQL = ("CASE WHEN regexp_full_match(txndate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') "
                "THEN CAST(try_strptime(txndate, '%m-%d-%Y') AS DATE) END")

PARSE_DATES_SQL = f"""
SELECT txnid, txndate, {MDY_DATE_SQL} AS txn_date, CAST({MDY_DATE_SQL} AS TIMESTAMP) AS txn_ts FROM txns
"""

FORMAT_DATES_SQL = "SELECT empid, effectivedt, strftime(effectivedt, '%d-%m-%Y') AS as_text FROM emp_history"

DATE_DIFFERENCES_SQL = """
WITH p AS (SELECT DATE '2025-01-01' AS a)
SELECT empid, effectivedt, CAST(a - effectivedt AS INTEGER) AS days,
       CASE WHEN effectivedt IS NULL THEN NULL
            WHEN day(a) = day(effectivedt) OR (last_day(a) = a AND last_day(effectivedt) = effectivedt)
            THEN CAST((year(a) - year(effectivedt)) * 12 + month(a) - month(effectivedt) AS DOUBLE)
            ELSE round((year(a) - year(effectivedt)) * 12 + month(a) - month(effectivedt)
                       + (day(a) - day(effectivedt)) / 31.0, 8)
       END AS months
FROM emp_history, p
"""

SHIFT_DATES_SQL = """
SELECT empid, effectivedt,
       CAST(effectivedt + INTERVAL 3 MONTH AS DATE) AS plus_3m, CAST(effectivedt - INTERVAL 3 MONTH AS DATE) AS minus_3m,
       CAST(effectivedt + 4 AS DATE) AS plus_4d, CAST(effectivedt - 4 AS DATE) AS minus_4d,
       CAST(effectivedt + CAST(7 - dayofweek(effectivedt) AS INTEGER) AS DATE) AS next_sunday
FROM emp_history
"""

DATE_PARTS_SQL = """
SELECT empid, effectivedt, year(effectivedt) AS year, month(effectivedt) AS month, day(effectivedt) AS day,
       dayofweek(effectivedt) + 1 AS day_of_week, dayofyear(effectivedt) AS day_of_year,
       weekofyear(effectivedt) AS week_of_year
FROM emp_history
"""

EPOCH_CONVERSION_SQL = r"""
WITH s AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(substr(value, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN substr(value, 1, 19) END AS stamp_text
  FROM log_lines
), e AS (
  SELECT *, CAST(epoch(try_strptime(stamp_text, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS epoch FROM s
)
SELECT *, strftime(make_timestamp(epoch * 1000000), '%Y-%m-%d %H:%M:%S') AS as_default,
       strftime(make_timestamp(epoch * 1000000), '%d/%m/%Y') AS as_dmy,
       strftime(make_timestamp(epoch * 1000000), '%Y%m%d') AS as_compact,
       strftime(make_timestamp(epoch * 1000000), '%m-%d-%Y %H:%M') AS as_mdy_hm,
       strftime(make_timestamp(epoch * 1000000), '%Y-%m-%dT%H:%M:%S') AS as_iso
FROM e
"""
