"""Declared schemas of the raw tables the jobs receive, and a reader for a table folder.

A table folder holds one Parquet file per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXNS = T.StructType([
    T.StructField("txnid", T.LongType()),
    T.StructField("txndate", T.StringType()),
    T.StructField("custid", T.LongType()),
    T.StructField("amount", T.FloatType()),
    T.StructField("category", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("paymenttype", T.StringType()),
])

TXN_FIELDS = [f.name for f in TXNS.fields]

# When a transaction id has several distinct rows, keyed stores keep the greatest compared on these
# columns in this order (NULL lowest).
TXN_VERSION_ORDER = ["amount", "txndate", "custid", "category", "product", "city", "state", "paymenttype"]

CUSTS = T.StructType([
    T.StructField("custid", T.LongType()),
    T.StructField("fname", T.StringType()),
    T.StructField("lname", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("prof", T.StringType()),
])

TXN_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

STUDENTS = T.StructType([
    T.StructField("studid", T.LongType()),
    T.StructField("studname", T.StringType()),
])

MARKS = T.StructType([
    T.StructField("studid", T.LongType()),
    T.StructField("m1", T.IntegerType()),
    T.StructField("m2", T.IntegerType()),
    T.StructField("m3", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])

MOVIES = T.StructType([
    T.StructField("movieid", T.LongType()),
    T.StructField("moviename", T.StringType()),
    T.StructField("releaseyear", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])

MOVIE_COUNTRIES = T.StructType([
    T.StructField("movieid", T.LongType()),
    T.StructField("country", T.StringType()),
])

ADDRESS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zipcode", T.StringType()),
])

EMPLOYEES = T.StructType([
    T.StructField("empid", T.LongType()),
    T.StructField("empname", T.StringType()),
    T.StructField("designation", T.StringType()),
    T.StructField("skills", T.ArrayType(T.StringType())),
    T.StructField("address", ADDRESS),
])

EMP_VERSIONS = T.StructType([
    T.StructField("empid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("employer", T.StringType()),
    T.StructField("effectivedt", T.DateType()),
    T.StructField("city", T.StringType()),
])

SCHEMAS = {
    "txns": TXNS,
    "custs": CUSTS,
    "txn_messages": TXN_MESSAGES,
    "landing_lines": LANDING_LINES,
    "log_lines": LOG_LINES,
    "students": STUDENTS,
    "marks": MARKS,
    "movies": MOVIES,
    "movie_countries": MOVIE_COUNTRIES,
    "employees": EMPLOYEES,
    "emp_history": EMP_VERSIONS,
    "emp_changes": EMP_VERSIONS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a table folder; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))
