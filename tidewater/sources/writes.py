"""Jobs that write a table in some format or store and return what reading it back gives.

Output goes below ``spark.checkpoint.dir`` unless a target is passed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import trim_spaces
from tidewater.session import scratch_dir
from tidewater.sources.catalog import save_managed_table
from tidewater.sources.connectors import (phoenix_reader, phoenix_writer, reduce_for_upsert, require_object_store_access,
                                          search_index_reader, search_index_writer)
from tidewater.sources.files import (CSV_READ_OPTIONS, apply_save_modes, read_delimited, read_parquet, with_source_file,
                                     write_delimited, write_format, write_text_report)
from tidewater.sources.keyed import KeyedTable
from tidewater.tables import CUSTS, EMPLOYEES, TXN_VERSION_ORDER, TXNS, read_table

# When a customer id has several rows, the indexed document is the greatest on these columns.
CUSTOMER_VERSION_ORDER = ["fname", "lname", "age", "prof"]


def write_csv_job(spark: SparkSession, folder: str, files: int = 4, sep: str = ",",
                  target: str | None = None) -> DataFrame:
    """Transactions as exactly ``files`` CSV files, each with the header line; read back."""
    target = target or scratch_dir(spark, "write_csv")
    write_delimited(read_table(spark, folder, "txns"), target, sep=sep, header=True, files=files)
    return read_delimited(spark, target, sep=sep, header=True, schema=TXNS)


def write_json_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Employees written as JSON lines and read back."""
    target = target or scratch_dir(spark, "write_json")
    write_format(read_table(spark, folder, "employees"), target, "json")
    return spark.read.schema(EMPLOYEES).json(target)


def write_parquet_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Movies written as Parquet and read back."""
    target = target or scratch_dir(spark, "write_parquet")
    write_format(read_table(spark, folder, "movies"), target, "parquet")
    return spark.read.parquet(target)


def write_orc_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Customers written as ORC and read back."""
    target = target or scratch_dir(spark, "write_orc")
    write_format(read_table(spark, folder, "custs"), target, "orc")
    return spark.read.orc(target)


def write_partitioned_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Transactions as CSV with one folder per state value; rows per folder from reading it back."""
    target = target or scratch_dir(spark, "write_partitioned")
    write_delimited(read_table(spark, folder, "txns"), target, header=True, partition_by=["state"])
    back = spark.read.schema(TXNS).options(header="true", **CSV_READ_OPTIONS).csv(target)
    return back.groupBy("state").agg(F.count(F.lit(1)).alias("row_count"))


def write_modes_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """error-if-exists, a refused second error-if-exists, append, ignore; the folder's final content."""
    target = target or scratch_dir(spark, "write_modes")
    apply_save_modes(read_table(spark, folder, "custs"), target, "parquet")
    return spark.read.schema(CUSTS).parquet(target)


def write_catalog_table_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Students as a managed ORC catalog table, then appended once more; read back by name."""
    table = table or f"students_orc_{uuid.uuid4().hex[:8]}"
    students = read_table(spark, folder, "students")
    save_managed_table(students, table, "orc", "errorifexists")
    save_managed_table(students, table, "orc", "append")
    return spark.table(table)


def write_object_store_job(spark: SparkSession, folder: str, uri: str | None = None) -> DataFrame:
    """Transactions overwritten as CSV at an object-store URI; read back from the URI."""
    uri = uri or "file://" + scratch_dir(spark, "object_store")
    require_object_store_access(spark, uri)
    write_delimited(read_table(spark, folder, "txns"), uri, header=True, mode="overwrite")
    return read_delimited(spark, uri, header=True, schema=TXNS)


def write_phoenix_job(spark: SparkSession, folder: str, target: str | None = None, zk_url: str | None = None) -> DataFrame:
    """Transactions upserted into a store keyed by txnid (one row per key); the store's content.

    With ``zk_url`` the store is the Phoenix table ``target``, else a folder of versioned files.
    """
    rows = reduce_for_upsert(read_table(spark, folder, "txns"), "txnid", TXN_VERSION_ORDER)
    if zk_url:
        phoenix_writer(rows, target or "TXNS", zk_url).save()
        return phoenix_reader(spark, target or "TXNS", zk_url).load().select(*TXNS.fieldNames())
    store = KeyedTable(spark, target or scratch_dir(spark, "txn_store"), "txnid")
    store.upsert(rows)
    return store.read().select(*TXNS.fieldNames())


def write_elasticsearch_job(spark: SparkSession, folder: str, target: str | None = None, nodes: str | None = None) -> DataFrame:
    """Trimmed customers indexed with the customer id as document id; the index's content.

    With ``nodes`` the index is ``target`` of that search cluster, else a folder of versioned files.
    """
    custs = read_table(spark, folder, "custs")
    trimmed = custs.withColumns({c: trim_spaces(c) for c in ("fname", "lname", "prof")})
    rows = reduce_for_upsert(trimmed, "custid", CUSTOMER_VERSION_ORDER)
    if nodes:
        search_index_writer(rows, target or "customers", "custid", nodes).save()
        return search_index_reader(spark, target or "customers", nodes).load().select(*CUSTS.fieldNames())
    index = KeyedTable(spark, target or scratch_dir(spark, "customer_index"), "custid")
    index.upsert(rows)
    return index.read().select(*CUSTS.fieldNames())


MOVIE_REPORT_HEADER = "movieid,moviename,releaseyear,rating,duration"


def write_text_report_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Movies as one comma-delimited text report with a header line; the report's lines read back."""
    target = target or scratch_dir(spark, "movie_report")
    movies = read_table(spark, folder, "movies").select("movieid", "moviename", "releaseyear", "rating", "duration")
    write_text_report(movies, target, MOVIE_REPORT_HEADER)
    return spark.read.text(target)


def read_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions above 100 read through a glob; the filter is pushed into the Parquet scan."""
    return read_parquet(spark, f"{folder.rstrip('/')}/txns.parq*", F.col("amount") > 100)


def source_file_column_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers tagged with the name of the file each row was read from."""
    return with_source_file(read_table(spark, folder, "custs"))


_TXN_TEXT_AS_READ = """
SELECT txnid, nullif(txndate, '') AS txndate, custid, amount, nullif(category, '') AS category,
       nullif(product, '') AS product, nullif(city, '') AS city, nullif(state, '') AS state,
       nullif(paymenttype, '') AS paymenttype
FROM txns
"""

WRITE_CSV_SQL = _TXN_TEXT_AS_READ
WRITE_OBJECT_STORE_SQL = _TXN_TEXT_AS_READ
WRITE_JSON_SQL = "SELECT * FROM employees"
WRITE_PARQUET_SQL = "SELECT * FROM movies"
WRITE_ORC_SQL = "SELECT * FROM custs"
WRITE_PARTITIONED_SQL = "SELECT nullif(state, '') AS state, count(*) AS row_count FROM txns GROUP BY 1"
WRITE_MODES_SQL = "SELECT * FROM custs UNION ALL SELECT * FROM custs"
WRITE_CATALOG_TABLE_SQL = "SELECT * FROM students UNION ALL SELECT * FROM students"

WRITE_PHOENIX_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY txnid ORDER BY amount DESC NULLS LAST, txndate DESC NULLS LAST,
         custid DESC NULLS LAST, category DESC NULLS LAST, product DESC NULLS LAST, city DESC NULLS LAST,
         state DESC NULLS LAST, paymenttype DESC NULLS LAST) AS rn
  FROM txns
)
SELECT txnid, txndate, custid, amount, category, product, city, state, paymenttype FROM r WHERE rn = 1
"""

WRITE_ELASTICSEARCH_SQL = """
WITH t AS (SELECT custid, trim(fname, ' ') AS fname, trim(lname, ' ') AS lname, age, trim(prof, ' ') AS prof FROM custs),
r AS (
  SELECT *, row_number() OVER (PARTITION BY custid ORDER BY fname DESC NULLS LAST, lname DESC NULLS LAST,
         age DESC NULLS LAST, prof DESC NULLS LAST) AS rn
  FROM t
)
SELECT custid, fname, lname, age, prof FROM r WHERE rn = 1
"""

WRITE_TEXT_REPORT_SQL = """
SELECT 'movieid,moviename,releaseyear,rating,duration' AS value
UNION ALL
SELECT concat_ws(',', CAST(movieid AS VARCHAR), coalesce(moviename, ''), coalesce(CAST(releaseyear AS VARCHAR), ''),
                 coalesce(CAST(rating AS VARCHAR), ''), coalesce(CAST(duration AS VARCHAR), ''))
FROM movies
"""

READ_PARQUET_SQL = "SELECT * FROM txns WHERE amount > 100"

SOURCE_FILE_COLUMN_SQL = "SELECT *, 'custs.parquet' AS source_file FROM custs"
