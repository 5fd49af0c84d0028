"""Raw feeds made into clean tables, with doubtful rows set aside instead of dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_sale_date
from tidewater.functions.numbers import cents
from tidewater.functions.text import trim_spaces
from tidewater.operators.records import CUSTOMER_HEADER
from tidewater.session import scratch_dir
from tidewater.tables import TXN_FIELDS, read_table

CLEAN_FIELDS = ["txnid", "txn_date", *TXN_FIELDS[2:]]
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def clean_transactions(txns: DataFrame) -> DataFrame:
    """Transactions in one uniform writing, each once, with ``problem`` naming what makes a row doubtful.

    Rows that only differ in date layout, outer spaces or letter case are one row.  An id that still has
    several rows is a conflict, as nothing tells which one is right: its least and its greatest row differ.
    One aggregate finds both, so callers that want sound rows only shuffle the table once, and an id with
    very many rows costs one row a task.  The rows in conflict come from a join, which Spark can split.
    """
    uniform = txns.select(
        "txnid", parse_sale_date("txndate").alias("txn_date"), "custid", cents("amount").alias("amount"), "category", "product", "city",
        F.initcap(trim_spaces("state")).alias("state"), F.lower(trim_spaces("paymenttype")).alias("paymenttype"))
    row = F.struct(*CLEAN_FIELDS[1:])
    nameless = F.when(F.col("txnid").isNull(), row).alias("nameless")  # rows without an id don't contradict each other
    ids = uniform.groupBy("txnid", nameless).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    agreed = F.col("least") == F.col("greatest")
    problem = F.when(F.col("txn_date").isNull(), "no date").when(F.col("amount").isNull(), "no amount")
    single = ids.where(agreed).select("txnid", "least.*").withColumn("problem", problem)
    conflicts = uniform.join(ids.where(~agreed).select("txnid"), "txnid", "left_semi").distinct()
    return single.unionByName(conflicts.withColumn("problem", F.lit("conflict")))


def write_clean_transactions(rows: DataFrame, path: str) -> tuple[str, str]:
    """Write sound and doubtful rows in one pass; returns the folders of the two tables.

    The first is partitioned by ``sale_month``, the second by ``problem``.
    """
    sound = F.col("problem").isNull()
    rows = rows.withColumns({"kind": F.when(sound, "sound").otherwise("quarantine"),
                             "part": F.when(sound, F.date_format("txn_date", "yyyy-MM")).otherwise(F.col("problem"))})
    rows.hint("rebalance", "kind", "part").write.partitionBy("kind", "part").parquet(path)
    return f"{path}/kind=sound", f"{path}/kind=quarantine"


def clean_transactions_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean transactions by sale month and doubtful ones with their problem; both as read back."""
    target = target or scratch_dir(spark, "clean_transactions")
    rows = clean_transactions(read_table(spark, folder, "txns"))
    write_clean_transactions(rows, target)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def quoted_fields(line: Column | str) -> Column:
    """Fields of a comma-separated line; a field in double quotes may hold commas and doubled quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)(?=,|\z)'), F.lit(1))
    return F.transform(raw, lambda f: F.when(f.rlike(r'(?s)^".*"\z') & (F.length(f) > 1), F.replace(
        F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def customer_lines(lines: DataFrame) -> DataFrame:
    """Landed customer lines with ``customer``, the typed record, NULL for lines that cannot be used."""
    field = lambda i: F.nullif(F.get("fields", F.lit(i)), F.lit(""))
    number = lambda i, kind: F.when(field(i).rlike(WHOLE_NUMBER), field(i).try_cast(kind))
    record = F.struct(number(0, "bigint").alias("custid"), field(1).alias("fname"), field(2).alias("lname"), number(3, "int").alias("age"), field(4).alias("prof"))
    usable = (F.size("fields") == 5) & record["custid"].isNotNull() & (field(3).isNull() | record["age"].isNotNull())
    return lines.withColumn("fields", quoted_fields(F.col("value"))).select(*lines.columns, F.when(usable, record).alias("customer"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold text but no usable customer, headers aside."""
    return (customer_lines(lines).where(F.col("customer").isNull() & ~F.col("value").isin("", CUSTOMER_HEADER))
            .select("file_name", "line_no", "value"))


def refresh_customer_master(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """The customer master with each landed customer's newest usable line in place of all its rows.

    ``source_file`` names the line's file; customers that did not land keep their rows as they are.  The
    newest line is found by an aggregate, so a customer that lands in every file costs one row a task.
    """
    newest = (customer_lines(lines).where(F.col("customer").isNotNull())
              .groupBy(F.col("customer.custid").alias("id"))
              .agg(F.max_by(F.struct("customer", "file_name"), F.struct("file_time", "file_name", "line_no")).alias("newest")))
    fields = ["custid", "fname", "lname", "age", "prof"]
    kept = customers.select(*fields).join(newest.select(F.col("id").alias("custid")), "custid", "left_anti")
    return (kept.withColumn("source_file", F.lit(None).cast("string"))
            .unionByName(newest.select("newest.customer.*", F.col("newest.file_name").alias("source_file"))))


def refresh_customer_master_job(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """The refreshed customer master; lines that cannot be used go to a quarantine table."""
    lines = read_table(spark, folder, "landing_lines")
    rejected_lines(lines).write.parquet(quarantine or scratch_dir(spark, "rejected_customer_lines"))
    return refresh_customer_master(read_table(spark, folder, "custs"), lines)


CLEAN_TRANSACTIONS_SQL = """
WITH u AS (
  SELECT DISTINCT txnid,
         CASE WHEN regexp_full_match(txndate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(txndate, '%m-%d-%Y')
              WHEN regexp_full_match(txndate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(txndate, '%Y-%m-%d') END::DATE AS txn_date,
         custid, round(amount::DOUBLE, 2)::DECIMAL(38, 2) AS amount, category, product, city,
         list_aggregate(list_transform(string_split(trim(state, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') AS state,
         lower(trim(paymenttype, ' ')) AS paymenttype
  FROM txns
)
SELECT *, CASE WHEN count(*) OVER (PARTITION BY txnid) > 1 THEN 'conflict' WHEN txn_date IS NULL THEN 'no date'
               WHEN amount IS NULL THEN 'no amount' END AS problem
FROM u
"""

REFRESH_CUSTOMER_MASTER_SQL = r"""
WITH q AS (  -- commas inside quotes become a control character, so that lines can be split
  SELECT *, string_split(list_aggregate(list_transform(string_split(value, '"'),
           lambda part, i: CASE WHEN i % 2 = 0 THEN replace(part, ',', chr(1)) ELSE part END), 'string_agg', ''), ',') AS f
  FROM landing_lines
), v AS (
  SELECT try_cast(f[1] AS BIGINT) AS custid, nullif(replace(f[2], chr(1), ','), '') AS fname, nullif(replace(f[3], chr(1), ','), '') AS lname,
         try_cast(nullif(f[4], '') AS INTEGER) AS age, nullif(replace(f[5], chr(1), ','), '') AS prof, file_name, file_time, line_no
  FROM q WHERE len(f) = 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND (f[4] = '' OR regexp_full_match(f[4], '[+-]?[0-9]+'))
), n AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY custid ORDER BY file_time DESC, file_name DESC, line_no DESC) = 1
)
SELECT custid, fname, lname, age, prof, NULL AS source_file FROM custs WHERE custid NOT IN (SELECT custid FROM n)
UNION ALL SELECT custid, fname, lname, age, prof, file_name FROM n
"""
