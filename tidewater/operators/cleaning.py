"""Column-level cleaning and shaping of tables: NULL handling, trimming, renames, casts, schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import full_name, positional_line, trim_spaces
from tidewater.tables import read_table

# Record type that customer rows are bound to by conform_schema_job.
CUSTOMER_RECORD = T.StructType([
    T.StructField("custid", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("fname", T.StringType()),
    T.StructField("prof", T.StringType()),
])


def fill_nulls(df: DataFrame, text_value: str = "NA", number_value: int = 0,
               subset: Sequence[str] | None = None) -> DataFrame:
    """NULL text becomes ``text_value`` and NULL numbers ``number_value``; other values stay."""
    return df.fillna(text_value, subset=subset).fillna(number_value, subset=subset)


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL in any column (or any column of ``subset``)."""
    return df.dropna(how="any", subset=subset)


def flag_nulls(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag`` = column IS NULL; filter on it to split the table in two."""
    return df.withColumn(flag, F.col(column).isNull())


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces from the named text columns."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def edit_columns(df: DataFrame, constants: dict, derived: dict, renames: dict, drops: Sequence[str]) -> DataFrame:
    """Add constant and derived columns, rename, then drop (names match without regard to case)."""
    out = df.withColumns({**{k: F.lit(v) for k, v in constants.items()}, **derived})
    out = out.withColumnsRenamed(renames)
    return out.drop(*drops)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to a record type by column name (case-insensitive), in the type's order.

    A declared column missing from ``df`` raises at once instead of being filled with NULL, and
    a value that does not fit its declared type raises when the rows are computed.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"declared columns missing from the input: {missing}")
    cols = []
    source_types = dict(df.dtypes)
    for field in schema.fields:
        src = by_lower[field.name.lower()]
        value = F.col(src)
        if source_types[src] != field.dataType.simpleString():
            converted = value.try_cast(field.dataType)
            value = F.when(value.isNotNull() & converted.isNull(), F.raise_error(
                F.concat(F.lit(f"value of {src} does not fit {field.dataType.simpleString()}: "),
                         value.cast("string")))).otherwise(converted)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def add_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a unique, non-consecutive 64-bit id (partition index in the high bits)."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def texas_mid_range_or_cash() -> Column:
    """(state = 'Texas' and 100 <= amount <= 500) or paymenttype = 'cash', as a column predicate.

    SQL three-valued logic applies: an unknown comparison drops the row unless the other side of
    the OR is true.  Text compares exactly; the float amount compares against 100 and 500.
    """
    in_range = (F.col("state") == "Texas") & (F.col("amount") >= 100) & (F.col("amount") <= 500)
    return in_range | (F.col("paymenttype") == "cash")


# The same predicate as SQL text, for callers that keep filters in configuration.
TEXAS_MID_RANGE_OR_CASH = "(state = 'Texas' AND amount >= 100 AND amount <= 500) OR paymenttype = 'cash'"


def filter_predicate(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate (a column or SQL text) is true; Parquet scans get it pushed down."""
    return df.where(predicate)


def select_alias(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Choose columns and give them new names (``{source: alias}``, in that order)."""
    return df.select(*[F.col(src).alias(alias) for src, alias in names.items()])


def repartition_rows(df: DataFrame, partitions: int, shrink_to: int | None = None) -> DataFrame:
    """Spread rows over ``partitions`` (a shuffle), optionally merging down to ``shrink_to`` without one."""
    out = df.repartition(partitions)
    return out.coalesce(shrink_to) if shrink_to else out


# ---------------------------------------------------------------- jobs over a table folder

def select_alias_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with chosen columns under new names."""
    txns = read_table(spark, folder, "txns")
    return select_alias(txns, {"txnid": "id", "txndate": "sold_on", "amount": "sale_amount", "paymenttype": "paid_by"})


def repartition_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers spread over 16 partitions and merged to 4, rows unchanged."""
    return repartition_rows(read_table(spark, folder, "custs"), 16, 4)


def filter_predicate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions matching (Texas and 100..500) or cash, as a column predicate."""
    return filter_predicate(read_table(spark, folder, "txns"), texas_mid_range_or_cash())


def filter_predicate_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """The same transaction predicate given as SQL text."""
    return filter_predicate(read_table(spark, folder, "txns"), TEXAS_MID_RANGE_OR_CASH)


def fill_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with NULL text as 'NA' and NULL numbers as 0."""
    return fill_nulls(read_table(spark, folder, "custs"))


def drop_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with no NULL in any column."""
    return drop_nulls(read_table(spark, folder, "custs"))


def filter_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers flagged by whether their profession is missing."""
    return flag_nulls(read_table(spark, folder, "custs"), "prof", "prof_missing")


def trim_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with leading and trailing spaces stripped from text columns."""
    return trim_columns(read_table(spark, folder, "custs"), ["fname", "lname", "prof"])


def edit_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a constant and a derived column, a rename, and a case-insensitive drop."""
    custs = read_table(spark, folder, "custs")
    return edit_columns(custs, constants={"source": "custs"}, derived={"is_adult": F.col("age") >= 18},
                        renames={"prof": "profession"}, drops=["LNAME"])


def cast_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer id as decimal text and age as a 64-bit integer."""
    custs = read_table(spark, folder, "custs")
    return custs.select("custid", F.col("custid").cast("string").alias("custid_text"),
                        F.col("age").cast("bigint").alias("age_long"))


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers bound to the (custid, age, fname, prof) record type by column name."""
    return conform_schema(read_table(spark, folder, "custs"), CUSTOMER_RECORD)


def add_row_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with a unique, non-consecutive 64-bit row id in front."""
    return add_row_id(read_table(spark, folder, "txns"))


def concat_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer full name from first and last name, NULL when either is NULL."""
    custs = read_table(spark, folder, "custs")
    return custs.select("custid", full_name("fname", "lname").alias("full_name"))


def join_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer as one comma-delimited line keeping every field's position."""
    custs = read_table(spark, folder, "custs")
    return custs.select("custid", positional_line(["custid", "fname", "lname", "age", "prof"]).alias("line"))


FILL_NULLS_SQL = """
SELECT coalesce(custid, 0) AS custid, coalesce(fname, 'NA') AS fname, coalesce(lname, 'NA') AS lname,
       coalesce(age, 0) AS age, coalesce(prof, 'NA') AS prof
FROM custs
"""

DROP_NULLS_SQL = """
SELECT * FROM custs
WHERE custid IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL AND age IS NOT NULL AND prof IS NOT NULL
"""

FILTER_NULLS_SQL = "SELECT *, prof IS NULL AS prof_missing FROM custs"

TRIM_COLUMNS_SQL = """
SELECT custid, trim(fname, ' ') AS fname, trim(lname, ' ') AS lname, age, trim(prof, ' ') AS prof FROM custs
"""

EDIT_COLUMNS_SQL = """
SELECT custid, fname, age, prof AS profession, 'custs' AS source, age >= 18 AS is_adult FROM custs
"""

CAST_COLUMNS_SQL = "SELECT custid, CAST(custid AS VARCHAR) AS custid_text, CAST(age AS BIGINT) AS age_long FROM custs"

CONFORM_SCHEMA_SQL = "SELECT custid, age, fname, prof FROM custs"

CONCAT_COLUMNS_SQL = """
SELECT custid, CASE WHEN fname IS NULL OR lname IS NULL THEN NULL ELSE fname || ' ' || lname END AS full_name
FROM custs
"""

JOIN_FIELDS_SQL = """
SELECT custid, concat_ws(',', coalesce(CAST(custid AS VARCHAR), ''), coalesce(fname, ''), coalesce(lname, ''),
                         coalesce(CAST(age AS VARCHAR), ''), coalesce(prof, '')) AS line
FROM custs
"""

FILTER_PREDICATE_SQL = f"SELECT * FROM txns WHERE {TEXAS_MID_RANGE_OR_CASH}"

SELECT_ALIAS_SQL = "SELECT txnid AS id, txndate AS sold_on, amount AS sale_amount, paymenttype AS paid_by FROM txns"

REPARTITION_ROWS_SQL = "SELECT * FROM custs"
