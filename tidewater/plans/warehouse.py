"""Star schema of sales: facts that hold keys, and dimensions whose keys stay the same from load to load.

Every load writes a folder of its own with all five tables, the facts last.  Readers and later loads take the
newest folder whose facts are complete, so a load that stops part-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import trim_spaces
from tidewater.plans.cleansing import CLEAN_TRANSACTIONS_SQL, clean_transactions
from tidewater.session import hadoop_path, saved, scratch_dir
from tidewater.sources.keyed import one_row_per_key
from tidewater.tables import read_table

# Columns that tell the members of each dimension apart.  Customers come last, as they are the most: facts are
# shuffled to meet them, and by then hold keys instead of the other dimensions' texts.
DIMENSIONS = {"product": ["category", "product"], "place": ["city", "state"], "payment": ["paymenttype"], "customer": ["custid"]}
CUSTOMER_FIELDS = ["fname", "lname", "age", "prof"]


def _loads(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """Folder of the newest complete load, if any, and the folder of the next one."""
    root, fs = hadoop_path(spark, path)
    numbers = sorted(int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(root)) if fs.exists(root) else []
    complete = [n for n in numbers if fs.exists(hadoop_path(spark, f"{path}/load={n}/sales/_SUCCESS")[0])]
    return (f"{path}/load={complete[-1]}" if complete else None), f"{path}/load={max(numbers, default=0) + 1}"


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    """Equality of all columns, with NULL equal to NULL."""
    found = F.lit(True)
    for c in columns:
        found = found & left[c].eqNullSafe(right[c])
    return found


def _with_keys(members: DataFrame, known: DataFrame | None, key: str, columns: list[str]) -> DataFrame:
    """Known members with the keys that they have, and new ones with unused keys, which need not be consecutive."""
    if known is None:
        return members.withColumn(key, F.monotonically_increasing_id() + 1)
    known = known.select(*columns, key)
    used = known.agg(F.max(key)).first()[0] or 0
    new = members.join(known, _same(members, known, columns), "left_anti")
    return known.unionByName(new.withColumn(key, F.monotonically_increasing_id() + 1 + used))


def load_sales_warehouse(sales: DataFrame, customers: DataFrame, path: str) -> str:
    """Load clean sales into the warehouse at ``path``; returns the folder of this load.

    Loads must not overlap.  Customer names, ages and professions are those of ``customers`` at this load.
    """
    spark = sales.sparkSession
    before, target = _loads(spark, path)
    sales = saved(sales, "sales_to_load")  # all dimensions and the facts start from these rows
    details = one_row_per_key(customers.withColumns({c: trim_spaces(c) for c in ("fname", "lname", "prof")}), "custid", CUSTOMER_FIELDS)
    facts = sales
    for name, columns in DIMENSIONS.items():
        key, folder = f"{name}_key", f"{target}/{name}"
        known = spark.read.parquet(f"{before}/{name}") if before else None
        members = _with_keys(sales.select(*columns).distinct(), known, key, columns)
        if name == "customer":
            members = members.join(details, "custid", "left")
        members.write.parquet(folder)
        # Read back, so that the facts get the keys that were written even if a task has to run again.
        keys = spark.read.schema(members.schema).parquet(folder).select(key, *columns)
        facts = facts.join(keys, _same(facts, keys, columns)).drop(*(keys[c] for c in columns))
    facts.select("txnid", "txn_date", "amount", *(f"{name}_key" for name in DIMENSIONS)).write.parquet(f"{target}/sales")
    return target


def read_sales(spark: SparkSession, load: str) -> DataFrame:
    """The facts of a load with the values of their dimensions."""
    sales = spark.read.parquet(f"{load}/sales")
    for name in reversed(DIMENSIONS):  # customers while the facts are still narrow
        sales = sales.join(spark.read.parquet(f"{load}/{name}"), f"{name}_key")
    return sales.select("txnid", "txn_date", "amount", "customer_key", "custid", *CUSTOMER_FIELDS, "product_key", "category", "product",
                        "place_key", "city", "state", "payment_key", "paymenttype")


def load_sales_warehouse_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the clean transactions into a star schema and read them back through its keys."""
    sales = clean_transactions(read_table(spark, folder, "txns")).where(F.col("problem").isNull()).drop("problem")
    return read_sales(spark, load_sales_warehouse(sales, read_table(spark, folder, "custs"), target or scratch_dir(spark, "sales_warehouse")))


# Keys are free, so they are left out here.
LOAD_SALES_WAREHOUSE_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
t AS (SELECT custid, trim(fname, ' ') AS fname, trim(lname, ' ') AS lname, age, trim(prof, ' ') AS prof FROM custs),
d AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY custid ORDER BY fname DESC NULLS LAST, lname DESC NULLS LAST,
                                             age DESC NULLS LAST, prof DESC NULLS LAST) = 1
)
SELECT txnid, txn_date, amount, c.custid, fname, lname, age, prof, category, product, city, state, paymenttype
FROM c LEFT JOIN d ON c.custid = d.custid WHERE problem IS NULL
"""
