"""Functions registered by name so that SQL text can call them.

The age discount is registered as a SQL function (``CREATE TEMPORARY FUNCTION .. RETURN``):
Catalyst inlines its body, so calling it from SQL costs the same as writing the CASE by hand
and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.numbers import DISCOUNT_BOUNDS, DISCOUNT_REST, DISCOUNT_VALUES
from tidewater.tables import read_table


def discount_function_sql(name: str = "age_discount") -> str:
    """DDL of the discount as a SQL function of an INT age (NULL age gives NULL)."""
    arms = " ".join(f"WHEN age < {b} THEN {v}" for b, v in zip(DISCOUNT_BOUNDS, DISCOUNT_VALUES))
    return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age INT) RETURNS INT "
            f"RETURN CASE WHEN age IS NULL THEN NULL {arms} ELSE {DISCOUNT_REST} END")


def register_vectorized(spark: SparkSession, name: str, fn, return_type: str) -> None:
    """Register a Python function of pandas Series for SQL, evaluated on Arrow batches.

    For logic SQL cannot express; anything SQL can express should be a SQL function instead,
    which stays in generated code.
    """
    from pyspark.sql.functions import pandas_udf

    spark.udf.register(name, pandas_udf(fn, return_type))


def register_discount(spark: SparkSession, name: str = "age_discount") -> None:
    spark.sql(discount_function_sql(name))


# Customers per profession and discount, calling the registered function from SQL.
DISCOUNT_BY_PROFESSION_SQL = """
SELECT prof, age_discount(age) AS discount, count(*) AS customers
FROM custs
GROUP BY prof, age_discount(age)
"""


def udf_sql_registered_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per profession and discount, calling the registered SQL function."""
    register_discount(spark)
    read_table(spark, folder, "custs").createOrReplaceTempView("custs")
    return spark.sql(DISCOUNT_BY_PROFESSION_SQL)


UDF_SQL_REGISTERED_SQL = """
SELECT prof, CAST(CASE WHEN age IS NULL THEN NULL WHEN age < 10 THEN 5 WHEN age < 20 THEN 10 WHEN age < 40 THEN 15
                       WHEN age < 60 THEN 20 ELSE 25 END AS INTEGER) AS discount, count(*) AS customers
FROM custs GROUP BY 1, 2
"""
