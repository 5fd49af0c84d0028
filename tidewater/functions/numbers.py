"""Numeric column expressions: exact money, rounding, bands, factorial and primality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.tables import read_table

MONEY = "decimal(38,2)"

# Age bands of the customer reports: upper bounds (exclusive) and their labels; older is 'Very Old'.
AGE_BAND_BOUNDS = (20, 40, 60)
AGE_BAND_LABELS = ("Child", "Young", "Old")
AGE_BAND_REST = "Very Old"

# Discount percentage by age: under 10 gives 5, under 20 gives 10, under 40 gives 15,
# under 60 gives 20, otherwise 25.
DISCOUNT_BOUNDS = (10, 20, 40, 60)
DISCOUNT_VALUES = (5, 10, 15, 20)
DISCOUNT_REST = 25

_FALL_THROUGH = object()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(col: Column | str) -> Column:
    """A float amount as its exact two-decimal value (rounded half up to cents)."""
    return _col(col).cast(MONEY)


def round_half_up(col: Column | str) -> Column:
    """Round to a whole number with halves going up (``floor(x + 0.5)``), kept as money."""
    return F.floor(_col(col) + F.lit(0.5).cast("decimal(2,1)")).cast(MONEY)


def band(col: Column | str, bounds: Sequence, labels: Sequence, rest, null_result=_FALL_THROUGH) -> Column:
    """``labels[i]`` for the first ``col < bounds[i]``, else ``rest``.

    By default a NULL value fails every comparison and falls through to ``rest``; pass
    ``null_result`` (for example ``None``) to give NULL its own result.
    """
    if len(bounds) != len(labels):
        raise ValueError("bounds and labels differ in length")
    col = _col(col)
    expr = None
    if null_result is not _FALL_THROUGH:
        expr = F.when(col.isNull(), F.lit(null_result))
    for bound, label in zip(bounds, labels):
        expr = F.when(col < bound, F.lit(label)) if expr is None else expr.when(col < bound, F.lit(label))
    return expr.otherwise(F.lit(rest))


def age_band(age: Column | str) -> Column:
    """Child / Young / Old / Very Old; a NULL age lands in Very Old."""
    return band(age, AGE_BAND_BOUNDS, AGE_BAND_LABELS, AGE_BAND_REST)


def age_discount(age: Column | str) -> Column:
    """Discount percentage by age band; NULL age gives NULL."""
    return band(age, DISCOUNT_BOUNDS, DISCOUNT_VALUES, DISCOUNT_REST, null_result=None).cast("int")


def factorial(col: Column | str) -> Column:
    """``n!`` as a 64-bit integer for 0..20; NULL for NULL, negative or larger values."""
    return F.factorial(_col(col))


def is_prime(col: Column | str) -> Column:
    """True for integers >= 2 with no divisor in ``2..floor(sqrt(n))``; NULL stays NULL."""
    n = _col(col).cast("long")
    limit = F.floor(F.sqrt(n)).cast("long")
    trial = F.forall(F.sequence(F.lit(2).cast("long"), limit), lambda d: n % d != 0)
    return (F.when(n.isNull(), F.lit(None).cast("boolean"))
            .when(n < 2, F.lit(False))
            .when(n < 4, F.lit(True))
            .when(n % 2 == 0, F.lit(False))
            .otherwise(trial))


def row_total(columns: Sequence[str]) -> Column:
    """Sum across columns of one row; NULL when any of them is NULL."""
    total = F.col(columns[0])
    for c in columns[1:]:
        total = total + F.col(c)
    return total


# ---------------------------------------------------------------- jobs over a table folder

def row_arithmetic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total of the three marks per submission and whether it is even."""
    marks = read_table(spark, folder, "marks")
    total = row_total(["m1", "m2", "m3"])
    return marks.select("studid", "m1", "m2", "m3", total.alias("total"), (total % 2 == 0).alias("is_even"))


def factorial_column_job(spark: SparkSession, folder: str) -> DataFrame:
    """Factorial of each customer's age (NULL outside 0..20)."""
    custs = read_table(spark, folder, "custs")
    return custs.select("custid", "age", factorial("age").alias("age_factorial"))


def age_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers labelled Child, Young, Old or Very Old by age (NULL age: Very Old)."""
    custs = read_table(spark, folder, "custs")
    return custs.select("custid", "age", age_band("age").alias("band"))


def udf_discount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Discount by age through the user function ``age_discount`` (a native column expression)."""
    custs = read_table(spark, folder, "custs")
    return custs.select("custid", "age", age_discount("age").alias("discount"))


def udf_is_prime_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movie durations flagged prime through the primality function."""
    movies = read_table(spark, folder, "movies")
    return movies.select("movieid", "duration", is_prime("duration").alias("is_prime"))


FACTORIAL_COLUMN_SQL = """
SELECT custid, age, CASE WHEN age BETWEEN 0 AND 20 THEN CAST(factorial(age) AS BIGINT) END AS age_factorial FROM custs
"""

AGE_BANDS_SQL = """
SELECT custid, age, CASE WHEN age < 20 THEN 'Child' WHEN age < 40 THEN 'Young' WHEN age < 60 THEN 'Old'
                         ELSE 'Very Old' END AS band
FROM custs
"""

UDF_DISCOUNT_SQL = """
SELECT custid, age, CAST(CASE WHEN age IS NULL THEN NULL WHEN age < 10 THEN 5 WHEN age < 20 THEN 10
                              WHEN age < 40 THEN 15 WHEN age < 60 THEN 20 ELSE 25 END AS INTEGER) AS discount
FROM custs
"""

UDF_IS_PRIME_SQL = """
SELECT movieid, duration,
       CASE WHEN duration IS NULL THEN NULL WHEN duration < 2 THEN false
            ELSE len(list_filter(range(2, CAST(floor(sqrt(duration)) AS BIGINT) + 1), lambda d: duration % d = 0)) = 0
       END AS is_prime
FROM movies
"""

ROW_ARITHMETIC_SQL = """
SELECT studid, m1, m2, m3, m1 + m2 + m3 AS total, (m1 + m2 + m3) % 2 = 0 AS is_even FROM marks
"""
