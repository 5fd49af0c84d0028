"""Expressions over structs, arrays and JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import fill_template
from tidewater.operators.aggregates import distinct_count_per_group
from tidewater.tables import read_table

# Request URL template filled per employee; placeholders name address fields.
WEATHER_URL_TEMPLATE = "https://weather.example.invalid/now?city=[city]&state=[state]&zip=[zipcode]"


def element(array: Column | str, index: int) -> Column:
    """Zero-based element; past the end, empty or NULL arrays give NULL (never an error)."""
    return F.get(F.col(array) if isinstance(array, str) else array, index)


def json_object(fields: Sequence[tuple[str, Column]]) -> Column:
    """A compact JSON object with the given member names, in order; NULL members are omitted."""
    return F.to_json(F.struct(*[value.alias(name) for name, value in fields]))


def filter_records(df: DataFrame, predicate) -> DataFrame:
    """Keep rows for which ``predicate(record)`` is true, ``record`` being the whole row as a struct.

    The predicate builds a column expression, so it runs inside generated code; an unknown
    (NULL) result drops the row.
    """
    record = F.struct(*[F.col(c) for c in df.columns])
    return df.where(F.coalesce(predicate(record), F.lit(False)))


def filter_records_vectorized(df: DataFrame, predicate) -> DataFrame:
    """Keep rows for which an opaque Python ``predicate(pandas.DataFrame) -> boolean Series`` is true.

    Runs on Arrow batches inside the tasks (``mapInPandas``), keeping the schema; use
    :func:`filter_records` when the predicate can be written as a column expression.
    """
    def keep(batches):
        for pdf in batches:
            mask = predicate(pdf).fillna(False).astype(bool)
            yield pdf[mask.values]
    return df.mapInPandas(keep, df.schema)


def texas_spark_employee(record: Column) -> Column:
    """Employees whose address state is exactly 'Texas' and who list the skill 'spark'."""
    return (record["address"]["state"] == F.lit("Texas")) & F.array_contains(record["skills"], F.lit("spark"))


# ---------------------------------------------------------------- jobs over a table folder

# Member names of a transaction encoded as a JSON object of text fields, in order.
TXN_JSON_MEMBERS = ("txnid", "txndate", "custid", "amt", "category", "product", "city", "state", "ptype")


def encode_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's nine fields as one JSON object of strings (NULL members omitted)."""
    txns = read_table(spark, folder, "txns")
    fields = [(name, F.col(col).cast("string")) for name, col in zip(TXN_JSON_MEMBERS, txns.columns)]
    return txns.select("txnid", json_object(fields).alias("json"))


def struct_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employee address fields selected by dotted path."""
    emps = read_table(spark, folder, "employees")
    return emps.select("empid", "empname", F.col("address.city").alias("city"),
                       F.col("address.state").alias("state"), F.col("address.zipcode").alias("zipcode"))


def array_elements_job(spark: SparkSession, folder: str) -> DataFrame:
    """First and third skill of each employee by zero-based position, NULL when absent."""
    emps = read_table(spark, folder, "employees")
    return emps.select("empid", element("skills", 0).alias("first_skill"), element("skills", 2).alias("third_skill"))


def explode_array_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per skill of each employee with its zero-based position."""
    emps = read_table(spark, folder, "employees")
    return emps.select("empid", F.posexplode("skills").alias("pos", "skill"))


def employee_skill_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct employees per (address state, skill); a skill repeated in one list counts once."""
    emps = read_table(spark, folder, "employees")
    skills = emps.select("empid", F.col("address.state").alias("state"), F.explode("skills").alias("skill"))
    return distinct_count_per_group(skills.where(F.col("skill").isNotNull()), ["state", "skill"], "empid", "employees")


def udf_record_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employees in Texas who list the skill 'spark', by a predicate over the whole record."""
    return filter_records(read_table(spark, folder, "employees"), texas_spark_employee)


def fill_template_job(spark: SparkSession, folder: str, template: str = WEATHER_URL_TEMPLATE) -> DataFrame:
    """Weather request URL per employee from a template filled with encoded address fields."""
    emps = read_table(spark, folder, "employees")
    values = {name: F.col(f"address.{name}") for name in ("city", "state", "zipcode")}
    return emps.select("empid", fill_template(template, values).alias("url"))


STRUCT_FIELDS_SQL = """
SELECT empid, empname, address.city AS city, address.state AS state, address.zipcode AS zipcode FROM employees
"""

ARRAY_ELEMENTS_SQL = "SELECT empid, skills[1] AS first_skill, skills[3] AS third_skill FROM employees"

EXPLODE_ARRAY_SQL = """
SELECT empid, CAST(unnest(generate_series(0, len(skills) - 1)) AS INTEGER) AS pos, unnest(skills) AS skill
FROM employees WHERE len(skills) > 0
"""

EMPLOYEE_SKILL_COUNTS_SQL = """
SELECT state, skill, count(DISTINCT empid) AS employees
FROM (SELECT empid, address.state AS state, unnest(skills) AS skill FROM employees)
WHERE skill IS NOT NULL GROUP BY state, skill
"""

UDF_RECORD_FILTER_SQL = """
SELECT * FROM employees WHERE address.state = 'Texas' AND list_contains(skills, 'spark')
"""


def decode_json_inferred(df: DataFrame, json_col: str, staging_dir: str, keep: tuple[str, ...] = (),
                         columns: list[str] | None = None) -> DataFrame:
    """Decode JSON text into nested columns with a schema inferred from the texts.

    ``from_json`` needs a schema; to infer one, the texts are staged once as JSON lines and the
    JSON reader infers over them (a distributed scan of every text), then every text is decoded
    with it.  Line breaks inside a text become spaces in the staged copy; a NULL text keeps its row
    with NULL members.  A member named like a kept column gets the prefix ``reply_``.
    """
    one_line = F.regexp_replace(F.col(json_col), r"[\r\n]+", " ")
    df.select(one_line.alias("value")).where("value IS NOT NULL").write.mode("errorifexists").text(staging_dir)
    schema = df.sparkSession.read.json(staging_dir).schema
    decoded = df.select(*keep, F.from_json(F.col(json_col), schema).alias("__doc"))
    names = columns or [f.name for f in schema.fields]
    return decoded.select(*keep, *[F.col(f"__doc.{n}").alias(f"reply_{n}" if n in keep else n) for n in names])
