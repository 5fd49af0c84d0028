"""Profiles of raw tables: what each column lacks, repeats and ranges over."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import use_utc
from tidewater.tables import SCHEMAS, read_table


def profile_column(table: DataFrame, name: str) -> DataFrame:
    """One row about a column; an empty table gives a row too.

    Equal values are counted first, within each task and then over all, so a value that most rows hold costs
    one row per task, and only this column is read.
    """
    kind = table.schema[name].dataType
    value, rows = F.col("value"), F.col("rows")
    values = table.select(F.col(f"`{name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    total = lambda of: F.coalesce(F.sum(F.when(of, rows)), F.lit(0))
    extreme = lambda pick, kinds, target: (pick(value.cast(target)) if isinstance(kind, kinds) else F.lit(None).cast(target))
    blank: Column = F.trim(value) == "" if isinstance(kind, T.StringType) else F.lit(False)
    times = (T.DateType, T.TimestampType)
    return values.agg(
        total(F.lit(True)).alias("row_count"), total(value.isNull()).alias("nulls"), total(blank).alias("blanks"),
        F.count_if(value.isNotNull()).alias("distinct_values"), F.coalesce(F.max(F.when(value.isNotNull(), rows)), F.lit(0)).alias("top_rows"),
        extreme(F.min, T.NumericType, "double").alias("smallest"), extreme(F.max, T.NumericType, "double").alias("largest"),
        extreme(F.min, times, "timestamp").alias("earliest"), extreme(F.max, times, "timestamp").alias("latest"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and top-level column; dates count as their midnight in the session's time zone."""
    rows = [profile_column(table, column).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
            for name, table in tables.items() for column in table.columns]
    return reduce(DataFrame.unionByName, rows)


def profile_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of all raw tables."""
    use_utc(spark)
    return profile_tables({name: read_table(spark, folder, name) for name in SCHEMAS})
