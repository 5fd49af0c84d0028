"""Grouping and counting.

Every aggregate here is a plain ``groupBy``/``agg`` (or grouping sets), so Spark combines
partial results map-side before the shuffle: a hot key costs one partial row per task, not
one row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import MONEY, cents, round_half_up
from tidewater.functions.text import split_literal
from tidewater.tables import read_table

# Log levels in the order they are tested; the first one found in a line wins.
LOG_LEVELS = ("INFO", "WARN", "ERROR")


def word_count(df: DataFrame, value_col: str = "value", delimiter: str = ",", skip_empty: bool = False,
               word_col: str = "word") -> DataFrame:
    """Split every line on a literal delimiter and count each distinct token (case-sensitive)."""
    words = df.select(F.explode(split_literal(value_col, delimiter)).alias(word_col))
    if skip_empty:
        words = words.where(F.col(word_col) != "")
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias("count"))


def group_stats(df: DataFrame, keys: Sequence[str], measure: str, detail_level: str = "detail",
                overall_level: str = "all") -> DataFrame:
    """Exact money total, largest and smallest value per key combination and over everything.

    One scan computes both levels with grouping sets; a placeholder row merged into the overall
    group by a second, small aggregate keeps the overall row for an empty input (grouping sets
    alone return no row then) without splitting the plan into branches that rescan the input.
    """
    keys = list(keys)
    spark = df.sparkSession
    sets = df.groupingSets([keys, []], *keys).agg(
        F.sum(cents(measure)).alias("total"),
        F.max(measure).alias("max_value"),
        F.min(measure).alias("min_value"),
        F.grouping_id().alias("__gid"),
    )
    overall_gid = (1 << len(keys)) - 1
    placeholder = spark.range(1).select(
        *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
        F.lit(None).cast(sets.schema["total"].dataType).alias("total"),
        F.lit(None).cast(sets.schema["max_value"].dataType).alias("max_value"),
        F.lit(None).cast(sets.schema["min_value"].dataType).alias("min_value"),
        F.lit(overall_gid).cast(sets.schema["__gid"].dataType).alias("__gid"))
    merged = sets.unionByName(placeholder).groupBy("__gid", *keys).agg(
        F.sum("total").alias("total"), F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"))
    level = F.when(F.col("__gid") == 0, F.lit(detail_level)).otherwise(F.lit(overall_level))
    return merged.select(level.alias("level"), *keys, "total", "max_value", "min_value")


def count_having(df: DataFrame, key: str, more_than: int, count_col: str = "cnt") -> DataFrame:
    """Rows per key value, keeping counts above ``more_than``, key descending with NULL last."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > more_than)
            .orderBy(F.col(key).desc_nulls_last()))


def log_level_counts(df: DataFrame, value_col: str = "value", levels: Sequence[str] = LOG_LEVELS) -> DataFrame:
    """Lines per level, testing levels in order (first substring match wins); zero counts kept.

    A single global aggregate (always one row, even on empty input) is unpivoted to one row per level.
    """
    value = F.col(value_col)
    level = None
    for name in levels:
        level = F.when(value.contains(name), F.lit(name)) if level is None else level.when(
            value.contains(name), F.lit(name))
    counted = df.select(level.alias("__level")).agg(
        *[F.count_if(F.col("__level") == name).alias(f"n{i}") for i, name in enumerate(levels)])
    pairs = ", ".join(f"'{name}', n{i}" for i, name in enumerate(levels))
    return counted.select(F.expr(f"stack({len(levels)}, {pairs}) AS (level, lines)"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev (sample), min and max of numeric columns as doubles, one pass."""
    stats = ("count", "mean", "stddev", "min", "max")
    funcs = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = [funcs[s](c).cast("double").alias(f"{s}__{c}") for s in stats for c in columns]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{s}', " + ", ".join(f"`{s}__{c}`" for c in columns) for s in stats)
    names = ", ".join(["summary", *columns])
    return wide.select(F.expr(f"stack({len(stats)}, {rows}) AS ({names})"))


def latest_of_repeated_keys(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Latest non-NULL date and row count of each key that has more than one row."""
    return (df.groupBy(key).agg(F.max(date_col).alias("latest_date"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def top_by_count(df: DataFrame, group_keys: Sequence[str], item: str, count_col: str = "transactions") -> DataFrame:
    """Per group, the non-NULL ``item`` with the most rows; ties go to the smallest item.

    With no group keys this is one global pick (no row when every item is NULL).

    Counting per (group, item) is map-side combined; the per-group pick is a second small
    aggregate over those counts, never a sort of raw rows.
    """
    group_keys = list(group_keys)
    counts = (df.where(F.col(item).isNotNull()).groupBy(*group_keys, item)
              .agg(F.count(F.lit(1)).alias("__n")))
    best = counts.groupBy(*group_keys).agg(
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col(item).alias("item"))).alias("__best"))
    best = best.where(F.col("__best").isNotNull())
    return best.select(*group_keys, F.col("__best.item").alias(item),
                       (-F.col("__best.neg")).alias(count_col))


def distinct_count_per_group(df: DataFrame, group_keys: Sequence[str], entity: str, count_col: str) -> DataFrame:
    """Number of distinct ``entity`` values per group (deduplicate, then count)."""
    return (df.select(*group_keys, entity).distinct()
            .groupBy(*group_keys).agg(F.count(F.lit(1)).alias(count_col)))


def global_sum_count(df: DataFrame, measure: str) -> DataFrame:
    """Exact money total (rounded half up to a whole number, 0 when empty) and row count."""
    totals = df.agg(F.sum(cents(measure)).alias("__sum"), F.count(F.lit(1)).alias("rows"))
    return totals.select(round_half_up(F.coalesce("__sum", F.lit(0).cast(MONEY))).alias("total"), "rows")


def sum_by_key(df: DataFrame, key: str, measure: str, name: str = "total") -> DataFrame:
    """Exact money sum per key value (NULL key its own group; NULL when all amounts are NULL)."""
    return df.groupBy(key).agg(F.sum(cents(measure)).alias(name))


# ---------------------------------------------------------------- jobs over a table folder

def global_sum_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sales total of all transactions rounded half up, and the row count."""
    return global_sum_count(read_table(spark, folder, "txns"), "amount")


def sum_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sales total per product category."""
    return sum_by_key(read_table(spark, folder, "txns"), "category", "amount")


def top_by_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The product sold most often over all transactions (ties to the smallest name) and its count."""
    return top_by_count(read_table(spark, folder, "txns"), [], "product", "transactions")


def word_count_job(spark: SparkSession, folder: str, delimiter: str = ",") -> DataFrame:
    """Count of each token of the landing lines split on a literal delimiter."""
    return word_count(read_table(spark, folder, "landing_lines"), delimiter=delimiter)


def group_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales total, largest and smallest amount per state and city and over everything."""
    txns = read_table(spark, folder, "txns")
    return group_stats(txns, ["state", "city"], "amount", detail_level="city").withColumnsRenamed(
        {"max_value": "max_amount", "min_value": "min_amount"})


def group_count_having_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per profession above 100 rows, profession descending."""
    return count_having(read_table(spark, folder, "custs"), "prof", 100)


def distinct_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with exact repeated rows removed."""
    return read_table(spark, folder, "txns").distinct()


def describe_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of movie ratings and durations."""
    return describe_columns(read_table(spark, folder, "movies"), ["rating", "duration"])


def log_level_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines at INFO, WARN and ERROR, first matching test winning, zeros kept."""
    return log_level_counts(read_table(spark, folder, "log_lines"))


def latest_of_repeated_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest effective date and version count of employees with several history rows."""
    return latest_of_repeated_keys(read_table(spark, folder, "emp_history"), "empid", "effectivedt")


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ',')) AS word FROM landing_lines)
GROUP BY word
"""

GROUP_STATS_SQL = """
SELECT 'city' AS level, state, city, SUM(CAST(amount AS DECIMAL(38,2))) AS total,
       MAX(amount) AS max_amount, MIN(amount) AS min_amount
FROM txns GROUP BY state, city
UNION ALL
SELECT 'all', NULL, NULL, SUM(CAST(amount AS DECIMAL(38,2))), MAX(amount), MIN(amount) FROM txns
"""

GROUP_COUNT_HAVING_SQL = """
SELECT prof, count(*) AS cnt FROM custs GROUP BY prof HAVING count(*) > 100 ORDER BY prof DESC NULLS LAST
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM txns"

DESCRIBE_COLUMNS_SQL = """
SELECT 'count' AS summary, CAST(count(rating) AS DOUBLE) AS rating, CAST(count(duration) AS DOUBLE) AS duration FROM movies
UNION ALL SELECT 'mean', avg(CAST(rating AS DOUBLE)), avg(CAST(duration AS DOUBLE)) FROM movies
UNION ALL SELECT 'stddev', stddev_samp(CAST(rating AS DOUBLE)), stddev_samp(CAST(duration AS DOUBLE)) FROM movies
UNION ALL SELECT 'min', CAST(min(rating) AS DOUBLE), CAST(min(duration) AS DOUBLE) FROM movies
UNION ALL SELECT 'max', CAST(max(rating) AS DOUBLE), CAST(max(duration) AS DOUBLE) FROM movies
"""

LOG_LEVEL_COUNTS_SQL = """
WITH l AS (
  SELECT CASE WHEN contains(value, 'INFO') THEN 'INFO' WHEN contains(value, 'WARN') THEN 'WARN'
              WHEN contains(value, 'ERROR') THEN 'ERROR' END AS level
  FROM log_lines
)
SELECT v.level, count(l.level) AS lines
FROM (VALUES ('INFO'), ('WARN'), ('ERROR')) v(level) LEFT JOIN l ON l.level = v.level
GROUP BY v.level
"""

LATEST_OF_REPEATED_KEYS_SQL = """
SELECT empid, max(effectivedt) AS latest_date, count(*) AS versions
FROM emp_history GROUP BY empid HAVING count(*) > 1
"""

GLOBAL_SUM_COUNT_SQL = """
SELECT CAST(floor(coalesce(sum(CAST(amount AS DECIMAL(38,2))), 0) + 0.5) AS DECIMAL(38,2)) AS total, count(*) AS rows
FROM txns
"""

SUM_BY_KEY_SQL = "SELECT category, sum(CAST(amount AS DECIMAL(38,2))) AS total FROM txns GROUP BY category"

TOP_BY_COUNT_SQL = """
SELECT product, count(*) AS transactions FROM txns WHERE product IS NOT NULL
GROUP BY product ORDER BY transactions DESC, product ASC LIMIT 1
"""
