"""Sales jobs over transactions: the per-state sales report and the reports derived from it.

Money is summed exactly: each float amount is taken as its two-decimal value and summed as a
decimal, so totals do not depend on the order rows arrive in.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_mdy
from tidewater.functions.numbers import MONEY, age_band, cents, round_half_up
from tidewater.functions.text import split_literal
from tidewater.operators.aggregates import top_by_count
from tidewater.session import use_utc
from tidewater.tables import TXNS, read_table

DEFAULT_STATE = "Texas"


def txns_from_lines(lines: DataFrame, value_col: str = "value", delimiter: str = ",",
                    policy: str = "fail") -> DataFrame:
    """Comma-delimited transaction text lines (nine fields, shop export order) as a txns table.

    An empty field is NULL, also at the end of a line; lines with another number of fields are left
    out.  A number that does not convert raises under the policy ``fail``, gives NULL under ``null``.
    """
    parts = lines.select(split_literal(value_col, delimiter).alias("f")).where(F.size("f") == len(TXNS))
    texts = [(field, F.nullif(F.get("f", F.lit(i)), F.lit(""))) for i, field in enumerate(TXNS.fields)]
    return parts.select(*((x.cast(f.dataType) if policy == "fail" else x.try_cast(f.dataType)).alias(f.name) for f, x in texts))


def sales_report(txns: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Rows (metric, item, value) for one state: rounded total, count, top product, per payment type.

    The state matches exactly (case and spaces matter).  One scan feeds three grouping sets
    (everything, per product, per payment type).  Their rows are turned into report entries by
    one ``explode`` and settled by one small aggregate: sums for total, count and payment types,
    and the smallest (-count, product) for the top product.  A zero entry keeps the total and
    count rows when no transaction matches.  Splitting the grouping-set result into filtered
    branches instead would let the optimizer push each filter below the aggregate and scan the
    table once per branch.
    """
    spark = txns.sparkSession
    rows = txns.where(F.col("state") == F.lit(state)).select("product", "paymenttype", cents("amount").alias("amt"))
    sets = rows.groupingSets([[], ["product"], ["paymenttype"]], "product", "paymenttype").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"), F.grouping_id().alias("gid"))

    def entry(metric, item, value, candidate):
        return F.struct(F.lit(metric).alias("metric"), item.cast("string").alias("item"),
                        value.cast(MONEY).alias("value"), candidate.alias("candidate"))

    no_item = F.lit(None).cast("string")
    no_candidate = F.lit(None).cast("struct<neg:bigint,product:string>")
    candidate = F.when(F.col("product").isNotNull(),
                       F.struct((-F.col("n")).alias("neg"), F.col("product").alias("product")))
    # gid bits: product is bit 1, paymenttype bit 0; () -> 3, (product) -> 1, (paymenttype) -> 2
    entries = sets.select(F.explode(
        F.when(F.col("gid") == 3, F.array(entry("total", no_item, F.col("amt"), no_candidate),
                                          entry("count", no_item, F.col("n"), no_candidate)))
        .when(F.col("gid") == 1, F.array(entry("top_product", no_item, F.lit(None), candidate)))
        .otherwise(F.array(entry("payment", F.col("paymenttype"), F.coalesce(F.col("amt"), F.lit(0)), no_candidate)))
    ).alias("e")).select("e.*")
    zero = spark.range(1).select(F.explode(F.array(
        entry("total", no_item, F.lit(0), no_candidate), entry("count", no_item, F.lit(0), no_candidate))).alias("e")
    ).select("e.*")
    settled = entries.unionByName(zero).groupBy("metric", "item").agg(
        F.sum("value").alias("value"), F.min("candidate").alias("best"))
    metric = F.col("metric")
    report = (settled.where((metric != "top_product") | F.col("best").isNotNull())
              .select(metric,
                      F.when(metric == "top_product", F.col("best.product")).otherwise(F.col("item")).alias("item"),
                      F.when(metric == "total", round_half_up(F.coalesce("value", F.lit(0).cast(MONEY))))
                      .when(metric == "top_product", (-F.col("best.neg")).cast(MONEY))
                      .otherwise(F.col("value")).cast(MONEY).alias("value")))
    rank = F.when(metric == "total", 0).when(metric == "count", 1).when(metric == "top_product", 2).otherwise(3)
    return report.orderBy(rank, F.col("item").asc_nulls_first())


def top_products_by_state(txns: DataFrame) -> DataFrame:
    """Per state as stored, the most-sold non-NULL product (ties to the smallest name) and its count."""
    return top_by_count(txns, ["state"], "product", count_col="transactions")


def daily_sales_by_state(txns: DataFrame) -> DataFrame:
    """Transactions and exact sales total per parsed calendar day and state (NULLs are groups)."""
    return (txns.select(parse_mdy("txndate").alias("txn_date"), "state", cents("amount").alias("amt"))
            .groupBy("txn_date", "state")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.sum("amt"), F.lit(0).cast(MONEY)).cast(MONEY).alias("total")))


def customer_sales_profile(txns: DataFrame, custs: DataFrame) -> DataFrame:
    """Sales by customer age band and payment type over the transactions that find a customer.

    Transactions are first reduced to one row per (customer, payment type), so a customer who
    owns a large share of all rows becomes a handful of rows before the join; repeated customer
    rows still multiply the sums exactly as a row-level join would.
    """
    per_customer = (txns.where(F.col("custid").isNotNull())
                    .groupBy("custid", "paymenttype")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("amount")).alias("amt")))
    banded = custs.select("custid", age_band("age").alias("band"))
    joined = per_customer.join(banded, "custid", "inner")
    return (joined.groupBy("band", "paymenttype")
            .agg(F.sum("n").alias("transactions"),
                 F.coalesce(F.sum("amt"), F.lit(0).cast(MONEY)).cast(MONEY).alias("total"),
                 F.count_distinct("custid").alias("customers")))


# ---------------------------------------------------------------- jobs over a table folder

def sales_report_job(spark: SparkSession, folder: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Per-state sales report: rounded total, count, top product and sales per payment type."""
    return sales_report(read_table(spark, folder, "txns"), state)


def top_products_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Most-sold product per state and how often it sold."""
    return top_products_by_state(read_table(spark, folder, "txns"))


def daily_sales_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and exact sales total per parsed calendar day and state."""
    use_utc(spark)
    return daily_sales_by_state(read_table(spark, folder, "txns"))


def customer_sales_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by customer age band and payment type over transactions that find a customer."""
    return customer_sales_profile(read_table(spark, folder, "txns"), read_table(spark, folder, "custs"))


def main(argv: list[str] | None = None) -> None:
    """Command line: sales report for one state over a Parquet txns table or comma-delimited text."""
    from tidewater.session import build_session

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="txns Parquet path, or text files with --text")
    parser.add_argument("--state", default=DEFAULT_STATE)
    parser.add_argument("--text", action="store_true", help="input is comma-delimited text lines")
    parser.add_argument("--output", help="write the report here as CSV instead of showing it")
    args = parser.parse_args(argv)
    spark = build_session("sales-report")
    txns = txns_from_lines(spark.read.text(args.input)) if args.text else spark.read.parquet(args.input)
    report = sales_report(txns, args.state)
    if args.output:
        report.write.mode("errorifexists").csv(args.output, header=True)
    else:
        report.show(truncate=False)


SALES_REPORT_SQL = """
WITH t AS (SELECT product, paymenttype, CAST(amount AS DECIMAL(38,2)) AS amt FROM txns WHERE state = 'Texas'),
top AS (
  SELECT product, count(*) AS n FROM t WHERE product IS NOT NULL GROUP BY product
  ORDER BY n DESC, product ASC LIMIT 1
)
SELECT 'total' AS metric, CAST(NULL AS VARCHAR) AS item,
       CAST(floor(coalesce(sum(amt), 0) + 0.5) AS DECIMAL(38,2)) AS value FROM t
UNION ALL SELECT 'count', NULL, CAST(count(*) AS DECIMAL(38,2)) FROM t
UNION ALL SELECT 'top_product', product, CAST(n AS DECIMAL(38,2)) FROM top
UNION ALL SELECT 'payment', paymenttype, CAST(coalesce(sum(amt), 0) AS DECIMAL(38,2)) FROM t GROUP BY paymenttype
"""

TOP_PRODUCTS_BY_STATE_SQL = """
WITH c AS (SELECT state, product, count(*) AS n FROM txns WHERE product IS NOT NULL GROUP BY state, product),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY n DESC, product ASC) AS rn FROM c)
SELECT state, product, n AS transactions FROM r WHERE rn = 1
"""

DAILY_SALES_BY_STATE_SQL = """
SELECT CASE WHEN regexp_full_match(txndate, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(txndate, '%m-%d-%Y') AS DATE) END AS txn_date,
       state, count(*) AS transactions,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,2))), 0) AS DECIMAL(38,2)) AS total
FROM txns GROUP BY 1, 2
"""

CUSTOMER_SALES_PROFILE_SQL = """
SELECT CASE WHEN c.age < 20 THEN 'Child' WHEN c.age < 40 THEN 'Young' WHEN c.age < 60 THEN 'Old'
            ELSE 'Very Old' END AS band,
       t.paymenttype, count(*) AS transactions,
       CAST(coalesce(sum(CAST(t.amount AS DECIMAL(38,2))), 0) AS DECIMAL(38,2)) AS total,
       count(DISTINCT t.custid) AS customers
FROM txns t JOIN custs c ON t.custid = c.custid
GROUP BY 1, 2
"""


if __name__ == "__main__":
    main()
