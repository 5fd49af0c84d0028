"""How customers buy: products bought together, and how many customers come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_sale_date
from tidewater.functions.numbers import MONEY, cents
from tidewater.operators.ordering import number_rows
from tidewater.plans.cleansing import CLEAN_TRANSACTIONS_SQL, clean_transactions
from tidewater.session import saved
from tidewater.tables import read_table


def purchases(txns: DataFrame) -> DataFrame:
    """Transactions with a customer and a date, as ``day``, without refunds; a missing amount is no refund."""
    refund = F.coalesce(F.col("amount") < 0, F.lit(False))
    dated = txns.where(F.col("custid").isNotNull() & ~refund).withColumn("day", parse_sale_date("txndate"))
    return dated.where(F.col("day").isNotNull())


def products_bought_together(txns: DataFrame) -> DataFrame:
    """Pairs of products that a customer bought on one day: in how many baskets, and how much more often than chance.

    A basket holds each product once, so it is never larger than the catalogue, and a busy customer has one
    basket a day, dealt out like anybody's.  Pairs are counted within the tasks that find them before
    they are shuffled.
    """
    baskets = (purchases(txns).where(F.col("product").isNotNull())
               .groupBy("custid", "day").agg(F.array_sort(F.collect_set("product")).alias("products")))
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = (first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("held"))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    held = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("held").alias(f"baskets_{side}"))
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (pairs.join(held("a"), "product_a").join(held("b"), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")))


def customer_retention(txns: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: how many of those customers bought, and for how much.

    Rows equal in every column are one purchase.  Each customer is reduced to one row a month before its
    first month is looked up.
    """
    monthly = (purchases(txns.distinct()).groupBy("custid", F.trunc("day", "month").alias("month"))
               .agg(F.coalesce(F.sum(cents("amount")), F.lit(0)).cast(MONEY).alias("spent")))
    cohort = F.min("month").over(Window.partitionBy("custid"))
    months = lambda day: F.year(day) * 12 + F.month(day)
    later = (monthly.withColumn("cohort_month", cohort)
             .groupBy("cohort_month", (months("month") - months("cohort_month")).alias("months_later"))
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("spent").cast(MONEY).alias("total")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return later.select("cohort_month", "months_later", size.alias("cohort_size"), "customers", "total")


def fifths(rows: DataFrame, column: str) -> Column:
    """1 to 5 by the share of rows with a smaller value: 1 plus the whole part of five times that share.

    The rows are sorted over all tasks, and the at most four values at which the score rises are looked up.
    """
    total = rows.count()
    places = {-(-k * total // 5) for k in range(1, 5)}
    found = number_rows(rows.select(column), [F.col(column)]).where(F.col("position").isin(*places)).collect()
    value = {row["position"]: row[column] for row in found}
    return sum(((F.col(column) > F.lit(value[-(-k * total // 5)])).cast("int") for k in range(1, 5) if total), F.lit(1))


def customer_value_scores(sales: DataFrame) -> DataFrame:
    """Every buying customer's latest purchase, number of purchases and total, each with a score from 1 to 5.

    ``sales`` are clean transactions; refunds and sales without a customer don't count.
    """
    bought = sales.where(F.col("problem").isNull() & F.col("custid").isNotNull() & (F.col("amount") >= 0))
    customers = saved(bought.groupBy("custid").agg(F.max("txn_date").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
                                                         F.sum("amount").cast(MONEY).alias("total")), "customer_values")
    return customers.select("*", fifths(customers, "last_purchase").alias("recency_score"), fifths(customers, "purchases").alias("frequency_score"),
                            fifths(customers, "total").alias("monetary_score"))


def customer_value_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and value scores of all customers who bought something."""
    return customer_value_scores(clean_transactions(read_table(spark, folder, "txns")))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs in one basket, with their lift over chance."""
    return products_bought_together(read_table(spark, folder, "txns"))


def customer_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months."""
    return customer_retention(read_table(spark, folder, "txns"))


_PURCHASES_SQL = """
p AS (
  SELECT *, CASE WHEN regexp_full_match(txndate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(txndate, '%m-%d-%Y')
                 WHEN regexp_full_match(txndate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(txndate, '%Y-%m-%d') END::DATE AS day
  FROM t WHERE custid IS NOT NULL AND (amount IS NULL OR amount >= 0)
)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH t AS (SELECT * FROM txns), {_PURCHASES_SQL},
b AS (SELECT DISTINCT custid, day, product FROM p WHERE day IS NOT NULL AND product IS NOT NULL),
s AS (SELECT product, count(*) AS held FROM b GROUP BY product),
c AS (
  SELECT x.product AS product_a, y.product AS product_b, count(*) AS baskets
  FROM b x JOIN b y ON x.custid = y.custid AND x.day = y.day AND x.product < y.product GROUP BY ALL
)
SELECT product_a, product_b, baskets, a.held AS baskets_a, z.held AS baskets_b,
       baskets::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT custid, day FROM b)) / (a.held::DOUBLE * z.held) AS lift
FROM c JOIN s a ON a.product = product_a JOIN s z ON z.product = product_b
"""

CUSTOMER_RETENTION_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM txns), {_PURCHASES_SQL},
f AS (SELECT custid, date_trunc('month', min(day))::DATE AS cohort_month FROM p WHERE day IS NOT NULL GROUP BY custid),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', day)) AS months_later, cohort_size,
       count(DISTINCT custid) AS customers, coalesce(sum(round(amount::DOUBLE, 2)::DECIMAL(38, 2)), 0) AS total
FROM p JOIN f USING (custid) JOIN n USING (cohort_month) WHERE day IS NOT NULL GROUP BY ALL
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
v AS (
  SELECT custid, max(txn_date) AS last_purchase, count(*) AS purchases, sum(amount) AS total
  FROM c WHERE problem IS NULL AND custid IS NOT NULL AND amount >= 0 GROUP BY custid
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS monetary_score
FROM v
"""
