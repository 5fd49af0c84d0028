"""Stream transforms: each takes and returns a DataFrame, so it runs on a stream or a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import parse_mdy
from tidewater.functions.nested import json_object
from tidewater.functions.numbers import MONEY
from tidewater.functions.text import positional_line, split_literal, strip_trailing
from tidewater.operators.records import DECIMAL_TEXT, INTEGER_TEXT
from tidewater.tables import TXN_FIELDS

CSV_TOPIC = "txn_csv"
KEY_TOPIC = "txn_keys"

# Member names of the outgoing JSON transaction message, in order.
RELAY_MEMBERS = ("txnid", "txndate", "custid", "amt", "category", "product", "city", "state", "ptype")

# Folders that a lookup store is spread over.
STORE_PARTS = 64
STORE_FIELDS = ("txndate", "custid", "amount", "category", "product", "city", "state", "paymenttype")


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("long"))


def _cents(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("decimal(12,2)"))


def words(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each line split on the single space character; empty tokens skipped."""
    tokens = lines.select(*keep, F.explode(F.split(F.col(value_col), " ", -1)).alias("word"))
    return tokens.where(F.col("word") != "")


def running_word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Count of every word so far (a stateful aggregate; run it in complete mode to report all)."""
    return words(lines, value_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def keyed_sum(rows: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Running sum of ``measure`` per key (run it in update mode to emit changed keys only)."""
    return rows.groupBy(key).agg(F.sum(measure).alias(name))


def sliding_window_words(lines: DataFrame, time_col: str = "arrived_at", length: str = "15 seconds",
                         slide: str = "10 seconds", offset: str = "5 seconds", value_col: str = "value") -> DataFrame:
    """Each word occurrence placed in every sliding window holding its line's time; not aggregated.

    ``offset`` shifts window starts from the epoch (5 s puts window ends on multiples of 10 s).
    """
    tokens = words(lines, value_col, keep=(time_col,))
    win = F.window(F.col(time_col), length, slide, offset)
    return tokens.select(win.start.alias("window_start"), win.end.alias("window_end"), "word",
                         F.lit(1).alias("one")).select("window_start", "window_end", "word", "one")


def parse_txn_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Every message to a typed record, short lines padded with NULLs, stamped with the load date."""
    parts = F.split(F.col(value_col), ",", -1)
    field = [F.get(parts, i) for i in range(9)]
    return messages.select(
        _integer(field[0]).alias("txnid"), field[1].alias("txndate"), _integer(field[2]).alias("custid"),
        _cents(field[3]).alias("amount"), *[field[i].alias(TXN_FIELDS[i]) for i in range(4, 9)],
        F.size(parts).alias("field_count"), F.current_date().alias("load_dt"))


def nine_field_parts(value: Column) -> Column:
    """Fields of a message after trailing commas are removed (split on every comma)."""
    return split_literal(strip_trailing(value, ","), ",")


def well_formed_txns(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep nine-field messages whose id, customer id and amount are numbers; type them; stamp the load time."""
    staged = messages.select(*keep, nine_field_parts(F.col(value_col)).alias("f")).where(F.size("f") == 9)
    f = [F.get(F.col("f"), i) for i in range(9)]
    typed = staged.select(*keep, _integer(f[0]).alias("txnid"), f[1].alias("txndate"), _integer(f[2]).alias("custid"),
                          _cents(f[3]).alias("amount"), *[f[i].alias(TXN_FIELDS[i]) for i in range(4, 9)])
    typed = typed.where(F.col("txnid").isNotNull() & F.col("custid").isNotNull() & F.col("amount").isNotNull())
    return typed.withColumn("created_dt", F.current_timestamp())


def rejection(value: Column) -> Column:
    """Why a transaction message cannot be loaded, by the first reason that applies; NULL if it can."""
    field = lambda i: F.get(nine_field_parts(value), i)
    return (F.when(F.coalesce(value, F.lit("")) == "", "empty").when(F.size(nine_field_parts(value)) != 9, "field count")
            .when(_integer(field(0)).isNull(), "txnid").when(_integer(field(2)).isNull(), "custid").when(_cents(field(3)).isNull(), "amount"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that cannot be loaded, as broker messages: their place as key, place, text and reason as JSON."""
    rows = messages.select("msg_partition", "msg_offset", "value", rejection(F.col("value")).alias("reason")).where(F.col("reason").isNotNull())
    return rows.select(F.concat_ws("-", "msg_partition", "msg_offset").alias("key"), F.to_json(F.struct("*")).alias("value"))


def read_dead_letters(topic: DataFrame) -> DataFrame:
    """Rows of a dead-letter topic.  A broker may hold a message twice after a failure; its key tells."""
    kinds = "msg_partition int, msg_offset bigint, value string, reason string"
    return topic.dropDuplicates(["key"]).select(F.from_json("value", kinds).alias("letter")).select("letter.*")


def live_sales(messages: DataFrame) -> DataFrame:
    """Number and total of sales per sale date and payment type; messages with equal text are one sale.

    On a stream the text of every sale is kept as state, as a copy may arrive at any later time: use a state
    store on disk for large topics.  Late messages count for their own date.
    """
    sales = messages.where(rejection(F.col("value")).isNull()).select("value").dropDuplicates(["value"])
    return (well_formed_txns(sales).groupBy(parse_mdy("txndate").alias("sale_date"), "paymenttype")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(MONEY).alias("total")))


def json_relay(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Nine-field messages as JSON objects of their text fields, with a NULL message key."""
    staged = messages.select(nine_field_parts(F.col(value_col)).alias("f")).where(F.size("f") == 9)
    members = [(name, F.get(F.col("f"), i)) for i, name in enumerate(RELAY_MEMBERS)]
    return staged.select(F.lit(None).cast("string").alias("key"), json_object(members).alias("value"))


def delimited_messages(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One message per row: NULL key, value = the columns joined by commas, NULL as an empty field."""
    return rows.select(F.lit(None).cast("string").alias("key"), positional_line(columns).alias("value"))


def transaction_store(txns: DataFrame) -> DataFrame:
    """Transactions keyed by the decimal text of their id; exact repeated rows count once."""
    return txns.distinct().select(F.col("txnid").cast("string").alias("rowkey"), *STORE_FIELDS)


def _store_part(rowkey: Column) -> Column:
    return F.pmod(F.xxhash64(rowkey), F.lit(STORE_PARTS)).cast("int")


def save_lookup_store(store: DataFrame, path: str) -> DataFrame:
    """Write a lookup store once, in folders that follow from ``rowkey``, and return it with their number, ``part``."""
    store = store.withColumn("part", _store_part(F.col("rowkey")))
    store.hint("rebalance", "part").write.partitionBy("part").parquet(path)
    return store.sparkSession.read.schema(store.schema).parquet(path)


def key_lookup(probes: DataFrame, store: DataFrame, value_col: str = "value") -> DataFrame:
    """Each probe's whole text looked up as a row key; a miss keeps one row of NULL fields.

    Only those folders of the store are read that the probes' keys can lie in.
    """
    keys = probes.select(F.col(value_col).alias("rowkey"))
    needed = [row["part"] for row in keys.select(_store_part(F.col("rowkey")).alias("part")).distinct().collect()]  # STORE_PARTS at most
    return keys.join(store.where(F.col("part").isin(needed)), "rowkey", "left").select("rowkey", *STORE_FIELDS)


MOVIE_FIELDS = ("movieid", "moviename", "releaseyear", "rating", "duration")

MOVIE_STREAM_SCHEMA = T.StructType([
    T.StructField("movieid", T.LongType()),
    T.StructField("moviename", T.StringType()),
    T.StructField("releaseyear", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("duration", T.IntegerType()),
])
