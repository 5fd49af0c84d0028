"""Streaming jobs over a table folder.

Each job streams its input table(s) with a checkpoint of its own, runs until everything
available is processed (``availableNow``), and returns what its sink holds as a batch
DataFrame.  Scratch output and checkpoints go below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_dir
from tidewater.sources.keyed import KeyedTable, one_row_per_key
from tidewater.streaming import alerts, sinks, transforms
from tidewater.streaming.sources import kafka_stream, table_stream, topic_content
from tidewater.tables import MARKS, MOVIES, TXN_VERSION_ORDER, read_table

MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def publish(stream: DataFrame, work: str, servers: str | None, topic: str) -> DataFrame:
    """Publish (key, value) rows to a broker topic and return what the topic holds.

    Without ``servers`` a folder of Parquet files below ``work`` takes the topic's place.
    """
    spark = stream.sparkSession
    if servers:
        writer = stream.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
        sinks.run_until_done(writer, f"{work}/checkpoint")
        return topic_content(spark, servers, topic)
    sinks.run_until_done(stream.writeStream.format("parquet").option("path", f"{work}/topic"), f"{work}/checkpoint")
    return sinks.read_written(spark, f"{work}/topic", stream.schema)


def _csv_messages(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """Transaction messages from their broker topic, or from the message table without ``servers``."""
    if servers:
        return kafka_stream(spark, servers, [transforms.CSV_TOPIC])
    return table_stream(spark, folder, "txn_messages").where(F.col("topic") == transforms.CSV_TOPIC)


def stream_running_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count over streamed log lines; every batch reports all words (complete mode)."""
    work = scratch_dir(spark, "running_count")
    counts = transforms.running_word_count(table_stream(spark, folder, "log_lines"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(sinks.snapshot_sink(f"{work}/out"))
    sinks.run_until_done(writer, f"{work}/checkpoint")
    return sinks.read_latest_snapshot(spark, f"{work}/out", counts.schema)


def stream_keyed_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of the first mark per student; each batch emits changed students only (update mode)."""
    work = scratch_dir(spark, "keyed_sum")
    sums = transforms.keyed_sum(table_stream(spark, folder, "marks"), "studid", "m1", "sum_m1")
    writer = sums.writeStream.outputMode("update").foreachBatch(sinks.keyed_update_sink(f"{work}/out", "studid"))
    sinks.run_until_done(writer, f"{work}/checkpoint")
    return sinks.read_latest_per_key(spark, f"{work}/out", "studid", sums.schema)


def stream_sliding_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of streamed log lines in the 15 s windows, sliding by 10 s, holding their arrival time."""
    work = scratch_dir(spark, "sliding_window")
    rows = transforms.sliding_window_words(table_stream(spark, folder, "log_lines"))
    sinks.run_until_done(rows.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return sinks.read_written(spark, f"{work}/out", rows.schema)


def stream_static_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed movies joined to the static movie-country table."""
    work = scratch_dir(spark, "static_join")
    movies = table_stream(spark, folder, "movies")
    pairs = movies.select("movieid", "moviename", "releaseyear", "rating", "duration").join(
        read_table(spark, folder, "movie_countries").select("movieid", "country"), "movieid", "inner")
    sinks.run_until_done(pairs.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return sinks.read_written(spark, f"{work}/out", pairs.schema)


def stream_parse_records_job(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """Every streamed transaction message as a typed, NULL-padded record stamped with its load date."""
    work = scratch_dir(spark, "parse_records")
    rows = transforms.parse_txn_messages(_csv_messages(spark, folder, servers))
    sinks.run_until_done(rows.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return sinks.read_written(spark, f"{work}/out", rows.schema)


def stream_json_relay_job(spark: SparkSession, folder: str, servers: str | None = None,
                          topic: str = "txn_json") -> DataFrame:
    """Republish nine-field transaction messages as JSON with a NULL key."""
    work = scratch_dir(spark, "json_relay")
    out = transforms.json_relay(_csv_messages(spark, folder, servers))
    return publish(out, work, servers, topic)


def stream_live_sales_job(spark: SparkSession, folder: str, servers: str | None = None, work: str | None = None) -> DataFrame:
    """Sales totals per date and payment type, brought up to date after every batch of transaction messages.

    The totals come from the stream's state, so a batch that runs again replaces its own snapshot and counts
    nothing twice.  A later run with the same ``work`` folder goes on where the last one stopped.
    """
    work = work or scratch_dir(spark, "live_sales")
    totals = transforms.live_sales(_csv_messages(spark, folder, servers))
    writer = totals.writeStream.outputMode("complete").foreachBatch(sinks.snapshot_sink(f"{work}/out"))
    sinks.run_until_done(writer, f"{work}/checkpoint")
    return sinks.read_latest_snapshot(spark, f"{work}/out", totals.schema)


def stream_credit_alerts_job(spark: SparkSession, folder: str, servers: str | None = None, limit: int = 1000, work: str | None = None) -> DataFrame:
    """Credit purchases that take their customer above the limit within 24 hours, kept current after every batch.

    A later run with the same ``work`` folder goes on where the last one stopped; use the same limit then.
    """
    work = work or scratch_dir(spark, "credit_alerts")
    purchases = alerts.credit_purchases(_csv_messages(spark, folder, servers))
    writer = purchases.writeStream.outputMode("update").foreachBatch(alerts.alert_sink(work, limit))
    sinks.run_until_done(writer, f"{work}/checkpoint")
    return alerts.read_alerts(spark, work)


def stream_dead_letters_job(spark: SparkSession, folder: str, servers: str | None = None, target_servers: str | None = None,
                            topic: str = "txn_dead_letters", work: str | None = None) -> DataFrame:
    """Publish every transaction message that cannot be loaded, with the reason, to a dead-letter topic."""
    work = work or scratch_dir(spark, "dead_letters")
    letters = transforms.dead_letters(_csv_messages(spark, folder, servers))
    return transforms.read_dead_letters(publish(letters, work, target_servers or servers, topic))


def stream_kafka_sink_job(spark: SparkSession, folder: str, servers: str | None = None,
                          topic: str = "marks_csv") -> DataFrame:
    """Each streamed mark submission published as one comma-delimited message."""
    work = scratch_dir(spark, "marks_topic")
    out = transforms.delimited_messages(table_stream(spark, folder, "marks"), ["studid", "m1", "m2", "m3"])
    return publish(out, work, servers, topic)


def _probes(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "txn_messages").where(F.col("topic") == transforms.KEY_TOPIC)


def lookup_store(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """The transaction store, deduplicated once and saved by row key for the lookups of all batches."""
    return transforms.save_lookup_store(transforms.transaction_store(read_table(spark, folder, "txns")), f"{work}/store")


def lookup_sink(path: str, store: DataFrame):
    """Each batch of probes looked up in the store and written as its own folder; a batch that runs again replaces it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        transforms.key_lookup(batch, store).write.mode("overwrite").parquet(f"{path}/{sinks.BATCH}={batch_id}")
        batch.unpersist()
    return write


def stream_key_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed transaction-id probe enriched from the transaction store, misses kept."""
    work = scratch_dir(spark, "key_lookup")
    store = lookup_store(spark, folder, work)
    sinks.run_until_done(_probes(spark, folder).writeStream.foreachBatch(lookup_sink(f"{work}/out", store)), f"{work}/checkpoint")
    return sinks.read_written(spark, f"{work}/out", store.drop("part").schema).select("rowkey", *transforms.STORE_FIELDS)


def lookup_upsert_sink(table: KeyedTable, store: DataFrame):
    """Per batch: look the probes up in the store, keep one row per key
    (the greatest version), then upsert into the keyed table."""
    order = list(TXN_VERSION_ORDER)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if not batch.isEmpty():
            found = transforms.key_lookup(batch, store)
            table.upsert(one_row_per_key(found.withColumnRenamed("rowkey", "txnid"), "txnid", order), version=batch_id)
        batch.unpersist()
    return write


def stream_lookup_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched probes upserted into a table keyed by transaction id; returns the final table."""
    work = scratch_dir(spark, "lookup_upsert")
    store = lookup_store(spark, folder, work)
    target = KeyedTable(spark, f"{work}/table", "txnid")
    probes = _probes(spark, folder).select("value")
    sinks.run_until_done(probes.writeStream.foreachBatch(lookup_upsert_sink(target, store)), f"{work}/checkpoint")
    fields = store.withColumnRenamed("rowkey", "txnid").select("txnid", *transforms.STORE_FIELDS)
    return target.read(fields.schema).select("txnid", *transforms.STORE_FIELDS)


def stream_file_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mark submissions appended to CSV files with a header; the file sink's log makes it exactly-once."""
    work = scratch_dir(spark, "file_sink")
    marks = table_stream(spark, folder, "marks")
    writer = (marks.writeStream.format("csv").option("path", f"{work}/out").option("header", True)
              .option("timestampFormat", MICROS))
    sinks.run_until_done(writer, f"{work}/checkpoint")
    return spark.read.schema(MARKS).option("header", True).option("timestampFormat", MICROS).csv(f"{work}/out")


def sorted_batches_sink(path: str, order: list[str]):
    """Each micro-batch sorted on ``order`` and written as its own folder (a stream itself cannot be sorted).

    A batch that runs again replaces its folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.orderBy(*order).write.mode("overwrite").parquet(f"{path}/{sinks.BATCH}={batch_id}")
    return write


def stream_sort_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Movies stream with every micro-batch sorted by release year before it is written."""
    work = scratch_dir(spark, "sort_batches")
    movies = table_stream(spark, folder, "movies", MOVIES).select(
        "movieid", "moviename", "releaseyear", "rating", "duration")
    writer = movies.writeStream.foreachBatch(sorted_batches_sink(f"{work}/out", ["releaseyear", "movieid"]))
    sinks.run_until_done(writer, f"{work}/checkpoint")
    return sinks.read_written(spark, f"{work}/out", movies.withColumn(sinks.BATCH, F.lit(0)).schema)


STREAM_RUNNING_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM log_lines) WHERE word <> '' GROUP BY word
"""

STREAM_KEYED_SUM_SQL = "SELECT studid, CAST(sum(m1) AS BIGINT) AS sum_m1 FROM marks GROUP BY studid"

STREAM_SLIDING_WINDOW_SQL = """
WITH w AS (SELECT epoch_us(arrived_at) AS e, unnest(string_split(value, ' ')) AS word FROM log_lines),
w2 AS (
  SELECT e, word, 5000000 + CAST(floor((e - 5000000) / 10000000.0) AS BIGINT) * 10000000 AS s0
  FROM w WHERE word <> ''
),
s AS (SELECT s0 AS s, word FROM w2 UNION ALL SELECT s0 - 10000000, word FROM w2 WHERE e < s0 + 5000000)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 15000000) AS window_end, word, 1 AS one FROM s
"""

STREAM_STATIC_JOIN_SQL = """
SELECT m.movieid, m.moviename, m.releaseyear, m.rating, m.duration, c.country
FROM movies m JOIN movie_countries c ON m.movieid = c.movieid
"""

_INT = "CASE WHEN regexp_full_match({f}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({f}) AS BIGINT) END"
_CENTS = ("CASE WHEN regexp_full_match({f}, ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+) *') "
          "THEN TRY_CAST(round(TRY_CAST(trim({f}) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END")

STREAM_PARSE_RECORDS_SQL = f"""
WITH p AS (SELECT string_split(value, ',') AS f FROM txn_messages WHERE topic = 'txn_csv')
SELECT {_INT.format(f="f[1]")} AS txnid, f[2] AS txndate, {_INT.format(f="f[3]")} AS custid,
       {_CENTS.format(f="f[4]")} AS amount, f[5] AS category, f[6] AS product, f[7] AS city, f[8] AS state,
       f[9] AS paymenttype, CAST(len(f) AS INTEGER) AS field_count, current_date AS load_dt
FROM p
"""

STREAM_JSON_RELAY_SQL = """
WITH p AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM txn_messages WHERE topic = 'txn_csv')
SELECT CAST(NULL AS VARCHAR) AS key,
       CAST(json_object('txnid', f[1], 'txndate', f[2], 'custid', f[3], 'amt', f[4], 'category', f[5],
                        'product', f[6], 'city', f[7], 'state', f[8], 'ptype', f[9]) AS VARCHAR) AS value
FROM p WHERE len(f) = 9
"""

STREAM_KAFKA_SINK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key,
       concat_ws(',', coalesce(CAST(studid AS VARCHAR), ''), coalesce(CAST(m1 AS VARCHAR), ''),
                 coalesce(CAST(m2 AS VARCHAR), ''), coalesce(CAST(m3 AS VARCHAR), '')) AS value
FROM marks
"""

STREAM_KEY_LOOKUP_SQL = """
WITH s AS (SELECT DISTINCT * FROM txns), p AS (SELECT value AS rowkey FROM txn_messages WHERE topic = 'txn_keys')
SELECT p.rowkey, s.txndate, s.custid, s.amount, s.category, s.product, s.city, s.state, s.paymenttype
FROM p LEFT JOIN s ON p.rowkey = CAST(s.txnid AS VARCHAR)
"""

STREAM_LOOKUP_UPSERT_SQL = """
WITH s AS (SELECT DISTINCT * FROM txns),
p AS (SELECT DISTINCT value AS txnid FROM txn_messages WHERE topic = 'txn_keys'),
j AS (
  SELECT p.txnid, s.txndate, s.custid, s.amount, s.category, s.product, s.city, s.state, s.paymenttype
  FROM p LEFT JOIN s ON p.txnid = CAST(s.txnid AS VARCHAR)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY txnid ORDER BY amount DESC NULLS LAST, txndate DESC NULLS LAST,
         custid DESC NULLS LAST, category DESC NULLS LAST, product DESC NULLS LAST, city DESC NULLS LAST,
         state DESC NULLS LAST, paymenttype DESC NULLS LAST) AS rn
  FROM j
)
SELECT txnid, txndate, custid, amount, category, product, city, state, paymenttype FROM r WHERE rn = 1
"""

STREAM_FILE_SINK_SQL = "SELECT studid, m1, m2, m3, arrived_at FROM marks"


def stream_output_modes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions per student through complete, update and append output; each ends with the same counts.

    Complete mode stores the whole result per batch, update mode only changed students (read
    back as the latest row per student), append mode the raw rows (counted afterwards, since an
    aggregate without a watermark cannot be appended).
    """
    work = scratch_dir(spark, "output_modes")
    counts = table_stream(spark, folder, "marks").groupBy("studid").agg(F.count(F.lit(1)).alias("submissions"))
    sinks.run_until_done(counts.writeStream.outputMode("complete").foreachBatch(sinks.snapshot_sink(f"{work}/c")),
                         f"{work}/ck_c")
    sinks.run_until_done(counts.writeStream.outputMode("update").foreachBatch(sinks.keyed_update_sink(f"{work}/u", "studid")),
                         f"{work}/ck_u")
    raw = table_stream(spark, folder, "marks").select("studid")
    sinks.run_until_done(raw.writeStream.outputMode("append").format("parquet").option("path", f"{work}/a"),
                         f"{work}/ck_a")
    complete = sinks.read_latest_snapshot(spark, f"{work}/c", counts.schema).select(F.lit("complete").alias("mode"), "*")
    update = sinks.read_latest_per_key(spark, f"{work}/u", "studid", counts.schema).select(F.lit("update").alias("mode"), "*")
    append = (sinks.read_written(spark, f"{work}/a", raw.schema).groupBy("studid").agg(F.count(F.lit(1)).alias("submissions"))
              .select(F.lit("append").alias("mode"), "*"))
    return complete.unionByName(update).unionByName(append)


def stream_triggers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The movie feed streamed once per trigger kind; rows each run delivered."""
    work = scratch_dir(spark, "triggers")
    results = None
    for trigger in ("once", "available_now", "processing_time"):
        movies = table_stream(spark, folder, "movies").select("movieid", "moviename")
        writer = movies.writeStream.format("parquet").option("path", f"{work}/{trigger}")
        sinks.run_with_trigger(writer, f"{work}/ck_{trigger}", trigger)
        counted = sinks.read_written(spark, f"{work}/{trigger}", movies.schema).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(trigger).alias("trigger"), "rows")
        results = counted if results is None else results.unionByName(counted)
    return results


STREAM_OUTPUT_MODES_SQL = """
SELECT m.mode, c.studid, c.submissions
FROM (VALUES ('complete'), ('update'), ('append')) m(mode),
     (SELECT studid, count(*) AS submissions FROM marks GROUP BY studid) c
"""

STREAM_TRIGGERS_SQL = """
SELECT t.trigger, (SELECT count(*) FROM movies) AS rows
FROM (VALUES ('once'), ('available_now'), ('processing_time')) t(trigger)
"""

# Messages that the transaction table takes: nine fields after trailing commas, numbers where it needs them.
_LOADABLE_SQL = """
m AS (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM txn_messages WHERE topic = 'txn_csv'),
r AS (
  SELECT *, CASE WHEN value = '' THEN 'empty' WHEN len(f) <> 9 THEN 'field count'
                 WHEN NOT regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN 'txnid'
                 WHEN NOT regexp_full_match(f[3], ' *[+-]?[0-9]+ *') THEN 'custid'
                 WHEN NOT regexp_full_match(f[4], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') THEN 'amount' END AS reason
  FROM m
)"""

STREAM_DEAD_LETTERS_SQL = f"WITH {_LOADABLE_SQL} SELECT msg_partition, msg_offset, value, reason FROM r WHERE reason IS NOT NULL"

STREAM_LIVE_SALES_SQL = f"""
WITH {_LOADABLE_SQL}, s AS (SELECT DISTINCT value, f FROM r WHERE reason IS NULL)
SELECT CASE WHEN regexp_full_match(f[2], '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime(f[2], '%m-%d-%Y') END::DATE AS sale_date,
       f[9] AS paymenttype, count(*) AS transactions, sum(trim(f[4])::DECIMAL(38, 2)) AS total
FROM s GROUP BY ALL
"""

STREAM_CREDIT_ALERTS_SQL = f"""
WITH {_LOADABLE_SQL},
p AS (SELECT f, min(msg_ts) AS purchased_at FROM r WHERE reason IS NULL AND lower(trim(f[9])) = 'credit' GROUP BY value, f),
t AS (SELECT trim(f[1])::BIGINT AS txnid, trim(f[3])::BIGINT AS custid, purchased_at, trim(f[4])::DECIMAL(12, 2) AS amount
      FROM p WHERE purchased_at IS NOT NULL),
s AS (SELECT *, sum(amount) OVER (PARTITION BY custid ORDER BY purchased_at
                                  RANGE BETWEEN INTERVAL '86399.999999 seconds' PRECEDING AND CURRENT ROW) AS spent FROM t)
SELECT * FROM s WHERE spent > 1000
"""
