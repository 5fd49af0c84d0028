"""Stream sources.

Tables in a table folder are read as file streams of that table's files alone, so data that keeps
arriving as new files is picked up batch by batch.  Message-broker topics use the
Kafka source when a broker is configured; the transforms downstream only need the decoded
columns, so any source that yields them can feed the same queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import hadoop_path
from tidewater.tables import SCHEMAS, table_path


# Files per micro-batch when a table stream meets a backlog: bounds the size of each batch (and of
# the state it updates) instead of taking everything available in one batch.
TABLE_FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType | None = None,
                 max_files: int = TABLE_FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of one table as they appear.

    ``<table>.parquet`` in ``folder`` is one file, or a folder that takes part files.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
    path, fs = hadoop_path(spark, table_path(folder, table))
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def text_file_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``; files already present are read too."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def csv_file_stream(spark: SparkSession, folder: str, schema: T.StructType, sep: str = ",",
                    max_files: int | None = None, header: bool = False) -> DataFrame:
    """Delimited files with a declared schema (file streams never infer one)."""
    reader = spark.readStream.schema(schema).option("sep", sep).option("header", header)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(folder)


def json_file_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """JSON-lines files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(folder)


def subscription(servers: str, topics: list[str], starting_offsets: str = "earliest") -> dict[str, str]:
    """Reader options that subscribe to broker topics from explicit starting offsets."""
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": starting_offsets}


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting_offsets: str = "earliest") -> DataFrame:
    """Stream the text messages of broker topics (needs the Kafka connector jar)."""
    return decode_messages(spark.readStream.format("kafka").options(**subscription(servers, topics, starting_offsets)).load())


def topic_content(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Key and value of everything a broker topic holds now."""
    rows = spark.read.format("kafka").options(**subscription(servers, [topic])).load()
    return rows.select(F.col("key").cast("string"), F.col("value").cast("string"))


def decode_messages(raw: DataFrame) -> DataFrame:
    """Broker records (binary key and value) to text columns named after the message log."""
    return raw.select(
        F.col("topic"), F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))
