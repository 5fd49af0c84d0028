"""External stores reached through Spark connectors: object stores, search indexes, HBase via
Phoenix, and warehouse SQL servers over JDBC.

The connectors' jars are not part of Spark; these helpers only build the reader or writer with
the options each connector documents.  Credentials come from the session's Hadoop settings or
the environment, never from code or columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.keyed import one_row_per_key

OBJECT_STORE_ENV = ("AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY")


def object_store_credentials_configured(spark: SparkSession, scheme: str = "s3a") -> bool:
    """Whether access settings exist in the session (``spark.hadoop.fs.<scheme>.*``) or environment."""
    conf = spark.sparkContext.getConf()
    in_session = any(conf.contains(f"spark.hadoop.fs.{scheme}.{k}") for k in ("access.key", "aws.credentials.provider"))
    return in_session or all(os.environ.get(v) for v in OBJECT_STORE_ENV)


def require_object_store_access(spark: SparkSession, uri: str) -> None:
    """Fail early on a remote object-store URI without configured credentials (local URIs pass)."""
    scheme = uri.split("://", 1)[0] if "://" in uri else "file"
    if scheme in ("s3a", "s3", "gs", "abfs", "abfss") and not object_store_credentials_configured(spark, scheme):
        raise PermissionError(f"no credentials configured for {scheme}; set them in the session or environment")


def search_index_writer(df: DataFrame, resource: str, id_column: str, nodes: str | None = None):
    """Writer indexing one document per ``id_column`` value (a later document replaces the earlier)."""
    writer = df.write.format("org.elasticsearch.spark.sql").option("es.mapping.id", id_column).mode("append")
    if nodes:
        writer = writer.option("es.nodes", nodes)
    return writer.option("path", resource)


def search_index_reader(spark: SparkSession, resource: str, nodes: str | None = None):
    reader = spark.read.format("org.elasticsearch.spark.sql")
    if nodes:
        reader = reader.option("es.nodes", nodes)
    return reader.option("path", resource)


def phoenix_writer(df: DataFrame, table: str, zk_url: str):
    """Phoenix upsert writer (its ``overwrite`` mode means upsert by primary key)."""
    return df.write.format("phoenix").option("table", table).option("zkUrl", zk_url).mode("overwrite")


def phoenix_reader(spark: SparkSession, table: str, zk_url: str):
    return spark.read.format("phoenix").option("table", table).option("zkUrl", zk_url)


def reduce_for_upsert(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key before an upsert, so the store's final row does not depend on write order."""
    return one_row_per_key(df, key, order)
