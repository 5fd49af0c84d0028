"""Stream sinks and runners.

``foreachBatch`` delivers each micro-batch at least once: after a failure the last batch runs
again with the same id.  Every sink here is safe under that replay:

* snapshot and keyed-update sinks write each batch to a folder of its own and are read back with
  rules that make a repeated batch harmless (identical rows, or latest row per key);
* the database sink deletes the rows of the same query and batch before appending them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import hadoop_path
from tidewater.sources.jdbc import execute_statement, quoted, table_exists, write_jdbc

BATCH = "batch_id"


def run_until_done(writer, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now (in as many batches as the source limits allow), then stop.

    Progress lives in ``checkpoint``, so the next run picks up only data that arrived since.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"stream stopped with an error: {query.exception()}")
    return query


def run_with_trigger(writer, checkpoint: str, trigger: str, interval: str = "1 second") -> StreamingQuery:
    """Run a stream with one of the trigger kinds and stop once the available input is processed.

    ``once`` runs a single batch, ``available_now`` as many batches as the source limits allow,
    ``processing_time`` a batch per interval until everything available is done.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "once":
        writer = writer.trigger(once=True)
    elif trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger == "processing_time":
        writer = writer.trigger(processingTime=interval)
    else:
        raise ValueError(f"unknown trigger {trigger}")
    query = writer.start()
    if trigger == "processing_time":
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"stream stopped with an error: {query.exception()}")
    return query


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows that the batches of a stream have written as Parquet under ``path``.

    With no batch written (empty input), an empty table of ``schema`` is returned.
    """
    root, fs = hadoop_path(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(root) else spark.createDataFrame([], schema)


def snapshot_sink(path: str) -> Callable[[DataFrame, int], None]:
    """For complete-mode results: each batch's full result is stored under its batch id.

    Of the snapshots that this sink wrote, the newest two stay: a reader that began on the last one
    can finish while the next is written.  Folders that were there before are never removed.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder, fs = hadoop_path(batch.sparkSession, _batch_folder(path, batch_id))
        new = not fs.exists(folder)
        batch.write.mode("append").parquet(folder.toString())
        if new:
            written.append(folder.toString())
        while len(written) > 2:
            fs.delete(hadoop_path(batch.sparkSession, written.pop(0))[0], True)
    return write


def read_latest_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The result of the last batch (only its folder is read); a replayed copy is removed.

    With no batch written (empty input), an empty table of ``schema`` is returned.
    """
    ids = _stored_ids(spark, path)
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"no snapshot under {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(_batch_folder(path, ids[-1])).distinct()


def _stored_ids(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``batch_id=<n>`` folders under ``path``, from the folder listing (no data read)."""
    root, fs = hadoop_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{BATCH}="))


def keyed_update_sink(path: str, key: str, merge_after: int = 20) -> Callable[[DataFrame, int], None]:
    """For update-mode results: the changed rows of every batch, merged into one current table now and then.

    Batch n is stored under the even number 2n.  After every ``merge_after`` batches the latest row of every
    key is stored under the odd number behind it.  That folder appears whole, by a rename; readers start
    from the last one, and the folders that this sink wrote before are removed.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("append").parquet(_batch_folder(path, 2 * batch_id))
        written.append(_batch_folder(path, 2 * batch_id))
        target, fs = hadoop_path(spark, _batch_folder(path, 2 * batch_id + 1))
        if len(written) < merge_after or fs.exists(target):
            return
        merging = f"{path}/_merging-{uuid.uuid4().hex}"
        read_latest_per_key(spark, path, key).write.parquet(merging)
        if not fs.rename(hadoop_path(spark, merging)[0], target):
            raise RuntimeError(f"cannot put the merged table in place at {target}")
        for folder in written:
            fs.delete(hadoop_path(spark, folder)[0], True)
        written[:] = [target.toString()]
    return write


def read_latest_per_key(spark: SparkSession, path: str, key: str, schema=None) -> DataFrame:
    """Per key, its latest row since the last merged table (a map-side combined aggregate, not a sort).

    With no batch written (empty input), an empty table of ``schema`` is returned.
    """
    ids = _stored_ids(spark, path)
    if not ids:
        if schema is None:
            raise FileNotFoundError(f"no batch output under {path}")
        return spark.createDataFrame([], schema)
    merged = max((i for i in ids if i % 2), default=0)
    stored = spark.read.option("basePath", path).parquet(*(_batch_folder(path, i) for i in ids if i >= merged))
    cols = [c for c in stored.columns if c != BATCH]
    latest = stored.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("__row"))
    return latest.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def jdbc_batch_sink(url: str, table: str, properties: dict, query_name: str) -> Callable[[DataFrame, int], None]:
    """Append each non-empty batch to a database table, replacing rows a failed attempt left.

    Rows carry ``query_name`` and the batch id; before appending, rows with the same pair are
    deleted, so a replayed batch ends up exactly once.  Empty batches are skipped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        tagged = batch.withColumns({"query_name": F.lit(query_name), BATCH: F.lit(batch_id).cast("long")})
        if table_exists(spark, url, table, properties):
            execute_statement(spark, url, properties,
                              f"DELETE FROM {table} WHERE {quoted(url, 'query_name')} = ? AND {quoted(url, BATCH)} = ?", [query_name, batch_id])
        options = {**properties, "createTableColumnTypes": "query_name VARCHAR(256)"}
        write_jdbc(tagged, url, table, "append", options)
    return write
