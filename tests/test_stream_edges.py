"""Streams over several micro-batches, restarts from checkpoints, and replayed writes."""

import datetime as dt
import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.sources.keyed import KeyedTable, one_row_per_key
from tidewater.streaming import sinks, transforms
from tidewater.streaming.jobs import sorted_batches_sink
from tidewater.streaming.sources import table_stream, text_file_stream
from tidewater.tables import MARKS


def write_files(folder, contents):
    os.makedirs(folder, exist_ok=True)
    for i, text in enumerate(contents):
        path = os.path.join(folder, f"f{i}.txt")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_running_count_reports_all_words_after_each_batch(spark, tmp_path):
    src = str(tmp_path / "src")
    write_files(src, ["a b a\n", "b\n"])
    out = str(tmp_path / "out")
    counts = transforms.running_word_count(text_file_stream(spark, src, max_files=1))
    writer = counts.writeStream.outputMode("complete").foreachBatch(sinks.snapshot_sink(out))
    sinks.run_until_done(writer, str(tmp_path / "ck"))
    snaps = spark.read.parquet(out).collect()
    by_batch = {}
    for r in snaps:
        by_batch.setdefault(r.batch_id, {})[r.word] = r["count"]
    assert by_batch == {0: {"a": 2, "b": 1}, 1: {"a": 2, "b": 2}}


def test_sliding_window_example(spark):
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(seconds=s), w) for s, w in [(2, "p"), (7, "q"), (12, "r")]]
    df = spark.createDataFrame(rows, "arrived_at timestamp, value string")
    got = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) if r.window_start.tzinfo is None
                  else int(r.window_start.timestamp()), r.word) for r in transforms.sliding_window_words(df).collect())
    assert got == [(-5, "p"), (-5, "q"), (5, "q"), (5, "r")]


def test_keyed_sum_update_mode_over_batches(spark, tmp_path):
    src = str(tmp_path / "marks")
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for i, rows in enumerate([[(1, 5, 1, 1, t0), (2, None, 1, 1, t0)], [(1, -1, 1, 1, t0), (3, 7, 1, 1, t0)]]):
        spark.createDataFrame(rows, MARKS).coalesce(1).write.mode("append").parquet(f"{src}/b{i}")
    stream = spark.readStream.schema(MARKS).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    out = str(tmp_path / "out")
    sums = transforms.keyed_sum(stream, "studid", "m1", "sum_m1")
    sinks.run_until_done(sums.writeStream.outputMode("update").foreachBatch(sinks.keyed_update_sink(out, "studid")),
                         str(tmp_path / "ck"))
    got = {r.studid: r.sum_m1 for r in sinks.read_latest_per_key(spark, out, "studid").collect()}
    assert got == {1: 4, 2: None, 3: 7}
    batch1 = {r.studid for r in spark.read.parquet(out).where("batch_id = 2").collect()}
    assert batch1 == {1, 3}


def test_file_sink_restart_neither_loses_nor_repeats(spark, tmp_path):
    src = str(tmp_path / "marks")
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    for i in range(3):
        spark.createDataFrame([(i, i, None, 1, t0), (i, i, None, 1, t0)], MARKS).coalesce(1).write.parquet(f"{src}/b{i}")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run(limit):
        stream = (spark.readStream.schema(MARKS).option("maxFilesPerTrigger", limit)
                  .option("recursiveFileLookup", "true").parquet(src))
        sinks.run_until_done(stream.writeStream.format("csv").option("path", out).option("header", True)
                             .option("timestampFormat", file_jobs_micros()), ck)

    run(1)
    spark.createDataFrame([(9, 9, 9, 9, t0)], MARKS).coalesce(1).write.parquet(f"{src}/b9")
    run(1)
    back = spark.read.schema(MARKS).option("header", True).option("timestampFormat", file_jobs_micros()).csv(out)
    rows = sorted((r.studid, r.m2, r.arrived_at.replace(tzinfo=None)) for r in back.collect())
    assert len(rows) == 7 and rows[-1][0] == 9
    assert all(r[2].microsecond == 123456 for r in rows)


def file_jobs_micros():
    from tidewater.streaming.jobs import MICROS
    return MICROS


def test_keyed_table_replay_is_harmless(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "kt"), "k")
    rows = spark.createDataFrame([(1, "a", 2), (1, "b", 1), (2, None, 5)], "k long, v string, n int")
    reduced = one_row_per_key(rows, "k", ["v", "n"])
    table.upsert(reduced, version=0)
    table.upsert(reduced, version=0)
    table.upsert(spark.createDataFrame([(2, "z", 0)], "k long, v string, n int"), version=1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "b", 1), (2, "z", 0)]


def test_table_stream_reads_only_its_table(spark, folder, con):
    q = table_stream(spark, folder, "students").writeStream.format("memory").queryName("students_only")
    sinks.run_until_done(q, os.path.join(spark.conf.get("spark.checkpoint.dir"), "students_only_ck"))
    assert spark.table("students_only").count() == con.execute("SELECT count(*) FROM students").fetchone()[0]


def test_keyed_table_that_was_never_written_is_empty(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "never-written"), "txnid")
    assert table.read(StructType([StructField("txnid", StringType())])).count() == 0


def test_replayed_sorted_batch_replaces_its_rows(spark, tmp_path):
    write = sorted_batches_sink(str(tmp_path / "out"), ["n"])
    for _ in range(2):
        write(spark.createDataFrame([(2,), (1,)], "n int"), 0)
    assert [r.n for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [1, 2]


def test_amounts_are_rounded_once(spark):
    lines = spark.createDataFrame([("1,d,2,0.00499999999999,a,b,c,d,e",)], "value string")
    assert str(transforms.well_formed_txns(lines).first().amount) == "0.00"


def test_relay_reads_and_publishes_broker_topics(spark, tmp_path, monkeypatch):
    """Without a broker to talk to, the test records what the job asks of it."""
    from tidewater.streaming import jobs, sources
    asked = []

    def messages(spark, servers, topics):
        asked.append((servers, topics))
        return spark.readStream.schema("topic string, value string").parquet(str(tmp_path))

    monkeypatch.setattr(jobs, "kafka_stream", messages)
    monkeypatch.setattr(jobs.sinks, "run_until_done", lambda writer, checkpoint: asked.append("published"))
    monkeypatch.setattr(jobs, "topic_content", lambda spark, servers, topic: (servers, topic))
    assert jobs.stream_json_relay_job(spark, "", "broker:9092", "out") == ("broker:9092", "out")
    assert asked == [("broker:9092", ["txn_csv"]), "published"]
    assert sources.subscription("broker:9092", ["a", "b"]) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b", "startingOffsets": "earliest"}


def test_old_snapshots_go_but_not_those_of_earlier_runs(spark, tmp_path):
    out = str(tmp_path / "out")
    for first, last in ((0, 1), (1, 5)):  # the second run repeats the last batch of the first
        write = sinks.snapshot_sink(out)
        for batch in range(first, last + 1):
            write(spark.createDataFrame([(batch,)], "n int"), batch)
    assert sorted(p for p in os.listdir(out) if "=" in p) == [f"batch_id={i}" for i in (0, 1, 4, 5)]
    assert [r.n for r in sinks.read_latest_snapshot(spark, out).collect()] == [5]


def test_cluster_without_a_shared_folder_is_refused(monkeypatch):
    """Stands in for a session on a cluster whose warehouse is a folder of one machine."""
    from types import SimpleNamespace

    from tidewater import session
    conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    monkeypatch.setattr(session, "hadoop_path", lambda spark, path: (path, SimpleNamespace(getScheme=lambda: "file")))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(SimpleNamespace(conf=SimpleNamespace(get=lambda key, *default: conf.get(key, *default)), sparkContext=context))
