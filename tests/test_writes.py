"""Write jobs round-trip their table, and the write steps behave as the save modes promise."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.sources import files, writes

CASES = [
    ("write_csv", writes.write_csv_job, writes.WRITE_CSV_SQL),
    ("write_json", writes.write_json_job, writes.WRITE_JSON_SQL),
    ("write_parquet", writes.write_parquet_job, writes.WRITE_PARQUET_SQL),
    ("write_orc", writes.write_orc_job, writes.WRITE_ORC_SQL),
    ("write_partitioned", writes.write_partitioned_job, writes.WRITE_PARTITIONED_SQL),
    ("write_modes", writes.write_modes_job, writes.WRITE_MODES_SQL),
    ("write_catalog_table", writes.write_catalog_table_job, writes.WRITE_CATALOG_TABLE_SQL),
    ("write_object_store", writes.write_object_store_job, writes.WRITE_OBJECT_STORE_SQL),
    ("write_phoenix", writes.write_phoenix_job, writes.WRITE_PHOENIX_SQL),
    ("write_elasticsearch", writes.write_elasticsearch_job, writes.WRITE_ELASTICSEARCH_SQL),
    ("write_text_report", writes.write_text_report_job, writes.WRITE_TEXT_REPORT_SQL),
    ("read_parquet", writes.read_parquet_job, writes.READ_PARQUET_SQL),
    ("source_file_column", writes.source_file_column_job, writes.SOURCE_FILE_COLUMN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_write_job_round_trips(spark, folder, con, name, job, sql):
    assert_same(job(spark, folder), con, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_write_job_round_trips_odd_rows(spark, odd_folder, odd_con, name, job, sql):
    assert_same(job(spark, odd_folder), odd_con, sql)


def test_csv_has_exact_file_count_and_headers(spark, folder, tmp_path):
    target = str(tmp_path / "csv")
    writes.write_csv_job(spark, folder, files=4, target=target).count()
    parts = sorted(glob.glob(os.path.join(target, "part-*")))
    assert len(parts) == 4
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "txnid,txndate,custid,amount,category,product,city,state,paymenttype"


def test_fixed_file_count_needs_no_shuffle_when_partitions_suffice(spark, capsys):
    files.in_partitions(spark.range(0, 100, 1, 8), 3).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("partitions,kept", [(8, 100), (8, 10), (1, 100)], ids=["filled", "partly empty", "too few"])
def test_fixed_file_count_holds_for_any_partitions(spark, tmp_path, partitions, kept):
    target = str(tmp_path / "csv")
    files.write_delimited(spark.range(0, 100, 1, partitions).where(F.col("id") < kept), target, files=3)
    assert len(glob.glob(os.path.join(target, "part-*"))) == 3
    assert spark.read.csv(target, header=True).count() == kept


def test_partition_folders_hold_no_state_column(spark, folder, tmp_path):
    target = str(tmp_path / "parts")
    writes.write_partitioned_job(spark, folder, target=target).count()
    folders = [d for d in os.listdir(target) if d.startswith("state=")]
    assert "state=Texas" in folders
    part = glob.glob(os.path.join(target, "state=Texas", "part-*"))[0]
    with open(part, encoding="utf-8") as fh:
        assert "state" not in fh.readline()
    pruned = spark.read.option("header", "true").csv(target).where("state = 'Texas'")
    assert "PartitionFilters: [isnotnull(state" in pruned._jdf.queryExecution().executedPlan().toString()


def test_upsert_twice_leaves_the_same_table(spark, folder, tmp_path, con):
    target = str(tmp_path / "store")
    writes.write_phoenix_job(spark, folder, target=target)
    assert_same(writes.write_phoenix_job(spark, folder, target=target), con, writes.WRITE_PHOENIX_SQL)


def test_object_store_overwrite_replaces_earlier_content(spark, folder, tmp_path, con):
    uri = "file://" + str(tmp_path / "bucket")
    spark.range(3).write.csv(uri)
    assert_same(writes.write_object_store_job(spark, folder, uri=uri), con, writes.WRITE_OBJECT_STORE_SQL)


def test_text_report_header_comes_first(spark, folder, tmp_path):
    target = str(tmp_path / "report")
    writes.write_text_report_job(spark, folder, target=target)
    parts = glob.glob(os.path.join(target, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == writes.MOVIE_REPORT_HEADER


def test_parquet_filter_reaches_the_scan(spark, folder):
    text = writes.read_parquet_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(amount,100.0)" in text


def test_encode_json_omits_nulls_and_keeps_text(spark, odd_folder, odd_con):
    import json

    from tidewater.functions import nested
    out = nested.encode_json_job(spark, odd_folder).collect()
    assert len(out) == odd_con.execute("SELECT count(*) FROM txns").fetchone()[0]
    nulls = 0
    for row in out:
        parsed = json.loads(row.json)
        assert list(parsed) == [n for n in nested.TXN_JSON_MEMBERS if n in parsed]
        assert parsed["txnid"] == str(row.txnid)
        assert all(isinstance(v, str) for v in parsed.values())
        nulls += len(nested.TXN_JSON_MEMBERS) - len(parsed)
    assert nulls == odd_con.execute(
        "SELECT sum((txndate IS NULL)::INT + (custid IS NULL)::INT + (amount IS NULL)::INT + (category IS NULL)::INT"
        " + (product IS NULL)::INT + (city IS NULL)::INT + (state IS NULL)::INT + (paymenttype IS NULL)::INT)"
        " FROM txns").fetchone()[0]


@pytest.mark.parametrize("job,at,writer,reader,key", [
    (writes.write_phoenix_job, "zk_url", "phoenix_writer", "phoenix_reader", "txnid"),
    (writes.write_elasticsearch_job, "nodes", "search_index_writer", "search_index_reader", "custid")])
def test_keyed_writes_reach_a_named_store(spark, folder, monkeypatch, job, at, writer, reader, key):
    """Without such a store to talk to, the test records what the job gives its connector."""
    held = {}

    class Store:
        def __init__(self, name, rows=None):
            self.name, self.rows = name, rows

        def save(self):
            held[self.name] = self.rows

        def load(self):
            return held[self.name]

    monkeypatch.setattr(writes, writer, lambda rows, name, *place: Store((name, place[-1]), rows))
    monkeypatch.setattr(writes, reader, lambda spark, name, place: Store((name, place)))
    result = job(spark, folder, "target", **{at: "host:1"})
    assert list(held) == [("target", "host:1")]
    assert result.count() == result.select(key).distinct().count() > 0
