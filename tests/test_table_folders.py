"""Streams over tables that are folders of part files."""

import datetime as dt
import json

import pytest

from tidewater.streaming import jobs
from tidewater.tables import SCHEMAS

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
SALE = "7,01-02-2011,3,5.50,Games,Chess,Reno,Nevada,credit"


@pytest.fixture
def table_folder(spark, tmp_path):
    """Writes each table's rows as a folder of two part files; gives the folder of the tables."""
    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def messages(*values, topic="txn_csv"):
    return [(topic, 0, i, NOON, None, value) for i, value in enumerate(values)]


def no_files_yet(path, *tables):
    """A folder of tables that wait for their first part file."""
    for name in tables:
        (path / f"{name}.parquet").mkdir()
    return str(path)


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_dead_letters(spark, table_folder):
    folder = table_folder(txn_messages=messages(SALE, "", "a,b"))
    assert rows(jobs.stream_dead_letters_job(spark, folder), "msg_offset", "reason") == [(1, "empty"), (2, "field count")]


def test_dead_letters_before_the_first_file(spark, tmp_path):
    found = jobs.stream_dead_letters_job(spark, no_files_yet(tmp_path, "txn_messages"))
    assert (found.columns, found.count()) == (["msg_partition", "msg_offset", "value", "reason"], 0)


def test_json_relay(spark, table_folder):
    found = jobs.stream_json_relay_job(spark, table_folder(txn_messages=messages(SALE, "a,b"))).collect()
    assert [(r.key, json.loads(r.value)["product"]) for r in found] == [(None, "Chess")]


def test_json_relay_before_the_first_file(spark, tmp_path):
    found = jobs.stream_json_relay_job(spark, no_files_yet(tmp_path, "txn_messages"))
    assert (found.columns, found.count()) == (["key", "value"], 0)


def test_delimited_messages(spark, table_folder):
    folder = table_folder(marks=[(1, 50, 60, 70, NOON), (2, 40, None, 90, NOON)])
    assert rows(jobs.stream_kafka_sink_job(spark, folder), "value") == [("1,50,60,70",), ("2,40,,90",)]


def test_delimited_messages_before_the_first_file(spark, tmp_path):
    found = jobs.stream_kafka_sink_job(spark, no_files_yet(tmp_path, "marks"))
    assert (found.columns, found.count()) == (["key", "value"], 0)


def test_key_lookup(spark, table_folder):
    folder = table_folder(txn_messages=messages("7", "8", topic="txn_keys"),
                          txns=[(7, "01-02-2011", 3, 5.5, "Games", "Chess", "Reno", "Nevada", "credit")])
    assert rows(jobs.stream_key_lookup_job(spark, folder), "rowkey", "product") == [("7", "Chess"), ("8", None)]


def test_key_lookup_before_the_first_file(spark, tmp_path, table_folder):
    table_folder(txns=[(7, "01-02-2011", 3, 5.5, "Games", "Chess", "Reno", "Nevada", "credit")])
    found = jobs.stream_key_lookup_job(spark, no_files_yet(tmp_path, "txn_messages"))
    assert (found.columns[:3], found.count()) == (["rowkey", "txndate", "custid"], 0)


def test_output_modes(spark, table_folder):
    folder = table_folder(marks=[(1, 50, 60, 70, NOON), (1, 55, 60, 70, NOON), (2, 40, 50, 90, NOON)])
    assert rows(jobs.stream_output_modes_job(spark, folder)) == [
        (mode, student, count) for mode in ("append", "complete", "update") for student, count in ((1, 2), (2, 1))]


def test_output_modes_before_the_first_file(spark, tmp_path):
    found = jobs.stream_output_modes_job(spark, no_files_yet(tmp_path, "marks"))
    assert (found.columns, found.count()) == (["mode", "studid", "submissions"], 0)


def test_parsed_records(spark, table_folder):
    folder = table_folder(txn_messages=messages(SALE, "8,x"))
    assert rows(jobs.stream_parse_records_job(spark, folder), "txnid", "product", "field_count") == [(7, "Chess", 9), (8, None, 2)]


def test_parsed_records_before_the_first_file(spark, tmp_path):
    found = jobs.stream_parse_records_job(spark, no_files_yet(tmp_path, "txn_messages"))
    assert (dict(found.dtypes)["amount"], found.count()) == ("decimal(12,2)", 0)


def test_sliding_window(spark, table_folder):
    folder = table_folder(log_lines=[("a.log", 1, NOON, "disk full"), ("a.log", 2, NOON, "disk")])
    found = rows(jobs.stream_sliding_window_job(spark, folder), "word")
    assert found == [("disk",), ("disk",), ("full",)]  # noon is in one window only


def test_sliding_window_before_the_first_file(spark, tmp_path):
    found = jobs.stream_sliding_window_job(spark, no_files_yet(tmp_path, "log_lines"))
    assert (found.columns, found.count()) == (["window_start", "window_end", "word", "one"], 0)


def test_sorted_batches(spark, table_folder):
    folder = table_folder(movies=[(1, "Up", 2009, 4.5, 96, NOON), (2, "Jaws", 1975, 4.0, 124, NOON)])
    assert rows(jobs.stream_sort_batches_job(spark, folder), "movieid", "releaseyear") == [(1, 2009), (2, 1975)]


def test_sorted_batches_before_the_first_file(spark, tmp_path):
    found = jobs.stream_sort_batches_job(spark, no_files_yet(tmp_path, "movies"))
    assert found.count() == 0
    (tmp_path / "later").mkdir()
    spark.createDataFrame([(1, "Up", 2009, 4.5, 96, NOON)], SCHEMAS["movies"]).write.parquet(str(tmp_path / "later" / "movies.parquet"))
    assert found.dtypes == jobs.stream_sort_batches_job(spark, str(tmp_path / "later")).dtypes


def test_static_join(spark, table_folder):
    folder = table_folder(movies=[(1, "Up", 2009, 4.5, 96, NOON), (2, "Jaws", 1975, 4.0, 124, NOON)],
                          movie_countries=[(1, "US"), (1, "CA"), (3, "FR")])
    assert rows(jobs.stream_static_join_job(spark, folder), "moviename", "country") == [("Up", "CA"), ("Up", "US")]


def test_static_join_before_the_first_file(spark, tmp_path, table_folder):
    table_folder(movie_countries=[(1, "US")])
    found = jobs.stream_static_join_job(spark, no_files_yet(tmp_path, "movies"))
    assert (found.columns[-2:], found.count()) == (["duration", "country"], 0)


def test_triggers(spark, table_folder):
    folder = table_folder(movies=[(1, "Up", 2009, 4.5, 96, NOON), (2, "Jaws", 1975, 4.0, 124, NOON)])
    assert rows(jobs.stream_triggers_job(spark, folder)) == [("available_now", 2), ("once", 2), ("processing_time", 2)]


def test_triggers_before_the_first_file(spark, tmp_path):
    found = jobs.stream_triggers_job(spark, no_files_yet(tmp_path, "movies"))
    assert rows(found) == [("available_now", 0), ("once", 0), ("processing_time", 0)]
