"""Live totals and dead letters: against SQL on the tables, and over restarts with invented messages."""

import collections
import datetime as dt
import decimal
import random
import re
import shutil

import pytest

from tests.oracle import assert_same
from tidewater.streaming import  jobs, sinks, transforms
from tidewater.tables import TXN_MESSAGES

SALE = "{},01-02-2024,7,{},c,p,x,s,{}"


@pytest.mark.parametrize("job,sql", [(jobs.stream_live_sales_job, jobs.STREAM_LIVE_SALES_SQL), (jobs.stream_dead_letters_job, jobs.STREAM_DEAD_LETTERS_SQL),
                                     (jobs.stream_credit_alerts_job, jobs.STREAM_CREDIT_ALERTS_SQL)],
                         ids=["live_sales", "dead_letters", "credit_alerts"])
def test_matches_sql(spark, folder, con, odd_folder, odd_con, job, sql):
    assert_same(job(spark, folder), con, sql)
    assert_same(job(spark, odd_folder), odd_con, sql)


def deliver(spark, folder, offset, values, times=()):
    """One more message file, written aside and put in place whole, as a table stream takes files by name."""
    times = times or [dt.datetime(2024, 1, 1)] * len(values)
    rows = [("txn_csv", 0, offset + i, at, None, v) for i, (v, at) in enumerate(zip(values, times, strict=True))]
    spark.createDataFrame(rows, TXN_MESSAGES).coalesce(1).write.parquet(f"{folder}/new{offset}")
    target = folder / "txn_messages.parquet"
    target.mkdir(exist_ok=True)
    part = next((folder / f"new{offset}").glob("*.parquet"))
    shutil.copy(part, target / f"{offset}.parquet")


def test_restarts_count_every_sale_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "table_stream", lambda spark, folder, name: spark.readStream.schema(TXN_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{name}.parquet"))
    run = lambda: {(str(r.sale_date), r.paymenttype): (r.transactions, str(r.total)) for r in jobs.stream_live_sales_job(spark, str(tmp_path), work=str(tmp_path / "work")).collect()}
    deliver(spark, tmp_path, 0, [SALE.format(1, "1.005", "cash"), SALE.format(1, "1.005", "cash"), SALE.format(2, 3, "credit"), "", "x,y"])
    assert run() == {("2024-01-02", "cash"): (1, "1.01"), ("2024-01-02", "credit"): (1, "3.00")}
    deliver(spark, tmp_path, 10, [SALE.format(1, "1.005", "cash"), SALE.format(" 1", "1.005", "cash"), "3,13-40-2024,7,2,c,p,x,s,cash"])
    deliver(spark, tmp_path, 20, [SALE.format(2, 3, "credit")])
    for _ in range(2):
        assert run() == {("2024-01-02", "cash"): (2, "2.02"), ("2024-01-02", "credit"): (1, "3.00"), ("None", "cash"): (1, "2.00")}


def test_late_and_repeated_messages_change_credit_alerts(spark, tmp_path, monkeypatch):
    """Late purchases raise alerts, and an earlier copy of a purchase moves it and withdraws one."""
    monkeypatch.setattr(jobs, "table_stream", lambda spark, folder, name: spark.readStream.schema(TXN_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{name}.parquet"))
    run = lambda: sorted((r.txnid, str(r.purchased_at), str(r.amount), str(r.spent))
                         for r in jobs.stream_credit_alerts_job(spark, str(tmp_path), limit=100, work=str(tmp_path / "work")).collect())
    at = lambda day, hour, minute=0, micro=0: dt.datetime(2024, 3, day, hour, minute, 0, micro, dt.timezone.utc)
    deliver(spark, tmp_path, 0, [SALE.format(1, 60, "credit"), SALE.format(2, 50, " Credit "), SALE.format(3, 500, "cash"), SALE.format(4, 70, "credit")],
            [at(5, 10), at(6, 10), at(6, 9), at(8, 12)])
    assert run() == []  # exactly 24 hours apart
    deliver(spark, tmp_path, 10, [SALE.format(5, "40.005", "CREDIT")], [at(5, 10, 0, 1)])
    second = (5, "2024-03-05 10:00:00.000001", "40.01", "100.01")
    assert run() == [second]
    deliver(spark, tmp_path, 20, [SALE.format(6, 40, "credit"), SALE.format(4, 70, "credit")], [at(8, 12), at(9, 1)])
    both = [(4, "2024-03-08 12:00:00", "70.00", "110.00"), (6, "2024-03-08 12:00:00", "40.00", "110.00")]
    assert run() == run() == sorted([second, *both])
    deliver(spark, tmp_path, 30, [SALE.format(4, 70, "credit")], [at(2, 12)])
    assert run() == [second]


def test_every_message_is_loaded_or_a_dead_letter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "table_stream", lambda spark, folder, name: spark.readStream.schema(TXN_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{name}.parquet"))
    run = lambda: sorted((r.msg_offset, r.value, r.reason) for r in jobs.stream_dead_letters_job(spark, str(tmp_path), work=str(tmp_path / "work")).collect())
    values = ["", ",,,", SALE.format("a", 1, "p"), SALE.format("", "", "p"), SALE.format(1, "1e3", "p"), SALE.format(1, "-.5 ", "p"), SALE.format(1, 2, ""), SALE.format(1, 2, 'q"\n\té'),
              SALE.format(" 007 ", 2, "p") + ",,", "1,d,7x,a,c,p,x,s,t", "9" * 30 + ",d,1,1,c,p,x,s,t", f"1,d,1,{'9' * 30},c,p,x,s,t"]
    deliver(spark, tmp_path, 0, values)
    want = [(0, values[0], "empty"), (1, values[1], "field count"), (2, values[2], "txnid"), (3, values[3], "txnid"), (4, values[4], "amount"),
            (6, values[6], "field count"), (9, values[9], "custid"), (10, values[10], "txnid"), (11, values[11], "amount")]
    assert run() == want
    loaded = transforms.well_formed_txns(spark.createDataFrame([(v,) for v in values], "value string"))
    assert loaded.count() == len(values) - len(want)
    deliver(spark, tmp_path, 20, ["", values[5]])
    assert run() == run() == [*want, (20, "", "empty")]
    topic = spark.read.parquet(str(tmp_path / "work" / "topic"))
    assert max(collections.Counter(r.key for r in topic.collect()).values()) == 1


def test_merged_table_replaces_old_batches(spark, tmp_path):
    """Fifty batches leave a handful of folders; a restart and a repeated batch change nothing."""
    out, latest = str(tmp_path / "out"), {}
    for start, end in ((0, 30), (29, 50)):
        sink = sinks.keyed_update_sink(out, "k", merge_after=8)
        for i in range(start, end):
            rows = [(i % 7, i), (100 + i, i)]
            latest.update(rows)
            sink(spark.createDataFrame(rows, "k long, v long"), i)
    assert {r.k: r.v for r in sinks.read_latest_per_key(spark, out, "k").collect()} == latest
    assert len(list((tmp_path / "out").iterdir())) < 20


def test_lookups_read_only_the_folders_of_their_keys(spark, tmp_path):
    fields = "txndate string, custid long, amount float, category string, product string, city string, state string, paymenttype string"
    rows = [(str(i), "d", i, 1.0, "c", "p", "x", "s", "t") for i in range(500)]
    store = transforms.save_lookup_store(spark.createDataFrame(rows, f"rowkey string, {fields}"), str(tmp_path / "store"))
    found = transforms.key_lookup(spark.createDataFrame([("7",), ("7",), ("07",)], "value string"), store)
    assert sorted((r.rowkey, r.custid) for r in found.collect()) == [("07", None), ("7", 7), ("7", 7)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[[^\]]*part#\d+L? IN \((\d+),(\d+)\)", plan)
    assert filters and filters[1] != filters[2]
