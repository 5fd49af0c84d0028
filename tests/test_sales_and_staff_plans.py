"""Plans over logs, staff, baskets and feeds: against SQL on the tables, and on small rows with one very large group."""

import collections
import datetime as dt
import decimal
import itertools
import random

import pytest

from tests.oracle import assert_same
from tidewater.plans import cleansing, headcount, log_entries, profiles, shopping, warehouse
from tidewater.tables import TXNS

KEYS = [f"{name}_key" for name in warehouse.DIMENSIONS]
CASES = [
    ("log_entries", log_entries.assemble_log_entries_job, log_entries.ASSEMBLE_LOG_ENTRIES_SQL),
    ("headcount", headcount.employer_headcount_job, headcount.EMPLOYER_HEADCOUNT_SQL),
    ("products", shopping.products_bought_together_job, shopping.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("retention", shopping.customer_retention_job, shopping.CUSTOMER_RETENTION_SQL),
    ("clean", cleansing.clean_transactions_job, cleansing.CLEAN_TRANSACTIONS_SQL),
    ("incidents", log_entries.log_incidents_job, log_entries.LOG_INCIDENTS_SQL),
    ("scores", shopping.customer_value_scores_job, shopping.CUSTOMER_VALUE_SCORES_SQL),
    ("warehouse", lambda *at: warehouse.load_sales_warehouse_job(*at).drop(*KEYS), warehouse.LOAD_SALES_WAREHOUSE_SQL),
    ("master", cleansing.refresh_customer_master_job, cleansing.REFRESH_CUSTOMER_MASTER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, con, name, job, sql):
    assert_same(job(spark, folder), con, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_folder, odd_con, name, job, sql):
    assert_same(job(spark, odd_folder), odd_con, sql)


def test_log_entries_across_blocks(spark):
    """One file with long traces, cut into blocks of seven lines: most blocks hold no entry start."""
    head = "2024-02-29 10:00:00,{:03d} WARN [t 1] a.b: c: d"
    rows = [("f", 1, "\tlost"), ("f", 2, ""), ("f", 3, "2024-02-30 10:00:00,000 WARN [t] a: no such day")]
    rows += [("f", 10 + i, head.format(i // 40) if i % 40 == 0 else f"\tat {i}") for i in range(200)]
    rows += [("g", 1, head.format(5)), ("g", 2, "2024-02-29 10:00:00,000 INFO [t] a.b: "), ("h", 9, "x")]
    random.Random(1).shuffle(rows)
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    found = {(r.file_name, r.line_no): r for r in log_entries.log_entries(lines, block_lines=7).collect()}
    assert set(found) == {("f", 0), *(("f", 10 + i) for i in range(0, 200, 40)), ("g", 1), ("g", 2), ("h", 0)}
    assert found["f", 0].trace == ["\tlost", "2024-02-30 10:00:00,000 WARN [t] a: no such day"] and found["f", 0].level is None
    assert found["f", 50].trace == [f"\tat {i}" for i in range(41, 80)]
    assert (found["g", 1].message, found["g", 1].thread, found["g", 1].trace, found["g", 2].message) == ("c: d", "t 1", [], "")


def test_headcount_of_one_large_employer(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [(i, "big", day(i % 5), day(10) if i % 2 else None) for i in range(2000)]
    rows += [(1, "big", day(10), day(12)), (1, "big", day(10), day(12)), (3, None, day(10), None), (4, None, day(3), None), (5, "x", None, None)]
    versions = spark.createDataFrame(rows, "empid long, employer string, effectivedt date, enddate date")
    found = {(r.employer, r.day): (r.joiners, r.leavers, r.headcount) for r in headcount.employer_headcount(versions).collect()}
    assert found == {**{("big", day(i)): (400, 0, 400 * (i + 1)) for i in range(5)}, ("big", day(10)): (0, 999, 1001), ("big", day(12)): (0, 1, 1000),
                     (None, day(3)): (1, 0, 1), (None, day(10)): (1, 0, 2)}


def test_baskets_of_one_busy_customer(spark):
    rng = random.Random(2)
    rows = [(1 if i % 3 else i, f"0{1 + i % 9}-01-2024", float(i % 5 - 1), rng.choice("abcdefgh")) for i in range(3000)]
    txns = spark.createDataFrame(rows, "custid long, txndate string, amount float, product string")
    baskets = collections.defaultdict(set)
    for customer, date, amount, product in rows:
        if amount >= 0:
            baskets[customer, date].add(product)
    held = collections.Counter(p for b in baskets.values() for p in b)
    both = collections.Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    found = {(r.product_a, r.product_b): (r.baskets, r.baskets_a, r.baskets_b, round(r.lift, 9)) for r in shopping.products_bought_together(txns).collect()}
    assert found == {(a, b): (n, held[a], held[b], round(n * len(baskets) / (held[a] * held[b]), 9)) for (a, b), n in both.items()}


def test_clean_and_doubtful_tables(spark, tmp_path):
    fields = "txnid long, txndate string, custid long, amount float, category string, product string, city string, state string, paymenttype string"
    row = lambda i, date="02-03-2024", amount=1.5, state="new york", pay="cash": (i, date, 1, amount, "c", "p", "x", state, pay)
    txns = spark.createDataFrame([row(1), row(1, "2024-02-03", state=" NEW YORK ", pay="Cash "), row(2), row(2, amount=2.0), row(3, "02-30-2024"), row(4, amount=None)], fields)
    sound, doubtful = cleansing.write_clean_transactions(cleansing.clean_transactions(txns), str(tmp_path / "t"))
    assert [tuple(r) for r in spark.read.parquet(sound).select("txnid", "state", "paymenttype", "part").collect()] == [(1, "New York", "cash", "2024-02")]
    assert sorted((r.txnid, r.part) for r in spark.read.parquet(doubtful).collect()) == [(2, "conflict"), (2, "conflict"), (3, "no date"), (4, "no amount")]


def test_refreshing_twice_changes_nothing(spark):
    t = dt.datetime(2024, 1, 1)
    values = ['1,Al,"Bo, ""Jr""",,x', "1,Old,Name,3,y", "2,a,b,34y,c", "custid,fname,lname,age,prof", "", "3,a,b,4", "4, a ,b,+5,", '5,"x"y,b,1,c', "99999999999999999999,a,b,1,c", "6,a,b,1,c,"]
    lines = spark.createDataFrame([("f", t, 100 - i, v) for i, v in enumerate(values)], "file_name string, file_time timestamp, line_no int, value string")
    custs = spark.createDataFrame([(1, "q", "q", 1, "q"), (1, "r", "q", 1, "q"), (2, "s", None, 150, ""), (2, "s", None, 150, "")], "custid long, fname string, lname string, age int, prof string")
    once = cleansing.refresh_customer_master(custs, lines)
    want = [(1, "Al", 'Bo, "Jr"', None, "x", "f"), (2, "s", None, 150, "", None), (2, "s", None, 150, "", None), (4, " a ", "b", 5, None, "f"), (5, '"x"y', "b", 1, "c", "f")]
    assert sorted(map(tuple, once.collect()), key=lambda r: r[:2]) == want
    again = cleansing.refresh_customer_master(once, lines)
    assert sorted(map(tuple, again.collect()), key=lambda r: r[:2]) == want
    assert sorted(r.value for r in cleansing.rejected_lines(lines).collect()) == ["2,a,b,34y,c", "3,a,b,4", "6,a,b,1,c,", "99999999999999999999,a,b,1,c"]


def test_incidents_at_the_limit(spark):
    """A pause of exactly the limit joins two errors, one microsecond more parts them."""
    at = lambda minutes, micros=0: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes, microseconds=micros)
    rows = [("b", 5, at(7), "m1"), ("a", 9, at(7), "m0"), ("a", 10, at(37), "m2"), ("a", 11, at(67, 1), "m3"), ("a", 12, at(97), "m4")]
    entries = spark.createDataFrame([(*r, "ERROR", "x") for r in rows] + [("a", 1, at(50), "-", "WARN", "y")], "file_name string, line_no long, logged_at timestamp, message string, level string, logger string")
    found = sorted((r.errors, r.files, r.first_message) for r in log_entries.log_incidents(entries).collect())
    assert found == [(2, 1, "m3"), (3, 2, "m0")]


def test_scores_of_few_and_equal_customers(spark):
    for values in ([], [5], [1, 1, 1], [3, 1, 2, 2], list(range(11)), [7] * 8 + [9, 1]):
        rows = spark.createDataFrame([(v,) for v in values], "v int")
        found = rows.select("v", shopping.fifths(rows, "v").alias("score")).collect()
        assert {(r.v, r.score) for r in found} == {(v, 1 + 5 * sum(x < v for x in values) // len(values)) for v in values}


def test_a_second_load_keeps_all_keys(spark, tmp_path):
    fields = "txnid long, txn_date date, custid long, amount decimal(38,2), category string, product string, city string, state string, paymenttype string"
    sale = lambda i, customer, product, city: (i, dt.date(2024, 1, 1), customer, decimal.Decimal(i), "c", product, city, None, "cash")
    first = [sale(1, 7, "p", "x"), sale(2, None, None, "x"), sale(3, 7, "q", None)]
    customers = spark.createDataFrame([(7, " Al ", "B", 1, None), (7, None, "B", 9, None)], "custid long, fname string, lname string, age int, prof string")
    path, loads = str(tmp_path / "w"), []
    for sales in (first, first, [*first, sale(4, 8, "p", "y"), sale(5, 0, "r", "x")]):
        load = warehouse.load_sales_warehouse(spark.createDataFrame(sales, fields), customers, path)
        loads.append({r.txnid: r for r in warehouse.read_sales(spark, load).collect()})
        assert len(loads[-1]) == len(sales) and loads[-1][1].fname == "Al" and loads[-1][2].custid is None
    assert loads[0] == loads[1] == {i: r for i, r in loads[2].items() if i < 4}
    for key in KEYS:
        assert all(r[key] is not None for r in loads[2].values())
    assert len({r.customer_key for r in loads[2].values()}) == 4 and len({r.place_key for r in loads[2].values()}) == 3


def test_profiles_match_sql(spark, odd_folder, odd_con):
    """Every column's profile against SQL made for it, and an empty table."""
    found = {(r.table_name, r.column_name): r for r in profiles.profile_tables_job(spark, odd_folder).collect()}
    for (table, column), row in found.items():
        kind = odd_con.execute(f"SELECT typeof({column}) FROM {table} LIMIT 1").fetchone()[0]
        blank = f"count(*) FILTER (WHERE trim({column}, ' ') = '')" if kind == "VARCHAR" else "0"
        numbers, times = kind in ("BIGINT", "INTEGER", "FLOAT"), kind.startswith(("DATE", "TIMESTAMP"))
        want = odd_con.execute(f"""
            SELECT count(*), count(*) - count({column}), {blank}, count(DISTINCT {column}),
                   (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})),
                   {f'min({column})::DOUBLE, max({column})::DOUBLE' if numbers else 'NULL, NULL'}, {f'epoch(min({column})), epoch(max({column}))' if times else 'NULL, NULL'}
            FROM {table}""").fetchone()
        seconds = lambda t: t and (t - dt.datetime(1970, 1, 1)).total_seconds()
        assert (*row[2:9], seconds(row.earliest), seconds(row.latest)) == pytest.approx(want), (table, column)
    empty = profiles.profile_tables({"t": spark.createDataFrame([], "a string, b array<int>")}).collect()
    assert [tuple(r) for r in empty] == [("t", c, 0, 0, 0, 0, 0, None, None, None, None) for c in "ab"]


def test_sound_transactions_need_one_shuffle(spark, capsys):
    txns = spark.createDataFrame([
        (1, "01-02-2011", 3, 5.5, "Games", "Chess", "Reno", "Nevada", "credit"), (1, "2011-01-02", 3, 5.5, "Games", "Chess", "Reno", " nevada", "Credit"),
        (2, "01-02-2011", 3, 1.0, None, "Chess", "Reno", "Nevada", "cash"), (2, "01-02-2011", 3, 2.0, None, "Chess", "Reno", "Nevada", "cash"),
        (2, "01-02-2011", 3, 3.0, None, "Chess", "Reno", "Nevada", "cash"), (3, None, None, 1.0, None, None, None, None, None),
        (None, "01-02-2011", 3, 1.0, None, None, None, None, None), (None, "01-02-2011", 4, 1.0, None, None, None, None, None)], TXNS)
    clean = cleansing.clean_transactions(txns)
    found = sorted((r.txnid or 0, float(r.amount), r.problem or "") for r in clean.collect())
    assert found == [(0, 1.0, ""), (0, 1.0, ""), (1, 5.5, ""), (2, 1.0, "conflict"), (2, 2.0, "conflict"), (2, 3.0, "conflict"), (3, 1.0, "no date")]
    clean.where("problem IS NULL").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
