"""Small hand-built inputs, odd rows included, for the rules each transform promises."""

import datetime as dt
import json
import urllib.parse

import pytest
from pyspark.sql import functions as F

from tidewater.functions import numbers, text
from tidewater.operators import aggregates, cleaning, ordering
from tidewater.plans import history, sales, school
from tidewater.tables import EMP_VERSIONS, TXNS


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no int, value string")


def test_word_count_literal_delimiter_and_empty_tokens(spark):
    df = lines(spark, ["a|b|a", "", "a||"])
    got = {r.word: r["count"] for r in aggregates.word_count(df, delimiter="|").collect()}
    assert got == {"a": 3, "b": 1, "": 3}


def test_log_levels_first_match_wins_and_zeros_reported(spark):
    df = lines(spark, ["ERROR after INFO", "WARN x", "info"])
    got = {r.level: r.lines for r in aggregates.log_level_counts(df).collect()}
    assert got == {"INFO": 1, "WARN": 1, "ERROR": 0}
    empty = aggregates.log_level_counts(lines(spark, []).where("false"))
    assert {r.level: r.lines for r in empty.collect()} == {"INFO": 0, "WARN": 0, "ERROR": 0}


def test_bands_discounts_factorials_primes(spark):
    df = spark.createDataFrame([(v,) for v in [19, 20, 40, 60, None, 9, 10, -1, 0, 1, 21, 2, 3, 4, 91, 97]], "v int")
    rows = df.select("v", numbers.age_band("v").alias("band"), numbers.age_discount("v").alias("d"),
                     numbers.factorial("v").alias("f"), numbers.is_prime("v").alias("p")).collect()
    by = {r.v: r for r in rows}
    assert [by[v].band for v in (19, 20, 40, 60, None)] == ["Child", "Young", "Old", "Very Old", "Very Old"]
    assert [by[v].d for v in (9, 10, 20, 40, 60, None)] == [5, 10, 15, 20, 25, None]
    assert [by[v].f for v in (-1, 0, 3, 20, 21, None)] == [None, 1, 6, 2432902008176640000, None, None]
    assert [by[v].p for v in (0, 1, 2, 3, 4, 91, 97, -1, None)] == [False, False, True, True, False, False, True, False, None]


def txns(spark, rows):
    return spark.createDataFrame(rows, TXNS)


def test_sales_report_rounding_ties_and_empty_state(spark):
    rows = [(1, "01-01-2024", 1, 1.25, "c", "b", "x", "Texas", "cash"),
            (2, "01-01-2024", 1, 1.25, "c", "a", "x", "Texas", "cash"),
            (3, "01-01-2024", 1, None, "c", None, "x", "Texas", None),
            (4, "01-01-2024", 1, 9.0, "c", "z", "x", " Texas ", "cash")]
    report = {(r.metric, r.item): float(r.value) for r in sales.sales_report(txns(spark, rows)).collect()}
    assert report == {("total", None): 3.0, ("count", None): 3.0, ("top_product", "a"): 1.0,
                      ("payment", "cash"): 2.5, ("payment", None): 0.0}
    none = {(r.metric, r.item): float(r.value) for r in sales.sales_report(txns(spark, rows), "Ohio").collect()}
    assert none == {("total", None): 0.0, ("count", None): 0.0}


def test_round_half_up_goes_toward_positive_infinity(spark):
    df = spark.createDataFrame([("2.50",), ("-2.50",), ("2.49",)], "x string")
    got = [float(r[0]) for r in df.select(numbers.round_half_up(F.col("x").cast("decimal(10,2)"))).collect()]
    assert got == [3.0, -2.0, 2.0]


def versions(spark, rows):
    return spark.createDataFrame([(k, "n", "e", d, "c") for k, d in rows], EMP_VERSIONS)


D = dt.date


def test_scd2_both_end_rules(spark):
    main = versions(spark, [(1, D(2020, 1, 1)), (1, D(2020, 2, 1)), (1, D(2020, 3, 1)), (2, D(2020, 1, 1)), (4, None)])
    change = versions(spark, [(1, D(2020, 4, 1)), (3, D(2020, 5, 1))])
    lead = sorted((r.empid, r.effectivedt or D(1, 1, 1), r.enddate) for r in history.scd2_merge(main, change).collect())
    assert lead == [(1, D(2020, 1, 1), D(2020, 2, 1)), (1, D(2020, 2, 1), D(2020, 3, 1)), (1, D(2020, 3, 1), D(2020, 4, 1)),
                    (1, D(2020, 4, 1), None), (2, D(2020, 1, 1), None), (3, D(2020, 5, 1), None), (4, D(1, 1, 1), None)]
    latest = sorted((r.empid, r.effectivedt or D(1, 1, 1), r.enddate)
                    for r in history.scd2_merge_latest_end(main, change).collect())
    assert latest == [(1, D(2020, 1, 1), D(2020, 3, 1)), (1, D(2020, 2, 1), D(2020, 3, 1)), (1, D(2020, 3, 1), D(2020, 4, 1)),
                      (1, D(2020, 4, 1), None), (2, D(2020, 1, 1), None), (3, D(2020, 5, 1), None), (4, D(1, 1, 1), None)]


def test_scd2_same_date_versions_end_at_next_later_date(spark):
    main = versions(spark, [(1, D(2020, 1, 1)), (1, D(2020, 1, 1)), (1, D(2020, 6, 1))])
    change = versions(spark, [(1, D(2019, 1, 1))])
    got = sorted((r.effectivedt, r.enddate) for r in history.scd2_merge(main, change).collect())
    assert got == [(D(2019, 1, 1), D(2020, 1, 1)), (D(2020, 1, 1), D(2020, 6, 1)), (D(2020, 1, 1), D(2020, 6, 1)),
                   (D(2020, 6, 1), None)]


def test_marks_flags_ties_to_smallest_id_and_skip_nulls(spark):
    students = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c")], "studid long, studname string")
    marks = spark.createDataFrame([(1, 10, 10, 10), (2, 10, 10, 10), (3, 90, 90, 90), (2, None, 1, 1), (9, 1, 1, 1)],
                                  "studid long, m1 int, m2 int, m3 int")
    rows = school.marks_report(students, marks).collect()
    low = sorted((r.studid, r.total) for r in rows if r.is_lowest)
    high = sorted((r.studid, r.total) for r in rows if r.is_highest)
    assert low == [(1, 30)] and high == [(3, 270), (3, 270)]
    assert all(not r.is_lowest and not r.is_highest for r in rows if r.total is None)


def test_number_rows_is_consecutive_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(7)
    got = ordering.number_rows(df, [F.col("k").desc()]).collect()
    assert [r.position for r in got] == list(range(1, 5001)) or sorted(r.position for r in got) == list(range(1, 5001))
    by_pos = sorted((r.position, r.k) for r in got)
    assert [k for _, k in by_pos] == sorted((r.k for r in got), reverse=True)


def test_conform_schema_fails_on_missing_and_unfit_values(spark):
    df = spark.createDataFrame([(1, "a", 2, "p")], "CUSTID long, fname string, Age long, prof string")
    assert cleaning.conform_schema(df, cleaning.CUSTOMER_RECORD).columns == ["custid", "age", "fname", "prof"]
    with pytest.raises(ValueError):
        cleaning.conform_schema(df.drop("prof"), cleaning.CUSTOMER_RECORD)
    too_big = spark.createDataFrame([(1, "a", 2 ** 40, "p")], "custid long, fname string, age long, prof string")
    with pytest.raises(Exception):
        cleaning.conform_schema(too_big, cleaning.CUSTOMER_RECORD).collect()


def test_fill_template_form_encodes(spark):
    # made-up addresses for the test
    values = [("São Paulo", "a b&c", "01234"), (None, "x/y", "~*._-")]
    df = spark.createDataFrame(values, "city string, state string, zipcode string")
    tpl = "https://h.invalid/?c=[city]&s=[state]&z=[zipcode]"
    got = [r[0] for r in df.select(text.fill_template(tpl, {c: F.col(c) for c in df.columns})).collect()]

    def enc(v):
        return "" if v is None else urllib.parse.quote_plus(v, safe="*").replace("~", "%7E")
    assert got == [tpl.replace("[city]", enc(c)).replace("[state]", enc(s)).replace("[zipcode]", enc(z)) for c, s, z in values]


def test_json_relay_escapes_like_a_json_encoder(spark):
    from tidewater.streaming import transforms
    # made-up message texts for the test
    values = ['1,01-02-2024,7,1.5,Cät,"q",c\\d,TX,cash', "1,2,3", "a,b,c,d,e,f,g,h,i,"]
    msgs = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.value for r in transforms.json_relay(msgs).collect()]
    expected = []
    for v in values:
        parts = v.rstrip(",").split(",")
        if len(parts) == 9:
            expected.append(json.dumps(dict(zip(transforms.RELAY_MEMBERS, parts)), separators=(",", ":"),
                                       ensure_ascii=False))
    assert got == expected


def test_run_length_expansion_rule(spark):
    df = spark.createDataFrame([("ab5c7d2",), ("a0",), ("a1b",), ("7a",), ("a12",), (None,)], "c string")
    got = [r[0] for r in df.select(text.expand_run_lengths("c")).collect()]
    assert got == ["abbbbbcccccccdd", "a", "ab", None, None, None]


def test_vectorized_function_callable_from_sql(spark):
    import pandas as pd

    from tidewater.functions.registered import register_vectorized

    def doubled(v: pd.Series) -> pd.Series:
        return v * 2
    register_vectorized(spark, "doubled_value", doubled, "long")
    got = [r[0] for r in spark.sql("SELECT doubled_value(id) FROM range(4)").collect()]
    assert got == [0, 2, 4, 6]


def test_opaque_record_predicate_matches_column_predicate(spark, odd_folder):
    from tidewater.functions import nested
    from tidewater.tables import read_table

    emps = read_table(spark, odd_folder, "employees")

    def texas_spark(pdf):
        states = pdf["address"].map(lambda a: a.get("state") if isinstance(a, dict) else None)
        skills = pdf["skills"].map(lambda s: s is not None and "spark" in list(s))
        return (states == "Texas") & skills
    opaque = sorted(r.empid for r in nested.filter_records_vectorized(emps, texas_spark).collect())
    native = sorted(r.empid for r in nested.filter_records(emps, nested.texas_spark_employee).collect())
    assert opaque == native


def test_audit_columns_share_one_instant(spark, folder):
    from tidewater.functions.dates import audit_columns_job
    as_of = dt.datetime(2024, 2, 29, 23, 59, 58, tzinfo=dt.timezone.utc)
    out = audit_columns_job(spark, folder, as_of).select("load_dt", "load_ts", "load_epoch").distinct().collect()
    assert len(out) == 1
    row = out[0]
    assert row.load_dt == dt.date(2024, 2, 29) and row.load_epoch == int(as_of.timestamp())
    stamp = row.load_ts if row.load_ts.tzinfo else row.load_ts.replace(tzinfo=dt.timezone.utc)
    assert int(stamp.timestamp()) == int(as_of.timestamp())


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_outer_joins_from_parts_match_native(spark, how):
    from tidewater.operators.joins import outer_join
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, x string")
    right = spark.createDataFrame([(1, 10), (3, 30), (None, 40), (1, 11)], "j int, y int")
    ours = sorted(map(repr, outer_join(left, right, "k", "j", how).collect()))
    native = sorted(map(repr, left.join(right, left.k == right.j, how).select("k", "x", "j", "y").collect()))
    assert ours == native


def test_sales_report_from_text_lines_equals_table(spark):
    rows = [(1, "01-02-2024", 7, 10.25, "c", "kettle", "x", "Texas", "cash"),
            (2, "01-03-2024", 8, 3.5, "c", "rod", "y", "Texas", "credit"),
            (3, "01-03-2024", 8, 4.75, "c", "rod", "y", "Ohio", "cash")]
    table = txns(spark, rows)
    text = spark.createDataFrame([(",".join(str(v) for v in r),) for r in rows], "value string")
    from_text = sorted(map(tuple, sales.sales_report(sales.txns_from_lines(text)).collect()))
    from_table = sorted(map(tuple, sales.sales_report(table).collect()))
    assert from_text == from_table
    assert ("total", None) in {(m, i) for m, i, _ in from_table}


def test_command_line_lists_every_job_with_a_description(capsys):
    from tidewater.__main__ import discover_jobs, main
    jobs = discover_jobs()
    assert {"sales_report", "scd2_merge", "stream_running_count", "write_csv"} <= set(jobs)
    main(["list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs) and all(len(line.split(None, 1)) == 2 for line in listed)


def test_text_lines_with_empty_fields_are_kept(spark):
    lines = spark.createDataFrame([("1,01-02-2024,5,,a,b,c,Texas,",), ("2,01-02-2024,5,3.5,a,b,c,Texas,cash",), ("short",)], "value string")
    assert [(r.txnid, r.amount, r.paymenttype) for r in sales.txns_from_lines(lines).collect()] == [(1, None, None), (2, 3.5, "cash")]
