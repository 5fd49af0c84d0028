"""Property tests: jobs agree with brute-force Python versions on generated small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.text import expand_run_lengths, positional_line, split_literal
from tidewater.operators.ordering import number_rows
from tidewater.plans.history import scd2_merge
from tidewater.tables import EMP_VERSIONS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

dates = st.one_of(st.none(), st.sampled_from([dt.date(2020, m, 1) for m in range(1, 7)]))
version_rows = st.lists(st.tuples(st.integers(1, 3), dates), max_size=12)


@SETTINGS
@given(history=version_rows, changes=version_rows)
def test_scd2_end_is_next_later_date(spark, history, changes):
    def frame(rows):
        return spark.createDataFrame([(k, "n", "e", d, "c") for k, d in rows], EMP_VERSIONS)
    out = scd2_merge(frame(history), frame(changes)).collect()
    everything = history + changes
    assert len(out) == len(everything)
    for r in out:
        later = [d for k, d in everything if k == r.empid and d is not None and r.effectivedt is not None
                 and d > r.effectivedt]
        assert r.enddate == (min(later) if later else None)
    for key in {k for k, _ in everything}:
        known = [d for k, d in everything if k == key and d is not None]
        open_rows = [r for r in out if r.empid == key and r.effectivedt is not None and r.enddate is None]
        assert all(r.effectivedt == max(known) for r in open_rows)


def expand_brute_force(code):
    if code is None or (code and code[0].isdigit()) or any(a.isdigit() and b.isdigit() for a, b in zip(code, code[1:])):
        return None
    out = []
    for i, ch in enumerate(code):
        if ch.isdigit():
            continue
        nxt = code[i + 1] if i + 1 < len(code) else ""
        out.append(ch * max(int(nxt), 1) if nxt.isdigit() else ch)
    return "".join(out)


codes = st.one_of(st.none(), st.text(alphabet="ab9é0 1", max_size=8))


@SETTINGS
@given(values=st.lists(codes, min_size=1, max_size=10))
def test_run_length_expansion_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "code string")
    got = [r[0] for r in df.select(expand_run_lengths("code")).collect()]
    assert got == [expand_brute_force(v) for v in values]


fields = st.one_of(st.none(), st.text(alphabet="xyz é|-", max_size=5))


@SETTINGS
@given(rows=st.lists(st.tuples(fields, fields, fields), min_size=1, max_size=8))
def test_positional_line_splits_back_to_its_fields(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    back = df.select(split_literal(positional_line(["a", "b", "c"], ";"), ";").alias("f")).collect()
    assert [tuple(r.f) for r in back] == [tuple("" if v is None else v for v in row) for row in rows]


@SETTINGS
@given(keys=st.lists(st.integers(-5, 5), min_size=1, max_size=40), parts=st.integers(1, 6))
def test_numbering_follows_the_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
    got = sorted((r.position, r.k) for r in number_rows(df, [F.col("k").asc()]).collect())
    assert [p for p, _ in got] == list(range(1, len(keys) + 1))
    assert [k for _, k in got] == sorted(keys)


txn_rows = st.lists(st.tuples(
    st.sampled_from(["Texas", "texas", " Texas ", None]),
    st.one_of(st.none(), st.sampled_from(["rod", "kettle", "Rod", ""])),
    st.one_of(st.none(), st.sampled_from(["cash", "credit", "Cash"])),
    st.one_of(st.none(), st.integers(-500, 50000).map(lambda c: c / 100))), max_size=25)


@SETTINGS
@given(rows=txn_rows)
def test_sales_report_matches_brute_force(spark, rows):
    from decimal import ROUND_HALF_UP, Decimal

    from tidewater.plans.sales import sales_report
    from tidewater.tables import TXNS
    df = spark.createDataFrame([(i, "01-01-2024", 1, a, "c", p, "x", s, t) for i, (s, p, t, a) in enumerate(rows)], TXNS)
    got = {(r.metric, r.item): r.value for r in sales_report(df).collect()}
    texas = [(p, t, a) for s, p, t, a in rows if s == "Texas"]
    cents = [Decimal(str(a)).quantize(Decimal("0.01"), ROUND_HALF_UP) if a is not None else None for _, _, a in texas]
    total = sum((c for c in cents if c is not None), Decimal(0))
    expected = {("total", None): (total + Decimal("0.5")).to_integral_value(rounding="ROUND_FLOOR"),
                ("count", None): Decimal(len(texas))}
    counts = {}
    for p, _, _ in texas:
        if p is not None:
            counts[p] = counts.get(p, 0) + 1
    if counts:
        best = min(counts, key=lambda p: (-counts[p], p.encode()))
        expected[("top_product", best)] = Decimal(counts[best])
    for (p, t, a), c in zip(texas, cents):
        expected.setdefault(("payment", t), Decimal(0))
        if c is not None:
            expected[("payment", t)] += c
    assert got == expected


@SETTINGS
@given(values=st.lists(st.text(alphabet="ab,|", max_size=8), max_size=10), delimiter=st.sampled_from([",", "|"]))
def test_word_count_matches_brute_force(spark, values, delimiter):
    from collections import Counter

    from tidewater.operators.aggregates import word_count
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.word: r["count"] for r in word_count(df, delimiter=delimiter).collect()}
    assert got == dict(Counter(token for v in values for token in v.split(delimiter)))
