"""Readers and writers on small files built by the tests, each in a new temporary folder."""

import json
import os

import pytest

from tidewater.sources import configured, files
from tidewater.sources.configured import spec_from_conf
from tidewater.tables import CUSTS


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_text_lines_from_folder_glob_and_files(spark, tmp_path):
    a, b = tmp_path / "a", tmp_path / "b"
    write(str(a / "x.log"), "one\n\ntwo\n")
    write(str(b / "y-1.log"), "three\n")
    write(str(b / "y-2.log"), "\tfour é\n")
    paths = [str(a), str(b / "*-1.log"), str(b / "y-2.log")]
    got = sorted(r.value for r in files.read_text_lines(spark, paths).collect())
    assert got == ["", "\tfour é", "one", "three", "two"]
    twice = files.read_text_lines(spark, [str(b / "y-1.log"), str(b / "y-1.log")])
    assert twice.count() == 2


def test_whole_files_keep_every_byte(spark, tmp_path):
    root = tmp_path / "root"
    write(str(root / "logs" / "n.log"), "a\n\n\tb é")
    got = files.read_whole_files(spark, [str(root / "logs")], relative_to=str(root)).collect()
    assert [(r.file_name, r.content) for r in got] == [("logs/n.log", "a\n\n\tb é")]


def test_malformed_policies(spark, tmp_path):
    path = str(tmp_path / "c" / "f.csv")
    write(path, '1,a,b,30,x\n2,a,b,30\n3,"a, b",c,4y,d\n\ncustid,fname,lname,age,prof\n')
    kept = files.read_delimited_checked(spark, path, CUSTS, policy="keep").collect()
    assert [(r.custid, r.corrupt_record) for r in kept] == [
        (1, None), (2, "2,a,b,30"), (3, '3,"a, b",c,4y,d'), (None, "custid,fname,lname,age,prof")]
    assert kept[2].fname == "a, b" and kept[2].age is None
    dropped = files.read_delimited_checked(spark, path, CUSTS, policy="drop")
    assert [r.custid for r in dropped.collect()] == [1]
    assert dropped.count() == len(dropped.select("fname").collect()) == 1
    assert files.read_delimited_checked(spark, path, CUSTS).select("fname", "corrupt_record").where("corrupt_record IS NULL").count() == 1
    failing = files.read_delimited_checked(spark, path, CUSTS, policy="fail")
    for read in (failing.collect, failing.count, failing.select("fname").collect):
        with pytest.raises(Exception, match="malformed line"):
            read()


def test_configured_source_precedence(spark, tmp_path):
    first, second = str(tmp_path / "first.csv"), str(tmp_path / "second.csv")
    write(first, "k\n1\n")
    write(second, "k\n2\n")
    props = str(tmp_path / "source.properties")
    write(props, f"# comment\nsource.format=csv\nsource.path={first}\nsource.option.header=true\nsource.schema=k INT\n")
    assert [r.k for r in configured.read_configured(spark, props).collect()] == [1]
    spark.conf.set(configured.CONF_PREFIX + "path", second)
    try:
        assert [r.k for r in configured.read_configured(spark, props).collect()] == [2]
        assert [r.k for r in configured.read_configured(spark, props, [f"path={first}"]).collect()] == [1]
    finally:
        spark.conf.unset(configured.CONF_PREFIX + "path")


def test_multiline_json_with_omitted_members(spark, tmp_path):
    docs = [{"empid": 1, "skills": [], "address": {"zipcode": "01234"}}, {"empid": 2, "empname": "x"}]
    write(str(tmp_path / "j" / "e.json"), json.dumps(docs, indent=2))
    rows = files.read_json(spark, str(tmp_path / "j"), columns=["empid", "empname", "skills", "address"]).collect()
    assert rows[0].skills == [] and rows[0].address.zipcode == "01234" and rows[0].empname is None
    assert rows[1].skills is None and rows[1].address is None


def test_save_modes_and_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    target = str(tmp_path / "modes")
    outcome = files.apply_save_modes(df, target)
    assert outcome[1] == "errorifexists: refused"
    assert spark.read.parquet(target).count() == 2
    df.write.mode("overwrite").parquet(target)
    assert spark.read.parquet(target).count() == 1


def test_delimited_round_trip_keeps_spaces_quotes_and_nulls(spark, tmp_path):
    # made-up names with padding, quotes and the delimiter inside
    rows = [(1, " pad ", 'say "hi"', None, "a|b"), (2, "", "x", 5, None)]
    df = spark.createDataFrame(rows, CUSTS)
    target = str(tmp_path / "pipes")
    files.write_delimited(df, target, sep="|", header=False)
    back = sorted(tuple(r) for r in files.read_delimited(spark, target, sep="|", schema=CUSTS).collect())
    assert back == [(1, " pad ", 'say "hi"', None, "a|b"), (2, None, "x", 5, None)]


def test_every_session_option_reaches_the_reader(spark):
    spark.conf.set("spark.tidewater.source.option.quote", "'")
    try:
        assert spec_from_conf(spark).options["quote"] == "'"
    finally:
        spark.conf.unset("spark.tidewater.source.option.quote")
