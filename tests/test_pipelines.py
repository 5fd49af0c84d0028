"""Library pipelines on small inputs built by the tests (an embedded Derby database serves as
the JDBC database; it needs no server)."""

import datetime as dt
import json
import os

import pytest

from tidewater.functions.nested import decode_json_inferred
from tidewater.plans import rest

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby(tmp_path, name):
    return f"jdbc:derby:{tmp_path}/{name};create=true"


def test_decode_json_with_inferred_schema(spark, tmp_path):
    docs = spark.createDataFrame([(1, '{"a":"x","b":[1,2],"c":{"d":"07"}}'), (2, '{"a":null}'), (3, "{}")],
                                 "id long, j string")
    out = decode_json_inferred(docs, "j", str(tmp_path / "stage"), keep=("id",), columns=["a", "b", "c"])
    got = {r.id: (r.a, r.b, r.c.d if r.c else None) for r in out.collect()}
    assert got == {1: ("x", [1, 2], "07"), 2: (None, None, None), 3: (None, None, None)}


def test_rest_enrichment_keeps_failures_as_rows(spark, tmp_path):
    def fetch(url, timeout):
        # made-up service replies for the test
        if "bad" in url:
            return 500, None, "HTTP 500"
        return 200, json.dumps({"main": {"temp": len(url)}, "name": url[-1]}), None

    reqs = spark.createDataFrame([("https://h.invalid/a",), ("https://h.invalid/bad",), ("https://h.invalid/b",)], "url string")
    fetched = rest.fetch_urls(reqs, "url", fetch, delay_seconds=0.0, partitions=2)
    assert sorted((r.status, r.error) for r in fetched.collect()) == [(200, None), (200, None), (500, "HTTP 500")]
    parsed = rest.enrich_from_rest(spark, reqs, "url", str(tmp_path / "work"), fetcher=fetch, delay_seconds=0.0)
    assert sorted((r.status, r.error or "", r.name or "", r.main_temp or 0) for r in parsed.collect()) == [
        (200, "", "a", 19), (200, "", "b", 19), (500, "HTTP 500", "", 0)]
