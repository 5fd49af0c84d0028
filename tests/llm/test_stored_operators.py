"""Archives, token shards and neighbour search on small invented rows."""

import base64
import collections
import gzip
import hashlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidewater.llm import bpe, neighbours, training_order, warc
from tidewater.session import scratch_dir


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/", None), (4, "http://b/", ""), (5, "http://c/", "a\r\n\r\nWARC/1.1\r\n"),
            (5, "http://c/", "a\r\n\r\nWARC/1.1\r\n"), (None, "http://d/", "x" * 100_000), (6, "http://e/", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = scratch_dir(spark, "warc-test")
    index = warc.write_archives(pages, path)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    last = {h or "": max(i for i, _, x in rows if (x or "") == (h or "") and i is not None) for i, _, h in rows if i is not None}
    want = collections.Counter((i, len((h or "").encode()), digest(h), *(("response", None) if last.get(h or "", i) == i else ("revisit", last[h or ""]))) for i, _, h in rows)
    assert collections.Counter(map(tuple, warc.read_records(index).collect())) == want
    some = warc.read_records(index.where("page_id in (2, 5)"))
    assert sorted(r.page_id for r in some.collect()) == [2, 5, 5]


def test_archives_are_read_back_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 20_000)
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://a/").alias("url"), F.sha2(F.col("id").cast("string"), 256).alias("html"))
    index = warc.write_archives(pages.repartition(3), scratch_dir(spark, "warc-test"))
    read = warc.read_records(index).withColumn("task", F.spark_partition_id())
    assert read.count() == 3000 and read.select("task").distinct().count() > 10


def test_archives_hold_standard_records(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>a</p>"), (2, "http://b/", "<p>a</p>")], "page_id long, url string, html string").coalesce(1)
    found = warc.write_archives(pages, scratch_dir(spark, "warc-test")).collect()
    with gzip.open(found[0].path.removeprefix("file:")) as archive:
        text = archive.read().decode()
    assert text.count("WARC/1.1\r\n") == 2 and text.count("<p>a</p>\r\n\r\n") == 1 and text.endswith("\r\n\r\n")


def test_no_pages(spark):
    path = scratch_dir(spark, "warc-test")
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path).count() == 0


def test_permutation_is_complete_and_keyed():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(training_order.permute(np.arange(size), size, 5)) == list(range(size))
    assert training_order.permute(np.arange(1000), 1000, 5).tolist() != training_order.permute(np.arange(1000), 1000, 6).tolist()


def test_shards_hold_all_texts_in_slot_order(spark, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD_TEXTS", 7)
    texts = [None, "", "word " * 3000, *(f"text number {i}" for i in range(30)), "text number 1"]
    source = scratch_dir(spark, "texts")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(source)
    path = scratch_dir(spark, "tokens")
    index = training_order.write_shards(spark.read.parquet(source), path, bpe.vocabulary_path()).collect()
    assert sorted(r.slot for r in index) == list(range(len(texts)))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in bpe.load_vocabulary(bpe.vocabulary_path()).tokens.items()})
    for shard in {r.shard for r in index}:
        rows = list(training_order.read_rows(path, shard))
        assert {len(r) for r in rows} == {training_order.ROW_TOKENS}
        data, own = np.concatenate(rows), sorted((r for r in index if r.shard == shard), key=lambda r: r.slot)
        assert [r.first_token for r in own] == np.cumsum([0, *(r.n_tokens + 1 for r in own)])[:-1].tolist()
        for r in own:
            assert library.decode(data[r.first_token:r.first_token + r.n_tokens].tolist()) == (texts[r.doc_id] or "")
            assert data[r.first_token + r.n_tokens] == 50256
        assert np.array_equal(np.concatenate([data[:0], *training_order.read_rows(path, shard, 1)]), data[training_order.ROW_TOKENS:])


@pytest.mark.parametrize("parts", [128, 3])
def test_neighbours_reach_the_recall(spark, monkeypatch, parts):
    """With few parts at a time, parts are split several times over."""
    monkeypatch.setattr(neighbours, "PART_ROWS", 400 if parts > 3 else 150)
    monkeypatch.setattr(neighbours, "MAX_PARTS", parts)
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors[:200] = vectors[0]  # ties
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] + [1.0] * 15), (5060, [None] + [1.0] * 15), (5080, [1.0]), (None, [1.0] * 16)]
    table = neighbours.usable(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>"))
    found = neighbours.search(table, table.where(F.col("vec_id") % 20 == 0)).collect()
    near, hits = collections.defaultdict(list), 0
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        near[r.query_id].append(r.vec_id)
        assert r.score == np.sum(vectors[r.vec_id] * vectors[r.query_id])
    for query in range(0, 3000, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(near[query]) & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert set(near) == set(range(0, 3000, 20)) and hits >= 0.9 * 20 * len(near)
    assert near[0] == list(range(1, 21))


def test_parts_do_not_grow_with_the_table(spark, monkeypatch):
    """Parts are split until they are small, but not where all vectors are alike."""
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    monkeypatch.setattr(neighbours, "MAX_PARTS", 4)
    rng = np.random.default_rng(8)
    vectors = np.vstack([rng.normal(size=(4000, 8)), np.ones((700, 8))])
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, vector array<double>, part long")
    for _ in range(neighbours.LEVELS):
        rows = rows.sparkSession.createDataFrame(neighbours.route(rows, neighbours.routers(rows).withColumn("visits", F.lit(1))).collect(), rows.schema)
    sizes = sorted(r["count"] for r in rows.groupBy("part").count().collect())
    assert sum(sizes) == 4700 and sizes[-1] >= 700 and sizes[-2] < 300


def test_fewer_vectors_than_asked_for(spark):
    table = neighbours.usable(spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>"))
    assert [(r.rank, r.vec_id) for r in neighbours.search(table, table.where("vec_id = 0")).collect()] == [(1, 1), (2, 2)]
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0


def test_repeated_queries_are_searched_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] + [(20, [20.0, 1.0]), (20, [-1.0, 0.0])]
    table = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.search(table, table.where("vec_id = 20"), 5).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 0), (1, 29), (2, 1), (2, 28), (3, 2), (3, 27), (4, 3), (4, 26), (5, 4), (5, 25)]


def test_no_texts_and_no_vectors(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    assert training_order.write_shards(texts, scratch_dir(spark, "tokens"), bpe.vocabulary_path()).count() == 0
    vectors = neighbours.usable(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert neighbours.search(vectors, vectors).count() == 0
