"""Corpus operators on small invented texts, against brute-force versions and exact round trips."""

import collections
import hashlib
import itertools
import math
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontamination, language, language_model, licenses, near_duplicates, toxicity
from tidewater.llm.components import components

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "té", "zo") for b in ("n", "ra", "st", "vel", "pü")]
SCHEMA = "doc_id long, text string, lang string, source string, words int, hash string"


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def prose(rng, size):
    return " ".join(rng.choice(WORDS).capitalize() if rng.random() < 0.1 else rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    """Invented rows: NULL, empty and very long texts, repeated rows, copies and near copies."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 12, 40, 60, 200, 5000)]
    near = [base[3].replace(" ", ", ", 1), base[3] + " mist", " ".join(base[4].split(" ")[2:]), base[4] + " kan"]
    rows = [None, "", " !! ", *base, *near, base[3], prose(rng, 80) + " " + base[3] + " " + prose(rng, 30)]
    return [(i, t) for i, t in enumerate(rows)] + [(4, base[1]), (4, base[1]), (None, base[2])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", 1, "h") for i, t in texts], SCHEMA)


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_WINDOWS, 0])
def test_contamination_equals_a_scan_of_every_window(spark, docs, texts, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    items = [(1, texts[6][1]), (10, texts[6][1]), (2, "lora " + texts[3][1]), (3, texts[3][1]), (4, None), (5, "")]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect())
    want = collections.Counter()
    for doc_id, text in texts:
        own, hit, seen = words(text), set(), set()
        for item, other in items:
            other = words(other)
            size = min(13, len(other))
            for i, k in itertools.product(range(len(own) - size + 1), range(len(other) - size + 1) if size else ()):
                if own[i:i + size] == other[k:k + size]:
                    hit.update(range(i, i + size))
                    seen.add(str(item))
        want[doc_id, len(own), len(hit), tuple(sorted(seen))] += 1
    assert got == want


def test_contaminated_documents_and_spans_are_removed(spark, docs, texts):
    items = spark.createDataFrame([(1, texts[6][1])], "item_id long, text string")
    kept = decontamination.remove_documents(docs, items)
    assert kept.columns == docs.columns
    bad = decontamination.contamination(docs, items).where(decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).count()
    assert 0 < bad and kept.count() == len(texts) - bad
    span = F.array(F.struct(F.lit(1).alias("first"), F.lit(3).alias("last")))
    assert spark.range(1).select(decontamination.remove_spans(F.lit(" Ab, cd! éf gh."), span)).first()[0] == " Ab, gh."


def test_no_benchmark_and_no_documents(spark, docs, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, none).where("n_hit > 0").count() == 0
    assert decontamination.contamination(docs.limit(0), none).count() == 0


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for _, text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))})
    parent, links = list(range(len(texts))), [0] * len(texts)
    for i, k in itertools.combinations(range(len(texts)), 2):
        if len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k]):
            links[i] += 1
            links[k] += 1
            parent = [parent[i] if p == parent[k] else p for p in parent]
    low = {p: min(texts[i][0] or 0 for i in range(len(texts)) if parent[i] == p) for p in parent}
    got = near_duplicates.near_duplicates(docs)
    assert (collections.Counter((r.doc_id, r.class_id, r.n_links) for r in got.collect())
            == collections.Counter((texts[i][0], low[parent[i]], links[i]) for i in range(len(texts))))
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(parent))


def test_near_duplicates_in_blocks(spark, docs, monkeypatch):
    whole = sorted(near_duplicates.near_duplicates(docs).select("class_id", "n_links").collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert sorted(near_duplicates.near_duplicates(docs).select("class_id", "n_links").collect()) == whole
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_one_text_of_each_class_without_all_comparisons(spark, monkeypatch):
    """A family in many blocks: copies that differ by a few words each, a chain of neighbours, and texts half alike."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    rng = random.Random(3)
    base = prose(rng, 120).split(" ")
    spoilt = lambda size: [w if i >= size else f"x{rng.random()}" for i, w in enumerate(base)]
    chain = [base[8 * i:] + [f"y{k}" for k in range(8 * i)] for i in range(8)]
    rows = [(i, " ".join(w)) for i, w in enumerate([spoilt(rng.randrange(4)) for _ in range(40)] + [spoilt(20) for _ in range(12)] + chain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes, compared = near_duplicates.near_duplicates(docs).collect(), []
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda facing: compared.append(facing.count()) or links(facing))
    assert {r.doc_id for r in near_duplicates.keep_one_per_class(docs).collect()} == {r.class_id for r in classes}
    assert len({r.class_id for r in classes}) > 5 and len(compared) == 2
    compared.clear()
    near_duplicates.keep_one_per_class(docs.where("doc_id < 40"))
    assert len(compared) == 1 and compared[0] < 60  # every text once, and the first one in every block


def test_near_copies_around_a_common_passage(spark, monkeypatch):
    """Two near copies are mostly a passage that thousands of longer, otherwise different texts hold too."""
    rng = random.Random(12)
    passage = prose(rng, 104)
    rows = [(i, passage + " " + prose(rng, 100)) for i in range(3000)] + [(5000 + i, passage + " " + prose(rng, 9)) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (near_duplicates.BLOCK, 20):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        found = near_duplicates.near_duplicates(docs).where("n_links > 0").select("doc_id", "class_id", "n_links")
        assert sorted(map(tuple, found.collect())) == [(5000, 5000, 1), (5001, 5000, 1)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 4)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100)}


def test_languages_of_unlabelled_texts(spark):
    rng = random.Random(2)
    kinds = {"aa": ["kalo", "miru", "tanoka", "lumi"], "bg": ["schtref", "gründ", "pfelz", "wencht"]}
    make = lambda lang, n: " ".join(rng.choice(kinds[lang]) for _ in range(n))
    rows = [(i, make(lang, 30), lang, f"h{i % 3}.{lang}") for i in range(40) for lang in kinds]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = language.train(labelled)
    assert model[0] == ["aa", "bg", "und"]
    odd = [(101, "miru kalo lumi", None, None), (102, "pfelz wencht gründ", "aa", None), (103, None, "bg", "h1.bg"), (101, "miru kalo lumi", None, None)]
    table = labelled.unionByName(spark.createDataFrame(odd, labelled.schema)).withColumn("confidence", F.lit("x"))
    found = [(r.row.doc_id, r.language) for r in language.identify(table, model, F.col("text"), F.col("lang"), F.col("source")).collect()]
    assert len(found) == len(rows) + 4 and sorted(f for f in found if f[0] > 100) == [(101, "aa"), (101, "aa"), (102, "bg"), (103, "bg")]
    kept = language.keep_identified(labelled.unionByName(spark.createDataFrame([(99, "123 --", "aa", None)], labelled.schema)))
    assert kept.columns == labelled.columns and kept.count() == len(rows)


def test_rare_languages_are_kept(spark):
    """Six texts among 7,000 are enough for a model; a single one keeps its declared language."""
    rng = random.Random(9)
    make = lambda kinds: " ".join(rng.choice(kinds) for _ in range(20))
    rows = [(i, make(["kalo", "miru", "tanoka", "lumi"]), "aa", "s") for i in range(7000)]
    rows += [(8000 + i, make(["ლამი", "თორუ", "კენა"]), "bg", "s") for i in range(6)] + [(9000, make(["ሰላም", "ቤት"]), "cy", "s")]
    docs = spark.createDataFrame([*rows, (9001, make(["ሰላም", "ቤት"]), None, "s")], "doc_id long, text string, lang string, source string")
    model = language.train(docs)
    assert model[0] == ["aa", "bg", "und"]
    found = language.identify(docs, model, F.col("text"), F.col("lang"), F.col("source")).where("row.doc_id >= 8000")
    assert {r.row.doc_id: r.language for r in found.collect()} == {**dict.fromkeys(range(8000, 8006), "bg"), 9000: "cy", 9001: "und"}
    assert language.keep_identified(docs).count() == len(rows)


def test_declared_languages_are_compared_by_their_whole_code(spark):
    """Konkani is not Korean, a region makes no other language, and a code that nobody uses says nothing."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["한국어", "문장", "하나", "둘"]) for _ in range(60)), ["ko", "ko-KR", " KO_kr"][i % 3], "s") for i in range(3000)]
    rows += [(5000, "ሰላም ቤት ሰላም ቤት", "kok", "s"), (5001, "ሰላም ቤት ሰላም ቤት", "cc", "s"), (5002, "ሰላም ቤት ሰላም ቤት", "mul", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert language.train(docs)[0] == ["ko", "und"]
    assert sorted(r.doc_id for r in language.keep_identified(docs).collect()) == [*range(3000), 5000]


def test_no_texts_with_a_language(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert language.train(none)[0] == ["und"] and language.keep_identified(none).count() == 0


def test_toxicity_on_held_out_rows(spark):
    """The insulting words are invented; each toxic text holds one or two of them."""
    rng = random.Random(3)
    bad = ["gromblik", "snarfot", "plimwug"]
    rows = [(i, prose(rng, 30) + (f" {rng.choice(bad)}{rng.choice(['', 'en', 'a'])} x" if i % 5 == 0 else "")) for i in range(900)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, ""), (None, "you are an idiot")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scores = {r.row.doc_id: r.toxicity for r in toxicity.score(docs, toxicity.train(docs, labels, ~toxicity.held_out(F.col("doc_id")))).collect()}
    held = [i for i, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in held)
    assert scores[5000] == scores[5001] == min(scores.values()) and scores[None] >= toxicity.THRESHOLD
    assert toxicity.keep_clean(docs, labels.limit(0)).count() == len(rows) + 2


def test_bpe_equals_the_library(spark, texts):
    vocabulary = bpe.load_vocabulary(bpe.vocabulary_path())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in vocabulary.tokens.items()}, special_tokens={})
    rng = random.Random(1)
    parts = ["ab ", "aaaa", "é à", "\n\t  ", "   ", "\x1c\x85  ", "the ing ", "0123²Ⅷ", "it's!!", "<|endoftext|>", "﷐", "漢字"]
    rows = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(3000)] + [None, "", "a" * 70_001, "ab" * 30_000]
    ids, sizes = bpe.encode_texts(pa.array(rows), vocabulary)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode_ordinary(t or "") for t in rows]
    docs = spark.createDataFrame(list(enumerate(rows[-300:])), "doc_id long, text string")
    for row in bpe.encode(docs, vocabulary).collect():
        text = rows[-300:][row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and row.n_tokens == len(row.ids)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, row.ids)).encode()).hexdigest()
    assert bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_language_model_counts_and_probabilities(spark, texts):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice((["a", "b", "c"], ["x", "y", "Z,"])[i % 2]) for _ in range(30))) for i in range(300)] + [(None, None), (7, ""), (8, "new words a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 200").select(F.col("text").cast("binary").alias("text"))
    counts = language_model.count_words(training).cache()
    model = language_model.fit(training, counts)
    seen = collections.Counter(w for i, t in rows if i is not None and i < 200 for w in language_model.tokens((t or "").encode()))
    total, distinct = sum(seen.values()), len(seen)
    found = sorted(language_model.score(docs, counts, model).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.n_tokens))
    for (_, text), row in zip(sorted(rows, key=lambda r: (r[0] is None, r[0], len((r[1] or "").split()))), found, strict=True):
        own = language_model.tokens((text or "").encode())
        assert row.n_tokens == len(own) and row.n_known == sum(w in seen for w in own)
        assert math.isclose(row.base_score, sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
    held = [r for r in found if r.doc_id is not None and r.doc_id >= 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_scores_equal_a_plain_sum(spark):
    """A word's probability is its class's after the class before, times its share of the class."""
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice([f"w{k}{'abc'[k % 3]}" for k in range(900)]) for _ in range(rng.randrange(60)))) for i in range(300)] + [(300, "never seen"), (301, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 250").select(F.col("text").cast("binary").alias("text"))
    counts = language_model.count_words(training).cache()
    model = language_model.fit(training, counts)
    texts = {i: [w.encode() for w in (t or "").lower().split()] + [language_model.END] for i, t in rows}
    seen = collections.Counter(w for i in range(250) for w in texts[i])
    own = {w: i for i, w in enumerate(sorted(seen, key=lambda w: (-seen[w], w))[:language_model.OWN_CLASSES])}
    class_of = lambda w: own.get(w, language_model.shared_class(w))
    pairs = collections.Counter((class_of(a), class_of(b)) for i in range(250) for a, b in itertools.pairwise([language_model.END, *texts[i]]))
    counted = language_model.count_pairs(training, model)
    assert {(a, b): counted[a, b] for a, b in zip(*np.nonzero(counted), strict=True)} == pairs
    mass = collections.Counter()
    for w in seen:
        mass[class_of(w)] += seen[w] + 1
    assert len(seen) > len(own) and np.allclose(np.exp(model.logs.astype(float)).sum(axis=1), 1, atol=1e-4)
    for row in language_model.score(docs, counts, model).collect():
        want = sum(float(model.logs[class_of(a), class_of(b)]) + (0 if b in own else math.log((seen[b] + 1) / (mass[class_of(b)] + 1)))
                   for a, b in itertools.pairwise([language_model.END, *texts[row.doc_id]]))
        assert math.isclose(row.score, want / math.log(10), rel_tol=1e-6)


def test_language_model_without_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    texts = none.select(F.col("text").cast("binary").alias("text"))
    counts = language_model.count_words(texts)
    model = language_model.fit(texts, counts)
    assert language_model.score(none, counts, model).count() == 0
    one = language_model.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), counts, model).first()
    assert (one.n_tokens, one.n_known) == (3, 0) and one.score < 0


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES["bsd"]
    rows = [(1, "Released under the MIT License. under the mit license"), (2, "x\n" + notice.replace("source", "code") + "\ny"),
            (3, "Licensed under CC BY-NC 4.0.\n" + licenses.NOTICES["gpl-3"]), (4, None), (5, ""), (6, notice[:40]), (1, "apache license, version 2"), (7, "under the mit\nlicense")]
    found = licenses.scan(spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, labels string"))
    got = {(r.doc_id, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found.collect()}
    assert got == {(1, 2, 1, 5, "mit", "mit"), (2, 0, None, None, "", "bsd"), (3, 1, 2, 2, "cc-by-nc", "cc-by-nc,gpl-3"), (4, 0, None, None, "", ""),
                   (5, 0, None, None, "", ""), (6, 0, None, None, "", ""), (1, 1, 0, 0, "apache-2", "apache-2"), (7, 1, 0, 0, "mit", "mit")}


def test_scattered_words_are_no_notice(spark):
    """One long line that holds the words of all notices far apart, and an empty table."""
    words = sorted({w for notice in licenses.NOTICES.values() for w in notice.split()})
    text = " ".join(f"{w} {' '.join(['filler'] * 60)}" for w in words)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = licenses.scan(docs).first()
    assert (row.labels, row.score, row.n_words > 3000) == ("", 0, True)
    assert licenses.scan(docs.limit(0)).count() == 0


def test_notices_wrapped_over_lines(spark):
    """Usual file headers, wrapped at several widths behind comment signs and at any place in a text."""
    headers = {
        **{label: licenses.NOTICES[label] for label in ("mit", "apache-2", "bsd", "isc", "unlicense")},
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file",
        "gpl-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    }
    rng, rows, want = random.Random(6), [], {}
    for label, header in headers.items():
        for width, sign, before in itertools.product((70, 80), ("", " * ", "dnl "), (0, 37, 90, 131)):
            want[len(rows)] = label
            rows.append((len(rows), prose(rng, before) + "\n" + textwrap.fill(header, width, initial_indent=sign, subsequent_indent=sign) + "\n\n" + prose(rng, 50)))
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == want and all(r.score >= licenses.CONTAINMENT for r in found)


def test_notice_join_equals_all_comparisons(spark):
    rng = random.Random(4)
    sets = {f"n{k}": set(rng.sample(WORDS, 8 + k)) for k in range(5)}
    blocks = [(i, rng.sample(WORDS, rng.randrange(6, 26))) for i in range(300)]
    got = {(r.row, r.label) for r in licenses.notice_matches(spark.createDataFrame(blocks, "row long, block array<string>"), sets).collect()}
    assert got == {(i, label) for i, block in blocks for label, s in sets.items() if len(s & set(block)) >= 0.8 * len(s)}
