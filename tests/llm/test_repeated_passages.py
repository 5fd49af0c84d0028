"""Removal of repeated passages on invented texts, against a plain count of all windows."""

import collections
import random

import numpy as np

from tidewater.llm import repeated_passages as passages


def plain(texts):
    words = [(t or "").encode().split() for t in texts]
    count = collections.Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    for w in words:
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        yield len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()


def invented():
    rng = random.Random(8)
    vocabulary = [f"w{i}é" for i in range(300)] + ["x" * 2000]
    some = lambda n: rng.choices(vocabulary, k=n)
    shared = [some(34), some(35), some(36), some(90), some(400)]
    texts = [None, "", " \n\t ", "one", "a " * 100, "b " * 35, "c " * 36]
    for i in range(150):
        body = some(rng.randrange(0, 80))
        for _ in range(rng.randrange(3)):
            part = rng.choice(shared)
            cut = rng.randrange(len(part) // 2 + 1)
            at = rng.randrange(len(body) + 1)
            body[at:at] = part[cut:] if i % 3 else part
        texts.append(rng.choice([" ", "\n", "  "]).join(body))
    same = " ".join(some(60))
    return texts + [same] * 70 + [" ".join(some(3000) * 2)]


def test_matches_a_plain_count(spark, monkeypatch):
    texts = invented()
    docs = spark.createDataFrame([(i, t, "kept " * (i % 3), i) for i, t in enumerate(texts)], "doc_id long, text string, kept string, chunk int").repartition(3)
    want = list(plain(texts))
    assert sum(w[1] > 0 for w in want) > 100 and sum(w[1] == 0 for w in want) > 20
    for size in (passages.CHUNK_BYTES, 3000):
        monkeypatch.setattr(passages, "CHUNK_BYTES", size)
        found = passages.remove_repeats(docs).collect()
        assert len(found) == len(texts)
        for r in found:
            assert (r.n_words, r.n_removed, r.kept) == want[r.row.doc_id]
            assert (r.row.text, r.row.kept, r.row.chunk) == (texts[r.row.doc_id], "kept " * (r.row.doc_id % 3), r.row.doc_id)


def test_no_texts(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hashes_do_not_depend_on_the_place(monkeypatch):
    monkeypatch.setattr(passages, "STEP", 7)
    data = np.frombuffer(b"aa b ccc d " * 12, np.uint8)
    found = passages.WindowHash(1)(data, np.r_[0, np.flatnonzero(data == 32) + 1], 5)
    assert len(found) == 44 and len(set(found.tolist())) == 4 and (found[:40] == found[4:]).all()
