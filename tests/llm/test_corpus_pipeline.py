"""Invented rows followed through all stages, with extra columns named like those that stages use inside."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = ["keep_id", "keep_key", "toxicity", "text_bytes", "language", "confidence", "bad_id", "bad_text", "row", "id", "key", "text_key", "bytes", "declared", "host"]


def test_rows_and_columns_through_all_stages(spark, tmp_path):
    rng = random.Random(12)
    kinds = {"en": ["river", "stone", "window", "garden", "paper", "morning", "quiet", "letter"], "de": ["Fluss", "Stein", "Fenster", "Garten", "Papier", "Morgen", "ruhig", "Brief"]}
    some = lambda lang, n=60: " ".join(rng.choice(kinds[lang]) + str(rng.randrange(1000)) for _ in range(n))
    rows = [(i, some(lang), lang, "h") for i, lang in enumerate(["en", "de"] * 150)]
    exam = some("en", 20)
    toxic = [(1000 + i, f"{some('en', 20)} gromblik {some('en', 5)}", "en", "h") for i in range(60)]
    odd = {"unknown": (2000, "12 -- 34", "en", "h"), "empty": (2001, None, None, None), "copy": (2002, rows[4][1], "en", "h"),
           "near": (2003, rows[6][1] + " more", "en", "h"), "exam": (2004, f"{some('en', 5)} {exam} {some('en', 5)}", "en", "h")}
    docs = spark.createDataFrame([*rows, *toxic, *odd.values()], "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id")) for c in EXTRA})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(r[0], 0) for r in rows] + [(t[0], 1) for t in toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = {r[0] for r in [*rows, *toxic, *odd.values()]}
    gone = {"language": {2000, 2001}, "toxicity": {t[0] for t in toxic}, "near duplicates": {2002, 2003}, "benchmark text": {2004}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        left -= gone[name]
        found = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", *EXTRA] and len(found) == len(left) and {r.doc_id for r in found} == left
        assert all(r[c] == f"{c} {r.doc_id}" for r in found for c in EXTRA)
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} == left and len(tokens) == len(left) and min(r.n_tokens for r in tokens) > 60
