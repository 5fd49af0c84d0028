"""Licence scan: phrases that name a licence, and text blocks that contain most of a licence notice.

The notices are found by an exact set-similarity join.  Tokens are ordered from rare to frequent over
all candidate blocks, so a block that holds enough of a notice must share one of the notice's few
rarest tokens; length and position bounds remove most other pairs before the sets are compared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import words
from tidewater.session import saved
from tidewater.tables import read_table

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening sentences of common licence notices.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
# Share of a notice's different words that a block must hold.
CONTAINMENT = 0.8
# A notice may stretch over this many times the words of the longest one: headers vary their wording, and
# comment signs such as "dnl" or "rem" stand between their lines.
STRETCH = 2


def _literal(tokens: list[str]) -> Column:
    return F.array(*map(F.lit, tokens))


def _token_sets(notices: dict[str, str]) -> dict[str, set[str]]:
    return {label: set(re.findall(r"[a-z0-9]+", notice.lower())) for label, notice in notices.items()}


def _places(phrase: str) -> Column:
    """Word positions at which the phrase begins; texts without it are not searched word by word."""
    tokens = phrase.split(" ")
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - len(tokens) + 1)),
                      lambda i: F.slice("words", i, len(tokens)) == _literal(tokens))
    return F.when(F.col("spaced").contains(f" {phrase} "), starts).otherwise(F.array().cast("array<int>"))


def notice_matches(blocks: DataFrame, notices: dict[str, set[str]]) -> DataFrame:
    """(row, label, share) of blocks (row, block) that hold at least CONTAINMENT of a notice's words.

    ``block`` is the set of a block's words that occur in any notice; the others cannot matter.
    """
    counts = blocks.select(F.explode("block").alias("token")).groupBy("token").count().collect()  # one row per notice word at most
    seen = {r["token"]: r["count"] for r in counts}
    order = sorted(set().union(*notices.values()), key=lambda t: (seen.get(t, 0), t))
    rows = []
    for label, tokens in notices.items():
        ranked = [t for t in order if t in tokens]
        need = -int(-CONTAINMENT * len(ranked) // 1)
        rows += [(t, label, ranked, need, i) for i, t in enumerate(ranked[:len(ranked) - need + 1])]
    prefixes = blocks.sparkSession.createDataFrame(rows, "token string, label string, notice array<string>, need int, at int")
    ranked = blocks.select("row", F.filter(_literal(order), lambda t: F.array_contains("block", t)).alias("block"))
    shared = F.size(F.array_intersect("block", "notice"))
    bound = F.least(F.size("notice") - F.col("at"), F.size("block") - F.col("place"))
    return (ranked.select("row", "block", F.posexplode("block").alias("place", "token"))
            .join(F.broadcast(prefixes), "token")
            .where((F.size("block") >= F.col("need")) & (bound >= F.col("need")) & (shared >= F.col("need")))
            .select("row", "label", (shared / F.size("notice")).alias("share")))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``docs`` needs doc_id and text; other columns are ignored.  Blocks are overlapping runs of words
    across line breaks, as notices are often wrapped.  ``score``
    is 1 with a phrase, else the largest share of a notice found, else 0.  NULL and empty texts have no
    words and score 0; repeated rows each return their own row.
    """
    sets = _token_sets(notices)
    least = min(-int(-CONTAINMENT * len(s) // 1) for s in sets.values())
    known = sorted(set().union(*sets.values()))
    # Runs are twice as long as the step between them, so any ``step`` words in a row lie inside one of them.
    step = STRETCH * max(len(re.findall(r"[a-z0-9]+", n.lower())) for n in notices.values())
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    texts = texts.select("*", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("spaced"))
    texts = texts.withColumn("marked", F.transform("words", lambda x: F.when(x.isin(known), x)))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("marked") - step), F.lit(step))
    runs = F.transform(starts, lambda i: F.array_except(F.slice("marked", i, 2 * step), F.array(F.lit(None).cast("string"))))
    found = saved(texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words"),
        *(_places(p).alias(f"p{i}") for i, p in enumerate(phrases)),
        F.filter(runs, lambda x: F.size(x) >= least).alias("blocks")), "licences")

    matches = (notice_matches(found.select("row", F.explode("blocks").alias("block")), sets)
               .groupBy("row").agg(F.collect_set("label").alias("notices"), F.max("share").alias("share")))
    places = F.concat(*(F.col(f"p{i}") for i in range(len(phrases))))
    base = F.filter(F.array(*(F.when(F.size(f"p{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values()))), lambda x: x.isNotNull())
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (found.join(matches, "row", "left").select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        (F.array_min(places) - 1).cast("long").alias("first_word"), (F.array_max(places) - 1).cast("long").alias("last_word"),
        text(base).alias("base_labels"), text(F.concat(base, F.coalesce("notices", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return scan(read_table(spark, folder, "documents"))
