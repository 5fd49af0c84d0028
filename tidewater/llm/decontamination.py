"""Benchmark decontamination: find training text that repeats passages of evaluation items.

Every benchmark item is cut into windows of consecutive words; their 64-bit hashes form a broadcast
hash set.  Each document is scanned window by window against it and every hash hit is verified on the
words themselves.  All of it is DataFrame expressions, and only one row per document plus the hits
is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import SEPARATORS, boxed, unboxed, words
from tidewater.tables import read_table

WINDOW_WORDS = 13
# A larger set of benchmark windows is joined by a shuffle instead of being sent to every executor.
MAX_BROADCAST_WINDOWS = 1_000_000


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: (hash, window, width, item_ids).

    An item with fewer words than ``width`` is one window; an item without words has none.
    """
    items = (benchmark.select("item_id", words(F.col("text")).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("width", F.least(F.size("words"), F.lit(width))))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1))
    return (items.select("item_id", "words", "width", starts.alias("start"))
            .select("item_id", "width", F.slice("words", F.col("start"), F.col("width")).alias("window"))
            .groupBy("window", "width").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("hash", F.xxhash64("window")))


def _covered(spans: Column) -> Column:
    """Number of positions inside at least one of the sorted [first, last) spans."""
    step = lambda seen, span: F.struct(
        (seen.words + F.greatest(F.lit(0), span.last - F.greatest(span.first, seen.upto))).alias("words"),
        F.greatest(seen.upto, span.last).alias("upto"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")), step, lambda seen: seen.words)


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, item_ids (sorted as text), spans of hit words.

    ``docs`` needs doc_id and text; other columns are ignored.  A word is hit when it lies inside any
    occurrence of a benchmark window.  NULL and empty texts have no words and no hits; repeated rows
    each return their own row; without benchmark items nothing is hit.  Benchmark rows without an
    item_id still mark words but are not named.
    """
    windows = benchmark_windows(benchmark, width)
    found = windows.groupBy("width").count().collect()  # at most ``width`` rows
    widths = sorted(row["width"] for row in found) or [width]
    small = sum(row["count"] for row in found) <= MAX_BROADCAST_WINDOWS

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    # One position past the last word stands for the document itself, so that it survives without hits.
    at = texts.select("*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("first"))
    at = at.select("*", F.explode(F.array(*map(F.lit, widths))).alias("size") if len(widths) > 1 else F.lit(widths[0]).alias("size"))
    window = F.slice("words", F.col("first") + 1, F.col("size"))
    inside = F.col("first") + F.col("size") <= F.size("words")
    at = at.withColumn("at_hash", F.when(inside, F.xxhash64(window)))
    span = F.struct("first", (F.col("first") + F.col("size")).alias("last"))
    if small:
        own = (F.col("first") == F.size("words")) & (F.col("size") == widths[0])
        hit = F.col("hash").isNotNull()
        marks = (at.join(F.broadcast(windows), (F.col("at_hash") == F.col("hash")) & (window == F.col("window")), "left")
                 .where(hit | own)
                 .select("doc_id", "text_key", "item_ids", F.when(own, F.size("words")).alias("n_words"), F.when(hit, span).alias("span")))
    else:
        # Hashes and places alone are shuffled; the words of a hit are compared where its document is.
        places = at.where(inside).select("doc_id", "text_key", "first", "size", "at_hash")
        hits = places.join(windows, F.col("at_hash") == F.col("hash")).select(
            F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), "first", "size", "window", "item_ids").distinct()
        same = F.col("of_doc").eqNullSafe(F.col("doc_id")) & F.col("of_text").eqNullSafe(F.col("text_key"))
        marks = (hits.join(texts.dropDuplicates(["doc_id", "text_key"]), same).where(window == F.col("window"))
                 .select("doc_id", "text_key", "item_ids", span.alias("span"))
                 .unionByName(texts.select("doc_id", "text_key", F.size("words").alias("n_words")), allowMissingColumns=True))
    return (marks.groupBy("doc_id", "text_key")
            .agg(F.max("n_words").cast("long").alias("n_words"), F.count("n_words").alias("copies"),
                 F.array_sort(F.collect_set("span")).alias("spans"),
                 F.flatten(F.collect_set("item_ids")).alias("items"))
            .select("doc_id", "n_words", _covered(F.col("spans")).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.transform("items", lambda i: i.cast("string")))).alias("item_ids"),
                    "spans", "text_key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .drop("copy"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty repeats benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_documents(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the contaminated ones; all columns and all other rows stay as they are."""
    bad = (contamination(docs, benchmark, width).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
           .select("doc_id", "text_key").distinct())
    rows = boxed(docs, id=F.col("doc_id"), key=F.xxhash64("text"))
    return unboxed(rows.join(bad, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left_anti"), docs)


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without the words of the given spans and the separators that follow them."""
    word = SEPARATORS.replace("[", "[^").rstrip("+")
    pieces = F.split(text, f"(?<!{word})(?={word})")
    lead = F.when(F.regexp_like(text, F.lit(f"^{word}")), 0).otherwise(1)
    keep = lambda piece, i: ~F.exists(spans, lambda s: (i - lead >= s.first) & (i - lead < s.last))
    return F.array_join(F.filter(pieces, keep), "")


def benchmark_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination report: how many words of each document repeat benchmark items, and which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
