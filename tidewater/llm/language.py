"""Language identification by fusing evidence: the text, its declared language and its address.

A byte-trigram model gives the likelihood of a text in every language.  Grouped sums of the resulting
probabilities over all rows then say which languages a host, its domain and its address suffix carry,
each level smoothed by the one above it, and how far a declared language can be trusted.  The three
sources add up as log probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import boxed, byte_words, row_slices, unboxed, utf8
from tidewater.session import saved
from tidewater.tables import read_table

UNKNOWN = "und"
BINS = 1 << 15
# Training texts from which a declared language gets a model, whatever its share.
LEAST_TEXTS = 5
# Languages whose counts a task holds before it hands them on.
HELD_LANGUAGES = 100
# Codes of three letters that name no single language.
_NO_LANGUAGE = ("und", "mul", "mis", "zxx")
# Neighbouring trigrams repeat each other's evidence: a text weighs as much as this many independent ones at most.
TEXT_WEIGHT = 60
# Rows of evidence that a level of the address hierarchy takes over from the level above.
SMOOTHING = 5.0
_NO_DIGITS = bytes(32 if 48 <= b <= 57 else b for b in range(256))
_MARKUP = re.compile(rb"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def _trigrams(text: bytes | None) -> np.ndarray:
    """Hash bins of the byte trigrams of the lower-cased words joined by spaces; digits say nothing about a language."""
    letters = np.frombuffer(b" ".join([b"", *byte_words((text or b"").translate(_NO_DIGITS)), b""]), np.uint8).astype(np.uint32)
    codes = letters[:-2] * 65536 + letters[1:-1] * 256 + letters[2:] if len(letters) > 2 else letters[:0]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - 15)


def primary_code(spark: SparkSession, tag: Column) -> Column:
    """The language that a tag such as ``en-US`` names, in lower case; NULL if it names none.

    Two letters must be a code in use, of which Java keeps the list; three letters are taken as they are.
    """
    code = F.regexp_extract(F.lower(F.trim(tag)), r"^([a-z]{2,3})(?:[-_]|$)", 1)
    known = list(spark.sparkContext._jvm.java.util.Locale.getISOLanguages())
    return F.when(code.isin(known) | (F.length(code) == 3) & ~code.isin(*_NO_LANGUAGE), code)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log probabilities from all rows of (lang, text).

    Rows without a language are ignored.  The last language is ``und``: any trigram is as likely as
    any other.  Only one number per language and bin reaches the driver.
    """
    code = primary_code(labelled.sparkSession, F.col("lang"))
    sizes = labelled.where(code.isNotNull()).groupBy(code.alias("lang")).count()
    languages = sorted(r["lang"] for r in sizes.where(F.col("count") >= LEAST_TEXTS).collect())
    places = {lang: i for i, lang in enumerate(languages)}

    def sparse(seen: dict[int, np.ndarray]) -> pa.RecordBatch:
        used = {lang: np.flatnonzero(n) for lang, n in seen.items()}
        columns = ([np.full(len(u), lang, np.int32) for lang, u in used.items()], [u.astype(np.int32) for u in used.values()], [seen[lang][u] for lang, u in used.items()])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["lang", "bin", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in row_slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if places[lang] not in seen:
                    if len(seen) == HELD_LANGUAGES:
                        yield sparse(seen)
                        seen = {}
                    seen[places[lang]] = np.zeros(BINS, np.int64)
                np.add.at(seen[places[lang]], _trigrams(text), 1)
        if seen:
            yield sparse(seen)

    rows = labelled.select(code.alias("lang"), utf8(F.col("text")).alias("text")).where(F.col("lang").isin(languages))
    sums = rows.mapInArrow(count, "lang int, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages) + 1, BINS), 0.5)
    counts[sums["lang"].to_numpy(), sums["bin"].to_numpy()] += sums["n"].to_numpy()
    counts[-1] = 1
    return [*languages, UNKNOWN], np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _with_likelihoods(rows: DataFrame, table: np.ndarray) -> DataFrame:
    """``rows`` with the log likelihood of ``text_bytes`` per language, ``text_log``, and its probabilities, ``text_share``.

    They replace the column ``text_bytes``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            logs, shares = [], []
            for text in batch["text_bytes"].to_pylist():
                codes = _trigrams(_MARKUP.sub(b" ", text) if text[:1] == b"<" else text)
                each = table[:, codes].mean(axis=1, dtype=np.float64) if len(codes) > 1 else np.zeros(len(table))
                logs.append(each * min(len(codes), TEXT_WEIGHT))
                odds = np.exp(logs[-1] - logs[-1].max())
                shares.append(odds / odds.sum())
            kept = [c for c in batch.schema.names if c != "text_bytes"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(pa.array(x, pa.list_(pa.float64())) for x in (logs, shares))],
                                             names=[*kept, "text_log", "text_share"])

    numbers = F.array(F.lit(0.0)).cast("array<double>")
    schema = rows.drop("text_bytes").select("*", numbers.alias("text_log"), numbers.alias("text_share")).schema
    return rows.mapInArrow(score, schema)


def _total(columns: list[Column]) -> Column:
    return F.aggregate(F.array(*columns), F.lit(0.0), lambda a, x: a + x)


def identify(rows: DataFrame, model: tuple[list[str], np.ndarray], text: Column, declared: Column, host: Column) -> DataFrame:
    """``row``, all columns of each of ``rows`` as they are, ``language`` and ``confidence``.

    ``declared`` is the language that the row states of itself and ``host`` its address; either may be
    NULL and then says nothing.  A text without words is judged by them alone, and is ``und`` when
    neither is known.  A text that no model knows keeps a declared language that has no model.  Markup is
    removed from texts that begin with a tag.  Repeated rows keep their number.
    """
    languages, table = model
    n = len(languages)
    code = primary_code(rows.sparkSession, declared)
    # A stated language without a model: the trigrams cannot speak against it.
    keyed = boxed(rows, text_bytes=utf8(text), declared=code, host=F.lower(host), unmodelled=F.when(~code.isin(languages[:-1]), code))
    texts = [F.col("text_log")[i] for i in range(n)]
    own = [F.col("text_share")[i] for i in range(n)]
    sums = [F.sum(p).alias(f"p{i}") for i, p in enumerate(own)]
    cells = saved(_with_likelihoods(keyed.drop("row", "unmodelled"), table).groupBy("host", "declared").agg(*sums), "evidence")

    add = [F.sum(f"p{i}").alias(f"p{i}") for i in range(n)]
    part = lambda depth: F.substring_index("host", ".", depth)
    every = [F.col(f"p{i}") for i in range(n)]
    known = cells.where(F.col("host").isNotNull()).select("*", part(-1).alias("suffix"), part(-2).alias("domain"))
    overall = [1 + (x or 0.0) for x in cells.agg(*add).first()]  # one row of a number per language
    overall = [x / sum(overall) for x in overall]

    def smoothed(own: DataFrame, above: list[Column]) -> list[Column]:
        return [((F.col(f"p{i}") + SMOOTHING * above[i]) / (F.col("total") + SMOOTHING)).alias(f"q{i}") for i in range(n)]

    suffixes = known.groupBy("suffix").agg(*add).withColumn("total", _total(every))
    suffixes = suffixes.select("suffix", *smoothed(suffixes, [F.lit(float(x)) for x in overall]))
    domains = known.groupBy("suffix", "domain").agg(*add).withColumn("total", _total(every)).join(suffixes, "suffix")
    domains = domains.select("domain", *smoothed(domains, [F.col(f"q{i}") for i in range(n)]))
    hosts = known.groupBy("domain", "host").agg(*add).join(domains, "domain")
    hosts = saved(hosts.select("host", F.array(*every).alias("host_sums"), _total(every).alias("host_total"),
                               F.array(*(F.col(f"q{i}") for i in range(n))).alias("domain_prior")), "hosts")
    stated = cells.where(F.col("declared").isNotNull()).groupBy("declared").agg(*add)
    totals = stated.agg(*(F.coalesce(F.sum(f"p{i}"), F.lit(0.0)).alias(f"t{i}") for i in range(n)), F.count(F.lit(1)).alias("kinds"))
    trust = saved(stated.join(F.broadcast(totals)).select("declared", F.array(*(
        F.log((F.col(f"p{i}") + 0.5) / (F.col(f"t{i}") + 0.5 * (F.col("kinds") + 1))) for i in range(n))).alias("declared_log")), "declared")

    fused = []
    for i in range(n):
        # The row's own text already speaks for itself, so it is taken out of its host's sums.
        prior = (F.greatest(F.col("host_sums")[i] - own[i], F.lit(0.0)) + SMOOTHING * F.col("domain_prior")[i]) / (F.col("host_total") + SMOOTHING - 1)
        fused.append(texts[i] + F.coalesce(F.log(prior), F.lit(float(np.log(overall[i])))) + F.coalesce(F.col("declared_log")[i], F.lit(0.0)))
    scored = (_with_likelihoods(keyed, table).join(hosts, "host", "left").join(trust, "declared", "left")
              .select("row", "unmodelled", F.array(*fused).alias("logs")).withColumn("top", F.array_max("logs")))
    top = F.col("top")
    nothing = F.lit(languages[-1])
    likeliest = F.coalesce(F.get(F.array(*map(F.lit, languages)), F.array_position("logs", top).cast("int") - 1), nothing)
    return scored.select("row",
                         F.when(likeliest == nothing, F.coalesce("unmodelled", nothing)).otherwise(likeliest).alias("language"),
                         (1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("confidence"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang, source) without the texts in which no known language can be recognised."""
    found = identify(docs, train(docs), F.col("text"), F.col("lang"), F.col("source"))
    has_words = F.regexp_like(F.coalesce("row.text", F.lit("")), F.lit(r"[A-Za-z\x{80}-\x{10FFFF}]"))
    return unboxed(found.where(has_words & (F.col("language") != UNKNOWN)), docs)


def page_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its text, its markup's lang attribute and its address."""
    model = train(read_table(spark, folder, "documents"))
    stated = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z_-]+)", 1)
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html", primary_code(spark, stated).alias("declared"))
    found = identify(pages, model, F.col("html"), F.col("declared"), F.try_parse_url("url", F.lit("HOST")))
    return found.select("row.page_id", "row.declared", "language", "confidence")
