"""Scores texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts the class of the next word from the class of the word before it.  The most frequent words
are classes of their own; all others share classes by their ending and are told apart by their counts.
Spark counts words and pairs of neighbouring classes over all training texts.  The pair counts are bounded
by the number of classes, however large the corpus is, and hold all that training needs.  One product of
the factor matrices gives the probabilities of every class after every other, so scoring is a look-up a word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import row_slices, utf8
from tidewater.session import saved
from tidewater.tables import read_table

END = b" "  # no word holds a space
# Words that are classes of their own, and classes that the others share.
OWN_CLASSES, SHARED_CLASSES = 700, 323
# Most frequent words, at most so many, whose counts every task holds; the others are looked up by a join.
FREQUENT = 60_000
SIZE, NOISE, RATE, STEPS = 32, 10, 0.03, 120


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end of the text."""
    return [*(text or b"").lower().split(), END]


def shared_class(word: bytes) -> int:
    """Class of a word that has none of its own."""
    return OWN_CLASSES + xxhash.xxh32_intdigest(word.rstrip(b".,;:!?")[-3:]) % SHARED_CLASSES


def count_words(texts: DataFrame) -> DataFrame:
    """word, class if it shares one, and count over all rows of (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 4000):
            seen = Counter()
            for text in batch["text"].to_pylist():
                seen.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(map(shared_class, seen), pa.int32()), pa.array(seen.values(), pa.int64())],
                                             names=["word", "class", "n"])

    return texts.mapInArrow(run, "word binary, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


class ClassOf(dict):
    """Classes of the frequent words; any other word has a shared one."""

    def __missing__(self, word: bytes) -> int:
        return shared_class(word)


class Model:
    """Classes, their conditional probabilities, and what is known of words in all tasks."""

    def __init__(self, frequent: list[tuple[bytes, int]], shared: np.ndarray, total: int, distinct: int) -> None:
        """``frequent``: words and counts, most frequent first; ``shared``: tokens and words of every shared class."""
        self.total, self.distinct = total, distinct
        self.counts = dict(frequent)
        self.class_of = ClassOf((word, i if i < OWN_CLASSES else shared_class(word)) for i, (word, _) in enumerate(frequent))
        # A shared class keeps one count for a word that was never seen.
        self.within = np.append(np.zeros(OWN_CLASSES), np.log(shared.sum(axis=1) + 1.0))
        own = [count for _, count in frequent[:OWN_CLASSES]]
        counts = np.append(own + [0] * (OWN_CLASSES - len(own)), shared[:, 0]) + 0.5
        self.bias = np.log(counts / counts.sum())
        self.logs = np.tile(self.bias, (len(self.bias), 1)).astype(np.float32)

    def pairs(self, words: list[bytes]) -> np.ndarray:
        """The class before and the class of every word, as places in ``logs``; a text begins as if after an end."""
        classes = np.fromiter(map(self.class_of.__getitem__, words), np.int64, len(words))
        return np.append(self.class_of[END], classes[:-1]) * len(self.bias) + classes

    def learn(self, pairs: np.ndarray) -> None:
        """Train the factors on counts of (class before, class) and keep the log probabilities they give.

        Each step takes all counts at once, and the noise at its expected numbers instead of drawn samples.
        """
        rng, noise = np.random.default_rng(7), np.exp(self.bias)
        real = pairs.astype(np.float32)
        false = (NOISE * pairs.sum(axis=1, keepdims=True) * noise).astype(np.float32)
        factors = [rng.normal(0, 0.1, (len(noise), SIZE)).astype(np.float32) for _ in range(2)]
        means, squares = ([np.zeros_like(f) for f in factors] for _ in range(2))
        for step in range(1, STEPS + 1):
            # The bias is the noise's log, so it drops out of the odds.
            share = 1 / (1 + np.exp(np.log(np.float32(NOISE)) - factors[0] @ factors[1].T))
            slope = real - (real + false) * share
            for i, gain in enumerate((slope @ factors[1], slope.T @ factors[0])):
                gain -= 0.5 * factors[i]
                means[i] = 0.9 * means[i] + 0.1 * gain
                squares[i] = 0.99 * squares[i] + 0.01 * gain ** 2
                factors[i] += RATE * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-6)
        logs = (factors[0] @ factors[1].T).astype(np.float64) + self.bias
        self.logs = (logs - np.log(np.exp(logs).sum(axis=1, keepdims=True))).astype(np.float32)


def count_pairs(texts: DataFrame, model: Model) -> np.ndarray:
    """How often each class follows each other one in all rows of (text)."""
    size = len(model.bias)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size * size, np.int64)
        for batch in row_slices(batches, 2000):
            places = [model.pairs(tokens(text)) for text in batch["text"].to_pylist()]
            if places:
                at, n = np.unique(np.concatenate(places), return_counts=True)
                seen[at] += n
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], names=["at", "n"])

    found = texts.mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["at"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def fit(texts: DataFrame, counts: DataFrame) -> Model:
    """Model from the training texts (text) and their saved word counts.

    The driver gets FREQUENT words, one row per shared class and one per pair of classes at most.
    """
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    step = F.floor(F.log("n") * 16)
    least, held = float("inf"), 0
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        held += row["words"]
        if held > FREQUENT:
            break
        least = row["step"]
    frequent = sorted(((bytes(r["word"]), r["n"]) for r in counts.where(step >= least).collect()), key=lambda x: (-x[1], x[0]))
    shared = np.zeros((SHARED_CLASSES, 2), np.int64)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        shared[row["class"] - OWN_CLASSES] = row["n"], row["words"]
    for word, n in frequent[:OWN_CLASSES]:
        shared[shared_class(word) - OWN_CLASSES] -= n, 1
    model = Model(frequent, shared, *size)

    model.learn(count_pairs(texts, model))
    return model


def score(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, base_score and score, both log10 probabilities.

    ``docs`` needs doc_id and text; other columns are ignored.  ``base_score`` is the unigram model with
    one added to each count.  NULL and empty texts are an end alone; repeated rows each return their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_one, logs = model.counts, np.log(model.total + model.distinct + 1), model.logs.ravel()
        for batch in row_slices(batches):
            sums, rare = [], []
            for text in batch["text"].to_pylist():
                words = tokens(text)
                pairs = model.pairs(words)
                classes = pairs % len(model.bias)
                met = np.array([known.get(w, -1) for w in words])
                here = met >= 0
                own = np.log(met[here] + 1.0)
                sums.append((len(words), int(here.sum()), own.sum() - len(words) * log_one,
                             logs[pairs].sum(dtype=np.float64) - model.within[classes].sum() + own[classes[here] >= OWN_CLASSES].sum()))
                rare.append([w for w in words if w not in known])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*sums, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)), pa.array(rare, pa.list_(pa.binary()))],
                names=["doc_id", "n_tokens", "n_known", "base", "model", "rare"])

    scored = docs.select(F.col("doc_id").cast("long"), utf8(F.col("text")).alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base double, model double, rare array<binary>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    found = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
             .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log(F.col("n") + 1)).alias("logs")))
    log10 = lambda c: c / float(np.log(10))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        log10(F.col("base") + logs).alias("base_score"), log10(F.col("model") + logs).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Texts that neither counts nor the network see."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the unigram counts and under the trained model."""
    docs = read_table(spark, folder, "documents")
    texts = docs.where(~held_out(F.col("doc_id"))).select(utf8(F.col("text")).alias("text"))
    counts = saved(count_words(texts), "word-counts")
    model = fit(texts, counts)
    return score(docs, counts, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                                             F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
