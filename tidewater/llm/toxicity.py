"""Toxicity scores by weak supervision.

Many simple voters look for word beginnings and patterns of abuse.  A generative label model estimates
how often each voter fires in toxic and in clean texts and how far voters repeat each other, without
looking at labels; a linear classifier is then trained on its posterior labels and scores every text.
Labels only propose the word beginnings that become voters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import boxed, byte_words, hashed_sample, row_slices, unboxed, utf8
from tidewater.tables import read_table

THRESHOLD = 0.7
# Labelled texts that the voters, the label model and the classifier are fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000
MAX_VOTERS = 400
# Likelihood ratio statistic (chi-squared, one degree of freedom) from which a word beginning is taken as a voter,
# chosen by cross-validation among training rows.
LEAST_EVIDENCE = 18.0
# Correlation within a class from which two voters count as repeating each other, as 'idio' and 'idiot' do.
REPEATS = 0.7
# Share of toxic texts expected among those on which a voter fires.
VOTER_ACCURACY = 0.9
PREFIXES = (4, 5, 6, 8, 12)
# Forms of abuse that vote whether or not the labelled texts hold them.
PATTERNS = {
    "shouted insult": re.compile(rb"\b(?:YOU|SHUT UP|HATE)\b[^.\n]{0,40}!"),
    "told to go away": re.compile(rb"(?i)\b(?:shut up|get lost|drop dead|go to hell)\b"),
    "you are": re.compile(rb"(?i)\byou(?: are|'re) (?:an? )?(?:so |such |complete )?(?:idiot|moron|loser|stupid|pathetic|worthless)"),
}


def _stems(text: bytes | None) -> set[bytes]:
    words = set(byte_words(text))
    return {w[:n] for n in PREFIXES for w in words}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = (Counter(), Counter())
    for batch in row_slices(batches):
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist(), strict=True):
            seen[toxic].update(_stems(text))
    stems = [s for s, n in seen[1].items() if n]
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.binary()), pa.array([seen[1][s] for s in stems], pa.int64())], names=["stem", "toxic"])
    clean = list(seen[0])
    yield pa.RecordBatch.from_arrays([pa.array(clean, pa.binary()), pa.array([-seen[0][s] for s in clean], pa.int64())], names=["stem", "toxic"])


def _voters(training: DataFrame) -> list[bytes]:
    """Word beginnings whose presence goes with the label toxic, strongest first."""
    sizes = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    stems = []
    if toxic and clean:
        rows = training.mapInArrow(_count_stems, "stem binary, toxic long")
        hits = F.sum(F.greatest("toxic", F.lit(0))).cast("double")
        misses = F.sum(F.greatest(-F.col("toxic"), F.lit(0))).cast("double")
        share = toxic / (toxic + clean)
        rate = F.col("hits") / (F.col("hits") + F.col("misses"))
        ratio = 2 * (F.col("hits") * F.log(rate / share) + F.when(F.col("misses") > 0, F.col("misses") * F.log((1 - rate) / (1 - share))).otherwise(0.0))
        best = (rows.groupBy("stem").agg(hits.alias("hits"), misses.alias("misses")).where(F.col("hits") > 0)
                .where((rate > 0.8) & (ratio >= LEAST_EVIDENCE)).orderBy(ratio.desc(), "stem").limit(MAX_VOTERS))
        stems = [bytes(r["stem"]) for r in best.collect()]
    return stems


def _votes(text: bytes | None, voters: dict[bytes, int]) -> list[int]:
    """Numbers of the voters that fire on a text, patterns last."""
    fired = sorted(voters[s] for s in voters.keys() & _stems(text))
    return fired + [len(voters) + i for i, p in enumerate(PATTERNS.values()) if text and p.search(text)]


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class per row of 0/1 votes, by expectation maximisation.

    A voter's accuracy is the share of toxic rows among those on which it fires, half believed from
    VOTER_ACCURACY and half estimated; a silent voter abstains.  One more voter fires, for the clean
    class, on the rows where no other does.  Voters that fire together beyond what the classes explain
    share their weight.
    """
    votes = np.column_stack([votes, ~votes.any(axis=1)]).astype(np.float64)
    fired = votes.sum(axis=0) + 1
    belief = np.append(np.full(votes.shape[1] - 1, VOTER_ACCURACY), 1 - VOTER_ACCURACY ** 0.1)
    accuracy, weight, posterior = belief, np.ones(len(belief)), np.where(votes[:, -1] > 0, 0.0, 1.0)
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-3, 0.5)
        new = 1 / (1 + np.exp(-np.clip(_logit(share) + votes @ (weight * (_logit(accuracy) - _logit(share))), -30, 30)))
        moved, posterior = np.abs(new - posterior).max(), new
        if moved < 1e-4:
            break
        accuracy = np.clip((votes.T @ posterior + fired * belief) / (votes.sum(axis=0) + fired), 1e-4, 1 - 1e-4)
        rates = [(p @ votes) / (p.sum() + 1e-9) for p in (posterior, 1 - posterior)]
        rest = votes - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        together = (rest.T @ rest) / np.outer(spread, spread)
        together[together < REPEATS] = 0
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + together.sum(axis=0))
    return posterior


def _features(fired: list[int], size: int) -> np.ndarray:
    """One column per voter, then whether any fired, then the constant."""
    row = np.zeros(size + 2, np.float32)
    row[fired] = 1
    row[-2:] = bool(fired), 1
    return row


def train_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, usable: Column) -> tuple[dict[bytes, int], np.ndarray]:
    """Voters and classifier weights from the labelled texts for which ``usable`` holds.

    Without labelled texts the listed patterns decide alone.
    """
    labelled = (labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
                .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sample = hashed_sample(labelled, TRAINING_ROWS, F.col("doc_id"))
    texts = docs.select("doc_id", utf8(F.col("text")).alias("text")).join(F.broadcast(sample), "doc_id").select("toxic", "text").distinct()
    voters = {s: i for i, s in enumerate(_voters(texts))}
    size = len(voters) + len(PATTERNS)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([_votes(t, voters) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))], names=["fired"])

    rows = texts.select("text").mapInArrow(vote, "fired array<int>").toArrow()["fired"].to_pylist()
    rows += [[len(voters) + i] for i in range(len(PATTERNS))] + [[]] * 10  # each pattern was seen once, for tables without labels
    x = np.array([_features(r, size) for r in rows])
    posterior = label_model(x[:, :size].astype(np.float64))
    return voters, train_linear(x.astype(np.float64), posterior)


def score(docs: DataFrame, model: tuple[dict[bytes, int], np.ndarray]) -> DataFrame:
    """``row``, all columns of each row of ``docs`` as they are, and ``toxicity`` between 0 and 1.

    NULL and empty texts score lowest.  Repeated rows all come back, with equal scores.
    """
    voters, weights = model

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            sums = np.array([weights[-1] + (weights[f].sum() + weights[-2] if (f := _votes(t, voters)) else 0) for t in batch["bytes"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], names=["row", "toxicity"])

    rows = boxed(docs, bytes=utf8(F.col("text")))
    return rows.mapInArrow(apply, rows.select("row", F.lit(0.0).alias("toxicity")).schema)


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score THRESHOLD or more; all columns stay."""
    model = train(docs, labels, ~held_out(F.col("doc_id")))
    return unboxed(score(docs, model).where(F.col("toxicity") < THRESHOLD), docs)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from the threshold on."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score(docs.select("doc_id", "text"), train(docs, labels, ~held_out(F.col("doc_id"))))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
