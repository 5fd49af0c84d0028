"""Removal of passages that stand more than once in a table of texts.

A run of 35 words holds a whole block of 18 words, wherever the text is cut into blocks.  So it is enough to
index every text's non-overlapping blocks and to look up each run of 18 words of all texts: a repeated
passage has at least one hit in it.  Hits are then extended: all runs of 35 words around them are compared
with each other, and runs that stand at two places are the passages to remove, whatever their length.

Texts travel in packed chunks.  A chunk asks about each hash once, however often its texts repeat it, so a
passage that a third of all texts share costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import saved
from tidewater.tables import read_table

WINDOW = 35
# The longest blocks of which any window holds a whole one.
BLOCK = (WINDOW + 1) // 2
# Bytes of text in a chunk; a longer text has a chunk of its own.
CHUNK_BYTES = 4 << 20
# Windows that are hashed at a time.
STEP = 1 << 16


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WindowHash:
    """64-bit hashes of all runs of some number of words, from prefix sums of a polynomial over the bytes."""

    def __init__(self, seed: int) -> None:
        self.symbols = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed))
        self.base = int(self.symbols[0]) | 1
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        powers = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
        self.up, self.down = powers(self.base), powers(pow(self.base, -1, 1 << 64))

    def __call__(self, data: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
        """One hash per run of ``size`` words; word i is data[bounds[i]:bounds[i + 1]], its final space included."""
        found = [np.empty(0, np.uint64)]
        for start in range(0, len(bounds) - size, STEP):
            cuts = bounds[start:start + STEP + size]
            part, cuts = data[cuts[0]:cuts[-1]], cuts - cuts[0]
            if len(part) >= len(self.up):
                self._grow(2 * len(part))
            sums = np.r_[np.uint64(0), np.cumsum(self.symbols[part] * self.up[:len(part)], dtype=np.uint64)]
            found.append(_mixed((sums[cuts[size:]] - sums[cuts[:-size]]) * self.down[cuts[:-size]]))
        return np.concatenate(found)


def _pack(place: int):
    """Rows as compressed chunks; ``place`` is the text's place in the row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch["row"].flatten()[place]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = np.cumsum(size) // CHUNK_BYTES
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)] if len(size) else []):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], names=["rows"])
    return run


def _texts(packed: bytes, place: int) -> tuple[pa.Array, list[tuple[bytes, np.ndarray, np.ndarray]]]:
    """Rows of a chunk, and every text with single spaces after its words, as bytes, as an array, and its word bounds."""
    rows = pa.ipc.open_stream(packed).read_next_batch()["row"]
    texts = []
    for text in rows.flatten()[place].cast(pa.binary()).to_pylist():
        words = (text or b"").split()
        text = b" ".join([*words, b""])
        data = np.frombuffer(text, np.uint8)
        texts.append((text, data, np.r_[0, np.flatnonzero(data == 32) + 1]))
    return rows, texts


def _dealt(places: np.ndarray, values: np.ndarray, buckets: int) -> list[bytes]:
    """The values as bytes per bucket, which the upper half of ``places`` chooses."""
    bucket = ((places >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    values = values[order]
    return [values[a:b].tobytes() for a, b in pairwise(np.searchsorted(bucket[order], np.arange(buckets + 1)))]


def _asked(chunk: int, windows: list[bytes], blocks: list[bytes] | None) -> pa.Table:
    used = [i for i, w in enumerate(windows) if w]
    return pa.table([pa.array(used, pa.int32()), pa.array([chunk] * len(used), pa.int64()), pa.array([windows[i] for i in used], pa.binary()),
                     pa.array([blocks[i] if blocks else None for i in used], pa.binary())], names=["bucket", "chunk", "windows", "blocks"])


ASKED = "bucket int, chunk long, windows binary, blocks binary"


def _elsewhere(asked: DataFrame, kind: type) -> DataFrame:
    """(chunk, found): the hashes of a chunk's windows that are among the blocks of any other chunk.

    Where a chunk names no blocks, its windows are its blocks.  A bucket holds a hash once per chunk at most.
    """
    def match(bucket: pa.Table) -> pa.Table:
        windows = [np.frombuffer(w, kind) for w in bucket["windows"].to_pylist()]
        blocks = [w if b is None else np.frombuffer(b, kind) for w, b in zip(windows, bucket["blocks"].to_pylist(), strict=True)]
        values, owner = np.concatenate(blocks), np.repeat(np.arange(len(blocks)), list(map(len, blocks)))
        found = [np.empty(0, kind)] * len(windows)
        if len(values):
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
            values, low, high = values[first], np.minimum.reduceat(owner, first), np.maximum.reduceat(owner, first)
            for i, window in enumerate(windows):
                at = np.minimum(np.searchsorted(values, window), len(values) - 1)
                found[i] = window[(values[at] == window) & ((low[at] != i) | (high[at] != i))]
        return pa.table([bucket["chunk"], pa.array([f.tobytes() for f in found], pa.binary())], names=["chunk", "found"])

    return asked.groupBy("bucket").applyInArrow(match, "chunk long, found binary").where(F.length("found") > 0)


def _known(hashes: np.ndarray, values: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Which windows stand at another place, in another chunk by the answers or in this one."""
    _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    found = np.frombuffer(b"".join(answers["found"].to_pylist()), values.dtype)
    return (count[place] > 1) | np.isin(values, found)


def _split(flags: np.ndarray, texts: list, size: int) -> list[np.ndarray]:
    """Flags of all windows of a chunk, text by text."""
    return np.split(flags, np.cumsum([max(0, len(bounds) - size) for _, _, bounds in texts])[:-1])


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """row, n_words, n_removed and kept of every row of ``docs``.

    ``row`` holds all columns as they came; ``kept`` is the text's remaining words, joined by single spaces.
    A word is removed if a run of 35 words covers it that starts anywhere else too, in the same text
    included; all places are cleaned, the first one too.  NULL and empty texts have no words, shorter texts
    keep all.  Repeated rows are texts like any other, so each loses what it shares with the others.
    """
    place = [c.lower() for c in docs.columns].index(text.lower())
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct("*").alias("row"))
    chunks = saved(rows.mapInArrow(_pack(place), "rows binary").select(F.monotonically_increasing_id().alias("chunk"), "rows"), "text-chunks")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WindowHash(1)
        for batch in batches:
            for chunk, packed in zip(batch["chunk"].to_pylist(), batch["rows"], strict=True):
                windows = [hashed(data, bounds, BLOCK) for _, data, bounds in _texts(packed.as_py(), place)[1]]
                blocks = np.unique(np.concatenate([w[::BLOCK] for w in windows]))
                windows = np.unique(np.concatenate(windows))
                # Half a hash will do here: false hits cost a comparison later, no more.
                yield from _asked(chunk, *(_dealt(h, h.astype(np.uint32), buckets) for h in (windows, blocks))).to_batches()

    def extend(chunk: pa.Table, hits: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return _asked(0, [], None)
        texts = _texts(chunk["rows"][0].as_py(), place)[1]
        first, second = WindowHash(1), WindowHash(2)
        blocks = np.concatenate([first(data, bounds, BLOCK) for _, data, bounds in texts])
        near = []
        for (_, data, bounds), hit in zip(texts, _split(_known(blocks, blocks.astype(np.uint32), hits), texts, BLOCK), strict=True):
            if len(bounds) > WINDOW and hit.any():
                before = np.r_[0, np.cumsum(hit)]
                around = before[WINDOW - BLOCK + 1:] > before[:-(WINDOW - BLOCK + 1)]
                near.append(np.stack([first(data, bounds, WINDOW)[around], second(data, bounds, WINDOW)[around]]))
        if not near:
            return _asked(0, [], None)
        places, values = np.concatenate(near, axis=1)
        values, at = np.unique(values, return_index=True)
        return _asked(chunk["chunk"][0].as_py(), _dealt(places[at], values, buckets), None)

    def clean(chunk: pa.Table, repeats: pa.Table) -> pa.Table:
        rows, texts = _texts(chunk["rows"][0].as_py(), place)
        second = WindowHash(2)
        hashes = np.concatenate([second(data, bounds, WINDOW) for _, data, bounds in texts])
        counts, removed, kept = [], [], []
        for (text, _, bounds), repeated in zip(texts, _split(_known(hashes, hashes, repeats), texts, WINDOW), strict=True):
            change = np.zeros(len(bounds) + WINDOW, np.int64)
            starts = np.flatnonzero(repeated)
            change[starts] += 1
            change[starts + WINDOW] -= 1
            covered = np.cumsum(change)[:len(bounds) - 1] > 0
            counts.append(len(covered))
            removed.append(int(covered.sum()))
            kept.append(b" ".join(compress(text.split(), ~covered)) if removed[-1] else text[:-1])
        return pa.table([rows, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                        names=["row", "n_words", "n_removed", "kept"])

    whole = chunks.groupBy("chunk")
    hits = _elsewhere(chunks.mapInArrow(ask, ASKED), np.uint32)
    around = whole.cogroup(hits.groupBy("chunk")).applyInArrow(extend, ASKED)
    repeats = _elsewhere(around, np.uint64)
    schema = f"{rows.schema.simpleString()[7:-1]}, n_words long, n_removed long, kept string"
    return whole.cogroup(repeats.groupBy("chunk")).applyInArrow(clean, schema)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them stand in repeated passages, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
