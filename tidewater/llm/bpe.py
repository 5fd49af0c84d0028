"""Byte-level BPE encoding and decoding with a public vocabulary of merge ranks.

A task merges all the different pre-tokens of a batch at once, laid end to end in one linked list of
bytes.  A rank queue drives the merges: one bucket of positions per merge rank, and a two-level bitmap
of the buckets in use whose lowest set bit is the next rank.  A merge costs the same however long its
pre-token is; positions whose pair has changed since they were queued are skipped.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# The pre-token pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PATTERN).findall
# White space of any script, and a code point that no text should hold, at which runs are cut.
_SPACES, _CUT = r"[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]", "\ufdd0"
# Bytes of text whose different pre-tokens are merged together, which bounds the memory of a task.
TOGETHER = 8_000_000


class Strings:
    """Numbered byte strings that are joined by number."""

    def __init__(self, strings: list[bytes]) -> None:
        self.data, self.sizes = np.frombuffer(b"".join(strings), np.uint8), np.fromiter(map(len, strings), np.int64, len(strings))

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return gather(self.data, self.sizes, numbers)

    def digests(self, numbers: np.ndarray, groups: np.ndarray, drop: int = 0) -> list[str]:
        """SHA-256 of every group's joined strings without the last ``drop`` bytes."""
        found, ends, at = [], np.cumsum(groups).tolist(), 0
        for start, end in zip([0, *ends], ends, strict=False):
            data = self.joined(numbers[start:end])[0]
            found.append(hashlib.sha256(data[:max(0, len(data) - drop)]).hexdigest())
        return found


class Vocabulary:
    """Merge ranks, which are also the token ids, and the merged id of every pair of tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.strings = Strings([self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)])
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        halves = ((ranks.get(token[:i]), ranks.get(token[i:]), rank) for token, rank in ranks.items() for i in range(1, len(token)))
        pairs = np.array(sorted((a << 32 | b, rank) for a, b, rank in halves if a is not None and b is not None) or [(-2, -1)], np.int64)
        self.pairs, self.merged = np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1])

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges to, or -1."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return self.strings.joined(ids)[0].tobytes()


def load_vocabulary(path: str) -> Vocabulary:
    """Read lines of a base64 byte string and its rank."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class RankQueue:
    """Positions by merge rank, lowest rank first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.high, self.low = 0, {}  # bit i of high: low[i] is not 0; bit k of low[i]: bucket 256 * i + k holds positions

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Queue ascending positions under their ranks; -1 stands for no pair."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
            rank = int(ranks[start]) if end else -1
            if rank >= 0:
                if rank in self.buckets:
                    self.buckets[rank].append(positions[start:end])
                else:
                    self.buckets[rank] = [positions[start:end]]
                    self.low[rank >> 8] = self.low.get(rank >> 8, 0) | 1 << (rank & 255)
                    self.high |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all its positions in order."""
        group = (self.high & -self.high).bit_length() - 1
        bits = self.low[group]
        rank = group << 8 | (bits & -bits).bit_length() - 1
        self.low[group] = bits & (bits - 1)
        if not self.low[group]:
            self.high &= self.high - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def merge(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all non-empty pre-tokens in a row, and the number of ids of each.

    In every pre-token the pair of lowest rank merges first, the leftmost of overlapping equal ones.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    end = len(data)  # stands for "no neighbour"
    starts = np.cumsum([0, *map(len, pieces)])[:-1]
    ids = np.append(vocabulary.bytes[data], -1)
    after, before = np.arange(1, end + 2), np.arange(-1, end)
    after[np.append(starts[1:], end) - 1] = before[starts] = end
    pair = np.append(vocabulary.ranks_of(ids[:-1], ids[after[:-1]]), -1)
    queue = RankQueue()
    queue.add(pair[:-1], np.arange(end))
    while queue.high:
        rank, at = queue.pop()
        at = at[pair[at] == rank]
        chained = after[at[:-1]] == at[1:]
        if chained.any():  # of pairs that overlap in a row, every second one merges
            heads = np.append(0, np.flatnonzero(~chained) + 1)
            at = at[(np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))) % 2 == 0]
        if len(at):
            right = after[at]
            ids[at], ids[right], pair[right] = rank, -1, -1
            after[at] = after[right]
            before[after[at]] = at
            changed = np.sort(np.concatenate([at, before[at]]))
            changed = changed[(changed < end) & np.append(True, changed[1:] != changed[:-1])]
            pair[changed] = vocabulary.ranks_of(ids[changed], ids[after[changed]])
            queue.add(pair[changed], changed)
    left = ids[:-1] >= 0
    return ids[:-1][left].astype(np.int32), np.add.reduceat(left, starts, dtype=np.int64) if end else starts


def gather(data: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``data`` by number, in the order chosen, in one row; and the size of each."""
    starts, taken = np.cumsum(sizes) - sizes, sizes[chosen]
    ends = np.cumsum(taken)
    at = np.repeat(starts[chosen] - ends + taken, taken)
    at += np.arange(len(at))
    return data[at], taken


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of every group of consecutive values; groups may be empty."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _distinct(parts: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different strings of some lists, the number of each string in them, and the lists' sizes."""
    coded = pa.array([x for part in parts for x in part], pa.large_string()).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.fromiter(map(len, parts), np.int64, len(parts))


def _pieces(run: str) -> list[str]:
    return [run] if run.isalpha() or run[:1] == " " and run[1:].isalpha() else _SPLIT(run)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and the number of ids of each; a NULL text has none.

    A pre-token never reaches past a space unless white space stands on both sides of it.  Texts are
    therefore cut at spaces, and each different run between them is looked at once.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    whole = pc.match_substring_regex(texts, f"{_SPACES} {_SPACES}|{_CUT}")
    cut = pc.replace_substring(pc.if_else(whole, "", texts), " ", f"{_CUT} ")
    runs = pc.split_pattern(pc.if_else(whole, texts, cut), _CUT)
    if pc.any(whole).as_py():
        kept = pc.if_else(whole, texts, None).to_pylist()
        runs = pa.array([[t] if t is not None else r for t, r in zip(kept, runs.to_pylist(), strict=True)], pa.large_list(pa.large_string()))
    coded = runs.flatten().dictionary_encode()
    pieces, order, per_run = _distinct(list(map(_pieces, coded.dictionary.to_pylist())))
    ids, sizes = merge([p.encode() for p in pieces], vocabulary)
    ids, taken = gather(ids, sizes, order)
    ids, taken = gather(ids, _sums(taken, per_run), coded.indices.to_numpy())
    return ids, _sums(taken, pc.list_value_length(runs).to_numpy())


def encoded_slices(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of Arrow batches with a column ``text``, the ids of each and their number per text."""
    for batch in batches:
        start, held = 0, 0
        for row, size in enumerate(pc.binary_length(batch["text"]).fill_null(0).to_pylist(), 1):
            held += size
            if held >= TOGETHER or row == batch.num_rows:
                part = batch.slice(start, row - start)
                yield part, *encode_texts(part["text"], vocabulary)
                start, held = row, 0


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_tokens, digests of the ids and of the bytes that they decode to, and the ids.

    ``docs`` needs doc_id and text; other columns are ignored.  Every row gives one row; NULL and
    empty texts have no ids.  Special tokens written in a text are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Strings([b"%d " % i for i in range(max(vocabulary.tokens) + 1)])
        for part, ids, sizes in encoded_slices(batches, vocabulary):
            texts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids))
            of_ids, of_bytes = numbers.digests(ids, sizes, drop=1), vocabulary.strings.digests(ids, sizes)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), pa.array(of_ids), pa.array(of_bytes), texts],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return encode(read_table(spark, folder, "documents"), load_vocabulary(vocabulary_path())).drop("ids")
