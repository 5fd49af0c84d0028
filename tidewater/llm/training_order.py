"""Token shards in training order.

A keyed Feistel permutation gives every text its place in the global order, without sorting or a stored
list.  Texts move once, to the shard that holds their place, and are tokenised there; a shard is a binary
file of rows of equal length, so any row's position follows from its number and reading can stop and go on
anywhere.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewater.llm.bpe import PATTERN, vocabulary_path
from tidewater.llm.texts import row_slices
from tidewater.session import saved, scratch_dir
from tidewater.tables import read_table

ROW_TOKENS = 1024
SHARD_TEXTS = 8192
KEY = 20240229


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each number below ``size`` in a permutation of 0 .. size - 1.

    Four Feistel rounds permute the next power of four; results beyond ``size`` walk on along their
    cycle until they fall below it.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    rounds = [np.uint64(xxhash.xxh3_64_intdigest(b"%d/%d" % (key, i)) | 1) for i in range(4)]
    places, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = places[walking] >> half, places[walking] & mask
        for salt in rounds:
            mixed = (right + salt) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * salt
            left, right = right, left ^ ((mixed >> np.uint64(40)) & mask)
        places[walking] = left << half | right
        walking = walking[places[walking] >= size]
    return places.astype(np.int64)


def numbered(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with ``number`` from 0 without gaps, and the number of rows.

    ``docs`` must come straight from files, so that both passes over it cut it alike.
    """
    sizes = docs.groupBy(F.spark_partition_id().alias("part")).count().orderBy("part").toArrow()  # one row per partition
    counts = sizes["count"].to_numpy()
    starts = docs.sparkSession.createDataFrame(pa.table({"part": sizes["part"], "start": counts.cumsum() - counts}))
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = docs.select("*", F.spark_partition_id().alias("part"), within.alias("within")).join(F.broadcast(starts), "part")
    return rows.select(*docs.columns, (F.col("start") + F.col("within")).alias("number")), int(counts.sum())


def write_shards(docs: DataFrame, path: str, vocabulary: str, key: int = KEY) -> DataFrame:
    """Write token shards below ``path`` and return their index: doc_id, slot, shard, first_token, n_tokens.

    ``docs`` needs doc_id and text; other columns are ignored.  Texts follow each other in order of their
    slots, each closed by an end token, whose id is the vocabulary's size; the last row of a shard is
    filled up with end tokens.  NULL and empty texts are an end token alone.  A task that runs again
    writes the same bytes.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    end = max(ranks.values()) + 1
    kind = np.uint16 if end < 1 << 16 else np.uint32
    rows, total = numbered(docs.select(F.col("doc_id").cast("long"), "text"))
    place = F.pandas_udf(lambda numbers: numbers.__class__(permute(numbers.to_numpy(), total, key)), LongType())
    root = re.sub("^file:/+", "file:///", path if "://" in path or path.startswith("file:") else f"file://{path}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        files, folder = pyarrow.fs.FileSystem.from_uri(root)
        files.create_dir(folder, recursive=True)
        shard, out, name, written = None, None, "", 0

        def close() -> None:
            if out:
                out.write(np.full(-written % ROW_TOKENS, end, kind).tobytes())
                out.close()
                files.move(name, f"{folder}/{shard:08d}.tokens")

        for batch in row_slices(batches, 200):
            firsts, sizes = [], []
            for own, text in zip(batch["shard"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if own != shard:
                    close()
                    shard, written = own, 0
                    name = f"{folder}/.{own:08d}-{os.urandom(8).hex()}"
                    out = files.open_output_stream(name)
                ids = np.array([*encode(text or ""), end], kind)
                out.write(ids.tobytes())
                firsts.append(written)
                sizes.append(len(ids) - 1)
                written += len(ids)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["slot"], batch["shard"], pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64())],
                                             names=["doc_id", "slot", "shard", "first_token", "n_tokens"])
        close()

    placed = rows.withColumn("slot", place("number")).withColumn("shard", F.floor(F.col("slot") / SHARD_TEXTS)).drop("number")
    ordered = placed.repartitionById(max(1, -(-total // SHARD_TEXTS)), F.col("shard").cast("int")).sortWithinPartitions("slot")
    return saved(ordered.mapInArrow(write, "doc_id long, slot long, shard long, first_token long, n_tokens long"), "token-index")


def read_rows(path: str, shard: int, first_row: int = 0, kind: type = np.uint16) -> Iterator[np.ndarray]:
    """The rows of a shard from a given one on."""
    files, folder = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":" in path else f"file://{path}")
    with files.open_input_file(f"{folder}/{shard:08d}.tokens") as data:
        data.seek(first_row * ROW_TOKENS * np.dtype(kind).itemsize)
        while row := data.read(ROW_TOKENS * np.dtype(kind).itemsize):
            yield np.frombuffer(row, kind)


def training_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order and list where each one lies."""
    return write_shards(read_table(spark, folder, "documents"), scratch_dir(spark, "tokens"), vocabulary_path())
