"""N-gram Jaccard join: documents whose sets of five-word shingles overlap by 0.8 or more.

1. Every text becomes a MinHash signature cut into bands; texts with equal shingle sets collapse.
2. Texts that share a band hash are candidates.  Each bucket links its members to a few elected
   members instead of to each other, so a bucket of any size gives as many links as it has members.
   Links whose signatures cannot reach the threshold go.  Where that leaves a bucket in several parts,
   the signatures of all its members are compared across the parts, block against block: texts around
   one common passage share buckets though few are alike.  What is connected then is a family.
3. Inside each family all pairs are compared exactly on their full shingle sets, block against block.
   Only counts and one link per text leave a block, never the pairs.  Where only classes are wanted and
   not the number of links, texts that already are in the class of their family's first text are not
   compared with each other again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.texts import boxed, byte_words, row_slices, unboxed, utf8
from tidewater.session import saved
from tidewater.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares at least one of 24 bands of 6 rows with probability 1 - (1 - 0.8^6)^24 = 0.9993.
BANDS, ROWS = 24, 6
# Signatures of 144 values estimate a similarity of 0.8 with a standard error of 0.033; 0.6 lies six of them below.
LEAST_ESTIMATE = 0.6
# Orders in which a bucket elects the members that the others are linked to.
ELECTIONS = 4
# Texts of a family or a bucket that one task compares with as many others.
BLOCK = 1000

_RANDOM = np.random.default_rng(20240229)
_MULTIPLY = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_ADD = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; a shorter text is one run of all its words."""
    words = byte_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:i + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def minhash(items: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over the items, a few thousand items at a time."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    values = (items >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 2048):
        np.minimum(low, (values[start:start + 2048] * _MULTIPLY + _ADD).min(axis=1), out=low)
    return low


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches):
        keys, bands, marks = [], [], []
        for text in batch["text"].to_pylist():
            items = shingles(text)
            low = minhash(items)
            keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
            bands.append([xxhash.xxh3_64_intdigest(row.tobytes(), i) - 2**63 for i, row in enumerate(low.reshape(BANDS, ROWS))])
            marks.append((low & 255).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
            names=["doc_id", "text_key", "set_key", "bands", "marks"])


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, set_key (digest of the shingle set), band hashes and one byte per MinHash value."""
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), utf8(F.col("text")).alias("text"))
    return rows.mapInArrow(_sign, "doc_id long, text_key long, set_key binary, bands array<long>, marks binary")


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("marks_a", "marks_b"))
            keep = pa.array((a == b).mean(axis=1) >= LEAST_ESTIMATE)
            yield batch.select(["a", "b"]).filter(keep)


def _bridge(table: pa.Table) -> pa.Table:
    """Links between the parts of one bucket that hold members with similar signatures, one per part at most."""
    table = table.take(pc.sort_indices(table, [("root", "ascending")]))
    roots, part = np.unique(np.array(table["root"].to_pylist(), object), return_inverse=True)
    marks = np.ascontiguousarray(np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS).T)
    block, apart = table["block"].to_numpy(), table["low"][0] != table["high"][0]
    ends, label = np.searchsorted(part, part, "right"), np.arange(len(roots))
    for i, end in enumerate(ends[:ends.searchsorted(len(part))]):
        alike = (marks[:, end:] == marks[:, i:i + 1]).sum(axis=0, dtype=np.uint8) >= LEAST_ESTIMATE * BANDS * ROWS
        if apart:
            alike &= block[end:] != block[i]
        if alike.any():
            joined = label[np.append(part[end:][alike], part[i])]
            label[np.isin(label, joined)] = joined.min()
    moved = np.flatnonzero(label != np.arange(len(roots)))
    return pa.table({"a": pa.array(roots[moved], pa.binary()), "b": pa.array(roots[label[moved]], pa.binary())})


def families(sets: DataFrame) -> DataFrame:
    """(set_key, root) of texts connected through band buckets and similar signatures."""
    rows = sets.select("set_key", F.posexplode("bands").alias("band", "bucket"))
    vote = F.struct(F.xxhash64("set_key", F.col("band") % ELECTIONS).alias("order"), "set_key")
    elected = (rows.groupBy("bucket").agg(F.min(vote).alias("first"), F.count(F.lit(1)).alias("size"))
               .where(F.col("size") > 1).select("bucket", "size", F.col("first.set_key").alias("b")))
    members = saved(rows.join(elected, "bucket").select("bucket", "size", "set_key", "b"), "buckets")
    pairs = (members.where(F.col("set_key") != F.col("b"))
             .select(F.greatest("set_key", "b").alias("a"), F.least("set_key", "b").alias("b")).distinct())
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("marks").alias(f"marks_{name}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely, "a binary, b binary")
    parts = components(likely).select(F.col("node").alias("set_key"), "root")

    # The only pair of a bucket of two has been judged.
    held = saved(members.where(F.col("size") > 2).join(parts, "set_key", "left")
                 .select("bucket", "set_key", F.coalesce("root", "set_key").alias("root")), "bucket-parts")
    split = (held.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.min("root").alias("least"), F.max("root").alias("most"))
             .where(F.col("least") != F.col("most")).select("bucket", "blocks"))
    facing = (held.join(split, "bucket").join(sets.select("set_key", "marks"), "set_key")
              .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
              .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("bucket", "root", "marks", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    bridges = components(facing.groupBy("bucket", "low", "high").applyInArrow(_bridge, "a binary, b binary")).withColumnRenamed("root", "joined")
    alone = bridges.join(parts, F.col("node") == F.col("set_key"), "left_anti").select(F.col("node").alias("set_key"), F.col("joined").alias("root"))
    return (parts.join(bridges, F.col("root") == F.col("node"), "left")
            .select("set_key", F.coalesce("joined", "root").alias("root")).unionByName(alone))


def _compare(table: pa.Table) -> pa.Table:
    """All pairs of one block, or between two blocks: links per text and one link to its smallest relative."""
    table = table.take(pc.sort_indices(table, [("set_key", "ascending")]))
    keys, copies = table["set_key"].to_pylist(), table["copies"].to_numpy()
    block, apart = table["block"].to_numpy(), table["low"][0] != table["high"][0]
    sets = [shingles(t) for t in table["text"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    names, items = np.unique(np.concatenate(sets), return_inverse=True)
    label, links, present = np.arange(len(keys)), np.zeros(len(keys), np.int64), np.zeros(len(names), np.int64)
    for i, (start, size) in enumerate(zip(starts, sizes, strict=True)):
        own = items[start:start + size]
        present[own] = 1
        shared = np.add.reduceat(present[items], starts)
        present[own] = 0
        alike = shared >= SIMILARITY * (sizes + size - shared) - 1e-9
        alike[i] = False
        if apart:
            alike &= block != block[i]
        links[i] = copies[alike].sum()
        if links[i]:
            joined = np.append(label[alike], label[i])
            label[np.isin(label, joined)] = joined.min()
    return pa.table({"a": pa.array(keys, pa.binary()), "b": pa.array([keys[k] for k in label], pa.binary()), "links": links})


def _links(facing: DataFrame) -> DataFrame:
    """Exact links between the texts of ``block`` and ``other``, which may be the same block of a family."""
    facing = facing.select("set_key", "root", "copies", "text", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return saved(facing.groupBy("root", "low", "high").applyInArrow(_compare, "a binary, b binary, links long"), "links")


def all_links(members: DataFrame) -> DataFrame:
    """(a, b, links) after comparing all texts of every family."""
    return _links(members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))


def enough_links(placed: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b) that connect the same texts as :func:`all_links`, without comparing texts known to be connected.

    First every block is compared within itself and with its family's first text.  Then only texts outside
    that one's class are compared with each other and with the rest.
    """
    first = F.col("set_key") == F.col("root")
    within = F.explode(F.when(first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))
    links = _links(members.withColumn("other", within).withColumn("block", F.col("other"))).select("a", "b")
    large = placed.where("blocks > 1").select("set_key", "root")
    if large.isEmpty():
        return links
    classes = components(links).select(F.col("node").alias("set_key"), F.col("root").alias("class"))
    found = saved(large.join(classes, "set_key", "left").withColumn("class", F.coalesce("class", "set_key")), "classes")
    main = found.where(first).select("root", F.col("class").alias("main"))
    apart = saved(found.join(main, "root").where(F.col("class") != F.col("main")).select("set_key", "root"), "apart")
    if apart.isEmpty():
        return links
    # Texts that stand apart get blocks below zero, which face all blocks; the others face only those.
    counts = apart.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("others"))
    rest = members.join(counts, "root").join(apart.select("set_key", F.lit(True).alias("apart")), "set_key", "left")
    block = F.when(F.col("apart"), -1 - F.pmod(F.xxhash64("set_key"), "others").cast("int")).otherwise(F.col("block"))
    last = F.when(F.col("apart"), F.col("blocks") - 1).otherwise(F.lit(-1))
    facing = rest.select("*", F.explode(F.sequence(-F.col("others"), last)).alias("other")).withColumn("block", block)
    return links.unionByName(_links(facing).select("a", "b"))


def _members(docs: DataFrame, different: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Shingle sets that have relatives, with their family and their block there; the same with one text of each."""
    family = saved(families(different), "families")
    sizes = family.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (family.join(sizes, "root").join(sets, "set_key")
              .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int")))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("text_key"), utf8(F.col("text")).alias("text"))
    return placed, (texts.join(placed.select("set_key", "root", "copies", "block", "blocks", "first.*"), ["id", "text_key"])
                    .dropDuplicates(["id", "text_key"]))


def _signed(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signatures of all documents, copies and first document of every shingle set, and the sets' signatures."""
    signed = saved(signatures(docs), "signatures")
    sets = signed.groupBy("set_key").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key")).alias("first"))
    return signed, sets, saved(signed.select("set_key", "bands", "marks").dropDuplicates(["set_key"]), "sets")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, n_links.

    ``docs`` needs doc_id and text; other columns are ignored.  ``class_id`` is the smallest doc_id of
    all documents connected by links, and ``n_links`` the number of other documents whose shingle sets
    overlap by SIMILARITY or more.  Texts with equal shingle sets are copies, so NULL and empty texts are
    copies of each other.  Repeated rows each return their own row and count as links; a NULL doc_id counts as 0.
    """
    signed, sets, different = _signed(docs)
    compared = all_links(_members(docs, different, sets)[1])
    links = compared.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    roots = components(compared.select("a", "b")).select(F.col("node").alias("set_key"), "root")
    nodes = (sets.join(links, "set_key", "left").join(roots, "set_key", "left")
             .select("set_key", "first", F.coalesce("root", "set_key").alias("root"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    heads = nodes.groupBy("root").agg(F.min("first").alias("head"))
    classes = nodes.join(heads, "root").select("set_key", "n_links", "head")
    return (signed.select("doc_id", "text_key", "set_key").join(classes, "set_key")
            .select("doc_id", "text_key", F.col("head.id").alias("class_id"), "n_links"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document, by doc_id and text, of every class of near duplicates; all columns stay."""
    _, sets, different = _signed(docs)
    roots = components(enough_links(*_members(docs, different, sets))).select(F.col("node").alias("set_key"), "root")
    kept = (sets.join(roots, "set_key", "left").groupBy(F.coalesce("root", "set_key").alias("root"))
            .agg(F.min("first").alias("head")).select("head.*"))
    rows = boxed(docs, id=F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), text_key=F.xxhash64("text"))
    return unboxed(rows.join(kept, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"]), docs)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")
