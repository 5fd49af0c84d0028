"""Word splitting shared by the corpus operators, as Spark columns and as bytes inside tasks.

A word is a run of ASCII letters, digits and any characters beyond ASCII; only A-Z are lower-cased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = frozenset((string.digits + string.ascii_lowercase).encode()) | frozenset(range(128, 256))
_TO_WORDS = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` is much faster and means the same for pure ASCII text."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def words(text: Column) -> Column:
    """The words of a text in order; a NULL text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def byte_words(text: bytes | None) -> list[bytes]:
    """The same words as :func:`words`, from UTF-8 bytes."""
    return text.translate(_TO_WORDS).split() if text else []


def utf8(text: Column) -> Column:
    """Text as the bytes that tasks read, a NULL as no bytes."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Small slices of Arrow batches, so that a task holds few decoded texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def boxed(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` with each row as one struct, ``row``, next to the given columns, whose names then clash with none."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *(c.alias(name) for name, c in columns.items()))


def unboxed(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows that are left of :func:`boxed`, with the columns of ``docs`` as they were."""
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def hash_below(share: float, *key: Column) -> Column:
    """True for about the given share of rows, always the same ones by the hash of their key."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 40)) < int(share * (1 << 40)) + 1


def hashed_sample(df: DataFrame, rows: int, *key: Column) -> DataFrame:
    """At most ``rows`` rows chosen by the hash of their key, without sorting; smaller tables stay whole."""
    total = df.count()
    return df if total <= rows else df.where(hash_below(rows / total, *key)).limit(rows)
