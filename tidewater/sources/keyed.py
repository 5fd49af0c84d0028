"""A table keyed by one column with upsert semantics, on plain files.

Stores such as HBase (through Phoenix) or a search index replace the row of an existing key.
On files there is no in-place update, so each write appends a version folder and readers keep
the latest row per key.  Writes must already hold one row per key (see ``one_row_per_key``).
A replayed write appends identical rows again, which the latest-per-key read makes harmless.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import hadoop_path

VERSION = "__version"


def one_row_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep, per key, the greatest row compared on ``order`` (in that order, NULL lowest).

    A single aggregate with map-side combining: a hot key costs one partial row per task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in [*order, *rest]]
                                            ).select(*df.columns)


class KeyedTable:
    """Versioned file table at ``path`` whose rows are replaced per ``key`` by later writes."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Write rows (one per key) as a new version; a later version replaces earlier rows."""
        version = time.time_ns() if version is None else version
        rows.write.mode("append").parquet(f"{self.path}/{VERSION}={version:020d}")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Current content: per key, the row of the latest version; of a table never written, no rows of ``schema``."""
        folder, fs = hadoop_path(self.spark, self.path)
        if schema and not fs.exists(folder):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.parquet(self.path)
        cols = [c for c in stored.columns if c != VERSION]
        latest = stored.groupBy(self.key).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(VERSION)).alias("__row"))
        return latest.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def read_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of a store's rows picked by name without regard to case."""
    by_lower = {c.lower(): c for c in rows.columns}
    return rows.select(*[F.col(by_lower[c.lower()]).alias(c) for c in columns])


def read_flattened(rows: DataFrame, columns: list[str], nested: str, nested_fields: list[str]) -> DataFrame:
    """A store's rows with the fields of one struct column lifted to top-level text columns."""
    return rows.select(*columns, *[F.col(f"{nested}.{f}").cast("string").alias(f) for f in nested_fields])
