"""File readers and writers: text lines, whole files, delimited text, JSON, Parquet and ORC.

Paths are always passed as lists (a comma-joined string is one path to Spark).  Text written by
the CSV helpers keeps leading and trailing spaces and microsecond timestamps, so reading it back
with the same schema returns the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Writer settings that make delimited text read back unchanged: spaces kept, empty text written
# unquoted (it reads back as NULL), timestamps to the microsecond.
CSV_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timestampFormat": MICROS,
}
CSV_READ_OPTIONS = {"timestampFormat": MICROS}

BAD_ROW_POLICIES = ("keep", "drop", "fail")


def read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of every file named by the paths (files, folders or globs), exactly as written.

    A file named by two paths is read twice, as the paths say.
    """
    return spark.read.text(list(paths))


def read_whole_files(spark: SparkSession, paths: Sequence[str], relative_to: str | None = None) -> DataFrame:
    """One row per file: its name and its whole content.

    With ``relative_to`` the name is the path below that folder, else the full file URI.
    """
    files = spark.read.text(list(paths), wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    if relative_to:
        files = files.withColumn("file_name", relative_path(F.col("file_name"), relative_to))
    return files


def relative_path(uri, folder: str):
    """The part of a file URI below ``folder`` (the folder may be given as a path or a URI).

    URIs write spaces and some other characters as percent codes; the result has the plain name.
    """
    name = folder.rstrip("/").split(":", 1)[-1] if folder.startswith("file:") else folder.rstrip("/")
    plain = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(plain, "(?s).*?" + _literal(name) + "/(.*)$", 1)


def _literal(text: str) -> str:
    specials = set("\\^$.|?*+()[]{}")
    return "".join("\\" + c if c in specials else c for c in text)


def read_delimited(spark: SparkSession, paths: Sequence[str] | str, sep: str = ",", header: bool = False,
                   schema: T.StructType | None = None, infer: bool = False, names: Sequence[str] | None = None,
                   options: dict | None = None) -> DataFrame:
    """Delimited text with a declared schema (preferred) or inferred types (an extra scan).

    ``names`` renames the columns by position, for headerless files read with inference.
    """
    reader = spark.read.options(sep=sep, header=str(header).lower(), **CSV_READ_OPTIONS, **(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    return df.toDF(*names) if names else df


def read_delimited_checked(spark: SparkSession, paths: Sequence[str] | str, schema: T.StructType,
                           corrupt_col: str = "corrupt_record", policy: str = "keep", sep: str = ",") -> DataFrame:
    """Delimited text with a bad-row policy: ``keep`` (raw line in ``corrupt_col``), ``drop`` or ``fail``.

    A line is malformed when its field count differs from the schema or a field fails its type; only
    the failing fields become NULL.  Every line is parsed in full, whichever columns are read later, so
    counts and single columns follow the policy too.  Blank lines give no row.
    """
    if policy not in BAD_ROW_POLICIES:
        raise ValueError(f"policy must be one of {BAD_ROW_POLICIES}")
    full = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + f", `{corrupt_col}` string"
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths)).where(F.trim("value") != "")
    parsed = lines.select(F.from_csv("value", full, {"sep": sep, "columnNameOfCorruptRecord": corrupt_col}).alias("row"))
    malformed = F.col("row")[corrupt_col].isNotNull()
    if policy == "drop":
        parsed = parsed.where(~malformed)
    elif policy == "fail":
        stop = F.raise_error(F.concat(F.lit("malformed line: "), F.col("row")[corrupt_col])).cast("boolean")
        parsed = parsed.where(F.when(malformed, stop).otherwise(F.lit(True)))
    return parsed.select("row.*")


def read_json(spark: SparkSession, paths: Sequence[str] | str, multiline: bool = True,
              schema: T.StructType | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """JSON documents (multi-line arrays or JSON lines); the schema is inferred unless given."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(paths if isinstance(paths, str) else list(paths))
    return df.select(*columns) if columns else df


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, files: int | None = None,
                    mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Delimited text; ``files`` fixes the number of data files, else there is one per partition of Spark's.

    With ``partition_by`` the rows are first rebalanced on those columns, so each folder gets
    few files instead of one per task; adaptive execution splits a folder's rows over several
    tasks when one value holds a large share of the table.
    """
    if files:
        out = in_partitions(df, files)
    elif partition_by:
        out = df.hint("rebalance", *partition_by)
    else:
        out = df
    writer = out.write.mode(mode).options(sep=sep, header=str(header).lower(), **CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def in_partitions(df: DataFrame, count: int) -> DataFrame:
    """``df`` in ``count`` partitions that all hold rows, if it has enough of them.

    Whole partitions are put together where that fills all of them: tasks then read the compressed source
    instead of shuffled rows, which are several times larger.  Else the rows are dealt out by a shuffle.
    """
    joined = df.coalesce(count)
    filled = joined.select(F.spark_partition_id().alias("id")).distinct().count()
    return joined if filled == count else df.repartition(count)


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    """Parquet, ORC or JSON lines (JSON omits NULL members and keeps nesting)."""
    df.write.mode(mode).format(fmt).save(path)


def apply_save_modes(df: DataFrame, path: str, fmt: str = "parquet") -> list[str]:
    """Write with error-if-exists, again (must fail), append, then ignore; return what each did."""
    outcome = []
    df.write.mode("errorifexists").format(fmt).save(path)
    outcome.append("errorifexists: written")
    try:
        df.write.mode("errorifexists").format(fmt).save(path)
        raise RuntimeError("a second error-if-exists write succeeded")
    except AnalysisException:
        outcome.append("errorifexists: refused")
    df.write.mode("append").format(fmt).save(path)
    outcome.append("append: added")
    df.write.mode("ignore").format(fmt).save(path)
    outcome.append("ignore: skipped")
    return outcome


def read_parquet(spark: SparkSession, paths: Sequence[str] | str, predicate=None) -> DataFrame:
    """Parquet files named by paths or globs; a predicate is pushed into the scan."""
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else list(paths)))
    return df.where(predicate) if predicate is not None else df


def with_source_file(df: DataFrame, name: str = "source_file", full_path: bool = False) -> DataFrame:
    """Tag each row of a file-based DataFrame with the file it came from."""
    return df.withColumn(name, F.col("_metadata.file_path" if full_path else "_metadata.file_name"))


def write_text_report(df: DataFrame, path: str, header: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """One text file: ``header``, then one ``sep``-joined line per row (NULL as an empty field).

    Lines keep the order of ``df``.  They are built in parallel and shuffled to the one task that writes.
    """
    lines = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
                      .alias("value"), F.monotonically_increasing_id().alias("line"))
    head = df.sparkSession.range(1).select(F.lit(header).alias("value"), F.lit(-1).cast("long").alias("line"))
    head.union(lines).repartition(1).sortWithinPartitions("line").select("value").write.mode(mode).text(path)
