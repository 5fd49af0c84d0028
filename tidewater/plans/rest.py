"""Enrich rows from a REST service: build a URL per row, fetch on the executors, parse the JSON.

Fetching runs in ``mapInPandas`` tasks, one HTTP session per partition, with a delay between
requests and connect/read timeouts.  Each row gets ``status, body, error`` instead of failing
the job on one bad request.  Responses are written once before parsing, because every action
on a lazy plan would otherwise call the service again.  A service key is added inside the
fetcher from the environment, so no column or log line ever holds it.
"""

from __future__ import annotations

import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.nested import decode_json_inferred

Fetcher = Callable[[str, float], tuple[int | None, str | None, str | None]]


def http_get(url: str, timeout: float, key_env: str | None = "WEATHER_API_KEY") -> tuple[int | None, str | None, str | None]:
    """GET ``url`` (adding ``appid`` from the environment when set); returns (status, body, error)."""
    key = os.environ.get(key_env) if key_env else None
    if key:
        url += ("&" if "?" in url else "?") + urllib.parse.urlencode({"appid": key})
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code}"
    except Exception as exc:
        return None, None, type(exc).__name__


def fetch_urls(df: DataFrame, url_col: str, fetcher: Fetcher = http_get, delay_seconds: float = 1.0,
               timeout_seconds: float = 5.0, partitions: int | None = None) -> DataFrame:
    """Add ``status, body, error`` by fetching each row's URL on the executors."""
    out_schema = T.StructType([*df.schema.fields, T.StructField("status", T.IntegerType()),
                               T.StructField("body", T.StringType()), T.StructField("error", T.StringType())])

    def fetch(batches):
        for pdf in batches:
            results = []
            for url in pdf[url_col]:
                results.append(fetcher(url, timeout_seconds) if url is not None else (None, None, "no url"))
                if delay_seconds:
                    time.sleep(delay_seconds)
            pdf = pdf.copy()
            pdf["status"] = [r[0] for r in results]
            pdf["body"] = [r[1] for r in results]
            pdf["error"] = [r[2] for r in results]
            pdf["status"] = pdf["status"].astype("Int32")
            yield pdf

    source = df.repartition(partitions) if partitions else df
    return source.mapInPandas(fetch, out_schema)


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Struct fields become top-level columns named by their path (``main.temp`` -> ``main_temp``)."""
    cols = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, path + [f.name])
        else:
            cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path)))

    for f in df.schema.fields:
        walk(f.dataType, [f.name])
    return df.select(*cols)


def enrich_from_rest(spark: SparkSession, requests: DataFrame, url_col: str, work_dir: str,
                     fetcher: Fetcher = http_get, delay_seconds: float = 1.0, timeout_seconds: float = 5.0,
                     partitions: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fetch every URL once, keep the replies on storage, and return them parsed and flattened.

    A request without a reply keeps its row: ``status`` and ``error`` say why, the reply's members are NULL.
    """
    fetched = fetch_urls(requests, url_col, fetcher, delay_seconds, timeout_seconds, partitions)
    fetched.write.mode("errorifexists").parquet(f"{work_dir}/replies")
    replies = spark.read.parquet(f"{work_dir}/replies")
    parsed = decode_json_inferred(replies, "body", f"{work_dir}/staged_json", keep=(*keep, url_col, "status", "error"))
    return flatten(parsed)
