"""Session settings and shared scratch locations.

Jobs never invent machine-local folders.  Anything a job has to materialise (files it writes
and reads back, stream checkpoints) goes below the folder the cluster names in
``spark.checkpoint.dir``, which must be on shared storage.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """All tables carry UTC instants; make text conversions of timestamps use UTC too."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (conf or SparkContext setting).

    When the cluster names none, a folder below the session's warehouse directory is used (the
    catalog's storage, which every executor reaches) and registered as the checkpoint folder.  On a
    cluster that folder must not be local, as machines do not see each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not re.match(r"local(\[|$)", spark.sparkContext.master) and hadoop_path(spark, warehouse)[1].getScheme() == "file":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = f"{warehouse.rstrip('/')}/_tidewater_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, for listing, marking and moving files of any supported store."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later steps then start from files that outlive any executor instead of repeating the work.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Session for command-line runs: UTC, adaptive execution, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
