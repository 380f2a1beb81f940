"""Session helpers: building a session and locating shared scratch storage.

Intermediate tables, fitted dictionaries, models and stream checkpoints are
written below the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be on shared storage (HDFS, S3, ...) so that any executor, and a
restarted job, can read what another wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "cardwatch",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads the folder the cluster configured; raises when none is set, because
    a machine-local default would break as soon as an executor is lost.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example hdfs:///tmp/checkpoints) before running cardwatch jobs")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the checkpoint root for one job's written tables."""
    return "/".join([checkpoint_root(spark), "cardwatch", *parts, uuid.uuid4().hex])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A folder that later sessions find again, for models and streams that outlive a session.

    Spark gives each session a folder of its own for checkpoints; this one lies beside it, in the
    folder that ``spark.checkpoint.dir`` names.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark).rsplit("/", 1)[0]
    return "/".join([root.rstrip("/"), "cardwatch", *parts])


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written whole: Spark marks it so at the very end."""
    system, marker = _file_system(spark, f"{path}/_SUCCESS")
    return system.exists(marker)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files, as Spark writes it, and not as one file."""
    system, found = _file_system(spark, path)
    return system.exists(found) and system.getFileStatus(found).isDirectory()


def files_version(spark: SparkSession, *paths: str) -> str:
    """A name for the present state of files or folders: it changes with any file's path, size or time."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    row = files.select("path", "length", "modificationTime").agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"
