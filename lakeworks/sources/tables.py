"""Locating and reading the Parquet tables a job works on, and its work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: the file or folder ``<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, source: str, view: str | None = None) -> DataFrame:
    """A saved table by name or, if ``source`` has a slash, the Parquet table at that path.

    With ``view``, this session's SQL can query it under that name.
    """
    table = spark.read.parquet(source) if "/" in source else spark.table(source)
    if view:
        table.createOrReplaceTempView(view)
    return table


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, the same in every application.

    Checkpoints and every table, model and log that a job saves go below it,
    so that lost executors never take written data with them and a later
    application finds what an earlier one saved. Where a local session names
    no such folder (as in tests), a fresh one is made and set; on a cluster
    the setting is required, since a machine-local folder would not survive
    the loss of that machine.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    # Spark's own checkpoint folder is a new random one below the folder that was set.
    current = context.getCheckpointDir()
    root = configured or (os.path.dirname(current.rstrip("/")) if current else None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="lakeworks-")
    if not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def rename_folder(spark: SparkSession, path: str, name: str) -> None:
    """Give the folder at ``path`` another name in the same place, on whatever storage the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    renamed = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place.getParent(), name)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(place, renamed):
        raise OSError(f"{path} can't be renamed to {name}")


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(place).getLength()


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create database ``name`` if missing, with a folder of its own below the shared folder; returns the name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{run_dir(spark, 'databases')}'")
    return name


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder.

    Each run writes to its own folder, so reruns and concurrent runs never
    overwrite a path that another plan still reads.
    """
    return f"{shared_dir(spark)}/lakeworks/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder of something kept between runs, one for each folder of source tables."""
    return f"{shared_dir(spark)}/lakeworks/{name}/{hashlib.sha256(base_dir.encode()).hexdigest()[:12]}"
