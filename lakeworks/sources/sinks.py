"""Writing tables: overwrite, append, save by name and right-sized files."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.files import register_external
from lakeworks.sources.tables import folder_bytes, run_dir


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet", folders: Sequence[str] = ()) -> None:
    """Replace the whole table stored at ``path``, with a folder for each value of ``folders``."""
    writer = df.write.mode("overwrite").format(fmt)
    if folders:
        writer = writer.partitionBy(*folders).option("partitionOverwriteMode", "static")
    writer.save(path)


def write_append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to the table stored at ``path``."""
    df.write.mode("append").format(fmt).save(path)


def save_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Replace the catalog table ``name``; with ``path`` its files live there (external table)."""
    writer = df.write.mode("overwrite").format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def append_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Append to catalog table ``name`` matching columns by name; creates it if missing."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        target_cols = spark.table(name).columns
        df.select(*target_cols).write.mode("append").format(fmt).saveAsTable(name)
    else:
        writer = df.write.mode("append").format(fmt)
        if path is not None:
            writer = writer.option("path", path)
        writer.saveAsTable(name)


def create_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Save ``df`` as the new catalog table ``name``; fails, changing nothing, if it exists."""
    df.write.mode("errorifexists").format(fmt).saveAsTable(name)


def append_evolving(df: DataFrame, name: str) -> None:
    """Append to table ``name`` by column name; columns that it lacks are added to it first.

    Rows without a column of the table read null there.
    """
    spark = df.sparkSession
    known = {c.lower() for c in spark.table(name).columns}
    if new := [f for f in df.schema.fields if f.name.lower() not in known]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
    given = {c.lower() for c in df.columns}
    aligned = df.select(*(df[f.name] if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in spark.table(name).schema.fields))
    aligned.write.mode("append").format("parquet").saveAsTable(name)


def write_balanced(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write files of an even size instead of one file per task.

    A rebalance hint lets adaptive execution cut the data into partitions of
    the session's advisory size before the write, without a full repartition
    by key.
    """
    df.hint("rebalance").write.mode(mode).format(fmt).save(path)


FILE_BYTES = 128 * 1024 * 1024
TRIAL_ROWS = 200_000


def write_sized(df: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write Parquet files of about ``file_bytes`` each.

    What a row takes on storage is measured on a trial file of up to
    ``TRIAL_ROWS`` rows; with the number of rows, it gives the number of files.
    """
    trial = run_dir(df.sparkSession, "trial_files")
    df.limit(TRIAL_ROWS).coalesce(1).write.parquet(trial)
    tried, rows = df.sparkSession.read.parquet(trial).count(), df.count()
    n_files = math.ceil(rows / max(tried, 1) * folder_bytes(df.sparkSession, trial) / file_bytes)
    df.repartition(max(1, n_files)).write.mode("overwrite").parquet(path)


def publish(df: DataFrame, name: str, database: str = "lakeworks",
            write: Callable[[DataFrame, str], None] = write_balanced) -> DataFrame:
    """Replace the contents of ``database.name`` and read the table back.

    The rows go to a new folder, and the name then points there, so that a
    plan that still reads the earlier contents isn't disturbed.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/{name}"
    write(df, path)
    return spark.table(register_external(spark, name, path, database=database))
