"""Helpers shared by the text operators: input columns and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.tables import run_dir


def saved(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Ends the lineage: what is read later survives lost executors and is not
    computed twice.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
