"""Lasting numbers from one saved sequence.

Every run that meets new keys reserves the next block of numbers for them and
saves it as a folder of its own. A block counts once it is complete: a run that
failed half way leaves nothing behind that the next one would read, and writes
the same block anew. Keys that have a number keep it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.ids import consecutive_ids
from lakeworks.sources.tables import path_exists


def issued_numbers(spark: SparkSession, path: str) -> DataFrame | None:
    """All keys with their numbers, or None before the first run."""
    blocks = _blocks(spark, path)
    return spark.read.parquet(*blocks) if blocks else None


def _blocks(spark: SparkSession, path: str) -> list[str]:
    blocks = []
    while path_exists(spark, f"{path}/block-{len(blocks)}/_SUCCESS"):
        blocks.append(f"{path}/block-{len(blocks)}")
    return blocks


def issue_numbers(rows: DataFrame, path: str, key: str, order: list[Column], number: str, first: int = 1) -> DataFrame:
    """Number the rows whose ``key`` has no number yet, in ``order``; returns all numbered rows so far.

    ``rows`` has one row per key, which is never null. One run at a time may use the
    sequence saved at ``path``.
    """
    spark = rows.sparkSession
    known = issued_numbers(spark, path)
    if known is not None:
        rows = rows.join(known.select(key), key, "left_anti")
        first = known.agg(F.max(number)).first()[0] + 1
    if not rows.isEmpty():
        numbered = consecutive_ids(rows, [*order, F.col(key)], number, start=first)
        numbered.write.mode("overwrite").parquet(f"{path}/block-{len(_blocks(spark, path))}")
    issued = issued_numbers(spark, path)
    return rows.withColumn(number, F.lit(None).cast("long")) if issued is None else issued  # no rows at all so far
