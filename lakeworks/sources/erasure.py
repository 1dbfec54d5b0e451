"""Erasing rows from saved tables so that no file holds them any more."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.history_tables import only_written_folders_replaced


@dataclass(frozen=True)
class Erased:
    """Rows of a table before and after, and the rows that went."""

    before: int
    erased: int
    after: int


def save_in_folders(df: DataFrame, name: str, folders: Sequence[str]) -> DataFrame:
    """Save ``df`` as the new table ``name``, with a folder for each value of ``folders``; fails if it exists.

    A folder's rows are written by several tasks if they are many.
    """
    (df.hint("rebalance", *folders).write.mode("errorifexists").format("parquet").partitionBy(*folders)
     .saveAsTable(name))
    return df.sparkSession.table(name)


def erase_rows(spark: SparkSession, name: str, keys: DataFrame) -> Erased:
    """Erase every row of table ``name`` whose key is in ``keys``, which has one column of the table's.

    Only folders that hold such rows are written anew, and those that would be left
    empty are dropped. The other rows, and the table's properties, stay as they are.
    ``keys`` may be read from the table itself. Null keys erase nothing. The table must
    be partitioned and managed by the catalog, else ValueError. If a run fails, run
    it again: folders are replaced one by one, and none is ever half written.
    """
    (key,) = keys.columns
    folders = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if not folders or spark.catalog.getTable(name).tableType != "MANAGED":
        raise ValueError(f"{name} is not a partitioned table managed by the catalog")
    table, keys = spark.table(name), keys.distinct()
    # Rows are counted by folder and key before they meet the keys; one row per folder reaches the driver.
    found = (table.groupBy(*folders, key).agg(F.count(F.lit(1)).alias("rows"))
             .join(keys.withColumn("gone", F.lit(True)), key, "left").groupBy(*folders)
             .agg(F.sum("rows").alias("rows"), F.sum(F.when(F.col("gone"), F.col("rows")).otherwise(0)).alias("gone")).collect())
    touched = [row for row in found if row["gone"]]
    if touched:
        place = F.concat_ws("/", *(F.col(c).cast("string") for c in folders))
        kept = (table.where(place.isin(["/".join(str(row[c]) for c in folders) for row in touched]))
                .join(keys, key, "left_anti").select(table.columns))
        with only_written_folders_replaced(spark):
            kept.hint("rebalance", *folders).write.mode("overwrite").insertInto(name)
        for row in touched:
            if row["gone"] == row["rows"]:
                spark.sql(f"ALTER TABLE {name} DROP PARTITION ({_folder(row, folders)})")
    return Erased(sum(row["rows"] for row in found), sum(row["gone"] for row in touched), spark.table(name).count())


def _folder(row: Row, folders: Sequence[str]) -> str:
    def literal(value) -> str:
        return str(value) if isinstance(value, int) else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"{c} = {literal(row[c])}" for c in folders)
