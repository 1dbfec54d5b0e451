"""File sources: header CSV, daily load folders, nested Parquet folders, partitions, links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.sources.tables import ensure_database


def all_string_schema(columns: Sequence[str]) -> T.StructType:
    """A schema of nullable string columns, so that nothing is inferred."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None, sep: str = ";") -> DataFrame:
    """Header CSV without type inference: every column is text.

    With ``columns`` the schema is given explicitly (all strings); folder
    columns such as ``year=2020/month=09`` listed there stay text, so
    ``09`` keeps its leading zero.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if columns is not None:
        reader = reader.schema(all_string_schema(columns))
    return reader.csv(path)


def scan_recursive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every file below ``path``, nested folders included, without folder-derived columns."""
    return spark.read.format(fmt).option("recursiveFileLookup", True).load(path)


def scan_partitions(spark: SparkSession, path: str, year: int, months: Sequence[int],
                    year_col: str = "puYear", month_col: str = "puMonth") -> DataFrame:
    """Rows filed under one year and a list of months.

    The filter names only the filing columns, so on a partitioned layout it
    prunes folders and on plain files it reaches the Parquet reader as a
    pushed filter.
    """
    df = spark.read.parquet(path)
    return df.filter((F.col(year_col) == year) & F.col(month_col).isin(list(months)))


def register_external(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                      database: str | None = None) -> str:
    """Make the data at ``location`` queryable as ``name`` without copying it.

    Returns the qualified table name. An earlier definition under the same
    name is replaced; the data itself is never touched.
    """
    qualified = name
    if database:
        ensure_database(spark, database)
        qualified = f"`{database}`.`{name}`"
    else:
        qualified = f"`{name}`"
    full = f"{database}.{name}" if database else name
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} is a managed table; refusing to replace it with a link")
        # Dropping an external table removes only its definition.
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING {fmt} LOCATION '{location}'")
    if any(column.isPartition for column in spark.catalog.listColumns(full)):
        spark.catalog.recoverPartitions(full)  # else no folder belongs to the table yet
    return qualified
