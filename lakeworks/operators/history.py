"""Table history as row version intervals.

A history table holds the user's columns plus ``_from_version`` (the version
that added the row) and ``_to_version`` (the version that removed it, null
while the row is live). Every change is a set-based transformation of that
table: appends add rows, deletes and updates close live rows, and reading
an old version filters on the interval. No row is rewritten in place, so
older versions stay readable until their rows are purged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FROM, TO = "_from_version", "_to_version"


class VersionError(ValueError):
    """A version that cannot be read: purged, or not written yet."""


def append_loads(batch: DataFrame, load_keys: Sequence[str], first_version: int = 0) -> DataFrame:
    """Tag each distinct load (``load_keys``, in ascending order) as its own version.

    Loads are numbered over the distinct key values only, a table bounded by
    the number of loads, and the numbers are joined back to the rows.
    """
    loads = batch.select(*load_keys).distinct()
    numbered = loads.withColumn(
        FROM, (F.row_number().over(Window.orderBy(*load_keys)) - 1 + first_version).cast("int"))
    # One row per load, however many rows the loads have.
    return (batch.join(F.broadcast(numbered), list(load_keys), "left")
            .withColumn(TO, F.lit(None).cast("int"))
            .select(*batch.columns, FROM, TO))


def delete_where(hist: DataFrame, predicate: Column, version: int) -> DataFrame:
    """Close the live rows where ``predicate`` is true as of ``version``; null keeps a row."""
    hit = F.col(TO).isNull() & F.coalesce(predicate, F.lit(False))
    return hist.withColumn(TO, F.when(hit, F.lit(version)).otherwise(F.col(TO)).cast("int"))


def update_set(hist: DataFrame, assignments: Mapping[str, Column], version: int,
               where: Column | None = None) -> DataFrame:
    """Rewrite columns of live rows as ``version``: close them and add rewritten copies."""
    live = F.col(TO).isNull()
    target = live if where is None else live & F.coalesce(where, F.lit(False))
    closed = hist.withColumn(TO, F.when(target, F.lit(version)).otherwise(F.col(TO)).cast("int"))
    copies = hist.filter(target)
    for name, expr in assignments.items():
        copies = copies.withColumn(name, expr)
    copies = copies.withColumn(FROM, F.lit(version).cast("int")).withColumn(TO, F.lit(None).cast("int"))
    return closed.unionByName(copies.select(*closed.columns))


def visible_at(version: int | Column) -> Column:
    """Rows visible at ``version``: added at or before it and not removed by then."""
    v = version if isinstance(version, Column) else F.lit(version)
    return (F.col(FROM) <= v) & (F.col(TO).isNull() | (F.col(TO) > v))


def read_as_of(hist: DataFrame, version: int, floor: int, latest: int) -> DataFrame:
    """The table at ``version`` without the version columns.

    ``floor`` is the lowest version still readable after purges and
    ``latest`` the newest version; asking outside them is an error, never
    an empty result.
    """
    check_readable(version, floor, latest)
    return hist.filter(visible_at(version)).drop(FROM, TO)


def check_readable(version: int, floor: int, latest: int) -> None:
    """Raise VersionError for a version that was purged or not written yet."""
    if version < floor:
        raise VersionError(f"version {version} was purged; the oldest readable version is {floor}")
    if version > latest:
        raise VersionError(f"version {version} does not exist; the latest version is {latest}")


def purge(hist: DataFrame, keep_from: int) -> DataFrame:
    """Drop rows that no version at or after ``keep_from`` can see."""
    return hist.filter(F.col(TO).isNull() | (F.col(TO) > keep_from))


def latest_version(hist: DataFrame) -> int:
    """Newest version mentioned in the history (one value to the driver)."""
    return hist.agg(F.greatest(F.max(FROM), F.coalesce(F.max(TO), F.lit(-1)))).first()[0]


def change_history(hist: DataFrame, latest: int | None = None) -> DataFrame:
    """One row per version 0..latest: operation, rows added and rows removed.

    Version 0 is CREATE; a version that only adds is WRITE, only removes is
    DELETE, does both is UPDATE, and changes nothing is WRITE.
    """
    spark = hist.sparkSession
    events = hist.select(F.explode(F.array(
        F.struct(F.col(FROM).alias("version"), F.lit(1).alias("a"), F.lit(0).alias("r")),
        F.struct(F.col(TO).alias("version"), F.lit(0).alias("a"), F.lit(1).alias("r")))).alias("e")
    ).select("e.*").filter(F.col("version").isNotNull())
    counts = events.groupBy("version").agg(F.sum("a").cast("long").alias("rows_added"),
                                           F.sum("r").cast("long").alias("rows_removed"))
    if latest is None:
        span = counts.agg(F.max("version").alias("hi"))
    else:
        span = spark.range(1).select(F.lit(latest).alias("hi"))
    versions = span.select(F.explode(F.sequence(F.lit(0), F.col("hi").cast("int"))).alias("version"))
    full = versions.join(counts, "version", "left").fillna(0, ["rows_added", "rows_removed"])
    op = (F.when(F.col("version") == 0, "CREATE")
          .when((F.col("rows_added") > 0) & (F.col("rows_removed") > 0), "UPDATE")
          .when(F.col("rows_removed") > 0, "DELETE").otherwise("WRITE"))
    return full.select(F.col("version").cast("int"), op.alias("operation"), "rows_added", "rows_removed")


def describe_columns(df: DataFrame) -> DataFrame:
    """Columns of a table in order: position from 1, name and SQL type text."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")
