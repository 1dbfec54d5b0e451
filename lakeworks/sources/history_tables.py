"""Saved tables that keep their history.

A row belongs to the version that added it and to the one that removed it, and
both are folders of the table. So reading a version opens only folders that it
can see, and deleting or changing rows rewrites only the loads that hold them.
The newest version and the lowest one that may still be read are properties of
the table: whoever reads it by name obeys them.

Plain Parquet files have no transactions. While a change is being written, let
no one else change or read the table; if it fails, run it again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import history as hs

#: Stands for "not removed" in the table's folders.
OPEN = 2 ** 31 - 1
LATEST, KEEP_FROM = "history.latest", "history.keep_from"


class HistoryTable:
    """A saved table with versions 0, 1, 2, ..., by name."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    @classmethod
    def create(cls, history: DataFrame, name: str) -> HistoryTable:
        """Save rows tagged with their versions as a new table; fails, changing nothing, if it exists."""
        table = cls(history.sparkSession, name)
        (_stored(history).hint("rebalance", hs.TO, hs.FROM).write.mode("errorifexists").format("parquet")
         .partitionBy(hs.TO, hs.FROM).saveAsTable(name))
        table._set(LATEST, hs.latest_version(table.rows()))
        table._set(KEEP_FROM, 0)
        return table

    def _set(self, key: str, value: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{key}' = '{value}')")

    def _get(self, key: str) -> int:
        return int(self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{key}')").first()["value"])

    @property
    def latest(self) -> int:
        """The newest version."""
        return self._get(LATEST)

    @property
    def keep_from(self) -> int:
        """The lowest version that may still be read."""
        return self._get(KEEP_FROM)

    def rows(self) -> DataFrame:
        """All stored rows with the version that added each and the one that removed it, null if none did."""
        rows = self.spark.table(self.name)
        return rows.select(*(c for c in rows.columns if c not in (hs.FROM, hs.TO)), hs.FROM,
                           F.nullif(hs.TO, F.lit(OPEN)).alias(hs.TO))

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it was at ``version``, by default now. A purged or unknown version is an error."""
        latest = self.latest
        version = latest if version is None else version
        hs.check_readable(version, self.keep_from, latest)
        rows = self.spark.table(self.name)
        return rows.where((F.col(hs.FROM) <= version) & (F.col(hs.TO) > version)).drop(hs.FROM, hs.TO)

    def _live_loads(self, where: Column) -> dict[int, bool]:
        """Loads with live rows for which ``where`` is true, and whether other live rows stay in each."""
        hit = F.coalesce(where, F.lit(False))
        counts = (self.spark.table(self.name).where(F.col(hs.TO) == OPEN).groupBy(hs.FROM)
                  .agg(F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("all")).where("hits > 0"))
        return {r[hs.FROM]: r["all"] > r["hits"] for r in counts.collect()}  # one row per load

    def _change(self, where: Column, assignments: Mapping[str, Column] | None) -> int:
        version, loads = self.latest + 1, self._live_loads(where)
        touched = self.rows().where(F.col(hs.TO).isNull() & F.col(hs.FROM).isin(list(loads)))
        changed = (hs.delete_where(touched, where, version) if assignments is None
                   else hs.update_set(touched, assignments, version, where))
        if loads:
            columns = self.spark.table(self.name).columns
            with only_written_folders_replaced(self.spark):
                _stored(changed).select(columns).hint("rebalance", hs.TO, hs.FROM).write.mode("overwrite").insertInto(self.name)
            for load in (load for load, others_stay in loads.items() if not others_stay):
                self._drop(OPEN, load)
        self._set(LATEST, version)
        return version

    def _drop(self, to: int, load: int) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} DROP PARTITION ({hs.TO} = {to}, {hs.FROM} = {load})")

    def delete_where(self, where: Column) -> int:
        """Remove the live rows for which ``where`` is true; returns the new version."""
        return self._change(where, None)

    def update_set(self, assignments: Mapping[str, Column], where: Column | None = None) -> int:
        """Change columns of live rows, by default of all; returns the new version."""
        return self._change(F.lit(True) if where is None else where, assignments)

    def purge(self, keep_from: int) -> None:
        """Remove rows that no version from ``keep_from`` on can see; earlier versions can't be read any more."""
        if keep_from > self.latest:
            raise hs.VersionError(f"version {keep_from} does not exist; the latest version is {self.latest}")
        self._set(KEEP_FROM, max(keep_from, self.keep_from))
        gone = self.spark.table(self.name).where(F.col(hs.TO) <= keep_from).select(hs.TO, hs.FROM).distinct()
        for to, load in gone.collect():  # one row per folder
            self._drop(to, load)


@contextmanager
def only_written_folders_replaced(spark: SparkSession) -> Iterator[None]:
    """Within this block, overwriting a partitioned table leaves folders alone that get no rows."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    earlier = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, earlier)


def _stored(history: DataFrame) -> DataFrame:
    return history.withColumn(hs.TO, F.coalesce(hs.TO, F.lit(OPEN)).cast("int"))
