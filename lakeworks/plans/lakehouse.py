"""Loading jobs: raw trips by filing month, links to outside folders, manifest and star loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import sales_rows as sr
from lakeworks.sources import files, sinks
from lakeworks.sources.tables import ensure_database, read_table, run_dir, scan_table, table_path

TAXI_YEAR = 2016
TAXI_MONTHS = (1, 2, 3, 4)
STAR_TABLES = ("fact_receiptline", "dim_customer", "dim_product")
LINKED_TABLES = ("taxi_trips", "fact_receiptline", "dim_customer", "dim_product")


def _row_counts(spark: SparkSession, names: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (label, table): the label and the table's row count, counted on the cluster."""
    out = None
    for label, qualified in names:
        counted = spark.table(qualified).agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(label).alias("table_name"), "n_rows")
        out = counted if out is None else out.unionByName(counted)
    return out


INGEST_TAXI_TRIPS_SQL = "SELECT * FROM taxi_trips WHERE puYear = 2016 AND puMonth IN (1, 2, 3, 4)"


def ingest_taxi_trips(spark: SparkSession, base_dir: str, year: int = TAXI_YEAR,
                      months: Sequence[int] = TAXI_MONTHS) -> DataFrame:
    """Raw trips filed under one year and a list of months, saved as the raw trips table.

    Files are written at an even size; the saved table is returned.
    """
    trips = files.scan_partitions(spark, table_path(base_dir, "taxi_trips"), year, months)
    return sinks.publish(trips, "nyctaxi_raw", write=sinks.write_sized)


REGISTER_EXTERNAL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows FROM {t}" for t in LINKED_TABLES)


def register_external_tables(spark: SparkSession, base_dir: str, database: str = "linked",
                             names: Sequence[str] = LINKED_TABLES) -> DataFrame:
    """Register each table folder under its own name, in place, and count its rows through the name."""
    registered = [(n, files.register_external(spark, n, table_path(base_dir, n), database=database))
                  for n in names]
    return _row_counts(spark, registered)


def load_manifest(spark: SparkSession, base_dir: str, manifest_path: str, target_dir: str,
                  database: str = "manifest") -> DataFrame:
    """Replace each table named in a headerless one-column CSV from ``<name>.parquet`` under ``base_dir``.

    Only the names in the manifest reach the driver. Returns each table's
    row count after the load.
    """
    names = [r[0].strip() for r in spark.read.csv(manifest_path, header=False).collect() if r[0]]
    ensure_database(spark, database)
    saved = []
    for name in names:
        qualified = f"`{database}`.`{name}`"
        sinks.save_table(read_table(spark, base_dir, name), qualified, path=f"{target_dir}/{name}")
        saved.append((name, qualified))
    return _row_counts(spark, saved)


LOAD_MANIFEST_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows FROM {t}" for t in STAR_TABLES)


def copy_append(spark: SparkSession, pairs: Sequence[tuple[str, str]], database: str) -> list[tuple[str, str]]:
    """Append each source folder to the table of the paired name, matching columns by name.

    Sources are read recursively, without folder-derived columns. A rerun
    appends again, so the tables double.
    """
    ensure_database(spark, database)
    done = []
    for source, name in pairs:
        qualified = f"`{database}`.`{name}`"
        sinks.append_table(files.scan_recursive(spark, source), qualified)
        done.append((name, qualified))
    return done


LOAD_SALES_STAR_SQL = LOAD_MANIFEST_TABLES_SQL


def load_sales_star(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Append the star's sources to empty tables of the same names; returns their row counts."""
    target = run_dir(spark, "load_sales_star")
    database = database or f"star_{target.rsplit('/', 1)[-1][:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{target}'")
    loaded = copy_append(spark, [(table_path(base_dir, t), t) for t in STAR_TABLES], database)
    return _row_counts(spark, loaded)


def transform_sales_csv(spark: SparkSession, csv_root: str, table: str, path: str, view: str | None = None) -> DataFrame:
    """Read daily CSV folders (header, ';', all text) and save them typed as the silver ``table``.

    With ``view``, this session's SQL can query the saved table under that name too.
    """
    raw = files.scan_csv(spark, csv_root, sr.RAW_COLUMNS + sr.FOLDER_COLUMNS)
    sinks.save_table(sr.to_silver(raw), table, path=path)
    return scan_table(spark, table, view)
