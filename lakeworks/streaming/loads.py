"""Incremental folder loads with Structured Streaming.

New files are picked up by the file source and typed with built-in expressions.
They are written once, to a hidden folder for each load folder among them. These
are then appended to the table by name, one at a time and in the order of the load
folders' dates, however many files each has. A batch that is run again after a
failure replaces what it had written, and the query's checkpoint keeps finished
batches from coming back: a stopped and restarted query neither loses nor
repeats a load. Each call runs until the folders present have been processed
(``availableNow``), which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators import sales_rows as sr
from lakeworks.sources.files import all_string_schema
from lakeworks.sources.sinks import write_overwrite
from lakeworks.sources.tables import rename_folder


#: A task writes up to so many load folders side by side; if it meets more, it sorts the other rows by folder.
OPEN_FOLDERS = 16


def append_by_folder(stream: DataFrame, target: str, checkpoint: str, folder: Sequence[str]) -> DataFrame:
    """Append every new load folder of ``stream`` to the table at ``target``, in order; returns the table.

    ``folder`` names the columns that the load folders are called by.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        place = f"{target}/load_batch={batch_id}"
        # Readers skip folders that begin with a dot, so a load is seen only when its turn comes.
        named = batch.withColumn(".load", F.xxhash64(*folder, *(F.isnull(c) for c in folder)))
        # A task reads few folders, so its rows need not be sorted in memory. The batch has a session of its own.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FOLDERS)
        # The folders are noted while their rows are written; one entry per folder reaches the driver.
        arrived = Observation()
        in_order = F.sort_array(F.collect_set(F.struct(*folder, "`.load`")))
        write_overwrite(named.observe(arrived, in_order.alias("folders")), place, folders=[".load"])
        for order, row in enumerate(arrived.get["folders"]):
            rename_folder(stream.sparkSession, f"{place}/.load={row['.load']}", f"load_order={order}")

    (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())
    return stream.sparkSession.read.schema(stream.schema).option("recursiveFileLookup", True).parquet(target)


def daily_sales_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Daily CSV folders (``year=/month=/day=``) as a stream of silver-typed rows.

    The schema is given explicitly and all text, so folder values such as
    ``09`` keep their zeros and nothing is inferred.
    """
    schema = all_string_schema(sr.RAW_COLUMNS + sr.FOLDER_COLUMNS)
    reader = (spark.readStream.schema(schema).option("header", True).option("sep", ";")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    return sr.to_silver(reader.csv(landing), keep_folder=True)


def load_daily_sales(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Append every daily folder not yet loaded to the silver table at ``target``; returns the table."""
    return append_by_folder(daily_sales_stream(spark, landing), target, checkpoint, ["Year", "Month", "Day"])


def trip_stream(spark: SparkSession, landing: str, schema: T.StructType, year: int, months: Sequence[int]) -> DataFrame:
    """Monthly trip folders (``puYear=/puMonth=``) as a stream, keeping one year and some months.

    The filter uses only the folder columns.
    """
    trips = spark.readStream.schema(schema).parquet(landing)
    return trips.filter((F.col("puYear") == year) & F.col("puMonth").isin(list(months)))


def load_trips(spark: SparkSession, landing: str, target: str, checkpoint: str, schema: T.StructType,
               year: int, months: Sequence[int]) -> DataFrame:
    """Append every monthly trip folder not yet loaded to the raw trips table; returns the table."""
    return append_by_folder(trip_stream(spark, landing, schema, year, months), target, checkpoint, ["puYear", "puMonth"])
