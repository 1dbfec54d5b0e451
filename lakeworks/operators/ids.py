"""Consecutive numbering of rows at scale.

A global ``row_number()`` window moves every row into one task, and
``monotonically_increasing_id`` leaves gaps. Here rows are range-partitioned
on the ordering, numbered inside each partition, and shifted by the row
counts of the partitions before them. Only one count per partition is
gathered, so the extra data is bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def consecutive_ids(df: DataFrame, order: Sequence[Column], id_col: str,
                    start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` in ``order``.

    ``order`` must be a total order (add tie-breaking columns) for the
    numbering to be repeatable. The numbered rows are checkpointed to the
    shared checkpoint folder so that the two passes see the same rows.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [c for c in order]
    placed = (df.repartitionByRange(n, *sort_keys)
                .sortWithinPartitions(*sort_keys)
                .withColumn("_lw_mid", F.monotonically_increasing_id()))
    placed = placed.checkpoint(eager=True)
    located = (placed
               .withColumn("_lw_part", F.shiftright(F.col("_lw_mid"), _LOCAL_BITS))
               .withColumn("_lw_local", F.col("_lw_mid") - F.shiftleft(F.col("_lw_part"), _LOCAL_BITS)))
    counts = located.groupBy("_lw_part").agg(F.count(F.lit(1)).alias("_lw_n"))
    offsets = counts.withColumn(
        "_lw_offset",
        F.coalesce(F.sum("_lw_n").over(Window.orderBy("_lw_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: a bounded broadcast.
    numbered = located.join(F.broadcast(offsets.select("_lw_part", "_lw_offset")), "_lw_part")
    return (numbered
            .withColumn(id_col, (F.col("_lw_offset") + F.col("_lw_local") + F.lit(start)).cast("long"))
            .drop("_lw_mid", "_lw_part", "_lw_local", "_lw_offset"))
