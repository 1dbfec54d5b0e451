"""Relational database tables over JDBC: read into the cluster, append catalog loads.

Reads split on a numeric key into parallel range queries, so a large table
is not pulled through one connection; filters on the returned DataFrame are
pushed into the database's WHERE clause by Spark. Appends go parents first,
so a child row never reaches the database before the row it refers to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Catalog tables in load order: every table after the tables it refers to.
CATALOG_LOAD_ORDER = ["product_category", "product_model", "product_description", "model_description",
                      "catalog_product", "order_header", "order_detail"]


def scan_database(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                  partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                  num_partitions: int = 8) -> DataFrame:
    """Read a live table. With ``partition_column`` and bounds the read runs as parallel range queries."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def copy_to_database(sources: Mapping[str, DataFrame], url: str, order: Sequence[str] = CATALOG_LOAD_ORDER,
                     properties: Mapping[str, str] | None = None, table_names: Mapping[str, str] | None = None,
                     batch_size: int = 10000) -> list[str]:
    """Append each source to its database table, parents before children; returns the tables written.

    Columns are matched by name. A failed append leaves the earlier tables
    loaded; rerunning appends again, so the caller checks unique keys
    before a second load.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    written = []
    for name in order:
        if name not in sources:
            continue
        target = (table_names or {}).get(name, name)
        sources[name].write.mode("append").jdbc(url, target, properties=props)
        written.append(target)
    return written
