"""Loading orders under the catalog's declared rules.

Headers are judged first. Those that keep every rule are written, and only then
are the lines judged, against the headers that were accepted: a rejected header
takes its lines with it. Rejected rows go to a quarantine table, whole and with
the reason, so that they can be mended and loaded again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import catalog as cat
from lakeworks.operators import integrity as ig
from lakeworks.plans import catalog
from lakeworks.sources import sinks
from lakeworks.sources.tables import read_table, run_dir


@dataclass(frozen=True)
class OrderLoad:
    """Accepted headers and lines as stored, and the quarantined rows of both."""

    headers: DataFrame
    lines: DataFrame
    quarantine: DataFrame


def _quarantined(judged: DataFrame, table: str, key: str) -> DataFrame:
    """Rejected rows of ``table``: key, reason and the row as JSON text."""
    whole: Column = F.to_json(F.struct(*[c for c in judged.columns if c != ig.REASON]), {"ignoreNullFields": "false"})
    return judged.where(F.col(ig.REASON).isNotNull()).select(
        F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"), ig.REASON, whole.alias("row_json"))


def load_orders(headers: DataFrame, lines: DataFrame, customers: DataFrame, addresses: DataFrame, products: DataFrame,
                path: str) -> OrderLoad:
    """Write the valid headers and lines, and quarantine the others, below ``path``.

    Repeated rows, which are equal in their key, are loaded once. Text that is
    longer than declared is cut, which is no reason to reject a row.
    """
    spark = headers.sparkSession
    order, line = "SalesOrderID", "SalesOrderDetailID"
    judged = ig.first_failure(
        headers.dropDuplicates([order]), ["Status"], catalog.order_header_rules(),
        [("CustomerID", customers, "CustomerID"), ("ShipToAddressID", addresses, "AddressID"),
         ("BillToAddressID", addresses, "AddressID")])
    valid = judged.where(F.col(ig.REASON).isNull())
    sinks.write_overwrite(cat.copy_mapped(valid, catalog.ORDER_HEADER_MAPPING), f"{path}/order_header")
    sinks.write_overwrite(_quarantined(judged, "order_header", order), f"{path}/quarantine")
    accepted = spark.read.parquet(f"{path}/order_header")

    judged = ig.first_failure(
        lines.dropDuplicates([line]), ["UnitPriceDiscount"], catalog.order_detail_rules(),
        [("ProductID", products, "ProductID"), (order, accepted, order)])
    valid = judged.where(F.col(ig.REASON).isNull()).drop(ig.REASON)
    sinks.write_overwrite(valid, f"{path}/order_detail")
    sinks.write_append(_quarantined(judged, "order_detail", line), f"{path}/quarantine")
    return OrderLoad(accepted, spark.read.parquet(f"{path}/order_detail"), spark.read.parquet(f"{path}/quarantine"))


LOAD_VALID_ORDERS_SQL = """
WITH h AS (SELECT DISTINCT ON (SalesOrderID) * FROM order_header),
l AS (SELECT DISTINCT ON (SalesOrderDetailID) * FROM order_detail),
hr AS (SELECT SalesOrderID,
         CASE WHEN Status IS NULL THEN 'null'
              WHEN NOT (DueDate >= OrderDate) OR NOT (ShipDate >= OrderDate) OR NOT (Status BETWEEN 0 AND 8)
                   OR NOT (SubTotal >= 0) OR NOT (TaxAmt >= 0) OR NOT (Freight >= 0) THEN 'rule'
              WHEN CustomerID NOT IN (SELECT CustomerID FROM customers)
                   OR ShipToAddressID NOT IN (SELECT AddressID FROM address)
                   OR BillToAddressID NOT IN (SELECT AddressID FROM address) THEN 'reference' END AS reason FROM h),
lr AS (SELECT SalesOrderDetailID,
         CASE WHEN UnitPriceDiscount IS NULL THEN 'null'
              WHEN NOT (OrderQty > 0) OR NOT (UnitPrice >= 0) OR NOT (UnitPriceDiscount >= 0) THEN 'rule'
              WHEN ProductID NOT IN (SELECT ProductID FROM catalog_product)
                   OR SalesOrderID NOT IN (SELECT SalesOrderID FROM hr WHERE reason IS NULL) THEN 'reference'
         END AS reason FROM l)
SELECT 'order_header' AS table_name, SalesOrderID AS row_key, reason IS NULL AS accepted, reason FROM hr
UNION ALL
SELECT 'order_detail', SalesOrderDetailID, reason IS NULL, reason FROM lr"""


def load_valid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the valid orders and quarantine the others; one row per header and line with its verdict."""
    load = load_orders(*(read_table(spark, base_dir, name) for name in
                         ("order_header", "order_detail", "customers", "address", "catalog_product")),
                       run_dir(spark, "load_valid_orders"))
    accepted = [rows.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                            F.lit(True).alias("accepted"), F.lit(None).cast("string").alias(ig.REASON))
                for rows, table, key in ((load.headers, "order_header", "SalesOrderID"),
                                         (load.lines, "order_detail", "SalesOrderDetailID"))]
    rejected = load.quarantine.select("table_name", "row_key", F.lit(False).alias("accepted"), ig.REASON)
    return accepted[0].unionByName(accepted[1]).unionByName(rejected)
