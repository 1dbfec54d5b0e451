"""Loading the sales star from raw daily sales rows.

The star has a customer and a product dimension with all their versions, a
calendar, and one fact per receipt line that points at the versions valid when
the order was placed. It is built whole from the rows of many days, or extended
by the rows of later days. Loading the same rows again changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.columns import decimal_comma, lenient_date, lenient_int
from lakeworks.operators import scd2
from lakeworks.operators.dimensions import date_dimension_from_facts
from lakeworks.plans import daily_sales as ds
from lakeworks.sources import sinks
from lakeworks.sources.tables import ensure_database

DATE_KEYS = ["OrderDateKey", "ShipDateKey"]


@dataclass(frozen=True)
class SalesStar:
    """The four tables of the star."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_receiptline: DataFrame


def _date_key(column: str) -> Column:
    return F.date_format(lenient_date(column), "yyyyMMdd").cast("long")


def receipt_lines(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One fact per distinct row id of the raw rows, with the keys of the customer and product versions.

    Rows with the same row id are copies of one line.
    """
    lines = raw.dropDuplicates(["row_id"]).select(
        F.col("row_id").try_cast("long").alias("ReceiptLineId"), F.col("order_id").alias("OrderNumber"),
        _date_key("order_date").alias("OrderDateKey"), _date_key("ship_date").alias("ShipDateKey"),
        "customer_id", "product_id", lenient_date("order_date").alias("_ordered"),
        decimal_comma("sales", 8, 2).cast("double").alias("SalesAmountUSD"),
        decimal_comma("discount", 8, 2).cast("double").alias("DiscountAmountUSD"),
        decimal_comma("profit", 8, 2).cast("double").alias("ProfitAmountUSD"),
        lenient_int("quantity").cast("double").alias("Quantity"))
    lines = scd2.keys_as_of(lines, customers, "customer_id", "_ordered", "CustomerID", "CustomerKey")
    lines = scd2.keys_as_of(lines, products, "product_id", "_ordered", "ProductId", "ProductKey")
    return lines.select("ReceiptLineId", "OrderNumber", *DATE_KEYS, "CustomerKey", "ProductKey", "SalesAmountUSD",
                        "DiscountAmountUSD", "ProfitAmountUSD", "Quantity")


def build_star(spark: SparkSession, raw: DataFrame, database: str) -> SalesStar:
    """Build the star from raw rows and save it as tables of ``database``, replacing earlier ones."""
    ensure_database(spark, database)
    customers = sinks.publish(ds.customer_dimension(raw), "dim_customer", database)
    products = sinks.publish(ds.product_dimension(raw), "dim_product", database)
    facts = sinks.publish(receipt_lines(raw, customers, products), "fact_receiptline", database)
    calendar = sinks.publish(date_dimension_from_facts(facts, DATE_KEYS), "dim_date", database)
    return SalesStar(customers, products, calendar, facts)


def extend_star(spark: SparkSession, star: SalesStar, raw: DataFrame, database: str) -> SalesStar:
    """Add the raw rows of later days to the star and save it as tables of ``database``.

    Known versions keep their keys; changed customers and products get new ones.
    Lines that the star has already stay as they are, so loading a day again
    changes nothing.
    """
    ensure_database(spark, database)
    customers = sinks.publish(scd2.merge(star.dim_customer, ds.customer_observations(raw), "CustomerID",
                                         list(ds.CUSTOMER_ATTRIBUTES.values()), "CustomerKey"), "dim_customer", database)
    products = sinks.publish(scd2.merge(star.dim_product, ds.product_observations(raw), "ProductId",
                                        list(ds.PRODUCT_ATTRIBUTES.values()), "ProductKey"), "dim_product", database)
    known = star.fact_receiptline.select("ReceiptLineId")
    new = receipt_lines(raw, customers, products).join(known, "ReceiptLineId", "left_anti")
    facts = sinks.publish(star.fact_receiptline.unionByName(new), "fact_receiptline", database)
    calendar = sinks.publish(date_dimension_from_facts(facts, DATE_KEYS), "dim_date", database)
    return SalesStar(customers, products, calendar, facts)


BUILD_SALES_STAR_SQL = f"""
WITH customers AS ({ds.BUILD_CUSTOMER_SCD2_SQL}),
products AS ({ds.BUILD_PRODUCT_SCD2_SQL}),
typed AS (SELECT DISTINCT ON (RowID) * FROM (
  SELECT *, CASE WHEN regexp_full_match(ship_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN TRY_CAST(ship_date AS DATE) END AS ShipDate
  FROM ({ds.SILVER_ROWS_SQL.replace('FROM daily_sales_rows', ', ship_date FROM daily_sales_rows')})))
SELECT CAST(t.RowID AS BIGINT) AS ReceiptLineId, t.OrderID AS OrderNumber,
       CAST(strftime(t.OrderDate, '%Y%m%d') AS BIGINT) AS OrderDateKey,
       CAST(strftime(t.ShipDate, '%Y%m%d') AS BIGINT) AS ShipDateKey,
       COALESCE((SELECT MAX(CustomerKey) FROM customers c WHERE c.CustomerID = t.CustomerID AND c.ValidFrom <= t.OrderDate),
                (SELECT MIN(CustomerKey) FROM customers c WHERE c.CustomerID = t.CustomerID)) AS CustomerKey,
       COALESCE((SELECT MAX(ProductKey) FROM products p WHERE p.ProductId = t.ProductID AND p.ValidFrom <= t.OrderDate),
                (SELECT MIN(ProductKey) FROM products p WHERE p.ProductId = t.ProductID)) AS ProductKey,
       CAST(t.SalesAmountUSD AS DOUBLE) AS SalesAmountUSD, CAST(t.DiscountAmountUSD AS DOUBLE) AS DiscountAmountUSD,
       CAST(t.ProfitAmount AS DOUBLE) AS ProfitAmountUSD, CAST(t.Quantity AS DOUBLE) AS Quantity
FROM typed t"""


def build_sales_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and save the whole star from the daily sales rows; returns its facts."""
    return build_star(spark, ds.raw_rows(spark, base_dir), f"star_{uuid.uuid4().hex[:12]}").fact_receiptline
