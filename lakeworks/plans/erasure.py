"""Erasing customers from all sales tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.daily_sales import LOAD_KEYS
from lakeworks.sources.erasure import erase_rows

#: Partitioned tables that hold customers, in the order in which they are cleared.
SALES_TABLES = ("fact_receiptline", "dim_customer", "sales_history", "raw_loads")


def customers_gone_since(raw: DataFrame, day: str) -> DataFrame:
    """``customer_id`` of every customer without a row in the loads from ``day`` on."""
    load = F.make_date(*(F.col(c).cast("int") for c in LOAD_KEYS))
    return (raw.where("customer_id is not null").groupBy("customer_id").agg(F.max(load).alias("last"))
            .where(F.col("last") < F.lit(day).cast("date")).select("customer_id"))


def erase_customers(spark: SparkSession, database: str, gone_since: str) -> DataFrame:
    """Erase all customers without a row in the loads from ``gone_since`` on from the sales tables of ``database``.

    Facts go by the customer their key points at, and old versions of the sales
    history lose the customers too. Returns ``table_name``, ``n_before``,
    ``n_erased`` and ``n_after``. The list of customers is never saved, only cached
    during the run. It is read from the raw loads, which are cleared last, so that a run
    that failed can be repeated.
    """
    tables = {name: f"`{database}`.`{name}`" for name in SALES_TABLES}
    customers = customers_gone_since(spark.table(tables["raw_loads"]), gone_since).persist()
    ids = customers.withColumnRenamed("customer_id", "CustomerID")
    customer_keys = (spark.table(tables["dim_customer"]).join(ids, "CustomerID", "left_semi").select("CustomerKey")
                     .persist())
    keys = {"fact_receiptline": customer_keys, "dim_customer": ids, "sales_history": ids, "raw_loads": customers}
    rows = []
    try:
        # Once the lists are computed, Spark knows their size: a table is shuffled to be joined
        # with a list only if the list is beyond the session's limit for broadcasts.
        customers.count()
        customer_keys.count()
        for name, table in tables.items():
            erased = erase_rows(spark, table, keys[name])
            rows.append((name, erased.before, erased.erased, erased.after))
    finally:
        customer_keys.unpersist()
        customers.unpersist()
    return spark.createDataFrame(rows, "table_name string, n_before long, n_erased long, n_after long")
