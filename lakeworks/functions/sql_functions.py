"""The catalog's user functions as Spark SQL functions, for use from SQL text.

``order_status_text(status)`` is a scalar SQL function and
``customer_information(id)`` a table function over a customers view; both
are plain SQL bodies, so Catalyst inlines them into the calling query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakeworks.functions.columns import INVALID_STATUS_TEXT, ORDER_STATUS_TEXT


def register_order_status_text(spark: SparkSession, name: str = "order_status_text") -> str:
    """Create the temporary SQL function ``name(status)`` returning the status text."""
    cases = " ".join(f"WHEN {code} THEN '{text}'" for code, text in ORDER_STATUS_TEXT.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(status INT) RETURNS STRING "
              f"RETURN CASE status {cases} ELSE '{INVALID_STATUS_TEXT}' END")
    return name


def register_customer_information(spark: SparkSession, customers_view: str,
                                  name: str = "customer_information") -> str:
    """Create the temporary table function ``name(id)`` over the view ``customers_view``.

    It returns CustomerID, FirstName and LastName of the customer with that
    id, and no row for an unknown id; call it with ``LATERAL`` to look up a
    column of ids.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT) "
              f"RETURNS TABLE (CustomerID BIGINT, FirstName STRING, LastName STRING) "
              f"RETURN SELECT CustomerID, FirstName, LastName FROM {customers_view} WHERE CustomerID = id")
    return name
