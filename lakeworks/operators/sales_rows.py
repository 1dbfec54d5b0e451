"""Typing raw daily sales rows: every column arrives as text, numbers with a decimal comma.

Two layouts are produced. The *silver* layout renames twenty columns, reads
ISO dates and stores amounts as decimal(8,2). The *daily* layout keeps the
order date as text, reads the postal code as an integer, stores amounts as
decimal(7,2) and keeps the load folder (Year, Month, Day) and the column
added later (ExtraField). Both are one ``select`` of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.columns import decimal_comma, lenient_date, lenient_int

# Raw header names, in the order they appear in the daily CSV files.
RAW_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
               "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
               "sub_category", "product_name", "sales", "quantity", "discount", "profit", "row_add"]
FOLDER_COLUMNS = ["year", "month", "day"]

# Renames kept as text in both layouts: raw name -> typed name.
_COMMON_TEXT = [("row_id", "RowID"), ("order_id", "OrderID")]
_CUSTOMER_TEXT = [("ship_mode", "ShipMode"), ("customer_id", "CustomerID"), ("customer_name", "CustomerName"),
                  ("segment", "CustomerSegmentName"), ("country", "CustomerCountryName"),
                  ("city", "CustomerCityName"), ("state", "CustomerStateName")]


def silver_columns(date_format: str | None = None) -> list:
    """Expressions of the silver layout."""
    c = F.col
    return ([c(a).alias(b) for a, b in _COMMON_TEXT]
            + [lenient_date("order_date", date_format).alias("OrderDate")]
            + [c(a).alias(b) for a, b in _CUSTOMER_TEXT]
            + [c("postal_code").alias("CustomerPostalCode"), c("region").alias("CustomerRegionName"),
               c("product_id").alias("ProductID"), c("category").alias("ProductCategoryName"),
               c("sub_category").alias("ProductSubCategoryName"), c("product_name").alias("ProductName"),
               decimal_comma("sales", 8, 2).alias("SalesAmountUSD"),
               lenient_int("quantity").alias("Quantity"),
               decimal_comma("discount", 8, 2).alias("DiscountAmountUSD"),
               decimal_comma("profit", 8, 2).alias("ProfitAmount")])


def daily_columns() -> list:
    """Expressions of the daily layout."""
    c = F.col
    return ([c(a).alias(b) for a, b in _COMMON_TEXT]
            + [c("order_date").alias("OrderDate")]
            + [c(a).alias(b) for a, b in _CUSTOMER_TEXT]
            + [lenient_int("postal_code").alias("CustomerPostalCode"), c("region").alias("CustomerRegion"),
               c("product_id").alias("ProductID"), c("category").alias("ProductCategory"),
               c("sub_category").alias("ProductSubCategory"), c("product_name").alias("ProductName"),
               decimal_comma("sales", 7, 2).alias("SalesAmountUSD"),
               lenient_int("quantity").alias("Quantity"),
               decimal_comma("discount", 7, 2).alias("DiscountAmountUSD"),
               decimal_comma("profit", 7, 2).alias("ProfitAmount"),
               c("year").alias("Year"), c("month").alias("Month"), c("day").alias("Day"),
               c("row_add").alias("ExtraField")])


def with_raw_columns(raw: DataFrame) -> DataFrame:
    """Raw rows with every raw column present; a load that lacked a column reads it as null."""
    missing = [n for n in RAW_COLUMNS if n not in raw.columns]
    return raw.select("*", *[F.lit(None).cast("string").alias(n) for n in missing]) if missing else raw


def to_silver(raw: DataFrame, date_format: str | None = None, keep_folder: bool = False) -> DataFrame:
    """Raw rows in the silver layout; with ``keep_folder`` also Year, Month and Day."""
    cols = silver_columns(date_format)
    if keep_folder:
        cols += [F.col("year").alias("Year"), F.col("month").alias("Month"), F.col("day").alias("Day")]
    return with_raw_columns(raw).select(*cols)


def to_daily(raw: DataFrame) -> DataFrame:
    """Raw rows in the daily layout; a load without ``row_add`` gives a null ExtraField."""
    return with_raw_columns(raw).select(*daily_columns())


#: Raw columns whose values typing may lose, and their names in the silver layout.
TYPED_VALUES = {"order_date": "OrderDate", "quantity": "Quantity", "sales": "SalesAmountUSD",
                "discount": "DiscountAmountUSD", "profit": "ProfitAmount"}


def typing_losses(raw: DataFrame) -> DataFrame:
    """Per load day and typed column: rows, values missing in the file, values lost by typing, and a lost one.

    A value is lost if it is there as text, empty text included, but null in the
    silver layout. Rows are first counted by day and lost values, which most rows
    lack, so few rows are shuffled.
    """
    day = F.make_date(*(F.col(c).cast("int") for c in FOLDER_COLUMNS)).alias("load_date")
    both = with_raw_columns(raw).select(day, F.struct(*TYPED_VALUES).alias("raw"), F.struct(*silver_columns()).alias("typed"))
    seen = [column for text, name in TYPED_VALUES.items() for column in (
        F.col(f"raw.{text}").isNull().alias(f"missing_{text}"),
        F.when(F.col(f"typed.{name}").isNull(), F.col(f"raw.{text}")).alias(f"lost_{text}"))]
    counts = both.select("load_date", *seen)
    counts = counts.groupBy(*counts.columns).agg(F.count(F.lit(1)).alias("n"))
    by_column = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(f"missing_{text}").alias("missing"),
                                   F.col(f"lost_{text}").alias("lost")) for text, name in TYPED_VALUES.items()))

    def rows(where: Column) -> Column:
        return F.sum(F.when(where, F.col("n")).otherwise(0))

    return (counts.select("load_date", "n", F.inline(by_column)).groupBy("load_date", "column_name")
            .agg(F.sum("n").alias("n_rows"), rows(F.col("missing")).alias("n_missing"),
                 rows(F.col("lost").isNotNull()).alias("n_lost"), F.min("lost").alias("example")))


def segment_totals(daily: DataFrame) -> DataFrame:
    """Decimal sales per customer segment."""
    return daily.groupBy("CustomerSegmentName").agg(F.sum("SalesAmountUSD").alias("SalesAmount"))


def sales_by_order_year(silver: DataFrame) -> DataFrame:
    """Decimal sales per calendar year of the order date; unknown dates under a null year."""
    return (silver.groupBy(F.year("OrderDate").cast("int").alias("order_year"))
            .agg(F.sum("SalesAmountUSD").alias("total_sales")))


def busiest_customer(daily: DataFrame, key: str = "CustomerID") -> str | None:
    """The customer id with the most rows, ties to the smallest id (one value to the driver)."""
    top = (daily.filter(F.col(key).isNotNull()).groupBy(key).count()
           .agg(F.min_by(F.col(key), F.struct((-F.col("count")).alias("n"), F.col(key).alias("k")))))
    return top.first()[0]


def filter_by_key(df: DataFrame, column: str, value) -> DataFrame:
    """All rows whose ``column`` equals ``value`` exactly."""
    return df.filter(F.col(column) == F.lit(value))


def preview(df: DataFrame, n: int, order: list, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position 1..n (a top-n sort, no full sort)."""
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), "*")
