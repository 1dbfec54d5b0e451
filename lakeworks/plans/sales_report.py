"""Sales report jobs over the star: fact_receiptline, dim_customer, dim_product.

Each job takes ``(spark, base_dir)``, reads the star's Parquet tables from
``base_dir`` and returns the report as a DataFrame. Next to each job stands
the same question in plain SQL over tables of the same names; the tests run
that SQL on DuckDB and compare. Amounts are summed exactly in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.aggregates import exact_units, units_to_double
from lakeworks.operators import star as st
from lakeworks.sources.tables import read_table


def load_star(spark: SparkSession, base_dir: str) -> st.Star:
    """The star's three tables from a folder of Parquet tables."""
    return st.Star(fact=read_table(spark, base_dir, "fact_receiptline"),
                   customer=read_table(spark, base_dir, "dim_customer"),
                   product=read_table(spark, base_dir, "dim_product"))


# SQL building blocks shared by the SQL twins below.
_CENTS = "SUM(CAST(ROUND({c} * 100) AS BIGINT)) / 100.0"
_SALES = _CENTS.format(c="f.SalesAmountUSD")
_ODATE = "CAST(strptime(CAST(f.OrderDateKey AS VARCHAR), '%Y%m%d') AS DATE)"


def _by_customer_sql(attr: str, measure: str = "SalesAmountUSD", out: str = "sales") -> str:
    return f"""
SELECT c.{attr}, {_CENTS.format(c='f.' + measure)} AS {out}
FROM fact_receiptline f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY c.{attr}"""


def _by_product_sql(attr: str) -> str:
    return f"""
SELECT p.{attr}, {_SALES} AS sales
FROM fact_receiptline f LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY p.{attr}"""


# ---------------------------------------------------------------- totals and counts

TOTAL_SALES_SQL = f"SELECT {_SALES} AS total_sales FROM fact_receiptline f"


def total_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grand total of sales over all receipt lines."""
    return st.total_sales(read_table(spark, base_dir, "fact_receiptline"))


UNIQUE_CUSTOMERS_SQL = "SELECT COUNT(DISTINCT CustomerName) AS n FROM dim_customer"


def unique_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer names over every version of the customer dimension."""
    return st.distinct_count(read_table(spark, base_dir, "dim_customer"), "CustomerName")


DISTINCT_PRODUCTS_SQL = "SELECT COUNT(DISTINCT ProductName) AS n FROM dim_product"


def distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct product names in the product dimension, sold or not."""
    return st.distinct_count(read_table(spark, base_dir, "dim_product"), "ProductName")


CUSTOMERS_BY_REGION_SQL = """
SELECT CustomerRegionName, COUNT(DISTINCT CustomerName) AS n
FROM dim_customer GROUP BY CustomerRegionName"""


def customers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer names per region, from the dimension alone."""
    return st.distinct_count_by(read_table(spark, base_dir, "dim_customer"),
                                "CustomerRegionName", "CustomerName")


# ---------------------------------------------------------------- by customer attributes

SALES_BY_SEGMENT_SQL = _by_customer_sql("CustomerSegmentName")


def sales_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per customer segment, largest first."""
    return (st.sum_by_customer(load_star(spark, base_dir), ["CustomerSegmentName"])
            .orderBy(F.col("sales").desc_nulls_last(), "CustomerSegmentName"))


PROFIT_BY_REGION_SQL = _by_customer_sql("CustomerRegionName", "ProfitAmountUSD", "profit")


def profit_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per customer region, largest first."""
    return (st.sum_by_customer(load_star(spark, base_dir), ["CustomerRegionName"],
                               measure="ProfitAmountUSD", out="profit")
            .orderBy(F.col("profit").desc_nulls_last(), "CustomerRegionName"))


SALES_BY_COUNTRY_SQL = _by_customer_sql("CustomerCountryName")


def sales_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per customer country."""
    return st.sum_by_customer(load_star(spark, base_dir), ["CustomerCountryName"])


AVG_SALES_BY_SEGMENT_SQL = """
SELECT c.CustomerSegmentName,
       (SUM(CAST(ROUND(f.SalesAmountUSD * 100) AS BIGINT)) / 100.0) / COUNT(f.SalesAmountUSD) AS avg_sales
FROM fact_receiptline f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY c.CustomerSegmentName"""


def avg_sales_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sales per receipt line by customer segment."""
    return st.avg_by_customer(load_star(spark, base_dir), ["CustomerSegmentName"])


ORDER_METRICS_SQL = """
SELECT c.CustomerSegmentName,
       SUM(CAST(ROUND(f.SalesAmountUSD * 100) AS BIGINT)) / 100.0 AS sales,
       SUM(CAST(ROUND(f.ProfitAmountUSD * 100) AS BIGINT)) / 100.0 AS profit,
       SUM(CAST(ROUND(f.Quantity * 100) AS BIGINT)) / 100.0 AS units,
       COUNT(DISTINCT f.OrderNumber) AS orders,
       (SUM(CAST(ROUND(f.SalesAmountUSD * 100) AS BIGINT)) / 100.0)
         / NULLIF(COUNT(DISTINCT f.OrderNumber), 0) AS avg_order_value
FROM fact_receiptline f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY c.CustomerSegmentName"""


def order_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, profit, units, distinct orders and average order value per segment."""
    return st.order_metrics(load_star(spark, base_dir), ["CustomerSegmentName"])


SHIPPING_LEAD_TIME_SQL = """
SELECT c.CustomerSegmentName, COUNT(*) AS n_lines,
       SUM(date_diff('day', CAST(strptime(CAST(f.OrderDateKey AS VARCHAR), '%Y%m%d') AS DATE),
                            CAST(strptime(CAST(f.ShipDateKey AS VARCHAR), '%Y%m%d') AS DATE)))
         / COUNT(*) AS avg_lead_days
FROM fact_receiptline f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
WHERE f.ShipDateKey IS NOT NULL
GROUP BY c.CustomerSegmentName"""


def shipping_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean calendar days from order to shipment per customer segment."""
    return st.shipping_lead_time(load_star(spark, base_dir), ["CustomerSegmentName"])


# ---------------------------------------------------------------- by product attributes

SALES_BY_CATEGORY_SQL = _by_product_sql("ProductCategoryName")


def sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per product category."""
    return st.sum_by_product(load_star(spark, base_dir), ["ProductCategoryName"])


SALES_BY_SUBCATEGORY_SQL = _by_product_sql("ProductSubCategoryName")


def sales_by_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per product subcategory, grouped by name alone."""
    return st.sum_by_product(load_star(spark, base_dir), ["ProductSubCategoryName"])


AVG_SALES_BY_CATEGORY_SQL = """
SELECT p.ProductCategoryName,
       (SUM(CAST(ROUND(f.SalesAmountUSD * 100) AS BIGINT)) / 100.0) / COUNT(f.SalesAmountUSD) AS avg_sales
FROM fact_receiptline f LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY p.ProductCategoryName"""


def avg_sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sales per receipt line by product category."""
    return st.avg_by_product(load_star(spark, base_dir), ["ProductCategoryName"])


SALES_BY_CATEGORY_SEGMENT_SQL = f"""
SELECT p.ProductCategoryName, c.CustomerSegmentName, {_SALES} AS sales
FROM fact_receiptline f
LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY p.ProductCategoryName, c.CustomerSegmentName"""


def sales_by_category_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per product category and customer segment."""
    return st.sum_by_product_and_customer(load_star(spark, base_dir), ["ProductCategoryName"],
                                          ["CustomerSegmentName"])


RANK_SALES_BY_SUBCATEGORY_SQL = f"""
WITH g AS ({_by_product_sql("ProductSubCategoryName")})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sales DESC NULLS LAST,
                                        ProductSubCategoryName COLLATE "C" ASC NULLS LAST) AS INTEGER)
         AS position,
       ProductSubCategoryName, sales
FROM g"""


def rank_sales_by_subcategory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subcategories numbered by sales, largest first, ties by name."""
    groups = st.sum_by_product(load_star(spark, base_dir), ["ProductSubCategoryName"])
    return st.rank_by_measure(groups, "ProductSubCategoryName", "sales")


# ---------------------------------------------------------------- calendar

ORDERS_BY_MONTH_SQL = f"""
SELECT strftime({_ODATE}, '%b %Y') AS MonthYear, COUNT(DISTINCT f.OrderNumber) AS n_orders
FROM fact_receiptline f GROUP BY 1"""


def orders_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders per month label."""
    return (st.orders_by_month(read_table(spark, base_dir, "fact_receiptline"))
            .orderBy(F.col("n_orders").desc(), "MonthYear"))


MONTHLY_SALES_TREND_SQL = f"""
SELECT CAST(date_trunc('month', {_ODATE}) AS TIMESTAMP) AS FirstDayOfMonth,
       strftime({_ODATE}, '%b %Y') AS MonthYear, {_SALES} AS sales
FROM fact_receiptline f GROUP BY 1, 2"""


def monthly_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per calendar month, in date order."""
    return (st.monthly_sales_trend(read_table(spark, base_dir, "fact_receiptline"))
            .orderBy("FirstDayOfMonth"))


QUARTERLY_SALES_TREND_SQL = f"""
SELECT CAST(year({_ODATE}) AS INTEGER) AS Year, 'Q' || quarter({_ODATE}) AS QuarterName,
       CAST(date_trunc('quarter', {_ODATE}) AS TIMESTAMP) AS FirstDayOfQuarter, {_SALES} AS sales
FROM fact_receiptline f GROUP BY 1, 2, 3"""


def quarterly_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per calendar quarter, in date order."""
    return (st.quarterly_sales_trend(read_table(spark, base_dir, "fact_receiptline"))
            .orderBy("FirstDayOfQuarter"))


SALES_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({_ODATE}) + 1 AS INTEGER) AS Weekday, dayname({_ODATE}) AS WeekDayName,
       {_SALES} AS sales
FROM fact_receiptline f GROUP BY 1, 2"""


def sales_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per weekday, Sunday to Saturday."""
    return st.sales_by_weekday(read_table(spark, base_dir, "fact_receiptline")).orderBy("Weekday")


SALES_BY_ISO_WEEK_SQL = f"""
SELECT CAST(isoyear({_ODATE}) AS INTEGER) AS iso_year, CAST(week({_ODATE}) AS INTEGER) AS iso_week,
       {_SALES} AS sales
FROM fact_receiptline f GROUP BY 1, 2"""


def sales_by_iso_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per ISO year and week."""
    return st.sales_by_iso_week(read_table(spark, base_dir, "fact_receiptline"))


DEFAULT_MEASURES_SQL = """
SELECT CAST(f.OrderDateKey // 10000 AS INTEGER) AS Year,
       SUM(CAST(ROUND(f.SalesAmountUSD * 100) AS BIGINT)) / 100.0 AS SalesAmountUSD,
       SUM(CAST(ROUND(f.DiscountAmountUSD * 100) AS BIGINT)) / 100.0 AS DiscountAmountUSD,
       SUM(CAST(ROUND(f.ProfitAmountUSD * 100) AS BIGINT)) / 100.0 AS ProfitAmountUSD,
       SUM(CAST(ROUND(f.DiscountPercentage * 10000) AS BIGINT)) / 10000.0 AS DiscountPercentage,
       SUM(CAST(ROUND(f.Quantity * 100) AS BIGINT)) / 100.0 AS Quantity,
       COUNT(f.ReceiptLineId) AS n_receipt_lines,
       COUNT(f.ShipDateKey) AS n_ship_dates
FROM fact_receiptline f GROUP BY 1"""


def default_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default summaries of every fact column per order year."""
    return st.default_measures(read_table(spark, base_dir, "fact_receiptline"))


MONTHLY_YTD_SALES_SQL = f"""
WITH m AS (
  SELECT CAST(year({_ODATE}) AS INTEGER) AS Year, CAST(month({_ODATE}) AS INTEGER) AS Month,
         SUM(CAST(ROUND(f.SalesAmountUSD * 100) AS BIGINT)) AS u
  FROM fact_receiptline f GROUP BY 1, 2)
SELECT Year, Month, u / 100.0 AS MonthlySales,
       SUM(COALESCE(u, 0)) OVER (PARTITION BY Year ORDER BY Month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0 AS CumulativeTotal
FROM m"""


def monthly_ytd_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales with a running total restarting every year."""
    return st.monthly_ytd_sales(read_table(spark, base_dir, "fact_receiptline")).orderBy("Year", "Month")


SLICER_VALUES_SQL = """
SELECT DISTINCT 'Year' AS slicer, CAST(OrderDateKey // 10000 AS VARCHAR) AS value FROM fact_receiptline
UNION ALL
SELECT DISTINCT 'Segment' AS slicer, CustomerSegmentName AS value FROM dim_customer"""


def slicer_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The values of the report's year and segment selectors."""
    return st.slicer_values(load_star(spark, base_dir))


# ---------------------------------------------------------------- rollups

GEOGRAPHY_ROLLUP_SQL = f"""
SELECT CAST(5 - (GROUPING(c.CustomerCountryName) + GROUPING(c.CustomerRegionName)
                 + GROUPING(c.CustomerStateName) + GROUPING(c.CustomerCityName)
                 + GROUPING(c.CustomerPostalCode)) AS INTEGER) AS level,
       c.CustomerCountryName, c.CustomerRegionName, c.CustomerStateName, c.CustomerCityName,
       c.CustomerPostalCode, {_SALES} AS sales
FROM fact_receiptline f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
GROUP BY ROLLUP (c.CustomerCountryName, c.CustomerRegionName, c.CustomerStateName,
                 c.CustomerCityName, c.CustomerPostalCode)"""


def geography_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales at each level of the customer geography and in total."""
    return st.geography_rollup(load_star(spark, base_dir))


PRODUCT_ROLLUP_SQL = f"""
SELECT CAST(3 - (GROUPING(p.ProductCategoryName) + GROUPING(p.ProductSubCategoryName)
                 + GROUPING(p.ProductName)) AS INTEGER) AS level,
       p.ProductCategoryName, p.ProductSubCategoryName, p.ProductName, {_SALES} AS sales
FROM fact_receiptline f LEFT JOIN dim_product p ON f.ProductKey = p.ProductKey
GROUP BY ROLLUP (p.ProductCategoryName, p.ProductSubCategoryName, p.ProductName)"""


def product_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales at each level of category, subcategory and product, and in total."""
    return st.product_rollup(load_star(spark, base_dir))


CALENDAR_ROLLUP_SQL = f"""
WITH d AS (SELECT {_ODATE} AS OrderDate, f.SalesAmountUSD FROM fact_receiptline f)
SELECT CAST(4 - (GROUPING(year(OrderDate)) + GROUPING(quarter(OrderDate)) + GROUPING(month(OrderDate))
                 + GROUPING(OrderDate)) AS INTEGER) AS level,
       CAST(year(OrderDate) AS INTEGER) AS Year, CAST(quarter(OrderDate) AS INTEGER) AS Quarter,
       CAST(month(OrderDate) AS INTEGER) AS Month, OrderDate,
       SUM(CAST(ROUND(SalesAmountUSD * 100) AS BIGINT)) / 100.0 AS sales
FROM d
GROUP BY ROLLUP (year(OrderDate), quarter(OrderDate), month(OrderDate), OrderDate)"""


def calendar_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales at each level of year, quarter, month and day, and in total."""
    return st.calendar_rollup(read_table(spark, base_dir, "fact_receiptline"))


# ---------------------------------------------------------------- slices and versions

SLICED_SALES_BY_SEGMENT_SQL = f"""
SELECT c.CustomerSegmentName, {_SALES} AS sales
FROM fact_receiptline f
LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
WHERE f.OrderDateKey // 10000 IN (2021, 2022)
  AND f.ProductKey IN (SELECT ProductKey FROM dim_product
                       WHERE ProductCategoryName IN ('Technology', 'Furniture'))
GROUP BY c.CustomerSegmentName"""


def sliced_sales_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per segment for order years 2021 or 2022 and categories Technology or Furniture."""
    star = load_star(spark, base_dir)
    sliced = st.slice_facts(star, years=[2021, 2022], categories=["Technology", "Furniture"])
    return st.sum_by_customer(star, ["CustomerSegmentName"], fact=sliced)


SALES_BY_CURRENT_SEGMENT_SQL = f"""
WITH cur AS (
  SELECT CustomerID, CustomerSegmentName FROM (
    SELECT CustomerID, CustomerSegmentName,
           ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY ValidFrom DESC, CustomerKey DESC) AS rn
    FROM dim_customer WHERE IsCurrent = 1) WHERE rn = 1)
SELECT cur.CustomerSegmentName, {_SALES} AS sales
FROM fact_receiptline f
LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
LEFT JOIN cur ON c.CustomerID = cur.CustomerID
GROUP BY cur.CustomerSegmentName"""


def sales_by_current_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per segment as the customers stand today."""
    return st.sales_by_current_attribute(load_star(spark, base_dir), "CustomerSegmentName")


SALES_WITH_CUSTOMER_AS_OF_SQL = f"""
WITH k AS (
  SELECT f.ReceiptLineId, f.OrderDateKey, f.CustomerKey, f.SalesAmountUSD, c.CustomerID,
         CAST({_ODATE} AS TIMESTAMP) AS day
  FROM fact_receiptline f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey),
m AS (
  SELECT * FROM (
    SELECT p.CustomerKey, p.OrderDateKey, v.CustomerSegmentName, v.CustomerCityName,
           ROW_NUMBER() OVER (PARTITION BY p.CustomerKey, p.OrderDateKey
                              ORDER BY v.ValidFrom DESC NULLS LAST, v.CustomerKey DESC) AS rn
    FROM (SELECT DISTINCT CustomerKey, OrderDateKey, CustomerID, day FROM k) p
    LEFT JOIN dim_customer v
      ON v.CustomerID = p.CustomerID AND v.ValidFrom <= p.day AND (v.ValidTo IS NULL OR v.ValidTo > p.day))
  WHERE rn = 1)
SELECT k.ReceiptLineId, k.OrderDateKey, k.CustomerKey, k.CustomerID, m.CustomerSegmentName,
       m.CustomerCityName, k.SalesAmountUSD
FROM k JOIN m ON k.CustomerKey = m.CustomerKey AND k.OrderDateKey = m.OrderDateKey"""


def sales_with_customer_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each receipt line with the customer's attributes valid on its order date."""
    joined = st.customer_as_of(load_star(spark, base_dir), ["CustomerSegmentName", "CustomerCityName"])
    return joined.select("ReceiptLineId", "OrderDateKey", "CustomerKey", "CustomerID",
                         "CustomerSegmentName", "CustomerCityName", "SalesAmountUSD")


# ---------------------------------------------------------------- first purchases

FIRST_PURCHASE_SQL = """
SELECT CustomerID, ReceiptLineId, OrderDateKey, SalesAmountUSD FROM (
  SELECT c.CustomerID, f.ReceiptLineId, f.OrderDateKey, f.SalesAmountUSD,
         ROW_NUMBER() OVER (PARTITION BY c.CustomerID ORDER BY f.OrderDateKey, f.ReceiptLineId) AS rn
  FROM fact_receiptline f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey)
WHERE rn = 1"""


def first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's earliest receipt line."""
    return st.first_purchases(load_star(spark, base_dir)).drop("FirstCustomerKey")


REPEAT_PURCHASE_UPLIFT_SQL = """
WITH fc AS (
  SELECT c.CustomerID, f.CustomerKey, f.ReceiptLineId, f.OrderDateKey, f.SalesAmountUSD
  FROM fact_receiptline f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey),
first AS (
  SELECT * FROM (
    SELECT fc.*, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY OrderDateKey, ReceiptLineId) AS rn
    FROM fc) WHERE rn = 1 AND SalesAmountUSD IS NOT NULL AND SalesAmountUSD <> 0),
later AS (
  SELECT p.CustomerPostalCode, (l.SalesAmountUSD - first.SalesAmountUSD) / first.SalesAmountUSD * 100 AS pct
  FROM first
  JOIN dim_customer p ON p.CustomerKey = first.CustomerKey
  JOIN fc l ON l.CustomerID = first.CustomerID AND l.OrderDateKey > first.OrderDateKey
  WHERE l.SalesAmountUSD IS NOT NULL)
SELECT CustomerPostalCode, AVG(pct) AS avg_uplift_pct, COUNT(*) AS n_rows
FROM later GROUP BY CustomerPostalCode"""


def repeat_purchase_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per postal code, mean percent by which later purchases exceed the first."""
    return st.repeat_purchase_uplift(load_star(spark, base_dir))


# ---------------------------------------------------------------- star integrity

DUPLICATE_FACT_LINES_SQL = """
SELECT ReceiptLineId, COUNT(*) AS n_copies FROM fact_receiptline
GROUP BY ReceiptLineId HAVING COUNT(*) > 1"""


def duplicate_fact_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt lines stored more than once (a load run twice), with their number of copies."""
    fact = read_table(spark, base_dir, "fact_receiptline")
    return (fact.groupBy("ReceiptLineId").agg(F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") > 1))


ORPHAN_FACT_KEYS_SQL = """
SELECT 'CustomerKey' AS key_name, f.CustomerKey AS key_value, COUNT(*) AS n_lines,
       SUM(CAST(ROUND(f.SalesAmountUSD * 100) AS BIGINT)) / 100.0 AS sales
FROM fact_receiptline f WHERE f.CustomerKey NOT IN (SELECT CustomerKey FROM dim_customer)
GROUP BY f.CustomerKey
UNION ALL
SELECT 'ProductKey', f.ProductKey, COUNT(*), SUM(CAST(ROUND(f.SalesAmountUSD * 100) AS BIGINT)) / 100.0
FROM fact_receiptline f WHERE f.ProductKey NOT IN (SELECT ProductKey FROM dim_product)
GROUP BY f.ProductKey"""


def orphan_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys without a dimension row, with their lines and sales, per key column.

    Reports show these facts under a null member; this lists what lands there.
    The fact is reduced per key before the anti join against each dimension.
    """
    star = load_star(spark, base_dir)
    out = None
    for key, dim in (("CustomerKey", star.customer), ("ProductKey", star.product)):
        per_key = (star.fact.groupBy(key)
                   .agg(F.count(F.lit(1)).alias("n_lines"),
                        F.sum(exact_units("SalesAmountUSD")).alias("_u")))
        missing = per_key.join(dim.select(key), key, "left_anti").select(
            F.lit(key).alias("key_name"), F.col(key).alias("key_value"), "n_lines",
            units_to_double("_u").alias("sales"))
        out = missing if out is None else out.unionByName(missing)
    return out


# ---------------------------------------------------------------- ship dates

SALES_BY_SHIP_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(strptime(CAST(f.ShipDateKey AS VARCHAR), '%Y%m%d') AS DATE)) AS TIMESTAMP)
         AS FirstDayOfMonth,
       strftime(CAST(strptime(CAST(f.ShipDateKey AS VARCHAR), '%Y%m%d') AS DATE), '%b %Y') AS MonthYear,
       SUM(CAST(ROUND(f.SalesAmountUSD * 100) AS BIGINT)) / 100.0 AS sales, COUNT(*) AS n_lines
FROM fact_receiptline f WHERE f.ShipDateKey IS NOT NULL GROUP BY 1, 2"""


def sales_by_ship_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and receipt lines per month of the ship date; lines not yet shipped are left out.

    The ship-date key plays the role of a second date relationship: the
    calendar attributes come from the ship date instead of the order date.
    """
    return (st.sales_by_ship_month(read_table(spark, base_dir, "fact_receiptline"))
            .orderBy("FirstDayOfMonth"))


# ---------------------------------------------------------------- loyalty and baskets

CUSTOMER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT c.CustomerID, CAST(date_trunc('month', {_ODATE}) AS DATE) AS m
           FROM fact_receiptline f JOIN dim_customer c ON f.CustomerKey = c.CustomerKey),
f AS (SELECT *, MIN(m) OVER (PARTITION BY CustomerID) AS cohort_month FROM a),
s AS (SELECT cohort_month, COUNT(DISTINCT CustomerID) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       COUNT(*) AS active_customers, COUNT(*) / cohort_size AS retention
FROM f JOIN s USING (cohort_month) GROUP BY cohort_month, m, cohort_size"""


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the customers who first bought in a month that come back in each later month."""
    return st.customer_retention(load_star(spark, base_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT f.OrderNumber, p.ProductId
              FROM fact_receiptline f JOIN dim_product p ON f.ProductKey = p.ProductKey),
n AS (SELECT ProductId, COUNT(*) AS n FROM held GROUP BY 1)
SELECT a.ProductId AS product_a, b.ProductId AS product_b, COUNT(*) AS n_orders,
       COUNT(*) * (SELECT COUNT(DISTINCT OrderNumber) FROM held) / (ANY_VALUE(na.n) * ANY_VALUE(nb.n)) AS lift
FROM held a JOIN held b ON a.OrderNumber = b.OrderNumber AND a.ProductId < b.ProductId
JOIN n na ON na.ProductId = a.ProductId JOIN n nb ON nb.ProductId = b.ProductId
GROUP BY 1, 2"""


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products in the same orders, with their number of orders and lift."""
    return st.products_bought_together(load_star(spark, base_dir))
