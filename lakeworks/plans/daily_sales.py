"""Daily sales jobs: typing raw rows, the daily table's history, and the customer dimension.

Raw rows come from ``daily_sales_rows``: CSV lines already split by a header
into text columns, with the load folder in ``year``, ``month`` and ``day``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.columns import pseudonymize
from lakeworks.operators import history as hs
from lakeworks.operators import sales_rows as sr
from lakeworks.operators import scd2
from lakeworks.operators.dimensions import date_dimension_from_facts
from lakeworks.sources import sinks
from lakeworks.sources.history_tables import HistoryTable
from lakeworks.sources.sequences import issue_numbers
from lakeworks.sources.tables import ensure_database, lasting_dir, read_table, run_dir

LOAD_KEYS = ["year", "month", "day"]
CUSTOMER_ATTRIBUTES = {"customer_name": "CustomerName", "segment": "CustomerSegmentName",
                       "country": "CustomerCountryName", "region": "CustomerRegionName",
                       "state": "CustomerStateName", "city": "CustomerCityName",
                       "postal_code": "CustomerPostalCode"}
PRODUCT_ATTRIBUTES = {"product_name": "ProductName", "category": "ProductCategoryName",
                      "sub_category": "ProductSubCategoryName"}


def raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_sales_rows")


def daily_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return sr.to_daily(raw_rows(spark, base_dir))


# SQL twins of the two typed layouts, used by the SQL of the jobs below.
_INT = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({c} AS INTEGER) END"
_DEC = "TRY_CAST(replace({c}, ',', '.') AS DECIMAL({p},2))"
_ISO = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN TRY_CAST(order_date AS DATE) END")
DAILY_ROWS_SQL = f"""
SELECT row_id AS RowID, order_id AS OrderID, order_date AS OrderDate, ship_mode AS ShipMode,
       customer_id AS CustomerID, customer_name AS CustomerName, segment AS CustomerSegmentName,
       country AS CustomerCountryName, city AS CustomerCityName, state AS CustomerStateName,
       {_INT.format(c='postal_code')} AS CustomerPostalCode, region AS CustomerRegion,
       product_id AS ProductID, category AS ProductCategory, sub_category AS ProductSubCategory,
       product_name AS ProductName, {_DEC.format(c='sales', p=7)} AS SalesAmountUSD,
       {_INT.format(c='quantity')} AS Quantity, {_DEC.format(c='discount', p=7)} AS DiscountAmountUSD,
       {_DEC.format(c='profit', p=7)} AS ProfitAmount, year AS Year, month AS Month, day AS Day,
       row_add AS ExtraField
FROM daily_sales_rows"""
SILVER_ROWS_SQL = f"""
SELECT row_id AS RowID, order_id AS OrderID, {_ISO} AS OrderDate, ship_mode AS ShipMode,
       customer_id AS CustomerID, customer_name AS CustomerName, segment AS CustomerSegmentName,
       country AS CustomerCountryName, city AS CustomerCityName, state AS CustomerStateName,
       postal_code AS CustomerPostalCode, region AS CustomerRegionName, product_id AS ProductID,
       category AS ProductCategoryName, sub_category AS ProductSubCategoryName, product_name AS ProductName,
       {_DEC.format(c='sales', p=8)} AS SalesAmountUSD, {_INT.format(c='quantity')} AS Quantity,
       {_DEC.format(c='discount', p=8)} AS DiscountAmountUSD, {_DEC.format(c='profit', p=8)} AS ProfitAmount
FROM daily_sales_rows"""


# ---------------------------------------------------------------- typing

NORMALIZE_DAILY_SALES_SQL = DAILY_ROWS_SQL


def normalize_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows typed into the daily layout, keeping the load folder and ExtraField."""
    return daily_rows(spark, base_dir)


_TYPED_SQL = {"order_date": _ISO, "quantity": _INT.format(c="quantity"),
              **{c: _DEC.format(c=c, p=8) for c in ("sales", "discount", "profit")}}
TYPING_LOSSES_SQL = "\nUNION ALL\n".join(f"""
SELECT make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date, '{sr.TYPED_VALUES[c]}' AS column_name,
       COUNT(*) AS n_rows, COUNT(*) - COUNT({c}) AS n_missing, COUNT({c}) - COUNT({typed}) AS n_lost,
       MIN({c}) FILTER (({typed}) IS NULL) AS example
FROM daily_sales_rows GROUP BY 1""" for c, typed in _TYPED_SQL.items())


def typing_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many raw values of each daily load become null when its rows are typed, with an example."""
    return sr.typing_losses(raw_rows(spark, base_dir))


SEGMENT_TOTALS_SQL = f"""
SELECT CustomerSegmentName, CAST(SUM(SalesAmountUSD) AS DECIMAL(17,2)) AS SalesAmount FROM ({DAILY_ROWS_SQL})
GROUP BY CustomerSegmentName"""


def segment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sales amount per customer segment on the daily table."""
    return sr.segment_totals(daily_rows(spark, base_dir))


SALES_BY_ORDER_YEAR_SQL = f"""
SELECT CAST(year(OrderDate) AS INTEGER) AS order_year, CAST(SUM(SalesAmountUSD) AS DECIMAL(18,2)) AS total_sales
FROM ({SILVER_ROWS_SQL}) GROUP BY 1"""


def sales_by_order_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales amount per order year on the silver table."""
    return sr.sales_by_order_year(sr.to_silver(raw_rows(spark, base_dir)))


FILTER_BY_CUSTOMER_SQL = f"""
WITH d AS ({DAILY_ROWS_SQL}),
top AS (SELECT CustomerID FROM d WHERE CustomerID IS NOT NULL GROUP BY CustomerID
        ORDER BY COUNT(*) DESC, CustomerID COLLATE "C" LIMIT 1)
SELECT d.* FROM d WHERE d.CustomerID = (SELECT CustomerID FROM top)"""


def filter_by_customer(spark: SparkSession, base_dir: str, customer_id: str | None = None) -> DataFrame:
    """All typed rows of one customer; by default the customer with the most rows."""
    daily = daily_rows(spark, base_dir)
    if customer_id is None:
        customer_id = sr.busiest_customer(daily)
    return sr.filter_by_key(daily, "CustomerID", customer_id)


PREVIEW_SALES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY RowID COLLATE "C") AS INTEGER) AS position, *
FROM ({DAILY_ROWS_SQL}) ORDER BY RowID COLLATE "C" LIMIT 10"""


def preview_sales(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` typed rows in row-id order, with their position."""
    return sr.preview(daily_rows(spark, base_dir), n, [F.col("RowID")])


DESCRIBE_TABLE_SQL = """
SELECT CAST(ROW_NUMBER() OVER () AS INTEGER) AS position, col_name, data_type FROM (VALUES
 ('RowID','string'),('OrderID','string'),('OrderDate','string'),('ShipMode','string'),('CustomerID','string'),
 ('CustomerName','string'),('CustomerSegmentName','string'),('CustomerCountryName','string'),
 ('CustomerCityName','string'),('CustomerStateName','string'),('CustomerPostalCode','int'),
 ('CustomerRegion','string'),('ProductID','string'),('ProductCategory','string'),
 ('ProductSubCategory','string'),('ProductName','string'),('SalesAmountUSD','decimal(7,2)'),
 ('Quantity','int'),('DiscountAmountUSD','decimal(7,2)'),('ProfitAmount','decimal(7,2)'),('Year','string'),
 ('Month','string'),('Day','string'),('ExtraField','string')) t(col_name, data_type)"""


def describe_table(spark: SparkSession, base_dir: str, table: str = "daily_sales") -> DataFrame:
    """Save the typed daily table and list its columns and types in table order."""
    sinks.save_table(daily_rows(spark, base_dir), table, path=f"{run_dir(spark, 'describe_table')}/{table}")
    return hs.describe_columns(spark.table(table))


# ---------------------------------------------------------------- history

def _versioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every load day appended as its own version 0..k."""
    return _typed_history(hs.append_loads(raw_rows(spark, base_dir), LOAD_KEYS))


def _typed_history(tagged: DataFrame) -> DataFrame:
    return sr.with_raw_columns(tagged).select(*sr.daily_columns(), hs.FROM, hs.TO)


_HISTORY_SQL = f"""
WITH d AS ({DAILY_ROWS_SQL.replace('FROM daily_sales_rows', ', year AS _ly, month AS _lm, day AS _ld FROM daily_sales_rows')}),
v AS (SELECT year, month, day, CAST(ROW_NUMBER() OVER (ORDER BY year, month, day) - 1 AS INTEGER) AS _from_version
      FROM (SELECT DISTINCT year, month, day FROM daily_sales_rows))
SELECT d.* EXCLUDE (_ly, _lm, _ld), v._from_version, CAST(NULL AS INTEGER) AS _to_version
FROM d JOIN v ON d._ly = v.year AND d._lm = v.month AND d._ld = v.day"""
_TOP_CUSTOMER_SQL = """(SELECT customer_id FROM daily_sales_rows GROUP BY customer_id
                         ORDER BY COUNT(*) DESC, customer_id COLLATE "C" LIMIT 1)"""
_K_SQL = "(SELECT COUNT(*) - 1 FROM (SELECT DISTINCT year, month, day FROM daily_sales_rows))"

APPEND_VERSION_SQL = _HISTORY_SQL


def append_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history after appending each load day as its own version."""
    return _versioned(spark, base_dir)


def _deleted(spark: SparkSession, base_dir: str) -> tuple[DataFrame, int]:
    hist = _versioned(spark, base_dir)
    k = hs.latest_version(hist)
    customer = sr.busiest_customer(raw_rows(spark, base_dir), "customer_id")
    return hs.delete_where(hist, F.col("CustomerID") == F.lit(customer), k + 1), k


DELETE_CUSTOMER_ROWS_SQL = f"""
SELECT * REPLACE (CASE WHEN _to_version IS NULL AND CustomerID = {_TOP_CUSTOMER_SQL}
                       THEN CAST({_K_SQL} + 1 AS INTEGER) ELSE _to_version END AS _to_version)
FROM ({_HISTORY_SQL})"""


def delete_customer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history after deleting the busiest customer's live rows as a new version."""
    return _deleted(spark, base_dir)[0]


READ_AS_OF_VERSION_SQL = f"""
SELECT * EXCLUDE (_from_version, _to_version) FROM ({DELETE_CUSTOMER_ROWS_SQL})
WHERE _from_version <= 1 AND (_to_version IS NULL OR _to_version > 1)"""


def read_as_of_version(spark: SparkSession, base_dir: str, version: int = 1) -> DataFrame:
    """The sales history as it was at ``version``."""
    hist, k = _deleted(spark, base_dir)
    return hs.read_as_of(hist, version, floor=0, latest=k + 1)


PURGE_HISTORY_SQL = f"""
SELECT * FROM ({DELETE_CUSTOMER_ROWS_SQL})
WHERE _to_version IS NULL OR _to_version > {_K_SQL} + 1"""


def purge_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved history after purging rows no version from the delete on can see, which the table records."""
    hist, k = _deleted(spark, base_dir)
    database = ensure_database(spark, f"purge_{uuid.uuid4().hex[:12]}")
    table = HistoryTable.create(hist, f"`{database}`.`daily_sales`")
    table.purge(k + 1)
    return table.rows()


def _hash_names(hist: DataFrame, version: int) -> DataFrame:
    return hs.update_set(hist, {"CustomerName": pseudonymize("CustomerName")}, version)


_HASHED_SQL = """
SELECT * REPLACE (CASE WHEN _to_version IS NULL THEN CAST({k} + 2 AS INTEGER) ELSE _to_version END AS _to_version)
FROM ({base})
UNION ALL
SELECT * REPLACE (sha256(CustomerName) AS CustomerName, CAST({k} + 2 AS INTEGER) AS _from_version)
FROM ({base}) WHERE _to_version IS NULL"""

PSEUDONYMIZE_NAMES_SQL = _HASHED_SQL.format(k=_K_SQL, base=PURGE_HISTORY_SQL)


def pseudonymize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purged history after replacing every live customer name with its SHA-256 hash."""
    hist, k = _deleted(spark, base_dir)
    return _hash_names(hs.purge(hist, k + 1), k + 2)


CHANGE_HISTORY_SQL = f"""
WITH h AS ({_HASHED_SQL.format(k=_K_SQL, base=DELETE_CUSTOMER_ROWS_SQL)}),
e AS (SELECT _from_version AS version, 1 AS a, 0 AS r FROM h
      UNION ALL SELECT _to_version, 0, 1 FROM h WHERE _to_version IS NOT NULL),
c AS (SELECT version, SUM(a) AS rows_added, SUM(r) AS rows_removed FROM e GROUP BY version),
v AS (SELECT CAST(range AS INTEGER) AS version FROM range(0, (SELECT MAX(version) FROM c) + 1))
SELECT v.version,
       CASE WHEN v.version = 0 THEN 'CREATE'
            WHEN COALESCE(rows_added, 0) > 0 AND COALESCE(rows_removed, 0) > 0 THEN 'UPDATE'
            WHEN COALESCE(rows_removed, 0) > 0 THEN 'DELETE' ELSE 'WRITE' END AS operation,
       CAST(COALESCE(rows_added, 0) AS BIGINT) AS rows_added,
       CAST(COALESCE(rows_removed, 0) AS BIGINT) AS rows_removed
FROM v LEFT JOIN c ON v.version = c.version"""


def change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per version of the unpurged sales history: operation, rows added and removed."""
    hist, k = _deleted(spark, base_dir)
    return hs.change_history(_hash_names(hist, k + 2), latest=k + 2)


SALES_TABLE_LIFECYCLE_SQL = f"""
SELECT * EXCLUDE (_from_version, _to_version) FROM ({PSEUDONYMIZE_NAMES_SQL}) WHERE _to_version IS NULL"""


def sales_table_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily table's whole lifecycle on saved tables; returns the final version.

    Creates the table from the first load day and appends the others, then
    deletes the busiest customer, purges the versions before that, and hashes
    the names. The table ``daily_sales`` lies in a database of its own, where
    ``daily_sales_columns`` and ``daily_sales_changes`` describe the table and its
    history.
    """
    database = ensure_database(spark, f"lifecycle_{uuid.uuid4().hex[:12]}")
    grow_table(spark, raw_rows(spark, base_dir), f"`{database}`.`daily_sales_loads`")
    grown = spark.table(f"`{database}`.`daily_sales_loads`").withColumn(hs.TO, F.lit(None).cast("int"))
    columns = [c for c in grown.columns if c not in (hs.FROM, hs.TO)]
    table = HistoryTable.create(grown.select(*columns, hs.FROM, hs.TO), f"`{database}`.`daily_sales`")

    customer = sr.busiest_customer(raw_rows(spark, base_dir), "customer_id")
    deleted = table.delete_where(F.col("CustomerID") == customer)
    sinks.publish(hs.change_history(_hash_names(table.rows(), deleted + 1), latest=deleted + 1), "daily_sales_changes",
                  database)
    table.purge(deleted)
    table.update_set({"CustomerName": pseudonymize("CustomerName")})
    sinks.publish(hs.describe_columns(table.read()), "daily_sales_columns", database)
    return table.read()


def grow_table(spark: SparkSession, raw: DataFrame, table: str) -> list[tuple]:
    """Create ``table`` from the first load of raw sales rows and append each later load.

    The rows are typed in the daily layout, and say which load they came with
    in ``_from_version``. A load has ExtraField only if one of its rows does;
    the first such load adds that column to the table. Fails, changing nothing,
    if the table exists. Returns date, rows added, rows in all and number of
    columns (without ``_from_version``) after each load.
    """
    if spark.catalog.tableExists(table.replace("`", "")):
        raise ValueError(f"table {table} exists")
    staged, extra = run_dir(spark, "daily_loads"), "ExtraField"
    rows = _typed_history(hs.append_loads(raw, LOAD_KEYS)).drop(hs.TO)
    rows.write.partitionBy(hs.FROM).parquet(staged)
    # One row per load day reaches the driver.
    loads = (spark.read.schema(rows.schema).parquet(staged).groupBy(hs.FROM)
             .agg(F.first(F.make_date(*(F.col(c).cast("int") for c in ("Year", "Month", "Day")))), F.count(F.lit(1)),
                  F.count(extra) > 0).orderBy(hs.FROM).collect())
    figures, total, layout = [], 0, rows.drop(hs.FROM).schema
    for version, day, added, has_extra in loads:
        load = spark.read.schema(layout).parquet(f"{staged}/{hs.FROM}={version}").withColumn(hs.FROM, F.lit(version))
        load = load if has_extra else load.drop(extra)
        if total:
            sinks.append_evolving(load, table)
        else:
            sinks.create_table(load, table)
        total += added
        figures.append((day, added, total, len(spark.table(table).columns) - 1))
    return figures


GROW_DAILY_SALES_TABLE_SQL = """
WITH d AS (SELECT make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date,
                  COUNT(*) AS n_added, COUNT(row_add) AS extra
           FROM daily_sales_rows GROUP BY ALL)
SELECT load_date, n_added, CAST(SUM(n_added) OVER (ORDER BY load_date) AS BIGINT) AS n_total,
       CAST(CASE WHEN SUM(extra) OVER (ORDER BY load_date) > 0 THEN 24 ELSE 23 END AS INTEGER) AS n_columns
FROM d"""


def grow_daily_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the daily sales table from its first load and append the others; its size after each load."""
    database = ensure_database(spark, f"daily_{uuid.uuid4().hex[:12]}")
    return spark.createDataFrame(grow_table(spark, raw_rows(spark, base_dir), f"`{database}`.`daily_sales`"),
                                 "load_date date, n_added long, n_total long, n_columns int")


# ---------------------------------------------------------------- order numbers

def number_orders(raw: DataFrame, path: str) -> DataFrame:
    """Give every new order of these loads the next number of the sequence saved at ``path``.

    Returns all orders numbered so far: ``order_id``, ``load_date`` (the day of the
    first load that held it) and ``SalesOrderID``. Loads are numbered in date order.
    """
    day = F.make_date(*(F.col(c).cast("int") for c in LOAD_KEYS))
    orders = raw.where("order_id is not null").groupBy("order_id").agg(F.min(day).alias("load_date"))
    return issue_numbers(orders, path, "order_id", [F.col("load_date")], "SalesOrderID")


def number_new_orders(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Lasting numbers of all orders in the daily loads.

    By default the sequence is kept below the shared folder, one for each folder of
    source tables, and a later run goes on from it.
    """
    return number_orders(raw_rows(spark, base_dir), path or lasting_dir(spark, "order_numbers", base_dir))


# ---------------------------------------------------------------- customer dimension

def _observations(raw: DataFrame, key: str, attributes: dict[str, str]) -> DataFrame:
    """One observation of each ``key`` per load day, from the day's row with the largest row id."""
    renamed = raw.select(key, *[F.col(a).alias(b) for a, b in attributes.items()],
                         F.make_date(F.col("year").cast("int"), F.col("month").cast("int"),
                                     F.col("day").cast("int")).alias("_load_day"),
                         F.col("row_id").try_cast("long").alias("_rid"))
    return scd2.observations(renamed, key, list(attributes.values()), F.col("_load_day"), F.col("_rid"))


def customer_observations(raw: DataFrame) -> DataFrame:
    """One observation of each customer per load day."""
    return _observations(raw, "customer_id", CUSTOMER_ATTRIBUTES).withColumnRenamed("customer_id", "CustomerID")


def customer_dimension(raw: DataFrame) -> DataFrame:
    """All versions of every customer in the raw rows."""
    return scd2.build(customer_observations(raw), "CustomerID", list(CUSTOMER_ATTRIBUTES.values()), "CustomerKey")


BUILD_PRODUCT_SCD2_SQL = """
WITH o AS (SELECT product_id AS ProductId, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d,
                  arg_max({'n': product_name, 'c': category, 's': sub_category}, TRY_CAST(row_id AS BIGINT)) AS a
           FROM daily_sales_rows GROUP BY 1, 2),
p AS (SELECT *, LAG(a) OVER w AS pa, LAG(d) OVER w AS pd FROM o WINDOW w AS (PARTITION BY ProductId ORDER BY d)),
s AS (SELECT ProductId, d, a FROM p WHERE pd IS NULL OR a IS DISTINCT FROM pa)
SELECT ROW_NUMBER() OVER (ORDER BY ProductId COLLATE "C", d) AS ProductKey, ProductId, a.n AS ProductName,
       a.c AS ProductCategoryName, a.s AS ProductSubCategoryName, CAST(d AS TIMESTAMP) AS ValidFrom,
       CAST(LEAD(d) OVER w AS TIMESTAMP) AS ValidTo,
       CAST(CASE WHEN LEAD(d) OVER w IS NULL THEN 1 ELSE 0 END AS BIGINT) AS IsCurrent
FROM s WINDOW w AS (PARTITION BY ProductId ORDER BY d)"""


def product_observations(raw: DataFrame) -> DataFrame:
    """One observation of each product per load day."""
    return _observations(raw, "product_id", PRODUCT_ATTRIBUTES).withColumnRenamed("product_id", "ProductId")


def product_dimension(raw: DataFrame) -> DataFrame:
    """All versions of every product in the raw rows."""
    return scd2.build(product_observations(raw), "ProductId", list(PRODUCT_ATTRIBUTES.values()), "ProductKey")


def build_product_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """A type 2 product dimension from the daily sales rows."""
    return product_dimension(raw_rows(spark, base_dir))


_OBS_SQL = """
SELECT customer_id AS CustomerID, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS d,
       arg_max({{'customer_name': customer_name, 'segment': segment, 'country': country, 'region': region,
                'state': state, 'city': city, 'postal_code': postal_code}},
               TRY_CAST(row_id AS BIGINT)) AS a
FROM daily_sales_rows {where} GROUP BY 1, 2"""


def _scd2_sql(where: str = "") -> str:
    return f"""
WITH o AS ({_OBS_SQL.format(where=where)}),
p AS (SELECT *, LAG(a) OVER (PARTITION BY CustomerID ORDER BY d) AS pa,
             LAG(d) OVER (PARTITION BY CustomerID ORDER BY d) AS pd FROM o),
s AS (SELECT CustomerID, d, a FROM p WHERE pd IS NULL OR a IS DISTINCT FROM pa)
SELECT ROW_NUMBER() OVER (ORDER BY CustomerID COLLATE "C", d) AS CustomerKey, CustomerID,
       a.customer_name AS CustomerName, a.segment AS CustomerSegmentName, a.country AS CustomerCountryName,
       a.region AS CustomerRegionName, a.state AS CustomerStateName, a.city AS CustomerCityName,
       a.postal_code AS CustomerPostalCode, CAST(d AS TIMESTAMP) AS ValidFrom,
       CAST(LEAD(d) OVER (PARTITION BY CustomerID ORDER BY d) AS TIMESTAMP) AS ValidTo,
       CAST(CASE WHEN LEAD(d) OVER (PARTITION BY CustomerID ORDER BY d) IS NULL THEN 1 ELSE 0 END AS BIGINT)
         AS IsCurrent
FROM s"""


BUILD_CUSTOMER_SCD2_SQL = _scd2_sql()


def build_customer_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """A type 2 customer dimension from the daily sales rows."""
    return customer_dimension(raw_rows(spark, base_dir))


MERGE_SPLIT_DAY = "2020-11-01"


def merge_customer_scd2_increment(spark: SparkSession, base_dir: str, split_day: str = MERGE_SPLIT_DAY) -> DataFrame:
    """Build the dimension from loads before ``split_day``, then merge the later loads into it.

    The merged dimension is written as one new table version.
    """
    raw = raw_rows(spark, base_dir)
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    before = raw.filter(day < F.lit(split_day).cast("date"))
    after = raw.filter(day >= F.lit(split_day).cast("date"))
    out = run_dir(spark, "merge_customer_scd2_increment")
    sinks.write_overwrite(customer_dimension(before), f"{out}/dim_customer_v0")
    existing = spark.read.parquet(f"{out}/dim_customer_v0")
    merged = scd2.merge(existing, customer_observations(after), "CustomerID",
                        list(CUSTOMER_ATTRIBUTES.values()), "CustomerKey")
    sinks.write_overwrite(merged, f"{out}/dim_customer_v1")
    return spark.read.parquet(f"{out}/dim_customer_v1")


# ---------------------------------------------------------------- calendar

DATE_DIMENSION_SQL = """
WITH b AS (SELECT LEAST(MIN(OrderDateKey), MIN(ShipDateKey)) AS lo, GREATEST(MAX(OrderDateKey), MAX(ShipDateKey)) AS hi
           FROM fact_receiptline),
days AS (SELECT CAST(generate_series AS DATE) AS d FROM b,
         generate_series(CAST(strptime(CAST(lo AS VARCHAR), '%Y%m%d') AS DATE),
                         CAST(strptime(CAST(hi AS VARCHAR), '%Y%m%d') AS DATE), INTERVAL 1 DAY))
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS DateKey, CAST(d AS TIMESTAMP) AS Date,
       CAST(day(d) AS BIGINT) AS Day,
       CASE WHEN day(d) % 100 BETWEEN 11 AND 13 THEN 'th' WHEN day(d) % 10 = 1 THEN 'st'
            WHEN day(d) % 10 = 2 THEN 'nd' WHEN day(d) % 10 = 3 THEN 'rd' ELSE 'th' END AS DaySuffix,
       CAST(dayofweek(d) + 1 AS BIGINT) AS Weekday, dayname(d) AS WeekDayName,
       CAST((day(d) - 1) // 7 + 1 AS BIGINT) AS DOWInMonth, CAST(dayofyear(d) AS BIGINT) AS DayOfYear,
       CAST(floor((day(d) + dayofweek(date_trunc('month', d)) - 1) / 7) + 1 AS BIGINT) AS WeekOfMonth,
       CAST(floor((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) / 7) + 1 AS BIGINT) AS WeekOfYear,
       CAST(week(d) AS BIGINT) AS ISOWeekOfYear, CAST(month(d) AS BIGINT) AS Month, monthname(d) AS MonthName,
       CAST(quarter(d) AS BIGINT) AS Quarter, 'Q' || quarter(d) AS QuarterName, CAST(year(d) AS BIGINT) AS Year,
       strftime(d, '%m%Y') AS MMYYYY, strftime(d, '%b %Y') AS MonthYear,
       CAST(date_trunc('month', d) AS TIMESTAMP) AS FirstDayOfMonth, CAST(last_day(d) AS TIMESTAMP) AS LastDayOfMonth,
       CAST(date_trunc('quarter', d) AS TIMESTAMP) AS FirstDayOfQuarter,
       CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS TIMESTAMP) AS LastDayOfQuarter,
       CAST(date_trunc('year', d) AS TIMESTAMP) AS FirstDayOfYear,
       CAST(date_trunc('year', d) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS TIMESTAMP) AS LastDayOfYear,
       CAST(date_trunc('month', d) + INTERVAL 1 MONTH AS TIMESTAMP) AS FirstDayOfNextMonth,
       CAST(date_trunc('year', d) + INTERVAL 1 YEAR AS TIMESTAMP) AS FirstDayOfNextYear
FROM days"""


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar dimension over the facts' order and ship dates."""
    return date_dimension_from_facts(read_table(spark, base_dir, "fact_receiptline"),
                                     ["OrderDateKey", "ShipDateKey"])
