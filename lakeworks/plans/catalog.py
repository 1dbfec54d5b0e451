"""Relational catalog jobs: products, categories, models, descriptions and orders.

The catalog's tables declare keys, lengths and range rules. The jobs below
read the tables from a folder of Parquet files and check those declarations
over whole tables, derive the catalog's views, and prepare order loads.
The same question in SQL for DuckDB stands beside each job whose result is
fixed; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import catalog as cat
from lakeworks.operators import integrity as ig
from lakeworks.sources import sinks
from lakeworks.sources.tables import read_table, run_dir

# Declared column rules: required columns and maximum string lengths.
PRODUCT_COLUMNS = ig.ColumnSpec(
    table="catalog_product", key="ProductID",
    required=["ProductID", "ProductNumber", "StandardCost", "ListPrice", "SellStartDate", "rowguid",
              "ModifiedDate"],
    max_lengths={"Name": 50, "ProductNumber": 25, "Color": 15, "Size": 5, "ThumbnailPhotoFileName": 50})
ORDER_HEADER_COLUMNS = ig.ColumnSpec(
    table="order_header", key="SalesOrderID",
    required=["SalesOrderID", "RevisionNumber", "OrderDate", "DueDate", "Status", "CustomerID", "ShipMethod",
              "SubTotal", "TaxAmt", "Freight", "rowguid", "ModifiedDate"],
    max_lengths={"PurchaseOrderNumber": 25, "AccountNumber": 15, "ShipMethod": 50,
                 "CreditCardApprovalCode": 15})

# Declared primary and unique keys per table.
UNIQUE_KEYS = {
    "catalog_product": [["ProductID"], ["Name"], ["ProductNumber"], ["rowguid"]],
    "product_category": [["ProductCategoryID"], ["Name"], ["rowguid"]],
    "product_model": [["ProductModelID"], ["Name"], ["rowguid"]],
    "product_description": [["ProductDescriptionID"], ["rowguid"]],
    "model_description": [["ProductModelID", "ProductDescriptionID", "Culture"], ["rowguid"]],
    "order_header": [["SalesOrderID"], ["rowguid"]],
    "order_detail": [["SalesOrderID", "SalesOrderDetailID"], ["rowguid"]],
}

# Declared foreign keys: (child table, column, parent table, parent column, child key).
FOREIGN_KEYS = [
    ("catalog_product", "ProductCategoryID", "product_category", "ProductCategoryID", "ProductID"),
    ("catalog_product", "ProductModelID", "product_model", "ProductModelID", "ProductID"),
    ("product_category", "ParentProductCategoryID", "product_category", "ProductCategoryID",
     "ProductCategoryID"),
    ("model_description", "ProductModelID", "product_model", "ProductModelID", "ProductDescriptionID"),
    ("model_description", "ProductDescriptionID", "product_description", "ProductDescriptionID",
     "ProductDescriptionID"),
    ("order_detail", "SalesOrderID", "order_header", "SalesOrderID", "SalesOrderDetailID"),
    ("order_detail", "ProductID", "catalog_product", "ProductID", "SalesOrderDetailID"),
]


def product_rules() -> dict:
    c = F.col
    return {"cost_nonnegative": c("StandardCost") >= 0, "price_nonnegative": c("ListPrice") >= 0,
            "weight_positive": c("Weight") > 0, "sell_dates": c("SellEndDate") >= c("SellStartDate")}


def order_header_rules() -> dict:
    c = F.col
    return {"due_date": c("DueDate") >= c("OrderDate"), "ship_date": c("ShipDate") >= c("OrderDate"),
            "status_range": c("Status").between(0, 8), "subtotal_nonnegative": c("SubTotal") >= 0,
            "tax_nonnegative": c("TaxAmt") >= 0, "freight_nonnegative": c("Freight") >= 0}


def order_detail_rules() -> dict:
    c = F.col
    return {"qty_positive": c("OrderQty") > 0, "unitprice_nonnegative": c("UnitPrice") >= 0,
            "discount_nonnegative": c("UnitPriceDiscount") >= 0}


# Relational column types of order headers: (name, type, declared length of strings that are cut).
ORDER_HEADER_MAPPING = [
    ("SalesOrderID", "bigint", None), ("RevisionNumber", "smallint", None),
    ("OrderDate", "timestamp_ntz", None), ("DueDate", "timestamp_ntz", None),
    ("ShipDate", "timestamp_ntz", None), ("Status", "smallint", None), ("OnlineOrderFlag", "boolean", None),
    ("PurchaseOrderNumber", "string", 25), ("AccountNumber", "string", 15), ("CustomerID", "bigint", None),
    ("ShipToAddressID", "bigint", None), ("BillToAddressID", "bigint", None), ("ShipMethod", "string", 50),
    ("CreditCardApprovalCode", "string", 15), ("SubTotal", "decimal(19,4)", None),
    ("TaxAmt", "decimal(19,4)", None), ("Freight", "decimal(19,4)", None), ("Comment", "string", None),
    ("rowguid", "string", None), ("ModifiedDate", "timestamp_ntz", None),
]
ORDER_HEADER_TYPES = [(n, t) for n, t, _ in ORDER_HEADER_MAPPING]


# ---------------------------------------------------------------- views

PRODUCT_DESCRIPTIONS_SQL = """
SELECT p.ProductID, p.Name, m.Name AS ProductModel, b.Culture, d.Description
FROM catalog_product p
JOIN product_model m ON p.ProductModelID = m.ProductModelID
JOIN model_description b ON m.ProductModelID = b.ProductModelID
JOIN product_description d ON b.ProductDescriptionID = d.ProductDescriptionID"""


def product_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with its model and each culture's description."""
    return cat.product_descriptions(read_table(spark, base_dir, "catalog_product"),
                                    read_table(spark, base_dir, "product_model"),
                                    read_table(spark, base_dir, "model_description"),
                                    read_table(spark, base_dir, "product_description"))


CATEGORY_TREE_SQL = """
WITH RECURSIVE reached (ProductCategoryID, ProductCategoryName, ParentProductCategoryName, depth) AS (
  SELECT ProductCategoryID, Name, CAST(NULL AS VARCHAR), 0 FROM product_category
  WHERE ParentProductCategoryID IS NULL
  UNION ALL
  SELECT c.ProductCategoryID, c.Name, r.ProductCategoryName, r.depth + 1
  FROM product_category c JOIN reached r ON c.ParentProductCategoryID = r.ProductCategoryID)
SELECT ProductCategoryID, ProductCategoryName, ParentProductCategoryName FROM reached WHERE depth > 0"""


def category_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category below a root with its parent's name."""
    return cat.category_tree(read_table(spark, base_dir, "product_category"))


DESCRIBED_MODELS_SQL = """
SELECT b.ProductModelID, m.Name
FROM (SELECT DISTINCT ProductModelID FROM model_description) b
LEFT JOIN product_model m ON b.ProductModelID = m.ProductModelID
ORDER BY b.ProductModelID"""


def described_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models with at least one description, by id."""
    return cat.described_models(read_table(spark, base_dir, "product_model"),
                                read_table(spark, base_dir, "model_description"))


MODEL_DESCRIPTION_LIST_SQL = """
SELECT DISTINCT m.Name, d.Description, d.ModifiedDate
FROM product_model m
JOIN model_description b ON m.ProductModelID = b.ProductModelID
JOIN product_description d ON b.ProductDescriptionID = d.ProductDescriptionID
ORDER BY d.Description"""


def model_description_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct model names with their descriptions and modification times."""
    return cat.model_description_list(read_table(spark, base_dir, "product_model"),
                                      read_table(spark, base_dir, "model_description"),
                                      read_table(spark, base_dir, "product_description"))


ORDER_STATUS_TEXT_SQL = """
SELECT SalesOrderID, Status,
       CASE Status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
                   WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled'
                   ELSE '** Invalid **' END AS StatusText
FROM order_header"""


def order_status_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order header's status spelled out."""
    return cat.order_status_text(read_table(spark, base_dir, "order_header"))


# ---------------------------------------------------------------- checks

CHECK_COLUMNS_SQL = """
WITH p AS (
  SELECT ProductID AS row_key, UNNEST([
    CASE WHEN ProductID IS NULL THEN {'c': 'ProductID', 'r': 'not_null'} END,
    CASE WHEN ProductNumber IS NULL THEN {'c': 'ProductNumber', 'r': 'not_null'} END,
    CASE WHEN StandardCost IS NULL THEN {'c': 'StandardCost', 'r': 'not_null'} END,
    CASE WHEN ListPrice IS NULL THEN {'c': 'ListPrice', 'r': 'not_null'} END,
    CASE WHEN SellStartDate IS NULL THEN {'c': 'SellStartDate', 'r': 'not_null'} END,
    CASE WHEN rowguid IS NULL THEN {'c': 'rowguid', 'r': 'not_null'} END,
    CASE WHEN ModifiedDate IS NULL THEN {'c': 'ModifiedDate', 'r': 'not_null'} END,
    CASE WHEN length(Name) > 50 THEN {'c': 'Name', 'r': 'max_length'} END,
    CASE WHEN length(ProductNumber) > 25 THEN {'c': 'ProductNumber', 'r': 'max_length'} END,
    CASE WHEN length(Color) > 15 THEN {'c': 'Color', 'r': 'max_length'} END,
    CASE WHEN length(Size) > 5 THEN {'c': 'Size', 'r': 'max_length'} END,
    CASE WHEN length(ThumbnailPhotoFileName) > 50 THEN {'c': 'ThumbnailPhotoFileName', 'r': 'max_length'} END
  ]) AS f FROM catalog_product),
h AS (
  SELECT SalesOrderID AS row_key, UNNEST([
    CASE WHEN SalesOrderID IS NULL THEN {'c': 'SalesOrderID', 'r': 'not_null'} END,
    CASE WHEN RevisionNumber IS NULL THEN {'c': 'RevisionNumber', 'r': 'not_null'} END,
    CASE WHEN OrderDate IS NULL THEN {'c': 'OrderDate', 'r': 'not_null'} END,
    CASE WHEN DueDate IS NULL THEN {'c': 'DueDate', 'r': 'not_null'} END,
    CASE WHEN Status IS NULL THEN {'c': 'Status', 'r': 'not_null'} END,
    CASE WHEN CustomerID IS NULL THEN {'c': 'CustomerID', 'r': 'not_null'} END,
    CASE WHEN ShipMethod IS NULL THEN {'c': 'ShipMethod', 'r': 'not_null'} END,
    CASE WHEN SubTotal IS NULL THEN {'c': 'SubTotal', 'r': 'not_null'} END,
    CASE WHEN TaxAmt IS NULL THEN {'c': 'TaxAmt', 'r': 'not_null'} END,
    CASE WHEN Freight IS NULL THEN {'c': 'Freight', 'r': 'not_null'} END,
    CASE WHEN rowguid IS NULL THEN {'c': 'rowguid', 'r': 'not_null'} END,
    CASE WHEN ModifiedDate IS NULL THEN {'c': 'ModifiedDate', 'r': 'not_null'} END,
    CASE WHEN length(PurchaseOrderNumber) > 25 THEN {'c': 'PurchaseOrderNumber', 'r': 'max_length'} END,
    CASE WHEN length(AccountNumber) > 15 THEN {'c': 'AccountNumber', 'r': 'max_length'} END,
    CASE WHEN length(ShipMethod) > 50 THEN {'c': 'ShipMethod', 'r': 'max_length'} END,
    CASE WHEN length(CreditCardApprovalCode) > 15 THEN {'c': 'CreditCardApprovalCode', 'r': 'max_length'} END
  ]) AS f FROM order_header)
SELECT 'catalog_product' AS table_name, row_key, f.c AS column_name, f.r AS rule FROM p WHERE f IS NOT NULL
UNION ALL
SELECT 'order_header', row_key, f.c, f.r FROM h WHERE f IS NOT NULL"""


def check_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls in required columns and over-long strings in products and order headers."""
    return ig.check_columns(read_table(spark, base_dir, "catalog_product"), PRODUCT_COLUMNS).unionByName(
        ig.check_columns(read_table(spark, base_dir, "order_header"), ORDER_HEADER_COLUMNS))


def _unique_sql() -> str:
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        for key in keys:
            norm = [f"rtrim(lower(CAST({c} AS VARCHAR)))" for c in key]
            value = norm[0] if len(key) == 1 else "concat_ws('|', " + ", ".join(norm) + ")"
            parts.append(
                f"SELECT '{table}' AS table_name, '{'+'.join(key)}' AS key_name, {value} AS key_value, "
                f"COUNT(*) AS n FROM {table} GROUP BY {', '.join(norm)} HAVING COUNT(*) > 1")
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_KEYS_SQL = _unique_sql()


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values held more than once under the catalog's and orders' keys."""
    out = None
    for table, keys in UNIQUE_KEYS.items():
        found = ig.check_unique_keys(read_table(spark, base_dir, table), table, keys)
        out = found if out is None else out.unionByName(found)
    return out


CHECK_RULES_SQL = """
WITH p AS (SELECT ProductID AS k, UNNEST([
    CASE WHEN NOT (StandardCost >= 0) THEN 'cost_nonnegative' END,
    CASE WHEN NOT (ListPrice >= 0) THEN 'price_nonnegative' END,
    CASE WHEN NOT (Weight > 0) THEN 'weight_positive' END,
    CASE WHEN NOT (SellEndDate >= SellStartDate) THEN 'sell_dates' END]) AS r FROM catalog_product),
h AS (SELECT SalesOrderID AS k, UNNEST([
    CASE WHEN NOT (DueDate >= OrderDate) THEN 'due_date' END,
    CASE WHEN NOT (ShipDate >= OrderDate) THEN 'ship_date' END,
    CASE WHEN NOT (Status BETWEEN 0 AND 8) THEN 'status_range' END,
    CASE WHEN NOT (SubTotal >= 0) THEN 'subtotal_nonnegative' END,
    CASE WHEN NOT (TaxAmt >= 0) THEN 'tax_nonnegative' END,
    CASE WHEN NOT (Freight >= 0) THEN 'freight_nonnegative' END]) AS r FROM order_header),
d AS (SELECT SalesOrderDetailID AS k, UNNEST([
    CASE WHEN NOT (OrderQty > 0) THEN 'qty_positive' END,
    CASE WHEN NOT (UnitPrice >= 0) THEN 'unitprice_nonnegative' END,
    CASE WHEN NOT (UnitPriceDiscount >= 0) THEN 'discount_nonnegative' END]) AS r FROM order_detail)
SELECT 'catalog_product' AS table_name, k AS row_key, r AS rule_name FROM p WHERE r IS NOT NULL
UNION ALL SELECT 'order_header', k, r FROM h WHERE r IS NOT NULL
UNION ALL SELECT 'order_detail', k, r FROM d WHERE r IS NOT NULL"""


def check_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of products, order headers and order lines that break a range or date rule."""
    return (ig.check_rules(read_table(spark, base_dir, "catalog_product"), "catalog_product", "ProductID",
                           product_rules())
            .unionByName(ig.check_rules(read_table(spark, base_dir, "order_header"), "order_header",
                                        "SalesOrderID", order_header_rules()))
            .unionByName(ig.check_rules(read_table(spark, base_dir, "order_detail"), "order_detail",
                                        "SalesOrderDetailID", order_detail_rules())))


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{col}' AS fk_name, c.{key} AS child_key, c.{col} AS missing_value FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
    for child, col, parent, pcol, key in FOREIGN_KEYS)


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose reference points at a row that does not exist."""
    out = None
    for child, col, parent, pcol, key in FOREIGN_KEYS:
        found = ig.check_foreign_key(read_table(spark, base_dir, child), col,
                                     read_table(spark, base_dir, parent), pcol, f"{child}.{col}", key)
        out = found if out is None else out.unionByName(found)
    return out


DELETE_ORDERS_CASCADE_SQL = """
SELECT d.* FROM order_detail d
WHERE d.SalesOrderID NOT IN (SELECT SalesOrderID FROM order_header WHERE Status = 6)"""


def delete_orders_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete cancelled orders (status 6) with their lines; returns the remaining lines.

    Both remaining tables are written, the lines before the headers, so a
    reader never sees a line whose header is gone.
    """
    headers = read_table(spark, base_dir, "order_header")
    lines = read_table(spark, base_dir, "order_detail")
    kept_headers, kept_lines = ig.delete_cascade(headers, lines, "SalesOrderID", F.col("Status") == 6)
    out = run_dir(spark, "delete_orders_cascade")
    sinks.write_overwrite(kept_lines, f"{out}/order_detail")
    sinks.write_overwrite(kept_headers, f"{out}/order_header")
    return spark.read.parquet(f"{out}/order_detail")


COPY_MAPPED_COLUMNS_SQL = """
SELECT SalesOrderID, RevisionNumber, OrderDate, DueDate, ShipDate, Status, OnlineOrderFlag,
       substring(PurchaseOrderNumber, 1, 25) AS PurchaseOrderNumber,
       substring(AccountNumber, 1, 15) AS AccountNumber, CustomerID, ShipToAddressID, BillToAddressID,
       substring(ShipMethod, 1, 50) AS ShipMethod,
       substring(CreditCardApprovalCode, 1, 15) AS CreditCardApprovalCode,
       SubTotal, TaxAmt, Freight, Comment, rowguid, ModifiedDate
FROM order_header"""


def copy_mapped_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order headers in the relational column types, strings cut to their declared lengths."""
    return cat.copy_mapped(read_table(spark, base_dir, "order_header"), ORDER_HEADER_MAPPING)


# ---------------------------------------------------------------- order loads

def header_defaults(load_time: str) -> dict:
    """Declared defaults of order header columns for a load at ``load_time``."""
    t = F.lit(load_time).cast("timestamp_ntz")
    return {"RevisionNumber": F.lit(0), "OrderDate": t, "Status": F.lit(1), "OnlineOrderFlag": F.lit(True),
            "SubTotal": F.lit(0), "TaxAmt": F.lit(0), "Freight": F.lit(0), "rowguid": F.expr("uuid()"),
            "ModifiedDate": t}


def fill_order_header_defaults(batch: DataFrame, load_time: str) -> DataFrame:
    """A batch of new order headers completed with the declared defaults of omitted columns."""
    return ig.apply_defaults(batch, ORDER_HEADER_TYPES, header_defaults(load_time))


LOG_REJECTS_SQL = """
WITH h AS (SELECT SalesOrderID AS k, UNNEST([
    CASE WHEN NOT (DueDate >= OrderDate) THEN 'due_date' END,
    CASE WHEN NOT (ShipDate >= OrderDate) THEN 'ship_date' END,
    CASE WHEN NOT (Status BETWEEN 0 AND 8) THEN 'status_range' END,
    CASE WHEN NOT (SubTotal >= 0) THEN 'subtotal_nonnegative' END,
    CASE WHEN NOT (TaxAmt >= 0) THEN 'tax_nonnegative' END,
    CASE WHEN NOT (Freight >= 0) THEN 'freight_nonnegative' END]) AS r FROM order_header)
SELECT ROW_NUMBER() OVER (ORDER BY k, r) AS ErrorLogID, TIMESTAMP '2024-01-01 00:00:00' AS ErrorTime,
       'loader' AS UserName, 547 AS ErrorNumber, 16 AS ErrorSeverity, 0 AS ErrorState,
       r AS ErrorProcedure, CAST(NULL AS INTEGER) AS ErrorLine,
       'Rule ' || r || ' failed for order_header ' || k AS ErrorMessage
FROM h WHERE r IS NOT NULL"""

LOAD_TIME = "2024-01-01 00:00:00"


def log_rejects(spark: SparkSession, base_dir: str, load_time: str = LOAD_TIME,
                user: str = "loader", log_path: str | None = None) -> DataFrame:
    """One error-log row per order header and broken rule, appended to the error log table.

    ``log_path`` names the log, which keeps its earlier rows; without it, a new log is started.
    """
    headers = read_table(spark, base_dir, "order_header")
    failures = ig.check_rules(headers, "order_header", "SalesOrderID", order_header_rules())
    rows = ig.error_log_rows(failures, load_time, user)
    log = log_path or f"{run_dir(spark, 'log_rejects')}/error_log"
    sinks.write_append(rows, log)
    return spark.read.parquet(log)


CHECK_PRODUCT_DESCRIPTION_KEY_SQL = f"""
SELECT lower(rtrim(Culture)) AS Culture, ProductID, COUNT(*) AS n
FROM ({PRODUCT_DESCRIPTIONS_SQL}) GROUP BY ALL HAVING COUNT(*) > 1"""


def check_product_description_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Culture and product pairs that more than one product description row holds."""
    return cat.description_key_breaks(product_descriptions(spark, base_dir))


CUSTOMER_INFORMATION_SQL = """
SELECT CustomerID, FirstName, LastName FROM customers
WHERE CustomerID IN (SELECT CustomerID FROM order_header)"""


def customer_information(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, first and last name of every customer who placed an order."""
    return cat.customer_information(read_table(spark, base_dir, "customers"), read_table(spark, base_dir, "order_header"))
