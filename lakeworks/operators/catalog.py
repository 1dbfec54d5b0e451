"""Product catalog views: products with descriptions, the category tree, model lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.tables import shared_dir


def product_descriptions(product: DataFrame, model: DataFrame, bridge: DataFrame,
                         description: DataFrame) -> DataFrame:
    """Every product with its model name and each culture's description (inner joins)."""
    p = product.select("ProductID", "Name", "ProductModelID")
    m = model.select("ProductModelID", F.col("Name").alias("ProductModel"))
    b = bridge.select("ProductModelID", "ProductDescriptionID", "Culture")
    d = description.select("ProductDescriptionID", "Description")
    return (p.join(m, "ProductModelID").join(b, "ProductModelID").join(d, "ProductDescriptionID")
            .select("ProductID", "Name", "ProductModel", "Culture", "Description"))


def category_tree(categories: DataFrame) -> DataFrame:
    """Every category reachable from a root, except the roots, with its parent's name, to any depth.

    Each category points at an ancestor, its parent at first. A round replaces
    that ancestor by the ancestor's own, which doubles the distance, until the
    chain ends at a root (null parent). Chains that end at a missing category
    drop out, and those that never end are cycles: they outlast the rounds that
    the longest possible chain needs.
    """
    shared_dir(categories.sparkSession)  # for the checkpoints
    nodes = categories.select("ProductCategoryID", "ParentProductCategoryID", "Name")
    chains = nodes.select(F.col("ProductCategoryID").alias("id"), F.col("ParentProductCategoryID").alias("up")).checkpoint()
    for _ in range(chains.count().bit_length() + 1):
        if chains.where("up is not null").isEmpty():
            break
        higher = chains.select(F.col("id").alias("_id"), F.col("up").alias("_up"))
        chains = (chains.where("up is null").union(
            chains.join(higher, F.col("up") == F.col("_id")).select("id", F.col("_up").alias("up")))).checkpoint()
    rooted = chains.where("up is null").select(F.col("id").alias("ProductCategoryID"))
    parents = nodes.select(F.col("ProductCategoryID").alias("ParentProductCategoryID"),
                           F.col("Name").alias("ParentProductCategoryName"))
    return (nodes.join(rooted, "ProductCategoryID", "left_semi").join(parents, "ParentProductCategoryID")
            .select("ProductCategoryID", F.col("Name").alias("ProductCategoryName"), "ParentProductCategoryName"))


def description_key_breaks(descriptions: DataFrame) -> DataFrame:
    """Culture and product pairs held by more than one row of ``product_descriptions``, with their number.

    Cultures compare without case and trailing spaces.
    """
    return (descriptions.groupBy(F.lower(F.rtrim("Culture")).alias("Culture"), "ProductID")
            .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def described_models(model: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each model id present in the bridge with the model's name (null if absent), by id."""
    ids = bridge.select("ProductModelID").distinct()
    return (ids.join(model.select("ProductModelID", "Name"), "ProductModelID", "left")
            .orderBy("ProductModelID"))


def model_description_list(model: DataFrame, bridge: DataFrame, description: DataFrame) -> DataFrame:
    """Distinct (model name, description, description modified time), by description."""
    m = model.select("ProductModelID", "Name")
    b = bridge.select("ProductModelID", "ProductDescriptionID")
    d = description.select("ProductDescriptionID", "Description", "ModifiedDate")
    return (m.join(b, "ProductModelID").join(d, "ProductDescriptionID")
            .select("Name", "Description", "ModifiedDate").distinct().orderBy("Description"))


def customer_information(customers: DataFrame, ids: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    """Id, first and last name of the customers asked for; unknown ids give no row."""
    wanted = ids.select(F.col(id_col).alias("CustomerID")).distinct()
    return (customers.select("CustomerID", "FirstName", "LastName")
            .join(wanted, "CustomerID", "left_semi"))


def order_status_text(headers: DataFrame) -> DataFrame:
    """Each order header with its status spelled out."""
    from lakeworks.functions.columns import order_status_text as status_text

    return headers.select("SalesOrderID", "Status", status_text("Status").alias("StatusText"))


def copy_mapped(df: DataFrame, mapping: Sequence[tuple[str, str, int | None]]) -> DataFrame:
    """Select columns into relational types: (name, type, max length or None).

    Strings with a length are cut to it in characters; other columns are cast.
    """
    out = []
    for name, dtype, length in mapping:
        c = F.col(name)
        if length is not None:
            c = F.substring(c.cast("string"), 1, length)
        else:
            c = c.cast(dtype)
        out.append(c.alias(name))
    return df.select(*out)
