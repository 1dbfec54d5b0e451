"""Sales star schema: facts at receipt-line grain, customer and product dimensions.

Report questions group facts by dimension attributes. Every operator here
aggregates the fact on its dimension keys *before* joining the dimension
(eager aggregation): the fact is shuffled only as map-side partial
aggregates, a hot customer collapses to one row per task, and the join
then runs between tables of dimension size. Calendar attributes are derived
from the yyyyMMdd order key after the fact is reduced to one row per day,
so no date dimension join is needed.

Amounts are summed as exact decimals (see
:func:`lakeworks.functions.aggregates.exact_units`), which makes totals
exact and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.functions.aggregates import exact_units, units_to_double
from lakeworks.functions import calendar as cal

CUSTOMER_ATTRIBUTES = ["CustomerID", "CustomerName", "CustomerSegmentName", "CustomerCountryName",
                       "CustomerRegionName", "CustomerStateName", "CustomerCityName",
                       "CustomerPostalCode"]
PRODUCT_ATTRIBUTES = ["ProductId", "ProductName", "ProductCategoryName", "ProductSubCategoryName"]


@dataclass(frozen=True)
class Star:
    """The star's tables. Dimensions are many-to-one on their surrogate keys."""

    fact: DataFrame
    customer: DataFrame | None = None
    product: DataFrame | None = None


def _units(col: str) -> Column:
    return F.sum(exact_units(col))


def _by_key_then_dim(fact: DataFrame, key: str, dim: DataFrame, attrs: Sequence[str],
                     partial: Sequence[Column]) -> DataFrame:
    """Partial aggregates of the fact per ``key``, with the dimension's ``attrs`` attached.

    Facts whose key has no dimension row keep null attributes (left join).
    """
    reduced = fact.groupBy(key).agg(*partial)
    return reduced.join(dim.select(key, *attrs), key, "left").drop(key)


# ---------------------------------------------------------------- slicing

def year_key_range(key: str | Column, years: Sequence[int]) -> Column:
    """Order-date keys falling in any of ``years``, as plain key ranges.

    Written on the raw key column so that Parquet statistics can skip row groups.
    """
    k = F.col(key) if isinstance(key, str) else key
    cond = None
    for y in years:
        part = k.between(y * 10000 + 101, y * 10000 + 1231)
        cond = part if cond is None else cond | part
    return cond if cond is not None else F.lit(False)


def slice_facts(star: Star, years: Sequence[int] | None = None,
                categories: Sequence[str] | None = None,
                segments: Sequence[str] | None = None) -> DataFrame:
    """Facts restricted by report selections: OR within one selection, AND across them.

    A selection on a dimension attribute keeps facts whose dimension row
    holds one of the values (a semi join on the filtered dimension), so
    facts without a dimension row fail it.
    """
    fact = star.fact
    if years:
        fact = fact.filter(year_key_range("OrderDateKey", years))
    if categories:
        chosen = star.product.filter(F.col("ProductCategoryName").isin(list(categories)))
        fact = fact.join(chosen.select("ProductKey"), "ProductKey", "left_semi")
    if segments:
        chosen = star.customer.filter(F.col("CustomerSegmentName").isin(list(segments)))
        fact = fact.join(chosen.select("CustomerKey"), "CustomerKey", "left_semi")
    return fact


# ---------------------------------------------------------------- grand totals

def total_sales(fact: DataFrame) -> DataFrame:
    """One row: the sum of SalesAmountUSD over all facts, null if none is set."""
    return fact.agg(units_to_double(_units("SalesAmountUSD")).alias("total_sales"))


def distinct_count(dim: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Number of distinct non-null values of ``column``, compared exactly."""
    return dim.agg(F.count_distinct(F.col(column)).cast("long").alias(out))


def distinct_count_by(dim: DataFrame, by: str, column: str, out: str = "n") -> DataFrame:
    """Distinct non-null values of ``column`` per value of ``by``, from the dimension alone."""
    return dim.groupBy(by).agg(F.count_distinct(F.col(column)).cast("long").alias(out))


# ---------------------------------------------------------------- by one dimension

def sum_by_customer(star: Star, by: Sequence[str], measure: str = "SalesAmountUSD",
                    out: str = "sales", fact: DataFrame | None = None) -> DataFrame:
    """Sum of ``measure`` per customer attributes ``by``; unknown customers under null."""
    fact = star.fact if fact is None else fact
    joined = _by_key_then_dim(fact, "CustomerKey", star.customer, by, [_units(measure).alias("_u")])
    return joined.groupBy(*by).agg(units_to_double(F.sum("_u")).alias(out))


def sum_by_product(star: Star, by: Sequence[str], measure: str = "SalesAmountUSD",
                   out: str = "sales") -> DataFrame:
    """Sum of ``measure`` per product attributes ``by``; unknown products under null."""
    joined = _by_key_then_dim(star.fact, "ProductKey", star.product, by, [_units(measure).alias("_u")])
    return joined.groupBy(*by).agg(units_to_double(F.sum("_u")).alias(out))


def _mean(sum_units: Column, n: Column) -> Column:
    return F.try_divide(units_to_double(sum_units), n.cast("double"))


def avg_by_customer(star: Star, by: Sequence[str], measure: str = "SalesAmountUSD",
                    out: str = "avg_sales") -> DataFrame:
    """Mean of ``measure`` per fact with a non-null amount, per customer attributes."""
    joined = _by_key_then_dim(star.fact, "CustomerKey", star.customer, by,
                              [_units(measure).alias("_u"), F.count(measure).alias("_n")])
    return joined.groupBy(*by).agg(_mean(F.sum("_u"), F.sum("_n")).alias(out))


def avg_by_product(star: Star, by: Sequence[str], measure: str = "SalesAmountUSD",
                   out: str = "avg_sales") -> DataFrame:
    """Mean of ``measure`` per fact with a non-null amount, per product attributes."""
    joined = _by_key_then_dim(star.fact, "ProductKey", star.product, by,
                              [_units(measure).alias("_u"), F.count(measure).alias("_n")])
    return joined.groupBy(*by).agg(_mean(F.sum("_u"), F.sum("_n")).alias(out))


def sum_by_product_and_customer(star: Star, product_by: Sequence[str], customer_by: Sequence[str],
                                measure: str = "SalesAmountUSD", out: str = "sales") -> DataFrame:
    """Sum of ``measure`` per product and customer attributes, only combinations with facts."""
    reduced = star.fact.groupBy("ProductKey", "CustomerKey").agg(_units(measure).alias("_u"))
    joined = (reduced
              .join(star.product.select("ProductKey", *product_by), "ProductKey", "left")
              .join(star.customer.select("CustomerKey", *customer_by), "CustomerKey", "left"))
    return joined.groupBy(*product_by, *customer_by).agg(units_to_double(F.sum("_u")).alias(out))


def order_metrics(star: Star, by: Sequence[str]) -> DataFrame:
    """Sales, profit, units, distinct orders and sales per order, per customer attributes.

    Distinct orders do not add up across groups, so the fact is reduced to
    distinct (customer, order) pairs, which carry the partial sums, and the
    orders are counted at the requested grouping.
    """
    reduced = star.fact.groupBy("CustomerKey", "OrderNumber").agg(
        _units("SalesAmountUSD").alias("_s"), _units("ProfitAmountUSD").alias("_p"),
        _units("Quantity").alias("_q"))
    joined = reduced.join(star.customer.select("CustomerKey", *by), "CustomerKey", "left")
    agg = joined.groupBy(*by).agg(
        units_to_double(F.sum("_s")).alias("sales"),
        units_to_double(F.sum("_p")).alias("profit"),
        units_to_double(F.sum("_q")).alias("units"),
        F.count_distinct("OrderNumber").cast("long").alias("orders"))
    return agg.withColumn("avg_order_value",
                          F.try_divide(F.col("sales"), F.nullif(F.col("orders"), F.lit(0)).cast("double")))


def shipping_lead_time(star: Star, by: Sequence[str]) -> DataFrame:
    """Mean calendar days from order date to ship date per customer attributes.

    Keys are turned into dates before subtracting, since yyyyMMdd numbers
    do not subtract across months. Facts without a ship date are left out.
    """
    days = F.datediff(cal.date_from_key("ShipDateKey"), cal.date_from_key("OrderDateKey"))
    shipped = star.fact.filter(F.col("ShipDateKey").isNotNull())
    reduced = (shipped.groupBy("CustomerKey", "OrderDateKey", "ShipDateKey")
               .agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_d", days)
               .groupBy("CustomerKey")
               .agg(F.sum("_n").alias("_n"), F.sum(F.col("_d") * F.col("_n")).alias("_days")))
    joined = reduced.join(star.customer.select("CustomerKey", *by), "CustomerKey", "left")
    return (joined.groupBy(*by)
            .agg(F.sum("_n").cast("long").alias("n_lines"), F.sum("_days").alias("_days"))
            .withColumn("avg_lead_days", F.col("_days") / F.col("n_lines"))
            .drop("_days"))


# ---------------------------------------------------------------- calendar

def _daily(fact: DataFrame, *partial: Column) -> DataFrame:
    """Facts reduced to one row per order day, with the order date attached."""
    return (fact.groupBy("OrderDateKey").agg(*partial)
            .withColumn("OrderDate", cal.date_from_key("OrderDateKey")))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Sales per calendar month: FirstDayOfMonth, MonthYear, sales."""
    daily = _daily(fact, _units("SalesAmountUSD").alias("_u"))
    month = F.trunc("OrderDate", "month")
    return (daily.groupBy(cal.midnight(month).alias("FirstDayOfMonth"),
                          cal.month_year_label(month).alias("MonthYear"))
            .agg(units_to_double(F.sum("_u")).alias("sales")))


def orders_by_month(fact: DataFrame) -> DataFrame:
    """Distinct order numbers per month label.

    Lines are reduced to distinct (yyyyMM, order) pairs in one shuffle and
    counted per month in a second, small one; the label is computed once
    per month instead of once per line.
    """
    month = F.floor(F.col("OrderDateKey") / 100).cast("long")
    pairs = fact.select(month.alias("_ym"), "OrderNumber").distinct()
    per_month = pairs.groupBy("_ym").agg(F.count("OrderNumber").alias("_n"))
    first_day = cal.date_from_key(F.col("_ym") * 100 + 1)
    return (per_month.groupBy(cal.month_year_label(first_day).alias("MonthYear"))
            .agg(F.sum("_n").cast("long").alias("n_orders")))


def quarterly_sales_trend(fact: DataFrame) -> DataFrame:
    """Sales per calendar quarter: Year, QuarterName, FirstDayOfQuarter, sales."""
    daily = _daily(fact, _units("SalesAmountUSD").alias("_u"))
    return (daily.groupBy(F.year("OrderDate").cast("int").alias("Year"),
                          cal.quarter_name("OrderDate").alias("QuarterName"),
                          cal.midnight(cal.first_day_of_quarter("OrderDate")).alias("FirstDayOfQuarter"))
            .agg(units_to_double(F.sum("_u")).alias("sales")))


def sales_by_weekday(fact: DataFrame) -> DataFrame:
    """Sales per weekday, 1 Sunday to 7 Saturday, with the weekday's name."""
    daily = _daily(fact, _units("SalesAmountUSD").alias("_u"))
    return (daily.groupBy(F.dayofweek("OrderDate").cast("int").alias("Weekday"),
                          cal.weekday_name("OrderDate").alias("WeekDayName"))
            .agg(units_to_double(F.sum("_u")).alias("sales")))


def sales_by_iso_week(fact: DataFrame) -> DataFrame:
    """Sales per ISO year and ISO week."""
    daily = _daily(fact, _units("SalesAmountUSD").alias("_u"))
    return (daily.groupBy(cal.iso_year("OrderDate").alias("iso_year"),
                          cal.iso_week("OrderDate").alias("iso_week"))
            .agg(units_to_double(F.sum("_u")).alias("sales")))


def default_measures(fact: DataFrame) -> DataFrame:
    """Per order year: sums of the five numeric facts and counts of line ids and ship dates."""
    year = F.floor(F.col("OrderDateKey") / 10000).cast("int")
    return (fact.groupBy(year.alias("Year"))
            .agg(units_to_double(_units("SalesAmountUSD")).alias("SalesAmountUSD"),
                 units_to_double(_units("DiscountAmountUSD")).alias("DiscountAmountUSD"),
                 units_to_double(_units("ProfitAmountUSD")).alias("ProfitAmountUSD"),
                 units_to_double(_units("DiscountPercentage")).alias("DiscountPercentage"),
                 units_to_double(_units("Quantity")).alias("Quantity"),
                 F.count("ReceiptLineId").cast("long").alias("n_receipt_lines"),
                 F.count("ShipDateKey").cast("long").alias("n_ship_dates")))


def monthly_ytd_sales(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total that restarts every year.

    The window runs over one row per month, partitioned by year.
    """
    daily = _daily(fact, _units("SalesAmountUSD").alias("_u"))
    monthly = daily.groupBy(F.year("OrderDate").cast("int").alias("Year"),
                            F.month("OrderDate").cast("int").alias("Month")).agg(F.sum("_u").alias("_u"))
    running = Window.partitionBy("Year").orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    # A month whose amounts are all null adds nothing to the running total.
    return monthly.select(
        "Year", "Month",
        units_to_double("_u").alias("MonthlySales"),
        units_to_double(F.sum(F.coalesce("_u", F.lit(0))).over(running)).alias("CumulativeTotal"))


def slicer_values(star: Star) -> DataFrame:
    """Values of the year selector (order years as text) and the segment selector."""
    years = (star.fact.select(F.floor(F.col("OrderDateKey") / 10000).cast("long").cast("string").alias("value"))
             .distinct().withColumn("slicer", F.lit("Year")))
    segments = (star.customer.select(F.col("CustomerSegmentName").alias("value"))
                .distinct().withColumn("slicer", F.lit("Segment")))
    return years.select("slicer", "value").unionByName(segments.select("slicer", "value"))


# ---------------------------------------------------------------- rollups

def _rollup_levels(finest: DataFrame, columns: Sequence[str], units: str) -> DataFrame:
    """Roll the finest groups up level by level; ``level`` counts the grouped columns."""
    level = sum((1 - F.grouping(c) for c in columns), F.lit(0))
    return (finest.rollup(*columns)
            .agg(F.sum(units).alias("_u"), level.cast("int").alias("level"))
            .select("level", *columns, units_to_double("_u").alias("sales")))


def geography_rollup(star: Star) -> DataFrame:
    """Sales at each level of country, region, state, city, postal code, and in total."""
    cols = ["CustomerCountryName", "CustomerRegionName", "CustomerStateName",
            "CustomerCityName", "CustomerPostalCode"]
    joined = _by_key_then_dim(star.fact, "CustomerKey", star.customer, cols,
                              [_units("SalesAmountUSD").alias("_u")])
    finest = joined.groupBy(*cols).agg(F.sum("_u").alias("_u"))
    return _rollup_levels(finest, cols, "_u")


def product_rollup(star: Star) -> DataFrame:
    """Sales at each level of category, subcategory and product name, and in total."""
    cols = ["ProductCategoryName", "ProductSubCategoryName", "ProductName"]
    joined = _by_key_then_dim(star.fact, "ProductKey", star.product, cols,
                              [_units("SalesAmountUSD").alias("_u")])
    finest = joined.groupBy(*cols).agg(F.sum("_u").alias("_u"))
    return _rollup_levels(finest, cols, "_u")


def calendar_rollup(fact: DataFrame) -> DataFrame:
    """Sales at each level of year, quarter, month and day, and in total."""
    daily = _daily(fact, _units("SalesAmountUSD").alias("_u"))
    finest = daily.select(F.year("OrderDate").cast("int").alias("Year"),
                          F.quarter("OrderDate").cast("int").alias("Quarter"),
                          F.month("OrderDate").cast("int").alias("Month"),
                          "OrderDate", "_u")
    return _rollup_levels(finest, ["Year", "Quarter", "Month", "OrderDate"], "_u")


# ---------------------------------------------------------------- ranking

def rank_by_measure(groups: DataFrame, label: str, measure: str, position: str = "position") -> DataFrame:
    """Number aggregated groups 1, 2, ... by ``measure`` descending, ties by ``label``.

    Runs on aggregated groups; consecutive numbering is spread over tasks by
    :func:`lakeworks.operators.ids.consecutive_ids`.
    """
    from lakeworks.operators.ids import consecutive_ids

    order = [F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_last()]
    ranked = consecutive_ids(groups, order, position)
    return ranked.select(F.col(position).cast("int").alias(position), label, measure)


# ---------------------------------------------------------------- type 2 lookups

def current_rows(dim: DataFrame, business_key: str, surrogate_key: str) -> DataFrame:
    """One current row per business key: IsCurrent = 1, latest ValidFrom, then the larger surrogate key.

    ``max_by`` over a struct is an ordinary aggregate with map-side partial
    aggregation, so a customer with many versions never lands in one task whole.
    """
    current = dim.filter(F.col("IsCurrent") == 1)
    others = [c for c in current.columns if c != business_key]
    pick = F.max_by(F.struct(*others), F.struct("ValidFrom", surrogate_key))
    return current.groupBy(business_key).agg(pick.alias("_r")).select(business_key, "_r.*")


def sales_by_current_attribute(star: Star, attribute: str) -> DataFrame:
    """Sales per customer attribute as customers stand now, whatever it was at the sale."""
    reduced = star.fact.groupBy("CustomerKey").agg(_units("SalesAmountUSD").alias("_u"))
    keyed = reduced.join(star.customer.select("CustomerKey", "CustomerID"), "CustomerKey", "left")
    now = current_rows(star.customer, "CustomerID", "CustomerKey").select(
        "CustomerID", F.col(attribute).alias("_attr"))
    joined = keyed.join(now, "CustomerID", "left")
    return joined.groupBy(F.col("_attr").alias(attribute)).agg(units_to_double(F.sum("_u")).alias("sales"))


def customer_as_of(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Each fact with the customer's attributes valid on its order date.

    The version lookup runs once per distinct (customer key, order day):
    those pairs are joined to every version of the same business key and
    filtered to ``ValidFrom <= day < ValidTo`` (open end when ValidTo is
    null), the latest ValidFrom winning. The result is joined back to the
    facts on the pair, which spreads even a very large customer over many
    join keys.
    """
    dim = star.customer
    pairs = star.fact.select("CustomerKey", "OrderDateKey").distinct()
    keyed = pairs.join(dim.select("CustomerKey", "CustomerID"), "CustomerKey", "left")
    versions = dim.select(F.col("CustomerID").alias("_vid"), F.col("CustomerKey").alias("_vkey"),
                          "ValidFrom", "ValidTo", *attributes)
    day = cal.midnight(cal.date_from_key("OrderDateKey"))
    cond = ((F.col("CustomerID") == F.col("_vid")) & (F.col("ValidFrom") <= day)
            & (F.col("ValidTo").isNull() | (F.col("ValidTo") > day)))
    matched = keyed.join(versions, cond, "left")
    latest = F.when(F.col("ValidFrom").isNotNull(), F.struct("ValidFrom", "_vkey"))
    best = (matched.groupBy("CustomerKey", "OrderDateKey", "CustomerID")
            .agg(F.max_by(F.struct(*attributes), latest).alias("_a"))
            .select("CustomerKey", "OrderDateKey", "CustomerID", "_a.*"))
    return star.fact.join(best, ["CustomerKey", "OrderDateKey"], "left")


# ---------------------------------------------------------------- first purchases

def first_purchases(star: Star) -> DataFrame:
    """Each customer's earliest fact: earliest OrderDateKey, ties to the smallest ReceiptLineId.

    ``min`` over a struct is computed per surrogate key first and then per
    business key, both with map-side partial aggregation.
    """
    first = F.struct("OrderDateKey", "ReceiptLineId", "SalesAmountUSD", "CustomerKey")
    per_key = star.fact.groupBy("CustomerKey").agg(F.min(first).alias("_f"))
    keyed = per_key.join(star.customer.select("CustomerKey", "CustomerID"), "CustomerKey")
    return (keyed.groupBy("CustomerID").agg(F.min("_f").alias("_f"))
            .select("CustomerID", "_f.ReceiptLineId", "_f.OrderDateKey", "_f.SalesAmountUSD",
                    F.col("_f.CustomerKey").alias("FirstCustomerKey")))


def repeat_purchase_uplift(star: Star, geo: str = "CustomerPostalCode") -> DataFrame:
    """Per ``geo`` of the first purchase: mean percent by which later purchases exceed the first.

    A later purchase is a fact of the same customer dated strictly after the
    first and with an amount. Customers whose first amount is null or zero
    are skipped. Facts are reduced to one row per (customer key, day) with
    summed amounts and counts; per customer the later rows contribute
    ``sum((a - a0) / a0 * 100) = 100 * (S - n * a0) / a0``.
    """
    firsts = (first_purchases(star)
              .filter(F.col("SalesAmountUSD").isNotNull() & (F.col("SalesAmountUSD") != 0))
              .select("CustomerID", F.col("OrderDateKey").alias("_d0"),
                      F.col("SalesAmountUSD").alias("_a0"), "FirstCustomerKey"))
    firsts = firsts.join(star.customer.select(F.col("CustomerKey").alias("FirstCustomerKey"), geo),
                         "FirstCustomerKey", "left").drop("FirstCustomerKey")
    days = (star.fact.filter(F.col("SalesAmountUSD").isNotNull())
            .groupBy("CustomerKey", "OrderDateKey")
            .agg(_units("SalesAmountUSD").alias("_u"), F.count(F.lit(1)).alias("_n"))
            .join(star.customer.select("CustomerKey", "CustomerID"), "CustomerKey"))
    later = (days.join(firsts, "CustomerID")
             .filter(F.col("OrderDateKey") > F.col("_d0"))
             .groupBy("CustomerID", geo, "_a0")
             .agg(F.sum("_u").alias("_u"), F.sum("_n").alias("_n")))
    per_customer = later.withColumn(
        "_pct", F.lit(100.0) * (units_to_double("_u") - F.col("_n") * F.col("_a0")) / F.col("_a0"))
    return (per_customer.groupBy(geo)
            .agg((F.sum("_pct") / F.sum("_n")).alias("avg_uplift_pct"), F.sum("_n").cast("long").alias("n_rows")))


def sales_by_ship_month(fact: DataFrame) -> DataFrame:
    """Sales and receipt lines per ship-date month; facts without a ship date are left out."""
    shipped = fact.filter(F.col("ShipDateKey").isNotNull())
    daily = (shipped.groupBy("ShipDateKey")
             .agg(_units("SalesAmountUSD").alias("_u"), F.count(F.lit(1)).alias("_n"))
             .withColumn("ShipDate", cal.date_from_key("ShipDateKey")))
    month = F.trunc("ShipDate", "month")
    return (daily.groupBy(cal.midnight(month).alias("FirstDayOfMonth"),
                          cal.month_year_label(month).alias("MonthYear"))
            .agg(units_to_double(F.sum("_u")).alias("sales"), F.sum("_n").cast("long").alias("n_lines")))


# ---------------------------------------------------------------- loyalty and baskets

def customer_retention(star: Star) -> DataFrame:
    """Per month of the first purchase, the share of its customers who buy again in each later month.

    All versions of a customer are one customer. Facts shrink to one row per
    customer key and month before they meet the dimension, and a customer then
    holds one entry per month of the calendar at most.
    """
    month = F.expr("OrderDateKey div 10000 * 12 + OrderDateKey div 100 % 100 - 1").cast("int")
    per_key = star.fact.filter(F.col("OrderDateKey").isNotNull()).select("CustomerKey", month.alias("_month")).distinct()
    months = (per_key.join(star.customer.select("CustomerKey", "CustomerID"), "CustomerKey")
              .filter(F.col("CustomerID").isNotNull())
              .groupBy("CustomerID").agg(F.collect_set("_month").alias("_months")))
    active = (months.select(F.array_min("_months").alias("_first"), F.explode("_months").alias("_month"))
              .groupBy("_first", "_month").agg(F.count(F.lit(1)).alias("active_customers")))
    # Every customer of a cohort is active in its first month.
    size = F.max("active_customers").over(Window.partitionBy("_first"))
    return active.select(F.expr("make_date(_first div 12, _first % 12 + 1, 1)").alias("cohort_month"),
                         (F.col("_month") - F.col("_first")).alias("months_since"), size.alias("cohort_size"),
                         "active_customers", (F.col("active_customers") / size).alias("retention"))


def products_bought_together(star: Star) -> DataFrame:
    """Pairs of products that share an order, and how much oftener than by chance (``lift``).

    An order holds a product once, and all versions of a product are one product.
    Pairs are formed within an order only and counted before they are shuffled.
    """
    lines = star.fact.filter(F.col("OrderNumber").isNotNull()).select("OrderNumber", "ProductKey").distinct()
    held = (lines.join(star.product.select("ProductKey", "ProductId"), "ProductKey")
            .filter(F.col("ProductId").isNotNull()).select("OrderNumber", "ProductId").distinct())
    pairs = (held.withColumnRenamed("ProductId", "product_a")
             .join(held.withColumnRenamed("ProductId", "product_b"), "OrderNumber")
             .filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))
    orders = held.groupBy("ProductId").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    all_orders = held.agg(F.count_distinct("OrderNumber").cast("double")).scalar()
    return (pairs.join(orders.toDF("product_a", "_n_a"), "product_a").join(orders.toDF("product_b", "_n_b"), "product_b")
            .select("product_a", "product_b", "n_orders",
                    (F.col("n_orders") * all_orders / (F.col("_n_a") * F.col("_n_b"))).alias("lift")))
