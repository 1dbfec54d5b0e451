"""Sales report jobs against the same questions asked in SQL on DuckDB."""

from __future__ import annotations

import pytest

from lakeworks.plans import sales_report as sr
from duck import assert_same_rows

CASES = [
    (sr.total_sales, sr.TOTAL_SALES_SQL),
    (sr.unique_customers, sr.UNIQUE_CUSTOMERS_SQL),
    (sr.distinct_products, sr.DISTINCT_PRODUCTS_SQL),
    (sr.customers_by_region, sr.CUSTOMERS_BY_REGION_SQL),
    (sr.sales_by_segment, sr.SALES_BY_SEGMENT_SQL),
    (sr.profit_by_region, sr.PROFIT_BY_REGION_SQL),
    (sr.sales_by_country, sr.SALES_BY_COUNTRY_SQL),
    (sr.avg_sales_by_segment, sr.AVG_SALES_BY_SEGMENT_SQL),
    (sr.order_metrics, sr.ORDER_METRICS_SQL),
    (sr.shipping_lead_time, sr.SHIPPING_LEAD_TIME_SQL),
    (sr.sales_by_category, sr.SALES_BY_CATEGORY_SQL),
    (sr.sales_by_subcategory, sr.SALES_BY_SUBCATEGORY_SQL),
    (sr.avg_sales_by_category, sr.AVG_SALES_BY_CATEGORY_SQL),
    (sr.sales_by_category_segment, sr.SALES_BY_CATEGORY_SEGMENT_SQL),
    (sr.rank_sales_by_subcategory, sr.RANK_SALES_BY_SUBCATEGORY_SQL),
    (sr.orders_by_month, sr.ORDERS_BY_MONTH_SQL),
    (sr.monthly_sales_trend, sr.MONTHLY_SALES_TREND_SQL),
    (sr.quarterly_sales_trend, sr.QUARTERLY_SALES_TREND_SQL),
    (sr.sales_by_weekday, sr.SALES_BY_WEEKDAY_SQL),
    (sr.sales_by_iso_week, sr.SALES_BY_ISO_WEEK_SQL),
    (sr.default_measures, sr.DEFAULT_MEASURES_SQL),
    (sr.monthly_ytd_sales, sr.MONTHLY_YTD_SALES_SQL),
    (sr.slicer_values, sr.SLICER_VALUES_SQL),
    (sr.geography_rollup, sr.GEOGRAPHY_ROLLUP_SQL),
    (sr.product_rollup, sr.PRODUCT_ROLLUP_SQL),
    (sr.calendar_rollup, sr.CALENDAR_ROLLUP_SQL),
    (sr.sliced_sales_by_segment, sr.SLICED_SALES_BY_SEGMENT_SQL),
    (sr.sales_by_current_segment, sr.SALES_BY_CURRENT_SEGMENT_SQL),
    (sr.sales_with_customer_as_of, sr.SALES_WITH_CUSTOMER_AS_OF_SQL),
    (sr.first_purchase, sr.FIRST_PURCHASE_SQL),
    (sr.repeat_purchase_uplift, sr.REPEAT_PURCHASE_UPLIFT_SQL),
    (sr.sales_by_ship_month, sr.SALES_BY_SHIP_MONTH_SQL),
    (sr.duplicate_fact_lines, sr.DUPLICATE_FACT_LINES_SQL),
    (sr.orphan_fact_keys, sr.ORPHAN_FACT_KEYS_SQL),
    (sr.customer_retention, sr.CUSTOMER_RETENTION_SQL),
    (sr.products_bought_together, sr.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), base, sql)


def test_rollup_levels_add_up(spark, sf_dir):
    total = sr.total_sales(spark, sf_dir).first()[0]
    for job in (sr.geography_rollup, sr.product_rollup, sr.calendar_rollup):
        rows = job(spark, sf_dir).groupBy("level").sum("sales").collect()
        for r in rows:
            assert abs(r[1] - total) < 1e-6 * max(1.0, abs(total))


def test_ytd_last_month_equals_year_total(spark, sf_dir):
    from pyspark.sql import functions as F
    df = sr.monthly_ytd_sales(spark, sf_dir)
    last = df.groupBy("Year").agg(F.max_by("CumulativeTotal", "Month").alias("c"),
                                  F.sum("MonthlySales").alias("t")).collect()
    for r in last:
        assert abs(r["c"] - r["t"]) < 1e-6 * max(1.0, abs(r["t"]))
