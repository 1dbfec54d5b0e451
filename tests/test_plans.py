"""Plan properties: filters reach the Parquet scan, no Python runs per row, no unpartitioned window over facts."""

from __future__ import annotations

import re

import pytest

from lakeworks.plans import catalog, daily_sales, sales_report, taxi

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_JOBS = [getattr(sales_report, n) for n in (
    "total_sales", "sales_by_segment", "profit_by_region", "order_metrics", "shipping_lead_time",
    "sales_by_category_segment", "monthly_sales_trend", "calendar_rollup", "geography_rollup",
    "sliced_sales_by_segment", "sales_by_current_segment", "sales_with_customer_as_of", "first_purchase",
    "repeat_purchase_uplift", "monthly_ytd_sales", "sales_by_ship_month")] + [
    catalog.check_columns, catalog.check_unique_keys, catalog.check_rules, catalog.check_foreign_keys,
    catalog.product_descriptions, daily_sales.normalize_daily_sales, daily_sales.build_customer_scd2,
    taxi.trip_discrete_histograms, taxi.trip_scatter_density, taxi.trip_box_stats, taxi.trip_correlation_matrix,
    taxi.hour_weekday_duration_pivot, taxi.sample_trips, taxi.split_train_test]


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [j for j in LAZY_JOBS if j.__module__.endswith("sales_report")],
                         ids=lambda j: j.__name__)
def test_no_unpartitioned_window_over_facts(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), plan


def test_report_selection_reaches_the_scan(spark, sf_dir):
    plan = _plan(sales_report.sliced_sales_by_segment(spark, sf_dir))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(OrderDateKey,20210101)" in plan
    assert "In(ProductCategoryName, [Furniture,Technology])" in plan


def test_trip_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(taxi.prepared_trips(spark, sf_dir))
    assert "EqualTo(puYear,2016)" in plan and "In(puMonth, [1,2,3,4])" in plan
    assert "GreaterThan(fareAmount,0.0)" in plan


def test_reports_read_only_the_columns_they_use(spark, sf_dir):
    plan = _plan(sales_report.sales_by_segment(spark, sf_dir))
    assert "ReadSchema: struct<CustomerKey:bigint,SalesAmountUSD:double>" in plan
