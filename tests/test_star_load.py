"""The sales star built from raw rows, and extended day by day."""

from __future__ import annotations

import datetime as dt

import pytest
from duck import assert_same_rows
from pyspark.sql import functions as F

from lakeworks.operators import scd2
from lakeworks.plans import daily_sales as ds
from lakeworks.plans import star_load


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_facts_match_their_sql(spark, folder, request):
    base_dir = request.getfixturevalue(folder)
    assert_same_rows(star_load.build_sales_star(spark, base_dir), base_dir, star_load.BUILD_SALES_STAR_SQL)


def test_key_is_that_of_the_version_valid_on_the_day(spark):
    dim = spark.createDataFrame([(7, "a", dt.datetime(2020, 1, 5)), (3, "a", dt.datetime(2020, 2, 1)),
                                 (9, None, dt.datetime(2020, 1, 1))], "k long, id string, ValidFrom timestamp_ntz")
    days = [("a", dt.date(2020, 1, 1), 7), ("a", dt.date(2020, 1, 5), 7), ("a", dt.date(2020, 1, 31), 7), ("a", None, 7),
            ("a", dt.date(2020, 2, 1), 3), ("a", dt.date(2021, 2, 1), 3), (None, None, 9), ("b", dt.date(2020, 2, 1), None)]
    rows = spark.createDataFrame([*days, days[0]], "id string, day date, expected long")
    found = scd2.keys_as_of(rows, dim, "id", "day", "id", "k").collect()
    assert len(found) == 9 and all(r["k"] == r["expected"] for r in found)


def _checked(star):
    """No key is null or missing in its dimension; returns the facts as a sorted list."""
    facts = star.fact_receiptline
    assert facts.where("CustomerKey is null or ProductKey is null").count() == 0
    for keys, dim, key in ((["CustomerKey"], star.dim_customer, "CustomerKey"), (["ProductKey"], star.dim_product, "ProductKey"),
                           (star_load.DATE_KEYS, star.dim_date, "DateKey")):
        for column in keys:
            used = facts.select(F.col(column).alias(key)).where(F.col(key).isNotNull())
            assert used.join(dim, key, "left_anti").count() == 0, column
    return sorted(map(tuple, facts.collect()), key=str)


def test_a_day_loaded_twice_changes_nothing(spark, sf_dir):
    raw = ds.raw_rows(spark, sf_dir)
    later = F.concat("month", "day") >= "1215"
    star = star_load.build_star(spark, raw.where(~later), "star_before")
    once = star_load.extend_star(spark, star, raw.where(later), "star_once")
    facts, customers = _checked(once), sorted(map(tuple, once.dim_customer.collect()), key=str)
    assert len(facts) == raw.select("row_id").distinct().count()
    again = star_load.extend_star(spark, once, raw.where(later), "star_again")
    assert _checked(again) == facts
    assert sorted(map(tuple, again.dim_customer.collect()), key=str) == customers
    # The dimension's rows are those of a star built at once, but for the numbers of later versions.
    whole = ds.customer_dimension(raw).drop("CustomerKey")
    assert sorted(map(tuple, whole.collect()), key=str) == sorted((row[1:] for row in customers), key=str)
