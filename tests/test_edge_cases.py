"""Edge cases of the semantics: rounding and overflow, calendar fields, intervals, ties, constants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeworks.functions import columns as fc
from lakeworks.operators import star as st
from lakeworks.operators import trips as tr


def test_amount_overflows_only_the_narrower_decimal(spark):
    df = spark.createDataFrame([("100000,00",), ("99999,995",)], "s string")
    narrow = [r[0] for r in df.select(fc.decimal_comma("s", 7, 2)).collect()]
    wide = [r[0] for r in df.select(fc.decimal_comma("s", 8, 2)).collect()]
    assert narrow == [None, None]
    assert wide == [Decimal("100000.00"), Decimal("100000.00")]


def test_trip_calendar_fields_and_whole_second_durations(spark):
    rows = [(dt.datetime(2016, 1, 31, 7, 0, 10, 900000), dt.datetime(2016, 1, 31, 7, 0, 11, 100000))]
    df = spark.createDataFrame(rows, "tpepPickupDateTime timestamp_ntz, tpepDropoffDateTime timestamp_ntz")
    r = tr.add_trip_features(df).first()
    assert (r.weekDay, r.weekDayName, r.dayofMonth, r.pickupHour, r.timeBins) == (1, "Sunday", 31, 7, "MorningRush")
    assert abs(r.tripDuration - 1 / 60) < 1e-12
    assert df.select(fc.weekday_monday_zero("tpepPickupDateTime")).first()[0] == 6


def _star(spark, facts, customers):
    fact = spark.createDataFrame(facts, "ReceiptLineId long, OrderNumber string, OrderDateKey long, "
                                        "ShipDateKey long, CustomerKey long, SalesAmountUSD double")
    dim = spark.createDataFrame(customers, "CustomerKey long, CustomerID string, CustomerSegmentName string, "
                                           "CustomerPostalCode string, ValidFrom timestamp_ntz, "
                                           "ValidTo timestamp_ntz, IsCurrent long")
    return st.Star(fact=fact, customer=dim)


def test_lead_time_is_a_date_difference_across_months(spark):
    s = _star(spark, [(1, "o1", 20210131, 20210201, 1, 10.0), (2, "o2", 20210301, 20210228, 1, 5.0),
                      (3, "o3", 20210301, None, 1, 5.0)],
              [(1, "C1", "Home", "1", dt.datetime(2020, 1, 1), None, 1)])
    r = st.shipping_lead_time(s, ["CustomerSegmentName"]).first()
    assert (r.n_lines, r.avg_lead_days) == (2, 0.0)


def test_a_time_equal_to_valid_to_belongs_to_the_next_version(spark):
    versions = [(1, "C1", "Old", "1", dt.datetime(2020, 1, 1), dt.datetime(2021, 3, 1), 0),
                (2, "C1", "New", "2", dt.datetime(2021, 3, 1), None, 1)]
    s = _star(spark, [(1, "o1", 20210228, None, 1, 1.0), (2, "o2", 20210301, None, 1, 1.0)], versions)
    got = {r.ReceiptLineId: r.CustomerSegmentName
           for r in st.customer_as_of(s, ["CustomerSegmentName"]).collect()}
    assert got == {1: "Old", 2: "New"}


def test_first_purchase_ties_and_zero_first_amounts(spark):
    customers = [(1, "A", "Home", "100", dt.datetime(2020, 1, 1), None, 1),
                 (2, "B", "Home", "200", dt.datetime(2020, 1, 1), None, 1)]
    facts = [(11, "o1", 20210101, None, 1, 10.0), (10, "o2", 20210101, None, 1, 20.0),
             (12, "o3", 20210101, None, 1, 40.0), (13, "o4", 20210105, None, 1, 30.0),
             (20, "o5", 20210101, None, 2, 0.0), (21, "o6", 20210109, None, 2, 50.0)]
    s = _star(spark, facts, customers)
    first = {r.CustomerID: r.ReceiptLineId for r in st.first_purchases(s).collect()}
    assert first == {"A": 10, "B": 20}
    uplift = [tuple(r) for r in st.repeat_purchase_uplift(s).collect()]
    # A's first amount is 20 (line 10); same-day lines are not later; line 13 is +50%. B starts at 0: skipped.
    assert uplift == [("100", 50.0, 1)]
