"""Scalar column functions and the SQL functions built from them."""

from __future__ import annotations

from decimal import Decimal

from lakeworks.functions import columns as fc
from lakeworks.functions import sql_functions
from lakeworks.operators.catalog import customer_information


def test_decimal_comma_rounds_half_up_and_rejects_thousands(spark):
    df = spark.createDataFrame([("261,955",), ("-12,3456",), ("1.234,50",), ("100000,00",), (None,)], "s string")
    got = [r[0] for r in df.select(fc.decimal_comma("s", 7, 2)).collect()]
    assert got == [Decimal("261.96"), Decimal("-12.35"), None, None, None]


def test_lenient_int_and_date(spark):
    df = spark.createDataFrame([("2", "2020-09-27"), ("2.0", "9/27/2020"), ("05408", None), ("x", "2020-13-01")],
                               "q string, d string")
    rows = df.select(fc.lenient_int("q"), fc.lenient_date("d")).collect()
    assert [r[0] for r in rows] == [2, None, 5408, None]
    assert [str(r[1]) if r[1] else None for r in rows] == ["2020-09-27", None, None, None]


def test_time_of_day_and_duration_bands(spark):
    df = spark.createDataFrame([(h,) for h in [0, 7, 10, 11, 15, 16, 19, 20, None]], "h int")
    assert [r[0] for r in df.select(fc.time_of_day_band("h")).collect()] == [
        "Night", "MorningRush", "MorningRush", "Afternoon", "Afternoon", "EveningRush", "EveningRush", "Night", None]
    m = spark.createDataFrame([(v,) for v in [1, 10, 30, 60, 61, 240, 241]], "m long")
    assert [r[0] for r in m.select(fc.duration_band("m")).collect()] == [
        "< 10 Mins", "10-30 Mins", "30-60 Mins", "30-60 Mins", "1-2 Hrs", "2-4 Hrs", "> 4 Hrs"]


def test_pseudonymize_keeps_null_and_is_case_sensitive(spark):
    df = spark.createDataFrame([("Ana Lo",), ("ana lo",), (None,)], "n string")
    got = [r[0] for r in df.select(fc.pseudonymize("n")).collect()]
    assert got[0] != got[1] and got[2] is None and len(got[0]) == 64


def test_status_text_as_column_and_sql_function(spark):
    df = spark.createDataFrame([(1,), (6,), (0,), (9,), (None,)], "Status int")
    expected = ["In process", "Cancelled", "** Invalid **", "** Invalid **", "** Invalid **"]
    assert [r[0] for r in df.select(fc.order_status_text("Status")).collect()] == expected
    name = sql_functions.register_order_status_text(spark)
    df.createOrReplaceTempView("statuses")
    assert [r[0] for r in spark.sql(f"SELECT {name}(Status) FROM statuses").collect()] == expected


def test_customer_information_returns_only_known_ids(spark):
    # Made-up customers for the test.
    customers = spark.createDataFrame([(1, "Ana", "Lo"), (2, "Ben", "Ito")],
                                      "CustomerID long, FirstName string, LastName string")
    ids = spark.createDataFrame([(2,), (7,), (2,)], "CustomerID long")
    assert [tuple(r) for r in customer_information(customers, ids).collect()] == [(2, "Ben", "Ito")]
    customers.createOrReplaceTempView("made_up_customers")
    fn = sql_functions.register_customer_information(spark, "made_up_customers")
    ids.createOrReplaceTempView("asked")
    rows = spark.sql(f"SELECT c.* FROM (SELECT DISTINCT CustomerID FROM asked) a, LATERAL {fn}(a.CustomerID) c").collect()
    assert [tuple(r) for r in rows] == [(2, "Ben", "Ito")]
