"""The calendar dimension: one row per day with its calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions import calendar as cal


def day_suffix(day: Column) -> Column:
    """'st', 'nd', 'rd' or 'th' for a day of month; 11 to 13 take 'th'."""
    last = day % 10
    return (F.when((day % 100).between(11, 13), "th").when(last == 1, "st")
            .when(last == 2, "nd").when(last == 3, "rd").otherwise("th"))


def week_of_period(day_in_period: Column, first_day: Column) -> Column:
    """Week number within a month or year, weeks starting Sunday, the period's first day in week 1."""
    return F.floor((day_in_period + F.dayofweek(first_day) - 2) / 7) + 1


def date_dimension_for_span(span: DataFrame) -> DataFrame:
    """Calendar rows for every day from ``lo`` to ``hi`` (dates) of a one-row ``span``.

    The day list is generated from the bounds, so its size is the number of
    calendar days in the span, not the size of the data that gave the bounds.
    """
    days = span.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("d"))
    d = F.col("d")
    month_start = F.trunc(d, "month")
    year_start = F.trunc(d, "year")
    quarter_start = F.trunc(d, "quarter")
    ts = cal.midnight
    return days.select(
        cal.key_from_date(d).alias("DateKey"),
        ts(d).alias("Date"),
        F.dayofmonth(d).cast("long").alias("Day"),
        day_suffix(F.dayofmonth(d)).alias("DaySuffix"),
        F.dayofweek(d).cast("long").alias("Weekday"),
        cal.weekday_name(d).alias("WeekDayName"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("long").alias("DOWInMonth"),
        F.dayofyear(d).cast("long").alias("DayOfYear"),
        week_of_period(F.dayofmonth(d), month_start).cast("long").alias("WeekOfMonth"),
        week_of_period(F.dayofyear(d), year_start).cast("long").alias("WeekOfYear"),
        F.weekofyear(d).cast("long").alias("ISOWeekOfYear"),
        F.month(d).cast("long").alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.quarter(d).cast("long").alias("Quarter"),
        cal.quarter_name(d).alias("QuarterName"),
        F.year(d).cast("long").alias("Year"),
        F.date_format(d, "MMyyyy").alias("MMYYYY"),
        cal.month_year_label(d).alias("MonthYear"),
        ts(month_start).alias("FirstDayOfMonth"),
        ts(F.last_day(d)).alias("LastDayOfMonth"),
        ts(quarter_start).alias("FirstDayOfQuarter"),
        ts(F.date_sub(F.add_months(quarter_start, 3), 1)).alias("LastDayOfQuarter"),
        ts(year_start).alias("FirstDayOfYear"),
        ts(F.date_sub(F.add_months(year_start, 12), 1)).alias("LastDayOfYear"),
        ts(F.add_months(month_start, 1)).alias("FirstDayOfNextMonth"),
        ts(F.add_months(year_start, 12)).alias("FirstDayOfNextYear"))


def date_dimension_from_facts(fact: DataFrame, key_columns: list[str]) -> DataFrame:
    """Calendar rows over every day between the earliest and latest of the facts' date keys."""
    lo = F.least(*[F.min(c) for c in key_columns])
    hi = F.greatest(*[F.max(c) for c in key_columns])
    span = fact.agg(lo.alias("lo"), hi.alias("hi")).select(
        cal.date_from_key("lo").alias("lo"), cal.date_from_key("hi").alias("hi"))
    return date_dimension_for_span(span)
