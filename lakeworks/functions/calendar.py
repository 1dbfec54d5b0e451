"""Calendar expressions over yyyyMMdd integer date keys and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and weekday names used in calendar labels.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_from_key(key: Column | str) -> Column:
    """A yyyyMMdd integer key as a date; an impossible key gives null."""
    k = _c(key)
    return F.try_to_date(k.cast("string"), "yyyyMMdd")


def key_from_date(d: Column | str) -> Column:
    """A date as its yyyyMMdd integer key."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def midnight(d: Column | str) -> Column:
    """A date as a time-zone-free timestamp at midnight."""
    return _c(d).cast("timestamp_ntz")


def month_year_label(d: Column | str) -> Column:
    """Label such as 'Mar 2021': English three-letter month, space, year."""
    return F.date_format(_c(d), "MMM yyyy")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, such as 'Sunday'."""
    return F.date_format(_c(d), "EEEE")


def quarter_name(d: Column | str) -> Column:
    """'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(_c(d)).cast("string"))


def first_day_of_quarter(d: Column | str) -> Column:
    return F.trunc(_c(d), "quarter")


def iso_year(d: Column | str) -> Column:
    """Year of the ISO week, which can differ from the calendar year near New Year."""
    return F.extract(F.lit("YEAROFWEEK"), _c(d)).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO week number: weeks start Monday, week 1 holds the year's first Thursday."""
    return F.weekofyear(_c(d)).cast("int")
