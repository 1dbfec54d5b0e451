"""Scalar column functions: lenient casts, decimal commas, trip features, hashing, status text.

Every function returns a built-in Column expression, so it runs inside
whole-stage generated code; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes and their text; any other value, null included, is invalid.
ORDER_STATUS_TEXT = {1: "In process", 2: "Approved", 3: "Backordered", 4: "Rejected",
                     5: "Shipped", 6: "Cancelled"}
INVALID_STATUS_TEXT = "** Invalid **"

# Pickup-hour bands: 7-10 MorningRush, 11-15 Afternoon, 16-19 EveningRush, other hours Night.
TIME_OF_DAY_BANDS = [(7, 10, "MorningRush"), (11, 15, "Afternoon"), (16, 19, "EveningRush")]
NIGHT = "Night"

# Whole-minute duration bands, first match wins.
DURATION_BAND_LABELS = ["< 10 Mins", "10-30 Mins", "30-60 Mins", "1-2 Hrs", "2-4 Hrs", "> 4 Hrs"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_comma(col: Column | str, precision: int, scale: int) -> Column:
    """Text with a decimal comma as ``decimal(precision, scale)``.

    Every comma becomes a point before the cast, so a thousands point next
    to a decimal comma (``1.234,50``) is unreadable and gives null, as does
    a value too large for the type. Rounding is half up.
    """
    text = F.replace(_c(col), F.lit(","), F.lit("."))
    return text.try_cast(f"decimal({precision},{scale})")


def lenient_int(col: Column | str) -> Column:
    """Text as an integer; anything but a plain integer (``2.0``, ``x``) gives null."""
    text = _c(col)
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast("int"))


def lenient_date(col: Column | str, fmt: str | None = None) -> Column:
    """Text as a date: ISO ``yyyy-MM-dd`` by default, or ``fmt``; unreadable text gives null."""
    if fmt is None:
        text = _c(col)
        iso = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
        return F.when(iso, F.try_to_date(text, "yyyy-MM-dd"))
    return F.try_to_date(_c(col), fmt)


def pseudonymize(col: Column | str) -> Column:
    """Unsalted SHA-256 of the UTF-8 text, lower-case hex; null stays null."""
    return F.sha2(_c(col).cast("string"), 256)


def order_status_text(status: Column | str) -> Column:
    """Spell out an order status code; unknown codes and null give '** Invalid **'."""
    s = _c(status)
    expr = None
    for code, text in ORDER_STATUS_TEXT.items():
        expr = F.when(s == code, text) if expr is None else expr.when(s == code, text)
    return expr.otherwise(INVALID_STATUS_TEXT)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end``, each first cut to whole seconds; fractional, any sign.

    ``unix_timestamp`` reads a time-zone-free timestamp as wall-clock seconds,
    so no session time zone or daylight-saving shift enters the difference.
    """
    return ((F.unix_timestamp(_c(end)) - F.unix_timestamp(_c(start))) / F.lit(60.0)).cast("double")


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``: elapsed seconds / 60, rounded down."""
    return F.floor((F.unix_timestamp(_c(end)) - F.unix_timestamp(_c(start))) / F.lit(60)).cast("long")


def time_of_day_band(hour: Column | str) -> Column:
    """Band of the day for an hour; null stays null."""
    h = _c(hour)
    expr = None
    for lo, hi, label in TIME_OF_DAY_BANDS:
        cond = (h >= lo) & (h <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(h.isNotNull(), NIGHT)


def duration_band(minutes: Column | str) -> Column:
    """Label of whole-minute duration: [0,10), [10,30), [30,60], (60,120], (120,240], above."""
    m = _c(minutes)
    lbl = DURATION_BAND_LABELS
    return (F.when(m < 10, lbl[0]).when(m < 30, lbl[1]).when(m <= 60, lbl[2])
            .when(m <= 120, lbl[3]).when(m <= 240, lbl[4]).when(m.isNotNull(), lbl[5]))


def weekday_sunday_first(ts: Column | str) -> Column:
    """Weekday number, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_c(ts)).cast("int")


def weekday_monday_zero(ts: Column | str) -> Column:
    """Weekday number, 0 for Monday to 6 for Sunday."""
    return F.weekday(_c(ts)).cast("int")


def full_weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, such as 'Monday'."""
    return F.date_format(_c(ts), "EEEE")
