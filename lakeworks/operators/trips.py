"""Taxi trip preparation: calendar, duration and time-of-day columns, then a plausibility filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.functions import columns as fc

PICKUP, DROPOFF = "tpepPickupDateTime", "tpepDropoffDateTime"
COORDINATES = ("startLat", "startLon", "endLat", "endLon")


def add_trip_features(trips: DataFrame) -> DataFrame:
    """Add pickupDate, weekDay (Sunday 1), weekDayName, dayofMonth, pickupHour, tripDuration, timeBins.

    All from the pickup wall-clock time; tripDuration is in minutes with
    both times cut to whole seconds first.
    """
    p = F.col(PICKUP)
    return trips.withColumns({
        "pickupDate": F.to_date(p),
        "weekDay": fc.weekday_sunday_first(p),
        "weekDayName": fc.full_weekday_name(p),
        "dayofMonth": F.dayofmonth(p).cast("int"),
        "pickupHour": F.hour(p).cast("int"),
        "tripDuration": fc.duration_minutes(PICKUP, DROPOFF),
        "timeBins": fc.time_of_day_band(F.hour(p)),
    })


def plausible_trips() -> F.Column:
    """Fare and distance in (0, 100), duration in (0, 180], passengers in (0, 8], coordinates present."""
    c = F.col
    cond = ((c("fareAmount") > 0) & (c("fareAmount") < 100)
            & (c("tripDistance") > 0) & (c("tripDistance") < 100)
            & (c("tripDuration") > 0) & (c("tripDuration") <= 180)
            & (c("passengerCount") > 0) & (c("passengerCount") <= 8))
    for name in COORDINATES:
        cond = cond & c(name).isNotNull()
    return cond


def prepare_trips(raw: DataFrame) -> DataFrame:
    """Raw trips with the added columns, keeping only plausible ones (a null test drops the row)."""
    return add_trip_features(raw).filter(plausible_trips())


def with_whole_minutes(trips: DataFrame, name: str = "minutes") -> DataFrame:
    """Add whole minutes from pickup to dropoff (elapsed seconds / 60, rounded down)."""
    return trips.withColumn(name, fc.whole_minutes(PICKUP, DROPOFF))


# Columns of raw trip records as delivered, for readers that must not infer a schema.
TRIP_SCHEMA_DDL = ("vendorID string, tpepPickupDateTime timestamp_ntz, tpepDropoffDateTime timestamp_ntz, "
                   "passengerCount int, tripDistance double, puLocationId string, doLocationId string, "
                   "startLon double, startLat double, endLon double, endLat double, rateCodeId int, "
                   "storeAndFwdFlag string, paymentType string, fareAmount double, extra double, mtaTax double, "
                   "improvementSurcharge double, tipAmount double, tollsAmount double, totalAmount double, "
                   "puYear int, puMonth int")
