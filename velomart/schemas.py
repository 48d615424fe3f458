"""Declared schemas of the fifteen warehouse tables: four bronze, four silver, seven gold.

Bronze keeps every raw column as text.  Silver has the same columns, typed.  Gold is a
star of five dimensions and two facts.  Every field is nullable; no key is enforced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _all_text(*names: str) -> StructType:
    return _struct(*((name, StringType()) for name in names))


TRIP_COLUMNS = (
    "trip_id", "rideable_type", "started_at", "ended_at",
    "start_station_id", "end_station_id", "rider_id",
)
STATION_COLUMNS = ("station_id", "name", "latitude", "longitude")
RIDER_COLUMNS = (
    "rider_id", "first", "last", "address", "birthday",
    "account_start", "account_end", "is_member",
)
PAYMENT_COLUMNS = ("payment_id", "date", "amount", "rider_id")

BRONZE = {
    "trips": _all_text(*TRIP_COLUMNS),
    "stations": _all_text(*STATION_COLUMNS),
    "riders": _all_text(*RIDER_COLUMNS),
    "payments": _all_text(*PAYMENT_COLUMNS),
}

SILVER = {
    "trips": _struct(
        ("trip_id", StringType()), ("rideable_type", StringType()),
        ("started_at", TimestampType()), ("ended_at", TimestampType()),
        ("start_station_id", StringType()), ("end_station_id", StringType()),
        ("rider_id", IntegerType()),
    ),
    "stations": _struct(
        ("station_id", StringType()), ("name", StringType()),
        ("latitude", FloatType()), ("longitude", FloatType()),
    ),
    "riders": _struct(
        ("rider_id", IntegerType()), ("first", StringType()), ("last", StringType()),
        ("address", StringType()), ("birthday", DateType()),
        ("account_start", DateType()), ("account_end", DateType()),
        ("is_member", BooleanType()),
    ),
    "payments": _struct(
        ("payment_id", IntegerType()), ("date", DateType()),
        ("amount", FloatType()), ("rider_id", IntegerType()),
    ),
}

GOLD = {
    "dim_bikes": _struct(("bike_id", IntegerType()), ("rideable_type", StringType())),
    "dim_dates": _struct(("date_id", IntegerType()), ("date", DateType())),
    "dim_times": _struct(("time_id", IntegerType()), ("time", StringType())),
    "dim_stations": SILVER["stations"],
    "dim_riders": _struct(
        ("rider_id", IntegerType()), ("first", StringType()), ("last", StringType()),
        ("address", StringType()), ("birthday", DateType()),
        ("account_start_date", DateType()), ("account_end_date", DateType()),
        ("is_member", BooleanType()),
    ),
    "fact_payments": _struct(
        ("payment_id", IntegerType()), ("rider_id", IntegerType()),
        ("date_id", IntegerType()), ("amount", FloatType()),
    ),
    "fact_trips": _struct(
        ("trip_id", StringType()), ("rider_id", IntegerType()), ("bike_id", IntegerType()),
        ("start_station_id", StringType()), ("end_station_id", StringType()),
        ("started_at_date_id", IntegerType()), ("ended_at_date_id", IntegerType()),
        ("started_at_time_id", IntegerType()), ("ended_at_time_id", IntegerType()),
        ("rider_age", IntegerType()), ("trip_duration", IntegerType()),
    ),
}

# Silver trips plus the arrival time, as kept by the de-duplicating and incremental jobs.
CURRENT_TRIPS = StructType(SILVER["trips"].fields + [StructField("landed_at", TimestampType(), True)])

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
