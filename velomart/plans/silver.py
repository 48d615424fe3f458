"""Silver layer: type the raw text exports, keeping every row.

Nothing is cleaned, merged or dropped here: repeats, re-sent trips, orphans and
impossible values all pass through, each unparseable value becoming NULL.  The
de-duplicated view of trips (``current_trips``) is a separate job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import (
    parse_day_first_timestamp,
    parse_flag,
    parse_float32,
    parse_int32,
    parse_iso_date,
)
from velomart.operators.dedupe import latest_per_key


def silver_trips(bronze: DataFrame, keep_landed_at: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both day-first timestamps parsed, ``rider_id`` to a 32-bit integer; ids, type and the columns to ``keep`` unchanged."""
    cols = [
        F.col("trip_id"),
        F.col("rideable_type"),
        parse_day_first_timestamp("started_at").alias("started_at"),
        parse_day_first_timestamp("ended_at").alias("ended_at"),
        F.col("start_station_id"),
        F.col("end_station_id"),
        parse_int32("rider_id").alias("rider_id"),
    ]
    if keep_landed_at:
        cols.append(F.col("landed_at"))
    return bronze.select(*cols, *keep)


def silver_stations(bronze: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Coordinates to 32-bit floats; id and name unchanged (trailing spaces kept)."""
    return bronze.select(
        "station_id", "name",
        parse_float32("latitude").alias("latitude"),
        parse_float32("longitude").alias("longitude"),
        *(["landed_at"] if keep_landed_at else []),
    )


def silver_riders(bronze: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Id to int, the three ISO dates to dates, the membership flag to boolean."""
    return bronze.select(
        parse_int32("rider_id").alias("rider_id"),
        "first", "last", "address",
        parse_iso_date("birthday").alias("birthday"),
        parse_iso_date("account_start").alias("account_start"),
        parse_iso_date("account_end").alias("account_end"),
        parse_flag("is_member").alias("is_member"),
        *(["landed_at"] if keep_landed_at else []),
    )


def silver_payments(bronze: DataFrame) -> DataFrame:
    """Ids to int, the ISO date to a date, the plain decimal amount to a 32-bit float
    (refunds stay negative; '$9' and '9,00' become NULL)."""
    return bronze.select(
        parse_int32("payment_id").alias("payment_id"),
        parse_iso_date("date").alias("date"),
        parse_float32("amount", exponent=False).alias("amount"),
        parse_int32("rider_id").alias("rider_id"),
    )


# Tie-break of re-sent trip records that landed at the same instant: the greatest raw
# text wins, compared column by column in this order, NULL lowest.
TRIP_VERSION_ORDER = [
    "landed_at", "ended_at", "started_at", "rideable_type",
    "start_station_id", "end_station_id", "rider_id",
]


def current_trips(raw_trips: DataFrame) -> DataFrame:
    """One row per trip id: the latest-landed version (ties by raw text), typed as silver.

    The choice is made on the raw text, before typing, so a version whose times fail to
    parse still replaces an older one.  ``landed_at`` is kept.
    """
    latest = latest_per_key(raw_trips.select("trip_id", *TRIP_VERSION_ORDER), "trip_id", TRIP_VERSION_ORDER)
    return silver_trips(latest, keep_landed_at=True)


def current_riders(silver: DataFrame) -> DataFrame:
    """One record per rider id: the most informative one, ties by greatest values.

    Rider exports carry no arrival time, so the record kept for an id is the one with
    the most known fields (a later correction usually fills a gap), then an open
    account over a closed one, then the latest account start, then the greatest text.
    """
    known = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in silver.columns if c != "rider_id")
    ranked = silver.where(F.col("rider_id").isNotNull()).select(
        "*",
        known.alias("_known"),
        F.col("account_end").isNull().alias("_open"),
    )
    order = ["_known", "_open", "account_start", "is_member", "address", "first", "last",
             "birthday", "account_end"]
    best = latest_per_key(ranked, "rider_id", order)
    return best.select(*silver.columns)
