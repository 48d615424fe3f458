"""Gold layer: five dimensions and two facts, built from the silver tables.

Dimension keys are dense, in value order, NULL first (so a NULL value takes key 1,
although no fact ever joins to it: NULL never equals NULL).  Keys shift when an
earlier value arrives, so facts are always rebuilt together with their dimensions.

Plan shape: the three keyed dimensions are de-duplicated with a partial aggregate and
numbered on one partition (they hold at most one row per calendar date, per minute of
the day, per bike type), then broadcast behind a row-count check.  ``fact_trips`` has
one shuffle, the left join to the rider records on ``rider_id``; its output stays
hash-partitioned on ``rider_id`` for the member reports that follow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import age_years, duration_minutes, time_of_day
from velomart.operators.joins import left_join_spread_nulls, lookup_key
from velomart.operators.keys import dense_keys
from velomart.operators.schema import union_distinct


def dim_bikes(trips: DataFrame) -> DataFrame:
    """One row per rideable type seen (exact text, NULL included), keyed in code-point order."""
    return dense_keys(trips, ["rideable_type"], "bike_id")


def dim_dates(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per date seen as a trip start, trip end or payment date; not a full calendar."""
    seen = union_distinct(
        trips.select(F.explode(F.array(F.to_date("started_at"), F.to_date("ended_at"))).alias("date")),
        payments.select(F.col("date")),
    )
    return dense_keys(seen, ["date"], "date_id")


def dim_times(trips: DataFrame) -> DataFrame:
    """One row per minute of the day (HH:mm) seen as a trip start or end; at most 1,441 rows."""
    seen = trips.select(F.explode(F.array(time_of_day("started_at"), time_of_day("ended_at"))).alias("time"))
    return dense_keys(seen, ["time"], "time_id")


def dim_stations(stations: DataFrame) -> DataFrame:
    """The silver station list, unchanged and not de-duplicated."""
    return stations.select("station_id", "name", "latitude", "longitude")


def dim_riders(riders: DataFrame) -> DataFrame:
    """The silver rider records with the account dates renamed ``*_date``."""
    return riders.select(
        "rider_id", "first", "last", "address", "birthday",
        F.col("account_start").alias("account_start_date"),
        F.col("account_end").alias("account_end_date"),
        "is_member",
    )


def fact_payments(payments: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per payment record, its date replaced by the date dimension's key."""
    keyed = lookup_key(payments, "date", dates, "date", "date_id", "date_id")
    return keyed.select("payment_id", "rider_id", "date_id", "amount")


def fact_trips(trips: DataFrame, riders: DataFrame, bikes: DataFrame, dates: DataFrame,
               times: DataFrame) -> DataFrame:
    """One row per trip and matching rider record, with bike, date and time keys.

    ``trip_duration`` is whole minutes (may be negative); ``rider_age`` is whole 365-day
    periods from the birthday to the start date.  A rider id present k times in the
    rider records gives k rows, as the left join defines.
    """
    base = trips.select(
        "trip_id", "rider_id", "rideable_type", "start_station_id", "end_station_id",
        F.to_date("started_at").alias("_start_date"),
        F.to_date("ended_at").alias("_end_date"),
        time_of_day("started_at").alias("_start_time"),
        time_of_day("ended_at").alias("_end_time"),
        duration_minutes("started_at", "ended_at").alias("trip_duration"),
    )
    born = riders.select(F.col("rider_id").alias("_rid"), "birthday")
    out = left_join_spread_nulls(base, born, "rider_id", "_rid")
    out = lookup_key(out, "rideable_type", bikes, "rideable_type", "bike_id", "bike_id")
    out = lookup_key(out, "_start_date", dates, "date", "date_id", "started_at_date_id")
    out = lookup_key(out, "_end_date", dates, "date", "date_id", "ended_at_date_id")
    out = lookup_key(out, "_start_time", times, "time", "time_id", "started_at_time_id")
    out = lookup_key(out, "_end_time", times, "time", "time_id", "ended_at_time_id")
    return out.select(
        "trip_id", "rider_id", "bike_id", "start_station_id", "end_station_id",
        "started_at_date_id", "ended_at_date_id", "started_at_time_id", "ended_at_time_id",
        age_years("birthday", "_start_date").alias("rider_age"),
        "trip_duration",
    )


@dataclass
class Star:
    """The seven gold tables of one build."""

    dim_bikes: DataFrame
    dim_dates: DataFrame
    dim_times: DataFrame
    dim_stations: DataFrame
    dim_riders: DataFrame
    fact_payments: DataFrame
    fact_trips: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_bikes": self.dim_bikes, "dim_dates": self.dim_dates, "dim_times": self.dim_times,
            "dim_stations": self.dim_stations, "dim_riders": self.dim_riders,
            "fact_payments": self.fact_payments, "fact_trips": self.fact_trips,
        }


def build_star(trips: DataFrame, stations: DataFrame, riders: DataFrame, payments: DataFrame) -> Star:
    """The star from the four silver tables, lazily."""
    # A few bike types, at most 1,441 times of day and one date per calendar day, whatever the
    # data volume.  Shuffled by one of them, most facts would meet in a single task.
    bikes, dates, times = F.broadcast(dim_bikes(trips)), F.broadcast(dim_dates(trips, payments)), F.broadcast(dim_times(trips))
    return Star(
        dim_bikes=bikes,
        dim_dates=dates,
        dim_times=times,
        dim_stations=dim_stations(stations),
        dim_riders=dim_riders(riders),
        fact_payments=fact_payments(payments, dates),
        fact_trips=fact_trips(trips, riders, bikes, dates, times),
    )
