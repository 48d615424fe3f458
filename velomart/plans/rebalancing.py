"""Planning a week of moving bikes between stations from what riders will probably take and return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.plans.silver import current_trips

PLAN_HOURS = 7 * 24
#: Whole weeks before the plan that the forecast learns from, and the recent ones that tell the present level.
HISTORY_WEEKS, RECENT_WEEKS = 52, 4
#: Trips that the usual pattern counts for beside those seen in an hour of the week.
PRIOR_TRIPS = 20.0
#: Forecasts are whole multiples of this share of a bike, so that sums of them are exact.
GRAIN = 1024


def _slot(at: str | Column) -> Column:
    """Hour of the week, 0 to 167."""
    return (F.dayofweek(at) - 1) * 24 + F.hour(at)


def _usual_week(events: DataFrame, start: Column) -> DataFrame:
    """(slot, factor): how busy the whole network is in each hour of the week against its mean hour of the last year.

    The factor holds the present level too: the network's recent trips against those of the year.
    """
    recent = F.count_if(F.col("at") >= start - F.make_dt_interval(F.lit(7 * RECENT_WEEKS)))
    slots = events.groupBy(_slot("at").alias("slot")).agg(F.count("*").alias("n"), recent.alias("recent"))
    totals = slots.agg(F.sum("n").alias("all"), F.sum("recent").alias("recently"))
    pattern = (F.col("n") + PRIOR_TRIPS) / (F.col("all") / PLAN_HOURS + PRIOR_TRIPS)
    level = (F.col("recently") + PRIOR_TRIPS) / (F.col("all") * RECENT_WEEKS / HISTORY_WEEKS + PRIOR_TRIPS)
    week = events.sparkSession.range(PLAN_HOURS).select(F.col("id").cast("int").alias("slot"))
    return week.join(slots.select("slot", "n"), "slot", "left").na.fill(0).join(totals).select("slot", (pattern * level).alias("factor"))


def hourly_forecast(trips: DataFrame, station: str, at: str, start: Column, name: str) -> DataFrame:
    """(station_id, slot, ``name``): trips expected at each station in each hour of the week from ``start`` on.

    A station's mean over the last year is spread over the week as the whole network's trips
    are, since most stations see too few trips to tell a pattern of their own.
    """
    since = start - F.make_dt_interval(F.lit(7 * HISTORY_WEEKS))
    events = trips.select(F.col(station).alias("station_id"), F.col(at).alias("at")).where((F.col("at") >= since) & (F.col("at") < start))
    means = events.where("station_id is not null").groupBy("station_id").agg((F.count("*") / (HISTORY_WEEKS * PLAN_HOURS)).alias("_mean"))
    # One row for each hour of the week.
    expected = means.join(F.broadcast(_usual_week(events, start)))
    return expected.select("station_id", "slot", (F.round(F.col("_mean") * F.col("factor") * GRAIN) / GRAIN).alias(name))


def _moved(stock: Column, docks: Column, departures: Column, arrivals: Column) -> Column:
    """The fewest bikes to add or remove so that nobody waits and, if that is possible too, all returns find a dock."""
    least = F.ceil(departures - stock)
    most = F.floor(docks - stock + departures - arrivals)
    return F.when(least > 0, least).when(most >= 0, F.lit(0)).otherwise(F.greatest(least, most)).cast("bigint")


def rebalancing_plan(raw_trips: DataFrame, status: DataFrame, start: dt.datetime) -> DataFrame:
    """Bikes to add to (or, below 0, remove from) each station at the start of each hour of a week.

    Uses only trip records that landed and reports that were made before ``start`` (UTC).  A
    station takes part if it has a report with known counts; the latest tells its docks and
    its first stock.  Each hour begins with the stock that the hour before leaves, so a
    station's week is folded hour by hour, in one short array.
    """
    begin = F.timestamp_micros(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000))
    trips = current_trips(raw_trips.where(F.col("landed_at") < begin))
    stocks = status.where((F.col("reported_at") < begin) & F.col("bikes_available").isNotNull() & F.col("docks").isNotNull()).groupBy("station_id") \
        .agg(F.min(F.struct((-F.unix_micros("reported_at")).alias("age"), "bikes_available", "docks")).alias("_last"))
    hours = stocks.select("station_id", "_last.docks", F.col("_last.bikes_available").cast("double").alias("stock"),
                          F.explode(F.sequence(F.lit(0), F.lit(PLAN_HOURS - 1))).alias("hour")) \
        .withColumn("hour_start", begin + F.make_dt_interval(hours=F.col("hour"))).withColumn("slot", _slot("hour_start"))
    for station, at, name in (("start_station_id", "started_at", "departures"), ("end_station_id", "ended_at", "arrivals")):
        hours = hours.join(hourly_forecast(trips, station, at, begin, name), ["station_id", "slot"], "left")
    hour = F.struct("hour_start", F.coalesce("departures", F.lit(0.0)).alias("departures"), F.coalesce("arrivals", F.lit(0.0)).alias("arrivals"))
    weeks = hours.groupBy("station_id", "docks", "stock").agg(F.array_sort(F.collect_list(hour)).alias("hours"))

    def step(done: Column, now: Column) -> Column:
        moved = _moved(done.stock, F.col("docks"), now.departures, now.arrivals)
        row = F.struct(now.hour_start.alias("hour_start"), done.stock.alias("stock_before"), now.departures.alias("predicted_departures"),
                       now.arrivals.alias("predicted_arrivals"), moved.alias("bikes_to_move"))
        return F.struct((done.stock + moved - now.departures + now.arrivals).alias("stock"), F.concat(done.rows, F.array(row)).alias("rows"))

    kind = "array<struct<hour_start:timestamp,stock_before:double,predicted_departures:double,predicted_arrivals:double,bikes_to_move:bigint>>"
    folded = F.aggregate("hours", F.struct(F.col("stock").alias("stock"), F.array().cast(kind).alias("rows")), step, lambda done: done.rows)
    return weeks.select("station_id", "docks", F.inline(folded)).select(
        "station_id", "hour_start", "docks", "stock_before", "predicted_departures", "predicted_arrivals", "bikes_to_move")
