"""Daily operation: bikes in use, stations that ran empty or full and where to go instead, and
trips far longer than their route explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions import duration_minutes
from velomart.plans.history import EARTH_RADIUS_METRES, great_circle_metres, station_positions
from velomart.plans.star_sql import parse_sql, statement

#: A trip is overdue above this many times the usual pace of its purpose.
OVERDUE_FACTOR = 4


def counted_reports(status: DataFrame) -> DataFrame:
    """(station_id, reported_at, _r): the report of known bikes and docks that counts at each instant, fewest bikes first."""
    return status.where("bikes_available is not null and docks is not null").groupBy("station_id", "reported_at") \
        .agg(F.min(F.struct("bikes_available", "docks")).alias("_r"))


def station_outages(status: DataFrame) -> DataFrame:
    """Periods in which a station had no bike to rent (``empty``) or no free dock (``full``).

    Of several reports at one instant, the one with the fewest bikes, then docks, counts;
    reports with unknown counts don't.  An outage ends with the next report of another
    state and stays open if there is none.
    """
    counted = counted_reports(status)
    state = F.when(F.col("_r.bikes_available") <= 0, "empty").when(F.col("_r.bikes_available") >= F.col("_r.docks"), "full") \
        .otherwise("normal")
    in_time = Window.partitionBy("station_id").orderBy("reported_at")
    runs = counted.withColumn("state", state) \
        .withColumn("_new", (F.col("state") != F.lag("state", 1, "").over(in_time)).cast("int")) \
        .withColumn("_next", F.lead("reported_at").over(in_time)) \
        .withColumn("_run", F.sum("_new").over(in_time))
    found = runs.where("state <> 'normal'").groupBy("station_id", "_run", "state").agg(
        F.min("reported_at").alias("outage_start"), F.max_by("_next", "reported_at").alias("outage_end"),
        F.count("*").alias("reports"))
    minutes = (F.unix_micros("outage_end") - F.unix_micros("outage_start")) / F.lit(60_000_000.0)
    return found.select("station_id", "state", "outage_start", "outage_end", "reports", minutes.alias("minutes"))


def alternative_stations(status: DataFrame, station_records: DataFrame, metres: float = 500.0) -> DataFrame:
    """Stations within ``metres`` of each outage that still had a bike (or, when full, a free dock) as it began.

    Stations are where their latest usable record of that time puts them.  Positions are
    points in space dealt to cubes as wide as the search reaches, so an outage only meets
    stations of its own and the neighbouring cubes.  An outage without an alternative has
    one row of nulls.
    """
    outages = station_outages(status).select("station_id", "state", "outage_start")
    placed = station_positions(station_records)
    held = (F.col("placed_from") <= F.col("outage_start")) & (F.col("placed_to").isNull() | (F.col("outage_start") < F.col("placed_to")))
    cube = [F.floor(side / metres).alias(name) for name, side in zip("xyz", _in_space(F.col("place")))]
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    here = outages.join(placed, "station_id").where(held).select("station_id", "state", "outage_start", F.col("place").alias("here"), *cube)
    for side in "xyz":
        here = here.withColumn(f"_{side}", F.explode(around)).withColumn(side, F.col(side) + F.col(f"_{side}")).drop(f"_{side}")
    there = placed.select(F.col("station_id").alias("alternative_id"), "placed_from", "placed_to", "place", *cube)
    close = here.join(there, ["x", "y", "z"]).where(held & (F.col("station_id") != F.col("alternative_id"))) \
        .withColumn("metres", great_circle_metres(F.col("here"), F.col("place"))).where(F.col("metres") <= metres) \
        .select("station_id", "state", "outage_start", "alternative_id", "metres")

    # One time line for each station: its reports, and the questions that take the last report before them.
    reports = counted_reports(status).select(F.col("station_id").alias("alternative_id"), F.col("reported_at").alias("at"), "_r")
    asked = close.withColumn("at", F.col("outage_start")).unionByName(reports, allowMissingColumns=True)
    last = Window.partitionBy("alternative_id").orderBy("at", F.col("_r").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    left = F.when(F.col("state") == "empty", F.col("_last.bikes_available")).otherwise(F.col("_last.docks") - F.col("_last.bikes_available"))
    found = asked.withColumn("_last", F.last("_r", ignorenulls=True).over(last)).where("outage_start is not null") \
        .withColumn("available", left).where("available > 0").select("station_id", "state", "outage_start", "alternative_id", "metres", "available")
    return outages.join(found, ["station_id", "state", "outage_start"], "left")


def _in_space(place: Column) -> tuple[Column, Column, Column]:
    """A (latitude, longitude) struct as metres from the earth's centre; straight distances never exceed those on the ground."""
    lat, lon = F.radians(place.latitude.cast("double")), F.radians(place.longitude.cast("double"))
    return tuple(EARTH_RADIUS_METRES * side for side in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))


def bikes_in_use(current: DataFrame) -> DataFrame:
    """For every hour in which bikes are ridden, the most at once, when that is first reached, and the minutes ridden.

    Starts and ends are netted for each instant before they are shuffled.  Each day is then
    swept on its own, from the number of bikes under way at midnight, which comes from one
    row for each day; so neither long trips nor busy days end up in one task.
    """
    trips = current.where("ended_at > started_at")
    changes = trips.select(F.inline(F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
                                            F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change")))))
    hour = F.make_dt_interval(hours=F.lit(1))
    span = trips.agg(F.date_trunc("hour", F.min("started_at")).alias("first"), F.date_trunc("hour", F.max("ended_at")).alias("last"))
    hours = span.where("first is not null").select(F.explode(F.sequence("first", "last", hour)).alias("at"), F.lit(0).alias("change"))
    day = F.to_date("at").alias("day")
    instants = changes.unionByName(hours).groupBy(day, "at").agg(F.sum("change").alias("change"))
    net = instants.groupBy("day").agg(F.sum("change").alias("_net"))  # every day of the span, as each of its hours has a row
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = net.select("day", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_carried"))
    in_day = Window.partitionBy("day").orderBy("at")
    levels = instants.join(days, "day").select(
        "at", (F.col("_carried") + F.sum("change").over(in_day)).alias("riding"),
        F.coalesce(F.lead("at").over(in_day), F.date_add("day", 1).cast("timestamp")).alias("until"))
    minutes = F.expr("riding * ((unix_seconds(until) - unix_seconds(at)) div 60)")
    return levels.groupBy(F.date_trunc("hour", "at").alias("hour_start")).agg(
        F.max("riding").alias("most_in_use"), F.min_by("at", F.struct(-F.col("riding"), "at")).alias("reached_at"),
        F.sum(minutes).alias("bike_minutes")).where("most_in_use > 0")


def overdue_trips(current: DataFrame, routes: DataFrame, factor: int = OVERDUE_FACTOR) -> DataFrame:
    """Trips whose pace is above ``factor`` times the usual one of their purpose.

    Pace is whole seconds per planned kilometre; the usual pace is the exact lower median,
    whose partial counts are combined before the shuffle.  Trips without a planned route
    are not judged.
    """
    planned = routes.where("distance_m > 0").select("trip_id", "purpose", "distance_m")
    paced = current.withColumn("trip_duration", duration_minutes("started_at", "ended_at")).where("trip_duration > 0") \
        .join(planned, "trip_id").withColumn("pace", F.expr("trip_duration * 60000L div distance_m"))
    usual = paced.groupBy(F.col("purpose").alias("_purpose")).agg(
        F.expr("percentile_disc(0.5) within group (order by pace)").cast("long").alias("usual_pace"))
    return paced.join(usual, F.col("purpose").eqNullSafe(F.col("_purpose"))).where(F.col("pace") > factor * F.col("usual_pace")) \
        .select("trip_id", "rider_id", "end_station_id", "purpose", "distance_m", "trip_duration", "pace", "usual_pace")


STATION_OUTAGES_SQL = """
WITH counted AS (
  SELECT station_id, reported_at AT TIME ZONE 'UTC' AS reported_at,
         CASE WHEN bikes_available <= 0 THEN 'empty' WHEN bikes_available >= docks THEN 'full' ELSE 'normal' END AS state
  FROM station_status WHERE bikes_available IS NOT NULL AND docks IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, reported_at ORDER BY bikes_available, docks) = 1),
numbered AS (
  SELECT *, lead(reported_at) OVER (PARTITION BY station_id ORDER BY reported_at) AS next_at,
         row_number() OVER (PARTITION BY station_id ORDER BY reported_at)
         - row_number() OVER (PARTITION BY station_id, state ORDER BY reported_at) AS run
  FROM counted),
outages AS (
  SELECT station_id, state, min(reported_at) AS outage_start,
         CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS outage_end, count(*) AS reports
  FROM numbered WHERE state <> 'normal' GROUP BY station_id, state, run)
SELECT *, (epoch_us(outage_end) - epoch_us(outage_start)) / 60000000.0 AS minutes FROM outages"""

OVERDUE_TRIPS_SQL = statement("""
SELECT trip_id, rider_id, end_station_id, purpose, distance_m, duration AS trip_duration, pace, usual_pace FROM (
  SELECT *, max(CASE WHEN place = (n + 1) // 2 THEN pace END) OVER (PARTITION BY purpose) AS usual_pace FROM (
    SELECT *, row_number() OVER (PARTITION BY purpose ORDER BY pace) AS place, count(*) OVER (PARTITION BY purpose) AS n FROM (
      SELECT t.*, r.purpose, r.distance_m, t.duration::BIGINT * 60000 // r.distance_m AS pace
      FROM current_durations t JOIN trip_routes r ON r.trip_id = t.trip_id WHERE t.duration > 0 AND r.distance_m > 0)))
WHERE pace > 4 * usual_pace""")


BIKES_IN_USE_SQL = statement("""
SELECT hour_start, riding AS most_in_use, moment AS reached_at, bike_minutes FROM levels JOIN minutes USING (hour_start)
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY riding DESC, moment) = 1""", """
ridden AS (SELECT started_at, ended_at FROM current_trips WHERE ended_at > started_at),
hours AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('hour', started_at), ended_at - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM ridden),
instants AS (SELECT hour_start, hour_start AS moment FROM hours UNION SELECT date_trunc('hour', started_at), started_at FROM ridden),
levels AS (
  SELECT i.hour_start, i.moment, count(*) AS riding FROM instants i JOIN ridden r ON r.started_at <= i.moment AND i.moment < r.ended_at GROUP BY ALL),
minutes AS (
  SELECT h.hour_start, CAST(sum(date_diff('minute', greatest(h.hour_start, r.started_at), least(h.hour_start + INTERVAL 1 HOUR, r.ended_at))) AS BIGINT) AS bike_minutes
  FROM hours h JOIN ridden r ON r.started_at < h.hour_start + INTERVAL 1 HOUR AND h.hour_start < r.ended_at GROUP BY h.hour_start)""")

ALTERNATIVE_STATIONS_SQL = f"""
WITH troubled AS ({STATION_OUTAGES_SQL}),
typed AS (
  SELECT station_id, {parse_sql('float', 'latitude')}::DOUBLE AS lat, {parse_sql('float', 'longitude')}::DOUBLE AS lon,
         landed_at AT TIME ZONE 'UTC' AS landed_at FROM station_records),
standing AS (
  SELECT t.station_id AS troubled_id, t.state, t.outage_start, p.station_id, radians(p.lat) AS lat, radians(p.lon) AS lon
  FROM troubled t JOIN typed p ON p.landed_at <= t.outage_start AND p.lat <> 0 AND p.lon <> 0
  QUALIFY row_number() OVER (PARTITION BY t.station_id, t.state, t.outage_start, p.station_id ORDER BY p.landed_at DESC, p.lat DESC, p.lon DESC) = 1),
close AS (
  SELECT b.troubled_id, b.state, b.outage_start, b.station_id,
         2 * 6371000.0 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS metres
  FROM standing a JOIN standing b ON a.troubled_id = a.station_id AND b.troubled_id = a.troubled_id AND b.state = a.state
    AND b.outage_start = a.outage_start AND b.station_id <> a.station_id),
reported AS (
  SELECT c.*, s.bikes_available, s.docks FROM close c JOIN station_status s ON s.station_id = c.station_id
    AND s.reported_at AT TIME ZONE 'UTC' <= c.outage_start AND s.bikes_available IS NOT NULL AND s.docks IS NOT NULL
  WHERE metres <= 500 QUALIFY row_number() OVER (
    PARTITION BY c.troubled_id, c.state, c.outage_start, c.station_id ORDER BY s.reported_at DESC, s.bikes_available, s.docks) = 1),
offered AS (SELECT *, CASE state WHEN 'empty' THEN bikes_available ELSE docks - bikes_available END AS available FROM reported)
SELECT t.station_id, t.state, t.outage_start, o.station_id AS alternative_id, o.metres, o.available
FROM troubled t LEFT JOIN offered o ON o.troubled_id = t.station_id AND o.state = t.state AND o.outage_start = t.outage_start AND o.available > 0"""
