"""Publishing trips as open data in which no rider can be found again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import duration_minutes
from velomart.plans.star_sql import statement
from velomart.session import staged
from velomart.sources.tables import TableStore

#: Riders that a published group has at least.
LEAST_RIDERS = 5
#: The groupings in turn, each for the trips that the ones before it could not publish.
LEVELS = {"route": ("start_station_id", "end_station_id"), "start": ("start_station_id",), "month": ()}


def open_trip_data(current: DataFrame, least: int = LEAST_RIDERS) -> DataFrame:
    """(level, month, start_station_id, end_station_id, trips, average_trip_duration) of groups made by ``least`` riders or more.

    Trips are grouped by month and route; those of smaller groups by month and start, then
    by month alone, and what is left is withheld, so no trip counts twice.  Trips are summed
    per rider and route first, so a busy station or month is no burden.
    """
    minutes = duration_minutes("started_at", "ended_at")
    left = staged(current.where("rider_id is not null and started_at is not null").groupBy(
        F.trunc("started_at", "month").alias("month"), "start_station_id", "end_station_id", "rider_id").agg(
        F.count("*").alias("trips"), F.sum(minutes).alias("minutes"), F.count(minutes).alias("timed")), "open-trips")
    published = None
    for level, stations in LEVELS.items():
        keys = ["month", *stations]
        named = left.dropna(subset=list(stations)) if stations else left
        if level != "route":  # whose rows are one for each rider as they are
            named = named.groupBy(*keys, "rider_id").agg(*(F.sum(c).alias(c) for c in ("trips", "minutes", "timed")))
        groups = staged(named.groupBy(*keys).agg(F.count("*").alias("riders"), *(F.sum(c).alias(c) for c in ("trips", "minutes", "timed")))
                        .where(F.col("riders") >= least), "open-groups")
        names = [F.col(c) if c in stations else F.lit(None).cast("string").alias(c) for c in ("start_station_id", "end_station_id")]
        rows = groups.select(F.lit(level).alias("level"), "month", *names, "trips", F.try_divide("minutes", "timed").alias("average_trip_duration"))
        published = rows if published is None else published.unionByName(rows)
        if stations:
            left = staged(left.join(groups.select(*keys), keys, "left_anti"), "open-trips")
    return published


def publish_open_trips(store: TableStore, current: DataFrame, name: str = "open_trips") -> DataFrame:
    """Store the release as a table of its own; the table."""
    store.write(open_trip_data(current), "gold", name)
    return store.read("gold", name)


_KEPT = "FROM {0} WHERE {1} GROUP BY ALL HAVING count(DISTINCT rider_id) >= 5"
OPEN_TRIP_DATA_SQL = statement("""
SELECT 'route' AS level, month, start_station_id, end_station_id, trips, average_trip_duration FROM routes
UNION ALL SELECT 'start', month, start_station_id, NULL, trips, average_trip_duration FROM starts
UNION ALL SELECT 'month', month, NULL, NULL, trips, average_trip_duration FROM months""", f"""
open_trips AS (
  SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, start_station_id, end_station_id, rider_id, duration FROM current_durations
  WHERE rider_id IS NOT NULL AND started_at IS NOT NULL),
routes AS (SELECT month, start_station_id, end_station_id, count(*) AS trips, avg(duration) AS average_trip_duration
  {_KEPT.format('open_trips', 'start_station_id IS NOT NULL AND end_station_id IS NOT NULL')}),
after_routes AS (SELECT * FROM open_trips t WHERE NOT EXISTS (
  FROM routes r WHERE r.month = t.month AND r.start_station_id = t.start_station_id AND r.end_station_id = t.end_station_id)),
starts AS (SELECT month, start_station_id, count(*) AS trips, avg(duration) AS average_trip_duration
  {_KEPT.format('after_routes', 'start_station_id IS NOT NULL')}),
after_starts AS (SELECT * FROM after_routes t WHERE NOT EXISTS (FROM starts s WHERE s.month = t.month AND s.start_station_id = t.start_station_id)),
months AS (SELECT month, count(*) AS trips, avg(duration) AS average_trip_duration {_KEPT.format('after_starts', 'true')})""")
