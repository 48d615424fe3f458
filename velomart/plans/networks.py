"""How riders get around: the quickest chains of rides, and the chains of stations they often ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions import duration_minutes
from velomart.plans.star_sql import statement
from velomart.session import checkpoint_root

#: Trips that it takes to believe in a link between two stations, and the busiest stations that ways are sought from.
LINK_TRIPS, ORIGINS = 3, 10
#: A chain of stations is frequent if at least two riders and this share of all riders have it.
CHAIN_SUPPORT = 0.001
ARROW = " > "


def quickest_ways(links: DataFrame, origins: DataFrame) -> DataFrame:
    """(origin_id, station_id, minutes, rides): the least time from each origin to every other station it reaches.

    ``links`` (start_id, end_id, minutes) lead one way and take more than 0 minutes;
    ``origins`` has ``origin_id``.  Of equally quick ways the one with the fewest rides
    counts.  Each step follows the links from the stations whose way has just become
    shorter, so it ends after as many steps as the longest way has rides.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    way = F.struct("minutes", "rides")
    known = origins.select("origin_id", F.col("origin_id").alias("station_id"), F.lit(0).cast("bigint").alias("minutes"), F.lit(0).alias("rides")).distinct()
    fresh = known
    while not fresh.isEmpty():
        further = fresh.withColumnRenamed("minutes", "_so_far").join(links, F.col("station_id") == F.col("start_id")).select(
            "origin_id", F.col("end_id").alias("station_id"), (F.col("_so_far") + F.col("minutes")).alias("minutes"), (F.col("rides") + 1).alias("rides"))
        best = known.withColumn("_old", F.lit(True)).unionByName(further.withColumn("_old", F.lit(False))).groupBy("origin_id", "station_id").agg(
            F.min(way).alias("_way"), F.min(F.when(F.col("_old"), way)).alias("_before"))
        best = best.select("origin_id", "station_id", "_way.*", (F.col("_before").isNull() | (F.col("_way") < F.col("_before"))).alias("_better")).checkpoint()
        known, fresh = best.drop("_better"), best.where("_better").drop("_better")
    return known.where("station_id <> origin_id")


def station_travel_times(current: DataFrame, origins: int = ORIGINS) -> DataFrame:
    """The quickest ways from the busiest stations, by the exact lower median time of the trips on each link."""
    trips = current.withColumn("minutes", duration_minutes("started_at", "ended_at").cast("bigint")) \
        .where("minutes > 0 and start_station_id is not null and end_station_id is not null")
    links = trips.where("start_station_id <> end_station_id").groupBy(F.col("start_station_id").alias("start_id"), F.col("end_station_id").alias("end_id")) \
        .agg(F.count("*").alias("n"), F.expr("percentile_disc(0.5) within group (order by minutes)").cast("bigint").alias("minutes")) \
        .where(F.col("n") >= LINK_TRIPS).select("start_id", "end_id", "minutes")
    busiest = trips.groupBy(F.col("start_station_id").alias("origin_id")).count().orderBy(F.desc("count"), "origin_id").limit(origins)
    return quickest_ways(links, busiest)


def frequent_station_chains(current: DataFrame, support: float = CHAIN_SUPPORT) -> DataFrame:
    """(chain, stations, riders): runs of start stations that many riders have within one of their days.

    A chain can only be frequent if both its parts without one end are.  So chains grow by
    one station at a time from the places where two frequent ones follow each other, and a
    day of very many trips costs no more than its frequent chains.
    """
    checkpoint_root(current.sparkSession)
    day = Window.partitionBy("rider_id", "day").orderBy("started_at", "trip_id")
    trips = current.where("rider_id is not null and start_station_id is not null and started_at is not null").withColumn("day", F.to_date("started_at"))
    placed = trips.select("rider_id", "day", F.row_number().over(day).alias("place"), F.col("start_station_id").alias("chain"),
                          F.col("start_station_id").alias("last")).checkpoint()
    least = max(2.0, support * placed.select("rider_id").distinct().count())
    in_turn = Window.partitionBy("rider_id", "day").orderBy("place")
    found, stations = None, 1
    while True:
        stations += 1
        follows = F.lead("place").over(in_turn) == F.col("place") + 1
        longer = placed.withColumn("_next", F.when(follows, F.lead("last").over(in_turn))).where("_next is not null") \
            .select("rider_id", "day", "place", F.concat("chain", F.lit(ARROW), "_next").alias("chain"), F.col("_next").alias("last")).checkpoint()
        frequent = longer.select("chain", "rider_id").distinct().groupBy("chain").agg(F.count("*").alias("riders")).where(F.col("riders") >= least) \
            .select("chain", F.lit(stations).alias("stations"), "riders").checkpoint()
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        placed = longer.join(frequent.select("chain"), "chain", "left_semi")


FREQUENT_STATION_CHAINS_SQL = statement("""
SELECT chain, stations, count(DISTINCT rider_id) AS riders FROM chains GROUP BY chain, stations
HAVING riders >= 2 AND riders >= 0.001 * (SELECT count(DISTINCT rider_id) FROM days)""", """
days AS (
  SELECT rider_id, list(start_station_id ORDER BY started_at, trip_id) AS ids FROM current_trips
  WHERE rider_id IS NOT NULL AND start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY rider_id, CAST(started_at AS DATE)),
starts AS (SELECT *, unnest(range(1, len(ids))) AS first FROM days),
ends AS (SELECT *, unnest(range(first + 1, len(ids) + 1)) AS last FROM starts),
chains AS (SELECT rider_id, array_to_string(ids[first:last], ' > ') AS chain, CAST(last - first + 1 AS INTEGER) AS stations FROM ends)""")
