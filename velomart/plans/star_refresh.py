"""Keeping a stored star up to date as trip records arrive, without rebuilding it.

``merge_trips`` takes one batch of raw records.  Values that a dimension lacks get the
next keys, so a key once given never changes.  Then the batch's latest record of each
trip meets the stored fact of that trip, and only facts whose record is superseded are
written: a load writes no more than its batch, whatever the size of the star.

Facts carry the raw record they come from.  Of several facts of a trip the one with the
greatest record counts, so a batch merged twice or a load begun anew after a stop changes
nothing.  ``fold_facts`` gathers what many loads have written into one table version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import duration_minutes, time_of_day
from velomart.operators.dedupe import latest_per_key
from velomart.operators.joins import lookup_key, rows_with_keys
from velomart.operators.keys import dense_keys
from velomart.plans.silver import TRIP_VERSION_ORDER, silver_trips
from velomart.plans.star_sql import DURATION, statement, typed_trips_sql
from velomart.sources.tables import TableStore

LAYER, FACTS = "star", "fact_trips"
#: Table, key and value column of each dimension, and the columns of a typed trip that hold its values.
DIMENSIONS = {
    "dim_bikes": ("bike_id int", "rideable_type string", ("rideable_type",)),
    "dim_dates": ("date_id int", "date date", ("start_date", "end_date")),
    "dim_times": ("time_id int", "time string", ("start_time", "end_time")),
}
_MEASURES = ["rider_id", "bike_id", "start_station_id", "end_station_id", "started_at_date_id", "ended_at_date_id",
             "started_at_time_id", "ended_at_time_id", "trip_duration"]


def _with_dimension_values(typed: DataFrame) -> DataFrame:
    return typed.select("*", F.to_date("started_at").alias("start_date"), F.to_date("ended_at").alias("end_date"),
                        time_of_day("started_at").alias("start_time"), time_of_day("ended_at").alias("end_time"))


def read_dimension(store: TableStore, name: str) -> DataFrame:
    """Keys and values of ``dim_bikes``, ``dim_dates`` or ``dim_times``; empty before the first load."""
    if store.exists(LAYER, name):
        return store.read(LAYER, name)
    return store.spark.createDataFrame([], ", ".join(DIMENSIONS[name][:2]))


def _extend_dimension(store: TableStore, name: str, values: DataFrame) -> None:
    """Store the dimension with the values it lacked, numbered on from its highest key in ascending order."""
    key, value = (x.split()[0] for x in DIMENSIONS[name][:2])
    known = read_dimension(store, name)
    seen = values.select(F.explode(F.array(*DIMENSIONS[name][2])).alias(value)).where(F.col(value).isNotNull())
    highest = known.agg(F.max(key)).first()[0] or 0
    new = dense_keys(seen.join(known, value, "left_anti"), [value], key).withColumn(key, F.col(key) + highest)
    store.write(known.unionByName(new).coalesce(1), LAYER, name)


def _facts(store: TableStore, trips: DataFrame) -> DataFrame:
    """``trips`` with the stored keys in place of types, dates and times."""
    bikes = read_dimension(store, "dim_bikes")
    dates, times = F.broadcast(read_dimension(store, "dim_dates")), F.broadcast(read_dimension(store, "dim_times"))
    out = lookup_key(trips, "rideable_type", bikes, "rideable_type", "bike_id", "bike_id")
    for value, key in (("start", "started_at"), ("end", "ended_at")):
        out = lookup_key(out, f"{value}_date", dates, "date", "date_id", f"{key}_date_id")
        out = lookup_key(out, f"{value}_time", times, "time", "time_id", f"{key}_time_id")
    return out.withColumn("trip_duration", duration_minutes("started_at", "ended_at"))


def merge_trips(store: TableStore, records: DataFrame, load: dt.date) -> None:
    """Bring the stored star up to date with a batch of raw trip ``records``.

    ``load`` dates the batch: facts that it adds, or alters in any column, carry it as
    ``changed_in``.  Superseded records add to the dimensions too.  Run one load at a time;
    one that was stopped is completed by running it again.
    """
    typed = _with_dimension_values(silver_trips(records))
    for name in DIMENSIONS:
        _extend_dimension(store, name, typed)

    latest = latest_per_key(records.select("trip_id", *TRIP_VERSION_ORDER), "trip_id", TRIP_VERSION_ORDER)
    record = latest.select("trip_id", F.struct(*TRIP_VERSION_ORDER).alias("record"))
    if store.exists(LAYER, FACTS):
        touched = rows_with_keys(store.read_all(LAYER, FACTS), records, "trip_id")
        stored = latest_per_key(touched, "trip_id", ["record"]).select(
            "trip_id", F.col("record").alias("_record"), F.struct(*_MEASURES).alias("_measures"), F.col("changed_in").alias("_changed_in"))
        record = record.join(stored, "trip_id", "left").where("_record is null or record > _record")
    else:
        record = record.withColumn("_measures", F.lit(None)).withColumn("_changed_in", F.lit(None).cast("date"))
    raw = record.select("trip_id", "record.*", "record", "_measures", "_changed_in")
    kept = silver_trips(raw, keep=("record", "_measures", "_changed_in"))
    facts = _facts(store, _with_dimension_values(kept))
    same = F.struct(*_MEASURES).eqNullSafe(F.col("_measures"))
    store.write(facts.select("trip_id", *_MEASURES, F.when(same, F.col("_changed_in")).otherwise(F.lit(load)).alias("changed_in"),
                             "record"), LAYER, FACTS)


def read_facts(store: TableStore) -> DataFrame:
    """One fact for each trip, from its current record over all loads."""
    return latest_per_key(store.read_all(LAYER, FACTS), "trip_id", ["record"]).select("trip_id", *_MEASURES, "changed_in")


def fold_facts(store: TableStore) -> None:
    """Gather the facts of all loads so far in one table version, where readers begin from then on."""
    store.fold(LAYER, FACTS, lambda facts: latest_per_key(facts, "trip_id", ["record"]))


def _keys_sql(values: str) -> str:
    return (f"SELECT value, CAST(row_number() OVER (ORDER BY min(load), value) AS INTEGER) AS id FROM ({values}) "
            "WHERE value IS NOT NULL GROUP BY value")


INCREMENTAL_STAR_SQL = statement(f"""
SELECT t.trip_id, t.rider_id, b.id AS bike_id, t.start_station_id, t.end_station_id, ds.id AS started_at_date_id,
       de.id AS ended_at_date_id, ts.id AS started_at_time_id, te.id AS ended_at_time_id, t.trip_duration, t.changed_in
FROM (SELECT *, max(CASE WHEN altered THEN load END) OVER (PARTITION BY trip_id) AS changed_in FROM altered) t
LEFT JOIN bike_keys b ON t.rideable_type = b.value
LEFT JOIN date_keys ds ON CAST(t.started_at AS DATE) = ds.value
LEFT JOIN date_keys de ON CAST(t.ended_at AS DATE) = de.value
LEFT JOIN time_keys ts ON strftime(t.started_at, '%H:%M') = ts.value
LEFT JOIN time_keys te ON strftime(t.ended_at, '%H:%M') = te.value
QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY t.load DESC) = 1""", f"""
loads AS (SELECT *, CAST(date_trunc('quarter', landed_at) AS DATE) AS load FROM silver_trips_landed),
bike_keys AS ({_keys_sql("SELECT rideable_type AS value, load FROM loads")}),
date_keys AS ({_keys_sql("SELECT CAST(started_at AS DATE) AS value, load FROM loads UNION ALL SELECT CAST(ended_at AS DATE), load FROM loads")}),
time_keys AS ({_keys_sql("SELECT strftime(started_at, '%H:%M') AS value, load FROM loads UNION ALL SELECT strftime(ended_at, '%H:%M'), load FROM loads")}),
latest_raw AS (
  SELECT * FROM trips QUALIFY row_number() OVER (
    PARTITION BY trip_id, date_trunc('quarter', landed_at AT TIME ZONE 'UTC')
    ORDER BY landed_at DESC, ended_at DESC NULLS LAST, started_at DESC NULLS LAST, rideable_type DESC NULLS LAST,
      start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST, rider_id DESC NULLS LAST) = 1),
latest AS (
  SELECT *, CAST(date_trunc('quarter', landed_at) AS DATE) AS load, {DURATION.format(s='started_at', e='ended_at')} AS trip_duration
  FROM ({typed_trips_sql('latest_raw')})),
altered AS (
  SELECT *, row(rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id) IS DISTINCT FROM
    lag(row(rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id)) OVER (PARTITION BY trip_id ORDER BY load)
    AS altered
  FROM latest)""")
