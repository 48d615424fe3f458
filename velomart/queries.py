"""Ready-to-run jobs: each takes a Spark session and the folder holding the raw exports
(``trips``, ``stations``, ``riders``, ``payments`` as Parquet) and returns a DataFrame.

Every job is planned end to end from the raw exports and reads only what it needs.  To
run many reports over one build, refresh a warehouse and pass its star
(``plans.warehouse.open_star``) to the functions of ``plans.reports``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velomart.plans import analytics, networks, operations, people, quality, release, reports
from velomart.plans import gold as gold_plans
from velomart.plans.warehouse import current, open_star, raw, silver, star
from velomart.operators.keys import dense_keys_at_scale
from velomart.sources.raw import RAW_TABLES


# --- silver and current rows


def _stored_silver(spark: SparkSession, folder: str, name: str) -> DataFrame:
    from velomart.schemas import SILVER

    store = _scratch_store(spark, "silver")
    store.write(silver(spark, folder, name), "silver", name, SILVER[name])
    return store.read("silver", name)


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed trips in a silver table, replacing earlier rows; the table."""
    return _stored_silver(spark, folder, "trips")


def silver_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed stations in a silver table, replacing earlier rows; the table."""
    return _stored_silver(spark, folder, "stations")


def silver_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed riders in a silver table, replacing earlier rows; the table."""
    return _stored_silver(spark, folder, "riders")


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Store the typed payments in a silver table, replacing earlier rows; the table."""
    return _stored_silver(spark, folder, "payments")


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder)


def current_riders(spark: SparkSession, folder: str) -> DataFrame:
    from velomart.plans.silver import current_riders as reduce_riders

    return reduce_riders(silver(spark, folder, "riders"))


# --- gold


def dim_bikes(spark: SparkSession, folder: str) -> DataFrame:
    return gold_plans.dim_bikes(silver(spark, folder, "trips"))


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return gold_plans.dim_dates(silver(spark, folder, "trips"), silver(spark, folder, "payments"))


def dim_times(spark: SparkSession, folder: str) -> DataFrame:
    return gold_plans.dim_times(silver(spark, folder, "trips"))


def dim_stations(spark: SparkSession, folder: str) -> DataFrame:
    return gold_plans.dim_stations(silver(spark, folder, "stations"))


def dim_riders(spark: SparkSession, folder: str) -> DataFrame:
    return gold_plans.dim_riders(silver(spark, folder, "riders"))


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact_payments


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact_trips


def trip_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return dense_keys_at_scale(raw(spark, folder, "trips"), "trip_id", "trip_key")


# --- reports over the star


def _report(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(reports, name)(star(spark, folder))

    run.__name__ = name
    run.__doc__ = getattr(reports, name).__doc__
    return run


duration_by_weekday = _report("duration_by_weekday")
duration_by_hour = _report("duration_by_hour")
duration_by_start_station = _report("duration_by_start_station")
duration_by_end_station = _report("duration_by_end_station")
duration_by_rider_age = _report("duration_by_rider_age")
duration_by_membership = _report("duration_by_membership")
spend_by_year_month = _report("spend_by_year_month")
spend_by_month = _report("spend_by_month")
spend_by_quarter = _report("spend_by_quarter")
spend_by_year = _report("spend_by_year")
spend_by_signup_age = _report("spend_by_signup_age")
member_rides_by_year_month = _report("member_rides_by_year_month")
member_rides_by_month = _report("member_rides_by_month")
member_minutes_by_year_month = _report("member_minutes_by_year_month")
member_minutes_by_month = _report("member_minutes_by_month")
weekday_hour_profile = _report("weekday_hour_profile")
spend_rollup = _report("spend_rollup")
member_vs_casual_monthly = _report("member_vs_casual_monthly")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse's checks over a stored star, so that each table is built once."""
    return quality.quality_report(_stored_star(spark, folder))


def star_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null, orphan and repeated keys of both facts of a stored star."""
    return reports.star_integrity_report(_stored_star(spark, folder))


def validate_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_raw_tables({t: raw(spark, folder, t) for t in RAW_TABLES})


# --- analytics over current trips


def _current_job(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(analytics, name)(current(spark, folder))

    run.__name__ = name
    run.__doc__ = getattr(analytics, name).__doc__
    return run


station_od_matrix = _current_job("station_od_matrix")
station_daily_flow = _current_job("station_daily_flow")
station_hourly_starts = _current_job("station_hourly_starts")
top_stations_by_month = _current_job("top_stations_by_month")
round_trip_share = _current_job("round_trip_share")
duration_percentiles_by_type = _current_job("duration_percentiles_by_type")
rider_sessions = _current_job("rider_sessions")
rider_activity_span = _current_job("rider_activity_span")
monthly_cohort_retention = _current_job("monthly_cohort_retention")
approx_distinct_riders_by_station = _current_job("approx_distinct_riders_by_station")
approx_daily_active_riders = _current_job("approx_daily_active_riders")
approx_duration_quantiles_by_station = _current_job("approx_duration_quantiles_by_station")
approx_top_start_stations = _current_job("approx_top_start_stations")
station_flow_rank = _current_job("station_flow_rank")
station_components = _current_job("station_components")


def rider_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rider_monthly_activity(current(spark, folder), silver(spark, folder, "payments"))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    from velomart.plans.silver import silver_trips as type_trips

    return analytics.late_arrivals_report(type_trips(raw(spark, folder, "trips"), keep_landed_at=True))


def trip_resend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trip_resend_summary(raw(spark, folder, "trips"))


def payment_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_conflicts(silver(spark, folder, "payments"))


def station_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.station_name_conflicts(silver(spark, folder, "stations"))


def quarantine_bad_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip record typed and tagged with the first rule it breaks (NULL when clean)."""
    from velomart.plans.silver import silver_trips as type_trips

    return analytics.tag_bad_trips(type_trips(raw(spark, folder, "trips"), keep_landed_at=True))


# --- the record, status and route feeds


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a station had no bike or no free dock."""
    return operations.station_outages(raw(spark, folder, "station_status"))


def alternative_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stations close to each outage that could still help."""
    return operations.alternative_stations(raw(spark, folder, "station_status"), raw(spark, folder, "station_records"))


def bikes_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """The most bikes ridden at once in every hour."""
    return operations.bikes_in_use(current(spark, folder))


def overdue_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips far longer than their planned route explains."""
    return operations.overdue_trips(current(spark, folder), raw(spark, folder, "trip_routes"))


def station_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """The quickest chains of rides from the busiest stations."""
    return networks.station_travel_times(current(spark, folder))


def frequent_station_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of stations that many riders ride within a day."""
    return networks.frequent_station_chains(current(spark, folder))


# --- jobs that store tables (under a fresh folder of the shared checkpoint root)


def _scratch_store(spark: SparkSession, name: str):
    from velomart.session import scratch_path
    from velomart.sources.tables import TableStore

    return TableStore(spark, scratch_path(spark, name))


def _store_silver(store, spark: SparkSession, folder: str) -> None:
    from velomart.plans.pipeline import ENTITIES, write_tables
    from velomart.schemas import SILVER

    write_tables(store, "silver", {name: silver(spark, folder, name) for name in ENTITIES}, SILVER)


def _stored_star(spark: SparkSession, folder: str) -> gold_plans.Star:
    from velomart.plans.pipeline import build_gold as write_gold

    store = _scratch_store(spark, "warehouse")
    _store_silver(store, spark, folder)
    write_gold(store)
    return open_star(store)


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw exports into stored silver, then write the star: (table_name, rows)."""
    from velomart.plans.pipeline import gold_counts

    store = _scratch_store(spark, "warehouse")
    _store_silver(store, spark, folder)
    return gold_counts(store)


def quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined trip records as two tables and return both, tagged."""
    from velomart.plans.pipeline import write_quarantine

    return write_quarantine(_scratch_store(spark, "quarantine"), quarantine_bad_trips(spark, folder))


def repair_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Store all four exports typed after repair; every value that typing would have lost."""
    from velomart.plans.repairs import repair_raw_exports as repair

    return repair(_scratch_store(spark, "repaired"), {table: raw(spark, folder, table) for table in RAW_TABLES})


def open_trip_data(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the trips that can be published without showing a rider."""
    return release.publish_open_trips(_scratch_store(spark, "release"), current(spark, folder))


def riders_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of each day's riders; from these, the riders of every week, month and year."""
    store = _scratch_store(spark, "daily-riders")
    people.store_daily_riders(store, current(spark, folder))
    return people.riders_in_periods(store)


def _landing_windows(trips: DataFrame, parts: int) -> list[tuple]:
    """``parts`` equal windows that together hold every arrival; an empty one where there is none."""
    from pyspark.sql import functions as F

    first, last = trips.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
    first, last = (0, 0) if first is None else (first, last)
    ends = [first - 1] + [first + (last - first) * i // parts for i in range(1, parts)] + [last]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    times = [epoch + dt.timedelta(microseconds=end) for end in ends]
    return list(zip(times[:-1], times[1:]))


def upsert_silver_trips(spark: SparkSession, folder: str, batches: int = 6) -> DataFrame:
    """Merge the trip records into a stored silver table in landed_at batches; the result."""
    from velomart.plans.incremental import landed_between, upsert_batch

    trips = raw(spark, folder, "trips")
    store = _scratch_store(spark, "upsert")
    out = None
    for t0, t1 in _landing_windows(trips, batches):
        out = upsert_batch(store, landed_between(trips, t0, t1))
    return out


def incremental_trip_load(spark: SparkSession, folder: str, windows: int = 6) -> DataFrame:
    """Load consecutive landed_at windows covering the whole table; every record once."""
    from velomart.plans.incremental import load_window, read_loaded

    trips = raw(spark, folder, "trips")
    store = _scratch_store(spark, "incremental")
    for t0, t1 in _landing_windows(trips, windows):
        load_window(store, trips, t0, t1)
    return read_loaded(store)


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a stored star up to date with the records of each calendar quarter, oldest first; its facts."""
    from pyspark.sql import functions as F

    from velomart.plans.star_refresh import merge_trips, read_facts

    trips = raw(spark, folder, "trips")
    store = _scratch_store(spark, "star")
    quarter = F.trunc("landed_at", "quarter")
    for (start,) in trips.select(quarter).distinct().orderBy(quarter).collect():
        since, until = F.lit(start).cast("timestamp"), F.add_months(F.lit(start), 3).cast("timestamp")
        merge_trips(store, trips.where((F.col("landed_at") >= since) & (F.col("landed_at") < until)), start)
    return read_facts(store)


# --- models


def station_rebalancing_plan(spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(2024, 12, 17)) -> DataFrame:
    """Bikes to bring to or take from each station in every hour of the week from ``start`` on."""
    from velomart.plans.rebalancing import rebalancing_plan

    return rebalancing_plan(raw(spark, folder, "trips"), raw(spark, folder, "station_status"), start)


def rider_churn_risk(spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(2024, 11, 1)) -> DataFrame:
    """Each rider's probability of staying away for 60 days from ``start`` on, and whether they did."""
    from velomart.plans.churn import churn_risk

    return churn_risk(raw(spark, folder, "trips"), start)
