"""Station and rider analytics over current trips (one latest-landed row per trip id).

Every job here is a grouped aggregate, a join of aggregates, or a window over
aggregated rows, so each shuffle moves map-side combined partial results and a hot
station or rider is reduced before it is exchanged.  The one per-event window
(sessions) is split by calendar month; see ``velomart.operators.sessions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions import duration_minutes, hours_between
from velomart.operators.sessions import sessionize
from velomart.plans.star_sql import statement


def with_duration(current: DataFrame) -> DataFrame:
    """Adds ``duration``: whole minutes from start to end, as in the trip fact."""
    return current.withColumn("duration", duration_minutes("started_at", "ended_at"))


def station_od_matrix(current: DataFrame) -> DataFrame:
    """Trips and mean minutes per (start station, end station) pair; NULL ids are values."""
    t = with_duration(current)
    return t.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("duration").alias("average_trip_duration"))


def station_daily_flow(current: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow (arrivals - departures) per station and day."""
    dep = current.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull()) \
        .groupBy(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("date")) \
        .agg(F.count(F.lit(1)).alias("departures"))
    arr = current.where(F.col("end_station_id").isNotNull() & F.col("ended_at").isNotNull()) \
        .groupBy(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("date")) \
        .agg(F.count(F.lit(1)).alias("arrivals"))
    flow = dep.join(arr, ["station_id", "date"], "full")
    d, a = F.coalesce("departures", F.lit(0)), F.coalesce("arrivals", F.lit(0))
    return flow.select("station_id", "date", d.alias("departures"), a.alias("arrivals"), (a - d).alias("net_flow"))


def station_hourly_starts(current: DataFrame) -> DataFrame:
    """Trips started per station per clock hour (hours without trips are absent)."""
    t = current.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
    return t.groupBy("start_station_id", F.date_trunc("hour", "started_at").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("starts"))


def top_stations_by_month(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest start stations of each year-month (ties by id), ranked 1..n."""
    t = current.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
    counts = t.groupBy(F.year("started_at").alias("year"), F.month("started_at").alias("month"),
                       "start_station_id").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("year", "month").orderBy(F.col("trips").desc(), F.col("start_station_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("year", "month", "rank", "start_station_id", "trips")


def round_trip_share(current: DataFrame) -> DataFrame:
    """Per start station: trips, trips ending where they began, and their share."""
    t = current.where(F.col("start_station_id").isNotNull())
    agg = t.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("end_station_id") == F.col("start_station_id")).alias("round_trips"),
    )
    return agg.withColumn("round_trip_share", F.col("round_trips") / F.col("trips"))


def duration_percentiles_by_type(current: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, min and max minutes per bike type.

    ``percentile_disc`` keeps a value -> count map per group, so its memory follows the
    number of distinct durations, not of trips.
    """
    t = with_duration(current).where(F.col("duration").isNotNull())
    return t.groupBy("rideable_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration)").cast("int").alias("p50_minutes"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY duration)").cast("int").alias("p90_minutes"),
        F.min("duration").alias("min_minutes"),
        F.max("duration").alias("max_minutes"),
    )


def rider_sessions(current: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per rider, consecutive trips chained while each starts within ``gap_minutes`` of the
    latest end so far; one row per session."""
    t = with_duration(current).where(
        F.col("rider_id").isNotNull() & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
        & (F.col("ended_at") >= F.col("started_at")))
    s = sessionize(t.select("rider_id", "trip_id", "started_at", "ended_at", "duration"),
                   "rider_id", "started_at", "ended_at", "trip_id", gap_minutes * 60)
    return s.groupBy("rider_id", "session_no").agg(
        F.min("started_at").alias("session_start"), F.max("ended_at").alias("session_end"),
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("duration").cast("long")).alias("riding_minutes"),
    ).drop("session_no")


def rider_activity_span(current: DataFrame) -> DataFrame:
    """Per rider: first and last trip start, trips, and distinct riding days."""
    t = current.where(F.col("rider_id").isNotNull() & F.col("started_at").isNotNull())
    per_day = t.groupBy("rider_id", F.to_date("started_at").alias("d")).agg(
        F.min("started_at").alias("first_start"), F.max("started_at").alias("last_start"),
        F.count(F.lit(1)).alias("trips"))
    return per_day.groupBy("rider_id").agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"),
        F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("active_days"))


def monthly_cohort_retention(current: DataFrame) -> DataFrame:
    """Riders by month of first trip, counted as active in each later month."""
    t = current.where(F.col("rider_id").isNotNull() & F.col("started_at").isNotNull())
    active = t.select("rider_id", F.trunc(F.to_date("started_at"), "month").alias("month")).distinct()
    cohorts = active.groupBy("rider_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "rider_id")
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = joined.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("riders"))
    size = Window.partitionBy("cohort_month")
    return counts.withColumn(
        "cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("riders"))).over(size))


def rider_monthly_activity(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Per rider and year-month: trips and minutes ridden beside payments made."""
    t = with_duration(current).where(F.col("rider_id").isNotNull() & F.col("started_at").isNotNull())
    rides = t.groupBy("rider_id", F.year("started_at").alias("year"), F.month("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.col("duration").cast("long")).alias("minutes"))
    p = payments.where(F.col("rider_id").isNotNull() & F.col("date").isNotNull())
    paid = p.groupBy("rider_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("amount").cast("double")).alias("amount_paid"))
    out = rides.join(paid, ["rider_id", "year", "month"], "full")
    return out.select(
        "rider_id", "year", "month",
        F.coalesce("trips", F.lit(0)).alias("trips"), F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"),
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("amount_paid", F.lit(0.0)).alias("amount_paid"))


def late_arrivals_report(typed_trips: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per landing day (UTC): records landed, records landing > ``late_hours`` after the
    trip ended, and the largest delay in hours.  Input: silver trips with ``landed_at``."""
    lag = hours_between("ended_at", "landed_at")
    return typed_trips.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(lag > late_hours).alias("late_rows"),
        F.max(lag).alias("max_hours_late"))


def payment_conflicts(payments: DataFrame) -> DataFrame:
    """Payment ids seen more than once: rows, distinct whole rows, amount range, conflict flag."""
    exact = payments.where(F.col("payment_id").isNotNull()) \
        .groupBy("payment_id", "date", "amount", "rider_id").agg(F.count(F.lit(1)).alias("_n"))
    per_id = exact.groupBy("payment_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min(F.col("amount").cast("double")).alias("min_amount"),
        F.max(F.col("amount").cast("double")).alias("max_amount"))
    return per_id.where(F.col("rows") >= 2).withColumn("conflicting", F.col("distinct_rows") > 1)


def station_name_conflicts(stations: DataFrame) -> DataFrame:
    """Station ids with several records: rows, distinct rows, distinct names, moved flag."""
    exact = stations.groupBy("station_id", "name", "latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))

    def varies(c: str):
        present = F.count(c)
        return (F.min(c) != F.max(c)) | ((present > 0) & (present < F.count(F.lit(1))))

    per_id = exact.groupBy("station_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("name").alias("distinct_names"),
        F.coalesce(varies("latitude") | varies("longitude"), F.lit(False)).alias("moved"))
    return per_id.where(F.col("rows") >= 2)


# Rules a trip record must pass to be clean, checked in this order.
QUARANTINE_RULES = ("bad_start", "bad_end", "negative_duration", "bad_rider", "unknown_type", "duplicate")
KNOWN_TYPES = ("classic_bike", "electric_bike", "docked_bike")


def tag_bad_trips(typed: DataFrame) -> DataFrame:
    """Silver trips with ``landed_at``, each tagged with the first rule it breaks (or NULL).

    The duplicate rule keeps, per trip id, one row with the latest ``landed_at``.
    """
    w = Window.partitionBy("trip_id").orderBy(
        F.col("landed_at").desc(), F.col("ended_at").desc_nulls_last(), F.col("started_at").desc_nulls_last(),
        F.col("rideable_type").desc_nulls_last(), F.col("start_station_id").desc_nulls_last(),
        F.col("end_station_id").desc_nulls_last(), F.col("rider_id").desc_nulls_last())
    kept = F.row_number().over(w) == 1
    reason = (
        F.when(F.col("started_at").isNull(), "bad_start")
        .when(F.col("ended_at").isNull(), "bad_end")
        .when(F.col("ended_at") < F.col("started_at"), "negative_duration")
        .when(F.col("rider_id").isNull(), "bad_rider")
        .when(~F.coalesce(F.col("rideable_type").isin(*KNOWN_TYPES), F.lit(False)), "unknown_type")
        .when(~kept, "duplicate")
    )
    return typed.withColumn("reason", reason)


def approx_distinct_riders_by_station(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct riders per start station."""
    t = current.where(F.col("start_station_id").isNotNull())
    return t.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("rider_id", rsd).alias("approx_riders"))


def approx_daily_active_riders(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct riders per start date."""
    t = current.where(F.col("started_at").isNotNull())
    return t.groupBy(F.to_date("started_at").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("rider_id", rsd).alias("approx_riders"))


def approx_duration_quantiles_by_station(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile minutes per start station from a Greenwald-Khanna sketch
    (rank error at most n / ``accuracy``)."""
    t = with_duration(current).where(F.col("start_station_id").isNotNull() & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return t.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "start_station_id", "trips", F.col("_q")[0].cast("int").alias("p50_minutes"),
        F.col("_q")[1].cast("int").alias("p90_minutes"))


def approx_top_start_stations(current: DataFrame, share: float = 0.01) -> DataFrame:
    """Start stations holding at least ``share`` of all trips, with their trip counts.

    Counts are combined map-side, so the exchanged rows are one per station per task;
    the threshold comes from a window over those totals, never from Spark's driver.
    """
    t = current.where(F.col("start_station_id").isNotNull())
    counts = t.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    total = F.sum("approx_trips").over(Window.partitionBy())
    return counts.withColumn("_n", total).where(F.col("approx_trips") >= F.lit(share) * F.col("_n")).drop("_n")


# ------------------------------------------------------------------------ reference SQL


STATION_OD_MATRIX_SQL = statement("""
SELECT start_station_id, end_station_id, count(*) AS trips, avg(duration) AS average_trip_duration
FROM current_durations GROUP BY 1, 2""")

STATION_DAILY_FLOW_SQL = statement("""
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.date, a.date) AS date,
       coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals, coalesce(a.n, 0) - coalesce(d.n, 0) AS net_flow
FROM (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date, count(*) AS n FROM current_trips
      WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2) d
FULL OUTER JOIN
     (SELECT end_station_id AS station_id, CAST(ended_at AS DATE) AS date, count(*) AS n FROM current_trips
      WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL GROUP BY 1, 2) a
ON d.station_id = a.station_id AND d.date = a.date""")

STATION_HOURLY_STARTS_SQL = statement("""
SELECT start_station_id, date_trunc('hour', started_at) AS hour_start, count(*) AS starts FROM current_trips
WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2""")

TOP_STATIONS_BY_MONTH_SQL = statement("""
SELECT year, month, rank, start_station_id, trips FROM (
  SELECT year, month, start_station_id, trips,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY trips DESC, start_station_id) AS INTEGER) AS rank
  FROM (SELECT CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month,
               start_station_id, count(*) AS trips
        FROM current_trips WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10""")

ROUND_TRIP_SHARE_SQL = statement("""
SELECT start_station_id, count(*) AS trips, count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       (count(*) FILTER (WHERE end_station_id = start_station_id)) / count(*) AS round_trip_share
FROM current_trips WHERE start_station_id IS NOT NULL GROUP BY 1""")

DURATION_PERCENTILES_BY_TYPE_SQL = statement("""
SELECT rideable_type, max(n) AS trips,
       max(duration) FILTER (WHERE rn = (n + 1) // 2) AS p50_minutes,
       max(duration) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90_minutes,
       min(duration) AS min_minutes, max(duration) AS max_minutes
FROM (SELECT rideable_type, duration,
             row_number() OVER (PARTITION BY rideable_type ORDER BY duration) AS rn,
             count(*) OVER (PARTITION BY rideable_type) AS n
      FROM current_durations WHERE duration IS NOT NULL) GROUP BY 1""")

RIDER_SESSIONS_SQL = statement("""
SELECT rider_id, min(started_at) AS session_start, max(ended_at) AS session_end, count(*) AS trips,
       CAST(sum(duration) AS BIGINT) AS riding_minutes
FROM (SELECT *, sum(CASE WHEN prev_end IS NULL OR started_at > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY rider_id ORDER BY started_at, trip_id ROWS UNBOUNDED PRECEDING) AS sno
      FROM (SELECT *, max(ended_at) OVER (PARTITION BY rider_id ORDER BY started_at, trip_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
            FROM current_durations WHERE rider_id IS NOT NULL AND started_at IS NOT NULL
              AND ended_at IS NOT NULL AND ended_at >= started_at))
GROUP BY rider_id, sno""")

RIDER_ACTIVITY_SPAN_SQL = statement("""
SELECT rider_id, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS trips,
       count(DISTINCT CAST(started_at AS DATE)) AS active_days
FROM current_trips WHERE rider_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1""")

MONTHLY_COHORT_RETENTION_SQL = statement("""
SELECT cohort_month, months_since, riders, max(riders) FILTER (WHERE months_since = 0)
       OVER (PARTITION BY cohort_month) AS cohort_size FROM (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
         count(*) AS riders
  FROM (SELECT DISTINCT rider_id, CAST(date_trunc('month', started_at) AS DATE) AS month FROM current_trips
        WHERE rider_id IS NOT NULL AND started_at IS NOT NULL) a
  JOIN (SELECT rider_id, CAST(date_trunc('month', min(started_at)) AS DATE) AS cohort_month FROM current_trips
        WHERE rider_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1) c ON a.rider_id = c.rider_id
  GROUP BY 1, 2)""")

RIDER_MONTHLY_ACTIVITY_SQL = statement("""
SELECT coalesce(r.rider_id, p.rider_id) AS rider_id, coalesce(r.year, p.year) AS year,
       coalesce(r.month, p.month) AS month, coalesce(r.trips, 0) AS trips, coalesce(r.minutes, 0) AS minutes,
       coalesce(p.payments, 0) AS payments, coalesce(p.amount_paid, 0.0) AS amount_paid
FROM (SELECT rider_id, CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month,
             count(*) AS trips, CAST(coalesce(sum(duration), 0) AS BIGINT) AS minutes
      FROM current_durations WHERE rider_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2, 3) r
FULL OUTER JOIN
     (SELECT rider_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
             count(*) AS payments, coalesce(sum(CAST(amount AS DOUBLE)), 0.0) AS amount_paid
      FROM silver_payments WHERE rider_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3) p
ON r.rider_id = p.rider_id AND r.year = p.year AND r.month = p.month""")

LATE_ARRIVALS_REPORT_SQL = statement("""
SELECT CAST(landed_at AS DATE) AS landed_date, count(*) AS rows_landed,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(ended_at)) / 3600000000.0 > 24) AS late_rows,
       max((epoch_us(landed_at) - epoch_us(ended_at)) / 3600000000.0) AS max_hours_late
FROM silver_trips_landed GROUP BY 1""")

PAYMENT_CONFLICTS_SQL = statement("""
SELECT payment_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM silver_payments q WHERE q.payment_id = p.payment_id))
         AS distinct_rows,
       min(CAST(amount AS DOUBLE)) AS min_amount, max(CAST(amount AS DOUBLE)) AS max_amount,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM silver_payments q WHERE q.payment_id = p.payment_id)) > 1
         AS conflicting
FROM silver_payments p WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) >= 2""")

STATION_NAME_CONFLICTS_SQL = statement("""
SELECT station_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM silver_stations q WHERE q.station_id = s.station_id))
         AS distinct_rows,
       count(DISTINCT name) AS distinct_names,
       count(DISTINCT coalesce(CAST(latitude AS VARCHAR), '?')) > 1
         OR count(DISTINCT coalesce(CAST(longitude AS VARCHAR), '?')) > 1 AS moved
FROM silver_stations s GROUP BY station_id HAVING count(*) >= 2""")

QUARANTINE_BAD_TRIPS_SQL = statement("""
SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, rider_id, landed_at,
       CASE WHEN started_at IS NULL THEN 'bad_start' WHEN ended_at IS NULL THEN 'bad_end'
            WHEN ended_at < started_at THEN 'negative_duration' WHEN rider_id IS NULL THEN 'bad_rider'
            WHEN rideable_type IS NULL OR rideable_type NOT IN ('classic_bike', 'electric_bike', 'docked_bike')
              THEN 'unknown_type'
            WHEN landed_at < max(landed_at) OVER (PARTITION BY trip_id) THEN 'duplicate'
            WHEN row_number() OVER (PARTITION BY trip_id, landed_at ORDER BY ended_at DESC, started_at DESC,
                   rideable_type DESC, start_station_id DESC, end_station_id DESC, rider_id DESC) > 1
              THEN 'duplicate' END AS reason
FROM silver_trips_landed""")

TRIP_SURROGATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY trip_id) AS trip_key, trip_id FROM (SELECT DISTINCT trip_id FROM trips)"""


def station_flow_rank(current: DataFrame) -> DataFrame:
    """Link-analysis rank of stations in the trip flow graph (damping 0.85)."""
    from velomart.operators.graph import flow_rank

    t = current.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    edges = t.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")) \
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return flow_rank(edges).select(F.col("node").alias("station_id"), "rank")


def station_components(current: DataFrame) -> DataFrame:
    """Connected networks of stations linked by trips in either direction."""
    from velomart.operators.graph import connected_components

    ends = current.select(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
    linked = ends.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    alone = ends.select(F.explode(F.array("src", "dst")).alias("s")).where(F.col("s").isNotNull()) \
        .select(F.col("s").alias("src"), F.col("s").alias("dst")).distinct()
    comp = connected_components(linked.unionByName(alone))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("station_id"), F.col("component").alias("component_id"), "component_size")


STATION_COMPONENTS_SQL = statement("""
SELECT node AS station_id, component AS component_id, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT node, min(reach) AS component FROM reach GROUP BY node)""", """
links AS (
  SELECT start_station_id AS a, end_station_id AS b FROM current_trips
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
  UNION SELECT end_station_id, start_station_id FROM current_trips
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
nodes AS (
  SELECT start_station_id AS node FROM current_trips WHERE start_station_id IS NOT NULL
  UNION SELECT end_station_id FROM current_trips WHERE end_station_id IS NOT NULL),
reach AS (
  WITH RECURSIVE r(node, reach) AS (
    SELECT node, node FROM nodes
    UNION SELECT r.node, l.b FROM r JOIN links l ON r.reach = l.a)
  SELECT * FROM r)""")


def trip_resend_summary(raw_trips: DataFrame) -> DataFrame:
    """Trip ids received more than once: how many records and distinct records, the
    first and last arrival, the hours between them, and which raw fields changed.

    One grouped aggregate over the raw records (map-side combined), no window.
    """
    fields = ["rideable_type", "started_at", "ended_at", "start_station_id", "end_station_id", "rider_id"]
    exact = raw_trips.groupBy("trip_id", *fields).agg(
        F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"))

    def changed(c: str):
        present = F.count(c)
        return (F.min(c) != F.max(c)) | ((present > 0) & (present < F.count(F.lit(1))))

    per_id = exact.groupBy("trip_id").agg(
        F.sum("_n").alias("records"), F.count(F.lit(1)).alias("distinct_records"),
        F.min("_first").alias("first_landed_at"), F.max("_last").alias("last_landed_at"),
        *(F.coalesce(changed(c), F.lit(False)).alias(f"{c}_changed") for c in ("ended_at", "started_at",
                                                                                  "start_station_id",
                                                                                  "end_station_id", "rider_id")))
    return per_id.where(F.col("records") >= 2).select(
        "trip_id", "records", "distinct_records", "first_landed_at", "last_landed_at",
        hours_between("first_landed_at", "last_landed_at").alias("hours_between_arrivals"),
        "ended_at_changed", "started_at_changed", "start_station_id_changed", "end_station_id_changed",
        "rider_id_changed")


TRIP_RESEND_SUMMARY_SQL = statement("""
SELECT trip_id, count(*) AS records,
       (SELECT count(*) FROM (SELECT DISTINCT rideable_type, started_at, ended_at, start_station_id, end_station_id,
                                     rider_id FROM trips q WHERE q.trip_id = t.trip_id)) AS distinct_records,
       min(landed_at AT TIME ZONE 'UTC') AS first_landed_at, max(landed_at AT TIME ZONE 'UTC') AS last_landed_at,
       (epoch_us(max(landed_at)) - epoch_us(min(landed_at))) / 3600000000.0 AS hours_between_arrivals,
       count(DISTINCT coalesce(ended_at, chr(0))) > 1 AS ended_at_changed,
       count(DISTINCT coalesce(started_at, chr(0))) > 1 AS started_at_changed,
       count(DISTINCT coalesce(start_station_id, chr(0))) > 1 AS start_station_id_changed,
       count(DISTINCT coalesce(end_station_id, chr(0))) > 1 AS end_station_id_changed,
       count(DISTINCT coalesce(rider_id, chr(0))) > 1 AS rider_id_changed
FROM trips t GROUP BY trip_id HAVING count(*) >= 2""")
