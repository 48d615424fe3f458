"""Reports over the gold star: ride length by time, place, age and membership; spending.

The column names are the warehouse's published ones, and several of them mislead:
``average_spent_*`` and ``quarterly_average`` hold totals, ``number_of_trips`` counts
riding days, and the member spend reports scale a rider's lifetime spend by how they
ride.  The docstrings say exactly what each value is.

Where a report joins a fact to a dimension that may repeat a key (stations and riders
are not de-duplicated), every fact row counts once per matching dimension row.  Rather
than materialise that fan-out, the dimension is first reduced to (key, attribute,
multiplicity) and the multiplicity enters the aggregates as a weight: same numbers, no
row explosion, and a hot key stays one row per fact row.  The member reports likewise
pre-aggregate each rider's lifetime spend instead of joining every trip to every
payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions import age_years, bucket_ranges, hour_of_day, weekday_name
from velomart.operators.joins import left_join_spread_nulls
from velomart.plans.gold import Star
from velomart.plans.star_sql import statement

# ----------------------------------------------------------------------------- helpers


def _start_dates(star: Star, trips: DataFrame | None = None) -> DataFrame:
    """fact_trips (or ``trips`` made from it) with the calendar date behind ``started_at_date_id`` as ``start_date``."""
    dates = F.broadcast(star.dim_dates.select(F.col("date_id").alias("_sdid"), F.col("date").alias("start_date")))
    f = star.fact_trips if trips is None else trips
    return f.join(dates, f["started_at_date_id"] == dates["_sdid"], "left").drop("_sdid")


def _start_hours(df: DataFrame, star: Star) -> DataFrame:
    """Adds ``hour_of_day``: the hour of the HH:mm text behind ``started_at_time_id``."""
    times = F.broadcast(star.dim_times.select(
        F.col("time_id").alias("_stid"),
        hour_of_day("time").alias("hour_of_day"),
    ))
    return df.join(times, df["started_at_time_id"] == times["_stid"], "left").drop("_stid")


def _weighted_mean(value: str, weight: str) -> Column:
    """Mean of ``value`` over rows repeated ``weight`` times; NULL values ignored."""
    v = F.col(value).cast("long")
    w = F.col(weight)
    num = F.sum(v * w)
    den = F.sum(F.when(v.isNotNull(), w))
    return (num.cast("double") / den).alias("average_trip_duration")


def _multiplicity(dim: DataFrame, key: str, attrs: dict[str, str]) -> DataFrame:
    """``dim`` reduced to (key, attributes, number of rows with them)."""
    return dim.groupBy(F.col(key).alias(f"_{key}"), *(F.col(a).alias(o) for a, o in attrs.items())) \
        .agg(F.count(F.lit(1)).alias(f"_w_{key}"))


def _rows_per_key(dim: DataFrame, key: str, alias: str) -> DataFrame:
    return dim.groupBy(F.col(key).alias(alias)).agg(F.count(F.lit(1)).alias(f"{alias}_n"))


# ------------------------------------------------------------------- ride length reports


def duration_by_weekday(star: Star) -> DataFrame:
    """Mean trip minutes per weekday name of the start date (NULL when the date is unknown)."""
    f = _start_dates(star)
    return f.groupBy(weekday_name("start_date").alias("day_of_week")) \
        .agg(F.avg("trip_duration").alias("average_trip_duration"))


def duration_by_hour(star: Star) -> DataFrame:
    """Mean trip minutes per start hour 0-23 (NULL when the start time is unknown), sorted."""
    f = _start_hours(star.fact_trips, star)
    return f.groupBy("hour_of_day").agg(F.avg("trip_duration").alias("average_trip_duration")) \
        .orderBy(F.col("hour_of_day").asc_nulls_first())


def _station_roles(star: Star, named: str) -> DataFrame:
    """Fact rows with the name matched through ``named`` ('start' or 'end') and a weight.

    A fact row pairs with every station row of its start id and every one of its end
    id; the weight of a (row, name) is the number of such pairings.
    """
    other = "end" if named == "start" else "start"
    stations = star.dim_stations.select("station_id", "name")
    names = _multiplicity(stations, "station_id", {"name": f"{named}_station_name"})
    counts = _rows_per_key(stations, "station_id", "_other")
    f = star.fact_trips.select(f"{named}_station_id", f"{other}_station_id", "trip_duration")
    f = f.join(names, f[f"{named}_station_id"] == names["_station_id"], "left")
    f = f.join(counts, f[f"{other}_station_id"] == counts["_other"], "left")
    weight = F.coalesce(F.col("_w_station_id"), F.lit(1)) * F.coalesce(F.col("_other_n"), F.lit(1))
    return f.select(f"{named}_station_name", "trip_duration", weight.alias("_w"))


def duration_by_start_station(star: Star) -> DataFrame:
    """Mean trip minutes per start station name; namesakes pool; sorted by name, NULL first."""
    f = _station_roles(star, "start")
    return f.groupBy("start_station_name").agg(_weighted_mean("trip_duration", "_w")) \
        .orderBy(F.col("start_station_name").asc_nulls_first())


def duration_by_end_station(star: Star) -> DataFrame:
    """Mean trip minutes per end station name; namesakes pool; sorted by name, NULL first."""
    f = _station_roles(star, "end")
    return f.groupBy("end_station_name").agg(_weighted_mean("trip_duration", "_w")) \
        .orderBy(F.col("end_station_name").asc_nulls_first())


def duration_by_rider_age(star: Star) -> DataFrame:
    """Mean trip minutes per rider age (whole 365-day periods); sorted, NULL first."""
    return star.fact_trips.groupBy("rider_age").agg(F.avg("trip_duration").alias("average_trip_duration")) \
        .orderBy(F.col("rider_age").asc_nulls_first())


def _membership(df: DataFrame, star: Star) -> DataFrame:
    """Rows paired with every rider record of their id: adds ``is_member`` and weight ``_w``."""
    flags = _multiplicity(star.dim_riders, "rider_id", {"is_member": "is_member"})
    out = left_join_spread_nulls(df, flags, "rider_id", "_rider_id")
    return out.withColumn("_w", F.coalesce(F.col("_w_rider_id"), F.lit(1))).drop("_w_rider_id")


def duration_by_membership(star: Star) -> DataFrame:
    """Mean trip minutes for members, casual riders and unknown (NULL) membership.

    Trips are summed per rider before they meet the rider records, so a frequent or NULL
    rider id is one row in the join.
    """
    by_rider = star.fact_trips.groupBy("rider_id").agg(
        F.sum("trip_duration").alias("_minutes"), F.count("trip_duration").alias("_trips"))
    f = _membership(by_rider, star)
    mean = F.try_divide(F.sum(F.col("_minutes") * F.col("_w")), F.sum(F.col("_trips") * F.col("_w")))
    return f.groupBy("is_member").agg(mean.cast("double").alias("average_trip_duration"))


# ------------------------------------------------------------------------- spend reports


def _payment_periods(star: Star) -> DataFrame:
    dates = F.broadcast(star.dim_dates.select(
        F.col("date_id").alias("_did"), F.year("date").alias("year"), F.month("date").alias("month")))
    p = star.fact_payments
    return p.join(dates, p["date_id"] == dates["_did"], "left").drop("_did")


def spend_by_year_month(star: Star) -> DataFrame:
    """Sum of payment amounts (double) per year and month of the payment date."""
    return _payment_periods(star).groupBy("year", "month") \
        .agg(F.sum(F.col("amount").cast("double")).alias("total_spent_per_month_per_year"))


def spend_by_month(star: Star) -> DataFrame:
    """Per calendar month pooled over all years; ``average_spent_per_month`` is the TOTAL."""
    return spend_by_year_month(star).groupBy("month") \
        .agg(F.sum("total_spent_per_month_per_year").alias("average_spent_per_month")) \
        .orderBy(F.col("month").asc_nulls_first())


# Calendar quarters by month; any other value, NULL included, falls in quarter 4.
QUARTERS = [(1, 3, 1), (4, 6, 2), (7, 9, 3)]


def quarter_of_month(month: Column) -> Column:
    """1 for months 1-3, 2 for 4-6, 3 for 7-9 and 4 for anything else, NULL included."""
    return bucket_ranges(month, QUARTERS, 4)


def members_only(riders: DataFrame) -> DataFrame:
    """Rider records whose membership flag is true (false and NULL are dropped)."""
    return riders.where(F.col("is_member"))


def spend_by_quarter(star: Star) -> DataFrame:
    """Per quarter pooled over all years; ``quarterly_average`` is the TOTAL; unknown -> 4."""
    months = spend_by_month(star)
    return months.groupBy(quarter_of_month(F.col("month")).alias("quarter")) \
        .agg(F.sum("average_spent_per_month").alias("quarterly_average")).orderBy("quarter")


def spend_by_year(star: Star) -> DataFrame:
    """Per year of the payment date; ``average_spent_per_year`` is the TOTAL."""
    return _payment_periods(star).groupBy("year") \
        .agg(F.sum(F.col("amount").cast("double")).alias("average_spent_per_year")) \
        .orderBy(F.col("year").asc_nulls_first())


def spend_by_signup_age(star: Star) -> DataFrame:
    """Total paid per payer's age (365-day periods) when the account opened; all riders.

    Payments are summed per rider before they meet the rider records.
    """
    ages = _multiplicity(
        star.dim_riders.select("rider_id", age_years("birthday", "account_start_date").alias("age")),
        "rider_id", {"age": "age_at_account_start"},
    )
    p = left_join_spread_nulls(lifetime_spend(star), ages, "_pid", "_rider_id")
    w = F.coalesce(F.col("_w_rider_id"), F.lit(1))
    return p.groupBy("age_at_account_start") \
        .agg(F.sum(F.col("_spend") * w).alias("amount_spent_age")) \
        .orderBy(F.col("age_at_account_start").asc_nulls_first())


# ------------------------------------------------------------------ member spend reports


def _members_with_spend(rides: DataFrame, star: Star) -> DataFrame:
    """Rows of ``rides``, already few for each rider, of those who are members, with ``_spend`` and ``_r``, the number of their member records."""
    members = members_only(star.dim_riders).groupBy(F.col("rider_id").alias("_mid")).agg(F.count(F.lit(1)).alias("_r"))
    priced = members.join(lifetime_spend(star), F.col("_mid") == F.col("_pid"), "left")
    return rides.join(priced, rides["rider_id"] == priced["_mid"]).drop("_mid", "_pid")


def lifetime_spend(star: Star) -> DataFrame:
    """Each rider's total payments over all time (NULL if none or all amounts NULL)."""
    return star.fact_payments.groupBy(F.col("rider_id").alias("_pid")) \
        .agg(F.sum(F.col("amount").cast("double")).alias("_spend"))


def _periods(year: bool) -> list[Column]:
    cols = [F.month("start_date").alias("month")]
    return ([F.year("start_date").alias("year")] + cols) if year else cols


def _member_rides(star: Star, year: bool) -> DataFrame:
    keys = ["rider_id", "year", "month"] if year else ["rider_id", "month"]
    days = star.fact_trips.where("rider_id is not null").groupBy("rider_id", "started_at_date_id").agg(F.count(F.lit(1)).alias("_n"))
    per_period = _start_dates(star, days).groupBy("rider_id", *_periods(year)) \
        .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("number_of_trips"))
    out = _members_with_spend(per_period, star)
    return out.select(*keys, (F.col("_spend") * F.col("_n") * F.col("_r") / F.col("number_of_trips")).alias("amount_spent"),
                      "number_of_trips")


def member_rides_by_year_month(star: Star) -> DataFrame:
    """Per member and year-month ridden: ``number_of_trips`` = riding days d, and
    ``amount_spent`` = lifetime spend P x member trips n / d (P ignores payment dates)."""
    return _member_rides(star, year=True)


def member_rides_by_month(star: Star) -> DataFrame:
    """As ``member_rides_by_year_month`` with the same month of different years pooled."""
    return _member_rides(star, year=False)


def _member_minutes(star: Star, year: bool) -> DataFrame:
    keys = ["rider_id", "year", "month"] if year else ["rider_id", "month"]
    trips = star.fact_trips.where("rider_id is not null").select("rider_id", "started_at_date_id", "trip_duration")
    per_len = _start_dates(star, trips).groupBy("rider_id", *_periods(year), "trip_duration").agg(F.count(F.lit(1)).alias("_k"))
    priced = _members_with_spend(per_len, star).withColumn("amount_spent", F.col("_spend") * F.col("_k") * F.col("_r"))
    return priced.groupBy(*keys, "amount_spent") \
        .agg(F.sum(F.col("trip_duration").cast("long")).alias("total_trip_duration"))


def member_minutes_by_year_month(star: Star) -> DataFrame:
    """Per member, year-month and amount: a trip length occurring k times is priced P x k;
    ``total_trip_duration`` sums the distinct lengths sharing an amount."""
    return _member_minutes(star, year=True)


def member_minutes_by_month(star: Star) -> DataFrame:
    """As ``member_minutes_by_year_month`` with the same month of different years pooled."""
    return _member_minutes(star, year=False)


# ---------------------------------------------------------------------- further reports


def weekday_hour_profile(star: Star) -> DataFrame:
    """Trip count and mean minutes per (start weekday, start hour)."""
    f = _start_hours(_start_dates(star), star)
    return f.groupBy(weekday_name("start_date").alias("day_of_week"), "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("average_trip_duration"))


def spend_rollup(star: Star) -> DataFrame:
    """Payment counts and totals per (year, month), per year and overall, in one pass."""
    p = _payment_periods(star)
    agg = p.rollup("year", "month").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("amount").cast("double")).alias("total_spent"),
    )
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "year").otherwise("all")
    return agg.select(level.alias("level"), "year", "month", "payments", "total_spent")


def member_vs_casual_monthly(star: Star) -> DataFrame:
    """Trips, minutes and distinct riders per start year-month and membership.

    Trips are summed per rider and month before they meet the rider records.
    """
    month = ["rider_id", F.year("start_date").alias("year"), F.month("start_date").alias("month")]
    by_rider = _start_dates(star).groupBy(*month).agg(F.count(F.lit(1)).alias("_trips"), F.sum("trip_duration").alias("_minutes"))
    return _membership(by_rider, star).groupBy("year", "month", "is_member").agg(
        F.sum(F.col("_trips") * F.col("_w")).alias("trips"),
        F.sum(F.col("_minutes") * F.col("_w")).alias("minutes"),
        F.count_distinct("rider_id").alias("riders"),
    )


# Foreign keys of the star: (fact, column, dimension, dimension column).
BUSINESS_REPORTS = (
    duration_by_weekday, duration_by_hour, duration_by_start_station, duration_by_end_station, duration_by_rider_age,
    duration_by_membership, spend_by_month, spend_by_quarter, spend_by_year, spend_by_signup_age,
    member_rides_by_year_month, member_rides_by_month, member_minutes_by_year_month, member_minutes_by_month,
)


def report_totals(star: Star) -> DataFrame:
    """The fourteen business reports in short: each one's rows and the total of its last column."""
    totals = None
    for report in BUSINESS_REPORTS:
        table = report(star)
        one = table.agg(F.count("*").alias("rows"), F.sum(F.col(table.columns[-1]).cast("double")).alias("last_column_total")) \
            .select(F.lit(report.__name__).alias("report_name"), "rows", "last_column_total")
        totals = one if totals is None else totals.unionByName(one)
    return totals


FOREIGN_KEYS = [
    ("fact_trips", "rider_id", "dim_riders", "rider_id"),
    ("fact_trips", "bike_id", "dim_bikes", "bike_id"),
    ("fact_trips", "start_station_id", "dim_stations", "station_id"),
    ("fact_trips", "end_station_id", "dim_stations", "station_id"),
    ("fact_trips", "started_at_date_id", "dim_dates", "date_id"),
    ("fact_trips", "ended_at_date_id", "dim_dates", "date_id"),
    ("fact_trips", "started_at_time_id", "dim_times", "time_id"),
    ("fact_trips", "ended_at_time_id", "dim_times", "time_id"),
    ("fact_payments", "rider_id", "dim_riders", "rider_id"),
    ("fact_payments", "date_id", "dim_dates", "date_id"),
]


def star_integrity_report(star: Star) -> DataFrame:
    """Per foreign key: fact rows, NULL keys, keys matching no dimension row, keys matching several.

    Each fact is scanned once: every dimension is reduced to (key, rows) and left-joined
    in, and one aggregate counts all keys' cases; the result is unpivoted to rows.
    """
    tables = star.tables()
    parts = []
    for fact_name in ("fact_trips", "fact_payments"):
        fks = [fk for fk in FOREIGN_KEYS if fk[0] == fact_name]
        f = tables[fact_name].select(*sorted({c for _, c, _, _ in fks}))
        aggs = [F.count(F.lit(1)).alias("fact_rows")]
        for i, (_, col, dim_name, dim_col) in enumerate(fks):
            counts = _rows_per_key(tables[dim_name], dim_col, f"_d{i}")
            if dim_name == "dim_riders":
                f = left_join_spread_nulls(f, counts, col, f"_d{i}")
            else:
                f = f.join(counts, f[col] == counts[f"_d{i}"], "left")
            n = F.col(f"_d{i}_n")
            aggs += [
                F.count_if(F.col(col).isNull()).alias(f"null_{i}"),
                F.count_if(F.col(col).isNotNull() & n.isNull()).alias(f"orphan_{i}"),
                F.count_if(n >= 2).alias(f"multi_{i}"),
            ]
        totals = f.agg(*aggs)
        rows = [
            F.struct(F.lit(fact_name).alias("fact_name"), F.lit(col).alias("key_column"),
                     F.col("fact_rows"), F.col(f"null_{i}").alias("null_keys"),
                     F.col(f"orphan_{i}").alias("orphan_keys"), F.col(f"multi_{i}").alias("multi_match_keys"))
            for i, (_, col, _, _) in enumerate(fks)
        ]
        parts.append(totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------------------ reference SQL

_PAIRINGS = """
st_pairs AS (
  SELECT f.trip_duration, s.name AS start_station_name, e.name AS end_station_name
  FROM fact_trips f
  LEFT JOIN dim_stations s ON f.start_station_id = s.station_id
  LEFT JOIN dim_stations e ON f.end_station_id = e.station_id)"""

_MEMBER_JOIN = """
mt AS (
  SELECT f.rider_id, f.started_at_date_id, f.trip_duration, d.date AS sdate
  FROM fact_trips f JOIN dim_riders r ON f.rider_id = r.rider_id AND r.is_member
  LEFT JOIN dim_dates d ON f.started_at_date_id = d.date_id),
joined AS (
  SELECT mt.*, p.amount FROM mt LEFT JOIN fact_payments p ON mt.rider_id = p.rider_id)"""

_PAY_PERIODS = """
pp AS (
  SELECT p.*, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month
  FROM fact_payments p LEFT JOIN dim_dates d ON p.date_id = d.date_id)"""

DURATION_BY_WEEKDAY_SQL = statement("""
SELECT strftime(d.date, '%a') AS day_of_week, avg(f.trip_duration) AS average_trip_duration
FROM fact_trips f LEFT JOIN dim_dates d ON f.started_at_date_id = d.date_id GROUP BY 1""")

DURATION_BY_HOUR_SQL = statement("""
SELECT CAST(substr(t.time, 1, 2) AS INTEGER) AS hour_of_day, avg(f.trip_duration) AS average_trip_duration
FROM fact_trips f LEFT JOIN dim_times t ON f.started_at_time_id = t.time_id GROUP BY 1
ORDER BY 1 NULLS FIRST""")

DURATION_BY_START_STATION_SQL = statement("""
SELECT start_station_name, avg(trip_duration) AS average_trip_duration FROM st_pairs GROUP BY 1
ORDER BY 1 NULLS FIRST""", _PAIRINGS)

DURATION_BY_END_STATION_SQL = statement("""
SELECT end_station_name, avg(trip_duration) AS average_trip_duration FROM st_pairs GROUP BY 1
ORDER BY 1 NULLS FIRST""", _PAIRINGS)

DURATION_BY_RIDER_AGE_SQL = statement("""
SELECT rider_age, avg(trip_duration) AS average_trip_duration FROM fact_trips GROUP BY 1 ORDER BY 1 NULLS FIRST""")

DURATION_BY_MEMBERSHIP_SQL = statement("""
SELECT r.is_member, avg(f.trip_duration) AS average_trip_duration
FROM fact_trips f LEFT JOIN dim_riders r ON f.rider_id = r.rider_id GROUP BY 1""")

SPEND_BY_YEAR_MONTH_SQL = statement("""
SELECT year, month, sum(CAST(amount AS DOUBLE)) AS total_spent_per_month_per_year FROM pp GROUP BY 1, 2""",
                                    _PAY_PERIODS)

SPEND_BY_MONTH_SQL = statement("""
SELECT month, sum(CAST(amount AS DOUBLE)) AS average_spent_per_month FROM pp GROUP BY 1 ORDER BY 1 NULLS FIRST""",
                               _PAY_PERIODS)

SPEND_BY_QUARTER_SQL = statement("""
SELECT CASE WHEN month BETWEEN 1 AND 3 THEN 1 WHEN month BETWEEN 4 AND 6 THEN 2
            WHEN month BETWEEN 7 AND 9 THEN 3 ELSE 4 END AS quarter,
       sum(CAST(amount AS DOUBLE)) AS quarterly_average
FROM pp GROUP BY 1 ORDER BY 1""", _PAY_PERIODS)

SPEND_BY_YEAR_SQL = statement("""
SELECT year, sum(CAST(amount AS DOUBLE)) AS average_spent_per_year FROM pp GROUP BY 1 ORDER BY 1 NULLS FIRST""",
                              _PAY_PERIODS)

SPEND_BY_SIGNUP_AGE_SQL = statement("""
SELECT CAST(trunc(date_diff('day', r.birthday, r.account_start_date) / 365.0) AS INTEGER) AS age_at_account_start,
       sum(CAST(p.amount AS DOUBLE)) AS amount_spent_age
FROM fact_payments p LEFT JOIN dim_riders r ON p.rider_id = r.rider_id GROUP BY 1 ORDER BY 1 NULLS FIRST""")

MEMBER_RIDES_BY_YEAR_MONTH_SQL = statement("""
SELECT rider_id, year, month, avg(s) AS amount_spent, count(*) AS number_of_trips FROM (
  SELECT rider_id, CAST(year(sdate) AS INTEGER) AS year, CAST(month(sdate) AS INTEGER) AS month,
         started_at_date_id, sum(CAST(amount AS DOUBLE)) AS s
  FROM joined GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3""", _MEMBER_JOIN)

MEMBER_RIDES_BY_MONTH_SQL = statement("""
SELECT rider_id, month, avg(s) AS amount_spent, count(*) AS number_of_trips FROM (
  SELECT rider_id, CAST(month(sdate) AS INTEGER) AS month, started_at_date_id, sum(CAST(amount AS DOUBLE)) AS s
  FROM joined GROUP BY 1, 2, 3) GROUP BY 1, 2""", _MEMBER_JOIN)

MEMBER_MINUTES_BY_YEAR_MONTH_SQL = statement("""
SELECT rider_id, year, month, amount_spent, CAST(sum(trip_duration) AS BIGINT) AS total_trip_duration FROM (
  SELECT rider_id, CAST(year(sdate) AS INTEGER) AS year, CAST(month(sdate) AS INTEGER) AS month,
         trip_duration, sum(CAST(amount AS DOUBLE)) AS amount_spent
  FROM joined GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3, 4""", _MEMBER_JOIN)

MEMBER_MINUTES_BY_MONTH_SQL = statement("""
SELECT rider_id, month, amount_spent, CAST(sum(trip_duration) AS BIGINT) AS total_trip_duration FROM (
  SELECT rider_id, CAST(month(sdate) AS INTEGER) AS month, trip_duration, sum(CAST(amount AS DOUBLE)) AS amount_spent
  FROM joined GROUP BY 1, 2, 3) GROUP BY 1, 2, 3""", _MEMBER_JOIN)

WEEKDAY_HOUR_PROFILE_SQL = statement("""
SELECT strftime(d.date, '%a') AS day_of_week, CAST(substr(t.time, 1, 2) AS INTEGER) AS hour_of_day,
       count(*) AS trips, avg(f.trip_duration) AS average_trip_duration
FROM fact_trips f LEFT JOIN dim_dates d ON f.started_at_date_id = d.date_id
LEFT JOIN dim_times t ON f.started_at_time_id = t.time_id GROUP BY 1, 2""")

SPEND_ROLLUP_SQL = statement("""
SELECT 'month' AS level, year, month, count(*) AS payments, sum(CAST(amount AS DOUBLE)) AS total_spent
FROM pp GROUP BY year, month
UNION ALL
SELECT 'year', year, CAST(NULL AS INTEGER), count(*), sum(CAST(amount AS DOUBLE)) FROM pp GROUP BY year
UNION ALL
SELECT 'all', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), count(*), sum(CAST(amount AS DOUBLE)) FROM pp""",
                             _PAY_PERIODS)

MEMBER_VS_CASUAL_MONTHLY_SQL = statement("""
SELECT CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month, r.is_member,
       count(*) AS trips, CAST(sum(f.trip_duration) AS BIGINT) AS minutes, count(DISTINCT f.rider_id) AS riders
FROM fact_trips f LEFT JOIN dim_riders r ON f.rider_id = r.rider_id
LEFT JOIN dim_dates d ON f.started_at_date_id = d.date_id GROUP BY 1, 2, 3""")


def _integrity_sql(fact: str, col: str, dim: str, dim_col: str) -> str:
    return f"""
SELECT '{fact}' AS fact_name, '{col}' AS key_column, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.{col} IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.{col} IS NOT NULL AND (SELECT count(*) FROM {dim} d WHERE d.{dim_col} = f.{col}) = 0)
         AS orphan_keys,
       count(*) FILTER (WHERE (SELECT count(*) FROM {dim} d WHERE d.{dim_col} = f.{col}) >= 2) AS multi_match_keys
FROM {fact} f"""


STAR_INTEGRITY_REPORT_SQL = statement("\nUNION ALL".join(_integrity_sql(*fk) for fk in FOREIGN_KEYS))
