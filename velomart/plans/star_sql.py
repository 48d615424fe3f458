"""Reference SQL (DuckDB dialect) for the warehouse's tables, used to test the Spark jobs.

Each statement reads the four raw exports as relations named ``trips``, ``stations``,
``riders`` and ``payments`` and states, join-then-aggregate and without any of the
Spark plans' rewrites, what a job returns.  ``WAREHOUSE_CTES`` defines silver, current
trips and the gold star as common table expressions; statements append their own.
"""

from __future__ import annotations

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _int(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END"


def _float(c: str) -> str:
    t = _TRIM.format(c=c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({t} AS FLOAT) END")


def _plain_float(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast({t} AS FLOAT) END"


def _date(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({t} AS DATE) END"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%d/%m/%Y %H:%M') END")


def parse_sql(kind: str, c: str) -> str:
    """The DuckDB expression that converts raw text column ``c`` as silver does."""
    kinds = {"int": _int, "float": _float, "plain_float": _plain_float, "date": _date, "timestamp": _ts,
             "flag": _flag}
    return kinds[kind](c)


def _flag(c: str) -> str:
    t = f"lower({_TRIM.format(c=c)})"
    return (f"CASE WHEN {t} IN ('true', 't', 'yes', 'y', '1') THEN true "
            f"WHEN {t} IN ('false', 'f', 'no', 'n', '0') THEN false END")


def _typed_trips(src: str, landed: bool) -> str:
    extra = ", landed_at AT TIME ZONE 'UTC' AS landed_at" if landed else ""
    return (f"SELECT trip_id, rideable_type, {_ts('started_at')} AS started_at, {_ts('ended_at')} AS ended_at, "
            f"start_station_id, end_station_id, {_int('rider_id')} AS rider_id{extra} FROM {src}")


def typed_trips_sql(src: str) -> str:
    """The statement that types the raw trip records of ``src``, ``landed_at`` kept in UTC."""
    return _typed_trips(src, True)


DURATION = "CAST(trunc((epoch({e}) - epoch({s})) / 60.0) AS INTEGER)"

SILVER_CTES = f"""
silver_trips AS ({_typed_trips('trips', False)}),
silver_trips_landed AS ({_typed_trips('trips', True)}),
silver_stations AS (
  SELECT station_id, name, {_float('latitude')} AS latitude, {_float('longitude')} AS longitude FROM stations),
silver_riders AS (
  SELECT {_int('rider_id')} AS rider_id, first, last, address, {_date('birthday')} AS birthday,
         {_date('account_start')} AS account_start, {_date('account_end')} AS account_end,
         {_flag('is_member')} AS is_member FROM riders),
silver_payments AS (
  SELECT {_int('payment_id')} AS payment_id, {_date('date')} AS date, {_plain_float('amount')} AS amount,
         {_int('rider_id')} AS rider_id FROM payments),
current_raw AS (
  SELECT * FROM trips QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY landed_at DESC, ended_at DESC NULLS LAST, started_at DESC NULLS LAST,
      rideable_type DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST,
      rider_id DESC NULLS LAST) = 1),
current_trips AS ({_typed_trips('current_raw', True)}),
current_durations AS (
  SELECT *, {DURATION.format(s='started_at', e='ended_at')} AS duration FROM current_trips)
"""

GOLD_CTES = f"""
dim_bikes AS (
  SELECT CAST(row_number() OVER (ORDER BY rideable_type NULLS FIRST) AS INTEGER) AS bike_id, rideable_type
  FROM (SELECT DISTINCT rideable_type FROM silver_trips)),
dim_dates AS (
  SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST) AS INTEGER) AS date_id, date FROM (
    SELECT CAST(started_at AS DATE) AS date FROM silver_trips
    UNION SELECT CAST(ended_at AS DATE) FROM silver_trips
    UNION SELECT date FROM silver_payments)),
dim_times AS (
  SELECT CAST(row_number() OVER (ORDER BY time NULLS FIRST) AS INTEGER) AS time_id, time FROM (
    SELECT strftime(started_at, '%H:%M') AS time FROM silver_trips
    UNION SELECT strftime(ended_at, '%H:%M') FROM silver_trips)),
dim_stations AS (SELECT * FROM silver_stations),
dim_riders AS (
  SELECT rider_id, first, last, address, birthday, account_start AS account_start_date,
         account_end AS account_end_date, is_member FROM silver_riders),
fact_payments AS (
  SELECT p.payment_id, p.rider_id, d.date_id, p.amount
  FROM silver_payments p LEFT JOIN dim_dates d ON p.date = d.date),
fact_trips AS (
  SELECT t.trip_id, t.rider_id, b.bike_id, t.start_station_id, t.end_station_id,
         ds.date_id AS started_at_date_id, de.date_id AS ended_at_date_id,
         ts.time_id AS started_at_time_id, te.time_id AS ended_at_time_id,
         CAST(trunc(date_diff('day', r.birthday, CAST(t.started_at AS DATE)) / 365.0) AS INTEGER) AS rider_age,
         {DURATION.format(s='t.started_at', e='t.ended_at')} AS trip_duration
  FROM silver_trips t
  LEFT JOIN (SELECT rider_id, birthday FROM silver_riders) r ON t.rider_id = r.rider_id
  LEFT JOIN dim_bikes b ON t.rideable_type = b.rideable_type
  LEFT JOIN dim_dates ds ON CAST(t.started_at AS DATE) = ds.date
  LEFT JOIN dim_dates de ON CAST(t.ended_at AS DATE) = de.date
  LEFT JOIN dim_times ts ON strftime(t.started_at, '%H:%M') = ts.time
  LEFT JOIN dim_times te ON strftime(t.ended_at, '%H:%M') = te.time)
"""

WAREHOUSE_CTES = "WITH " + SILVER_CTES + "," + GOLD_CTES


def statement(body: str, ctes: str = "") -> str:
    """A full statement: the warehouse CTEs, any extra ``name AS (...)`` CTEs, then ``body``."""
    extra = f",\n{ctes}" if ctes else ""
    return f"{WAREHOUSE_CTES}{extra}\n{body}"


SILVER_TRIPS_SQL = statement("SELECT * FROM silver_trips")
SILVER_STATIONS_SQL = statement("SELECT * FROM silver_stations")
SILVER_RIDERS_SQL = statement("SELECT * FROM silver_riders")
SILVER_PAYMENTS_SQL = statement("SELECT * FROM silver_payments")
CURRENT_TRIPS_SQL = statement("SELECT * FROM current_trips")
DIM_BIKES_SQL = statement("SELECT * FROM dim_bikes")
DIM_DATES_SQL = statement("SELECT * FROM dim_dates")
DIM_TIMES_SQL = statement("SELECT * FROM dim_times")
DIM_STATIONS_SQL = statement("SELECT * FROM dim_stations")
DIM_RIDERS_SQL = statement("SELECT * FROM dim_riders")
FACT_PAYMENTS_SQL = statement("SELECT * FROM fact_payments")
FACT_TRIPS_SQL = statement("SELECT * FROM fact_trips")
SILVER_TRIPS_LANDED_SQL = statement("SELECT * FROM silver_trips_landed")
BUILD_GOLD_SQL = statement("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("dim_bikes", "dim_dates", "dim_times", "dim_stations", "dim_riders", "fact_payments", "fact_trips")))
