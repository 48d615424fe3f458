"""The warehouse's quality checks and raw-table profiling.

``quality_report`` runs the thirty checks the warehouse was delivered with on the gold
tables and reports.  Their expected figures describe the original production load (a
few hundred stations, four months of trips); on other loads the row-count checks are
expected to fail, and the report says so row by row rather than stopping.
``validate_raw_tables`` profiles every raw column against its silver conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import (
    parse_day_first_timestamp,
    parse_flag,
    parse_float32,
    parse_int32,
    parse_iso_date,
)
from velomart.operators.checks import (
    check_column_count,
    check_distinct_rows,
    check_domain,
    check_max_rows,
    check_row_count,
    check_schema,
    check_value_at,
    union_checks,
)
from velomart.plans import reports
from velomart.plans.gold import Star
from velomart.plans.star_sql import parse_sql
from velomart.schemas import GOLD

# Row counts of the original production load that the delivered checks assert.
EXPECTED_ROWS = {
    "dim_bikes": 3, "dim_dates": 133, "dim_times": 243, "dim_stations": 838,
    "duration_by_weekday": 7, "duration_by_membership": 2, "spend_by_month": 12, "spend_by_quarter": 4,
}
EXPECTED_MAX_ROWS = {"duration_by_hour": 24}
EXPECTED_DISTINCT_ROWS = {
    "duration_by_start_station": 74, "duration_by_end_station": 67, "duration_by_rider_age": 44,
    "spend_by_year": 10, "spend_by_signup_age": 69,
    "member_rides_by_year_month": 116, "member_rides_by_month": 116,
    "member_minutes_by_year_month": 116, "member_minutes_by_month": 116,
}
EXPECTED_COLUMNS = {"dim_stations": 4, "duration_by_membership": 2}


def quality_report(star: Star) -> DataFrame:
    """Thirty checks, one row each: subject, kind, observed, expected, passed."""
    tables = star.tables()

    def subject(name: str) -> DataFrame:
        return tables[name] if name in tables else getattr(reports, name)(star)

    checks = [check_row_count(subject(n), n, v) for n, v in EXPECTED_ROWS.items()]
    checks += [check_max_rows(subject(n), n, v) for n, v in EXPECTED_MAX_ROWS.items()]
    checks += [check_distinct_rows(subject(n), n, v) for n, v in EXPECTED_DISTINCT_ROWS.items()]
    checks += [check_column_count(subject(n), n, v) for n, v in EXPECTED_COLUMNS.items()]
    checks.append(check_domain(subject("duration_by_membership"), "duration_by_membership", "is_member",
                               [True, False]))
    checks += [check_schema(tables[n], n, GOLD[n]) for n in GOLD]
    checks.append(check_value_at(star.dim_bikes, "dim_bikes", "second_row_id", "bike_id", 2, "bike_id", 2))
    checks.append(check_value_at(star.dim_bikes, "dim_bikes", "second_row_type", "bike_id", 2,
                                 "rideable_type", "docked_bike"))
    return union_checks(checks)


def parse_plain_decimal(c):
    """Payment amounts: a decimal number without exponent, as in silver payments."""
    return parse_float32(c, exponent=False)


# How each raw column is converted in silver; None keeps the text.
RAW_CONVERSIONS = {
    "trips": {
        "trip_id": None, "rideable_type": None, "started_at": parse_day_first_timestamp,
        "ended_at": parse_day_first_timestamp, "start_station_id": None, "end_station_id": None,
        "rider_id": parse_int32,
    },
    "stations": {"station_id": None, "name": None, "latitude": parse_float32, "longitude": parse_float32},
    "riders": {
        "rider_id": parse_int32, "first": None, "last": None, "address": None, "birthday": parse_iso_date,
        "account_start": parse_iso_date, "account_end": parse_iso_date, "is_member": parse_flag,
    },
    "payments": {"payment_id": parse_int32, "date": parse_iso_date, "amount": parse_plain_decimal,
                 "rider_id": parse_int32},
}


def profile_raw_table(raw: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, nulls, values silver cannot convert, exact distinct values.

    One scan and one aggregate per table; the distinct counts share the aggregate.
    """
    conv = RAW_CONVERSIONS[table]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (c, parse) in enumerate(conv.items()):
        bad = F.count_if(F.col(c).isNotNull() & parse(c).isNull()) if parse else F.lit(0).cast("long")
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), bad.alias(f"u{i}"),
                 F.count_distinct(c).alias(f"d{i}")]
    totals = raw.agg(*aggs)
    rows = [
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows"),
                 F.col(f"n{i}").alias("nulls"), F.col(f"u{i}").cast("long").alias("unparseable"),
                 F.col(f"d{i}").alias("distinct_values"))
        for i, c in enumerate(conv)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def validate_raw_tables(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of the four raw tables, 23 rows in all."""
    parts = [profile_raw_table(raw_tables[t], t) for t in RAW_CONVERSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profile_sql(table: str, column: str, kind: str | None) -> str:
    bad = f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({parse_sql(kind, column)}) IS NULL)" if kind else "0"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS nulls, CAST({bad} AS BIGINT) AS unparseable, "
            f"count(DISTINCT {column}) AS distinct_values FROM {table}")


# Silver conversion kind of each converted raw column, for the reference SQL.
_SQL_KINDS = {
    parse_day_first_timestamp: "timestamp", parse_int32: "int", parse_float32: "float",
    parse_plain_decimal: "plain_float",
    parse_iso_date: "date", parse_flag: "flag",
}

VALIDATE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, c, _SQL_KINDS[p] if p else None)
    for t, cols in RAW_CONVERSIONS.items() for c, p in cols.items()
)
