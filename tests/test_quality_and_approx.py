import math

import duckdb
import pytest
from pyspark.sql import functions as F

import edge
from oracle import duckdb_rows
from velomart import queries as q
from velomart.operators.checks import check_distinct_rows, check_domain, check_no_rows, check_row_count
from velomart.plans.quality import quality_report
from velomart.plans.star_sql import statement


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, True), (2, None), (2, None)], "a int, b boolean")
    got = {(r.kind, r.expected): r.passed for r in [
        *check_row_count(df, "t", 3).collect(), *check_row_count(df, "t", 4).collect(),
        *check_distinct_rows(df, "t", 2).collect(), *check_domain(df, "t", "b", [True, False]).collect(),
        *check_no_rows(df, "t", "small_a", F.col("a") < 1).collect()]}
    assert got == {("rows", "3"): True, ("rows", "4"): False, ("distinct_rows", "2"): True,
                   ("domain", "0"): False, ("small_a", "0"): True}


def test_quality_report_runs_all_thirty_checks(spark):
    rows = quality_report(edge.star(spark)).collect()
    assert len(rows) == 30
    by = {(r.subject, r.kind): r for r in rows}
    assert by[("dim_bikes", "rows")].observed == "4" and not by[("dim_bikes", "rows")].passed
    assert all(by[(t, "schema")].passed for t in ("dim_bikes", "fact_trips", "dim_riders"))
    assert by[("dim_bikes", "second_row_type")].observed == "classic_bike"
    assert not by[("duration_by_membership", "domain")].passed


def _exact(sql, folder):
    return {r[0]: r[1:] for r in duckdb_rows(sql, folder)[1]}


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01"])
def test_approximate_distinct_counts_within_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    exact = _exact(statement("""SELECT start_station_id, count(*), count(DISTINCT rider_id) FROM current_trips
                                WHERE start_station_id IS NOT NULL GROUP BY 1"""), folder)
    for r in q.approx_distinct_riders_by_station(spark, folder).collect():
        trips, riders = exact[r.start_station_id]
        assert r.trips == trips and abs(r.approx_riders - riders) <= max(2, 0.05 * riders)
    daily = _exact(statement("""SELECT CAST(started_at AS DATE), count(*), count(DISTINCT rider_id)
                                FROM current_trips WHERE started_at IS NOT NULL GROUP BY 1"""), folder)
    got = q.approx_daily_active_riders(spark, folder).collect()
    assert len(got) == len(daily)
    for r in got:
        trips, riders = daily[r.ride_date]
        assert r.trips == trips and abs(r.approx_riders - riders) <= max(2, 0.05 * riders)


def test_approximate_quantiles_within_rank_error(spark, sf001):
    cols, rows = duckdb_rows(statement("""SELECT start_station_id, list(duration ORDER BY duration)
        FROM current_durations WHERE start_station_id IS NOT NULL AND duration IS NOT NULL GROUP BY 1"""), sf001)
    values = {k: v for k, v in rows}
    for r in q.approx_duration_quantiles_by_station(spark, sf001).collect():
        v = values[r.start_station_id]
        n = len(v)
        assert r.trips == n
        for qv, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(qv * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_heavy_hitters(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = _exact(statement("""SELECT start_station_id, count(*) FROM current_trips
                                WHERE start_station_id IS NOT NULL GROUP BY 1"""), folder)
    n = sum(v[0] for v in exact.values())
    got = {r.start_station_id: r.approx_trips for r in q.approx_top_start_stations(spark, folder).collect()}
    assert {k for k, v in exact.items() if v[0] >= 0.01 * n} <= set(got)
    assert all(exact[k][0] >= 0.005 * n and abs(v - exact[k][0]) <= 0.005 * n for k, v in got.items())
    assert max(exact, key=lambda k: exact[k][0]) in got
