import datetime as dt

from velomart import queries as q
from velomart.plans.analytics import station_flow_rank, station_hourly_starts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_avoid_trip_payment_fanout(spark, sf001):
    for job in (q.duration_by_weekday, q.member_rides_by_year_month, q.member_minutes_by_month,
                q.fact_trips, q.station_od_matrix, q.rider_sessions):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan
    member_plan = q.member_rides_by_year_month(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # Payment amounts enter only as one lifetime total per rider, never row by row.
    assert "Aggregate [rider_id" in member_plan and "sum(cast(amount" in member_plan


def test_facts_are_summed_per_rider_before_they_meet_the_rider_records(spark, sf001):
    for job, fact in ((q.spend_by_signup_age, "sum(cast(amount"), (q.member_vs_casual_monthly, "count(1)"), (q.member_rides_by_month, "count(1)"),
                      (q.member_rides_by_year_month, "count(1)"), (q.member_minutes_by_month, "count(1)"), (q.member_minutes_by_year_month, "count(1)")):
        lines = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().split("\n")
        last_join = next(i for i, line in enumerate(lines) if "Join" in line)  # the one with the rider records
        assert any("Aggregate" in line and fact in line for line in lines[last_join:]), job


def test_scans_read_only_needed_columns(spark, sf001):
    from velomart.plans import reports
    from velomart.plans.warehouse import star

    plan = _plan(reports.spend_by_year(star(spark, sf001)))
    payments_scan = [line for line in plan.split("\n") if "payments.parquet" in line]
    assert payments_scan and all("payment_id" not in line for line in payments_scan)
