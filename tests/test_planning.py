"""Plans and risks for the coming weeks, held against what then happened."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from velomart import queries as q
from velomart.plans.churn import churn_risk
from velomart.plans.rebalancing import rebalancing_plan

START = dt.datetime(2024, 12, 17)
TRIP = "trip_id string, rideable_type string, started_at string, ended_at string, start_station_id string, end_station_id string, rider_id string, landed_at timestamp"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _events(current, station, at):
    return current.select(F.col(station).alias("station_id"), F.date_trunc("hour", at).alias("hour_start"))


def test_forecast_beats_each_stations_yearly_mean(spark, folder):
    plan = q.station_rebalancing_plan(spark, folder).cache()
    current = q.dedupe_trips(spark, folder).cache()
    for station, at, name in (("start_station_id", "started_at", "predicted_departures"), ("end_station_id", "ended_at", "predicted_arrivals")):
        events = _events(current, station, at)
        year = events.where((F.col("hour_start") < F.lit(START)) & (F.col("hour_start") >= F.lit(START - dt.timedelta(days=364))))
        means = year.groupBy("station_id").agg((F.count("*") / (364 * 24)).alias("mean"))
        real = events.groupBy("station_id", "hour_start").agg(F.count("*").alias("real"))
        miss = plan.join(real, ["station_id", "hour_start"], "left").join(means, "station_id", "left").na.fill(0) \
            .agg(F.sum((F.col("real") - F.col(name)) ** 2), F.sum((F.col("real") - F.col("mean")) ** 2)).first()
        assert miss[0] <= miss[1]


def _trip(i, start, end, minute, landed):
    at = dt.datetime(2024, 12, 10, 8, minute)
    return (f"t{i}", "classic_bike", at.strftime("%d/%m/%Y %H:%M"), at.strftime("%d/%m/%Y %H:%M"), start, end, "1", landed)


def test_moves_are_the_fewest_that_serve_departures_and_returns(spark):
    before, after = dt.datetime(2024, 12, 11), dt.datetime(2024, 12, 18)
    # Made-up trips: A only sends bikes away, B only gets them; those that land later must not count.
    trips = [_trip(i, "A", "B", i % 60, before) for i in range(300)] + [_trip(f"late{i}", "C", "C", 0, after) for i in range(500)]
    status = [("A", before, 3, 10), ("A", before, 5, 10), ("B", before, 9, 10), ("C", before, 20, 10), ("C", after, 0, 10), ("D", before, None, 10), ("E", after, 1, 2)]
    plan = rebalancing_plan(spark.createDataFrame(trips, TRIP), spark.createDataFrame(
        status, "station_id string, reported_at timestamp, bikes_available long, docks long"), START).collect()
    weeks = {s: sorted((r for r in plan if r.station_id == s), key=lambda r: r.hour_start) for s in "ABC"}
    assert len(plan) == 3 * 168 and [weeks[s][0].stock_before for s in "ABC"] == [3, 9, 20]
    assert weeks["C"][0].bikes_to_move == -10 and not any(r.predicted_departures or r.bikes_to_move for r in weeks["C"][1:])
    assert sum(r.bikes_to_move for r in weeks["A"]) > 0 > sum(r.bikes_to_move for r in weeks["B"])
    for week in weeks.values():
        stock = week[0].stock_before
        for i, r in enumerate(week):
            assert r.stock_before == stock and r.hour_start == START + dt.timedelta(hours=i)
            least, most = r.predicted_departures - stock, r.docks - stock + r.predicted_departures - r.predicted_arrivals
            fit = [m for m in range(-400, 401) if least <= m <= most] or [m for m in range(-400, 401) if m >= least]
            assert r.bikes_to_move == min(fit, key=abs)
            stock += r.bikes_to_move - r.predicted_departures + r.predicted_arrivals


def test_churn_risk_of_short_histories(spark):
    landed = dt.datetime(2024, 12, 11)
    trips = [_trip("a", "A", "B", 0, landed), _trip("b", None, None, 1, landed)]
    found = churn_risk(spark.createDataFrame(trips, TRIP), dt.datetime(2024, 12, 12))
    assert [tuple(r) for r in found.collect()] == [(1, 0.5, True)]
    assert churn_risk(spark.createDataFrame([], TRIP), START).count() == 0
