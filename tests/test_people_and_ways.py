import datetime as dt
import heapq
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from velomart import queries as q
from velomart.plans.breaks import cut_into_periods, demand_breaks
from velomart.plans.networks import quickest_ways
from velomart.plans.people import likely_same_rider, riders_between, store_daily_riders
from velomart.sources.tables import TableStore


def _quickest(links, origin):
    best, queue = {}, [(0, 0, origin)]
    while queue:
        minutes, rides, station = heapq.heappop(queue)
        if station not in best:
            best[station] = (minutes, rides)
            for (a, b), m in links.items():
                if a == station:
                    heapq.heappush(queue, (minutes + m, rides + 1, b))
    return {(origin, s, *way) for s, way in best.items() if s != origin}


def test_quickest_ways_equal_a_search_from_each_origin(spark):
    rng = random.Random(1)
    links = {(f"s{a}", f"s{b}"): rng.randrange(1, 8) for a, b in (rng.sample(range(40), 2) for _ in range(110))}
    table = spark.createDataFrame([(a, b, m) for (a, b), m in links.items()], "start_id string, end_id string, minutes bigint")
    origins = ["s0", "s1", "s2", "unlinked"]
    found = quickest_ways(table, spark.createDataFrame([(o,) for o in origins], "origin_id string"))
    assert {tuple(r) for r in found.collect()} == set().union(*(_quickest(links, o) for o in origins))


def test_busiest_stations_reach_others_by_links_of_several_trips(spark, sf001):
    found = q.station_travel_times(spark, sf001)
    assert found.where("minutes < rides or rides < 1").count() == 0 and found.select("origin_id").distinct().count() <= 10


def _sum_of(values, starts, cost):
    ends = [*starts[1:], len(values)]
    each = cost * math.log(len(values)) * np.mean(np.diff(values) ** 2)
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends)) + each * (len(starts) - 1)


def test_periods_equal_the_best_of_all_cuts():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = int(rng.integers(3, 13))
        values = rng.integers(0, 4, n) + 5.0 * (np.arange(n) >= rng.integers(0, n))
        ways = [[0, *cuts] for k in range(n) for cuts in itertools.combinations(range(2, n - 1), k)
                if all(b - a >= 2 for a, b in itertools.pairwise([0, *cuts, n]))]
        best = min(ways, key=lambda starts: (round(_sum_of(values, starts, 0.5), 9), len(starts), starts))
        assert cut_into_periods(values, least=2, cost=0.5) == best


def test_lasting_changes_are_found_and_steady_stations_left_alone(spark):
    rng = np.random.default_rng(3)
    monday = dt.date(2021, 1, 4)
    rows = [(s, monday + dt.timedelta(weeks=w), float(0.01 * (3 if s == "moved" and w >= 90 else 1) + rng.normal(0, 0.002)))
            for s in ("moved", "steady") for w in range(200)]
    found = {}
    for r in demand_breaks(spark.createDataFrame(rows, "station_id string, week date, share double")).collect():
        found.setdefault(r.station_id, []).append((r.first_week - monday).days // 7)
    assert found["steady"] == [0] and len(found["moved"]) == 2 and abs(sorted(found["moved"])[1] - 90) <= 1


# People made up for the test.
PEOPLE = [
    (1, "Ada", "Lovelace", "1 Main St", dt.date(1990, 1, 2)), (2, "ADA ", "Lvelace", None, dt.date(1990, 1, 2)),
    (3, "Ada", "Lovelac", "1  main st", None), (4, "Bea", "Lovelace", "1 Main St", dt.date(1980, 1, 2)),
    (5, "Ada", "Hopper", "1 Main St", dt.date(1990, 1, 2)), (6, "Al", "Ng", "2 Oak St", dt.date(1900, 1, 1)),
    (7, "Al", "Ng", "3 Elm St", dt.date(1900, 1, 1)), (8, None, "Ng", "3 Elm St", None), (9, " ", "Ng", "3 Elm St", None), (None, "Al", "Ng", "3 Elm St", None),
    (1, "Ada", "Lovelace", "9 New St", dt.date(1990, 1, 2)),
]


def test_accounts_of_one_person_match_by_a_detail_and_their_names(spark):
    riders = spark.createDataFrame(PEOPLE, "rider_id int, first string, last string, address string, birthday date")
    assert {tuple(r) for r in likely_same_rider(riders).collect()} == {(1, 2), (1, 3)}


def test_riders_of_any_period_come_from_daily_summaries(spark, data_root, tmp_path):
    current = q.dedupe_trips(spark, f"{data_root}/sf0.01").cache()
    store = TableStore(spark, str(tmp_path / "days"))
    store_daily_riders(store, current)
    assert store.read("gold", "daily_riders").agg(F.max(F.octet_length("riders"))).first()[0] < 20_000
    for first, last in ((dt.date(2022, 5, 30), dt.date(2022, 6, 2)), (dt.date(2021, 1, 1), dt.date(2024, 12, 31)), (dt.date(2030, 1, 1), dt.date(2031, 1, 1))):
        exact = current.where(F.to_date("started_at").between(F.lit(first), F.lit(last))).agg(F.count_distinct("rider_id")).first()[0]
        assert abs(riders_between(store, first, last) - exact) <= max(2, 0.05 * exact)


def test_periods_are_whole_weeks_months_and_years(spark, sf001):
    found = q.riders_in_period(spark, sf001).collect()
    days = {"week": {7}, "month": {28, 29, 30, 31}, "year": {365, 366}}
    assert all((r.last_day - r.first_day).days + 1 in days[r.period] for r in found) and {r.period for r in found} == set(days)
    assert all(r.first_day.weekday() == 0 for r in found if r.period == "week")
