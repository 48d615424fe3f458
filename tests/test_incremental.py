import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from velomart.plans.incremental import high_water_mark, landed_between, load_window, read_loaded, upsert_batch
from velomart.plans.star_sql import CURRENT_TRIPS_SQL, SILVER_TRIPS_LANDED_SQL
from velomart.sources.raw import read_raw
from velomart.sources.tables import TableStore


def _windows(trips, parts):
    lo, hi = trips.agg(F.min("landed_at"), F.max("landed_at")).first()
    step = (hi - lo) / parts
    edges = [lo - dt.timedelta(microseconds=1)] + [lo + step * i for i in range(1, parts)] + [hi]
    return list(zip(edges[:-1], edges[1:]))


def test_upsert_equals_dedupe_for_any_batching_and_reapplied_batches(spark, sf001, tmp_path):
    trips = read_raw(spark, sf001, "trips")
    for parts in (1, 5):
        store = TableStore(spark, str(tmp_path / f"up{parts}"))
        out = None
        windows = _windows(trips, parts)
        for t0, t1 in windows:
            out = upsert_batch(store, landed_between(trips, t0, t1))
        t0, t1 = windows[-1]
        out = upsert_batch(store, landed_between(trips, t0, t1))
        assert_same_rows(out, CURRENT_TRIPS_SQL, sf001)


def test_a_merge_writes_no_more_than_its_batch(spark, sf001, tmp_path):
    trips = read_raw(spark, sf001, "trips")
    store = TableStore(spark, str(tmp_path / "small"))
    upsert_batch(store, trips)
    upsert_batch(store, trips.limit(3))
    assert store.read("silver", "trips_current").count() <= 3


def test_overlapping_windows_store_every_record_once(spark, sf001, tmp_path):
    trips = read_raw(spark, sf001, "trips")
    store = TableStore(spark, str(tmp_path / "overlap"))
    (start, middle), (_, end) = _windows(trips, 2)
    assert load_window(store, trips, start, middle) and load_window(store, trips, start, end)
    assert_same_rows(read_loaded(store), SILVER_TRIPS_LANDED_SQL, sf001)


def test_windows_load_every_record_once_and_reruns_add_nothing(spark, sf001, tmp_path):
    trips = read_raw(spark, sf001, "trips")
    store = TableStore(spark, str(tmp_path / "inc"))
    windows = _windows(trips, 4)
    assert [load_window(store, trips, a, b) for a, b in windows] == [True] * 4
    assert [load_window(store, trips, a, b) for a, b in windows[:2]] == [False, False]
    assert high_water_mark(store) is not None
    assert_same_rows(read_loaded(store), SILVER_TRIPS_LANDED_SQL, sf001)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_windows_out_of_order_with_gaps_and_overlaps_lose_nothing_in_any_time_zone(spark, sf001, tmp_path, monkeypatch, zone):
    trips = read_raw(spark, sf001, "trips")
    store = TableStore(spark, str(tmp_path / "order"))
    days = [dt.datetime(2020, 12, 1), dt.datetime(2022, 1, 1), dt.datetime(2023, 3, 26), dt.datetime(2024, 1, 1), dt.datetime(2026, 1, 1)]
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        for a, b in ((0, 1), (3, 4), (1, 2), (0, 3)):
            assert load_window(store, trips, days[a], days[b])
        assert not load_window(store, trips, days[0], days[4].replace(tzinfo=dt.timezone.utc))
    finally:
        monkeypatch.undo()
        time.tzset()
    assert_same_rows(read_loaded(store), SILVER_TRIPS_LANDED_SQL, sf001)


def test_window_filter_reaches_the_scan(spark, sf001):
    trips = read_raw(spark, sf001, "trips")
    plan = landed_between(trips, dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "landed_at" in plan.split("PushedFilters")[1][:300]
