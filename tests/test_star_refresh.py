import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from velomart.plans.incremental import fold_batches, read_current, upsert_batch
from velomart.plans.star_refresh import INCREMENTAL_STAR_SQL, fold_facts, merge_trips, read_dimension, read_facts
from velomart.queries import incremental_gold_refresh
from velomart.sources.tables import TableStore

RAW = "trip_id string, rideable_type string, started_at string, ended_at string, start_station_id string, " \
      "end_station_id string, rider_id string, landed_at timestamp"
FIRST, SECOND, THIRD = dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)


def _record(trip, landed, kind="classic_bike", start="01/01/2024 08:00", end="01/01/2024 08:10"):
    return trip, kind, start, end, "S1", None, "7", dt.datetime.combine(landed, dt.time(12))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_facts_after_quarterly_loads_match_reference_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(incremental_gold_refresh(spark, path), INCREMENTAL_STAR_SQL, path)


def test_keys_stay_and_only_altered_facts_are_marked(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "star"))
    first = spark.createDataFrame([_record("A", FIRST), _record("B", FIRST, "docked_bike"), _record("C", FIRST, None)], RAW)
    # A comes again unchanged, B with another type and end, whose values sort before those known
    second = spark.createDataFrame([_record("A", SECOND), _record("B", SECOND, "a_bike", end="31/12/2023 07:00")], RAW)
    merge_trips(store, first, FIRST)
    keys = {r.rideable_type: r.bike_id for r in read_dimension(store, "dim_bikes").collect()}
    assert keys == {"classic_bike": 1, "docked_bike": 2}
    merge_trips(store, second, SECOND)
    assert {r.rideable_type: r.bike_id for r in read_dimension(store, "dim_bikes").collect()} == keys | {"a_bike": 3}
    facts = read_facts(store)
    assert {r.trip_id: (r.bike_id, r.ended_at_date_id, r.changed_in) for r in facts.collect()} == \
        {"A": (1, 1, FIRST), "B": (3, 2, SECOND), "C": (None, 1, FIRST)}

    before = _rows(facts)
    for again, load in ((first, FIRST), (second, SECOND), (first, FIRST)):
        merge_trips(store, again, load)
        assert store.read("star", "fact_trips").count() == 0  # nothing to change
    assert _rows(read_facts(store)) == before


def test_a_load_stopped_between_its_tables_is_completed_by_running_it_again(spark, tmp_path, monkeypatch):
    records = spark.createDataFrame([_record("A", FIRST), _record("B", FIRST, "docked_bike")], RAW)
    whole, stopped = (TableStore(spark, str(tmp_path / name)) for name in ("whole", "stopped"))
    merge_trips(whole, records, FIRST)
    write = stopped.write

    def fail_at_times(df, layer, name, *args, **kwargs):
        if name == "dim_times":
            raise OSError("stopped")
        return write(df, layer, name, *args, **kwargs)

    monkeypatch.setattr(stopped, "write", fail_at_times)
    with pytest.raises(OSError):
        merge_trips(stopped, records, FIRST)
    monkeypatch.undo()
    merge_trips(stopped, records, FIRST)
    assert _rows(read_facts(stopped)) == _rows(read_facts(whole))


def test_folded_batches_read_the_same_from_one_version_and_take_later_ones(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "fold"))
    loads = [[_record("A", FIRST), _record("B", FIRST)], [_record("A", SECOND, "docked_bike")], [_record("C", THIRD), _record("B", THIRD, None)]]
    loads = [spark.createDataFrame(x, RAW) for x in loads]
    for load, day in zip(loads[:2], (FIRST, SECOND)):
        merge_trips(store, load, day)
        upsert_batch(store, load)
    facts, trips = _rows(read_facts(store)), _rows(read_current(store))
    for _ in range(2):  # folding twice changes nothing
        fold_facts(store)
        fold_batches(store)
        assert (_rows(read_facts(store)), _rows(read_current(store))) == (facts, trips)
    files = store.read_all("silver", "trips_current").select(F.input_file_name()).distinct().collect()
    assert all("folded" in name for (name,) in files) and store.read_all("silver", "trips_current").count() == 2
    merge_trips(store, loads[2], THIRD)
    upsert_batch(store, loads[2])
    assert {r.trip_id: r.changed_in for r in read_facts(store).collect()} == {"A": SECOND, "B": THIRD, "C": THIRD}
    assert {r.trip_id: r.rideable_type for r in read_current(store).collect()} == {"A": "docked_bike", "B": None, "C": "classic_bike"}
