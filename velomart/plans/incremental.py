"""Incremental maintenance of silver trips: merges of arriving batches and windowed loads.

``upsert_batch`` appends the latest record of each of the batch's trips as one atomic
write, whose size follows the batch.  Readers take the latest record per trip over all
batches: the one that landed last, ties going to the greater raw text.  That choice is
commutative and idempotent, so neither the batches' boundaries nor a batch applied twice
changes the result, and a reader sees a batch whole or not at all.

``load_window`` appends the records that landed in ``(t0, t1]`` as parts of the silver
table, one for each stretch of time that no committed part covers yet.  So windows may
come in any order, overlap or leave gaps to be filled later, and a rerun after a stop
neither loses nor doubles rows.  The filter on ``landed_at`` reaches the Parquet scan.

Times without a zone are taken as UTC, whatever the clock of the machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.operators.dedupe import latest_per_key
from velomart.plans.silver import TRIP_VERSION_ORDER, silver_trips
from velomart.schemas import BRONZE
from velomart.sources.tables import TableStore

RAW_TRIP_COLUMNS = [*BRONZE["trips"].fieldNames(), "landed_at"]


def latest_records(raw_trips: DataFrame) -> DataFrame:
    """The record that counts of every trip, as raw text."""
    return latest_per_key(raw_trips.select(*RAW_TRIP_COLUMNS), "trip_id", TRIP_VERSION_ORDER)


def typed(current_raw: DataFrame) -> DataFrame:
    """The silver view of current raw trip records, ``landed_at`` kept."""
    return silver_trips(current_raw, keep_landed_at=True)


def upsert_batch(store: TableStore, batch: DataFrame, name: str = "trips_current") -> DataFrame:
    """Merge one batch of raw trip records into ``silver/<name>`` and return its silver view."""
    store.write(latest_records(batch), "silver", name)
    return read_current(store, name)


def read_current(store: TableStore, name: str = "trips_current") -> DataFrame:
    """One current row per trip id over every batch merged so far."""
    return typed(latest_records(store.read_all("silver", name)))


def fold_batches(store: TableStore, name: str = "trips_current") -> None:
    """Gather all merged batches in one table version, so that reading does not slow down with their number."""
    store.fold("silver", name, latest_records)


def _micros(t: dt.datetime) -> int:
    """Microseconds since the epoch."""
    aware = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    return (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _landed_between(raw_trips: DataFrame, start: int, end: int) -> DataFrame:
    return raw_trips.where((F.col("landed_at") > F.timestamp_micros(F.lit(start))) & (F.col("landed_at") <= F.timestamp_micros(F.lit(end))))


def landed_between(raw_trips: DataFrame, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Raw records with t0 < landed_at <= t1 (a filter Spark pushes into the scan)."""
    return _landed_between(raw_trips, _micros(t0), _micros(t1))


def _uncovered(start: int, end: int, loaded: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches of (start, end] outside all of ``loaded``, which is sorted."""
    open_ = []
    for a, b in loaded:
        if start < min(a, end):
            open_.append((start, min(a, end)))
        start = max(start, b)
    return open_ + [(start, end)] * (start < end)


def load_window(store: TableStore, raw_trips: DataFrame, t0: dt.datetime, t1: dt.datetime,
                name: str = "trips_incremental") -> bool:
    """Append the silver rows of records landed in (t0, t1] that no earlier load has stored.

    Returns False, loading nothing, when earlier loads cover the whole window.  Run one
    load of a table at a time.
    """
    missing = _uncovered(_micros(t0), _micros(t1), loaded_windows(store, name))
    for start, end in missing:
        store.write(typed(_landed_between(raw_trips, start, end)), "silver", f"{name}/{start}_{end}", tag=end)
    return bool(missing)


def loaded_windows(store: TableStore, name: str = "trips_incremental") -> list[tuple[int, int]]:
    """Start and end of every committed part in time order, in microseconds since the epoch."""
    hpath, fs = store._fs(store.path("silver", name))
    if not fs.exists(hpath):
        return []
    parts = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(tuple(map(int, part.split("_"))) for part in parts if "_" in part and store.exists("silver", f"{name}/{part}"))


def high_water_mark(store: TableStore, name: str = "trips_incremental") -> int | None:
    """End of the latest committed window, in microseconds since the epoch; None before the first load."""
    return max((end for _, end in loaded_windows(store, name)), default=None)


def read_loaded(store: TableStore, name: str = "trips_incremental") -> DataFrame:
    """Every committed window's rows."""
    hpath, fs = store._fs(store.path("silver", name))
    paths = []
    for status in fs.listStatus(hpath):
        part = status.getPath().getName()
        version = store.current_version("silver", f"{name}/{part}")
        if version:
            paths.append(version)
    return store.spark.read.format(store.fmt).load(paths)
