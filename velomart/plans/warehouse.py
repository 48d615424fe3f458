"""Silver, current trips and the gold star of a folder of raw exports, or of a stored warehouse.

``silver``, ``current`` and ``star`` compose everything lazily, so a job reads only the
exports and columns that its result needs.  ``open_star`` reads the gold tables that a
refresh has stored, which spares many reports the work of keying the facts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velomart.plans.gold import Star, build_star
from velomart.plans.silver import (
    current_trips,
    silver_payments,
    silver_riders,
    silver_stations,
    silver_trips,
)
from velomart.schemas import GOLD
from velomart.session import use_warehouse_conf
from velomart.sources.raw import read_raw
from velomart.sources.tables import TableStore


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_warehouse_conf(spark)
    return read_raw(spark, folder, name)


def silver(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A silver table typed straight from the raw export in ``folder``."""
    typer = {
        "trips": silver_trips, "stations": silver_stations,
        "riders": silver_riders, "payments": silver_payments,
    }[name]
    return typer(raw(spark, folder, name))


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current trips: one latest-landed, typed row per trip id."""
    return current_trips(raw(spark, folder, "trips"))


def star(spark: SparkSession, folder: str) -> Star:
    """The gold star computed from the raw exports in ``folder`` (lazy)."""
    return build_star(
        silver(spark, folder, "trips"), silver(spark, folder, "stations"),
        silver(spark, folder, "riders"), silver(spark, folder, "payments"),
    )


def open_star(store: TableStore) -> Star:
    """The gold star that a refresh left in ``store``."""
    return Star(**{name: store.read("gold", name) for name in GOLD})
