"""Layer jobs: land CSV exports in bronze, type them to silver, build and store gold.

Stages hand data over only through stored tables (``TableStore``), each stage reading
what the previous one completed, so a refresh stopped part-way is finished by simply
running it again, and no stage ever reads a partly written table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from velomart.plans.gold import build_star
from velomart.plans.silver import silver_payments, silver_riders, silver_stations, silver_trips
from velomart.schemas import BRONZE, GOLD, LAYERS, SILVER
from velomart.session import checkpoint_root, use_warehouse_conf
from velomart.sources.csv import scan_csv, scan_zipped_csv
from velomart.sources.tables import TableStore

ENTITIES = ("trips", "stations", "riders", "payments")
SILVER_TYPERS = {
    "trips": silver_trips, "stations": silver_stations,
    "riders": silver_riders, "payments": silver_payments,
}


# Independent tables of one stage are written as concurrent Spark jobs, so that small
# tables do not leave the cluster idle while they write one after another.
PARALLEL_WRITES = 4


def write_tables(store: TableStore, layer: str, tables: dict[str, DataFrame],
                 schemas: dict[str, object] | None = None) -> dict[str, int]:
    """Write each table as a new version concurrently; returns the stored row counts."""
    def one(name: str) -> tuple[str, int]:
        store.write(tables[name], layer, name, (schemas or {}).get(name))
        return name, store.read(layer, name).count()

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        return dict(pool.map(one, list(tables)))


def _counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    if len(rows[0]) == 2:
        return spark.createDataFrame(rows, "table_name string, rows bigint")
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def land(spark: SparkSession, landing: dict[str, str], zipped: bool = False) -> dict[str, DataFrame]:
    """The four exports as all-text DataFrames; ``landing`` maps entity -> path or glob."""
    reader = scan_zipped_csv if zipped else scan_csv
    return {e: reader(spark, landing[e], BRONZE[e]) for e in ENTITIES}


def load_bronze(store: TableStore, landing: dict[str, str], zipped: bool = False) -> list[tuple[str, int]]:
    """Store the four landed exports unchanged as bronze; returns (table, rows) per table."""
    use_warehouse_conf(store.spark)
    counts = write_tables(store, "bronze", land(store.spark, landing, zipped), BRONZE)
    return [(name, counts[name]) for name in ENTITIES]


def load_silver(store: TableStore) -> list[tuple[str, int]]:
    """Type each bronze table into silver; returns (table, rows) per table."""
    typed = {name: SILVER_TYPERS[name](store.read("bronze", name)) for name in ENTITIES}
    counts = write_tables(store, "silver", typed, SILVER)
    return [(name, counts[name]) for name in ENTITIES]


def build_gold(store: TableStore) -> list[tuple[str, int]]:
    """Write the five dimensions, read them back, then write the facts keyed against them.

    Facts are keyed against the dimension versions written in this same run.  Every
    table is held to its declared schema; a mismatch stops the build before writing.
    """
    use_warehouse_conf(store.spark)
    s = {name: store.read("silver", name) for name in ENTITIES}
    lazy = build_star(s["trips"], s["stations"], s["riders"], s["payments"])
    dims = ("dim_bikes", "dim_dates", "dim_times", "dim_stations", "dim_riders")
    counts = write_tables(store, "gold", {name: lazy.tables()[name] for name in dims}, GOLD)
    stored = {name: store.read("gold", name) for name in dims}
    from velomart.plans.gold import fact_payments, fact_trips

    bikes, dates, times = (stored[n] for n in ("dim_bikes", "dim_dates", "dim_times"))
    facts = {
        "fact_payments": fact_payments(s["payments"], dates),
        "fact_trips": fact_trips(s["trips"], s["riders"], bikes, dates, times),
    }
    counts.update(write_tables(store, "gold", facts, GOLD))
    return [(name, counts[name]) for name in (*dims, *facts)]


def refresh_warehouse(store: TableStore, landing: dict[str, str], zipped: bool = False) -> DataFrame:
    """Full repeatable refresh: reset all 15 tables, bronze, silver, gold.

    Returns one row per stored table: (layer, table_name, rows).
    """
    store.reset(LAYERS)
    rows = [("bronze", n, c) for n, c in load_bronze(store, landing, zipped)]
    rows += [("silver", n, c) for n, c in load_silver(store)]
    rows += [("gold", n, c) for n, c in build_gold(store)]
    return _counts(store.spark, rows)


def bronze_counts(store: TableStore, landing: dict[str, str], zipped: bool = False) -> DataFrame:
    """``load_bronze`` as a DataFrame of (table_name, rows)."""
    return _counts(store.spark, load_bronze(store, landing, zipped))


def gold_counts(store: TableStore) -> DataFrame:
    """``build_gold`` as a DataFrame of (table_name, rows)."""
    return _counts(store.spark, build_gold(store))


def write_quarantine(store: TableStore, tagged: DataFrame) -> DataFrame:
    """Store tagged trip records as two tables, ``silver/trips_clean`` and ``silver/trips_quarantined``; the rows of both.

    Records are tagged once; both tables are written from a checkpoint of that.
    """
    checkpoint_root(store.spark)
    checked = tagged.checkpoint()
    parts = {"trips_clean": checked.where("reason is null"), "trips_quarantined": checked.where("reason is not null")}
    write_tables(store, "silver", parts)
    return store.read("silver", "trips_clean").unionByName(store.read("silver", "trips_quarantined"))
