import csv

import edge
from velomart import queries
from velomart.plans import pipeline
from velomart.schemas import GOLD, LAYERS
from velomart.sources.tables import TableStore


def _landing(tmp_path):
    paths = {}
    for name, rows in (("trips", edge.TRIPS), ("stations", edge.STATIONS), ("riders", edge.RIDERS),
                       ("payments", edge.PAYMENTS)):
        path = tmp_path / f"{name}.csv"
        with open(path, "w", newline="", encoding="utf-8") as fh:
            csv.writer(fh).writerows([["" if v is None else v for v in r] for r in rows])
        paths[name] = str(path)
    return paths


def _gold_rows(store):
    return {name: sorted((tuple(r) for r in store.read("gold", name).collect()), key=str) for name in GOLD}


def test_refresh_counts_and_repeatable(spark, tmp_path):
    landing = _landing(tmp_path)
    store = TableStore(spark, str(tmp_path / "wh"))
    first = sorted(tuple(r) for r in pipeline.refresh_warehouse(store, landing).collect())
    assert len(first) == 15
    counts = {(layer, t): n for layer, t, n in first}
    assert counts[("bronze", "trips")] == counts[("silver", "trips")] == 7
    assert counts[("gold", "dim_bikes")] == 4 and counts[("gold", "fact_trips")] == 7
    gold = _gold_rows(store)
    second = sorted(tuple(r) for r in pipeline.refresh_warehouse(store, landing).collect())
    assert second == first and _gold_rows(store) == gold


def test_rerun_after_a_stop_completes_the_refresh(spark, tmp_path):
    landing = _landing(tmp_path)
    store = TableStore(spark, str(tmp_path / "wh"))
    store.reset(LAYERS)
    pipeline.load_bronze(store, landing)
    # A stop before silver and gold: gold is still the empty reset version.
    assert store.read("gold", "fact_trips").count() == 0
    pipeline.refresh_warehouse(store, landing)
    reference = TableStore(spark, str(tmp_path / "clean"))
    pipeline.refresh_warehouse(reference, landing)
    assert _gold_rows(store) == _gold_rows(reference)


def test_quarantined_trips_have_a_table_of_their_own(spark, sf001, tmp_path):
    tagged = queries.quarantine_bad_trips(spark, sf001)
    store = TableStore(spark, str(tmp_path / "checked"))
    assert pipeline.write_quarantine(store, tagged).count() == tagged.count()
    assert store.read("silver", "trips_clean").where("reason is not null").count() == 0
    assert store.read("silver", "trips_quarantined").where("reason is null").count() == 0 < store.read("silver", "trips_quarantined").count()
