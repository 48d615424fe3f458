import datetime as dt

from edge import bronze
from velomart.plans import reports
from velomart.plans.erasure import erase_closed_accounts
from velomart.plans.pipeline import build_gold, load_silver, write_tables
from velomart.plans.warehouse import open_star
from velomart.schemas import BRONZE, GOLD
from velomart.sources.tables import TableStore


def _stored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "warehouse"))
    write_tables(store, "bronze", bronze(spark), BRONZE)
    load_silver(store)
    build_gold(store)
    return store


def test_report_totals_agree_with_the_reports(spark, tmp_path):
    star = open_star(_stored(spark, tmp_path))
    totals = {r.report_name: r for r in reports.report_totals(star).collect()}
    assert len(totals) == 14
    for report in reports.BUSINESS_REPORTS:
        rows = report(star).collect()
        known = [float(r[-1]) for r in rows if r[-1] is not None]
        found = totals[report.__name__]
        assert found.rows == len(rows)
        assert found.last_column_total is None if not known else abs(found.last_column_total - sum(known)) < 1e-6


def test_erasure_clears_closed_riders_in_every_layer_and_keeps_the_rest(spark, tmp_path):
    store = _stored(spark, tmp_path)
    before = {name: store.read("gold", name).count() for name in GOLD}
    first = erase_closed_accounts(store, dt.date(2023, 1, 1)).collect()
    assert len(first) == 15
    # Only rider 2 has closed the account; one trip is theirs.
    assert {(r.layer, r.table_name): r.erased_rows for r in first if r.erased_rows} == {
        ("bronze", "riders"): 1, ("silver", "riders"): 1, ("gold", "dim_riders"): 1, ("gold", "fact_trips"): 1}
    for layer, name in (("bronze", "riders"), ("silver", "riders"), ("gold", "dim_riders")):
        for r in store.read(layer, name).collect():
            cleared = [r.first, r.last, r.address, r.birthday] == [None] * 4
            assert cleared == (int(r.rider_id) == 2) and r.is_member is not None
    ages = {r.trip_id: r.rider_age for r in store.read("gold", "fact_trips").collect()}
    assert ages["t5"] is None and ages["t1"] is not None
    assert {name: store.read("gold", name).count() for name in GOLD} == before
    assert sorted(erase_closed_accounts(store, dt.date(2023, 1, 1)).collect()) == sorted(first)
