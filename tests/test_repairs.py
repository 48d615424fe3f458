import datetime as dt

import edge
from velomart import queries as q
from velomart.plans.repairs import repair_raw_exports
from velomart.schemas import BRONZE
from velomart.sources.tables import TableStore

# Made-up damaged values and what becomes of them.
TRIPS = {
    "rideable_type": {" Classic_Bike": "classic_bike", "tandem": None},
    "started_at": {"2021-02-01 08:00:59": "01/02/2021 08:00", "2021-02-01 08:00:59.123": "01/02/2021 08:00", " 01/02/2021 08:00": "01/02/2021 08:00",
                   "2021-02-30 08:00:00": None, "soon": None, "": None},
    "rider_id": {"12.0": "12", " 12.000 ": "12", "guest": None, "12.5": None},
}
PAYMENTS = {
    "amount": {"$9": "9", "-$9.00": "-9.00", "9,00": "9.00", "$1,50": "1.50", "1,234,00": None, "9,000": None, "$$9": None},
    "date": {"01/07/2021": "2021-07-01", "31/06/2021": None},
}


def _damaged(spark, table, damage):
    names = BRONZE[table].fieldNames()
    fine = dict(zip(names, {"trips": edge.TRIPS, "payments": edge.PAYMENTS}[table][0]))
    rows = [fine] + [fine | {column: value} for column, values in damage.items() for value in values]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], BRONZE[table])


def test_lost_values_are_repaired_and_logged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "repaired"))
    exports = edge.bronze(spark) | {"trips": _damaged(spark, "trips", TRIPS), "payments": _damaged(spark, "payments", PAYMENTS)}
    log = {(r.column_name, r.raw_value): r.repaired_value for r in repair_raw_exports(store, exports).collect() if r.table_name in ("trips", "payments")}
    assert log == {(column, value): repaired for damage in (TRIPS, PAYMENTS) for column, values in damage.items() for value, repaired in values.items()}
    trips, payments = store.read("silver", "trips"), store.read("silver", "payments")
    assert trips.count() == exports["trips"].count() and payments.count() == exports["payments"].count()
    assert trips.where("started_at is null").count() == 3 and trips.where("rider_id = 12").count() == 2
    assert payments.where("amount is null").count() == 3 and payments.where("date is null").count() == 1
    assert {r.date for r in payments.collect() if r.date} == {dt.date(2021, 2, 1), dt.date(2021, 7, 1)}


def test_every_lost_value_of_the_exports_is_logged_once(spark, odd):
    log = q.repair_raw_exports(spark, odd).cache()
    lost = {(r.table_name, r.column_name): r.unparseable for r in q.validate_raw_tables(spark, odd).collect() if r.unparseable}
    logged = {(r.table_name, r.column_name): r["sum(rows)"] for r in log.groupBy("table_name", "column_name").sum("rows").collect()}
    logged.pop(("trips", "rideable_type"), None)
    assert logged == lost and log.count() == log.select("table_name", "column_name", "raw_value").distinct().count()
