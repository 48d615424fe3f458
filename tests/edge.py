"""A small invented bike-share load that exercises the warehouse's corner cases."""

from velomart.plans.gold import build_star
from velomart.plans.silver import silver_payments, silver_riders, silver_stations, silver_trips
from velomart.schemas import BRONZE

# Made-up rows for the tests: an unparseable start, an end before its start, a trip
# crossing midnight, a missing end station, an unknown rider, two stations sharing a
# name, a day-first payment date.
TRIPS = [
    ("t1", "classic_bike", "01/02/2021 08:00", "01/02/2021 08:10", "A", "B", "1"),
    ("t2", "electric_bike", "01/02/2021 17:00", "01/02/2021 17:10", "B", "A", "1"),
    ("t3", "docked_bike", "02/02/2021 23:50", "03/02/2021 00:20", "C", "B", "1"),
    ("t4", "classic_bike", "01/02/2022 08:00", "01/02/2022 08:20", "A", None, "1"),
    ("t5", "classic_bike", "01/02/2021 08:10", "01/02/2021 08:00", "B", "Z", "2"),
    ("t6", "electric_bike", "02/02/2021 08:00", "02/02/2021 08:20", "A", "A", "3"),
    ("t7", None, "not a date", "02/02/2021 08:20", "B", "B", "99"),
]
STATIONS = [("A", "Lake St", "41.5", "-87.5"), ("B", "Park Ave", "41.75", "-87.625"), ("C", "Lake St", "n/a", "-87.25")]
RIDERS = [
    ("1", "Rider", "One", "1 Main St, Apt 2", "1990-02-05", "2020-01-01", None, "True"),
    ("2", "Rider", "Two", "2 Main St", "2000-06-15", "2019-06-15", "2021-12-01", "False"),
    ("3", "Rider", "Three", "3 Main St", "1985-12-31", "2021-01-01", None, "TRUE"),
]
PAYMENTS = [("1", "2021-02-01", "9.0", "1"), ("2", "2022-02-01", "9.0", "1"), ("3", "2021-07-01", "4.5", "2"),
            ("4", "01/07/2021", "2.0", "99")]


def bronze(spark):
    return {
        "trips": spark.createDataFrame(TRIPS, BRONZE["trips"]),
        "stations": spark.createDataFrame(STATIONS, BRONZE["stations"]),
        "riders": spark.createDataFrame(RIDERS, BRONZE["riders"]),
        "payments": spark.createDataFrame(PAYMENTS, BRONZE["payments"]),
    }


def star(spark):
    b = bronze(spark)
    return build_star(silver_trips(b["trips"]), silver_stations(b["stations"]), silver_riders(b["riders"]),
                      silver_payments(b["payments"]))
