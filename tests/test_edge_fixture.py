import datetime as dt

import pytest

import edge
from velomart.plans import reports


def rows(df):
    return [tuple(r) for r in df.collect()]


def srt(rs):
    return sorted(rs, key=lambda r: tuple((x is not None, x) for x in r))


def approx(rs, places=4):
    return [tuple(round(x, places) if isinstance(x, float) else x for x in r) for r in rs]


@pytest.fixture(scope="module")
def star(spark):
    return edge.star(spark)


def test_dimensions(star):
    assert srt(rows(star.dim_bikes)) == [(1, None), (2, "classic_bike"), (3, "docked_bike"), (4, "electric_bike")]
    d = dt.date
    assert srt(rows(star.dim_dates)) == [(1, None), (2, d(2021, 2, 1)), (3, d(2021, 2, 2)), (4, d(2021, 2, 3)),
                                         (5, d(2021, 7, 1)), (6, d(2022, 2, 1))]
    assert srt(rows(star.dim_times)) == [(1, None), (2, "00:20"), (3, "08:00"), (4, "08:10"), (5, "08:20"),
                                         (6, "17:00"), (7, "17:10"), (8, "23:50")]
    assert srt(rows(star.dim_stations)) == [("A", "Lake St", 41.5, -87.5), ("B", "Park Ave", 41.75, -87.625),
                                            ("C", "Lake St", None, -87.25)]


def test_facts(star):
    assert srt(rows(star.fact_payments)) == [(1, 1, 2, 9.0), (2, 1, 6, 9.0), (3, 2, 5, 4.5), (4, 99, None, 2.0)]
    assert srt(rows(star.fact_trips)) == [
        ("t1", 1, 2, "A", "B", 2, 2, 3, 4, 31, 10),
        ("t2", 1, 4, "B", "A", 2, 2, 6, 7, 31, 10),
        ("t3", 1, 3, "C", "B", 3, 4, 8, 2, 31, 30),
        ("t4", 1, 2, "A", None, 6, 6, 3, 5, 32, 20),
        ("t5", 2, 2, "B", "Z", 2, 2, 4, 3, 20, -10),
        ("t6", 3, 4, "A", "A", 3, 3, 3, 5, 35, 20),
        ("t7", 99, None, "B", "B", None, 3, None, 5, None, None),
    ]


EXPECTED = {
    "duration_by_weekday": [(None, None), ("Mon", 3.3333), ("Tue", 23.3333)],
    "duration_by_hour": [(None, None), (8, 10.0), (17, 10.0), (23, 30.0)],
    "duration_by_start_station": [("Lake St", 20.0), ("Park Ave", 0.0)],
    "duration_by_end_station": [(None, 5.0), ("Lake St", 15.0), ("Park Ave", 20.0)],
    "duration_by_rider_age": [(None, None), (20, -10.0), (31, 16.6667), (32, 20.0), (35, 20.0)],
    "duration_by_membership": [(None, None), (False, -10.0), (True, 18.0)],
    "spend_by_year_month": [(None, None, 2.0), (2021, 2, 9.0), (2021, 7, 4.5), (2022, 2, 9.0)],
    "spend_by_month": [(None, 2.0), (2, 18.0), (7, 4.5)],
    "spend_by_quarter": [(1, 18.0), (3, 4.5), (4, 2.0)],
    "spend_by_year": [(None, 2.0), (2021, 13.5), (2022, 9.0)],
    "spend_by_signup_age": [(None, 2.0), (19, 4.5), (29, 18.0)],
    "member_rides_by_year_month": [(1, 2021, 2, 27.0, 2), (1, 2022, 2, 18.0, 1), (3, 2021, 2, None, 1)],
    "member_rides_by_month": [(1, 2, 24.0, 3), (3, 2, None, 1)],
    "member_minutes_by_year_month": [(1, 2021, 2, 18.0, 30), (1, 2021, 2, 36.0, 10), (1, 2022, 2, 18.0, 20),
                                     (3, 2021, 2, None, 20)],
    "member_minutes_by_month": [(1, 2, 18.0, 50), (1, 2, 36.0, 10), (3, 2, None, 20)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_reports(star, name):
    assert srt(approx(rows(getattr(reports, name)(star)))) == srt(EXPECTED[name])


def test_sorted_reports_put_null_first(star):
    assert [r[0] for r in rows(reports.duration_by_hour(star))] == [None, 8, 17, 23]
    assert [r[0] for r in rows(reports.spend_by_year(star))] == [None, 2021, 2022]


def test_spend_reports_share_one_total(star):
    totals = [sum(r[-1] for r in rows(getattr(reports, n)(star)) if r[-1] is not None)
              for n in ("spend_by_year_month", "spend_by_month", "spend_by_quarter", "spend_by_year")]
    assert len(set(totals)) == 1


def test_integrity_report_counts_orphans_and_nulls(star):
    got = {(r.fact_name, r.key_column): r for r in reports.star_integrity_report(star).collect()}
    assert len(got) == 10
    end = got[("fact_trips", "end_station_id")]
    assert (end.fact_rows, end.null_keys, end.orphan_keys, end.multi_match_keys) == (7, 1, 1, 0)
    rider = got[("fact_trips", "rider_id")]
    assert (rider.null_keys, rider.orphan_keys) == (0, 1)
    date = got[("fact_payments", "date_id")]
    assert (date.null_keys, date.orphan_keys) == (1, 0)
