import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from velomart.functions import parse_day_first_timestamp, parse_flag, parse_float32, parse_int32, parse_iso_date
from velomart.operators.dedupe import latest_per_key
from velomart.operators.graph import connected_components, flow_rank
from velomart.operators.keys import dense_keys, dense_keys_at_scale
from velomart.operators.sessions import sessionize


def test_parsers_accept_only_documented_layouts(spark):
    # Made-up raw values for the test, in accepted and rejected layouts.
    df = spark.createDataFrame(
        [(" 10000001 ", "41.5", "2021-02-28", "01/02/2021 08:05", " YES "),
         ("12.0", "n/a", "1987-02-30", "2021-02-01 08:05:00", "unknown"),
         ("guest", "$9", "15/03/1990", "1/2/2021 9:05", None),
         ("-1", "-2.5e1", " 2020-01-01", "31/02/2021 08:00", "0"),
         ("99999999999", "9,00", None, "01/02/2021 24:00", "f"),
         ("", "0", "", "", "")],
        "i string, f string, d string, t string, b string")
    got = df.select(parse_int32("i"), parse_float32("f"), parse_iso_date("d"), parse_day_first_timestamp("t"),
                    parse_flag("b")).collect()
    assert [tuple(r) for r in got] == [
        (10000001, 41.5, dt.date(2021, 2, 28), dt.datetime(2021, 2, 1, 8, 5), True),
        (None, None, None, None, None),
        (None, None, None, None, None),
        (-1, -25.0, dt.date(2020, 1, 1), None, False),
        (None, None, None, None, False),
        (None, 0.0, None, None, None),
    ]


def test_dense_keys_at_scale_match_ranks_and_ignore_partitioning(spark):
    rng = random.Random(3)
    ids = [f"{rng.randrange(16**6):06X}" for _ in range(3000)] + ["Ä", "a", "A", "é", ""]
    df = spark.createDataFrame([(i,) for i in ids + ids[:500]], "trip_id string")
    expected = {v: k + 1 for k, v in enumerate(sorted(set(ids), key=lambda s: s.encode("utf-8")))}
    for parts in (1, 7, 32):
        got = {r.trip_id: r.k for r in dense_keys_at_scale(df.repartition(parts), "trip_id", "k", parts).collect()}
        assert got == expected


def test_dense_keys_put_null_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "v string")
    assert [tuple(r) for r in dense_keys(df, ["v"], "k").orderBy("k").collect()] == [(1, None), (2, "a"), (3, "b")]


def test_latest_per_key_prefers_later_then_greater_with_null_lowest(spark):
    df = spark.createDataFrame(
        [("x", 1, None, "a"), ("x", 2, None, "b"), ("x", 2, "z", "a"), ("y", 5, "q", None), ("y", 5, "q", "c")],
        "k string, landed int, end string, other string")
    got = {r.k: tuple(r) for r in latest_per_key(df, "k", ["landed", "end", "other"]).collect()}
    assert got == {"x": ("x", 2, "z", "a"), "y": ("y", 5, "q", "c")}


def _brute_sessions(rows, gap):
    out = {}
    for rider in {r[0] for r in rows}:
        trips = sorted((r for r in rows if r[0] == rider), key=lambda r: (r[2], r[1]))
        n, latest = 0, None
        for r in trips:
            if latest is None or (r[2] - latest).total_seconds() > gap:
                n += 1
                latest = r[3]
            else:
                latest = max(latest, r[3])
            out[r[1]] = n
    return out


def test_sessionize_matches_brute_force_across_month_cuts(spark):
    rng = random.Random(5)
    base = dt.datetime(2021, 1, 31, 23, 0)
    rows = []
    for i in range(600):
        start = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        rows.append((rng.randrange(4), f"t{i:04d}", start, start + dt.timedelta(minutes=rng.randrange(0, 90))))
    df = spark.createDataFrame(rows, "rider int, trip string, s timestamp, e timestamp")
    got = {r.trip: r.session_no for r in sessionize(df, "rider", "s", "e", "trip", 1800).collect()}
    assert got == _brute_sessions(rows, 1800)


def test_flow_rank_matches_power_iteration(spark):
    rng = random.Random(9)
    edges = [(f"n{rng.randrange(30)}", f"n{rng.randrange(40)}", float(rng.randrange(1, 5))) for _ in range(150)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank for r in flow_rank(df).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * (r[out > 0] @ (w[out > 0] / out[out > 0, None])) + 0.85 * r[out == 0].sum() / n
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - r[ix[v]]) for v in nodes) < 1e-9


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(f"s{rng.randrange(80):02d}", f"s{rng.randrange(80):02d}") for _ in range(60)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: min((u for u in parent if find(u) == find(v))) for v in parent}


def test_cast_to_schema_is_positional_and_keeps_rows(spark):
    from velomart.operators.schema import cast_to_schema
    from velomart.schemas import SILVER

    # Made-up station rows for the test.
    df = spark.createDataFrame([("A", "x", " 41.5 ", "n/a"), ("B", None, "0", "-87.25")],
                               "a string, b string, c string, d string")
    out = cast_to_schema(df, SILVER["stations"])
    assert out.columns == ["a", "b", "c", "d"]
    assert [tuple(r) for r in out.orderBy("a").collect()] == [("A", "x", 41.5, None), ("B", None, 0.0, -87.25)]


def test_bucket_ranges_default_takes_null(spark):
    from velomart.functions import bucket_ranges

    df = spark.createDataFrame([(1,), (5,), (9,), (12,), (None,)], "m int")
    got = [r[0] for r in df.select(bucket_ranges(F.col("m"), [(1, 3, 1), (4, 6, 2), (7, 9, 3)], 4)).collect()]
    assert got == [1, 2, 3, 4, 4]


def test_null_keys_spread_and_stay_unmatched(spark):
    from velomart.operators.joins import left_join_spread_nulls

    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c"), (2, "d"), (-1, "e")], "k int, v string")
    right = spark.createDataFrame([(1, "one"), (1, "uno"), (-1, "minus")], "rk int, name string")
    got = sorted((tuple(r) for r in left_join_spread_nulls(left, right, "k", "rk").collect()), key=str)
    assert got == sorted([(1, "a", "one"), (1, "a", "uno"), (None, "b", None), (None, "c", None),
                          (2, "d", None), (-1, "e", "minus")], key=str)


def test_current_riders_keeps_the_fullest_then_open_record(spark):
    from velomart.plans.silver import current_riders, silver_riders
    from velomart.schemas import BRONZE

    # Made-up riders for the test.
    rows = [("1", "Rider", None, "1 Main St", "1990-01-01", "2020-01-01", None, "True"),
            ("1", "Rider", "One", "1 Main St", "1990-01-01", "2020-01-01", None, "False"),
            ("2", "Rider", "Two", None, "1990-01-01", "2020-01-01", "2021-01-01", "True"),
            ("2", "Rider", "Two", "2 Main St", "1990-01-01", "2020-01-01", None, "False"),
            ("guest", "Rider", "Three", None, None, None, None, None)]
    kept = current_riders(silver_riders(spark.createDataFrame(rows, BRONZE["riders"]))).collect()
    assert sorted((r.rider_id, r.last, r.is_member) for r in kept) == [(1, "One", False), (2, "Two", False)]
