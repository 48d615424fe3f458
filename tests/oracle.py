"""Compare a Spark result with a reference SQL statement run by DuckDB over the raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW = ("trips", "stations", "riders", "payments", "station_records", "rider_records", "station_status", "trip_routes")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str, rel: float = 1e-6) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
