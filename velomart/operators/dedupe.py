"""Keep one row per key: the greatest by an ordering of its columns.

A grouped ``max`` of a struct, which Spark aggregates partially on the map side, so a
key repeated many times is reduced before the shuffle instead of being sorted whole in
one task as a ``row_number`` window would.  Struct comparison is field by field with
NULL lowest, and text compares by code point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order``, ties broken by the remaining columns."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*order, *rest)).alias("_winner")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *(F.col(f"_winner.{c}").alias(c) for c in df.columns if c not in keys)).select(*df.columns)
