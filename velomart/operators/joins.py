"""Joins of facts to dimensions, left to Spark's choice of plan by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.session import staged


def lookup_key(fact: DataFrame, value: str, dim: DataFrame, dim_value: str, dim_key: str,
               key_as: str) -> DataFrame:
    """Add ``key_as``: the key of the dimension row whose ``dim_value`` equals ``fact[value]``.

    A NULL or unmatched value gets a NULL key (a NULL value never meets the NULL row).
    """
    lookup = dim.select(F.col(dim_value).alias(f"_{key_as}_v"), F.col(dim_key).alias(key_as))
    return fact.join(lookup, fact[value] == lookup[f"_{key_as}_v"], "left").drop(f"_{key_as}_v")


# Join keys standing in for NULL integer keys lie above every 32-bit and 64-bit-cast
# integer id, so they never match; this many of them spread NULL rows over partitions.
NULL_KEY_BASE = 1 << 40
NULL_KEY_SPREAD = 4096


def left_join_spread_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, for 32-bit integer keys.

    A NULL key can never match, yet a shuffled join would send every such row to one
    partition.  Here each NULL-key row joins on a stand-in key derived from a hash of
    its columns, out of the range of real keys, so those rows spread over many tasks
    and still come out unmatched.  ``right_key`` must not be a column of ``left``.
    """
    spread = F.lit(NULL_KEY_BASE) + F.pmod(F.xxhash64(*left.columns), F.lit(NULL_KEY_SPREAD))
    lk = F.coalesce(F.col(left_key).cast("long"), spread)
    l = left.withColumn("_join_key", lk)
    r = right.withColumn("_join_key", F.col(right_key).cast("long")).drop(right_key)
    return l.join(r, "_join_key", "left").drop("_join_key")


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is among those of ``keys``, for many rows of which few are wanted.

    Only a hash of every row's key is shuffled.  The hashes that both sides have are stored,
    so Spark knows how few they are and can send them to the rows.  Rows of other keys with
    the same hash may come along, so join the result by the key itself.
    """
    hashed = F.xxhash64(key).alias("_key_hash")
    shared = staged(keys.select(hashed).join(rows.select(hashed), "_key_hash", "left_semi").distinct(), "shared-keys")
    return rows.withColumn("_key_hash", hashed).join(shared, "_key_hash", "left_semi").drop("_key_hash")
