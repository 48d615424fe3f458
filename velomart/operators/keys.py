"""Dense surrogate keys: 1..N over the distinct values of one or more columns, in value order.

Two plans give the same keys.  ``dense_keys`` numbers a set known to stay small (bike
types, minutes of the day, calendar dates) with one global window after a
de-duplicating aggregate, which Spark evaluates on a single partition.
``dense_keys_at_scale`` numbers an unbounded set (every trip id) without ever putting
it in one task: it range-partitions the distinct values, sorts each range, stores that
layout with a reliable checkpoint, counts each range and adds each range's cumulative
offset.  Keys depend only on the set of values, never on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.session import checkpoint_root

# Lower bits of monotonically_increasing_id() that hold the record number within a partition.
_RECORD_BITS = 33


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def dense_keys(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Number the distinct rows of ``cols`` 1..N ascending, NULL first, as an int ``key``.

    For value sets of bounded size only: the numbering window runs in one partition.
    """
    distinct = df.select(*cols).distinct()
    numbered = distinct.withColumn(key, F.row_number().over(Window.orderBy(*_asc(cols))).cast("int"))
    return numbered.select(key, *cols)


def dense_keys_at_scale(df: DataFrame, col: str, key: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``col`` 1..N ascending (NULL first) as a bigint ``key``.

    Scales with the number of values: a range shuffle, a sort within each range, and a
    broadcast of one offset per range (bounded by ``partitions``).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.select(col).distinct()
        .repartitionByRange(n, F.col(col).asc_nulls_first())
        .sortWithinPartitions(F.col(col).asc_nulls_first())
    )
    # A reliable checkpoint fixes which range every value fell into and its position,
    # so the counts and the numbering below read the very same layout.
    ordered = ordered.checkpoint(eager=True)
    positioned = ordered.select(
        col,
        F.spark_partition_id().alias("_range"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))).alias("_pos"),
    )
    sizes = positioned.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per range partition: a size bound fixed by ``n``, so it is safe to broadcast.
    keyed = positioned.join(F.broadcast(offsets), "_range")
    return keyed.select((F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(key), col)
