"""Cutting vector tables into blocks that fit a task, and meeting blocks of queries with them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components in one block of vectors; a block takes eight bytes for each.
BLOCK_VALUES = 1 << 19


def usable(vector: str) -> Column:
    """Whether ``vector`` is an array of one or more finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id long, vector array<double>, dim) of the usable rows; a repeated row counts once."""
    return table.where(usable(vector) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("dim")).distinct()


def blocks_needed(vectors: DataFrame, values: int = BLOCK_VALUES) -> int:
    """How many blocks of about ``values`` components the vectors fill."""
    return 1 + (vectors.agg(F.sum("dim")).first()[0] or 0) // values


def in_block(blocks: int) -> Column:
    """The block of a vector: a hash of the whole row, so that a frequent id or vector spreads."""
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int")


def every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    """A column of equally long arrays as a matrix with a row for each."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def meet(queries: DataFrame, query_blocks: int, shards: DataFrame, shard_blocks: int,
         search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search(queries, shard)`` for each block of queries and each shard, one task call per pair.

    ``shards`` has a column ``shard`` below ``shard_blocks``.  Both sides are sent by key,
    so a task holds one block of each however many there are.
    """
    asked = queries.withColumn("part", in_block(query_blocks)).withColumn("shard", every_block(shard_blocks))
    offered = shards.withColumn("part", every_block(query_blocks))
    keys = ("dim", "shard", "part")
    return asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(search, schema)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller vec_id, ranked from 1."""
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
