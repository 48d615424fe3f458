"""Holding DataFrames to declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast column i to the type of field i, keeping the input's column names and every row.

    Uses ``try_cast``: text Spark cannot convert becomes NULL rather than failing the job
    (Spark's own rules: surrounding spaces are ignored, '12.7' does not become an int).
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a schema of {len(schema.fields)} fields")
    return df.select(*(F.col(c).try_cast(f.dataType).alias(c) for c, f in zip(df.columns, schema.fields)))


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union by position of DataFrames of one column type, without repeats (one NULL survives)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out.distinct()
