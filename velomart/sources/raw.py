"""Reading the raw exports as delivered in columnar form (one Parquet table per entity)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("trips", "stations", "riders", "payments")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The raw export ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
