"""Session settings the warehouse relies on.

Trip times carry no time zone, so every parse, date cut and duration is done in UTC
to keep daylight-saving shifts out of the results.  Adaptive execution is switched on
so that Spark can coalesce small shuffle partitions and split skewed join partitions
(one start station holds about a tenth of all trips; a single rider or station may
hold far more on real data).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_warehouse_conf(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every warehouse job assumes (UTC, adaptive execution)."""
    for key, value in WAREHOUSE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables, set for ``checkpoint()`` too.

    The cluster names it in ``spark.checkpoint.dir``.  A session without that setting
    keeps the checkpoint folder it already has, or else gets a new one under the
    warehouse folder, which every executor can reach.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or context.getCheckpointDir()
    if root is None:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints-{uuid.uuid4().hex[:12]}"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's intermediate table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as an intermediate table and read back: computed once, compact, and of a size that Spark knows."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
