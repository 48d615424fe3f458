"""Sessionisation that splits a hot key's timeline instead of sorting it in one task.

Events of one entity are chained into a session while each starts no more than ``gap``
after the latest end seen so far.  A window partitioned by entity alone would sort an
entity's whole history in one task; here the history is cut into calendar-month
buckets, each bucket is sessionised on its own, and the latest end carried in from
earlier buckets (a small per-entity, per-bucket aggregate) links sessions across the
cuts.  The result is exact and equals the single-window definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, entity: str, start: str, end: str, tie: str, gap_seconds: int) -> DataFrame:
    """Adds ``session_no`` (1, 2, ... per entity, in time order) to every event row.

    Requires ``end >= start`` on every row, so the latest end so far always belongs to
    the current session.
    """
    bucket = F.date_trunc("month", F.col(start))
    ev = df.withColumn("_bucket", bucket)
    order = Window.partitionBy(entity, "_bucket").orderBy(F.col(start), F.col(tie))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_local_max_end", F.max(end).over(before))

    per_bucket = ev.groupBy(entity, "_bucket").agg(F.max(end).alias("_bucket_max_end"))
    prior = Window.partitionBy(entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(entity, "_bucket", F.max("_bucket_max_end").over(prior).alias("_carried_end"))

    ev = ev.join(carried, [entity, "_bucket"], "left")
    latest = F.greatest(F.col("_local_max_end"), F.col("_carried_end"))
    opens = F.when(latest.isNull() | (F.unix_seconds(F.col(start)) > F.unix_seconds(latest) + gap_seconds), 1) \
        .otherwise(0)
    ev = ev.withColumn("_opens", opens)
    ev = ev.withColumn("_local_no", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    opened = ev.groupBy(entity, "_bucket").agg(F.sum("_opens").alias("_opened"))
    offsets = opened.select(
        entity, "_bucket",
        F.coalesce(F.sum("_opened").over(prior), F.lit(0)).alias("_offset"),
    )
    ev = ev.join(offsets, [entity, "_bucket"], "left")
    return ev.withColumn("session_no", (F.col("_offset") + F.col("_local_no")).cast("long")) \
        .drop("_bucket", "_local_max_end", "_carried_end", "_opens", "_local_no", "_offset")
