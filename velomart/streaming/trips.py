"""Streaming trip jobs: current trips, trips per station and hour, minutes per rider and day,
and late-arrival alerts.

One stream merges every micro-batch into the stored current trips and keeps what changes,
exactly once: +1 for a record that now counts, -1 for the one it replaces.  Running totals
are streams over these changes, whose sums lie in Spark's state store, so a correction
retracts what the trip had added before and a record of any lateness still reaches its
hour or day.

Progress, state, changes and totals of a stream lie together in its folder.  A stopped
stream goes on from there; a new folder starts anew from all that the source replays.
With many stations or riders, keep the state on disk: set ``spark.sql.streaming.stateStore.providerClass``
to Spark's RocksDB provider.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions import duration_minutes, hours_between, parse_day_first_timestamp, parse_int32
from velomart.plans.incremental import RAW_TRIP_COLUMNS, latest_records, typed
from velomart.plans.silver import TRIP_VERSION_ORDER, silver_trips
from velomart.session import staged

#: A change: the trip, +1 or -1, and the raw record that it adds or takes away.
_CHANGE = "trip_id string, sign int, landed_at timestamp, " + ", ".join(f"{c} string" for c in TRIP_VERSION_ORDER[1:])


def _changes(folder: str) -> str:
    return f"{folder}/changes/*"


def _trip_hashes(records: DataFrame) -> DataFrame:
    return records.select(F.xxhash64("trip_id").alias("_trip_hash"))


def _by_hash(records: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``records`` whose trips are not among ``hashes``, and the others."""
    hashed = records.withColumn("_trip_hash", F.xxhash64("trip_id"))
    return tuple(hashed.join(hashes, "_trip_hash", how).drop("_trip_hash") for how in ("left_anti", "left_semi"))


def _repeated(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Hashes of the trips that have several records in a micro-batch, or one there and one among the ``stored``."""
    counted = _trip_hashes(batch).groupBy("_trip_hash").count()
    if stored is None:
        repeated = counted.where("count > 1").select("_trip_hash")
    else:
        known = _trip_hashes(stored).withColumn("_known", F.lit(True))
        small = counted.hint("shuffle_hash")  # else every micro-batch would sort all stored hashes
        repeated = small.join(known, "_trip_hash", "left").where("count > 1 or _known").select("_trip_hash").distinct()
    return staged(repeated, "repeated-trips")


def _signed(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Changes that the records of a micro-batch make to the ``stored`` ones.

    Most trips have a single record, which is added as it is.  Only the records of the
    others are shuffled and compared.
    """
    repeated = _repeated(batch, stored)
    single, several = _by_hash(batch, repeated)
    record = F.struct(*TRIP_VERSION_ORDER)
    added = F.struct(F.lit(1).alias("sign"), F.col("_new").alias("record"))
    taken = F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("record"))
    new = latest_records(several).select("trip_id", record.alias("_new"))
    if stored is None:
        changes = new.select("trip_id", added.alias("_change"))
    else:
        old = latest_records(_by_hash(stored, repeated)[1]).select(F.col("trip_id").alias("_old_id"), record.alias("_old"))
        both = F.when(F.col("_old").isNull(), F.array(added)).otherwise(F.array(added, taken))
        changes = new.join(old, F.col("trip_id").eqNullSafe(F.col("_old_id")), "left").where("_old is null or _new > _old") \
            .select("trip_id", F.explode(both).alias("_change"))
    return single.select("trip_id", F.lit(1).alias("sign"), *TRIP_VERSION_ORDER) \
        .unionByName(changes.select("trip_id", "_change.sign", "_change.record.*"))


class RunningTotals(NamedTuple):
    """Sums over the current trips by ``keys``; ``project`` makes keys and signed measures of changes."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    project: Callable[[DataFrame], DataFrame]


def _station_hours(changes: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", parse_day_first_timestamp("started_at"))  # F.window would parse the text many times over
    return changes.select("start_station_id", hour.alias("window_start"), (hour + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                          F.col("sign").cast("long").alias("trips"))


def _rider_days(changes: DataFrame) -> DataFrame:
    started, ended = (parse_day_first_timestamp(c) for c in ("started_at", "ended_at"))
    minutes = F.coalesce(duration_minutes(started, ended).cast("long"), F.lit(0))
    return changes.select(parse_int32("rider_id").alias("rider_id"), F.to_date(started).alias("ride_date"),
                          F.col("sign").cast("long").alias("trips"), (minutes * F.col("sign")).alias("minutes"))


#: Trips started per station and clock hour.
STATION_HOURS = RunningTotals("station-hours", ("start_station_id", "window_start", "window_end"), ("trips",), _station_hours)
#: Trips and known minutes per rider and start date.
RIDER_DAYS = RunningTotals("rider-days", ("rider_id", "ride_date"), ("trips", "minutes"), _rider_days)


def _finish(query, available_now: bool):
    if available_now:
        query.awaitTermination()
    return query


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def run_trip_changes(raw_stream: DataFrame, folder: str, available_now: bool = True):
    """Keep current trips from ``raw_stream``; with ``available_now``, up to the records there are.

    The changes of a micro-batch appear at once, when their finished folder gets its name.
    A batch that is repeated after a stop finds them there and adds nothing.  The records
    of a batch are read several times, so ``raw_stream`` must give the same ones each time.
    """
    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        target, made = path(f"{folder}/changes/{epoch:012d}"), path(f"{folder}/unfinished/{uuid.uuid4().hex}")
        files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(target):
            return
        stored = spark.read.schema(_CHANGE).parquet(_changes(folder)).where("sign = 1") if files.exists(target.getParent()) else None
        _signed(batch, stored).write.parquet(made.toString())
        files.mkdirs(target.getParent())
        if not files.rename(made, target):
            raise OSError(f"cannot name {target}")

    writer = raw_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder}/changes-progress")
    return _finish(_trigger(writer, available_now).start(), available_now)


def run_totals(spark: SparkSession, folder: str, totals: RunningTotals, available_now: bool = True):
    """Keep ``totals`` over the changes that ``run_trip_changes`` has begun to store in ``folder``.

    Each micro-batch appends the new totals of the keys it touched.  A batch that is
    repeated after a stop appends equal rows again, which readers see as one.
    """
    def append(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{folder}/{totals.name}")

    rows = totals.project(spark.readStream.schema(_CHANGE).parquet(_changes(folder))).dropna(subset=list(totals.keys))
    sums = rows.groupBy(*totals.keys).agg(*(F.sum(m).alias(m) for m in totals.measures))
    writer = sums.writeStream.outputMode("update").foreachBatch(append) \
        .option("checkpointLocation", f"{folder}/{totals.name}-progress")
    return _finish(_trigger(writer, available_now).start(), available_now)


def read_current_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver view of the streamed current trips, one row per trip id.

    A trip that no change has taken away was added once, so only the others are compared.
    """
    changes = spark.read.schema(_CHANGE).parquet(_changes(folder))
    replaced = staged(_trip_hashes(changes.where("sign = -1")).distinct(), "replaced-trips")
    single, several = _by_hash(changes.where("sign = 1").select(*RAW_TRIP_COLUMNS), replaced)
    return typed(single.unionByName(latest_records(several)))


def read_totals(spark: SparkSession, folder: str, totals: RunningTotals) -> DataFrame:
    """The latest totals of every key that still has trips."""
    newest = F.max_by(F.struct(*totals.measures), "epoch").alias("_newest")
    return spark.read.parquet(f"{folder}/{totals.name}").groupBy(*totals.keys).agg(newest) \
        .select(*totals.keys, "_newest.*").where("trips <> 0")


def late_trip_alerts(raw_stream: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Records whose typed ``ended_at`` lies more than ``late_hours`` before ``landed_at``.

    Stateless: each record is judged on its own, so it streams with no state at all.
    """
    t = silver_trips(raw_stream, keep_landed_at=True)
    lag = hours_between("ended_at", "landed_at")
    return t.where(F.col("ended_at").isNotNull() & (lag > late_hours)) \
        .select("trip_id", "ended_at", "landed_at", lag.alias("hours_late"))


def run_late_trip_alerts(raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Write alerts to a Parquet sink (exactly once through the sink's commit log)."""
    writer = late_trip_alerts(raw_stream).writeStream.format("parquet") \
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
