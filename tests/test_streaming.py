import datetime as dt

from pyspark.sql import functions as F

from oracle import assert_same_rows
from velomart.plans.incremental import RAW_TRIP_COLUMNS
from velomart.plans.star_sql import CURRENT_TRIPS_SQL, statement
from velomart.sources.raw import read_raw
from velomart.streaming import trips as streams

HOURLY_SQL = statement("""
SELECT start_station_id, date_trunc('hour', started_at) AS window_start,
       date_trunc('hour', started_at) + INTERVAL 1 HOUR AS window_end, count(*) AS trips
FROM current_trips WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2""")

DAILY_SQL = statement("""
SELECT rider_id, CAST(started_at AS DATE) AS ride_date, count(*) AS trips,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS minutes
FROM current_durations WHERE rider_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2""")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_survives_restart_retracts_corrections_and_can_start_anew(spark, sf001, tmp_path):
    trips = read_raw(spark, sf001, "trips").select(*RAW_TRIP_COLUMNS)
    lo, hi = trips.agg(F.min("landed_at"), F.max("landed_at")).first()
    cut = lo + (hi - lo) / 2
    src = str(tmp_path / "src")

    def run(folder):
        streams.run_trip_changes(_stream(spark, src, trips.schema), folder)
        for totals in (streams.STATION_HOURS, streams.RIDER_DAYS):
            streams.run_totals(spark, folder, totals)

    resumed, anew = str(tmp_path / "resumed"), str(tmp_path / "anew")
    trips.where(F.col("landed_at") <= cut).repartitionByRange(2, "landed_at").write.parquet(src)
    run(resumed)
    trips.where(F.col("landed_at") > cut).repartitionByRange(2, "landed_at").write.mode("append").parquet(src)
    run(resumed)
    run(anew)
    for folder in (resumed, anew):
        assert_same_rows(streams.read_current_trips(spark, folder), CURRENT_TRIPS_SQL, sf001)
        assert_same_rows(streams.read_totals(spark, folder, streams.STATION_HOURS), HOURLY_SQL, sf001)
        assert_same_rows(streams.read_totals(spark, folder, streams.RIDER_DAYS), DAILY_SQL, sf001)


def test_a_repeated_batch_adds_nothing_and_trips_need_no_state(spark, sf001, tmp_path):
    trips = read_raw(spark, sf001, "trips").select(*RAW_TRIP_COLUMNS)
    src, folder = str(tmp_path / "src"), str(tmp_path / "stream")
    trips.repartitionByRange(2, "landed_at").write.parquet(src)
    query = streams.run_trip_changes(_stream(spark, src, trips.schema), folder)
    assert not query.lastProgress["stateOperators"]
    for name in ("1", ".1.crc"):  # as if the stream had stopped before it noted that the batch was done
        (tmp_path / "stream" / "changes-progress" / "commits" / name).unlink(missing_ok=True)
    streams.run_trip_changes(_stream(spark, src, trips.schema), folder)
    streams.run_totals(spark, folder, streams.STATION_HOURS)
    assert_same_rows(streams.read_totals(spark, folder, streams.STATION_HOURS), HOURLY_SQL, sf001)


def test_only_trips_with_several_records_are_compared(spark, tmp_path, monkeypatch):
    def landed(day, *records):
        rows = [(trip, "classic", f"01/02/2023 08:{minute}", "01/02/2023 09:00", "s", "t", "7", dt.datetime(2023, 2, day)) for trip, minute in records]
        types = ", ".join(f"{c} {'timestamp' if c == 'landed_at' else 'string'}" for c in RAW_TRIP_COLUMNS)
        return spark.createDataFrame(rows, types).coalesce(1)

    compared, latest = [], streams.latest_records

    def watched(records):
        compared.append({r.trip_id for r in records.select("trip_id").collect()})
        return latest(records)

    monkeypatch.setattr(streams, "latest_records", watched)
    src, folder = str(tmp_path / "src"), str(tmp_path / "stream")
    for batch in (landed(2, ("a", 10), ("b", 10), ("b", 20), ("c", 10), (None, 10)), landed(3, ("a", 30), ("d", 10), (None, 30))):
        batch.write.mode("append").parquet(src)
        streams.run_trip_changes(_stream(spark, src, batch.schema), folder)
    current = {r.trip_id: r.started_at.minute for r in streams.read_current_trips(spark, folder).collect()}
    assert current == {"a": 30, "b": 20, "c": 10, "d": 10, None: 30}
    assert compared == [{"b"}, {"a", None}, {"a", None}, {"a", None}]  # the first batch; stored and new ones of the second; the reader's


def test_hourly_totals_parse_a_start_only_a_few_times(spark, sf001):
    changes = read_raw(spark, sf001, "trips").withColumn("sign", F.length("trip_id"))
    rows = streams.STATION_HOURS.project(changes).dropna(subset=list(streams.STATION_HOURS.keys))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp") <= 6


def test_late_alerts_stream(spark, sf001, tmp_path):
    trips = read_raw(spark, sf001, "trips").select(*RAW_TRIP_COLUMNS)
    src = str(tmp_path / "src")
    trips.repartition(4).write.parquet(src)
    sink = str(tmp_path / "alerts")
    streams.run_late_trip_alerts(_stream(spark, src, trips.schema), sink, str(tmp_path / "ckpt"))
    sql = statement("""
SELECT trip_id, ended_at, landed_at, (epoch_us(landed_at) - epoch_us(ended_at)) / 3600000000.0 AS hours_late
FROM silver_trips_landed
WHERE ended_at IS NOT NULL AND (epoch_us(landed_at) - epoch_us(ended_at)) / 3600000000.0 > 24""")
    assert_same_rows(spark.read.parquet(sink), sql, sf001)
