import csv
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from velomart.schemas import BRONZE, LAYERS, SILVER
from velomart.sources.csv import scan_csv, scan_zipped_csv
from velomart.sources.tables import SchemaMismatch, TableStore

# Made-up trip records with awkward text: a comma, quotes, edge spaces, non-ASCII
# letters, an empty field and a short line.
ROWS = [
    ["T1", "classic_bike", "01/02/2021 08:00", "01/02/2021 08:10", "A,1", "B", "1"],
    ["T2", ' "quoted" ', "x", "", "Zürich  ", "", " 10 "],
    ["T2", ' "quoted" ', "x", "", "Zürich  ", "", " 10 "],
    ["T3", "docked_bike", "02/02/2021 23:50"],
]
EXPECTED = sorted([
    ("T1", "classic_bike", "01/02/2021 08:00", "01/02/2021 08:10", "A,1", "B", "1"),
    ("T2", ' "quoted" ', "x", None, "Zürich  ", None, " 10 "),
    ("T2", ' "quoted" ', "x", None, "Zürich  ", None, " 10 "),
    ("T3", "docked_bike", "02/02/2021 23:50", None, None, None, None),
], key=str)


def _csv_text(rows):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    for r in rows:
        w.writerow(r)
        buf.write("\n")
    return buf.getvalue()


def test_plain_csv_keeps_text_and_nulls_empty_fields(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text(_csv_text(ROWS).replace("\n\n", "\n"), encoding="utf-8")
    got = sorted((tuple(r) for r in scan_csv(spark, str(path), BRONZE["trips"]).collect()), key=str)
    assert got == EXPECTED


def test_zipped_csv_reads_every_archive_and_skips_blank_lines(spark, tmp_path):
    for i, chunk in enumerate((ROWS[:2], ROWS[2:])):
        with zipfile.ZipFile(tmp_path / f"part{i}.zip", "w") as z:
            z.writestr(f"part{i}.csv", _csv_text(chunk))
    df = scan_zipped_csv(spark, str(tmp_path / "*.zip"), BRONZE["trips"])
    assert df.schema == BRONZE["trips"]
    assert sorted((tuple(r) for r in df.collect()), key=str) == EXPECTED


def test_zipped_csv_goes_to_spark_by_columns_whatever_the_number_of_fields(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        z.writestr("a.csv", 'a,"b, ""c""",,d\n\n""\nshort\n1,2,3,4,5,6,7,8,9\n')
        z.writestr("empty.csv", "")
    df = scan_zipped_csv(spark, str(tmp_path / "*.zip"), BRONZE["trips"])
    assert "MapInArrow" in df._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, df.collect())) == [
        ("1", "2", "3", "4", "5", "6", "7"), ("a", 'b, "c"', None, "d", None, None, None), ("short", *[None] * 6)]


def test_zipped_csv_refuses_typed_schema(spark, tmp_path):
    with pytest.raises(ValueError):
        scan_zipped_csv(spark, str(tmp_path / "*.zip"), SILVER["trips"])


def test_table_store_versions_and_schema_guard(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    created = store.reset(LAYERS)
    assert len(created) == 15
    assert store.read("gold", "fact_trips").count() == 0
    assert store.read("silver", "riders").schema.fieldNames() == SILVER["riders"].fieldNames()
    one = spark.createDataFrame([("s1", "n", 1.0, 2.0)], "station_id string, name string, latitude float, "
                                                         "longitude float")
    store.write(one, "silver", "stations", SILVER["stations"])
    assert store.read("silver", "stations").count() == 1
    with pytest.raises(SchemaMismatch):
        store.write(one.withColumn("latitude", F.col("latitude").cast("double")), "silver", "stations",
                    SILVER["stations"])
    assert store.read("silver", "stations").count() == 1


def test_incomplete_version_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    store.write(spark.range(3), "silver", "t")
    partial = tmp_path / "wh" / "silver" / "t" / "v99999999999999999999-deadbeef"
    partial.mkdir()
    (partial / "part-0.parquet").write_bytes(b"not parquet")
    assert store.read("silver", "t").count() == 3
