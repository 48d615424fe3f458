"""How the jobs are planned, where a plan decides whether they can grow."""

from velomart import queries as q
from velomart.operators.joins import rows_with_keys
from velomart.plans.release import open_trip_data
from velomart.plans.warehouse import current


def test_facts_do_not_meet_by_bike_type(spark, sf001):
    """A type holds half of all trips, so a shuffle by it would send them to one task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = q.fact_trips(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [rideable_type" in plan and "SortMergeJoin [rideable_type" not in plan


def test_open_data_groups_trips_once(spark, sf001):
    plan = open_trip_data(current(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan  # only stored groups are left to read


def test_wanted_rows_are_found_without_a_shuffle_of_the_others(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int")
    found = rows_with_keys(rows, spark.createDataFrame([("a",), ("a",), ("c",)], "key string"), "key")
    assert sorted(r.value for r in found.collect()) == [1, 2]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
