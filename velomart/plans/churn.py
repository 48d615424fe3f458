"""The risk that a rider takes no trip in the next two months, learnt from earlier riding."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.plans.silver import current_trips
from velomart.session import checkpoint_root

HORIZON_DAYS = 60
#: Days before the present at which riders are looked at for training: the same season of earlier years, as many more stay away in winter.
CUTOFFS = (364, 728, 1092)
#: Recent trips are counted over so many days.
SPANS = (30, 60, 120, 365)
_FEATURES = ["trips", "quiet", "known", "season", *(f"last_{days}" for days in SPANS)]


def _rides(raw_trips: DataFrame) -> DataFrame:
    """(rider_id, started_at, landed_at) of every current trip with both known; ``landed_at`` is when the trip was first heard of."""
    first = raw_trips.groupBy(F.col("trip_id").alias("_trip")).agg(F.min("landed_at").alias("_first"))
    trips = current_trips(raw_trips).where("rider_id is not null and started_at is not null")
    return trips.join(first, trips["trip_id"] == first["_trip"]).select("rider_id", "started_at", F.col("_first").alias("landed_at"))


def riders_as_of(rides: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Riding habits of every rider as they stood at each time in ``cutoffs`` (one column ``cutoff``, a few rows).

    Counts are combined before they are shuffled, so a rider with very many trips is no burden.
    """
    before = (F.unix_seconds("cutoff") - F.unix_seconds("started_at")) / 86400.0
    seen = rides.join(F.broadcast(cutoffs), (F.col("started_at") < F.col("cutoff")) & (F.col("landed_at") < F.col("cutoff"))).withColumn("_days", before)
    recent = [F.log1p(F.count_if(F.col("_days") <= days)).alias(f"last_{days}") for days in SPANS]
    year_ago = F.col("_days").between(364 - HORIZON_DAYS, 364)  # the same days of last year as those asked about
    return seen.groupBy("rider_id", "cutoff").agg(
        F.log1p(F.count("*")).alias("trips"), F.log1p(F.min("_days")).alias("quiet"), F.log1p(F.max("_days")).alias("known"),
        F.log1p(F.count_if(year_ago)).alias("season"), *recent)


def _with_outcome(riders: DataFrame, rides: DataFrame, name: str) -> DataFrame:
    """``riders`` with ``name``: no trip starts within the horizon after ``cutoff``."""
    cutoffs = riders.select("cutoff").distinct()
    after = F.col("started_at") < F.col("cutoff") + F.make_dt_interval(F.lit(HORIZON_DAYS))
    back = rides.join(F.broadcast(cutoffs), (F.col("started_at") >= F.col("cutoff")) & after).select("rider_id", "cutoff").distinct()
    return riders.join(back.withColumn("_back", F.lit(True)), ["rider_id", "cutoff"], "left").withColumn(name, F.col("_back").isNull()).drop("_back")


def _at(start: dt.datetime) -> Column:
    return F.timestamp_micros(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000))


def churn_risk(raw_trips: DataFrame, start: dt.datetime) -> DataFrame:
    """(rider_id, churn_probability, churned) for every rider seen before ``start`` (UTC).

    The model learns and scores on records that landed before ``start``; ``churned`` tells
    what came of it by all records.  With less than a year of riding there is nothing to
    learn from, and every rider has a probability of 0.5.
    """
    spark = raw_trips.sparkSession
    checkpoint_root(spark)
    known = _rides(raw_trips.where(F.col("landed_at") < _at(start))).checkpoint()
    now = spark.range(1).select(_at(start).alias("cutoff"))
    past = spark.range(1).select(F.explode(F.array(*(_at(start - dt.timedelta(days=days)) for days in CUTOFFS))).alias("cutoff"))
    asked = _with_outcome(riders_as_of(known, now), current_trips(raw_trips).where("rider_id is not null"), "churned")
    learnt = _with_outcome(riders_as_of(known, past), known, "_gone").withColumn("label", F.col("_gone").cast("double")).checkpoint()
    if learnt.isEmpty():
        return asked.select("rider_id", F.lit(0.5).alias("churn_probability"), "churned")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=_FEATURES, outputCol="_raw"), StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=200)]).fit(learnt)
    return model.transform(asked).select("rider_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
