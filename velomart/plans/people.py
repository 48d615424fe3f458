"""Counting people rather than accounts and days: distinct riders of any period, and accounts of one person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.sources.tables import TableStore

#: Registers of a day's summary, as a power of 2: 16 KB a day at most, for an error below 1%.
SUMMARY_SIZE = 14
#: Birthdays that stand for an unknown one.
PLACEHOLDER_BIRTHDAYS = ("1900-01-01",)


def store_daily_riders(store: TableStore, current: DataFrame, name: str = "daily_riders") -> None:
    """Store one summary of the riders of each day, whose size does not grow with their number."""
    ridden = current.where("rider_id is not null and started_at is not null")
    store.write(ridden.groupBy(F.to_date("started_at").alias("day")).agg(F.hll_sketch_agg("rider_id", SUMMARY_SIZE).alias("riders")), "gold", name)


def riders_between(store: TableStore, first: dt.date, last: dt.date, name: str = "daily_riders") -> int:
    """About how many different riders rode from ``first`` to ``last``, by the stored summaries alone."""
    days = store.read("gold", name).where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("riders"))).first()[0] or 0


def riders_in_periods(store: TableStore, name: str = "daily_riders") -> DataFrame:
    """(period, first_day, last_day, approx_riders) of every week, month and year with trips, by the stored summaries alone."""
    periods = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("first_day")) for p in ("week", "month", "year")]
    merged = store.read("gold", name).select(F.inline(F.array(*periods)), "riders").groupBy("period", "first_day") \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("approx_riders"))
    last = F.when(F.col("period") == "week", F.date_add("first_day", 6)).when(F.col("period") == "month", F.last_day("first_day")) \
        .otherwise(F.make_date(F.year("first_day"), F.lit(12), F.lit(31)))
    return merged.select("period", "first_day", last.alias("last_day"), "approx_riders")


def _normal(text: str) -> Column:
    """Lower case with single spaces; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), F.lit(""))


def _alike(one: Column, other: Column) -> Column:
    """Names that differ by one letter, or by two if they are long."""
    return F.levenshtein(one, other) <= F.when(F.least(F.length(one), F.length(other)) >= 8, 2).otherwise(1)


def likely_same_rider(riders: DataFrame) -> DataFrame:
    """(rider_id, other_rider_id): pairs of accounts that are probably one person's, the lower id first.

    Two accounts match if they share the birthday or the address and one of their names,
    and the other name is all but the same.  Only accounts that share such a detail together with
    a name are compared, so neither a common name nor a large house makes a large group.
    Accounts without a name, or with neither detail, match none.
    """
    born = F.when(~F.col("birthday").isin(*map(dt.date.fromisoformat, PLACEHOLDER_BIRTHDAYS)), F.col("birthday").cast("string"))
    people = riders.where("rider_id is not null").select("rider_id", _normal("first").alias("given"), _normal("last").alias("family"),
                                                         born.alias("born"), _normal("address").alias("home")).where("given is not null and family is not null")
    keys = F.array(*(F.struct(F.lit(f"{detail} {name}").alias("by"), F.col(detail).alias("detail"), F.col(name).alias("name"))
                     for detail in ("born", "home") for name in ("given", "family")))
    keyed = people.select("rider_id", "given", "family", F.inline(keys)).where("detail is not null").distinct()
    one, other = keyed.alias("a"), keyed.alias("b")
    met = one.join(other, ["by", "detail", "name"]).where("a.rider_id < b.rider_id")
    same = _alike(F.col("a.given"), F.col("b.given")) & _alike(F.col("a.family"), F.col("b.family"))
    return met.where(same).select(F.col("a.rider_id").alias("rider_id"), F.col("b.rider_id").alias("other_rider_id")).distinct()
