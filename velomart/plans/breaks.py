"""When a station's share of all trips changed lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weeks that a period lasts at least, and what a cut costs beside the noise of the shares.
MIN_WEEKS, CUT_COST = 8, 1.5


def weekly_shares(current: DataFrame) -> DataFrame:
    """(station_id, week, share): each start station's share of all trips in every week with trips, for stations with a trip a week on average.

    Weeks are numbered by their Monday.  A week without a trip from the station has a share of 0.
    """
    started = current.where("started_at is not null").groupBy(F.trunc("started_at", "week").alias("week"), F.col("start_station_id").alias("station_id")) \
        .agg(F.count("*").alias("n"))
    weeks = started.groupBy("week").agg(F.sum("n").alias("all"))
    n_weeks = weeks.agg(F.count("*").alias("weeks"))
    judged = started.where("station_id is not null").groupBy("station_id").agg(F.sum("n").alias("_total")).join(F.broadcast(n_weeks)) \
        .where("_total >= weeks").select("station_id")
    # One row for each week: a few hundred in all, whatever the number of trips.
    return judged.join(F.broadcast(weeks)).join(started, ["station_id", "week"], "left") \
        .select("station_id", "week", (F.coalesce("n", F.lit(0)) / F.col("all")).alias("share"))


def cut_into_periods(values: np.ndarray, least: int = MIN_WEEKS, cost: float = CUT_COST) -> list[int]:
    """Where each period begins, so that deviations from the periods' means and the cost of cuts are least together.

    A cut costs ``cost`` * ln(n) times the mean squared difference of neighbours.  Of equal
    sums, fewer periods count, then earlier cuts.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    each = cost * np.log(n) * np.mean(np.diff(values) ** 2)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values - values.mean(), (values - values.mean()) ** 2))
    # For each number of weeks: the least sum, and where its periods begin.  Sums that differ by rounding alone are equal.
    least_sum, begins = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    least_sum[0] = 0.0
    for end in range(least, n + 1):
        first = np.arange(end - least + 1)
        inside = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = least_sum[first] + inside + np.where(first > 0, each, 0.0)
        least_sum[end] = total.min()
        tied = np.flatnonzero(total <= least_sum[end] + 1e-12 * squares[n])
        begins[end] = min(([*begins[i], int(i)] for i in tied), key=lambda found: (len(found), found))
    return begins[n]


def demand_breaks(shares: DataFrame) -> DataFrame:
    """(station_id, first_week, last_week, mean_share): the periods between lasting changes of each station's share.

    A station has one row a week, so its history is short however many trips it sees.
    """
    def cut(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("week", ignore_index=True)
        starts = cut_into_periods(table["share"].to_numpy())
        ends = [*starts[1:], len(table)]
        return pd.DataFrame({"station_id": table["station_id"][0], "first_week": table["week"][starts].to_list(), "last_week": table["week"][[e - 1 for e in ends]].to_list(),
                             "mean_share": [table["share"][a:b].mean() for a, b in zip(starts, ends)]})

    return shares.groupBy("station_id").applyInPandas(cut, "station_id string, first_week date, last_week date, mean_share double")
