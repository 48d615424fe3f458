"""Erasing the personal data of riders who left long ago from every layer of a stored warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions import parse_int32
from velomart.operators.joins import left_join_spread_nulls
from velomart.schemas import LAYERS
from velomart.sources.tables import TableStore

PERSONAL = ("first", "last", "address", "birthday")
#: The tables that hold personal data, and which of their columns do.
HOLDERS = {("bronze", "riders"): PERSONAL, ("silver", "riders"): PERSONAL, ("gold", "dim_riders"): PERSONAL,
           ("gold", "fact_trips"): ("rider_age",)}


def closed_riders(riders: DataFrame, before: dt.date) -> DataFrame:
    """Ids of the riders whose every silver record has a known account end before ``before``."""
    ended = F.coalesce(F.col("account_end") < F.lit(before), F.lit(False))
    return riders.where("rider_id is not null").groupBy("rider_id").agg(F.every(ended).alias("_closed")) \
        .where("_closed").select("rider_id")


def erase_closed_accounts(store: TableStore, before: dt.date) -> DataFrame:
    """Store the affected tables anew without the closed riders' personal data.

    Names, addresses, birthdays and ages become NULL; ids, membership, account dates and
    the number of rows stay, so trips and payments remain countable.  Returns every stored
    table with its rows and the rows of closed riders.  Who is due follows from values that
    stay, so a stopped run is completed by running it again.  Superseded table versions
    still hold the data until the storage's retention policy removes them.
    """
    due = closed_riders(store.read("silver", "riders"), before).select(F.col("rider_id").alias("_due_id"), F.lit(True).alias("_due"))
    found = []
    for layer, tables in LAYERS.items():
        for name, schema in tables.items():
            table, erased = store.read(layer, name), F.lit(0).cast("long")
            if (layer, name) in HOLDERS:
                marked = left_join_spread_nulls(table.withColumn("_typed_id", parse_int32(F.col("rider_id").cast("string"))),
                                                due, "_typed_id", "_due_id")
                gone = F.coalesce("_due", F.lit(False))
                kept = [F.when(~gone, F.col(c)).alias(c) if c in HOLDERS[layer, name] else F.col(c) for c in schema.fieldNames()]
                erased = marked.agg(F.count_if(gone)).first()[0]
                store.write(marked.select(*kept), layer, name, schema)
                table, erased = store.read(layer, name), F.lit(erased)
            found.append(table.agg(F.count("*").alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows", erased.cast("long").alias("erased_rows")))
    result = found[0]
    for row in found[1:]:
        result = result.unionByName(row)
    return result
