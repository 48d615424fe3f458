"""Recovering values that typing would lose, such as ``$9`` or a day-first date, and logging every repair."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions import parse_int32, parse_iso_date, strip_space
from velomart.functions.parsing import parse_day_first_timestamp
from velomart.plans.pipeline import SILVER_TYPERS, write_tables
from velomart.plans.quality import RAW_CONVERSIONS, parse_plain_decimal
from velomart.schemas import SILVER
from velomart.sources.tables import TableStore

BIKE_TYPES = ("classic_bike", "electric_bike", "docked_bike")


def _known_type(c: Column | str) -> Column:
    value = F.col(c) if isinstance(c, str) else c
    return F.when(value.isin(*BIKE_TYPES), value)


def _amount(text: Column) -> Column:
    """Without a $ right before the first digit, and with a decimal point for a comma before two last digits."""
    return F.regexp_replace(F.regexp_replace(text, r"^([^0-9]*)\$(?=[0-9])", "$1"), ",(?=[0-9]{2}$)", ".")


#: How the text of a lost value is rewritten, by the parser that refused it.
REPAIRS: dict[Callable, Callable[[Column], Column]] = {
    _known_type: F.lower,
    parse_day_first_timestamp: lambda text: F.regexp_replace(
        text, r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}:[0-9]{2}):[0-9]{2}([.][0-9]+)?$", "$3/$2/$1 $4"),
    parse_iso_date: lambda text: F.regexp_replace(text, "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1"),
    parse_int32: lambda text: F.regexp_replace(text, "[.]0+$", ""),
    parse_plain_decimal: _amount,
}


def _parsers(table: str) -> dict[str, Callable]:
    """The parser of every column whose values typing may lose."""
    found = {column: parse for column, parse in RAW_CONVERSIONS[table].items() if parse}
    return {"rideable_type": _known_type} | found if table == "trips" else found


def _lost(column: str, parse: Callable) -> Column:
    return F.col(column).isNotNull() & parse(column).isNull()


def _repaired(column: str, parse: Callable) -> Column:
    """The rewritten text of a lost value, null if it would be lost still."""
    text = REPAIRS.get(parse, lambda text: text)(strip_space(column))
    return F.when(parse(text).isNotNull(), text)


def repaired_table(raw: DataFrame, table: str) -> DataFrame:
    """``raw`` with every lost value that can be repaired in its repaired form; all else stays as it is."""
    return raw.withColumns({column: F.when(_lost(column, parse), F.coalesce(_repaired(column, parse), F.col(column))).otherwise(F.col(column))
                            for column, parse in _parsers(table).items()})


def repair_log(raw: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, raw_value, repaired_value, rows) of each distinct lost value, repaired or not; one scan."""
    entries = [F.when(_lost(column, parse), F.struct(F.lit(column).alias("column_name"), F.col(column).alias("raw_value"),
                                                     _repaired(column, parse).alias("repaired_value"))) for column, parse in _parsers(table).items()]
    return raw.select(F.inline(F.array_compact(F.array(*entries)))).groupBy("column_name", "raw_value", "repaired_value") \
        .agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "column_name", "raw_value", "repaired_value", "rows")


def repair_raw_exports(store: TableStore, exports: dict[str, DataFrame]) -> DataFrame:
    """Store the four exports as silver tables typed after repair, every row kept; the log of all lost values."""
    write_tables(store, "silver", {table: SILVER_TYPERS[table](repaired_table(raw, table)) for table, raw in exports.items()}, SILVER)
    logs = [repair_log(raw, table) for table, raw in exports.items()]
    result = logs[0]
    for log in logs[1:]:
        result = result.unionByName(log)
    return result
