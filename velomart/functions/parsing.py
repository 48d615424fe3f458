"""Strict parsing of raw export text into typed columns.

Every parser returns NULL, never an error, for text it does not accept, so a typed
table keeps every raw row.  A pattern guard runs before each conversion so that the
accepted layouts are exactly the documented ones, whatever the session's ANSI mode.
All of them are built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, as Java regular expressions over the text with its surrounding
# white space removed (the timestamp layout is matched as it stands).
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_TIMESTAMP_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"
DAY_FIRST_TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm"

# Membership flag spellings, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed around numbers, dates and flags: the characters of Java's \s.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c: Column | str) -> Column:
    """The text without leading and trailing white space (space, tab, line breaks, form feed)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_int32(c: Column | str) -> Column:
    """Optional sign and decimal digits, surrounding white space ignored, within 32 bits."""
    s = strip_space(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_float32(c: Column | str, exponent: bool = True) -> Column:
    """A decimal number (optional sign and fraction; an exponent unless ``exponent`` is
    False) as the nearest 32-bit float."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN if exponent else PLAIN_DECIMAL_PATTERN), s.try_cast("float"))


def parse_iso_date(c: Column | str) -> Column:
    """A real calendar date written yyyy-MM-dd; impossible dates and other layouts give NULL."""
    s = strip_space(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def parse_day_first_timestamp(c: Column | str) -> Column:
    """Wall-clock text dd/MM/yyyy HH:mm, every field zero-padded, read in the session zone."""
    s = _col(c)
    return F.when(
        s.rlike(DAY_FIRST_TIMESTAMP_PATTERN),
        F.try_to_timestamp(s, F.lit(DAY_FIRST_TIMESTAMP_FORMAT)),
    )


def parse_flag(c: Column | str) -> Column:
    """Yes/no text to boolean: true/t/yes/y/1 and false/f/no/n/0, case and spaces ignored."""
    s = F.lower(strip_space(c))
    return (
        F.when(s.isin(*TRUE_WORDS), F.lit(True))
        .when(s.isin(*FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
