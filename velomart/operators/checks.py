"""Data-quality checks as DataFrames.

Each check returns one row ``(subject, kind, observed, expected, passed)`` computed by
an aggregate on the executors; only that row ever reaches Spark's driver.  Checks union
into one report that Spark evaluates as a single job, and a failing check never stops
the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REPORT_COLUMNS = ("subject", "kind", "observed", "expected", "passed")


def _row(df: DataFrame, subject: str, kind: str, observed: Column, expected: str, passed: Column) -> DataFrame:
    return df.select(
        F.lit(subject).alias("subject"), F.lit(kind).alias("kind"),
        observed.cast("string").alias("observed"), F.lit(expected).alias("expected"),
        F.coalesce(passed, F.lit(False)).alias("passed"))


def _const(df: DataFrame, subject: str, kind: str, observed: str, expected: str, passed: bool) -> DataFrame:
    one = df.sparkSession.range(1)
    return _row(one, subject, kind, F.lit(observed), expected, F.lit(passed))


def check_row_count(df: DataFrame, subject: str, expected: int) -> DataFrame:
    """The number of rows equals ``expected``."""
    n = df.agg(F.count(F.lit(1)).alias("n"))
    return _row(n, subject, "rows", F.col("n"), str(expected), F.col("n") == expected)


def check_max_rows(df: DataFrame, subject: str, limit: int) -> DataFrame:
    """The number of rows is at most ``limit``."""
    n = df.agg(F.count(F.lit(1)).alias("n"))
    return _row(n, subject, "max_rows", F.col("n"), str(limit), F.col("n") <= limit)


def check_distinct_rows(df: DataFrame, subject: str, expected: int) -> DataFrame:
    """The number of distinct whole rows (NULLs comparing equal) equals ``expected``."""
    n = df.distinct().agg(F.count(F.lit(1)).alias("n"))
    return _row(n, subject, "distinct_rows", F.col("n"), str(expected), F.col("n") == expected)


def check_domain(df: DataFrame, subject: str, column: str, allowed: list) -> DataFrame:
    """Every value of ``column`` is in ``allowed``; NULL fails, an empty table passes."""
    bad = df.agg(F.count_if(~F.coalesce(F.col(column).isin(*allowed), F.lit(False))).alias("bad"))
    return _row(bad, subject, "domain", F.col("bad"), "0", F.col("bad") == 0)


def check_no_rows(df: DataFrame, subject: str, rule: str, predicate: Column) -> DataFrame:
    """No row satisfies ``predicate`` (a rule breach, such as a rider younger than 5)."""
    bad = df.agg(F.count_if(predicate).alias("bad"))
    return _row(bad, subject, rule, F.col("bad"), "0", F.col("bad") == 0)


def check_column_count(df: DataFrame, subject: str, expected: int) -> DataFrame:
    """The number of columns equals ``expected`` (known from the schema, no job)."""
    n = len(df.columns)
    return _const(df, subject, "columns", str(n), str(expected), n == expected)


def schema_text(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def schema_matches(actual: StructType, declared: StructType, nullability: bool = False) -> bool:
    """Names, order and types agree; nullability only when asked."""
    if len(actual.fields) != len(declared.fields):
        return False
    for a, d in zip(actual.fields, declared.fields):
        if a.name != d.name or a.dataType != d.dataType:
            return False
        if nullability and a.nullable != d.nullable:
            return False
    return True


def check_schema(df: DataFrame, subject: str, declared: StructType) -> DataFrame:
    """Column names, order and types equal the declaration (nullability ignored)."""
    ok = schema_matches(df.schema, declared)
    return _const(df, subject, "schema", schema_text(df.schema), schema_text(declared), ok)


def check_value_at(df: DataFrame, subject: str, kind: str, order: str, position: int, column: str,
                   expected) -> DataFrame:
    """The value of ``column`` in row ``position`` (1-based) by ``order`` equals ``expected``.

    Row ``position`` is found with a top-``position`` selection, which Spark evaluates
    per partition before merging, so the whole table is never sorted in one task.
    """
    top = df.orderBy(F.col(order).asc_nulls_first()).limit(position)
    nth = top.agg(F.max_by(F.col(column), F.col(order)).alias("v"), F.count(F.lit(1)).alias("n"))
    value = F.when(F.col("n") == position, F.col("v"))
    return _row(nth, subject, kind, value, str(expected), value == F.lit(expected))


def union_checks(checks: list[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
