"""Labelling values by ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_ranges(c: Column, ranges: list[tuple[object, object, object]], default: object) -> Column:
    """The label of the first inclusive (low, high, label) range holding ``c``;
    anything else, NULL included, gets ``default``."""
    out = None
    for low, high, label in ranges:
        cond = c.between(low, high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
