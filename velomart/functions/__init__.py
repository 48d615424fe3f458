"""Column functions: strict text parsing and the warehouse's date and time arithmetic."""

from velomart.functions.parsing import (
    parse_day_first_timestamp,
    parse_float32,
    parse_flag,
    parse_int32,
    parse_iso_date,
    strip_space,
)
from velomart.functions.buckets import bucket_ranges
from velomart.functions.temporal import (
    age_years,
    duration_minutes,
    hour_of_day,
    hours_between,
    time_of_day,
    weekday_name,
)

__all__ = [
    "age_years", "bucket_ranges", "duration_minutes", "hour_of_day", "hours_between", "parse_day_first_timestamp",
    "parse_float32", "parse_flag", "parse_int32", "parse_iso_date", "strip_space",
    "time_of_day", "weekday_name",
]
