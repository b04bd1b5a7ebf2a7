"""Parsing and formatting of game dates, save times and landing folder hour labels.

All timestamps are timezone-naive UTC. Spark's `date_format` and `date_trunc` are avoided because
they convert through the session time zone, which shifts times around daylight saving transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"


def to_timestamp_literal(value: datetime | None) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return F.lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def parse_date(name: str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    date_str = F.col(name)
    return F.when(date_str.rlike(rf"^{_DATE_PATTERN}\z"), date_str.try_cast("date"))


def day_key(name: str) -> Column:
    """Parse a column with `parse_date` and return it as a yyyyMMdd integer key."""
    return F.translate(parse_date(name).cast("string"), "-", "").cast("int")


def year_of(name: str) -> Column:
    return F.year(parse_date(name))


def month_of(name: str) -> Column:
    return F.month(parse_date(name))


def format_year_month(name: str) -> Column:
    """Parse a column with `parse_date` and format it as yyyy-MM."""
    return parse_date(name).cast("string").substr(1, 7)


def parse_save_time(name: str) -> Column:
    """Parse a timestamp in strict yyyy-MM-ddTHH:mm:ss.SSSZ format, returning null if invalid."""
    timestamp_str = F.col(name)
    matches_format = timestamp_str.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}Z\z")
    return F.when(matches_format, timestamp_str.substr(1, 23).try_cast("timestamp_ntz"))


def format_save_time(timestamp: Column) -> Column:
    """Format a timestamp in the app's save time format, yyyy-MM-ddTHH:mm:ss.SSSZ."""
    timestamp_str = F.translate(timestamp.cast("string"), " ", "T")
    milliseconds = F.rpad(timestamp_str.substr(21, 3), 3, "0")
    return F.concat(timestamp_str.substr(1, 19), F.lit("."), milliseconds, F.lit("Z"))


def floor_to_interval(timestamp_col: str, minutes: int) -> Column:
    """Round a timestamp down to the start of its tumbling window of length `minutes`."""
    return F.window(timestamp_col, f"{minutes} minutes")["start"]


def format_hour_label(timestamp_col: str) -> Column:
    """Format a timestamp as yyyyMMdd_HH, keeping sub-hour digits for exports not on the hour."""
    digits = F.translate(F.col(timestamp_col).cast("string"), " -:.", "_")
    return F.regexp_extract(digits, r"^(\d{8}_\d\d\d*?)0*$", 1)


def datetime_to_hour_label(hour: datetime) -> str:
    """Format a Python datetime the same way as `format_hour_label`."""
    return hour.strftime("%Y%m%d_%H") + hour.strftime("%M%S%f").rstrip("0")


def parse_hour_label(label: Column) -> Column:
    """Parse a label produced by `format_hour_label` into a timestamp."""
    return F.to_timestamp_ntz(F.rpad(label, 21, "0"), F.lit("yyyyMMdd_HHmmssSSSSSS"))
