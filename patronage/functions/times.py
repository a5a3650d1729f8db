"""Date and time helpers. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MONTH = "unknown"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Passing a datetime to `F.lit` would shift it by the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds between two timestamp columns. `timestamp_diff` would include DST shifts."""
    return (F.col(end) - F.col(start)).cast("long")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(timestamp), "month")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_label_sql(column: str) -> str:
    """Return SQL for a month partition value, such as `2024-03`."""
    return (
        f"coalesce(left(CAST(CAST({column} AS DATE) AS STRING), 7), '{UNKNOWN_MONTH}')"
    )
