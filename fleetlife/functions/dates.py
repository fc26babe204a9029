"""Date expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_column) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp_column: str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp column."""
    day = utc_date(timestamp_column)
    return date_sub(day, weekday(day))
