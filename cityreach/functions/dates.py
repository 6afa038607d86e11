"""Convert timestamps to UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_column) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp_column: str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp_column), "month")
