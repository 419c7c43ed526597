"""Extract UTC calendar fields from a timestamp, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds, year

_SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts the UTC week."""
    return trunc(utc_day(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(instant), "month")


def utc_year(instant: Column | str) -> Column:
    return year(utc_day(instant))
