"""UTC date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def date_from_epoch(seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in ``time_zone``."""
    if time_zone != "UTC":
        seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone)
        )
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int"))


def hour_from_epoch(seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return F.floor(F.pmod(seconds, DAY_SECONDS) / HOUR_SECONDS).cast("int")


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def is_weekend(date: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return iso_weekday(date) >= 6


def year_month(date: Column | str) -> Column:
    """Return the year and month as a ``yyyyMM`` integer, such as 202301."""
    return F.year(date) * 100 + F.month(date)
