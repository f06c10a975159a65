"""Date and time expressions in UTC.

They operate on Unix epoch offsets, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.literals import array_literal
from shoptrail.months import Month

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

# Maps each day part to the hours it covers.
DAY_PARTS = {
    "Morning": [6, 7, 8, 9, 10, 11],
    "Afternoon": [12, 13, 14, 15, 16, 17],
    "Evening": [18, 19, 20, 21],
    "Night": [22, 23, 0, 1, 2, 3, 4, 5],
}

# Day names in dayofweek order (1 = Sunday).
DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]

# The dayofweek values for Sunday and Saturday.
WEEKEND_DAYS = [1, 7]


def time_bucket(seconds: int, timestamp: Column | str = "event_time") -> Column:
    """Return the bucket index of ``timestamp``, using epoch-aligned buckets of width ``seconds``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str = "event_time") -> Column:
    return F.date_from_unix_date(time_bucket(DAY, timestamp).cast("int"))


def utc_hour(timestamp: Column | str = "event_time") -> Column:
    return F.pmod(time_bucket(HOUR, timestamp), F.lit(24)).cast("int")


def utc_month_start(timestamp: Column | str = "event_time") -> Column:
    return F.trunc(utc_date(timestamp), "month")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed ``seconds`` to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded towards negative infinity."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def day_name(date: Column | str) -> Column:
    """Return the English weekday name. Uses a lookup because formatting a date per fact row is slow."""
    return F.get(array_literal(DAY_NAMES, "string"), F.dayofweek(date) - 1)


def is_weekend(date: Column | str) -> Column:
    """Return 1 for Saturdays and Sundays, otherwise 0."""
    return F.dayofweek(date).isin(WEEKEND_DAYS).cast("int")


def day_part(hour: Column | str) -> Column:
    """Return the day part name for an hour from 0 to 23."""
    part_by_hour = {h: part for part, hours in DAY_PARTS.items() for h in hours}
    return F.get(array_literal([part_by_hour[h] for h in range(24)], "string"), hour)


def dates_of_month(month_start: Column) -> Column:
    """Return an array of all dates in the month."""
    return F.sequence(month_start, F.last_day(month_start))


def in_month_partition(month: Month) -> Column:
    """Return a partition filter for ``month``, enabling partition pruning on a partitioned store."""
    return (F.col("year") == month.year) & (F.col("month") == month.month)
