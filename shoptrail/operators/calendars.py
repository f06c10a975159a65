"""Helpers for time series whose size is bounded by the date range rather than by event volume."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import HOUR, MICROS_PER_SECOND, add_seconds, utc_date
from shoptrail.functions.literals import array_literal


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> Column:
    """Collect the distinct dates into an array literal (at most 366 values per year)."""
    return array_literal(
        sorted(row[0] for row in df.select(date_col).distinct().collect()), "date"
    )


def time_ranges(
    df: DataFrame, start_col: str, end_col: str, margin: int = 0
) -> list[list[int]]:
    """Return sorted epoch-microsecond ranges covering all intervals, padded by ``margin`` seconds.

    Builds one range per start date, then merges ranges that are less than 12 hours apart.
    """
    earliest = add_seconds(F.min(start_col), -margin)
    latest = add_seconds(F.max(end_col), margin)
    daily = df.groupBy(utc_date(start_col)).agg(*map(F.unix_micros, (earliest, latest)))
    ranges = []
    for lower, upper in sorted(daily.select(daily[1], daily[2]).collect()):
        if ranges and lower - ranges[-1][1] < 12 * HOUR * MICROS_PER_SECOND:
            ranges[-1][1] = max(ranges[-1][1], upper)
        else:
            ranges.append([lower, upper])
    return ranges


def overlaps(
    start_col: str,
    end_col: str,
    ranges: list[list[int]],
    to_literal: Callable[[int], Column],
) -> Column:
    """Build a predicate that checks whether an interval overlaps any of ``ranges``.

    The predicate supports partition pruning and Parquet predicate pushdown. ``to_literal``
    converts a bound to a literal of the columns' type.
    """
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return overlaps(start_col, end_col, ranges[:mid], to_literal) | overlaps(
            start_col, end_col, ranges[mid:], to_literal
        )
    if not ranges:
        return F.lit(False)
    lower, upper = map(to_literal, ranges[0])
    return (F.col(end_col) >= lower) & (F.col(start_col) <= upper)


def instant(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def time_range_filter(
    df: DataFrame, start_col: str, end_col: str, margin: int = 0
) -> Column:
    """Build a filter that keeps at least the intervals within ``margin`` seconds of any in ``df``.

    On both sides, an interval runs from ``start_col`` to ``end_col``.
    """
    return overlaps(
        start_col, end_col, time_ranges(df, start_col, end_col, margin), instant
    )


def fill_missing_dates(
    series: DataFrame, keys: list[str], value_col: str, dates: Column
) -> DataFrame:
    """Ensure every key has a ``date_id`` row for each date in ``dates``, filling gaps with 0."""
    zeros = (
        series.select(*keys)
        .distinct()
        .select(*keys, F.explode(dates).alias("date_id"), F.lit(0).alias(value_col))
    )
    return (
        series.select(*keys, "date_id", value_col)
        .unionByName(zeros)
        .groupBy(*keys, "date_id")
        .agg(F.sum(value_col).alias(value_col))
    )


def with_previous_month(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Pair each key's metrics for a ``month_start`` with those of the previous month.

    All other columns are packed into the structs ``current`` and ``previous``; a struct is null
    if its month has no row. Unlike a self-join, this reads ``monthly`` once.
    """
    metrics = F.struct(
        *[name for name in monthly.columns if name not in (*keys, "month_start")]
    )
    month_offset = F.col("_age")
    return (
        monthly.withColumn("_age", F.explode(F.lit([0, 1])))
        .groupBy(*keys, F.add_months("month_start", month_offset).alias("month_start"))
        .agg(
            F.first(F.when(month_offset == 0, metrics), ignorenulls=True).alias(
                "current"
            ),
            F.first(F.when(month_offset == 1, metrics), ignorenulls=True).alias(
                "previous"
            ),
        )
    )
