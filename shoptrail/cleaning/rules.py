"""Rules to validate, deduplicate and transform raw events for the event store."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import utc_date
from shoptrail.months import Month
from shoptrail.operators.days import TASK_COLUMN
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.schema import CATEGORY_LEVELS, EVENT_FIELDS, STORE_COLUMNS

# Events missing any of these fields are rejected; the first missing field in this order is
# reported. Events without a type are retained because they still count as traffic.
MANDATORY_FIELDS = [
    "event_time",
    "product_id",
    "category_id",
    "price",
    "user_id",
    "user_session",
    "brand",
    "category_code",
]


def has_value(field: str) -> Column:
    """Check that a field is not null and, for price, not NaN. Empty strings count as values."""
    is_not_null = F.isnotnull(field)
    return is_not_null & ~F.isnan(field) if field == "price" else is_not_null


def is_complete() -> Column:
    return reduce(and_, map(has_value, MANDATORY_FIELDS))


def matches_month_number(month_number: Column | int) -> Column:
    """Match on the month number only, to retain events from clocks set to the wrong year."""
    return F.month(utc_date()) == month_number


def is_from_monthly_file(month: Month) -> Column:
    """Check whether a raw event came from the given month's file."""
    return (F.col("file_year") == month.year) & (F.col("file_month") == month.month)


def drop_duplicate_events(raw: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows on the nine event fields and ``group_cols``."""
    events = raw.select(*group_cols, *EVENT_FIELDS)
    if TASK_COLUMN not in group_cols:
        return events.distinct()
    # Duplicates co-located in a task need only one sort; ``distinct`` would build two hash tables.
    # Adding zero normalizes -0.0 to 0.0, as ``distinct`` does.
    events = events.withColumn("price", F.col("price") + 0.0)
    return top_n_per_group(events, [*EVENT_FIELDS, *group_cols], [TASK_COLUMN], 1).drop(
        "position"
    )


def filter_valid_events(raw: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return distinct, complete events. Incomplete rows are dropped first to avoid shuffling them."""
    return drop_duplicate_events(raw.filter(is_complete()), group_cols)


def category_levels() -> dict[str, Column]:
    """Extract the first four levels of the dot-separated ``category_code``; missing levels are null."""
    levels = F.split("category_code", r"\.", len(CATEGORY_LEVELS) + 1)
    return {name: F.get(levels, index) for index, name in enumerate(CATEGORY_LEVELS)}


def to_store_rows(events: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Split the category path into levels and add the date partition columns."""
    date = utc_date()
    partition_cols = {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
    }
    return events.withColumns({**category_levels(), **partition_cols}).select(
        *STORE_COLUMNS, *extra_cols
    )


def clean(
    raw: DataFrame, month_number: Column | int, file_key: Sequence[str] = ()
) -> DataFrame:
    """Return distinct, complete events matching the file's month number, in the store schema.

    If ``raw`` contains multiple files, ``file_key`` lists the columns that identify each file. Files
    are then cleaned independently, and those columns are included in the result.
    """
    in_month_events = raw.filter(matches_month_number(month_number))
    return to_store_rows(filter_valid_events(in_month_events, file_key), file_key)
