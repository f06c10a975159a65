"""Expressions over event types. Types match exactly: 'View' and 'cart ' are unknown types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.numbers import percentage, to_cents
from shoptrail.schema import EVENT_DEDUP_KEY

# The steps of the shopping funnel and their keys in the warehouse.
EVENT_TYPE_IDS = {"view": 1, "cart": 2, "purchase": 3}
FUNNEL_STEPS = list(EVENT_TYPE_IDS)


def is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def map_event_type(mapping: dict[str, int]) -> Column:
    """Look up the row's event type in ``mapping``, returning null for unmapped types."""
    return F.coalesce(
        *[F.when(is_event_type(name), value) for name, value in mapping.items()]
    )


def event_hash() -> Column:
    """Return a 64-bit hash of a stored event. Includes null flags because xxhash64 skips nulls."""
    return F.xxhash64(*EVENT_DEDUP_KEY, *map(F.isnull, EVENT_DEDUP_KEY))


def count_event_type(event_type: str) -> Column:
    """Return an aggregate that counts rows of the given event type."""
    return F.count_if(is_event_type(event_type))


def revenue() -> Column:
    """Return the row's revenue: its price for a purchase, otherwise 0."""
    return F.when(is_event_type("purchase"), F.col("price")).otherwise(0.0)


def revenue_cents() -> Column:
    """Return ``revenue`` in whole cents."""
    return F.when(is_event_type("purchase"), to_cents(F.col("price"))).otherwise(0)


def funnel_counts() -> list[Column]:
    """Return ``view``, ``cart`` and ``purchase`` count aggregates, avoiding a pivot's extra shuffle."""
    return [count_event_type(step).alias(step) for step in FUNNEL_STEPS]


def purchase_conversion() -> Column:
    """Return purchases as a percentage of views plus carts, using the ``funnel_counts`` columns."""
    return percentage(F.col("purchase"), F.col("view") + F.col("cart"))


def activity_totals() -> list[Column]:
    """Return the ``events``, ``purchases`` and ``revenue`` aggregates."""
    return [
        F.count("*").alias("events"),
        count_event_type("purchase").alias("purchases"),
        F.sum(revenue()).alias("revenue"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregates that sum partial totals, preserving the column names."""
    return [F.sum(name).alias(name) for name in columns]
