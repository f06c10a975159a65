"""Denormalized views that join facts to their dimensions.

To avoid fan-out, products are joined on both key columns and categories use one path each.
Date, hour and type attributes are derived from the event itself and need no join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.dates import day_name, day_part, utc_date, utc_hour
from shoptrail.functions.events import (
    FUNNEL_STEPS,
    count_event_type,
    is_event_type,
    revenue,
    sum_columns,
)
from shoptrail.functions.numbers import percentage
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.joins import LookupTable, lookup_join
from shoptrail.schema import CATEGORY_LEVELS, PRODUCT_KEY, TOP_CATEGORY
from shoptrail.star.dimensions import category_paths, dim_product


def _aggregate_listings(events: DataFrame) -> DataFrame:
    """Materialize event counts by product and category attributes, so dimensions share one scan."""
    return materialize(
        events.groupBy(*PRODUCT_KEY, "brand", "price", *CATEGORY_LEVELS).count()
    )


def _products_with_paths(listings: DataFrame) -> DataFrame:
    """Pre-join the product and category dimensions, so that the facts need only one join."""
    return lookup_join(dim_product(listings), category_paths(listings), ["category_id"])


def star_view(events: DataFrame) -> DataFrame:
    """Enrich every event with the attributes of all five dimensions."""
    facts = events.select(
        utc_date().alias("date_id"),
        utc_hour().alias("hour"),
        "user_id",
        *PRODUCT_KEY,
        F.when(is_event_type(*FUNNEL_STEPS), F.col("event_type")).alias(
            "event_type_name"
        ),
        revenue().alias("revenue"),
    )
    listings = _aggregate_listings(events)
    product_lookup = LookupTable(_products_with_paths(listings), PRODUCT_KEY)
    return product_lookup.attach_counted(facts, listings).select(
        "date_id",
        day_name("date_id").alias("day_name"),
        "hour",
        day_part("hour").alias("hour_group"),
        "user_id",
        *PRODUCT_KEY,
        "event_type_name",
        "brand",
        F.col("price").alias("product_price"),
        *CATEGORY_LEVELS,
        "revenue",
    )


def hourly_brand_funnel(events: DataFrame) -> DataFrame:
    """Aggregate funnel metrics by date, hour and the dimensions' brand and top-level category.

    Revenue uses the dimension's mean price, and is null for groups with no purchases.
    Events are pre-aggregated by hour before the join, which limits skew from popular products.
    """
    time_cols = [utc_date().alias("date_id"), utc_hour().alias("hour")]
    count_exprs = {f"{step}_count": count_event_type(step) for step in FUNNEL_STEPS}
    hourly_counts = events.groupBy(*time_cols, *PRODUCT_KEY).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    products = _products_with_paths(_aggregate_listings(events)).drop(
        *CATEGORY_LEVELS[1:]
    )
    purchase_count = F.col("purchase_count")
    return (
        LookupTable(products, PRODUCT_KEY)
        .attach_even(hourly_counts)
        .groupBy("date_id", "hour", "brand", TOP_CATEGORY)
        .agg(
            *sum_columns(*count_exprs),
            F.sum(F.nullifzero(purchase_count) * F.col("price")).alias("revenue"),
        )
        .withColumns(
            {
                f"conversion_rate_{step}_to_purchase": percentage(
                    purchase_count, F.col(f"{step}_count")
                )
                for step in ("view", "cart")
            }
        )
    )
