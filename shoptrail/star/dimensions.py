"""The dimension tables, built from cleaned events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.dates import DAY_PARTS, day_name, day_part, utc_date, utc_hour
from shoptrail.functions.events import EVENT_TYPE_IDS
from shoptrail.functions.literals import literal_table
from shoptrail.functions.numbers import mean_price
from shoptrail.schema import CATEGORY_LEVELS, PRODUCT_KEY


def date_attributes(date_col: str = "date_id") -> dict[str, Column]:
    """Return the date dimension's attribute columns. Weekdays run from Sunday 1 to Saturday 7."""
    extractors = {
        "month": F.month,
        "day": F.dayofmonth,
        "quarter": F.quarter,
        "day_of_week": F.dayofweek,
        "day_name": day_name,
    }
    return {name: extractor(date_col) for name, extractor in extractors.items()}


def dim_date(events: DataFrame) -> DataFrame:
    """Build the date dimension: one row per distinct event date."""
    return (
        events.select(utc_date().alias("date_id"))
        .distinct()
        .withColumns(date_attributes())
    )


def dim_time(events: DataFrame) -> DataFrame:
    """Build the time dimension: one row per hour of the day with events, with its day part."""
    hour = F.col("hour")
    return (
        events.select(utc_hour().alias("hour"))
        .distinct()
        .select(
            hour,
            F.format_string("%02d:00", hour).alias("hour_label"),
            *[
                hour.isin(hours).alias(f"is_{part.lower()}")
                for part, hours in DAY_PARTS.items()
            ],
            day_part(hour).alias("hour_group"),
        )
    )


def dim_event_type(spark: SparkSession) -> DataFrame:
    """Build the event type dimension: the three funnel steps and their keys."""
    rows = list(EVENT_TYPE_IDS.items())
    return literal_table(spark, rows, event_type_name="string", event_type_id="int")


def product_prices(events: DataFrame) -> DataFrame:
    """Return the distinct prices per product, brand and category."""
    current_price = F.col("price").alias("price_current")
    return events.select("product_id", "brand", "category_id", current_price).distinct()


def mean_prices(events: DataFrame) -> DataFrame:
    """Average the distinct prices per product, category and brand.

    Each price counts once, so a high-traffic discount day does not skew the mean.
    """
    return (
        product_prices(events)
        .groupBy(*PRODUCT_KEY, "brand")
        .agg(mean_price(F.col("price_current")).alias("price"))
    )


def dim_product(events: DataFrame) -> DataFrame:
    """Return one row per product and category, with the brand that sorts first and its mean price.

    A product that moved between categories has several rows; join on both columns.
    """
    return (
        mean_prices(events)
        .groupBy(*PRODUCT_KEY)
        .agg(F.min("brand").alias("brand"), F.min_by("price", "brand").alias("price"))
    )


def dim_category(events: DataFrame) -> DataFrame:
    """Return one row per category and path. A category whose path changed has several rows."""
    return events.select("category_id", *CATEGORY_LEVELS).distinct()


def category_paths(events: DataFrame) -> DataFrame:
    """Deduplicate categories to avoid join fan-out, keeping the path that sorts first."""
    return (
        dim_category(events)
        .groupBy("category_id")
        .agg(F.min(F.struct(*CATEGORY_LEVELS)).alias("path"))
        .select("category_id", "path.*")
    )


def merge_products(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a month's products into the existing ones, with each row's outcome in ``status``."""

    def nest_attributes(products: DataFrame, struct_name: str) -> DataFrame:
        return products.select(
            *PRODUCT_KEY, F.struct("brand", "price").alias(struct_name)
        )

    status = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        nest_attributes(existing, "old")
        .join(nest_attributes(updates, "new"), PRODUCT_KEY, "full")
        .select(
            *PRODUCT_KEY,
            F.coalesce("new", "old").alias("latest"),
            status.alias("status"),
        )
        .select(*PRODUCT_KEY, "latest.*", "status")
    )
