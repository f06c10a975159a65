"""Data quality checks on the star schema: funnel coverage and key uniqueness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import utc_date
from shoptrail.functions.events import FUNNEL_STEPS, is_event_type, revenue, sum_columns
from shoptrail.schema import CATEGORY_LEVELS, PRODUCT_KEY
from shoptrail.star.dimensions import dim_event_type


def event_type_audit(events: DataFrame) -> DataFrame:
    """Compare stored event types with the dimension. The funnel excludes types without an id."""
    observed_types = events.groupBy("event_type").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    known_types = dim_event_type(events.sparkSession).withColumnRenamed(
        "event_type_name", "event_type"
    )
    return known_types.join(observed_types, "event_type", "full").fillna(
        0, ["events", "users"]
    )


def event_id_audit(facts: DataFrame) -> DataFrame:
    """Check ``event_id`` uniqueness by comparing the row count with the distinct id count."""
    return facts.agg(
        F.count("*").alias("facts"), F.count_distinct("event_id").alias("event_ids")
    ).withColumn("is_unique", F.col("facts") == F.col("event_ids"))


def category_path_conflicts(events: DataFrame) -> DataFrame:
    """Return the paths of categories with more than one, flagging the latest as current."""
    category_window = Window.partitionBy("category_id")
    recency_window = category_window.orderBy(F.desc("last_seen"), *CATEGORY_LEVELS)
    return (
        events.groupBy("category_id", *CATEGORY_LEVELS)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("product_id").alias("products"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .withColumn("is_current", F.row_number().over(recency_window) == 1)
        .withColumn("paths", F.count("*").over(category_window))
        .filter(F.col("paths") > 1)
        .drop("paths")
    )


def warehouse_audit(events: DataFrame) -> DataFrame:
    """Count facts of unknown event type, missing dates and non-unique dimension ids per month.

    ``product_join_rows`` and ``product_join_revenue`` are the totals a dashboard would show after
    the fan-out from joining facts to products on ``product_id`` alone.
    """
    month_cols = ["year", "month"]
    count_cols = ["facts", "untyped_facts", "unpriced_purchases"]
    listing_count = F.col("listings")
    product_stats = (
        events.groupBy(*month_cols, *PRODUCT_KEY)
        .agg(
            F.count("*").alias("facts"),
            (F.count("*") - F.count_if(is_event_type(*FUNNEL_STEPS))).alias(
                "untyped_facts"
            ),
            F.count_if(is_event_type("purchase") & (F.col("price") <= 0)).alias(
                "unpriced_purchases"
            ),
            F.sum(revenue()).alias("revenue"),
        )
        .groupBy(*month_cols, "product_id")
        .agg(*sum_columns(*count_cols, "revenue"), F.count("*").alias("listings"))
        .groupBy(*month_cols)
        .agg(
            *sum_columns(*count_cols, "revenue"),
            F.count_if(listing_count > 1).alias("ambiguous_products"),
            F.sum(listing_count * F.col("facts")).alias("product_join_rows"),
            F.sum(listing_count * F.col("revenue")).alias("product_join_revenue"),
        )
    )
    category_stats = (
        events.select(*month_cols, "category_id", *CATEGORY_LEVELS)
        .distinct()
        .groupBy(*month_cols, "category_id")
        .count()
        .groupBy(*month_cols)
        .agg(F.count_if(F.col("count") > 1).alias("ambiguous_categories"))
    )
    expected_days = F.datediff(F.max("date_id"), F.min("date_id")) + 1
    date_stats = (
        events.select(*month_cols, utc_date().alias("date_id"))
        .distinct()
        .groupBy(*month_cols)
        .agg((expected_days - F.count("*")).alias("missing_dates"))
    )
    return (
        product_stats.join(category_stats, month_cols)
        .join(date_stats, month_cols)
        .select(
            *month_cols,
            *count_cols,
            "missing_dates",
            "ambiguous_products",
            "ambiguous_categories",
            "product_join_rows",
            "product_join_revenue",
            "revenue",
        )
    )
