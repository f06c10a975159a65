"""Reports on the catalogue: how products are listed, priced and browsed."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.dates import utc_date
from shoptrail.functions.events import (
    FUNNEL_STEPS,
    count_event_type,
    funnel_counts,
    purchase_conversion,
    sum_columns,
)
from shoptrail.operators.scans import (
    collapse_runs,
    running_sum,
    with_lag_lead,
    with_quantile_band,
    with_running_aggregates,
)
from shoptrail.operators.skew import apply_per_key
from shoptrail.schema import PRODUCT_KEY, TOP_CATEGORY
from shoptrail.star.dimensions import dim_product
from shoptrail.star.facts import with_funnel_rates


def categories_per_product(events: DataFrame) -> DataFrame:
    """Count distinct categories per product, in descending order."""
    return (
        events.groupBy("product_id")
        .agg(F.count_distinct("category_id").alias("categories"))
        .orderBy(F.desc("categories"), "product_id")
    )


def brands_per_product(events: DataFrame) -> DataFrame:
    """Count each product's dimension rows, and its distinct brands in those rows and in events."""
    listings = events.select(*PRODUCT_KEY, "brand").distinct()
    dimension_rows = listings.groupBy(*PRODUCT_KEY).agg(F.min("brand").alias("brand"))
    return (
        dimension_rows.withColumn("rows", F.lit(1))
        .unionByName(listings.withColumn("rows", F.lit(0)))
        .groupBy("product_id", "brand")
        .agg(*sum_columns("rows"))
        .groupBy("product_id")
        .agg(
            F.sum("rows").alias("brand_rows"),
            F.count_if(F.col("rows") > 0).alias("kept_brands"),
            F.count("*").alias("seen_brands"),
        )
        .orderBy(F.desc("brand_rows"), "product_id")
    )


def spot_check(events: DataFrame, product_id: str | None = None) -> DataFrame:
    """Return one product's dimension rows, defaulting to the product with the most categories."""
    if product_id is None:
        top_product = categories_per_product(events).first()
        product_id = top_product["product_id"] if top_product else None
    return dim_product(events.filter(F.col("product_id") == F.lit(product_id)))


def event_counts(events: DataFrame) -> DataFrame:
    """Count events per product and event type, including unknown and null types."""
    return events.groupBy("product_id", "event_type").agg(F.count("*").alias("events"))


def event_pivot(events: DataFrame) -> DataFrame:
    """Return each product's view, cart and purchase counts as columns."""
    return events.groupBy("product_id").agg(*funnel_counts())


def top_products_by_events(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return funnel metrics for the products with the most funnel events."""
    funnels = with_funnel_rates(event_pivot(events))
    return funnels.orderBy(F.desc("total_events"), "product_id").limit(limit)


def category_event_pivot(events: DataFrame) -> DataFrame:
    """Count views and carts per category. Zero counts are null, matching pivot semantics."""
    pivot_columns = [
        F.nullifzero(count_event_type(step)).alias(step) for step in ("view", "cart")
    ]
    return events.groupBy("category_id").agg(*pivot_columns)


def brand_popularity(events: DataFrame) -> DataFrame:
    """Count events per brand, in descending order."""
    counts = events.groupBy("brand").agg(F.count("*").alias("events"))
    return counts.orderBy(F.desc("events"), "brand")


def stalled_products(
    events: DataFrame, as_of: date, significance_level: float = 0.01
) -> DataFrame:
    """Return products viewed after their last sale date, which may indicate a stockout.

    Events after ``as_of`` are ignored so that a misdated sale cannot hide a stall. Assuming a
    constant purchase rate, all orderings of a product's views and purchases are equally likely.
    ``chance`` is an upper bound on the probability that all purchases then precede the trailing
    views. A product ``is_stalled`` if that is below ``significance_level``, which caps the false
    positive rate among steadily selling products.
    """
    sale_date = F.when(F.col("purchase") > 0, F.col("date_id"))
    is_after_last_sale = (F.col("date_id") > F.col("last_sold_on")).cast("int")
    purchases = F.col("purchases")
    trailing_views = F.col("views_since")
    total = purchases + F.col("views_until") + trailing_views
    p_value_bound = F.least(
        F.pow(1 - trailing_views / total, purchases),
        F.pow(1 - purchases / total, trailing_views),
    )
    return (
        events.filter(utc_date() <= as_of)
        .groupBy("product_id", utc_date().alias("date_id"))
        .agg(*funnel_counts())
        .withColumn(
            "last_sold_on", F.max(sale_date).over(Window.partitionBy("product_id"))
        )
        .groupBy("product_id", "last_sold_on")
        .agg(
            F.sum("purchase").alias("purchases"),
            F.sum(F.col("view") * (1 - is_after_last_sale)).alias("views_until"),
            F.sum(F.col("view") * is_after_last_sale).alias("views_since"),
        )
        .filter(F.col("views_since") > 0)
        .withColumns(
            {"chance": p_value_bound, "is_stalled": p_value_bound < significance_level}
        )
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with version numbers and validity intervals.

    If events with the same timestamp have different prices, the highest is used.
    """
    partition_by = ["product_id"]
    order_by = ["valid_from"]

    def build_versions(df: DataFrame, split: bool) -> DataFrame:
        prices = df.groupBy(*partition_by, F.col("event_time").alias("valid_from")).agg(
            F.max("price").alias("price"),
            F.count("*").alias("events"),
            F.lit(1).alias("one"),
        )
        runs = collapse_runs(prices, partition_by, order_by, "price", "events", split)
        runs = with_running_aggregates(
            runs, partition_by, order_by, {"version": running_sum("one")}, split=split
        )
        runs = with_lag_lead(
            runs, partition_by, order_by, {}, {"valid_to": "valid_from"}, split
        )
        return runs.select(
            *partition_by, "version", "price", "valid_from", "valid_to", "events"
        )

    return apply_per_key(
        events.select(*partition_by, "event_time", "price"),
        partition_by,
        build_versions,
    )


def price_band_conversion(events: DataFrame, num_bands: int = 4) -> DataFrame:
    """Return funnel metrics per top-level category and exact price quantile band."""
    histogram = events.groupBy(TOP_CATEGORY, "price").agg(
        F.count("*").alias("events"), *funnel_counts()
    )
    return (
        with_quantile_band(histogram, [TOP_CATEGORY], "price", "events", num_bands)
        .groupBy(TOP_CATEGORY, "band")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *sum_columns(*FUNNEL_STEPS),
        )
        .withColumn("purchase_conversion", purchase_conversion())
    )
