"""Queries that replay a data directory's tables through the streaming jobs.

Each replay writes to a new directory under ``spark.checkpoint.dir`` and reads the job's final
result back from there.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.events import activity_totals
from shoptrail.operators.checkpoints import new_scratch_path
from shoptrail.schema import DATE_PARTITION_COLUMNS
from shoptrail.sources import tables
from shoptrail.streaming import dashboards, ingest, shoppers
from shoptrail.streaming.replay import replay


def stream_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate streamed CSV lines into an event store and return its daily totals."""
    job = ingest.StoreFeed(spark, new_scratch_path(spark, "store"))
    stored_events = replay(tables.raw_lines(spark, data_dir), job)
    return stored_events.groupBy(DATE_PARTITION_COLUMNS).agg(*activity_totals())


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine late events based on their delay and return daily delay statistics."""
    job = ingest.LateEventRouter(spark, new_scratch_path(spark, "deliveries"))
    return replay(tables.late_events(spark, data_dir), job)


def stream_fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product funnel incrementally from a stream of raw events."""
    job = dashboards.ProductFunnel(spark, new_scratch_path(spark, "funnel"))
    return replay(tables.raw_events(spark, data_dir), job)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live traffic and revenue per hour and top-level category."""
    job = dashboards.HourlyRevenue(spark, new_scratch_path(spark, "hours"))
    return replay(tables.cleaned_events(spark, data_dir), job)


def stream_trending_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed brands per 24-hour sliding window."""
    job = dashboards.TrendingBrands(spark, new_scratch_path(spark, "brands"))
    return replay(tables.cleaned_events(spark, data_dir), job)


def stream_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest brand and price, along with the stored dimension's price."""
    stored_products = tables.stored_products(spark, data_dir)
    job = dashboards.CurrentProducts(
        spark, new_scratch_path(spark, "products"), stored_products
    )
    return replay(tables.cleaned_events(spark, data_dir), job)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, merging visits that a late event connects."""
    job = shoppers.UserVisits(spark, new_scratch_path(spark, "visits"))
    return replay(tables.cleaned_events(spark, data_dir), job)


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cart additions to purchases within an hour, keeping unmatched additions."""
    job = shoppers.CartOutcomes(spark, new_scratch_path(spark, "carts"))
    return replay(tables.cleaned_events(spark, data_dir), job)
