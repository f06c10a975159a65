"""Queries that build the star schema's tables, views and audits from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.months import Month
from shoptrail.operators.checkpoints import scratch_table
from shoptrail.sources.tables import STORED_MONTH, cleaned_events, event_store
from shoptrail.star import audits, dimensions, views


def month_slice(
    spark: SparkSession, data_dir: str, month: Month = STORED_MONTH
) -> DataFrame:
    """Read one month of stored events, the input to that month's warehouse load."""
    return event_store(spark, data_dir).read_month(month)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: every event date with its calendar attributes."""
    return dimensions.dim_date(cleaned_events(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with hour labels and day parts."""
    return dimensions.dim_time(cleaned_events(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one brand and one mean price per product and category."""
    return dimensions.dim_product(cleaned_events(spark, data_dir))


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension with its four hierarchy levels."""
    return dimensions.dim_category(cleaned_events(spark, data_dir))


def product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct prices per product, brand and category."""
    return dimensions.product_prices(cleaned_events(spark, data_dir))


def product_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price for each brand of a product, including brands the dimension drops."""
    return dimensions.mean_prices(cleaned_events(spark, data_dir))


def events_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its date, hour, type, product and category attributes."""
    return views.star_view(cleaned_events(spark, data_dir))


def hourly_brand_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funnel metrics by date, hour, brand and top-level category."""
    return views.hourly_brand_funnel(cleaned_events(spark, data_dir))


def event_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored event types with the dimension to show which ones the funnel excludes."""
    return audits.event_type_audit(cleaned_events(spark, data_dir))


def category_path_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories with multiple paths and flag the current path of each."""
    return audits.category_path_conflicts(cleaned_events(spark, data_dir))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts of unknown event type, missing dates and keys causing join fan-out per month."""
    return audits.warehouse_audit(cleaned_events(spark, data_dir))
