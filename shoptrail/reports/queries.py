"""Dashboard report queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.checkpoints import scratch_table
from shoptrail.reports import customers, estimates, products, sales, traffic
from shoptrail.sources.tables import (
    STORED_MONTH,
    PENDING_MONTH,
    cleaned_events,
    raw_events,
)


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per date to detect missing, incomplete or duplicated days."""
    return traffic.events_per_day(cleaned_events(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs, including the month-over-month revenue ratio."""
    return traffic.monthly_kpis(cleaned_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, new, rolling 7-day and rolling 30-day active user counts."""
    return traffic.daily_active_users(cleaned_events(spark, data_dir))


def weekday_daypart_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by weekday and daypart, with subtotals and a grand total."""
    return traffic.weekday_daypart_activity(cleaned_events(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic, users and revenue to every node of the category hierarchy."""
    return traffic.category_rollup(cleaned_events(spark, data_dir))


def categories_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories that each product has appeared in."""
    return products.categories_per_product(cleaned_events(spark, data_dir))


def brands_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's brands in the dimension table with those on its events."""
    return products.brands_per_product(cleaned_events(spark, data_dir))


def product_spot_check(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return one product's dimension rows, defaulting to the product in the most categories."""
    return products.spot_check(cleaned_events(spark, data_dir), product_id)


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per product and event type, including types outside the funnel."""
    return products.event_counts(cleaned_events(spark, data_dir))


def event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product's view, cart and purchase counts into columns."""
    return products.event_pivot(cleaned_events(spark, data_dir))


def product_funnel_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel metrics for the top 20 products by event count."""
    return products.top_products_by_events(cleaned_events(spark, data_dir))


def category_event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views with cart additions per category."""
    return products.category_event_pivot(cleaned_events(spark, data_dir))


def brand_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brands ordered by event count."""
    return products.brand_popularity(cleaned_events(spark, data_dir))


def stalled_products(
    spark: SparkSession, data_dir: str, as_of: date = STORED_MONTH.last_day
) -> DataFrame:
    """Find products still viewed but no longer purchased, and test the drop for significance."""
    return products.stalled_products(cleaned_events(spark, data_dir), as_of)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history with validity intervals."""
    return products.price_history(cleaned_events(spark, data_dir))


def price_band_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics by price quartile within each top-level category."""
    return products.price_band_conversion(cleaned_events(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with the calendar features used to train the forecast."""
    return sales.daily_revenue(cleaned_events(spark, data_dir))


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by hour of day."""
    return sales.hourly_revenue(cleaned_events(spark, data_dir)).orderBy("hour")


def purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue for each purchased product."""
    return sales.product_revenue(cleaned_events(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue per month and top-level category."""
    return sales.top_products_per_category(cleaned_events(spark, data_dir))


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's revenue share and rank within each top-level category."""
    return sales.brand_share_by_category(cleaned_events(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    return sales.revenue_pareto(cleaned_events(spark, data_dir))


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily, 7-day average and month-to-date revenue per top-level category."""
    return sales.category_revenue_trend(cleaned_events(spark, data_dir))


def product_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's month-over-month revenue change and trend."""
    return sales.product_month_change(cleaned_events(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute top-level category revenue changes to price, volume, new and lost products."""
    return sales.revenue_bridge(cleaned_events(spark, data_dir))


def user_rfm(
    spark: SparkSession, data_dir: str, as_of: date = PENDING_MONTH.first_day
) -> DataFrame:
    """Score buyers by recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(cleaned_events(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, buyers and revenue for weekly cohorts of new users."""
    return customers.cohort_retention(cleaned_events(spark, data_dir))


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return customers.weekly_user_growth(cleaned_events(spark, data_dir))


def brand_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyers and days to repurchase per brand."""
    return customers.brand_repeat_purchases(cleaned_events(spark, data_dir))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, sessions and products per day."""
    return estimates.daily_reach(cleaned_events(spark, data_dir))


def approx_brand_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist monthly audience sketches per brand and use them to estimate cumulative reach."""
    audience_sketches = estimates.brand_audiences(cleaned_events(spark, data_dir))
    return estimates.brand_reach(scratch_table(audience_sketches, "brand-audiences"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per top-level category and funnel step."""
    return estimates.price_quantiles(cleaned_events(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot product, brand and user keys in the raw events."""
    return estimates.hot_keys(
        raw_events(spark, data_dir), ["product_id", "brand", "user_id"]
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of top-level categories."""
    return estimates.audience_overlap(cleaned_events(spark, data_dir))
