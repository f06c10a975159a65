"""Queries that run forecasts and ML models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.dates import utc_date, utc_month_start
from shoptrail.models import (
    embeddings,
    forecast,
    pricing,
    propensity,
    recommendations,
    segments,
)
from shoptrail.months import Month
from shoptrail.sources.tables import STORED_MONTH, cleaned_events, event_store


def predicted_revenue(
    spark: SparkSession, data_dir: str, month: Month = STORED_MONTH
) -> DataFrame:
    """Forecast next month's daily revenue with a linear model trained on ``month``."""
    return forecast.predicted_revenue(
        event_store(spark, data_dir).read_month(month), month
    )


def forecast_by_brand(
    spark: SparkSession, data_dir: str, month: Month = STORED_MONTH
) -> DataFrame:
    """Forecast next month's daily revenue with a separate model for each brand with sales."""
    return forecast.forecast_by_brand(
        event_store(spark, data_dir).read_month(month), month
    )


def next_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast dates and their calendar features for each month with events."""
    months = cleaned_events(spark, data_dir).select(
        utc_month_start().alias("month_start")
    )
    return forecast.next_month_calendar(months.distinct())


def forecast_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue model's coefficients and RMSE for each month with enough dates."""
    return forecast.monthly_coefficients(cleaned_events(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month's forecast against actual revenue and a mean baseline."""
    return forecast.backtest(cleaned_events(spark, data_dir))


def hourly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict revenue by hour of day with a linear regression."""
    return forecast.hourly_forecast(cleaned_events(spark, data_dir))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how a product's price affects its purchase probability, per top-level category."""
    return pricing.price_sensitivity(cleaned_events(spark, data_dir))


def session_purchase_model(
    spark: SparkSession, data_dir: str, train_before: date = STORED_MONTH.first_day
) -> DataFrame:
    """Train on sessions before ``train_before`` and predict purchase probability for the rest."""
    return propensity.score_sessions(cleaned_events(spark, data_dir), train_before)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity."""
    return segments.segment_users(cleaned_events(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, train_before: date = STORED_MONTH.first_day
) -> DataFrame:
    """Recommend ten unseen products per user, based on earlier views, carts and purchases."""
    history = cleaned_events(spark, data_dir).filter(utc_date() < F.lit(train_before))
    return recommendations.recommend(history)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest substitutes using embeddings learned from view sequences."""
    return embeddings.similar_products(cleaned_events(spark, data_dir))
