"""Cleaning steps and data quality reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.cleaning import anomalies, quality, rules
from shoptrail.schema import FILE_KEY
from shoptrail.sources import csv_files
from shoptrail.sources.tables import cleaned_events, raw_events, raw_lines


def parse_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV line with the declared schema; malformed lines are flagged, not dropped."""
    return csv_files.parse_lines(raw_lines(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events within each monthly file."""
    return rules.drop_duplicate_events(raw_events(spark, data_dir), FILE_KEY)


def dropna_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw events that have all mandatory fields."""
    return raw_events(spark, data_dir).filter(rules.is_complete())


def month_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw events whose month number matches their source file, ignoring the year."""
    return raw_events(spark, data_dir).filter(
        rules.matches_month_number(F.col("file_month"))
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category path in the raw events with its event count and four levels."""
    path_counts = (
        raw_events(spark, data_dir)
        .groupBy("category_code")
        .agg(F.count("*").alias("events"))
    )
    return path_counts.withColumns(rules.category_levels())


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows that each monthly file would add to the store (dry run)."""
    return rules.clean(raw_events(spark, data_dir), F.col("file_month"), FILE_KEY)


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and revenue dropped by the cleaning rules, per monthly file."""
    return quality.loss_report(raw_events(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and max length of each field, per monthly file."""
    return quality.column_profile(raw_events(spark, data_dir))


def file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in event types, products, category paths and brands between monthly files."""
    return quality.file_drift(raw_events(spark, data_dir))


def recover_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows missing a brand or category path, with values imputed from other events."""
    return quality.recover_attributes(raw_events(spark, data_dir))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the store's daily event volume as missing, doubled, thin, surge, stray or normal."""
    return anomalies.daily_volume_alerts(cleaned_events(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices far from the product's modal price, with the affected revenue."""
    return anomalies.price_outliers(cleaned_events(spark, data_dir))


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map brand variants that reports count separately to their most frequent spelling."""
    return anomalies.brand_spellings(cleaned_events(spark, data_dir))


def misfiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated miscategorized events, which inflate the product dimension."""
    return anomalies.find_miscategorized_events(cleaned_events(spark, data_dir))
