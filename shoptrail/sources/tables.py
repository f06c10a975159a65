"""Readers for the source tables, each at ``<data_dir>/<name>.parquet`` (a file or a directory).

Schemas are explicit, so opening a table does not trigger a schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.months import Month
from shoptrail.schema import (
    EVENT_FIELDS,
    FILE_KEY,
    PRODUCT_KEY,
    STORE_COLUMNS,
    schema_ddl,
)
from shoptrail.sources.store import EventStore

SCHEMAS = {
    "raw_lines": "line_id bigint, file_name string, line string",
    "raw_events": schema_ddl(EVENT_FIELDS + FILE_KEY),
    "corrected_events": schema_ddl(EVENT_FIELDS + FILE_KEY),
    "next_year_events": schema_ddl(EVENT_FIELDS + FILE_KEY),
    "cleaned_events": schema_ddl(STORE_COLUMNS),
    "late_events": f"{schema_ddl(EVENT_FIELDS)}, received_at timestamp",
    "stored_products": schema_ddl([*PRODUCT_KEY, "brand", "price"]),
}

# Default months for queries: the latest month in the store,
# and the first month whose file has not been loaded yet.
STORED_MONTH = Month(2019, 12)
PENDING_MONTH = STORED_MONTH.following()


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly CSV files archived as text, one row per line."""
    return _read_table(spark, data_dir, "raw_lines")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed but uncleaned events, each tagged with its monthly source file."""
    return _read_table(spark, data_dir, "raw_events")


def corrected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read full redeliveries of monthly files, with the same schema as ``raw_events``."""
    return _read_table(spark, data_dir, "corrected_events")


def next_year_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the following year's monthly files, with the same schema as ``raw_events``."""
    return _read_table(spark, data_dir, "next_year_events")


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the event store."""
    return _read_table(spark, data_dir, "cleaned_events")


def event_store(spark: SparkSession, data_dir: str) -> EventStore:
    return EventStore(spark, table_path(data_dir, "cleaned_events"))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw events delivered outside the monthly files, each with its arrival time."""
    return _read_table(spark, data_dir, "late_events")


def stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product dimension written by a previous load."""
    return _read_table(spark, data_dir, "stored_products")
