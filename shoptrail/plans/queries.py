"""Entry points that run the batch jobs against a data folder.

Each run writes to a new folder under ``spark.checkpoint.dir``, leaves the data folder
unchanged, and returns results read back from the output tables.
"""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import astuple
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.cleaning.rules import is_from_monthly_file
from shoptrail.functions.dates import utc_date, utc_hour
from shoptrail.functions.events import revenue, sum_columns
from shoptrail.functions.literals import literal_table
from shoptrail.months import Month
from shoptrail.operators.checkpoints import materialize, new_scratch_path
from shoptrail.plans import drill, extract, retention, upkeep
from shoptrail.plans.incremental import AllTimeFunnel, ProductDimension
from shoptrail.plans.monthly import MonthlyJob
from shoptrail.plans.reconcile import reconcile
from shoptrail.schema import DATE_PARTITION_COLUMNS, STORE_COLUMNS
from shoptrail.sources import csv_files, tables
from shoptrail.sources.database import (
    DatabaseWarehouse,
    TableExistsError,
    configured_database,
    embedded_database,
)
from shoptrail.sources.files import ManagedFolder
from shoptrail.sources.state import MonthCursor
from shoptrail.sources.store import LOAD_ID, EventStore
from shoptrail.sources.tables import STORED_MONTH, PENDING_MONTH

log = logging.getLogger(__name__)

FileReader = Callable[[Month], DataFrame]


def extract_month(
    spark: SparkSession, data_dir: str, month: Month = PENDING_MONTH
) -> DataFrame:
    """Clean and load one month's CSV file into a date-partitioned store; return the stored rows."""
    store = _create_temp_store(spark)
    extract.extract_month(_restore_exports(spark, data_dir, month), store, month)
    return store.read()


def backfill_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load all monthly files into a store in one job; return the stored rows."""
    store = _create_temp_store(spark)
    extract.backfill(tables.raw_events(spark, data_dir), store)
    return store.read()


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows with their rejection reason for inspection and replay."""
    return extract.quarantine(
        tables.raw_events(spark, data_dir), new_scratch_path(spark, "rejects")
    )


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving events into a copy of the store; return daily totals before and after."""
    store = _copy_store(spark, data_dir)
    return _compare_days_around_load(
        store, upkeep.merge_late_events(store, tables.late_events(spark, data_dir))
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store and replay recoverable rejects; return daily totals before and after."""
    raw = tables.raw_events(spark, data_dir)
    store = _create_temp_store(spark)
    extract.backfill(raw, store)
    return _compare_days_around_load(
        store, upkeep.replay_quarantine(store, quarantine_events(spark, data_dir), raw)
    )


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the store; return daily totals before and after."""
    store = _copy_store(spark, data_dir)
    upkeep.deduplicate_store(store)
    original = tables.cleaned_events(spark, data_dir)
    before = original.groupBy(DATE_PARTITION_COLUMNS).agg(*_daily_aggregates("before"))
    after = (
        store.read().groupBy(DATE_PARTITION_COLUMNS).agg(*_daily_aggregates("after"))
    )
    return before.join(after, DATE_PARTITION_COLUMNS, "left").select(
        *DATE_PARTITION_COLUMNS,
        "rows_before",
        "rows_after",
        "revenue_before",
        "revenue_after",
        (F.col("rows_after") < F.col("rows_before")).alias("repaired"),
    )


def replace_corrected_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, then replace those with corrections; return daily totals before and after."""
    original = tables.raw_events(spark, data_dir).union(
        tables.next_year_events(spark, data_dir)
    )
    store = _create_temp_store(spark)
    quarantine_path = new_scratch_path(spark, "rejects")
    extract.backfill_with_quarantine(original, store, quarantine_path)
    corrected = tables.corrected_events(spark, data_dir)
    file_keys = extract.collect_file_keys(corrected)
    affected_row_count = F.count_if(
        F.col(LOAD_ID).isin(extract.file_load_ids(file_keys))
    )

    def compute_daily_totals(suffix: str, count_alias: str) -> DataFrame:
        by_day = store.read_with_loads().groupBy(DATE_PARTITION_COLUMNS)
        return by_day.agg(
            *_daily_aggregates(suffix), affected_row_count.alias(count_alias)
        )

    before = materialize(compute_daily_totals("before", "rows_removed"))
    extract.replace_files(corrected, file_keys, store, quarantine_path)
    quarantined_count = (
        extract.read_quarantine(spark, quarantine_path)
        .agg(F.sum("rejected_rows"))
        .first()[0]
    )
    count_columns = ["rows_before", "rows_removed", "rows_added", "rows_after"]
    return (
        before.join(
            compute_daily_totals("after", "rows_added"), DATE_PARTITION_COLUMNS, "full"
        )
        .select(
            *DATE_PARTITION_COLUMNS, *count_columns, "revenue_before", "revenue_after"
        )
        .withColumn("quarantined_rows", F.lit(quarantined_count).cast("long"))
        .fillna(0)
    )


def compact_store(
    spark: SparkSession, data_dir: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Compact a store loaded in four batches per day; return daily statistics before and after."""
    events = tables.cleaned_events(spark, data_dir)
    store = _create_temp_store(spark)
    for hour in range(0, 24, 6):
        store.append(events.filter(utc_hour().between(hour, hour + 5)), f"from-{hour}")
    stats_before = materialize(upkeep.partition_file_stats(store, target_bytes))
    upkeep.compact(store, target_bytes)
    files_after = (
        store.data_files()
        .groupBy(DATE_PARTITION_COLUMNS)
        .agg(F.count("*").alias("files_after"))
    )
    rows_before = events.groupBy(DATE_PARTITION_COLUMNS).agg(
        F.count("*").alias("rows_before")
    )
    with store.small_tasks():
        totals = (
            store.read()
            .groupBy(STORE_COLUMNS)
            .count()
            .groupBy(DATE_PARTITION_COLUMNS)
            .agg(
                F.sum("count").alias("rows_after"),
                F.count("*").alias("distinct_rows_after"),
                F.sum(revenue() * F.col("count")).alias("revenue_after"),
            )
        )
        rows_after = materialize(totals)
    file_stats = stats_before.join(files_after, DATE_PARTITION_COLUMNS, "left").select(
        *DATE_PARTITION_COLUMNS,
        F.col("files").alias("files_before"),
        F.col("bytes").alias("bytes_before"),
        "files_after",
        (F.col("files") > F.col("needed_files")).alias("compacted"),
    )
    return file_stats.join(rows_before, DATE_PARTITION_COLUMNS, "left").join(
        rows_after, DATE_PARTITION_COLUMNS, "left"
    )


def expire_old_events(
    spark: SparkSession, data_dir: str, month: Month = STORED_MONTH
) -> DataFrame:
    """Archive events older than ``month`` from a copy of the store; return daily metrics."""
    store = _copy_store(spark, data_dir)
    archive = retention.ProductArchive(spark, new_scratch_path(spark, "archive"))
    retention.expire(store, archive, month)
    return (
        retention.daily_product_metrics(store.read())
        .withColumn("stored_rows", F.col("events"))
        .unionByName(
            archive.read().withColumn("archive_rows", F.lit(1)),
            allowMissingColumns=True,
        )
        .groupBy(DATE_PARTITION_COLUMNS)
        .agg(*sum_columns("stored_rows", "archive_rows", *retention.FIGURES))
        .fillna(0)
    )


def upsert_dim_product(
    spark: SparkSession, data_dir: str, month: Month = STORED_MONTH
) -> DataFrame:
    """Upsert a month's products into a copy of the stored dimension; return the updated table."""
    dimension = ProductDimension(spark, new_scratch_path(spark, "products"))
    dimension.reset(tables.stored_products(spark, data_dir))
    dimension.upsert(tables.event_store(spark, data_dir).read_month(month), month)
    return dimension.read()


def incremental_fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time funnel month by month, repeating the last month to simulate a retry."""
    store = tables.event_store(spark, data_dir)
    funnel = AllTimeFunnel(spark, new_scratch_path(spark, "funnel"))
    months = store.months()
    for month in months + months[-1:]:
        funnel.add(store.read_month(month), month)
    return funnel.read()


def _restore_exports(spark: SparkSession, data_dir: str, month: Month) -> str:
    """Restore the month's CSV file from its archived lines and return the output folder."""
    folder = new_scratch_path(spark, "exports")
    csv_files.restore_month_file(tables.raw_lines(spark, data_dir), folder, month)
    return folder


def _csv_file_reader(spark: SparkSession, data_dir: str) -> FileReader:
    def read_file(month: Month) -> DataFrame:
        return csv_files.read_month_file(
            spark, _restore_exports(spark, data_dir, month), month
        )

    return read_file


def _parsed_file_reader(spark: SparkSession, data_dir: str) -> FileReader:
    return lambda month: tables.raw_events(spark, data_dir).filter(
        is_from_monthly_file(month)
    )


def _open_database(spark: SparkSession) -> AbstractContextManager[DatabaseWarehouse]:
    database = configured_database(spark)
    return nullcontext(database) if database else embedded_database(spark)


def _create_temp_store(spark: SparkSession) -> EventStore:
    folder = ManagedFolder(spark, new_scratch_path(spark, "store"))
    return EventStore(spark, folder.path, drop_folder=folder.remove)


def _copy_store(spark: SparkSession, data_dir: str) -> EventStore:
    store = _create_temp_store(spark)
    store.append(tables.cleaned_events(spark, data_dir), "copy")
    return store


def _cursor_columns(job: MonthlyJob) -> dict[str, Column]:
    month = job.cursor.get()
    return {"next_year": F.lit(month.year), "next_month": F.lit(month.month)}


def _compare_days_around_load(store: EventStore, load_id: str) -> DataFrame:
    """Return the store's daily totals excluding and including the given load."""
    is_added = F.col(LOAD_ID) == load_id
    return (
        store.read_with_loads()
        .groupBy(DATE_PARTITION_COLUMNS)
        .agg(
            F.count_if(~is_added).alias("rows_before"),
            F.count_if(is_added).alias("rows_added"),
            *_daily_aggregates("after"),
        )
    )


def _daily_aggregates(suffix: str) -> list[Column]:
    return [
        F.count("*").alias(f"rows_{suffix}"),
        F.sum(revenue()).alias(f"revenue_{suffix}"),
    ]
