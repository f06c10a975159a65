"""Event store retention: roll up old months into daily product metrics to bound storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import FUNNEL_STEPS, funnel_counts, revenue, sum_columns
from shoptrail.functions.literals import literal_table
from shoptrail.months import Month
from shoptrail.operators.joins import lookup_join
from shoptrail.plans import upkeep
from shoptrail.schema import DATE_PARTITION_COLUMNS
from shoptrail.sources.state import Journal
from shoptrail.sources.store import EventStore

ARCHIVE_KEY = [*DATE_PARTITION_COLUMNS, "product_id"]
FIGURES = {**dict.fromkeys(["events", *FUNNEL_STEPS], "bigint"), "revenue": "double"}
SOURCE_FILE_KEY = [*DATE_PARTITION_COLUMNS, "file_name"]


def daily_product_metrics(events: DataFrame) -> DataFrame:
    return events.groupBy(ARCHIVE_KEY).agg(
        F.count("*").alias("events"),
        *funnel_counts(),
        F.sum(revenue()).alias("revenue"),
    )


class ProductArchive:
    """Aggregated metrics for expired events. Each batch records its source files in the store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._additions = Journal(spark, f"{path}/_additions")

    def read(self) -> DataFrame:
        """Return one row per day and product, even if late events were archived in a later run."""
        batch_metrics = self._table("figures", product_id="string", **FIGURES)
        return batch_metrics.groupBy(ARCHIVE_KEY).agg(*sum_columns(*FIGURES))

    def source_files(self) -> DataFrame:
        return self._table("files", file_name="string")

    def add(self, events: DataFrame, source_files: DataFrame) -> None:
        """Write the metrics and source file list; one journal entry commits both atomically."""
        batch_name = f"part-{len(self._additions.entries())}"
        tables = {"figures": daily_product_metrics(events), "files": source_files}
        for table, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.path}/{batch_name}/{table}")
        self._additions.add(batch_name)

    def _table(self, table: str, **column_types: str) -> DataFrame:
        empty_df = literal_table(
            self.spark,
            [],
            **dict.fromkeys(DATE_PARTITION_COLUMNS, "int"),
            **column_types,
        )
        paths = [
            f"{self.path}/{batch_name}/{table}"
            for batch_name in self._additions.entries()
        ]
        return (
            self.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )


def expire(store: EventStore, archive: ProductArchive, cutoff: Month) -> list[Month]:
    """Archive the months before ``cutoff``, drop them from the store, and return them.

    Rerun the job if it is interrupted. It identifies already archived files by name, so jobs
    that rewrite files are blocked until it completes.
    """
    upkeep.recover_interrupted_rewrite(store)
    is_expired = F.col("year") * 12 + F.col("month") < cutoff.year * 12 + cutoff.month
    expired_files = store.data_files().filter(is_expired).select(SOURCE_FILE_KEY)
    months = sorted(
        Month(*row)
        for row in expired_files.select("year", "month").distinct().collect()
    )
    if months:
        store.pin_files(True)
        unarchived_files = expired_files.join(
            archive.source_files(), SOURCE_FILE_KEY, "left_anti"
        )
        events = store.read_with_files().filter(is_expired)
        if unarchived_files.count() < expired_files.count():
            projected = events.select(
                *SOURCE_FILE_KEY, "product_id", "event_type", "price"
            )
            events = lookup_join(
                projected, unarchived_files, SOURCE_FILE_KEY, "left_semi"
            )
        archive.add(events, unarchived_files)
        store.clear([f"{month.year}/{month.month}" for month in months])
    if store.files_are_pinned():
        pending_deletion = store.data_files().join(
            archive.source_files(), SOURCE_FILE_KEY
        )
        store.pin_files(not pending_deletion.isEmpty())
    return months
