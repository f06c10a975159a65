"""Streaming ingestion jobs that load the event store and quarantine events that arrive too late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.cleaning.rules import (
    matches_month_number,
    to_store_rows,
    filter_valid_events,
)
from shoptrail.functions.dates import WEEK, add_seconds, utc_date, whole_seconds_between
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources import csv_files, tables
from shoptrail.sources.store import EventStore
from shoptrail.streaming.base import StreamJob
from shoptrail.streaming.seen import SeenEvents


class StoreFeed(StreamJob):
    """Parses and cleans a stream of ``(file_name, line)`` into the event store at ``path``.

    Duplicates within a file are dropped however far apart they arrive, and files that do not match
    the monthly export naming pattern are ignored. Each micro-batch is appended as one load.
    """

    inputs = ["file_name", "line"]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.store = EventStore(spark, path)
        self.seen = SeenEvents(spark, f"{path}/_seen")

    def transform(self, stream: DataFrame) -> DataFrame:
        matches_file_month = matches_month_number(
            csv_files.file_month_number("file_name")
        )
        return csv_files.parse_lines(stream).filter(matches_file_month)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        def append_to_store(events: DataFrame) -> None:
            self.store.append(to_store_rows(events), f"stream-{batch_id}")

        self.seen.admit(
            filter_valid_events(batch, ["file_name"]), batch_id, append_to_store
        )

    def read(self) -> DataFrame:
        return self.store.read()


class LateEventRouter(StreamJob):
    """Accepts events that arrive at most ``max_delay`` seconds late and quarantines the rest.

    Rows go to the ``accepted`` table or, with their ``route``, to ``set_aside``. Each micro-batch
    writes its own partition in both tables and overwrites it on retry.
    """

    inputs = [*EVENT_FIELDS, "received_at"]

    def __init__(self, spark: SparkSession, path: str, max_delay: int = WEEK) -> None:
        super().__init__(spark, path)
        self.max_delay = max_delay

    def route(self) -> Column:
        received_at = F.col("received_at")
        return (
            F.when(F.isnull("event_time"), "no_time")
            .when(received_at < F.col("event_time"), "future")
            .when(received_at <= add_seconds("event_time", self.max_delay), "accepted")
            .otherwise("too_late")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("route", self.route())

    def write(self, batch: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("route") == "accepted"
        outputs = {
            "accepted": batch.filter(is_accepted).drop("route"),
            "set_aside": batch.filter(~is_accepted),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{self.path}/{name}/batch={batch_id}")

    def accepted(self) -> DataFrame:
        return self._table("accepted").drop("route")

    def set_aside(self) -> DataFrame:
        return self._table("set_aside")

    def read(self) -> DataFrame:
        """Return the event count and maximum delay per arrival date and route."""
        delay_seconds = whole_seconds_between("event_time", "received_at")
        return (
            self.accepted()
            .withColumn("route", F.lit("accepted"))
            .unionByName(self.set_aside())
            .groupBy(utc_date("received_at").alias("received_date"), "route")
            .agg(
                F.count("*").alias("events"),
                F.max(delay_seconds).alias("max_delay_seconds"),
            )
        )

    def _table(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(
            f"{tables.SCHEMAS['late_events']}, route string"
        )
        return reader.parquet(f"{self.path}/{name}").drop("batch")
