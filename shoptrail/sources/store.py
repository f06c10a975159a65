"""The event store: cleaned events as Parquet, partitioned by ``year=/month=/day=``."""

import secrets
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.dates import in_month_partition
from shoptrail.functions.literals import array_literal
from shoptrail.months import Month
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.days import TASK_COLUMN, task_key
from shoptrail.schema import DATE_PARTITION_COLUMNS, STORE_COLUMNS, schema_ddl
from shoptrail.sources import files
from shoptrail.sources.state import Journal

# Identifies a row's source file, delivery or micro-batch; null if another tool wrote the row.
LOAD_ID = "load_id"
STORED_SCHEMA = f"{schema_ddl(STORE_COLUMNS)}, {LOAD_ID} string"


def collect_date_partitions(df: DataFrame) -> list[str]:
    """Return the distinct date partitions in ``df``, sorted and formatted as ``year/month/day``."""
    partitions = sorted(df.select(DATE_PARTITION_COLUMNS).distinct().collect())
    return ["/".join(map(str, partition)) for partition in partitions]


def date_partition_filter(partitions: list[str]) -> Column:
    """Build a partition-pruning filter from the output of ``collect_date_partitions``."""
    return F.array_contains(
        array_literal(partitions, "string"), F.concat_ws("/", *DATE_PARTITION_COLUMNS)
    )


class ObsoleteFolders(RuntimeError):
    """Raised when a job is complete except for partition directories the owner must delete."""

    def __init__(self, paths: list[str]) -> None:
        super().__init__(
            "\n".join(["delete these folders, then run the job again:", *paths])
        )
        self.paths = paths


class EventStore:
    """A date-partitioned event table with idempotent appends. Supports one writer at a time.

    A load cannot simply overwrite its partitions: clock skew puts rows from one monthly file into
    the partitions of another. Instead, every row records its load id, and a retried load appends
    only its missing rows.

    Jobs overwrite partitions, but do not delete a caller's directories. A day or month partition
    that would become empty is passed to ``drop_folder`` or, if that is not set, reported by
    raising ``ObsoleteFolders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        drop_folder: Callable[[str], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._drop_folder = drop_folder
        self._pins = Journal(spark, f"{path}/_pins")

    def read(self) -> DataFrame:
        return self.read_with_loads().drop(LOAD_ID)

    def read_with_loads(self) -> DataFrame:
        return self._scan().select(*STORE_COLUMNS, LOAD_ID)

    def read_with_files(self) -> DataFrame:
        return self._scan().select(*STORE_COLUMNS, "_metadata.file_name")

    def month_folder(self, month: Month) -> str:
        return f"{self.path}/year={month.year}/month={month.month}"

    def read_month(self, month: Month) -> DataFrame:
        """Read one month. If its partition exists, skip listing the rest of the store."""
        month_path = self.month_folder(month)
        if not files.exists(self.spark, month_path):
            return self.read().filter(in_month_partition(month))
        reader = self.spark.read.schema(schema_ddl(STORE_COLUMNS)).option(
            "basePath", self.path
        )
        return reader.parquet(month_path)

    def months(self) -> list[Month]:
        """Return the non-empty months in chronological order."""
        partitions = self._scan().select("year", "month").distinct()
        return sorted(Month(*partition) for partition in partitions.collect())

    def data_files(self) -> DataFrame:
        """List each data file's partition, ``file_name`` and ``file_size`` without opening it."""
        files_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        partition_cols = [
            F.regexp_extract("path", rf".*/{name}=(-?\d+)/", 1).cast("int").alias(name)
            for name in DATE_PARTITION_COLUMNS
        ]
        return files_df.select(
            *partition_cols, "_metadata.file_name", "_metadata.file_size"
        )

    def small_tasks(self) -> AbstractContextManager[None]:
        """Temporarily limit the task size, for jobs that shuffle or group whole rows.

        The task count scales with the size of the store. A scan cannot split a row group, so files
        written in this context use small row groups.
        """
        bytes_per_task = settings.STORE_TASK_BYTES.value(self.spark)
        num_tasks = files.size_in_bytes(self.spark, self.path) // bytes_per_task + 1
        conf = {
            "spark.sql.files.maxPartitionBytes": bytes_per_task,
            "spark.sql.files.openCostInBytes": bytes_per_task // 32,
            "spark.sql.shuffle.partitions": max(
                num_tasks, settings.shuffle_partitions(self.spark)
            ),
            "parquet.block.size": bytes_per_task // 2,
        }
        return settings.temporarily(
            self.spark, {key: str(value) for key, value in conf.items()}
        )

    def files_are_pinned(self) -> bool:
        """Return whether an unfinished job depends on the data file names staying unchanged."""
        return self._pins.entries()[-1:] == ["pinned"]

    def pin_files(self, pinned: bool) -> None:
        self._pins.add("pinned" if pinned else "released")

    def holds(self, load_id: str) -> bool:
        """Return whether a load has been written completely."""
        return files.exists(self.spark, self._marker(load_id, "done"))

    def append(self, events: DataFrame, load_id: str) -> None:
        """Append the rows of one load. Idempotent, even after a partially written attempt."""
        self.append_loads(events.withColumn(LOAD_ID, F.lit(load_id)), [load_id])

    def append_loads(self, events: DataFrame, load_ids: list[str]) -> None:
        """Idempotently append several loads in one job. Each row must have its ``load_id`` set."""
        events = events.select(*STORE_COLUMNS, LOAD_ID, *task_key(events))
        retried_ids = [
            load_id
            for load_id in load_ids
            if files.exists(self.spark, self._marker(load_id, "begun"))
        ]
        if retried_ids:
            events = materialize(events.drop(TASK_COLUMN))
            existing_events = self.read_with_loads().filter(
                date_partition_filter(collect_date_partitions(events))
            )
            events = events.exceptAll(
                existing_events.filter(F.col(LOAD_ID).isin(retried_ids))
            )
        with self.loading(load_ids):
            self._write(_rebalance_by_day(events), "append")

    @contextmanager
    def loading(self, load_ids: list[str]) -> Iterator[None]:
        """Write each load's ``begun`` marker on entry and its ``done`` marker on success."""
        self._mark(load_ids, "begun")
        yield
        self._mark(load_ids, "done")

    def replace_days(self, events: DataFrame) -> None:
        """Overwrite the date partitions present in ``events``, which must include load ids.

        If only some rows were repartitioned by day, the rest are written to separate files.
        """
        if TASK_COLUMN in events.columns:
            repartitioned = events.filter(F.isnotnull(TASK_COLUMN))
            remaining = events.filter(F.isnull(TASK_COLUMN)).drop(TASK_COLUMN)
            self.replace_files(
                _rebalance_by_day(repartitioned).unionByName(
                    _rebalance_by_day(remaining)
                )
            )
        else:
            self.replace_files(_rebalance_by_day(events))

    def replace_files(self, events: DataFrame) -> None:
        """Like ``replace_days``, but write one file per Spark partition and day in ``events``."""
        self._write(events.select(*STORE_COLUMNS, LOAD_ID), "overwrite")

    def clear(self, partitions: list[str]) -> None:
        """Drop day (``year/month/day``) or month (``year/month``) partitions."""
        path_segments = (
            map("{}={}".format, DATE_PARTITION_COLUMNS, partition.split("/"))
            for partition in partitions
        )
        paths = ["/".join([self.path, *segments]) for segments in path_segments]
        if paths and self._drop_folder is None:
            raise ObsoleteFolders(paths)
        for path in paths:
            self._drop_folder(path)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.path)

    def _write(self, events: DataFrame, mode: str) -> None:
        """Write events partitioned by date and sorted by event time.

        The writer sorts by partition columns anyway; adding the time lets readers skip row groups.
        """
        options = {
            "partitionOverwriteMode": "dynamic",
            # A job commits every finished task in its attempt directory, by default including those
            # left by a crashed job. A unique attempt id ensures that it commits only its own rows.
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1),
        }
        writer = events.sortWithinPartitions(
            *DATE_PARTITION_COLUMNS, "event_time"
        ).write.mode(mode)
        writer = writer.partitionBy(DATE_PARTITION_COLUMNS).options(**options)
        with settings.temporarily(events.sparkSession, settings.DAILY_FILES_CONF):
            writer.parquet(self.path)

    def _marker(self, load_id: str, state: str) -> str:
        return f"{self.path}/_loads/{load_id}.{state}"

    def _mark(self, load_ids: list[str], state: str) -> None:
        for load_id in load_ids:
            files.touch(self.spark, self._marker(load_id, state))


def _rebalance_by_day(events: DataFrame) -> DataFrame:
    """Rebalance by date, so a small partition gets one file and a large one is split across tasks.

    Skips the shuffle for rows that are still partitioned by ``repartition_by_day``.
    """
    return (
        events.drop(TASK_COLUMN)
        if TASK_COLUMN in events.columns
        else events.hint("rebalance", *DATE_PARTITION_COLUMNS)
    )
