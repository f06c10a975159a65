"""Keyed Parquet tables with exactly-once upserts from streaming micro-batches."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.dates import DAY, MICROS_PER_SECOND, time_bucket
from shoptrail.operators.calendars import instant, overlaps, time_ranges
from shoptrail.sources import files

# Tombstone flag: a change row with this column set to true deletes its key.
DELETED = "_deleted"

RowFilter = Callable[[DataFrame], DataFrame]


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


class UpsertTable:
    """Merge-on-read table: batches write only changed rows and reads return the latest row per key.

    To limit read amplification, every 10th batch is compacted with the previous 9, every 100th with
    the previous 99, and so on for all powers of ``merge_every``. However long the stream runs, a
    row is rewritten only once per compaction level. Each level reuses its directories as a ring
    buffer, so those being read are not overwritten for at least ``merge_every`` more batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], merge_every: int = 10
    ) -> None:
        if merge_every < 2:
            raise ValueError("a merge takes at least two batches")
        self.spark = spark
        self.path = path
        self.keys = keys
        self.merge_every = merge_every

    def exists(self) -> bool:
        return self.last_batch() >= 0

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        markers = files.matching_names(self.spark, f"{self.path}/slot-*/_batch-*")
        return max((int(name.removeprefix("_batch-")) for name in markers), default=-1)

    def read(self, row_filter: RowFilter = _no_filter) -> DataFrame:
        """Return the current rows, optionally filtered by ``row_filter``.

        ``row_filter`` runs before the shuffle on all stored versions, including outdated ones.
        If it keeps a row, it must also keep all later versions of that key.
        """
        last_batch_id = self.last_batch()
        if last_batch_id < 0:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        latest = self._newest(row_filter(self._written(0, last_batch_id)))
        return latest.filter(~F.col(DELETED)).drop("_batch", DELETED)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes, at most one row per key. Batch IDs must be sequential from 0."""
        last_batch_id = self.last_batch()
        if batch_id == last_batch_id:
            # A restart replays the last batch. It must still run so that Spark commits its state.
            changes.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"{self.path} holds batch {last_batch_id} and cannot take batch {batch_id}"
            )
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        rows = changes.withColumn("_batch", F.lit(batch_id).cast("long"))
        first_batch_id = batch_id + 1 - self._span(batch_id)
        if first_batch_id < batch_id:
            rows = self._newest(
                rows.unionByName(self._written(first_batch_id, last_batch_id))
            )
        if first_batch_id == 0:
            rows = rows.filter(~F.col(DELETED))
        self._writer(rows).mode("overwrite").parquet(self._slot(batch_id))
        files.touch(self.spark, f"{self._slot(batch_id)}/_batch-{batch_id}")

    def _span(self, batch_id: int) -> int:
        """Return the number of batches compacted into this batch's directory, including itself."""
        span = 1
        while (batch_id + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _slot(self, batch_id: int) -> str:
        span = self._span(batch_id)
        return f"{self.path}/slot-{span}-{batch_id // span % (2 * self.merge_every)}"

    def _written(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        """Read the rows written by an inclusive range of batches, using the fewest directories."""
        paths = []
        while last_batch_id >= first_batch_id:
            paths.append(self._slot(last_batch_id))
            last_batch_id -= self._span(last_batch_id)
        return self._scan(paths)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths)

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in self.keys]
        latest_values = [F.max_by(name, "_batch").alias(name) for name in value_columns]
        return rows.groupBy(*self.keys).agg(*latest_values)


class DailyUpsertTable(UpsertTable):
    """An ``UpsertTable`` partitioned by the first and last day of each row's period.

    ``period`` names the start and end timestamp columns in ``schema``. An update may extend a
    key's period but must never shorten it.
    """

    FOLDERS = ["first_day", "last_day"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: str,
        period: tuple[str, str],
    ) -> None:
        super().__init__(spark, path, keys)
        self.period = period
        self._schema = (
            f"{schema}, {DELETED} boolean, _batch long, first_day long, last_day long"
        )

    def read(self, row_filter: RowFilter = _no_filter) -> DataFrame:
        return super().read(row_filter).drop(*self.FOLDERS)

    def near(
        self, rows: DataFrame, margin: int = 0, row_filter: RowFilter = _no_filter
    ) -> DataFrame:
        """Return current rows whose periods are within ``margin`` seconds of those in ``rows``.

        The result may include a few extra rows. Partitions for other days are pruned.
        """

        def to_epoch_day(micros: int) -> Column:
            return F.lit(micros // (DAY * MICROS_PER_SECOND))

        ranges = time_ranges(rows, *self.period, margin)
        in_range = overlaps(*self.FOLDERS, ranges, to_epoch_day) & overlaps(
            *self.period, ranges, instant
        )
        return self.read(lambda df: row_filter(df.filter(in_range)))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        day_columns = {
            name: time_bucket(DAY, time)
            for name, time in zip(self.FOLDERS, self.period)
        }
        rebalanced = rows.withColumns(day_columns).hint("rebalance", *day_columns)
        return rebalanced.sortWithinPartitions(
            *day_columns, self.period[0]
        ).write.partitionBy(*day_columns)

    def _scan(self, paths: list[str]) -> DataFrame:
        return reduce(
            DataFrame.union, map(self.spark.read.schema(self._schema).parquet, paths)
        )
