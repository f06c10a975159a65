"""Base classes for streaming jobs: output and checkpoint locations, and query startup."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail import settings
from shoptrail.streaming.upserts import UpsertTable

# The jobs set no watermark, because events must be counted however late they arrive. State is
# therefore unbounded, so keep it on disk with incremental checkpoints, not on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Stateful streams disable adaptive query execution, but the micro-batch write is stateless.
WRITE_SETTINGS = {"spark.sql.adaptive.enabled": "true", **settings.DAILY_FILES_CONF}

_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that writes to ``path`` and resumes from its checkpoint there on restart.

    ``inputs`` lists the required input columns.
    """

    inputs: list[str]
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, such as "1 minute".

        Without an interval, process all available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream.select(self.inputs))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/_progress")
            .foreachBatch(self._write_batch)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the overrides are only needed until then.
        with _START_LOCK:
            state_conf = {
                key: self.spark.conf.get(key, value)
                for key, value in STATE_DEFAULTS.items()
            }
            with settings.temporarily(self.spark, state_conf):
                return writer.start()

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with settings.temporarily(batch.sparkSession, WRITE_SETTINGS):
            self.write(batch, batch_id)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. The batch is retried after a crash."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its written output."""


class UpsertStreamJob(StreamJob):
    """A job that upserts each micro-batch's changed rows into a table keyed by ``keys``."""

    output_mode = "update"
    keys: list[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = self.open_table()

    def open_table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.path, self.keys)

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert for one micro-batch of ``transform`` output."""
        return batch

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.changes(batch), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
