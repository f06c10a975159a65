"""Event deduplication across micro-batches, however far apart the duplicates arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.checkpoints import materialize
from shoptrail.streaming.upserts import DailyUpsertTable


class SeenEvents:
    """Tracks each processed event's timestamp and SHA-256 in a date-partitioned table at ``path``.

    Duplicates share a timestamp, so a batch is checked only against the partitions for its dates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DailyUpsertTable(
            spark,
            path,
            keys=["event_time", "digest"],
            schema="event_time timestamp, digest binary",
            period=("event_time", "event_time"),
        )

    def admit(
        self, events: DataFrame, batch_id: int, write_fn: Callable[[DataFrame], None]
    ) -> None:
        """Drop events seen in earlier batches and pass the rest to ``write_fn``.

        ``events`` must already be distinct. Rows are marked as seen only after the write, so
        ``write_fn`` must be idempotent.
        """
        if batch_id == self.table.last_batch():
            return
        payload_json = F.to_json(
            F.struct(*[name for name in events.columns if name != "event_time"])
        )
        new_events = materialize(
            events.withColumn("digest", F.unhex(F.sha2(payload_json, 256)))
        )
        if self.table.exists():
            new_events = materialize(
                new_events.join(
                    self.table.near(new_events), self.table.keys, "left_anti"
                )
            )
        write_fn(new_events.drop("digest"))
        self.table.upsert(new_events.select(self.table.keys), batch_id)
