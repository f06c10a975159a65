"""Tuning settings read from the session config. They affect how work is split, never results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Row count that a key must exceed to qualify as hot. Also the minimum rows per salt bucket.
HOT_KEY_ROWS = Setting("spark.shoptrail.hotKeyRows", 10_000)

# Maximum in-memory bytes of a shuffled lookup table per task; larger ones use a sort-merge join.
LOOKUP_BYTES = Setting("spark.shoptrail.lookupBytesPerTask", 64 << 20)

# Maximum Bloom filter bytes per broadcast.
FILTER_BYTES = Setting("spark.shoptrail.filterBytes", 64 << 20)

# Parquet bytes of the event store per task for operations that hold full rows, which are about
# 20 times larger in memory.
STORE_TASK_BYTES = Setting("spark.shoptrail.storeBytesPerTask", 8 << 20)

# Ordered scans split the events of a hot key into time blocks of this length.
TIME_BLOCK_SECONDS = Setting("spark.shoptrail.timeBlockSeconds", 600)

# A session or basket with more products than this is never exploded into product pairs.
LARGE_GROUP_ITEMS = Setting("spark.shoptrail.largeGroupItems", 500)

# Maximum input file bytes per streaming micro-batch, so that a backlog is processed
# incrementally and progress is checkpointed after each batch.
BATCH_BYTES = Setting("spark.shoptrail.streamBatchBytes", 64 << 30)

# Unlike the default INT96, this type has Parquet statistics that support predicate pushdown.
PRUNABLE_TIMESTAMPS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# For writes partitioned by day. Opening a file costs more than writing a few rows, so even small
# daily partitions go to separate tasks.
DAILY_FILES_CONF = {
    **PRUNABLE_TIMESTAMPS_CONF,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# An open cost above the maximum partition size stops Spark from packing files into one task.
FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "1t"}


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    raw_value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_value).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporarily(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config values within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
