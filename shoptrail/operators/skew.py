"""Detect hot keys that are too large for one task and apply skew handling only to those."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.literals import array_literal
from shoptrail.operators.checkpoints import materialize_and_measure

# Hot keys are detected by counting rows per hash bucket. Only hot buckets' counts are collected.
BUCKETS_PER_PARTITION = 64

# Target rows per salt are the mean partition size divided by this value. This bounds the number of
# hot buckets at any scale and limits the rows replicated by salting to a fraction of a lookup table.
SALTS_PER_PARTITION = 8


class SaltingPlan:
    """A plan for salting the hot keys of ``rows``, each in proportion to its row count.

    Building it takes one pass over the key columns. Rows are counted per hash bucket, which tasks
    can pre-aggregate even for high-cardinality keys, and which also detects skew on null keys.
    A key is hot if its row count exceeds both the target rows per salt and ``min_rows``.
    ``is_hot`` is true for hot keys and for the few others that share a bucket with one.
    If ``rows`` is pre-aggregated, ``weight`` names the column holding the original row counts.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: list[str],
        min_rows: int | None = None,
        weight: str | None = None,
    ) -> None:
        spark = rows.sparkSession
        num_partitions = settings.shuffle_partitions(spark)
        bucket = F.pmod(
            F.xxhash64(*keys), F.lit(BUCKETS_PER_PARTITION * num_partitions)
        )
        counts = rows.groupBy(bucket).agg(F.sum(weight or F.lit(1)).alias("count"))
        counts, metrics = materialize_and_measure(
            counts, total=F.sum("count"), largest=F.max("count")
        )
        rows_per_salt = max(
            min_rows or settings.HOT_KEY_ROWS.value(spark),
            (metrics["total"] or 0) / (SALTS_PER_PARTITION * num_partitions),
        )
        self.is_needed = (metrics["largest"] or 0) > rows_per_salt
        hot_buckets = (
            counts.filter(F.col("count") > rows_per_salt).collect()
            if self.is_needed
            else []
        )
        salt_counts = {
            bucket_id: ceil(count / rows_per_salt) for bucket_id, count in hot_buckets
        }
        self._salts = F.coalesce(_lookup_in_literal_map(salt_counts, bucket), F.lit(1))
        self.is_hot = self._salts > 1
        self.keys = [*keys, "_salt"]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt hashes the row's values with its input partition id. This distributes even
        duplicate rows while remaining deterministic across task retries.
        """
        row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
        return rows.withColumn("_salt", F.pmod(row_hash, self._salts))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row for every salt of its key. Key types must match those in ``rows``."""
        return table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
        )


def _lookup_in_literal_map(mapping: dict[int, int], key: Column) -> Column:
    """Look up ``key`` in a literal map, split into buckets because Spark searches maps linearly."""
    buckets = [[] for _ in range(len(mapping) + 1)]
    for entry_key, value in mapping.items():
        buckets[entry_key % len(buckets)].append({"key": entry_key, "value": value})
    bucket_array = array_literal(buckets, "array<struct<key bigint, value bigint>>")
    entries = F.get(bucket_array, (key % len(buckets)).cast("int"))
    return F.try_element_at(F.map_from_entries(entries), key)


def apply_per_key(
    rows: DataFrame, keys: list[str], transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(rows, split)``, which must process each key independently, to all keys.

    Non-skewed keys are shuffled once, so aggregations and windows in ``transform`` need no further
    shuffle. Hot keys are passed separately, unshuffled and with ``split`` set, and ``transform``
    must keep them distributed. ``rows`` is read up to three times, so it should be a scan.
    """
    salting = SaltingPlan(rows, keys)
    if not salting.is_needed:
        return transform(rows.repartition(*keys), False)
    non_skewed_df = rows.filter(~salting.is_hot).repartition(*keys)
    return transform(non_skewed_df, False).unionByName(
        transform(rows.filter(salting.is_hot), True)
    )
