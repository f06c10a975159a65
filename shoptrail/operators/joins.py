"""Skew-resistant equi-joins between a large DataFrame and a lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from shoptrail import settings
from shoptrail.operators.checkpoints import materialize_and_measure
from shoptrail.operators.skew import SaltingPlan


class LookupTable:
    """A materialized table with one row per key, whose size determines the join strategy.

    It is broadcast if it fits the session's broadcast threshold, so the other side is not
    shuffled at all. Otherwise both sides are shuffled by ``salted_join``. A sort-merge join is used
    only if a partition of the table is too large for a task's memory.
    """

    def __init__(self, table: DataFrame, keys: list[str]) -> None:
        row_bytes = _estimate_bytes(F.struct("*"), table.schema)
        self.keys = keys
        self.table, metrics = materialize_and_measure(
            table, rows=F.count("*"), bytes=F.sum(row_bytes)
        )
        self.row_count = metrics["rows"]
        spark = table.sparkSession
        total_bytes = metrics["bytes"] or 0
        self.is_small = total_bytes <= settings.broadcast_threshold_bytes(spark)
        partition_bytes = total_bytes / settings.shuffle_partitions(spark)
        self._strategy = (
            "shuffle_hash"
            if partition_bytes <= settings.LOOKUP_BYTES.value(spark)
            else "merge"
        )

    def attach(self, rows: DataFrame, how: str = "left", **renames: str) -> DataFrame:
        """Join ``rows`` to the table, whose columns are first renamed as ``old="new"``."""
        table = self.table.withColumnsRenamed(renames)
        keys = [renames.get(key, key) for key in self.keys]
        if self.is_small:
            return rows.join(F.broadcast(table), keys, how)
        return salted_join(rows, table.hint(self._strategy), keys, how)

    def attach_counted(
        self, rows: DataFrame, key_counts: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join in one pass over ``rows``, detecting hot keys from ``count`` in ``key_counts``."""
        if self.is_small:
            return self.attach(rows, how)
        salting = SaltingPlan(key_counts, self.keys, weight="count")
        return _join(rows, self.table.hint(self._strategy), self.keys, how, salting)

    def attach_even(self, rows: DataFrame) -> DataFrame:
        """Left join without salting. Use only when ``rows`` cannot contain hot keys."""
        strategy = "broadcast" if self.is_small else self._strategy
        return rows.join(self.table.hint(strategy), self.keys, "left")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a single-use ``LookupTable``."""
    return LookupTable(table, keys).attach(rows, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows``.

    ``rows`` is read twice, so it should be a scan or a checkpoint.
    """
    if rows.select(keys).dtypes != table.select(keys).dtypes:
        raise TypeError(f"the keys {keys} must have the same types on both sides")
    return _join(rows, table, keys, how, SaltingPlan(rows, keys))


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, salting: SaltingPlan
) -> DataFrame:
    if not salting.is_needed:
        return rows.join(table, keys, how)
    return (
        salting.spread(rows).join(salting.copy(table), salting.keys, how).drop("_salt")
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in a hash table, including its slot and padding."""
    if isinstance(data_type, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    if isinstance(data_type, StructType):
        return (
            sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            + 16
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.zeroifnull(F.array_size(value)) * 8 + 16
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _estimate_bytes(item, data_type.elementType),
        )
        return F.coalesce(element_bytes, F.lit(0)) + 16
    return F.lit(8)
