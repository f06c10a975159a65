"""Rankings and cumulative sums that avoid a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.literals import array_literal
from shoptrail.operators.checkpoints import materialize


def top_n_per_group(
    df: DataFrame, keys: list[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``position``.

    Spark applies the limit in every task before the shuffle, so a skewed group stays small.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def most_frequent_per_key(
    df: DataFrame, keys: list[str], column: str, output_col: str
) -> DataFrame:
    """Return the mode of ``column`` per key as ``output_col``; ties go to the smallest value.

    Unlike Spark's ``mode``, this never holds all values of a key in memory. Nulls are skipped.
    """
    return (
        df.dropna(subset=[*keys, column])
        .groupBy(*keys, column)
        .count()
        .groupBy(*keys)
        .agg(F.min(F.struct(-F.col("count"), column))[column].alias(output_col))
    )


def with_cumulative_sums(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add global cumulative sums of integer expressions; also return the grand totals.

    The cumulative sum of 1 is the row number. Rows are range-partitioned evenly and the partitions
    are summed in parallel. Only one subtotal per partition is collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumns(
            {"_range": F.spark_partition_id(), **amounts}
        )
    )
    subtotals = partitioned_df.groupBy("_range").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    by_partition = {row["_range"]: row for row in subtotals.collect()}
    partition_ids = range(max(by_partition, default=0) + 1)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums, totals = {}, {}
    for name in amounts:
        partition_sums = [
            by_partition[i][name] if i in by_partition else 0 for i in partition_ids
        ]
        *offsets, totals[name] = accumulate(partition_sums, initial=0)
        offset = F.get(array_literal(offsets, dict(subtotals.dtypes)[name]), "_range")
        running_sums[name] = offset + F.sum(name).over(running_window)
    return partitioned_df.withColumns(running_sums).drop("_range"), totals
