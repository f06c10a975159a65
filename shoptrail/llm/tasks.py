"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import settings
from shoptrail.llm.arrays import changes
from shoptrail.operators.checkpoints import new_scratch_path
from shoptrail.sources import files

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Bytes of text a task processes at once. Temporary arrays need about 20 times as much memory.
SLICE_BYTES = 4 << 20

_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields its output columns as arrays or lists."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Python workers are reused, and idle ones would retain memory freed by Arrow and NumPy.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``size`` bytes of ``column``, or one oversized value."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        yield from _split_batch(batch, changes(end_offsets // size))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, column)), schema
    )


def map_groups(
    df: DataFrame,
    group_col: str,
    num_groups: int,
    sort_cols: Sequence[Column | str],
    func: Callable[[int, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream the sorted rows of each group through ``func(group_id, batches)``.

    ``group_col`` holds zero-based ids for approximately ``num_groups`` groups, which are assigned
    to partitions round-robin.
    """

    def split_by_group(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            for group_batch in _split_batch(
                batch, changes(batch[group_col].to_numpy())
            ):
                yield group_batch[group_col][0].as_py(), group_batch

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for group_id, keyed_batches in groupby(
            split_by_group(batches), key=itemgetter(0)
        ):
            yield from func(group_id, map(itemgetter(1), keyed_batches))

    num_partitions = max(
        1, min(num_groups, settings.shuffle_partitions(df.sparkSession))
    )
    partitioned_df = df.repartitionById(
        num_partitions, F.pmod(group_col, F.lit(num_partitions)).cast("int")
    )
    return map_partitions(
        partitioned_df.sortWithinPartitions(group_col, *sort_cols),
        process_groups,
        schema,
    )


def sum_vectors(
    df: DataFrame,
    func: Callable[[Batches], Iterable[tuple[str, np.ndarray]]],
    size: int,
) -> dict[str, np.ndarray]:
    """Sum the ``(name, vector)`` pairs from ``func`` by name. Missing names default to zeros.

    Vectors are pre-aggregated within each partition, and at most ``size`` sums per name are
    collected to the driver. Sums are doubles, so integer counts are exact up to 2**53.
    """

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        partial_sums = defaultdict(lambda: np.zeros(size))
        for name, vector in func(batches):
            partial_sums[name] += vector
        for name, vector in partial_sums.items():
            nonzero_idx = np.flatnonzero(vector)
            yield pa.repeat(name, len(nonzero_idx)), nonzero_idx, vector[nonzero_idx]

    sparse_sums = (
        map_partitions(df, sum_partition, "name string, cell int, amount double")
        .groupBy("name", "cell")
        .agg(F.sum("amount"))
        .toArrow()
    )
    totals = defaultdict(lambda: np.zeros(size))
    for name, idx, value in zip(*sparse_sums.to_pydict().values()):
        totals[name][idx] = value
    return totals


def _split_batch(batch: pa.RecordBatch, is_start: np.ndarray) -> Batches:
    for start, end in pairwise([*np.flatnonzero(is_start), batch.num_rows]):
        yield batch.slice(start, end - start)
