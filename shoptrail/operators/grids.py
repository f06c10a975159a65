"""Block-partitioned joins that look up both keys of a pair without shuffling values per pair."""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.checkpoints import materialize

TILE_COLUMN = "_tile"
PAIRS_PER_TILE = 2_000_000


class BlockGrid:
    """Hashes keys into blocks, with one tile (partition) per unordered pair of blocks.

    Two regular joins would shuffle a value with every pair. Instead, pairs are partitioned by tile
    and each value is replicated to the tiles of its block. Joins on a key and ``TILE_COLUMN`` then
    need no shuffle.
    """

    def __init__(self, spark: SparkSession, pair_count: int) -> None:
        num_tasks = max(
            spark.sparkContext.defaultParallelism, pair_count / PAIRS_PER_TILE
        )
        self._blocks = ceil(sqrt(2 * num_tasks))

    def place(self, pairs: DataFrame, left_key: str, right_key: str) -> DataFrame:
        """Repartition pairs by tile. ``(a, b)`` and ``(b, a)`` map to the same tile."""
        return self._deal(pairs, _tile(self._block(left_key), self._block(right_key)))

    def copy(self, table: DataFrame, key: str) -> DataFrame:
        """Replicate each row to all tiles of its key. The key type must match that of the pairs."""
        blocks = F.sequence(F.lit(0), F.lit(self._blocks - 1))
        tiles = F.transform(blocks, lambda block: _tile(self._block(key), block))
        return self._deal(table, F.explode(tiles))

    def keep(self, table: DataFrame, key: str) -> DataFrame:
        """Materialize a sorted ``copy`` that repeated joins can reuse without a shuffle or sort."""
        # Disable AQE: checkpointing an adaptive plan loses its output partitioning and ordering.
        with settings.temporarily(
            table.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            return materialize(
                self.copy(table, key).sortWithinPartitions(key, TILE_COLUMN)
            )

    def _block(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._blocks))

    def _deal(self, df: DataFrame, tile: Column) -> DataFrame:
        num_tiles = self._blocks * (self._blocks + 1) // 2
        return df.withColumn(TILE_COLUMN, tile).repartitionById(num_tiles, TILE_COLUMN)


def _tile(left_block: Column, right_block: Column) -> Column:
    low = F.least(left_block, right_block)
    high = F.greatest(left_block, right_block)
    return (high * (high + 1) / 2 + low).cast("int")
