"""A versioned table for iterative jobs that read and upsert only a few of many groups per step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.bloom import probably_among
from shoptrail.operators.checkpoints import new_scratch_path


class VersionedTable:
    """Materialized base ``rows`` in small groups by ``key``, with group revisions merged on read."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._key = key
        self._first = rows.withColumn("_version", F.lit(0))
        self._paths: list[str] = []

    def replace(self, updates: DataFrame) -> DataFrame:
        """Upsert complete groups as a new revision and return the written rows."""
        path = new_scratch_path(updates.sparkSession, "revision")
        updates.withColumn("_version", F.lit(len(self._paths) + 1)).write.parquet(path)
        self._paths.append(path)
        return self._revisions([path]).drop("_version")

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those matching ``filter_df`` on all its columns.

        The Bloom filter admits a few false-positive values, each with all its rows. Rows that it
        rejects are never shuffled.
        """
        revisions = self._revisions(self._paths)
        rows = self._first.unionByName(revisions)
        if filter_df is not None:
            rows = probably_among(rows, filter_df, F.xxhash64(*filter_df.columns))
        latest_versions = revisions.groupBy(self._key).agg(
            F.max("_version").alias("_latest")
        )
        return (
            rows.join(latest_versions, self._key, "left")
            .filter(F.col("_version") == F.zeroifnull("_latest"))
            .drop("_version", "_latest")
        )

    def _revisions(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._first.limit(0)
        return self._first.sparkSession.read.schema(self._first.schema).parquet(*paths)
