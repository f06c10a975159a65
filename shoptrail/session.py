"""SparkSession setup with the library's recommended configuration.

Any session is supported: results do not depend on its time zone or on ANSI mode.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from shoptrail.settings import PRUNABLE_TIMESTAMPS_CONF
from shoptrail.sources import files

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **PRUNABLE_TIMESTAMPS_CONF,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Input bytes per shuffle partition. Parquet data is several times larger once decoded.
PARTITION_BYTES = 64 << 20
MAX_PARTITIONS = 200_000


def build_session(
    name: str = "shoptrail",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, paths: Iterable[str]) -> None:
    """Set the shuffle partition count from the input size at ``paths``, unless already configured.

    Overestimating is cheap because AQE coalesces small partitions; underestimating causes spills.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        estimate = (
            sum(files.size_in_bytes(spark, path) for path in paths) // PARTITION_BYTES
        )
        num_partitions = min(
            max(estimate, spark.sparkContext.defaultParallelism), MAX_PARTITIONS
        )
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
