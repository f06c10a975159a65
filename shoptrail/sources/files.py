"""File utilities that work on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoptrail import settings


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def landing_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with recursive file lookup and a bounded micro-batch size."""
    batch_bytes = settings.BATCH_BYTES.value(spark)
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist. An empty file cannot be partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class ManagedFolder:
    """A unique directory created under ``parent``. The library only deletes within these."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"
        make_folder(spark, self.path)

    def remove(self, path: str) -> None:
        if not f"{path}/".startswith(f"{self.path}/") or "/.." in path.removeprefix(
            self.path
        ):
            raise ValueError(f"{path} does not lie in {self.path}")
        fs, hadoop_path = _resolve_hadoop_path(self.spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def safety_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted on success and kept for recovery on failure."""
    folder = ManagedFolder(spark, parent)
    yield folder.path
    folder.remove(folder.path)
