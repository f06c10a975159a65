"""Feed streaming jobs from landing directories, or replay an archived table through them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import settings
from shoptrail.operators.checkpoints import new_scratch_path
from shoptrail.sources import files
from shoptrail.streaming.base import StreamJob


def landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing_dir`` or its subdirectories."""
    return files.landing_reader(spark).schema(schema).parquet(landing_dir)


def replay(source_df: DataFrame, job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Replay all rows of ``source_df`` through a new job and return the job's result.

    Rows are split into batches at random, regardless of event time, so most arrive late. The
    job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = source_df.sparkSession
    source_df = source_df.select(job.inputs)
    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    landing_dir = f"{replay_dir}/landing"
    batched_df = source_df.withColumn("delivery", F.floor(F.rand(seed=0) * num_batches))
    # With a concurrent writer for each output partition, tasks can skip sorting their rows.
    with settings.temporarily(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"}
    ):
        batched_df.write.partitionBy("delivery").parquet(staging_dir)
    batch_dirs = files.matching_names(spark, f"{staging_dir}/delivery=*")
    if not batch_dirs:
        # Run one batch even for an empty source, so that the job creates its tables.
        batch_dirs = ["delivery=0"]
        source_df.write.parquet(f"{staging_dir}/{batch_dirs[0]}")

    # Every state partition adds overhead to every batch, so for a small source use only as many
    # as can run in parallel.
    parallelism = max(
        spark.sparkContext.defaultParallelism, source_df.rdd.getNumPartitions()
    )
    num_partitions = min(parallelism, settings.shuffle_partitions(spark))
    files.make_folder(spark, landing_dir)
    stream = landing_stream(spark, landing_dir, source_df.schema)
    with settings.temporarily(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        for batch_dir in batch_dirs:
            files.move(
                spark, f"{staging_dir}/{batch_dir}", f"{landing_dir}/{batch_dir}"
            )
            job.start(stream).awaitTermination()
    return job.read()
