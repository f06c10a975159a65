"""Repartition raw events once for both deduplication and date-partitioned writes."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.dates import DAY, time_bucket
from shoptrail.functions.literals import literal_table
from shoptrail.operators.checkpoints import materialize
from shoptrail.operators.skew import SaltingPlan
from shoptrail.schema import EVENT_FIELDS, FILE_KEY, SESSION_KEY

TASK_COLUMN = "_task"
WEIGHT_COLUMN = "_weight"

# Approximate in-memory size of an event's nine fields.
EVENT_BYTES = 256


def repartition_by_day(raw_events: DataFrame) -> DataFrame:
    """Repartition events to co-locate duplicates and fit each day in as few partitions as possible.

    ``TASK_COLUMN`` holds the partition ID, so a grouping that includes it needs no further shuffle.
    Large days are split by session, because rows with the same session token compress well
    together. Hot sessions are deduplicated and then split as well; ``WEIGHT_COLUMN`` holds the
    number of identical events that each row represents. Rows are first counted by day and session,
    so ``raw_events`` should be in a columnar format.
    """
    # Rows with a null timestamp also need a partition, so assign them to day 0.
    df = raw_events.select(
        *FILE_KEY, *EVENT_FIELDS, F.zeroifnull(time_bucket(DAY)).alias("_day")
    )
    salting = SaltingPlan(df, ["_day", *SESSION_KEY])
    weighted = df.withColumn(WEIGHT_COLUMN, F.lit(1))
    partition_hash = F.hash(*SESSION_KEY)
    if salting.is_needed:
        deduplicated = (
            df.filter(salting.is_hot)
            .groupBy(df.columns)
            .agg(F.count("*").alias(WEIGHT_COLUMN))
        )
        weighted = weighted.filter(~salting.is_hot).unionByName(
            materialize(deduplicated)
        )
        partition_hash = F.when(salting.is_hot, F.hash(*EVENT_FIELDS)).otherwise(
            partition_hash
        )

    plan, num_partitions = _plan_partitions(
        raw_events.sparkSession, sorted(weighted.groupBy("_day").count().collect())
    )
    partition_id = F.col("first_task") + F.pmod(partition_hash, "tasks")
    return (
        weighted.join(F.broadcast(plan), "_day", "left")
        .select(
            *FILE_KEY, *EVENT_FIELDS, WEIGHT_COLUMN, partition_id.alias(TASK_COLUMN)
        )
        .repartitionById(num_partitions, TASK_COLUMN)
    )


def task_key(df: DataFrame) -> list[str]:
    """Return the extra grouping key, if any, that avoids a shuffle after ``repartition_by_day``."""
    return [TASK_COLUMN] if TASK_COLUMN in df.columns else []


def row_count(df: DataFrame) -> Column:
    """Return an aggregate expression that counts events, using row weights if present."""
    return F.sum(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else F.count("*")


def _plan_partitions(
    spark: SparkSession, day_counts: list[tuple[int, int]]
) -> tuple[DataFrame, int]:
    """Return each day's partition range (``first_task``, ``tasks``) and the total partition count.

    Partitions are filled up to the session's advisory partition size. Small days share a
    partition, as long as that leaves no core idle.
    """
    max_rows = max(
        settings.advisory_partition_bytes(spark) // EVENT_BYTES,
        settings.HOT_KEY_ROWS.value(spark),
    )
    rows_per_core = (
        sum(count for _, count in day_counts) / spark.sparkContext.defaultParallelism
    )
    plan = []
    num_partitions = 0
    remaining_capacity = 0
    for day, count in day_counts:
        day_partitions = ceil(count / max_rows)
        if count > remaining_capacity:
            num_partitions = num_partitions + day_partitions
            remaining_capacity = min(max_rows, rows_per_core)
        remaining_capacity -= count
        plan.append((day, num_partitions - day_partitions, day_partitions))
    return literal_table(
        spark, plan, _day="bigint", first_task="int", tasks="int"
    ), max(num_partitions, 1)
