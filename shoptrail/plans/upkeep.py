"""Event store maintenance: late-event merges, quarantine replay, deduplication and compaction."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.cleaning.quality import RECOVERABLE_FIELD_KEYS, fill_attributes
from shoptrail.cleaning.rules import matches_month_number, is_complete, to_store_rows
from shoptrail.functions.events import event_hash
from shoptrail.functions.literals import literal_table
from shoptrail.operators.bloom import probably_among
from shoptrail.operators.calendars import time_range_filter
from shoptrail.operators.checkpoints import materialize
from shoptrail.schema import DATE_PARTITION_COLUMNS, EVENT_DEDUP_KEY, STORE_COLUMNS
from shoptrail.sources import files
from shoptrail.sources.store import (
    LOAD_ID,
    EventStore,
    collect_date_partitions,
    date_partition_filter,
)


def merge_late_events(store: EventStore, late: DataFrame) -> str:
    """Append the distinct, complete late events not yet in the store; return their load id.

    Existing files are not modified. A duplicate may be in any date partition, so the store is
    filtered by event time, using Parquet statistics instead of partition pruning. Of those rows,
    only the ones that pass a Bloom filter built from the incoming batch are shuffled and compared.
    """
    incoming = materialize(to_store_rows(late.filter(is_complete())).distinct())
    stored = store.read().filter(
        time_range_filter(incoming, "event_time", "event_time")
    )
    stored = probably_among(stored, incoming, event_hash())
    # Grouping is null-safe, and partial aggregation collapses stored duplicates before the shuffle.
    new_events = (
        incoming.withColumn("stored", F.lit(False))
        .unionByName(
            stored.select(*EVENT_DEDUP_KEY, F.lit(True).alias("stored")),
            allowMissingColumns=True,
        )
        .groupBy(*EVENT_DEDUP_KEY)
        .agg(*[F.max(name).alias(name) for name in [*DATE_PARTITION_COLUMNS, "stored"]])
        .filter(~F.col("stored"))
    )
    load_id = f"late-{uuid.uuid4().hex}"
    store.append(new_events, load_id)
    return load_id


def replay_quarantine(store: EventStore, rejected: DataFrame, raw: DataFrame) -> str:
    """Recover quarantined events that are missing only a brand or category path.

    Missing fields are imputed from the most common values in ``raw``. The rows are merged as late
    events to avoid duplicating any that also arrived complete. Returns the added rows' load id.
    """
    is_recoverable = F.col("reason").isin(
        [f"missing_{attribute}" for attribute in RECOVERABLE_FIELD_KEYS]
    )
    candidates = rejected.filter(
        is_recoverable & matches_month_number(F.col("file_month"))
    )
    return merge_late_events(store, fill_attributes(candidates, raw))


def deduplicate_store(store: EventStore) -> list[str]:
    """Remove duplicate rows, rewriting only the date partitions that contain them.

    Returns those partitions as ``year/month/day``. Rerun the job if it is interrupted.
    """
    _prepare_rewrite(store)
    stored = store.read_with_loads()
    # Comparing hashes rules out most partitions while shuffling only a few bytes per row.
    hash_counts = stored.groupBy(
        *DATE_PARTITION_COLUMNS, "event_time", F.xxhash64(*EVENT_DEDUP_KEY)
    ).count()
    candidate_partitions = collect_date_partitions(
        hash_counts.filter(F.col("count") > 1)
    )
    if not candidate_partitions:
        return []
    deduplicated = (
        stored.filter(date_partition_filter(candidate_partitions))
        .groupBy(*STORE_COLUMNS)
        .agg(F.min(LOAD_ID).alias(LOAD_ID), F.count("*").alias("copies"))
    )
    with _stage_rewrite(store, deduplicated) as staged:
        partitions = collect_date_partitions(staged.filter(F.col("copies") > 1))
        store.replace_days(staged.filter(date_partition_filter(partitions)))
    return partitions


def compact(store: EventStore, target_bytes: int = 128 << 20) -> list[str]:
    """Compact date partitions that have more files than needed at ``target_bytes`` per file.

    Streaming and late-event loads add a file to every partition they write to. Returns the
    rewritten partitions as ``year/month/day``. Rerun the job if it is interrupted.
    """
    _prepare_rewrite(store)
    fragmented = partition_file_stats(store, target_bytes).filter(
        F.col("files") > F.col("needed_files")
    )
    targets = sorted(
        fragmented.select(*DATE_PARTITION_COLUMNS, "needed_files").collect()
    )
    if not targets:
        return []
    *offsets, total_files = accumulate((row.needed_files for row in targets), initial=0)
    column_types = dict.fromkeys(
        [*DATE_PARTITION_COLUMNS, "needed_files", "first_file"], "int"
    )
    plan = literal_table(
        store.spark,
        [(*row, offset) for row, offset in zip(targets, offsets)],
        **column_types,
    )
    partitions = collect_date_partitions(plan)
    # Hashing the input partition id spreads even identical rows and is stable across task retries.
    row_hash = F.hash(F.spark_partition_id(), *EVENT_DEDUP_KEY)
    with _stage_rewrite(
        store, store.read_with_loads().filter(date_partition_filter(partitions))
    ) as staged:
        with_file_ids = staged.join(
            F.broadcast(plan), DATE_PARTITION_COLUMNS
        ).withColumn("file", F.col("first_file") + F.pmod(row_hash, "needed_files"))
        store.replace_files(with_file_ids.repartitionById(total_files, "file"))
    return partitions


def partition_file_stats(store: EventStore, target_bytes: int) -> DataFrame:
    """Return each date partition's ``files``, ``bytes`` and ``needed_files`` at the target size."""
    total_bytes = F.sum("file_size")
    return (
        store.data_files()
        .groupBy(DATE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("files"),
            total_bytes.alias("bytes"),
            F.ceil(total_bytes / target_bytes).alias("needed_files"),
        )
    )


def replace_loads(
    store: EventStore, events: DataFrame, load_ids: list[str], partition_filter: Column
) -> list[str]:
    """Replace the rows from ``load_ids`` that match ``partition_filter`` with ``events``.

    Only date partitions containing old or new rows are rewritten and returned. An interruption
    can leave both versions in a partition; rerunning the job replaces both.
    """
    _prepare_rewrite(store)
    events = materialize(events)
    stored = store.read_with_loads()
    is_replaced = F.coalesce(F.col(LOAD_ID).isin(load_ids), F.lit(False))
    replaced = stored.filter(partition_filter & is_replaced)
    retained = stored.filter(~is_replaced)
    partitions = collect_date_partitions(
        replaced.unionByName(events, allowMissingColumns=True)
    )
    merged = retained.filter(date_partition_filter(partitions)).unionByName(
        events, allowMissingColumns=True
    )
    with _stage_rewrite(store, merged) as staged, store.loading(load_ids):
        # Each task staged one file, so reading one file per task preserves any partitioning by day.
        with settings.temporarily(store.spark, settings.FILE_PER_TASK_CONF):
            store.replace_days(staged)
        empty_partitions = sorted(
            set(partitions) - set(collect_date_partitions(staged))
        )
    store.clear(empty_partitions)
    return partitions


@contextmanager
def _stage_rewrite(store: EventStore, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage replacement rows inside the store for the duration of a partition rewrite.

    Overwrites are not atomic and a failure can lose a partition, so the staged copy is then kept.
    """
    with store.small_tasks(), files.safety_folder(
        store.spark, _rewrite_staging_path(store)
    ) as staging_dir:
        rows.write.parquet(f"{staging_dir}/rows")
        files.touch(store.spark, f"{staging_dir}/saved")
        yield store.spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


def _prepare_rewrite(store: EventStore) -> None:
    if store.files_are_pinned():
        raise RuntimeError(f"an expiry of {store.path} was stopped; run it again first")
    recover_interrupted_rewrite(store)


def recover_interrupted_rewrite(store: EventStore) -> None:
    """Append any rows staged by an interrupted rewrite that are missing from the store."""
    spark = store.spark
    for name in files.list_names(spark, _rewrite_staging_path(store)):
        staging_dir = f"{_rewrite_staging_path(store)}/{name}"
        markers = files.list_names(spark, staging_dir)
        if "saved" in markers and "recovered" not in markers:
            staged = spark.read.parquet(f"{staging_dir}/rows").select(
                *STORE_COLUMNS, LOAD_ID
            )
            stored = store.read_with_loads().filter(
                date_partition_filter(collect_date_partitions(staged))
            )
            store.append_loads(staged.exceptAll(stored), load_ids=[])
            files.touch(spark, f"{staging_dir}/recovered")


def _rewrite_staging_path(store: EventStore) -> str:
    return f"{store.path}/_rewrites"
