"""Incremental exact deduplication of a corpus, one batch at a time.

A batch's new texts are written to an immutable snapshot, bucketed by digest, with one binary fuse
filter per bucket. Later batches probe the filters with their digests only. The few hits are joined
to the buckets and compared byte for byte, so neither a false positive nor a digest collision can
merge different texts. Duplicates within a batch are grouped separately.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.literals import literal_table
from shoptrail.llm import corpus
from shoptrail.llm.corpus import DOCUMENT_KEY
from shoptrail.llm.fuse_filter import FINGERPRINT_DTYPE, FuseFilter
from shoptrail.llm.tasks import Batches, Columns, map_groups
from shoptrail.operators.bloom import probably_among
from shoptrail.operators.checkpoints import get_checkpoint_dir
from shoptrail.operators.joins import LookupTable, lookup_join
from shoptrail.sources import files

# Target number of texts per bucket, which gives a filter of about 300 kB.
TEXTS_PER_BUCKET = 1 << 17

# Maximum number of matching buckets to push down as an IN predicate so the scan skips the rest.
MAX_LISTED_BUCKETS = 2000

TEXTS_SCHEMA = "doc_id long, variant int, text string, digest long, bucket long"
FILTERS_SCHEMA = "bucket long, seed long, segment_length long, slots binary"


def digest() -> Column:
    return F.xxhash64("text")


class Snapshot:
    """A directory of distinct texts that is immutable once written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.buckets = (
            spark.read.schema("buckets long").json(f"{path}/manifest").first().buckets
        )
        self.texts = spark.read.schema(TEXTS_SCHEMA).parquet(f"{path}/texts")
        self.filters = spark.read.schema(FILTERS_SCHEMA).parquet(f"{path}/filters")

    @classmethod
    def seal(cls, batch: DataFrame, duplicates: DataFrame, path: str) -> "Snapshot":
        """Write a batch to a new directory, excluding the rows reported by ``find_duplicates``.

        The manifest is written last.
        """
        spark = batch.sparkSession
        buckets = max(
            settings.shuffle_partitions(spark), ceil(batch.count() / TEXTS_PER_BUCKET)
        )
        new_docs = _with_digest(batch).join(duplicates, DOCUMENT_KEY, "left_anti")
        clustered = (
            new_docs.select("*", _bucket(buckets))
            .repartition("bucket")
            .sortWithinPartitions("bucket", "digest")
        )
        with corpus.reduce_disk_usage(spark):
            clustered.write.parquet(f"{path}/texts")

        def build_filter(bucket: int, batches: Batches) -> Iterator[Columns]:
            fuse_filter = FuseFilter.build(
                np.concatenate([b["digest"].to_numpy() for b in batches])
            )
            yield [bucket], [fuse_filter.seed], [fuse_filter.segment_length], [
                fuse_filter.table.tobytes()
            ]

        digests = (
            spark.read.schema(TEXTS_SCHEMA)
            .parquet(f"{path}/texts")
            .select("bucket", "digest")
        )
        map_groups(
            digests, "bucket", buckets, [], build_filter, FILTERS_SCHEMA
        ).write.parquet(f"{path}/filters")
        literal_table(spark, [(buckets,)], buckets="long").write.json(
            f"{path}/manifest"
        )
        return cls(spark, path)

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the digests that pass their bucket's filter.

        The filter row sorts first in each bucket, so a task reads it before the digests.
        """

        def probe_filter(_: int, batches: Batches) -> Iterator[Columns]:
            first_batch = next(batches)
            (filter_row,) = first_batch[:1].to_pylist()
            if filter_row["slots"] is None:
                return
            table = np.frombuffer(filter_row["slots"], FINGERPRINT_DTYPE)
            fuse_filter = FuseFilter(
                filter_row["seed"], filter_row["segment_length"], table
            )
            for batch in chain([first_batch[1:]], batches):
                batch_digests = batch["digest"].to_numpy()
                yield [batch_digests[fuse_filter.contains(batch_digests)]]

        probes = digests.select("digest", _bucket(self.buckets))
        combined = self.filters.unionByName(probes, allowMissingColumns=True)
        order = [F.asc_nulls_first("digest")]
        return map_groups(
            combined, "bucket", self.buckets, order, probe_filter, "digest long"
        )

    def candidates(self, digests: DataFrame) -> DataFrame:
        """Return the stored documents that match ``digests``, which must be distinct.

        Most non-matching documents are filtered out before the shuffle.
        """
        positives = corpus.saved(self.screen(digests), "positives")
        stored = self.texts
        matched_buckets = (
            positives.select(_bucket(self.buckets))
            .distinct()
            .take(MAX_LISTED_BUCKETS + 1)
        )
        if len(matched_buckets) <= MAX_LISTED_BUCKETS:
            stored = stored.filter(
                F.col("bucket").isin([bucket for (bucket,) in matched_buckets])
            )
        stored = probably_among(stored.drop("bucket"), positives, F.col("digest"))
        return corpus.saved(stored.join(positives, "digest", "left_semi"), "candidates")


def find_duplicates(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``(doc_id, variant, keep_id)`` for each duplicate document in the batch.

    A document already in a snapshot is always kept. For a new text, the largest id is kept.
    """
    docs = _with_digest(batch)
    digest_counts = corpus.saved(docs.groupBy("digest").count(), "digests")
    stored = docs.limit(0)
    for snapshot in snapshots:
        stored = stored.unionByName(snapshot.candidates(digest_counts))

    # Only texts whose digest occurs more than once need a byte comparison.
    repeated_digests = (
        digest_counts.filter(F.col("count") > 1)
        .select("digest")
        .union(stored.select("digest"))
    )
    digest_lookup = LookupTable(repeated_digests.distinct(), ["digest"])
    candidates = probably_among(docs, digest_lookup.table, F.col("digest"))
    candidates = corpus.saved(
        digest_lookup.attach_counted(candidates, digest_counts, "left_semi"), "suspects"
    )

    # Map-side aggregation means a heavily duplicated text is shuffled only once per task.
    def max_id_per_text(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("digest", "text").agg(F.max("doc_id").alias(alias))

    canonical_docs = (
        max_id_per_text(candidates, "new_id")
        .join(max_id_per_text(stored, "stored_id"), ["digest", "text"], "left")
        .select(
            "digest",
            F.col("text").alias("keep_text"),
            F.coalesce("stored_id", "new_id").alias("keep_id"),
            F.col("stored_id").isNotNull().alias("is_stored"),
        )
    )
    duplicates = (
        lookup_join(candidates, canonical_docs, ["digest"], "inner")
        .filter(F.col("text") == F.col("keep_text"))
        .filter(F.col("is_stored") | (F.col("doc_id") != F.col("keep_id")))
    )
    return corpus.saved(
        duplicates.select(*DOCUMENT_KEY, "keep_id").distinct(), "copies"
    )


def deduplicate(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return ``(doc_id, variant, keep_id, group_size, kept, text_sha256)`` for every document.

    Texts are compared byte for byte, with null treated as empty, and the largest id in each group
    is kept. Rows with a null id are dropped, and rows with the same id and text are one document.

    The corpus is processed as ``batches`` id ranges in descending order, so a stored document is
    always the one to keep. More batches make each shuffle smaller without changing the result.
    """
    spark = docs.sparkSession
    texts = corpus.documents(docs)
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = texts.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    above_bounds = [
        F.col("doc_id") > bound for bound in sorted(set(bounds[:-1]), reverse=True)
    ]
    range_predicates = pairwise([F.lit(False), *above_bounds, F.lit(True)])
    batch_dfs = [
        texts.filter(above_start & ~above_end)
        for above_end, above_start in range_predicates
    ]

    with files.safety_folder(spark, get_checkpoint_dir(spark)) as snapshot_dir:
        snapshots, batch_duplicates = [], find_duplicates(batch_dfs[0], [])
        duplicates = batch_duplicates
        for previous_batch, batch in pairwise(batch_dfs):
            snapshots.append(
                Snapshot.seal(
                    previous_batch, batch_duplicates, f"{snapshot_dir}/{len(snapshots)}"
                )
            )
            batch_duplicates = find_duplicates(batch, snapshots)
            duplicates = duplicates.union(batch_duplicates)

    group_key = ["keep_id", "variant"]
    group_sizes = duplicates.groupBy(group_key).agg(
        (F.count("*") + 1).alias("group_size")
    )
    group_members = lookup_join(duplicates, group_sizes, group_key).unionByName(
        group_sizes.withColumn("doc_id", F.col("keep_id"))
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        texts.select(*DOCUMENT_KEY, F.sha2("text", 256).alias("text_sha256"))
        .distinct()
        .join(group_members, DOCUMENT_KEY, "left")
        .select(
            *DOCUMENT_KEY,
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def _with_digest(docs: DataFrame) -> DataFrame:
    return corpus.documents(docs).withColumn("digest", digest())


def _bucket(buckets: int) -> Column:
    return F.pmod("digest", F.lit(buckets)).alias("bucket")
