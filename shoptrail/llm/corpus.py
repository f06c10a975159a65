"""Shared DataFrame helpers for normalizing documents and persisting intermediate results."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.bitmaps import IdSet
from shoptrail.operators.checkpoints import scratch_table

# Composite key of a document. The variant only distinguishes different texts with the same id.
DOCUMENT_KEY = ["doc_id", "variant"]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def unicode_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("long"), "variant": F.hash(text_or_empty())}


def texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` for every row, with the text as valid Unicode."""
    return docs.select(F.col("doc_id").cast("long"), unicode_text().alias("text"))


def documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, variant, text)`` for rows with a non-null id, preserving the text bytes."""
    key_cols = [expr.alias(name) for name, expr in document_key().items()]
    return docs.select(*key_cols, text_or_empty().alias("text")).dropna(subset="doc_id")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, variant, row)``, nesting all columns in ``row`` to avoid name collisions."""
    key_cols = [expr.alias(name) for name, expr in document_key().items()]
    return docs.select(*key_cols, F.struct("*").alias("row")).dropna(subset="doc_id")


def select_rows_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each matching ``(doc_id, variant)`` in ``selected_keys``.

    Rows with a unique id are filtered by id, which avoids shuffling text as long as the ``IdSet``
    can be broadcast. Rows that share an id are deduplicated, with each task emitting one per key.
    """
    keyed_rows = to_keyed_rows(docs)
    id_flags = keyed_rows.groupBy("doc_id").agg((F.count("*") > 1).alias("is_shared"))
    keys = saved(selected_keys.select(DOCUMENT_KEY).join(id_flags, "doc_id"), "chosen")
    selected_rows = IdSet(keys.filter(~F.col("is_shared")), "doc_id").inside(keyed_rows)
    shared_ids = IdSet(keys.filter("is_shared"), "doc_id")
    if not shared_ids.is_empty:
        other_columns = F.to_json(F.col("row").dropFields("text"))
        dedup_window = Window.partitionBy(DOCUMENT_KEY).orderBy(other_columns)
        selected_rows = selected_rows.unionByName(
            (shared_ids.inside(keyed_rows) if shared_ids.is_small else keyed_rows)
            .withColumn("copy", F.row_number().over(dedup_window))
            .filter(F.col("copy") == 1)
            .drop("copy")
            .join(keys.filter("is_shared"), DOCUMENT_KEY, "left_semi")
        )
    return selected_rows.select("row.*")


def reduce_disk_usage(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable shuffle file cleanup after each job and zstd compression for Parquet."""
    return settings.temporarily(
        spark,
        {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.parquet.compression.codec": "zstd",
        },
    )


def saved(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    with reduce_disk_usage(df.sparkSession):
        return scratch_table(df, label)
