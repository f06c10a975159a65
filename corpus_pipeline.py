"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of name. Null text is treated as
empty, rows without a ``doc_id`` are dropped, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import corpus, packing, quality
from shoptrail.llm.exact_dedup import deduplicate
from shoptrail.llm.queries import PACKING_END_ID, TRAINING_TOKENIZER, read_table
from shoptrail.llm.repeats import remove_repeats
from shoptrail.llm.simhash import find_near_duplicates
from shoptrail.llm.tokenizer import DocumentTokenizer
from shoptrail.session import build_session, tune_shuffle_partitions
from shoptrail.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards documents labelled high quality, dropping blank texts and duplicate rows."""
    selection = quality.select(docs, read_table(spark, sf_dir, "labels"))
    return corpus.select_rows_by_key(docs, selection.filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text match, keeping one row with the largest id."""
    return corpus.select_rows_by_key(docs, deduplicate(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash near-duplicates."""
    components = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    canonical = components.filter(F.col("doc_id") == F.col("component_id"))
    return corpus.select_rows_by_key(
        docs, canonical.groupBy("doc_id").agg(F.min("variant").alias("variant"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier, plus any partial characters left over.

    Documents are retained even if they become empty. ``n_chars`` is recomputed for modified texts;
    other rows, including duplicates, pass through unchanged.
    """
    is_modified = F.col("n_removed") > 0
    text = F.col("kept").cast("string")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    deduped = remove_repeats(docs, length=100, whole_characters=True)
    return deduped.select(
        F.when(is_modified, row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a 1024-token sequence.

    Empty text yields only the end token id, and duplicate rows are packed once.
    """
    limits = packing.SequenceLimits()
    chunks = packing.chunk_documents(
        docs, DocumentTokenizer(TRAINING_TOKENIZER, PACKING_END_ID), limits
    )
    return packing.pack_pieces(chunks, limits).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = corpus.saved(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder for the sequences, one Parquet row each"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    tune_shuffle_partitions(spark, [table_path(args.data, "documents")])
    packing.build_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
