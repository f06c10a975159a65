"""Queries that run each operator with its production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding). Vocabularies are loaded from ``$TOKENIZER_DIR``. Where an operator produces
text or token ids, the query returns their checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import corpus, packing, quality, search, token_files
from shoptrail.llm.exact_dedup import deduplicate
from shoptrail.llm.language import LanguageModel
from shoptrail.llm.prefix_bpe import BytePairCodec
from shoptrail.llm.repeats import remove_repeats
from shoptrail.llm.simhash import find_near_duplicates
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.tokenizer import DocumentTokenizer
from shoptrail.operators.checkpoints import new_scratch_path
from shoptrail.sources.tables import table_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
CONTEXT_TOKENS = 2048


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and return per-document removal stats."""
    return remove_repeats(
        read_table(spark, data_dir).select("doc_id", "text"), length=100
    ).select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is kept."""
    return deduplicate(read_table(spark, data_dir)).drop("variant")


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual BPE vocabulary."""
    codec = BytePairCodec(spark, "byte_bpe_multi_50k.tiktoken")
    return codec.encode_and_decode(read_table(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to Huffman-coded token files with EOS id 0, then read them back."""
    path = new_scratch_path(spark, "token-files")
    tokenizer = DocumentTokenizer(TRAINING_TOKENIZER, end_id=0)
    token_files.write_tokens(read_table(spark, data_dir), path, tokenizer)
    return (
        token_files.read_tokens(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash of 4-word shingles, within a Hamming distance of 4."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% out of training for evaluation."""
    docs = read_table(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token training sequences and return each chunk's position."""
    limits = packing.SequenceLimits()
    tokenizer = DocumentTokenizer(TRAINING_TOKENIZER, PACKING_END_ID)
    chunks = packing.chunk_documents(read_table(spark, data_dir), tokenizer, limits)
    chunk_checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(corpus.saved(chunk_checksums, "pieces"), limits)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize(F.col("embedding"), 256).alias("vector")
    )
    return search.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, based on the quality labels."""
    labels = read_table(spark, data_dir, "labels")
    return quality.select(read_table(spark, data_dir), labels).drop("variant")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(read_table(spark, data_dir), "word_bpe_49k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
