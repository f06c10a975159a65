"""Read and write a tokenized corpus as Huffman-encoded files.

The directory holds two Parquet tables, so it works on any file system that Spark can write to:

``code``
    One row with the code length of every token id and the number of tokens per block.
``streams``
    One row per document, sorted by id across files: ``doc_id``, ``start`` (the global token
    offset), ``n_tokens``, the encoded ``bits`` and their ``checkpoints``, which are the starting
    bit offsets of the blocks. Each block can be decoded independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import corpus
from shoptrail.llm.arrays import to_binary_array, flatten, lengths_to_offsets
from shoptrail.llm.huffman import HuffmanCode, EncodedStreams, code_lengths
from shoptrail.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
    sum_vectors,
)
from shoptrail.llm.tokenizer import DocumentTokenizer
from shoptrail.operators.checkpoints import materialize

# Encoding needs several 64-bit temporaries per token, which fit in the CPU cache at this size.
CODING_BATCH_BYTES = 1 << 19


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: DocumentTokenizer,
    max_code_bits: int = 20,
    block_tokens: int = 256,
) -> None:
    """Tokenize all rows, Huffman-encode by corpus frequency and write to new directory ``path``.

    Null or empty text produces only the end token. Null ids sort first, and rows with duplicate
    ids are all written, ordered by a hash of their text. ``code`` is written last, so partial
    output from a failed job cannot be read.
    """
    spark = docs.sparkSession
    id_dtype = np.min_scalar_type(tokenizer.size)
    vocab_size = tokenizer.size
    with corpus.reduce_disk_usage(spark):
        tokens_df = materialize(_sorted_tokens(docs, tokenizer, id_dtype))

    def count_token_ids(batches: Batches) -> Iterator[tuple[str, np.ndarray]]:
        for batch in slice_batches(batches, "ids"):
            yield "ids", np.bincount(
                flatten(batch["ids"], id_dtype)[0], minlength=vocab_size
            )

    frequencies = sum_vectors(tokens_df.select("ids"), count_token_ids, vocab_size)[
        "ids"
    ]
    code = HuffmanCode(code_lengths(frequencies, max_code_bits), block_tokens)
    shard_sizes = dict(sorted(tokens_df.groupBy("shard").sum("n_tokens").collect()))
    shard_offsets = dict(
        zip(shard_sizes, lengths_to_offsets(list(shard_sizes.values())))
    )

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        tokens_written = 0
        for batch in slice_batches(batches, "ids", CODING_BATCH_BYTES):
            ids, offsets = flatten(batch["ids"], id_dtype)
            streams = code.encode(ids, offsets)
            yield (
                batch["doc_id"],
                shard_offsets[batch["shard"][0].as_py()]
                + tokens_written
                + offsets[:-1],
                batch["n_tokens"],
                pa.LargeListArray.from_arrays(
                    streams.block_offsets, streams.checkpoints
                ),
                to_binary_array(streams.data, streams.byte_offsets),
            )
            tokens_written += len(ids)

    schema = (
        "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
    )
    map_partitions(tokens_df, encode_partition, schema).write.parquet(f"{path}/streams")
    header = pa.table(
        {"lengths": [code.lengths.tolist()], "block_tokens": [block_tokens]}
    )
    spark.createDataFrame(header).write.parquet(f"{path}/code")


def read_tokens(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)``, with the ids as little-endian 32-bit integers.

    A ``predicate`` on the first three columns is pushed down to skip files, and only matching
    documents are decoded.
    """
    header = spark.read.parquet(f"{path}/code").first()
    code = HuffmanCode(np.array(header.lengths), header.block_tokens)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        token_counts = batch["n_tokens"].to_numpy()
        checkpoints = batch["checkpoints"]
        block_offsets = lengths_to_offsets(checkpoints.value_lengths().to_numpy())
        streams = EncodedStreams(
            *flatten(batch["bits"]), checkpoints.flatten().to_numpy(), block_offsets
        )
        ids = to_binary_array(
            code.decode(streams, token_counts), lengths_to_offsets(token_counts)
        )
        return batch["doc_id"], batch["start"], token_counts, ids

    streams_df = spark.read.parquet(f"{path}/streams")
    filtered_df = streams_df if predicate is None else streams_df.filter(predicate)
    return map_slices(
        filtered_df,
        decode_batch,
        "doc_id long, start long, n_tokens long, ids binary",
        "bits",
    )


def _sorted_tokens(
    docs: DataFrame, tokenizer: DocumentTokenizer, dtype: np.dtype
) -> DataFrame:
    """Sort all rows into output order and tokenize them, with one ``shard`` per partition."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer_bc.value(batch["text"])
        return (
            batch["doc_id"],
            np.diff(offsets),
            to_binary_array(ids.astype(dtype), offsets),
        )

    sort_cols = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        corpus.texts(docs)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    tokens_df = map_slices(
        sorted_df, tokenize_batch, "doc_id long, n_tokens long, ids binary"
    )
    return tokens_df.withColumn("shard", F.spark_partition_id())
