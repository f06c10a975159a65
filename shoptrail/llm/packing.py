"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths when documents do not attend to each other. Pieces are assigned in descending order
of length, each to the best-fitting sequence that satisfies all three limits (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import corpus
from shoptrail.llm.arrays import to_binary_array, concat_ranges
from shoptrail.llm.tasks import Batches, Columns, map_groups, map_slices
from shoptrail.llm.tokenizer import DocumentTokenizer

PIECE_KEY = [*corpus.DOCUMENT_KEY, "piece"]

# Target number of pieces per packing task. Each shard is a random subset of the corpus, and beyond
# a few thousand pieces, larger shards barely reduce the number of sequences.
PIECES_PER_SHARD = 32_768

# Each capacity is weighted by its demand relative to the scarcest one, raised to this power, so
# that underused capacities have little effect on placement.
SCARCITY_POWER = 32

PackingRule = Literal["norm", "dot"]


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits. ``attention`` defaults to the cost of one 1024-token piece."""

    tokens: int = 1024
    documents: int = 256
    attention: int = 1024**2

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) < 1:
            raise ValueError("a sequence must have room for one token")

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, isqrt(self.attention))


def chunk_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, limits: SequenceLimits
) -> DataFrame:
    """Tokenize documents into ``(doc_id, variant, piece, start, length, ids)`` rows.

    Only documents too long for a sequence are split. The first piece may be shorter, and the rest
    have the maximum length. A null or empty text yields one piece containing the end token. Rows
    without an id are dropped.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    max_length = limits.longest_piece

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = broadcast_tokenizer.value(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        starts = np.maximum(
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - piece_indices) * max_length,
            0,
        )
        piece_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
        key_columns = [batch[name].take(doc_indices) for name in corpus.DOCUMENT_KEY]
        return (
            *key_columns,
            piece_indices,
            starts,
            np.diff(piece_offsets),
            to_binary_array(token_ids, piece_offsets),
        )

    schema = "doc_id long, variant int, piece int, start long, length long, ids binary"
    texts_df = corpus.documents(docs).withColumn("text", corpus.unicode_text())
    return map_slices(texts_df, chunk_batch, schema)


def pack_pieces(
    pieces_df: DataFrame,
    limits: SequenceLimits,
    rule: PackingRule = "norm",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``chunk_documents``, deduplicating pieces.

    Only keys and lengths are sent to the packing tasks, so ``pieces_df`` is read twice. The result
    is independent of input partitioning because ties in length are broken by key.
    """
    lengths_df = corpus.saved(
        pieces_df.select(*PIECE_KEY, "length").distinct(), "piece-lengths"
    )
    num_shards = max(1, ceil(lengths_df.count() / shard_pieces))

    def pack_shard(shard_id: int, batches: Batches) -> Iterator[Columns]:
        table = pa.concat_batches(list(batches))
        sequence_ids, offsets = best_fit(table["length"].to_numpy(), limits, rule)
        yield *table.select(
            PIECE_KEY
        ).columns, sequence_ids * num_shards + shard_id, offsets

    assignments_df = map_groups(
        lengths_df.withColumn(
            "shard", F.pmod(F.xxhash64(*PIECE_KEY), F.lit(num_shards))
        ),
        "shard",
        num_shards,
        [F.desc("length"), *PIECE_KEY],
        pack_shard,
        "doc_id long, variant int, piece int, sequence_id long, offset long",
    )
    return (
        pieces_df.join(assignments_df, PIECE_KEY)
        .dropDuplicates(PIECE_KEY)
        .drop("variant")
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's tokens and attention blocks as ``(sequence_id, doc_ids, lengths, ids)``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def best_fit(
    lengths: np.ndarray, limits: SequenceLimits, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a sequence id and offset to each piece, given their lengths in descending order.

    ``norm`` picks the sequence with the smallest weighted norm of remaining capacity after placement.
    ``dot`` picks the one whose load has the largest weighted dot product with the piece's demand.
    """
    capacity = np.array([limits.tokens, limits.documents, limits.attention], float)
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    if (demands > capacity).any():
        raise ValueError(f"pieces may hold at most {limits.longest_piece} tokens")
    relative_demand = demands.sum(axis=0) / capacity
    weights = (relative_demand / relative_demand.max()) ** SCARCITY_POWER / capacity**2

    # The first `num_active` columns hold the remaining capacity of sequences that can still fit a piece.
    remaining = np.empty((3, len(lengths)))
    active_ids = np.empty(len(lengths), np.int64)
    num_active = next_id = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece_index, demand in enumerate(demands):
        candidates = np.flatnonzero(remaining[0, :num_active] >= demand[0])
        residual = remaining[:, candidates] - demand[:, None]
        cost = (
            weights @ residual**2 if rule == "norm" else (weights * demand) @ residual
        )
        cost[np.minimum(residual[1], residual[2]) < 0] = np.inf
        if cost.min(initial=np.inf) < np.inf:
            slot = candidates[cost.argmin()]
        else:
            slot, num_active = num_active, num_active + 1
            remaining[:, slot], active_ids[slot], next_id = (
                capacity,
                next_id,
                next_id + 1,
            )
        sequence_ids[piece_index], offsets[piece_index] = (
            active_ids[slot],
            limits.tokens - remaining[0, slot],
        )
        remaining[:, slot] -= demand
        if (remaining[:, slot] < demands[-1]).any():
            num_active -= 1
            remaining[:, slot], active_ids[slot] = (
                remaining[:, num_active],
                active_ids[num_active],
            )
    return sequence_ids, offsets
