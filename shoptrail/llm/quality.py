"""Quality filtering by importance resampling (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).

Two generative bag-of-n-gram models are fitted, one on known high-quality text (the target) and one
on the raw corpus. A document's importance weight is its likelihood ratio under the two models.
Documents are sampled without replacement in proportion to that weight, using Gumbel top-k.

The features are hashed unigrams and bigrams of words and *word shapes*. A shape keeps punctuation,
collapses each run of uppercase letters, other letters or digits to one symbol, and records whether
the word repeats the previous one. Shapes detect all-caps text, symbol spam and repeated words
regardless of vocabulary.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import corpus
from shoptrail.llm.arrays import changes, flatten, mix64
from shoptrail.llm.corpus import DOCUMENT_KEY
from shoptrail.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slice_batches,
    sum_vectors,
)
from shoptrail.operators.ranking import with_cumulative_sums

# Word unigrams, word bigrams, shape unigrams and shape bigrams each have their own hash buckets.
FEATURE_FAMILIES = 4

# Pseudocount added to both the observed and expected target count of every bucket. This shrinks
# ratios based on few observations towards 1.
PRIOR_COUNT = 20

# Longer texts have their log weight normalized to this many words, so that length alone does not
# decide whether they are selected.
PASSAGE_WORDS = 128

# How far a text's per-word log ratio may fall below the median of the target examples and still
# count towards the default sample size.
TOLERANCE = 1.0

# A duplicated text is a heavy hitter if it makes up more than 1 / FLOOD_SHARE of all rows, so there
# are at most FLOOD_SHARE heavy hitters.
FLOOD_SHARE = 4096

# Bytes of text per feature extraction batch, small enough to fit in the CPU cache.
FEATURE_BYTES = 1 << 18

SPACE = ord(" ")
WHITESPACE_PATTERN = re.compile(rb"\s")


def _byte_map(**byte_classes: bytes) -> np.ndarray:
    """Build a lookup table mapping whitespace to a space and each byte class to its symbol."""
    table = np.arange(256, dtype=np.uint8)
    for symbol, values in {" ": whitespace.encode(), **byte_classes}.items():
        table[list(values)] = ord(symbol)
    return table


WORD_BYTES = _byte_map()
SHAPE_BYTES = _byte_map(
    X=ascii_uppercase.encode(),
    x=ascii_lowercase.encode() + bytes(range(128, 256)),
    d=digits.encode(),
)

# A word's hash is the sum of these codes over adjacent byte pairs. Pairs ending in a space add 0.
PAIR_CODES = mix64(np.arange(1 << 16)).astype(np.uint32) * (
    np.arange(1 << 16) & 255 != SPACE
)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw probability for each n-gram family and hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target_ids: DataFrame,
        n_buckets: int = 1 << 14,
        max_examples: int = 100_000,
    ) -> "ImportanceModel":
        """Fit the raw model on all ``docs`` and the target model on those in ``target_ids``.

        At most ``max_examples`` target ids are used, sampled by hash, so they can be broadcast.
        Heavily duplicated texts count once, so they do not skew the raw model towards themselves.
        Without target examples, all ratios are 1.
        """
        texts = corpus.documents(docs).withColumn("digest", F.xxhash64("text"))
        heavy_hitters = (
            texts.groupBy("digest")
            .agg(F.count("*").alias("copies"), F.min("doc_id").alias("counted_id"))
            .filter(F.col("copies") > max(1, docs.count() / FLOOD_SHARE))
        )
        target_sample = (
            target_ids.select(
                F.col("doc_id").cast("long"), F.lit(True).alias("is_target")
            )
            .distinct()
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_examples)
        )
        training_docs = (
            texts.join(F.broadcast(heavy_hitters), "digest", "left")
            .filter(F.col("doc_id") == F.coalesce("counted_id", "doc_id"))
            .join(F.broadcast(target_sample), "doc_id", "left")
            .select("text", F.col("is_target").isNotNull().alias("is_target"))
        )
        n_features = FEATURE_FAMILIES * n_buckets

        def count_ngrams(batches: Batches) -> Iterator[tuple[str, np.ndarray]]:
            for batch in slice_batches(batches, size=FEATURE_BYTES):
                is_target = batch["is_target"].to_numpy(zero_copy_only=False)
                for feature_idx, doc_idx in features(batch["text"], n_buckets):
                    yield "raw", np.bincount(feature_idx.ravel(), minlength=n_features)
                    yield "target", np.bincount(
                        feature_idx[:, is_target[doc_idx]].ravel(), minlength=n_features
                    )

        counts = sum_vectors(training_docs, count_ngrams, n_features)
        expected = counts["raw"] * counts["target"].sum() / max(counts["raw"].sum(), 1)
        return cls(np.log((counts["target"] + PRIOR_COUNT) / (expected + PRIOR_COUNT)))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Score documents, returning ``(doc_id, variant, per_word, log_weight)``.

        Both scores are null if the text is null or contains no words.
        """
        log_ratios = self.log_ratios

        def score_partition(batches: Batches) -> Iterator[Columns]:
            for batch in slice_batches(batches, size=FEATURE_BYTES):
                sums, word_counts = np.zeros((2, batch.num_rows))
                for feature_idx, doc_idx in features(
                    batch["text"], len(log_ratios) // FEATURE_FAMILIES
                ):
                    sums += np.bincount(
                        doc_idx, log_ratios[feature_idx].sum(axis=0), batch.num_rows
                    )
                    word_counts += np.bincount(doc_idx, minlength=batch.num_rows)
                per_word = sums / np.ma.masked_equal(word_counts, 0)
                log_weights = per_word * np.minimum(word_counts, PASSAGE_WORDS)
                yield batch["doc_id"], batch["variant"], per_word, log_weights

        schema = "doc_id long, variant int, per_word double, log_weight double"
        return map_partitions(corpus.documents(docs), score_partition, schema)


def resample(weights: DataFrame, keep: int, seed: int = 0) -> DataFrame:
    """Add a ``rank`` by log weight plus Gumbel noise, and flag the top ``keep`` rows as ``kept``.

    The noise is derived from a hash of the id, so results are deterministic. Documents with a null
    weight are never kept.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    perturbed = weights.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked, _ = with_cumulative_sums(
        perturbed, [F.desc("key"), *DOCUMENT_KEY], {"rank": F.lit(1)}
    )
    return ranked.withColumn(
        "kept", (F.col("rank") <= keep) & F.col("key").isNotNull()
    ).drop("key")


def select(docs: DataFrame, labels: DataFrame, keep: int | None = None) -> DataFrame:
    """Select documents by importance resampling, using those with ``quality`` 1 as the target.

    Returns ``(doc_id, variant, log_weight, rank, kept)``. The default sample size is the number of
    documents scoring at most ``TOLERANCE`` below the target median, so a clean corpus is kept in
    full. Labels that are null or match no document are ignored. Blank texts are never kept, rows
    with a null id are dropped, and duplicate rows count as one document.
    """
    target_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    weights = corpus.saved(
        ImportanceModel.fit(docs, target_ids).weigh(docs).distinct(), "weights"
    )
    if keep is None:
        target_weights = weights.join(target_ids, "doc_id", "left_semi")
        # Rounding reduces cardinality, which makes the exact median cheap to compute.
        target_median = (
            target_weights.agg(F.median(F.round("per_word", 2))).first()[0] or 0
        )
        keep = weights.filter(F.col("per_word") >= target_median - TOLERANCE).count()
    return resample(weights.drop("per_word"), keep)


def features(
    texts: pa.Array, n_buckets: int, chunk_bytes: int = 2 * FEATURE_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices of the n-grams ending at each word, and the word's document index.

    Feature indices have one row per family. Each chunk covers about ``chunk_bytes`` bytes of text,
    regardless of document length.
    """
    context = np.empty((3, 0), np.uint32)
    for chunk in _words(texts, chunk_bytes):
        words, shapes, doc_idx = with_context = np.hstack([context, chunk])
        has_prev = ~changes(doc_idx)
        ngrams = []
        for unigrams in (words, shapes + (has_prev & ~changes(words))):
            ngrams += [
                unigrams,
                (np.roll(unigrams, 1) * has_prev).astype(np.uint64) << 32 | unigrams,
            ]
        current = slice(context.shape[1], None)
        bucket_idx = (
            (mix64(np.stack(ngrams)[:, current]) >> 32) * n_buckets >> 32
        ).view(np.int64)
        yield bucket_idx + n_buckets * np.arange(FEATURE_FAMILIES)[:, None], doc_idx[
            current
        ]
        # Carry over two words: a bigram uses the previous shape, which needs the word before that.
        context = with_context[:, -2:]


def _words(texts: pa.Array, chunk_bytes: int) -> Iterator[np.ndarray]:
    """Yield chunks with a column per word and three rows: word hash, shape hash, document index."""
    data, offsets = flatten(texts)
    data = np.insert(data, offsets[:-1], SPACE)
    offsets = offsets + np.arange(len(offsets))
    start = 0
    while start < len(data):
        next_space = WHITESPACE_PATTERN.search(data, start + chunk_bytes)
        chunk = data[start : next_space.start() if next_space else None]
        words, starts = _hash_words(WORD_BYTES[chunk])
        symbols = SHAPE_BYTES[chunk]
        is_punctuation = ~np.isin(symbols, list(b"Xxd "), kind="table")
        shapes, _ = _hash_words(symbols[changes(symbols) | is_punctuation])
        counts = np.diff(np.searchsorted(starts, offsets - start))
        yield np.stack(
            [words, shapes, np.repeat(np.arange(len(counts), dtype=np.uint32), counts)]
        )
        start += len(chunk)


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and the position of the preceding space."""
    starts = np.flatnonzero((data[:-1] == SPACE) & (data[1:] != SPACE))
    codes = PAIR_CODES[data[:-1].astype(np.uint16) << 8 | data[1:]]
    return np.add.reduceat(codes, starts, dtype=np.uint32), starts
