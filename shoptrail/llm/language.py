"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1. A trigram vector *binds* (multiplies) its letter
vectors, each permuted by position. A text profile *bundles* (sums) its trigram vectors, and a
language prototype bundles the profiles of its texts. Prediction selects the prototype with the
highest cosine similarity. Letter vectors are hashed from the code point, so any script is
supported, and the model stores one vector per language regardless of corpus size.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import corpus
from shoptrail.llm.arrays import factorize, mix64
from shoptrail.llm.tasks import Batches, Columns, map_slices, slice_batches, sum_vectors

UNDETERMINED = "und"

# Limits the size of the model, which is collected to the driver and broadcast.
MAX_LANGUAGES = 1000

# Bits per code point. A trigram packs three code points into one integer.
LETTER_BITS = 21

# Batch sizes for bundling. The trigram batch must be small enough for 8-bit counters.
TEXTS_PER_BATCH = 96
TRIGRAMS_PER_BATCH = 255

# Once a trigram reaches this total weight in a batch of texts, a matrix product is faster than
# adding its vector repeatedly.
COMMON_WEIGHT = 12

# Number of characters processed at once when counting a text's trigrams.
CHARACTERS_PER_BATCH = 1 << 18

# Distinct trigrams and their bundling weights.
TrigramBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, with one L2-normalized prototype row each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = 4096) -> "LanguageModel":
        """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter."""
        if dimensions < 256 or dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, and 256 at least")
        lang_col = F.make_valid_utf8(F.col("lang").cast("string")).alias("lang")
        labelled_df = docs.select(lang_col, corpus.unicode_text().alias("text")).dropna(
            subset="lang"
        )
        if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

        def build_partial_profiles(
            batches: Batches,
        ) -> Iterator[tuple[str, np.ndarray]]:
            for batch in slice_batches(batches):
                bags_by_language: dict[str, list[TrigramBag]] = {}
                for language, text in zip(*batch.to_pydict().values()):
                    bags_by_language.setdefault(language, []).append(
                        extract_trigrams(text)
                    )
                for language, bags in bags_by_language.items():
                    merged_bag = tuple(map(np.concatenate, zip(*bags)))
                    yield language, build_profiles(
                        [merged_bag], dimensions, np.float64
                    )[0]

        sums = sum_vectors(labelled_df, build_partial_profiles, dimensions)
        prototypes = np.array([sums[language] for language in sorted(sums)]).reshape(
            -1, dimensions
        )
        return cls(
            tuple(sorted(sums)),
            prototypes / np.linalg.norm(prototypes, axis=1)[:, None],
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for every row, predicted from its text alone.

        The score is the cosine similarity, floored at 0; ties go to the first language. Null texts
        and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            texts = batch["text"].to_pylist()
            text_batches = (
                texts[start : start + TEXTS_PER_BATCH]
                for start in range(0, len(texts), TEXTS_PER_BATCH)
            )
            return batch["doc_id"], *map(
                np.concatenate, zip(*map(broadcast_model.value.classify, text_batches))
            )

        return map_slices(
            corpus.texts(docs),
            predict_batch,
            "doc_id long, lang_pred string, score double",
        )

    def classify(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = build_profiles(
                [extract_trigrams(text) for text in texts], self.prototypes.shape[1]
            )
            norms = np.linalg.norm(profiles, axis=1)
            has_letters = norms > 0
            similarities = (
                profiles[has_letters] @ self.prototypes.T / norms[has_letters, None]
            )
            labels[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letters] = similarities.max(axis=1).clip(0, 1).round(9)
        return labels, scores


def extract_trigrams(text: str, chunk_size: int = CHARACTERS_PER_BATCH) -> TrigramBag:
    """Extract lowercase character trigrams, collapsing each run of non-letters to one separator.

    Each weight is the bit length of the trigram's count, so that repeated words do not dominate.
    """
    padded = f"{text} "
    symbols = np.zeros(1, np.int64)
    for start in range(0, len(padded), chunk_size):
        code_points = np.frombuffer(
            padded[start : start + chunk_size].lower().encode("utf-32-le"), "<u4"
        )
        symbols = np.concatenate([symbols[-2:], _build_letter_table()[code_points]])
        symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) > 0)]
        trigrams = (
            symbols[:-2] << LETTER_BITS | symbols[1:-1]
        ) << LETTER_BITS | symbols[2:]
        if start == 0:
            unique_trigrams, counts = np.unique(trigrams, return_counts=True)
        else:
            unique_trigrams, trigram_ids = factorize(
                np.append(unique_trigrams, trigrams)
            )
            counts = np.bincount(trigram_ids, np.append(counts, np.ones(len(trigrams))))
    return unique_trigrams, np.frexp(counts)[1]


def build_profiles(
    bags: Sequence[TrigramBag], dimensions: int, dtype: type = np.float32
) -> np.ndarray:
    """Build a profile for each bag, at a cost proportional to the bags' size for any script.

    Common trigrams are encoded once for all bags. Rare trigrams, the vast majority in scripts with
    thousands of letters, are added only to the bags that contain them.
    """
    trigrams, weights = map(np.concatenate, zip(*bags))
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag[0]) for bag in bags])
    unique_trigrams, trigram_ids = factorize(trigrams)
    encode = _make_trigram_encoder(unique_trigrams, dimensions)
    is_rare = (np.bincount(trigram_ids, weights) < COMMON_WEIGHT)[trigram_ids]
    negative_counts = np.zeros((len(bags), dimensions), dtype)

    common_ids, rows = factorize(trigram_ids[~is_rare])
    flat_indices = rows * len(bags) + bag_ids[~is_rare]
    weight_matrix = np.bincount(
        flat_indices, weights[~is_rare], len(common_ids) * len(bags)
    ).reshape(-1, len(bags))
    for start in range(0, len(common_ids), TRIGRAMS_PER_BATCH):
        chunk = slice(start, start + TRIGRAMS_PER_BATCH)
        negative_counts += weight_matrix[chunk].T.astype(dtype) @ encode(
            common_ids[chunk]
        ).astype(dtype)

    rare_ids, rare_bag_ids = (
        np.repeat(values[is_rare], weights[is_rare])
        for values in (trigram_ids, bag_ids)
    )
    for bag_counts, bag_trigram_ids in zip(
        negative_counts,
        np.split(rare_ids, rare_bag_ids.searchsorted(range(1, len(bags)))),
    ):
        for start in range(0, len(bag_trigram_ids), TRIGRAMS_PER_BATCH):
            bag_counts += encode(
                bag_trigram_ids[start : start + TRIGRAMS_PER_BATCH]
            ).sum(axis=0, dtype=np.uint8)
    return np.bincount(bag_ids, weights, len(bags))[:, None] - 2.0 * negative_counts


def _make_trigram_encoder(
    trigrams: np.ndarray, dimensions: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps indices into ``trigrams`` to trigram vectors.

    The vectors store -1 as 1 and +1 as 0, so multiplying letter vectors is a bitwise XOR.
    """
    num_words = dimensions // 64
    code_points = (
        trigrams >> LETTER_BITS * np.arange(3)[:, None] & (1 << LETTER_BITS) - 1
    )
    letters, letter_ids = factorize(code_points.ravel())
    last, middle, first = letter_ids.reshape(3, -1)
    # Prepend each vector's last two 64-bit words so that every positional rotation is a slice.
    vectors = mix64(letters[:, None] << 32 | np.arange(-2, num_words) % num_words)

    def encode(indices: np.ndarray) -> np.ndarray:
        packed_bits = vectors[last[indices], 2:]
        packed_bits ^= vectors[middle[indices], 1:-1]
        packed_bits ^= vectors[first[indices], :-2]
        return np.unpackbits(packed_bits.view(np.uint8), axis=1)

    return encode


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to their code points and other characters to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))
