"""Batched pre-tokenization: split texts into the pieces that a tokenizer encodes independently.

Most pieces in a corpus are duplicates, so tokenizers process only the distinct ones.
"""

import os
import re
import sys
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from shoptrail.llm.arrays import to_binary_array, flatten

# The pre-tokenization regex for byte-level vocabularies, and the contraction suffixes it matches.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTION_SUFFIXES = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]

OTHER, LETTER, NUMBER, SPACE = range(4)

# Per-worker cache limits on the number of pieces and their total size in bytes.
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_BYTES = 16 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, falling back to ``$TOKENIZER_DIR`` if a relative path is not found."""
    resolved_path = (
        Path(path)
        if os.path.exists(path)
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    return resolved_path.read_bytes()


class Pieces(NamedTuple):
    """The ordered pieces of a batch of texts, and each text's offset into them."""

    values: pa.Array
    first: np.ndarray

    def joined(
        self, results: pa.Array, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the per-piece binary results and return the items and per-text offsets."""
        items, offsets = flatten(results, dtype)
        return items, offsets[self.first]


class PieceSplitter:
    """Splits valid UTF-8 texts into pieces. Each special token always forms its own piece."""

    def __init__(self, special_tokens: Iterable[bytes] = ()) -> None:
        self._kinds = _character_kinds()
        self._specials = b"|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )

    def words(self, texts: pa.Array) -> Pieces:
        """Split texts into runs of non-whitespace characters, each with its leading whitespace."""
        return self._split(texts, _word_starts)

    def matches(self, texts: pa.Array) -> Pieces:
        """Split texts into the matches of ``PRETOKENIZE_PATTERN``."""
        return self._split(texts, _match_starts)

    def _split(self, texts: pa.Array, find_starts: Callable[..., np.ndarray]) -> Pieces:
        data, offsets = flatten(texts)
        special_spans = []
        if self._specials:
            find_specials = re.compile(self._specials).finditer
            special_spans = [
                match.span()
                for bounds in pairwise(offsets)
                for match in find_specials(data, *bounds)
            ]
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = edges[list(chain.from_iterable(special_spans))] = True
        is_start = find_starts(data, self._byte_kinds(data), edges)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        piece_offsets = np.flatnonzero(is_start)
        return Pieces(
            to_binary_array(data, piece_offsets),
            np.searchsorted(piece_offsets, offsets),
        )

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        kinds = self._kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return kinds


def _word_starts(data: np.ndarray, kinds: np.ndarray, edges: np.ndarray) -> np.ndarray:
    is_start = edges.copy()
    is_start[1 : len(data)] |= (kinds[1:] == SPACE) & (kinds[:-1] != SPACE)
    return is_start


def _match_starts(data: np.ndarray, kinds: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Mark match starts at character class changes, adjusting for whitespace and contractions."""
    is_start = edges.copy()
    is_start[1:-1] |= kinds[1:] != kinds[:-1]

    # Split off the last character of a whitespace run. If it is a plain space, it joins the next match.
    last_whitespace = np.flatnonzero(
        (kinds[:-1] == SPACE) & is_start[1:-1] & ~edges[1:-1]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_start[last_whitespace] = True

    # An apostrophe that starts a match forms one piece with a following contraction suffix.
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTION_SUFFIXES:
        candidates = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, byte in enumerate(suffix, 1):
            candidates = candidates[
                (data[candidates + offset] == byte) & ~edges[candidates + offset]
            ]
        is_start[candidates + 1] = False
        is_start[candidates + len(suffix) + 1] = True
    return is_start


@cache
def _character_kinds() -> np.ndarray:
    """Classify every code point using the Unicode version of ``tokenizers`` rather than Python's."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    assigned_chars = _remove_matches(r"[\p{Cn}\p{Co}]+", all_chars)
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, exclude_pattern in [
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ]:
        kinds[
            np.frombuffer(
                _remove_matches(exclude_pattern, assigned_chars).encode("utf-32-le"),
                "<u4",
            )
        ] = kind
    return kinds


def _remove_matches(pattern: str, text: str) -> str:
    return normalizers.Replace(Regex(pattern), "").normalize_str(text)


class PieceCache:
    """An LRU cache that applies ``compute_fn`` only to distinct, uncached pieces."""

    def __init__(
        self,
        compute_fn: Callable[[list[bytes]], Sequence],
        result_type: pa.DataType,
        capacity: int = MAX_CACHED_PIECES,
    ) -> None:
        self._compute = compute_fn
        self._capacity = capacity
        self._pieces = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        encoded = pieces.dictionary_encode()
        unique_pieces = encoded.dictionary
        batch_indices = pc.index_in(self._pieces, unique_pieces)
        in_batch = batch_indices.is_valid()
        not_in_batch = batch_indices.is_null()
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_pieces)), hit_indices)
        computed = pa.array(
            self._compute(unique_pieces.take(miss_indices).to_pylist()),
            self._results.type,
        )
        results = pa.concat_arrays([self._results.filter(in_batch), computed])
        results = results.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

        pieces_by_recency = pa.concat_arrays(
            [unique_pieces, self._pieces.filter(not_in_batch)]
        )
        cache_size = min(
            self._capacity,
            np.searchsorted(flatten(pieces_by_recency)[1][1:], MAX_CACHED_BYTES),
        )
        self._pieces = pieces_by_recency[:cache_size]
        self._results = pa.concat_arrays([results, self._results.filter(not_in_batch)])[
            :cache_size
        ]
        return results.take(encoded.indices)
