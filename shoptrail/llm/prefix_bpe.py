"""Byte-level BPE by dynamic programming over prefixes.

Any contiguous token sequence in a BPE encoding is itself the encoding of its bytes. So among the
tokens that end a prefix, exactly one is compatible with the last token of the preceding prefix. A
DP table of these last tokens stores the encoding of every prefix: appending bytes only extends it,
and an edit leaves all entries outside the affected pieces (pre-tokens) valid.

Vocabularies are ``.tiktoken`` rank files, and token ids match tiktoken's ``encode_ordinary`` with
``pieces.PRETOKENIZE_PATTERN``. Ids and tables are binary columns of little-endian 32-bit integers.
"""

import base64
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import corpus
from shoptrail.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    flatten,
    lengths_to_offsets,
)
from shoptrail.llm.pieces import PieceCache, PieceSplitter, read_vocabulary
from shoptrail.llm.tasks import Columns, map_slices

MAX_CACHED_PAIRS = 1 << 17

DECODED_SCHEMA = "doc_id long, n_tokens long, ids binary, decoded binary"


class Vocabulary:
    """A BPE vocabulary that derives merge rules from a rank file and builds last-token tables."""

    def __init__(self, rank_data: bytes) -> None:
        lines = map(bytes.split, rank_data.strip().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._splitter = PieceSplitter()
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, token in sorted(self.tokens.items()):
            if len(token) > 1:
                self._halves[rank] = self._last_merge(token, rank)
                self._merged[self._halves[rank]] = rank

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split_pos in range(1, len(token)):
            parts = token[:split_pos], token[split_pos:]
            if all(
                len(part) == 1 or self.ranks.get(part, rank) < rank for part in parts
            ):
                pair = self.ranks[parts[0]], self.ranks[parts[1]]
                if self.compatible(*pair):
                    return pair
        raise ValueError(f"token {rank} is no merge of two earlier tokens")

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the two tokens' concatenated bytes as the same two tokens.

        Their merges are undone in reverse order. The pair at the boundary must never have a merge
        that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        merge_pairs = self._halves
        merge_ranks = self._merged
        rank_limit = float("inf")
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if right in merge_pairs and (left not in merge_pairs or right >= left):
                rank_limit = right + 1
                right = merge_pairs[right][0]
            elif left in merge_pairs:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                return True
        return False

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend a partial last-token table in place to cover every prefix of ``piece``."""
        is_compatible = self._compatible
        n_filled = len(table)
        scan_start = max(0, n_filled - self._longest)
        for end, (token, length) in self._endings.iter(
            piece.decode("latin-1"), scan_start
        ):
            if end == n_filled and (
                length > end or is_compatible(table[end - length], token)
            ):
                table.append(token)
                n_filled += 1
        return table

    def read_off(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table to get the token ids of its longest prefix."""
        ids, end, tokens = [], len(table) - 1, self.tokens
        while end >= 0:
            ids.append(table[end])
            end -= len(tokens[table[end]])
        return ids[::-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = self._splitter.matches(texts)
        return pieces.joined(self._piece_ids(pieces.values), TOKEN_ID_DTYPE)

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated last-token tables of each text's pieces, one entry per byte."""
        pieces = self._splitter.matches(texts)
        return pieces.joined(self._piece_tables(pieces.values), TOKEN_ID_DTYPE)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if token_bytes.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = flatten(token_bytes)
        return to_binary_array(data, token_offsets[offsets])

    def edit(
        self, text: str, table: np.ndarray, start: int, end: int, replacement: str
    ) -> tuple[str, np.ndarray]:
        """Replace ``text[start:end]`` and recompute only the invalidated table entries.

        An entry depends on the bytes from the start of its piece up to its own position.
        """
        start, end, _ = slice(start, end).indices(len(text))
        prefix = text[:start]
        suffix = text[max(start, end) :]
        new_text = prefix + replacement + suffix
        (_, old_piece_pos), (bounds, piece_pos) = self._layout(text), self._layout(
            new_text
        )
        prefix_len = len(prefix.encode())
        suffix_len = len(suffix.encode())
        src = np.r_[:prefix_len, len(table) - suffix_len : len(table)]
        dst = np.r_[:prefix_len, len(piece_pos) - suffix_len : len(piece_pos)]
        unchanged_len = np.r_[:prefix_len, :suffix_len]

        entries = np.zeros(len(piece_pos), TOKEN_ID_DTYPE)
        is_stale = np.ones(len(piece_pos), bool)
        entries[dst] = table[src]
        is_stale[dst] = (piece_pos[dst] != old_piece_pos[src]) | (
            piece_pos[dst] > unchanged_len
        )
        data = new_text.encode()
        for piece_idx in np.unique(
            np.searchsorted(bounds, np.flatnonzero(is_stale), "right")
        ):
            span = slice(bounds[piece_idx - 1], bounds[piece_idx])
            valid_entries = entries[span][: is_stale[span].argmax()]
            entries[span] = self.extend(valid_entries.tolist(), data[span])
        return new_text, entries

    def _layout(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of a text's pieces and each byte's position within its piece."""
        _, bounds = flatten(self._splitter.matches(pa.array([text])).values)
        return bounds, np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))

    @cached_property
    def _endings(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self.ranks))

    @cached_property
    def _compatible(self) -> Callable[[int, int], bool]:
        return lru_cache(MAX_CACHED_PAIRS)(self.compatible)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            map(self.tokens.get, range(max(self.tokens) + 2)), pa.large_binary()
        )

    @cached_property
    def _piece_ids(self) -> PieceCache:
        return _memo(lambda piece: self.read_off(self.extend([], piece)))

    @cached_property
    def _piece_tables(self) -> PieceCache:
        return _memo(lambda piece: self.extend([], piece))


def _memo(encode_piece: Callable[[bytes], list[int]]) -> PieceCache:
    def encode_pieces(pieces: list[bytes]) -> pa.Array:
        ids, lengths = array("I"), []
        for piece_ids in map(encode_piece, pieces):
            ids.fromlist(piece_ids)
            lengths.append(len(piece_ids))
        return to_binary_array(
            np.asarray(ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
        )

    return PieceCache(encode_pieces, pa.large_binary())


def _decode_batch(
    vocab: Vocabulary, batch: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray
) -> Columns:
    decoded = vocab.decode(ids, offsets)
    return batch["doc_id"], np.diff(offsets), to_binary_array(ids, offsets), decoded


class BytePairCodec:
    """Encodes, decodes and edits DataFrame text without a shuffle.

    Each input row produces one output row, regardless of its id. Null or empty text has no tokens.
    """

    def __init__(self, spark: SparkSession, rank_file: str) -> None:
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(read_vocabulary(rank_file))
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize documents, returning ``(doc_id, n_tokens, ids)``."""
        vocab_bc = self._vocabulary

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            ids, offsets = vocab_bc.value.encode(batch["text"])
            return batch["doc_id"], np.diff(offsets), to_binary_array(ids, offsets)

        return map_slices(
            corpus.texts(docs), encode_batch, "doc_id long, n_tokens long, ids binary"
        )

    def decode(self, encoded_docs: DataFrame) -> DataFrame:
        """Decode ``(doc_id, ids)`` to ``(doc_id, n_tokens, ids, decoded)``, with text as bytes."""
        vocab_bc = self._vocabulary

        def decode_ids(batch: pa.RecordBatch) -> Columns:
            ids, offsets = flatten(batch["ids"].fill_null(b""), TOKEN_ID_DTYPE)
            return _decode_batch(vocab_bc.value, batch, ids, offsets)

        return map_slices(
            encoded_docs.select("doc_id", "ids"), decode_ids, DECODED_SCHEMA, "ids"
        )

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
        vocab_bc = self._vocabulary

        def round_trip_batch(batch: pa.RecordBatch) -> Columns:
            return _decode_batch(
                vocab_bc.value, batch, *vocab_bc.value.encode(batch["text"])
            )

        return map_slices(corpus.texts(docs), round_trip_batch, DECODED_SCHEMA)

    def editable(self, docs: DataFrame) -> DataFrame:
        """Build the ``(doc_id, text, last_tokens)`` state required by ``edit`` and ``append``."""
        vocab_bc = self._vocabulary

        def build_tables(batch: pa.RecordBatch) -> Columns:
            return *batch.columns, to_binary_array(
                *vocab_bc.value.tables(batch["text"])
            )

        return map_slices(
            corpus.texts(docs),
            build_tables,
            "doc_id long, text string, last_tokens binary",
        )

    def edit(
        self, state: DataFrame, start: Column, end: Column, replacement: Column
    ) -> DataFrame:
        """Replace the zero-based character range ``[start, end)`` with ``replacement``.

        Positions follow Python slice semantics, including nulls. A null ``replacement`` deletes the
        range. Returns ``(doc_id, text, last_tokens, ids)``, which can be edited again.
        """
        vocab_bc = self._vocabulary

        def edit_batch(batch: pa.RecordBatch) -> Columns:
            vocab, rows = vocab_bc.value, []
            for doc_id, text, table, *edit_args in zip(*batch.to_pydict().values()):
                new_text, table = vocab.edit(
                    text, np.frombuffer(table, TOKEN_ID_DTYPE), *edit_args
                )
                ids = np.array(vocab.read_off(table.tolist()), TOKEN_ID_DTYPE)
                rows.append((doc_id, new_text, table.tobytes(), ids.tobytes()))
            return list(zip(*rows))

        edits = state.select(
            "doc_id",
            "text",
            "last_tokens",
            start.cast("long").alias("start"),
            end.cast("long").alias("end"),
            F.make_valid_utf8(F.coalesce(replacement, F.lit(""))).alias("replacement"),
        )
        return map_slices(
            edits,
            edit_batch,
            "doc_id long, text string, last_tokens binary, ids binary",
        )

    def append(self, state: DataFrame, suffix: Column) -> DataFrame:
        return self.edit(state, F.length("text"), F.length("text"), suffix)
