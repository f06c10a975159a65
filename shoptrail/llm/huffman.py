"""Length-limited canonical Huffman codes, encoded and decoded in independent blocks."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from shoptrail.llm.arrays import (
    TOKEN_ID_DTYPE,
    changes,
    lengths_to_offsets,
    concat_ranges,
)

# A code plus up to seven bits of padding must fit in one 32-bit word.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` with package-merge; unused symbols get 0."""
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot be coded in at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[used_symbols].astype(np.int64)
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order[:-1:2]] + weights[order[1::2]]

    # A symbol's code gains one bit for each level where it is among the lowest-weight items.
    lengths = np.zeros(len(counts), np.int64)
    num_items = max(2 * len(used_symbols) - 2, 1)
    for leaf_mask in reversed(leaf_masks):
        num_leaves = np.count_nonzero(leaf_mask[:num_items])
        lengths[used_symbols[:num_leaves]] += 1
        num_items = 2 * (num_items - num_leaves)
    return lengths


class EncodedStreams(NamedTuple):
    """Byte-aligned encoded sequences. Checkpoints are bit offsets from each sequence's start."""

    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray
    block_offsets: np.ndarray


class HuffmanCode:
    """A canonical Huffman code, ordered by length and then symbol, so the lengths alone define it.

    Bits are written most significant first, with a checkpoint every ``block_size`` symbols.
    """

    def __init__(self, lengths: np.ndarray, block_size: int) -> None:
        self.lengths = lengths.astype(np.uint8)
        self.block_size = block_size
        self._width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        self._shares = 1 << (self._width - lengths[self._symbols].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._symbols] = lengths_to_offsets(self._shares)[:-1]
        self._codes <<= 64 - self._width

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> EncodedStreams:
        """Encode the sequences delimited by ``offsets``. Each must be non-empty."""
        symbol_bits = self.lengths[symbols]
        sequence_bits = np.diff(lengths_to_offsets(symbol_bits)[offsets])
        symbol_bits[offsets[1:] - 1] += (-sequence_bits % 8).astype(np.uint8)
        bit_offsets = lengths_to_offsets(symbol_bits)

        # A code starts in one 32-bit word and may overflow into the next.
        shifted_codes = self._codes[symbols] >> (bit_offsets[:-1].astype(np.uint8) & 31)
        word_pairs = np.add.reduceat(
            shifted_codes, np.flatnonzero(changes(bit_offsets[:-1] >> 5))
        )
        words = np.zeros(len(word_pairs) + 1, ">u4")
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)

        block_counts = -(-np.diff(offsets) // self.block_size)
        starts = np.repeat(offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[starts + concat_ranges(0, block_counts) * self.block_size]
            - bit_offsets[starts]
        )
        return EncodedStreams(
            words.view(np.uint8),
            bit_offsets[offsets] // 8,
            checkpoints,
            lengths_to_offsets(block_counts),
        )

    def decode(self, streams: EncodedStreams, sizes: np.ndarray) -> np.ndarray:
        """Decode sequences of the given sizes, vectorizing the table lookups across all blocks."""
        block_counts = np.diff(streams.block_offsets)
        bit_offsets = (
            8 * np.repeat(streams.byte_offsets[:-1], block_counts) + streams.checkpoints
        ).astype("u8")
        remaining = (
            np.repeat(sizes, block_counts)
            - concat_ranges(0, block_counts) * self.block_size
        )
        padded = np.concatenate(
            [streams.data, np.zeros(8 - len(streams.data) % 4, np.uint8)]
        )
        words = padded.view(">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]

        symbols = np.empty(
            (min(self.block_size, remaining.max()), len(bit_offsets)), TOKEN_ID_DTYPE
        )
        for row in symbols:
            lookahead = word_pairs.take(
                (bit_offsets >> 5).view(np.int64), mode="clip"
            ) << (bit_offsets & 31)
            row[:] = self._table[(lookahead >> (64 - self._width)).view(np.int64)]
            bit_offsets += self.lengths[row]
        return symbols.T[np.arange(len(symbols)) < remaining[:, None]]

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit pattern to the symbol whose code prefixes it."""
        # Resize because a single-symbol code leaves half of the patterns unused.
        return np.resize(
            np.repeat(self._symbols.astype(TOKEN_ID_DTYPE), self._shares),
            1 << self._width,
        )
