"""Suffix and longest common prefix (LCP) arrays, built by external-memory induced sorting.

A suffix is *L-type* if it sorts after its successor (the suffix at the next position), and *S-type*
otherwise. An S-type suffix directly preceded by an L-type one is *LMS* (leftmost S-type). From the
sorted LMS suffixes, an ascending pass induces the order of the L-type suffixes, and a descending
pass the order of all suffixes. The LMS suffixes are sorted by assigning lexicographic names to the
LMS substrings and recursing on those names (Bingmann, Fischer and Osipov, "Inducing Suffix and LCP
Arrays in External Memory", 2013).

Each pass consumes a disk-backed priority queue of suffix tuples with their LCP values, one block at
a time. All other data that grows with the text is memory-mapped, so a task allocates a fixed number
of blocks regardless of text length.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from shoptrail.llm import spill
from shoptrail.llm.arrays import changes
from shoptrail.llm.spill import SpillQueue

# A tuple's key packs its first symbol above a 32-bit logical timestamp. For an induced suffix, this
# is the time its successor was dequeued, or PENDING while both are in the current block.
# The suffixes that seed a pass sort last in their bucket, with timestamps starting at SEED_FLAG.
STAMP_MASK = (1 << 32) - 1
SEED_FLAG = 1 << 31
PENDING = SEED_FLAG - 1

# A tuple's value packs its position above two 16-bit LCP values: the minimum since the previous
# tuple with the same symbol and block, and the minimum over the rest of that block.
LENGTH_MASK = (1 << 16) - 1

# A suffix array row: the suffix position and its LCP with the previous row.
ROW_DTYPE = (np.int32, 2)

# Maximum factor by which a block may grow as it induces suffixes into its own key range.
GROWTH_FACTOR = 4


def suffix_array(text: np.ndarray, lcp_cap: int, block: int) -> Iterator[np.ndarray]:
    """Yield all suffixes in descending order as ``ROW_DTYPE`` blocks, with LCPs up to ``lcp_cap``.

    The text must contain non-negative integers and end with a unique smallest sentinel, which is
    omitted from the output. ``block`` is the number of tuples processed at once.
    """
    if len(text) >= PENDING or not 0 < lcp_cap < LENGTH_MASK:
        raise ValueError(
            "texts must be shorter than 2**31 symbols, and the cap below 2**16"
        )
    if len(text) < 2:
        return
    ascending_pass = _InductionPass(
        text, _sort_lms_suffixes(text, lcp_cap, block), lcp_cap, block, descending=False
    )
    l_type_rows = spill.concat_with_spill(
        (rows[is_induced] for rows, is_induced in ascending_pass), ROW_DTYPE, block
    )
    for rows, _ in _InductionPass(
        text, _reverse_rows(l_type_rows, block), lcp_cap, block, descending=True
    ):
        yield rows


def _reverse_rows(rows: np.ndarray, block: int) -> Iterator[np.ndarray]:
    """Yield the rows in reverse order, shifting each LCP to refer to the new previous row."""
    carry_lcp = 0
    for end in range(len(rows), 0, -block):
        chunk = rows[max(0, end - block) : end][::-1]
        yield np.column_stack(
            [chunk[:, 0], np.append(carry_lcp, chunk[:-1, 1])]
        ).astype(np.int64)
        carry_lcp = chunk[-1, 1]


def _sort_lms_suffixes(
    text: np.ndarray, lcp_cap: int, block: int
) -> Iterator[np.ndarray]:
    """Yield rows for the LMS suffixes in ascending order, starting with the sentinel."""
    lms_positions = spill.concat_with_spill(
        _find_lms_positions(text, block), np.int32, block
    )
    names = _rank_lms_substrings(text, lms_positions, block)
    if names.sum(dtype=np.int64) == len(names) * (len(names) - 1) // 2:
        queue = SpillQueue(block)
        for indices in spill.iter_index_blocks(len(names) - 1, block):
            queue.push(names[indices], indices)
        sorted_blocks = ((indices, 0) for _, indices in queue.drain())
    else:
        # Each name represents at least two symbols, so half the LCP cap is enough.
        reduced_rows = spill.concat_with_spill(
            suffix_array(names, (lcp_cap + 1) // 2, block), ROW_DTYPE, block
        )
        sorted_blocks = (rows.T for rows in _reverse_rows(reduced_rows, block))

    last_position = lms_positions[-1]
    yield np.array([[last_position, 0]])
    for indices, reduced_lcp in sorted_blocks:
        positions = lms_positions[indices].astype(np.int64)
        known_lcp = lms_positions[indices + reduced_lcp] - positions
        prev_positions = np.append(last_position, positions[:-1])
        yield np.column_stack(
            [
                positions,
                _common_prefix_lengths(
                    text, prev_positions, positions, known_lcp, lcp_cap
                ),
            ]
        )
        last_position = positions[-1]


def _find_lms_positions(text: np.ndarray, block: int) -> Iterator[np.ndarray]:
    """Yield the LMS positions, where the symbol value decreases and its next change is an increase."""
    run_starts = np.empty(0, np.int64)
    for start in range(0, len(text), block):
        chunk = text[start : start + block + 1]
        run_starts = np.append(
            run_starts[-1:], start + 1 + np.flatnonzero(chunk[1:] != chunk[:-1])
        )
        is_decrease = text[run_starts] < text[run_starts - 1]
        yield run_starts[:-1][is_decrease[:-1] & ~is_decrease[1:]]
    yield run_starts[-1:]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, block: int
) -> np.ndarray:
    """Return each LMS substring's lexicographic name: the number of smaller LMS substrings.

    Each external sort breaks ties using as many symbols as fit in a key. A substring sorts after
    any longer one that it prefixes, because its last suffix is S-type where the other's is L-type.
    """
    end_marker = int(text.max()) + 1
    symbol_bits = end_marker.bit_length()
    last_index = len(lms_positions) - 1
    names = spill.zeros(len(lms_positions), np.int32, block)

    def refine_ranks(
        tied_blocks: Iterable[np.ndarray], depth: int, width: int
    ) -> Iterator[np.ndarray]:
        queue = SpillQueue(block)
        for indices in tied_blocks:
            keys = names[indices].astype(np.int64)
            positions = lms_positions[indices].astype(np.int64) + depth
            remaining = lms_positions[np.minimum(indices + 1, last_index)] - positions
            for offset in range(width):
                symbols = text.take(positions + offset, mode="clip")
                keys = keys << symbol_bits | np.where(
                    offset <= remaining, symbols, np.int64(end_marker)
                )
            queue.push(keys, indices)

        last_key, last_name, last_rank = -1, 0, 0
        for keys, indices in queue.drain():
            keys = np.append(last_key, keys)
            slots = np.arange(len(indices) + 1)
            old_names = keys >> symbol_bits * width
            is_new_key = changes(keys)
            group_starts = np.maximum.accumulate(slots * changes(old_names))
            ranks = (
                np.append(last_rank, old_names[1:])[group_starts] + slots - group_starts
            )
            new_names = np.append(last_name, ranks[1:])[
                np.maximum.accumulate(slots * is_new_key)
            ]
            names[indices] = new_names[1:]
            last_key = keys[-1]
            last_name = new_names[-1]
            last_rank = ranks[-1]
            is_unique = is_new_key[1:] & np.append(is_new_key[2:], not queue)
            yield indices[
                ~is_unique & (keys[1:] & (1 << symbol_bits) - 1 != end_marker)
            ]

    depth, width = 63 // symbol_bits, (63 - last_index.bit_length()) // symbol_bits
    tied = spill.concat_with_spill(
        refine_ranks(spill.iter_index_blocks(len(lms_positions), block), 0, depth),
        np.int64,
        block,
    )
    while len(tied):
        chunks = (tied[start : start + block] for start in range(0, len(tied), block))
        tied = spill.concat_with_spill(
            refine_ranks(chunks, depth, width), np.int64, block
        )
        depth += width
    return names


class _InductionBlock(NamedTuple):
    """Dequeued tuples and all suffixes they induce within their key range, in final sort order."""

    keys: np.ndarray
    values: np.ndarray
    # The slot of each pending suffix's successor.
    successors: np.ndarray
    # Sorted keys of suffixes induced beyond this block, with the successor's slot as the timestamp.
    outgoing: np.ndarray


class _InductionPass:
    """An induction pass from sorted seeds. Yields blocks of rows with a mask of non-seed rows."""

    def __init__(
        self,
        text: np.ndarray,
        seeds: Iterable[np.ndarray],
        lcp_cap: int,
        block: int,
        descending: bool,
    ) -> None:
        self._text = text
        self._cap = lcp_cap
        self._block = block
        self._descending = descending
        self._queue = SpillQueue(block)
        self._queue.push_sorted(self._seed_tuples(seeds))
        # Track each block's start timestamp and minimum LCP, and the last tuple emitted.
        self._starts = [0]
        self._minima = []
        self._last = (-1, 0)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = self._block
        while self._queue:
            keys, values = self._queue.pop(batch_size)
            is_last = not self._queue and batch_size == self._block
            block = self._close(
                keys, values, np.iinfo(np.int64).max if is_last else keys[-1]
            )
            if block is None:
                self._queue.push_sorted([(keys, values)])
                batch_size = max(1, min(batch_size, len(keys)) // 2)
                continue
            lcp = self._common_prefixes(block)
            self._push_outgoing(block, lcp)
            self._starts.append(self._starts[-1] + len(lcp))
            self._minima.append(lcp.min())
            self._last = block.keys[-1], block.values[-1]
            batch_size = min(2 * batch_size, self._block)
            yield np.column_stack(
                [block.values >> 32, lcp]
            ), block.keys & SEED_FLAG == 0

    def _symbol_keys(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._text[positions].astype(np.int64)
        return (PENDING - symbols if self._descending else symbols) << 32

    def _seed_tuples(
        self, seeds: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        timestamp = SEED_FLAG
        for rows in seeds:
            positions, lcp = rows.astype(np.int64, copy=False).T
            timestamps = np.arange(timestamp, timestamp := timestamp + len(rows))
            yield self._symbol_keys(positions) | timestamps, positions << 32 | lcp << 16

    def _close(
        self, keys: np.ndarray, values: np.ndarray, key_limit: int
    ) -> _InductionBlock | None:
        """Transitively induce suffixes below ``key_limit``; return None if the block gets too large."""
        in_range = [(keys, values, np.arange(len(keys)))]
        out_of_range = []
        offset = 0
        while len(keys):
            if offset + len(keys) > GROWTH_FACTOR * self._block:
                return None
            positions = (values >> 32) - 1
            induced_keys = self._symbol_keys(positions) | PENDING
            is_induced = (positions >= 0) & (induced_keys >= keys)
            local_indices = np.flatnonzero(is_induced & (induced_keys < key_limit))
            outgoing_indices = np.flatnonzero(is_induced & (induced_keys >= key_limit))
            out_of_range.append(
                (induced_keys[outgoing_indices] - PENDING, offset + outgoing_indices)
            )
            in_range.append(
                (
                    induced_keys[local_indices],
                    positions[local_indices] << 32,
                    offset + local_indices,
                )
            )
            offset += len(keys)
            keys, values, _ = in_range[-1]

        keys, values, successors = map(np.concatenate, zip(*in_range))
        symbol_keys, outgoing_successors = map(np.concatenate, zip(*out_of_range))
        order, slots = _order_chains(keys, successors)
        outgoing = np.sort(symbol_keys | slots[outgoing_successors])
        return _InductionBlock(
            keys[order], values[order], slots[successors[order]], outgoing
        )

    def _common_prefixes(self, block: _InductionBlock) -> np.ndarray:
        """Compute each suffix's LCP with the previous row.

        For suffixes with the same first symbol, this is 1 + the minimum LCP between their successors.
        """
        keys = np.append(self._last[0], block.keys)
        values = np.append(self._last[1], block.values)
        timestamps = keys & STAMP_MASK
        same_bucket = ~changes(keys >> 32)[1:]
        is_seed = timestamps >= SEED_FLAG
        is_pending = timestamps == PENDING
        min_lcp = np.where(is_pending[1:], self._cap, block.values >> 16 & LENGTH_MASK)

        # If the successors were dequeued in different blocks, the minimum also covers the rest of
        # the earlier block and any blocks in between.
        source_blocks = np.searchsorted(self._starts, timestamps, "right")
        cross_block = np.flatnonzero(
            same_bucket & ~is_seed[1:] & changes(source_blocks)[1:]
        )
        min_lcp[cross_block] = np.minimum(
            min_lcp[cross_block], values[cross_block] & LENGTH_MASK
        )
        cross_block = cross_block[
            source_blocks[cross_block + 1] - source_blocks[cross_block] > 1
        ]
        gap_minima = _range_minima(
            np.array(self._minima),
            source_blocks[cross_block],
            source_blocks[cross_block + 1] - 1,
        )
        min_lcp[cross_block] = np.minimum(min_lcp[cross_block], gap_minima)
        lcp = (np.minimum(min_lcp + ~is_seed[1:], self._cap) * same_bucket).astype(
            np.uint16
        )

        # A seed and the induced suffix before it share only a run of their first symbol.
        seed_boundaries = np.flatnonzero(same_bucket & is_seed[1:] & ~is_seed[:-1])
        positions = values[seed_boundaries] >> 32, values[seed_boundaries + 1] >> 32
        lcp[seed_boundaries] = _common_prefix_lengths(
            self._text, *positions, np.ones_like(seed_boundaries), self._cap
        )

        # Pending suffixes depend only on earlier slots, so iteratively lowering their LCPs converges.
        pending = np.flatnonzero(same_bucket & is_pending[1:])
        starts = np.where(is_pending[pending], block.successors[pending - 1] + 1, 0)
        ends = block.successors[pending] + 1
        while (
            is_lower := (bound := _range_minima(lcp, starts, ends) + 1) < lcp[pending]
        ).any():
            lcp[pending[is_lower]] = bound[is_lower]
        return lcp

    def _push_outgoing(self, block: _InductionBlock, lcp: np.ndarray) -> None:
        slots = block.outgoing & STAMP_MASK
        starts = np.where(changes(block.outgoing >> 32), 0, np.roll(slots, 1) + 1)
        min_before = _range_minima(lcp, starts, slots + 1).astype(np.int64)
        min_after = np.minimum.accumulate(np.append(lcp, self._cap)[::-1])[::-1][
            slots + 1
        ]
        values = (block.values[slots] >> 32) - 1 << 32 | min_before << 16 | min_after
        self._queue.push_sorted([(block.outgoing + self._starts[-1], values)])


def _order_chains(
    keys: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, breaking ties by successor order using pointer doubling.

    Return the sort permutation and its inverse.
    """
    order = np.argsort(keys, kind="stable")
    pointers = successors.copy()
    slots = np.empty_like(order)
    tied = np.arange(len(keys))
    sorted_keys = keys[order]
    while len(tied):
        is_new_key = changes(sorted_keys)
        slots[order[tied]] = np.maximum.accumulate(tied * is_new_key)
        tied = tied[~(is_new_key & np.append(is_new_key[1:], True))]
        indices = order[tied]
        rank_pairs = slots[indices] * len(keys) + slots[pointers[indices]]
        pointers[indices] = pointers[pointers[indices]]
        pair_order = np.argsort(rank_pairs)
        order[tied], sorted_keys = indices[pair_order], rank_pairs[pair_order]
    return order, slots


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range ``values[start:end]`` using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.uint16)
    table[0] = values
    for level in range(1, len(table)):
        half, prev_row = 1 << level - 1, table[level - 1]
        np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
    row_offsets = levels * np.int64(len(values))
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


def _common_prefix_lengths(
    text: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    known_lcp: np.ndarray,
    lcp_cap: int,
) -> np.ndarray:
    """Compute capped LCPs for pairs of distinct suffixes, skipping the first ``known_lcp`` symbols."""
    lcp = np.minimum(known_lcp, lcp_cap)
    active = np.flatnonzero(lcp < lcp_cap)
    while len(active):
        active = active[
            text[first[active] + lcp[active]] == text[second[active] + lcp[active]]
        ]
        lcp[active] += 1
        active = active[lcp[active] < lcp_cap]
    return lcp
