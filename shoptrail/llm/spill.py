"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these are written to the executor's local directory. They are
anonymous temporary files released along with their arrays, so nothing outlives the task and a
retried task starts from scratch.
"""

import io
import os
import tempfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# Maximum number of sorted runs in a queue before the shorter half of them are merged.
MERGE_FAN_IN = 24

# Number of evenly spaced keys sampled from the head of each run to choose the cutoff for a pop.
SAMPLES = 32


def _create_spill_file() -> BinaryIO:
    local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=local_dir if os.path.isdir(local_dir) else None)


class SpillBuffer:
    """An append-only array builder that spills to a memory-mapped file above ``block`` items."""

    def __init__(self, dtype: DTypeLike, block: int) -> None:
        self.size = 0
        self._dtype, self._block = np.dtype(dtype), block
        self._file: BinaryIO = io.BytesIO()

    def append(self, chunk: np.ndarray) -> None:
        if self.size <= self._block < self.size + len(chunk):
            memory_buffer, self._file = self._file, _create_spill_file()
            self._file.write(memory_buffer.getbuffer())
        self._file.write(np.ravel(chunk.astype(self._dtype.base, copy=False)))
        self.size += len(chunk)

    def finish(self) -> np.ndarray:
        with self._file as file:
            if self.size <= self._block:
                return np.frombuffer(file.getvalue(), self._dtype)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


def concat_with_spill(
    chunks: Iterable[np.ndarray], dtype: DTypeLike, block: int
) -> np.ndarray:
    buffer = SpillBuffer(dtype, block)
    for chunk in chunks:
        buffer.append(chunk)
    return buffer.finish()


def zeros(size: int, dtype: DTypeLike, block: int) -> np.ndarray:
    if size <= block:
        return np.zeros(size, dtype)
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


def iter_index_blocks(size: int, block: int) -> Iterator[np.ndarray]:
    """Iterate over the indices in ``range(size)``, in arrays of at most ``block`` items."""
    return (
        np.arange(start, min(start + block, size)) for start in range(0, size, block)
    )


class SpillQueue:
    """A priority queue of 64-bit ``(key, value)`` pairs that are pushed and popped in blocks.

    Pairs are stored in sorted runs, with at most ``MERGE_FAN_IN`` blocks held in memory.
    """

    def __init__(self, block: int, runs: Iterable[np.ndarray] = ()) -> None:
        self._block = block
        self._runs = list(runs)

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.push_sorted([(keys[order], values[order])])

    def push_sorted(self, chunks: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        """Add any number of pairs as one run. Keys must be sorted ascending across all chunks."""
        run = concat_with_spill(
            map(np.column_stack, chunks), (np.int64, 2), self._block
        )
        if len(run):
            self._runs.append(run)
        if len(self._runs) > MERGE_FAN_IN:
            self._runs.sort(key=len)
            short_runs, self._runs = (
                self._runs[: MERGE_FAN_IN // 2],
                self._runs[MERGE_FAN_IN // 2 :],
            )
            self.push_sorted(SpillQueue(self._block, short_runs).drain())

    def pop(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove and return approximately ``count`` pairs with the smallest keys, sorted by key."""
        stride = max(1, count // SAMPLES)
        num_samples = count // stride
        heads = [run[: num_samples * stride, 0] for run in self._runs]
        samples = np.sort(
            np.concatenate([head[stride - 1 :: stride] for head in heads])
        )
        cutoff = (
            samples[num_samples - 1]
            if len(samples) >= num_samples
            else np.iinfo(np.int64).max
        )
        end_offsets = [head.searchsorted(cutoff, "right") for head in heads]
        pairs = np.concatenate([run[:end] for run, end in zip(self._runs, end_offsets)])
        self._runs = [
            run[end:] for run, end in zip(self._runs, end_offsets) if end < len(run)
        ]
        order = np.argsort(pairs[:, 0], kind="stable")
        return pairs[:, 0][order], pairs[:, 1][order]

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while self:
            yield self.pop(self._block)
