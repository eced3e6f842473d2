"""Arrays and a priority queue that spill to disk when they exceed their share of a task's memory.

Like Spark's own spill files, the files are written to the executor's local directory and belong to one task attempt.
They are anonymous temporary files that are deleted when the attempt ends; a retried task creates its own.
"""

import os
import tempfile
from collections import deque
from collections.abc import Iterable
from typing import BinaryIO

import numpy as np

from supplylake.llm.arrays import stable_argsort, iter_fixed_slices


def _open_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def allocate_zeros(length: int, dtype: type, memory: int) -> np.ndarray:
    """Allocate a writable array of zeros, memory-mapped from a file if it is larger than ``memory`` bytes."""
    if length * np.dtype(dtype).itemsize <= memory:
        return np.zeros(length, dtype)
    with _open_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillableArray:
    """An append-only array that spills to disk once it is larger than ``memory`` bytes."""

    def __init__(self, dtype: type, memory: int, chunks: Iterable[np.ndarray] = ()):
        self._dtype, self._memory = dtype, memory
        self._held = bytearray()
        self._file = None
        for chunk in chunks:
            self.append(chunk)

    def append(self, chunk: np.ndarray) -> None:
        self._held += np.ascontiguousarray(chunk, self._dtype).data
        if len(self._held) > self._memory:
            self._file = self._file or _open_spill_file()
            self._file.write(self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all chunks as one array. Nothing can be appended afterwards."""
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.write(self._held)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class SpillingQueue:
    """A monotone priority queue of packed 64-bit entries keyed by ``entry >> shift``. Ties are popped in FIFO order.

    A pushed key must not be smaller than any key already popped. Entries are buffered in one bin per range of
    ``bounds`` and spill to disk once they exceed ``memory`` bytes. A multi-key bin is sorted in memory when it becomes
    the open bin; a single-key bin is streamed, so it can be arbitrarily large.
    """

    def __init__(self, bounds: np.ndarray, shift: int, memory: int):
        self._bounds = bounds
        self._shift = shift
        self._memory = memory
        self._block = max(memory // 256, 1)
        self._bins: list[deque[np.ndarray | slice]] = [deque() for _ in bounds[1:]]
        self._open = -1
        self._head = np.zeros(0, np.int64)
        self._arrivals: list[np.ndarray] = []
        self._arrived = self._binned = 0
        self._file = None

    def __enter__(self) -> "SpillingQueue":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def push(self, entries: np.ndarray) -> None:
        in_open_bin = entries < self._bounds[self._open + 1] << self._shift
        if in_open_bin.any():
            self._push_to_open_bin(entries[in_open_bin])
            entries = entries[~in_open_bin]
        self._arrivals.append(entries)
        self._arrived += len(entries)
        if self._arrived > self._block:
            self._bin_arrivals()

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` of the next entries, in order. The result is empty only if the queue is empty."""
        while not len(self._head):
            if self._open >= 0 and self._bins[self._open]:
                self._load_head()
            elif self._open + 1 < len(self._bins):
                self._bin_arrivals()
                self._open += 1
            else:
                break
        return self._head[:count]

    def drop(self, count: int) -> None:
        """Remove the first ``count`` entries returned by the preceding ``peek``."""
        self._head = self._head[count:]

    def has_more(self, key: int) -> bool:
        """Return whether any entries remain for ``key``, which must be the most recently popped key."""
        return (
            self._head[0] >> self._shift == key
            if len(self._head)
            else bool(self._bins[self._open])
        )

    def _streaming(self) -> bool:
        return self._bounds[self._open + 1] - self._bounds[self._open] == 1

    def _sorted(self, entries: np.ndarray) -> np.ndarray:
        return entries[stable_argsort(entries >> self._shift)]

    def _push_to_open_bin(self, entries: np.ndarray) -> None:
        if self._streaming():
            self._bins[self._open].append(entries)
            self._count_binned(entries)
        else:
            entries = self._sorted(entries)
            after_equal_keys = np.searchsorted(
                self._head, (entries >> self._shift) + 1 << self._shift
            )
            self._head = np.insert(self._head, after_equal_keys, entries)

    def _bin_arrivals(self) -> None:
        if self._arrived:
            entries = self._sorted(np.concatenate(self._arrivals))
            bin_offsets = np.searchsorted(entries, self._bounds << self._shift).tolist()
            for chunks, start, stop in zip(self._bins, bin_offsets, bin_offsets[1:]):
                if start < stop:
                    chunks.append(entries[start:stop])
            self._count_binned(entries)
        self._arrivals, self._arrived = [], 0

    def _count_binned(self, entries: np.ndarray) -> None:
        self._binned += entries.nbytes
        if self._binned > self._memory:
            self._file = self._file or _open_spill_file()
            for chunks in self._bins:
                self._spill(chunks)
            self._binned = 0

    def _spill(self, chunks: deque) -> None:
        """Write a bin's in-memory chunks (always its newest) to disk and replace them with their byte ranges."""
        in_memory_chunks = deque()
        while chunks and isinstance(chunks[-1], np.ndarray):
            in_memory_chunks.appendleft(chunks.pop())
        if in_memory_chunks:
            entries = np.concatenate(in_memory_chunks)
            for block_slice in iter_fixed_slices(len(entries), self._block):
                start = self._file.seek(0, os.SEEK_END)
                chunks.append(
                    slice(start, start + self._file.write(entries[block_slice].data))
                )

    def _load_head(self) -> None:
        chunks = self._bins[self._open]
        loaded_chunks = []
        count = 0
        is_streaming = self._streaming()
        while chunks and not (is_streaming and count >= self._block):
            chunk = chunks.popleft()
            if isinstance(chunk, slice):
                self._file.seek(chunk.start)
                chunk = np.frombuffer(
                    self._file.read(chunk.stop - chunk.start), np.int64
                )
            loaded_chunks.append(chunk)
            count += len(chunk)
        entries = np.concatenate(loaded_chunks)
        self._head = entries if is_streaming else self._sorted(entries)
