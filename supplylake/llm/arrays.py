"""Numpy and Arrow idioms that the operators use inside their tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer; different integers keep different hashes."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * HASH_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * HASH_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive items begins, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers ``start`` to ``start + size - 1`` of every item, joined."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive items, the number of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index of each run of rows that are equal in all columns."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def iter_run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """The runs of rows that are equal in all columns."""
    starts = find_run_starts(*columns).tolist()
    return map(slice, starts, [*starts[1:], len(columns[0])])


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items in portions whose sizes add up to about ``limit``. A larger item stays whole."""
    return iter_run_slices(sizes_to_offsets(sizes)[:-1] // limit)


def iter_fixed_slices(length: int, size: int) -> Iterator[slice]:
    """``length`` items in slices of ``size``."""
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of integers under 2**32, several times faster than numpy's own."""
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64, copy=False) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def get_byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The bytes of each text; none if it is null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def concat_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and their offsets. Null is empty."""
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    if not len(flat):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1, 8 * flat.offset)
    return (
        np.frombuffer(flat.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary cell per pair of offsets, with the memory of the values between them."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text."""
    data, offsets = concat_text_bytes(texts)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        hash_integers(concat_ranges(0, np.diff(offsets)) << 8 | data), out=sums[1:]
    )
    return np.diff(sums[offsets])


def tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space: each word's text, its number in the vocabulary, and that vocabulary."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = lists.flatten().dictionary_encode()
    numbers = encoded.indices.to_numpy()
    real = get_byte_lengths(encoded.dictionary)[numbers] > 0
    return (
        get_parent_indices(lists.value_lengths().to_numpy())[real],
        numbers[real],
        encoded.dictionary,
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by the integer columns ``keys``, so that no group spans two."""
    held = None
    for batch in filter(len, batches):
        batch = batch if held is None else pa.concat_batches([held, batch])
        last = find_run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if last:
            yield batch[:last]
        held = batch[last:]
    if held is not None:
        yield held
