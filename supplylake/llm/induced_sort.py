"""External-memory induced suffix sorting (SA-IS; Nong, Zhang and Chan, 2009; Bingmann, Fischer and Osipov, 2013).

A suffix is S-type if it is smaller than the next suffix and L-type otherwise. An LMS (leftmost S-type) position, called
a valley in method names, is an S-type position preceded by an L-type one. Once the LMS suffixes are sorted, an
ascending pass over a priority queue induces each L-type suffix from its right neighbour, and a descending pass induces
the S-type suffixes. The LMS suffixes are sorted by naming (ranking) the LMS substrings and recursing on the reduced
text, which is at most half as long. For naming, the LMS substrings are sorted directly as strings if their positions
fit in memory, and by a separate induced sort otherwise.

The queues spill to disk, and text-sized arrays are memory-mapped once they exceed ``memory`` bytes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from supplylake.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_starts,
    stable_argsort,
    iter_fixed_slices,
)
from supplylake.llm.spill import SpillingQueue, SpillableArray, allocate_zeros

SuffixBlocks = Iterator[tuple[np.ndarray, np.ndarray]]

# Maximum number of symbols of a run processed in one step of an induction pass.
RUN_TURNS = 128


def build_suffix_array(text: SpillableArray, max_lcp: int, memory: int) -> SuffixBlocks:
    """Return the suffix array of the buffered bytes as blocks, in descending suffix order.

    Each block holds suffix positions and their longest common prefix (LCP) with the previous suffix, up to ``max_lcp``.
    """
    text.append(np.zeros(max_lcp, np.uint8))
    padded = text.finish()
    if len(padded) == max_lcp:
        return iter(())
    return _RecursionLevel(
        padded[:-max_lcp], 256, memory, sliding_window_view(padded, max_lcp)
    ).suffixes()


class _RecursionLevel:
    """One level of the SA-IS recursion. Queue entries are (key, LCP, position) tuples packed into one integer.

    The key is twice the suffix's first symbol, ranked in the direction of the pass, plus one for a seed, so that
    induced suffixes sort first among equal symbols. LCPs are tracked if ``prefixes`` gives each suffix's leading bytes.
    """

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        memory: int,
        prefixes: np.ndarray | None = None,
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.memory = memory
        self.openings = prefixes
        self.block = max(memory // 512, 2)
        self.unknown = 0 if prefixes is None else prefixes.shape[1] + 1
        self.position_bits = len(text).bit_length()
        self.key_shift = self.position_bits + self.unknown.bit_length()
        if self.key_shift + (2 * alphabet_size).bit_length() > 63:
            raise OverflowError("the text is too long to be sorted as one shard")

    def suffixes(self) -> SuffixBlocks:
        lms_positions = SpillableArray(np.int64, self.memory, self._valleys()).finish()
        order = _RecursionLevel(self.text, self.alphabet, self.memory)._valley_order(
            lms_positions
        )
        return self._induce(
            lms_positions[order[chunk]]
            for chunk in iter_fixed_slices(len(order), self.block)
        )

    def _valleys(self) -> Iterator[np.ndarray]:
        run_starts = np.zeros(1, np.int64)
        for chunk in iter_fixed_slices(len(self.text) - 1, self.block):
            new_starts = (
                chunk.start
                + 1
                + np.flatnonzero(self.text[1:][chunk] != self.text[chunk])
            )
            run_starts = np.concatenate([run_starts[-2:], new_starts])
            symbols = self.text[run_starts]
            yield run_starts[1:-1][
                (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
            ]

    def _valley_order(self, lms_positions: np.ndarray) -> np.ndarray:
        """Return the indices into ``lms_positions`` in ascending suffix order."""
        if len(lms_positions) < 2:
            return np.arange(len(lms_positions))
        order = (
            self._compared_order(lms_positions)
            if lms_positions.nbytes <= self.memory
            else self._induced_order(lms_positions)
        )
        ranks, distinct_count = self._names(lms_positions, order)
        if distinct_count == len(lms_positions):
            return order
        descending = (
            positions
            for positions, _ in _RecursionLevel(
                ranks, distinct_count, self.memory
            ).suffixes()
        )
        return SpillableArray(np.uint32, self.memory, descending).finish()[::-1]

    def _compared_order(self, lms_positions: np.ndarray) -> np.ndarray:
        """Sort the LMS substrings by one machine word of packed symbols at a time, repeating for remaining ties.

        If one substring is a proper prefix of another, the shorter sorts higher: its last position is S-type, while
        the same offset in the other is L-type. Only the end of the text sorts below every symbol.
        """
        sentinel = self.alphabet + 1
        symbol_bits = (self.alphabet + 1).bit_length()
        ends = np.append(lms_positions[1:], len(self.text))
        order = np.arange(len(lms_positions))
        tied = np.arange(len(lms_positions))
        sort_keys, depth = np.zeros(len(lms_positions), np.int64), 0
        while len(tied):
            indices, width = (
                order[tied],
                (63 - int(sort_keys[-1]).bit_length()) // symbol_bits,
            )
            for chunk in iter_fixed_slices(len(indices), self.block):
                starts, stops = lms_positions[indices[chunk]], ends[indices[chunk]]
                for positions in (
                    starts + offset for offset in range(depth, depth + width)
                ):
                    symbols = self.text.take(positions, mode="clip") + np.int64(1)
                    symbols[positions == len(self.text)] = 0
                    sort_keys[chunk] = sort_keys[chunk] << symbol_bits | np.where(
                        positions > stops, sentinel, symbols
                    )
            permutation = np.argsort(sort_keys)
            order[tied], sort_keys = indices[permutation], sort_keys[permutation]
            group_starts = find_run_starts(sort_keys)
            sizes = np.diff(group_starts, append=len(sort_keys))
            is_unresolved = (sizes > 1) & (
                sort_keys[group_starts] & (1 << symbol_bits) - 1 != sentinel
            )
            tied, sort_keys, depth = (
                tied[np.repeat(is_unresolved, sizes)],
                get_parent_indices(sizes[is_unresolved]),
                depth + width,
            )
        return order

    def _induced_order(self, lms_positions: np.ndarray) -> np.ndarray:
        """Sort the LMS substrings by induced sorting, which works for any order of the seed LMS positions."""
        ordinals = allocate_zeros(len(self.text), np.uint32, self.memory)
        for chunk in iter_fixed_slices(len(lms_positions), self.block):
            ordinals[lms_positions[chunk]] = np.arange(chunk.start + 1, chunk.stop + 1)
        order = SpillableArray(np.uint32, self.memory)
        for positions, _ in self._induce(
            lms_positions[chunk]
            for chunk in iter_fixed_slices(len(lms_positions), self.block)
        ):
            block_ordinals = ordinals[positions]
            order.append(block_ordinals[block_ordinals > 0] - 1)
        return order.finish()[::-1]

    def _names(
        self, lms_positions: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct substrings."""
        ranks = allocate_zeros(len(lms_positions), np.uint32, self.memory)
        max_rank = 0
        for chunk in iter_fixed_slices(len(order) - 1, self.block):
            indices = order[chunk.start : chunk.stop + 1]
            starts = lms_positions[indices]
            # The last LMS substring runs to the end of the text and is unique, so it alone is given length one.
            lengths = (
                lms_positions[np.minimum(indices + 1, len(lms_positions) - 1)]
                - starts
                + 1
            )
            is_new = lengths[1:] != lengths[:-1]
            same_length = np.flatnonzero(~is_new)
            sizes = lengths[same_length]
            mismatches = (
                self.text[concat_ranges(starts[same_length], sizes)]
                != self.text[concat_ranges(starts[same_length + 1], sizes)]
            )
            is_new[same_length] = (
                np.diff(sizes_to_offsets(mismatches)[sizes_to_offsets(sizes)]) > 0
            )
            ranks[indices[1:]] = max_rank + np.cumsum(is_new)
            max_rank += int(is_new.sum())
        return ranks, max_rank + 1

    def _induce(self, lms_blocks: Iterable[np.ndarray]) -> SuffixBlocks:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        l_type_entries = SpillableArray(np.int64, self.memory)
        for entries in self._sweep(
            ((positions, self.unknown) for positions in lms_blocks), ascending=True
        ):
            l_type_entries.append(entries[entries & (1 << self.key_shift) == 0])
        return map(
            self._unpack,
            self._sweep(self._reversed(l_type_entries.finish()), ascending=False),
        )

    def _reversed(self, ascending: np.ndarray) -> SuffixBlocks:
        """Reverse the entries, giving each its former successor's LCP, or unknown if suffixes may be induced between."""
        carry = 0
        for chunk in iter_fixed_slices(len(ascending), self.block):
            positions, lcp = self._unpack(ascending[::-1][chunk])
            shifted_lcp = np.concatenate([[carry], lcp[:-1]])
            yield positions, np.where(shifted_lcp > 0, shifted_lcp, self.unknown)
            carry = lcp[-1]

    def _sweep(self, seeds: SuffixBlocks, ascending: bool) -> Iterator[np.ndarray]:
        """Run one induction pass, yielding blocks of seed and induced entries in the order of the pass."""
        with SpillingQueue(
            self._bin_bounds(ascending), self.key_shift, self.memory
        ) as queue:
            if ascending:
                # The empty suffix sorts first and induces the suffix at the last position.
                last_position = np.array([len(self.text) - 1])
                queue.push(
                    self._pack(
                        self._keys(last_position, ascending),
                        self.unknown,
                        last_position,
                    )
                )
            for positions, lcp in seeds:
                queue.push(
                    self._pack(self._keys(positions, ascending) + 1, lcp, positions)
                )

            buffer, size, prev_position, lookahead = [], 0, len(self.text), self.block
            while len(entries := queue.peek(lookahead)):
                buffer.append(self._advance(queue, entries, prev_position, ascending))
                size += len(buffer[-1])
                prev_position = int(buffer[-1][-1]) & ((1 << self.position_bits) - 1)
                lookahead = min(lookahead // 2 + 2 * len(buffer[-1]), self.block)
                if size >= self.block:
                    yield np.concatenate(buffer)
                    buffer, size = [], 0
            if buffer:
                yield np.concatenate(buffer)

    def _advance(
        self,
        queue: SpillingQueue,
        entries: np.ndarray,
        prev_position: int,
        ascending: bool,
    ) -> np.ndarray:
        """Pop the leading entries that sort before every suffix they induce, and push the induced suffixes."""
        keys = entries >> self.key_shift
        positions = entries & ((1 << self.position_bits) - 1)
        left_keys = self._keys(positions - 1, ascending)
        inducers = ((left_keys >= keys) & (positions > 0)).nonzero()[0]
        if len(inducers):
            entries = entries[: keys.searchsorted(left_keys[inducers].min(), "right")]
            inducers = inducers[: inducers.searchsorted(len(entries))]
        queue.drop(len(entries))
        is_in_run = len(inducers) and left_keys[inducers[0]] == keys[0]
        if (
            is_in_run
            and self.openings is None
            and 4 * len(entries) <= self.block
            and not queue.has_more(keys[0])
        ):
            return self._follow_runs(queue, entries, ascending)

        induced = left_keys[inducers] << self.key_shift | positions[inducers] - 1
        if self.openings is not None:
            lcp = self._common_prefixes(entries, prev_position)
            entries = self._pack(keys[: len(entries)], lcp, positions[: len(entries)])
            induced |= (
                self._induced_prefixes(lcp, inducers, left_keys[inducers])
                << self.position_bits
            )
        queue.push(induced)
        return entries

    def _follow_runs(
        self, queue: SpillingQueue, entries: np.ndarray, ascending: bool
    ) -> np.ndarray:
        """Batch the steps within runs of one symbol, where a key's last entries induce their neighbours round-robin."""
        positions, _ = self._unpack(entries)
        steps = np.arange(min(self.block // len(entries), RUN_TURNS))[:, None]
        is_same_symbol = (
            self.text.take(positions - steps, mode="clip") == self.text[positions[0]]
        )
        is_in_run = np.logical_and.accumulate(is_same_symbol & (steps <= positions))
        leftmost = (positions - steps)[steps == is_in_run.sum(axis=0) - 1]
        left_keys = self._keys(leftmost - 1, ascending)
        is_inducer = (left_keys >= entries[0] >> self.key_shift) & (leftmost > 0)
        queue.push(self._pack(left_keys[is_inducer], 0, leftmost[is_inducer] - 1))
        return (entries - steps)[is_in_run]

    def _common_prefixes(self, entries: np.ndarray, prev_position: int) -> np.ndarray:
        """Return the entries' LCPs, computing unknown values (such as those of LMS seeds) by direct comparison."""
        positions, lcp = self._unpack(entries)
        missing = np.flatnonzero(lcp == self.unknown)
        current = positions[missing]
        previous = np.where(missing > 0, positions[missing - 1], prev_position)
        mismatches = np.ones((len(missing), self.unknown), bool)
        np.not_equal(
            self.openings[current], self.openings[previous], out=mismatches[:, :-1]
        )
        lcp[missing] = np.minimum(
            mismatches.argmax(axis=1), len(self.text) - np.maximum(current, previous)
        )
        return lcp

    def _induced_prefixes(
        self, lcp: np.ndarray, inducers: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of consecutive induced suffixes with the same key as the LCP of their inducers plus one."""
        order = stable_argsort(keys)
        same_key = np.flatnonzero(np.diff(keys[order]) == 0)
        earlier = order[same_key]
        later = order[same_key + 1]
        inducer_lcp = _query_range_minima(
            lcp.astype(np.min_scalar_type(self.unknown)),
            inducers[earlier] + 1,
            inducers[later],
        )
        induced_lcp = np.full(len(inducers), self.unknown)
        induced_lcp[later] = np.minimum(inducer_lcp + 1, self.unknown - 1)
        return induced_lcp

    def _bin_bounds(self, ascending: bool) -> np.ndarray:
        """Return key bounds that split the suffixes into roughly equal bins. Frequent symbols get dedicated bins."""
        bin_count = (
            max(int(len(self.text) ** 0.5) // 8, len(self.text) // self.block) + 1
        )
        sample = np.random.default_rng(0).integers(len(self.text), size=16 * bin_count)
        keys, counts = np.unique(
            np.sort(self._keys(sample, ascending))[8::16], return_counts=True
        )
        frequent_keys = keys[(counts > 1) | (self.alphabet <= 256)]
        return np.unique(
            np.concatenate(
                [[0, 2 * self.alphabet], keys, frequent_keys + 1, frequent_keys + 2]
            )
        )

    def _keys(self, positions: np.ndarray, ascending: bool) -> np.ndarray:
        doubled = np.left_shift(self.text[positions], 1, dtype=np.int64)
        return doubled if ascending else 2 * (self.alphabet - 1) - doubled

    def _pack(
        self, keys: np.ndarray, lcp: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        return keys << self.key_shift | lcp << self.position_bits | positions

    def _unpack(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and LCPs of packed entries."""
        return (
            entries & ((1 << self.position_bits) - 1),
            (entries & ((1 << self.key_shift) - 1)) >> self.position_bits,
        )


def _query_range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range using a sparse table."""
    levels = np.frexp(last - first + 1)[1].astype(np.int64) - 1
    table = np.tile(values, (levels.max(initial=0) + 1, 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return np.minimum(table[levels, first], table[levels, last + 1 - (1 << levels)])
