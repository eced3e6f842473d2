"""Word shingling, MinHash signatures and Bayesian candidate pruning (Satuluri and Parthasarathy, 2012)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplylake.llm import arrays

# An LSH band is four 16-bit hashes, so each band is one 64-bit word of the signature.
HASHES_PER_BAND = 4
HASHES_PER_STEP = 32
PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine which document pairs count as near-duplicates.

    Attributes:
        threshold: the minimum Jaccard similarity between shingle sets.
        shingle_words: the number of words per shingle.
        tolerance: the probability that a pair at the threshold shares no band. A pair is also pruned when its posterior
            probability of reaching the threshold falls below this value. Determines the signature length.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and tolerance lie between 0 and 1, and a shingle has at least one word"
            )

    @cached_property
    def values(self) -> int:
        min_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**HASHES_PER_BAND)
        )
        return (
            math.ceil(min_bands * HASHES_PER_BAND / HASHES_PER_STEP) * HASHES_PER_STEP
        )

    @property
    def bands(self) -> int:
        return self.values // HASHES_PER_BAND

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each step to avoid being pruned."""
        return [
            next(
                matches
                for matches, posterior in enumerate(self.posteriors(num_compared))
                if posterior >= self.tolerance
            )
            for num_compared in range(HASHES_PER_STEP, self.values + 1, HASHES_PER_STEP)
        ]

    def posteriors(self, num_compared: int) -> Iterator[float]:
        """Yield the probability that a pair reaches the threshold given 0, 1, ... matches in ``num_compared`` hashes.

        Under a uniform prior the similarity follows a beta distribution, whose tail is a sum of binomial terms.
        """
        trials = num_compared + 1
        return accumulate(
            math.exp(
                math.log(math.comb(trials, successes))
                + successes * math.log(self.threshold)
                + (trials - successes) * math.log1p(-self.threshold)
            )
            for successes in range(trials)
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    text_indices, word_ids, vocabulary = arrays.tokenize_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Pad each text with zeros so that no shingle spans two texts.
    word_hashes = np.zeros(len(word_ids) + (len(texts) + 1) * (width - 1), np.uint64)
    word_hashes[np.arange(len(word_ids)) + text_indices * (width - 1)] = (
        arrays.hash_texts(pc.utf8_lower(vocabulary))[word_ids]
    )
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles *= arrays.GOLDEN_GAMMA
        shingles += word_hashes[offset : offset + len(shingles)]
    shingles = arrays.hash_integers(shingles)

    starts = arrays.sizes_to_offsets(word_counts + width - 1)[:-1]
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [hashes[arrays.find_run_starts(hashes)] for hashes in sorted_shingles]


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one signature per set: the low 16 bits of its minimum under each of ``num_hashes`` permutations."""
    multipliers = arrays.hash_integers(np.arange(num_hashes)).astype(np.uint32) | 1
    offsets = arrays.sizes_to_offsets(sizes)
    min_hashes = np.empty((num_hashes, len(sizes)), np.uint32)
    for chunk in arrays.iter_slices_by_size(sizes, 1 << 15):
        elements = shingles[offsets[chunk.start] : offsets[chunk.stop]].astype(
            np.uint32
        )
        starts = offsets[chunk] - offsets[chunk.start]
        for row, multiplier in zip(min_hashes, multipliers):
            row[chunk] = np.minimum.reduceat(elements * multiplier, starts)
    return min_hashes.T.astype(np.uint16, order="C")


def promising_pairs(
    signatures: np.ndarray,
    band_indices: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate pairs that may reach the similarity threshold.

    Row ``i`` is paired with the ``counts[i]`` rows starting at ``starts[i]``. A pair is considered only in the first
    band it shares. Hashes are then compared in steps, starting from the end of the signature because those hashes did
    not cause the band collision, and a pair is pruned as soon as its posterior is too low.
    """
    bands = signatures.view(np.uint64)
    for chunk in arrays.iter_slices_by_size(counts, PAIR_BATCH_SIZE):
        left, right = chunk.start + arrays.get_parent_indices(
            counts[chunk]
        ), arrays.concat_ranges(starts[chunk], counts[chunk])
        is_first_band = (bands.take(left, axis=0) == bands.take(right, axis=0)).argmax(
            axis=1
        ) == band_indices[left]
        left, right, matches = left[is_first_band], right[is_first_band], 0
        for step, min_matches in enumerate(similarity.least_matches):
            step_hashes = signatures[:, ::-1][
                :, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP
            ]
            matches = matches + np.count_nonzero(
                step_hashes[left] == step_hashes[right], axis=1
            )
            left, right, matches = (
                column[matches >= min_matches] for column in (left, right, matches)
            )
        yield left, right
