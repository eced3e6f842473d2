"""Gap-weighted subsequence kernel between words (Lodhi et al., 2002), and a support vector machine trained on its
Nystrom approximation (Williams and Seeger, 2001)."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from supplylake.llm import arrays

FEATURE_BITS = 20
GAP_BITS = 4
CHAR_BATCH_SIZE = 4096
# Minimum word lengths for matching with insertions and deletions. In shorter words, one edit too often produces a
# different valid word.
SHORTEST_PADDED, SHORTEST_CLIPPED = 4, 8


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared three-character subsequences, including start and end boundary markers.

    Attributes:
        max_gap: maximum number of characters skipped between consecutive characters of a subsequence.
        decay: factor applied to a subsequence's weight for each skipped character.
        degree: exponent applied to the normalised kernel. It suppresses chance overlaps between unrelated
            words, which would otherwise accumulate over a sentence.
    """

    max_gap: int = 2
    decay: float = 0.8
    degree: int = 3

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised hashed subsequence vectors as sorted COO arrays of (word, feature, value)."""
        code_points = np.frombuffer(
            "".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32
        )
        char_to_word = arrays.get_parent_indices(
            np.array([len(word) + 2 for word in words], np.int64)
        )
        hashes = arrays.hash_integers(code_points).view(np.int64)
        first, second, third = (
            hashes >> FEATURE_BITS * position & (1 << FEATURE_BITS) - 1
            for position in range(3)
        )
        first = char_to_word << FEATURE_BITS | first

        chunks = []
        for step1, step2 in product(range(1, self.max_gap + 2), repeat=2):
            starts = np.flatnonzero(
                char_to_word[step1 + step2 :] == char_to_word[: -step1 - step2]
            )
            chunks.append(
                (first[starts] ^ second[starts + step1] ^ third[starts + step1 + step2])
                << GAP_BITS
                | step1 + step2
            )
        entries = np.sort(np.concatenate(chunks))
        starts = arrays.find_run_starts(entries >> GAP_BITS)
        values = np.add.reduceat(
            (self.decay ** np.arange(1 << GAP_BITS))[entries & (1 << GAP_BITS) - 1],
            starts,
        )
        unique_keys = entries[starts] >> GAP_BITS
        word_ids = unique_keys >> FEATURE_BITS
        feature_ids = unique_keys & (1 << FEATURE_BITS) - 1
        return (
            word_ids,
            feature_ids,
            values / np.sqrt(np.bincount(word_ids, values**2))[word_ids],
        )


class LandmarkIndex:
    """An inverted index from subsequence features to the landmark words used to approximate the kernel."""

    def __init__(self, words: list[str], kernel: SubsequenceKernel):
        self.words, self._kernel = words, kernel
        landmark_ids, feature_ids, values = kernel.features(words)
        order = np.argsort(feature_ids, kind="stable")
        self._landmark = landmark_ids[order]
        self._value = values[order]
        self._postings = arrays.sizes_to_offsets(
            np.bincount(feature_ids, minlength=1 << FEATURE_BITS)
        ).astype(np.int32)
        self._is_known = np.diff(self._postings) > 0

    def similarities(self, words: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the kernel matrix between the words and the landmarks in chunks of rows."""
        for chunk in arrays.iter_slices_by_size(
            arrays.get_byte_lengths(words) + 2, CHAR_BATCH_SIZE
        ):
            word_ids, feature_ids, values = self._kernel.features(
                words[chunk].to_numpy(zero_copy_only=False).tolist()
            )
            matched = np.flatnonzero(self._is_known[feature_ids])
            starts = self._postings[feature_ids[matched]]
            sizes = self._postings[feature_ids[matched] + 1] - starts
            postings = arrays.concat_ranges(starts, sizes)
            shape = (chunk.stop - chunk.start, len(self.words))
            flat_indices = (
                np.repeat(word_ids[matched] * shape[1], sizes)
                + self._landmark[postings]
            )
            products = np.repeat(values[matched], sizes) * self._value[postings]
            cosines = np.bincount(flat_indices, products, shape[0] * shape[1]).reshape(
                shape
            )
            kernel_values = cosines.astype(np.float64)
            for _ in range(self._kernel.degree - 1):
                kernel_values *= cosines
            yield chunk, kernel_values

    def nystrom_map(self) -> np.ndarray:
        """Return the matrix mapping landmark similarities to features whose inner products approximate the kernel."""
        gram = np.concatenate(
            [block for _, block in self.similarities(pa.array(self.words))]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )


class ObfuscationMatcher:
    """Fuzzy-matches words to a weighted vocabulary, allowing up to ``jitter`` interior insertions or deletions.

    Because the kernel is normalised, one such edit removes most of a short word's similarity to the original. As with
    a jittered kernel (DeCoste and Scholkopf, 2002), a word is therefore also scored as the vocabulary word it matches.
    """

    def __init__(self, weights: Mapping[str, float], jitter: int):
        patterns_by_key = defaultdict(dict)
        for length_delta, word in product(
            sorted(range(-jitter, jitter + 1), key=abs), weights
        ):
            if len(word) >= (SHORTEST_CLIPPED if length_delta < 0 else SHORTEST_PADDED):
                edit_pattern = "?" if length_delta < 0 else f".{{0,{length_delta}}}"
                word_pattern = "".join(
                    re.escape(character) + edit_pattern for character in word
                )
                patterns_by_key[word[0], word[-1], len(word) + length_delta][
                    f"({word_pattern})"
                ] = weights[word]
        self._by_outline = {
            key: (re.compile("|".join(patterns)), list(patterns.values()))
            for key, patterns in patterns_by_key.items()
        }

    def weight(self, word: str) -> float:
        """Return the weight of the matching vocabulary word closest in length, or -inf. Exact matches take priority."""
        pattern, weights = self._by_outline.get(
            (word[:1], word[-1:], len(word)), (None, None)
        )
        match = pattern and pattern.fullmatch(word)
        return weights[match.lastindex - 1] if match else -np.inf


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method (Keerthi and DeCoste, 2005).

    ``labels`` are +1 or -1. Returns the weights and the bias.
    """
    signed_x = np.column_stack([features, np.ones(len(labels))]) * labels[:, None]
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def objective(weights: np.ndarray) -> float:
        return penalty @ weights**2 + costs @ np.maximum(1 - signed_x @ weights, 0) ** 2

    weights = np.zeros(signed_x.shape[1])
    for _ in range(100):
        is_support = signed_x @ weights < 1
        weighted = signed_x[is_support].T * costs[is_support]
        direction = (
            np.linalg.solve(
                np.diag(penalty) + weighted @ signed_x[is_support], weighted.sum(axis=1)
            )
            - weights
        )
        prev_loss, weights = objective(weights), min(
            (weights + direction / 2**k for k in range(10)), key=objective
        )
        if objective(weights) > prev_loss * (1 - 1e-6):
            break
    return weights[:-1], float(weights[-1])


def fit_platt_slope(margins: np.ndarray, is_positive: np.ndarray) -> float:
    """Fit the slope of the sigmoid that calibrates margins to probabilities (Platt, 1999).

    The sigmoid has no intercept, so a probability of 0.5 still corresponds to the SVM's decision boundary.
    """
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )

    def loss(slope: float) -> float:
        return (np.logaddexp(0, slope * margins) - targets * slope * margins).sum()

    return float(min(np.geomspace(0.1, 20, 100), key=loss))
