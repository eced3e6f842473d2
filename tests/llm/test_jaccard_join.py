"""Tests for the Jaccard join against brute force, and for its pruning rule against a numerically integrated posterior."""

import random

import numpy as np
import pytest

from supplylake.llm.jaccard_join import cluster_near_duplicates
from supplylake.llm.minhash import SimilarityConfig, promising_pairs, compute_signatures
from tests.compare import assert_rows_equal
from tests.llm import prose
from tests.llm.classes import brute_force_components


def brute_force_jaccard_join(rows, threshold: float = 0.8) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(left: int, right: int) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return (
            overlap > 0
            and overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        )

    return [
        (doc_id, root, degree, doc_id == root)
        for doc_id, (degree, root) in brute_force_components(
            shingles, is_similar
        ).items()
    ]


@pytest.mark.parametrize(
    ("threshold", "chunk_rows"), [(0.8, 1024), (0.8, 7), (0.6, 30)]
)
def test_degrees_and_clusters_match_brute_force(documents, threshold, chunk_rows):
    rng = random.Random(8)
    base_text = prose.text(rng, 150)
    shared_prefix = prose.text(rng, 60)
    chain_words = prose.words(rng, 400)
    long_text = prose.text(rng, 30_000)
    texts = [
        prose.replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(90)
    ]
    texts += [
        f"{shared_prefix} {prose.text(rng, rng.randint(1, 40))}" for _ in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two",
        long_text,
        prose.replace_random_words(rng, long_text, 300),
    ]
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    documents_df = documents([*rows, *rows[:50], (None, base_text)], "id", "band")
    result_df = cluster_near_duplicates(
        documents_df, SimilarityConfig(threshold), chunk_rows
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(rows, threshold))


def test_empty_input_returns_no_clusters(documents):
    assert cluster_near_duplicates(documents([])).collect() == []


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    for matches, probability in enumerate(SimilarityConfig().posteriors(32)):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert probability == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=0.01
        )


def test_prunes_candidates_far_below_threshold_and_keeps_those_at_threshold():
    def count_unpruned_pairs(overlap: int) -> int:
        shingle_hashes = np.random.default_rng(overlap).integers(
            1 << 62, size=(500, 2, 90), dtype=np.uint64
        )
        shingle_hashes[:, 1, :overlap] = shingle_hashes[:, 0, :overlap]
        signatures = compute_signatures(
            shingle_hashes.ravel(), np.full(1000, 90), SimilarityConfig().values
        )
        signatures[1::2, :4] = signatures[::2, :4]
        indices = np.arange(1000)
        return sum(
            len(left)
            for left, _ in promising_pairs(
                signatures,
                indices * 0,
                indices + 1,
                1 - indices % 2,
                SimilarityConfig(),
            )
        )

    assert (count_unpruned_pairs(overlap=45), count_unpruned_pairs(overlap=80)) == (
        0,
        500,
    )
