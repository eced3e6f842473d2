"""Test the string kernel against its definition and the classifier on unseen texts. All insults are made-up words."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from supplylake.frames import create_local_dataframe
from supplylake.llm.string_kernel import (
    ObfuscationMatcher,
    LandmarkIndex,
    SubsequenceKernel,
    fit_svm,
)
from supplylake.llm.toxicity import (
    ToxicityModel,
    WordWeights,
    score_toxicity,
    train_toxicity,
)
from tests.llm import prose

INSULTS = ("snarfwit", "blugnose", "quozzard", "thwonker")
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_paragraph(rng: random.Random, *extra_words: str, sentences: int = 6) -> str:
    word_lists = [prose.words(rng, 9) for _ in range(sentences)]
    for word in extra_words:
        rng.choice(word_lists).insert(4, word)
    return " ".join(" ".join(words) + "." for words in word_lists)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, make_paragraph(rng, *rng.choices(INSULTS, k=doc_id % 4 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    documents_df = create_local_dataframe(
        spark, [*rows, rows[0], (400, None), (401, "")], "doc_id BIGINT, text STRING"
    )
    return train_toxicity(
        documents_df.selectExpr("*", "1 AS toxic"),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )


def test_kernel_counts_shared_subsequences():
    def build_feature_vector(word: str) -> Counter:
        weights, padded = Counter(), f"^{word}$"
        for a, b, c in combinations(range(len(padded)), 3):
            if b - a <= 3 and c - b <= 3:
                weights[padded[a] + padded[b] + padded[c]] += 0.8 ** (c - a)
        return Counter(
            {
                key: value / math.hypot(*weights.values())
                for key, value in weights.items()
            }
        )

    words = ["a", "banana", "bandana", "ñandú", "snarfwit", "snarfxwit"]
    expected = [
        [
            sum(
                value * build_feature_vector(b)[key]
                for key, value in build_feature_vector(a).items()
            )
            ** 3
            for b in words
        ]
        for a in words
    ]
    landmarks = LandmarkIndex(words, SubsequenceKernel(max_gap=2, decay=0.8, degree=3))
    ((_, gram),) = landmarks.similarities(pa.array(words))
    features = gram @ landmarks.nystrom_map()
    assert np.allclose(gram, expected) and np.allclose(features @ features.T, expected)


def test_svm_finds_maximum_margin():
    weights, bias = fit_svm(
        np.array([[0.0], [1.0], [3.0], [9.0]]),
        np.array([-1, -1, 1, 1]),
        np.full(4, 1e5),
    )
    assert np.allclose([*weights, bias], [1, -2], atol=1e-3)


def test_flags_unseen_and_obfuscated_insults_but_not_clean_texts(documents, model):
    rng = random.Random(7)
    insults = [
        *INSULTS,
        "SNARFWIT",
        "b.l.u.g.n.o.s.e",
        "quoz*zard",
        "snarfuwit",
        "thwoonker",
        "blugnse",
    ]
    toxic_texts = [make_paragraph(rng, insult) for insult in insults] + [
        make_paragraph(rng, sentences=4000) + " snarfwit"
    ]
    clean_texts = [make_paragraph(rng) for _ in range(100)] + [
        make_paragraph(rng, sentences=4000),
        None,
        "",
        "?!",
        "x" * 50_000,
    ]
    scored_rows = (
        score_toxicity(
            documents(enumerate(toxic_texts + clean_texts), "score", "toxic"), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= row.score <= 1 and row.toxic == "mine" for row in scored_rows)


def test_flags_insults_with_an_inserted_character_or_spaced_letters(documents, model):
    rng = random.Random(8)
    insertion_variants = [
        word[:pos] + rng.choice("aqx7é") + word[pos:]
        for word in INSULTS
        for pos in range(1, len(word))
    ]
    spaced_variants = [
        separator.join(word) for word in INSULTS for separator in (" ", ". ", " - ")
    ]
    texts = [
        make_paragraph(rng, variant)
        for variant in [*insertion_variants, *spaced_variants, "k a l o", "a b c"]
    ]
    scored_rows = (
        score_toxicity(documents(enumerate(texts)), model).orderBy("doc_id").collect()
    )
    assert [row.predicted for row in scored_rows] == [1] * (
        len(insertion_variants) + len(spaced_variants)
    ) + [0, 0]


def test_known_similar_word_is_not_treated_as_obfuscation():
    matcher = ObfuscationMatcher(
        {"blug": 3.0, "bluug": -1.0, "zot": 2.0, "thwonker": 4.0}, jitter=1
    )
    assert [matcher.weight(word) for word in ("blxug", "bluug", "thwnker")] == [
        3.0,
        -1.0,
        4.0,
    ]
    assert {
        matcher.weight(word) for word in ("xblug", "bxlxug", "bulxg", "blg", "zoxt", "")
    } == {-math.inf}


@pytest.mark.parametrize("memory", [0, 100, 1 << 20])
def test_caching_does_not_change_word_weights(memory):
    model = ToxicityModel(SubsequenceKernel(), INSULTS, (1.0, 2.0, -1.0, 0.5), jitter=1)
    rng = random.Random(10)
    cached_weights = WordWeights(model, memory)
    vocabulary = sorted({*prose.words(rng, 60), *INSULTS, "snarfxwit", ""})
    for size in (20, 0, 30, len(vocabulary), 5):
        words = pa.array(rng.sample(vocabulary, size), pa.string())
        assert np.allclose(cached_weights.of(words), WordWeights(model).of(words))


def test_near_duplicates_of_a_toxic_text_do_not_make_its_other_words_toxic(
    spark, documents
):
    rng = random.Random(9)
    duplicate_text = make_paragraph(rng, "snarfwit", "jeffwhyx")
    toxic_texts = [make_paragraph(rng, "snarfwit") for _ in range(30)] + [
        f"{duplicate_text} {i}" for i in range(40)
    ]
    texts = toxic_texts + [make_paragraph(rng) for _ in range(200)]
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    holdout_df = documents(
        [(0, make_paragraph(rng, "snarfwit")), (1, make_paragraph(rng, "jeffwhyx"))]
    )
    scored_df = score_toxicity(
        holdout_df, train_toxicity(documents(enumerate(texts)), labels_df)
    ).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 0]


def test_worst_sentence_returns_most_toxic_sentence_and_word(documents, model):
    most_toxic = (
        documents([(1, "Kalo mi.\nSuvo, you Blugnose! Dipu.")])
        .select(model.worst_sentence())
        .first()[0]
    )
    assert (most_toxic.sentence, most_toxic.word) == ("suvo you blugnose", "blugnose")


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, documents, labels):
    documents_df = documents([(1, "kalo"), (2, None)])
    model = train_toxicity(
        documents_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert [row.predicted for row in score_toxicity(documents_df, model).collect()] == [
        0,
        0,
    ]
    assert score_toxicity(documents([]), model).collect() == []
