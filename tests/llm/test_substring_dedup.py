"""Tests for substring deduplication, checked against a brute-force index of all byte windows."""

import random
import re

import pytest

from supplylake.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from tests.llm import prose


def brute_force_substring_dedup(rows, window: int) -> list[tuple]:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[start : start + window]] < doc_id:
                mask[start : start + window] = b"x" * window
        spans = [(match.start(), len(match[0])) for match in re.finditer(b"x+", mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return sorted(results, key=repr)


def collect_sorted(df) -> list[tuple]:
    return sorted(
        (
            (doc_id, num_bytes, list(map(tuple, spans)), bytes(retained))
            for doc_id, num_bytes, spans, retained in df.collect()
        ),
        key=repr,
    )


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    base = prose.text(rng, 150)
    passage = prose.text(rng, 60)
    footer = prose.text(rng, 9)
    texts = [
        prose.replace_random_words(rng, base, rng.randint(0, 6)) for _ in range(20)
    ]
    for _ in range(30):
        texts.append(
            f"{prose.text(rng, 20)} {passage[rng.randint(0, 200) :]} {prose.text(rng, 5)}\n{footer}"
        )
    texts += [
        None,
        "",
        "short",
        "a" * 400,
        "a" * 49,
        "a" * 50,
        "ab" * 200,
        "ba" * 90,
        "😀" * 30,
        "x😀" + "😀" * 13,
    ]
    texts += [
        long_text := prose.text(rng, 4000),
        long_text[5000:] + long_text[:5000],
        prose.text(rng, 30) * 3,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    return [
        *rows,
        rows[0],
        (None, base),
        (900, same_id_text := prose.text(rng, 40)),
        (900, same_id_text + " more"),
    ]


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (50, ShardingConfig()),
        (
            50,
            ShardingConfig(
                block_bytes=6000,
                shard_bytes=30_000,
                memory=1 << 16,
                common_anchor=5,
                hot_anchor=17,
            ),
        ),
        (13, ShardingConfig(block_bytes=20_000)),
    ],
)
def test_matches_brute_force_for_each_sharding_config(documents, window, sharding):
    rows = make_corpus()
    result_df = remove_duplicate_substrings(
        documents(rows, "block", "route", "kept"), window, sharding
    )
    assert collect_sorted(result_df) == brute_force_substring_dedup(rows, window)


def test_matches_use_original_text_and_never_cross_document_boundaries(documents):
    text = "".join(map(chr, range(33, 123)))
    rows = [(1, text[:30]), (2, text[30:80]), (3, text[:85]), (4, text[5:55])]
    deduped_texts = {
        row.doc_id: bytes(row.kept).decode()
        for row in remove_duplicate_substrings(documents(rows)).collect()
    }
    assert deduped_texts == {
        1: text[:30],
        2: text[30:80],
        3: text[:30] + text[80:85],
        4: "",
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_text(documents, rows):
    assert collect_sorted(
        remove_duplicate_substrings(documents(rows))
    ) == brute_force_substring_dedup(rows, 50)
