"""Tests for suffix array construction and the spilling priority queue against naive sorting."""

import heapq
import os
import random
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from supplylake.llm.induced_sort import build_suffix_array
from supplylake.llm.spill import SpillingQueue, SpillableArray
from tests.llm import prose

TEXT_STRATEGY = st.binary(max_size=80) | st.lists(
    st.sampled_from(b"\x00ab\xff"), max_size=80
).map(bytes)


def run_suffix_sort(text: bytes, max_lcp: int, memory: int):
    return build_suffix_array(
        SpillableArray(np.uint8, memory, [np.frombuffer(text, np.uint8)]),
        max_lcp,
        memory,
    )


@settings(max_examples=80, deadline=None, database=None)
@given(
    TEXT_STRATEGY,
    st.integers(1, 4),
    st.sampled_from([1, 7, 300]),
    st.sampled_from([256, 1 << 20]),
)
def test_suffix_order_and_lcp_match_naive_sort(pattern, repeats, max_lcp, memory):
    text = pattern * repeats
    suffix_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_lengths = [
        len(os.path.commonprefix([text[a:][:max_lcp], text[b:]]))
        for a, b in zip([len(text), *suffix_order], suffix_order)
    ]
    actual = [
        pair for block in run_suffix_sort(text, max_lcp, memory) for pair in zip(*block)
    ]
    assert actual == list(zip(suffix_order, lcp_lengths))


def test_peak_memory_stays_below_suffix_array_size():
    text = prose.text(random.Random(1), 25_000).encode() * 2
    suffix_count, previous_prefix = 0, b"\xff"
    tracemalloc.start()
    for positions, _ in run_suffix_sort(text, 50, memory=128 << 10):
        assert text[positions[0] : positions[0] + 99] <= previous_prefix
        suffix_count = suffix_count + len(positions)
        previous_prefix = text[positions[-1] : positions[-1] + 99]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert suffix_count == len(text)
    assert peak_bytes < 8 * len(text) * 0.75


def test_queue_order_is_stable_when_spilling():
    rng = np.random.default_rng(1)
    reference_heap = []
    pushed_count = 0
    min_key = 0
    with SpillingQueue(
        np.array([0, 10, 11, 40, 41, 42, 100]), shift=20, memory=512
    ) as queue:
        for _ in range(300):
            packed_items = rng.integers(min_key, 100, 30) << 20 | np.arange(
                pushed_count, pushed_count + 30
            )
            pushed_count += 30
            queue.push(packed_items)
            for item in packed_items.tolist():
                heapq.heappush(reference_heap, item)
            popped = queue.peek(10).tolist()
            queue.drop(len(popped))
            assert popped == [heapq.heappop(reference_heap) for _ in popped]
            min_key = popped[-1] >> 20


def test_substring_naming_skips_queue_when_data_fits_in_memory(monkeypatch):
    text = prose.text(random.Random(1), 3000).encode() * 2
    drop_counts = []
    original_drop = SpillingQueue.drop

    def spy_drop(queue, count):
        drop_counts.append(count)
        original_drop(queue, count)

    monkeypatch.setattr(SpillingQueue, "drop", spy_drop)
    in_memory_result = np.hstack(
        [np.stack(block) for block in run_suffix_sort(text, 50, memory=1 << 20)]
    )
    assert sum(drop_counts) < 3.5 * len(text)
    assert np.array_equal(
        in_memory_result,
        np.hstack(
            [np.stack(block) for block in run_suffix_sort(text, 50, memory=16 << 10)]
        ),
    )


def test_periodic_text_needs_far_fewer_queue_steps_than_repetitions(monkeypatch):
    text = b"ab" * 900 + b"c" + b"ab" * 500 + b"aa" + b"ab" * 700
    drop_counts = []
    original_drop = SpillingQueue.drop

    def spy_drop(queue, count):
        drop_counts.append(count)
        original_drop(queue, count)

    monkeypatch.setattr(SpillingQueue, "drop", spy_drop)
    actual = np.concatenate(
        [positions for positions, _ in run_suffix_sort(text, 50, memory=1 << 20)]
    )
    assert actual.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    assert len(drop_counts) < 200
