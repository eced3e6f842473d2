"""Tests for source mixing: hand-computed targets and schedule invariants."""

import random
from collections import Counter, defaultdict

from supplylake.frames import create_local_dataframe
from supplylake.llm.jobs import mix_documents
from supplylake.llm.mixing import mix_sources, compute_source_targets
from tests.compare import assert_rows_equal, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 100, 2.0),
        (None, 1000, 1.0),
        ("c", 500, 1.0),
        ("d", 0, 5.0),
        ("e", 390, None),
    ]
    targets_df = compute_source_targets(
        create_local_dataframe(
            spark, rows, "source STRING, source_size BIGINT, weight DOUBLE"
        ),
        0.5,
        2,
    )
    expected = [
        ("a", 20.0),
        ("b", 200.0),
        (None, 390.0),
        ("c", 390.0),
        ("d", 0.0),
        ("e", 0.0),
    ]
    assert_rows_equal(targets_df.select("source", "target"), expected)


def test_schedule_is_exact_evenly_interleaved_and_deterministic(spark, uncoalesced):
    rng = random.Random(4)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "hot", "b", None]), rng.randint(0, 60))
        for doc_id in range(600)
    ]
    rows += [(600, "b", 3000), (601, "b", None), (None, "b", 7)]
    source_sizes = Counter()
    for _, source, size in rows:
        source_sizes[source] += size or 0
    target_sizes = {
        "hot": source_sizes["hot"] // 2,
        "b": source_sizes["b"] * 3 // 2,
        None: source_sizes[None] * 2,
    }
    documents_df = create_local_dataframe(
        spark, rows, "doc_id BIGINT, source STRING, size BIGINT"
    ).selectExpr("*", "0 AS slot")
    targets = [
        (source, source_sizes[source], float(target))
        for source, target in target_sizes.items()
    ]
    targets = create_local_dataframe(
        spark, targets, "source STRING, source_size BIGINT, target DOUBLE"
    )
    schedule, repartitioned_schedule = (
        sorted(
            mix_sources(df, targets, block_size=32).collect(),
            key=lambda chunk: chunk[:2],
        )
        for df in (documents_df, documents_df.repartition(5))
    )
    assert schedule == repartitioned_schedule

    sampled_sizes = Counter()
    slot_sizes = Counter()
    epochs = defaultdict(Counter)
    for chunk in schedule:
        assert (
            chunk.slot_offset == slot_sizes[chunk.slot]
            and chunk.first + chunk.taken <= chunk.size
        )
        slot_sizes[chunk.slot] += chunk.taken
        sampled_sizes[chunk.source] += chunk.taken
        epochs[chunk.source][chunk.doc_id] += chunk.taken / chunk.size
        assert all(
            abs(
                sampled_sizes[source]
                - sampled_sizes.total()
                * target_sizes[source]
                / sum(target_sizes.values())
            )
            < 5 * 32
            for source in target_sizes
        )
    assert sampled_sizes == target_sizes
    assert sum(size != 32 for size in slot_sizes.values()) <= len(target_sizes)
    assert max(epochs["hot"].values()) < 1.001 and min(epochs["b"].values()) > 0.999


def test_production_mix_handles_edge_case_documents(spark):
    rows = [
        (1, "b", "w " * 100),
        (2, "a", "x\ty\x0bz\u00a0z\n"),
        (2, "a", "x\ty\x0bz\u00a0z\n"),
        (3, None, "w " * 197),
    ]
    rows += [(4, "a", None), (5, "B", "")]
    mixed_df = mix_documents(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
            "*", "0 AS size", "0 AS taken"
        )
    )
    # Sources B, a, b and null have weights 5, 2, 1 and 5. Of the 450-word budget, B is capped at 0 and a at 6;
    # the other two split the remainder by weight.
    expected = [(1, 100, 100, 74.0, 74), (2, 3, 3, 6.0, 6), (3, 197, 197, 370.0, 370)]
    expected += [(4, 0, 3, 6.0, 0), (5, 0, 0, 0.0, 0)]
    assert_rows_equal(mixed_df.drop("source"), expected)
    assert "Python" not in get_physical_plan(mixed_df)


def test_counts_distinct_same_size_texts_with_null_or_duplicate_ids(spark):
    rows = [
        (doc_id, "a", text)
        for doc_id in (None, 7)
        for text in ("ka lo", "mi ren", "su vo")
    ]
    mixed_rows = mix_documents(
        create_local_dataframe(spark, rows + rows[2:4], DOCUMENTS_SCHEMA)
    ).collect()
    assert Counter(row[:4] for row in mixed_rows) == {
        (None, 2, 12, 18.0): 3,
        (7, 2, 12, 18.0): 3,
    }
    assert sorted(row.taken for row in mixed_rows) == [2, 2, 2, 4, 4, 4]


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_documents(create_local_dataframe(spark, [], DOCUMENTS_SCHEMA)).collect()
        == []
    )
