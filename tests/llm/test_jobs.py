"""End-to-end tests for the production jobs on the generated corpus."""

import hashlib

import pytest

from supplylake.crosscheck import build_crosscheck_sql
from supplylake.llm import jobs
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import test_jaccard_join, test_line_dedup, test_substring_dedup


@pytest.fixture(scope="module")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, corpus_dir) -> list[tuple]:
    return list(
        map(
            tuple,
            jobs.read_table(spark, corpus_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )


@pytest.mark.parametrize("job", [jobs.url_verdicts, jobs.near_duplicate_embeddings])
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_matches_sql(job(spark, corpus_dir), build_crosscheck_sql(job), corpus_dir)


def test_substring_dedup_matches_brute_force(spark, corpus_dir, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in test_substring_dedup.brute_force_substring_dedup(
            rows, 50
        )
    ]
    assert_rows_equal(jobs.run_substring_dedup(spark, corpus_dir), expected)


def test_line_dedup_matches_brute_force(spark, corpus_dir, rows):
    result_df = jobs.run_line_dedup(spark, corpus_dir).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    assert_rows_equal(result_df, test_line_dedup.brute_force_line_dedup(rows, 3, 200))


def test_near_duplicate_detection_matches_brute_force(spark, corpus_dir, rows):
    assert_rows_equal(
        jobs.run_near_duplicate_detection(spark, corpus_dir),
        test_jaccard_join.brute_force_jaccard_join(rows),
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels_df = jobs.read_table(spark, corpus_dir, "labels")
    held_out_df = (
        jobs.run_toxicity_scoring(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rate_exprs = (f"avg(predicted) FILTER (WHERE toxic = {label})" for label in (1, 0))
    recall, false_positive_rate = held_out_df.selectExpr(*rate_exprs).first()
    assert recall >= 0.9 and false_positive_rate <= 0.02
