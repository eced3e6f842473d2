"""Tests for removing repeated runs of lines, against a brute-force reference that enumerates every run."""

import random
from collections import Counter

import pytest

from supplylake.llm.line_dedup import remove_repeated_lines
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm import prose


def brute_force_line_dedup(
    rows, min_run_lines: int, min_run_bytes: int, min_doc_frequency: int = 10
):
    line_sets = (
        {line.strip(" \t\r") for line in (text or "").split("\n")}
        for _, text in set(rows)
    )
    doc_frequency = Counter(line for lines in line_sets for line in lines)
    seen_runs = set()
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        non_blank_lines = [
            (line_number, line.strip(" \t\r"))
            for line_number, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        lines_to_remove = set()
        for start in range(len(non_blank_lines)):
            for stop in range(
                start + 1, min(start + min_run_lines, len(non_blank_lines)) + 1
            ):
                run = tuple(line for _, line in non_blank_lines[start:stop])
                is_boilerplate = (
                    len(run) == 1 and doc_frequency[run[0]] >= min_doc_frequency
                )
                if (
                    is_boilerplate
                    or len(run) >= min_run_lines
                    or len("".join(run).encode()) >= min_run_bytes
                ):
                    lines_to_remove.update(
                        range(
                            non_blank_lines[start][0], non_blank_lines[stop - 1][0] + 1
                        )
                        if run in seen_runs
                        else ()
                    )
                    seen_runs.add(run)
        cleaned_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in lines_to_remove
        )
        yield doc_id, None if text is None else cleaned_text, len(lines), len(
            lines_to_remove
        )


@pytest.mark.parametrize("common_documents", [10, 10**9])
@pytest.mark.parametrize(("run_lines", "run_bytes"), [(3, 200), (5, 10**9), (1, 1)])
def test_winnowing_finds_all_repeated_runs(
    documents, run_lines, run_bytes, common_documents
):
    rng = random.Random(5)
    lines = [prose.text(rng, count) for count in (1, 2, 3, 18, 18, 50)]
    lines += ["", " \t", f" {lines[0]}\r"]
    texts = [
        "\n".join(rng.choices(lines + prose.words(rng, 1), k=rng.randint(1, 14)))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "\n\n\n\n",
        "same\n" * 3000,
        "\n".join(prose.words(rng, 20_000)),
    ]
    rows = list(enumerate(texts))
    thresholds = run_lines, run_bytes, common_documents
    assert_rows_equal(
        remove_repeated_lines(documents(rows), *thresholds),
        brute_force_line_dedup(rows, *thresholds),
    )


# The footers are synthetic.
@pytest.mark.parametrize(
    "footer",
    ["Printed by Kalomi and Sons, who retain all rights.", "Top", "Kalomi\nAbout us"],
)
def test_keeps_short_boilerplate_footer_only_in_first_document(documents, footer):
    rng = random.Random(6)
    bodies = [prose.text(rng, 30) for _ in range(40)]
    rows = [(doc_id, f"{body}\n{footer}") for doc_id, body in enumerate(bodies)]
    cleaned_df = remove_repeated_lines(documents(rows))
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [rows[0], *enumerate(bodies[1:], 1)]
    )


def test_boilerplate_threshold_counts_documents_not_occurrences(documents):
    below_threshold_rows = [
        (doc_id, f"rare\nbody {doc_id}\nrare") for doc_id in range(9)
    ]
    at_threshold_rows = [
        (None, "menu\nfirst\nmenu"),
        *((20, f"page {page}\n menu\r") for page in range(9)),
    ]
    cleaned_df = remove_repeated_lines(
        documents(below_threshold_rows * 2 + at_threshold_rows)
    )
    expected = [
        *below_threshold_rows * 2,
        (None, "menu\nfirst"),
        *((20, f"page {page}") for page in range(9)),
    ]
    assert_rows_equal(cleaned_df.select("doc_id", "text"), expected)


def test_removes_repeated_run_absent_from_first_document_containing_its_lines(
    documents,
):
    rows = [
        (None, "c\nx\nb\ny\na"),
        (2, "a\nb\nc"),
        (2, "a\nb\nc"),
        (3, "top\na\n\nb\nc\nend"),
    ]
    cleaned_df = remove_repeated_lines(
        documents(rows, "document", "doomed", "N_Removed")
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "document",
        "doomed",
        "n_removed",
        "n_lines",
    ]
    assert_rows_equal(cleaned_df.select("doc_id", "text"), [*rows[:3], (3, "top\nend")])
    assert "Python" not in get_physical_plan(cleaned_df)


def test_empty_input_returns_no_documents(documents):
    assert remove_repeated_lines(documents([])).collect() == []
