"""Line-level corpus deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is the shortest run starting at a given line that is long enough to count as a duplicate. The line with the
minimum hash is its fingerprint. Identical windows select the same line, so every duplicate is guaranteed to share a
fingerprint with its first occurrence, and adjacent windows usually select the same line, so few fingerprints are
stored. Boilerplate such as footers, menus and licence lines is usually too short to fill a window, so any line with a
high document frequency is also treated as a window of its own.

Positions that share a fingerprint are extended in both directions to the surrounding runs. Runs are matched by
grouping on these extensions rather than pairwise, so a line in a third of all documents costs no more than any other.
Only built-in DataFrame operations are used, and the text is shuffled once.
"""

from pyspark.sql import DataFrame

from supplylake.functions.columns import aliased_exprs
from supplylake.llm.rows import pack_rows, unpack_rows
from supplylake.operators.joins import lookup
from supplylake.scratch import materialize

DOCUMENT_KEY_EXPR = "struct(doc_id, xxhash64(text) AS digest)"


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    min_bytes: int = 200,
    min_doc_freq: int = 10,
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_bytes`` bytes, keeping the first occurrence.

    A line that appears in at least ``min_doc_freq`` documents counts as a run on its own, regardless of length.

    Occurrences are ordered by ``doc_id`` (nulls first), then by position in the document. Duplicates are detected on
    the original input. Text is split on line feeds, and lines are compared by 64-bit hash after trimming spaces, tabs
    and carriage returns. Blank lines are ignored when matching and are removed only from inside a removed run.

    Null and empty texts are unchanged. Rows with the same id and text are treated as one document and get the same
    result; other rows that share an id are ordered by text hash.

    Returns:
        All input rows and columns, with the deduplicated ``text``, the original line count ``n_lines`` and the removed
        line count ``n_removed``. Existing columns with these names are overwritten.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    line_hashes = materialize(_hash_lines(documents), "line-hashes")
    positions = materialize(
        _select_fingerprints(line_hashes, min_lines, min_bytes), "line-fingerprints"
    )
    repeated = (
        positions.groupBy("fingerprint")
        .agg(*aliased_exprs(holders="count(*)"))
        .filter("holders > 1")
    )
    matched = lookup(
        positions, repeated, ["fingerprint"], spread_by="document, chosen"
    ).filter("holders IS NOT NULL")

    runs = materialize(
        _extend_fingerprints(matched, min_lines).unionByName(
            _find_common_lines(line_hashes, min_doc_freq)
        ),
        "line-runs",
    )
    first_occurrences = runs.groupBy("fingerprint", "extension").agg(
        *aliased_exprs(earliest="min(struct(document, first))")
    )
    lines_to_remove = (
        lookup(
            runs,
            first_occurrences,
            ["fingerprint", "extension"],
            spread_by="document, first",
        )
        .filter("struct(document, first) > earliest")
        .selectExpr("document", "explode(sequence(first, last)) AS number")
        .groupBy("document")
        .agg(*aliased_exprs(doomed="collect_set(number)"))
    )
    # The one-element array binds the split result to a lambda variable, so the text is not re-split per retained line.
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), doomed), number -> lines[number])"
    deduped_text = rf"transform(array(split(original.text, '\n')), lines -> array_join({retained_lines}, '\n'))[0]"
    return unpack_rows(
        pack_rows(documents, document=DOCUMENT_KEY_EXPR).join(
            lines_to_remove, "document", "left"
        ),
        text=f"if(doomed IS NULL, original.text, {deduped_text})",
        n_lines=r"bigint(coalesce(octet_length(original.text) - octet_length(replace(original.text, '\n')) + 1, 0))",
        n_removed="bigint(coalesce(array_size(doomed), 0))",
    )


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each ``document`` key with the ``hash``, ``number`` and ``bytes`` of its non-blank ``lines``."""
    trimmed_lines = (
        r"transform(split(string(text), '\n'), line -> btrim(line, ' \t\r'))"
    )
    hash_lambda = "(line, number) -> named_struct('hash', xxhash64(line), 'number', number, 'bytes', octet_length(line))"
    lines_expr = (
        f"filter(transform({trimmed_lines}, {hash_lambda}), line -> line.bytes > 0)"
    )
    return documents.select(
        *aliased_exprs(document=DOCUMENT_KEY_EXPR, lines=lines_expr)
    )


def _find_common_lines(line_hashes: DataFrame, min_doc_freq: int) -> DataFrame:
    """Return every occurrence of lines that appear in at least ``min_doc_freq`` documents.

    Each occurrence is a single-line run, in the output schema of ``_extend_fingerprints``.
    """
    occurrences = line_hashes.selectExpr("document", "inline(lines)").selectExpr(
        "document", "hash AS fingerprint", "number"
    )
    doc_freqs = occurrences.groupBy("fingerprint").agg(
        *aliased_exprs(holders="count(DISTINCT document)")
    )
    common_lines = materialize(
        doc_freqs.filter(f"holders >= {min_doc_freq}"), "common-lines"
    )
    return (
        lookup(occurrences, common_lines, ["fingerprint"], spread_by="document, number")
        .filter("holders IS NOT NULL")
        .selectExpr(
            "document",
            "fingerprint",
            "xxhash64(array(fingerprint)) AS extension",
            "number AS first",
            "number AS last",
        )
    )


def _select_fingerprints(
    line_hashes: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Return one row per line selected as a window's fingerprint.

    ``chosen`` is the line's index, and ``around`` holds the context lines that a window containing it can span.
    """
    window_bytes = "aggregate(slice(lines, index + 1, width), 0L, (total, member) -> total + member.bytes)"
    is_long_enough = f"index + width <= size(lines) AND (width = {min_lines} OR {window_bytes} >= {min_bytes})"
    window_width = f"int(array_position(transform(sequence(1, {min_lines}), width -> {is_long_enough}), true))"
    window_struct = f"named_struct('hash', line.hash, 'index', index, 'number', line.number, 'width', {window_width})"

    window_min = "array_min(slice(starts, start.index + 1, start.width))"
    min_indices = f"array_distinct(transform(filter(starts, start -> start.width > 0), start -> {window_min}.index))"
    lookback = f"least(index, {min_lines - 1})"
    context_lines = f"slice(starts, index - {lookback} + 1, {lookback} + {min_lines})"
    position_struct = f"named_struct('fingerprint', starts[index].hash, 'chosen', index, 'around', {context_lines})"
    return line_hashes.select(
        "document",
        *aliased_exprs(starts=f"transform(lines, (line, index) -> {window_struct})"),
    ).selectExpr(
        "document", f"inline(transform({min_indices}, index -> {position_struct}))"
    )


def _extend_fingerprints(positions: DataFrame, min_lines: int) -> DataFrame:
    """Extend each fingerprint to the candidate runs around it.

    A run starts at any window that selected the fingerprint, and has any length from that window's width up to
    ``min_lines`` lines. Longer matches are unions of these runs. Returns one row per run, with the hash of its lines
    and its ``first`` and ``last`` line numbers.
    """
    is_window_min = "array_min(slice(around, offset + 1, start.width)).index = chosen"
    return (
        positions.selectExpr("*", "posexplode(around) AS (offset, start)")
        .filter(f"offset + start.width <= size(around) AND {is_window_min}")
        .selectExpr(
            "*",
            f"explode(sequence(start.width, least({min_lines}, size(around) - offset))) AS width",
        )
        .selectExpr(
            "document",
            "fingerprint",
            "xxhash64(slice(around.hash, offset + 1, width)) AS extension",
            "start.number AS first",
            "around[offset + width - 1].number AS last",
        )
    )
