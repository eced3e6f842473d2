"""Read CSV files of any size and number using the parsing rules in ``functions/csv_text.py``.

Files are read as text lines, so they can be split at any offset. A first pass detects each file's header and whether
any quoted cell contains a line feed. Only those files are shuffled, by input split, to reassemble multiline records.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.files import escape_glob_paths
from supplylake.functions import csv_text
from supplylake.functions.columns import aliased_exprs, quoted
from supplylake.scratch import materialize


@dataclass(frozen=True)
class CsvLayout:
    """A file's raw header, its column names, and flags for repeated headers and multiline records.

    ``header`` is None for an empty file. A header that lacks the key column may be reported as an empty string.
    """

    header: str | None = None
    names: tuple[str, ...] = ()
    repeats_header: bool = False
    spans_lines: bool = False


def read_layouts(
    spark: SparkSession, paths: Sequence[str], key_column: str
) -> dict[str, CsvLayout]:
    """Return the layout of each file. ``key_column`` is a column name that every valid header contains."""

    def read_lines(file_paths: Sequence[str]) -> DataFrame:
        return _add_line_positions(
            spark.read.text(
                escape_glob_paths(file_paths), lineSep="\n", recursiveFileLookup=True
            )
        )

    layouts = _detect_layouts(read_lines(paths), paths, key_column)
    # In these files the header may itself span lines, or an apparent repeated header may be part of a quoted cell.
    ambiguous_paths = [
        path
        for path, layout in layouts.items()
        if layout.spans_lines and (layout.repeats_header or not layout.header)
    ]
    if ambiguous_paths:
        resolved_layouts = _detect_layouts(
            _merge_multiline_records(read_lines(ambiguous_paths)),
            ambiguous_paths,
            key_column,
        )
        layouts |= {
            path: replace(layout, spans_lines=True)
            for path, layout in resolved_layouts.items()
        }
    return layouts


def read_cells(
    lines_df: DataFrame, layout: CsvLayout, columns: Sequence[str]
) -> DataFrame:
    """Parse the data records of files that share a layout into string ``columns``, passing other columns through.

    ``lines_df`` must be a text scan that splits on line feeds only. Short records are padded with nulls. A record with
    too many cells or an unclosed quote fails the read.
    """
    passthrough_cols = [column for column in lines_df.columns if column != "value"]
    complete_lines_df = (
        _merge_multiline_records(_add_line_positions(lines_df))
        if layout.spans_lines
        else lines_df.select("*", "_metadata.file_path")
    )
    records_df = complete_lines_df.selectExpr(
        "file_path",
        *passthrough_cols,
        f"explode({csv_text.split_line_into_records('value')}) AS record",
    )
    is_header = F.col("record") == F.lit(layout.header)
    data_df = records_df.filter(~is_header)
    if layout.repeats_header:
        header_counts_df = (
            records_df.filter(is_header)
            .groupBy(*records_df.columns)
            .agg(*aliased_exprs(copies="int(count(*))"))
        )
        data_df = data_df.union(
            header_counts_df.selectExpr(
                "file_path",
                *passthrough_cols,
                "explode(array_repeat(record, copies - 1))",
            )
        )
    too_many_cells_error = "raise_error('MALFORMED record in ' || file_path || ', with too many cells: ' || left(record, 200))"
    return (
        data_df.selectExpr("*", f"{csv_text.split_cells('record')} AS cells")
        .selectExpr(
            *passthrough_cols,
            f"if(size(cells) > {len(columns)}, {too_many_cells_error}, cells) AS cells",
        )
        .selectExpr(
            *(
                f"get(cells, {index}) AS {quoted(name)}"
                for index, name in enumerate(columns)
            ),
            *passthrough_cols,
        )
    )


def _add_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add each line's file path, split offset and ID.

    A split is read sequentially, so ``line`` increases within it on every task attempt.
    """
    position_exprs = (
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
    )
    return lines_df.selectExpr("*", "_metadata.file_path", *position_exprs)


def _detect_layouts(
    lines_df: DataFrame, paths: Sequence[str], key_column: str
) -> dict[str, CsvLayout]:
    """Detect each file's layout from its lines.

    Only header candidates keep their text, so all other records aggregate into one group before the shuffle.
    """
    is_header_candidate = f"contains(lower({{}}), '{key_column}')".format
    candidates_expr = f"if(closed AND {is_header_candidate('value')}, {csv_text.records('value')}, array(''))"
    layouts_df = (
        lines_df.filter(r"value RLIKE r'[^ \t\r]'")
        .selectExpr("*", f"{csv_text.ends_outside_quotes('value')} AS closed")
        .selectExpr(
            "file_path",
            "split",
            "line",
            "closed",
            f"posexplode({candidates_expr}) AS (place, record)",
        )
        .groupBy(
            "file_path",
            "place",
            *aliased_exprs(text=f"if({is_header_candidate('record')}, record, '')"),
        )
        .agg(
            *aliased_exprs(
                line="min(line) FILTER (WHERE split = 0)",
                copies="count(*)",
                closed="every(closed)",
            )
        )
        .groupBy("file_path", "text")
        .agg(
            *aliased_exprs(
                first="min(struct(line IS NULL, line, place))",
                copies="sum(copies)",
                closed="every(closed)",
            )
        )
        .groupBy("file_path")
        .agg(
            *aliased_exprs(
                top="min_by(struct(text, copies), first)", closed="every(closed)"
            )
        )
        .selectExpr(
            "file_path",
            "top.text",
            csv_text.split_cells("top.text"),
            "top.copies > 1",
            "NOT closed",
        )
    )
    layouts = {
        _normalize_path(unquote(path)): CsvLayout(header, tuple(names), *flags)
        for path, header, names, *flags in layouts_df.collect()
    }
    return {path: layouts.get(_normalize_path(path), CsvLayout()) for path in paths}


def _accumulate_quote_state(
    transitions_df: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Compose per-row quote state transitions into cumulative ones.

    On input, ``if_closed`` and ``if_open`` indicate whether a quote is open after the row, given that it was closed or
    open before it. On output, they cover all rows up to and including the current one. Each transition preserves the
    state, toggles it, or sets it to a constant.
    """
    running_window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return (
        transitions_df.withColumn(
            "flipped",
            F.expr(f"count_if(if_closed AND NOT if_open) {running_window} % 2 = 1"),
        )
        .withColumn(
            "base",
            F.expr(
                f"last(if(if_closed = if_open, if_closed != flipped, NULL), true) {running_window}"
            ),
        )
        .withColumn("if_closed", F.expr("coalesce(base, false) != flipped"))
        .withColumn("if_open", F.expr("coalesce(base, true) != flipped"))
        .drop("flipped", "base")
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted cell into a single row.

    Each split is evaluated for both possible initial quote states. One summary row per split then resolves the actual
    state, and only lines that start or end inside a quoted cell are shuffled again.
    """
    passthrough_cols = [
        column
        for column in lines_df.columns
        if column not in ("value", "split", "line")
    ]
    transition_cols = aliased_exprs(
        if_closed=f"NOT {csv_text.ends_outside_quotes('value')}",
        if_open=f"NOT {csv_text.ends_outside_quotes('value', starts_quoted=True)}",
    )
    split_window = "PARTITION BY file_path, split ORDER BY line"
    states_df = _accumulate_quote_state(
        lines_df.select("*", *transition_cols), "file_path, split", "line"
    )
    previous_state_cols = aliased_exprs(
        was_if_closed=f"lag(if_closed, 1, false) OVER ({split_window})",
        was_if_open=f"lag(if_open, 1, true) OVER ({split_window})",
    )
    numbered_df = states_df.select("*", *previous_state_cols).withColumn(
        "line", F.expr(f"row_number() OVER ({split_window})")
    )
    states_df = materialize(numbered_df, "csv-lines")

    final_state_aggs = aliased_exprs(
        if_closed="max_by(if_closed, line)", if_open="max_by(if_open, line)"
    )
    first_end_aggs = aliased_exprs(
        closed_end="min(if(if_closed, NULL, line))",
        open_end="min(if(if_open, NULL, line))",
    )
    file_window = "OVER (PARTITION BY file_path ORDER BY split {})".format
    splits_df = (
        _accumulate_quote_state(
            states_df.groupBy("file_path", "split").agg(
                *final_state_aggs, *first_end_aggs
            ),
            "file_path",
            "split",
        )
        .selectExpr("*", f"lag(if_closed, 1, false) {file_window('')} AS starts_open")
        .selectExpr(
            "file_path",
            "split",
            "starts_open",
            "if(starts_open, open_end, closed_end) AS line",
        )
        .selectExpr("*", "if(line IS NULL, NULL, struct(split, line)) AS first_end")
        .selectExpr(
            "file_path",
            "split",
            "starts_open",
            f"min(first_end) {file_window('DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')} AS later_end",
        )
    )
    end_position_expr = (
        "if(if(starts_open, if_open, if_closed), NULL, struct(split, line))"
    )
    unclosed_quote_error = "raise_error('MALFORMED record in ' || file_path || ': a quote is never closed')"
    record_end_expr = f"coalesce(min({end_position_expr}) OVER ({split_window} DESC ROWS UNBOUNDED PRECEDING), later_end, {unclosed_quote_error})"
    resolved_df = states_df.join(F.broadcast(splits_df), ["file_path", "split"])
    is_fragment = F.expr(
        "if(starts_open, was_if_open OR if_open, was_if_closed OR if_closed)"
    )
    merged_df = (
        resolved_df.filter(is_fragment)
        .selectExpr("*", f"{record_end_expr} AS record_end")
        .groupBy(*passthrough_cols, "record_end")
        .agg(
            *aliased_exprs(
                value=r"array_join(sort_array(collect_list(struct(split, line, value))).value, '\n')"
            )
        )
        .select(*passthrough_cols, "value", "record_end.*")
    )
    return resolved_df.filter(~is_fragment).select(*merged_df.columns).union(merged_df)


def _normalize_path(path: str) -> str:
    """Normalize a URI without a host, which Spark reports as either ``file:/name`` or ``file:///name``."""
    return path.replace(":///", ":/", 1)
