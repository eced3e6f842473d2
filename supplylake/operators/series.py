"""Gap filling for time series. Inputs have one row per key and period, so group size is bounded by the calendar."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from supplylake.functions.columns import aliased_exprs


def build_dense_series(
    df: DataFrame,
    key: Sequence[str],
    index_col: str,
    value_col: str,
    length: int,
    **extra_aggs: str,
) -> DataFrame:
    """Build a zero-filled ``series`` array per key from the integer ``value_col`` at indices 0 to ``length - 1``.

    A key whose rows are all out of range gets an array of zeros. ``extra_aggs`` are additional aggregate expressions.
    """
    in_range = f"{index_col} >= 0 AND {index_col} < {length}"
    map_expr = f"map_from_entries(collect_list(if({in_range}, struct({index_col}, {value_col}), NULL)))"
    series_expr = f"transform(sequence(0, {length - 1}), position -> coalesce(filled[position], 0L))"
    return (
        df.groupBy(*key)
        .agg(*aliased_exprs(filled=map_expr, **extra_aggs))
        .selectExpr(*key, f"{series_expr} AS series", *extra_aggs)
    )


def series_mean_expr(index_col: str, offset: int, length: int) -> str:
    """Return SQL for the mean of ``length`` values of a ``build_dense_series`` array, from ``index_col + offset``."""
    terms = (f"series[{index_col} + {i}]" for i in range(offset, offset + length))
    return f"(({' + '.join(terms)}) / {length})"


def forward_fill(
    df: DataFrame,
    key: Sequence[str],
    date_col: str,
    through: date,
    since: date | None = None,
) -> DataFrame:
    """Forward-fill each row daily until its key's next row or ``through``, adding ``age``, the days since that row.

    If ``since`` is given, each key's first row is also backfilled to that date, with a negative age.
    """
    window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY {date_col})"
    first_age = (
        f"if(lag({date_col}) {window} IS NULL, datediff(DATE'{since}', {date_col}), 0)"
        if since
        else "0"
    )
    last_age = f"datediff(coalesce(lead({date_col}) {window} - 1, DATE'{through}'), {date_col})"
    intervals = df.selectExpr(
        "*", f"{first_age} AS _first_age", f"{last_age} AS _last_age"
    )
    exploded_df = intervals.selectExpr(
        *df.columns, "explode(sequence(_first_age, _last_age)) AS age"
    )
    return exploded_df.selectExpr(
        *(
            f"date_add({date_col}, age) AS {date_col}" if column == date_col else column
            for column in exploded_df.columns
        )
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unioning several fact tables and aggregating once replaces a chain of outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
