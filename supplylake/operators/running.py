"""Running totals and exact quantiles within groups of any size.

A window function processes each window partition in a single task. To avoid that bottleneck, rows are first
range-partitioned into ordered slices of roughly equal size, so a large group spans many. Each slice gets an offset
row holding the aggregates of the preceding slices, and the window runs within the slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from supplylake.functions.columns import aliased_exprs
from supplylake.operators.series import union_by_name
from supplylake.scratch import materialize


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates in ascending order of the ``order_by`` expressions, which must be unique within a group.

    Each column ``c`` in ``sums`` must be non-null and adds ``running_c``, the cumulative sum including the current row,
    and ``total_c``, the group total. Each column ``c`` in ``maxima`` adds ``running_c``, the cumulative maximum.
    """
    sort_keys = {f"_order_{i}": expr for i, expr in enumerate(order_by)}
    # Range boundaries come from a random sample. Materialise so that both consumers and any retry see the same slices.
    sliced_df = materialize(
        df.select("*", *aliased_exprs(**sort_keys))
        .repartitionByRange(*group_cols, *sort_keys)
        .selectExpr("*", "spark_partition_id() AS _slice"),
        "slices",
    )
    agg_funcs = dict.fromkeys(sums, "sum") | dict.fromkeys(maxima, "max")
    offsets = _compute_slice_offsets(sliced_df, group_cols, agg_funcs, totals=sums)

    window_order = ", ".join(["_is_opening NULLS LAST", *sort_keys])
    window = f"OVER (PARTITION BY {', '.join(group_cols)}, _slice ORDER BY {window_order} ROWS UNBOUNDED PRECEDING)"
    window_exprs = {
        **{
            f"running_{name}": f"{func}(coalesce(_before_{name}, {name})) {window}"
            for name, func in agg_funcs.items()
        },
        **{f"total_{name}": f"first(_total_{name}) {window}" for name in sums},
    }
    return (
        union_by_name(sliced_df, offsets)
        # Partition by slice ID for an even spread; hashing would give some tasks several slices and others none.
        .repartitionById(len(sliced_df.inputFiles()), "_slice")
        .select(*df.columns, "_is_opening", *aliased_exprs(**window_exprs))
        .filter("_is_opening IS NULL")
        .drop("_is_opening")
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    agg_funcs: Mapping[str, str],
    totals: Sequence[str],
) -> DataFrame:
    """Return one offset row per group and slice, with the aggregates of the preceding slices and the group totals."""
    agg_exprs = {column: f"{func}({column})" for column, func in agg_funcs.items()}
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(*aliased_exprs(**agg_exprs))
        .selectExpr(
            *group_cols,
            "_slice",
            "true AS _is_opening",
            *(
                f"{expr} OVER ({preceding_window}) AS _before_{column}"
                for column, expr in agg_exprs.items()
            ),
            *(
                f"sum({column}) OVER ({group_window}) AS _total_{column}"
                for column in totals
            ),
        )
    )


def compute_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **totals: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its ``frequency`` and the running and total frequency.

    Aggregate the result with ``quantile_expr`` or ``median_expr`` to get exact order statistics.
    """
    histogram = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(*aliased_exprs(frequency="count(*)", **totals))
    )
    return add_running_aggregates(
        histogram, group_cols, [value_col], sums=["frequency"]
    )


def quantile_expr(value_col: str, numerator: int, denominator: int) -> str:
    """Return a SQL aggregate for the ``numerator / denominator`` quantile over ``compute_distribution`` output.

    Uses the nearest-rank method: the smallest value whose cumulative share of rows reaches that fraction.
    """
    return f"min(if(running_frequency * {denominator} >= total_frequency * {numerator}, {value_col}, NULL))"


def median_expr(value_col: str) -> str:
    """Return a SQL aggregate for the median over ``compute_distribution`` output.

    For an even row count, this is the mean of the two middle values.
    """
    upper_median = (
        f"min(if(running_frequency * 2 > total_frequency, {value_col}, NULL))"
    )
    return f"(({quantile_expr(value_col, 1, 2)} + {upper_median}) / 2)"
