"""Hierarchical forecast reconciliation across the product, category and total levels."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PRODUCT, SALES
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.operators.joins import lookup
from supplylake.operators.series import union_by_name
from supplylake.operators.trade import build_weekly_series
from supplylake.scratch import materialize
from supplylake.sources.lake import read_current_tables

MEDIAN_WEEKS = 13
FORECAST_COLUMNS = ["base_units", "error_variance"]

# Inverse-variance weighted mean of a node's base forecast and the sum of its children's, and the variance of that mean.
COMBINED_FORECAST = "(base_units * parts_variance + parts_units * error_variance) / (parts_variance + error_variance)"
COMBINED_VARIANCE = (
    "parts_variance * error_variance / (parts_variance + error_variance)"
)


def _add_base_forecast(nodes: DataFrame, num_weeks: int) -> DataFrame:
    """Add a trailing-median forecast for each ``series`` and its mean squared error, backtested over the year."""
    trailing_median = f"sort_array(slice(series, {{}} - {MEDIAN_WEEKS - 1}, {MEDIAN_WEEKS}))[{MEDIAN_WEEKS // 2}]".format
    squared_error = f"pow(series[week] - {trailing_median('week')}, 2)"
    sum_squared_errors = f"aggregate(sequence({MEDIAN_WEEKS}, {num_weeks - 1}), 0D, (total, week) -> total + {squared_error})"
    variance = f"greatest({sum_squared_errors} / {num_weeks - MEDIAN_WEEKS}, 1D)"
    return nodes.select(
        "*",
        *aliased_exprs(base_units=trailing_median(num_weeks), error_variance=variance),
    )


def reconcile_forecasts(
    sales: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Reconcile the forecast hierarchy using closed-form weighted least squares.

    The bottom-up pass combines each node's base forecast with the sum of its children's combined forecasts. The
    top-down pass allocates the difference between the node's reconciled forecast and that sum to its children, in
    proportion to their variances.
    """

    def aggregate_to_parents(
        children: DataFrame, group_cols: list[str], units_expr: str, variance_expr: str
    ) -> DataFrame:
        series_expr = (
            f"array({', '.join(f'sum(series[{week}])' for week in range(year.weeks))})"
        )
        agg_exprs = aliased_exprs(
            series=series_expr,
            parts_units=f"sum({units_expr})",
            parts_variance=f"sum({variance_expr})",
        )
        return materialize(
            _add_base_forecast(
                children.groupBy(*group_cols).agg(*agg_exprs), year.weeks
            ),
            "forecasts",
        )

    # Wrap the category in a struct to make the join key null-safe.
    product_nodes = build_weekly_series(sales, year).join(
        products, "product_id", "left"
    )
    product_nodes = product_nodes.selectExpr(
        "product_id", "struct(category) AS branch", "series"
    )
    product_nodes = materialize(
        _add_base_forecast(product_nodes, year.weeks), "forecasts"
    )
    categories = aggregate_to_parents(product_nodes, ["branch"], *FORECAST_COLUMNS)
    total = aggregate_to_parents(
        categories, [], COMBINED_FORECAST, COMBINED_VARIANCE
    ).filter("parts_units IS NOT NULL")

    total_adjustment = total.selectExpr(
        f"({COMBINED_FORECAST} - parts_units) / parts_variance"
    ).scalar()
    categories = categories.withColumn("pull", total_adjustment).selectExpr(
        "*", f"{COMBINED_FORECAST} + pull * {COMBINED_VARIANCE} AS plan"
    )
    category_adjustments = categories.selectExpr(
        "branch", "(plan - parts_units) / parts_variance AS pull"
    )
    product_nodes = lookup(
        product_nodes.drop("series"),
        category_adjustments,
        ["branch"],
        spread_by="product_id",
    )
    return union_by_name(
        product_nodes.selectExpr(
            "*", "'product' AS level", "base_units + pull * error_variance AS plan"
        ),
        categories.selectExpr("*", "'category' AS level"),
        total.selectExpr("*", "'total' AS level", f"{COMBINED_FORECAST} AS plan"),
    ).selectExpr(
        "level",
        "branch.category",
        "product_id",
        *FORECAST_COLUMNS,
        "plan AS reconciled_units",
    )


def forecast_reconciliation(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Return next week's forecasts, reconciled so that products sum to categories and categories to the total.

    One row per product with demand, per category and for the total. ``base_units`` is the node's base forecast, the
    median of its last 13 weeks, and ``error_variance`` is that forecast's historical mean squared error, floored at 1.
    ``reconciled_units`` are the coherent values closest to the base forecasts, so the least reliable forecasts are
    adjusted most. They can be negative.
    """
    return reconcile_forecasts(
        *read_current_tables(spark, data_dir, SALES, PRODUCT), year
    )
