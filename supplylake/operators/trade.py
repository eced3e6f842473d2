"""Business definitions shared by reports and models: demand lines, receipts and stock counts."""

from pyspark.sql import DataFrame

from supplylake.catalog import STOCK
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BusinessYear
from supplylake.functions.money import NET_REVENUE
from supplylake.operators.series import build_dense_series
from supplylake.operators.versions import get_max_row_per_key

# Lead time of a purchase order line. Null if the line is still open or its receipt date precedes its order date.
LEAD_DAYS_EXPR = (
    "if(receipt_date >= order_date, datediff(receipt_date, order_date), NULL)"
)

# Available quantity of a stock row: on hand minus reserved.
AVAILABLE_QTY_EXPR = "(bigint(on_hand_qty) - coalesce(reserved_qty, 0))"


def with_net_revenue(sales_df: DataFrame) -> DataFrame:
    """Add the exact ``net_revenue`` to each sales line."""
    return sales_df.selectExpr("*", f"{NET_REVENUE} AS net_revenue")


def get_demand_lines(sales_df: DataFrame, year: BusinessYear) -> DataFrame:
    """Return the business year's positive-quantity sales lines with net revenue. Returns do not count as demand."""
    return with_net_revenue(sales_df.filter(f"qty > 0 AND {year.holds('order_date')}"))


def aggregate_daily_units(sales_df: DataFrame, year: BusinessYear) -> DataFrame:
    """Sum demand units per product and ``date_day``, omitting days without demand."""
    demand_df = get_demand_lines(sales_df, year)
    return demand_df.groupBy("product_id", *aliased_exprs(date_day="order_date")).agg(
        *aliased_exprs(units="sum(qty)")
    )


def aggregate_weekly_units(sales_df: DataFrame, year: BusinessYear) -> DataFrame:
    """Sum demand units per product and ``week`` index, including both partial weeks but not weeks without demand."""
    demand_df = get_demand_lines(sales_df, year)
    return demand_df.groupBy(
        "product_id", *aliased_exprs(week=year.week_index("order_date"))
    ).agg(*aliased_exprs(units="sum(qty)"))


def build_weekly_series(sales_df: DataFrame, year: BusinessYear) -> DataFrame:
    """Build ``series``, a zero-filled array of units per full week of the year, for each product with demand."""
    return build_dense_series(
        aggregate_weekly_units(sales_df, year),
        ["product_id"],
        "week",
        "units",
        year.weeks,
    )


def get_receipts(purchases_df: DataFrame) -> DataFrame:
    """Return purchases received on or after their order date, with their lead time as ``lead_days``."""
    return purchases_df.filter("receipt_date >= order_date").selectExpr(
        "*", f"{LEAD_DAYS_EXPR} AS lead_days"
    )


def compute_mean_lead_times(purchases_df: DataFrame) -> DataFrame:
    """Compute ``mean_lead_days`` for each product with a receipt. The mean is not weighted by quantity."""
    return (
        get_receipts(purchases_df)
        .groupBy("product_id")
        .agg(*aliased_exprs(mean_lead_days="avg(lead_days)"))
    )


def get_stock_counts(stock_df: DataFrame, year: BusinessYear) -> DataFrame:
    """Return the business year's stock rows with a non-null ``on_hand_qty``, renaming the date to ``date_day``."""
    counts_df = stock_df.filter(
        f"on_hand_qty IS NOT NULL AND {year.holds('stock_date')}"
    )
    return counts_df.withColumnRenamed("stock_date", "date_day")


def get_latest_stock_counts(stock_df: DataFrame, year: BusinessYear) -> DataFrame:
    """Return the latest stock count for each product, with its date as ``count_date``."""
    latest_df = get_max_row_per_key(
        get_stock_counts(stock_df, year),
        ["product_id"],
        ["date_day", *STOCK.attributes],
    )
    return latest_df.withColumnRenamed("date_day", "count_date")


def get_stock_with_recent_demand(
    stock_df: DataFrame, sales_df: DataFrame, year: BusinessYear, days: int
) -> DataFrame:
    """Return each product's ``available`` stock and trailing ``days``-day ``recent_units`` at its latest ``count_date``."""
    return (
        get_latest_stock_counts(stock_df, year)
        .join(aggregate_daily_units(sales_df, year), "product_id", "left")
        .groupBy(
            "product_id", "count_date", *aliased_exprs(available=AVAILABLE_QTY_EXPR)
        )
        .agg(
            *aliased_exprs(
                recent_units=f"sum(if(datediff(count_date, date_day) BETWEEN 0 AND {days - 1}, units, 0))"
            )
        )
    )
