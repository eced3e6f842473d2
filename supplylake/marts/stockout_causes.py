"""Root cause analysis of stockouts."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PURCHASING, SALES, STOCK
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.marts.inventory import find_stockout_episodes
from supplylake.operators.trade import LEAD_DAYS_EXPR, aggregate_daily_units
from supplylake.sources.lake import read_current_tables

# Demand has surged if its daily rate in the recent window exceeds SURGE_FACTOR times that of the preceding baseline.
RECENT_DAYS = 14
BASELINE_DAYS = 56
SURGE_FACTOR = "1.5"

EPISODE_KEY = ["product_id", "start_date", "days"]
CAUSE_EXPR = f"""CASE
    WHEN open_lines = 0 THEN 'not_ordered'
    WHEN late_lines > 0 THEN 'supplier_late'
    WHEN recent_units * {BASELINE_DAYS} > {SURGE_FACTOR} * earlier_units * {RECENT_DAYS} THEN 'demand_surge'
    ELSE 'ordered_late' END"""


def _aggregate_order_intervals(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by product, order date and receipt date, so the number of dates bounds the join fan-out."""
    intervals = purchases.groupBy("product_id", "order_date", "receipt_date").agg(
        *aliased_exprs(
            lines="count_if(qty_ordered > 0)",
            supplier_id="min(supplier_id) FILTER (WHERE qty_ordered > 0)",
            receipts=f"count({LEAD_DAYS_EXPR})",
            lead_days=f"sum({LEAD_DAYS_EXPR})",
        )
    )
    product_total_exprs = (
        f"sum({column}) OVER (PARTITION BY product_id) AS {column}"
        for column in ("receipts", "lead_days")
    )
    return intervals.selectExpr("* EXCEPT (receipts, lead_days)", *product_total_exprs)


def explain_stockouts(
    stock: DataFrame, purchases: DataFrame, sales: DataFrame, year: BusinessYear
) -> DataFrame:
    """Assign a cause to each stockout episode based on the orders open at its start and the preceding demand."""
    is_open = "order_date < start_date AND coalesce(receipt_date > start_date, true)"
    is_late = f"{is_open} AND datediff(start_date, order_date) * receipts > lead_days"
    oldest_late_order = f"min(struct(order_date, supplier_id)) FILTER (WHERE {is_late} AND supplier_id IS NOT NULL)"
    supply_metrics = (
        find_stockout_episodes(stock)
        .join(_aggregate_order_intervals(purchases), "product_id", "left")
        .groupBy(*EPISODE_KEY)
        .agg(
            *aliased_exprs(
                open_lines=f"sum(if({is_open}, lines, 0))",
                late_lines=f"sum(if({is_late}, lines, 0))",
                late_supplier_id=f"({oldest_late_order}).supplier_id",
            )
        )
    )
    units_in_lookback = (
        "sum(if(datediff(start_date, date_day) BETWEEN {} AND {} - 1, units, 0))".format
    )
    demand_exprs = aliased_exprs(
        recent_units=units_in_lookback(0, RECENT_DAYS),
        earlier_units=units_in_lookback(RECENT_DAYS, RECENT_DAYS + BASELINE_DAYS),
    )
    episode_metrics = (
        supply_metrics.join(aggregate_daily_units(sales, year), "product_id", "left")
        .groupBy(*supply_metrics.columns)
        .agg(*demand_exprs)
    )
    return episode_metrics.selectExpr("*", f"{CAUSE_EXPR} AS cause")


def stockout_causes(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Classify each stockout by cause: no open order, late supplier, demand surge or order placed too late.

    One row per episode. ``open_lines`` were ordered before its start date and not received by then. ``late_lines`` are
    those open for longer than the product's mean lead time, and ``late_supplier_id`` is the supplier of the oldest.
    ``recent_units`` is the demand in the 14 days ending on the start date and ``earlier_units`` in the 56 days before.
    """
    return explain_stockouts(
        *read_current_tables(spark, data_dir, STOCK, PURCHASING, SALES), year
    )
