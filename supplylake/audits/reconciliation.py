"""Reconciliation of reported stock against sales and purchases."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PURCHASING, SALES, STOCK
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.operators.series import union_by_name
from supplylake.operators.trade import get_stock_counts
from supplylake.sources.lake import read_current_tables

PRODUCT_DATE_WINDOW = "OVER (PARTITION BY product_id ORDER BY date_day)"


def find_unexplained_stock_changes(
    stock: DataFrame, sales: DataFrame, purchases: DataFrame, year: BusinessYear
) -> DataFrame:
    """Reconcile each stock count with the previous day's. The three facts are unioned and aggregated in one shuffle."""
    events = union_by_name(
        get_stock_counts(stock, year).selectExpr(
            "product_id", "date_day", "on_hand_qty"
        ),
        sales.selectExpr("product_id", "order_date AS date_day", "qty"),
        purchases.selectExpr("product_id", "receipt_date AS date_day", "qty_received"),
    )
    daily_totals = (
        events.filter(year.holds("date_day"))
        .groupBy("product_id", "date_day")
        .agg(
            *aliased_exprs(
                received="coalesce(sum(qty_received), 0)",
                sold="coalesce(sum(qty), 0)",
                closing_qty="max(on_hand_qty)",
            )
        )
        .filter("closing_qty IS NOT NULL")
    )
    opening_qty = f"if(lag(date_day) {PRODUCT_DATE_WINDOW} = date_day - 1, lag(closing_qty) {PRODUCT_DATE_WINDOW}, NULL)"
    return (
        daily_totals.selectExpr(
            "product_id",
            "date_day",
            f"{opening_qty} AS opening_qty",
            "received",
            "sold",
            "closing_qty",
        )
        .selectExpr("*", "closing_qty - (opening_qty + received - sold) AS difference")
        .filter("difference != 0")
    )


def stock_reconciliation(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Report days on which a product's change in stock is not explained by its receipts and sales.

    A stock count can only be reconciled if the previous day also has one. ``difference`` is the closing stock minus
    the expected stock (opening stock + ``received`` - ``sold``), so a negative value indicates shrinkage.
    Returns count as negative sales.
    """
    return find_unexplained_stock_changes(
        *read_current_tables(spark, data_dir, STOCK, SALES, PURCHASING), year
    )


def find_in_transit_differences(
    stock: DataFrame, purchases: DataFrame, year: BusinessYear
) -> DataFrame:
    """Compare reported in-transit stock with open purchase orders.

    Each order adds to the open quantity and its receipt reverses it, so a running sum by date avoids a range join.
    """
    ever_open_orders = purchases.filter(
        "qty_ordered > 0 AND order_date IS NOT NULL AND (receipt_date IS NULL OR receipt_date > order_date)"
    )
    order_deltas = (
        ever_open_orders.selectExpr(
            "product_id",
            "qty_ordered",
            "stack(2, order_date, 1, receipt_date, -1) AS (day, step)",
        )
        .filter(f"day <= DATE'{year.last_day}'")
        .selectExpr(
            "product_id",
            f"greatest(day, DATE'{year.first_day}') AS date_day",
            "step",
            "qty_ordered",
        )
    )
    reported_stock = get_stock_counts(stock, year).selectExpr(
        "product_id", "date_day", "in_transit_qty"
    )
    return (
        union_by_name(reported_stock, order_deltas)
        .groupBy("product_id", "date_day")
        .agg(
            *aliased_exprs(
                in_transit_qty="max(in_transit_qty)",
                lines="sum(step)",
                qty="sum(step * qty_ordered)",
            )
        )
        .selectExpr(
            *reported_stock.columns,
            f"coalesce(sum(lines) {PRODUCT_DATE_WINDOW}, 0) AS open_lines",
            f"coalesce(sum(qty) {PRODUCT_DATE_WINDOW}, 0) AS open_qty",
        )
        .selectExpr("*", "in_transit_qty - open_qty AS difference")
        .filter("difference != 0")
    )


def in_transit_reconciliation(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Report days on which the reported in-transit stock does not match the open purchase orders.

    An order line is open from its order date through the day before its receipt. A positive ``difference`` is
    in-transit stock with no matching order; a negative one suggests orders that were never closed.
    """
    return find_in_transit_differences(
        *read_current_tables(spark, data_dir, STOCK, PURCHASING), year
    )
