"""Last-cost, FIFO and moving-average costing. Sales are only costed from purchases in the same currency."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PRODUCT, PURCHASING, SALES
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.operators.joins import join_as_of
from supplylake.operators.running import add_running_aggregates
from supplylake.operators.series import union_by_name
from supplylake.operators.trade import get_demand_lines, get_receipts
from supplylake.operators.versions import get_max_row_per_key
from supplylake.sources.lake import read_current_tables

LEDGER_KEY = ["product_id", "currency"]


def _get_priced_receipts(purchases: DataFrame) -> DataFrame:
    priced = get_receipts(purchases).filter(
        "unit_cost IS NOT NULL AND purch_currency IS NOT NULL"
    )
    return priced.withColumnRenamed("purch_currency", "currency")


def _build_stock_movements(
    sales: DataFrame, purchases: DataFrame, year: BusinessYear
) -> DataFrame:
    """Union inbound lots and outbound demand lines into stock movements keyed by product and currency."""
    lots = _get_priced_receipts(purchases).filter("qty_received > 0")
    demand_lines = (
        get_demand_lines(sales, year)
        .filter("sale_currency IS NOT NULL")
        .withColumnRenamed("sale_currency", "currency")
    )
    return union_by_name(
        lots.selectExpr(
            *LEDGER_KEY,
            "false AS is_sale",
            "receipt_date AS day",
            "po_line_id AS id",
            "qty_received AS qty",
            "unit_cost",
        ),
        demand_lines.selectExpr(
            *LEDGER_KEY, "true AS is_sale", "order_date AS day", "sales_id AS id", "qty"
        ),
    )


def compute_last_cost_margins(
    sales: DataFrame, purchases: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Compute margins by joining each demand line to the unit cost in effect on its order date.

    The standard cost is treated as effective from the start of the year until the first receipt, so a single as-of
    join covers both cost sources.
    """
    year_start = f"DATE'{year.first_day}'"
    costs = union_by_name(
        _get_priced_receipts(purchases)
        .filter(f"receipt_date <= DATE'{year.last_day}'")
        .selectExpr(
            *LEDGER_KEY,
            f"greatest(receipt_date, {year_start}) AS day",
            "receipt_date",
            "po_line_id",
            "unit_cost",
        ),
        products.filter("base_cost IS NOT NULL").selectExpr(
            *LEDGER_KEY, f"{year_start} AS day", "base_cost AS unit_cost"
        ),
    )
    cost_changes = get_max_row_per_key(
        costs, [*LEDGER_KEY, "day"], ["receipt_date", "po_line_id", "unit_cost"]
    ).selectExpr(
        "product_id",
        "currency AS sale_currency",
        "day AS order_date",
        "unit_cost",
        "if(receipt_date IS NULL, 'standard', 'receipt') AS cost_source",
    )
    demand_lines = get_demand_lines(sales, year)
    return join_as_of(
        demand_lines,
        cost_changes,
        ["product_id", "sale_currency"],
        "order_date",
        year.last_day,
    ).selectExpr(
        "sales_id",
        "product_id",
        "order_date",
        "sale_currency",
        "net_revenue",
        "unit_cost",
        "coalesce(cost_source, 'none') AS cost_source",
        "net_revenue - qty * unit_cost AS margin",
    )


def margin_at_last_cost(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Report each sale's margin at the purchase cost in effect on its order date.

    One row per demand line. ``cost_source`` is ``receipt`` when the cost comes from the product's latest receipt on or
    before that date, with same-day ties broken by the highest line id. Before the first receipt it is ``standard``,
    the cost from the product master. If neither exists in the sale's currency, it is ``none`` and the margin is null.
    """
    return compute_last_cost_margins(
        *read_current_tables(spark, data_dir, SALES, PURCHASING, PRODUCT), year
    )


def compute_fifo_costs(
    sales: DataFrame, purchases: DataFrame, year: BusinessYear
) -> DataFrame:
    """Compute FIFO costs by matching the n-th unit sold with the n-th unit received.

    Running totals map each sale and lot to an interval of unit numbers. Each interval start begins a segment in which
    neither the sale nor the lot changes. A single sweep over the starts yields all segments, so the work is linear in
    sales plus lots. Both passes distribute a high-volume product's ledger across many tasks to avoid skew.
    """
    intervals = add_running_aggregates(
        _build_stock_movements(sales, purchases, year),
        [*LEDGER_KEY, "is_sale"],
        ["day", "id"],
        sums=["qty"],
    )
    interval_starts = intervals.selectExpr(
        *LEDGER_KEY,
        "is_sale",
        "running_qty - qty AS starts_at",
        "if(is_sale, struct(running_qty AS ends_at, id AS sales_id, qty), NULL) AS sale",
        "if(is_sale, NULL, struct(running_qty AS ends_at, unit_cost)) AS lot",
    )
    segment_end = "least(running_sale.ends_at, coalesce(running_lot.ends_at, 0))"
    segments = (
        add_running_aggregates(
            interval_starts,
            LEDGER_KEY,
            ["starts_at", "is_sale"],
            maxima=["sale", "lot"],
        )
        .filter("running_sale IS NOT NULL")
        .selectExpr(
            "running_sale.sales_id",
            "product_id",
            "currency AS sale_currency",
            "running_sale.qty",
            "running_lot.unit_cost",
            f"greatest({segment_end} - starts_at, 0) AS units",
        )
    )
    return segments.groupBy("sales_id", "product_id", "sale_currency", "qty").agg(
        *aliased_exprs(
            costed_units="sum(units)",
            lots_used="count_if(units > 0)",
            cost="coalesce(sum(units * unit_cost), 0)",
        )
    )


def fifo_cost_of_sales(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Report each sale's first-in, first-out (FIFO) cost from the received purchase lots.

    One row per demand line with a currency. Sales and lots are each ordered by date and id, opening inventory is
    zero, and a sale may consume a lot received after it. ``costed_units`` is less than ``qty`` once the lots are
    exhausted. ``cost`` covers only the costed units, and ``lots_used`` counts the lots they came from.
    """
    return compute_fifo_costs(
        *read_current_tables(spark, data_dir, SALES, PURCHASING), year
    )


def compute_average_costs(
    sales: DataFrame, purchases: DataFrame, year: BusinessYear
) -> DataFrame:
    """Compute units on hand and moving-average cost over time for each product and currency.

    Movements are pre-aggregated by day, so each ledger has one row per day regardless of volume. A balance floored at
    zero equals the unfloored balance minus its running minimum, so only the average needs a sequential fold.
    """
    running_window = "OVER (PARTITION BY product_id, currency ORDER BY day)"
    daily_aggs = aliased_exprs(
        received="sum(if(is_sale, 0, qty))",
        net="sum(if(is_sale, -qty, qty))",
        paid="sum(qty * unit_cost)",
    )
    receipt_days = (
        _build_stock_movements(sales, purchases, year)
        .groupBy(*LEDGER_KEY, "day")
        .agg(*daily_aggs)
        .selectExpr("*", f"sum(net) {running_window} - net AS balance")
        .selectExpr("*", f"balance - min(balance) {running_window} AS held")
        .filter("received > 0")
        .groupBy(*LEDGER_KEY)
        .agg(
            *aliased_exprs(
                days="sort_array(collect_list(struct(day, held, received, double(paid) AS paid)))"
            )
        )
    )
    averages_expr = """aggregate(days, CAST(array() AS ARRAY<DOUBLE>), (past, today) -> array_append(
        past, (today.held * coalesce(try_element_at(past, -1), 0) + today.paid) / (today.held + today.received)))"""
    daily_costs = receipt_days.selectExpr(
        *LEDGER_KEY,
        f"inline(arrays_zip(days, {averages_expr})) AS (today, average_cost)",
    )
    return daily_costs.selectExpr(
        *LEDGER_KEY,
        "today.day AS receipt_date",
        "today.held AS held_before",
        "today.received",
        "average_cost",
    )


def moving_average_cost(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Report the perpetual weighted-average unit cost per product and currency after each day with a receipt.

    The new ``average_cost`` weights the ``held_before`` units at the previous average and the ``received`` units at
    their purchase cost. A day's receipts are applied before its demand. Demand reduces the units on hand, floored at
    0, but does not change the average.
    """
    return compute_average_costs(
        *read_current_tables(spark, data_dir, SALES, PURCHASING), year
    )
