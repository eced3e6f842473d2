"""Replenishment planning: reorder points, order quantities and supplier selection."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PRODUCT, PURCHASING, SALES, STOCK
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.operators.series import union_by_name
from supplylake.operators.trade import (
    aggregate_daily_units,
    get_demand_lines,
    get_latest_stock_counts,
    compute_mean_lead_times,
    get_receipts,
    get_stock_with_recent_demand,
)
from supplylake.sources.lake import read_current_tables

# Standard normal quantile (z-score) for a 95% cycle service level.
SERVICE_FACTOR = 1.645

# Days of demand that an order should cover, and the fixed cost per order in the product's currency.
COVER_DAYS = 28
ORDER_COST = 50.0

# Tolerance that keeps floating-point error from triggering an order or adding a unit to one.
EPSILON = 1e-9


def compute_reorder_points(
    sales: DataFrame,
    purchases: DataFrame,
    year: BusinessYear,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute demand statistics, safety stock and the reorder point per product.

    Days without demand count as zeros. The variance formula accounts for them, so no rows are generated for them.
    """
    sales_day_sum_squares = "var_pop(units) * count(*)"
    zero_day_correction = (
        f"pow(avg(units), 2) * count(*) * ({year.days} - count(*)) / {year.days}"
    )
    demand_stats = (
        aggregate_daily_units(sales, year)
        .groupBy("product_id")
        .agg(
            *aliased_exprs(
                mean_demand=f"sum(units) / {year.days}",
                sd_demand=f"sqrt(({sales_day_sum_squares} + {zero_day_correction}) / {year.days - 1})",
            )
        )
    )
    return demand_stats.join(
        compute_mean_lead_times(purchases), "product_id"
    ).selectExpr(
        "*",
        f"{service_factor}D * sd_demand * sqrt(mean_lead_days) AS safety_stock",
        "mean_demand * mean_lead_days + safety_stock AS reorder_point",
    )


def safety_stock(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Return each product's safety stock and reorder point, based on its demand variability and lead time.

    One row per product that has both demand and a receipt. The safety stock is ``service_factor`` standard
    deviations of demand over the mean lead time; the default targets a 95% service level. The reorder point adds the
    expected lead-time demand. Neither value is rounded.
    """
    return compute_reorder_points(
        *read_current_tables(spark, data_dir, SALES, PURCHASING), year, service_factor
    )


def compute_achieved_service_levels(
    sales: DataFrame, reorder_points: DataFrame, year: BusinessYear
) -> DataFrame:
    """Count the lead-time periods in which demand exceeded the reorder point, per product in ``reorder_points``.

    Each day with sales emits a positive delta at the first period that contains it and a negative delta after the
    last. A running sum of the deltas gives intervals of constant demand, so zero-demand days need no rows.
    """
    policies = reorder_points.selectExpr(
        "product_id",
        "reorder_point",
        f"int(least(greatest(ceil(mean_lead_days), 1), {year.days})) AS lead_days",
        f"{year.days} - lead_days + 1 AS periods",
    )
    over_clause = "OVER (PARTITION BY product_id ORDER BY period)"
    demand_intervals = (
        aggregate_daily_units(sales, year)
        .join(policies, "product_id")
        .selectExpr("*", f"{year.day_index('date_day')} AS day")
        .selectExpr(
            *policies.columns,
            "stack(2, greatest(day - lead_days + 1, 0), units, least(day + 1, periods), -units) AS (period, change)",
        )
        .selectExpr(
            "*",
            f"sum(change) {over_clause} AS demand",
            f"lead(period) {over_clause} - period AS length",
        )
        .filter("length > 0")
    )
    return (
        demand_intervals.groupBy(*policies.columns)
        .agg(
            *aliased_exprs(
                short_periods=f"int(sum(if(demand > reorder_point + {EPSILON}, length, 0)))",
                peak_units="max(demand)",
            )
        )
        .selectExpr("*", "1 - short_periods / periods AS service_level")
    )


def service_level_backtest(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Backtest the service level that each product's reorder point would have achieved over the year.

    The safety stock formula assumes normally distributed demand, which does not hold for lumpy demand. This tests the
    reorder point on every sliding window of one mean lead time, rounded up, within the year. ``service_level`` is the
    share of those ``periods`` whose demand was covered, and ``peak_units`` is the highest demand in any of them.
    """
    sales, purchases = read_current_tables(spark, data_dir, SALES, PURCHASING)
    return compute_achieved_service_levels(
        sales, compute_reorder_points(sales, purchases, year, service_factor), year
    )


def propose_orders(
    sales: DataFrame,
    purchases: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    year: BusinessYear,
    cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Build replenishment order proposals. Every input is reduced to one row per product before joining."""
    stock_positions = get_latest_stock_counts(stock, year).selectExpr(
        "product_id",
        "count_date",
        "bigint(on_hand_qty) + coalesce(in_transit_qty, 0) - coalesce(reserved_qty, 0) AS stock_position",
    )
    latest_suppliers = (
        get_receipts(purchases)
        .filter("supplier_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *aliased_exprs(
                supplier_id="min_by(supplier_id, struct(-unix_date(receipt_date), supplier_id))"
            )
        )
    )
    return (
        compute_reorder_points(sales, purchases, year)
        .join(stock_positions, "product_id")
        .filter(f"stock_position <= reorder_point + {EPSILON}")
        .join(products.filter("is_active"), "product_id", "left_semi")
        .join(latest_suppliers, "product_id", "left")
        .selectExpr(
            *stock_positions.columns,
            "reorder_point",
            f"ceil(reorder_point + {cover_days} * mean_demand - stock_position - {EPSILON}) AS order_qty",
            "supplier_id",
        )
    )


def replenishment_proposals(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    cover_days: int = COVER_DAYS,
) -> DataFrame:
    """Propose an order quantity and supplier for each active product at or below its reorder point.

    ``stock_position`` is on-hand plus in-transit less reserved stock at the latest count. ``order_qty`` raises it
    to the reorder point plus ``cover_days`` of mean demand. The supplier is the one with the most recent receipt.
    """
    return propose_orders(
        *read_current_tables(spark, data_dir, SALES, PURCHASING, STOCK, PRODUCT),
        year,
        cover_days,
    )


def project_stock(
    stock: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    year: BusinessYear,
    days: int = COVER_DAYS,
) -> DataFrame:
    """Project each product's stock level for the ``days`` after its latest count.

    Purchases are pre-aggregated by product, order date and receipt date before the join to the stock counts. The
    running sum processes at most two rows per product and day.
    """
    stock_positions = get_stock_with_recent_demand(stock, sales, year, days)
    arrivals = (
        purchases.filter("qty_ordered > 0")
        .groupBy("product_id", "order_date", "receipt_date")
        .agg(*aliased_exprs(units="sum(qty_ordered)"))
        .join(
            get_latest_stock_counts(stock, year).join(
                compute_mean_lead_times(purchases), "product_id"
            ),
            "product_id",
        )
        .filter(
            "order_date <= count_date AND (receipt_date IS NULL OR receipt_date > count_date)"
        )
        .groupBy(
            "product_id",
            *aliased_exprs(
                day="greatest(int(ceil(mean_lead_days)) - datediff(count_date, order_date), 1)"
            ),
        )
        .agg(*aliased_exprs(arriving="sum(units)"))
        .filter(f"day <= {days}")
    )
    horizon_days = stock_positions.selectExpr(
        "*", f"explode(sequence(1, {days})) AS day"
    )
    return (
        union_by_name(horizon_days, arrivals)
        .selectExpr(
            "*",
            "coalesce(sum(arriving) OVER (PARTITION BY product_id ORDER BY day), 0) AS arrived_units",
        )
        .filter("count_date IS NOT NULL")
        .selectExpr(
            "product_id",
            "date_add(count_date, day) AS date_day",
            "day AS days_ahead",
            "arrived_units",
            f"recent_units * day / {days} AS demanded_units",
            "available + arrived_units - demanded_units AS projected_qty",
        )
    )


def stock_projection(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    days: int = COVER_DAYS,
) -> DataFrame:
    """Project each product's daily stock level to detect shortages early enough to expedite orders.

    One row per counted product and each of the ``days`` after its latest count. Demand continues at the mean rate of
    the trailing ``days``. Orders open at the count arrive after the product's mean lead time, or on the first day if
    overdue; they are ignored for products with no receipt history. ``arrived_units`` and ``demanded_units`` are
    cumulative since the count, and a negative ``projected_qty`` is a shortage.
    """
    return project_stock(
        *read_current_tables(spark, data_dir, STOCK, SALES, PURCHASING), year, days
    )


def compute_order_quantities(
    sales: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    year: BusinessYear,
    order_cost: float = ORDER_COST,
) -> DataFrame:
    """Compute the economic and the mean actual order quantity per product, each with its annual cost."""
    holding_costs = products.filter(
        "base_cost > 0 AND holding_cost_rate > 0"
    ).selectExpr(
        "product_id",
        "currency",
        "double(base_cost * holding_cost_rate) AS unit_holding_cost",
    )
    annual_demand = (
        get_demand_lines(sales, year)
        .groupBy("product_id")
        .agg(*aliased_exprs(annual_units="sum(qty)"))
    )
    mean_order_sizes = (
        purchases.filter("qty_ordered > 0")
        .groupBy("product_id")
        .agg(*aliased_exprs(actual_qty="avg(qty_ordered)"))
    )

    def annual_cost_expr(qty_col: str) -> str:
        return f"{order_cost}D * annual_units / {qty_col} + unit_holding_cost * {qty_col} / 2"

    return (
        holding_costs.join(annual_demand, "product_id")
        .join(mean_order_sizes, "product_id", "left")
        .selectExpr(
            "product_id",
            "currency",
            "annual_units",
            f"sqrt(2 * {order_cost}D * annual_units / unit_holding_cost) AS best_qty",
            "actual_qty",
            f"{annual_cost_expr('best_qty')} AS best_cost",
            f"{annual_cost_expr('actual_qty')} AS actual_cost",
        )
    )


def economic_order_quantity(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    order_cost: float = ORDER_COST,
) -> DataFrame:
    """Compare each product's mean order size with the quantity that minimises ordering plus holding cost (EOQ).

    One row per product with demand, a standard cost and a holding rate. Placing an order costs ``order_cost`` in
    the product's currency. ``actual_qty`` is the mean size of its purchase-order lines, null if it has none, and
    ``actual_cost`` minus ``best_cost`` is the annual saving from switching to the EOQ.
    """
    return compute_order_quantities(
        *read_current_tables(spark, data_dir, SALES, PURCHASING, PRODUCT),
        year,
        order_cost,
    )
