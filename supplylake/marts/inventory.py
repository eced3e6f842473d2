"""Inventory marts: stockouts, lost sales, stock value and turnover, stock ageing and days of cover."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PRODUCT, PURCHASING, SALES, STOCK
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear, truncate_to_month
from supplylake.operators.series import forward_fill
from supplylake.operators.trade import (
    aggregate_daily_units,
    get_demand_lines,
    get_latest_stock_counts,
    get_receipts,
    get_stock_counts,
    get_stock_with_recent_demand,
)
from supplylake.sources.lake import read_current_tables

# Demand lookback window for days of cover, and the cover thresholds for flagging shortage and excess.
RECENT_DAYS = 90
SHORTAGE_DAYS = 7
EXCESS_DAYS = 90

# Inclusive upper bounds of the stock age buckets, in days.
AGE_BUCKET_LIMITS = (30, 90, 180)


def find_stockout_episodes(stock: DataFrame) -> DataFrame:
    """Group each product's consecutive out-of-stock days into episodes.

    Uses the gaps-and-islands technique: date minus row number is constant across consecutive days. The current stock
    table has one row per product and day, so the calendar bounds the size of each window partition.
    """
    product_window = "OVER (PARTITION BY product_id ORDER BY stock_date)"
    is_restocked = f"lead(stock_date) {product_window} = stock_date + 1 AND lead(on_hand_qty) {product_window} > 0"
    return (
        stock.filter("stock_date IS NOT NULL")
        .selectExpr(
            "product_id",
            "stock_date",
            "on_hand_qty",
            f"coalesce({is_restocked}, false) AS restocked",
        )
        .filter("on_hand_qty <= 0")
        .selectExpr(
            "*", f"unix_date(stock_date) - row_number() {product_window} AS episode"
        )
        .groupBy("product_id", "episode")
        .agg(
            *aliased_exprs(
                start_date="min(stock_date)",
                end_date="max(stock_date)",
                days="int(count(*))",
                lowest_qty="min(on_hand_qty)",
                recovered="bool_or(restocked)",
            )
        )
        .drop("episode")
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of consecutive days on which a product was out of stock.

    A product is out of stock if its on-hand quantity is 0 or less; a day with no quantity ends the episode. Start and
    end dates are inclusive, and ``lowest_qty`` is the minimum quantity between them. ``recovered`` is true if the
    product was in stock on the following day, so it is also false when there is no data for that day.
    """
    return find_stockout_episodes(*read_current_tables(spark, data_dir, STOCK))


def estimate_lost_demand(
    stock: DataFrame, sales: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Compare each product's demand on out-of-stock and in-stock days. Sales are aggregated per day before the join."""
    product_stats = (
        get_stock_counts(stock, year)
        .join(aggregate_daily_units(sales, year), ["product_id", "date_day"], "left")
        .selectExpr(
            "product_id", "on_hand_qty > 0 AS stocked", "coalesce(units, 0) AS units"
        )
        .groupBy("product_id")
        .agg(
            *aliased_exprs(
                out_days="int(count_if(NOT stocked))",
                stocked_days="int(count_if(stocked))",
                normal_rate="avg(if(stocked, units, NULL))",
                units_while_out="sum(if(stocked, 0, units))",
            )
        )
        .filter("out_days > 0 AND stocked_days > 0")
    )
    return product_stats.join(products, "product_id", "left").selectExpr(
        "product_id",
        "currency",
        *product_stats.columns[1:],
        "greatest(normal_rate * out_days - units_while_out, 0) AS lost_units",
        "lost_units * double(base_price) AS lost_revenue",
    )


def lost_sales(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Estimate the units and the revenue that each product lost while it was out of stock.

    One row per product with both in-stock and out-of-stock days; days without a stock count are ignored. Expected
    demand on out-of-stock days is the ``normal_rate`` observed on in-stock days. ``lost_units`` is expected demand
    minus the units ordered during stockouts, floored at 0, and ``lost_revenue`` values it at the current list price.
    """
    return estimate_lost_demand(
        *read_current_tables(spark, data_dir, STOCK, SALES, PRODUCT), year
    )


def forward_fill_stock_levels(stock: DataFrame, year: BusinessYear) -> DataFrame:
    """Forward-fill each stock count until the product's next count."""
    filled = forward_fill(
        get_stock_counts(stock, year), ["product_id"], "date_day", year.last_day
    )
    return filled.withColumnRenamed("age", "stale_days")


def stock_gap_fill(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Return daily stock levels per product, forward-filled from the most recent count.

    One row per product and day from its first count to the end of the year. All three quantities come from the same
    count, including nulls. ``stale_days`` is the age of that count, which is 0 on the day of the count.
    """
    return forward_fill_stock_levels(*read_current_tables(spark, data_dir, STOCK), year)


def compute_monthly_turnover(
    stock: DataFrame, sales: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Compute monthly stock value and turnover per product. Both fact tables are aggregated before the joins."""
    monthly_stock = (
        get_stock_counts(stock, year)
        .groupBy(
            "product_id", *aliased_exprs(stock_month=truncate_to_month("date_day"))
        )
        .agg(
            *aliased_exprs(
                counted_days="int(count(*))",
                mean_on_hand="avg(greatest(on_hand_qty, 0))",
            )
        )
    )
    monthly_sales = (
        get_demand_lines(sales, year)
        .groupBy(
            "product_id", *aliased_exprs(stock_month=truncate_to_month("order_date"))
        )
        .agg(*aliased_exprs(units="sum(qty)"))
    )
    return (
        monthly_stock.join(monthly_sales, ["product_id", "stock_month"], "left")
        .join(products, "product_id", "left")
        .selectExpr(
            "product_id",
            "stock_month",
            "currency",
            "counted_days",
            "mean_on_hand",
            "mean_on_hand * double(base_cost) AS stock_value",
            f"stock_value * double(holding_cost_rate) * day(last_day(stock_month)) / {year.days} AS holding_cost",
            "coalesce(units, 0) AS units_sold",
            "try_divide(units_sold, mean_on_hand) AS turns",
        )
    )


def inventory_value_turnover(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Return stock value, holding cost and turnover for each product and month with a stock count.

    ``mean_on_hand`` averages only the days with a count, treating negative quantities as 0. It is valued at the current
    standard cost, and ``holding_cost`` applies the annual holding rate to that value, prorated for the month.
    ``turns`` is the month's demand divided by the mean stock.
    """
    return compute_monthly_turnover(
        *read_current_tables(spark, data_dir, STOCK, SALES, PRODUCT), year
    )


def compute_stock_cover(
    stock: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    year: BusinessYear,
    recent_days: int = RECENT_DAYS,
    short_days: int = SHORTAGE_DAYS,
    excess_days: int = EXCESS_DAYS,
) -> DataFrame:
    """Divide each product's unreserved stock by its recent daily demand, and classify the result."""
    status_expr = f"""CASE
        WHEN available <= 0 THEN 'out'
        WHEN recent_units = 0 THEN 'dead'
        WHEN cover_days < {short_days} THEN 'short'
        WHEN cover_days > {excess_days} THEN 'excess'
        ELSE 'normal' END"""
    stock_positions = get_stock_with_recent_demand(stock, sales, year, recent_days)
    return stock_positions.join(products, "product_id", "left").selectExpr(
        *stock_positions.columns,
        f"try_divide(greatest(available, 0) * {recent_days}, recent_units) AS cover_days",
        f"{status_expr} AS status",
        "currency",
        "CAST(greatest(available, 0) * base_cost AS DECIMAL(38, 3)) AS tied_up_value",
    )


def days_of_cover(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    recent_days: int = RECENT_DAYS,
    short_days: int = SHORTAGE_DAYS,
    excess_days: int = EXCESS_DAYS,
) -> DataFrame:
    """Return days of cover for each product's latest stock, flagging shortages, excess and dead stock.

    ``cover_days`` is the unreserved stock divided by mean daily demand in the ``recent_days`` up to the latest count.
    ``status`` is ``out`` with nothing available, ``dead`` with stock but no recent demand, ``short`` below
    ``short_days``, ``excess`` above ``excess_days`` and otherwise ``normal``. ``tied_up_value`` is at standard cost.
    """
    stock, sales, products = read_current_tables(spark, data_dir, STOCK, SALES, PRODUCT)
    return compute_stock_cover(
        stock, sales, products, year, recent_days, short_days, excess_days
    )


def compute_stock_ageing(
    stock: DataFrame, purchases: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Split each product's latest stock into age buckets.

    The stock up to a given age is the lesser of the on-hand quantity and the units received in that period, so receipts
    only need to be summed, not sorted.
    """
    daily_receipts = (
        get_receipts(purchases)
        .filter("qty_received > 0")
        .groupBy("product_id", "receipt_date")
        .agg(*aliased_exprs(units="sum(qty_received)"))
    )
    bucket_exprs, prev_cumulative_units = {}, "0"
    for limit in AGE_BUCKET_LIMITS:
        cumulative_units = (
            f"least(on_hand_qty, sum(if(age >= 0 AND age <= {limit}, units, 0)))"
        )
        bucket_exprs[f"units_to_{limit}_days"] = (
            f"{cumulative_units} - {prev_cumulative_units}"
        )
        prev_cumulative_units = cumulative_units
    stock_by_age = (
        get_latest_stock_counts(stock, year)
        .filter("on_hand_qty > 0")
        .join(daily_receipts, "product_id", "left")
        .selectExpr("*", "datediff(count_date, receipt_date) AS age")
        .groupBy("product_id", "count_date", "on_hand_qty")
        .agg(
            *aliased_exprs(
                **bucket_exprs, older_units=f"on_hand_qty - {prev_cumulative_units}"
            )
        )
    )
    return stock_by_age.join(products, "product_id", "left").selectExpr(
        *stock_by_age.columns,
        "currency",
        "CAST(older_units * base_cost AS DECIMAL(38, 3)) AS older_value",
    )


def stock_aging(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Return each product's stock by age bucket, as a basis for write-downs.

    One row per product whose latest count is positive. Assumes FIFO, so the remaining stock comes from the latest
    receipts. The buckets end at 30, 90 and 180 days and do not overlap. ``older_units`` is the remainder, including
    stock with no matching receipt, and ``older_value`` values it at standard cost.
    """
    return compute_stock_ageing(
        *read_current_tables(spark, data_dir, STOCK, PURCHASING, PRODUCT), year
    )
