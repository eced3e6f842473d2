"""Pricing marts: price elasticity, discount response and deviations from list price."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PRODUCT, SALES
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.functions.money import GROSS_REVENUE
from supplylake.functions.statistics import (
    COMBINED_MOMENTS,
    CORRELATION,
    moment_aggregates,
)
from supplylake.operators.joins import join_as_of
from supplylake.operators.trade import get_demand_lines
from supplylake.operators.versions import get_max_row_per_key, version_order_columns
from supplylake.sources.lake import read_current_tables, open_tables

PRICE_TOLERANCE_PERCENT = 10


def estimate_price_elasticities(
    sales: DataFrame, year: BusinessYear, min_weeks: int = 8
) -> DataFrame:
    """Regress ln(units) on ln(net price) for each product and currency, using SQL aggregates over weekly totals."""
    weekly_sales = (
        get_demand_lines(sales, year)
        .filter(
            f"{year.weeks_hold('order_date')} AND net_revenue > 0 AND sale_currency IS NOT NULL"
        )
        .groupBy(
            "product_id",
            "sale_currency",
            *aliased_exprs(week=year.week_index("order_date")),
        )
        .agg(*aliased_exprs(units="sum(qty)", revenue="sum(net_revenue)"))
        .selectExpr(
            "*", "ln(units) AS log_units", "ln(double(revenue) / units) AS log_price"
        )
    )
    regressions = weekly_sales.groupBy("product_id", "sale_currency").agg(
        *aliased_exprs(
            weeks="int(count(*))",
            dearest="max(struct(log_price, revenue, units))",
            cheapest="min(struct(log_price, revenue, units))",
            units_vary="min(units) < max(units)",
            slope="regr_slope(log_units, log_price)",
            intercept="regr_intercept(log_units, log_price)",
            variance_ratio="try_divide(var_pop(log_price), var_pop(log_units))",
        )
    )
    # Cross-multiply to compare the prices exactly, so rounding error cannot push an increase of exactly 1% over the limit.
    has_price_variation = "dearest.revenue * cheapest.units * 100 > cheapest.revenue * dearest.units * 101"
    return regressions.filter(
        f"weeks >= {min_weeks} AND {has_price_variation}"
    ).selectExpr(
        "product_id",
        "sale_currency",
        "weeks",
        "if(units_vary, slope, 0) AS elasticity",
        "intercept",
        "if(units_vary, slope * slope * variance_ratio, NULL) AS r_squared",
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Estimate the percentage change in each product's weekly demand for a 1% increase in net price.

    One row per product and currency with sales in at least eight weeks and a weekly net price that varied by more than
    1%. ``elasticity`` is the slope of the log-log regression and is usually negative. ``r_squared`` is the share of
    demand variance explained by price; it is null if demand is constant.
    """
    return estimate_price_elasticities(
        *read_current_tables(spark, data_dir, SALES), year
    )


def compute_discount_effects(
    sales: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Correlate discount rates with line quantities. Lines are aggregated per product before the category join."""
    sum_exprs = {
        "discounted_lines": "count_if(rate > 0)",
        "discounted_units": "sum(if(rate > 0, qty, 0))",
        "other_units": "sum(if(rate > 0, 0, qty))",
        "discount_given": f"sum(try_multiply({GROSS_REVENUE}, rate))",
    }
    product_totals = (
        get_demand_lines(sales, year)
        .selectExpr("*", "coalesce(discount_rate, 0) AS rate")
        .groupBy("product_id", "sale_currency")
        .agg(*aliased_exprs(**sum_exprs, **moment_aggregates("rate * 1000", "qty")))
    )
    category_totals = (
        product_totals.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("category", "sale_currency")
        .agg(
            *aliased_exprs(
                **{name: f"sum({name})" for name in sum_exprs}, **COMBINED_MOMENTS
            )
        )
    )
    return category_totals.selectExpr(
        "category",
        "sale_currency",
        "points AS lines",
        "discounted_lines",
        "try_divide(discounted_units, discounted_lines) AS mean_qty_discounted",
        "try_divide(other_units, points - discounted_lines) AS mean_qty_other",
        "discount_given",
        f"{CORRELATION} AS correlation",
    )


def discount_response(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Return the cost of discounts and their relationship to order line quantity, per category and currency.

    Mean quantities are reported separately for discounted and undiscounted lines. ``discount_given`` is the forgone
    revenue, and ``correlation`` is the Pearson correlation of discount rate and quantity, null if either is constant.
    """
    return compute_discount_effects(
        *read_current_tables(spark, data_dir, SALES, PRODUCT), year
    )


def find_list_price_deviations(
    sales: DataFrame,
    product_versions: DataFrame,
    year: BusinessYear,
    tolerance_percent: int = PRICE_TOLERANCE_PERCENT,
) -> DataFrame:
    """Join demand lines to the product master as of the order date, and keep those outside the list price tolerance."""
    valid_versions = product_versions.filter(
        f"{PRODUCT.has_key} AND date(ingestion_timestamp) <= DATE'{year.last_day}'"
    )
    dated_versions = valid_versions.selectExpr(
        "*",
        f"greatest(date(ingestion_timestamp), DATE'{year.first_day}') AS order_date",
    )
    list_prices = get_max_row_per_key(
        dated_versions, ["product_id", "order_date"], version_order_columns(PRODUCT)
    ).selectExpr("product_id", "order_date", "currency", "base_price AS list_price")
    return (
        join_as_of(
            get_demand_lines(sales, year),
            list_prices,
            ["product_id"],
            "order_date",
            year.last_day,
        )
        .filter("currency = sale_currency AND list_price > 0")
        .filter(
            f"abs(unit_price - list_price) * 100 > list_price * {tolerance_percent}"
        )
        .selectExpr(
            "sales_id",
            "product_id",
            "order_date",
            "sale_currency",
            "unit_price",
            "list_price",
            "double(unit_price) / double(list_price) - 1 AS deviation",
        )
    )


def list_price_deviations(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    tolerance_percent: int = PRICE_TOLERANCE_PERCENT,
) -> DataFrame:
    """Return sales whose pre-discount price deviates from the list price, suggesting entry errors or hidden rebates.

    The list price comes from the latest product version ingested on or before the order date, so later price changes
    do not flag earlier sales. Sales that are not in the product's currency, or that predate its first version, cannot
    be compared and are excluded. A ``deviation`` of -0.2 means 20% below list price.
    """
    tables = open_tables(spark, data_dir)
    return find_list_price_deviations(
        tables.current(SALES), tables.versions(PRODUCT), year, tolerance_percent
    )
