"""Approximate aggregates from fixed-size, mergeable sketches, which need only one small shuffle at any scale."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PRODUCT, PURCHASING, SALES
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear, truncate_to_month
from supplylake.operators.joins import lookup
from supplylake.operators.trade import get_demand_lines, get_receipts
from supplylake.sources.lake import Lake, read_current_tables


def buyer_sketches(
    sales: DataFrame, products: DataFrame, year: BusinessYear, precision_bits: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of customers per category and month. The standard error is 0.8% at 14 bits."""
    demand_lines = get_demand_lines(sales, year).filter("customer_id IS NOT NULL")
    return (
        lookup(
            demand_lines,
            products.select("product_id", "category"),
            ["product_id"],
            spread_by="sales_id",
        )
        .groupBy(
            "category", *aliased_exprs(order_month=truncate_to_month("order_date"))
        )
        .agg(
            *aliased_exprs(
                lines="count(*)",
                buyers=f"hll_sketch_agg(customer_id, {precision_bits})",
            )
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge ``buyer_sketches`` output into estimates per category and month, category, month and overall."""
    return (
        sketches.cube("category", "order_month")
        .agg(
            *aliased_exprs(
                scope="array('category_month', 'category', 'month', 'all')[int(grouping_id())]",
                lines="sum(lines)",
                customers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
        .selectExpr("scope", "category", "order_month", "lines", "customers")
    )


def approx_distinct_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: BusinessYear = BUSINESS_YEAR,
) -> DataFrame:
    """Estimate distinct buyers by category and month, with totals, from mergeable HyperLogLog sketches.

    One sketch per category and month is stored, and all totals are merged from those alone. ``scope`` gives a row's
    aggregation level: ``category_month``, ``category``, ``month`` or ``all``. ``lines`` is exact; ``customers`` is
    typically within one or two percent.
    """
    sketches = buyer_sketches(
        *read_current_tables(spark, data_dir, SALES, PRODUCT), year
    )
    return estimate_distinct_buyers(
        Lake(spark, lake_dir).replace("marts", "buyer_sketches", sketches)
    )


def estimate_lead_time_quantiles(
    purchases: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate lead-time quantiles per route and month, with a relative rank error of at most ``1 / accuracy``."""
    quantiles_expr = f"percentile_approx(lead_days, array(0.5, 0.9, 0.99), {accuracy})"
    return (
        get_receipts(purchases)
        .groupBy(
            "route_id", *aliased_exprs(order_month=truncate_to_month("order_date"))
        )
        .agg(*aliased_exprs(receipts="count(*)", days=quantiles_expr))
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lead times of each route by order month.

    ``p50_days``, ``p90_days`` and ``p99_days`` are the 50th, 90th and 99th percentiles over the ``receipts``, with a
    rank error of at most 0.1%. Each value is an observed lead time, not an interpolation.
    """
    return estimate_lead_time_quantiles(
        *read_current_tables(spark, data_dir, PURCHASING)
    )


def find_heavy_hitter_products(sales: DataFrame) -> DataFrame:
    """Find each channel's most frequent products using a top-k sketch with 2,000 counters.

    The error is under 0.1% of a channel's lines, so a 0.75% threshold leaves a safe margin on both sides.
    """
    return (
        sales.groupBy("channel_id")
        .agg(
            *aliased_exprs(
                channel_lines="count(*)", frequent="approx_top_k(product_id, 200, 2000)"
            )
        )
        .selectExpr(
            "channel_id",
            "channel_lines",
            "inline(frequent) AS (product_id, estimated_lines)",
        )
        .filter("estimated_lines >= 0.0075 * channel_lines")
        .selectExpr("channel_id", "product_id", "channel_lines", "estimated_lines")
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter products in each sales channel's order lines.

    Every product with 1% or more of the ``channel_lines`` is reported, and none with less than 0.5%. Sales with a
    null channel form their own group.
    """
    return find_heavy_hitter_products(*read_current_tables(spark, data_dir, SALES))
