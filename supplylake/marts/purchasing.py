"""Purchasing marts: supplier performance, open orders, price variance, sourcing alternatives and the bullwhip effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.catalog import PRODUCT, PURCHASING, SALES
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear, truncate_to_month
from supplylake.functions.money import TOTAL_COST
from supplylake.operators.components import find_connected_components
from supplylake.operators.joins import lookup
from supplylake.operators.series import union_by_name
from supplylake.operators.trade import LEAD_DAYS_EXPR, get_demand_lines
from supplylake.scratch import materialize
from supplylake.sources.lake import read_current_tables

OVERDUE_DAYS = 30


def summarise_delivery_performance(purchases: DataFrame) -> DataFrame:
    """Compute delivery metrics per supplier and route in a single aggregation.

    The exact percentile needs little memory: it keeps one counter per distinct lead time, not one per receipt.
    """
    is_valid_receipt = "lead_days IS NOT NULL AND qty_ordered > 0 AND qty_received >= 0"
    purchase_lines = purchases.selectExpr(
        "*", f"{LEAD_DAYS_EXPR} AS lead_days", f"{is_valid_receipt} AS rated"
    )
    return purchase_lines.groupBy("supplier_id", "route_id").agg(
        *aliased_exprs(
            lines="count(*)",
            open_lines="count_if(receipt_date IS NULL)",
            receipts="count(lead_days)",
            mean_lead_days="avg(lead_days)",
            p90_lead_days="int(percentile_disc(0.9) WITHIN GROUP (ORDER BY lead_days))",
            fill_rate="sum(if(rated, least(qty_received, qty_ordered), NULL)) / sum(if(rated, qty_ordered, NULL))",
            in_full_rate="avg(if(rated, int(qty_received >= qty_ordered), NULL))",
        )
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fill rate and lead time metrics for each supplier and route.

    Lead times cover received lines only, and ``p90_lead_days`` is their 90th percentile. ``fill_rate`` is the share of
    ordered units received; over-delivery on one line does not offset a shortfall on another. ``in_full_rate`` is the
    share of lines received in full. A metric with no qualifying lines is null.
    """
    return summarise_delivery_performance(
        *read_current_tables(spark, data_dir, PURCHASING)
    )


def compute_month_end_backlog(
    purchases: DataFrame, year: BusinessYear, overdue_days: int = OVERDUE_DAYS
) -> DataFrame:
    """Aggregate the lines open at each month end. Lines closed in their order month are dropped before the explode."""
    return (
        purchases.filter("receipt_date IS NULL OR receipt_date > last_day(order_date)")
        .withColumn("month_end", F.explode(F.lit(year.month_ends)))
        .filter(
            "order_date <= month_end AND (receipt_date IS NULL OR receipt_date > month_end)"
        )
        .groupBy("month_end", "supplier_id", "purch_currency")
        .agg(
            *aliased_exprs(
                open_lines="count(*)",
                overdue_lines=f"count_if(datediff(month_end, order_date) > {overdue_days})",
                oldest_days="max(datediff(month_end, order_date))",
                open_value=f"sum({TOTAL_COST})",
            )
        )
    )


def open_order_aging(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    overdue_days: int = OVERDUE_DAYS,
) -> DataFrame:
    """Return the backlog of open purchase orders at each month end, with its value and age.

    One row per month end, supplier and currency with open lines. A line is open from its order date until the day
    before its receipt, and a partial receipt also closes it. It is overdue once it is older than ``overdue_days``.
    """
    return compute_month_end_backlog(
        *read_current_tables(spark, data_dir, PURCHASING), year, overdue_days
    )


def compute_price_variances(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compare spend with standard cost. Lines are aggregated per product before the join to the product master."""
    group_cols = ["supplier_id", "order_month", "purch_currency"]
    product_spend = (
        purchases.filter("qty_ordered IS NOT NULL AND unit_cost IS NOT NULL")
        .selectExpr("*", f"{truncate_to_month('order_date')} AS order_month")
        .groupBy(*group_cols, "product_id")
        .agg(
            *aliased_exprs(
                lines="count(*)", units="sum(qty_ordered)", spend=f"sum({TOTAL_COST})"
            )
        )
    )
    return (
        lookup(
            product_spend,
            products.select("product_id", "currency", "base_cost"),
            ["product_id"],
            "supplier_id",
        )
        .selectExpr(
            "*", "if(currency = purch_currency, units * base_cost, NULL) AS standard"
        )
        .groupBy(*group_cols)
        .agg(
            *aliased_exprs(
                lines="sum(lines)",
                spend="sum(spend)",
                compared_lines="sum(if(standard IS NULL, 0, lines))",
                standard_cost="sum(standard)",
                price_variance="sum(spend - standard)",
            )
        )
    )


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and its variance from standard cost per supplier, month and currency.

    ``standard_cost`` and ``price_variance`` cover only the ``compared_lines``, those purchased in the product's own
    currency; both are null if there are none. A positive variance means that spend exceeded standard cost.
    """
    return compute_price_variances(
        *read_current_tables(spark, data_dir, PURCHASING, PRODUCT)
    )


def find_supplier_groups(purchases: DataFrame) -> DataFrame:
    """Find the connected components of the graph of suppliers linked by shared products.

    Each supplier of a product is linked only to that product's smallest supplier id. This connects them with one edge
    per product-supplier pair, whereas linking them pairwise would be quadratic in the number of suppliers.
    """
    offers = (
        purchases.filter("supplier_id IS NOT NULL")
        .select("product_id", "supplier_id")
        .distinct()
    )
    product_stats = offers.groupBy("product_id").agg(
        *aliased_exprs(first_supplier="min(supplier_id)", suppliers="count(*)")
    )
    edges = materialize(
        lookup(offers, product_stats, ["product_id"], spread_by="supplier_id"), "links"
    )
    components = find_connected_components(edges, "supplier_id", "first_supplier").toDF(
        "supplier_id", "root"
    )
    suppliers = (
        edges.groupBy("supplier_id")
        .agg(
            *aliased_exprs(
                led_products="count_if(supplier_id = first_supplier)",
                sole_products="count_if(suppliers = 1)",
            )
        )
        .join(components, "supplier_id", "left")
        .selectExpr("*", "coalesce(root, supplier_id) AS group_id")
    )
    groups = suppliers.groupBy("group_id").agg(
        *aliased_exprs(group_suppliers="count(*)", group_products="sum(led_products)")
    )
    return lookup(suppliers, groups, ["group_id"], spread_by="supplier_id").selectExpr(
        "supplier_id", *groups.columns, "sole_products"
    )


def sourcing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers that are transitively connected by shared products, to identify alternative sources.

    One row per supplier. ``group_id`` is the smallest supplier id in the group, and an unconnected supplier forms its
    own group. ``sole_products`` counts the single-sourced products, which are at risk if this supplier fails.
    """
    return find_supplier_groups(*read_current_tables(spark, data_dir, PURCHASING))


def compare_supplier_offers(purchases: DataFrame) -> DataFrame:
    """Compare each supplier of a product with all of its suppliers, using an aggregate and a join instead of a window."""
    join_keys = ["product_id", "purch_currency"]
    offers = (
        purchases.filter(
            "supplier_id IS NOT NULL AND purch_currency IS NOT NULL AND qty_ordered > 0 AND unit_cost > 0"
        )
        .groupBy(*join_keys, "supplier_id")
        .agg(
            *aliased_exprs(
                lines="count(*)",
                units="sum(qty_ordered)",
                mean_unit_cost=f"double(sum({TOTAL_COST})) / sum(qty_ordered)",
                mean_lead_days=f"avg({LEAD_DAYS_EXPR})",
            )
        )
    )
    product_stats = offers.groupBy(*join_keys).agg(
        *aliased_exprs(
            all_units="sum(units)",
            lowest_cost="min(mean_unit_cost)",
            main_supplier="min_by(supplier_id, struct(-units, supplier_id))",
        )
    )
    return lookup(offers, product_stats, join_keys, spread_by="supplier_id").selectExpr(
        *offers.columns,
        "units / all_units AS unit_share",
        "mean_unit_cost / lowest_cost - 1 AS cost_premium",
        "supplier_id = main_supplier AS is_main",
    )


def product_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's suppliers with their volume share, lead time and cost premium over the cheapest supplier.

    One row per product, currency and supplier, based on lines with a positive quantity and cost. ``cost_premium`` is 0
    for the cheapest supplier and 0.1 for one that costs 10% more. ``is_main`` marks the supplier with the most units.
    """
    return compare_supplier_offers(*read_current_tables(spark, data_dir, PURCHASING))


def compute_bullwhip_ratios(
    sales: DataFrame, purchases: DataFrame, year: BusinessYear
) -> DataFrame:
    """Divide each product's weekly order variance by its demand variance, without materialising rows for empty weeks."""
    combined_lines = union_by_name(
        get_demand_lines(sales, year).select("product_id", "order_date", "qty"),
        purchases.filter("qty_ordered > 0").select(
            "product_id", "order_date", "qty_ordered"
        ),
    )

    def variance_expr(column: str) -> str:
        return f"({year.weeks} * sum(pow({column}, 2)) - pow(sum({column}), 2)) / {year.weeks**2}"

    return (
        combined_lines.filter(year.weeks_hold("order_date"))
        .groupBy("product_id", *aliased_exprs(week=year.week_index("order_date")))
        .agg(*aliased_exprs(sold="sum(qty)", ordered="sum(qty_ordered)"))
        .groupBy("product_id")
        .agg(
            *aliased_exprs(
                units_sold="sum(sold)",
                units_ordered="sum(ordered)",
                demand_variance=variance_expr("sold"),
                order_variance=variance_expr("ordered"),
            )
        )
        .filter("units_sold > 0 AND units_ordered > 0")
        .selectExpr("*", "try_divide(order_variance, demand_variance) AS ratio")
    )


def bullwhip_ratio(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Measure the bullwhip effect: how much purchase orders amplify demand variability.

    One row per product that was both sold and ordered in the year's full weeks. ``ratio`` is the variance of weekly
    units ordered divided by the variance of weekly units sold: 1 means no amplification, and higher values indicate
    order batching or overreaction to demand. It is null if demand is constant.
    """
    return compute_bullwhip_ratios(
        *read_current_tables(spark, data_dir, SALES, PURCHASING), year
    )
