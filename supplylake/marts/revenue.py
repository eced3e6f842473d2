"""Revenue by product, category and channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.catalog import PRODUCT, SALES
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear, truncate_to_month
from supplylake.functions.money import GROSS_REVENUE
from supplylake.operators.joins import join_null_safe, lookup
from supplylake.operators.running import add_running_aggregates
from supplylake.operators.series import union_by_name
from supplylake.operators.trade import get_demand_lines, with_net_revenue
from supplylake.operators.versions import build_version_history
from supplylake.scratch import materialize
from supplylake.sources.lake import read_current_tables, open_tables

ORDER_MONTH = truncate_to_month("order_date")

# The bit set in the ``rolled_up`` grouping ID when a row aggregates over the column.
ROLLUP_BITS = {"category": 4, "channel_id": 2, "order_month": 1}

# Target number of customer-level aggregate rows per task, which holds their subtotals in memory.
SUMS_PER_TASK = 100_000

TOP_N = 5

# Cumulative revenue thresholds, in percent, for classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def aggregate_revenue_by_product_month(
    sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by product and month before joining the product master, so best sellers do not skew the join."""
    monthly_sales = (
        with_net_revenue(sales)
        .groupBy("product_id", *aliased_exprs(order_month=ORDER_MONTH), "sale_currency")
        .agg(
            *aliased_exprs(
                lines="count(*)",
                units="sum(qty)",
                gross_revenue=f"sum({GROSS_REVENUE})",
                net_revenue="sum(net_revenue)",
            )
        )
    )
    return monthly_sales.join(products, "product_id", "left").selectExpr(
        "product_id",
        "order_month",
        "sale_currency",
        "product_name",
        "category",
        "lines",
        "units",
        "gross_revenue",
        "net_revenue",
    )


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines, units, gross and net revenue per product, month and currency, after all corrections.

    All current sales are included, even returns, so ``lines`` reconciles with the sales fact. Null dates and
    currencies form their own groups, and products missing from the product master have a null name and category.
    Gross revenue is before discounts.
    """
    return aggregate_revenue_by_product_month(
        *read_current_tables(spark, data_dir, SALES, PRODUCT)
    )


def aggregate_weekly_sales(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate the sales fact per week of the date dimension, first by product and then by category."""
    week_start_expr = "date_day - int((day_of_week + 6) % 7)"
    week_lookup = calendar.select(
        *aliased_exprs(
            order_date="date_day",
            week_start=week_start_expr,
            iso_year=f"bigint(year({week_start_expr} + 3))",
        ),
        "iso_week",
    )
    week_cols = ["week_start", "iso_year", "iso_week"]
    return (
        # Safe to broadcast: the date dimension has one row per day.
        sales.join(F.broadcast(week_lookup), "order_date", "left")
        .groupBy(*week_cols, "product_id", "sale_currency")
        .agg(
            *aliased_exprs(
                lines="count(*)", units="sum(qty)", net_revenue="sum(net_revenue)"
            )
        )
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy(*week_cols, "category", "sale_currency")
        .agg(
            *aliased_exprs(
                products="count(*)",
                lines="sum(lines)",
                units="sum(units)",
                net_revenue="sum(net_revenue)",
            )
        )
    )


def weekly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold, units and net revenue per ISO week, category and currency from the star schema.

    A week belongs to the ``iso_year`` of its Thursday. Sales dated outside the calendar are kept under a null week.
    """
    return aggregate_weekly_sales(
        *map(
            open_tables(spark, data_dir).table,
            ("fact_sales", "dim_date", "dim_product"),
        )
    )


def build_revenue_cube(
    sales: DataFrame, products: DataFrame, sums_per_task: int = SUMS_PER_TASK
) -> DataFrame:
    """Aggregate revenue over all eight grouping sets of category, channel and month, identified by ``rolled_up``.

    A plain cube with a distinct count would shuffle every line eight times. Instead, sales are pre-aggregated to at
    most one row per customer and output cell, repartitioned by customer once, and reduced to one row per customer and
    subtotal within each partition. The partition count is derived from the pre-aggregated row count, so more
    customers mean more tasks rather than larger ones.
    """
    sales_lines = lookup(
        with_net_revenue(sales),
        products.select("product_id", "category"),
        ["product_id"],
        spread_by="sales_id",
    )
    agg_exprs = aliased_exprs(lines="sum(lines)", net_revenue="sum(net_revenue)")
    grouping_exprs = {
        column: f"if(rolled_up & {bit} = 0, {column}, NULL)"
        for column, bit in ROLLUP_BITS.items()
    }
    lines_with_month = sales_lines.selectExpr(
        "*", f"{ORDER_MONTH} AS order_month", "1L AS lines"
    )
    customer_totals = materialize(
        lines_with_month.groupBy("customer_id", "sale_currency", *ROLLUP_BITS).agg(
            *agg_exprs
        ),
        "customer-sums",
    )
    num_partitions = max(
        customer_totals.count() // sums_per_task + 1,
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        customer_totals.repartition(num_partitions, "customer_id")
        .selectExpr(
            "*", f"explode(sequence(0, {sum(ROLLUP_BITS.values())})) AS rolled_up"
        )
        .groupBy(
            "customer_id",
            "sale_currency",
            "rolled_up",
            *aliased_exprs(**grouping_exprs),
        )
        .agg(*agg_exprs)
        .groupBy("sale_currency", "rolled_up", *ROLLUP_BITS)
        .agg(
            *aliased_exprs(
                lines="sum(lines)",
                customers="count(customer_id)",
                net_revenue="sum(net_revenue)",
            )
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and exact customer counts by category, channel and month with all subtotals, per currency.

    Rolled-up columns are null. The ``rolled_up`` bitmask distinguishes them from nulls in the data: 4 for all
    categories, 2 for all channels and 1 for all months, so 0 is the finest grain and 7 a currency's grand total.
    """
    return build_revenue_cube(*read_current_tables(spark, data_dir, SALES, PRODUCT))


def rank_best_sellers(
    sales: DataFrame, products: DataFrame, year: BusinessYear, places: int = TOP_N
) -> DataFrame:
    """Rank products by net revenue within each category, month and currency.

    Each task keeps only its local top N before the shuffle; the group totals for the shares are aggregated separately.
    """
    group_cols = ["category", "order_month", "sale_currency"]
    product_revenue = (
        get_demand_lines(sales, year)
        .groupBy("product_id", *aliased_exprs(order_month=ORDER_MONTH), "sale_currency")
        .agg(*aliased_exprs(net_revenue="sum(net_revenue)"))
        .filter("net_revenue > 0")
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY net_revenue DESC, product_id)"
    top_products = product_revenue.selectExpr("*", f"{rank_expr} AS place").filter(
        f"place <= {places}"
    )
    group_totals = product_revenue.groupBy(*group_cols).agg(
        *aliased_exprs(total="sum(net_revenue)")
    )
    return join_null_safe(top_products, group_totals, group_cols).selectExpr(
        *group_cols,
        "place",
        "product_id",
        "net_revenue",
        "double(net_revenue) / double(total) AS revenue_share",
    )


def top_products_per_category(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    places: int = TOP_N,
) -> DataFrame:
    """Return the top products by revenue in each category, month and currency, with their revenue share.

    Products are ranked by the net revenue of their demand lines, if that is positive, and ties go to the smaller id.
    ``revenue_share`` is relative to all ranked products, not only the top ``places``.
    """
    return rank_best_sellers(
        *read_current_tables(spark, data_dir, SALES, PRODUCT), year, places
    )


def assign_abc_classes(
    sales: DataFrame,
    year: BusinessYear,
    a_percent: int = CLASS_A_PERCENT,
    b_percent: int = CLASS_B_PERCENT,
) -> DataFrame:
    """Classify products by the cumulative revenue ranked above them. Each currency is ranked across many tasks."""
    product_revenue = (
        get_demand_lines(sales, year)
        .filter("sale_currency IS NOT NULL")
        .groupBy("sale_currency", "product_id")
        .agg(*aliased_exprs(net_revenue="sum(net_revenue)", products="1L"))
        .filter("net_revenue > 0")
    )
    ranked = add_running_aggregates(
        product_revenue,
        ["sale_currency"],
        ["-net_revenue", "product_id"],
        sums=["net_revenue", "products"],
    )
    scaled_preceding_revenue = "(running_net_revenue - net_revenue) * 100"
    return ranked.selectExpr(
        "sale_currency",
        "product_id",
        "net_revenue",
        "running_products AS place",
        "double(running_net_revenue) / double(total_net_revenue) AS cumulative_share",
        f"""CASE
            WHEN {scaled_preceding_revenue} < total_net_revenue * {a_percent} THEN 'A'
            WHEN {scaled_preceding_revenue} < total_net_revenue * {b_percent} THEN 'B'
            ELSE 'C' END AS abc_class""",
    )


def abc_segmentation(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    a_percent: int = CLASS_A_PERCENT,
    b_percent: int = CLASS_B_PERCENT,
) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of each currency's revenue.

    One row per currency and product with positive revenue from demand lines; ``place`` 1 has the highest revenue, and
    ties go to the smaller id. A product is class A if those ranked above it account for less than ``a_percent`` of
    revenue, and class B if less than ``b_percent``, so the product that crosses a threshold gets the higher class.
    """
    return assign_abc_classes(
        *read_current_tables(spark, data_dir, SALES), year, a_percent, b_percent
    )


def compute_restatements(sale_versions: DataFrame, days_to_close: int = 7) -> DataFrame:
    """Aggregate, per month, the sale versions valid at month-end close and those valid now.

    Each version carries its ``replaced_at`` timestamp, so both are computed in one pass without replaying any month.
    """
    close_timestamp = f"CAST(date_add(add_months({ORDER_MONTH}, 1), {days_to_close}) AS TIMESTAMP_NTZ)"
    versions = with_net_revenue(
        build_version_history(sale_versions, SALES.key, SALES.attributes)
    ).selectExpr(
        "*",
        f"ingestion_timestamp < {close_timestamp} AND coalesce(replaced_at >= {close_timestamp}, true) AS is_closed",
        "replaced_at IS NULL AS is_final",
    )
    return (
        versions.filter(
            f"{SALES.is_live} AND order_date IS NOT NULL AND (is_closed OR is_final)"
        )
        .groupBy(*aliased_exprs(order_month=ORDER_MONTH), "sale_currency")
        .agg(
            *aliased_exprs(
                closed_lines="count_if(is_closed)",
                final_lines="count_if(is_final)",
                closed_revenue="coalesce(sum(if(is_closed, net_revenue, NULL)), 0)",
                final_revenue="coalesce(sum(if(is_final, net_revenue, NULL)), 0)",
            )
        )
        .selectExpr("*", "final_revenue - closed_revenue AS restated_by")
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue as of its close with the figure after late-arriving and corrected lines.

    One row per month and currency. A month closes at the start of the 8th of the next month. A correction may move a
    sale to another month or currency, or delete it; ``restated_by`` is the final minus the closed revenue.
    """
    return compute_restatements(open_tables(spark, data_dir).versions(SALES))


def decompose_monthly_revenue_change(
    sales: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Decompose each category's month-over-month revenue change. Sales are pre-aggregated by product and month."""
    key_cols = ["product_id", "sale_currency"]
    monthly_sales = (
        get_demand_lines(sales, year)
        .filter("net_revenue IS NOT NULL AND sale_currency IS NOT NULL")
        .groupBy(*key_cols, *aliased_exprs(order_month=ORDER_MONTH))
        .agg(*aliased_exprs(units="sum(qty)", revenue="sum(net_revenue)"))
    )
    previous_month_sales = monthly_sales.selectExpr(
        *key_cols,
        "add_months(order_month, 1) AS order_month",
        "units AS old_units",
        "revenue AS old_revenue",
    )
    month_over_month = (
        union_by_name(monthly_sales, previous_month_sales)
        .groupBy(*key_cols, "order_month")
        .agg(
            *aliased_exprs(
                **{
                    column: f"sum({column})"
                    for column in ("units", "revenue", "old_units", "old_revenue")
                }
            )
        )
        .filter("month(order_month) > 1")
    )
    bridge_exprs = {
        "previous_revenue": "old_revenue",
        "volume_effect": "(units - old_units) * double(old_revenue) / old_units",
        "price_effect": "double(revenue * old_units - old_revenue * units) / old_units",
        "gained_revenue": "if(old_units IS NULL, revenue, NULL)",
        "lost_revenue": "if(units IS NULL, old_revenue, NULL)",
        "net_revenue": "revenue",
    }
    return (
        month_over_month.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("category", "sale_currency", "order_month")
        .agg(
            *aliased_exprs(
                **{
                    name: f"coalesce(sum({expr}), 0)"
                    for name, expr in bridge_exprs.items()
                }
            )
        )
    )


def revenue_bridge(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Attribute each category's month-over-month revenue change to volume, price and assortment.

    One row per category, currency and month from February on. For products sold in both months, ``volume_effect``
    values the change in units at the previous net price and ``price_effect`` is the remainder. ``gained_revenue`` and
    ``lost_revenue`` come from products sold in only one of the months. Together they reconcile ``previous_revenue``
    to ``net_revenue``.
    """
    return decompose_monthly_revenue_change(
        *read_current_tables(spark, data_dir, SALES, PRODUCT), year
    )
