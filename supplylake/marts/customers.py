"""Customer analytics: RFM scoring, market basket analysis and cohort retention."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import SALES
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.operators.joins import salted_join
from supplylake.operators.pairs import find_frequent_pairs
from supplylake.operators.running import compute_distribution, quantile_expr
from supplylake.operators.trade import get_demand_lines
from supplylake.scratch import materialize
from supplylake.sources.lake import read_current_tables

# The expression each score ranks customers by; higher is better.
RFM_SCORE_EXPRS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_days",
    "value_score": "net_revenue",
}

MIN_PAIR_SUPPORT = 3


def compute_rfm_scores(
    sales: DataFrame, year: BusinessYear, num_buckets: int = 5
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for the customers in each currency.

    A score is one plus the number of the currency's exact quantile boundaries that the customer exceeds. This gives
    equal values equal scores and avoids a ranking window over all customers.
    """
    customers = materialize(
        get_demand_lines(sales, year)
        .filter(
            "customer_id IS NOT NULL AND sale_currency IS NOT NULL AND net_revenue IS NOT NULL"
        )
        .groupBy("sale_currency", "customer_id")
        .agg(
            *aliased_exprs(
                recency_days=f"datediff(DATE'{year.last_day}', max(order_date))",
                order_days="int(count(DISTINCT order_date))",
                net_revenue="sum(net_revenue)",
            )
        ),
        "customers",
    )
    stack_args = ", ".join(
        f"'{score}', CAST({measure} AS DECIMAL(38, 6))"
        for score, measure in RFM_SCORE_EXPRS.items()
    )
    unpivoted = customers.selectExpr(
        "sale_currency",
        f"stack({len(RFM_SCORE_EXPRS)}, {stack_args}) AS (score, measure)",
    )

    def build_bounds_expr(score: str) -> str:
        measure = f"if(score = '{score}', measure, NULL)"
        return f"array({', '.join(quantile_expr(measure, bucket, num_buckets) for bucket in range(1, num_buckets))})"

    bounds = (
        compute_distribution(unpivoted, ["sale_currency", "score"], "measure")
        .groupBy("sale_currency")
        .agg(
            *aliased_exprs(
                **{
                    f"{score}_bounds": build_bounds_expr(score)
                    for score in RFM_SCORE_EXPRS
                }
            )
        )
    )
    return salted_join(
        customers, bounds, ["sale_currency"], spread_by="customer_id"
    ).selectExpr(
        *customers.columns,
        *(
            f"1 + size(filter({score}_bounds, bound -> {measure} > bound)) AS {score}"
            for score, measure in RFM_SCORE_EXPRS.items()
        ),
    )


def customer_value(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Report customer scores from 1 to 5 for recency, frequency and monetary value.

    One row per currency and customer with priced demand lines. ``recency_days`` counts the days from the last order
    to year end, and ``order_days`` counts the days with an order. Each score is the customer's quintile within the
    currency, with 5 the best. Tied customers all get the lowest quintile that they span.
    """
    return compute_rfm_scores(*read_current_tables(spark, data_dir, SALES), year)


def find_frequent_product_pairs(
    sales: DataFrame, year: BusinessYear, min_together: int = MIN_PAIR_SUPPORT
) -> DataFrame:
    """Count baskets per product and per frequent pair. Large baskets are handled in ``operators/pairs.py``."""
    basket_items = materialize(
        get_demand_lines(sales, year)
        .filter("customer_id IS NOT NULL")
        .selectExpr(
            "concat(CAST(order_date AS STRING), customer_id) AS basket",
            "product_id AS item",
        )
        .distinct(),
        "baskets",
    )
    support = basket_items.groupBy("item").agg(*aliased_exprs(baskets="count(*)"))
    return (
        find_frequent_pairs(basket_items, min_together)
        .join(support.toDF("item_a", "baskets_a"), "item_a")
        .join(support.toDF("item_b", "baskets_b"), "item_b")
        .withColumn(
            "all_baskets", basket_items.selectExpr("count(DISTINCT basket)").scalar()
        )
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "together",
            "baskets_a",
            "baskets_b",
            "double(together) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def product_affinity(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    min_together: int = MIN_PAIR_SUPPORT,
) -> DataFrame:
    """Report products that are frequently bought together, so they can be stocked and planned together.

    A basket is everything one customer ordered on one day. There is one row per product pair that shares at least
    ``min_together`` baskets, with the smaller id first. ``lift`` is the ratio of observed to expected co-occurrences,
    and is about 1 for products that are bought independently.
    """
    return find_frequent_product_pairs(
        *read_current_tables(spark, data_dir, SALES), year, min_together
    )


def compute_cohort_activity(sales: DataFrame, year: BusinessYear) -> DataFrame:
    """Count each cohort's active customers per month.

    Each customer is reduced to a 12-bit mask of the months with an order. After that single shuffle there are at most
    4,095 distinct masks to count, regardless of the number of customers.
    """
    mask_counts = (
        get_demand_lines(sales, year)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *aliased_exprs(
                first_month="min(month(order_date))",
                months="bit_or(shiftleft(1, month(order_date)))",
            )
        )
        .groupBy("first_month", "months")
        .agg(*aliased_exprs(customers="count(*)"))
    )
    return (
        mask_counts.selectExpr("*", "explode(sequence(first_month, 12)) AS month")
        .groupBy(
            *aliased_exprs(
                cohort_month=f"make_date({year.number}, first_month, 1)",
                months_since="month - first_month",
            )
        )
        .agg(
            *aliased_exprs(
                cohort_customers="sum(customers)",
                active_customers="sum(customers * getbit(months, month))",
            )
        )
        .selectExpr("*", "active_customers / cohort_customers AS retention")
    )


def customer_cohorts(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Report monthly retention for customer cohorts, grouped by month of first order.

    One row per cohort and month from the cohort's first month to December, including months with no active customers.
    Only orders within the year are considered, so the January cohort also includes pre-existing customers.
    """
    return compute_cohort_activity(*read_current_tables(spark, data_dir, SALES), year)
