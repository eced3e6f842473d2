"""Compare sketch estimates with exact results on edge-case rows and on cardinalities above sketch capacity."""

from collections import Counter, defaultdict

import pytest

from supplylake.functions.dates import BUSINESS_YEAR
from supplylake.marts import sketches
from tests.compare import query_layers


def assert_customer_estimates_close(estimates_df, sales_rows: list[tuple]) -> None:
    customers_by_group = defaultdict(list)
    for category, month, customer_id in sales_rows:
        for group in (
            ("category_month", category, month),
            ("category", category, None),
            ("month", None, month),
        ):
            customers_by_group[group].append(customer_id)
        customers_by_group["all", None, None].append(customer_id)
    actual = {tuple(row[:3]): row for row in estimates_df.collect()}
    assert {group: row.lines for group, row in actual.items()} == {
        group: len(ids) for group, ids in customers_by_group.items()
    }
    assert all(
        actual[group].customers == pytest.approx(len(set(ids)), rel=0.05, abs=2)
        for group, ids in customers_by_group.items()
    )


def test_distinct_customer_estimates_use_persisted_sketches(spark, odd_dir, lake):
    estimates_df = sketches.approx_distinct_customers(spark, odd_dir, lake.root)
    query = """
        SELECT category, date_trunc('month', order_date)::DATE, customer_id
        FROM demand_lines LEFT JOIN products USING (product_id) WHERE customer_id IS NOT NULL"""
    assert_customer_estimates_close(estimates_df, query_layers(query, odd_dir))
    assert all("buyer_sketches" in path for path in estimates_df.inputFiles())


@pytest.fixture(scope="module")
def many_sales(spark):
    """Return skewed sales: one product has a third of the rows, some have about 1%, and most appear once."""
    product_id_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 = 1 THEN -1 - id % 3 WHEN id % 50 = 2 THEN -5 ELSE id END"
    return spark.range(60_000, numPartitions=4).selectExpr(
        "id AS sales_id",
        f"string({product_id_expr}) AS product_id",
        "string(id % 41000) AS customer_id",
        "if(id % 7 = 0, NULL, 'web') AS channel_id",
        "make_date(2025, 1 + int(id % 2), 1) AS order_date",
        "1 AS qty",
        "1.0 AS unit_price",
        "0.0 AS discount_rate",
    )


def test_distinct_customer_estimates_are_accurate_at_high_cardinality(
    spark, many_sales
):
    products_df = spark.range(1).selectExpr("'0' AS product_id", "'tools' AS category")
    estimates_df = sketches.estimate_distinct_buyers(
        sketches.buyer_sketches(many_sales, products_df, BUSINESS_YEAR)
    )
    sales_rows = many_sales.selectExpr(
        "if(product_id = '0', 'tools', NULL)", "order_date", "customer_id"
    ).collect()
    assert_customer_estimates_close(estimates_df, sales_rows)


def assert_heavy_hitters_found(estimates_df, sales_rows: list[tuple]) -> None:
    exact_counts = Counter(map(tuple, sales_rows))
    channel_totals = Counter(channel_id for channel_id, _ in sales_rows)
    actual = {(row.channel_id, row.product_id): row for row in estimates_df.collect()}
    assert actual.keys() >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * channel_totals[key[0]]
    }
    for key, row in actual.items():
        assert row.channel_lines == channel_totals[key[0]]
        assert (
            abs(row.estimated_lines - exact_counts[key])
            <= 0.005 * row.channel_lines
            <= exact_counts[key]
        )


def test_finds_heavy_hitters_in_edge_case_rows(spark, odd_dir):
    sales_rows = query_layers("SELECT channel_id, product_id FROM sales", odd_dir)
    assert_heavy_hitters_found(
        sketches.approx_heavy_products(spark, odd_dir), sales_rows
    )


def test_finds_heavy_hitters_at_high_cardinality(many_sales):
    sales_rows = many_sales.select("channel_id", "product_id").collect()
    assert_heavy_hitters_found(
        sketches.find_heavy_hitter_products(many_sales), sales_rows
    )


def test_lead_time_quantiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    query = "SELECT route_id, date_trunc('month', order_date)::DATE, list(lead_days) FROM receipts GROUP BY ALL"
    lead_times_by_group = {
        (route_id, month): lead_times
        for route_id, month, lead_times in query_layers(query, odd_dir)
    }
    actual = sketches.approx_lead_time_quantiles(spark, odd_dir).collect()
    assert len(actual) == len(lead_times_by_group) > 0
    for route_id, month, receipt_count, *estimates in actual:
        lead_times = lead_times_by_group[route_id, month]
        assert receipt_count == len(lead_times) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lead_times
            assert (
                sum(lead_time < estimate for lead_time in lead_times) / receipt_count
                - 0.01
                <= quantile
            )
            assert (
                sum(lead_time <= estimate for lead_time in lead_times) / receipt_count
                + 0.01
                >= quantile
            )


@pytest.mark.parametrize(
    "report",
    [
        sketches.approx_distinct_customers,
        sketches.approx_heavy_products,
        sketches.approx_lead_time_quantiles,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
