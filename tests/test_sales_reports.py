"""Test revenue, customer, pricing and demand reports on small inputs with hand-computed results."""

from datetime import date
from decimal import Decimal
from functools import partial
from random import Random
from statistics import fmean

from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.marts import customers, demand, forecasts, pricing, revenue
from tests.compare import assert_rows_equal, get_physical_plan
from tests.samples import SECOND, load, monday_of_week, make_product, make_sale

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def make_weekly_sales(product_id: str, quantities) -> list[dict]:
    """Build one sale per quantity, dated on consecutive Mondays starting with the first full week."""
    return [
        make_sale(
            f"{product_id} {week}",
            product_id,
            order_date=str(monday_of_week(week)),
            qty=str(qty),
        )
        for week, qty in enumerate(quantities)
    ]


def make_sales_with_revenues(revenues: dict[str, int]) -> list[dict]:
    return [
        make_sale(product_id, product_id, unit_price=str(amount))
        for product_id, amount in revenues.items()
    ]


def test_monthly_revenue_nets_returns_and_keeps_incomplete_sales(run_on):
    sales = [
        make_sale("discounted", qty="2", discount_rate="0.25"),
        make_sale("returned", qty="-1"),
        make_sale("incomplete", "9", order_date=None, unit_price=None),
    ]
    assert_rows_equal(
        run_on(
            revenue.monthly_product_revenue,
            sales_feed=sales,
            product_feed=[make_product("1")],
        ),
        [
            ("1", JANUARY, "EUR", "Bolt", "tools", 2, 1, 10, 5),
            ("9", None, "EUR", None, None, 1, 1, None, None),
        ],
    )


def test_abc_class_thresholds_are_inclusive(run_on):
    segments_df = run_on(
        revenue.abc_segmentation,
        sales_feed=make_sales_with_revenues({"1": 80, "2": 15, "3": 5, "free": 0}),
    )
    assert_rows_equal(
        segments_df.select("product_id", "place", "cumulative_share", "abc_class"),
        [("1", 1, 0.8, "A"), ("2", 2, 0.95, "B"), ("3", 3, 1.0, "C")],
    )


def test_rollup_distinguishes_subtotals_from_nulls_and_counts_distinct_customers(
    run_on,
):
    rollup_df = run_on(
        revenue.revenue_rollup,
        sales_feed=[make_sale("a"), make_sale("b", channel_id=None)],
    )
    assert_rows_equal(
        rollup_df.filter("rolled_up IN (5, 7)").select(
            "rolled_up", "channel_id", "lines", "customers"
        ),
        [(5, "web", 1, 1), (5, None, 1, 1), (7, None, 2, 1)],
    )


def test_top_products_break_ties_lexicographically_and_report_share_of_category_total(
    run_on,
):
    top_two_report = partial(revenue.top_products_per_category, places=2)
    top_products_df = run_on(
        top_two_report,
        sales_feed=make_sales_with_revenues({"9": 30, "10": 30, "2": 40}),
    )
    assert_rows_equal(
        top_products_df.select("place", "product_id", "revenue_share"),
        [(1, "2", 0.4), (2, "10", 0.3)],
    )


def test_revenue_is_restated_by_records_loaded_after_month_close(run_on):
    february_10_load = load(5)
    sales = [
        make_sale("moved"),
        make_sale("moved", at=february_10_load, order_date="2025-02-02"),
        make_sale("late", at=february_10_load, qty="3"),
    ]
    assert_rows_equal(
        run_on(revenue.revenue_restatement, sales_feed=sales),
        [(JANUARY, "EUR", 1, 1, 10, 30, 20), (FEBRUARY, "EUR", 1, 1, 10, 10, 0)],
    )


def test_revenue_bridge_reconciles_month_over_month_change(run_on):
    sales = [
        make_sale("before", qty="2"),
        make_sale("dearer", order_date="2025-02-01", qty="3", unit_price="12"),
        make_sale("dropped", "2"),
        make_sale("launched", "3", order_date="2025-02-28", unit_price="7"),
    ]
    assert_rows_equal(
        run_on(revenue.revenue_bridge, sales_feed=sales).drop(
            "category", "sale_currency"
        ),
        [(FEBRUARY, 30, 10.0, 6.0, 7, 10, 43), (MARCH, 43, 0.0, 0.0, 0, 43, 0)],
    )


def test_tied_customers_get_the_same_score(run_on):
    spend_by_customer = {"a": "10", "b": "10", "c": "30", "d": "40", "e": "50"}
    sales = [
        make_sale(customer_id, customer_id=customer_id, unit_price=amount)
        for customer_id, amount in spend_by_customer.items()
    ]
    assert_rows_equal(
        run_on(customers.customer_value, sales_feed=sales).select(
            "customer_id", "recency_score", "value_score"
        ),
        [("a", 1, 1), ("b", 1, 1), ("c", 1, 3), ("d", 1, 4), ("e", 1, 5)],
    )


def test_product_affinity_deduplicates_basket_items_and_excludes_anonymous_sales(
    run_on,
):
    baskets = {"c1": "112", "c2": "12", "c3": "12", "c4": "13", "c5": "3", None: "12"}
    sales = [
        make_sale(f"{customer_id} {line_number}", product_id, customer_id=customer_id)
        for customer_id, basket in baskets.items()
        for line_number, product_id in enumerate(basket)
    ]
    assert_rows_equal(
        run_on(customers.product_affinity, sales_feed=sales),
        [("1", "2", 3, 4, 3, 1.25)],
    )


def test_cohorts_include_months_with_zero_retention(run_on):
    orders = [
        ("c1", "2025-10-01"),
        ("c1", "2025-12-31"),
        ("c2", "2025-10-31"),
        ("c3", "2025-12-01"),
    ]
    sales = [
        make_sale(customer_id + day, customer_id=customer_id, order_date=day)
        for customer_id, day in orders
    ]
    october = date(2025, 10, 1)
    december = date(2025, 12, 1)
    assert_rows_equal(
        run_on(customers.customer_cohorts, sales_feed=sales),
        [
            (october, 0, 2, 2, 1.0),
            (october, 1, 2, 0, 0.0),
            (october, 2, 2, 1, 0.5),
            (december, 0, 1, 1, 1.0),
        ],
    )


def test_constant_revenue_gives_price_elasticity_of_minus_one(run_on):
    prices = range(1, 9)
    elastic_sales = make_weekly_sales("elastic", [840 // price for price in prices])
    sales = [
        sale | {"unit_price": str(price)} for sale, price in zip(elastic_sales, prices)
    ] + make_weekly_sales("same price", prices)
    elasticity_df = run_on(pricing.price_elasticity, sales_feed=sales)
    assert_rows_equal(
        elasticity_df.select("product_id", "weeks", "elasticity", "r_squared"),
        [("elastic", 8, -1.0, 1.0)],
    )


def test_price_deviation_uses_list_price_as_of_order_date(run_on):
    product_versions = [
        make_product("1", base_price="10"),
        make_product("1", SECOND, base_price="20"),
    ]
    sales = [
        make_sale("before any list", unit_price="99"),
        make_sale("just within", order_date="2025-01-12", unit_price="11"),
        make_sale("old price", order_date="2025-01-13"),
        make_sale("other currency", order_date="2025-01-13", sale_currency="USD"),
    ]
    deviations_df = run_on(
        pricing.list_price_deviations, sales_feed=sales, product_feed=product_versions
    )
    assert_rows_equal(
        deviations_df.select("sales_id", "list_price", "deviation"),
        [("old price", Decimal(20), -0.5)],
    )


def test_daily_series_fills_missing_dates_and_averages_only_full_windows(run_on):
    series_df = run_on(
        demand.daily_demand_series, sales_feed=[make_sale("s", qty="14")]
    )
    metrics_by_date = {row.date_day: tuple(row)[2:] for row in series_df.collect()}
    assert sorted(metrics_by_date) == BUSINESS_YEAR.dates
    assert [metrics_by_date[date(2025, 1, day)] for day in (2, 3, 7, 10, 28)] == [
        (0, None, None, None),
        (14, None, None, 0),
        (0, 2.0, None, 4),
        (0, 0.0, None, 7),
        (0, 0.0, 0.5, 25),
    ]


def test_demand_exactly_at_variability_threshold_is_classified_as_variable(run_on):
    sales = (
        make_weekly_sales("even", [1] * 51)
        + make_weekly_sales("wild", [1, 99] * 25)
        + make_weekly_sales("once", [5])
        + make_weekly_sales("edge", [3, 17])
    )
    patterns_df = run_on(
        demand.demand_patterns, sales_feed=[*sales, make_sale("before the first week")]
    )
    assert_rows_equal(
        patterns_df.select("product_id", "pattern"),
        [
            ("even", "smooth"),
            ("wild", "erratic"),
            ("once", "intermittent"),
            ("edge", "lumpy"),
        ],
    )


def test_seasonality_adjusts_for_month_length_in_leap_year(run_on):
    leap_year_report = partial(demand.demand_seasonality, year=BusinessYear(2028))
    seasonality_df = run_on(
        leap_year_report,
        sales_feed=[make_sale("on a Tuesday", order_date="2028-02-29")],
    )
    assert seasonality_df.count() == 19
    assert_rows_equal(
        seasonality_df.filter("units > 0"),
        [(None, "month", 2, 1, 366 / 29), (None, "weekday", 2, 1, 366 / 52)],
    )


def test_outlier_week_is_capped_at_five_median_absolute_deviations(run_on):
    sales = make_weekly_sales(
        "1", [40, 11, 12, *[10, 11, 12] * 16]
    ) + make_weekly_sales("mostly idle", [40])
    assert_rows_equal(
        run_on(demand.demand_outliers, sales_feed=sales),
        [("1", monday_of_week(0), 40, 11, 1, 16)],
    )


def test_special_events_detect_peak_and_holiday_but_ignore_noise_and_bulk_order(run_on):
    rng = Random(3)
    peak_date = date(2025, 7, 4)
    holiday_date = date(2025, 12, 25)
    sale_probabilities = dict.fromkeys(BUSINESS_YEAR.dates, 0.3) | {
        peak_date: 0.95,
        holiday_date: 0,
    }
    sales = [
        make_sale(
            f"{day} {product_index}",
            str(product_index),
            order_date=str(day),
            qty=str(rng.choice([1, 1, 2, 5, 30])),
        )
        for day, probability in sale_probabilities.items()
        for product_index in range(150)
        if rng.random() < probability
    ]
    events_df = run_on(
        demand.special_event_days,
        sales_feed=[*sales, make_sale("bulk", order_date="2025-03-03", qty="9000")],
    )
    assert_rows_equal(
        events_df.select("date_day", "event"),
        [(peak_date, "peak"), (holiday_date, "dip")],
    )


def test_longer_moving_averages_have_larger_bias_on_rising_demand(run_on):
    backtest_df = run_on(
        forecasts.forecast_backtest, sales_feed=make_weekly_sales("1", range(1, 52))
    )
    assert_rows_equal(
        backtest_df.select("method", "bias"),
        [("last_week", -1.0), ("mean_4", -2.5), ("mean_13", -7.0)],
    )


def test_weighted_sum_forecast_matches_recursive_exponential_smoothing(run_on):
    rng = Random(8)
    daily_units = [rng.choice([0, 0, 3, 20]) for _ in BUSINESS_YEAR.dates]
    level, trend = fmean(daily_units[:7]), 0.0
    seasonal_effects = [qty - level for qty in daily_units[:7]]
    for day in range(7, 365):
        error = daily_units[day] - level - trend - seasonal_effects[day % 7]
        level, trend = level + trend + 0.1 * error, trend + 0.002 * error
        seasonal_effects[day % 7] += 0.05 * error

    sales = [
        make_sale(str(day), order_date=str(day), qty=str(qty))
        for day, qty in zip(BUSINESS_YEAR.dates, daily_units)
    ]
    assert_rows_equal(
        run_on(forecasts.seasonal_smoothing_forecast, sales_feed=sales),
        [
            (
                "1",
                date(2026, 1, day),
                max(level + day * trend + seasonal_effects[(364 + day) % 7], 0.0),
            )
            for day in range(1, 15)
        ],
    )


def test_intermittent_forecast_smooths_demand_size_and_interval_separately(run_on):
    sales = [
        make_sale("a", order_date="2025-01-10", qty="10"),
        make_sale("b", order_date="2025-01-30", qty="20"),
    ]
    assert_rows_equal(
        run_on(forecasts.intermittent_demand_forecast, sales_feed=sales),
        [("1", 2, 11.0, 11.0, 0.95)],
    )


def test_revenue_cube_partition_count_scales_with_customer_count(extracts, spark):
    orders = [("c1", "web", 1), ("c1", "web", 2), ("c1", None, 2), (None, "web", 1)]
    orders += [(f"other{i}", "web", 2) for i in range(20)]
    sales = [
        make_sale(
            f"s{i}",
            customer_id=customer_id,
            channel_id=channel_id,
            order_date=f"2025-0{month}-01",
        )
        for i, (customer_id, channel_id, month) in enumerate(orders)
    ]
    tables = extracts(sales_feed=sales)
    cube_df = revenue.build_revenue_cube(
        tables.table("silver_sales"), tables.table("silver_product"), sums_per_task=2
    )
    assert (
        f", {max(13, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in get_physical_plan(cube_df)
    )
    channel_subtotals = [(5, "web", None, 23, 21), (5, None, None, 1, 1)]
    assert_rows_equal(
        cube_df.filter("rolled_up > 4").selectExpr(
            "rolled_up", "channel_id", "month(order_month)", "lines", "customers"
        ),
        [
            *channel_subtotals,
            (6, None, 1, 2, 1),
            (6, None, 2, 22, 21),
            (7, None, None, 24, 21),
        ],
    )
