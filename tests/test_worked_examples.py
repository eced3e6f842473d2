"""Test reports on nulls, ties and boundary values, using small inputs with hand-computed results."""

from datetime import date, datetime
from random import Random
from statistics import fmean, median

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from supplylake.audits import loads, operations
from supplylake.marts import inventory, pricing, purchasing, revenue, videos
from supplylake.marts.reconciled_plan import forecast_reconciliation
from supplylake.marts.stockout_causes import stockout_causes
from supplylake.plans.daily import DAILY_TASKS
from tests.compare import assert_rows_equal
from tests.samples import (
    FIRST,
    SECOND,
    THIRD,
    make_comment,
    monday_of_week,
    make_product,
    make_purchase,
    make_receipt,
    make_sale,
    make_stock,
)
from tests.test_audits import attempt
from tests.test_sales_reports import make_weekly_sales


def test_extra_and_missing_columns_are_reported_as_schema_drift(spark, extracts):
    input_dir = extracts(sales_feed=[make_sale("a"), make_sale("b")]).root.removeprefix(
        "file:"
    )
    drifted_table = (
        pq.read_table(f"{input_dir}/sales_feed.parquet")
        .drop("qty")
        .append_column("promo", pa.array([1, None]))
    )
    pq.write_table(drifted_table, f"{input_dir}/sales_feed.parquet")
    expected = [
        ("sales", "2025-01-06", "absent", "qty", 2),
        ("sales", "2025-01-06", "extra", "promo", 2),
    ]
    assert_rows_equal(loads.payload_drift(spark, input_dir), expected)


def test_killed_run_is_reported_as_incomplete(run_on):
    run_log = [attempt("whole", task, 1) for task in DAILY_TASKS] + [
        attempt("killed", "ingest_sales", 1)
    ]
    outcomes_df = run_on(operations.run_outcomes, run_log=run_log).select(
        "run_id", "outcome"
    )
    assert_rows_equal(outcomes_df, [("whole", "success"), ("killed", "incomplete")])


def test_lineage_breaks_timestamp_ties_by_later_date_and_reports_deleting_batch(run_on):
    same_timestamp_load = THIRD | {"ingestion_timestamp": FIRST["ingestion_timestamp"]}
    sales = [
        make_sale("tie"),
        make_sale("tie", at=same_timestamp_load),
        make_sale("gone"),
        make_sale("gone", None, SECOND),
        make_sale(None),
    ]
    lineage_df = run_on(
        loads.record_lineage, sales_feed=sales, product_feed=[make_product(None)]
    )
    assert_rows_equal(
        lineage_df.select("record_id", "batch_id", "versions", "is_live"),
        [
            ("tie", "weekly-2", 2, True),
            ("gone", "weekly-1", 2, False),
            (None, "weekly-0", 1, True),
        ],
    )


def test_gap_fill_forward_fills_entire_snapshot_through_year_end(run_on):
    snapshots = [
        make_stock("1", "2025-12-28", "5", reserved_qty="2"),
        make_stock("1", "2025-12-29", None),
    ]
    snapshots += [
        make_stock("1", "2025-12-30", "-1"),
        make_stock("1", "2026-01-01", "9"),
        make_stock("2", "2024-12-31", "9"),
    ]
    filled_df = run_on(inventory.stock_gap_fill, stock_feed=snapshots)
    assert_rows_equal(
        filled_df.selectExpr(
            "day(date_day)", "on_hand_qty", "reserved_qty", "stale_days"
        ),
        [(28, 5, 2, 0), (29, 5, 2, 1), (30, -1, None, 0), (31, -1, None, 1)],
    )


def test_negative_stock_is_valued_at_zero_and_zero_stock_has_null_turnover(run_on):
    feeds = {
        "stock_feed": [
            make_stock("1", "2025-02-01", "20"),
            make_stock("1", "2025-02-28", "-4"),
            make_stock("2", "2025-02-01", "0"),
        ],
        "sales_feed": [
            make_sale("a", order_date="2025-02-28", qty="5"),
            make_sale("b", order_date="2025-03-01"),
        ],
        "product_feed": [make_product("1", holding_cost_rate="0.365")],
    }
    assert_rows_equal(
        run_on(inventory.inventory_value_turnover, **feeds).drop("stock_month"),
        [
            ("1", "EUR", 2, 10.0, 60.0, 1.68, 5, 0.5),
            ("2", None, 1, 0.0, None, None, 0, None),
        ],
    )


def test_null_discount_counts_as_zero_and_single_row_has_null_correlation(run_on):
    sales = [
        make_sale("a"),
        make_sale("b", qty="3", discount_rate="0.1"),
        make_sale("return", qty="-1", discount_rate="0.5"),
    ]
    sales.append(make_sale("c", "unknown", discount_rate="0.2", unit_price=None))
    assert_rows_equal(
        run_on(
            pricing.discount_response,
            sales_feed=sales,
            product_feed=[make_product("1")],
        ),
        [
            ("tools", "EUR", 2, 1, 3.0, 1.0, 3, 1.0),
            (None, "EUR", 1, 1, 1.0, None, None, None),
        ],
    )


def test_price_variance_compares_only_purchases_in_product_currency(run_on):
    po_lines = [
        make_purchase("a"),
        make_purchase("b", "unknown"),
        make_purchase("c", purch_currency="eur"),
    ]
    po_lines.append(make_purchase("unpriced", unit_cost=None))
    variance_df = run_on(
        purchasing.purchase_price_variance,
        purchasing_feed=po_lines,
        product_feed=[make_product("1")],
    )
    expected = [("EUR", 2, 100, 1, 60, -10), ("eur", 1, 50, 0, None, None)]
    assert_rows_equal(variance_df.drop("supplier_id", "order_month"), expected)


def test_last_days_of_december_belong_to_next_iso_year(run_on):
    order_dates = ["2025-12-28", "2025-12-29", "2026-01-04", "2024-12-31", None]
    weekly_sales_df = run_on(
        revenue.weekly_category_sales,
        sales_feed=[make_sale(str(day), order_date=day) for day in order_dates],
    )
    assert_rows_equal(
        weekly_sales_df.select(
            "week_start", "iso_year", "iso_week", "products", "net_revenue"
        ),
        [
            (date(2025, 12, 22), 2025, 52, 1, 10),
            (date(2025, 12, 29), 2026, 1, 1, 20),
            (None, None, None, 1, 20),
        ],
    )


def test_demand_one_week_after_comments_correlates_only_at_lag_one(run_on):
    comments = [
        make_comment("a", "hi", published=datetime(2025, 1, 6)),
        make_comment("before", "hi", topic_id="t2"),
    ]
    trend_df = run_on(
        videos.topic_trend_beside_sales,
        market_bronze=comments,
        sales_feed=make_weekly_sales("1", [0, 7]),
    )
    correlations = [-1 / 50, 1.0, None, None, None]
    assert_rows_equal(
        trend_df,
        [
            ("t1", lag, 51 - lag, 1, correlation)
            for lag, correlation in enumerate(correlations)
        ],
    )


def test_each_stockout_is_assigned_first_matching_cause(run_on):
    po_lines = [
        make_receipt(f"past {product_id}", "2025-01-11", product_id)
        for product_id in ("late", "punctual")
    ]
    po_lines += [make_purchase("a", "late", order_date="2025-05-20", supplier_id=None)]
    po_lines += [
        make_purchase(
            supplier_id, "late", order_date="2025-05-21", supplier_id=supplier_id
        )
        for supplier_id in ("s3", "s2")
    ]
    po_lines += [
        make_purchase(product_id, product_id, order_date="2025-05-22")
        for product_id in ("punctual", "surge")
    ]
    po_lines += [
        make_receipt("arrived", "2025-06-01", "none"),
        make_purchase("same day", "none", order_date="2025-06-01"),
    ]
    sales = [
        make_sale("a", "punctual", order_date="2025-05-19", qty="3"),
        make_sale("c", "surge", order_date="2025-06-01"),
    ]
    sales.append(make_sale("b", "punctual", order_date="2025-05-18", qty="8"))
    snapshots = [
        make_stock(product_id, "2025-06-01", "0")
        for product_id in ("none", "late", "punctual", "surge")
    ]
    assert_rows_equal(
        run_on(
            stockout_causes,
            stock_feed=snapshots,
            purchasing_feed=po_lines,
            sales_feed=sales,
        ).drop("start_date", "days"),
        [
            ("none", 0, 0, None, 0, 0, "not_ordered"),
            ("late", 3, 3, "s2", 0, 0, "supplier_late"),
            ("surge", 1, 0, None, 1, 0, "demand_surge"),
            ("punctual", 1, 0, None, 3, 8, "ordered_late"),
        ],
    )


def test_reconciled_forecast_matches_weighted_least_squares_solution(run_on):
    rng = Random(8)
    weekly_units = np.array(
        [
            [rng.choice([0, 0, 1, max_qty]) for _ in range(51)]
            for max_qty in (3, 9, 20, 6)
        ]
    )
    sales = [
        sale
        for i, series in enumerate(weekly_units)
        for sale in make_weekly_sales(str(i), series)
    ]
    products = [make_product("0"), make_product("1"), make_product("2", category=None)]
    nodes = run_on(
        forecast_reconciliation, sales_feed=sales, product_feed=products
    ).collect()
    assert sorted(row.level for row in nodes) == ["category"] * 2 + ["product"] * 4 + [
        "total"
    ]

    categories = ["tools", "tools", None, None]
    summing_matrix = np.ones((7, 4), int)
    for leaf_mask, node in zip(summing_matrix, nodes):
        if node.level != "total":
            leaf_mask[:] = [
                node.category == categories[i] and node.product_id in (None, str(i))
                for i in range(4)
            ]
    for node, series in zip(nodes, (summing_matrix @ weekly_units).tolist()):
        squared_errors = (
            (series[week] - median(series[week - 13 : week])) ** 2
            for week in range(13, 51)
        )
        assert (node.base_units, node.error_variance) == (
            median(series[-13:]),
            pytest.approx(max(fmean(squared_errors), 1)),
        )
    weights = np.array([node.error_variance for node in nodes]) ** -0.5
    leaf_forecasts = np.linalg.lstsq(
        summing_matrix * weights[:, None], [node.base_units for node in nodes] * weights
    )[0]
    assert [node.reconciled_units for node in nodes] == pytest.approx(
        summing_matrix @ leaf_forecasts
    )
