"""Test inventory, replenishment, purchasing and costing reports on small inputs with hand-computed results."""

from datetime import date
from functools import partial
from statistics import stdev

from supplylake.functions.dates import BUSINESS_YEAR
from supplylake.marts import costing, inventory, products, purchasing, replenishment
from tests.compare import assert_rows_equal
from tests.samples import (
    FIRST,
    SECOND,
    THIRD,
    make_product,
    make_purchase,
    make_receipt,
    make_sale,
    make_stock,
)


def january(day: int) -> date:
    return date(2025, 1, day)


def make_january_stock(qty_by_day: dict[int, str | None]) -> list[dict]:
    return [make_stock("1", str(january(day)), qty) for day, qty in qty_by_day.items()]


def test_product_history_ignores_formatting_only_changes(run_on):
    product_versions = [
        make_product("1"),
        make_product("1", SECOND, is_active="1", base_cost="6.0"),
        make_product("1", THIRD, base_cost="7"),
    ]
    first_load_ts = FIRST["ingestion_timestamp"]
    third_load_ts = THIRD["ingestion_timestamp"]
    history_df = run_on(products.product_history, product_feed=product_versions)
    assert_rows_equal(
        history_df.select("valid_from", "valid_to", "base_cost"),
        [(first_load_ts, third_load_ts, 6), (third_load_ts, None, 7)],
    )


def test_date_gap_or_null_quantity_ends_stockout_without_recovery(run_on):
    snapshots = make_january_stock(
        {1: "0", 2: "-3", 3: "5", 5: "0", 7: "0", 8: None, 9: "5"}
    )
    assert_rows_equal(
        run_on(inventory.stockout_episodes, stock_feed=snapshots).drop("product_id"),
        [
            (january(1), january(2), 2, -3, True),
            (january(5), january(5), 1, 0, False),
            (january(7), january(7), 1, 0, False),
        ],
    )


def test_lost_sales_are_estimated_from_in_stock_demand(run_on):
    lost_sales_df = run_on(
        inventory.lost_sales,
        stock_feed=make_january_stock({1: "9", 2: "5", 3: "0", 4: "0"}),
        sales_feed=[
            make_sale("stocked", order_date="2025-01-01", qty="4"),
            make_sale("out"),
            make_sale("x", order_date="2025-05-05"),
        ],
        product_feed=[make_product("1", base_price="8")],
    )
    assert_rows_equal(lost_sales_df, [("1", "EUR", 2, 2, 2.0, 1, 3.0, 24.0)])


def test_days_of_cover_uses_90_day_window_ending_on_snapshot_date(run_on):
    reserved_by_product = {"1": "1", "2": None, "3": "11"}
    snapshots = [
        make_stock(product_id, "2025-06-30", "10", reserved_qty=qty)
        for product_id, qty in reserved_by_product.items()
    ]
    sales = [
        make_sale("recent", order_date="2025-04-02", qty="9"),
        make_sale("too old", order_date="2025-04-01", qty="99"),
    ]
    cover_df = run_on(
        inventory.days_of_cover,
        stock_feed=snapshots,
        sales_feed=sales,
        product_feed=[make_product("1")],
    )
    assert_rows_equal(
        cover_df.select("product_id", "cover_days", "status", "tied_up_value"),
        [
            ("1", 90.0, "normal", 54),
            ("2", None, "dead", None),
            ("3", None, "out", None),
        ],
    )


def test_stock_aging_allocates_on_hand_stock_to_latest_receipts(run_on):
    aging_df = run_on(
        inventory.stock_aging,
        stock_feed=[
            make_stock("1", "2025-12-31", "25"),
            make_stock("never received", "2025-12-31", "4"),
        ],
        purchasing_feed=[
            make_receipt(day, day)
            for day in ("2026-01-02", "2025-12-01", "2025-11-30", "2025-08-01")
        ],
        product_feed=[make_product("1"), make_product("never received")],
    )
    assert_rows_equal(
        aging_df.drop("count_date", "currency"),
        [("1", 25, 10, 10, 5, 0, 0), ("never received", 4, 0, 0, 0, 4, 24)],
    )


def test_safety_stock_includes_zero_demand_days_but_does_not_cover_single_large_order(
    run_on,
):
    feeds = {
        "sales_feed": [make_sale("s", order_date="2025-07-01", qty="100")],
        "purchasing_feed": [make_receipt("took four days", "2025-01-05")],
    }
    demand_stddev = stdev([100] + [0] * 364)
    safety_stock_df = run_on(replenishment.safety_stock, **feeds)
    assert_rows_equal(
        safety_stock_df.select("sd_demand", "safety_stock"),
        [(demand_stddev, 1.645 * demand_stddev * 2)],
    )
    service_level_df = run_on(replenishment.service_level_backtest, **feeds)
    assert_rows_equal(
        service_level_df.drop("product_id", "reorder_point"),
        [(4, 362, 4, 100, 358 / 362)],
    )


def test_order_is_proposed_exactly_at_reorder_point(run_on):
    on_hand_by_product = {"at": "3", "above": "4", "retired": "0"}
    stock_adjustments = {"in_transit_qty": "2", "reserved_qty": "1"}
    proposals_df = run_on(
        replenishment.replenishment_proposals,
        sales_feed=[
            make_sale(f"{product_id} {day}", product_id, order_date=str(day))
            for product_id in on_hand_by_product
            for day in BUSINESS_YEAR.dates
        ],
        purchasing_feed=[
            make_receipt(
                product_id + supplier_id,
                "2025-01-05",
                product_id,
                supplier_id=supplier_id,
            )
            for product_id in on_hand_by_product
            for supplier_id in "ba"
        ],
        stock_feed=[
            make_stock(product_id, "2025-12-31", qty, **stock_adjustments)
            for product_id, qty in on_hand_by_product.items()
        ],
        product_feed=[
            make_product(product_id, is_active=str(product_id != "retired"))
            for product_id in on_hand_by_product
        ],
    )
    assert_rows_equal(proposals_df.drop("count_date"), [("at", 4, 4.0, 28, "a")])


def test_stock_projection_adds_open_order_after_typical_lead_time(run_on):
    projection_df = run_on(
        partial(replenishment.stock_projection, days=3),
        stock_feed=[make_stock("1", "2025-03-10", "1")],
        sales_feed=[make_sale("s", order_date="2025-03-09", qty="6")],
        purchasing_feed=[
            make_receipt("took four days", "2025-01-05"),
            make_purchase("open", order_date="2025-03-08"),
        ],
    )
    assert_rows_equal(
        projection_df.select("days_ahead", "projected_qty"),
        [(1, -1.0), (2, 7.0), (3, 5.0)],
    )


def test_economic_order_quantity_balances_ordering_and_holding_costs(run_on):
    eoq_df = run_on(
        replenishment.economic_order_quantity,
        sales_feed=[make_sale("s", qty="100")],
        purchasing_feed=[make_purchase("p")],
        product_feed=[make_product("1", base_cost="10", holding_cost_rate="0.1")],
    )
    assert_rows_equal(eoq_df, [("1", "EUR", 100, 100.0, 10.0, 100.0, 505.0)])


def test_margin_uses_latest_receipt_cost_and_falls_back_to_standard_cost(run_on):
    margins_df = run_on(
        costing.margin_at_last_cost,
        sales_feed=[
            make_sale("early"),
            make_sale("same day", order_date="2025-01-05"),
            make_sale("abroad", sale_currency="USD"),
        ],
        purchasing_feed=[
            make_receipt("p1", "2025-01-05", unit_cost="8"),
            make_receipt("p2", "2025-01-05", unit_cost="7"),
        ],
        product_feed=[make_product("1")],
    )
    assert_rows_equal(
        margins_df.select("sales_id", "cost_source", "margin"),
        [
            ("early", "standard", 4),
            ("same day", "receipt", 3),
            ("abroad", "none", None),
        ],
    )


def test_sales_consume_lots_in_fifo_order(run_on):
    lots = [
        make_receipt("p1", "2025-01-11", qty_received="3", unit_cost="7"),
        make_receipt("p2", "2025-01-10", qty_received="2"),
    ]
    sales = [make_sale(sales_id, qty=qty) for sales_id, qty in zip("abcd", "1321")]
    costs_df = run_on(
        costing.fifo_cost_of_sales, sales_feed=sales, purchasing_feed=lots
    )
    assert_rows_equal(
        costs_df.select("sales_id", "costed_units", "lots_used", "cost"),
        [("a", 1, 1, 5), ("b", 3, 2, 19), ("c", 1, 1, 7), ("d", 0, 0, 0)],
    )


def test_moving_average_cost_clamps_oversold_stock_to_zero(run_on):
    lots = [
        make_receipt("p1", "2025-01-02"),
        make_receipt("p2", "2025-01-04", qty_received="5", unit_cost="7"),
        make_receipt("p3", "2025-01-05", qty_received="1", unit_cost="9"),
    ]
    sales = [
        make_sale("half", qty="5"),
        make_sale("too many", order_date="2025-01-04", qty="99"),
    ]
    average_costs_df = run_on(
        costing.moving_average_cost, sales_feed=sales, purchasing_feed=lots
    )
    assert_rows_equal(
        average_costs_df.select("held_before", "received", "average_cost"),
        [(0, 10, 5.0), (5, 5, 6.0), (0, 1, 9.0)],
    )


def test_over_delivery_does_not_offset_shortfall_in_supplier_scorecard(run_on):
    po_lines = [
        make_receipt("short", "2025-01-03", qty_received="5"),
        make_receipt("over", "2025-01-05", qty_received="15"),
        make_receipt("before its order", "2024-12-31"),
        make_purchase("open"),
    ]
    scorecard_df = run_on(purchasing.supplier_scorecard, purchasing_feed=po_lines)
    assert_rows_equal(scorecard_df, [("s1", "sea", 4, 1, 2, 3.0, 4, 0.75, 0.5)])


def test_order_line_is_open_until_day_before_receipt(run_on):
    backlog_df = run_on(
        purchasing.open_order_aging, purchasing_feed=[make_receipt("p", "2025-03-31")]
    )
    assert_rows_equal(
        backlog_df.drop("supplier_id", "purch_currency"),
        [(january(31), 1, 0, 30, 50), (date(2025, 2, 28), 1, 1, 58, 50)],
    )


def test_sourcing_groups_link_suppliers_transitively_through_shared_products(run_on):
    supplier_products = [
        ("s3", "1"),
        ("s2", "1"),
        ("s2", "2"),
        ("s1", "2"),
        ("s1", "3"),
        ("s4", "4"),
    ]
    po_lines = [
        make_purchase(supplier_id + product_id, product_id, supplier_id=supplier_id)
        for supplier_id, product_id in supplier_products
    ]
    assert_rows_equal(
        run_on(purchasing.sourcing_groups, purchasing_feed=po_lines),
        [
            ("s1", "s1", 3, 3, 1),
            ("s2", "s1", 3, 3, 0),
            ("s3", "s1", 3, 3, 0),
            ("s4", "s4", 1, 1, 1),
        ],
    )


def test_reports_cost_premium_of_more_expensive_main_supplier(run_on):
    po_lines = [
        make_purchase("p1", qty_ordered="30", unit_cost="6"),
        make_purchase("p2", supplier_id="s2"),
    ]
    suppliers_df = run_on(purchasing.product_suppliers, purchasing_feed=po_lines)
    assert_rows_equal(
        suppliers_df.select("supplier_id", "unit_share", "cost_premium", "is_main"),
        [("s1", 0.75, 0.2, True), ("s2", 0.25, 0.0, False)],
    )


def test_batching_two_weeks_of_demand_gives_bullwhip_ratio_near_two(run_on):
    bullwhip_df = run_on(
        purchasing.bullwhip_ratio,
        sales_feed=[
            make_sale(day, order_date=day, qty="5")
            for day in ("2025-01-06", "2025-01-13")
        ],
        purchasing_feed=[make_purchase("p", order_date="2025-01-06")],
    )
    assert_rows_equal(
        bullwhip_df.select("units_sold", "units_ordered", "ratio"),
        [(10, 10, (51 * 100 - 100) / (51 * 50 - 100))],
    )
