"""Tests for the data quality check types, the built-in and declared suites, and failure handling."""

import pytest

from supplylake.frames import create_local_dataframe
from supplylake.operators.checks import (
    Relationship,
    RowRule,
    Unique,
    evaluate,
    not_null,
)
from supplylake.plans.quality import (
    BUSINESS_CHECKS,
    STRUCTURAL_TESTS,
    ChecksFailed,
    declared_check_suite,
    load_checks,
    run_checks,
)
from supplylake.sources.run_log import Run
from tests.compare import assert_rows_equal
from tests.samples import (
    make_comment,
    make_product,
    make_purchase,
    make_sale,
    make_stock,
    make_video,
)


def test_each_check_type_reports_expected_failure_count(spark):
    child_rows = [
        ("a", 1),
        ("a", 1),
        ("a", -1),
        ("b", None),
        ("b", 2),
        ("A", 3),
        (None, 4),
        (None, 4),
    ]
    tables = {
        "child": create_local_dataframe(spark, child_rows, "code STRING, qty INT"),
        "parent": create_local_dataframe(
            spark, [("a",), ("a",), (None,)], "code STRING"
        ),
    }
    checks = [
        not_null("child", "missing", "code"),
        RowRule("child", "negative", "qty", "qty < 0", level="warn"),
        RowRule("child", "huge", "qty", "qty > 100"),
        Unique("child", "repeated", "code"),
        Unique("child", "repeated_pair", "qty", within=("code",)),
        Relationship("child", "orphan", "code", parent="parent"),
    ]
    assert_rows_equal(
        evaluate(checks, tables.get).select("check_name", "failures", "outcome"),
        [
            ("missing", 2, "fail"),
            ("negative", 1, "warn"),
            ("huge", 0, "pass"),
            ("repeated", 2, "fail"),
            ("repeated_pair", 1, "fail"),
            ("orphan", 3, "fail"),
        ],
    )


def test_invalid_records_fail_only_the_expected_checks(extracts, lake):
    tables = extracts(
        product_feed=[make_product("1"), make_product(None)],
        sales_feed=[
            make_sale("fine"),
            make_sale("return", qty="-1"),
            make_sale("refund", "01", unit_price="-1"),
        ],
        purchasing_feed=[
            make_purchase("open"),
            make_purchase("odd", qty_received="11", receipt_date="2024-12-31"),
        ],
        stock_feed=[make_stock("1", "2025-01-01", "0"), make_stock("1", None, "-1")],
        market_bronze=[
            make_video("v1", view_count="-1"),
            make_comment("c1", "hello"),
            make_comment("c2", "hello", video_id="v9"),
        ],
    )
    with pytest.raises(ChecksFailed, match="11 of 43 checks failed") as exc_info:
        run_checks(lake, Run(), BUSINESS_CHECKS + STRUCTURAL_TESTS, tables=tables)
    assert_rows_equal(
        exc_info.value.results.filter("failures > 0").selectExpr(
            "concat_ws(' ', table_name, check_name, column_name)"
        ),
        [
            ("fact_sales negative qty",),
            ("fact_sales negative unit_price",),
            ("fact_sales relationship product_id",),
            ("fact_purchasing over_receipt qty_received",),
            ("fact_purchasing before_order receipt_date",),
            ("fact_daily_stock negative on_hand_qty",),
            ("fact_daily_stock not_null date_day",),
            ("fact_videos negative view_count",),
            ("fact_comments relationship video_id",),
            ("bronze_product not_null source_record_id",),
            ("bronze_daily_stock not_null source_record_id",),
        ],
    )
    (log_entry,) = lake.run_log().collect()
    assert (log_entry.status, log_entry.records_failed) == ("failed", 11)
    assert "fact_sales.qty negative: 1" in log_entry.error_message


CUSTOM_SUITE_TOML = """
[[relationship]]
table = "fact_sales"
name = "in_calendar"
column = "order_date"
parent = "dim_date"
parent_column = "date_day"
fail_over = "25%"

[[unique]]
table = "fact_sales"
name = "one_a_day"
column = "order_date"
warn_over = 1
fail_over = 1

[[query]]
table = "fact_sales"
name = "cheap"
column = "unit_price"
failing_rows = "SELECT sales_id FROM fact_sales JOIN dim_product USING (product_id) WHERE unit_price < base_cost -- {}"
fail_over = "24.9%"
"""


def test_declared_suite_applies_exact_thresholds_and_stores_failing_rows(
    spark, extracts, lake, tmp_path
):
    (tmp_path / "suite.toml").write_text(CUSTOM_SUITE_TOML)
    sales = [
        make_sale("a"),
        make_sale("b", unit_price="5"),
        make_sale("c", order_date="1999-01-01"),
        make_sale("d", order_date=None),
    ]
    tables = extracts(sales_feed=sales, product_feed=[make_product("1")])
    assert_rows_equal(
        declared_check_suite(
            spark, tables.root, lake.root, str(tmp_path / "suite.toml")
        ).drop("table_name"),
        [
            ("in_calendar", 4, 1, "warn", 2),
            ("one_a_day", 4, 1, "pass", 2),
            ("cheap", 4, 1, "fail", 2),
        ],
    )
    assert_rows_equal(
        lake.table("offending_rows").selectExpr(
            "check_name", "get_json_object(row, '$.sales_id')"
        ),
        [("in_calendar", "c"), ("one_a_day", "a"), ("one_a_day", "b"), ("cheap", "b")],
    )
    assert_rows_equal(
        lake.run_log().select("task_id", "status"), [("declared_checks", "failed")]
    )
