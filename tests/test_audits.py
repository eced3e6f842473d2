"""Test that each audit detects its injected defect. The corrupted values and error messages are synthetic."""

from datetime import date, datetime, timedelta
from functools import partial

from supplylake.audits import loads, market, operations, reconciliation, rows
from tests.compare import assert_rows_equal, get_physical_plan
from tests.samples import (
    FIRST,
    SECOND,
    THIRD,
    make_comment_response,
    load,
    make_product,
    make_purchase,
    make_receipt,
    make_sale,
    make_search_response,
    make_stock,
    make_video,
    make_video_response,
)

NOON = datetime(2025, 1, 6, 12)


def attempt(
    run_id: str, task_id: str, duration_seconds: int, error: str | None = None
) -> dict:
    return {
        "job_name": "site",
        "run_id": run_id,
        "task_id": task_id,
        "start_time": NOON,
        "end_time": NOON + timedelta(seconds=duration_seconds),
        "status": "failed" if error else "success",
        "records_processed": 10,
        "records_failed": 0,
        "error_message": error,
    }


def test_duplicate_keys_distinguishes_duplicates_from_conflicts(run_on):
    sales = [
        make_sale(sales_id, qty=qty)
        for sales_id, qty in [
            ("same", "3"),
            ("same", "3.0"),
            ("other", "3"),
            ("other", "4"),
        ]
    ]
    sales += [
        make_sale("resent"),
        make_sale("resent", at=SECOND),
        make_sale(None),
        make_sale(None),
    ]
    duplicates_df = run_on(loads.duplicate_keys, sales_feed=sales)
    assert_rows_equal(
        duplicates_df.select("record_id", "copies", "variants"),
        [("same", 2, 1), ("other", 2, 2)],
    )


def test_unparseable_values_are_reported_and_their_rows_quarantined(
    spark, run_on, lake
):
    unparseable_df = run_on(
        partial(loads.unreadable_cells, lake_dir=lake.root),
        sales_feed=[
            make_sale("bad", qty="n/a", unit_price="12,50"),
            make_sale("fine", qty="2.5", unit_price=""),
        ],
        market_bronze=[make_video("v", view_count="hidden")],
    )
    assert_rows_equal(
        unparseable_df.select("record_id", "column_name", "cell", "is_strict"),
        [
            ("bad", "qty", "n/a", True),
            ("bad", "unit_price", "12,50", True),
            ("v", "view_count", "hidden", False),
        ],
    )
    assert_rows_equal(
        lake.stored("quality", "quarantine").read().select("source_record_id"),
        [("bad",), ("v",)],
    )


def test_ingested_records_are_classified_as_new_changed_resent_or_late(run_on):
    sales = [
        make_sale("resent"),
        make_sale("changed"),
        make_sale("resent", at=SECOND, qty="1.0"),
        make_sale("changed", at=SECOND, qty="2"),
    ]
    sales += [
        make_sale("late", at=SECOND, order_date="2025-01-05"),
        make_sale("in time", at=SECOND, order_date="2025-01-06"),
    ]
    assert_rows_equal(
        run_on(loads.load_changes, sales_feed=sales).drop("source_name"),
        [
            (FIRST["ingestion_timestamp"], 2, 0, 0, 0),
            (SECOND["ingestion_timestamp"], 2, 1, 1, 1),
        ],
    )
    assert_rows_equal(
        run_on(loads.delivery_lag, sales_feed=sales),
        [("sales", date(2025, 1, 1), 4, 3, 8, 8)],
    )


def test_source_freshness_passes_up_to_exactly_one_week(run_on):
    freshness_df = run_on(
        partial(loads.source_freshness, as_of=THIRD["ingestion_timestamp"]),
        sales_feed=[make_sale("s", at=SECOND)],
        product_feed=[make_product("1")],
        purchasing_feed=[make_purchase("p", at=load(0, hours_later=5))],
    )
    assert_rows_equal(
        freshness_df.filter(
            "source_name != 'daily_stock' AND source_name != 'videos'"
        ).select("age_hours", "outcome"),
        [(168.0, "pass"), (336.0, "warn"), (337.0, "fail"), (None, "fail")],
    )


def test_volume_anomaly_detection_requires_four_prior_batches(run_on):
    batch_sizes = [4, 4, 4, 4, 2, 1, 9]
    sales = [
        make_sale("s", at=load(week))
        for week, size in enumerate(batch_sizes)
        for _ in range(size)
    ]
    outcomes_df = run_on(loads.load_volume_anomalies, sales_feed=sales).select(
        "row_count", "outcome"
    )
    assert_rows_equal(
        outcomes_df, zip(batch_sizes, [*["unknown"] * 4, "normal", "low", "high"])
    )


def test_orphans_are_reported_and_repaired_only_when_one_product_matches(run_on):
    tables = {
        "product_feed": [
            make_product("7", is_active="no"),
            make_product("a"),
            make_product("A"),
        ],
        "sales_feed": [
            make_sale("fine", "7"),
            make_sale("padded", " 07"),
            make_sale("ambiguous", "0a"),
            make_sale("unknown", "9"),
        ],
    }
    assert_rows_equal(
        run_on(rows.orphan_rows, **tables).select("row_id"),
        [("padded",), ("ambiguous",), ("unknown",)],
    )
    assert_rows_equal(
        run_on(rows.orphan_key_repairs, **tables),
        [(" 07", 1, 1, "7"), ("0a", 1, 2, None), ("9", 1, 0, None)],
    )


def test_row_is_reported_once_per_violated_rule(run_on):
    po_lines = [
        make_receipt("odd", "2024-12-29", qty_received="12"),
        make_purchase("open"),
    ]
    assert_rows_equal(
        run_on(rows.failed_rows, purchasing_feed=po_lines).drop("row_date"),
        [("over_receipt", "odd", 2), ("receipt_before_order", "odd", 3)],
    )


def test_stock_is_reconciled_with_receipts_sales_and_open_orders(run_on):
    stock_levels = [(2, "5", "10"), (3, "14", "10"), (4, "12", "0"), (9, "1", "0")]
    tables = {
        "stock_feed": [
            make_stock("1", f"2025-01-0{day}", qty, in_transit_qty=in_transit)
            for day, qty, in_transit in stock_levels
        ],
        "purchasing_feed": [make_receipt("p", "2025-01-03")],
        "sales_feed": [make_sale("s")],
    }
    shrinkage_df = run_on(reconciliation.stock_reconciliation, **tables)
    assert_rows_equal(
        shrinkage_df.select("date_day", "difference"), [(date(2025, 1, 4), -2)]
    )
    double_counted_df = run_on(reconciliation.in_transit_reconciliation, **tables)
    assert_rows_equal(
        double_counted_df.select("date_day", "difference"), [(date(2025, 1, 3), 10)]
    )


def test_retry_resolves_failure_and_duplicate_rows_count_as_one_attempt(run_on):
    long_error = "x" * 3000 + "the cause"
    log_rows = [
        attempt("r1", "load", 5, "timeout"),
        attempt("r1", "load", 10),
        attempt("r2", "load", 21),
    ]
    log_rows += [attempt("r2", "check", 1, long_error)] * 2
    failures_df = run_on(operations.unresolved_failures, run_log=log_rows)
    assert_rows_equal(
        failures_df.select("task_id", "attempts", "error_tail"),
        [("check", 1, long_error[-2000:])],
    )
    assert_rows_equal(
        run_on(operations.task_reliability, run_log=log_rows).drop("job_name"),
        [("load", 2, 3, 1 / 3, 20, 15.5, 21.0), ("check", 1, 1, 1.0, 0, None, None)],
    )
    runs_df = run_on(operations.run_outcomes, run_log=log_rows)
    assert_rows_equal(
        runs_df.select("run_id", "outcome", "retries"),
        [("r1", "recovered", 1), ("r2", "failed", 0)],
    )


def test_reports_topic_yield_and_api_quota_usage(run_on):
    tables = {
        "search_topics": [
            {"line_no": line_no, "topic_id": topic}
            for line_no, topic in enumerate(["a", "b", "unsought"])
        ],
        "search_responses": [
            make_search_response(1, "a"),
            make_search_response(2, "a", "v1"),
            make_search_response(3, "b", "v1", "v2"),
            make_search_response(4, "unlisted", "v3"),
        ],
        "video_responses": [make_video_response(1, "v1", "v2")],
        "comment_responses": [
            make_comment_response(1, "v1", error="quota"),
            make_comment_response(2, "v1", "c1"),
        ],
    }
    assert_rows_equal(
        run_on(market.topic_yield, **tables),
        [
            ("a", 1, 1, 0, 1.0, None),
            ("b", 2, 1, 1, 0.5, "a"),
            ("unsought", 0, 0, 0, None, None),
        ],
    )
    assert_rows_equal(
        run_on(market.api_quota_usage, **tables),
        [(FIRST["partition_date"], 4, 1, 2, 1, 403, 201)],
    )


def test_arrivals_are_repartitioned_by_row_count_before_aggregation(spark):
    arrivals_df = spark.range(2000, numPartitions=1).selectExpr(
        "'sales' AS source_name",
        "string(id % 1000) AS source_record_id",
        "TIMESTAMP_NTZ'2025-01-01' AS record_timestamp",
        "if(id < 1000, TIMESTAMP_NTZ'2025-01-03', TIMESTAMP_NTZ'2025-01-09') AS ingestion_timestamp",
    )
    delays_df = loads.summarise_arrival_delays(arrivals_df, records_per_task=100)
    first_shuffle_plan = get_physical_plan(delays_df).rpartition("Exchange")[2]
    assert (
        f", {max(21, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in first_shuffle_plan
    )
    assert "Aggregate" not in first_shuffle_plan
    assert_rows_equal(delays_df, [("sales", date(2025, 1, 1), 1000, 2, 2, 2)])
