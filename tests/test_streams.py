"""Test the streaming jobs. Each batch of files restarts the query, so every test also covers checkpoint recovery."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from supplylake.streaming.market import CommentActivity
from supplylake.streaming.sales import DailyRevenue, SalesLanding, SalesWithoutStock
from supplylake.streaming.supply import LiveOrders, StockAlerts
from tests.compare import assert_rows_equal
from tests.samples import (
    FIRST,
    SECOND,
    THIRD,
    make_comment,
    make_purchase,
    make_sale,
    make_stock,
    make_video,
    write_table,
)

FRIDAY = date(2025, 1, 3)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes one file per source, runs the job on all available input, and returns the job."""
    file_counter = count()

    def write_and_run(job_class, *rows_per_source: list[dict]):
        for source, rows in zip(job_class.sources, rows_per_source):
            write_table(
                tmp_path / "inbox" / source.extract / f"{next(file_counter)}.parquet",
                source.extract,
                rows,
            )
        job = job_class(spark, tmp_path / "job")
        job.catch_up(str(tmp_path / "inbox"))
        return job

    return write_and_run


def test_sales_are_ingested_exactly_once_and_keep_source_duplicates(arrive):
    arrive(
        SalesLanding, [make_sale("a"), make_sale("a"), make_sale("", order_date="soon")]
    )
    arrive(
        SalesLanding,
        [make_sale("b", order_date="2025-01-04"), make_sale("a", at=SECOND)],
    )
    friday = datetime(2025, 1, 3)
    saturday = datetime(2025, 1, 4)
    assert_rows_equal(
        arrive(SalesLanding).result(),
        [
            ("2025-01-06", FIRST["ingestion_timestamp"], 4, 1, 2, friday, saturday),
            ("2025-01-13", SECOND["ingestion_timestamp"], 1, 0, 1, friday, friday),
        ],
    )


def test_stale_order_line_does_not_overwrite_newer_version_or_undo_delete(arrive):
    receipt_fields = {"at": SECOND, "receipt_date": "2025-01-09"}
    first_batch_receipts = [
        make_purchase(state, qty_received=qty, **receipt_fields)
        for state, qty in [("short", "9"), ("unknown", None)]
    ]
    arrive(
        LiveOrders,
        [
            *first_batch_receipts,
            make_purchase("removed", None, SECOND),
            make_purchase("over"),
            make_purchase("complete"),
        ],
    )
    second_batch_receipts = [
        make_purchase(state, qty_received=qty, **receipt_fields)
        for state, qty in [("over", "11"), ("complete", "10")]
    ]
    job = arrive(
        LiveOrders,
        [
            *second_batch_receipts,
            make_purchase("short"),
            make_purchase("removed"),
            make_purchase("open"),
        ],
    )
    states = ["open", "unknown", "short", "over", "complete"]
    assert_rows_equal(job.result().select("po_line_id", "state"), zip(states, states))


class JobFailingOnTotalsTable(DailyRevenue):
    def table(self, name, **options):
        if name == "totals":
            raise ConnectionError("stopped")
        return super().table(name, **options)


def test_corrections_retract_previous_revenue_after_mid_batch_failure(arrive):
    arrive(
        DailyRevenue,
        [
            make_sale("moved", channel_id="shop"),
            make_sale("removed"),
            make_sale("unpriced", unit_price=None),
        ],
    )
    corrections = [
        make_sale("moved", at=SECOND, qty="3", channel_id=None),
        make_sale("removed", None, SECOND),
    ]
    with pytest.raises(StreamingQueryException, match="stopped"):
        arrive(JobFailingOnTotalsTable, corrections)
    job = arrive(DailyRevenue, [make_sale("removed"), make_sale("moved", qty="9")])
    assert_rows_equal(
        job.result(), [(FRIDAY, None, "EUR", 1, 3, 30), (FRIDAY, "web", "EUR", 1, 1, 0)]
    )


def test_alerts_are_recorded_only_when_they_change(arrive):
    arrive(
        StockAlerts,
        [
            make_stock("1", "2025-01-03", "5"),
            make_stock("2", "2025-01-03", "5"),
            make_stock("3", None, "0"),
        ],
    )
    job = arrive(
        StockAlerts,
        [
            make_stock("1", "2025-01-02", "0", THIRD),
            make_stock(
                "2", "2025-01-03", "5", SECOND, reserved_qty="5", in_transit_qty="1"
            ),
            make_stock("3", "2025-01-03", None, SECOND),
        ],
    )
    assert_rows_equal(
        job.result(),
        [
            ("1", FRIDAY, 5, None, "ok"),
            ("2", FRIDAY, 0, 1, "incoming"),
            ("3", FRIDAY, None, None, "unknown"),
        ],
    )
    assert_rows_equal(
        job.alerts().select("batch", "product_id", "previous_alert", "alert"),
        [
            (0, "1", None, "ok"),
            (0, "2", None, "ok"),
            (1, "2", "ok", "incoming"),
            (1, "3", None, "unknown"),
        ],
    )


def test_comment_counts_once_in_four_sliding_windows_despite_late_duplicate(arrive):
    monday = datetime(2025, 3, 10)
    sunday_night = datetime(2025, 3, 9, 23, 59)
    arrive(
        CommentActivity,
        [
            make_comment("a", "hi", published=monday),
            make_comment(None, "hi"),
            make_video("v1"),
        ],
    )
    job = arrive(
        CommentActivity,
        [
            make_comment("a", "edited", THIRD, monday),
            make_comment("b", " ", THIRD, sunday_night),
        ],
    )
    window_starts = [monday - timedelta(weeks=weeks_ago) for weeks_ago in range(5)]
    window_stats = [
        (1, monday),
        (2, monday),
        (2, monday),
        (2, monday),
        (1, sunday_night),
    ]
    assert_rows_equal(
        job.result(),
        [
            ("t1", start, start + timedelta(28), *stats)
            for start, stats in zip(window_starts, window_stats)
        ],
    )
    assert not Path(job.folder, "checkpoint", "state").exists()


def test_sale_without_stock_is_flagged_once_regardless_of_arrival_order(arrive):
    out_of_stock = make_stock("1", "2025-01-03", "0")
    in_stock = make_stock("3", "2025-01-03", "1")
    arrive(
        SalesWithoutStock,
        [
            make_sale("early", "2"),
            make_sale("return", qty="-1"),
            make_sale("fine", "3"),
        ],
        [out_of_stock, out_of_stock, in_stock],
    )
    second_batch_stock = [
        make_stock("2", "2025-01-03", "-1"),
        make_stock("1", "2025-01-03", "9", SECOND),
        out_of_stock,
    ]
    job = arrive(
        SalesWithoutStock,
        [
            make_sale("late"),
            make_sale("late", qty="2"),
            make_sale("early", "2"),
            make_sale(None),
        ],
        second_batch_stock,
    )
    assert_rows_equal(job.result(), [("early", "2", FRIDAY), ("late", "1", FRIDAY)])


class JobFailingOnFlagsTable(SalesWithoutStock):
    def table(self, name, **options):
        if name == "flags":
            raise ConnectionError("stopped")
        return super().table(name, **options)


def test_restart_flags_batch_that_failed_after_persisting_state(arrive):
    with pytest.raises(StreamingQueryException, match="stopped"):
        arrive(
            JobFailingOnFlagsTable,
            [make_sale("a")],
            [make_stock("1", "2025-01-03", "0")],
        )
    assert_rows_equal(arrive(SalesWithoutStock).result(), [("a", "1", FRIDAY)])
