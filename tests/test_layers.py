"""Tests for the bronze-to-gold transformations: type casting, deduplication and measures. All rows are synthetic."""

from datetime import date, datetime

import pytest

from supplylake.catalog import COMMENTS, PRODUCT, SALES, STOCK, VIDEOS
from supplylake.operators.star import build_calendar
from supplylake.plans import staging
from tests.compare import assert_rows_equal
from tests.samples import (
    MALFORMED_PAYLOADS,
    SECOND,
    make_bronze_row,
    make_comment,
    load,
    make_product,
    make_purchase,
    make_sale,
    make_stock,
    make_video,
)


def test_latest_ingestion_replaces_whole_record_and_retains_absent_keys(extracts):
    late_reload = load(0, hours_later=500)
    tables = extracts(
        sales_feed=[
            make_sale("corrected", qty="1"),
            make_sale("corrected", at=SECOND, qty="2", channel_id=""),
            make_sale("reloaded", at=SECOND, qty="3"),
            make_sale("reloaded", at=late_reload, qty="4"),
            make_sale("sent once", qty="5"),
        ]
    )
    assert_rows_equal(
        tables.current(SALES).select("sales_id", "channel_id", "qty"),
        [("corrected", None, 2), ("reloaded", "web", 4), ("sent once", "web", 5)],
    )


def test_ingestion_timestamp_ties_are_broken_by_parsed_values(extracts):
    versions = [
        make_sale("s", qty="9"),
        make_sale("s", qty="10"),
        make_sale("s", qty=None),
    ]
    null_key_versions = [version | {"sales_id": None} for version in reversed(versions)]
    tables = extracts(sales_feed=versions + null_key_versions)
    assert_rows_equal(
        tables.current(SALES).select("sales_id", "qty"), [("s", 10), (None, 10)]
    )


def test_record_is_dropped_when_latest_version_lacks_required_field(extracts):
    tables = extracts(
        sales_feed=[
            make_sale("removed"),
            make_sale("removed", None, SECOND),
            make_sale("mended", ""),
            make_sale("mended", at=SECOND),
        ],
        market_bronze=[
            make_comment("blanked", "hello"),
            make_comment("blanked", " ", SECOND),
            make_comment("tab", "\t"),
        ],
    )
    assert_rows_equal(tables.current(SALES).select("sales_id"), [("mended",)])
    assert_rows_equal(
        tables.current(COMMENTS).select("comment_id", "comment_text"), [("tab", "\t")]
    )


def test_keys_match_exactly_and_null_stock_dates_share_one_key(extracts):
    tables = extracts(
        product_feed=[
            make_product("7"),
            make_product("07"),
            make_product(""),
            make_product("NA"),
        ],
        stock_feed=[
            make_stock("7", None, "1"),
            make_stock("7", "soon", "2"),
            make_stock(None, "2025-01-01", "3"),
        ],
    )
    assert_rows_equal(
        tables.current(PRODUCT).select("product_id"), [("7",), ("07",), ("NA",)]
    )
    assert_rows_equal(
        tables.current(STOCK).select("product_id", "stock_date", "on_hand_qty"),
        [("7", None, 2)],
    )


def test_payloads_are_parsed_leniently_and_record_id_comes_from_envelope(extracts):
    edge_case_video = make_video(
        "other",
        view_count=1e3,
        like_count="hidden",
        comment_count=7.6,
        title='say "hi"',
        extra={"a": [1]},
    )
    malformed_rows = [
        make_bronze_row("videos", f"broken {index}", payload)
        for index, payload in enumerate(MALFORMED_PAYLOADS)
    ]
    videos_df = extracts(
        market_bronze=[edge_case_video | {"source_record_id": "v1"}, *malformed_rows]
    ).current(VIDEOS)
    assert_rows_equal(
        videos_df.drop("search_query", "channel_title"),
        [("v1", "t1", 'say "hi"', datetime(2025, 1, 2, 10), 1000, None, 8)]
        + [(row["source_record_id"], *[None] * 6) for row in malformed_rows],
    )


def test_whitespace_around_payload_is_ignored(extracts):
    padded_row = make_bronze_row("videos", "v1", ' {"topic_id": "t1"} \r\n')
    assert_rows_equal(
        extracts(market_bronze=[padded_row]).current(VIDEOS).select("topic_id"),
        [("t1",)],
    )


def test_calendar_uses_zero_for_sunday_and_iso_week_numbers(spark):
    parts_by_date = {
        row.date_day: tuple(row)[1:] for row in build_calendar(spark).collect()
    }
    assert (len(parts_by_date), min(parts_by_date), max(parts_by_date)) == (
        1095,
        date(2025, 1, 1),
        date(2027, 12, 31),
    )
    assert all(
        parts
        == (day.year, day.month, day.day, day.isoweekday() % 7, day.isocalendar().week)
        for day, parts in parts_by_date.items()
    )


def test_staging_views_start_with_key_and_lineage_and_keep_every_version(
    spark, extracts
):
    staging.staging_views(
        spark,
        extracts(
            sales_feed=[make_sale("s"), make_sale("s"), make_sale(None, at=SECOND)]
        ).root,
    )
    lineage_columns = ["batch_id", "ingestion_timestamp", "record_timestamp"]
    assert spark.table("stg_sales").columns[:4] == ["sales_id", *lineage_columns]
    assert spark.table("stg_daily_stock").columns[:4] == [
        "source_record_id",
        *lineage_columns,
    ]
    assert spark.table("stg_sales").count() == 3
