"""Tests for branch file ingestion. All file contents, including the malformed ones, are synthetic."""

import csv
import io
from datetime import datetime

from supplylake.plans.branches import (
    read_branch_bronze,
    ingest_branch_files,
    land_branch_files,
    parse_files,
    read_rejected_files,
)
from supplylake.sources.extracts import ExtractReader
from supplylake.sources.run_log import Run
from tests.compare import assert_rows_equal
from tests.samples import FIRST, load


def make_branch_file(
    file_id: int, content, branch="north", source_name="sales", at=FIRST
) -> dict:
    return {
        "file_id": file_id,
        "branch": branch,
        "source_name": source_name,
        "content": content,
        **at,
    }


def test_ingestion_preserves_raw_headers_and_values(run_on):
    stock_csv = '\ufeffdate,product_id,Note\r\n \t\n2025-01-02,7,"a\r\n""b"""c\r,8\n""'
    files = [
        make_branch_file(1, stock_csv, source_name="daily_stock"),
        make_branch_file(2, "PRODUCT_ID\nNA", source_name="product"),
    ]
    bronze_df = run_on(
        ingest_branch_files,
        branch_files=[*files, make_branch_file(3, "a\n1", source_name="other")],
    )
    column_names = ["Note", "date", "product_id"]
    assert sorted(
        map(tuple, bronze_df.select(bronze_df.columns[5:]).collect()), key=repr
    ) == [
        (None, None, column_names, [None, None, "8"]),
        (None, None, column_names, [None, None, None]),
        (
            datetime(2025, 1, 2),
            "7|2025-01-02",
            column_names,
            ['a\r\n"b"c', "2025-01-02", "7"],
        ),
        (FIRST["ingestion_timestamp"], None, ["PRODUCT_ID"], ["NA"]),
    ]


def test_only_a_newer_valid_file_overwrites_data_for_its_branch_and_date(
    extracts, lake
):
    def ingest(*files: dict) -> int:
        return land_branch_files(
            lake, extracts(branch_files=list(files)).supplied("branch_files"), Run()
        )

    later_batch = load(0, hours_later=30)
    initial_files = [
        make_branch_file(1, "sales_id\nold"),
        make_branch_file(2, "sales_id\na\na"),
        make_branch_file(3, "sales_id\nb", "south"),
    ]
    malformed_contents = [None, " \n", "a,\n1,2", "a,a\n1,2", 'a\n"1', "a\n1,2"]
    assert ingest(*initial_files) == 3
    malformed_files = (
        make_branch_file(file_id, content, at=later_batch)
        for file_id, content in enumerate(malformed_contents, start=9)
    )
    assert (
        ingest(
            make_branch_file(4, "sales_id\n", "south", at=later_batch), *malformed_files
        )
        == 0
    )
    assert ingest(*initial_files) == 0
    assert_rows_equal(
        read_branch_bronze(lake).select("branch", "source_record_id"),
        [("north", "a")] * 2,
    )
    assert_rows_equal(
        read_rejected_files(lake).selectExpr("count(*)", "count(DISTINCT error)"),
        [(6, 5)],
    )


def test_parser_matches_python_csv_module_on_generated_files(spark, data_root):
    files_df = ExtractReader(spark, data_root / "sf0.01").supplied("branch_files")
    parsed_files = (
        parse_files(files_df)
        .filter("error IS NULL")
        .join(files_df, "file_id")
        .select("content", "rows")
        .collect()
    )
    assert len(parsed_files) > 100
    for content, rows in parsed_files:
        expected = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        assert rows == [
            row for row in expected if len(row) > 1 or "".join(row).strip(" \t")
        ]
