"""Tests for upserts into a versioned table, which drive incremental silver updates."""

from datetime import date

import pytest
from supplylake.frames import create_local_dataframe
from supplylake.operators.versions import get_max_row_per_key
from supplylake.sources.versioned import VersionedTable
from tests.compare import assert_rows_equal
from tests.samples import FIRST, SECOND, THIRD, make_sale

INCREMENTS = [
    [
        make_sale("kept"),
        make_sale("corrected"),
        make_sale("removed"),
        make_sale("restored"),
        make_sale(None, qty="1"),
    ],
    [
        make_sale("corrected", at=SECOND, qty="2"),
        make_sale("removed", None, SECOND),
        make_sale("restored", None, SECOND),
    ],
    [
        make_sale("restored", at=THIRD, qty="3"),
        make_sale(None, at=THIRD, qty="4"),
        make_sale("kept", at=FIRST, qty="0"),
    ],
]


def greatest_values(rows):
    return get_max_row_per_key(rows, ["id"], ["value"])


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, tmp_path / "table", greatest_values, max_parts=3)


def merge_values(
    table: VersionedTable, keys: range, value_expr: str, version: int | None = None
) -> None:
    table.merge(
        table.spark.range(keys.start, keys.stop, keys.step, 2).selectExpr(
            "id", f"{value_expr} AS value"
        ),
        version,
    )


def test_sparse_upsert_writes_only_changed_rows(table):
    merge_values(table, range(200_000), "0")
    size_before = table.files.total_size(table.path)
    merge_values(table, range(0, 300_000, 1000), "1")
    assert table.files.total_size(table.path) < 1.01 * size_before
    assert_rows_equal(table.read().groupBy("value").count(), [(0, 199_800), (1, 300)])
    change = table.last_change(["id"])
    assert_rows_equal(
        change.before.union(change.after).groupBy("value").count(), [(0, 200), (1, 300)]
    )


def test_failed_merge_preserves_previous_version_and_can_be_retried(table):
    merge_values(table, range(3), "0")
    with pytest.raises(Exception, match="executor lost"):
        merge_values(table, range(2, 4), "if(id = 2, raise_error('executor lost'), 2)")
    assert_rows_equal(table.read(), [(0, 0), (1, 0), (2, 0)])
    merge_values(table, range(2, 4), "1")
    assert_rows_equal(table.read(), [(0, 0), (1, 0), (2, 1), (3, 1)])


def test_merge_is_idempotent_per_version_and_rejects_older_versions(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    merge_values(table, range(1), "1", version=4)
    merge_values(table, range(1), "2", version=4)
    assert_rows_equal(table.read(), [(0, 1)])
    with pytest.raises(ValueError, match="already at version 4"):
        merge_values(table, range(1), "3", version=3)


def test_merge_supports_extreme_and_null_date_keys(spark, table):
    date_keys = [date.min, date(1582, 10, 10), date.max, None]
    for value, changed_keys in enumerate([date_keys, date_keys[:2]]):
        table.merge(
            create_local_dataframe(
                spark, [(day, value) for day in changed_keys], "id DATE, value INT"
            )
        )
    assert_rows_equal(table.read(), zip(date_keys, [1, 1, 0, 0]))


def test_compaction_rewrites_only_small_parts_and_makes_them_expirable(table):
    merge_values(table, range(50_000), "0")
    for start in range(2):
        merge_values(table, range(start, start + 1), "1")
    large_part, *small_parts = table.folders()
    merge_values(table, range(2, 3), "1")
    assert len(table.folders()) == 3 and table.folders()[0] == large_part
    assert (table.expirable(keep_versions=2), table.expirable(keep_versions=1)) == (
        [],
        sorted(small_parts),
    )
    assert_rows_equal(table.read().groupBy("value").count(), [(0, 49_997), (1, 3)])
