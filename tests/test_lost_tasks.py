"""Tests that retrying a Spark task after a partial failure does not change output rows or row counts."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from supplylake.catalog import SALES
from supplylake.operators.envelope import wrap_in_envelope
from supplylake.operators.running import add_running_aggregates
from supplylake.operators.versions import get_max_row_per_key
from supplylake.sources.versioned import VersionedTable
from tests.compare import assert_rows_equal

NUM_ROWS = 40_000


@pytest.fixture
def dying(tmp_path):
    """Yield a DataFrame transform that fails each task's first attempt after it emits one Arrow batch."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                Path(failure_marker_dir, uuid4().hex).touch()
                raise ConnectionError("executor lost")

    def inject_task_failures(df: DataFrame) -> DataFrame:
        return df.mapInArrow(fail_first_attempt, df.schema)

    yield inject_task_failures
    assert any(failure_marker_dir.iterdir()), "no task died"


def test_ingestion_writes_and_counts_each_row_exactly_once(spark, lake, dying):
    source_df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "string(id) AS sales_id",
        "'weekly' AS batch_id",
        "date_add(DATE'2025-01-06', int(id % 2)) AS partition_date",
        "TIMESTAMP_NTZ'2025-01-08 00:00:00' AS ingestion_timestamp",
    )
    assert (
        lake.replace_dates(SALES, wrap_in_envelope(dying(source_df), SALES)) == NUM_ROWS
    )
    assert_rows_equal(
        lake.bronze(SALES).selectExpr("count(*)", "count(DISTINCT source_record_id)"),
        [(NUM_ROWS, NUM_ROWS)],
    )


def test_merge_commits_only_files_from_successful_attempts(spark, tmp_path, dying):
    table = VersionedTable(spark, tmp_path / "table")
    changes_df = spark.range(NUM_ROWS).selectExpr("id", "1 AS value")
    table.merge(dying(get_max_row_per_key(changes_df, ["id"], ["value"])))
    assert_rows_equal(
        table.read().selectExpr("sum(value)", "count(DISTINCT id)"),
        [(NUM_ROWS, NUM_ROWS)],
    )


@pytest.mark.usefixtures("uncoalesced")
def test_running_totals_use_consistent_partitions_across_retries(spark, dying):
    numbers_df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "'all' AS team", "id"
    )
    totals_df = add_running_aggregates(dying(numbers_df), ["team"], ["id"], sums=["id"])
    assert_rows_equal(
        totals_df.selectExpr("count(*)", "count_if(running_id = id * (id + 1) / 2)"),
        [(NUM_ROWS, NUM_ROWS)],
    )
