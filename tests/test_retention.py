"""Tests for bronze retention and ingestion without shuffling payloads."""

import pyarrow.parquet as pq
import pytest
from supplylake.session import default_settings
from supplylake.sources.dated import repartition_by_date_if_needed
from tests.compare import get_physical_plan


@pytest.mark.parametrize(
    ("count", "day", "shuffles"),
    [(60, "id DIV 30", 0), (60, "id % 2", 1), (200_000, "id % 2", 0)],
)
def test_repartitions_by_date_only_to_avoid_small_files(spark, count, day, shuffles):
    df = spark.range(count, numPartitions=6).selectExpr(f"{day} AS partition_date")
    assert (
        get_physical_plan(repartition_by_date_if_needed(df)).count("Exchange")
        == shuffles
    )


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context, second_context = (
        default_settings(spark, {config_key: "5"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key, None) is None
