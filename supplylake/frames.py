"""Helpers for running Spark actions: local DataFrames, observed metrics, caching and concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplylake.functions.columns import aliased_exprs
from supplylake.session import default_settings

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and avoids a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``row_count`` and the given aggregates during the next action."""
    observation = Observation()
    return (
        rows.observe(observation, *aliased_exprs(row_count="count(*)", **aggregates)),
        observation,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` within the block. Lineage is kept, so partitions lost with an executor are recomputed."""
    # Let AQE coalesce the cached output; otherwise even a tiny DataFrame keeps every shuffle partition.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in threads that share the cluster. Errors are raised only after all calls finish."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
