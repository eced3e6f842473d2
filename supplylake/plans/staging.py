"""Staging layer: typed, non-materialized views over bronze that keep old versions, duplicates and null keys."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import SOURCES, Source
from supplylake.functions.cells import DATE, TIME
from supplylake.operators.series import union_by_name
from supplylake.sources.lake import open_tables


def profile_columns(staging_df: DataFrame, source: Source) -> DataFrame:
    """Profile a staging view in a single scan, returning one row per typed column."""
    profile_exprs = []
    for field in source.typed_fields:
        value_expr = "NULL" if field.type in (DATE, TIME) else field.column
        profile_exprs.append(f"""named_struct(
                'source_name', '{source.name}',
                'column_name', '{field.column}',
                'row_count', count(*),
                'null_count', count_if({field.column} IS NULL),
                'distinct_values', count(DISTINCT {field.column}),
                'total', sum(CAST({value_expr} AS DECIMAL(28, 3))))""")
    return staging_df.selectExpr(
        f"array({', '.join(profile_exprs)}) AS profiles"
    ).selectExpr("inline(profiles)")


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six ``stg_<source>`` views and profile their typed columns.

    Returns one row per source and typed column. ``null_count`` includes both missing and unparseable values, and
    ``distinct_values`` is counted after casting. ``total`` is the sum for numeric columns, the number of true values
    for booleans, and null for dates and timestamps.
    """
    open_tables(spark, data_dir).register(*(f"stg_{source.name}" for source in SOURCES))
    return union_by_name(
        *(
            profile_columns(spark.table(f"stg_{source.name}"), source)
            for source in SOURCES
        )
    )


def stg_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product master rows in bronze, with typed columns."""
    return open_tables(spark, data_dir).table("stg_product")


def stg_purchasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase order line versions in bronze, with typed columns."""
    return open_tables(spark, data_dir).table("stg_purchasing")


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales line versions in bronze, with typed columns."""
    return open_tables(spark, data_dir).table("stg_sales")


def stg_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stock reports in bronze, with typed columns."""
    return open_tables(spark, data_dir).table("stg_daily_stock")


def stg_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all video snapshots in bronze, with typed columns."""
    return open_tables(spark, data_dir).table("stg_videos")


def stg_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comment snapshots in bronze, with typed columns."""
    return open_tables(spark, data_dir).table("stg_comments")
