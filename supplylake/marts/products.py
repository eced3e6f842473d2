"""Product master history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PRODUCT, Source
from supplylake.functions.columns import struct_of
from supplylake.operators.envelope import filter_keyed_rows
from supplylake.operators.versions import build_version_history
from supplylake.sources.lake import Lake, open_tables


def build_scd2_history(versions: DataFrame, source: Source) -> DataFrame:
    """Build an SCD2 history from any source's versions, using one window over at most one row per key and load."""
    valid_to_expr = f"lead(ingestion_timestamp) OVER (PARTITION BY {', '.join(source.key)} ORDER BY ingestion_timestamp)"
    return (
        build_version_history(
            filter_keyed_rows(versions, source), source.key, source.attributes
        )
        .filter(f"previous IS DISTINCT FROM {struct_of(source.attributes)}")
        .selectExpr(
            *source.key,
            "ingestion_timestamp AS valid_from",
            f"{valid_to_expr} AS valid_to",
            *source.attributes,
        )
    )


def product_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the SCD2 product dimension, with one row per period in which a master record was unchanged.

    A period runs from the ingestion timestamp of its values (inclusive) to ``valid_to`` (exclusive), which is null for
    the current row. Changes are detected on typed values, so a resent or reformatted record does not start a new period.
    """
    history = build_scd2_history(
        open_tables(spark, data_dir).versions(PRODUCT), PRODUCT
    )
    return Lake(spark, lake_dir).replace("marts", "product_history", history)
