"""Write tables partitioned by logical date, avoiding unnecessary shuffles and sorts."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from supplylake.session import SPLIT_BYTES, default_settings

MAX_OPEN_FILES = 64
FILES_PER_DATE = 4
ROWS_PER_FILE = 10_000

PAYLOAD_WRITE_OPTIONS = {
    # Adjacent payloads and IDs share prefixes, which Parquet v2 stores compactly with delta encoding.
    "parquet.writer.version": "v2",
    "parquet.compression.codec.zstd.level": 6,
    # A row group is always read by a single task, regardless of the split size.
    "parquet.block.size": SPLIT_BYTES,
}


def repartition_by_date_if_needed(df: DataFrame) -> DataFrame:
    """Rebalance by ``partition_date`` only if the current partitioning would produce many small files."""
    task_dates_df = df.select("partition_date").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows_per_file_df = task_dates_df.groupBy("partition_date", "task").count()
    file_count, date_count, row_count = rows_per_file_df.selectExpr(
        "count(*)", "count(DISTINCT partition_date)", "sum(count)"
    ).first()
    has_many_small_files = (
        file_count > FILES_PER_DATE * date_count
        and row_count < ROWS_PER_FILE * file_count
    )
    return df.hint("rebalance", "partition_date") if has_many_small_files else df


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let each task keep one file open per output partition.

    A task falls back to sorting only when it writes more than ``MAX_OPEN_FILES`` partitions.
    """
    return default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the Parquet partitions present in ``df``, replacing them once all new files are written."""
    with use_concurrent_writers(df.sparkSession):
        writer = df.write.options(
            **PAYLOAD_WRITE_OPTIONS, partitionOverwriteMode="dynamic"
        )
        writer.parquet(
            path, "overwrite", partitionBy=list(partition_cols), compression="zstd"
        )
