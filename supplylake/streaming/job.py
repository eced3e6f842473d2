"""Shared base for streaming jobs: file source readers and checkpointed query startup."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from supplylake.catalog import Source
from supplylake.files import FileSystem
from supplylake.frames import cached
from supplylake.operators.envelope import ENVELOPE_SCHEMA, unwrap_envelope
from supplylake.operators.versions import newest_versions
from supplylake.session import default_settings
from supplylake.sources.extracts import extract_cells, extract_schema
from supplylake.sources.lake import Lake, is_lake
from supplylake.sources.versioned import VersionedTable

# On a local disk without Hadoop's native library, the default checkpoint file manager spawns several processes
# per commit. This one relies on the file system's atomic rename instead.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def read_source_stream(
    spark: SparkSession,
    input_dir: str,
    source: Source,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a source's raw records from a lake's bronze layer or from extract files in ``<input_dir>/<extract>/``.

    A lake is read through its journal, which retains every load. When a date is reloaded, its new rows are appended
    and the replaced rows are not retracted, so a stream sees the same data regardless of when it starts.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_lake(spark, input_dir):
        return extract_cells(
            reader.schema(extract_schema(source)).parquet(
                f"{input_dir}/{source.extract}"
            ),
            source,
        )
    return unwrap_envelope(
        reader.schema(ENVELOPE_SCHEMA).parquet(Lake(spark, input_dir).journal(source)),
        source,
    )


def prune_to_matching_months(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter ``history_df`` to the ``month`` values in ``batch_df``, so that other partitions are not read."""
    return history_df.filter(
        F.col("month").isin(
            [row.month for row in batch_df.select("month").distinct().collect()]
        )
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from there on restart."""

    sources: tuple[Source, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writer(self, *cells: DataFrame) -> DataStreamWriter:
        """Define the job's transformation and sink, given one raw input stream for each of its ``sources``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Run a micro-batch every ``trigger_interval`` (e.g. ``"1 minute"``); if unset, process available data and stop."""
        streams = [
            read_source_stream(self.spark, input_dir, source, files_per_batch)
            for source in self.sources
        ]
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        # A streaming query retains the session settings that it was started with.
        with default_settings(self.spark, self._settings()):
            return writer.start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, blocking until done."""
        self.start(input_dir, files_per_batch=files_per_batch).awaitTermination()

    def table(self, name: str, **options) -> VersionedTable:
        """Return the named table that the job merges its micro-batches into."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", **options)

    def versions(self, source: Source) -> VersionedTable:
        """Return the job's table holding the latest version of each source record."""
        return self.table(source.name, combine=partial(newest_versions, source=source))

    def remember(
        self, name: str, batch_df: DataFrame, date_col: str, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Deduplicate a batch against a history table, append the new rows, and return (previous rows, new rows).

        Rows containing nulls are dropped. Data may arrive arbitrarily late, so watermarked state cannot be used.
        The history is partitioned by the ``month`` of ``date_col``, and a batch is compared only with the partitions
        that it touches.
        """
        history = self.table(name, partition_by=["month"])
        distinct_df = batch_df.distinct().selectExpr(
            "*", f"year({date_col}) * 100 + month({date_col}) AS month"
        )
        with cached(distinct_df):
            new_df = distinct_df.dropna()
            if history.latest_version() >= 0:
                new_df = new_df.join(
                    prune_to_matching_months(history.read(), new_df),
                    new_df.columns,
                    "left_anti",
                )
            history.merge(new_df.hint("rebalance", "month"), batch_id)
        return history.last_merge()

    def _settings(self) -> dict[str, str]:
        if not FileSystem(self.spark, self.folder).is_local:
            return {}
        # Spark's default of 200 shuffle partitions per micro-batch would overload a single machine.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        return LOCAL_CHECKPOINT_SETTINGS | shuffle_settings
