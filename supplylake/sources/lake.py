"""The data lake: plain Parquet tables under one root directory.

::

    bronze/bronze_<source>/partition_date=<date>/    raw rows as delivered
    journal/<source>/                                append-only load history, once a stream reads the source
    archive/bronze_<source>/                         superseded rows removed from bronze
    silver/silver_<source>/                          the latest version of each record
    gold/<table>/                                    the star schema
    marts/  models/  quality/  export/               report outputs
    run_log/  check_log/                             task attempts and check results

Silver, gold, marts and quality tables are versioned, so a failed write leaves the previous version readable.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.catalog import Source
from supplylake.files import FileSystem
from supplylake.frames import map_concurrently, observe_metrics, create_local_dataframe
from supplylake.operators.envelope import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    unwrap_envelope,
)
from supplylake.operators.star import GoldTable
from supplylake.operators.versions import newest_versions
from supplylake.scratch import create_scratch_dir
from supplylake.sources.dated import overwrite_partitions
from supplylake.sources.extracts import ExtractReader
from supplylake.sources.run_log import CHECK_LOG_SCHEMA, AppendOnlyLog, RunLog
from supplylake.sources.tables import TableCatalog
from supplylake.sources.versioned import VersionedTable

VERSIONED_LAYERS = ("bronze", "silver", "gold", "marts", "quality")


class Lake(TableCatalog):
    """Reads and writes the lake's layers. Without a ``root``, uses a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root or create_scratch_dir(spark, "lake"))
        self.log = RunLog(spark, f"{self.root}/run_log")
        self.check_log = AppendOnlyLog(
            spark, f"{self.root}/check_log", CHECK_LOG_SCHEMA
        )

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def bronze_path(self, source: Source) -> str:
        return self.path("bronze", f"bronze_{source.name}")

    def stored(self, layer: str, table: str, **options) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path(layer, table), **{"compression": "zstd", **options}
        )

    def silver(self, source: Source) -> VersionedTable:
        """Return the table of the latest version per key. Deletes are kept as tombstones for later merges."""
        return self.stored(
            "silver",
            f"silver_{source.name}",
            combine=partial(newest_versions, source=source),
        )

    def bronze(self, source: Source) -> DataFrame:
        """Read all partitions of a bronze table, or return an empty DataFrame if nothing has been ingested."""
        if not self.files.exists(self.bronze_path(source)):
            return create_local_dataframe(self.spark, [], ENVELOPE_SCHEMA)
        return (
            self.spark.read.schema(ENVELOPE_SCHEMA)
            .parquet(self.bronze_path(source))
            .selectExpr(*ENVELOPE_COLUMNS)
        )

    def bronze_dates(self, source: Source) -> set[str]:
        """Return every logical date ever ingested, including those whose partitions are now empty."""
        return {
            name.removeprefix("partition_date=")
            for name in self.files.names(self.bronze_path(source))
        }

    def bronze_editions(
        self, source: Source, bronze_df: DataFrame | None = None
    ) -> dict[str, str]:
        """Map each logical date to a version token (its last file name) that changes whenever the date is reloaded.

        Pass an existing ``bronze_df`` for the source to avoid listing its partitions again.
        """
        bronze_df = self.bronze(source) if bronze_df is None else bronze_df
        partition_files = (
            path.split("/")[-2:] for path in sorted(bronze_df.inputFiles())
        )
        return {
            partition_dir.removeprefix("partition_date="): file_name
            for partition_dir, file_name in partition_files
        }

    def journal(self, source: Source) -> str:
        """Return the path of the append-only journal: a bronze snapshot taken on first use, plus every later load."""
        journal_dir = self.path("journal", source.name)
        if not self.files.exists(f"{journal_dir}/_opened"):
            self.bronze(source).write.parquet(journal_dir, "overwrite")
            self.files.publish_line(f"{journal_dir}/_opened", "")
        return journal_dir

    def replace_dates(
        self, source: Source, df: DataFrame, dates: Iterable[date] = ()
    ) -> int:
        """Write ``df`` with ``rewrite_dates``, append it to the source's journal if any, and return the row count."""
        row_count, written_dates = self.rewrite_dates(source, df, dates)
        if self.files.exists(f"{self.path('journal', source.name)}/_opened"):
            written_df = self.bronze(source).filter(
                F.col("partition_date").isin(written_dates)
            )
            written_df.write.parquet(self.journal(source), "append")
        return row_count

    def rewrite_dates(
        self, source: Source, df: DataFrame, dates: Iterable[date | str]
    ) -> tuple[int, list[str]]:
        """Overwrite the bronze partitions present in ``df`` and truncate the remaining partitions in ``dates``.

        New files are committed only once all are written, so a failed job leaves the table unchanged. Returns the
        row count and the dates written.
        """
        path = self.bronze_path(source)
        df, observation = observe_metrics(
            df.selectExpr(*ENVELOPE_COLUMNS), dates="collect_set(partition_date)"
        )
        overwrite_partitions(df, path, "partition_date")
        # Dynamic partition overwrite skips dates with no incoming rows, so truncate those explicitly.
        dates_to_truncate = set(map(str, dates)).difference(observation.get["dates"])
        if dates_to_truncate:
            empty_df = create_local_dataframe(self.spark, [], ENVELOPE_SCHEMA).drop(
                "partition_date"
            )
            partition_dirs = [
                f"{path}/partition_date={day}"
                for day in dates_to_truncate & self.bronze_dates(source)
            ]
            map_concurrently(
                self.spark,
                lambda partition_dir: empty_df.write.parquet(
                    partition_dir, "overwrite"
                ),
                partition_dirs,
            )
        return observation.get["row_count"], list(observation.get["dates"])

    def replace(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an entire table and read it back."""
        versioned_table = self.stored(layer, table)
        versioned_table.replace(df)
        return versioned_table.read()

    def expirable(self, keep_versions: int = 2) -> list[str]:
        """List the directories left by superseded versions and failed writes. The library never deletes them."""
        tables = (
            (layer, table)
            for layer in VERSIONED_LAYERS
            for table in self.files.names(f"{self.root}/{layer}")
        )
        return [
            part_dir
            for table in tables
            for part_dir in self.stored(*table).expirable(keep_versions)
        ]

    def delivered(self, source: Source) -> DataFrame:
        return unwrap_envelope(self.bronze(source), source)

    def standing(self, source: Source) -> DataFrame:
        return self.delivered(source)

    def current(self, source: Source) -> DataFrame:
        return (
            self.silver(source)
            .read()
            .filter(source.is_live)
            .selectExpr(*source.columns)
        )

    def gold(self, table: GoldTable) -> DataFrame:
        return self.stored("gold", table.name).read()

    def run_log(self) -> DataFrame:
        return self.log.read()

    def table(self, name: str) -> DataFrame:
        if name in ("offending_rows", "rejected_files"):
            return self.stored("quality", name).read()
        return self.check_log.read() if name == "check_log" else super().table(name)


def is_lake(spark: SparkSession, path: str) -> bool:
    """Return whether a job has used ``path`` as its lake root."""
    fs = FileSystem(spark, str(path))
    return any(fs.exists(f"{path}/{subdir}") for subdir in ("bronze", "run_log"))


def open_tables(spark: SparkSession, data_dir: str) -> TableCatalog:
    """Open ``data_dir`` as a lake if it is one, otherwise as a directory of extracts."""
    catalog = (
        Lake(spark, data_dir)
        if is_lake(spark, data_dir)
        else ExtractReader(spark, data_dir)
    )
    if not catalog.files.exists(catalog.root):
        raise FileNotFoundError(f"there is no folder {catalog.root}")
    return catalog


def read_current_tables(
    spark: SparkSession, data_dir: str, *sources: Source
) -> list[DataFrame]:
    """Read the current rows of each source from ``data_dir``."""
    catalog = open_tables(spark, data_dir)
    return [catalog.current(source) for source in sources]
