"""The table interface used by reports, audits and models, backed by either a lake or a directory of extracts."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import SOURCES, Source
from supplylake.files import FileSystem
from supplylake.operators.envelope import (
    ENVELOPE_COLUMNS,
    LANDING_SCHEMA,
    build_staging_view,
    cast_cells,
)
from supplylake.operators.star import GOLD_TABLES_BY_NAME, GoldTable
from supplylake.sources.responses import RESPONSE_SCHEMAS, MarketResponses

# Externally supplied tables that no job writes, stored as ``<name>.parquet`` at the lake or extract root.
SUPPLIED_SCHEMAS = {
    "search_topics": "line_no BIGINT, topic_id STRING, query STRING, language STRING",
    "comment_labels": "comment_id STRING, sentiment STRING",
    "sentiment_lexicon": "word STRING, score INT",
    "branch_files": f"file_id BIGINT, branch STRING, source_name STRING, content STRING, {LANDING_SCHEMA}",
    **RESPONSE_SCHEMAS,
}

TABLE_NAMES = (
    *(
        f"{layer}_{source.name}"
        for layer in ("bronze", "stg", "silver")
        for source in SOURCES
    ),
    *GOLD_TABLES_BY_NAME,
    "run_log",
    "check_log",
    "offending_rows",
    "rejected_files",
)


class TableCatalog(ABC):
    """Lazy access to every data layer under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, str(root))
        self.root = self.files.qualified(str(root))

    @abstractmethod
    def delivered(self, source: Source) -> DataFrame:
        """Return all stored raw rows, including those from superseded loads."""

    @abstractmethod
    def standing(self, source: Source) -> DataFrame:
        """Return the raw rows from the latest load of each logical date, matching what bronze retains."""

    @abstractmethod
    def current(self, source: Source) -> DataFrame:
        """Return the silver rows: the latest version of each record, excluding deleted records."""

    @abstractmethod
    def gold(self, table: GoldTable) -> DataFrame:
        """Return a star schema table."""

    @abstractmethod
    def run_log(self) -> DataFrame:
        """Return the logged task attempts."""

    def versions(self, source: Source) -> DataFrame:
        """Return all stored rows, cast to the source's types, with their lineage columns."""
        return cast_cells(self.delivered(source), source)

    def supplied(self, name: str) -> DataFrame:
        """Read an externally supplied table, such as the sentiment lexicon."""
        return self._parquet(name, SUPPLIED_SCHEMAS[name])

    def market_responses(self) -> MarketResponses:
        return MarketResponses(
            self.supplied("search_topics"), *map(self.supplied, RESPONSE_SCHEMAS)
        )

    def table(self, name: str) -> DataFrame:
        """Look up a table by public name, e.g. ``bronze_sales``, ``stg_sales``, ``silver_sales`` or ``fact_sales``."""
        if name == "run_log":
            return self.run_log()
        if name in GOLD_TABLES_BY_NAME:
            return self.gold(GOLD_TABLES_BY_NAME[name])
        for source in SOURCES:
            if name == f"bronze_{source.name}":
                return self.standing(source).selectExpr(*ENVELOPE_COLUMNS)
            if name == f"stg_{source.name}":
                return build_staging_view(self.standing(source), source)
            if name == f"silver_{source.name}":
                return self.current(source)
        raise KeyError(f"{self.root} has no table named {name}")

    def register(self, *names: str) -> None:
        """Register tables as temporary views for ``spark.sql``, without persisting anything."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    def _parquet(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")
