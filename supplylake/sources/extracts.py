"""Read a directory of extracts: Parquet tables of delivery history from which every layer is derived on the fly."""

from pyspark.sql import DataFrame

from supplylake.catalog import MARKET, Source
from supplylake.functions.columns import quoted
from supplylake.operators.envelope import (
    ENVELOPE_SCHEMA,
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    unwrap_envelope,
    wrap_in_envelope,
)
from supplylake.operators.star import GoldTable
from supplylake.operators.versions import get_current_rows, filter_latest_loads
from supplylake.sources.run_log import RUN_LOG_SCHEMA
from supplylake.sources.tables import TableCatalog


def extract_schema(source: Source) -> str:
    """Return the schema of a source's extract.

    Feed extracts have string columns plus the landing columns. Videos and comments share one table of bronze rows.
    """
    return (
        ENVELOPE_SCHEMA
        if source in MARKET
        else f"{source.text_schema}, {LANDING_SCHEMA}"
    )


def extract_cells(df: DataFrame, source: Source) -> DataFrame:
    """Return a source's raw rows from a batch or streaming DataFrame that matches its ``extract_schema``."""
    if source in MARKET:
        return unwrap_envelope(df.filter(f"source_name = '{source.name}'"), source)
    return wrap_in_envelope(df, source)


class ExtractReader(TableCatalog):
    """Reads ``<root>/<extract>.parquet`` (a file or directory) for each source, and ``<root>/run_log.parquet``."""

    def extract(self, source: Source) -> DataFrame:
        return self._parquet(source.extract, extract_schema(source))

    def delivered(self, source: Source) -> DataFrame:
        return extract_cells(self.extract(source), source)

    def standing(self, source: Source) -> DataFrame:
        if source in MARKET:
            return self.delivered(source)
        # Use the stored schema so the payload mirrors the extract, including extra columns and omitting missing ones.
        extract_df = self.spark.read.parquet(
            f"{self.root}/{source.extract}.parquet", mergeSchema=True
        )
        payload_exprs = (
            f"string({quoted(name)}) AS {quoted(name)}"
            for name in extract_df.columns
            if name not in LANDING_COLUMNS
        )
        landing_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in map(str.split, LANDING_SCHEMA.split(","))
        )
        return wrap_in_envelope(
            filter_latest_loads(extract_df.selectExpr(*payload_exprs, *landing_exprs)),
            source,
        )

    def current(self, source: Source) -> DataFrame:
        return get_current_rows(self.versions(source), source)

    def gold(self, table: GoldTable) -> DataFrame:
        return table.build(self.spark, self.current)

    def run_log(self) -> DataFrame:
        return self._parquet("run_log", RUN_LOG_SCHEMA)
