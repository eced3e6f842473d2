"""On-demand export of gold tables to an external warehouse."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from supplylake.frames import map_concurrently, observe_metrics, create_local_dataframe
from supplylake.functions.columns import aliased_exprs
from supplylake.operators.star import GOLD_TABLES, GoldTable
from supplylake.plans.gold import CONTROL_SCHEMA, Control, control_figures
from supplylake.sources.lake import Lake, open_tables
from supplylake.sources.run_log import Run
from supplylake.sources.tables import TableCatalog


@dataclass(frozen=True)
class Warehouse:
    """Export target: any Spark data source, with ``{table}`` in its options as a placeholder for the table name.

    For example ``Warehouse("jdbc", {"url": url, "dbtable": "gold.{table}", "numPartitions": "16"})``, or
    ``Warehouse("orc", {"path": stage + "/{table}"})`` for a warehouse that bulk-loads files.
    """

    format: str
    options: Mapping[str, str]

    def __post_init__(self):
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError(
                "one option must hold {table}, or all tables would overwrite each other"
            )

    def options_for(self, table: GoldTable) -> dict[str, str]:
        return {
            name: value.replace("{table}", table.name)
            for name, value in self.options.items()
        }


def export_gold(
    lake: Lake, warehouse: Warehouse, run: Run, tables: TableCatalog | None = None
) -> list[Control]:
    """Overwrite the seven warehouse tables with the gold tables from the lake, or from ``tables`` if given.

    Each exported table is read back, and the task fails if its control totals differ from those of the rows written.
    """

    def export_table(table: GoldTable) -> Control:
        options = warehouse.options_for(table)
        control_exprs = control_figures(table)
        source_df, source_metrics = observe_metrics(
            (tables or lake).gold(table), **control_exprs
        )
        source_df.write.save(format=warehouse.format, mode="overwrite", **options)
        target_df = lake.spark.read.load(format=warehouse.format, **options)
        target_metrics = (
            target_df.agg(*aliased_exprs(row_count="count(*)", **control_exprs))
            .first()
            .asDict()
        )
        if target_metrics != source_metrics.get:
            raise RuntimeError(
                f"{table.name} differs in the warehouse: sent {source_metrics.get}, found {target_metrics}"
            )
        return Control(table.name, **target_metrics)

    with lake.log.attempt(run, "gold_warehouse_load") as attempt:
        controls = map_concurrently(lake.spark, export_table, GOLD_TABLES)
        attempt.records_processed = sum(control.row_count for control in controls)
    return controls


def gold_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export the star schema to a warehouse, by default as Parquet files for bulk loading, and verify each table.

    Returns one row per table with the control totals read back from the target. The load fails if they differ from
    those of the rows written.
    """
    lake = Lake(spark, lake_dir)
    warehouse = warehouse or Warehouse(
        "parquet", {"path": lake.path("export", "{table}"), "compression": "zstd"}
    )
    controls = export_gold(lake, warehouse, Run(), open_tables(spark, data_dir))
    return create_local_dataframe(spark, map(astuple, controls), CONTROL_SCHEMA)
