"""Ingestion of branch CSV files: many small files, each with its own header and formatting conventions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.catalog import FEEDS
from supplylake.frames import observe_metrics
from supplylake.functions import csv_text
from supplylake.functions.cells import read_date
from supplylake.functions.columns import aliased_exprs
from supplylake.operators.envelope import ENVELOPE_COLUMNS
from supplylake.operators.versions import get_max_row_per_key
from supplylake.scratch import materialize
from supplylake.sources.lake import Lake, open_tables
from supplylake.sources.run_log import Run
from supplylake.sources.versioned import VersionedTable

DELIVERY_KEY = ["branch", "source_name", "partition_date"]
FILE_ORDER = ["ingestion_timestamp", "file_id"]

REJECTION_REASON_EXPR = f"""CASE
    WHEN NOT {csv_text.ends_outside_quotes("content")} THEN 'a quote is never closed'
    WHEN coalesce(array_size(rows), 0) = 0 THEN 'there is no header'
    WHEN array_contains(rows[0], '') THEN 'a header name is empty'
    WHEN size(array_distinct(rows[0])) < size(rows[0]) THEN 'a header name is repeated'
    WHEN exists(rows, cells -> size(cells) > size(rows[0])) THEN 'a record has more cells than the header' END"""


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse the files of known feeds into ``rows`` of cells, header first, and set ``error`` on invalid files."""
    strip_bom_expr = r"regexp_replace(content, r'\A\x{FEFF}', '')"
    return (
        files_df.filter(F.col("source_name").isin([feed.name for feed in FEEDS]))
        .withColumns(
            {
                "content": F.expr(strip_bom_expr),
                "partition_date": F.expr("string(partition_date)"),
            }
        )
        .selectExpr(
            "*",
            f"transform({csv_text.records('content')}, record -> {csv_text.split_cells('record')}) AS rows",
        )
        .selectExpr("* EXCEPT (content)", f"{REJECTION_REASON_EXPR} AS error")
    )


def _to_bronze_rows(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per record. The header becomes a null-payload marker so empty files are tracked too."""
    cell_expr = "record['{}']".format
    record_id_exprs = {
        feed.name: " || '|' || ".join(map(cell_expr, feed.id_fields)) for feed in FEEDS
    }
    cast_to_timestamp = "CAST({} AS TIMESTAMP_NTZ)".format
    timestamp_exprs = {
        feed.name: cast_to_timestamp(read_date(cell_expr(feed.time_field)))
        for feed in FEEDS
        if feed.time_field
    }

    def build_source_case_expr(
        exprs_by_source: dict[str, str], default_expr: str
    ) -> str:
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {expr}" for name, expr in exprs_by_source.items()
        )
        return f"CASE source_name {when_clauses} ELSE {default_expr} END"

    padded_cells_expr = (
        "zip_with(header, cells, (name, cell) -> if(cell = '', NULL, cell))"
    )
    return (
        files_df.selectExpr("* EXCEPT (rows)", "rows[0] AS header", "rows")
        .selectExpr("* EXCEPT (rows)", "posexplode(rows) AS (place, cells)")
        .selectExpr(
            "*",
            f"if(place = 0, NULL, map_from_arrays(header, {padded_cells_expr})) AS record",
        )
        .select(
            *DELIVERY_KEY,
            *FILE_ORDER,
            "batch_id",
            *aliased_exprs(
                record_timestamp=build_source_case_expr(
                    timestamp_exprs, "ingestion_timestamp"
                ),
                source_record_id=build_source_case_expr(record_id_exprs, "NULL"),
                payload="to_json(record)",
            ),
        )
    )


def _filter_latest_files(rows: DataFrame) -> DataFrame:
    latest_files_df = get_max_row_per_key(
        rows.filter("payload IS NULL"), DELIVERY_KEY, FILE_ORDER
    )
    return rows.join(latest_files_df, latest_files_df.columns, "left_semi")


def _get_branch_table(lake: Lake) -> VersionedTable:
    return lake.stored(
        "bronze",
        "branches",
        combine=_filter_latest_files,
        partition_by=["source_name", "partition_date"],
    )


def read_branch_bronze(lake: Lake) -> DataFrame:
    """Read the ingested records of all branches and sources, with the envelope columns and ``branch``."""
    return (
        _get_branch_table(lake)
        .read()
        .filter("payload IS NOT NULL")
        .select(*ENVELOPE_COLUMNS, "branch")
    )


def read_rejected_files(lake: Lake) -> DataFrame:
    """Read all rejected files, each with its ``error`` and the ``run_id`` that rejected it."""
    return lake.stored("quality", "rejected_files").read()


def land_branch_files(lake: Lake, files_df: DataFrame, run: Run) -> int:
    """Ingest the latest valid file per branch, source and logical date, and return the number of records written.

    A file only replaces an older one with the same branch, source and date, so the load is idempotent. Rejected
    files are logged and neither replace existing data nor block other files.
    """
    table = _get_branch_table(lake)
    with lake.log.attempt(run, "ingest_branch_files") as attempt:
        parsed_df = materialize(parse_files(files_df), "branch-files")
        rejected_df, rejected_metrics = observe_metrics(
            parsed_df.filter("error IS NOT NULL").drop("rows")
        )
        lake.stored("quality", "rejected_files").merge(
            rejected_df.withColumn("run_id", F.lit(run.run_id))
        )

        valid_df = parsed_df.filter("error IS NULL")
        candidates_df = valid_df.select(
            *DELIVERY_KEY, *FILE_ORDER, *aliased_exprs(landed="false")
        )
        if table.latest_version() >= 0:
            existing_df = (
                table.read()
                .filter("payload IS NULL")
                .select(*DELIVERY_KEY, *FILE_ORDER, *aliased_exprs(landed="true"))
            )
            candidates_df = candidates_df.union(existing_df)
        new_file_keys_df = (
            get_max_row_per_key(candidates_df, DELIVERY_KEY, [*FILE_ORDER, "landed"])
            .filter("NOT landed")
            .drop("landed")
        )
        new_files_df = valid_df.join(
            new_file_keys_df, new_file_keys_df.columns, "left_semi"
        ).hint("rebalance", *table.partition_by)
        bronze_df, write_metrics = observe_metrics(
            _to_bronze_rows(new_files_df), records="count(payload)"
        )
        table.merge(bronze_df)
        attempt.records_processed, attempt.records_failed = (
            write_metrics.get["records"],
            rejected_metrics.get["row_count"],
        )
    return attempt.records_processed


def ingest_branch_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the files in the ``branch_files`` table, with any columns or line endings, and return the stored records.

    Returns one row per data record of each current file. ``fields`` holds the header names in code-point order and
    ``cells`` the matching raw values, null if empty or missing. A file is rejected if it has no header, an empty or
    duplicate header name, an unclosed quote, or a record with too many cells.
    """
    lake = Lake(spark, lake_dir)
    land_branch_files(
        lake, open_tables(spark, data_dir).supplied("branch_files"), Run()
    )
    entries_expr = "sort_array(map_entries(from_json(payload, 'MAP<STRING, STRING>')))"
    lineage_columns = [
        "batch_id",
        "ingestion_timestamp",
        "record_timestamp",
        "source_record_id",
    ]
    bronze_df = read_branch_bronze(lake).selectExpr("*", f"{entries_expr} AS entries")
    return bronze_df.selectExpr(
        *DELIVERY_KEY,
        *lineage_columns,
        "entries.key AS fields",
        "entries.value AS cells",
    )
