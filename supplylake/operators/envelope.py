"""Wrap records in the bronze envelope (lineage columns plus a flat JSON payload) and parse them into typed columns.

Rows have one of three schemas. *Bronze* rows have the seven envelope columns. *Cells* have those plus each source
field as a string. *Typed* rows have the lineage columns plus each field cast to its type. All steps are projections.
"""

from pyspark.sql import DataFrame

from supplylake.catalog import FEEDS, Source
from supplylake.functions.columns import quoted
from supplylake.functions.json_text import parse_json_strict

LANDING_COLUMNS = ("batch_id", "partition_date", "ingestion_timestamp")
LANDING_SCHEMA = (
    "batch_id STRING, partition_date DATE, ingestion_timestamp TIMESTAMP_NTZ"
)

ENVELOPE_TYPES = {
    "source_name": "STRING",
    "ingestion_timestamp": "TIMESTAMP_NTZ",
    "record_timestamp": "TIMESTAMP_NTZ",
    "batch_id": "STRING",
    "source_record_id": "STRING",
    "partition_date": "STRING",
    "payload": "STRING",
}
ENVELOPE_COLUMNS = tuple(ENVELOPE_TYPES)
ENVELOPE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENVELOPE_TYPES.items()
)
LINEAGE_COLUMNS = ENVELOPE_COLUMNS[:-1]


def wrap_in_envelope(
    rows: DataFrame, source: Source, keep_empty: bool = False
) -> DataFrame:
    """Convert raw string rows with landing columns into cells (envelope columns plus string fields).

    Every non-landing column is serialised into the payload, whether or not the source declares it. Missing declared
    fields are null, as are empty strings unless ``keep_empty`` is set. Column pruning skips the JSON encoding when the
    payload is not selected.
    """
    data_cols = [name for name in rows.columns if name not in LANDING_COLUMNS]
    quoted_cols = [quoted(name) for name in data_cols]
    cleaned_exprs = (
        quoted_cols
        if keep_empty
        else [f"if({col} = '', NULL, {col}) AS {col}" for col in quoted_cols]
    )
    missing_exprs = [
        f"CAST(NULL AS STRING) AS {quoted(name)}"
        for name in source.field_names
        if name not in data_cols
    ]
    record_id = " || '|' || ".join(map(quoted, source.id_fields))
    record_time = (
        source.field(source.time_field).value
        if source.time_field
        else "ingestion_timestamp"
    )
    return rows.selectExpr(*LANDING_COLUMNS, *cleaned_exprs, *missing_exprs).selectExpr(
        f"'{source.name}' AS source_name",
        "ingestion_timestamp",
        f"CAST({record_time} AS TIMESTAMP_NTZ) AS record_timestamp",
        "batch_id",
        f"{record_id} AS source_record_id",
        "CAST(partition_date AS STRING) AS partition_date",
        f"to_json(struct({', '.join(quoted_cols)}), map('ignoreNullFields', 'false')) AS payload",
        *map(quoted, source.field_names),
    )


def unwrap_envelope(bronze_df: DataFrame, source: Source) -> DataFrame:
    """Convert bronze rows into cells, parsing each payload once. A malformed payload yields all-null fields.

    Feed payloads are always written by ``wrap_in_envelope`` and contain only strings, so they skip strict parsing.
    """
    schema = source.text_schema
    parse_expr = (
        f"from_json(payload, '{schema}')"
        if source in FEEDS
        else parse_json_strict("payload", schema)
    )
    return bronze_df.selectExpr(
        *ENVELOPE_COLUMNS, f"{parse_expr} AS fields"
    ).selectExpr(*ENVELOPE_COLUMNS, "fields.*")


def cast_cells(cells: DataFrame, source: Source, **extra: str) -> DataFrame:
    """Cast each string field to its type (null if invalid) and add any ``extra`` expressions over the string fields.

    A single-column key is always taken from the envelope's ``source_record_id`` rather than the payload.
    """
    column_exprs = {field.column: field.value for field in source.fields} | extra
    if len(source.key) == 1:
        column_exprs[source.key[0]] = "source_record_id"
    return cells.selectExpr(
        *LINEAGE_COLUMNS,
        *(f"{expr} AS {column}" for column, expr in column_exprs.items()),
    )


def where_parsed(rows: DataFrame, condition: str) -> DataFrame:
    """Filter cells or typed rows on fields that may be parsed from the payload.

    The optimiser would push a plain ``where`` below the parsing step and re-parse the payload for every field
    reference. Exploding to one row or none filters the same way but prevents predicate pushdown.
    """
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def filter_keyed_rows(rows: DataFrame, source: Source) -> DataFrame:
    """Return the typed rows that have a key. Only composite keys are parsed from the payload."""
    return (
        where_parsed(rows, source.has_key)
        if len(source.key) > 1
        else rows.filter(source.has_key)
    )


def build_staging_view(cells: DataFrame, source: Source) -> DataFrame:
    """Build a source's staging view: the key, the batch ID and timestamps, then the remaining typed columns."""
    key = source.key[0] if len(source.key) == 1 else "source_record_id"
    other_cols = [column for column in source.columns if column != key]
    return cast_cells(cells, source).selectExpr(
        key, "batch_id", "ingestion_timestamp", "record_timestamp", *other_cols
    )
