"""Deduplication of record versions and of repeated loads of a logical date."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.catalog import Source
from supplylake.functions.columns import aliased_exprs, struct_of
from supplylake.operators.envelope import filter_keyed_rows


def get_max_row_per_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    order_columns: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Return the ``order_columns`` of the maximum row per key (nulls sort lowest), plus any extra aggregates.

    This uses an aggregation, so each task shuffles only one row per key regardless of how many versions it reads.
    """
    max_rows_df = rows.groupBy(*key_columns).agg(
        *aliased_exprs(winner=f"max({struct_of(order_columns)})", **extra_aggs)
    )
    return max_rows_df.selectExpr(*key_columns, "winner.*", *extra_aggs)


def version_order_columns(source: Source) -> list[str]:
    """Return the columns that order versions: the ingestion timestamp, then attribute values as tiebreakers."""
    return ["ingestion_timestamp", *source.attributes]


def envelope_key_expr(source: Source) -> str:
    """Return a SQL expression for a key shared by all versions of a record, without parsing the payload.

    The key is not unique: a few other records may share it. A composite key consists of string fields and the
    record's date, which may be padded with spaces and is null if it cannot be parsed.
    """
    if len(source.key) == 1:
        return "source_record_id"
    return (
        "if(record_timestamp IS NULL, NULL, regexp_replace(source_record_id, ' ', ''))"
    )


def newest_versions(rows: DataFrame, source: Source) -> DataFrame:
    """Deduplicate typed rows to the latest version per key, including tombstones."""
    return get_max_row_per_key(
        filter_keyed_rows(rows, source), source.key, version_order_columns(source)
    )


def get_current_rows(rows: DataFrame, source: Source) -> DataFrame:
    """Build the silver table from typed rows: the latest version of each live record, without lineage columns."""
    return (
        newest_versions(rows, source).filter(source.is_live).selectExpr(*source.columns)
    )


def get_live_keys(versions_df: DataFrame, source: Source) -> DataFrame:
    """Return the keys whose latest version is live, given typed rows with non-null keys.

    Ordering columns after the last one referenced by ``is_live`` cannot affect the result, so they are not read.
    """
    order_columns = version_order_columns(source)
    is_live_tokens = re.findall(r"\w+", source.is_live)
    last_index = max(
        (
            index
            for index, column in enumerate(order_columns)
            if column in is_live_tokens
        ),
        default=0,
    )
    return (
        get_max_row_per_key(versions_df, source.key, order_columns[: last_index + 1])
        .filter(source.is_live)
        .select(*source.key)
    )


def build_version_history(
    rows: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one version per key and ingestion time, with its ``previous`` values and ``replaced_at`` timestamp.

    Versions ingested together are deduplicated first, so each window partition holds at most one row per load.
    """
    versions_df = get_max_row_per_key(
        rows, [*key_columns, "ingestion_timestamp"], value_columns
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(key_columns)} ORDER BY ingestion_timestamp)"
    )
    return versions_df.selectExpr(
        "*",
        f"lag({struct_of(value_columns)}) {over_clause} AS previous",
        f"lead(ingestion_timestamp) {over_clause} AS replaced_at",
    )


def filter_latest_loads(feed_df: DataFrame) -> DataFrame:
    """Keep only the rows from the latest load of each logical date."""
    latest_loads_df = feed_df.groupBy("partition_date").agg(
        *aliased_exprs(ingestion_timestamp="max(ingestion_timestamp)")
    )
    # Safe to broadcast: one row per calendar day, regardless of feed size.
    return feed_df.join(
        F.broadcast(latest_loads_df),
        ["partition_date", "ingestion_timestamp"],
        "left_semi",
    )
