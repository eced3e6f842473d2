"""Audits of bronze loads, before deduplication to the latest record version."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import FEEDS, SOURCES, Source
from supplylake.functions.columns import aliased_exprs, quoted, struct_of
from supplylake.functions.dates import truncate_to_month, seconds_between
from supplylake.functions.json_text import parse_json_strict
from supplylake.operators.envelope import (
    ENVELOPE_COLUMNS,
    filter_keyed_rows,
    cast_cells,
    where_parsed,
)
from supplylake.operators.series import union_by_name
from supplylake.operators.versions import (
    get_max_row_per_key,
    build_version_history,
    version_order_columns,
)
from supplylake.sources.lake import Lake, open_tables

# The day after the last weekly load of the business year.
YEAR_END_CLOSE = datetime(2026, 1, 13)

# Loads are weekly: warn after one missed load and fail after two.
WARN_HOURS = 7 * 24
FAIL_HOURS = 14 * 24

# Target number of records a task holds in memory while computing first ingestion times.
RECORDS_PER_TASK = 500_000


def find_duplicate_records(cells: DataFrame, source: Source) -> DataFrame:
    """Return duplicate record ids per logical date, with their row count and number of distinct typed versions."""
    typed_struct = f"struct({', '.join(f'{field.value} AS {field.column}' for field in source.fields)})"
    return (
        cells.filter("source_record_id IS NOT NULL")
        .groupBy(
            "source_name",
            "partition_date",
            *aliased_exprs(record_id="source_record_id"),
        )
        .agg(
            *aliased_exprs(
                copies="count(*)", variants=f"count(DISTINCT {typed_struct})"
            )
        )
        .filter("copies > 1")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within a load, distinguishing exact duplicates from conflicting versions.

    One row per source, logical date and record id with ``copies`` > 1. ``variants`` counts distinct versions after
    casting, so ``3`` and ``3.0`` are equal. Above 1, silver had to break a tie between versions ingested together.
    """
    tables = open_tables(spark, data_dir)
    return union_by_name(
        *(find_duplicate_records(tables.standing(source), source) for source in SOURCES)
    )


def find_malformed_rows(cells: DataFrame, source: Source) -> DataFrame:
    """Return bronze rows with unparseable values, unmodified, plus a ``problems`` array describing each value."""
    error_exprs = ", ".join(
        f"""if({field.unreadable}, named_struct(
            'column_name', '{field.name}', 'cell', {quoted(field.name)}, 'is_strict', {field.type.strict}), NULL)"""
        for field in source.typed_fields
    )
    malformed = where_parsed(
        cells, " OR ".join(field.unreadable for field in source.typed_fields)
    )
    return malformed.selectExpr(
        *ENVELOPE_COLUMNS, f"array_compact(array({error_exprs})) AS problems"
    )


def unreadable_cells(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report values that would fail the silver build or silently become null, and quarantine their rows.

    One row per non-empty value that cannot be cast to its type, including in superseded loads. An ``is_strict`` value
    fails the build for as long as it is in bronze. The full affected rows are written to ``quality/quarantine``.
    """
    tables = open_tables(spark, data_dir)
    malformed = union_by_name(
        *(find_malformed_rows(tables.delivered(source), source) for source in SOURCES)
    )
    quarantine = Lake(spark, lake_dir).replace("quality", "quarantine", malformed)
    return quarantine.selectExpr(
        "source_name",
        "partition_date",
        "ingestion_timestamp",
        "source_record_id AS record_id",
        "inline(problems)",
    )


def detect_schema_drift(bronze: DataFrame, source: Source) -> DataFrame:
    """Compare payload fields with the declared schema. Pre-aggregates by field list, which has low cardinality."""
    expected_fields = f"array({', '.join(map(repr, source.field_names))})"
    drift_expr = f"""if(names IS NULL, array(struct(string(NULL) AS field_name, 'malformed' AS drift)), concat(
        transform(array_except({expected_fields}, names), name -> struct(name AS field_name, 'absent' AS drift)),
        transform(array_except(names, {expected_fields}), name -> struct(name AS field_name, 'extra' AS drift))))"""
    payload_fields = f"map_keys({parse_json_strict('payload', 'MAP<STRING, STRING>')})"
    return (
        bronze.groupBy(
            "source_name", "partition_date", *aliased_exprs(names=payload_fields)
        )
        .agg(*aliased_exprs(row_count="count(*)"))
        .selectExpr(
            "source_name",
            "partition_date",
            "row_count",
            f"inline({drift_expr}) AS (field_name, drift)",
        )
        .groupBy("source_name", "partition_date", "drift", "field_name")
        .agg(*aliased_exprs(row_count="sum(row_count)"))
    )


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates whose payloads are missing a declared field, have an unknown field or are not JSON objects.

    Casting silently ignores all three cases, so this report is where upstream schema changes surface. One row per
    source, logical date, ``drift`` type (``absent``, ``extra`` or ``malformed``) and field, with its row count.
    """
    tables = open_tables(spark, data_dir)
    return union_by_name(
        *(detect_schema_drift(tables.standing(source), source) for source in SOURCES)
    )


def get_latest_lineage(cells: DataFrame, source: Source) -> DataFrame:
    """Return the lineage of each key's latest version. Ties on time and content go to the later logical date."""
    latest = get_max_row_per_key(
        filter_keyed_rows(cast_cells(cells, source), source),
        source.key,
        [
            *version_order_columns(source),
            "partition_date",
            "batch_id",
            "source_record_id",
        ],
        versions="count(*)",
        first_ingestion="min(ingestion_timestamp)",
    )
    return latest.selectExpr(
        f"'{source.name}' AS source_name",
        "source_record_id AS record_id",
        "partition_date",
        "batch_id",
        "ingestion_timestamp",
        "first_ingestion",
        "versions",
        f"coalesce({source.is_live}, false) AS is_live",
    )


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each record to the run and logical date that supplied its latest version or deleted it.

    One row per source and key in bronze, with its number of ``versions`` and first ingestion time. If ``is_live`` is
    false, the record is excluded from silver because its latest version is incomplete or blank.
    """
    tables = open_tables(spark, data_dir)
    return union_by_name(
        *(get_latest_lineage(tables.standing(source), source) for source in SOURCES)
    )


def count_changes_per_ingestion(
    cells: DataFrame, source: Source, late_days: int = 7
) -> DataFrame:
    """Count new, changed and unchanged keys per ingestion. New keys dated over ``late_days`` earlier count as late."""
    compare_columns = [*source.attributes, *source.key]
    business_date = (
        source.field(source.time_field).column
        if source.time_field
        else "CAST(NULL AS DATE)"
    )
    is_late = f"datediff(date(ingestion_timestamp), {business_date}) > {late_days}"
    typed_rows = cast_cells(cells.filter("source_record_id IS NOT NULL"), source)
    return (
        build_version_history(typed_rows, ["source_record_id"], compare_columns)
        .groupBy(*aliased_exprs(source_name=f"'{source.name}'"), "ingestion_timestamp")
        .agg(
            *aliased_exprs(
                new_keys="count_if(previous IS NULL)",
                changed_keys=f"count_if(previous != {struct_of(compare_columns)})",
                unchanged_keys=f"count_if(previous = {struct_of(compare_columns)})",
                late_keys=f"count_if(previous IS NULL AND {is_late})",
            )
        )
    )


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of new, changed, unchanged and late-arriving records in each ingestion.

    One row per feed and ingestion time. Each record is compared with its previous version after casting, so
    ``new_keys``, ``changed_keys`` and ``unchanged_keys`` sum to the number of distinct ids. ``late_keys`` counts new
    records dated more than a week before their ingestion.
    """
    tables = open_tables(spark, data_dir)
    return union_by_name(
        *(
            count_changes_per_ingestion(tables.standing(source), source)
            for source in FEEDS
        )
    )


def check_freshness(
    cells: DataFrame,
    source: Source,
    as_of: datetime,
    warn_hours: int = WARN_HOURS,
    fail_hours: int = FAIL_HOURS,
) -> DataFrame:
    """Return one row with the age and row count of a source's latest ingestion, even if it was never ingested."""
    age_seconds = seconds_between("last_ingestion", f"TIMESTAMP_NTZ'{as_of}'")
    return (
        cells.groupBy("ingestion_timestamp")
        .agg(*aliased_exprs(row_count="count(*)"))
        .selectExpr(
            f"'{source.name}' AS source_name",
            "max(ingestion_timestamp) AS last_ingestion",
            "coalesce(max_by(row_count, ingestion_timestamp), 0) AS last_rows",
        )
        .selectExpr(
            "*",
            f"double({age_seconds}) / 3600 AS age_hours",
            f"if(age_hours <= {warn_hours}, 'pass', if(age_hours <= {fail_hours}, 'warn', 'fail')) AS outcome",
        )
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = YEAR_END_CLOSE,
    warn_hours: int = WARN_HOURS,
    fail_hours: int = FAIL_HOURS,
) -> DataFrame:
    """Report the freshness of each source as pass, warn or fail.

    One row per source, with the age of its latest ingestion at ``as_of`` (``age_hours``) and that ingestion's row
    count (``last_rows``). A source that was never ingested fails.
    """
    tables = open_tables(spark, data_dir)
    return union_by_name(
        *(
            check_freshness(
                tables.delivered(source), source, as_of, warn_hours, fail_hours
            )
            for source in SOURCES
        )
    )


def check_load_volumes(
    bronze: DataFrame, lookback: int = 8, min_periods: int = 4
) -> DataFrame:
    """Compare the row count of each date's latest load with the mean of the source's previous ``lookback`` dates."""
    frame = f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    trailing_window = f"OVER (PARTITION BY source_name ORDER BY partition_date {frame})"
    outcome = """CASE
        WHEN baseline IS NULL THEN 'unknown'
        WHEN row_count < baseline / 2 THEN 'low'
        WHEN row_count > baseline * 2 THEN 'high'
        ELSE 'normal' END"""
    return (
        bronze.groupBy("source_name", "partition_date", "ingestion_timestamp")
        .agg(*aliased_exprs(row_count="count(*)"))
        .groupBy("source_name", *aliased_exprs(partition_date="date(partition_date)"))
        .agg(*aliased_exprs(row_count="max_by(row_count, ingestion_timestamp)"))
        .selectExpr(
            "*",
            f"if(count(*) {trailing_window} >= {min_periods}, avg(row_count) {trailing_window}, NULL) AS baseline",
        )
        .selectExpr("*", f"{outcome} AS outcome")
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads that are much smaller or larger than recent ones, such as truncated files.

    One row per feed and logical date. ``baseline`` is the mean row count of up to eight previous dates. A load is
    ``low`` below half the baseline, ``high`` above twice the baseline, and ``unknown`` until four previous dates exist.
    """
    tables = open_tables(spark, data_dir)
    return check_load_volumes(
        union_by_name(
            *(
                tables.delivered(source).selectExpr(*ENVELOPE_COLUMNS)
                for source in FEEDS
            )
        )
    )


def summarise_arrival_delays(
    bronze: DataFrame, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Summarise the lag in days between each record's business date and its first ingestion.

    Most records arrive only once and compress well, so partitions are sized by row count rather than bytes. The exact
    percentiles use little memory because they keep one counter per distinct lag value.
    """
    record_key = ["source_name", "source_record_id", "day"]
    num_partitions = max(
        bronze.count() // records_per_task + 1,
        bronze.sparkSession.sparkContext.defaultParallelism,
    )
    percentile = "int(percentile_disc({}) WITHIN GROUP (ORDER BY days))".format
    return (
        bronze.selectExpr("*", "date(record_timestamp) AS day")
        .transform(where_parsed, "source_record_id IS NOT NULL AND day IS NOT NULL")
        .repartition(num_partitions, *record_key)
        .groupBy(*record_key)
        .agg(*aliased_exprs(arrived="date(min(ingestion_timestamp))"))
        .selectExpr("*", "datediff(arrived, day) AS days")
        .filter("days IS NOT NULL")
        .groupBy("source_name", *aliased_exprs(business_month=truncate_to_month("day")))
        .agg(
            *aliased_exprs(
                records="count(*)",
                p50_days=percentile(0.5),
                p95_days=percentile(0.95),
                max_days="max(days)",
            )
        )
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag, which indicates when a month can be closed and how far back to backfill.

    One row per dated feed and order or stock month. ``p50_days`` and ``p95_days`` are the median and 95th percentile
    lag from business date to first ingestion. A record whose date was corrected is counted under each date.
    """
    tables = open_tables(spark, data_dir)
    dated_feeds = (source for source in FEEDS if source.time_field)
    return summarise_arrival_delays(
        union_by_name(
            *(
                tables.delivered(source).selectExpr(*ENVELOPE_COLUMNS)
                for source in dated_feeds
            )
        )
    )
