"""Bronze retention: archive superseded rows so that resent snapshots do not accumulate."""

from collections import Counter
from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.catalog import SOURCES, Source
from supplylake.frames import map_concurrently, create_local_dataframe
from supplylake.functions.columns import aliased_exprs
from supplylake.operators.envelope import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    filter_keyed_rows,
    cast_cells,
)
from supplylake.operators.versions import get_max_row_per_key, version_order_columns
from supplylake.plans.ingest import import_history
from supplylake.scratch import materialize
from supplylake.sources.dated import overwrite_partitions
from supplylake.sources.lake import Lake, open_tables
from supplylake.sources.run_log import Run

ARCHIVE_SUMMARY_SCHEMA = "source_name STRING, partition_date STRING, rows_before BIGINT, rows_kept BIGINT, rows_archived BIGINT"

# Physical location of a bronze row within its date partition, and its word index and bit mask in the file's bitmap.
ROW_LOCATION_EXPRS = {
    "file": "xxhash64(_metadata.file_name)",
    "position": "_metadata.row_index",
}
WORD = "position DIV 64"
BIT = "shiftleft(1L, int(position % 64))"

# Maximum number of rows whose bitmaps (one bit per row) are broadcast at once.
MAX_BATCH_ROWS = 32_000_000


def read_archived_rows(lake: Lake, source: Source) -> DataFrame:
    """Read the rows archived from a bronze table. ``edition`` is the partition version that each row came from."""
    reader = lake.spark.read.schema(f"{ENVELOPE_SCHEMA}, edition STRING")
    return reader.parquet(lake.path("archive", f"bronze_{source.name}")).select(
        *ENVELOPE_COLUMNS, "edition"
    )


def _count_rows_per_date(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy("partition_date").count().collect()))


def _build_latest_version_bitmaps(
    lake: Lake, source: Source, cutoff_predicate: str
) -> DataFrame:
    """Build bitmaps of the pre-cutoff rows that are their key's latest version, as 64-bit words in ``marks``."""
    versions_df = filter_keyed_rows(
        cast_cells(lake.delivered(source), source, **ROW_LOCATION_EXPRS), source
    )
    latest_df = get_max_row_per_key(
        versions_df,
        source.key,
        [*version_order_columns(source), "partition_date", *ROW_LOCATION_EXPRS],
    ).filter(cutoff_predicate)
    return latest_df.groupBy("partition_date", "file", *aliased_exprs(word=WORD)).agg(
        *aliased_exprs(marks=f"bit_or({BIT})")
    )


def _batch_dates(row_counts: Mapping[str, int]) -> Iterator[Counter]:
    """Yield per-date row counts in batches of at most ``MAX_BATCH_ROWS`` rows. An oversized date gets its own batch."""
    batch = Counter()
    for partition_date, row_count in sorted(row_counts.items()):
        if batch and batch.total() + row_count > MAX_BATCH_ROWS:
            yield batch
            batch = Counter()
        batch[partition_date] = row_count
    if batch:
        yield batch


def _archive_batch(
    lake: Lake, source: Source, bitmaps_df: DataFrame, batch: Counter
) -> Counter:
    """Archive a batch's rows that are not set in the bitmaps, then rewrite its bronze partitions with the rest.

    Returns the archived row count per date. The archive is partitioned by date and edition, so retrying an
    interrupted run overwrites its earlier output.
    """
    in_batch = F.col("partition_date").isin(list(batch))
    bitmaps_df = bitmaps_df.filter(in_batch).hint(
        "broadcast" if batch.total() <= MAX_BATCH_ROWS else "shuffle_hash"
    )
    bronze_df = (
        lake.bronze(source)
        .select("*", *aliased_exprs(**ROW_LOCATION_EXPRS))
        .filter(in_batch)
        .select("*", *aliased_exprs(word=WORD))
    )
    joined_df = bronze_df.join(bitmaps_df, ["partition_date", "file", "word"], "left")
    is_retained = f"coalesce(marks, 0) & {BIT} != 0"

    # Safe to broadcast: one row per logical date.
    editions_df = create_local_dataframe(
        lake.spark,
        lake.bronze_editions(source).items(),
        "partition_date STRING, edition STRING",
    )
    superseded_df = (
        joined_df.filter(f"NOT ({is_retained})")
        .select(*ENVELOPE_COLUMNS)
        .join(F.broadcast(editions_df), "partition_date")
    )
    overwrite_partitions(
        superseded_df,
        lake.path("archive", f"bronze_{source.name}"),
        *editions_df.columns,
    )

    archived_df = read_archived_rows(lake, source).filter(in_batch)
    archived_counts = _count_rows_per_date(
        archived_df.join(F.broadcast(editions_df), editions_df.columns, "left_semi")
    )
    lake.rewrite_dates(source, joined_df.filter(is_retained), batch)
    return archived_counts


def _archive_source(lake: Lake, source: Source, cutoff: date) -> list[tuple]:
    """Archive one source's superseded rows and return a summary tuple per date.

    Versions are selected by typed values and row locations only, so payloads are copied straight from file to file.
    """
    counts_before, archived_counts = (
        _count_rows_per_date(lake.bronze(source)),
        Counter(),
    )
    eligible_counts = {
        day: row_count for day, row_count in counts_before.items() if day < str(cutoff)
    }
    if eligible_counts:
        bitmaps_df = materialize(
            _build_latest_version_bitmaps(lake, source, f"partition_date < '{cutoff}'"),
            "retained",
        )
        retained_counts = dict(
            bitmaps_df.groupBy("partition_date")
            .agg(*aliased_exprs(rows="sum(bit_count(marks))"))
            .collect()
        )
        for batch in _batch_dates(
            {
                day: row_count
                for day, row_count in eligible_counts.items()
                if row_count > retained_counts.get(day, 0)
            }
        ):
            archived_counts += _archive_batch(lake, source, bitmaps_df, batch)
    counts_after = _count_rows_per_date(lake.bronze(source))
    return [
        (source.name, day, row_count, counts_after[day], archived_counts[day])
        for day, row_count in sorted(counts_before.items())
    ]


def archive_superseded(lake: Lake, cutoff: date, run: Run) -> DataFrame:
    """Archive all rows with a logical date before ``cutoff``, except the latest version of each key.

    The latest version is retained even if it is a tombstone, so silver is unaffected. Rows are archived unchanged
    before they are removed from bronze, and partitions with nothing to archive are not rewritten. Returns one row per
    source and date with the number of rows before the run, retained, and archived by this run.
    """
    with lake.log.attempt(run, "bronze_retention") as attempt:
        summaries_per_source = map_concurrently(
            lake.spark, lambda source: _archive_source(lake, source, cutoff), SOURCES
        )
        summaries = [
            summary
            for source_summaries in summaries_per_source
            for summary in source_summaries
        ]
        attempt.records_processed = sum(summary[-1] for summary in summaries)
    return create_local_dataframe(lake.spark, summaries, ARCHIVE_SUMMARY_SCHEMA)


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 10, 1),
) -> DataFrame:
    """Archive superseded rows with a logical date before ``cutoff`` and return row counts per source and date.

    The history under ``data_dir`` is first imported into the lake's bronze layer; pass the same lake as both
    directories to apply retention in place. If versions tie on timestamp and content, the one with the later logical
    date is retained.
    """
    lake = Lake(spark, lake_dir)
    history = open_tables(spark, data_dir)
    run = Run()
    if history.root != lake.root:
        import_history(lake, history, run)
    return archive_superseded(lake, cutoff, run)
