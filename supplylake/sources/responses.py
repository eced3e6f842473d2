"""Read the topic file and the landed API responses from the video platform.

``<input>/search_topics.csv`` lists the topics in priority order. ``search_responses/``, ``video_responses/`` and
``comment_responses/`` contain one JSON response per line. The logical date comes from a field or a ``partition_date=``
directory; with partitioned input, a run reads only its own dates. Responses without a date default to the run's date
if the run has exactly one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.operators.envelope import LANDING_SCHEMA
from supplylake.sources.deliveries import CSV_DIALECT
from supplylake.sources.run_log import Run

# The response fields used by the pipeline, plus the fields that identify the originating request.
RESPONSE_SCHEMAS = {
    "search_responses": f"""
        response_id BIGINT, topic_id STRING, items ARRAY<STRUCT<id: STRUCT<videoId: STRING>>>, {LANDING_SCHEMA}""",
    "video_responses": f"""
        response_id BIGINT,
        items ARRAY<STRUCT<
            id: STRING,
            snippet: STRUCT<channelTitle: STRING, title: STRING, publishedAt: STRING>,
            statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>>>,
        {LANDING_SCHEMA}""",
    "comment_responses": f"""
        response_id BIGINT, video_id STRING, error STRING,
        items ARRAY<STRUCT<snippet: STRUCT<topLevelComment: STRUCT<
            id: STRING,
            snippet: STRUCT<textDisplay: STRING, likeCount: STRING, publishedAt: STRING>>>>>,
        {LANDING_SCHEMA}""",
}


@dataclass(frozen=True)
class MarketResponses:
    """Inputs to market ingestion. Sorting ``topics`` by ``line_no`` gives the order of the topic file."""

    topics: DataFrame
    searches: DataFrame
    videos: DataFrame
    comments: DataFrame


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """Read the topic file, or a directory of part files ordered by file name."""
    topics_df = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False
    ).csv(path)
    # With multiLine, one task reads each file sequentially, so the IDs follow line order on every task attempt.
    return topics_df.selectExpr(
        "struct(_metadata.file_name, monotonically_increasing_id() AS line) AS line_no",
        "topic_id",
        "query",
    )


def read_responses(spark: SparkSession, input_dir: str, run: Run) -> MarketResponses:
    """Read the responses for the run's dates. A malformed line fails the read."""
    defaults = {
        "batch_id": F.lit(run.run_id),
        "ingestion_timestamp": F.expr(f"TIMESTAMP_NTZ'{run.started_at}'"),
    }
    if run.dates and len(run.dates) == 1:
        defaults["partition_date"] = F.lit(run.dates[0])

    def read_response_table(name: str) -> DataFrame:
        df = spark.read.json(
            f"{input_dir}/{name}", schema=RESPONSE_SCHEMAS[name], mode="FAILFAST"
        )
        if run.dates is not None:
            df = df.filter(
                df.partition_date.isin(*run.dates) | df.partition_date.isNull()
            )
        return df.withColumns(
            {
                column: F.coalesce(column, default)
                for column, default in defaults.items()
            }
        )

    return MarketResponses(
        read_topics(spark, f"{input_dir}/search_topics.csv"),
        *map(read_response_table, RESPONSE_SCHEMAS),
    )
