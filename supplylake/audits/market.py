"""Audits of video platform API requests: search results, ingestion outcomes and quota usage."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.functions.columns import aliased_exprs
from supplylake.operators import market
from supplylake.operators.series import union_by_name
from supplylake.sources.lake import open_tables
from supplylake.sources.responses import MarketResponses

# Daily API quota units charged per search and per other request.
SEARCH_QUOTA_COST = 100
REQUEST_QUOTA_COST = 1


def _get_hit_outcomes(responses: MarketResponses) -> DataFrame:
    hits = market.search_hits(responses.topics, responses.searches)
    return market.hit_outcomes(hits, market.video_details(responses.videos))


def search_hit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each search hit was ingested and, if not, which rule dropped it.

    One row per hit in each date's latest search for a configured topic. ``outcome`` is the first match of:
    ``over_cap`` (outside the top ten), ``no_id``, ``repeated`` (duplicate within the response), ``taken`` (assigned to
    the earlier-listed ``owner_topic_id``), ``no_details`` (none in any response for that date), or ``landed``.
    """
    return _get_hit_outcomes(open_tables(spark, data_dir).market_responses())


def comment_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the comment request outcome and the number of ingested comments for each ingested video.

    A video with no comments in bronze is ``empty``, ``failed`` or ``not_requested``. A video with comments is
    ``complete``, or ``capped`` if the available comments exceeded the limit.
    """
    responses = open_tables(spark, data_dir).market_responses()
    owners = market.video_owners(
        market.search_hits(responses.topics, responses.searches)
    )
    videos = market.video_records(owners, market.video_details(responses.videos))
    return market.fetch_outcomes(videos, responses.comments)


def summarise_topic_yields(topics: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate ``hit_outcomes`` per topic. Overlap is measured by each video's owning topic, not pairwise."""
    count_exprs = {
        "top_hits": "count_if(outcome != 'over_cap')",
        "landed": "count_if(outcome = 'landed')",
        "taken": "count_if(outcome = 'taken')",
    }
    top_overlap_topic = "min_by(owner_topic_id, struct(-taken, owner_topic_id)) FILTER (WHERE taken > 0)"
    topic_stats = (
        outcomes.groupBy("topic_id", "owner_topic_id")
        .agg(*aliased_exprs(**count_exprs))
        .groupBy("topic_id")
        .agg(
            *aliased_exprs(
                main_rival=top_overlap_topic,
                **{name: f"sum({name})" for name in count_exprs},
            )
        )
    )
    configured_topics = topics.select("topic_id").dropna().distinct()
    return (
        configured_topics.join(topic_stats, "topic_id", "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            "topic_id",
            *count_exprs,
            "try_divide(landed, top_hits) AS landed_share",
            "main_rival",
        )
    )


def topic_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yield of each topic in the topic file, to identify topics to reword, merge or drop.

    One row per configured topic, across all dates. ``top_hits`` counts hits within the cap. Of those, ``landed`` were
    ingested and ``taken`` were assigned to earlier-listed topics; ``main_rival`` is the topic assigned the most.
    """
    responses = open_tables(spark, data_dir).market_responses()
    return summarise_topic_yields(responses.topics, _get_hit_outcomes(responses))


def summarise_daily_quota(responses: MarketResponses) -> DataFrame:
    """Aggregate request counts and total and wasted quota per date, without reading the response items."""
    configured_topics = responses.topics.selectExpr(
        "topic_id", "true AS is_listed"
    ).distinct()
    search_counts = (
        responses.searches.groupBy("partition_date", "topic_id")
        .agg(*aliased_exprs(searches="count(*)"))
        .join(configured_topics, "topic_id", "left")
        .selectExpr(
            "partition_date",
            "searches",
            f"{SEARCH_QUOTA_COST} * (searches - if(is_listed, 1, 0)) AS wasted",
        )
    )
    detail_counts = responses.videos.groupBy("partition_date").agg(
        *aliased_exprs(detail_requests="count(*)")
    )
    comment_counts = responses.comments.groupBy("partition_date", "video_id").agg(
        *aliased_exprs(
            comment_requests="count(*)",
            failed_requests="count(error)",
            wasted=f"{REQUEST_QUOTA_COST} * (count(*) - 1)",
        )
    )
    request_columns = (
        "searches",
        "detail_requests",
        "comment_requests",
        "failed_requests",
    )
    return (
        union_by_name(search_counts, detail_counts, comment_counts)
        .groupBy("partition_date")
        .agg(
            *aliased_exprs(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in (*request_columns, "wasted")
                }
            )
        )
        .selectExpr(
            "partition_date",
            *request_columns,
            f"{SEARCH_QUOTA_COST} * searches + {REQUEST_QUOTA_COST} * (detail_requests + comment_requests) AS quota_units",
            "wasted AS wasted_units",
        )
    )


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the API quota used and wasted on each logical date.

    A search costs 100 ``quota_units`` and any other request costs 1. ``wasted_units`` covers searches for unconfigured
    topics, and search and comment requests that were later repeated. ``failed_requests`` counts only comment requests.
    """
    return summarise_daily_quota(open_tables(spark, data_dir).market_responses())
