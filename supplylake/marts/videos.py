"""Audience engagement with market topics.

Videos and comments are contextual data only and are never joined to products. Comparisons with demand are aligned
by time period and do not imply causation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.catalog import COMMENTS, SALES, VIDEOS
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import (
    BUSINESS_YEAR,
    BusinessYear,
    truncate_to_month,
    seconds_between,
)
from supplylake.functions.statistics import CORRELATION, moment_aggregates
from supplylake.operators.series import build_dense_series
from supplylake.operators.trade import get_demand_lines
from supplylake.sources.lake import read_current_tables, open_tables


def summarise_engagement(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate video engagement by topic and month. Comments are counted per video before the join."""
    comment_counts = comments.groupBy("video_id").agg(*aliased_exprs(held="count(*)"))
    has_valid_counts = "view_count >= 0 AND like_count >= 0"
    return (
        videos.join(comment_counts, "video_id", "left")
        .groupBy(
            "topic_id", *aliased_exprs(publish_month=truncate_to_month("published_at"))
        )
        .agg(
            *aliased_exprs(
                videos="count(*)",
                views="try_sum(if(view_count >= 0, view_count, NULL))",
                like_rate=f"""try_divide(
                    sum(double(like_count)) FILTER (WHERE {has_valid_counts}), sum(double(view_count)) FILTER (WHERE {has_valid_counts}))""",
                comments_held="coalesce(sum(held), 0)",
                top_video_id="min_by(video_id, struct(-greatest(view_count, -1), video_id))",
            )
        )
    )


def topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement metrics per topic and video publication month.

    The platform reports unknown counts as negative numbers, so those are treated as missing. ``like_rate`` is likes
    per view among videos that report both. ``comments_held`` counts the ingested comments, not the platform's
    total, and ``top_video_id`` is the most viewed video.
    """
    return summarise_engagement(*read_current_tables(spark, data_dir, VIDEOS, COMMENTS))


def compute_view_growth(video_versions: DataFrame) -> DataFrame:
    """Compare each observation of a video with the previous one. Each window partition has one row per ingestion run."""
    over_clause = "OVER (PARTITION BY video_id ORDER BY observed_at)"
    elapsed_days = f"double({seconds_between('previous_at', 'observed_at')}) / 86400"
    return (
        video_versions.filter(VIDEOS.has_key)
        .groupBy("video_id", *aliased_exprs(observed_at="ingestion_timestamp"))
        .agg(*aliased_exprs(view_count="max(view_count)"))
        .filter("view_count >= 0")
        .selectExpr(
            "video_id",
            "observed_at",
            f"lag(observed_at) {over_clause} AS previous_at",
            "view_count",
            f"view_count - lag(view_count) {over_clause} AS views_gained",
        )
        .filter("previous_at IS NOT NULL")
        .selectExpr("*", f"views_gained / ({elapsed_days}) AS views_per_day")
    )


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view growth rate between consecutive observations.

    An observation is the highest valid view count in one ingestion run. There is one row per observation, excluding
    each video's first. ``views_gained`` is negative where the platform corrected its count.
    """
    return compute_view_growth(open_tables(spark, data_dir).versions(VIDEOS))


def compute_lagged_correlations(
    comments: DataFrame, sales: DataFrame, year: BusinessYear, max_lag: int = 4
) -> DataFrame:
    """Correlate each topic's weekly comment count with total demand ``lag_weeks`` later, zero-filling missing weeks."""
    weekly_comments = (
        comments.filter(
            f"topic_id IS NOT NULL AND {year.weeks_hold('date(published_at)')}"
        )
        .groupBy("topic_id", *aliased_exprs(week=year.week_index("date(published_at)")))
        .agg(*aliased_exprs(comments="count(*)"))
    )
    weekly_demand = (
        get_demand_lines(sales, year)
        .groupBy(*aliased_exprs(demand_week=year.week_index("order_date")))
        .agg(*aliased_exprs(units="sum(qty)"))
    )
    return (
        build_dense_series(
            weekly_comments, ["topic_id"], "week", "comments", year.weeks
        )
        .selectExpr("topic_id", "posexplode(series) AS (week, comments)")
        .selectExpr(
            "*",
            f"explode(sequence(week, least(week + {max_lag}, {year.weeks - 1}))) AS demand_week",
        )
        # Safe to broadcast: one row per week of the year.
        .join(F.broadcast(weekly_demand), "demand_week", "left")
        .groupBy("topic_id", *aliased_exprs(lag_weeks="demand_week - week"))
        .agg(
            *aliased_exprs(
                comments="sum(comments)",
                **moment_aggregates("comments", "coalesce(units, 0)"),
            )
        )
        .selectExpr(
            "topic_id",
            "lag_weeks",
            "int(points) AS weeks",
            "comments",
            f"{CORRELATION} AS correlation",
        )
    )


def topic_trend_beside_sales(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Return the correlation of each topic's weekly comment volume with total demand up to four weeks later.

    One row per topic and lag from 0 to 4, over the ``weeks`` of the year that can be paired. The ``correlation`` is
    null if either series has zero variance. It compares trends and does not imply causation.
    """
    return compute_lagged_correlations(
        *read_current_tables(spark, data_dir, COMMENTS, SALES), year
    )


def compare_demand_around_videos(
    videos: DataFrame, sales: DataFrame, year: BusinessYear, days: int = 7
) -> DataFrame:
    """Precompute the demand before and after each calendar day, then join it to the videos on publication date."""
    demand_windows = (
        get_demand_lines(sales, year)
        .groupBy("order_date")
        .agg(*aliased_exprs(units="sum(qty)"))
        .selectExpr("*", f"explode(sequence(-{days}, {days})) AS days_later")
        .groupBy(*aliased_exprs(publish_date="date_sub(order_date, days_later)"))
        .agg(
            *aliased_exprs(
                before="sum(if(days_later < 0, units, 0))",
                after="sum(if(days_later > 0, units, 0))",
            )
        )
    )
    return (
        videos.selectExpr("video_id", "topic_id", "date(published_at) AS publish_date")
        .filter(
            f"{year.holds(f'publish_date - {days}')} AND {year.holds(f'publish_date + {days}')}"
        )
        # Safe to broadcast: about one row per day of the year.
        .join(F.broadcast(demand_windows), "publish_date", "left")
        .selectExpr(
            "video_id",
            "topic_id",
            "publish_date",
            "coalesce(before, 0) AS units_before",
            "coalesce(after, 0) AS units_after",
            "try_divide(units_after - units_before, units_before) AS uplift",
        )
    )


def demand_around_videos(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Compare total demand in the week after each video's publication with the week before.

    The publication date is in neither week, and videos are excluded unless both weeks fall within the year. An
    ``uplift`` of 0.1 means 10% more units afterwards, across all products; it does not imply causation.
    """
    return compare_demand_around_videos(
        *read_current_tables(spark, data_dir, VIDEOS, SALES), year
    )
