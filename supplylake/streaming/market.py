"""Streaming job for market comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from supplylake.catalog import COMMENTS
from supplylake.functions.columns import aliased_exprs
from supplylake.streaming.job import StreamJob

TOPIC_WINDOW_KEY = ["topic_id", "window_start", "window_end"]


def _sum_comment_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*TOPIC_WINDOW_KEY).agg(
        *aliased_exprs(comments="sum(comments)", last_comment_at="max(last_comment_at)")
    )


class CommentActivity(StreamJob):
    """Count distinct comments per topic in 28-day sliding windows that start every Monday.

    A comment is re-fetched for as long as its video is found, so each batch is deduplicated against earlier ones.
    """

    sources = (COMMENTS,)

    def writer(self, cells: DataFrame) -> DataStreamWriter:
        comments_df = cells.select("source_record_id", "record_timestamp", "topic_id")
        return comments_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, comments_df: DataFrame, batch_id: int) -> None:
        _, new_comments_df = self.remember(
            "comments", comments_df, "record_timestamp", batch_id
        )
        # Windows are aligned to 1970-01-01, a Thursday, so a four-day offset makes them start on Mondays.
        sliding_window = F.window(
            "record_timestamp", "28 days", slideDuration="7 days", startTime="4 days"
        )
        counts = new_comments_df.select(
            "topic_id", "record_timestamp", sliding_window
        ).select(
            "topic_id",
            *aliased_exprs(window_start="window.start", window_end="window.end"),
            *aliased_exprs(comments="1L", last_comment_at="record_timestamp"),
        )
        self.table("activity", combine=_sum_comment_counts).merge(
            _sum_comment_counts(counts), batch_id
        )

    def result(self) -> DataFrame:
        """Return the comment count and latest publication time for each topic and non-empty window."""
        return self.table("activity", combine=_sum_comment_counts).read()
