"""Tests for the video and comment reports against hand-calculated results. The comment texts are synthetic."""

import math
from datetime import date
from decimal import Decimal

from supplylake.marts import comments, videos
from tests.compare import assert_rows_equal
from tests.samples import SECOND, THIRD, make_comment, make_sale, make_video


def test_sentiment_scores_every_word_occurrence_and_weights_by_likes(run_on):
    sentiment_df = run_on(
        comments.comment_sentiment,
        market_bronze=[
            make_comment("a", "GOOD, good!"),
            make_comment("b", "bad", like_count=3),
            make_comment("c", "goodness"),
        ],
        sentiment_lexicon=[
            {"word": word, "score": score}
            for word, score in [("good", 1), ("Good", 2), ("bad", -1)]
        ],
    )
    assert_rows_equal(sentiment_df, [("t1", date(2025, 1, 1), 3, 1, 1, 1.0, 0.0)])


def test_comment_with_two_prices_is_counted_once(run_on):
    texts = {"a": "€5, or even 8,50 eur", "b": "$3", "c": "4 of them"}
    prices_df = run_on(
        comments.willingness_to_pay,
        market_bronze=[make_comment(*item) for item in texts.items()],
    )
    assert_rows_equal(
        prices_df.drop("topic_id"),
        [("EUR", 2, 1, 5, Decimal("6.75"), Decimal("8.5")), ("USD", 1, 1, 3, 3, 3)],
    )


def test_keywords_exclude_numbers_and_words_common_to_all_topics(run_on):
    comment_rows = [
        make_comment("a", "the drill, the Drill"),
        make_comment("b", "drill 42"),
        make_comment("c", "the saw", topic_id="t2"),
    ]
    assert_rows_equal(
        run_on(comments.topic_keywords, market_bronze=comment_rows),
        [("t1", 1, "drill", 2, 2 * math.log(2)), ("t2", 1, "saw", 1, math.log(2))],
    )


def test_negative_counts_are_treated_as_null(run_on):
    bronze_rows = [
        make_video("v1", view_count="-1", like_count="7"),
        make_video("v2", view_count="10", like_count="1"),
        make_video("v3", view_count="10"),
        make_comment("c", "hello", topic_id="another"),
    ]
    engagement_df = run_on(videos.topic_engagement, market_bronze=bronze_rows)
    assert_rows_equal(
        engagement_df.drop("publish_month"), [("t1", 3, 20, 0.1, 1, "v2")]
    )


def test_view_growth_skips_snapshots_with_invalid_view_count(run_on):
    snapshots = [
        make_video("v"),
        make_video("v", SECOND, view_count="hidden"),
        make_video("v", THIRD, view_count="33"),
    ]
    growth_df = run_on(videos.video_view_growth, market_bronze=snapshots)
    assert_rows_equal(growth_df.select("views_gained", "views_per_day"), [(28, 2.0)])


def test_publish_date_is_excluded_from_before_and_after_windows(run_on):
    qty_by_date = {
        "2025-03-02": "99",
        "2025-03-03": "2",
        "2025-03-10": "99",
        "2025-03-17": "3",
    }
    uplift_df = run_on(
        videos.demand_around_videos,
        market_bronze=[
            make_video("v", published_at="2025-03-10T23:00:00Z"),
            make_video("too early in the year"),
        ],
        sales_feed=[
            make_sale(day, order_date=day, qty=qty) for day, qty in qty_by_date.items()
        ],
    )
    assert_rows_equal(
        uplift_df.select("video_id", "units_before", "units_after", "uplift"),
        [("v", 2, 3, 0.5)],
    )
