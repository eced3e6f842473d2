"""Tests that held-out data does not leak into model training or features. The comment texts are synthetic."""

from datetime import date, datetime
from functools import cache
from random import Random

import numpy as np
import pytest

from supplylake.catalog import SALES, STOCK
from supplylake.functions.dates import BUSINESS_YEAR
from supplylake.models import sentiment, stockout
from supplylake.scratch import materialize
from supplylake.sources.extracts import ExtractReader
from tests.compare import assert_rows_equal
from tests.samples import make_comment


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def current(spark, data_dir):
    return cache(
        lambda source: materialize(
            ExtractReader(spark, data_dir).current(source), source.name
        )
    )


def test_sentiment_ignores_case_and_holdout_or_conflicting_labels(spark, extracts):
    holdout_timestamp = datetime(2025, 9, 1)
    texts = {"good": "süper groß", "bad": "awful", "disputed": "awful"}
    comments = [make_comment(comment_id, text) for comment_id, text in texts.items()]
    comments += [
        make_comment(comment_id, text, published=holdout_timestamp)
        for comment_id, text in [("loud", "SÜPER GROSS!"), ("sad", "Awful")]
    ]
    labels = [
        ("good", "positive"),
        ("good", "unsure"),
        ("bad", "negative"),
        ("bad", "negative"),
        ("loud", "negative"),
    ]
    labels += [
        ("disputed", "positive"),
        ("disputed", "neutral"),
        ("sad", "positive"),
        ("unknown", "positive"),
    ]
    tables = extracts(
        market_bronze=comments,
        comment_labels=[{"comment_id": c, "sentiment": s} for c, s in labels],
    )
    predictions = {
        row.comment_id: tuple(row)[1:]
        for row in sentiment.comment_sentiment_model(spark, tables.root).collect()
    }
    assert [
        comment_id for comment_id in sorted(predictions) if predictions[comment_id][0]
    ] == ["bad", "good"]
    assert (
        predictions["good"][1] == "positive"
        and predictions["loud"][1:] == predictions["good"][1:]
    )
    assert (
        predictions["bad"][1] == "negative"
        and predictions["sad"][1:]
        == predictions["disputed"][1:]
        == predictions["bad"][1:]
    )


def test_sentiment_is_neutral_without_labels(spark, extracts):
    predictions_df = sentiment.comment_sentiment_model(
        spark, extracts(market_bronze=[make_comment("c", "awful")]).root
    )
    assert_rows_equal(predictions_df.drop("confidence"), [("c", False, "neutral")])


def test_stockout_features_do_not_leak_future_data(current):
    def collect_features(stock_df, sales_df):
        examples_df = stockout.build_stockout_examples(
            stock_df, sales_df, BUSINESS_YEAR
        ).filter("date_day = '2025-10-06'")
        return sorted(examples_df.drop("ran_out").collect())

    point_in_time_dfs = current(STOCK).filter("stock_date <= '2025-10-06'"), current(
        SALES
    ).filter("order_date <= '2025-10-06'")
    assert (
        collect_features(*point_in_time_dfs)
        == collect_features(current(STOCK), current(SALES))
        != []
    )
