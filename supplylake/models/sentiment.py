"""Sentiment classifier trained on manually labelled comments."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import COMMENTS
from supplylake.frames import observe_metrics, create_local_dataframe
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.text import words
from supplylake.models.store import ModelStore
from supplylake.operators.joins import lookup
from supplylake.scratch import materialize
from supplylake.sources.lake import open_tables

# Ties resolve to the first class, so a model with no training data predicts neutral.
CLASSES = ("neutral", "negative", "positive")
CLASS_NAMES = f"array{CLASSES}"


def label_comments(
    comments: DataFrame, labels: DataFrame, train_before: date
) -> DataFrame:
    """Tokenise each comment into ``words`` and set ``label`` to the class index where its manual labels agree."""
    consensus_labels = (
        labels.filter(f"sentiment IN {CLASSES}")
        .groupBy("comment_id")
        .agg(
            *aliased_exprs(
                agreed="if(min(sentiment) = max(sentiment), min(sentiment), NULL)"
            )
        )
    )
    return comments.join(consensus_labels, "comment_id", "left").selectExpr(
        "comment_id",
        # Upper-casing also case-folds characters such as U+00DF (sharp s), whose upper case is two letters.
        f"{words('upper(lower(comment_text))')} AS words",
        f"double(array_position({CLASS_NAMES}, agreed) - 1) AS label",
        f"label IS NOT NULL AND coalesce(date(published_at) < DATE'{train_before}', false) AS in_training",
    )


def train_classifier(
    training_df: DataFrame, model_store: ModelStore
) -> tuple[DataFrame, DataFrame]:
    """Train naive Bayes on word presence, saving the model as two tables so that vocabulary size is unbounded.

    ``words`` holds each word's document frequency per class. ``classes`` holds each class's example count and
    ``word_uses``, its total word count plus the vocabulary size (Laplace smoothing).
    """
    class_count_exprs = {
        name: f"count_if(label = {label})" for label, name in enumerate(CLASSES)
    }
    tokens = training_df.selectExpr("label", "explode(array_distinct(words)) AS word")
    word_counts = tokens.groupBy("word").agg(*aliased_exprs(**class_count_exprs))
    word_counts, observation = observe_metrics(
        word_counts, **{name: f"coalesce(sum({name}), 0)" for name in CLASSES}
    )
    word_counts = model_store.save_table("words", word_counts)
    class_sizes = training_df.agg(*aliased_exprs(**class_count_exprs)).first()
    class_stats = [
        (name, class_sizes[name], observation.get[name] + observation.get["row_count"])
        for name in CLASSES
    ]
    class_stats = create_local_dataframe(
        model_store.spark,
        class_stats,
        "sentiment STRING, examples BIGINT, word_uses BIGINT",
    )
    return word_counts, model_store.save_table("classes", class_stats)


def _score_log_probabilities(
    comments: DataFrame, word_counts: DataFrame, class_stats: DataFrame
) -> DataFrame:
    """Replace each comment's ``words`` with ``scores``, one unnormalised log probability per class.

    Out-of-vocabulary words are ignored. Terms are summed as decimals, so identical texts get identical scores
    regardless of row order.
    """
    score_exprs = {
        name: f"""{math.log(num_examples + 1)}D
            + coalesce(sum(CAST(ln(({name} + 1) / {max(word_total, 1)}) AS DECIMAL(18, 12))), 0)"""
        for name, num_examples, word_total in class_stats.collect()
    }
    tokens = comments.selectExpr(
        "* EXCEPT (words)", "explode_outer(array_distinct(words)) AS word"
    )
    return (
        lookup(tokens, word_counts, ["word"], spread_by="comment_id")
        .groupBy(*comments.drop("words").columns)
        .agg(
            *aliased_exprs(scores=f"array({', '.join(map(score_exprs.get, CLASSES))})")
        )
    )


def classify_comments(
    comments: DataFrame, labels: DataFrame, train_before: date, model_store: ModelStore
) -> DataFrame:
    """Train, save and apply the classifier. Labelled comments on or after ``train_before`` form the test set."""
    examples = materialize(label_comments(comments, labels, train_before), "comments")
    predictions = (
        _score_log_probabilities(
            examples, *train_classifier(examples.filter("in_training"), model_store)
        )
        .selectExpr(
            "*", "int(array_position(scores, array_max(scores))) - 1 AS prediction"
        )
        .selectExpr(
            "comment_id",
            "in_training",
            f"{CLASS_NAMES}[prediction] AS sentiment",
            "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - array_max(scores))) AS confidence",
            "if(in_training, NULL, prediction = label) AS is_right",
        )
    )
    saved_df = model_store.save_predictions(
        predictions, test_comments="count(is_right)", test_accuracy="avg(int(is_right))"
    )
    return saved_df.drop("is_right")


def comment_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    train_before: date = date(2025, 8, 1),
) -> DataFrame:
    """Train on the manually labelled comments and predict every comment's sentiment from its text alone.

    A comment is ``in_training`` if it was published before ``train_before`` and its manual labels agree.
    ``confidence`` is the probability of the predicted ``sentiment``. With no training data, all comments are neutral.
    Test accuracy on the later labelled comments is saved with the model.
    """
    tables = open_tables(spark, data_dir)
    model_store = ModelStore(spark, lake_dir, "comment_sentiment")
    return classify_comments(
        tables.current(COMMENTS),
        tables.supplied("comment_labels"),
        train_before,
        model_store,
    )
