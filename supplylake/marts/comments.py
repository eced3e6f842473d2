"""Comment analytics: sentiment, price mentions and topic keywords."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import COMMENTS
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import truncate_to_month
from supplylake.functions.text import prices, words
from supplylake.operators.joins import salted_join
from supplylake.operators.running import compute_distribution, median_expr
from supplylake.sources.lake import read_current_tables, open_tables


def score_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each comment's ``score``, the sum of its word scores, and drop its text. Negation is not handled."""
    word_scores = lexicon.groupBy(*aliased_exprs(word="lower(word)")).agg(
        *aliased_exprs(score="max(score)")
    )
    group_cols = [column for column in comments.columns if column != "comment_text"]
    tokens = comments.selectExpr(
        *group_cols, f"posexplode_outer({words('comment_text')}) AS (position, word)"
    )
    scored = salted_join(
        tokens, word_scores, ["word"], spread_by="comment_id, position"
    )
    return scored.groupBy(*group_cols).agg(
        *aliased_exprs(score="coalesce(sum(score), 0)")
    )


def summarise_monthly_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Aggregate comment sentiment scores by topic and month."""
    weight_expr = "(1 + double(greatest(like_count, 0)))"
    return (
        score_sentiment(comments, lexicon)
        .groupBy(
            "topic_id", *aliased_exprs(publish_month=truncate_to_month("published_at"))
        )
        .agg(
            *aliased_exprs(
                comments="count(*)",
                positive="count_if(score > 0)",
                negative="count_if(score < 0)",
                mean_score="avg(score)",
                weighted_score=f"sum(score * {weight_expr}) / sum({weight_expr})",
            )
        )
    )


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sentiment per topic, scoring comments with the supplied lexicon.

    A comment's score is the sum over all its word occurrences, matched case-insensitively. Duplicate lexicon entries
    resolve to the highest score. ``positive`` and ``negative`` count the comments scoring above and below 0.
    ``weighted_score`` weights each comment by one plus its like count. Negation is not handled.
    """
    tables = open_tables(spark, data_dir)
    return summarise_monthly_sentiment(
        tables.current(COMMENTS), tables.supplied("sentiment_lexicon")
    )


def summarise_price_mentions(comments: DataFrame) -> DataFrame:
    """Extract and summarise prices, computing an exact median without collecting a topic's prices in one task."""
    group_cols = ["topic_id", "currency"]
    mentions = (
        comments.filter("comment_text RLIKE '[0-9]'")
        .selectExpr("topic_id", f"{prices('comment_text')} AS found")
        .selectExpr("topic_id", "found", "found.currency AS currencies")
        .selectExpr(
            "topic_id", "currencies", "posexplode_outer(found) AS (position, mention)"
        )
        .selectExpr(
            "topic_id",
            "mention.*",
            "array_position(currencies, mention.currency) = position + 1 AS is_first",
        )
    )
    return (
        compute_distribution(mentions, group_cols, "price", firsts="count_if(is_first)")
        .groupBy(*group_cols)
        .agg(
            *aliased_exprs(
                mentions="sum(frequency)",
                comments="sum(firsts)",
                min_price="min(price)",
                median_price=f"CAST({median_expr('price')} AS DECIMAL(18, 3))",
                max_price="max(price)",
            )
        )
    )


def willingness_to_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum, median and maximum price mentioned in comments, per topic and currency.

    A price is an amount with up to two decimals next to a euro, dollar or lira symbol or currency code, such as
    ``€5`` or ``7,50 usd``. Amounts with thousands separators are ambiguous and skipped. ``mentions`` counts the prices
    and ``comments`` counts the comments that mention at least one.
    """
    return summarise_price_mentions(*read_current_tables(spark, data_dir, COMMENTS))


def rank_words_by_tfidf(comments: DataFrame, places: int = 10) -> DataFrame:
    """Rank words by TF-IDF, treating each topic as a document. Each task shuffles only its local top N for ranking."""
    topic_comments = comments.filter("topic_id IS NOT NULL")
    term_frequencies = (
        topic_comments.selectExpr(
            "topic_id", f"explode(array_distinct({words('comment_text')})) AS word"
        )
        .filter(r"word RLIKE r'\p{L}'")
        .groupBy("topic_id", "word")
        .agg(*aliased_exprs(comments="count(*)"))
    )
    document_frequencies = (
        term_frequencies.groupBy("word")
        .agg(*aliased_exprs(topics="count_if(comments > 0)"))
        .withColumn(
            "all_topics", topic_comments.selectExpr("count(DISTINCT topic_id)").scalar()
        )
        .filter("topics < all_topics")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 6) DESC, word)"
    )
    return (
        term_frequencies.join(document_frequencies, "word")
        .selectExpr(
            "topic_id",
            "word",
            "comments",
            "comments * ln(all_topics / topics) AS score",
        )
        .selectExpr("topic_id", f"{rank_expr} AS place", "word", "comments", "score")
        .filter(f"place <= {places}")
    )


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most distinctive words in each topic's comments.

    A word's ``score`` is the number of the topic's ``comments`` that contain it, times its log inverse document
    frequency across topics. Words that appear in every topic or contain no letters are excluded.
    """
    return rank_words_by_tfidf(*read_current_tables(spark, data_dir, COMMENTS))
