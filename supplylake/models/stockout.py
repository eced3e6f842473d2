"""Predict the probability that a product in stock on a Monday has a stockout within two weeks."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import SALES, STOCK
from supplylake.frames import create_local_dataframe
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BusinessYear
from supplylake.models.store import ModelStore
from supplylake.operators.series import union_by_name
from supplylake.operators.trade import get_demand_lines, get_stock_counts
from supplylake.scratch import materialize
from supplylake.sources.lake import read_current_tables

HORIZON_WEEKS = 2

# Mostly stock-to-demand ratios, log-scaled so that one model fits both slow- and fast-moving products.
FEATURE_EXPRS = (
    "log1p(on_hand) - log1p(recent_need)",
    "log1p(on_hand) - log1p(usual_need)",
    "log1p(on_hand + incoming) - log1p(recent_need)",
    "log1p(on_hand) - log1p(usual_level)",
    "log1p(usual_need)",
    "double(incoming > 0)",
    "out_share",
)


def build_stockout_examples(
    stock: DataFrame, sales: DataFrame, year: BusinessYear
) -> DataFrame:
    """Build one example per product and Monday with stock on hand.

    The features (``signals``) use data up to that day, and the label (``ran_out``) uses the days after it. Daily rows
    are aggregated into weeks ending on Monday, so each product's window partition has one row per week.
    """
    events = union_by_name(
        get_stock_counts(stock, year),
        get_demand_lines(sales, year).selectExpr(
            "product_id", "order_date AS date_day", "qty"
        ),
    )
    weekly_df = (
        events.selectExpr("*", "next_day(date_day - 1, 'Monday') AS monday")
        .groupBy("product_id", "monday")
        .agg(
            *aliased_exprs(
                on_hand="double(max(if(date_day = monday, on_hand_qty, NULL)))",
                incoming="double(max(if(date_day = monday AND in_transit_qty > 0, in_transit_qty, 0)))",
                units="coalesce(sum(qty), 0)",
                counts="count(on_hand_qty)",
                outs="count_if(on_hand_qty <= 0)",
                levels="sum(greatest(on_hand_qty, 0))",
            )
        )
    )

    def window_sum(column: str, frame: str) -> str:
        return f"sum({column}) OVER (PARTITION BY product_id ORDER BY unix_date(monday) RANGE {frame})"

    def estimate_demand(lookback_days: int) -> str:
        observed_days = f"least({lookback_days}, {year.day_index('monday')} + 1)"
        return f"{7 * HORIZON_WEEKS} * {window_sum('units', f'{lookback_days - 1} PRECEDING')} / {observed_days}"

    cumulative_frame = "UNBOUNDED PRECEDING"
    features_df = weekly_df.select(
        "*",
        *aliased_exprs(
            recent_need=estimate_demand(28),
            usual_need=estimate_demand(91),
            usual_level=f"try_divide({window_sum('levels', cumulative_frame)}, {window_sum('counts', cumulative_frame)})",
            out_share=f"try_divide({window_sum('outs', cumulative_frame)}, {window_sum('counts', cumulative_frame)})",
            outs_ahead=window_sum(
                "outs", f"BETWEEN 1 FOLLOWING AND {7 * HORIZON_WEEKS} FOLLOWING"
            ),
        ),
    )
    return features_df.filter("on_hand > 0").selectExpr(
        "product_id",
        "monday AS date_day",
        f"array({', '.join(FEATURE_EXPRS)}) AS signals",
        "coalesce(outs_ahead, 0) > 0 AS ran_out",
    )


def train_risk_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``ran_out`` from ``signals``."""
    # Add one all-zero example per class so the model is still defined when the training data is missing a class.
    prior_rows = [([0.0] * len(FEATURE_EXPRS), label) for label in (0.0, 1.0)]
    prior_df = create_local_dataframe(
        examples.sparkSession, prior_rows, "signals ARRAY<DOUBLE>, label DOUBLE"
    )
    training_df = examples.selectExpr("signals", "double(ran_out) AS label").union(
        prior_df
    )
    return LogisticRegression(regParam=0.01, tol=1e-4).fit(
        training_df.withColumn("features", array_to_vector("signals"))
    )


def score_stockouts(
    stock: DataFrame,
    sales: DataFrame,
    train_through: date,
    score_from: date,
    model_store: ModelStore,
) -> DataFrame:
    """Train the model, score the Mondays from ``score_from`` whose horizon ends within the year, and report ROC AUC."""
    if (score_from - train_through).days < 7 * HORIZON_WEEKS:
        raise ValueError(
            "the outcomes of the training cases must be known before scoring starts"
        )
    year = BusinessYear(score_from.year)
    examples = materialize(build_stockout_examples(stock, sales, year), "cases")
    model = model_store.save_model(
        train_risk_model(examples.filter(f"date_day <= DATE'{train_through}'"))
    )
    test_df = examples.filter(
        f"date_day >= DATE'{score_from}' AND {year.holds(f'date_day + {7 * HORIZON_WEEKS}')}"
    )
    scored_df = model.transform(
        test_df.withColumn("features", array_to_vector("signals"))
    )
    risk_col = vector_to_array("probability")[1].alias("risk")
    predictions = model_store.save_table(
        "predictions", scored_df.select("product_id", "date_day", risk_col, "ran_out")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    model_store.report(
        area_under_roc=evaluator.evaluate(
            predictions.selectExpr("risk", "double(ran_out) AS label")
        )
    )
    return predictions


def stockout_risk_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    train_through: date = date(2025, 9, 15),
    score_from: date = date(2025, 10, 6),
) -> DataFrame:
    """Return each in-stock product's risk of a stockout within 14 days of a Monday, along with the actual outcome.

    The model trains on the Mondays up to ``train_through`` and scores those from ``score_from`` whose two-week horizon
    ends within the year. Each ``risk`` uses only stock and demand up to its own date. The ROC AUC of the scored
    Mondays is saved with the model.
    """
    model_store = ModelStore(spark, lake_dir, "stockout_risk")
    return score_stockouts(
        *read_current_tables(spark, data_dir, STOCK, SALES),
        train_through,
        score_from,
        model_store,
    )
