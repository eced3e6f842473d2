"""Global weekly demand forecasting model, trained across all products."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PRODUCT, SALES
from supplylake.frames import create_local_dataframe
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BusinessYear
from supplylake.models.store import ModelStore
from supplylake.operators.joins import salted_join
from supplylake.operators.series import series_mean_expr, build_dense_series
from supplylake.operators.trade import aggregate_weekly_units
from supplylake.scratch import materialize
from supplylake.sources.lake import read_current_tables

HISTORY_WEEKS = 13
HORIZON_WEEKS = 4

# Each feature estimates a product's weekly demand level; the model learns a linear combination of them.
DEMAND_FEATURE_EXPRS = (
    "last_week",
    "mean_4",
    "mean_13",
    "median_7",
    "mean_13 * category_momentum",
)


def build_forecast_examples(
    sales: DataFrame, products: DataFrame, year: BusinessYear, last_origin: int
) -> DataFrame:
    """Build one example per product and forecast ``origin`` week.

    The features (``levels``) come from the weeks before the origin, and ``actuals`` start at the origin. Only products
    with demand before ``last_origin`` are included, so later demand cannot leak into the features.
    """
    examples = (
        build_dense_series(
            aggregate_weekly_units(sales, year),
            ["product_id"],
            "week",
            "units",
            year.weeks,
            first_week="min(week)",
        )
        .filter(f"first_week < {last_origin}")
        .join(products.select("product_id", "category"), "product_id", "left")
        .selectExpr("*", f"explode(sequence({HISTORY_WEEKS}, {last_origin})) AS origin")
        .select(
            "product_id",
            "origin",
            *aliased_exprs(
                category="coalesce(category, '')",
                last_week="series[origin - 1]",
                mean_4=series_mean_expr("origin", -4, 4),
                mean_13=series_mean_expr("origin", -HISTORY_WEEKS, HISTORY_WEEKS),
                median_7="sort_array(slice(series, origin - 6, 7))[3]",
                actuals=f"slice(series, origin + 1, {HORIZON_WEEKS})",
                label=series_mean_expr("origin", 0, HORIZON_WEEKS),
            ),
        )
    )
    examples = materialize(examples, "cases")
    momentum = examples.groupBy("category", "origin").agg(
        *aliased_exprs(category_momentum="avg((mean_4 + 1) / (mean_13 + 1))")
    )
    with_momentum = salted_join(
        examples, momentum, ["category", "origin"], spread_by="product_id", how="inner"
    )
    return with_momentum.selectExpr(
        "*", f"array({', '.join(DEMAND_FEATURE_EXPRS)}) AS levels"
    )


def train_demand_model(examples: DataFrame) -> LinearRegressionModel:
    """Fit weighted least squares in one pass. Variance grows with volume, so high-volume products are down-weighted."""
    # Low-weight synthetic examples act as a prior of equal coefficients, keeping the normal equations solvable
    # when history is short or constant.
    n_features = len(DEMAND_FEATURE_EXPRS)
    prior_rows = [
        (
            [float(i == j) for j in range(n_features)],
            (i < n_features) / n_features,
            1e-3,
        )
        for i in range(n_features + 1)
    ]
    prior_df = create_local_dataframe(
        examples.sparkSession,
        prior_rows,
        "levels ARRAY<DOUBLE>, label DOUBLE, weight DOUBLE",
    )
    training_df = examples.selectExpr(
        "levels", "label", "1 / (mean_13 + 1) AS weight"
    ).union(prior_df)
    regression = LinearRegression(weightCol="weight", fitIntercept=False)
    return regression.fit(training_df.withColumn("features", array_to_vector("levels")))


def forecast_demand(
    sales: DataFrame, products: DataFrame, first_week: date, model_store: ModelStore
) -> DataFrame:
    """Forecast four weeks from the Monday ``first_week``, training only on examples whose horizon ends before it."""
    year = BusinessYear(first_week.year)
    origin, weekday = divmod((first_week - year.first_monday).days, 7)
    if weekday or not HISTORY_WEEKS <= origin <= year.weeks - HORIZON_WEEKS:
        raise ValueError(
            f"{first_week} is no Monday with {HISTORY_WEEKS} weeks before and {HORIZON_WEEKS} left"
        )
    examples = build_forecast_examples(sales, products, year, origin)
    model = model_store.save_model(
        train_demand_model(examples.filter(f"origin + {HORIZON_WEEKS} <= {origin}"))
    )
    predictions = (
        model.transform(
            examples.filter(f"origin = {origin}").withColumn(
                "features", array_to_vector("levels")
            )
        )
        .selectExpr("*", "posexplode(actuals) AS (ahead, actual_units)")
        .selectExpr(
            "product_id",
            f"{year.week_start('(origin + ahead)')} AS week_start",
            "greatest(prediction, 0) AS forecast_units",
            "actual_units",
            "last_week AS naive_units",
        )
    )
    return model_store.save_predictions(
        predictions,
        absolute_error="sum(abs(forecast_units - actual_units))",
        naive_absolute_error="sum(abs(naive_units - actual_units))",
    )


def demand_forecast_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_week: date = date(2025, 12, 1),
) -> DataFrame:
    """Forecast four held-out weeks for every product with a single model trained across all products.

    The model combines a product's recent demand levels with its category's momentum, using only data from before
    ``first_week``. Each forecast includes ``actual_units`` and ``naive_units``, a baseline that repeats the last
    observed week. The total absolute errors of the model and the baseline are saved with the model.
    """
    model_store = ModelStore(spark, lake_dir, "demand_forecast")
    return forecast_demand(
        *read_current_tables(spark, data_dir, SALES, PRODUCT), first_week, model_store
    )
