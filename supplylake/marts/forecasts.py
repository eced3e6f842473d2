"""Classical per-product forecasts and their backtest."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.catalog import SALES
from supplylake.frames import create_local_dataframe
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.operators.series import series_mean_expr
from supplylake.operators.trade import (
    aggregate_daily_units,
    get_demand_lines,
    build_weekly_series,
)
from supplylake.sources.lake import read_current_tables

# Moving-average window size, in weeks, for each forecast method.
BACKTEST_METHODS = {"last_week": 1, "mean_4": 4, "mean_13": 13}


def backtest_forecasts(sales: DataFrame, year: BusinessYear) -> DataFrame:
    """Evaluate each method on each product's weekly demand array, without shuffling the weekly rows again."""
    error_exprs = {
        method: f"{series_mean_expr('week', -size, size)} - series[week]"
        for method, size in BACKTEST_METHODS.items()
    }
    return (
        build_weekly_series(sales, year)
        .selectExpr(
            "*",
            f"explode(sequence({max(BACKTEST_METHODS.values())}, {year.weeks - 1})) AS week",
        )
        .select("product_id", *aliased_exprs(actual="series[week]", **error_exprs))
        .unpivot(["product_id", "actual"], list(error_exprs), "method", "miss")
        .groupBy("product_id", "method")
        .agg(
            *aliased_exprs(
                actual_units="sum(actual)",
                bias="avg(miss)",
                mae="avg(abs(miss))",
                rmse="sqrt(avg(miss * miss))",
                wape="try_divide(sum(abs(miss)), sum(actual))",
            )
        )
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Return backtest error metrics for three simple one-week-ahead forecasts.

    One row per product and method: the previous week, or the mean of the previous 4 or 13 weeks. All methods are
    evaluated from the 14th week on, so they are comparable. A positive ``bias`` means over-forecasting; ``mae`` and
    ``rmse`` are the mean absolute and root mean squared errors, and ``wape`` is the absolute error per unit of actual
    demand.
    """
    return backtest_forecasts(*read_current_tables(spark, data_dir, SALES), year)


def compute_smoothing_weights(
    days: int, horizon: int, alpha: float, beta: float, gamma: float
) -> np.ndarray:
    """Return the weight of each day's demand (rows) in the forecast for each day of the horizon (columns).

    Additive Holt-Winters smoothing is linear in the demand, so running it on unit vectors gives its weights.
    ``alpha``, ``beta`` and ``gamma`` are the level, trend and seasonal smoothing parameters in error-correction form.
    """
    demand = np.eye(days)
    level, trend = demand[:7].mean(axis=0), np.zeros(days)
    seasonal = demand[:7] - level
    for day in range(7, days):
        error = demand[day] - (level + trend + seasonal[day % 7])
        level, trend = level + trend + alpha * error, trend + beta * error
        seasonal[day % 7] += gamma * error
    return np.column_stack(
        [
            level + step * trend + seasonal[(days - 1 + step) % 7]
            for step in range(1, horizon + 1)
        ]
    )


def forecast_holt_winters(
    sales: DataFrame,
    year: BusinessYear,
    horizon: int = 14,
    alpha: float = 0.1,
    beta: float = 0.002,
    gamma: float = 0.05,
) -> DataFrame:
    """Forecast with additive Holt-Winters smoothing.

    The forecast is a weighted sum of the demand lines, which avoids collecting, gap-filling or sorting any series. The
    broadcast weights table has one row per day of the year.
    """
    weights = compute_smoothing_weights(year.days, horizon, alpha, beta, gamma).tolist()
    weights_df = create_local_dataframe(
        sales.sparkSession,
        zip(year.dates, weights),
        "order_date DATE, weights ARRAY<DOUBLE>",
    )
    weighted_sums = ", ".join(f"sum(qty * weights[{step}])" for step in range(horizon))
    return (
        get_demand_lines(sales, year)
        .join(F.broadcast(weights_df), "order_date")
        .groupBy("product_id")
        .agg(*aliased_exprs(forecasts=f"array({weighted_sums})"))
        .selectExpr("product_id", "posexplode(forecasts) AS (step, units)")
        .selectExpr(
            "product_id",
            f"date_add(DATE'{year.last_day}', step + 1) AS forecast_date",
            "greatest(units, 0) AS forecast_units",
        )
    )


def seasonal_smoothing_forecast(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Forecast each product's first 14 days of the next year from its smoothed level, trend and weekday effects.

    The first week initialises the level and the weekday effects. After that, each day's forecast error is added to the
    level at 10%, to that weekday's effect at 5% and to the trend at 0.2%. Forecasts are unrounded and floored at 0.
    """
    return forecast_holt_winters(*read_current_tables(spark, data_dir, SALES), year)


def forecast_intermittent_demand(
    sales: DataFrame, year: BusinessYear, alpha: float = 0.1
) -> DataFrame:
    """Apply Croston's method with the Syntetos-Boylan correction, as a weighted sum over the days with sales."""
    product_window = "OVER (PARTITION BY product_id ORDER BY date_day)"
    daily_sales = aggregate_daily_units(sales, year).selectExpr(
        "product_id",
        "units",
        f"datediff(date_day, lag(date_day, 1, DATE'{year.first_day}' - 1) {product_window}) AS gap",
        f"row_number() {product_window} AS position",
        "count(*) OVER (PARTITION BY product_id) AS positions",
    )
    # The first observation initialises the average at full weight; each later one decays earlier weights by 1 - alpha.
    weight = f"if(position = 1, 1, {alpha}D) * pow({1 - alpha}D, positions - position)"
    return (
        daily_sales.groupBy("product_id")
        .agg(
            *aliased_exprs(
                demand_days="int(count(*))",
                smoothed_size=f"sum({weight} * units)",
                smoothed_gap=f"sum({weight} * gap)",
            )
        )
        .selectExpr(
            "*", f"{1 - alpha / 2}D * smoothed_size / smoothed_gap AS daily_rate"
        )
    )


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Forecast a daily demand rate suited to products with intermittent demand.

    Demand size and the interval between days with sales are smoothed separately with a smoothing factor of 0.1, so
    zero-demand days do not pull the forecast towards 0. ``daily_rate`` is size divided by interval, reduced by 5% to
    correct that ratio's known bias. The first interval is measured from the end of the previous year.
    """
    return forecast_intermittent_demand(
        *read_current_tables(spark, data_dir, SALES), year
    )
