"""Demand marts: daily series, demand classification, seasonality, outliers and special event days."""

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PRODUCT, SALES
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear, day_of_week
from supplylake.operators.series import forward_fill, build_dense_series
from supplylake.operators.trade import (
    aggregate_daily_units,
    build_weekly_series,
    aggregate_weekly_units,
)
from supplylake.sources.lake import Lake, read_current_tables

# Outlier threshold for a product's weekly demand, in median absolute deviations (MADs) from its median.
OUTLIER_TOLERANCE = 5

# An event day requires a category's demand to be above or below its baseline by this factor. Baselines under
# EVENT_MIN_UNITS are too small to evaluate.
EVENT_FACTOR = 1.5
EVENT_MIN_UNITS = 10

# The number of products selling above their daily mean must also be this many robust standard deviations from baseline.
EVENT_TOLERANCE = 4.0

# Scale factor that converts a MAD to a standard deviation for normally distributed data.
MAD_TO_STDDEV = 1.4826


def build_daily_series(
    sales: DataFrame, year: BusinessYear, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Build a dense daily demand series per product, with trailing moving averages.

    Missing days are filled after the last shuffle. Each moving average uses the difference of two cumulative sums, so
    its cost does not depend on the window size.
    """
    product_window = "OVER (PARTITION BY product_id ORDER BY date_day)"
    daily_sales = aggregate_daily_units(sales, year).selectExpr(
        "*", f"sum(units) {product_window} AS so_far"
    )
    filled_days = forward_fill(
        daily_sales, ["product_id"], "date_day", year.last_day, since=year.first_day
    ).selectExpr(
        "product_id",
        "date_day",
        "if(age = 0, units, 0) AS units",
        "if(age < 0, 0, so_far) AS so_far",
        "if(age < 0, NULL, age) AS days_since_sale",
    )
    moving_averages = {
        f"mean_{size}": f"""CASE WHEN {year.day_index("date_day")} + 1 >= {size}
            THEN (so_far - lag(so_far, {size}, 0) {product_window}) / {size} END"""
        for size in window_sizes
    }
    return filled_days.select(
        "product_id",
        "date_day",
        "units",
        *aliased_exprs(**moving_averages),
        "days_since_sale",
    )


def daily_demand_series(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: BusinessYear = BUSINESS_YEAR,
) -> DataFrame:
    """Write the base table for demand planning, with one row per product and day of the year.

    Days without a sale have 0 ``units``. ``mean_7`` and ``mean_28`` include the current day and are null until a full
    window is available within the year. ``days_since_sale`` is 0 on a day with sales and null before the first sale.
    """
    series = build_daily_series(*read_current_tables(spark, data_dir, SALES), year)
    return Lake(spark, lake_dir).replace("marts", "daily_demand_series", series)


def classify_demand(sales: DataFrame, year: BusinessYear) -> DataFrame:
    """Classify demand per Syntetos, Boylan and Croston (2005), evaluating both thresholds in exact arithmetic."""
    product_stats = (
        aggregate_weekly_units(sales, year)
        .filter(f"week >= 0 AND week < {year.weeks}")
        .selectExpr("product_id", "CAST(units AS DECIMAL(18, 0)) AS units")
        .groupBy("product_id")
        .agg(
            *aliased_exprs(
                active_weeks="int(count(*))",
                squared_sum="sum(units) * sum(units)",
                squares="sum(units * units)",
            )
        )
        .selectExpr("*", "active_weeks * squares - squared_sum AS scatter")
    )
    is_frequent = f"100 * {year.weeks} < 132 * active_weeks"
    is_stable = "100 * scatter < 49 * squared_sum"
    return product_stats.selectExpr(
        "product_id",
        "active_weeks",
        f"{year.weeks} / active_weeks AS mean_interval",
        "double(scatter) / double(squared_sum) AS cv_squared",
        f"if({is_frequent}, if({is_stable}, 'smooth', 'erratic'), if({is_stable}, 'intermittent', 'lumpy')) AS pattern",
    )


def demand_patterns(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Classify each product's weekly demand as smooth, erratic, intermittent or lumpy, to select a forecasting method.

    Demand is frequent if the ``mean_interval`` between weeks with sales is below 1.32, and stable if ``cv_squared``,
    the squared coefficient of variation of those weeks, is below 0.49. Smooth demand is both, erratic is only
    frequent, intermittent is only stable, and lumpy is neither.
    """
    return classify_demand(*read_current_tables(spark, data_dir, SALES), year)


def compute_daily_category_demand(
    sales: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Return the demand in ``units`` per category for every ``date_day`` of the year, including zero-demand days."""
    daily_totals = (
        aggregate_daily_units(sales, year)
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category", *aliased_exprs(day=year.day_index("date_day")))
        .agg(*aliased_exprs(units="sum(units)"))
    )
    return (
        build_dense_series(daily_totals, ["category"], "day", "units", year.days)
        .selectExpr("category", "posexplode(series) AS (day, units)")
        .selectExpr(
            "category", f"date_add(DATE'{year.first_day}', day) AS date_day", "units"
        )
    )


def compute_seasonal_indexes(
    sales: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Divide each category's mean daily demand per weekday and per month by its mean daily demand for the year."""
    yearly_mean = f"sum(units) OVER (PARTITION BY category, cycle) / {year.days}"
    return (
        compute_daily_category_demand(sales, products, year)
        .select(
            "category",
            "units",
            *aliased_exprs(weekday=day_of_week("date_day"), month="month(date_day)"),
        )
        .unpivot(["category", "units"], ["weekday", "month"], "cycle", "slot")
        .groupBy("category", "cycle", "slot")
        .agg(*aliased_exprs(units="sum(units)", daily_mean="avg(units)"))
        .selectExpr(
            "category",
            "cycle",
            "slot",
            "units",
            f"daily_mean / ({yearly_mean}) AS seasonal_index",
        )
    )


def demand_seasonality(
    spark: SparkSession, data_dir: str, year: BusinessYear = BUSINESS_YEAR
) -> DataFrame:
    """Return weekday and monthly seasonal indexes for each category.

    There are 19 rows per category: the ``weekday`` cycle with slots 0 (Sunday) to 6 and the ``month`` cycle with slots
    1 to 12. A ``seasonal_index`` of 1.2 means 20% more units per calendar day than the yearly average. Products with
    no category or no master record are grouped under the null category.
    """
    return compute_seasonal_indexes(
        *read_current_tables(spark, data_dir, SALES, PRODUCT), year
    )


def _lower_median(array_expr: str, length: int) -> str:
    """Return a SQL expression for an array's median, using the lower middle value if its length is even."""
    return f"sort_array({array_expr})[{(length - 1) // 2}]"


def find_outlier_weeks(
    sales: DataFrame, year: BusinessYear, tolerance: int = OUTLIER_TOLERANCE
) -> DataFrame:
    """Detect outliers in each product's weekly demand array, whose length is fixed by the calendar."""
    abs_deviations = "transform(series, units -> abs(units - median_units))"
    max_deviation = f"{tolerance} * spread"
    return (
        build_weekly_series(sales, year)
        .selectExpr("*", f"{_lower_median('series', year.weeks)} AS median_units")
        .selectExpr("*", f"{_lower_median(abs_deviations, year.weeks)} AS spread")
        .selectExpr(
            "product_id",
            "median_units",
            "spread",
            "posexplode(if(spread > 0, series, NULL)) AS (week, units)",
        )
        .filter(f"abs(units - median_units) > {max_deviation}")
        .selectExpr(
            "product_id",
            f"{year.week_start('week')} AS week_start",
            "units",
            "median_units",
            "spread",
            f"if(units > median_units, median_units + {max_deviation}, median_units - {max_deviation}) AS capped_units",
        )
    )


def demand_outliers(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    tolerance: int = OUTLIER_TOLERANCE,
) -> DataFrame:
    """Return the weeks with outlier demand, each with a capped replacement value for forecasting.

    ``spread`` is the median absolute deviation (MAD) of a product's weekly demand, which is robust to outliers.
    A week is an outlier if it is more than ``tolerance`` MADs from the median, and ``capped_units`` clips it to that
    limit. Products with a MAD of 0, such as those with no sales in most weeks, are excluded.
    """
    return find_outlier_weeks(
        *read_current_tables(spark, data_dir, SALES), year, tolerance
    )


def compute_category_activity(
    sales: DataFrame, products: DataFrame, year: BusinessYear
) -> DataFrame:
    """Return ``units`` and ``busy_products`` (count of products above their daily mean) per category and calendar day."""
    is_above_mean = f"units * {year.days} > sum(units) OVER (PARTITION BY product_id)"
    daily_sales = aggregate_daily_units(sales, year).selectExpr(
        "*", f"{is_above_mean} AS is_busy"
    )
    daily_sales = daily_sales.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    metrics_struct = (
        "named_struct('units', sum(units), 'busy_products', count_if(is_busy))"
    )
    return (
        daily_sales.groupBy("category", "date_day")
        .agg(*aliased_exprs(figures=metrics_struct))
        .groupBy("category")
        .agg(
            *aliased_exprs(
                by_day="map_from_entries(collect_list(struct(date_day, figures)))"
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence(DATE'{year.first_day}', DATE'{year.last_day}')) AS date_day",
        )
        .selectExpr(
            "category",
            "date_day",
            *(
                f"coalesce(by_day[date_day].{name}, 0) AS {name}"
                for name in ("units", "busy_products")
            ),
        )
    )


def find_anomalous_days(
    days: DataFrame, factor: float, min_units: int, tolerance: float
) -> DataFrame:
    """Find peaks and dips in the output of ``compute_category_activity``.

    Each day is compared with the same weekday in the four weeks before and after it.
    """
    frame = "ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING"
    weekday_window = (
        f"OVER (PARTITION BY category, dayofweek(date_day) ORDER BY date_day {frame})"
    )
    median_expr = "(sort_array({0})[int((size({0}) - 1) / 2)] + sort_array({0})[int(size({0}) / 2)]) / 2".format
    mad = median_expr("transform(busy_nearby, busy -> abs(busy - usual_busy_products))")
    # The MAD of only nine days can be near zero by chance, so floor the estimate at the Poisson noise, sqrt(count).
    robust_stddev = f"greatest({MAD_TO_STDDEV}D * {mad}, sqrt(usual_busy_products), 1)"
    event_expr = f"""CASE
        WHEN breadth >= {tolerance}D AND units >= {factor}D * usual_units THEN 'peak'
        WHEN breadth <= -{tolerance}D AND {factor}D * units <= usual_units THEN 'dip' END"""
    window_cols = aliased_exprs(
        units_nearby=f"collect_list(units) {weekday_window}",
        busy_nearby=f"collect_list(busy_products) {weekday_window}",
    )
    return (
        days.select("*", *window_cols)
        .select(
            "*",
            *aliased_exprs(
                usual_units=median_expr("units_nearby"),
                usual_busy_products=median_expr("busy_nearby"),
            ),
        )
        .selectExpr(
            "*", f"(busy_products - usual_busy_products) / {robust_stddev} AS breadth"
        )
        .selectExpr("*", f"{event_expr} AS event")
        .filter(f"usual_units >= {min_units} AND event IS NOT NULL")
        .select(
            "category",
            "date_day",
            "units",
            "usual_units",
            "busy_products",
            "usual_busy_products",
            "event",
        )
    )


def special_event_days(
    spark: SparkSession,
    data_dir: str,
    year: BusinessYear = BUSINESS_YEAR,
    factor: float = EVENT_FACTOR,
    min_units: int = EVENT_MIN_UNITS,
    tolerance: float = EVENT_TOLERANCE,
) -> DataFrame:
    """Return the days with a category-wide peak or dip, as candidates for a holiday and promotion calendar.

    Baselines are medians of the same weekday within four weeks, so they are robust to weekly patterns, seasonality and
    other events. A day is flagged if its baseline is at least ``min_units``, its units differ from that baseline by
    ``factor``, and ``busy_products``, the number of products selling above their daily mean, moves in the same
    direction by ``tolerance`` robust standard deviations. A bulk order of one product therefore is not an event.
    """
    daily_activity = compute_category_activity(
        *read_current_tables(spark, data_dir, SALES, PRODUCT), year
    )
    return find_anomalous_days(daily_activity, factor, min_units, tolerance)
