"""Cluster products by their monthly demand profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.catalog import SALES
from supplylake.frames import observe_metrics
from supplylake.functions.columns import aliased_exprs
from supplylake.functions.dates import BUSINESS_YEAR, BusinessYear
from supplylake.models.store import ModelStore
from supplylake.operators.trade import get_demand_lines
from supplylake.scratch import materialize
from supplylake.sources.lake import read_current_tables

MONTHS = range(12)


def build_monthly_profiles(sales: DataFrame, year: BusinessYear) -> DataFrame:
    """Return each product's ``annual_units`` and ``profile``, an array of each month's share of those units."""
    share_exprs = ", ".join(
        f"sum(if(month = {month}, qty, 0)) / sum(qty)" for month in MONTHS
    )
    demand_lines = get_demand_lines(sales, year).selectExpr(
        "product_id", "month(order_date) - 1 AS month", "qty"
    )
    return demand_lines.groupBy("product_id").agg(
        *aliased_exprs(annual_units="sum(qty)", profile=f"array({share_exprs})")
    )


def fit_clusters(
    profiles: DataFrame, num_clusters: int, good_cost: float, max_attempts: int = 4
) -> KMeansModel:
    """Fit k-means with up to ``max_attempts`` seeds and return the model with the lowest training cost.

    A poor initialisation can waste centroids on outliers, so new seeds are tried until the cost is at most ``good_cost``.
    """
    models = []
    for seed in range(max_attempts):
        models.append(
            KMeans(
                k=num_clusters, predictionCol="cluster", maxIter=60, tol=1e-3, seed=seed
            ).fit(profiles)
        )
        if models[-1].summary.trainingCost <= good_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def build_cluster_profiles(
    sales: DataFrame, year: BusinessYear, model_store: ModelStore, num_clusters: int = 6
) -> DataFrame:
    """Cluster the products, save each cluster's ``mean_profile``, and compute each product's distance from it."""
    variance_expr = " + ".join(f"var_pop(profile[{month}])" for month in MONTHS)
    profiles, observation = observe_metrics(
        build_monthly_profiles(sales, year), scatter=f"count(*) * ({variance_expr})"
    )
    profiles = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if not observation.get["row_count"]:
        return profiles.selectExpr(
            "product_id", "annual_units", "0 AS cluster", "0D AS distance"
        )

    model = fit_clusters(
        profiles, num_clusters, good_cost=0.75 * observation.get["scatter"]
    )
    assignments = model.transform(profiles)
    mean_profile_expr = (
        f"array({', '.join(f'avg(profile[{month}])' for month in MONTHS)})"
    )
    centroids = assignments.groupBy("cluster").agg(
        *aliased_exprs(products="count(*)", mean_profile=mean_profile_expr)
    )
    squared_distance = " + ".join(
        f"pow(profile[{month}] - mean_profile[{month}], 2)" for month in MONTHS
    )
    return assignments.join(
        F.broadcast(model_store.save_table("mean_profiles", centroids)), "cluster"
    ).selectExpr(
        "product_id", "annual_units", "cluster", f"sqrt({squared_distance}) AS distance"
    )


def demand_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: BusinessYear = BUSINESS_YEAR,
) -> DataFrame:
    """Group products into six clusters by monthly demand profile, for shared seasonal planning.

    Profiles are normalised, so volume does not affect the clustering. Cluster IDs are arbitrary; the centroids are
    saved as ``mean_profiles``. A large ``distance`` from the centroid indicates a product that fits its cluster poorly.
    """
    model_store = ModelStore(spark, lake_dir, "demand_profiles")
    return build_cluster_profiles(
        *read_current_tables(spark, data_dir, SALES), year, model_store
    )
