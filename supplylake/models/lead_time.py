"""Lead-time prediction model trained on historical receipts.

Log lead time is modelled as an intercept plus effects for the route, the supplier and their interaction. Each effect
is the mean residual after the coarser terms, shrunk towards 0 for keys with few receipts. The model is stored as a
table and applied with joins, so the number of suppliers is not limited by a single machine's memory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplylake.catalog import PURCHASING
from supplylake.functions.columns import aliased_exprs
from supplylake.models.store import ModelStore
from supplylake.operators.joins import salted_join
from supplylake.operators.series import union_by_name
from supplylake.operators.trade import LEAD_DAYS_EXPR, get_receipts
from supplylake.scratch import materialize
from supplylake.sources.lake import read_current_tables

EFFECT_KEYS = {
    "route": ["route_id"],
    "supplier": ["supplier_id"],
    "lane": ["supplier_id", "route_id"],
}


def fit_effects(receipts: DataFrame, shrinkage: float = 2) -> DataFrame:
    """Fit one ``effect`` per ``term`` and key. A key with ``shrinkage`` receipts gets half of its mean residual."""
    lane_agg_exprs = aliased_exprs(
        receipts="count(*)", left_over="avg(log1p(lead_days))"
    )
    lanes = materialize(
        receipts.groupBy("supplier_id", "route_id").agg(*lane_agg_exprs), "lanes"
    )
    intercept = lanes.selectExpr(
        "coalesce(sum(receipts * left_over) / sum(receipts), 0) AS effect"
    )
    term_dfs = [intercept.selectExpr("'base' AS term", "effect")]
    lanes = lanes.withColumn("effect", intercept.scalar())
    for term, key_cols in EFFECT_KEYS.items():
        lanes = lanes.selectExpr(
            "supplier_id",
            "route_id",
            "receipts",
            "left_over - coalesce(effect, 0) AS left_over",
        )
        shrunk_mean = f"sum(receipts * left_over) / (sum(receipts) + {shrinkage}D)"
        effects = (
            lanes.dropna(subset=key_cols)
            .groupBy(*key_cols)
            .agg(*aliased_exprs(effect=shrunk_mean))
        )
        term_dfs.append(effects.selectExpr(f"'{term}' AS term", "*"))
        lanes = lanes.join(effects, key_cols, "left")
    return union_by_name(*term_dfs)


def apply_effects(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_days``. An unseen or null supplier or route contributes an effect of 0."""
    scored = orders.withColumn(
        "base", model.filter("term = 'base'").select("effect").scalar()
    )
    for term, key_cols in EFFECT_KEYS.items():
        effects = model.filter(f"term = '{term}'").selectExpr(
            *key_cols, f"effect AS {term}"
        )
        scored = salted_join(scored, effects, key_cols, spread_by="po_line_id")
    log_prediction = " + ".join(
        f"coalesce({term}, 0)" for term in ("base", *EFFECT_KEYS)
    )
    return scored.selectExpr(
        *orders.columns, f"greatest(expm1({log_prediction}), 0) AS predicted_days"
    )


def predict_lead_times(
    purchases: DataFrame, cutoff: date, model_store: ModelStore
) -> DataFrame:
    """Train on lines received before ``cutoff`` and predict lead times for lines ordered on or after it."""
    model = model_store.save_table(
        "model",
        fit_effects(get_receipts(purchases).filter(f"receipt_date < DATE'{cutoff}'")),
    )
    predictions = apply_effects(
        purchases.filter(f"order_date >= DATE'{cutoff}'"), model
    ).selectExpr(
        "po_line_id",
        "supplier_id",
        "route_id",
        "predicted_days",
        f"{LEAD_DAYS_EXPR} AS actual_days",
    )
    return model_store.save_predictions(
        predictions,
        receipts="count(actual_days)",
        mean_absolute_error="avg(abs(predicted_days - actual_days))",
    )


def lead_time_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2025, 10, 1),
) -> DataFrame:
    """Predict the lead time of every purchase-order line ordered on or after ``cutoff``, including open lines.

    The model is trained on receipts before ``cutoff`` and uses only the supplier and route as features.
    ``actual_days`` is populated once a line is received, and the mean absolute error over those lines is stored with
    the model.
    """
    model_store = ModelStore(spark, lake_dir, "lead_time")
    return predict_lead_times(
        *read_current_tables(spark, data_dir, PURCHASING), cutoff, model_store
    )
