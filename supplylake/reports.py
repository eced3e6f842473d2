"""Registry of reports, audits and models runnable by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from supplylake.audits import loads, market, operations, reconciliation, rows
from supplylake.marts import (
    comments,
    costing,
    customers,
    demand,
    forecasts,
    inventory,
    pricing,
    products,
    purchasing,
    reconciled_plan,
    replenishment,
    revenue,
    sketches,
    stockout_causes,
    videos,
)
from supplylake.models import (
    lead_time,
    profiles,
    sentiment,
    stockout,
    themes,
    weekly_demand,
)
from supplylake.plans import branches, export, gold, quality, retention, silver, staging

REPORTS = (
    staging.staging_views,
    staging.stg_product,
    staging.stg_purchasing,
    staging.stg_sales,
    staging.stg_daily_stock,
    staging.stg_videos,
    staging.stg_comments,
    silver.bronze_to_silver,
    silver.silver_purchasing,
    gold.silver_to_gold,
    gold.dim_product,
    gold.fact_sales,
    gold.fact_purchasing,
    gold.fact_daily_stock,
    gold.fact_videos,
    gold.fact_comments,
    quality.business_checks,
    quality.structural_tests,
    quality.declared_check_suite,
    branches.ingest_branch_files,
    retention.bronze_retention,
    export.gold_warehouse_load,
    loads.duplicate_keys,
    loads.unreadable_cells,
    loads.payload_drift,
    loads.record_lineage,
    loads.load_changes,
    loads.source_freshness,
    loads.load_volume_anomalies,
    loads.delivery_lag,
    market.search_hit_outcomes,
    market.comment_fetch_outcomes,
    market.topic_yield,
    market.api_quota_usage,
    rows.failed_rows,
    rows.orphan_rows,
    rows.orphan_key_repairs,
    reconciliation.stock_reconciliation,
    reconciliation.in_transit_reconciliation,
    operations.unresolved_failures,
    operations.run_outcomes,
    operations.task_reliability,
    products.product_history,
    revenue.monthly_product_revenue,
    revenue.weekly_category_sales,
    revenue.revenue_rollup,
    revenue.top_products_per_category,
    revenue.abc_segmentation,
    revenue.revenue_restatement,
    revenue.revenue_bridge,
    pricing.price_elasticity,
    pricing.discount_response,
    pricing.list_price_deviations,
    customers.customer_value,
    customers.customer_cohorts,
    customers.product_affinity,
    demand.daily_demand_series,
    demand.demand_patterns,
    demand.demand_seasonality,
    demand.demand_outliers,
    demand.special_event_days,
    forecasts.forecast_backtest,
    reconciled_plan.forecast_reconciliation,
    forecasts.seasonal_smoothing_forecast,
    forecasts.intermittent_demand_forecast,
    replenishment.safety_stock,
    replenishment.service_level_backtest,
    replenishment.replenishment_proposals,
    replenishment.stock_projection,
    replenishment.economic_order_quantity,
    inventory.stockout_episodes,
    stockout_causes.stockout_causes,
    inventory.lost_sales,
    inventory.stock_gap_fill,
    inventory.inventory_value_turnover,
    inventory.days_of_cover,
    inventory.stock_aging,
    purchasing.supplier_scorecard,
    purchasing.open_order_aging,
    purchasing.purchase_price_variance,
    purchasing.sourcing_groups,
    purchasing.product_suppliers,
    purchasing.bullwhip_ratio,
    costing.margin_at_last_cost,
    costing.fifo_cost_of_sales,
    costing.moving_average_cost,
    videos.topic_engagement,
    videos.video_view_growth,
    videos.topic_trend_beside_sales,
    videos.demand_around_videos,
    comments.comment_sentiment,
    comments.willingness_to_pay,
    comments.topic_keywords,
    sketches.approx_distinct_customers,
    sketches.approx_lead_time_quantiles,
    sketches.approx_heavy_products,
    sentiment.comment_sentiment_model,
    themes.comment_themes,
    weekly_demand.demand_forecast_model,
    lead_time.lead_time_model,
    stockout.stockout_risk_model,
    profiles.demand_profile_clusters,
)
