"""Job functions: each takes ``(spark, path)``, reads the marketplace tables stored
below ``path`` and returns one lazy result DataFrame with default parameters.

These are what a scheduler or notebook calls; the operators they wrap take
parameters (dates, categories, top-n sizes) for other uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import (benchmark, catalog, churn, dashboard, history, inventory, platform, recommend,
                                  registry, reports, retention, segmentation, settlement, spending, validation, vendor)
from marketlens.plans import batch, delivery, quality, refresh, runs
from marketlens.plans.output import read_back, write_tables
from marketlens.session import new_work_dir
from marketlens.sources import export
from marketlens.sources.tables import load_marketplace


def _m(spark: SparkSession, path: str):
    return load_marketplace(spark, path)


# Executive dashboard
def kpi_summary(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.kpi_summary(_m(spark, path))


def daily_trend(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.daily_trend(_m(spark, path))


def category_share(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.category_share(_m(spark, path))


def top_products(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.top_products(_m(spark, path))


def top_vendors(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.top_vendors(_m(spark, path))


def transaction_explorer(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.transaction_explorer(_m(spark, path))


def category_options(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.category_options(_m(spark, path))


def category_dashboard_pages(spark: SparkSession, path: str) -> DataFrame:
    return dashboard.category_pages(_m(spark, path))


# Platform page
def platform_totals(spark: SparkSession, path: str) -> DataFrame:
    return platform.platform_totals(_m(spark, path))


def vendor_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return platform.vendor_status_counts(_m(spark, path))


def order_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return platform.order_status_counts(_m(spark, path))


def platform_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return platform.platform_daily_revenue(_m(spark, path))


def platform_top_vendors(spark: SparkSession, path: str) -> DataFrame:
    return platform.platform_top_vendors(_m(spark, path))


def platform_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    return platform.platform_category_revenue(_m(spark, path))


def platform_recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return platform.platform_recent_orders(_m(spark, path))


# Vendor page
def vendor_totals(spark: SparkSession, path: str) -> DataFrame:
    return vendor.vendor_totals(_m(spark, path))


def vendor_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return vendor.vendor_daily_revenue(_m(spark, path))


def vendor_top_products(spark: SparkSession, path: str) -> DataFrame:
    return vendor.vendor_top_products(_m(spark, path))


def vendor_inventory_counts(spark: SparkSession, path: str) -> DataFrame:
    return vendor.vendor_inventory_counts(_m(spark, path))


def vendor_order_status_counts(spark: SparkSession, path: str) -> DataFrame:
    return vendor.vendor_order_status_counts(_m(spark, path))


def vendor_recent_orders(spark: SparkSession, path: str) -> DataFrame:
    return vendor.vendor_recent_orders(_m(spark, path))


def vendor_recent_status_mix(spark: SparkSession, path: str) -> DataFrame:
    return vendor.vendor_recent_status_mix(vendor.vendor_recent_orders(_m(spark, path)))


# Revenue benchmarking
def vendor_growth(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.vendor_growth(_m(spark, path))


def vendor_revenue_percentile(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.vendor_revenue_percentile(benchmark.vendor_growth_raw(_m(spark, path)))


def vendor_peer_aov(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.vendor_peer_aov(benchmark.vendor_growth_raw(_m(spark, path)))


def vendor_weekly_trend(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.vendor_weekly_trend(_m(spark, path)).drop("week")


def vendor_revenue_projection(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.vendor_revenue_projection(_m(spark, path))


def category_benchmark(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.category_benchmark(benchmark.vendor_growth_raw(_m(spark, path)))


def category_leaders(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.category_leaders(benchmark.vendor_growth_raw(_m(spark, path)))


def vendor_quartiles(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.vendor_quartiles(benchmark.vendor_growth_raw(_m(spark, path)))


def marketplace_weekly_trend(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.marketplace_weekly_trend(_m(spark, path))


def marketplace_summary(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.marketplace_summary(benchmark.vendor_growth_raw(_m(spark, path)))


def vendor_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.vendor_scorecard(_m(spark, path))


# Customer spending
def customer_spend_summary(spark: SparkSession, path: str) -> DataFrame:
    return spending.customer_spend_summary(_m(spark, path))


def customer_spend_growth(spark: SparkSession, path: str) -> DataFrame:
    return spending.customer_spend_growth(_m(spark, path))


def customer_spend_percentile(spark: SparkSession, path: str) -> DataFrame:
    return spending.customer_spend_percentile(spending.customer_spend_summary_raw(_m(spark, path)))


def customer_monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return spending.customer_monthly_trend(_m(spark, path))


def customer_top_categories(spark: SparkSession, path: str) -> DataFrame:
    return spending.customer_top_categories(_m(spark, path))


def customer_top_vendors(spark: SparkSession, path: str) -> DataFrame:
    return spending.customer_top_vendors(_m(spark, path))


def spend_context(spark: SparkSession, path: str) -> DataFrame:
    return spending.spend_context(spending.customer_spend_summary_raw(_m(spark, path)))


def customer_spend_profile(spark: SparkSession, path: str) -> DataFrame:
    return spending.customer_spend_profile(_m(spark, path))


def spending_statement(spark: SparkSession, path: str) -> DataFrame:
    return spending.spending_statement(spending.customer_spend_profile(_m(spark, path)))


# Demand forecasting and replenishment
def daily_demand(spark: SparkSession, path: str) -> DataFrame:
    return inventory.daily_demand(_m(spark, path))


def demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    return inventory.demand_forecast(_m(spark, path))


def replenishment_plan(spark: SparkSession, path: str) -> DataFrame:
    return inventory.replenishment_plan(_m(spark, path))


def replenishment_summary(spark: SparkSession, path: str) -> DataFrame:
    return inventory.replenishment_summary(inventory.replenishment_plan(_m(spark, path)))


def stockout_risk(spark: SparkSession, path: str) -> DataFrame:
    return inventory.stockout_risk(inventory.replenishment_plan(_m(spark, path)))


def forecast_backtest(spark: SparkSession, path: str) -> DataFrame:
    return inventory.forecast_backtest(_m(spark, path))


# Segmentation
def rfm_features(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.rfm_features(_m(spark, path))


def engagement_counts(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.engagement_counts(_m(spark, path))


def rfm_scaled(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.rfm_scaled(_m(spark, path))


def rfm_clusters(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.rfm_clusters(_m(spark, path))


def segment_labels(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.segment_labels(segmentation.rfm_features(_m(spark, path)))


def segment_summary(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.segment_summary(segmentation.segment_labels(segmentation.rfm_features(_m(spark, path))))


# Churn
def recent_activity(spark: SparkSession, path: str) -> DataFrame:
    return churn.recent_activity(_m(spark, path))


def churn_scores(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_scores(_m(spark, path))


def at_risk_customers(spark: SparkSession, path: str) -> DataFrame:
    return churn.at_risk_customers(churn.churn_scores(_m(spark, path)))


def churn_summary(spark: SparkSession, path: str) -> DataFrame:
    return churn.churn_summary(churn.churn_scores(_m(spark, path)))


# Recommendations
def purchase_matrix(spark: SparkSession, path: str) -> DataFrame:
    return recommend.purchase_matrix(_m(spark, path))


def copurchase_similarity(spark: SparkSession, path: str) -> DataFrame:
    return recommend.copurchase_similarity(_m(spark, path))


def content_similarity(spark: SparkSession, path: str) -> DataFrame:
    return recommend.content_similarity(_m(spark, path))


def hybrid_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return recommend.hybrid_recommendations(_m(spark, path))


def cold_start_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return recommend.cold_start_recommendations(_m(spark, path))


def similar_products(spark: SparkSession, path: str) -> DataFrame:
    return recommend.similar_products(_m(spark, path))


def trending_products(spark: SparkSession, path: str) -> DataFrame:
    return recommend.trending_products(_m(spark, path))


def recommendation_feed(spark: SparkSession, path: str) -> DataFrame:
    m = _m(spark, path)
    return recommend.recommendation_feed(m, recommend.recommendation_lists(m))


def recommendation_backtest(spark: SparkSession, path: str) -> DataFrame:
    return recommend.recommendation_backtest(_m(spark, path))


# Catalogue, basket and order views
def product_search(spark: SparkSession, path: str) -> DataFrame:
    return catalog.product_search(_m(spark, path))


def allowed_categories(spark: SparkSession, path: str) -> DataFrame:
    return catalog.allowed_categories(_m(spark, path))


def vendor_directory(spark: SparkSession, path: str) -> DataFrame:
    return catalog.vendor_directory(_m(spark, path))


def vendor_storefronts(spark: SparkSession, path: str) -> DataFrame:
    return catalog.vendor_storefronts(_m(spark, path))


def vendor_catalog(spark: SparkSession, path: str) -> DataFrame:
    return catalog.vendor_catalog(_m(spark, path))


def customer_order_history(spark: SparkSession, path: str) -> DataFrame:
    return catalog.customer_order_history(_m(spark, path))


def vendor_order_queue(spark: SparkSession, path: str) -> DataFrame:
    return catalog.vendor_order_queue(_m(spark, path))


def cart_contents(spark: SparkSession, path: str) -> DataFrame:
    return catalog.cart_contents(_m(spark, path))


def wishlist_contents(spark: SparkSession, path: str) -> DataFrame:
    return catalog.wishlist_contents(_m(spark, path))


def basket_flags(spark: SparkSession, path: str) -> DataFrame:
    return catalog.basket_flags(_m(spark, path))


# Model run log
def active_results(spark: SparkSession, path: str) -> DataFrame:
    return registry.active_results(_m(spark, path).model_runs)


def run_history(spark: SparkSession, path: str) -> DataFrame:
    return registry.run_history(_m(spark, path).model_runs)


def latest_runs(spark: SparkSession, path: str) -> DataFrame:
    return registry.latest_runs(_m(spark, path).model_runs)


# Batch change processing
def validate_carts(spark: SparkSession, path: str) -> DataFrame:
    return batch.validate_carts(_m(spark, path))


def carts_to_orders(spark: SparkSession, path: str) -> DataFrame:
    return batch.carts_to_orders(_m(spark, path))


def deplete_stock(spark: SparkSession, path: str) -> DataFrame:
    return batch.deplete_stock(_m(spark, path))


def apply_cancellations(spark: SparkSession, path: str) -> DataFrame:
    return batch.apply_cancellations(_m(spark, path))


def apply_order_status(spark: SparkSession, path: str) -> DataFrame:
    return batch.apply_order_status(_m(spark, path))


def merge_carts(spark: SparkSession, path: str) -> DataFrame:
    return batch.merge_carts(_m(spark, path))


def merge_wishlists(spark: SparkSession, path: str) -> DataFrame:
    return batch.merge_wishlists(_m(spark, path))


def build_event_log(spark: SparkSession, path: str) -> DataFrame:
    return batch.build_event_log(_m(spark, path))


def checkout_batch(spark: SparkSession, path: str) -> DataFrame:
    return batch.checkout_batch(_m(spark, path))


def checkout_batch_retryable(spark: SparkSession, path: str) -> DataFrame:
    return batch.checkout_batch_retryable(_m(spark, path))


def order_status_batch(spark: SparkSession, path: str) -> DataFrame:
    return batch.order_status_batch(_m(spark, path))


def basket_merge_batch(spark: SparkSession, path: str) -> DataFrame:
    return batch.basket_merge_batch(_m(spark, path))


# Model validation and clustering quality
def segmentation_validation(spark: SparkSession, path: str) -> DataFrame:
    return validation.segmentation_validation(_m(spark, path))


def cluster_silhouette(spark: SparkSession, path: str) -> DataFrame:
    score, labels = validation.cluster_silhouette(_m(spark, path))
    folder = new_work_dir(spark, "silhouette")
    paths = write_tables(folder, {"labels": labels})
    score, _ = validation.cluster_silhouette(_m(spark, path), labels=read_back(spark, paths["labels"]))
    return score


# History
def analytics_history_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Churn, segment and revenue figures of every past month."""
    m = _m(spark, path)
    paths = write_tables(new_work_dir(spark, "analytics-history"), {"customer_states": history.customer_states(m)})
    return history.analytics_history(m, read_back(spark, paths["customer_states"]))


# Retention and settlement
def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    return retention.customer_cohort_retention(_m(spark, path))


def customer_engagement_trend(spark: SparkSession, path: str) -> DataFrame:
    return retention.customer_engagement_trend(_m(spark, path))


def product_conversion_funnel(spark: SparkSession, path: str) -> DataFrame:
    return retention.product_conversion_funnel(_m(spark, path))


def vendor_fulfilment_times(spark: SparkSession, path: str) -> DataFrame:
    return settlement.vendor_fulfilment_times(_m(spark, path))


def vendor_settlement_run(spark: SparkSession, path: str) -> DataFrame:
    """Monthly statements of every vendor, written beside the orders whose lines disagree with them."""
    folder = new_work_dir(spark, "settlement")
    orders = read_back(spark, write_tables(folder, {"orders": settlement.orders_with_line_totals(_m(spark, path)).select(
        "id", "vendor_id", "created_at", "status", "total_amount", "commission_amount", "vendor_earning", "lines_amount")})["orders"])
    paths = write_tables(folder, {"statements": settlement.vendor_settlement(orders),
                                  "mismatched_orders": settlement.mismatched_orders(orders)})
    return read_back(spark, paths["statements"])


def vendor_scorecard_nested(spark: SparkSession, path: str) -> DataFrame:
    return benchmark.vendor_scorecard(_m(spark, path), nested=True).withColumnRenamed("weekly_trend", "revenue_trend")


# Reports
def executive_summary_report(spark: SparkSession, path: str) -> DataFrame:
    summary = reports.executive_summary(_m(spark, path))
    folder = new_work_dir(spark, "executive-summary")
    paths = write_tables(folder, {"summary": summary, "summary_long": reports.executive_summary_long(summary)})
    return read_back(spark, paths["summary"])


def executive_summary_long(spark: SparkSession, path: str) -> DataFrame:
    return reports.executive_summary_long(reports.executive_summary(_m(spark, path)))


def report_export(spark: SparkSession, path: str) -> DataFrame:
    m = _m(spark, path)
    delivered = delivery.deliver_reports(m, reports.report_rows(m), new_work_dir(spark, "report-export"))
    return delivered.select("recipient_id", "report", "rows")


def csv_export(spark: SparkSession, path: str) -> DataFrame:
    cols = ["vendor_id", "vendor_name", "category", "revenue_current", "growth_pct", "projected_trend_direction"]
    card = benchmark.vendor_scorecard(_m(spark, path)).select(
        *cols[:-1], F.col("projected_trend_direction"))
    folder = new_work_dir(spark, "csv-export")
    export.export_csv(card, folder)
    return export.read_csv(spark, folder, card.schema)


def json_export(spark: SparkSession, path: str) -> DataFrame:
    profiles = spending.customer_spend_profile(_m(spark, path))
    return export.export_json(profiles, new_work_dir(spark, "json-export"))


# Loading and auditing
def load_marketplace_tables(spark: SparkSession, path: str) -> DataFrame:
    return quality.load_marketplace_tables(_m(spark, path))


def data_quality_audit(spark: SparkSession, path: str) -> DataFrame:
    return quality.data_quality_audit(_m(spark, path))


def valid_sales_lines(spark: SparkSession, path: str) -> DataFrame:
    return inventory.valid_sales_lines(_m(spark, path))


# Model runs
def inventory_forecast_run(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_and_read(_m(spark, path), "inventory_forecast")


def customer_segmentation_run(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_and_read(_m(spark, path), "customer_segmentation")


def churn_analysis_run(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_and_read(_m(spark, path), "churn_analysis")


def recommendations_run(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_and_read(_m(spark, path), "recommendations")


def revenue_benchmarking_run(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_and_read(_m(spark, path), "revenue_benchmarking").drop("weekly_trend")


def spending_analysis_run(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_and_read(_m(spark, path), "spending_analysis").drop(
        "monthly_trend", "category_breakdown", "vendor_breakdown")


def model_validation_run(spark: SparkSession, path: str) -> DataFrame:
    return runs.run_and_read(_m(spark, path), "model_validation")


def refresh_all_models(spark: SparkSession, path: str) -> DataFrame:
    return runs.refresh_all_models(_m(spark, path))


# Page refreshes
def executive_dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    return refresh.executive_dashboard_refresh(_m(spark, path))


def platform_analytics_refresh(spark: SparkSession, path: str) -> DataFrame:
    return refresh.platform_analytics_refresh(_m(spark, path))


def vendor_analytics_refresh(spark: SparkSession, path: str) -> DataFrame:
    return refresh.vendor_analytics_refresh(_m(spark, path))
