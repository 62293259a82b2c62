"""Model runs: compute a model's results, write them, and record the run.

Every run appends one row to the run log: the next version of its model,
``active`` on success (archiving the model's previous active version) or
``failed`` with its error, in which case the active version stays. The next log
is written to the run folder and read back.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import SNAPSHOT
from marketlens.operators import (benchmark, churn, inventory, recommend, registry, segmentation, spending,
                                  validation)
from marketlens.plans.output import read_back, run_folder, write_tables
from marketlens.session import stored
from marketlens.sources.tables import Marketplace

MODEL_ORDER = ("inventory_forecast", "customer_segmentation", "churn_analysis", "recommendations",
               "revenue_benchmarking", "spending_analysis", "model_validation")


def _first(df: DataFrame) -> dict:
    row = df.first()
    return row.asDict() if row is not None else {}


def inventory_forecast(m: Marketplace, as_of, out: str) -> tuple[str, dict]:
    plan = inventory.replenishment_plan(m, as_of=as_of)
    paths = write_tables(out, {"replenishment_plan": plan})
    plan = read_back(m.spark, paths["replenishment_plan"])
    paths.update(write_tables(out, {"replenishment_summary": inventory.replenishment_summary(plan),
                                    "stockout_risk": inventory.stockout_risk(plan)}))
    totals = _first(read_back(m.spark, paths["replenishment_summary"]).filter(F.col("vendor_id").isNull()))
    return paths["replenishment_plan"], {k: totals.get(k) for k in ("products_analyzed",
                                                                     "products_needing_replenishment")}


def customer_segmentation(m: Marketplace, as_of, out: str) -> tuple[str, dict]:
    rfm = segmentation.rfm_features(m, as_of)
    points = stored(segmentation.scale_rfm(rfm), "points")
    has_orders = segmentation.valid_orders_until(m, as_of).limit(1).count() > 0
    if has_orders:
        labels = segmentation.kmeans_clusters(points)
    else:
        labels = points.select("customer_id", F.lit(None).cast("int").alias("cluster"))
    paths = write_tables(out, {"cluster_labels": labels})
    labels = read_back(m.spark, paths["cluster_labels"])
    labelled = segmentation.segment_labels(rfm).join(labels, "customer_id", "left")
    summary = segmentation.segment_summary(labelled) if has_orders else segmentation.segment_summary(
        labelled.limit(0))
    score = segmentation.silhouette(points, labels) if has_orders else m.spark.createDataFrame(
        [(None, None)], "n_clusters int, silhouette_score double")
    paths.update(write_tables(out, {"customer_segments": labelled, "segment_summary": summary,
                                    "silhouette": score}))
    return paths["customer_segments"], _first(read_back(m.spark, paths["silhouette"]))


def churn_analysis(m: Marketplace, as_of, out: str) -> tuple[str, dict]:
    paths = write_tables(out, {"churn_scores": churn.churn_scores(m, as_of)})
    scores = read_back(m.spark, paths["churn_scores"])
    paths.update(write_tables(out, {"at_risk_customers": churn.at_risk_customers(scores),
                                    "churn_summary": churn.churn_summary(scores)}))
    s = _first(read_back(m.spark, paths["churn_summary"]))
    return paths["churn_scores"], {"high_risk": s.get("high_risk"), "medium_risk": s.get("medium_risk")}


def recommendations(m: Marketplace, as_of, out: str) -> tuple[str, dict]:
    paths = write_tables(out, {"recommendations": recommend.recommendation_lists(m),
                               "similar_products": recommend.similar_products(m)})
    lists = read_back(m.spark, paths["recommendations"])
    scored = lists.agg(F.count_distinct("customer_id")).first()[0]
    catalog = recommend.sellable_products(m).count()
    return paths["recommendations"], {"customers_scored": scored, "catalog_size": catalog}


def revenue_benchmarking(m: Marketplace, as_of, out: str) -> tuple[str, dict]:
    raw = benchmark.vendor_growth_raw(m, as_of).persist()
    paths = write_tables(out, {
        "vendor_scorecards": benchmark.vendor_scorecard(m, as_of, nested=True),
        "category_benchmark": benchmark.category_benchmark(raw),
        "category_leaders": benchmark.category_leaders(raw),
        "vendor_quartiles": benchmark.vendor_quartiles(raw),
        "marketplace_weekly_trend": benchmark.marketplace_weekly_trend(m, as_of),
        "marketplace_summary": benchmark.marketplace_summary(raw),
    })
    s = _first(read_back(m.spark, paths["marketplace_summary"]))
    return paths["vendor_scorecards"], {"vendor_count": s.get("vendor_count"),
                                        "marketplace_growth_pct": s.get("marketplace_growth_pct")}


def spending_analysis(m: Marketplace, as_of, out: str) -> tuple[str, dict]:
    paths = write_tables(out, {"customer_spend_profiles": spending.customer_spend_profile(m, as_of)})
    profiles = read_back(m.spark, paths["customer_spend_profiles"])
    paths.update(write_tables(out, {
        "spend_context": spending.spend_context(spending.customer_spend_summary_raw(m, as_of)),
        "spending_statements": spending.spending_statement(profiles)}))
    s = _first(read_back(m.spark, paths["spend_context"]))
    return paths["customer_spend_profiles"], {"customer_count": s.get("customer_count"),
                                              "median_total_spent": s.get("median_total_spent")}


def model_validation(m: Marketplace, as_of, out: str) -> tuple[str, dict]:
    paths = write_tables(out, {"validation_metrics": validation.validation_metrics(m, as_of)})
    return paths["validation_metrics"], _first(read_back(m.spark, paths["validation_metrics"]))


MODELS: dict[str, Callable[[Marketplace, object, str], tuple[str, dict]]] = {
    "inventory_forecast": inventory_forecast,
    "customer_segmentation": customer_segmentation,
    "churn_analysis": churn_analysis,
    "recommendations": recommendations,
    "revenue_benchmarking": revenue_benchmarking,
    "spending_analysis": spending_analysis,
    "model_validation": model_validation,
}


def _metrics_text(metrics: dict) -> str:
    def clean(v):
        if v is None:
            return None
        f = float(v)
        return None if f != f or f in (float("inf"), float("-inf")) else (int(f) if f.is_integer() else f)
    return json.dumps({k: clean(v) for k, v in metrics.items()}, sort_keys=True)


def run_model(m: Marketplace, model_type: str, log: DataFrame, as_of=SNAPSHOT, out: str | None = None,
              triggered_by: str = "manual") -> tuple[str | None, DataFrame, str]:
    """Run one model, write its results and the next run log.

    Returns (path of the main result or None, next log, status).
    """
    folder = run_folder(m.spark, model_type, out)
    started = time.time()
    try:
        main, metrics = MODELS[model_type](m, as_of, f"{folder}/{model_type}")
        succeeded, error, metrics_text = True, None, _metrics_text(metrics)
    except Exception as exc:
        main, succeeded, error, metrics_text = None, False, f"{type(exc).__name__}: {exc}"[:2000], None
    outcome = m.spark.createDataFrame(
        [(model_type, succeeded, metrics_text, int((time.time() - started) * 1000), error,
          dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "model_type string, succeeded boolean, metrics string, duration_ms int, error string, finished_at timestamp")
    nxt = registry.publish_results(log, outcome).withColumn(
        "triggered_by", F.when((F.col("model_type") == model_type) & (F.col("trained_at") == outcome.first()[5]),
                               F.lit(triggered_by)).otherwise(F.col("triggered_by")))
    paths = write_tables(folder, {"model_runs": nxt})
    return main, read_back(m.spark, paths["model_runs"]), "active" if succeeded else "failed"


def run_and_read(m: Marketplace, model_type: str, as_of=SNAPSHOT, out: str | None = None) -> DataFrame:
    """A single model run against the stored run log; returns the main result."""
    main, _, status = run_model(m, model_type, m.model_runs, as_of, out)
    if main is None:
        raise RuntimeError(f"{model_type} run failed; recorded as a failed version")
    return read_back(m.spark, main)


def refresh_all_models(m: Marketplace, as_of=SNAPSHOT, triggered_by: str = "scheduled",
                       out: str | None = None) -> DataFrame:
    """Run the seven models in order, continuing after a failure; one run-log row
    per model. Returns (model_type, version, status)."""
    folder = run_folder(m.spark, "refresh-all", out)
    log = m.model_runs
    before = log.groupBy("model_type").agg(F.max("version").alias("_top"))
    results = []
    for model_type in MODEL_ORDER:
        _, log, status = run_model(m.replace(model_runs=log), model_type, log, as_of,
                                   f"{folder}/{model_type}", triggered_by)
        results.append((model_type, status))
    done = m.spark.createDataFrame(results, "model_type string, status string")
    return (done.join(before, "model_type", "left")
            .select("model_type", (F.coalesce("_top", F.lit(0)) + 1).cast("int").alias("version"), "status"))
