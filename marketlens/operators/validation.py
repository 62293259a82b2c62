"""Model validation: the segmentation refitted on buyers, and one row of metrics
from the three backtests.

The backtests score simpler stand-ins than the served models (a flat mean rate,
pure co-purchase), so their errors describe those stand-ins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import SNAPSHOT, round_even
from marketlens.operators import inventory, recommend, segmentation
from marketlens.session import stored
from marketlens.sources.tables import Marketplace


def segmentation_validation(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Silhouette of K-means refitted on buyers' scaled RFM; null below four buyers."""
    orders = segmentation.valid_orders_until(m, as_of)
    buyers = orders.select("customer_id").distinct()
    n = buyers.count()
    if n < 4:
        return m.spark.createDataFrame([(None, None)], "n_clusters int, silhouette_score double")
    k = min(4, max(2, n // 2))
    points = stored(segmentation.scale_rfm(segmentation.rfm_of(orders, buyers, as_of)), "points")
    labels = segmentation.kmeans_clusters(points, k=k)
    score = segmentation.silhouette(points, labels)
    return score.select(F.lit(k).cast("int").alias("n_clusters"),
                        round_even(F.col("silhouette_score"), 3).alias("silhouette_score"))


def validation_metrics(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """MAE, RMSE, precision, recall and silhouette in one row."""
    forecast = inventory.forecast_backtest(m, as_of).select("mae", "rmse")
    recs = recommend.recommendation_backtest(m, as_of).select("precision_at_k", "recall_at_k")
    seg = segmentation_validation(m, as_of).select("silhouette_score")
    return forecast.crossJoin(recs).crossJoin(seg)


def cluster_silhouette(m: Marketplace, as_of=SNAPSHOT, labels: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Exact silhouette of the customer clustering; returns the score row and the
    labels it was computed on."""
    points = stored(segmentation.rfm_scaled(m, as_of), "points")
    labels = labels if labels is not None else segmentation.kmeans_clusters(points)
    return segmentation.silhouette(points, labels), labels
