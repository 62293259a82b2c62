"""Shared helpers on small rows built here, checked against pandas and NumPy."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.functions.common import (average_rank_percentile, interpolated_quantiles, plain_number_text,
                                         round_even)
from marketlens.operators import inventory
from marketlens.sources.tables import from_frames


@pytest.mark.parametrize("values", [[0, 1, 4, 6], [5, 5, 5], [0, 0, 3, 3, 3, 9, 12.5, 12.5], [7], []])
def test_average_rank_percentile_matches_pandas(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "k long, v double")
    got = {r.k: r.p for r in average_rank_percentile(df, "v", "p").collect()}
    want = (pd.Series(values, dtype=float).rank(method="average") / max(len(values), 1) * 100).tolist()
    assert [pytest.approx(got[i]) for i in range(len(values))] == want


@pytest.mark.parametrize("values", [[0, 1, 4, 6], [9999, 9999, 2, 3, 90], [1.5], [3, 3, 3, 3]])
def test_interpolated_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    row = interpolated_quantiles(df, "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).first()
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert row[name] == pytest.approx(float(np.quantile(values, q)))


def test_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([], "v double")
    assert interpolated_quantiles(df, "v", {"p50": 0.5}).collect()[0]["p50"] is None


def test_plain_number_text(spark):
    df = spark.createDataFrame([(1.0,), (0.1,), (12345678.9,), (None,), (-0.5,), (2.25,)], "x double")
    got = [r[0] for r in df.select(plain_number_text(F.col("x"))).collect()]
    assert got == ["1", "0.1", "12345678.9", None, "-0.5", "2.25"]


def test_round_even_matches_numpy(spark):
    values = [0.125, 2.675, 1.005, -0.125, 10.0, 3.14159]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_even(F.col("x"), 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_demand_forecast_matches_polyfit(spark):
    # Made-up sales of one product over the last 90 days, and one product without sales.
    as_of = "2025-07-01 00:00:00"
    end = dt.date(2025, 7, 1)
    sales = {0: 3, 5: 1, 20: 2, 44: 5, 60: 1, 89: 7}
    products = [(1, 10, "p1", None, "c", Decimal("5.00"), 4, None, "active", dt.datetime(2024, 1, 1),
                 dt.datetime(2024, 1, 1)),
                (2, 10, "p2", None, None, Decimal("1.00"), 0, None, "active", dt.datetime(2024, 1, 1),
                 dt.datetime(2024, 1, 1))]
    orders, lines = [], []
    for i, (age, qty) in enumerate(sales.items()):
        when = dt.datetime.combine(end - dt.timedelta(days=age), dt.time(12))
        orders.append((100 + i, 7, 10, Decimal("1.00"), Decimal("0.10"), Decimal("0.90"), "delivered",
                       None, None, None, when, None, None, None, None, when, when))
        lines.append((1000 + i, 100 + i, 1, "p1", "c", qty, Decimal("1.00"), Decimal(qty)))
    m = from_frames(
        spark,
        products=spark.createDataFrame(products, "id long, vendor_id long, name string, description string, "
                                       "category string, price decimal(10,2), stock_quantity int, image_url string, "
                                       "status string, created_at timestamp, updated_at timestamp"),
        vendor_orders=spark.createDataFrame(orders, "id long, customer_id long, vendor_id long, total_amount decimal(10,2), "
                                            "commission_amount decimal(10,2), vendor_earning decimal(10,2), status string, "
                                            "shipping_name string, shipping_address string, shipping_phone string, "
                                            "placed_at timestamp, confirmed_at timestamp, shipped_at timestamp, "
                                            "delivered_at timestamp, cancelled_at timestamp, created_at timestamp, "
                                            "updated_at timestamp"),
        order_lines=spark.createDataFrame(lines, "id long, order_id long, product_id long, product_name string, "
                                          "category string, quantity int, unit_price decimal(10,2), "
                                          "subtotal decimal(10,2)"))
    got = {r.product_id: r for r in inventory.demand_forecast(m, as_of).collect()}
    y = np.zeros(90)
    for age, qty in sales.items():
        y[89 - age] = qty
    slope, intercept = np.polyfit(np.arange(90), y, 1)
    ahead = sum(max(0.0, intercept + slope * x) for x in range(90, 104))
    assert got[1].avg_daily_demand == pytest.approx(round(y.mean(), 2))
    assert got[1].demand_std == pytest.approx(round(y.std(), 2))
    assert got[1].forecast_next_14_days == pytest.approx(round(ahead, 1))
    assert got[2].avg_daily_demand == 0 and got[2].trend_direction == "stable"


def _brute_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    n = len(points)
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2))
    scores = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


@pytest.mark.parametrize("block_rows", [3, 2048])
def test_silhouette_matches_brute_force(spark, block_rows):
    from marketlens.operators.segmentation import silhouette
    rng = np.random.default_rng(7)
    # Six equal points count six times; one of them has another label.
    pts = np.vstack([rng.normal(0, 1, (9, 3)), rng.normal(4, 1, (7, 3)), [[10.0, 10.0, 10.0]], [[2.0, 0.0, 1.0]] * 6])
    labels = np.array([0] * 9 + [1] * 7 + [2] + [0] * 5 + [1])
    rows = [(i, float(x), float(y), float(z)) for i, (x, y, z) in enumerate(pts)]
    points = spark.createDataFrame(rows, "customer_id long, z_recency double, z_frequency double, z_monetary double")
    lab = spark.createDataFrame([(i, int(c)) for i, c in enumerate(labels)], "customer_id long, cluster int")
    got = silhouette(points, lab, block_rows=block_rows).first()
    assert got.n_clusters == 3
    assert got.silhouette_score == pytest.approx(_brute_silhouette(pts, labels))


def test_kpi_dedupe_and_trending_options(spark, root):
    import os
    from marketlens.operators import dashboard, recommend
    from marketlens.sources.tables import load_marketplace
    m = load_marketplace(spark, os.path.join(root, "odd"))
    cat = m.lines.filter(F.col("category").isNotNull()).groupBy("category").count().orderBy(
        F.desc("count"), "category").first()["category"]
    per_line = dashboard.kpi_summary(m, category=cat).first()
    once = dashboard.kpi_summary(m, category=cat, dedupe_orders=True).first()
    assert once.total_orders == per_line.total_orders
    assert once.total_gmv <= per_line.total_gmv
    every = 10 ** 6
    valid = recommend.trending_products(m, every, exclude_cancelled=True).select(
        "product_id", F.col("units_sold").alias("valid_units"))
    both = recommend.trending_products(m, every).join(valid, "product_id")
    assert both.count() == recommend.sellable_products(m).count()
    assert both.filter(F.col("valid_units") > F.col("units_sold")).count() == 0


def test_kmeans_partition_invariants(spark, root):
    import os
    from marketlens.operators import segmentation
    from marketlens.sources.tables import load_marketplace
    m = load_marketplace(spark, os.path.join(root, "sf0.001"))
    points = segmentation.rfm_scaled(m).toPandas().set_index("customer_id")
    labels = segmentation.rfm_clusters(m).toPandas().set_index("customer_id")["cluster"]
    k = segmentation.cluster_count(len(points))
    assert set(labels.index) == set(points.index)
    assert labels.nunique() == min(k, len(points.drop_duplicates()))
    feats = list(segmentation.FEATURES)
    centres = points[feats].groupby(labels).mean()
    dists = ((points[feats].to_numpy()[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = dists[np.arange(len(points)), [list(centres.index).index(c) for c in labels.loc[points.index]]]
    assert np.all(own <= dists.min(axis=1) + 1e-9)


def test_nested_scorecard_lists_every_week(spark, root):
    import os
    from marketlens import jobs
    path = os.path.join(root, "sf0.001")
    nested = {r.vendor_id: r for r in jobs.vendor_scorecard_nested(spark, path).collect()}
    flat = jobs.vendor_scorecard(spark, path).collect()
    weeks = {}
    for r in jobs.vendor_weekly_trend(spark, path).collect():
        weeks.setdefault(r.vendor_id, []).append((r.week_label, r.revenue))
    assert len(flat) == len(nested)
    for row in flat:
        assert tuple(nested[row.vendor_id])[:-1] == tuple(row)
        assert [tuple(w) for w in nested[row.vendor_id].revenue_trend] == sorted(weeks[row.vendor_id])
        assert len(weeks[row.vendor_id]) == 12
