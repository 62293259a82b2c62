"""Customer segmentation: RFM features, engagement counts, scaled features,
K-means clusters, silhouette scores and rule-based segment labels.

The labels come from population percentiles, not from the clusters; customers
who never ordered carry the placeholder (9999 days, 0 orders, 0 spend), and the
placeholder feeds the scaling and the percentiles as well.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import EVENT_TYPES, SNAPSHOT, day_of, is_valid, quantiles_of_columns, ts, utc_date
from marketlens.session import stored
from marketlens.sources.tables import Marketplace

NO_ORDER_RECENCY = 9999
SEED = 42
RESTARTS = 10
FEATURES = ("z_recency", "z_frequency", "z_monetary")


def rfm_of(orders: DataFrame, people: DataFrame, as_of=SNAPSHOT) -> DataFrame:
    """RFM per person in ``people`` (customer_id, ...) over the given valid orders."""
    per = orders.groupBy("customer_id").agg(
        F.datediff(day_of(as_of), F.max(utc_date("created_at"))).alias("_recency"),
        F.count(F.lit(1)).alias("_frequency"),
        F.sum("total_amount").cast("decimal(20,2)").alias("_monetary"))
    joined = people.join(per, "customer_id", "left")
    return joined.withColumns({
        "recency_days": F.coalesce("_recency", F.lit(NO_ORDER_RECENCY)).cast("int"),
        "frequency": F.coalesce("_frequency", F.lit(0)).cast("bigint"),
        "monetary": F.coalesce("_monetary", F.lit(0).cast("decimal(20,2)")),
    }).drop("_recency", "_frequency", "_monetary")


def valid_orders_until(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    return m.orders.filter(is_valid() & (F.col("created_at") <= ts(as_of)) & F.col("customer_id").isNotNull())


def rfm_features(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Recency, frequency and monetary value of every customer account."""
    people = m.accounts.filter(F.col("role") == "customer").select(
        F.col("id").alias("customer_id"), "name", "email")
    return rfm_of(valid_orders_until(m, as_of), people, as_of).select(
        "customer_id", "name", "email", "recency_days", "frequency", "monetary")


def accepted_events(events: DataFrame) -> DataFrame:
    """Events of a known customer with one of the four legal types, typed exactly."""
    return events.filter(F.col("customer_id").isNotNull() & F.col("event_type").isin(*EVENT_TYPES))


def engagement_counts(m: Marketplace) -> DataFrame:
    """Per customer account: events of each legal type, each event id counted once."""
    once = (accepted_events(m.events)
            .groupBy("customer_id", "event_type", "id").agg(F.lit(1).alias("_one")))
    per = once.groupBy("customer_id").agg(
        *[F.count_if(F.col("event_type") == t).cast("bigint").alias(t) for t in EVENT_TYPES])
    people = m.accounts.filter(F.col("role") == "customer").select(F.col("id").alias("customer_id"))
    return (people.join(per, "customer_id", "left")
            .fillna(0, list(EVENT_TYPES)).select("customer_id", *EVENT_TYPES))


def scale_rfm(rfm: DataFrame) -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0."""
    cols = {"recency_days": "z_recency", "frequency": "z_frequency", "monetary": "z_monetary"}
    stats = rfm.agg(*[agg for c in cols for agg in (
        F.avg(F.col(c).cast("double")).alias(f"_m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}"))])
    joined = rfm.crossJoin(F.broadcast(stats))
    return joined.select("customer_id", *[
        F.when(F.col(f"_s_{c}") > 0, (F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .otherwise(F.lit(0.0)).alias(z) for c, z in cols.items()])


def rfm_scaled(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Z-scored RFM over all customers, placeholders included."""
    return scale_rfm(rfm_features(m, as_of))


def cluster_count(n: int) -> int:
    """k = min(4, n div 2) from four points up, else min(2, n)."""
    return min(4, n // 2) if n >= 4 else min(2, n)


def kmeans_clusters(points: DataFrame, k: int | None = None, seed: int = SEED,
                    restarts: int = RESTARTS) -> DataFrame:
    """K-means on the scaled features, best (lowest within-cluster cost) of
    ``restarts`` seeded runs. Returns ``(customer_id, cluster)``.

    The points are stored once, so that every step of every restart runs few tasks; only the
    costs and centres reach the driver.
    """
    points = stored(points.select("customer_id", *FEATURES), "points")
    n = points.count()
    k = cluster_count(n) if k is None else k
    if n == 0:
        return points.select("customer_id", F.lit(None).cast("int").alias("cluster"))
    if k < 2:
        return points.select("customer_id", F.lit(0).alias("cluster"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points).persist()

    def fit(attempt: int):
        model = KMeans(k=k, seed=seed + attempt, maxIter=50, tol=1e-6,
                       featuresCol="features", predictionCol="cluster").fit(vectors)
        return model.summary.trainingCost, attempt, model

    try:
        # The seeded starts are independent jobs; submit them together.
        with ThreadPoolExecutor(max_workers=restarts) as pool:
            fitted = list(pool.map(fit, range(restarts)))
        best = min(fitted, key=lambda r: (r[0], r[1]))[2]
        labelled = best.transform(vectors).select("customer_id", F.col("cluster").cast("int"), *FEATURES)
        return lloyd_settle(labelled).select("customer_id", "cluster")
    finally:
        vectors.unpersist()


def lloyd_settle(labelled: DataFrame) -> DataFrame:
    """Assignment/update steps in DataFrame form until no point moves, so that every point
    ends up in the cluster whose centre (the mean of its points) is nearest."""
    labelled = stored(labelled, "labels")
    while True:
        centres = labelled.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()  # k rows at most
        # The nearest centre is found on the row itself. A point as near to its own centre stays.
        ways = [F.struct(sum((F.col(f) - F.lit(c[f])) ** 2 for f in FEATURES).alias("distance"),
                         (F.col("_own") != c.cluster).alias("moves"), F.lit(c.cluster).alias("cluster")) for c in centres]
        nearest = stored(labelled.withColumnRenamed("cluster", "_own").select(
            "customer_id", F.array_min(F.array(*ways))["cluster"].cast("int").alias("cluster"), *FEATURES, "_own"),
            "labels")  # each step reads the previous one twice
        labelled = nearest.drop("_own")
        if nearest.filter("cluster != _own").isEmpty():
            return labelled


def rfm_clusters(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """K-means clusters of every customer on scaled RFM."""
    return kmeans_clusters(rfm_scaled(m, as_of))


def silhouette(points: DataFrame, labels: DataFrame, block_rows: int = 2048, most_blocks: int = 24) -> DataFrame:
    """Exact mean Euclidean silhouette of ``labels`` over ``points``.

    Customers with equal values and label are one point with a weight, so that all who never
    bought are compared once. The points are dealt into blocks of about ``block_rows``, or into
    ``most_blocks`` larger ones, so that each is copied a bounded number of times. Every two blocks
    meet in one task, which holds a small tile of their distances at a time and returns each
    point's distance sums to the clusters of the other block. Returns
    ``(n_clusters, silhouette_score)``; the score is null unless 2 <= clusters <= n-1.
    """
    features = list(FEATURES)
    point = ["cluster", *features, "weight"]
    data = (points.join(labels, "customer_id").groupBy("cluster", *features).agg(F.count(F.lit(1)).alias("weight")))
    found = data.groupBy("cluster").agg(F.sum("weight").alias("size"), F.count(F.lit(1)).alias("_points")).collect()  # one row for each cluster
    n, distinct = sum(r["size"] for r in found), sum(r["_points"] for r in found)
    if not 2 <= len(found) <= n - 1:
        return points.sparkSession.createDataFrame([(len(found), None)], "n_clusters int, silhouette_score double")
    clusters = [r["cluster"] for r in found]
    totals = [f"total_{i}" for i in range(len(clusters))]

    # Defined here so that it travels to the Python workers by value.
    def distance_sums(pdf: pd.DataFrame) -> pd.DataFrame:
        """For each point its weighted distance sum to every cluster of the other block."""
        first = pdf["_own"] == pdf["_i"]
        inner = (pdf["_i"] == pdf["_j"]).all()
        left, right = (pdf, pdf) if inner else (pdf[first], pdf[~first])
        (x, wx), (y, wy) = [(side[features].to_numpy(), (side["cluster"].to_numpy()[:, None] == np.array(clusters))
                             * side["weight"].to_numpy(dtype=float)[:, None]) for side in (left, right)]
        to_right, to_left = np.zeros(wx.shape), np.zeros(wy.shape)
        for i in range(0, len(x), 64):
            for j in range(0, len(y), 512):
                rows, cols = slice(i, i + 64), slice(j, j + 512)
                distances = np.zeros((len(x[rows]), len(y[cols])))
                for f in range(len(features)):
                    gap = np.subtract.outer(x[rows, f], y[cols, f])
                    distances += np.multiply(gap, gap, out=gap)
                np.sqrt(distances, out=distances)
                to_right[rows] += distances @ wy[cols]
                if not inner:
                    to_left[cols] += distances.T @ wx[rows]
        sides = [(left, to_right)] if inner else [(left, to_right), (right, to_left)]
        return pd.concat([side[point].assign(**dict(zip(totals, sums.T))) for side, sums in sides], ignore_index=True)

    blocks = min(most_blocks, -(-distinct // block_rows))
    own, other = F.pmod(F.xxhash64("cluster", *features), F.lit(blocks)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    paired = data.withColumn("_own", own).withColumn("_other", other).select(
        *point, "_own", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
    kinds = ", ".join(f"{c} double" for c in features)
    # A task for each two blocks, however few bytes they hold.
    sums = (paired.repartition(blocks * (blocks + 1) // 2, "_i", "_j").groupBy("_i", "_j")
            .applyInPandas(distance_sums, f"cluster int, {kinds}, weight long, " + ", ".join(f"{c} double" for c in totals))
            .groupBy(*point).agg(*[F.sum(c).alias(c) for c in totals]))
    inside = F.coalesce(*[F.when(F.col("cluster") == r["cluster"], F.try_divide(F.col(c), F.lit(r["size"] - 1)))
                          for r, c in zip(found, totals)])
    outside = F.array_min(F.array(*[F.when(F.col("cluster") != r["cluster"], F.col(c) / F.lit(r["size"]))
                                    for r, c in zip(found, totals)]))
    a, b = F.col("_a"), F.col("_b")
    score = F.when(a.isNull() | ((a == 0) & (b == 0)), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return sums.select("weight", inside.alias("_a"), outside.alias("_b")).agg(
        F.lit(len(found)).cast("int").alias("n_clusters"), (F.sum(score * F.col("weight")) / F.lit(n)).alias("silhouette_score"))


def segment_rule(recency: Column, frequency: Column, monetary: Column) -> Column:
    """The segment by the thresholds ``r50, r75, f50, m75`` beside the values; the first match wins."""
    return (F.when((monetary >= F.col("m75")) & (recency <= F.col("r50")), "Champions")
            .when((frequency >= F.col("f50")) & (recency <= F.col("r75")), "Loyal Customers")
            .when(recency > F.col("r75"), "At Risk")
            .otherwise("New / Low Engagement"))


def segment_labels(rfm: DataFrame) -> DataFrame:
    """Rule-based label from population percentiles; the first matching rule wins."""
    thresholds = quantiles_of_columns(rfm, {"recency_days": {"r50": 0.5, "r75": 0.75},
                                            "frequency": {"f50": 0.5}, "monetary": {"m75": 0.75}})
    # One row of thresholds: a bounded broadcast.
    joined = rfm.crossJoin(F.broadcast(thresholds))
    label = segment_rule(F.col("recency_days"), F.col("frequency"), F.col("monetary").cast("double"))
    return joined.select(*rfm.columns, label.alias("segment_label"))


def segment_summary(labelled: DataFrame) -> DataFrame:
    """Size and unrounded mean recency, frequency and spend of each segment."""
    return labelled.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency_days"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"))


_RFM_BASE_SQL = """
WITH c AS (SELECT id AS customer_id, name, email FROM accounts WHERE role = 'customer'),
per AS (
  SELECT customer_id,
         DATE '2025-07-01' - MAX(CAST(timezone('UTC', created_at) AS DATE)) AS recency,
         COUNT(*) AS frequency, SUM(total_amount) AS monetary
  FROM vendor_orders
  WHERE status <> 'cancelled' AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND customer_id IS NOT NULL
  GROUP BY 1),
rfm AS (
  SELECT c.customer_id, c.name, c.email, CAST(COALESCE(per.recency, 9999) AS INTEGER) AS recency_days,
         COALESCE(per.frequency, 0) AS frequency, CAST(COALESCE(per.monetary, 0) AS DECIMAL(20,2)) AS monetary
  FROM c LEFT JOIN per ON per.customer_id = c.customer_id)
"""

RFM_FEATURES_SQL = _RFM_BASE_SQL + "SELECT * FROM rfm"

RFM_SCALED_SQL = _RFM_BASE_SQL + """
, s AS (SELECT AVG(recency_days) AS mr, stddev_pop(recency_days) AS sr, AVG(frequency) AS mf,
               stddev_pop(frequency) AS sf, AVG(CAST(monetary AS DOUBLE)) AS mm,
               stddev_pop(CAST(monetary AS DOUBLE)) AS sm FROM rfm)
SELECT customer_id,
       CASE WHEN sr > 0 THEN (recency_days - mr) / sr ELSE 0.0 END AS z_recency,
       CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS z_frequency,
       CASE WHEN sm > 0 THEN (CAST(monetary AS DOUBLE) - mm) / sm ELSE 0.0 END AS z_monetary
FROM rfm CROSS JOIN s
"""

SEGMENT_LABELS_SQL = _RFM_BASE_SQL + """
, q AS (SELECT quantile_cont(recency_days, 0.5) AS r50, quantile_cont(recency_days, 0.75) AS r75,
               quantile_cont(frequency, 0.5) AS f50, quantile_cont(CAST(monetary AS DOUBLE), 0.75) AS m75
        FROM rfm)
SELECT customer_id, name, email, recency_days, frequency, monetary,
       CASE WHEN CAST(monetary AS DOUBLE) >= m75 AND recency_days <= r50 THEN 'Champions'
            WHEN frequency >= f50 AND recency_days <= r75 THEN 'Loyal Customers'
            WHEN recency_days > r75 THEN 'At Risk'
            ELSE 'New / Low Engagement' END AS segment_label
FROM rfm CROSS JOIN q
"""

SEGMENT_SUMMARY_SQL = "WITH lab AS (" + SEGMENT_LABELS_SQL + """)
SELECT segment_label, COUNT(*) AS customers, AVG(recency_days) AS avg_recency_days,
       AVG(frequency) AS avg_frequency, AVG(CAST(monetary AS DOUBLE)) AS avg_monetary
FROM lab GROUP BY segment_label
"""

ENGAGEMENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT id, customer_id, event_type FROM customer_events
           WHERE customer_id IS NOT NULL
             AND event_type IN ('view', 'add_to_cart', 'wishlist', 'purchase')),
per AS (SELECT customer_id, COUNT(*) FILTER (WHERE event_type = 'view') AS "view",
               COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
               COUNT(*) FILTER (WHERE event_type = 'wishlist') AS wishlist,
               COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchase
        FROM e GROUP BY 1)
SELECT a.id AS customer_id, COALESCE(per."view", 0) AS "view", COALESCE(per.add_to_cart, 0) AS add_to_cart,
       COALESCE(per.wishlist, 0) AS wishlist, COALESCE(per.purchase, 0) AS purchase
FROM accounts a LEFT JOIN per ON per.customer_id = a.id
WHERE a.role = 'customer'
"""
