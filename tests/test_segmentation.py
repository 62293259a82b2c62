"""Settling and scoring clusters on made-up points."""

from __future__ import annotations

import math
import random

from marketlens.operators.segmentation import FEATURES, kmeans_clusters, lloyd_settle, silhouette


def test_every_point_ends_in_the_nearest_cluster(spark):
    rows = [(i, int(i > 0), float(i), 0.0, 0.0) for i in range(40)]  # the border has far to move
    points = spark.createDataFrame(rows, ["customer_id", "cluster", *FEATURES])
    got = {r.customer_id: r.cluster for r in lloyd_settle(points).collect()}
    members = [[i for i, c in got.items() if c == cluster] for cluster in (0, 1)]
    centres = [sum(m) / len(m) for m in members]
    assert all(abs(i - centres[c]) <= abs(i - centres[1 - c]) for i, c in got.items())


def test_silhouette_of_few_large_blocks_equals_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, i % 3, float(rng.randint(0, 5)) + i % 3, float(rng.randint(0, 3)), rng.random() * (i % 4)) for i in range(90)]
    rows.append((90, 7, 50.0, 0.0, 0.0))  # a cluster of one
    points = spark.createDataFrame(rows, ["customer_id", "cluster", *FEATURES])
    scores = []
    for i, c, *x in rows:
        mean = {}
        for k in {r[1] for r in rows}:
            d = [math.dist(x, r[2:]) for r in rows if r[1] == k and r[0] != i]
            mean[k] = sum(d) / len(d) if d else None
        a, b = mean.pop(c), min(mean.values())
        scores.append(0.0 if a is None or a == b == 0 else (b - a) / max(a, b))
    labels = points.select("customer_id", points.cluster.cast("int").alias("cluster"))
    got = silhouette(points.drop("cluster"), labels, block_rows=5, most_blocks=3).first()
    assert got.n_clusters == 4 and abs(got.silhouette_score - sum(scores) / len(scores)) < 1e-12


def test_restarts_run_few_tasks_on_points_in_many_pieces(spark):
    # Two made-up groups of customers, spread over far more partitions than they need.
    rows = [(i, 10.0 * (i % 2), float(i % 5), float(i % 3)) for i in range(60)]
    points = spark.createDataFrame(rows, ["customer_id", *FEATURES]).repartition(60, "customer_id")
    spark.sparkContext.setJobGroup("starts", "starts")
    labels = kmeans_clusters(points.persist(), k=2, restarts=1)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("starts") for s in tracker.getJobInfo(job).stageIds]
    assert sum(s is not None and s.numTasks >= 60 for s in stages) <= 2
    got = {r.customer_id: r.cluster for r in labels.collect()}
    assert len(set(got.values())) == 2 and all(got[i] == got[i % 2] for i in got)
