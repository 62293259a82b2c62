"""Exact clustering of integer vectors with a distance matrix that is kept and updated.

Each vector is stored with its dot products with all centroids. When centroids move, only the
components that changed are multiplied again and added to the stored products; the nearest
centroid follows from them. All arithmetic is on whole numbers, so the result doesn't depend
on how rows are spread over tasks or on tasks that run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import StepTable

LARGEST = 2 ** 27  # components are held within this, so that 64 squared differences fit into 64 bits


def integer_vectors(vectors: DataFrame, vector: str, dims: int, scale: int) -> DataFrame:
    """``vec_id, x``: vectors of ``dims`` finite components, each ``floor(scale * component)``."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # false for NaN as well
    whole = F.transform(vector, lambda c: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(c.cast("double") * scale))).cast("int"))
    return vectors.filter((F.size(vector) == dims) & finite).select("vec_id", whole.alias("x"))


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), type=kind))


def reassign(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The state after the centroids moved from ``before`` to ``after``.

    ``products`` holds each vector's dot product with every centroid. A vector goes to the
    nearest centroid, of equally near ones to the first.
    """
    moves = [(c, at, (after[c] - before[c])[at]) for c in range(len(after))
             if (at := np.flatnonzero(after[c] != before[c])).size]
    lengths = (after * after).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, products = (_matrix(batch.column(c), batch.num_rows) for c in ("x", "products"))
            for c, at, change in moves:
                products[:, c] += x[:, at] @ change
            distances = (x * x).sum(axis=1)[:, None] - 2 * products + lengths
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), _lists(products, pa.int64()),
                 pa.array(nearest, type=pa.int32()), pa.array(distances[np.arange(len(x)), nearest], type=pa.int64())],
                names=["vec_id", "x", "products", "cluster", "distance"])

    kind = state.schema["vec_id"].dataType.simpleString()
    return (state.select("vec_id", "x", "products")
            .mapInArrow(update, f"vec_id {kind}, x array<int>, products array<long>, cluster int, distance long"))


def floored_means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's exact mean, rounded down by component; an empty cluster keeps its centroid."""
    sums = state.groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i)))
                                                             for i in range(centroids.shape[1])])
    means = centroids.copy()
    for cluster, n, *total in sums.collect():  # one row for each centroid at most
        means[cluster] = [t // n for t in total]
    return means


def cluster_vectors(vectors: DataFrame, vector: str = "embedding", dims: int = 64, scale: int = 256, k: int = 40,
                    rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every usable vector, and the final centroids.

    Vectors become whole numbers as in :func:`integer_vectors`; null vectors, other lengths and
    null or non-finite components are left out. ``k`` of them, drawn by a hash of ``seed`` and
    ``vec_id`` (null ids last, equal ids by their components), are the first centroids; fewer
    vectors make fewer clusters. Each round assigns all vectors and moves the centroids to their
    means, and a last assignment follows. ``distance`` is squared. Repeated rows count each, other
    columns are ignored, and an empty table gives no rows and no centroids.
    """
    whole = integer_vectors(vectors, vector, dims, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "x").limit(k).collect()
    moved = np.array([row.x for row in first], dtype=np.int64).reshape(-1, dims)
    centroids = np.zeros_like(moved)
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), moved
    state, table = whole.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(first))), None
    for step in range(rounds + 1):
        written = StepTable(reassign(state, centroids, moved), "clusters")
        if table:
            table.delete()
        table, state, centroids = written, written.rows, moved
        if step < rounds:
            moved = floored_means(state, centroids)
    return state.select("vec_id", "cluster", "distance"), centroids
