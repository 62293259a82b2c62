"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import StepTable


def connected(edges: DataFrame) -> DataFrame:
    """``_id, _root`` for every node of the edges ``_a, _b``; the root is the smallest id reachable.

    Alternating star steps: each node's larger neighbours, then its smaller ones, are tied
    to the smallest neighbour, until every component is one star around its root. A node
    with very many neighbours only meets them through aggregates and joins that Spark can
    split. Nodes without an edge to another are left out.
    """
    table = StepTable(edges.select(F.greatest("_a", "_b").alias("_a"), F.least("_a", "_b").alias("_b"))
                      .filter("_a > _b").distinct(), "edges")
    before = None
    while True:
        both = table.rows.union(table.rows.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
        least = both.groupBy("_a").agg(F.least(F.min("_b"), F.first("_a")).alias("_least"))
        larger = StepTable(both.filter("_b > _a").join(least, "_a").select(F.col("_b").alias("_a"), F.col("_least").alias("_b"))
                           .filter("_a > _b").distinct(), "edges")
        table.delete()
        least = larger.rows.groupBy("_a").agg(F.min("_b").alias("_least"))
        smaller = larger.rows.join(least, "_a")
        table = StepTable(smaller.select(F.col("_b").alias("_a"), F.col("_least").alias("_b")).filter("_a > _b")
                          .union(least.select("_a", F.col("_least").alias("_b"))).distinct(), "edges")
        larger.delete()
        now = table.rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("_a", "_b"))).first()
        if now == before:
            break
        before = now
    stars = table.rows
    return stars.select(F.col("_a").alias("_id"), F.col("_b").alias("_root")).union(
        stars.select("_b", "_b").distinct())
