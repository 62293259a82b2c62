"""Consecutive numbers for rows of any count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def number_rows(rows: DataFrame, order: list[str | Column], column: str) -> DataFrame:
    """Add ``column``: 0, 1, 2 and so on in the given order, without a gap.

    Rows are sorted in parallel by ranges and checkpointed, so that their places are settled.
    Each range then continues where the one before it ends; only one count for each range meets
    in one task.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_range", F.shiftright("_at", 33)))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .select("_range", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    # One row for each range of the sort: a bounded broadcast.
    return (placed.join(F.broadcast(ranges), "_range").withColumn(column, F.col("_at") + F.col("_shift"))
            .drop("_range", "_at", "_shift"))
