"""Column helpers shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The snapshot instant the marketplace tables were exported at; the default "now".
SNAPSHOT = "2025-07-01 00:00:00"

ORDER_STATUSES = ("pending", "confirmed", "shipped", "delivered", "cancelled")
IN_PROGRESS = ("pending", "confirmed", "shipped")
EVENT_TYPES = ("view", "add_to_cart", "wishlist", "purchase")


def ts(value: str | dt.datetime | Column) -> Column:
    """A timestamp literal (UTC session) from text, a datetime or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp")


def day_of(value: str | dt.datetime | Column) -> Column:
    """The UTC date of a timestamp literal or column."""
    return F.to_date(ts(value))


def day_start(value, days_back: int = 0) -> Column:
    """Midnight (UTC) of the as-of date minus ``days_back`` days, as a timestamp.

    Filters on ``created_at >= day_start(...)`` are constant-folded and pushed into
    the Parquet scan, unlike conditions on a derived date or age.
    """
    return F.to_timestamp(F.date_sub(day_of(value), days_back))


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a timestamp column (the session runs in UTC)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def is_valid(status: str | Column = "status") -> Column:
    """A valid order is any order that is not cancelled (pending counts)."""
    c = F.col(status) if isinstance(status, str) else status
    return c != F.lit("cancelled")


def round_even(col: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as NumPy's ``round`` does."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero (decimal arithmetic) and return a double."""
    return F.round(col.cast("decimal(38,10)"), places).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` or null when ``den`` is 0 (ANSI mode would raise)."""
    return F.try_divide(num, den)


def growth_pct(current: Column, prior: Column) -> Column:
    """Growth of ``current`` over ``prior`` in percent; 100 when prior is 0 but current is not."""
    cur = current.cast("double")
    pri = prior.cast("double")
    return (F.when(pri > 0, (cur - pri) / pri * 100.0)
            .when(cur > 0, F.lit(100.0))
            .otherwise(F.lit(0.0)))


def money_sum(col: str) -> Column:
    """Exact decimal sum that is 0, not null, over no rows."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")


def top_n(df: DataFrame, partition_by: list[str], order_by: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in a total order, numbered 1..n.

    Spark plans this as a per-partition group limit before the shuffle, then the
    window; every group is cut to ``n`` rows on the map side.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) <= n))


def global_top_n(df: DataFrame, order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n.

    ``orderBy().limit()`` becomes a per-partition top-n with one small merge; the
    numbering window then runs over at most ``n`` rows.
    """
    head = df.orderBy(*order_by).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def plain_number_text(col: Column) -> Column:
    """Numbers as text in plain decimal form: no exponent, no trailing zeros,
    integers without a point. Null stays null."""
    as_dec = col.cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_dec, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed))


def cumulative_counts(values: DataFrame, value_col: str, buckets: int = 64,
                      group: str | None = None) -> DataFrame:
    """Distinct values with their tie count, the count of smaller values and the total,
    per ``group`` if given.

    Returns ``([group,] value_col, _ties, _below, _n)``. Exact and distributed:
    values are counted per distinct value, split into value ranges by approximate
    quantiles, numbered within each range by a partitioned window, and offset by the
    running total of the ranges before it. Only the range totals (``buckets`` rows
    per group) meet in one place.
    """
    keys = [group] if group else []
    counts = values.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_ties"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx(F.col(value_col).cast("double"), probs, 10000).alias("_bounds"))
    # One row of bounds per group: a small broadcast.
    ranged = counts.join(F.broadcast(bounds), keys) if keys else counts.crossJoin(F.broadcast(bounds))
    ranged = (ranged.withColumn("_bucket", F.size(F.filter(
        "_bounds", lambda b: b < F.col(value_col).cast("double")))).drop("_bounds"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_below_in", F.coalesce(F.sum("_ties").over(inner), F.lit(0)))
    totals = ranged.groupBy(*keys, "_bucket").agg(F.sum("_ties").alias("_bucket_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals
               .withColumn("_offset", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_bucket_n").over(Window.partitionBy(*keys))))
    return (ranged.join(F.broadcast(offsets.select(*keys, "_bucket", "_offset", "_n")), [*keys, "_bucket"])
            .select(*keys, value_col, "_ties", (F.col("_below_in") + F.col("_offset")).alias("_below"), "_n"))


def average_rank_percentile(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add ``100 * (below + (ties + 1) / 2) / n``: pandas' average-rank percentile."""
    cum = cumulative_counts(df.select(value_col), value_col)
    pct = (F.lit(100.0) * (F.col("_below") + (F.col("_ties") + 1) / 2.0) / F.col("_n"))
    return (df.join(cum, value_col, "left")
            .withColumn(out_col, pct).drop("_ties", "_below", "_n"))


def interpolated_quantiles(df: DataFrame, value_col: str, probs: dict[str, float]) -> DataFrame:
    """One row with a column per named quantile of one column; see
    :func:`quantiles_of_columns`."""
    return quantiles_of_columns(df, {value_col: probs})


def quantiles_of_columns(df: DataFrame, wanted: dict[str, dict[str, float]]) -> DataFrame:
    """One row with a column per named quantile, for several columns in one pass.

    Quantiles interpolate linearly between order statistics at position
    ``q * (n - 1)``; a column is null over no rows. The columns are stacked as
    ``(metric, value)`` and read from distributed cumulative counts, so no task
    holds all values.
    """
    # A global aggregate: exactly one row, nulls over no input.
    return _quantiles(df, F.lit(0), wanted).agg(*_named_quantiles(wanted))


def quantiles_by_group(df: DataFrame, group: str, wanted: dict[str, dict[str, float]]) -> DataFrame:
    """One row per ``group`` with a column per named quantile, as in :func:`quantiles_of_columns`."""
    return _quantiles(df, F.col(group), wanted).groupBy(F.col("_group").alias(group)).agg(*_named_quantiles(wanted))


def _named_quantiles(wanted: dict[str, dict[str, float]]) -> list[Column]:
    names = [k for probs in wanted.values() for k in probs]
    return [F.max(F.when(F.col("_q") == k, F.col("_v"))).cast("double").alias(k) for k in names]


def _quantiles(df: DataFrame, group: Column, wanted: dict[str, dict[str, float]]) -> DataFrame:
    """``_group, _q, _v``: each named quantile of each group."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.struct(group.alias("group"), F.lit(c).alias("name")).alias("_metric"),
                 F.col(c).cast("double").alias("_value")) for c in wanted])).alias("_s"))
    stacked = stacked.select("_s._metric", "_s._value").filter(F.col("_value").isNotNull())
    cum = cumulative_counts(stacked, "_value", group="_metric").withColumn("_name", F.col("_metric.name"))
    spark = df.sparkSession
    qs = spark.createDataFrame([(c, k, float(v)) for c, probs in wanted.items() for k, v in probs.items()],
                               "_name string, _q string, _p double").coalesce(1)
    pos = F.col("_p") * (F.col("_n") - 1)
    lo, hi = F.floor(pos), F.ceil(pos)

    def covers(index: Column) -> Column:
        return (F.col("_below") <= index) & (index < F.col("_below") + F.col("_ties"))

    # A handful of requested quantiles: a bounded broadcast.
    return (cum.join(F.broadcast(qs), "_name")
            .withColumn("_lo", lo).withColumn("_hi", hi).withColumn("_frac", pos - lo)
            .filter(covers(F.col("_lo")) | covers(F.col("_hi")))
            .groupBy("_metric", "_q")
            .agg(F.max(F.when(covers(F.col("_lo")), F.col("_value"))).alias("_vlo"),
                 F.max(F.when(covers(F.col("_hi")), F.col("_value"))).alias("_vhi"),
                 F.first("_frac").alias("_frac"))
            .select(F.col("_metric.group").alias("_group"), "_q",
                    (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("_v")))
