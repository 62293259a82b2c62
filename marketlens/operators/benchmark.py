"""Revenue benchmarking of approved vendors against their category and the marketplace.

Periods count back from the as-of date in whole UTC days: the current period is
ages 0-30 (31 dates) and the prior one ages 31-60. Orders after ``as_of`` are
ignored, so past dates can be replayed. Figures are computed from exact decimal
sums and rounded half to even only at output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import (SNAPSHOT, average_rank_percentile, day_of, day_start, growth_pct,
                                         interpolated_quantiles, is_valid, round_even, top_n, ts,
                                         utc_date)
from marketlens.sources.tables import Marketplace

WEEKS = 12


def aged_orders(m: Marketplace, as_of=SNAPSHOT, max_age: int | None = None) -> DataFrame:
    """Valid orders up to ``as_of`` with their age in days from the as-of date;
    with ``max_age``, only ages up to it (the bound reaches the Parquet scan)."""
    orders = m.orders.filter(is_valid() & (F.col("created_at") <= ts(as_of)))
    if max_age is not None:
        orders = orders.filter(F.col("created_at") >= day_start(as_of, max_age))
    return orders.withColumn("age", F.datediff(day_of(as_of), utc_date("created_at")))


def vendor_category(categories: str = "categories"):
    """A vendor's category: the first stored entry, or Uncategorized for none."""
    return (F.when(F.size(categories) > 0, F.try_element_at(F.col(categories), F.lit(1)))
            .otherwise(F.lit("Uncategorized")))


def vendor_growth_raw(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Unrounded current and prior figures for every approved seller."""
    orders = aged_orders(m, as_of, 60).filter(F.col("age").between(0, 60))
    current = F.col("age") <= 30
    per_vendor = orders.groupBy("vendor_id").agg(
        F.sum(F.when(current, F.col("total_amount"))).alias("_cur"),
        F.sum(F.when(~current, F.col("total_amount"))).alias("_pri"),
        F.count_if(current).cast("bigint").alias("orders_current"))
    sellers = (m.sellers.filter(F.col("status") == "approved")
               .select(F.col("id").alias("vendor_id"), F.col("business_name").alias("vendor_name"),
                       vendor_category().alias("category")))
    joined = sellers.join(per_vendor, "vendor_id", "left")
    cur = F.coalesce(F.col("_cur").cast("double"), F.lit(0.0))
    pri = F.coalesce(F.col("_pri").cast("double"), F.lit(0.0))
    orders_current = F.coalesce("orders_current", F.lit(0).cast("bigint"))
    return joined.select(
        "vendor_id", "vendor_name", "category",
        cur.alias("revenue_current"), pri.alias("revenue_prior"),
        orders_current.alias("orders_current"),
        F.when(orders_current > 0, cur / orders_current).otherwise(F.lit(0.0)).alias("aov_current"),
        growth_pct(cur, pri).alias("growth_pct"))


def vendor_growth(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Each approved vendor's current and prior revenue, orders, AOV and growth."""
    raw = vendor_growth_raw(m, as_of)
    return raw.select("vendor_id", "vendor_name", "category",
                      round_even(F.col("revenue_current"), 2).alias("revenue_current"),
                      round_even(F.col("revenue_prior"), 2).alias("revenue_prior"),
                      "orders_current",
                      round_even(F.col("aov_current"), 2).alias("aov_current"),
                      round_even(F.col("growth_pct"), 2).alias("growth_pct"))


def vendor_revenue_percentile(growth_raw: DataFrame) -> DataFrame:
    """Average-rank percentile of current revenue among approved vendors."""
    ranked = average_rank_percentile(growth_raw.select("vendor_id", "revenue_current"),
                                     "revenue_current", "_pct")
    return ranked.select("vendor_id", round_even(F.col("_pct"), 2).alias("revenue_percentile"))


def vendor_peer_aov(growth_raw: DataFrame) -> DataFrame:
    """AOV against the mean AOV of the other vendors in the same category.

    Category sums are aggregated and joined back rather than computed by a window,
    so one very large category does not land in a single task.
    """
    per_cat = growth_raw.groupBy("category").agg(F.sum("aov_current").alias("_sum"),
                                                 F.count(F.lit(1)).alias("_cnt"))
    joined = growth_raw.join(per_cat, growth_raw.category.eqNullSafe(per_cat.category)).drop(per_cat.category)
    peers = F.when(F.col("_cnt") > 1, (F.col("_sum") - F.col("aov_current")) / (F.col("_cnt") - 1)) \
        .otherwise(F.col("aov_current"))
    pct = F.when(F.col("_avg") > 0, (F.col("aov_current") - F.col("_avg")) / F.col("_avg") * 100.0) \
        .otherwise(F.lit(0.0))
    return (joined.withColumn("_avg", peers)
            .select("vendor_id", round_even(F.col("_avg"), 2).alias("category_avg_aov"),
                    round_even(pct, 2).alias("aov_vs_category_pct")))


def _week_grid(spark) -> DataFrame:
    # Twelve bucket numbers: a fixed-size table.
    return spark.range(WEEKS).select(F.col("id").cast("int").alias("week"))


def _week_label(as_of, week: str = "week"):
    return F.date_format(F.date_sub(day_of(as_of), F.col(week) * 7 + 6), "yyyy-MM-dd")


def vendor_weekly_trend(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Twelve zero-filled seven-day buckets of valid revenue per approved vendor.

    Bucket ``w`` covers ages ``7w .. 7w + 6``; it is labelled with its first date.
    """
    orders = aged_orders(m, as_of, 7 * WEEKS - 1).filter(F.col("age").between(0, 7 * WEEKS - 1))
    sums = (orders.groupBy("vendor_id", F.floor(F.col("age") / 7).cast("int").alias("week"))
            .agg(F.sum("total_amount").alias("_rev")))
    sellers = m.sellers.filter(F.col("status") == "approved").select(F.col("id").alias("vendor_id"))
    grid = sellers.crossJoin(F.broadcast(_week_grid(m.spark)))
    return (grid.join(sums, ["vendor_id", "week"], "left")
            .select("vendor_id", "week", _week_label(as_of).alias("week_label"),
                    round_even(F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)), 2).alias("revenue")))


def revenue_projection(trend: DataFrame, key: str = "vendor_id") -> DataFrame:
    """Least-squares line through the 12 weekly values (oldest at x = 0), clipped
    at 0, summed over the next 30 days; and the direction of the slope."""
    x = (F.lit(WEEKS - 1) - F.col("week")).cast("double")
    x_mean = (WEEKS - 1) / 2.0
    sxx = sum((i - x_mean) ** 2 for i in range(WEEKS))
    fit = trend.groupBy(key).agg(
        (F.sum((x - F.lit(x_mean)) * F.col("revenue")) / F.lit(sxx)).alias("_slope"),
        F.avg("revenue").alias("_mean"),
        F.max(F.abs("revenue")).alias("_peak"))
    intercept = F.col("_mean") - F.col("_slope") * F.lit(x_mean)

    def f(at: float):
        return F.greatest(F.lit(0.0), intercept + F.col("_slope") * F.lit(at))

    projected = f(12) + f(13) + f(14) + f(15) + F.lit(2.0 / 7.0) * f(16)
    direction = (F.when(F.col("_slope") > F.col("_mean") * 0.02, "rising")
                 .when(F.col("_slope") < F.col("_mean") * -0.02, "falling").otherwise("stable"))
    empty = F.col("_peak") == 0
    return fit.select(key,
                      F.when(empty, F.lit(0.0)).otherwise(round_even(projected, 2)).alias("projected_revenue"),
                      F.when(empty, F.lit("insufficient_data")).otherwise(direction).alias("trend_direction"))


def vendor_revenue_projection(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Projected revenue of the next 30 days per approved vendor."""
    return revenue_projection(vendor_weekly_trend(m, as_of))


def category_benchmark(growth_raw: DataFrame) -> DataFrame:
    """Per vendor category: vendors, current and prior revenue, mean AOV, growth."""
    g = growth_raw.groupBy("category").agg(
        F.count(F.lit(1)).alias("vendor_count"),
        F.sum("revenue_current").alias("_cur"), F.sum("revenue_prior").alias("_pri"),
        F.avg("aov_current").alias("_aov"))
    return g.select("category", "vendor_count",
                    round_even(F.col("_cur"), 2).alias("total_revenue_current"),
                    round_even(F.col("_pri"), 2).alias("total_revenue_prior"),
                    round_even(F.col("_aov"), 2).alias("avg_aov"),
                    round_even(growth_pct(F.col("_cur"), F.col("_pri")), 2).alias("growth_pct"))


def category_leaders(growth_raw: DataFrame) -> DataFrame:
    """The approved vendor with the highest current revenue in each category."""
    best = top_n(growth_raw, ["category"], [F.desc("revenue_current"), F.asc("vendor_id")], 1)
    return best.select("category", "vendor_id", "vendor_name",
                       round_even(F.col("revenue_current"), 2).alias("revenue_current"))


def vendor_quartiles(growth_raw: DataFrame) -> DataFrame:
    """Flags vendors at or above the 75th or at or below the 25th percentile."""
    q = interpolated_quantiles(growth_raw, "revenue_current", {"p25": 0.25, "p75": 0.75})
    return (growth_raw.crossJoin(F.broadcast(q))
            .select("vendor_id", "vendor_name",
                    F.coalesce(F.col("revenue_current") >= F.col("p75"), F.lit(False)).alias("is_top"),
                    F.coalesce(F.col("revenue_current") <= F.col("p25"), F.lit(False)).alias("is_bottom")))


def marketplace_weekly_trend(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """The same twelve buckets over all valid orders, whatever the seller."""
    orders = aged_orders(m, as_of, 7 * WEEKS - 1).filter(F.col("age").between(0, 7 * WEEKS - 1))
    sums = (orders.groupBy(F.floor(F.col("age") / 7).cast("int").alias("week"))
            .agg(F.sum("total_amount").alias("_rev")))
    return (_week_grid(m.spark).join(sums, "week", "left")
            .select(_week_label(as_of).alias("week_label"),
                    round_even(F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)), 2).alias("revenue")))


def marketplace_summary(growth_raw: DataFrame) -> DataFrame:
    """Totals of approved vendors and the marketplace growth; one row."""
    g = growth_raw.agg(F.coalesce(F.sum("revenue_current"), F.lit(0.0)).alias("_cur"),
                       F.coalesce(F.sum("revenue_prior"), F.lit(0.0)).alias("_pri"),
                       F.count(F.lit(1)).alias("vendor_count"))
    return g.select(round_even(F.col("_cur"), 2).alias("total_revenue_current"),
                    round_even(F.col("_pri"), 2).alias("total_revenue_prior"),
                    round_even(growth_pct(F.col("_cur"), F.col("_pri")), 2).alias("marketplace_growth_pct"),
                    "vendor_count")


def vendor_scorecard(m: Marketplace, as_of=SNAPSHOT, nested: bool = False) -> DataFrame:
    """One row per approved vendor with every benchmark figure and its projection.

    The nested form adds ``weekly_trend``: the 12 buckets, oldest first.
    """
    raw = vendor_growth_raw(m, as_of)
    trend = vendor_weekly_trend(m, as_of)
    card = (vendor_growth(m, as_of)
            .join(vendor_revenue_percentile(raw), "vendor_id")
            .join(vendor_peer_aov(raw), "vendor_id")
            .join(revenue_projection(trend).select(
                "vendor_id", F.col("projected_revenue").alias("projected_revenue_30d"),
                F.col("trend_direction").alias("projected_trend_direction")), "vendor_id"))
    if nested:
        weeks = (trend.groupBy("vendor_id")
                 .agg(F.sort_array(F.collect_list(F.struct(F.lit(WEEKS) - F.col("week"), "week_label",
                                                           "revenue"))).alias("_w"))
                 .select("vendor_id", F.transform("_w", lambda s: F.struct(
                     s["week_label"].alias("week_label"), s["revenue"].alias("revenue"))).alias("weekly_trend")))
        card = card.join(weeks, "vendor_id")
    return card


# Reference SQL. The growth rows are shared by several reports.
VENDOR_GROWTH_BASE_SQL = """
WITH o AS (
  SELECT vendor_id, total_amount,
         DATE '2025-07-01' - CAST(timezone('UTC', created_at) AS DATE) AS age
  FROM vendor_orders
  WHERE status <> 'cancelled' AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
agg AS (
  SELECT vendor_id,
         SUM(total_amount) FILTER (WHERE age BETWEEN 0 AND 30) AS cur,
         SUM(total_amount) FILTER (WHERE age BETWEEN 31 AND 60) AS pri,
         COUNT(*) FILTER (WHERE age BETWEEN 0 AND 30) AS n
  FROM o GROUP BY vendor_id),
g AS (
  SELECT s.id AS vendor_id, s.business_name AS vendor_name,
         CASE WHEN len(s.categories) > 0 THEN s.categories[1] ELSE 'Uncategorized' END AS category,
         COALESCE(CAST(a.cur AS DOUBLE), 0.0) AS revenue_current,
         COALESCE(CAST(a.pri AS DOUBLE), 0.0) AS revenue_prior,
         COALESCE(a.n, 0) AS orders_current
  FROM sellers s LEFT JOIN agg a ON a.vendor_id = s.id
  WHERE s.status = 'approved'),
growth AS (
  SELECT *,
         CASE WHEN orders_current > 0 THEN revenue_current / orders_current ELSE 0.0 END AS aov_current,
         CASE WHEN revenue_prior > 0 THEN (revenue_current - revenue_prior) / revenue_prior * 100.0
              WHEN revenue_current > 0 THEN 100.0 ELSE 0.0 END AS growth_pct
  FROM g)
"""

VENDOR_GROWTH_SQL = VENDOR_GROWTH_BASE_SQL + """
SELECT vendor_id, vendor_name, category,
       round_even(revenue_current * 100, 0) / 100 AS revenue_current,
       round_even(revenue_prior * 100, 0) / 100 AS revenue_prior,
       orders_current,
       round_even(aov_current * 100, 0) / 100 AS aov_current,
       round_even(growth_pct * 100, 0) / 100 AS growth_pct
FROM growth
"""

VENDOR_REVENUE_PERCENTILE_SQL = VENDOR_GROWTH_BASE_SQL + """
SELECT vendor_id,
       round_even(100.0 * ((RANK() OVER (ORDER BY revenue_current) - 1)
             + (COUNT(*) OVER (PARTITION BY revenue_current) + 1) / 2.0)
             / COUNT(*) OVER () * 100, 0) / 100 AS revenue_percentile
FROM growth
"""

VENDOR_PEER_AOV_SQL = VENDOR_GROWTH_BASE_SQL + """
, peer AS (
  SELECT vendor_id, aov_current,
         CASE WHEN COUNT(*) OVER (PARTITION BY category) > 1
              THEN (SUM(aov_current) OVER (PARTITION BY category) - aov_current)
                   / (COUNT(*) OVER (PARTITION BY category) - 1)
              ELSE aov_current END AS avg_aov
  FROM growth)
SELECT vendor_id, round_even(avg_aov * 100, 0) / 100 AS category_avg_aov,
       round_even(CASE WHEN avg_aov > 0 THEN (aov_current - avg_aov) / avg_aov * 100.0 ELSE 0.0 END * 100, 0)
         / 100 AS aov_vs_category_pct
FROM peer
"""

WEEKLY_BUCKETS_SQL = """
WITH weeks AS (SELECT CAST(w AS INTEGER) AS week FROM range(12) t(w)),
o AS (
  SELECT vendor_id, total_amount,
         (DATE '2025-07-01' - CAST(timezone('UTC', created_at) AS DATE)) // 7 AS week
  FROM vendor_orders
  WHERE status <> 'cancelled' AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND DATE '2025-07-01' - CAST(timezone('UTC', created_at) AS DATE) BETWEEN 0 AND 83)
"""

VENDOR_WEEKLY_TREND_SQL = WEEKLY_BUCKETS_SQL + """
, sums AS (SELECT vendor_id, week, SUM(total_amount) AS rev FROM o GROUP BY 1, 2)
SELECT s.id AS vendor_id,
       strftime(DATE '2025-07-01' - (w.week * 7 + 6), '%Y-%m-%d') AS week_label,
       round_even(COALESCE(CAST(x.rev AS DOUBLE), 0.0) * 100, 0) / 100 AS revenue
FROM sellers s CROSS JOIN weeks w
LEFT JOIN sums x ON x.vendor_id = s.id AND x.week = w.week
WHERE s.status = 'approved'
"""

VENDOR_REVENUE_PROJECTION_SQL = WEEKLY_BUCKETS_SQL + """
, sums AS (SELECT vendor_id, week, SUM(total_amount) AS rev FROM o GROUP BY 1, 2),
t AS (
  SELECT s.id AS vendor_id, 11 - w.week AS x,
         round_even(COALESCE(CAST(x.rev AS DOUBLE), 0.0) * 100, 0) / 100 AS y
  FROM sellers s CROSS JOIN weeks w
  LEFT JOIN sums x ON x.vendor_id = s.id AND x.week = w.week
  WHERE s.status = 'approved'),
fit AS (
  SELECT vendor_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icept, AVG(y) AS mean,
         MAX(ABS(y)) AS peak
  FROM t GROUP BY vendor_id)
SELECT vendor_id,
       CASE WHEN peak = 0 THEN 0.0 ELSE round_even((
            greatest(0.0, icept + slope * 12) + greatest(0.0, icept + slope * 13)
          + greatest(0.0, icept + slope * 14) + greatest(0.0, icept + slope * 15)
          + 2.0 / 7.0 * greatest(0.0, icept + slope * 16)) * 100, 0) / 100 END AS projected_revenue,
       CASE WHEN peak = 0 THEN 'insufficient_data'
            WHEN slope > 0.02 * mean THEN 'rising'
            WHEN slope < -0.02 * mean THEN 'falling' ELSE 'stable' END AS trend_direction
FROM fit
"""

CATEGORY_BENCHMARK_SQL = VENDOR_GROWTH_BASE_SQL + """
, c AS (SELECT category, COUNT(*) AS vendor_count, SUM(revenue_current) AS cur,
               SUM(revenue_prior) AS pri, AVG(aov_current) AS aov
        FROM growth GROUP BY category)
SELECT category, vendor_count, round_even(cur * 100, 0) / 100 AS total_revenue_current,
       round_even(pri * 100, 0) / 100 AS total_revenue_prior, round_even(aov * 100, 0) / 100 AS avg_aov,
       round_even(CASE WHEN pri > 0 THEN (cur - pri) / pri * 100.0 WHEN cur > 0 THEN 100.0 ELSE 0.0 END
                  * 100, 0) / 100 AS growth_pct
FROM c
"""

CATEGORY_LEADERS_SQL = VENDOR_GROWTH_BASE_SQL + """
SELECT category, vendor_id, vendor_name, round_even(revenue_current * 100, 0) / 100 AS revenue_current
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue_current DESC, vendor_id) AS r
      FROM growth) WHERE r = 1
"""

VENDOR_QUARTILES_SQL = VENDOR_GROWTH_BASE_SQL + """
, q AS (SELECT quantile_cont(revenue_current, 0.25) AS p25, quantile_cont(revenue_current, 0.75) AS p75
        FROM growth)
SELECT vendor_id, vendor_name, revenue_current >= p75 AS is_top, revenue_current <= p25 AS is_bottom
FROM growth CROSS JOIN q
"""

MARKETPLACE_WEEKLY_TREND_SQL = WEEKLY_BUCKETS_SQL + """
, sums AS (SELECT week, SUM(total_amount) AS rev FROM o GROUP BY 1)
SELECT strftime(DATE '2025-07-01' - (w.week * 7 + 6), '%Y-%m-%d') AS week_label,
       round_even(COALESCE(CAST(x.rev AS DOUBLE), 0.0) * 100, 0) / 100 AS revenue
FROM weeks w LEFT JOIN sums x ON x.week = w.week
"""

MARKETPLACE_SUMMARY_SQL = VENDOR_GROWTH_BASE_SQL + """
, t AS (SELECT COALESCE(SUM(revenue_current), 0.0) AS cur, COALESCE(SUM(revenue_prior), 0.0) AS pri,
               COUNT(*) AS vendor_count FROM growth)
SELECT round_even(cur * 100, 0) / 100 AS total_revenue_current,
       round_even(pri * 100, 0) / 100 AS total_revenue_prior,
       round_even(CASE WHEN pri > 0 THEN (cur - pri) / pri * 100.0 WHEN cur > 0 THEN 100.0 ELSE 0.0 END
                  * 100, 0) / 100 AS marketplace_growth_pct,
       vendor_count
FROM t
"""

VENDOR_SCORECARD_SQL = VENDOR_GROWTH_BASE_SQL + """
, pct AS (
  SELECT vendor_id, 100.0 * ((RANK() OVER (ORDER BY revenue_current) - 1)
             + (COUNT(*) OVER (PARTITION BY revenue_current) + 1) / 2.0) / COUNT(*) OVER () AS p
  FROM growth),
peer AS (
  SELECT vendor_id, aov_current,
         CASE WHEN COUNT(*) OVER (PARTITION BY category) > 1
              THEN (SUM(aov_current) OVER (PARTITION BY category) - aov_current)
                   / (COUNT(*) OVER (PARTITION BY category) - 1)
              ELSE aov_current END AS avg_aov
  FROM growth),
wk AS (SELECT CAST(w AS INTEGER) AS week FROM range(12) t(w)),
wo AS (
  SELECT vendor_id, total_amount, (DATE '2025-07-01' - CAST(timezone('UTC', created_at) AS DATE)) // 7 AS week
  FROM vendor_orders
  WHERE status <> 'cancelled' AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND DATE '2025-07-01' - CAST(timezone('UTC', created_at) AS DATE) BETWEEN 0 AND 83),
ws AS (SELECT vendor_id, week, SUM(total_amount) AS rev FROM wo GROUP BY 1, 2),
t AS (
  SELECT g.vendor_id, 11 - wk.week AS x,
         round_even(COALESCE(CAST(ws.rev AS DOUBLE), 0.0) * 100, 0) / 100 AS y
  FROM growth g CROSS JOIN wk LEFT JOIN ws ON ws.vendor_id = g.vendor_id AND ws.week = wk.week),
fit AS (SELECT vendor_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icept, AVG(y) AS mean,
               MAX(ABS(y)) AS peak FROM t GROUP BY vendor_id)
SELECT g.vendor_id, g.vendor_name, g.category,
       round_even(g.revenue_current * 100, 0) / 100 AS revenue_current,
       round_even(g.revenue_prior * 100, 0) / 100 AS revenue_prior,
       g.orders_current,
       round_even(g.aov_current * 100, 0) / 100 AS aov_current,
       round_even(g.growth_pct * 100, 0) / 100 AS growth_pct,
       round_even(pct.p * 100, 0) / 100 AS revenue_percentile,
       round_even(peer.avg_aov * 100, 0) / 100 AS category_avg_aov,
       round_even(CASE WHEN peer.avg_aov > 0 THEN (peer.aov_current - peer.avg_aov) / peer.avg_aov * 100.0
                       ELSE 0.0 END * 100, 0) / 100 AS aov_vs_category_pct,
       CASE WHEN fit.peak = 0 THEN 0.0 ELSE round_even((
            greatest(0.0, fit.icept + fit.slope * 12) + greatest(0.0, fit.icept + fit.slope * 13)
          + greatest(0.0, fit.icept + fit.slope * 14) + greatest(0.0, fit.icept + fit.slope * 15)
          + 2.0 / 7.0 * greatest(0.0, fit.icept + fit.slope * 16)) * 100, 0) / 100 END AS projected_revenue_30d,
       CASE WHEN fit.peak = 0 THEN 'insufficient_data'
            WHEN fit.slope > 0.02 * fit.mean THEN 'rising'
            WHEN fit.slope < -0.02 * fit.mean THEN 'falling' ELSE 'stable' END AS projected_trend_direction
FROM growth g JOIN pct USING (vendor_id) JOIN peer USING (vendor_id) JOIN fit USING (vendor_id)
"""
