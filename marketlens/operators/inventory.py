"""Demand forecasting and replenishment for every product that is not inactive.

Daily demand is a 90-day zero-filled series, but the forecast never builds the
grid: a least-squares line over a fixed grid of x = 0..89 needs only Σy, Σy² and
Σxy, and days without sales add nothing to any of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import SNAPSHOT, day_of, day_start, is_valid, round_even, top_n, utc_date
from marketlens.sources.tables import Marketplace

HISTORY_DAYS = 90
HORIZON_DAYS = 14
LEAD_TIME_DAYS = 5
SERVICE_Z = 1.65


def dated_sales(m: Marketplace, since=None, before=None) -> DataFrame:
    """Lines with a product of valid orders, dated by the order's UTC date;
    optionally only orders created in ``[since, before)``."""
    orders = m.orders.filter(is_valid())
    if since is not None:
        orders = orders.filter(F.col("created_at") >= since)
    if before is not None:
        orders = orders.filter(F.col("created_at") < before)
    orders = orders.select(F.col("id").alias("order_id"),
                                                utc_date("created_at").alias("day"))
    return (m.lines.filter(F.col("product_id").isNotNull())
            .select("order_id", "product_id", "quantity").join(orders, "order_id"))


def valid_sales_lines(m: Marketplace) -> DataFrame:
    """The shared fact table: lines of valid orders with the order's customer,
    vendor and UTC order date."""
    orders = m.orders.filter(is_valid()).select(F.col("id").alias("order_id"), "customer_id", "vendor_id",
                                                utc_date("created_at").alias("order_date"))
    return m.lines.join(orders, "order_id").select(
        F.col("id").alias("line_id"), "order_id", "customer_id", "vendor_id", "product_id", "product_name",
        "category", "quantity", "subtotal", "order_date")


VALID_SALES_LINES_SQL = """
SELECT l.id AS line_id, l.order_id, o.customer_id, o.vendor_id, l.product_id, l.product_name, l.category,
       l.quantity, l.subtotal, CAST(timezone('UTC', o.created_at) AS DATE) AS order_date
FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
WHERE o.status <> 'cancelled'
"""


def forecast_population(m: Marketplace) -> DataFrame:
    return m.products.filter(F.col("status") != "inactive")


def _daily_units(m: Marketplace, as_of) -> DataFrame:
    end = day_of(as_of)
    sales = (dated_sales(m, day_start(as_of, HISTORY_DAYS - 1), day_start(as_of, -1))
             .filter((F.col("day") <= end) & (F.col("day") >= F.date_sub(end, HISTORY_DAYS - 1))))
    return sales.groupBy("product_id", "day").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def daily_demand(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Zero-filled units per product and UTC date over the 90 dates ending on as-of."""
    end = day_of(as_of)
    # Ninety day offsets: a fixed-size table.
    days = m.spark.range(HISTORY_DAYS).select(F.date_sub(end, F.col("id").cast("int")).alias("day"))
    grid = forecast_population(m).select(F.col("id").alias("product_id")).crossJoin(F.broadcast(days))
    return (grid.join(_daily_units(m, as_of), ["product_id", "day"], "left")
            .select("product_id", "day", F.coalesce("quantity", F.lit(0).cast("bigint")).alias("quantity")))


def demand_forecast(m: Marketplace, as_of=SNAPSHOT, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Linear-trend forecast per product from its last 90 days of daily units."""
    n = HISTORY_DAYS
    x_mean = (n - 1) / 2.0
    sxx = n * (n * n - 1) / 12.0
    x = (F.lit(n - 1) - F.datediff(day_of(as_of), F.col("day"))).cast("double")
    sums = (_daily_units(m, as_of)
            .groupBy("product_id")
            .agg(F.sum(F.col("quantity").cast("double")).alias("_sy"),
                 F.sum(F.col("quantity").cast("double") ** 2).alias("_syy"),
                 F.sum(x * F.col("quantity")).alias("_sxy")))
    products = forecast_population(m).select(F.col("id").alias("product_id"))
    joined = products.join(sums, "product_id", "left").fillna(0.0, ["_sy", "_syy", "_sxy"])
    mean = F.col("_sy") / n
    std = F.sqrt(F.greatest(F.lit(0.0), F.col("_syy") * n - F.col("_sy") ** 2)) / n
    slope = (F.col("_sxy") - F.lit(x_mean) * F.col("_sy")) / F.lit(sxx)
    fit = joined.select("product_id", mean.alias("_mean"), std.alias("_std"), slope.alias("_slope"))
    intercept = F.col("_mean") - F.lit(x_mean) * F.col("_slope")
    ahead = F.aggregate(F.sequence(F.lit(n), F.lit(n + horizon - 1)), F.lit(0.0),
                        lambda acc, d: acc + F.greatest(F.lit(0.0), intercept + F.col("_slope") * d))
    direction = (F.when(F.col("_slope") > 0.02, "rising")
                 .when(F.col("_slope") < -0.02, "falling").otherwise("stable"))
    return fit.select(
        "product_id",
        round_even(F.col("_mean"), 2).alias("avg_daily_demand"),
        round_even(F.col("_std"), 2).alias("demand_std"),
        round_even(ahead / horizon, 2).alias("trend_daily_demand"),
        round_even(ahead, 1).alias("forecast_next_14_days"),
        direction.alias("trend_direction"))


def replenishment_plan(m: Marketplace, forecast: DataFrame | None = None, as_of=SNAPSHOT,
                       lead: int = LEAD_TIME_DAYS, z: float = SERVICE_Z) -> DataFrame:
    """Reorder policy per forecast product: safety stock, reorder point, days of
    stock left, whether to reorder and how much (cover lead time plus 14 days)."""
    forecast = forecast if forecast is not None else demand_forecast(m, as_of)
    products = m.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                                 "category", "vendor_id", F.col("stock_quantity").alias("current_stock"))
    sellers = m.sellers.select(F.col("id").alias("vendor_id"), F.col("business_name").alias("vendor_name"))
    joined = forecast.join(products, "product_id").join(sellers, "vendor_id", "left")
    mean, std, stock = F.col("avg_daily_demand"), F.col("demand_std"), F.col("current_stock")
    safety = F.lit(z) * std * F.lit(math.sqrt(lead))
    reorder = F.lit(float(lead)) * mean + safety
    needs = stock <= reorder
    qty = F.when(needs, F.greatest(F.lit(0.0), F.rint(F.lit(float(lead + HORIZON_DAYS)) * mean + safety - stock))) \
        .otherwise(F.lit(0.0)).cast("bigint")
    days_left = F.when(mean != 0, round_even(stock / mean, 1))
    return joined.select(
        "product_id", "product_name", "category", "vendor_id", "vendor_name", "current_stock",
        "avg_daily_demand", "demand_std", "trend_daily_demand", "forecast_next_14_days", "trend_direction",
        round_even(safety, 1).alias("safety_stock"), round_even(reorder, 1).alias("reorder_point"),
        days_left.alias("days_until_stockout"), needs.alias("needs_replenishment"),
        qty.alias("recommended_reorder_qty"))


def replenishment_summary(plan: DataFrame) -> DataFrame:
    """Counts for the whole marketplace (vendor_id null) and for each vendor."""
    g = plan.rollup("vendor_id").agg(
        F.count(F.lit(1)).alias("products_analyzed"),
        F.count_if("needs_replenishment").cast("bigint").alias("products_needing_replenishment"),
        F.grouping_id().alias("_gid"))
    return g.select("vendor_id", "products_analyzed", "products_needing_replenishment",
                    (F.col("products_analyzed") - F.col("products_needing_replenishment")).alias("healthy"))


def stockout_risk(plan: DataFrame, n: int = 6) -> DataFrame:
    """Each vendor's products closest to running out; products without demand excluded."""
    ranked = top_n(plan.filter(F.col("days_until_stockout").isNotNull()), ["vendor_id"],
                   [F.asc("days_until_stockout"), F.asc("product_id")], n)
    return ranked.select("vendor_id", F.col("rank").cast("int"), "product_id", "product_name",
                         "days_until_stockout")


_DEMAND_SUMS_SQL = """
WITH p AS (SELECT id AS product_id, name, category, vendor_id, stock_quantity FROM products
           WHERE status <> 'inactive'),
s AS (
  SELECT l.product_id, CAST(timezone('UTC', o.created_at) AS DATE) AS day, SUM(l.quantity) AS q
  FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
  WHERE o.status <> 'cancelled' AND l.product_id IS NOT NULL
    AND CAST(timezone('UTC', o.created_at) AS DATE) BETWEEN DATE '2025-07-01' - 89 AND DATE '2025-07-01'
  GROUP BY 1, 2),
grid AS (
  SELECT p.product_id, CAST(DATE '2025-07-01' - CAST(k AS INTEGER) AS DATE) AS day, 89 - k AS x
  FROM p CROSS JOIN range(90) t(k)),
y AS (SELECT g.product_id, g.day, g.x, CAST(COALESCE(s.q, 0) AS DOUBLE) AS y
      FROM grid g LEFT JOIN s ON s.product_id = g.product_id AND s.day = g.day),
fit AS (
  SELECT product_id, AVG(y) AS mean, stddev_pop(y) AS std, regr_slope(y, x) AS slope,
         regr_intercept(y, x) AS icept
  FROM y GROUP BY product_id),
fc AS (
  SELECT product_id, mean, std, slope,
         (SELECT SUM(greatest(0.0, icept + slope * h)) FROM range(90, 104) t(h)) AS ahead
  FROM fit)
"""

DAILY_DEMAND_SQL = """
WITH p AS (SELECT id AS product_id FROM products WHERE status <> 'inactive'),
s AS (
  SELECT l.product_id, CAST(timezone('UTC', o.created_at) AS DATE) AS day, SUM(l.quantity) AS q
  FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
  WHERE o.status <> 'cancelled' AND l.product_id IS NOT NULL GROUP BY 1, 2)
SELECT p.product_id, CAST(DATE '2025-07-01' - CAST(k AS INTEGER) AS DATE) AS day,
       CAST(COALESCE(s.q, 0) AS BIGINT) AS quantity
FROM p CROSS JOIN range(90) t(k)
LEFT JOIN s ON s.product_id = p.product_id AND s.day = DATE '2025-07-01' - CAST(k AS INTEGER)
"""

DEMAND_FORECAST_SQL = _DEMAND_SUMS_SQL + """
SELECT product_id, round_even(mean * 100, 0) / 100 AS avg_daily_demand,
       round_even(std * 100, 0) / 100 AS demand_std,
       round_even(ahead / 14 * 100, 0) / 100 AS trend_daily_demand,
       round_even(ahead * 10, 0) / 10 AS forecast_next_14_days,
       CASE WHEN slope > 0.02 THEN 'rising' WHEN slope < -0.02 THEN 'falling' ELSE 'stable' END
         AS trend_direction
FROM fc
"""

REPLENISHMENT_PLAN_SQL = _DEMAND_SUMS_SQL + """
, r AS (
  SELECT fc.product_id, round_even(mean * 100, 0) / 100 AS m, round_even(std * 100, 0) / 100 AS sd,
         round_even(ahead / 14 * 100, 0) / 100 AS trend_daily_demand,
         round_even(ahead * 10, 0) / 10 AS forecast_next_14_days,
         CASE WHEN slope > 0.02 THEN 'rising' WHEN slope < -0.02 THEN 'falling' ELSE 'stable' END
           AS trend_direction
  FROM fc),
q AS (
  SELECT r.*, p.name AS product_name, p.category, p.vendor_id, s.business_name AS vendor_name,
         p.stock_quantity AS current_stock, 1.65 * r.sd * sqrt(5) AS safety
  FROM r JOIN p USING (product_id) LEFT JOIN sellers s ON s.id = p.vendor_id)
SELECT product_id, product_name, category, vendor_id, vendor_name, current_stock,
       m AS avg_daily_demand, sd AS demand_std, trend_daily_demand, forecast_next_14_days, trend_direction,
       round_even(safety * 10, 0) / 10 AS safety_stock,
       round_even((5 * m + safety) * 10, 0) / 10 AS reorder_point,
       CASE WHEN m <> 0 THEN round_even(current_stock / m * 10, 0) / 10 END AS days_until_stockout,
       current_stock <= 5 * m + safety AS needs_replenishment,
       CAST(CASE WHEN current_stock <= 5 * m + safety
                 THEN greatest(0.0, round_even(19 * m + safety - current_stock, 0)) ELSE 0 END AS BIGINT)
         AS recommended_reorder_qty
FROM q
"""


def forecast_backtest(m: Marketplace, as_of=SNAPSHOT, holdout: int = HORIZON_DAYS) -> DataFrame:
    """Holdout error of a flat average-rate forecast over the last ``holdout`` days.

    This scores a flat mean rate, not the trend model that is served: the training
    rate is projected over ``holdout`` days and compared with the units sold on the
    ``holdout + 1`` dates from the cutoff to the as-of date.
    """
    end = day_of(as_of)
    cutoff = F.date_sub(end, holdout)
    sales = dated_sales(m).filter(F.col("day") <= end)
    per = sales.groupBy("product_id").agg(
        F.sum(F.when(F.col("day") < cutoff, F.col("quantity"))).alias("_train"),
        F.sum(F.when(F.col("day") >= cutoff, F.col("quantity"))).alias("_test"),
        F.min(F.when(F.col("day") < cutoff, F.col("day"))).alias("_first"))
    span = per.agg(F.greatest(F.lit(1), F.datediff(cutoff, F.min("_first"))).alias("_span"))
    scored = (per.filter(F.col("_train").isNotNull()).crossJoin(F.broadcast(span))
              .withColumn("_pred", F.col("_train") / F.col("_span") * float(holdout))
              .withColumn("_act", F.coalesce(F.col("_test"), F.lit(0)).cast("double"))
              .withColumn("_err", F.abs(F.col("_pred") - F.col("_act"))))
    agg = scored.agg(
        F.count(F.lit(1)).alias("products_validated"),
        F.avg("_err").alias("_mae"), F.avg(F.col("_err") ** 2).alias("_mse"),
        F.avg(F.when(F.col("_act") > 0, F.col("_err") / F.col("_act") * 100.0)).alias("_mape"))
    return agg.select("products_validated", round_even(F.col("_mae"), 2).alias("mae"),
                      round_even(F.sqrt("_mse"), 2).alias("rmse"), round_even(F.col("_mape"), 1).alias("mape_pct"))


FORECAST_BACKTEST_SQL = """
WITH s AS (
  SELECT l.product_id, l.quantity, CAST(timezone('UTC', o.created_at) AS DATE) AS day
  FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
  WHERE o.status <> 'cancelled' AND l.product_id IS NOT NULL
    AND CAST(timezone('UTC', o.created_at) AS DATE) <= DATE '2025-07-01'),
per AS (
  SELECT product_id, SUM(quantity) FILTER (WHERE day < DATE '2025-06-17') AS train,
         COALESCE(SUM(quantity) FILTER (WHERE day >= DATE '2025-06-17'), 0) AS test
  FROM s GROUP BY 1),
span AS (SELECT greatest(1, DATE '2025-06-17' - MIN(day)) AS span FROM s WHERE day < DATE '2025-06-17'),
e AS (SELECT train / span * 14 AS pred, CAST(test AS DOUBLE) AS act FROM per, span WHERE train IS NOT NULL)
SELECT COUNT(*) AS products_validated, round_even(AVG(abs(pred - act)) * 100, 0) / 100 AS mae,
       round_even(sqrt(AVG((pred - act) * (pred - act))) * 100, 0) / 100 AS rmse,
       round_even(AVG(CASE WHEN act > 0 THEN abs(pred - act) / act * 100.0 END) * 10, 0) / 10 AS mape_pct
FROM e
"""

REPLENISHMENT_SUMMARY_SQL = "WITH plan AS (" + REPLENISHMENT_PLAN_SQL + """)
SELECT vendor_id, COUNT(*) AS products_analyzed,
       COUNT(*) FILTER (WHERE needs_replenishment) AS products_needing_replenishment,
       COUNT(*) - COUNT(*) FILTER (WHERE needs_replenishment) AS healthy
FROM plan GROUP BY ROLLUP (vendor_id)
"""

STOCKOUT_RISK_SQL = "WITH plan AS (" + REPLENISHMENT_PLAN_SQL + """)
SELECT vendor_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, days_until_stockout
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY days_until_stockout, product_id) AS rank
      FROM plan WHERE days_until_stockout IS NOT NULL)
WHERE rank <= 6
"""
