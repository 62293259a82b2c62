"""How shoppers come back: cohorts of buyers, weekly engagement, and the way from a view to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.common import EVENT_TYPES, SNAPSHOT, day_of, day_start, is_valid, utc_date
from marketlens.operators.segmentation import accepted_events
from marketlens.sources.tables import Marketplace


def customer_cohort_retention(m: Marketplace) -> DataFrame:
    """Customers by the month of their first valid order, and how many bought in each month since.

    Orders are first summed by customer and month, so a customer with very many orders is a few rows.
    """
    months = (m.orders.filter(is_valid() & F.col("customer_id").isNotNull())
              .groupBy("customer_id", F.to_date(F.date_trunc("month", "created_at")).alias("month"))
              .agg(F.sum("total_amount").alias("spent")))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort").cast("int")
    active = months.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("_active"), F.sum("spent").alias("_revenue"), F.max("month").alias("_month"))
    # From here on there is one row for each cohort and month.
    sizes = active.filter("months_since = 0").select("cohort", F.col("_active").alias("cohort_size"))
    last = active.agg(F.max("_month").alias("_last"))
    grid = sizes.crossJoin(F.broadcast(last)).select("cohort", "cohort_size", F.explode(
        F.sequence(F.lit(0), F.months_between("_last", "cohort").cast("int"))).alias("months_since"))
    bought = F.coalesce("_active", F.lit(0))
    return grid.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "cohort_size", bought.cast("bigint").alias("active_customers"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        (F.lit(100.0) * bought / F.col("cohort_size")).alias("retention_pct"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT customer_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS m, total_amount
           FROM vendor_orders WHERE status <> 'cancelled' AND customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS n FROM c GROUP BY 1),
g AS (SELECT cohort, n, unnest(generate_series(0, date_diff('month', cohort, (SELECT MAX(m) FROM o)))) AS k FROM s)
SELECT g.cohort, CAST(k AS INTEGER) AS months_since, n AS cohort_size, COUNT(DISTINCT o.customer_id) AS active_customers,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
       100.0 * COUNT(DISTINCT o.customer_id) / n AS retention_pct
FROM g LEFT JOIN (o JOIN c USING (customer_id)) ON c.cohort = g.cohort AND date_diff('month', g.cohort, o.m) = k
GROUP BY 1, 2, 3
"""


def customer_engagement_trend(m: Marketplace, as_of=SNAPSHOT, weeks: int = 12) -> DataFrame:
    """Each customer's accepted events by type in the ``weeks`` seven-day spans up to as-of, zero-filled.

    Redelivered events count once, late ones in the week in which they happened.
    """
    week = F.floor(F.datediff(day_of(as_of), utc_date("created_at")) / 7).cast("int")
    events = (accepted_events(m.events).filter((F.col("created_at") >= day_start(as_of, 7 * weeks - 1))
                                               & (F.col("created_at") <= F.lit(as_of).cast("timestamp")))
              .dropDuplicates(["id"]).groupBy("customer_id", week.alias("week"))
              .agg(*[F.count_if(F.col("event_type") == kind).alias(kind) for kind in EVENT_TYPES]))
    people = m.accounts.filter(F.col("role") == "customer").select(
        F.col("id").alias("customer_id"), F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
    label = F.date_format(F.date_sub(day_of(as_of), F.col("week") * 7 + 6), "yyyy-MM-dd")
    return people.join(events, ["customer_id", "week"], "left").select(
        "customer_id", label.alias("week_label"), *[F.coalesce(kind, F.lit(0)).cast("bigint").alias(kind) for kind in EVENT_TYPES])


CUSTOMER_ENGAGEMENT_TREND_SQL = """
WITH e AS (SELECT DISTINCT id, customer_id, event_type, CAST(timezone('UTC', created_at) AS DATE) AS d FROM customer_events
           WHERE created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
w AS (SELECT a.id, DATE '2025-07-01' - CAST(7 * k + 6 AS INTEGER) AS first_day
      FROM accounts a, range(12) r(k) WHERE a.role = 'customer')
SELECT w.id AS customer_id, strftime(first_day, '%Y-%m-%d') AS week_label,
       COUNT(e.id) FILTER (WHERE event_type = 'view') AS "view",
       COUNT(e.id) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
       COUNT(e.id) FILTER (WHERE event_type = 'wishlist') AS wishlist,
       COUNT(e.id) FILTER (WHERE event_type = 'purchase') AS purchase
FROM w LEFT JOIN e ON e.customer_id = w.id AND d BETWEEN first_day AND first_day + 6 GROUP BY 1, 2
"""


def product_conversion_funnel(m: Marketplace) -> DataFrame:
    """Per product: shoppers who viewed it, then put it in a cart, then bought it.

    Each step is settled by shopper and product, so a product in a tenth of all events is spread
    over its shoppers. Only first and last times matter, so redelivered events change nothing.
    """
    events = accepted_events(m.events).filter(F.col("product_id").isNotNull())
    keys, at = ["product_id", "customer_id"], F.col("created_at")
    seen = events.groupBy(*keys).agg(F.min(F.when(F.col("event_type") == "view", at)).alias("_viewed"),
                                     F.max(F.when(F.col("event_type") == "purchase", at)).alias("_bought"))
    added = (events.filter(F.col("event_type") == "add_to_cart").join(seen, keys).filter(at >= F.col("_viewed"))
             .groupBy(*keys).agg(F.min(at).alias("_added")))
    steps = seen.join(added, keys, "left").groupBy("product_id").agg(
        F.count("_viewed").alias("viewers"), F.count("_added").alias("added"),
        F.count_if(F.col("_bought") >= F.col("_added")).alias("bought"))
    return steps.select("*", *[F.when(F.col("viewers") > 0, F.lit(100.0) * F.col(c) / F.col("viewers")).otherwise(0.0).alias(name)
                               for c, name in (("added", "add_pct"), ("bought", "buy_pct"))])


PRODUCT_CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT * FROM customer_events WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
             AND event_type IN ('view', 'add_to_cart', 'wishlist', 'purchase')),
v AS (SELECT product_id, customer_id, MIN(created_at) AS t FROM e WHERE event_type = 'view' GROUP BY 1, 2),
a AS (SELECT e.product_id, e.customer_id, MIN(e.created_at) AS t FROM e JOIN v USING (product_id, customer_id)
      WHERE event_type = 'add_to_cart' AND e.created_at >= v.t GROUP BY 1, 2),
b AS (SELECT DISTINCT e.product_id, e.customer_id FROM e JOIN a USING (product_id, customer_id)
      WHERE event_type = 'purchase' AND e.created_at >= a.t),
n AS (SELECT p.product_id, (SELECT COUNT(*) FROM v WHERE v.product_id = p.product_id) AS viewers,
             (SELECT COUNT(*) FROM a WHERE a.product_id = p.product_id) AS added,
             (SELECT COUNT(*) FROM b WHERE b.product_id = p.product_id) AS bought FROM (SELECT DISTINCT product_id FROM e) p)
SELECT *, CASE WHEN viewers > 0 THEN 100.0 * added / viewers ELSE 0 END AS add_pct,
       CASE WHEN viewers > 0 THEN 100.0 * bought / viewers ELSE 0 END AS buy_pct FROM n
"""
