"""Churn risk: recency measured against each customer's own ordering pace.

A customer's gap is the span between first and last order divided by the number
of orders; recency is scored against twice that gap (at least 14 days). The
score weighs recency at 0.65 and a slowdown term at 0.35; the slowdown term,
which compares the order counts of the two halves of the history split at the
middle order, is 0 for every history, so the score tops out at 65.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import SNAPSHOT, day_of, day_start, round_even, utc_date
from marketlens.operators.segmentation import accepted_events, valid_orders_until
from marketlens.sources.tables import Marketplace

RECENCY_WEIGHT = 0.65
HIGH_FROM = 65
MEDIUM_FROM = 35
NO_ORDER_RISK = 50.0

# Reason texts shown to account managers, in the order the rules are tried.
REASON_BROWSING = "Still browsing but hasn't purchased recently — re-engagement opportunity"
REASON_HIGH = "No orders in {days} days; ordering pace has slowed"
REASON_MEDIUM = "Ordering cadence slowing relative to their own history"
REASON_ACTIVE = "Active, recent purchaser"
REASON_NO_ORDERS = "No purchases yet"


def recent_activity(m: Marketplace, as_of=SNAPSHOT, days: int = 30) -> DataFrame:
    """Whether each customer has an accepted event dated within ``days`` of as-of."""
    end = day_of(as_of)
    recent = (accepted_events(m.events)
              .filter((F.col("created_at") >= day_start(as_of, days)) & (F.col("created_at") < day_start(as_of, -1)))
              .filter(utc_date("created_at").between(F.date_sub(end, days), end))
              .select("customer_id").distinct())
    people = m.accounts.filter(F.col("role") == "customer").select(F.col("id").alias("customer_id"))
    return (people.join(recent.withColumn("_seen", F.lit(True)), "customer_id", "left")
            .select("customer_id", F.coalesce("_seen", F.lit(False)).alias("still_browsing")))


def risk_score(orders: Column, first: Column, last: Column, day: Column) -> Column:
    """Risk on ``day`` of a customer with so many orders between two dates: how long the last one is
    past against the customer's own pace. Without orders it is fixed."""
    gap = F.greatest(F.datediff(last, first), F.lit(1)).cast("double") / orders
    recency = F.least(F.lit(100.0), F.datediff(day, last) / F.greatest(gap * 2, F.lit(14.0)) * 100.0)
    risk = F.least(F.lit(100.0), F.greatest(F.lit(0.0), round_even(recency * RECENCY_WEIGHT, 1)))
    return F.when(last.isNotNull(), risk).otherwise(F.lit(NO_ORDER_RISK))


def risk_level(score: Column) -> Column:
    return F.when(score >= HIGH_FROM, "high").when(score >= MEDIUM_FROM, "medium").otherwise("low")


def churn_scores(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Risk score, level, browsing flag and reason for every customer account."""
    per = valid_orders_until(m, as_of).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(utc_date("created_at")).alias("_first"),
        F.max(utc_date("created_at")).alias("_last"))
    people = m.accounts.filter(F.col("role") == "customer").select(
        F.col("id").alias("customer_id"), "name", "email")
    joined = (people.join(per, "customer_id", "left")
              .join(recent_activity(m, as_of), "customer_id", "left"))
    has_orders = F.col("_n").isNotNull()
    recency = F.datediff(day_of(as_of), F.col("_last"))
    scored = joined.select(
        "customer_id", "name", "email",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders"),
        F.when(has_orders, recency).cast("int").alias("recency_days"),
        risk_score(F.col("_n"), F.col("_first"), F.col("_last"), day_of(as_of)).alias("risk_score"),
        F.when(has_orders, F.coalesce("still_browsing", F.lit(False))).otherwise(F.lit(False))
        .alias("still_browsing"),
        has_orders.alias("_has"))
    scored = scored.withColumn("risk_level", risk_level(F.col("risk_score")))
    high_text = F.format_string(REASON_HIGH.replace("{days}", "%d"), F.col("recency_days"))
    reason = (F.when(~F.col("_has"), F.lit(REASON_NO_ORDERS))
              .when((F.col("risk_level") != "low") & F.col("still_browsing"), F.lit(REASON_BROWSING))
              .when(F.col("risk_level") == "high", high_text)
              .when(F.col("risk_level") == "medium", F.lit(REASON_MEDIUM))
              .otherwise(F.lit(REASON_ACTIVE)))
    return scored.select("customer_id", "name", "email", "orders", "recency_days", "risk_score",
                         "risk_level", "still_browsing", reason.alias("reason"))


def at_risk_customers(scores: DataFrame) -> DataFrame:
    """High and medium risk customers, highest risk first."""
    return (scores.filter(F.col("risk_level").isin("high", "medium"))
            .orderBy(F.desc("risk_score"), F.asc("customer_id")))


def churn_summary(scores: DataFrame) -> DataFrame:
    """Customers by risk level and those still browsing; one row."""
    return scores.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("risk_level") == "high").cast("bigint").alias("high_risk"),
        F.count_if(F.col("risk_level") == "medium").cast("bigint").alias("medium_risk"),
        F.count_if(F.col("risk_level") == "low").cast("bigint").alias("low_risk"),
        F.count_if("still_browsing").cast("bigint").alias("browsing_not_converting"))


RECENT_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT customer_id FROM customer_events
           WHERE customer_id IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'wishlist', 'purchase')
             AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-07-01' - 30 AND DATE '2025-07-01')
SELECT a.id AS customer_id, r.customer_id IS NOT NULL AS still_browsing
FROM accounts a LEFT JOIN r ON r.customer_id = a.id WHERE a.role = 'customer'
"""

CHURN_SCORES_SQL = """
WITH r AS (SELECT DISTINCT customer_id FROM customer_events
           WHERE customer_id IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'wishlist', 'purchase')
             AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-07-01' - 30 AND DATE '2025-07-01'),
per AS (
  SELECT customer_id, COUNT(*) AS n, MIN(CAST(timezone('UTC', created_at) AS DATE)) AS first_d,
         MAX(CAST(timezone('UTC', created_at) AS DATE)) AS last_d
  FROM vendor_orders
  WHERE status <> 'cancelled' AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND customer_id IS NOT NULL GROUP BY 1),
b AS (
  SELECT a.id AS customer_id, a.name, a.email, per.n, DATE '2025-07-01' - per.last_d AS recency,
         greatest(per.last_d - per.first_d, 1) / per.n AS gap, r.customer_id IS NOT NULL AS browsing
  FROM accounts a LEFT JOIN per ON per.customer_id = a.id LEFT JOIN r ON r.customer_id = a.id
  WHERE a.role = 'customer'),
s AS (
  SELECT *, CASE WHEN n IS NULL THEN 50.0 ELSE least(100.0, greatest(0.0,
            round_even(least(100.0, recency / greatest(2 * gap, 14.0) * 100.0) * 0.65 * 10, 0) / 10)) END AS risk
  FROM b),
l AS (SELECT *, CASE WHEN risk >= 65 THEN 'high' WHEN risk >= 35 THEN 'medium' ELSE 'low' END AS lvl,
             n IS NOT NULL AND browsing AS still FROM s)
SELECT customer_id, name, email, COALESCE(n, 0) AS orders, CAST(recency AS INTEGER) AS recency_days,
       risk AS risk_score, lvl AS risk_level, still AS still_browsing,
       CASE WHEN n IS NULL THEN 'No purchases yet'
            WHEN lvl <> 'low' AND still THEN 'Still browsing but hasn''t purchased recently ' || chr(8212) || ' re-engagement opportunity'
            WHEN lvl = 'high' THEN 'No orders in ' || recency || ' days; ordering pace has slowed'
            WHEN lvl = 'medium' THEN 'Ordering cadence slowing relative to their own history'
            ELSE 'Active, recent purchaser' END AS reason
FROM l
"""

AT_RISK_CUSTOMERS_SQL = "SELECT * FROM (" + CHURN_SCORES_SQL + ") WHERE risk_level IN ('high', 'medium')"

CHURN_SUMMARY_SQL = """
SELECT COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE risk_level = 'high') AS high_risk,
       COUNT(*) FILTER (WHERE risk_level = 'medium') AS medium_risk,
       COUNT(*) FILTER (WHERE risk_level = 'low') AS low_risk,
       COUNT(*) FILTER (WHERE still_browsing) AS browsing_not_converting
FROM (""" + CHURN_SCORES_SQL + ")"
