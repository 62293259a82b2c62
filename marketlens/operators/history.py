"""How the marketplace developed: churn, segments and revenue at the start of every month.

All months come from one pass. A customer's orders are summed up to each month in which it bought;
between two such months only time passes, so the state is carried forward instead of being read
from the orders again. An order counts towards the revenue of the two or three month starts that
follow it within 60 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.common import SNAPSHOT, day_of, growth_pct, is_valid, quantiles_by_group, round_even, utc_date
from marketlens.operators.churn import risk_level, risk_score
from marketlens.operators.segmentation import NO_ORDER_RECENCY, segment_rule
from marketlens.sources.tables import Marketplace

SEGMENTS = {"champions": "Champions", "loyal_customers": "Loyal Customers", "at_risk": "At Risk",
            "new_low_engagement": "New / Low Engagement"}


def _first_month(created_at: str) -> Column:
    """The first month start that is not before a time."""
    month = F.date_trunc("month", created_at)
    return F.to_date(F.when(month == F.col(created_at), month).otherwise(month + F.expr("INTERVAL 1 MONTH")))


def month_of(time) -> Column:
    return F.to_date(F.date_trunc("month", day_of(time)))


def customer_states(m: Marketplace, last=SNAPSHOT) -> DataFrame:
    """``since, until, orders, first, last, spent`` for every stretch of months that a customer had so.

    A stretch starts with the month in which the customer signed up or ordered, and lasts until
    the next one; the final one lasts until the month of ``last``.
    """
    people = m.accounts.filter(F.col("role") == "customer").select(
        F.col("id").alias("customer_id"), _first_month("created_at").alias("joined")).distinct()
    bought = (m.orders.filter(is_valid() & F.col("customer_id").isNotNull())
              .groupBy("customer_id", _first_month("created_at").alias("since"))
              .agg(F.count(F.lit(1)).alias("orders"), F.min(utc_date("created_at")).alias("first"),
                   F.max(utc_date("created_at")).alias("last"), F.sum("total_amount").alias("spent")))
    joined = people.select("customer_id", F.col("joined").alias("since"), F.lit(0).cast("long").alias("orders"))
    steps = joined.unionByName(
        bought.join(people, "customer_id").withColumn("since", F.greatest("since", "joined")).drop("joined"), True)
    steps = steps.groupBy("customer_id", "since").agg(
        F.sum("orders").alias("orders"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("spent").alias("spent"))
    months = Window.partitionBy("customer_id").orderBy("since")
    past = months.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "since", F.coalesce(F.add_months(F.lead("since").over(months), -1), month_of(last)).alias("until"),
        F.sum("orders").over(past).alias("orders"), F.min("first").over(past).alias("first"),
        F.max("last").over(past).alias("last"), F.coalesce(F.sum("spent").over(past), F.lit(0)).cast("double").alias("spent")
    ).filter(F.col("since") <= F.col("until"))


def customers_by_month(states: DataFrame) -> DataFrame:
    """Customers by risk level and by segment at each month start.

    ``states`` is read twice, so it should be a stored table. Customers are spread over their
    months only while they are counted.
    """
    each = states.withColumn("as_of", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))))
    each = each.select("as_of", risk_level(risk_score(F.col("orders"), F.col("first"), F.col("last"), F.col("as_of"))).alias("risk"),
                       F.coalesce(F.datediff("as_of", "last"), F.lit(NO_ORDER_RECENCY)).alias("recency"), "orders", "spent")
    limits = quantiles_by_group(each, "as_of", {"recency": {"r50": 0.5, "r75": 0.75}, "orders": {"f50": 0.5},
                                                "spent": {"m75": 0.75}})
    segment = segment_rule(F.col("recency"), F.col("orders"), F.col("spent"))
    # One row of limits for each month: a bounded broadcast.
    return each.join(F.broadcast(limits), "as_of").withColumn("segment", segment).groupBy("as_of").agg(
        F.count(F.lit(1)).alias("total_customers"),
        *[F.count_if(F.col("risk") == level).alias(f"{level}_risk") for level in ("high", "medium", "low")],
        *[F.count_if(F.col("segment") == label).alias(name) for name, label in SEGMENTS.items()])


def revenue_by_month(m: Marketplace) -> DataFrame:
    """Revenue of approved sellers in the 31 days up to each month start, and in the 30 days before."""
    sellers = m.sellers.filter(F.col("status") == "approved").select(
        F.col("id").alias("vendor_id"), _first_month("created_at").alias("open"))
    sold = m.orders.filter(is_valid()).select(
        "vendor_id", "total_amount", utc_date("created_at").alias("day"), _first_month("created_at").alias("next"))
    counted = (sold.join(sellers, "vendor_id")
               .withColumn("as_of", F.explode(F.sequence("next", F.add_months("next", 2), F.expr("INTERVAL 1 MONTH"))))
               .withColumn("age", F.datediff("as_of", "day")).filter((F.col("age") <= 60) & (F.col("as_of") >= F.col("open"))))
    return counted.groupBy("as_of").agg(F.sum(F.when(F.col("age") <= 30, F.col("total_amount"))).cast("double").alias("current"),
                                        F.sum(F.when(F.col("age") > 30, F.col("total_amount"))).cast("double").alias("prior"))


def analytics_history(m: Marketplace, states: DataFrame, last=SNAPSHOT) -> DataFrame:
    """One row of churn, segment and revenue figures for the start of every month.

    Months run from the one after the earliest order to that of ``last``. Each row equals what the
    single queries give for that time, from the accounts, sellers and orders there were; roles and
    statuses are those of today. ``states`` holds :func:`customer_states` up to the same month.
    """
    end = month_of(last)
    months = m.orders.agg(F.to_date(F.date_trunc("month", F.min("created_at"))).alias("_first")).select(F.explode(F.filter(
        F.sequence("_first", F.greatest("_first", end), F.expr("INTERVAL 1 MONTH")), lambda d: (d > F.col("_first")) & (d <= end)))
        .alias("as_of"))
    opened = m.sellers.filter(F.col("status") == "approved").groupBy(_first_month("created_at").alias("open")).agg(
        F.count(F.lit(1)).alias("sellers"))
    # Months and months of opening: both have one row for each month.
    sellers = (months.join(F.broadcast(opened), F.col("open") <= F.col("as_of")).groupBy("as_of")
               .agg(F.sum("sellers").alias("vendor_count")))
    found = months.join(customers_by_month(states), "as_of", "left").join(revenue_by_month(m), "as_of", "left").join(sellers, "as_of", "left")
    counts = ["total_customers", "high_risk", "medium_risk", "low_risk", *SEGMENTS, "vendor_count"]
    current, prior = (F.coalesce(c, F.lit(0.0)) for c in ("current", "prior"))
    return found.select("as_of", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                        round_even(current, 2).alias("total_revenue_current"),
                        round_even(growth_pct(current, prior), 2).alias("marketplace_growth_pct"))


ANALYTICS_HISTORY_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT MIN(timezone('UTC', created_at)) FROM vendor_orders))
                                + INTERVAL 1 MONTH, TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS t),
orders AS (SELECT *, timezone('UTC', created_at) AS placed, CAST(timezone('UTC', created_at) AS DATE) AS d
           FROM vendor_orders WHERE status <> 'cancelled'),
per AS (SELECT t, customer_id, COUNT(*) AS n, MIN(d) AS f, MAX(d) AS l, CAST(SUM(total_amount) AS DOUBLE) AS spent
        FROM months JOIN orders ON placed <= t WHERE customer_id IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT m.t, COALESCE(CAST(m.t AS DATE) - l, 9999) AS rec, COALESCE(n, 0) AS n, COALESCE(spent, 0) AS spent,
         CASE WHEN n IS NULL THEN 50.0 ELSE least(100.0, round_even(least(100.0, (CAST(m.t AS DATE) - l)
              / greatest(2 * greatest(l - f, 1) / n, 14.0) * 100.0) * 0.65 * 10, 0) / 10) END AS risk
  FROM months m JOIN accounts a ON a.role = 'customer' AND timezone('UTC', a.created_at) <= m.t
  LEFT JOIN per ON per.customer_id = a.id AND per.t = m.t),
q AS (SELECT t, quantile_cont(rec, 0.5) AS r50, quantile_cont(rec, 0.75) AS r75, quantile_cont(n, 0.5) AS f50,
             quantile_cont(spent, 0.75) AS m75 FROM c GROUP BY t),
people AS (
  SELECT t, COUNT(*) AS total, COUNT(*) FILTER (WHERE risk >= 65) AS high, COUNT(*) FILTER (WHERE risk < 35) AS low,
         COUNT(*) FILTER (WHERE seg = 1) AS s1, COUNT(*) FILTER (WHERE seg = 2) AS s2, COUNT(*) FILTER (WHERE seg = 3) AS s3
  FROM (SELECT c.*, CASE WHEN spent >= m75 AND rec <= r50 THEN 1 WHEN n >= f50 AND rec <= r75 THEN 2
                         WHEN rec > r75 THEN 3 ELSE 4 END AS seg FROM c JOIN q USING (t)) GROUP BY t),
shops AS (SELECT t, id FROM months JOIN sellers ON status = 'approved' AND timezone('UTC', created_at) <= t),
money AS (
  SELECT shops.t, COUNT(DISTINCT shops.id) AS shops,
         CAST(COALESCE(SUM(total_amount) FILTER (WHERE CAST(t AS DATE) - d <= 30), 0) AS DOUBLE) AS cur,
         CAST(COALESCE(SUM(total_amount) FILTER (WHERE CAST(t AS DATE) - d BETWEEN 31 AND 60), 0) AS DOUBLE) AS pri
  FROM shops LEFT JOIN orders ON vendor_id = shops.id AND placed <= t GROUP BY 1)
SELECT CAST(m.t AS DATE) AS as_of, COALESCE(total, 0) AS total_customers, COALESCE(high, 0) AS high_risk,
       COALESCE(total - high - low, 0) AS medium_risk, COALESCE(low, 0) AS low_risk, COALESCE(s1, 0) AS champions,
       COALESCE(s2, 0) AS loyal_customers, COALESCE(s3, 0) AS at_risk, COALESCE(total - s1 - s2 - s3, 0) AS new_low_engagement,
       COALESCE(shops, 0) AS vendor_count, round_even(COALESCE(cur, 0), 2) AS total_revenue_current,
       round_even(CASE WHEN pri > 0 THEN (cur - pri) / pri * 100 WHEN cur > 0 THEN 100 ELSE 0 END, 2) AS marketplace_growth_pct
FROM months m LEFT JOIN people ON people.t = m.t LEFT JOIN money ON money.t = m.t
"""
