"""Customer spending profiles: lifetime figures, period growth, percentile,
monthly trend, top categories and vendors, and a flat statement for export.

The population is every account with role ``customer``, buyers or not; only
valid (not cancelled) orders count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import (SNAPSHOT, average_rank_percentile, day_of, day_start, growth_pct,
                                         interpolated_quantiles, is_valid, plain_number_text, round_even,
                                         top_n, ts, utc_date)
from marketlens.sources.tables import Marketplace

MONTHS = 6


def customers(m: Marketplace) -> DataFrame:
    return m.accounts.filter(F.col("role") == "customer").select(F.col("id").alias("customer_id"), "name")


def _valid_until(m: Marketplace, as_of) -> DataFrame:
    return m.orders.filter(is_valid() & (F.col("created_at") <= ts(as_of)) & F.col("customer_id").isNotNull())


def customer_spend_summary_raw(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    per = _valid_until(m, as_of).groupBy("customer_id").agg(
        F.sum("total_amount").alias("_spent"), F.count(F.lit(1)).alias("_orders"),
        F.min(utc_date("created_at")).alias("first_order_date"),
        F.max(utc_date("created_at")).alias("last_order_date"))
    joined = customers(m).join(per, "customer_id", "left")
    spent = F.coalesce(F.col("_spent").cast("double"), F.lit(0.0))
    orders = F.coalesce("_orders", F.lit(0).cast("bigint"))
    return joined.select("customer_id", "name", spent.alias("total_spent"), orders.alias("total_orders"),
                         F.when(orders > 0, spent / orders).otherwise(0.0).alias("avg_order_value"),
                         "first_order_date", "last_order_date")


def customer_spend_summary(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Lifetime valid spend, orders, AOV and first and last order dates per customer."""
    raw = customer_spend_summary_raw(m, as_of)
    return raw.select("customer_id", "name", round_even(F.col("total_spent"), 2).alias("total_spent"),
                      "total_orders", round_even(F.col("avg_order_value"), 2).alias("avg_order_value"),
                      "first_order_date", "last_order_date")


def customer_spend_growth(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Spend at ages 0-30 against ages 31-60, with growth, per customer."""
    aged = (_valid_until(m, as_of).filter(F.col("created_at") >= day_start(as_of, 60))
            .withColumn("age", F.datediff(day_of(as_of), utc_date("created_at")))
            .filter(F.col("age").between(0, 60)))
    per = aged.groupBy("customer_id").agg(
        F.sum(F.when(F.col("age") <= 30, F.col("total_amount"))).alias("_cur"),
        F.sum(F.when(F.col("age") > 30, F.col("total_amount"))).alias("_pri"))
    joined = customers(m).join(per, "customer_id", "left")
    cur = F.coalesce(F.col("_cur").cast("double"), F.lit(0.0))
    pri = F.coalesce(F.col("_pri").cast("double"), F.lit(0.0))
    return joined.select("customer_id", round_even(cur, 2).alias("current_period_spend"),
                         round_even(pri, 2).alias("prior_period_spend"),
                         round_even(growth_pct(cur, pri), 2).alias("growth_pct"))


def customer_spend_percentile(summary_raw: DataFrame) -> DataFrame:
    """Average-rank percentile of lifetime spend among all customers."""
    ranked = average_rank_percentile(summary_raw.select("customer_id", "total_spent"), "total_spent", "_pct")
    return ranked.select("customer_id", round_even(F.col("_pct"), 1).alias("spending_percentile"))


def customer_monthly_trend(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """Spend in each of the six calendar months ending with the as-of month, zero-filled."""
    as_of_day = day_of(as_of)
    first_month = F.add_months(F.trunc(as_of_day, "month"), -(MONTHS - 1))
    orders = (_valid_until(m, as_of)
              .filter(F.col("created_at") >= F.to_timestamp(first_month))
              .withColumn("_d", utc_date("created_at"))
              .filter((F.col("_d") >= first_month) & (F.col("_d") <= as_of_day)))
    sums = (orders.groupBy("customer_id", F.date_format("_d", "yyyy-MM").alias("month_label"))
            .agg(F.sum("total_amount").alias("_spend")))
    months = m.spark.range(MONTHS).select(
        F.date_format(F.add_months(F.trunc(as_of_day, "month"), -F.col("id").cast("int")), "yyyy-MM")
        .alias("month_label"))
    grid = customers(m).select("customer_id").crossJoin(F.broadcast(months))
    return (grid.join(sums, ["customer_id", "month_label"], "left")
            .select("customer_id", "month_label",
                    round_even(F.coalesce(F.col("_spend").cast("double"), F.lit(0.0)), 2).alias("spend")))


def customer_top_categories(m: Marketplace, n: int = 5) -> DataFrame:
    """Each customer's biggest sale-time categories as a share of all its line spend.

    The denominator includes lines without a category; those lines are then left out
    of the ranking. Empty text is shown as Uncategorized after ranking.
    """
    orders = m.orders.filter(is_valid() & F.col("customer_id").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id")
    lines = m.lines.join(orders, "order_id")
    per_cat = (lines.groupBy("customer_id", "category").agg(F.sum("subtotal").alias("_amount")))
    totals = per_cat.groupBy("customer_id").agg(F.sum("_amount").alias("_total"))
    named = per_cat.filter(F.col("category").isNotNull()).join(totals, "customer_id")
    ranked = top_n(named, ["customer_id"], [F.desc("_amount"), F.asc("category")], n)
    pct = F.when(F.col("_total") != 0, F.col("_amount").cast("double") / F.col("_total").cast("double") * 100.0) \
        .otherwise(0.0)
    return ranked.select("customer_id", F.col("rank").cast("int"),
                         F.when(F.col("category") == "", "Uncategorized").otherwise(F.col("category"))
                         .alias("category"),
                         round_even(F.col("_amount").cast("double"), 2).alias("amount"),
                         round_even(pct, 1).alias("pct"))


def customer_top_vendors(m: Marketplace, n: int = 5) -> DataFrame:
    """Each customer's vendors with the most lifetime valid spend, of any vendor status."""
    per = (m.orders.filter(is_valid() & F.col("customer_id").isNotNull())
           .groupBy("customer_id", "vendor_id").agg(F.sum("total_amount").alias("_amount")))
    ranked = top_n(per, ["customer_id"], [F.desc("_amount"), F.asc("vendor_id")], n)
    sellers = m.sellers.select(F.col("id").alias("vendor_id"), "business_name")
    return (ranked.join(sellers, "vendor_id", "left")
            .select("customer_id", F.col("rank").cast("int"), "vendor_id",
                    F.coalesce("business_name", F.lit("Unknown vendor")).alias("vendor_name"),
                    round_even(F.col("_amount").cast("double"), 2).alias("amount")))


def spend_context(summary_raw: DataFrame) -> DataFrame:
    """Customer count, mean and median lifetime spend, non-buyers included."""
    stats = summary_raw.agg(F.count(F.lit(1)).alias("customer_count"),
                            F.avg("total_spent").alias("_avg"))
    median = interpolated_quantiles(summary_raw, "total_spent", {"_median": 0.5})
    return (stats.crossJoin(median)
            .select("customer_count",
                    round_even(F.coalesce("_avg", F.lit(0.0)), 2).alias("avg_total_spent"),
                    round_even(F.coalesce("_median", F.lit(0.0)), 2).alias("median_total_spent")))


def customer_spend_profile(m: Marketplace, as_of=SNAPSHOT) -> DataFrame:
    """One nested profile per customer: summary, growth, percentile, trend, breakdowns."""
    raw = customer_spend_summary_raw(m, as_of)
    summary = customer_spend_summary(m, as_of)
    months = (customer_monthly_trend(m, as_of).groupBy("customer_id")
              .agg(F.sort_array(F.collect_list(F.struct("month_label", "spend"))).alias("monthly_trend")))
    cats = (customer_top_categories(m).groupBy("customer_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "category", "amount", "pct"))).alias("_c")))
    vends = (customer_top_vendors(m).groupBy("customer_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "vendor_id", "vendor_name", "amount"))).alias("_v")))
    joined = (summary.join(customer_spend_growth(m, as_of), "customer_id")
              .join(customer_spend_percentile(raw), "customer_id")
              .join(months, "customer_id", "left")
              .join(cats, "customer_id", "left")
              .join(vends, "customer_id", "left"))
    cat_t = "array<struct<category:string,amount:double,pct:double>>"
    ven_t = "array<struct<vendor_id:bigint,vendor_name:string,amount:double>>"
    category_breakdown = F.coalesce(F.transform(F.col("_c"), lambda s: F.struct(
        s["category"].alias("category"), s["amount"].alias("amount"), s["pct"].alias("pct"))),
        F.array().cast(cat_t))
    vendor_breakdown = F.coalesce(F.transform(F.col("_v"), lambda s: F.struct(
        s["vendor_id"].alias("vendor_id"), s["vendor_name"].alias("vendor_name"), s["amount"].alias("amount"))),
        F.array().cast(ven_t))
    return joined.select(
        "customer_id", "name", "total_spent", "total_orders", "avg_order_value", "first_order_date",
        "last_order_date", "current_period_spend", "prior_period_spend", "growth_pct", "spending_percentile",
        F.try_element_at(F.col("_c"), F.lit(1))["category"].alias("top_category"),
        "monthly_trend", category_breakdown.alias("category_breakdown"),
        vendor_breakdown.alias("vendor_breakdown"))


def spending_statement(profile: DataFrame) -> DataFrame:
    """Each profile flattened into numbered (section, metric, value) text rows."""
    def row(section, metric, value):
        return F.struct(F.lit(section).alias("section"), metric.alias("metric"), value.alias("value"))

    def num(c):
        return plain_number_text(F.col(c))

    summary = F.array(
        row("summary", F.lit("total_spent"), num("total_spent")),
        row("summary", F.lit("total_orders"), num("total_orders")),
        row("summary", F.lit("avg_order_value"), num("avg_order_value")),
        row("summary", F.lit("growth_pct_last_30d"), num("growth_pct")),
        row("summary", F.lit("spending_percentile"), num("spending_percentile")),
        row("summary", F.lit("top_category"), F.col("top_category")),
        row("summary", F.lit("first_order_date"), F.date_format("first_order_date", "yyyy-MM-dd")),
        row("summary", F.lit("last_order_date"), F.date_format("last_order_date", "yyyy-MM-dd")),
    )
    months = F.transform("monthly_trend", lambda s: row("monthly_trend", s["month_label"],
                                                        plain_number_text(s["spend"])))
    cats = F.transform("category_breakdown", lambda s: row("category_breakdown", s["category"],
                                                           plain_number_text(s["amount"])))
    vends = F.transform("vendor_breakdown", lambda s: row("vendor_breakdown", s["vendor_name"],
                                                          plain_number_text(s["amount"])))
    return (profile.select("customer_id", F.posexplode(F.concat(summary, months, cats, vends)))
            .select("customer_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col.section").alias("section"), F.col("col.metric").alias("metric"),
                    F.col("col.value").alias("value")))


_CUSTOMER_SPEND_BASE_SQL = """
WITH c AS (SELECT id AS customer_id, name FROM accounts WHERE role = 'customer'),
o AS (SELECT customer_id, total_amount, CAST(timezone('UTC', created_at) AS DATE) AS d
      FROM vendor_orders
      WHERE status <> 'cancelled' AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
        AND customer_id IS NOT NULL),
per AS (SELECT customer_id, SUM(total_amount) AS spent, COUNT(*) AS n, MIN(d) AS first_d, MAX(d) AS last_d
        FROM o GROUP BY 1),
s AS (SELECT c.customer_id, c.name, COALESCE(CAST(per.spent AS DOUBLE), 0.0) AS total_spent,
             COALESCE(per.n, 0) AS total_orders, per.first_d, per.last_d
      FROM c LEFT JOIN per ON per.customer_id = c.customer_id)
"""

CUSTOMER_SPEND_SUMMARY_SQL = _CUSTOMER_SPEND_BASE_SQL + """
SELECT customer_id, name, round_even(total_spent * 100, 0) / 100 AS total_spent, total_orders,
       round_even(CASE WHEN total_orders > 0 THEN total_spent / total_orders ELSE 0.0 END * 100, 0) / 100
         AS avg_order_value,
       first_d AS first_order_date, last_d AS last_order_date
FROM s
"""

CUSTOMER_SPEND_PERCENTILE_SQL = _CUSTOMER_SPEND_BASE_SQL + """
SELECT customer_id,
       round_even(100.0 * ((RANK() OVER (ORDER BY total_spent) - 1)
             + (COUNT(*) OVER (PARTITION BY total_spent) + 1) / 2.0) / COUNT(*) OVER () * 10, 0) / 10
         AS spending_percentile
FROM s
"""

SPEND_CONTEXT_SQL = _CUSTOMER_SPEND_BASE_SQL + """
SELECT COUNT(*) AS customer_count, round_even(COALESCE(AVG(total_spent), 0.0) * 100, 0) / 100 AS avg_total_spent,
       round_even(COALESCE(quantile_cont(total_spent, 0.5), 0.0) * 100, 0) / 100 AS median_total_spent
FROM s
"""

CUSTOMER_SPEND_GROWTH_SQL = """
WITH c AS (SELECT id AS customer_id FROM accounts WHERE role = 'customer'),
o AS (SELECT customer_id, total_amount,
             DATE '2025-07-01' - CAST(timezone('UTC', created_at) AS DATE) AS age
      FROM vendor_orders
      WHERE status <> 'cancelled' AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
per AS (SELECT customer_id,
               CAST(SUM(total_amount) FILTER (WHERE age BETWEEN 0 AND 30) AS DOUBLE) AS cur,
               CAST(SUM(total_amount) FILTER (WHERE age BETWEEN 31 AND 60) AS DOUBLE) AS pri
        FROM o GROUP BY 1),
g AS (SELECT c.customer_id, COALESCE(cur, 0.0) AS cur, COALESCE(pri, 0.0) AS pri
      FROM c LEFT JOIN per ON per.customer_id = c.customer_id)
SELECT customer_id, round_even(cur * 100, 0) / 100 AS current_period_spend,
       round_even(pri * 100, 0) / 100 AS prior_period_spend,
       round_even(CASE WHEN pri > 0 THEN (cur - pri) / pri * 100.0 WHEN cur > 0 THEN 100.0 ELSE 0.0 END
                  * 100, 0) / 100 AS growth_pct
FROM g
"""

CUSTOMER_MONTHLY_TREND_SQL = """
WITH c AS (SELECT id AS customer_id FROM accounts WHERE role = 'customer'),
months AS (SELECT strftime(DATE '2025-07-01' - to_months(CAST(k AS INTEGER)), '%Y-%m') AS month_label
           FROM range(6) t(k)),
o AS (SELECT customer_id, total_amount, CAST(timezone('UTC', created_at) AS DATE) AS d
      FROM vendor_orders
      WHERE status <> 'cancelled' AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
sums AS (SELECT customer_id, strftime(d, '%Y-%m') AS month_label, SUM(total_amount) AS spend
         FROM o WHERE d >= DATE '2025-02-01' AND d <= DATE '2025-07-01' GROUP BY 1, 2)
SELECT c.customer_id, m.month_label,
       round_even(COALESCE(CAST(s.spend AS DOUBLE), 0.0) * 100, 0) / 100 AS spend
FROM c CROSS JOIN months m
LEFT JOIN sums s ON s.customer_id = c.customer_id AND s.month_label = m.month_label
"""

CUSTOMER_TOP_CATEGORIES_SQL = """
WITH l AS (
  SELECT o.customer_id, l.category, l.subtotal
  FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
  WHERE o.status <> 'cancelled' AND o.customer_id IS NOT NULL),
per AS (SELECT customer_id, category, SUM(subtotal) AS amount FROM l GROUP BY 1, 2),
tot AS (SELECT customer_id, SUM(amount) AS total FROM per GROUP BY 1),
r AS (SELECT per.*, tot.total,
             ROW_NUMBER() OVER (PARTITION BY per.customer_id ORDER BY amount DESC, category COLLATE C) AS rank
      FROM per JOIN tot USING (customer_id) WHERE category IS NOT NULL)
SELECT customer_id, CAST(rank AS INTEGER) AS rank,
       CASE WHEN category = '' THEN 'Uncategorized' ELSE category END AS category,
       round_even(CAST(amount AS DOUBLE) * 100, 0) / 100 AS amount,
       round_even(CASE WHEN total <> 0 THEN CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 ELSE 0.0 END
                  * 10, 0) / 10 AS pct
FROM r WHERE rank <= 5
"""

CUSTOMER_TOP_VENDORS_SQL = """
WITH per AS (
  SELECT customer_id, vendor_id, SUM(total_amount) AS amount
  FROM vendor_orders WHERE status <> 'cancelled' AND customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY amount DESC, vendor_id) AS rank FROM per)
SELECT r.customer_id, CAST(r.rank AS INTEGER) AS rank, r.vendor_id,
       COALESCE(s.business_name, 'Unknown vendor') AS vendor_name,
       round_even(CAST(r.amount AS DOUBLE) * 100, 0) / 100 AS amount
FROM r LEFT JOIN sellers s ON s.id = r.vendor_id
WHERE r.rank <= 5
"""
