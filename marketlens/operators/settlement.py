"""What each vendor is owed by month, and how fast it fulfils its orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import is_valid, quantiles_by_group
from marketlens.operators.platform import money_sum_when
from marketlens.sources.tables import Marketplace


def orders_with_line_totals(m: Marketplace) -> DataFrame:
    """Every order with ``lines_amount``, the sum of its lines, 0 without any."""
    lines = m.lines.groupBy(F.col("order_id").alias("id")).agg(F.sum("subtotal").alias("_lines"))
    return (m.orders.join(lines, "id", "left")
            .withColumn("lines_amount", F.coalesce("_lines", F.lit(0)).cast("decimal(20,2)")).drop("_lines"))


def mismatched_orders(orders: DataFrame) -> DataFrame:
    """Valid orders whose total differs from their lines, with both amounts."""
    return (orders.filter(is_valid() & (F.col("total_amount") != F.col("lines_amount")))
            .select("id", "vendor_id", "created_at", "total_amount", "lines_amount"))


def vendor_settlement(orders: DataFrame) -> DataFrame:
    """Sales, commission and earnings of each vendor and month, from orders with their line totals."""
    valid, delivered = is_valid(), F.col("status") == "delivered"
    return orders.groupBy("vendor_id", F.to_date(F.date_trunc("month", "created_at")).alias("month")).agg(
        F.count_if(valid).alias("orders"), money_sum_when("total_amount", valid).alias("gross_sales"),
        money_sum_when("commission_amount", valid).alias("commission"),
        money_sum_when("vendor_earning", valid).alias("earnings"),
        money_sum_when("vendor_earning", delivered).alias("delivered_earnings"),
        F.count_if(~valid).alias("cancelled_orders"),
        F.count_if(valid & (F.col("total_amount") != F.col("lines_amount"))).alias("mismatched_orders"))


VENDOR_SETTLEMENT_SQL = """
WITH l AS (SELECT order_id, SUM(subtotal) AS s FROM order_lines GROUP BY 1),
o AS (SELECT o.*, COALESCE(s, 0) AS s, status <> 'cancelled' AS ok FROM vendor_orders o LEFT JOIN l ON l.order_id = o.id)
SELECT vendor_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, COUNT(*) FILTER (WHERE ok) AS orders,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE ok), 0) AS DECIMAL(20,2)) AS gross_sales,
       CAST(COALESCE(SUM(commission_amount) FILTER (WHERE ok), 0) AS DECIMAL(20,2)) AS commission,
       CAST(COALESCE(SUM(vendor_earning) FILTER (WHERE ok), 0) AS DECIMAL(20,2)) AS earnings,
       CAST(COALESCE(SUM(vendor_earning) FILTER (WHERE status = 'delivered'), 0) AS DECIMAL(20,2)) AS delivered_earnings,
       COUNT(*) FILTER (WHERE NOT ok) AS cancelled_orders, COUNT(*) FILTER (WHERE ok AND total_amount <> s) AS mismatched_orders
FROM o GROUP BY 1, 2
"""


def vendor_fulfilment_times(m: Marketplace) -> DataFrame:
    """Each vendor's median hours to confirm, ship and deliver, and its share of cancelled orders.

    Medians are exact and read from distributed counts, so a vendor with a third of all orders
    never meets in one task. An order without both times of a step is left out of that step.
    """
    def hours(start: str, end: str) -> F.Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 3_600_000_000

    steps = {"confirm_hours": hours("placed_at", "confirmed_at"), "ship_hours": hours("confirmed_at", "shipped_at"),
             "deliver_hours": hours("shipped_at", "delivered_at")}
    medians = quantiles_by_group(m.orders.select("vendor_id", *[c.alias(f"_{name}") for name, c in steps.items()]),
                                 "vendor_id", {f"_{name}": {name: 0.5} for name in steps})
    counts = m.orders.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("orders"), (
        F.lit(100.0) * F.count_if(F.col("status") == "cancelled") / F.count(F.lit(1))).alias("cancelled_pct"))
    return counts.join(medians, "vendor_id", "left").select("vendor_id", "orders", "cancelled_pct", *steps)


VENDOR_FULFILMENT_TIMES_SQL = """
SELECT vendor_id, COUNT(*) AS orders, 100.0 * COUNT(*) FILTER (WHERE status = 'cancelled') / COUNT(*) AS cancelled_pct,
       quantile_cont((epoch_us(confirmed_at) - epoch_us(placed_at)) / 3.6e9, 0.5) AS confirm_hours,
       quantile_cont((epoch_us(shipped_at) - epoch_us(confirmed_at)) / 3.6e9, 0.5) AS ship_hours,
       quantile_cont((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9, 0.5) AS deliver_hours
FROM vendor_orders GROUP BY 1
"""
