"""Executive dashboard panels: KPIs, daily trend, category share, best sellers,
best vendors, the transaction explorer and the category filter choices.

Every panel takes a date range ``start <= created_at <= end`` (timestamps) and,
where it applies, one sale-time category compared exactly. With a category the
order-level panels join orders to their matching lines, so an order's amounts
count once per matching line while the distinct counts stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.common import global_top_n, is_valid, money_sum, round_half_up, ts, utc_date
from marketlens.sources.tables import Marketplace

DEFAULT_START = "2025-06-01 00:00:00"
DEFAULT_END = "2025-07-01 00:00:00"


def _in_range(m: Marketplace, start, end) -> DataFrame:
    orders = m.orders
    cond = ts(end) >= F.col("created_at")
    if start is not None:
        cond = cond & (F.col("created_at") >= ts(start))
    return orders.filter(cond)


def selected_orders(m: Marketplace, start=DEFAULT_START, end=DEFAULT_END,
                    category: str | None = None, dedupe_orders: bool = False) -> DataFrame:
    """Valid orders in range; with a category, one row per matching line (or per
    order with ``dedupe_orders``)."""
    orders = _in_range(m, start, end).filter(is_valid())
    if category is None:
        return orders
    hits = m.lines.filter(F.col("category") == F.lit(category)).select(F.col("order_id").alias("_oid"))
    if dedupe_orders:
        return orders.join(hits, orders.id == hits._oid, "left_semi")
    return orders.join(hits, orders.id == hits._oid, "inner").drop("_oid")


def selected_lines(m: Marketplace, start=DEFAULT_START, end=DEFAULT_END,
                   category: str | None = None) -> DataFrame:
    """Lines of valid orders in range, optionally of one category."""
    orders = _in_range(m, start, end).filter(is_valid()).select(F.col("id").alias("order_id"))
    lines = m.lines
    if category is not None:
        lines = lines.filter(F.col("category") == F.lit(category))
    return lines.join(orders, "order_id")


def kpi_summary(m: Marketplace, start=DEFAULT_START, end=DEFAULT_END,
                category: str | None = None, dedupe_orders: bool = False) -> DataFrame:
    """Six headline figures; one row, zeros when nothing is selected.

    With a category, an order's amounts count once per matching line, as the
    dashboard shows them; ``dedupe_orders`` counts each matching order once.
    """
    rows = selected_orders(m, start, end, category, dedupe_orders)
    return rows.agg(
        money_sum("total_amount").alias("total_gmv"),
        money_sum("commission_amount").alias("total_commission"),
        F.count_distinct("id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("vendor_id").alias("total_vendors"),
        F.coalesce(round_half_up(F.avg("total_amount"), 2), F.lit(0.0)).alias("avg_order_value"),
    )


KPI_SUMMARY_SQL = """
SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_gmv,
       CAST(COALESCE(SUM(commission_amount), 0) AS DECIMAL(20,2)) AS total_commission,
       COUNT(DISTINCT id) AS total_orders,
       COUNT(DISTINCT customer_id) AS unique_customers,
       COUNT(DISTINCT vendor_id) AS total_vendors,
       CAST(COALESCE(ROUND(AVG(total_amount), 2), 0) AS DOUBLE) AS avg_order_value
FROM vendor_orders
WHERE status <> 'cancelled'
  AND created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
  AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""


def daily_trend(m: Marketplace, start=DEFAULT_START, end=DEFAULT_END,
                category: str | None = None) -> DataFrame:
    """Per UTC day with orders: GMV, commission and distinct orders."""
    rows = selected_orders(m, start, end, category)
    return (rows.groupBy(utc_date("created_at").alias("day"))
            .agg(money_sum("total_amount").alias("gmv"),
                 money_sum("commission_amount").alias("commission"),
                 F.count_distinct("id").alias("orders")))


DAILY_TREND_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS gmv,
       CAST(SUM(commission_amount) AS DECIMAL(20,2)) AS commission,
       COUNT(DISTINCT id) AS orders
FROM vendor_orders
WHERE status <> 'cancelled'
  AND created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
  AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY 1
"""


def category_share(m: Marketplace, start=DEFAULT_START, end=DEFAULT_END,
                   category: str | None = None) -> DataFrame:
    """Line revenue, units and orders by sale-time category, with percent share."""
    lines = selected_lines(m, start, end, category)
    grouped = (lines.groupBy(F.coalesce("category", F.lit("Uncategorized")).alias("category"))
               .agg(money_sum("subtotal").alias("revenue"),
                    F.sum("quantity").cast("bigint").alias("units_sold"),
                    F.count_distinct("order_id").alias("order_count")))
    total = grouped.agg(F.sum("revenue").alias("_total"))
    # One-row total: a broadcast of a single row, not a data-sized cross join.
    return (grouped.crossJoin(F.broadcast(total))
            .withColumn("share_pct", F.when(F.col("_total") > 0,
                                            F.col("revenue").cast("double") * 100.0
                                            / F.col("_total").cast("double")).otherwise(0.0))
            .drop("_total"))


CATEGORY_SHARE_SQL = """
WITH g AS (
  SELECT COALESCE(l.category, 'Uncategorized') AS category,
         SUM(l.subtotal) AS revenue, SUM(l.quantity) AS units_sold,
         COUNT(DISTINCT l.order_id) AS order_count
  FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
  WHERE o.status <> 'cancelled'
    AND o.created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
    AND o.created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY 1)
SELECT category, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(units_sold AS BIGINT) AS units_sold,
       order_count,
       CASE WHEN SUM(revenue) OVER () > 0
            THEN CAST(revenue AS DOUBLE) * 100.0 / CAST(SUM(revenue) OVER () AS DOUBLE)
            ELSE 0.0 END AS share_pct
FROM g
"""


def top_products(m: Marketplace, start=DEFAULT_START, end=DEFAULT_END,
                 category: str | None = None, n: int = 10) -> DataFrame:
    """Best sellers by revenue, grouped by sale-time name and category (null as General)."""
    lines = selected_lines(m, start, end, category)
    grouped = (lines.groupBy("product_name",
                             F.coalesce("category", F.lit("General")).alias("category"))
               .agg(money_sum("subtotal").alias("revenue"),
                    F.sum("quantity").cast("bigint").alias("units_sold"),
                    F.count_distinct("order_id").alias("order_count")))
    top = global_top_n(grouped, [F.desc("revenue"), F.asc("product_name"), F.asc("category")], n)
    return top.select("rank", "product_name", "category", "revenue", "units_sold", "order_count")


TOP_PRODUCTS_SQL = """
WITH g AS (
  SELECT l.product_name, COALESCE(l.category, 'General') AS category,
         CAST(SUM(l.subtotal) AS DECIMAL(20,2)) AS revenue,
         CAST(SUM(l.quantity) AS BIGINT) AS units_sold,
         COUNT(DISTINCT l.order_id) AS order_count
  FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
  WHERE o.status <> 'cancelled'
    AND o.created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
    AND o.created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_name COLLATE C, category COLLATE C) AS INTEGER) AS rank,
       product_name, category, revenue, units_sold, order_count
FROM g
ORDER BY rank
LIMIT 10
"""


def top_vendors(m: Marketplace, start=DEFAULT_START, end=DEFAULT_END, n: int = 8) -> DataFrame:
    """Best vendors by GMV, grouped by business name (sellers sharing a name merge)."""
    orders = _in_range(m, start, end).filter(is_valid())
    sellers = m.sellers.select(F.col("id").alias("vendor_id"), "business_name")
    grouped = (orders.join(sellers, "vendor_id")
               .groupBy("business_name")
               .agg(F.count_distinct("id").alias("orders"),
                    money_sum("total_amount").alias("total_gmv"),
                    money_sum("commission_amount").alias("commission_paid")))
    top = global_top_n(grouped, [F.desc("total_gmv"), F.asc("business_name")], n)
    return top.select("rank", "business_name", "orders", "total_gmv", "commission_paid")


TOP_VENDORS_SQL = """
WITH g AS (
  SELECT s.business_name, COUNT(DISTINCT o.id) AS orders,
         CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS total_gmv,
         CAST(SUM(o.commission_amount) AS DECIMAL(20,2)) AS commission_paid
  FROM vendor_orders o JOIN sellers s ON s.id = o.vendor_id
  WHERE o.status <> 'cancelled'
    AND o.created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
    AND o.created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_gmv DESC, business_name COLLATE C) AS INTEGER) AS rank,
       business_name, orders, total_gmv, commission_paid
FROM g ORDER BY rank LIMIT 8
"""


def transaction_explorer(m: Marketplace, start=DEFAULT_START, end=DEFAULT_END,
                         category: str | None = None, n: int = 50) -> DataFrame:
    """The newest orders of any status, each once, with customer and vendor names."""
    orders = _in_range(m, start, end)
    if category is not None:
        hits = m.lines.filter(F.col("category") == F.lit(category)).select(F.col("order_id").alias("_oid"))
        orders = orders.join(hits, orders.id == hits._oid, "left_semi")
    newest = orders.orderBy(F.desc("created_at"), F.asc("id")).limit(n)
    return _with_names(m, newest).select(*TRANSACTION_COLUMNS)


TRANSACTION_COLUMNS = ["order_id", "order_time", "customer", "vendor", "status", "amount", "commission"]


def _with_names(m: Marketplace, newest: DataFrame) -> DataFrame:
    """Orders as the transaction explorer shows them, beside their own columns."""
    customers = m.accounts.select(F.col("id").alias("_cid"), F.col("name").alias("_cname"))
    sellers = m.sellers.select(F.col("id").alias("_vid"), F.col("business_name").alias("_vname"))
    joined = (newest.join(customers, newest.customer_id == customers._cid, "left")
              .join(sellers, newest.vendor_id == sellers._vid, "left"))
    rounded = F.date_trunc("second", F.col("created_at") + F.expr("INTERVAL 500 MILLISECONDS"))
    return joined.withColumns({
        "order_id": F.col("id"),
        "order_time": rounded,
        "customer": F.coalesce("_cname", F.lit("Customer")),
        "vendor": F.coalesce("_vname", F.lit("Vendor")),
        "amount": F.col("total_amount"),
        "commission": F.col("commission_amount"),
    })


TRANSACTION_EXPLORER_SQL = """
WITH newest AS (
  SELECT * FROM vendor_orders
  WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
    AND created_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  ORDER BY created_at DESC, id LIMIT 50)
SELECT o.id AS order_id,
       date_trunc('second', timezone('UTC', o.created_at) + INTERVAL 500 MILLISECOND) AS order_time,
       COALESCE(a.name, 'Customer') AS customer,
       COALESCE(s.business_name, 'Vendor') AS vendor,
       o.status, o.total_amount AS amount, o.commission_amount AS commission
FROM newest o
LEFT JOIN accounts a ON a.id = o.customer_id
LEFT JOIN sellers s ON s.id = o.vendor_id
"""


def category_options(m: Marketplace) -> DataFrame:
    """Distinct non-null product categories, sorted in code-point order."""
    return (m.products.select("category").filter(F.col("category").isNotNull())
            .distinct().orderBy(F.col("category").cast("binary")))


CATEGORY_OPTIONS_SQL = """
SELECT DISTINCT category FROM products WHERE category IS NOT NULL ORDER BY category COLLATE C
"""


def category_pages(m: Marketplace, start=DEFAULT_START, end=DEFAULT_END, n_products: int = 10,
                   n_transactions: int = 50) -> DataFrame:
    """The dashboard's page for every category choice: headline figures, trend, best sellers, newest orders.

    Each part equals the panel of that name for the category; a category without sales has
    zeros and empty lists. Lines are first summed for each order and category, so a category
    that holds most sales is aggregated in parallel, and only the top rows of each category
    are brought together.
    """
    held = (m.lines.filter(F.col("category").isNotNull()).groupBy("category", "order_id")
            .agg(F.count(F.lit(1)).alias("_lines"), F.sum("subtotal").alias("_revenue"),
                 F.sum("quantity").alias("_units")))
    orders = _in_range(m, start, end).join(held, F.col("id") == F.col("order_id")).drop("order_id")
    valid = orders.filter(is_valid())

    def per_line(amount: str):
        return F.col(amount) * F.col("_lines").cast("decimal(10,0)")

    counted = F.sum(F.when(F.col("total_amount").isNotNull(), F.col("_lines")))
    mean = (F.sum(per_line("total_amount")) / counted).cast("decimal(14,6)")
    figures = valid.groupBy("category").agg(
        money_sum(per_line("total_amount")).alias("total_gmv"),
        money_sum(per_line("commission_amount")).alias("total_commission"),
        F.count_distinct("id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("vendor_id").alias("total_vendors"),
        F.coalesce(round_half_up(mean, 2), F.lit(0.0)).alias("avg_order_value"),
        money_sum("_revenue").alias("revenue"),
        F.sum("_units").cast("bigint").alias("units_sold"))

    days = (valid.groupBy("category", utc_date("created_at").alias("day"))
            .agg(money_sum(per_line("total_amount")).alias("gmv"),
                 money_sum(per_line("commission_amount")).alias("commission"),
                 F.count_distinct("id").alias("orders")))
    trend = days.groupBy("category").agg(
        F.sort_array(F.collect_list(F.struct("day", "gmv", "commission", "orders"))).alias("daily_trend"))

    sold = (selected_lines(m, start, end).filter(F.col("category").isNotNull()).groupBy("category", "product_name")
            .agg(money_sum("subtotal").alias("revenue"), F.sum("quantity").cast("bigint").alias("units_sold"),
                 F.count_distinct("order_id").alias("order_count")))
    best = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_name"))
    products = (sold.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n_products)
                .groupBy("category").agg(F.sort_array(F.collect_list(F.struct(
                    "rank", "product_name", "revenue", "units_sold", "order_count"))).alias("top_products")))

    newest = Window.partitionBy("category").orderBy(F.desc("created_at"), F.asc("id"))
    recent = orders.withColumn("_place", F.row_number().over(newest)).filter(F.col("_place") <= n_transactions)
    shown = F.struct("_place", F.struct(*TRANSACTION_COLUMNS).alias("order"))
    transactions = (_with_names(m, recent).groupBy("category")
                    .agg(F.sort_array(F.collect_list(shown))["order"].alias("transactions")))

    pages = category_options(m)
    for part in (figures, trend, products, transactions):
        pages = pages.join(part, "category", "left")
    lists = {name: F.coalesce(name, F.array().cast(pages.schema[name].dataType))
             for name in ("daily_trend", "top_products", "transactions")}
    return pages.fillna(0).withColumns(lists)
