"""Catalogue, basket and order views for every shopper and vendor at once:
product search, allowed categories, the vendor directory and storefronts,
catalogues, order histories and queues, carts, wishlists and basket flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.common import global_top_n, top_n
from marketlens.operators.recommend import sellable_products
from marketlens.sources.tables import Marketplace

# Fulfilment steps of an order, in order; cancelled is step -1.
ORDER_STEPS = ("pending", "confirmed", "shipped", "delivered")
NEXT_STATUS = {"pending": "confirmed", "confirmed": "shipped", "shipped": "delivered"}


def product_search(m: Marketplace, category: str | None = None, search: str | None = None,
                   vendor_id: int | None = None, n: int = 100) -> DataFrame:
    """Newest sellable products matching an exact category, a case-insensitive name
    pattern (``%`` and ``_`` stay wildcards) and a vendor, with vendor name and logo."""
    sellers = m.sellers.select(F.col("id").alias("vendor_id"), F.col("logo_url").alias("vendor_logo_url"))
    rows = (sellable_products(m).join(sellers, "vendor_id")
            .join(m.products.select(F.col("id").alias("product_id"), "stock_quantity"), "product_id"))
    if category is not None:
        rows = rows.filter(F.col("category") == F.lit(category))
    if search is not None:
        rows = rows.filter(F.lower("name").like(F.concat(F.lit("%"), F.lower(F.lit(search)), F.lit("%"))))
    if vendor_id is not None:
        rows = rows.filter(F.col("vendor_id") == F.lit(vendor_id))
    top = global_top_n(rows, [F.desc("created_at"), F.asc("product_id")], n)
    return top.select("rank", F.col("product_id").alias("id"), "name", "category", "price", "stock_quantity",
                      "created_at", "vendor_id", "vendor_name", "vendor_logo_url")


PRODUCT_SEARCH_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.created_at DESC, p.id) AS INTEGER) AS rank, p.id, p.name, p.category,
       p.price, p.stock_quantity, timezone('UTC', p.created_at) AS created_at, p.vendor_id,
       s.business_name AS vendor_name, s.logo_url AS vendor_logo_url
FROM products p JOIN sellers s ON s.id = p.vendor_id
WHERE p.status = 'active' AND s.status = 'approved'
ORDER BY rank LIMIT 100
"""


def allowed_categories(m: Marketplace) -> DataFrame:
    """The comma-separated allowed-category setting as rows, pieces kept exactly."""
    setting = m.settings.filter(F.col("key") == "allowed_categories")
    return setting.select(F.posexplode(F.split(F.col("value"), ",", -1))).select(
        F.col("pos").cast("int").alias("position"), F.col("col").alias("category"))


ALLOWED_CATEGORIES_SQL = """
SELECT CAST(u.pos - 1 AS INTEGER) AS position, u.category
FROM marketplace_settings s,
     LATERAL (SELECT generate_subscripts(string_split(s.value, ','), 1) AS pos,
                     unnest(string_split(s.value, ',')) AS category) u
WHERE s.key = 'allowed_categories'
"""


def vendor_directory(m: Marketplace, status: str | None = None) -> DataFrame:
    """Sellers with their owner accounts' names and emails, newest first."""
    sellers = m.sellers if status is None else m.sellers.filter(F.col("status") == F.lit(status))
    owners = m.accounts.select(F.col("id").alias("user_id"), F.col("name").alias("owner_name"),
                               F.col("email").alias("owner_email"))
    return (sellers.join(owners, "user_id")
            .select("id", "business_name", "status", "commission_rate", "categories", "applied_at",
                    "created_at", "owner_name", "owner_email")
            .orderBy(F.desc("created_at"), F.asc("id")))


VENDOR_DIRECTORY_SQL = """
SELECT s.id, s.business_name, s.status, s.commission_rate, s.categories, timezone('UTC', s.applied_at) AS applied_at,
       timezone('UTC', s.created_at) AS created_at, a.name AS owner_name, a.email AS owner_email
FROM sellers s JOIN accounts a ON a.id = s.user_id
"""


def _newest_first(struct_cols: list[str]):
    """Sort key that orders structs by created_at descending, then id ascending."""
    return F.struct((-F.unix_micros("created_at")).alias("_k1"), F.col("id").alias("_k2"),
                    *[F.col(c) for c in struct_cols])


def vendor_storefronts(m: Marketplace) -> DataFrame:
    """Approved vendors' public profiles with their active products, newest first."""
    fields = ["id", "name", "price", "category", "stock_quantity", "created_at"]
    products = (m.products.filter(F.col("status") == "active")
                .groupBy("vendor_id")
                .agg(F.sort_array(F.collect_list(_newest_first(fields))).alias("_p")))
    item_t = ("array<struct<id:bigint,name:string,price:decimal(10,2),category:string,"
              "stock_quantity:int,created_at:timestamp>>")
    sellers = m.sellers.filter(F.col("status") == "approved")
    joined = sellers.join(products, sellers.id == products.vendor_id, "left")
    items = F.transform("_p", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return joined.select("id", "business_name", "business_description", "categories", "logo_url",
                         F.coalesce(items, F.array().cast(item_t)).alias("products"))


def vendor_catalog(m: Marketplace, vendor_ids: list[int] | DataFrame | None = None) -> DataFrame:
    """The given vendors' products of any status, ranked newest first per vendor."""
    products = m.products
    if isinstance(vendor_ids, DataFrame):
        products = products.join(vendor_ids.select(F.col(vendor_ids.columns[0]).alias("vendor_id")),
                                 "vendor_id", "left_semi")
    elif vendor_ids is not None:
        products = products.filter(F.col("vendor_id").isin(list(vendor_ids)))
    ranked = top_n(products, ["vendor_id"], [F.desc("created_at"), F.asc("id")], 2 ** 31 - 1)
    return ranked.select("vendor_id", F.col("rank").cast("int"), "id", "name", "category", "price",
                         "stock_quantity", "status", "created_at")


VENDOR_CATALOG_SQL = """
SELECT vendor_id, CAST(ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY created_at DESC, id) AS INTEGER) AS rank,
       id, name, category, price, stock_quantity, status, timezone('UTC', created_at) AS created_at
FROM products
"""


def _lines_by_order(m: Marketplace, fields: list[str]) -> DataFrame:
    return (m.lines.groupBy("order_id")
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_items")))


def customer_order_history(m: Marketplace) -> DataFrame:
    """Every order of a known customer with nested lines, vendor name and progress step."""
    fields = ["id", "product_id", "product_name", "category", "quantity", "unit_price", "subtotal"]
    item_t = ("array<struct<id:bigint,product_id:bigint,product_name:string,category:string,quantity:int,"
              "unit_price:decimal(10,2),subtotal:decimal(10,2)>>")
    orders = m.orders.filter(F.col("customer_id").isNotNull())
    lines = _lines_by_order(m, fields)
    sellers = m.sellers.select(F.col("id").alias("vendor_id"), F.col("business_name").alias("vendor_name"))
    steps = F.create_map(*[x for i, s in enumerate(ORDER_STEPS) for x in (F.lit(s), F.lit(i))],
                         F.lit("cancelled"), F.lit(-1))
    return (orders.join(lines, orders.id == lines.order_id, "left").join(sellers, "vendor_id", "left")
            .select("id", "customer_id", "vendor_id", "vendor_name", "status",
                    F.try_element_at(steps, F.col("status")).cast("int").alias("step_index"),
                    "total_amount", "created_at",
                    F.coalesce(F.col("_items"), F.array().cast(item_t)).cast(item_t).alias("items")))


def vendor_order_queue(m: Marketplace, n: int = 100) -> DataFrame:
    """Each vendor's newest orders with their lines and the next fulfilment step."""
    fields = ["id", "product_id", "product_name", "quantity", "unit_price", "subtotal"]
    item_t = ("array<struct<id:bigint,product_id:bigint,product_name:string,quantity:int,"
              "unit_price:decimal(10,2),subtotal:decimal(10,2)>>")
    newest = top_n(m.orders, ["vendor_id"], [F.desc("created_at"), F.asc("id")], n)
    lines = _lines_by_order(m, fields)
    following = F.create_map(*[x for k, v in NEXT_STATUS.items() for x in (F.lit(k), F.lit(v))])
    return (newest.join(lines, newest.id == lines.order_id, "left")
            .select("vendor_id", F.col("rank").cast("int"), "id", "customer_id", "status",
                    F.try_element_at(following, F.col("status")).alias("next_status"),
                    "total_amount", "created_at",
                    F.coalesce(F.col("_items"), F.array().cast(item_t)).cast(item_t).alias("items")))


def cart_contents(m: Marketplace, carts: DataFrame | None = None) -> DataFrame:
    """Every cart at current prices: items, units, total and its distinct vendors."""
    carts = carts if carts is not None else m.cart_items
    products = m.products.select(F.col("id").alias("product_id"), "name", "price", "vendor_id")
    sellers = m.sellers.select(F.col("id").alias("vendor_id"), "business_name")
    rows = (carts.select("customer_id", "product_id", "quantity", "created_at")
            .join(products, "product_id").join(sellers, "vendor_id")
            .withColumn("line_total", (F.col("price") * F.col("quantity")).cast("decimal(20,2)")))
    per = rows.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "product_id", "name", "price", "quantity",
                                             "line_total"))).alias("_items"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast("decimal(20,2)").alias("total"),
        F.sort_array(F.collect_set("business_name")).alias("vendor_names"))
    return per.select("customer_id", F.transform("_items", lambda s: F.struct(
        s["product_id"].alias("product_id"), s["name"].alias("name"), s["price"].alias("price"),
        s["quantity"].alias("quantity"), s["line_total"].alias("line_total"))).alias("items"),
        "units", "total", "vendor_names")


def wishlist_contents(m: Marketplace) -> DataFrame:
    """Every wishlist entry with its product and vendor."""
    products = m.products.select(F.col("id").alias("product_id"), "name", "price", "category", "status",
                                 "vendor_id")
    sellers = m.sellers.select(F.col("id").alias("vendor_id"), F.col("business_name").alias("vendor_name"))
    return (m.wishlist_items.join(products, "product_id").join(sellers, "vendor_id")
            .select(F.col("id").alias("wishlist_item_id"), "customer_id", "product_id", "name", "price",
                    "category", "status", "vendor_name", F.col("created_at").alias("added_at")))


WISHLIST_CONTENTS_SQL = """
SELECT w.id AS wishlist_item_id, w.customer_id, p.id AS product_id, p.name, p.price, p.category, p.status,
       s.business_name AS vendor_name, timezone('UTC', w.created_at) AS added_at
FROM wishlist_items w JOIN products p ON p.id = w.product_id JOIN sellers s ON s.id = p.vendor_id
"""


def basket_flags(m: Marketplace, pairs: DataFrame | None = None) -> DataFrame:
    """Marks (customer, product) pairs already in a cart or a wishlist; by default the
    distinct pairs seen in the event feed."""
    if pairs is None:
        pairs = (m.events.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
                 .select("customer_id", "product_id").distinct())
    cart = m.cart_items.select("customer_id", "product_id").distinct().withColumn("in_cart", F.lit(True))
    wish = m.wishlist_items.select("customer_id", "product_id").distinct().withColumn("in_wishlist", F.lit(True))
    return (pairs.join(cart, ["customer_id", "product_id"], "left")
            .join(wish, ["customer_id", "product_id"], "left")
            .select("customer_id", "product_id", F.coalesce("in_cart", F.lit(False)).alias("in_cart"),
                    F.coalesce("in_wishlist", F.lit(False)).alias("in_wishlist")))


BASKET_FLAGS_SQL = """
WITH pairs AS (SELECT DISTINCT customer_id, product_id FROM customer_events
               WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
SELECT p.customer_id, p.product_id,
       EXISTS (SELECT 1 FROM cart_items c WHERE c.customer_id = p.customer_id AND c.product_id = p.product_id)
         AS in_cart,
       EXISTS (SELECT 1 FROM wishlist_items w WHERE w.customer_id = p.customer_id AND w.product_id = p.product_id)
         AS in_wishlist
FROM pairs p
"""
