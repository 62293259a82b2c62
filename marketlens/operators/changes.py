"""Batch change processing: carts, wishlists, checkouts, stock, order status,
catalogue and seller patches, sign-ups, deletions and the shopper event log.

Requests arrive as tables and are applied in ``(requested_at, request_id)`` order,
as if each were handled alone. Redelivered copies (same request id) count once.
Each function returns the next state as new DataFrames; callers write them to
new paths.

How the serial order is kept without a serial loop:

* Requests that touch one key (a cart row, a wishlist row, an order) fold over
  that key's time-sorted requests with ``aggregate``, which runs in the JVM.
* Checkouts compete for stock across customers. They are resolved in rounds:
  the running demand of every still-possible checkout is summed per resource (a
  product's stock, or a customer's cart, which one accepted checkout empties).
  A checkout within every resource is certainly accepted, because demand only
  falls as others are rejected. A checkout that no longer fits beside the certain
  ones is certainly rejected. The few claims that stay open are taken in order.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import stored
from marketlens.sources.tables import DOMAINS, Marketplace

CART_ACTIONS = ("cart_add", "cart_set", "cart_remove")
WISHLIST_ACTIONS = ("wishlist_add", "wishlist_remove")
SELLER_STATUSES = DOMAINS["sellers"]["status"]
FULFILMENT = ("pending", "confirmed", "shipped", "delivered")


def once(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Redelivered copies share their id and are identical: keep one of each."""
    return requests.dropDuplicates([key])


def _sorted_ops(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("requested_at", "request_id", *fields))).alias("_ops"))


# ---------------------------------------------------------------- carts

_CART_STATE = ("struct<exists:boolean,quantity:int,created_at:timestamp,updated_at:timestamp,"
               "log:array<struct<request_id:bigint,ok:boolean,reason:string>>>")


def _cart_step(acc, r):
    exists, qty = acc["exists"], acc["quantity"]
    act = r["action"]
    is_add, is_set, is_rem = act == "cart_add", act == "cart_set", act == "cart_remove"
    add_q = F.coalesce(r["quantity"], F.lit(1))
    added = F.when(exists, qty + add_q).otherwise(add_q)
    add_ok = is_add & r["product_ok"] & (added >= 1)
    set_ok = is_set & exists & F.coalesce(r["quantity"] >= 1, F.lit(False))
    rem_ok = is_rem & exists
    clear = act == "clear"
    ok = add_ok | set_ok | rem_ok
    reason = (F.when(is_add & ~r["product_ok"], "product_unavailable")
              .when(is_add, "quantity_below_one")
              .when(is_set & ~exists, "no_cart_row").when(is_set, "bad_quantity")
              .when(is_rem, "no_cart_row"))
    gone = rem_ok | clear
    entry = F.struct(r["request_id"].alias("request_id"), ok.alias("ok"),
                     F.when(~ok, reason).alias("reason"))
    return F.struct(
        F.when(add_ok | set_ok, F.lit(True)).when(gone, F.lit(False)).otherwise(exists).alias("exists"),
        F.when(add_ok, added).when(set_ok, r["quantity"]).when(gone, F.lit(None)).otherwise(qty)
        .cast("int").alias("quantity"),
        F.when(add_ok & ~exists, r["requested_at"]).when(gone, F.lit(None)).otherwise(acc["created_at"])
        .alias("created_at"),
        F.when(add_ok | set_ok, r["requested_at"]).when(gone, F.lit(None)).otherwise(acc["updated_at"])
        .alias("updated_at"),
        F.when(is_add | is_set | is_rem, F.concat(acc["log"], F.array(entry))).otherwise(acc["log"]).alias("log"))


def _fold_carts(carts: DataFrame, ops: DataFrame) -> DataFrame:
    """Fold time-sorted cart operations per (customer, product) over the cart rows."""
    start = carts.select("customer_id", "product_id", F.struct(
        F.lit(True).alias("exists"), F.col("quantity").cast("int").alias("quantity"), "created_at", "updated_at",
        F.array().cast("array<struct<request_id:bigint,ok:boolean,reason:string>>").alias("log")).alias("_s0"))
    blank = F.lit(None).cast(_CART_STATE)
    empty = F.struct(F.lit(False).alias("exists"), F.lit(None).cast("int").alias("quantity"),
                     F.lit(None).cast("timestamp").alias("created_at"),
                     F.lit(None).cast("timestamp").alias("updated_at"),
                     F.array().cast("array<struct<request_id:bigint,ok:boolean,reason:string>>").alias("log"))
    joined = start.join(ops, ["customer_id", "product_id"], "full")
    init = F.coalesce(F.col("_s0"), blank, empty)
    final = F.when(F.col("_ops").isNull(), init).otherwise(F.aggregate("_ops", init, _cart_step))
    return joined.select("customer_id", "product_id", final.alias("_state"))


def _cart_requests(m: Marketplace, requests: DataFrame) -> DataFrame:
    active = m.products.filter(F.col("status") == "active").select(F.col("id").alias("product_id"),
                                                                   F.lit(True).alias("_active"))
    return (requests.filter(F.col("action").isin(*CART_ACTIONS))
            .join(active, "product_id", "left")
            .withColumn("product_ok", F.coalesce("_active", F.lit(False))))


def merge_carts_detail(m: Marketplace, requests: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Next cart table ``(customer_id, product_id, quantity, created_at, updated_at)``
    and the rejected cart requests with a reason."""
    reqs = _cart_requests(m, once(requests if requests is not None else m.shopper_requests))
    ops = _sorted_ops(reqs, ["customer_id", "product_id"], ["action", "quantity", "product_ok"])
    folded = _fold_carts(m.cart_items, ops)
    carts = (folded.filter(F.col("_state.exists"))
             .select("customer_id", "product_id", F.col("_state.quantity").alias("quantity"),
                     F.col("_state.created_at").alias("created_at"), F.col("_state.updated_at").alias("updated_at")))
    rejected = (folded.select(F.explode("_state.log").alias("e")).filter(~F.col("e.ok"))
                .select(F.col("e.request_id").alias("request_id"), F.col("e.reason").alias("reason")))
    return carts, rejected


def merge_carts(m: Marketplace, requests: DataFrame | None = None) -> DataFrame:
    """Apply cart add, set and remove requests: one row per resulting cart row."""
    carts, _ = merge_carts_detail(m, requests)
    return carts.select("customer_id", "product_id", "quantity")


# ---------------------------------------------------------------- wishlists

def _wish_step(acc, r):
    is_add = r["action"] == "wishlist_add"
    add_ok = is_add & r["product_ok"] & ~acc["exists"]
    rem_ok = ~is_add & acc["exists"]
    ok = add_ok | rem_ok
    reason = F.when(is_add & ~r["product_ok"], "unknown_product").when(is_add, "already_present") \
        .otherwise("not_present")
    return F.struct(
        F.when(add_ok, F.lit(True)).when(rem_ok, F.lit(False)).otherwise(acc["exists"]).alias("exists"),
        F.when(add_ok, r["requested_at"]).when(rem_ok, F.lit(None)).otherwise(acc["created_at"]).alias("created_at"),
        F.concat(acc["log"], F.array(F.struct(r["request_id"].alias("request_id"), ok.alias("ok"),
                                              F.when(~ok, reason).alias("reason")))).alias("log"))


def merge_wishlists_detail(m: Marketplace, requests: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Next wishlist table and the wishlist requests that changed nothing."""
    known = m.products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    reqs = (once(requests if requests is not None else m.shopper_requests)
            .filter(F.col("action").isin(*WISHLIST_ACTIONS))
            .join(known, "product_id", "left").withColumn("product_ok", F.coalesce("_known", F.lit(False))))
    ops = _sorted_ops(reqs, ["customer_id", "product_id"], ["action", "product_ok"])
    log_t = "array<struct<request_id:bigint,ok:boolean,reason:string>>"
    start = m.wishlist_items.select("customer_id", "product_id", F.struct(
        F.lit(True).alias("exists"), "created_at", F.array().cast(log_t).alias("log")).alias("_s0"))
    empty = F.struct(F.lit(False).alias("exists"), F.lit(None).cast("timestamp").alias("created_at"),
                     F.array().cast(log_t).alias("log"))
    joined = start.join(ops, ["customer_id", "product_id"], "full")
    init = F.coalesce(F.col("_s0"), empty)
    state = F.when(F.col("_ops").isNull(), init).otherwise(F.aggregate("_ops", init, _wish_step))
    folded = joined.select("customer_id", "product_id", state.alias("_state"))
    wish = folded.filter(F.col("_state.exists")).select("customer_id", "product_id",
                                                        F.col("_state.created_at").alias("created_at"))
    rejected = (folded.select(F.explode("_state.log").alias("e")).filter(~F.col("e.ok"))
                .select(F.col("e.request_id").alias("request_id"), F.col("e.reason").alias("reason")))
    return wish, rejected


def merge_wishlists(m: Marketplace, requests: DataFrame | None = None) -> DataFrame:
    """Apply wishlist add and remove requests: one row per resulting pair."""
    wish, _ = merge_wishlists_detail(m, requests)
    return wish


def basket_merge_batch(m: Marketplace, requests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Cart and wishlist requests of a batch (checkouts ignored): next carts, next
    wishlists and every rejected request with a reason."""
    carts, cart_rej = merge_carts_detail(m, requests)
    wish, wish_rej = merge_wishlists_detail(m, requests)
    return {"cart_items": carts, "wishlist_items": wish, "rejected": cart_rej.unionByName(wish_rej)}


# ---------------------------------------------------------------- checkouts

def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def resolve_stock_competition(spark, demands: DataFrame, candidates: DataFrame, buckets: int = 64,
                              busy: int = 20_000, few: int = 50_000) -> DataFrame:
    """Serially exact acceptance of candidate requests competing for resources.

    ``demands``: ``(request_id, requested_at, res_kind, res_id, qty, stock)`` — what a
    request draws on. ``candidates``: ``(request_id)``, each with a demand.
    Returns ``(request_id, accepted)`` for every candidate.

    Each round sums, before every claim, the units of all earlier claims and of those
    that are certain. A request is certain if all its claims fit even when every earlier
    one is accepted; it is refused if one of them no longer fits beside the certain ones.
    So most requests are settled in the first round, and the earliest open one in each.
    Once no more than ``few`` claims are open, one task takes them in order.

    A resource with more than ``busy`` claims is summed in up to ``buckets`` time ranges,
    each offset by the totals of those before it, so that it is not one task's sort.
    """
    res = ["res_kind", "res_id"]
    claims = demands.groupBy("request_id", "requested_at", *res).agg(F.sum("qty").alias("qty"), F.min("stock").alias("stock"))
    at = F.unix_micros("requested_at").cast("double")
    bounds = (claims.groupBy(*res).agg(F.count(F.lit(1)).alias("_claims"), F.percentile_approx(
        at, [i / buckets for i in range(1, buckets)], 1000).alias("_bounds")).filter(F.col("_claims") > busy).drop("_claims"))
    # One row for each busy resource: a bounded broadcast.
    claims = stored(claims.join(F.broadcast(bounds), res, "left")
                    .withColumn("_range", F.coalesce(F.size(F.filter("_bounds", lambda b: b < at)), F.lit(0)))
                    .withColumn("_busy", F.col("_bounds").isNotNull()).drop("_bounds")
                    .withColumn("_certain", F.lit(False)), "claims")
    while True:
        summed = _units_before(claims, res)
        left = F.col("stock") - F.col("qty")
        own = Window.partitionBy("request_id")
        claims = stored(summed.withColumn("_fits", F.bool_and(F.col("_all") <= left).over(own))
                        .withColumn("_short", F.bool_or(F.col("_sure") > left).over(own))
                        .filter(~F.col("_short")).withColumn("_certain", F.col("_fits"))
                        .drop("_all", "_sure", "_fits", "_short"), "claims")
        open_claims = claims.filter(~F.col("_certain")).count()
        if open_claims <= few:
            break
    accepted = claims.filter("_certain").select("request_id").distinct()
    if open_claims:
        rest = _units_before(claims, res).filter(~F.col("_certain")).withColumn("_left", F.col("stock") - F.col("_sure"))
        accepted = accepted.unionByName(_taken_in_order(rest.select("request_id", "requested_at", *res, "qty", "_left")))
    return (candidates.select("request_id").distinct().join(accepted.withColumn("accepted", F.lit(True)), "request_id", "left")
            .select("request_id", F.coalesce("accepted", F.lit(False)).alias("accepted")))


def _units_before(claims: DataFrame, res: list[str]) -> DataFrame:
    """Add the units of all earlier claims on the same resource, ``_all``, and of the certain ones, ``_sure``."""
    sums = {"_all": F.col("qty"), "_sure": F.when(F.col("_certain"), F.col("qty")).otherwise(0)}
    earlier = (Window.partitionBy(*res, "_range").orderBy("requested_at", "request_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    ranges_before = Window.partitionBy(*res).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (claims.filter("_busy").groupBy(*res, "_range").agg(*[F.sum(units).alias(f"{c}_in") for c, units in sums.items()])
               .select(*res, "_range", *[F.sum(f"{c}_in").over(ranges_before).alias(f"{c}_off") for c in sums]))
    # One row for each range of a busy resource: a bounded broadcast.
    return (claims.withColumns({c: F.sum(units).over(earlier) for c, units in sums.items()})
            .join(F.broadcast(offsets), [*res, "_range"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_off", F.lit(0)) for c in sums})
            .drop(*[f"{c}_off" for c in sums]))


def _taken_in_order(claims: DataFrame) -> DataFrame:
    """The requests that still find all their units when a few claims are handled one by one, in one task."""
    # Defined here so that it travels to the Python workers by value.
    def take(pdf: pd.DataFrame) -> pd.DataFrame:
        used, accepted = Counter(), []
        rows = pdf.sort_values(["requested_at", "request_id"])
        wanted = zip(rows["request_id"], zip(rows["res_kind"], rows["res_id"]), rows["qty"], rows["_left"])
        for request, group in groupby(wanted, key=lambda row: row[0]):
            group = list(group)
            if all(used[resource] + qty <= left for _, resource, qty, left in group):
                accepted.append(request)
                used.update({resource: qty for _, resource, qty, _ in group})
        return pd.DataFrame({"request_id": accepted}, dtype="int64")

    return claims.groupBy().applyInPandas(take, "request_id long")


def _checkout_carts(m: Marketplace, carts: DataFrame) -> DataFrame:
    """Cart rows whose product exists, with price, stock and the seller's terms."""
    products = m.products.select(F.col("id").alias("product_id"), "vendor_id", "name", "category", "price",
                                 F.col("stock_quantity").alias("stock"))
    sellers = m.sellers.select(F.col("id").alias("vendor_id"), F.col("status").alias("_seller_status"),
                               "commission_rate")
    return carts.join(products, "product_id").join(sellers, "vendor_id", "left")


def validate_checkouts(m: Marketplace, checkouts: DataFrame, cart_lines: DataFrame,
                       cart_resource: bool = True) -> DataFrame:
    """Accept or reject checkouts given each one's cart lines.

    ``checkouts``: deduplicated checkout requests. ``cart_lines``: ``(request_id,
    product_id, quantity, vendor_id, stock, _seller_status)``. With
    ``cart_resource`` the lines are the cart each request sees if no earlier
    checkout of the same customer was accepted, and an accepted checkout leaves the
    customer's later checkouts an empty cart. Without it the lines are already the
    cart at each request's moment. Returns ``(request_id, customer_id,
    requested_at, ok, reason)``.
    """
    per_req = cart_lines.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.bool_and(F.coalesce(F.col("_seller_status") == "approved", F.lit(False))).alias("_approved"))
    r = checkouts.join(per_req, "request_id", "left")
    static = (F.when(_blank("shipping_name") | _blank("shipping_address") | _blank("shipping_phone"),
                     "missing_shipping")
              .when(F.col("_lines").isNull(), "empty_cart")
              .when(~F.col("_approved"), "vendor_unavailable"))
    r = r.withColumn("_static", static)
    cands = r.filter(F.col("_static").isNull()).select("request_id", "customer_id", "requested_at")
    product_demand = (cart_lines.join(cands.select("request_id", "requested_at"), "request_id")
                      .select("request_id", "requested_at", F.lit("product").alias("res_kind"),
                              F.col("product_id").alias("res_id"), F.col("quantity").cast("bigint").alias("qty"),
                              F.col("stock").cast("bigint").alias("stock")))
    cart_demand = cands.select("request_id", "requested_at", F.lit("cart").alias("res_kind"),
                               F.col("customer_id").alias("res_id"), F.lit(1).cast("bigint").alias("qty"),
                               F.lit(1).cast("bigint").alias("stock"))
    demands = product_demand.unionByName(cart_demand) if cart_resource else product_demand
    decided = resolve_stock_competition(m.spark, demands, cands)
    outcome = cands.join(decided, "request_id")
    firsts = (outcome.filter("accepted").groupBy("customer_id")
              .agg(F.min(F.struct("requested_at", "request_id")).alias("_first_ok")))
    judged = (outcome.join(firsts, "customer_id", "left")
              .withColumn("reason", F.when(F.col("accepted"), F.lit(None))
                          .when(F.lit(cart_resource) & F.col("_first_ok").isNotNull()
                                & (F.struct("requested_at", "request_id") > F.col("_first_ok")), "empty_cart")
                          .otherwise("insufficient_stock"))
              .select("request_id", F.col("accepted").alias("ok"), "reason"))
    return (r.join(judged, "request_id", "left")
            .select("request_id", "customer_id", "requested_at",
                    F.coalesce("ok", F.lit(False)).alias("ok"),
                    F.coalesce("_static", "reason").alias("reason")))


def validate_carts(m: Marketplace, requests: DataFrame | None = None) -> DataFrame:
    """Checkout requests against the snapshot carts (other actions ignored)."""
    checkouts = once(requests if requests is not None else m.shopper_requests).filter(
        F.col("action") == "checkout")
    lines = (_checkout_carts(m, m.cart_items.select("customer_id", "product_id", "quantity"))
             .join(checkouts.select("request_id", "customer_id"), "customer_id"))
    return validate_checkouts(m, checkouts, lines).select("request_id", "customer_id", "ok", "reason")


def orders_from_checkouts(m: Marketplace, accepted: DataFrame, cart_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One confirmed order per (accepted request, seller) with frozen lines.

    Commission is ``total * rate / 100`` rounded half up to cents; the earning is
    the rest. Ids are derived from the request and seller ids.
    """
    ok = accepted.select("request_id", "customer_id", "requested_at", "shipping_name", "shipping_address",
                         "shipping_phone")
    lines = (cart_lines.join(ok.select("request_id"), "request_id", "left_semi")
             .withColumn("subtotal", (F.col("price") * F.col("quantity")).cast("decimal(10,2)")))
    order_id = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit("order"), "request_id", "vendor_id"), 256), 1, 15),
                      16, 10).cast("bigint")
    lines = lines.withColumn("order_id", order_id)
    orders = (lines.groupBy("request_id", "vendor_id", "order_id")
              .agg(F.sum("subtotal").cast("decimal(10,2)").alias("total_amount"),
                   F.first("commission_rate").alias("_rate"),
                   F.count(F.lit(1)).cast("int").alias("line_count"))
              .join(ok, "request_id"))
    commission = F.round(F.col("total_amount") * F.col("_rate") / F.lit(100), 2).cast("decimal(10,2)")
    orders = (orders.withColumn("commission_amount", commission)
              .withColumn("vendor_earning", (F.col("total_amount") - F.col("commission_amount")).cast("decimal(10,2)"))
              .select(F.col("order_id").alias("id"), "request_id", "customer_id", "vendor_id", "total_amount",
                      "commission_amount", "vendor_earning", F.lit("confirmed").alias("status"),
                      "shipping_name", "shipping_address", "shipping_phone",
                      F.col("requested_at").alias("placed_at"), F.col("requested_at").alias("confirmed_at"),
                      F.lit(None).cast("timestamp").alias("shipped_at"),
                      F.lit(None).cast("timestamp").alias("delivered_at"),
                      F.lit(None).cast("timestamp").alias("cancelled_at"),
                      F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"),
                      "line_count"))
    line_id = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit("line"), "request_id", "product_id"), 256), 1, 15),
                     16, 10).cast("bigint")
    new_lines = lines.select(line_id.alias("id"), "order_id", "product_id", F.col("name").alias("product_name"),
                             "category", F.col("quantity").cast("int"), F.col("price").alias("unit_price"),
                             "subtotal", "request_id")
    return orders, new_lines


def carts_to_orders_detail(m: Marketplace, requests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Orders and lines of the accepted snapshot checkouts, and the carts left."""
    reqs = once(requests if requests is not None else m.shopper_requests)
    checkouts = reqs.filter(F.col("action") == "checkout")
    lines = (_checkout_carts(m, m.cart_items.select("customer_id", "product_id", "quantity"))
             .join(checkouts.select("request_id", "customer_id"), "customer_id"))
    verdict = validate_checkouts(m, checkouts, lines)
    accepted = checkouts.join(verdict.filter("ok").select("request_id"), "request_id", "left_semi")
    orders, new_lines = orders_from_checkouts(m, accepted, lines)
    emptied = accepted.select("customer_id").distinct()
    carts = m.cart_items.join(emptied, "customer_id", "left_anti")
    return {"orders": orders, "order_lines": new_lines, "cart_items": carts, "verdicts": verdict}


def carts_to_orders(m: Marketplace, requests: DataFrame | None = None) -> DataFrame:
    """One confirmed order per (accepted checkout, seller)."""
    return carts_to_orders_detail(m, requests)["orders"].select(
        "request_id", "vendor_id", "customer_id", "total_amount", "commission_amount", "vendor_earning",
        "line_count")


def deplete_stock(products: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Subtract sold units; a product that sold and reaches 0 or less runs out."""
    sold = (new_lines.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum("quantity").alias("_sold")))
    joined = products.join(sold, products.id == sold.product_id, "left")
    left = (F.col("stock_quantity") - F.coalesce("_sold", F.lit(0))).cast("int")
    return joined.select(
        *[c for c in products.columns if c not in ("stock_quantity", "status")],
        left.alias("stock_quantity"),
        F.when(F.col("_sold").isNotNull() & (left <= 0), F.lit("out_of_stock")).otherwise(F.col("status"))
        .alias("status")).select(*products.columns)


def checkout_batch(m: Marketplace, requests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Cart, wishlist and checkout requests handled in order as one batch.

    A checkout sees its customer's cart as the cart requests before it left it;
    an accepted checkout empties that cart. Acceptance and the carts it empties are
    settled together: carts are re-folded with the accepted checkouts as clearing
    steps until the accepted set no longer changes. A product that an accepted
    checkout sells out is out of stock from that moment, so later cart adds of it
    are refused; its sell-out moment is settled in the same loop.
    """
    reqs = stored(once(requests if requests is not None else m.shopper_requests), "requests")
    checkouts = reqs.filter(F.col("action") == "checkout")
    cart_reqs = stored(_cart_requests(m, reqs), "cart-requests")
    keys = (m.cart_items.select("customer_id", "product_id")
            .unionByName(cart_reqs.select("customer_id", "product_id")).distinct())
    probes = stored(keys.join(checkouts.select("customer_id", "request_id", "requested_at"), "customer_id"), "probes")
    accepted_ids = m.spark.createDataFrame([], "request_id long")
    sold_out = m.spark.createDataFrame([], "product_id long, _gone struct<requested_at:timestamp,request_id:bigint>")
    # Only the carts of customers who check out are looked into.
    watched = cart_reqs.join(checkouts.select("customer_id").distinct(), "customer_id", "left_semi")
    while True:  # every pass settles at least the earliest checkout still open
        ok = accepted_ids.withColumn("_ok", F.lit(True))
        adds = _judge_adds(watched, sold_out)
        steps = (adds.select("customer_id", "product_id", "requested_at", "request_id", "action",
                             "quantity", "product_ok")
                 .unionByName(probes.join(ok, "request_id", "left").select(
                     "customer_id", "product_id", "requested_at", "request_id",
                     F.when(F.col("_ok"), "clear").otherwise("probe").alias("action"),
                     F.lit(None).cast("int").alias("quantity"), F.lit(True).alias("product_ok"))))
        seen = _cart_probe_fold(m.cart_items, steps)
        lines = stored(_checkout_carts(m, seen), "checkout-lines")  # read by every step below: fold the carts once
        verdict = stored(validate_checkouts(m, checkouts, lines, cart_resource=False), "verdicts")
        new_ids = verdict.filter("ok").select("request_id")
        new_sold = stored(_sell_out_moments(lines, new_ids, checkouts), "sold-out")
        settled = _same_rows(new_ids, accepted_ids) and _same_rows(new_sold, sold_out)
        accepted_ids, sold_out = new_ids, new_sold
        if settled:
            break
    accepted = checkouts.join(accepted_ids, "request_id", "left_semi")
    orders, new_lines = orders_from_checkouts(m, accepted, lines)
    clears = probes.join(accepted_ids, "request_id", "left_semi").select(
        "customer_id", "product_id", "requested_at", "request_id", F.lit("clear").alias("action"),
        F.lit(None).cast("int").alias("quantity"), F.lit(True).alias("product_ok"))
    final_ops = _sorted_ops(_judge_adds(cart_reqs, sold_out).select(
        "customer_id", "product_id", "requested_at", "request_id", "action", "quantity", "product_ok")
        .unionByName(clears),
                            ["customer_id", "product_id"], ["action", "quantity", "product_ok"])
    folded = stored(_fold_carts(m.cart_items, final_ops), "next-carts")  # read by several of the tables below
    carts = (folded.filter(F.col("_state.exists"))
             .select("customer_id", "product_id", F.col("_state.quantity").alias("quantity"),
                     F.col("_state.created_at").alias("created_at"), F.col("_state.updated_at").alias("updated_at")))
    cart_rej = (folded.select(F.explode("_state.log").alias("e")).filter(~F.col("e.ok"))
                .select(F.col("e.request_id").alias("request_id"), F.col("e.reason").alias("reason")))
    wish, wish_rej = merge_wishlists_detail(m, reqs)
    cart_ok = (folded.select(F.explode("_state.log").alias("e")).filter(F.col("e.ok"))
               .select(F.col("e.request_id").alias("request_id")))
    events = build_event_log(reqs, cart_ok, m.products, new_lines, orders)
    outcomes = _checkout_outcomes(verdict, lines)
    return {
        "checkouts": outcomes,
        "retryable_requests": checkouts.join(outcomes.filter("outcome = 'retryable'").select("request_id"),
                                             "request_id", "left_semi").select(*checkouts.columns),
        "orders": orders, "order_lines": new_lines, "cart_items": carts, "wishlist_items": wish,
        "products": deplete_stock(m.products, new_lines), "customer_events": events,
        "rejected": (verdict.filter(~F.col("ok")).select("request_id", "reason")
                     .unionByName(cart_rej).unionByName(wish_rej)),
    }


def _same_rows(new: DataFrame, old: DataFrame) -> bool:
    """Whether two tables of distinct rows are equal."""
    sides = new.withColumn("_side", F.lit(1)).unionByName(old.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*new.columns).agg(F.sum("_side").alias("_sides")).filter("_sides != 0").isEmpty()


def _checkout_outcomes(verdict: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Each settled checkout as accepted, retryable or rejected.

    A checkout that is short of stock can be tried again if the stock before the batch would
    have covered its whole cart, so that only earlier checkouts stood in its way.
    """
    covered = cart_lines.groupBy("request_id").agg(F.bool_and(F.col("quantity") <= F.col("stock")).alias("_covered"))
    retryable = (F.col("reason") == "insufficient_stock") & F.col("_covered")
    return verdict.join(covered, "request_id", "left").select(
        "request_id", "customer_id", F.when(F.col("ok"), "accepted").when(retryable, "retryable")
        .otherwise("rejected").alias("outcome"), "reason")


def _judge_adds(cart_reqs: DataFrame, sold_out: DataFrame) -> DataFrame:
    """Cart requests whose add is allowed only for a product active at the snapshot
    and not sold out by an accepted checkout before the request."""
    moment = F.struct("requested_at", "request_id")
    return (cart_reqs.join(sold_out, "product_id", "left")
            .withColumn("product_ok", F.coalesce(F.col("_active"), F.lit(False))
                        & (F.col("_gone").isNull() | (moment < F.col("_gone"))))
            .drop("_gone"))


def _sell_out_moments(lines: DataFrame, accepted_ids: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per product, the accepted checkout that brings its stock to 0 or less.

    A product's accepted lines number at most its stock, since each takes a unit
    or more, so the running sum per product stays small.
    """
    taken = (lines.join(accepted_ids, "request_id", "left_semi")
             .join(checkouts.select("request_id", "requested_at"), "request_id"))
    upto = Window.partitionBy("product_id").orderBy("requested_at", "request_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (taken.withColumn("_used", F.sum("quantity").over(upto))
            .filter(F.col("stock") - F.col("_used") <= 0)
            .groupBy("product_id").agg(F.min(F.struct("requested_at", "request_id")).alias("_gone")))


def _cart_probe_fold(carts: DataFrame, steps: DataFrame) -> DataFrame:
    """The cart rows each checkout sees: fold cart steps per key and record the row
    state at each probe or clear step (the checkout's own moment)."""
    def step(acc, r):
        is_probe = r["action"].isin("probe", "clear")
        seen = F.when(is_probe & acc["s"]["exists"], F.array(F.struct(
            r["request_id"].alias("request_id"), acc["s"]["quantity"].alias("quantity"))))
        after = _cart_step(acc["s"], r)
        return F.struct(after.alias("s"), F.concat(acc["seen"], F.coalesce(
            seen, F.array().cast("array<struct<request_id:bigint,quantity:int>>"))).alias("seen"))

    ops = _sorted_ops(steps, ["customer_id", "product_id"], ["action", "quantity", "product_ok"])
    start = carts.select("customer_id", "product_id", F.struct(
        F.lit(True).alias("exists"), F.col("quantity").cast("int").alias("quantity"), "created_at", "updated_at",
        F.array().cast("array<struct<request_id:bigint,ok:boolean,reason:string>>").alias("log")).alias("_s0"))
    empty = F.struct(F.lit(False).alias("exists"), F.lit(None).cast("int").alias("quantity"),
                     F.lit(None).cast("timestamp").alias("created_at"),
                     F.lit(None).cast("timestamp").alias("updated_at"),
                     F.array().cast("array<struct<request_id:bigint,ok:boolean,reason:string>>").alias("log"))
    joined = start.join(ops, ["customer_id", "product_id"], "right")
    init = F.struct(F.coalesce(F.col("_s0"), empty).alias("s"),
                    F.array().cast("array<struct<request_id:bigint,quantity:int>>").alias("seen"))
    folded = joined.select("customer_id", "product_id", F.aggregate("_ops", init, step)["seen"].alias("_seen"))
    return folded.select("customer_id", "product_id", F.explode("_seen").alias("e")).select(
        "customer_id", "product_id", F.col("e.request_id").alias("request_id"), F.col("e.quantity").alias("quantity"))


def build_event_log(requests: DataFrame, accepted_cart_ids: DataFrame, products: DataFrame,
                    new_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Shopper events of a batch: an add_to_cart per accepted cart add, a wishlist
    event per wishlist add of an existing product (repeats included) and a purchase
    per new order line."""
    adds = (requests.filter(F.col("action") == "cart_add").join(accepted_cart_ids, "request_id", "left_semi")
            .select("request_id", "customer_id", "product_id", F.lit("add_to_cart").alias("event_type"),
                    F.col("requested_at").alias("created_at")))
    known = products.select(F.col("id").alias("product_id"))
    wishes = (requests.filter(F.col("action") == "wishlist_add").join(known, "product_id", "left_semi")
              .select("request_id", "customer_id", "product_id", F.lit("wishlist").alias("event_type"),
                      F.col("requested_at").alias("created_at")))
    buys = (new_lines.join(orders.select(F.col("id").alias("order_id"), "customer_id", "created_at"), "order_id")
            .select("request_id", "customer_id", "product_id", F.lit("purchase").alias("event_type"), "created_at"))
    return adds.unionByName(wishes).unionByName(buys)


# ---------------------------------------------------------------- order status

_ORDER_STATE = "struct<status:string,confirmed_at:timestamp,shipped_at:timestamp,delivered_at:timestamp," \
               "cancelled_at:timestamp,updated_at:timestamp,log:array<struct<request_id:bigint,ok:boolean,reason:string>>>"


def _status_step(acc, r):
    cancel = r["new_status"] == "cancelled"
    cancel_ok = cancel & r["is_buyer"] & acc["status"].isin("pending", "confirmed")
    move_ok = ~cancel & r["new_status"].isin(*FULFILMENT) & r["is_seller"]
    ok = cancel_ok | move_ok
    reason = (F.when(cancel & ~r["is_buyer"], "not_buyer").when(cancel, "not_cancellable")
              .when(~r["new_status"].isin(*FULFILMENT), "bad_status").otherwise("not_seller"))
    ts = r["requested_at"]
    new = r["new_status"]
    return F.struct(
        F.when(ok, new).otherwise(acc["status"]).alias("status"),
        F.when(move_ok & (new == "confirmed"), ts).otherwise(acc["confirmed_at"]).alias("confirmed_at"),
        F.when(move_ok & (new == "shipped"), ts).otherwise(acc["shipped_at"]).alias("shipped_at"),
        F.when(move_ok & (new == "delivered"), ts).otherwise(acc["delivered_at"]).alias("delivered_at"),
        F.when(cancel_ok, ts).otherwise(acc["cancelled_at"]).alias("cancelled_at"),
        F.when(ok, ts).otherwise(acc["updated_at"]).alias("updated_at"),
        F.concat(acc["log"], F.array(F.struct(r["request_id"].alias("request_id"), ok.alias("ok"),
                                              F.when(~ok, reason).alias("reason")))).alias("log"))


def status_moves(status: Column, requests: Column) -> Column:
    """The changes of status that an order's requests cause, as ``(requested_at, was, now)`` in order.

    ``status`` is the order's status before them; ``requests`` an array of ``requested_at,
    request_id, new_status, is_buyer, is_seller`` in any order. The rules are those of
    :func:`apply_status_requests`.
    """
    never = F.lit(None).cast("timestamp")
    start = F.struct(status.alias("status"), *[never.alias(c) for c in (
        "confirmed_at", "shipped_at", "delivered_at", "cancelled_at", "updated_at")],
        F.array().cast("array<struct<request_id:bigint,ok:boolean,reason:string>>").alias("log"))
    moves = "array<struct<requested_at:timestamp,was:string,now:string>>"

    def step(acc: Column, r: Column) -> Column:
        after, was = _status_step(acc["order"], r), acc["order"]["status"]
        move = F.array(F.struct(r["requested_at"].alias("requested_at"), was.alias("was"), after["status"].alias("now")))
        return F.struct(after.alias("order"), F.concat(acc["moves"], F.when(
            after["status"] != was, move).otherwise(F.array().cast(moves))).alias("moves"))

    return F.aggregate(F.sort_array(requests), F.struct(start.alias("order"), F.array().cast(moves).alias("moves")),
                       step)["moves"]


def apply_status_requests(m: Marketplace, requests: DataFrame) -> dict[str, DataFrame]:
    """Fold deduplicated status requests per order. Returns the next orders, the
    accepted cancellations ``(id, request_id, cancelled_at)`` and the rejected
    requests with a reason (unknown orders included)."""
    orders = m.orders
    owners = m.sellers.select(F.col("id").alias("_vid"), F.col("user_id").alias("_owner"))
    facts = orders.select(F.col("id").alias("order_id"), F.col("customer_id").alias("_buyer"),
                          F.col("vendor_id").alias("_vid")).join(owners, "_vid", "left")
    reqs = (requests.join(facts, "order_id", "left")
            .withColumn("is_buyer", F.coalesce(F.col("actor_account_id") == F.col("_buyer"), F.lit(False)))
            .withColumn("is_seller", F.coalesce(F.col("actor_account_id") == F.col("_owner"), F.lit(False))))
    unknown = reqs.filter(F.col("_vid").isNull()).select("request_id", F.lit("unknown_order").alias("reason"))
    ops = _sorted_ops(reqs.filter(F.col("_vid").isNotNull()), ["order_id"],
                      ["new_status", "is_buyer", "is_seller"])
    log_t = "array<struct<request_id:bigint,ok:boolean,reason:string>>"
    init = F.struct("status", "confirmed_at", "shipped_at", "delivered_at", "cancelled_at", "updated_at",
                    F.array().cast(log_t).alias("log"))
    joined = orders.join(ops, orders.id == ops.order_id, "left")
    state = F.when(F.col("_ops").isNull(), init).otherwise(F.aggregate("_ops", init, _status_step))
    folded = joined.withColumn("_state", state)
    fields = ["status", "confirmed_at", "shipped_at", "delivered_at", "cancelled_at", "updated_at"]
    next_orders = folded.select(*[F.col(f"_state.{c}").alias(c) if c in fields else F.col(c)
                                  for c in orders.columns])
    log = folded.select("id", F.explode("_state.log").alias("e"))
    cancels = (log.filter(F.col("e.ok")).join(requests.filter(F.col("new_status") == "cancelled")
                                              .select(F.col("request_id").alias("_rid"), "requested_at"),
                                              F.col("e.request_id") == F.col("_rid"))
               .select("id", F.col("e.request_id").alias("request_id"), F.col("requested_at").alias("cancelled_at")))
    rejected = (log.filter(~F.col("e.ok")).select(F.col("e.request_id").alias("request_id"),
                                                  F.col("e.reason").alias("reason"))
                .unionByName(unknown))
    return {"orders": next_orders, "cancellations": cancels, "rejected": rejected}


def restock(products: DataFrame, lines: DataFrame, cancelled_orders: DataFrame) -> DataFrame:
    """Return the units of cancelled orders' lines to stock and make those products active.

    An order revived and cancelled again returns its units each time.
    """
    times = cancelled_orders.groupBy(F.col("id").alias("order_id")).agg(F.count(F.lit(1)).alias("_times"))
    back = (lines.filter(F.col("product_id").isNotNull()).join(times, "order_id")
            .groupBy("product_id").agg(F.sum(F.col("quantity") * F.col("_times")).alias("_back")))
    joined = products.join(back, products.id == back.product_id, "left")
    return joined.select(*[
        (F.col("stock_quantity") + F.coalesce("_back", F.lit(0))).cast("int").alias("stock_quantity")
        if c == "stock_quantity" else
        F.when(F.col("_back").isNotNull(), F.lit("active")).otherwise(F.col("status")).alias("status")
        if c == "status" else F.col(c) for c in products.columns])


def apply_cancellations(m: Marketplace, requests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Buyers' cancellations of their own pending or confirmed orders, with restocking."""
    reqs = once(requests if requests is not None else m.status_requests).filter(F.col("new_status") == "cancelled")
    out = apply_status_requests(m, reqs)
    out["products"] = restock(m.products, m.lines, out["cancellations"])
    return out


def apply_order_status(m: Marketplace, requests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Vendors' status updates of their own orders, stamping each step's time."""
    reqs = once(requests if requests is not None else m.status_requests).filter(F.col("new_status") != "cancelled")
    return apply_status_requests(m, reqs)


def order_status_batch(m: Marketplace, requests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Status changes and cancellations together, in order, with restocking."""
    reqs = once(requests if requests is not None else m.status_requests)
    out = apply_status_requests(m, reqs)
    out["products"] = restock(m.products, m.lines, out["cancellations"])
    return out


# ---------------------------------------------------------------- catalogue and sellers

def _supplied(c: str):
    """A patch field counts as supplied unless null or empty text."""
    col = F.col(c)
    return col.isNotNull() & (col.cast("string") != "")


def _patched(table: DataFrame, fields: list[str]) -> list:
    """Every column of a table, where ``_new_<field>`` replaces a field unless null."""
    return [F.coalesce(F.col(f"_new_{c.name}").cast(c.dataType), F.col(c.name)).alias(c.name)
            if c.name in fields else F.col(c.name) for c in table.schema]


def merge_products(m: Marketplace, changes: DataFrame) -> DataFrame:
    """Vendors' product inserts and updates applied in ``(ts, change_id)`` order.

    Acceptance does not depend on other changes (an insert needs an approved seller,
    a name and a price; an update needs the product's own seller), so each field's
    final value is the last supplied value of an accepted update. The result has every
    column of the product table and can replace it; an accepted change stamps ``updated_at``.
    """
    approved = m.sellers.filter(F.col("status") == "approved").select(F.col("id").alias("actor_vendor_id"))
    inserts = (changes.filter(F.col("product_id").isNull())
               .join(approved, "actor_vendor_id", "left_semi")
               .filter(_supplied("name") & F.col("price").isNotNull()))
    # New ids follow the largest existing id, offset by the (unique) change id.
    base_id = m.products.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    new_rows = (inserts.crossJoin(F.broadcast(base_id))
                .withColumn("id", F.col("_base") + F.abs(F.col("change_id")) + 1)
                .select("id", F.col("actor_vendor_id").alias("vendor_id"), "name",
                        *[F.when(_supplied(f), F.col(f)).alias(f) for f in ("description", "category", "image_url")],
                        F.col("price").cast("decimal(10,2)"),
                        F.coalesce(F.col("stock_quantity"), F.lit(0)).cast("int").alias("stock_quantity"),
                        F.when(_supplied("status"), F.col("status")).otherwise("active").alias("status"),
                        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")))
    owners = m.products.select(F.col("id").alias("product_id"), F.col("vendor_id").alias("_owner"))
    updates = (changes.filter(F.col("product_id").isNotNull()).join(owners, "product_id")
               .filter(F.col("actor_vendor_id") == F.col("_owner")))
    fields = ["name", "description", "category", "price", "stock_quantity", "image_url", "status"]
    order = F.struct("ts", "change_id")
    patch = updates.groupBy("product_id").agg(F.max("ts").alias("_new_updated_at"), *[
        F.max_by(F.col(f), F.when(_supplied(f), order)).alias(f"_new_{f}") for f in fields])
    current = m.products.join(patch, m.products.id == patch.product_id, "left")
    updated = current.select(*_patched(m.products, [*fields, "updated_at"]))
    return updated.unionByName(new_rows)


def merge_vendors(m: Marketplace, changes: DataFrame) -> DataFrame:
    """Seller patches ``(change_id, ts, seller_id, field, value)`` in ``(ts, change_id)``
    order: profile fields unless empty, legal statuses (approval stamps
    ``approved_at``), and commission rates from 0 to 100 kept to 2 places. The result has
    every column of the seller table; an accepted patch stamps ``updated_at``."""
    profile = ("business_name", "business_description", "contact_email", "contact_phone", "business_address",
               "logo_url", "compliance_notes")
    rate = F.col("value").try_cast("decimal(12,4)")
    valid = (F.when(F.col("field").isin(*profile), F.col("value").isNotNull() & (F.col("value") != ""))
             .when(F.col("field") == "status", F.col("value").isin(*SELLER_STATUSES))
             .when(F.col("field") == "commission_rate", rate.isNotNull() & (rate >= 0) & (rate <= 100))
             .otherwise(F.lit(False)))
    known = m.sellers.select(F.col("id").alias("seller_id"))
    good = changes.join(known, "seller_id", "left_semi").filter(valid)
    order = F.struct("ts", "change_id")
    fields = list(profile) + ["status", "commission_rate"]
    patch = good.groupBy("seller_id").agg(
        *[F.max_by("value", F.when(F.col("field") == f, order)).alias(f"_new_{f}") for f in fields],
        F.max(F.when((F.col("field") == "status") & (F.col("value") == "approved"), F.col("ts")))
        .alias("_new_approved_at"), F.max("ts").alias("_new_updated_at"))
    joined = m.sellers.join(patch, m.sellers.id == patch.seller_id, "left")
    return joined.select(*_patched(m.sellers, [*fields, "approved_at", "updated_at"]))


def onboard_accounts(m: Marketplace, signups: DataFrame) -> dict[str, DataFrame]:
    """Sign-ups ``(signup_id, ts, name, email, role, business_name, categories_text)``.

    Accepted with a legal role, a name, an email no account or earlier accepted
    sign-up has (exact text), and for vendors a business name. Only the earliest
    otherwise-valid sign-up of a new email can be accepted, so no fold is needed.
    """
    static_ok = (F.col("role").isin("customer", "vendor") & _supplied("name") & _supplied("email")
                 & ((F.col("role") != "vendor") | _supplied("business_name")))
    taken = m.accounts.select("email").distinct()
    fresh = signups.join(taken, "email", "left_anti").filter(static_ok)
    winners = (fresh.groupBy("email").agg(F.min(F.struct("ts", "signup_id")).alias("_first"))
               .select(F.col("_first.signup_id").alias("signup_id")))
    judged = signups.join(winners.withColumn("accepted", F.lit(True)), "signup_id", "left").withColumn(
        "accepted", F.coalesce("accepted", F.lit(False)))
    cats = F.transform(F.split(F.col("categories_text"), ","), lambda x: F.trim(x))
    judged = judged.withColumn("seller_categories", F.when(
        F.col("accepted") & (F.col("role") == "vendor"),
        F.coalesce(cats, F.array().cast("array<string>"))))
    base = m.accounts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    # New ids follow the largest existing id, offset by the (unique) sign-up id.
    new_accounts = (judged.filter("accepted").crossJoin(F.broadcast(base))
                    .withColumn("id", F.col("_base") + F.abs(F.col("signup_id")) + 1)
                    .persist())
    accounts = new_accounts.select("id", "name", "email", "role", F.lit(None).cast("string").alias("phone"),
                                   F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    seller_base = m.sellers.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_sbase"))
    sellers = (new_accounts.filter(F.col("role") == "vendor").crossJoin(F.broadcast(seller_base))
               .withColumn("seller_id", F.col("_sbase") + F.abs(F.col("signup_id")) + 1)
               .select(F.col("seller_id").alias("id"), F.col("id").alias("user_id"), "business_name",
                       F.col("seller_categories").alias("categories"), F.lit("pending").alias("status"),
                       F.lit("10.00").cast("decimal(5,2)").alias("commission_rate"),
                       F.col("ts").alias("applied_at"), F.col("ts").alias("created_at"),
                       F.col("ts").alias("updated_at")))
    return {"result": judged.select("signup_id", "accepted", "seller_categories"),
            "accounts": accounts, "sellers": sellers}


def delete_products(m: Marketplace, requests: DataFrame) -> dict[str, DataFrame]:
    """Delete vendors' own products ``(vendor_id, product_id)`` with their cart,
    wishlist and event rows; order lines keep their rows with a null product."""
    owned = (requests.join(m.products.select(F.col("id").alias("product_id"), F.col("vendor_id").alias("_owner")),
                           "product_id")
             .filter(F.col("vendor_id") == F.col("_owner")).select("product_id").distinct())
    gone = owned.withColumn("_gone", F.lit(True))
    products = m.products.join(owned.withColumnRenamed("product_id", "id"), "id", "left_anti")
    carts = m.cart_items.join(owned, "product_id", "left_anti")
    wishes = m.wishlist_items.join(owned, "product_id", "left_anti")
    events = m.events.join(owned, "product_id", "left_anti")
    lines = (m.lines.join(gone, "product_id", "left")
             .withColumn("product_id", F.when(F.col("_gone").isNull(), F.col("product_id")))
             .select(*m.lines.columns))
    return {"products": products, "cart_items": carts, "wishlist_items": wishes, "customer_events": events,
            "order_lines": lines}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, as a union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
