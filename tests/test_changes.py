"""Batch change jobs against a serial brute force that handles the same requests one
at a time, in (requested_at, request_id) order, in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from marketlens.operators import changes
from marketlens.plans import batch
from marketlens.sources.tables import Marketplace, ddl, load_marketplace

from support import rows_of

FOLDERS = ["sf0.001", "odd"]


def _frame(sf_dir, table):
    return pd.read_parquet(os.path.join(sf_dir, f"{table}.parquet"))


def _val(x):
    if x is None:
        return None
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x


def _blank(x):
    return x is None or x == ""


def serial_shopper(sf_dir, with_cart_actions=True, with_wishlists=True):
    """Handle shopper requests one at a time; returns carts, wishlists, checkout
    verdicts and created orders."""
    products = {int(r.id): dict(status=r.status, stock=int(r.stock_quantity), vendor=int(r.vendor_id),
                                price=Decimal(str(r.price)))
                for r in _frame(sf_dir, "products").itertuples()}
    sellers = {int(r.id): dict(status=r.status, rate=Decimal(str(r.commission_rate)))
               for r in _frame(sf_dir, "sellers").itertuples()}
    carts = {(int(r.customer_id), int(r.product_id)): dict(q=int(r.quantity), created=r.created_at,
                                                           updated=r.updated_at)
             for r in _frame(sf_dir, "cart_items").itertuples()}
    wish = {(int(r.customer_id), int(r.product_id)): r.created_at
            for r in _frame(sf_dir, "wishlist_items").itertuples()}
    reqs = (_frame(sf_dir, "shopper_requests").drop_duplicates("request_id")
            .sort_values(["requested_at", "request_id"]))
    verdicts, orders = {}, []
    for r in reqs.itertuples():
        c, act, ts = int(r.customer_id), r.action, r.requested_at
        p = _val(r.product_id)
        p = int(p) if p is not None else None
        q = _val(r.quantity)
        if act.startswith("cart_") and with_cart_actions:
            key = (c, p)
            if act == "cart_add":
                prod = products.get(p)
                add = int(q) if q is not None else 1
                if prod is not None and prod["status"] == "active":
                    new = carts[key]["q"] + add if key in carts else add
                    if new >= 1:
                        if key in carts:
                            carts[key].update(q=new, updated=ts)
                        else:
                            carts[key] = dict(q=new, created=ts, updated=ts)
            elif act == "cart_set":
                if key in carts and q is not None and int(q) >= 1:
                    carts[key].update(q=int(q), updated=ts)
            elif act == "cart_remove":
                carts.pop(key, None)
        elif act.startswith("wishlist_") and with_wishlists:
            key = (c, p)
            if act == "wishlist_add":
                if p in products and key not in wish:
                    wish[key] = ts
            else:
                wish.pop(key, None)
        elif act == "checkout":
            rid = int(r.request_id)
            rows = [(pid, v["q"]) for (cc, pid), v in sorted(carts.items()) if cc == c and pid in products]
            if any(_blank(_val(getattr(r, f))) for f in ("shipping_name", "shipping_address", "shipping_phone")):
                verdicts[rid] = (c, False, "missing_shipping")
            elif not rows:
                verdicts[rid] = (c, False, "empty_cart")
            elif any(sellers.get(products[pid]["vendor"], {}).get("status") != "approved" for pid, _ in rows):
                verdicts[rid] = (c, False, "vendor_unavailable")
            elif any(qty > products[pid]["stock"] for pid, qty in rows):
                verdicts[rid] = (c, False, "insufficient_stock")
            else:
                verdicts[rid] = (c, True, None)
                per_vendor = {}
                for pid, qty in rows:
                    prod = products[pid]
                    prod["stock"] -= qty
                    if prod["stock"] <= 0:
                        prod["status"] = "out_of_stock"
                    v = per_vendor.setdefault(prod["vendor"], [Decimal("0"), 0])
                    v[0] += prod["price"] * qty
                    v[1] += 1
                for vid, (total, n) in per_vendor.items():
                    rate = sellers[vid]["rate"]
                    commission = (total * rate / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                    orders.append((rid, c, vid, float(total), float(commission), float(total - commission), n))
                for key in [k for k in carts if k[0] == c]:
                    carts.pop(key)
    return carts, wish, verdicts, orders


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_carts_matches_serial(spark, root, folder):
    sf_dir = os.path.join(root, folder)
    _, _, verdicts, _ = serial_shopper(sf_dir, with_cart_actions=False, with_wishlists=False)
    got = {r[0]: (r[1], r[2], r[3]) for r in rows_of(changes.validate_carts(load_marketplace(spark, sf_dir)))}
    assert got == verdicts


@pytest.mark.parametrize("folder", ["odd"])
def test_checkout_batch_matches_serial(spark, root, folder):
    sf_dir = os.path.join(root, folder)
    carts, wish, verdicts, orders = serial_shopper(sf_dir)
    out = changes.checkout_batch(load_marketplace(spark, sf_dir))
    got_orders = sorted(rows_of(out["orders"].select(
        "request_id", "customer_id", "vendor_id", "total_amount", "commission_amount", "vendor_earning",
        "line_count")))
    assert got_orders == sorted(orders)
    got_carts = {(r[0], r[1]): r[2] for r in rows_of(out["cart_items"].select("customer_id", "product_id",
                                                                              "quantity"))}
    assert got_carts == {k: v["q"] for k, v in carts.items()}
    got_wish = {(r[0], r[1]) for r in rows_of(out["wishlist_items"])}
    assert got_wish == set(wish)
    got = {r.request_id: (r.customer_id, r.outcome == "accepted", r.reason) for r in out["checkouts"].collect()}
    assert got == verdicts


@pytest.mark.parametrize("folder", FOLDERS)
def test_basket_merge_matches_serial(spark, root, folder):
    sf_dir = os.path.join(root, folder)
    # Without checkouts: drop them from the serial run by treating them as ignored.
    products = _frame(sf_dir, "shopper_requests")
    assert "checkout" in set(products.action)
    out = changes.basket_merge_batch(load_marketplace(spark, sf_dir))
    carts, _, _, _ = _serial_without_checkouts(sf_dir)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows_of(out["cart_items"])}
    want = {k: (v["q"], _naive(v["created"]), _naive(v["updated"])) for k, v in carts.items()}
    assert got == want


def _naive(ts):
    ts = pd.Timestamp(ts)
    return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).to_pydatetime()


def _serial_without_checkouts(sf_dir):
    reqs_path = os.path.join(sf_dir, "shopper_requests.parquet")
    frame = pd.read_parquet(reqs_path)
    frame = frame[frame.action != "checkout"]
    original = _frame

    def patched(d, table):
        return frame if table == "shopper_requests" else original(d, table)

    globals()["_frame"] = patched
    try:
        return serial_shopper(sf_dir)
    finally:
        globals()["_frame"] = original


def serial_status(sf_dir):
    orders = {int(r.id): dict(status=r.status, customer=_val(r.customer_id), vendor=int(r.vendor_id),
                              confirmed_at=_val(r.confirmed_at), shipped_at=_val(r.shipped_at),
                              delivered_at=_val(r.delivered_at), cancelled_at=_val(r.cancelled_at),
                              updated_at=r.updated_at)
              for r in _frame(sf_dir, "vendor_orders").itertuples()}
    owners = {int(r.id): int(r.user_id) for r in _frame(sf_dir, "sellers").itertuples()}
    reqs = (_frame(sf_dir, "order_status_requests").drop_duplicates("request_id")
            .sort_values(["requested_at", "request_id"]))
    for r in reqs.itertuples():
        o = orders.get(int(r.order_id))
        if o is None:
            continue
        actor, new, ts = int(r.actor_account_id), r.new_status, r.requested_at
        if new == "cancelled":
            if o["customer"] is not None and actor == int(o["customer"]) and o["status"] in ("pending", "confirmed"):
                o.update(status="cancelled", cancelled_at=ts, updated_at=ts)
        elif new in ("pending", "confirmed", "shipped", "delivered") and owners.get(o["vendor"]) == actor:
            o.update(status=new, updated_at=ts)
            if new != "pending":
                o[f"{new}_at"] = ts
    return orders


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_status_batch_matches_serial(spark, root, folder):
    sf_dir = os.path.join(root, folder)
    want = serial_status(sf_dir)
    out = changes.order_status_batch(load_marketplace(spark, sf_dir))["orders"].select(
        "id", "status", "confirmed_at", "shipped_at", "delivered_at", "cancelled_at", "updated_at")
    for row in rows_of(out):
        w = want[row[0]]
        expect = (w["status"],) + tuple(None if w[k] is None else _naive(w[k]) for k in
                                        ("confirmed_at", "shipped_at", "delivered_at", "cancelled_at", "updated_at"))
        assert row[1:] == expect, (row, expect)


def test_stock_competition_hot_product_matches_serial(spark):
    # Made-up requests: most claim one hot product; some also claim a second one.
    import random
    rnd = random.Random(3)
    stock = {1: 40, 2: 9}
    rows, wants = [], []
    for rid in range(120):
        at = dt.datetime(2025, 7, 1) + dt.timedelta(minutes=rnd.randint(0, 50))
        claims = {1: rnd.randint(1, 3)}
        if rnd.random() < 0.3:
            claims[2] = rnd.randint(1, 2)
        wants.append((at, rid, claims))
        rows += [(rid, at, "product", p, q, stock[p]) for p, q in claims.items()]
    demands = spark.createDataFrame(rows, "request_id long, requested_at timestamp, res_kind string, "
                                          "res_id long, qty long, stock long")
    got = {r.request_id: r.accepted for r in
           changes.resolve_stock_competition(spark, demands, demands.select("request_id"), buckets=4).collect()}
    left, want = dict(stock), {}
    for at, rid, claims in sorted(wants, key=lambda w: (w[0], w[1])):
        ok = all(q <= left[p] for p, q in claims.items())
        if ok:
            for p, q in claims.items():
                left[p] -= q
        want[rid] = ok
    assert got == want


@pytest.mark.parametrize("busy, few", [(5, 0), (20_000, 50_000)])
def test_chained_claims_settle_in_few_steps(spark, busy, few):
    # Made-up requests: each claims two of six products, so that every refusal frees stock for others.
    import random
    rnd = random.Random(8)
    stock = {p: 30 for p in range(6)}
    wants = [(dt.datetime(2025, 7, 1) + dt.timedelta(minutes=rnd.randint(0, 90)), rid,
              {p: rnd.randint(1, 9) for p in rnd.sample(range(6), 2)}) for rid in range(150)]
    rows = [(rid, at, "product", p, q, stock[p]) for at, rid, claims in wants for p, q in claims.items()]
    demands = spark.createDataFrame(rows, "request_id long, requested_at timestamp, res_kind string, "
                                          "res_id long, qty long, stock long")
    group = f"chained claims {few}"
    spark.sparkContext.setJobGroup(group, group)
    got = {r.request_id for r in changes.resolve_stock_competition(
        spark, demands, demands.select("request_id"), buckets=4, busy=busy, few=few).filter("accepted").collect()}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    left, want = dict(stock), set()
    for _, rid, claims in sorted(wants, key=lambda w: w[:2]):
        if all(q <= left[p] for p, q in claims.items()):
            left = {p: n - claims.get(p, 0) for p, n in left.items()}
            want.add(rid)
    assert got == want
    assert few == 0 or jobs < 40, jobs


def test_sold_out_product_refuses_later_cart_adds(spark):
    # Made-up marketplace: one seller, a product with two units and a cheaper one.
    import tempfile
    folder = tempfile.mkdtemp(prefix="sold-out-")
    t = [dt.datetime(2025, 7, 2, 9, m) for m in range(10)]
    tables = {
        "sellers": [(1, 50, "Shop", None, ["Kitchen"], None, None, None, None, Decimal("10.00"), "approved", None,
                     t[0], t[0], t[0], t[0])],
        "products": [(100, 1, "Kettle", None, "Kitchen", Decimal("5.00"), 2, None, "active", t[0], t[0]),
                     (101, 1, "Cup", None, "Kitchen", Decimal("3.00"), 10, None, "active", t[0], t[0])],
        "cart_items": [(1, 7, 100, 2, t[0], t[0])],
        "wishlist_items": [],
        "shopper_requests": [
            (5, 9, 100, "cart_add", 1, None, None, None, t[1]),
            (1, 7, None, "checkout", None, "A", "Street 1", "123", t[2]),
            (2, 8, 100, "cart_add", 1, None, None, None, t[3]),
            (3, 8, 101, "cart_add", 1, None, None, None, t[4]),
            (4, 8, None, "checkout", None, "B", "Street 2", "456", t[5]),
            (6, 9, None, "checkout", None, "C", "Street 3", "789", t[6]),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, ddl(name)).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    carts, _, verdicts, orders = serial_shopper(folder)
    out = changes.checkout_batch(load_marketplace(spark, folder))
    got_orders = sorted(rows_of(out["orders"].select(
        "request_id", "customer_id", "vendor_id", "total_amount", "commission_amount", "vendor_earning",
        "line_count")))
    assert got_orders == sorted(orders)
    assert [o[0] for o in sorted(orders)] == [1, 4]
    got_carts = {(r[0], r[1]): r[2] for r in rows_of(out["cart_items"].select("customer_id", "product_id",
                                                                              "quantity"))}
    assert got_carts == {k: v["q"] for k, v in carts.items()}


def _bundle(spark, **tables):
    """A marketplace of made-up rows, given as dicts; columns left out are null."""
    def frame(name, rows):
        fields = [f.split()[0] for f in ddl(name).replace("`", "").split(", ")]
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ddl(name))

    return Marketplace(spark, tables={name: frame(name, rows) for name, rows in tables.items()})


def test_refilled_cart_above_stock_is_short_of_stock(spark):
    # Made up: the first checkout empties the cart, which is then refilled beyond the stock.
    t = [dt.datetime(2025, 7, 2, 9, m) for m in range(5)]
    ship = dict(shipping_name="A", shipping_address="Street 1", shipping_phone="123")
    m = _bundle(spark, sellers=[dict(id=1, user_id=50, status="approved", commission_rate=Decimal("10.00"))],
                products=[dict(id=100, vendor_id=1, name="Kettle", price=Decimal("5.00"), stock_quantity=3,
                               status="active")],
                cart_items=[dict(id=1, customer_id=7, product_id=100, quantity=1, created_at=t[0], updated_at=t[0])],
                wishlist_items=[],
                shopper_requests=[
                    dict(request_id=1, customer_id=7, action="checkout", requested_at=t[1], **ship),
                    dict(request_id=2, customer_id=7, product_id=100, action="cart_add", quantity=9,
                         requested_at=t[2]),
                    dict(request_id=3, customer_id=7, action="checkout", requested_at=t[3], **ship)])
    out = changes.checkout_batch(m)
    assert rows_of(out["rejected"]) == [(3, "insufficient_stock")]


def test_checkouts_that_lost_their_stock_can_be_retried(spark, tmp_path):
    # Made up: three buyers want two of three kettles each, the last one more than there ever were.
    t = [dt.datetime(2025, 7, 2, 9, m) for m in range(5)]
    ship = dict(shipping_name="A", shipping_address="Street 1", shipping_phone="123")
    m = _bundle(spark, sellers=[dict(id=1, user_id=50, status="approved", commission_rate=Decimal("10.00"))],
                products=[dict(id=100, vendor_id=1, name="Kettle", price=Decimal("5.00"), stock_quantity=3,
                               status="active")],
                cart_items=[dict(id=c, customer_id=c, product_id=100, quantity=q, created_at=t[0], updated_at=t[0])
                            for c, q in [(7, 2), (8, 2), (9, 4)]],
                wishlist_items=[],
                shopper_requests=[dict(request_id=c, customer_id=c, action="checkout", requested_at=t[c - 6], **ship)
                                  for c in (7, 8, 9)] + [dict(request_id=10, customer_id=8, action="checkout",
                                                              requested_at=t[4])])
    got = batch.checkout_batch_retryable(m, str(tmp_path)).orderBy("request_id")
    assert rows_of(got) == [(7, 7, "accepted", None), (8, 8, "retryable", "insufficient_stock"),
                            (9, 9, "rejected", "insufficient_stock"), (10, 8, "rejected", "missing_shipping")]
    written = [p for p in tmp_path.rglob("retryable_requests") if p.is_dir()]
    again = spark.read.parquet(str(written[0]))
    assert again.columns == m.shopper_requests.columns and [r.request_id for r in again.collect()] == [8]


def test_every_cancellation_returns_units(spark):
    # Made up: order 1 is cancelled, revived by its seller and cancelled again.
    t = [dt.datetime(2025, 7, 2, 9, m) for m in range(5)]
    request = dict(order_id=1)
    m = _bundle(spark, sellers=[dict(id=1, user_id=50, status="approved")],
                products=[dict(id=100, vendor_id=1, stock_quantity=3, status="out_of_stock")],
                vendor_orders=[dict(id=1, customer_id=7, vendor_id=1, status="pending")],
                order_lines=[dict(id=1, order_id=1, product_id=100, quantity=2)],
                order_status_requests=[
                    dict(request, request_id=1, actor_account_id=7, new_status="cancelled", requested_at=t[1]),
                    dict(request, request_id=2, actor_account_id=50, new_status="pending", requested_at=t[2]),
                    dict(request, request_id=3, actor_account_id=7, new_status="cancelled", requested_at=t[3])])
    out = changes.order_status_batch(m)
    assert rows_of(out["products"].select("stock_quantity", "status")) == [(7, "active")]


def test_merges_write_whole_tables(spark):
    # Made-up patches: blank text counts as not supplied, the later value wins.
    old, t = dt.datetime(2025, 1, 1), [dt.datetime(2025, 7, 2, 9, m) for m in range(5)]
    m = _bundle(spark, sellers=[dict(id=1, user_id=50, business_name="Shop", logo_url="a.png", status="approved",
                                     commission_rate=Decimal("10.00"), updated_at=old)],
                products=[dict(id=100, vendor_id=1, name="Kettle", description="Old", price=Decimal("5.00"),
                               stock_quantity=3, status="active", created_at=old, updated_at=old)])
    edits = spark.createDataFrame(
        [(1, t[0], 1, 100, "", "New", None, None, 0, None, "k.png"),
         (2, t[1], 1, None, "Cup", "White", "", Decimal("2.00"), None, None, None)],
        "change_id long, ts timestamp, actor_vendor_id long, product_id long, name string, description string, "
        "category string, price decimal(10,2), stock_quantity int, status string, image_url string")
    products = changes.merge_products(m, edits).orderBy("price", ascending=False)
    assert products.columns == m.products.columns
    assert [r[1:] for r in rows_of(products)] == [
        (1, "Kettle", "New", None, 5.0, 0, "k.png", "active", old, t[0]),
        (1, "Cup", "White", None, 2.0, 0, None, "active", t[1], t[1])]
    patches = spark.createDataFrame(
        [(1, t[0], 1, "logo_url", "b.png"), (2, t[1], 1, "compliance_notes", "Checked"), (3, t[2], 1, "status", "Gone")],
        "change_id long, ts timestamp, seller_id long, field string, value string")
    sellers = changes.merge_vendors(m, patches)
    assert sellers.columns == m.sellers.columns
    assert rows_of(sellers.select("business_name", "logo_url", "compliance_notes", "status", "updated_at")) == [
        ("Shop", "b.png", "Checked", "approved", t[1])]
