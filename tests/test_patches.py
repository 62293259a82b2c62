"""Listing and seller changes against serial versions, on rows and requests made up here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from marketlens.operators import patches
from marketlens.sources.tables import Marketplace, ddl

OLD, START = dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 2)


def _table(spark, rows, schema):
    names = [f.name for f in spark.createDataFrame([], schema).schema]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema).repartition(3)


def _bundle(spark, **tables):
    return Marketplace(spark, tables={name: _table(spark, rows, ddl(name)) for name, rows in tables.items()})


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_listing_changes_equal_a_serial_run(spark):
    rng = random.Random(4)
    sellers = [dict(id=i, user_id=50 + i, status=rng.choice(["approved", "approved", "pending"])) for i in range(1, 7)]
    products = [dict(id=10 * i, vendor_id=rng.randint(1, 6), name=f"p{i}", category=rng.choice([None, "", " Toys"]),
                     description=rng.choice([None, "", "old"]), price=Decimal("2.50"), stock_quantity=i % 3, status="active",
                     created_at=OLD, updated_at=OLD) for i in range(1, 31)]
    carts, lines = ([dict(id=i, product_id=rng.choice([None, 10, 20, 30, 40, 50, 7]), quantity=1) for i in range(40)] for _ in "ab")
    requests = []
    for n in range(300):
        action = rng.choice(["insert", "update", "update", "delete", "Delete", None] if n % 3 else ["update"])
        product = rng.choice(products)
        actor = product["vendor_id"] if rng.random() < 0.8 else rng.randint(1, 7)
        requests.append(dict(
            request_id=n, ts=START + dt.timedelta(minutes=rng.randint(0, 60)), actor_vendor_id=actor, action=action,
            product_id=None if action == "insert" else rng.choice([product["id"]] * 9 + [999]), name=rng.choice([None, "", f"n{n}"]),
            category=rng.choice([None, "", f"c{n}"]), price=rng.choice([None, Decimal(n)]), stock_quantity=rng.choice([None, 0, n])))
    m = _bundle(spark, sellers=sellers, products=products, cart_items=carts, wishlist_items=carts, order_lines=lines,
                customer_events=carts)
    out = patches.apply_listing_changes(m, _table(spark, requests + requests[:20], patches.LISTING_REQUEST))

    now, next_id, rejected = {p["id"]: dict(p) for p in products}, 301, []
    approved = {s["id"] for s in sellers if s["status"] == "approved"}
    for r in sorted(requests, key=lambda r: (r["ts"], r["request_id"])):
        given = {f: r[f] for f in patches.LISTING_FIELDS if r.get(f) not in (None, "")}
        listing = now.get(r["product_id"])
        if r["action"] == "insert":
            reason = "seller_not_approved" if r["actor_vendor_id"] not in approved else None if r["name"] else "missing_name"
            if not reason:
                now[next_id] = {"stock_quantity": 0, "status": "active", **given, "id": next_id, "created_at": r["ts"],
                                "vendor_id": r["actor_vendor_id"], "updated_at": r["ts"]}
                next_id += 1
        elif r["action"] in ("update", "delete"):
            reason = "unknown_product" if not listing else None if listing["vendor_id"] == r["actor_vendor_id"] else "not_owner"
            if not reason and r["action"] == "delete":
                del now[r["product_id"]]
            elif not reason:
                listing.update(given, updated_at=r["ts"])
        else:
            reason = "unknown_action"
        if reason:
            rejected.append((r["request_id"], reason))
    assert out["products"].columns == m.products.columns
    assert _rows(out["products"]) == sorted((tuple(p.get(c) for c in m.products.columns) for p in now.values()), key=str)
    assert _rows(out["rejected"]) == sorted(rejected, key=str)
    gone = {p["id"] for p in products} - set(now)
    assert gone and _rows(out["cart_items"].select("id")) == sorted(((c["id"],) for c in carts if c["product_id"] not in gone), key=str)
    assert _rows(out["order_lines"].select("id", "product_id")) == sorted(
        ((c["id"], None if c["product_id"] in gone else c["product_id"]) for c in lines), key=str)


def test_seller_changes_tell_empty_from_missing(spark):
    base = dict(user_id=1, business_name=" Shop ", categories=["Toys"], contact_email="a@b.example", status="pending",
                commission_rate=Decimal("10.00"), compliance_notes="", approved_at=OLD, updated_at=OLD)
    m = _bundle(spark, sellers=[dict(base, id=i, categories=None if i == 9 else ["Toys"]) for i in range(1, 10)])

    def ask(n, seller, change, **fields):
        return dict(request_id=n, seller_id=seller, change=change, ts=START + dt.timedelta(minutes=n), **fields)

    requests = [ask(1, 1, "profile", business_name="", categories=[], contact_email=None),
                ask(2, 2, "profile", categories=None, business_description="New"),
                ask(3, 3, "status", status="approved"), ask(4, 4, "status", status="Approved"),
                ask(5, 5, "status", status="suspended", compliance_notes="Look"), ask(6, 6, "commission", commission_rate=Decimal("100.01")),
                ask(7, 7, "commission", commission_rate=Decimal("100")), ask(8, 7, "commission", commission_rate=Decimal("12.5")),
                ask(9, 8, "commission"), ask(10, 99, "profile"), ask(11, 8, "other"), ask(12, 8, "status"),
                ask(13, 8, "profile", status="approved", commission_rate=Decimal("1"))]
    out = patches.apply_seller_changes(m, _table(spark, requests + requests[:3], patches.SELLER_REQUEST))
    at = {n: START + dt.timedelta(minutes=n) for n in range(14)}
    want = {i: dict(base, id=i) for i in range(1, 10)}
    want[9]["categories"] = None
    want[1].update(categories=[], updated_at=at[1])
    want[2].update(business_description="New", updated_at=at[2])
    want[3].update(status="approved", approved_at=at[3], updated_at=at[3])
    want[5].update(status="suspended", compliance_notes="Look", updated_at=at[5])
    want[7].update(commission_rate=Decimal("12.50"), updated_at=at[8])
    want[8].update(updated_at=at[13])
    assert out["sellers"].columns == m.sellers.columns
    assert _rows(out["sellers"]) == sorted((tuple(s.get(c) for c in m.sellers.columns) for s in want.values()), key=str)
    assert _rows(out["rejected"]) == sorted([(4, "bad_status"), (6, "bad_rate"), (9, "bad_rate"), (10, "unknown_seller"),
                                             (11, "unknown_change"), (12, "bad_status")], key=str)
