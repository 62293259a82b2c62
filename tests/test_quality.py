"""The audit's quarantine on made-up rows that each break one kind of rule."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import quality
from marketlens.sources.tables import Marketplace, ddl


def test_breaching_rows_leave_the_clean_table(spark):
    # Made-up accounts: two share an email, one has no id, one an unknown role.
    t = dt.datetime(2025, 7, 1)
    rows = [(1, "A", "same@example.com", "customer"), (2, "B", "same@example.com", "customer"),
            (None, "C", "c@example.com", "customer"), (4, "D", "d@example.com", "owner"),
            (5, "E", "e@example.com", "admin")]
    accounts = spark.createDataFrame([(*r, None, t, t) for r in rows], ddl("accounts"))
    carts = spark.createDataFrame([(1, 1, 9, 1, t, t), (2, 1, 9, 1, t, t), (3, 5, 9, 0, t, t), (4, 5, 8, 1, t, t),
                                   (5, 4, 9, 1, t, t)], ddl("cart_items"))
    products = spark.createDataFrame([(9, 1, "Cup", None, None, 1, 1, None, "active", t, t)],
                                     ddl("products").replace("decimal(10,2)", "int"))
    m = Marketplace(spark, tables={"accounts": accounts, "cart_items": carts, "products": products})
    clean, broken = quality.split_table(m, "accounts")
    assert [r.id for r in clean.collect()] == [5]
    assert {r.name: r.rules for r in broken.collect()} == {
        "A": ["unique:email"], "B": ["unique:email"], "C": ["not_null:id"], "D": ["domain:role"]}
    clean, broken = quality.split_table(m, "cart_items")
    assert [r.id for r in clean.collect()] == [5]
    assert {r.id: r.rules for r in broken.collect()} == {
        1: ["unique:customer_id,product_id"], 2: ["unique:customer_id,product_id"],
        3: ["range:quantity"], 4: ["fk:product_id"]}
