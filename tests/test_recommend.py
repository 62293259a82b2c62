"""Hybrid lists against a brute force in NumPy, on a dense catalogue with nearly equal prices made up here."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np

from marketlens.operators import recommend
from marketlens.sources.tables import Marketplace, ddl


def _bundle(spark, **tables):
    def frame(name, rows):
        names = [f.name for f in spark.createDataFrame([], ddl(name)).schema]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl(name))

    return Marketplace(spark, tables={name: frame(name, rows) for name, rows in tables.items()})


def test_hybrid_lists_equal_a_brute_force(spark):
    rng = random.Random(6)
    # Prices a cent apart around two levels, in shuffled order of ids, between 0 and 10,000.
    prices = [0, 1_000_000] + [500_000 + n // 2 for n in range(70)] + [200_000 + n for n in range(40)]
    rng.shuffle(prices)
    products = [dict(id=i + 1, vendor_id=1, name=f"p{i}", category="Toys" if p >= 500_000 or i % 7 == 0 else "Books",
                     price=Decimal(p) / 100, status="active") for i, p in enumerate(prices)]
    baskets = {c: rng.sample(range(1, len(products) + 1), rng.choice([1, 1, 2, 5, 30])) for c in range(1, 41)}
    orders = [dict(id=c, customer_id=c, vendor_id=1, status="delivered") for c in baskets]
    lines = [dict(id=100 * c + n, order_id=c, product_id=p, quantity=rng.randint(1, 3)) for c, b in baskets.items()
             for n, p in enumerate(b)]
    m = _bundle(spark, sellers=[dict(id=1, user_id=1, business_name="S", status="approved")], products=products,
                accounts=[dict(id=c, role="customer") for c in baskets], vendor_orders=orders, order_lines=lines)

    units = np.zeros((41, len(products)))
    for line in lines:
        units[line["order_id"], line["product_id"] - 1] = line["quantity"]
    norm = np.linalg.norm(units, axis=0)
    collab = units.T @ units / np.where(norm > 0, norm, 1)[:, None] / np.where(norm > 0, norm, 1)
    p = np.array([float(r["price"]) for r in products]) / 10_000
    cat = np.array([r["category"] for r in products])
    content = ((cat[:, None] == cat) + np.outer(p, p)) / np.sqrt(np.outer(1 + p * p, 1 + p * p))
    want, decided = [], 0
    for c, basket in baskets.items():
        own = np.array(basket) - 1
        score = (0.7 * collab + 0.3 * content)[own].sum(axis=0)
        open_ = [j for j in range(len(products)) if j not in own]
        ranked = sorted(open_, key=lambda j: (-round(score[j], 9), j))[:8]
        decided += ranked != sorted(open_, key=lambda j: (-score[j], j))[:8]
        want += [(c, n, j + 1) for n, j in enumerate(ranked, 1)]
    assert decided  # some lists depend on ties of unequal prices
    got = recommend.hybrid_recommendations(m).select("customer_id", "rank", "product_id").collect()
    assert sorted(map(tuple, got)) == want


def test_pairs_are_not_joined_after_counting(spark):
    matrix = spark.createDataFrame([(1, 1, 3), (1, 2, 4), (2, 1, 4), (2, 3, 1)], "customer_id long, product_id long, quantity long")
    pairs = recommend.cosine_pairs(matrix)
    want = {(1, 2): 12 / (5 * 4), (1, 3): 4 / (5 * 1)}
    assert {(r.product_id, r.other_id): r.score for r in pairs.collect()} == want | {(j, i): v for (i, j), v in want.items()}
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[:plan.index("Aggregate")]


def test_neighbour_sums_are_complete_without_moving_them(spark):
    matrix = spark.createDataFrame([(c, (c * n) % 11, 1 + n % 3) for c in range(1, 30) for n in range(1, 5)],
                                   "customer_id long, product_id long, quantity long").dropDuplicates(["customer_id", "product_id"])
    pairs = recommend.pairs_by_candidate(recommend.cosine_pairs(matrix), 4)
    slices = recommend.buyer_slices(matrix, 20)
    assert len(slices) > 2
    got = {(r.customer_id, r.product_id): r.collab for part in slices for r in recommend.neighbour_sums(part, pairs).collect()}
    similar = {(r.product_id, r.other_id): r.score for r in recommend.cosine_pairs(matrix).collect()}
    baskets = {}
    for r in matrix.collect():
        baskets.setdefault(r.customer_id, set()).add(r.product_id)
    want = {(c, j): sum(similar.get((b, j), 0) for b in basket) for c, basket in baskets.items() for j in range(11) if j not in basket}
    want = {key: total for key, total in want.items() if total}
    assert got.keys() == want.keys() and all(abs(got[key] - want[key]) < 1e-12 for key in want)
    plan = recommend.neighbour_sums(slices[0], pairs)._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("REPARTITION_BY_NUM")]
    assert above.count("Exchange hashpartitioning") == 1  # the pairs by candidate, and nothing above them
