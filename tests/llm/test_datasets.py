"""Clustering and dataset proofs against serial versions, on small rows made up here with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from marketlens.llm import centroids, merkle


def serial_clusters(rows, dims, scale, k, rounds, seed):
    kept = [(i, [math.floor(scale * c) for c in v]) for i, v in rows
            if v is not None and len(v) == dims and all(c is not None and math.isfinite(c) for c in v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centres)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centres


@pytest.mark.parametrize("k", [1, 5, 500])
def test_clusters_equal_a_serial_run(spark, k):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 4, 0.4) for _ in range(6)]) for i in range(150)]
    rows += rows[:9]  # repeated rows
    rows += [(None, [1.5] * 6), (900, None), (901, [0.1] * 5), (902, [0.1, None, 0.1, 0.1, 0.1, 0.1]), (903, []),
             (904, [math.nan] * 6), (905, [math.inf] * 6), (906, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows],
                                  "vec_id long, embedding array<float>, cluster int, x int").repartition(5)
    as_floats = table.select("vec_id", "embedding").collect()
    found, centres = centroids.cluster_vectors(table, dims=6, k=k, rounds=4)
    want, want_centres = serial_clusters([tuple(r) for r in as_floats], 6, 256, k, 4, 2)
    order = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(want, key=order)
    assert centres.tolist() == want_centres


def test_no_vectors_make_no_clusters(spark):
    table = spark.createDataFrame([(1, [0.5])], "vec_id long, embedding array<float>")
    found, centres = centroids.cluster_vectors(table)
    assert found.columns == ["vec_id", "cluster", "distance"] and not found.count() and not len(centres)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def serial_tree(nodes, fanout):
    """The root over ``nodes`` and each one's steps up as (before, after)."""
    steps, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                around = "".join(nodes[run.start:at]), "".join(nodes[at + 1:run.stop])
                for leaf in under[at]:
                    steps[leaf].append(around)
        nodes, under = [sha("".join(nodes[r.start:r.stop])) for r in runs], [sum((under[i] for i in r), []) for r in runs]
    return nodes[0], steps


@pytest.mark.parametrize("fanout, levels", [(2, 10), (2, 2), (3, 1)])
def test_proofs_equal_a_serial_tree(spark, fanout, levels):
    groups = [None, "", "de", "en", "Zz", "日本"]
    sizes = [1, 2, 3, 37, 8, 5]
    rows = [(n if n % 11 else None, g, sha(f"{g} {n}"), "kept", n) for g, size in zip(groups, sizes) for n in range(size)]
    rows += [rows[-1]] * 2  # repeated rows are leaves of their own
    table = spark.createDataFrame(rows, "id long, lang string, leaf string, root string, _n long").repartition(4)
    found = merkle.merkle_proofs(table, "leaf", "lang", ["id"], fanout, levels)
    found = found.withColumn("folded", merkle.fold(found.leaf, found.proof)).collect()

    subroots, proofs = [], {}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        members = sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        subroot, steps = serial_tree([r[2] for r in members], fanout)
        subroots.append(subroot)
        for r, s in zip(members, steps):
            proofs.setdefault(r[2], []).append((name, s))
    root, upper = serial_tree(subroots, fanout)
    want = sorted((leaf, subroots[names.index(name)], s + upper[names.index(name)])
                  for leaf, found_steps in proofs.items() for name, s in found_steps)
    assert sorted((r.leaf, r.subroot, [tuple(s) for s in r.proof]) for r in found) == want
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert len(found) == len(rows)


def test_no_rows_have_no_proofs(spark):
    table = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle.merkle_proofs(table, "leaf", "lang", ["id"]).collect() == []
