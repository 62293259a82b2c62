"""A similarity join of documents on their word n-grams, exact in its threshold.

The hash order of all n-grams is cut into vertical fragments, and a document's n-grams fall
into them. Two similar sets differ in few n-grams, so some fragment holds the same ones in
both: equal fragments name the candidates. A fragment holds two n-grams or more, since many
unrelated texts share a single one, the more the larger the table. Candidates are then
compared by counting the overlap in each fragment of the order separately and summing the
counts for each pair.

N-grams that very many documents share say nothing about similarity, so a document's
fragments leave them out unless the document mostly consists of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected
from marketlens.llm.tables import StepTable, keeps_columns, stored
from marketlens.llm.words import Texts, mix, text_runs

COMMON_ROWS = 20  # documents that hold a common n-gram, at least
COMMON_SHARE = 0.001  # and their share of all documents
COUNTED_GRAMS = 1 << 18  # n-grams that a task keeps counts of
BLOCK_ROWS = 1024  # documents compared with each other in one task
BLOCK_GRAMS = 1_000_000
MOST_FRAGMENTS = 250  # of a set in one size class
SHARES = 4  # turns in which equal fragments are looked for
COLUMNS = 4096  # n-grams in one fragment of a comparison
SMALLEST = 13  # sets below this size are found by what stays when few n-grams are left out


def gram_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each document; all its words if they are fewer."""
    at, found = texts.windows(size)
    cut = np.searchsorted(at, texts.first)
    sets = []
    for i, (first, last) in enumerate(zip(texts.first, texts.first[1:])):
        if last - first >= size:
            sets.append(np.unique(found[cut[i]:cut[i + 1]]))
        else:
            words = texts.hash[first:last]
            sets.append(mix(np.bitwise_xor.reduce(mix(words + np.arange(1, len(words) + 1, dtype=np.uint64)),
                                                  keepdims=True)) if len(words) else words)
    return sets


def set_key(grams: np.ndarray) -> int:
    total = np.add.reduce(mix(grams), keepdims=True) + np.uint64(len(grams))
    return int(mix(total)[0].astype(np.int64)) if len(grams) else 0


class GramCounts:
    """Counts of the most frequent n-grams among any number of them, in bounded memory.

    When more than ``limit`` n-grams are held, all counts fall by that of the first one in excess
    and those at zero go. So a count is never too high, and too low by at most one for each
    ``limit`` n-grams counted.
    """

    def __init__(self, limit: int = COUNTED_GRAMS):
        self.limit, self.waiting, self.size = limit, [], 0
        self.grams, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def add(self, sets: list[np.ndarray]) -> None:
        self.waiting += sets
        self.size += sum(map(len, sets))
        if self.size > self.limit:
            self.settle()

    def settle(self) -> None:
        new = [np.zeros(0, dtype=np.uint64), *self.waiting]
        grams, times = np.unique(np.concatenate(new), return_counts=True)
        both, place = np.unique(np.concatenate([self.grams, grams]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([self.counts, times]), minlength=len(both)).astype(np.int64)
        if len(both) > self.limit:
            counts -= np.partition(counts, -self.limit - 1)[-self.limit - 1]
            both, counts = both[counts > 0], counts[counts > 0]
        self.grams, self.counts, self.waiting, self.size = both, counts, [], 0


def fragment_count(lower: int, percent: int) -> int:
    """Fragments for sets of ``lower`` to twice as many n-grams, if one n-gram suffices for each.

    At most a known number of n-grams differ between similar sets, and hashing spreads them
    evenly. With this many fragments about two dozen stay equal, so the chance that none
    does is below one in a billion.
    """
    changed = 4 * lower * (100 - percent) / (100 + percent)
    count = 30
    while count * math.exp(-changed / count) < 24:
        count += 1
    return count


@lru_cache(maxsize=None)
def fragment_plan(lower: int, percent: int) -> tuple[int, int, int]:
    """How often sets of ``lower`` to twice as many n-grams are cut, into how many fragments, and
    the least n-grams that a fragment needs.

    Many unrelated texts share a single n-gram somewhere, few share two that fall together. So
    fragments need two, and the cuts are as many as keep the chance that similar sets have none in
    common below one in a billion, even if half of their n-grams are left out as common ones.
    If ``percent`` is too low for that, one cut has to do with single n-grams.
    """
    count = np.arange(2, 4 * lower)
    apart = 1 - 1 / count
    keys = np.zeros(len(count))
    for total in (lower * (100 + percent) // 100, 3 * lower, 4 * lower):  # of both sets' sizes
        changed = total * (100 - percent) // (100 + percent)
        shared = max((total - 3 * changed) // 4, 1)
        equal = apart ** changed * (1 - apart ** shared - shared / count * apart ** (shared - 1))
        keys = np.maximum(keys, math.log(1e-9) / np.log1p(-np.clip(equal, 1e-12, 1 - 1e-12)))
    cuts = np.ceil(keys / count)
    best = int(np.argmin(cuts * count))
    if cuts[best] * count[best] > max(MOST_FRAGMENTS, 2 * fragment_count(lower, percent)):
        return 1, fragment_count(lower, percent), 1
    return int(cuts[best]), int(count[best]), 2


@lru_cache(maxsize=None)
def kept_choices(n: int, percent: int) -> np.ndarray:
    """A row of ones and zeros for each part of a set of ``n`` that a similar set can share.

    The intersection holds at least ``percent`` of each hundred n-grams of either set.
    """
    most = n * (100 - percent) // 100
    left_out = [c for size in range(most + 1) for c in combinations(range(n), size)]
    kept = np.ones((len(left_out), n), dtype=np.uint64)
    for row, places in zip(kept, left_out):
        row[list(places)] = 0
    return kept


def fragment_keys(grams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's fragments. Similar sets have one in common."""
    n, keys = len(grams), []
    if n < SMALLEST:
        keys.append(mix(kept_choices(n, percent) @ mix(grams)))  # the intersection is among these parts
    rare = grams
    if len(common):
        rare = grams[common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] != grams]
    variants = [(rare, 1)] * (10 * len(rare) >= 3 * n) + [(grams, 2)] * (10 * len(rare) <= 5 * n)
    lower = SMALLEST
    while 100 * n >= percent * lower:
        if n < 2 * lower:
            cuts, count, least = fragment_plan(lower, percent)
            cut = np.arange(cuts, dtype=np.uint64)[:, None]
            for chosen, kind in variants:
                part = ((mix(chosen + cut) >> np.uint64(33)) % np.uint64(count) + cut * np.uint64(count)).ravel()
                order = np.argsort(part, kind="stable")
                own, first, held = np.unique(part[order], return_index=True, return_counts=True)
                if len(own):
                    sums = np.add.reduceat(mix(chosen)[order % len(chosen)], first)
                    place = own + np.uint64((lower * 4 + kind) << 32)
                    keys.append(mix(sums + mix(place))[held >= least])
        lower *= 2
    return np.concatenate(keys) if keys else grams[:0]


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component by links within the list.

    ``percent`` is the least intersection for each hundred n-grams of the union.
    """
    sizes = np.array([len(s) for s in sets])
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, COLUMNS):  # one fragment of the n-gram order after the other
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, width - start)), dtype=np.float32)
        held[row[a:b], column[a:b] - start] = 1
        overlap += held @ held.T
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, True)
    roots = np.arange(len(sets))
    while True:
        new = np.where(linked, roots[None, :], len(sets)).min(axis=1)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def _arrays(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))


@keeps_columns
def similar_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                       percent: int = 80) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``leads_component`` to the documents.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Two
    documents link when their sets of ``size``-word n-grams have an intersection of at least
    ``percent`` for each hundred of the union; ``component_id`` is the smallest id reachable
    by links. A text with fewer words is one n-gram; without words it has none and links
    with nothing. All rows stay. Repeated ids are told apart by their texts, so components
    of different texts can have one id; ``leads_component`` marks the one text of each
    component that gives it its id. A document with a null id has a null component and
    leads none. Existing columns of these names are replaced.
    """
    docs = docs.drop("n_shingles", "component_id", "leads_component")
    source = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias("_text"))

    frequent = _common_grams(source, size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in text_runs(batch.column("_text"), lower=True):
                sets = gram_sets(part, size)
                keys = [fragment_keys(s, frequent, percent) for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                values = np.concatenate([np.zeros(0, dtype=np.uint64), *keys]).view(np.int64)
                yield _arrays({"_id": batch.column("_id").slice(rows.start, len(sets)),
                               "_text_key": batch.column("_text_key").slice(rows.start, len(sets)),
                               "_n": np.array([len(s) for s in sets], dtype=np.int64),
                               "_set": np.array([set_key(s) for s in sets], dtype=np.int64),
                               "_fragments": pa.ListArray.from_arrays(pa.array(ends), pa.array(values))})

    described = StepTable(source.withColumn("_text_key", F.xxhash64("_text")).select("_id", "_text_key", "_text").mapInArrow(
        describe, "_id long, _text_key long, _n long, _set long, _fragments array<long>"), "fragments")
    # A set of n-grams is known by one number, whatever the documents that have it.
    fragments = described.rows.filter("_n > 0 and _id is not null").select("_n", "_set", F.explode("_fragments").alias("_fragment"))
    # Of the sets with one fragment each is tied to the next smaller one, if their sizes allow a link.
    # Between two sets that link there are only such steps. The fragments are many and go in turns,
    # so that the disk holds the sorted rows of one share at a time.
    by_size = Window.partitionBy("_fragment").orderBy("_n", "_set")
    shares = [stored(fragments.filter(F.pmod("_fragment", F.lit(SHARES)) == share)
                     .select("_n", F.col("_set").alias("_a"), F.lag("_n").over(by_size).alias("_less"),
                             F.lag("_set").over(by_size).alias("_b"))
                     .filter((F.col("_a") != F.col("_b")) & (100 * F.col("_less") >= percent * F.col("_n")))
                     .select("_a", "_b").distinct(), "ties") for share in range(SHARES)]
    clusters = stored(connected(reduce(DataFrame.union, shares)), "clusters").withColumnRenamed("_id", "_set")
    named = stored(described.rows.drop("_fragments").distinct(), "sets")
    described.delete()
    # Documents are known by id and text together; the order of these pairs is that of the ids.
    node = F.struct("_id", "_text_key")
    classes = stored(named.filter("_n > 0 and _id is not null").groupBy("_set")
                     .agg(F.min(node).alias("_node"), F.first("_n").alias("_n")), "classes")
    linked = classes.join(connected(_links(source, classes, clusters, size, percent)).withColumnRenamed("_id", "_set"), "_set")
    first = linked.groupBy("_root").agg(F.min("_node").alias("_first"))
    found = classes.join(linked.join(first, "_root").select("_set", "_first"), "_set", "left").select(
        "_set", F.coalesce("_first", "_node").alias("_root"))
    components = stored(
        named.join(found, "_set", "left").withColumn("_root", F.coalesce("_root", node))
        .select("_id", "_text_key", F.col("_n").alias("n_shingles"), F.col("_root._id").alias("component_id"),
                (F.col("_root") == node).alias("leads_component")), "components")
    keyed = docs.withColumns({"_doc": F.col(doc_id).cast("long"), "_doc_key": F.xxhash64(text)})
    known = F.col("_doc").isNotNull()
    return (keyed.join(components, keyed["_doc"].eqNullSafe(F.col("_id"))
                       & (keyed["_doc_key"] == F.col("_text_key")), "left")
            .select(*docs.columns, "n_shingles", F.when(known, F.col("component_id")).alias("component_id"),
                    (known & F.col("leads_component")).alias("leads_component")))


def _common_grams(source: DataFrame, size: int) -> np.ndarray:
    """The n-grams that many of all documents hold, sorted.

    Every text is counted. There are at most as many of them as a text has n-grams on average,
    divided by ``COMMON_SHARE``, whatever the size of the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = GramCounts()
        for batch in batches:
            for _, part in text_runs(batch.column("_text"), lower=True):
                counts.add(gram_sets(part, size))
        counts.settle()
        yield _arrays({"_gram": counts.grams.view(np.int64), "_rows": counts.counts})

    texts = source.filter("_text is not null").select("_text")
    least = max(COMMON_ROWS, math.ceil(COMMON_SHARE * texts.count()))
    common = (texts.mapInArrow(count, "_gram long, _rows long").groupBy("_gram").agg(F.sum("_rows").alias("_rows"))
              .filter(F.col("_rows") >= least).select("_gram"))
    return np.sort(common.toPandas()["_gram"].to_numpy(dtype=np.int64).view(np.uint64))


def _links(source: DataFrame, classes: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges ``_a, _b`` that connect the linked documents within each cluster of candidates.

    A large cluster is parted by size, since linked sets are nearly equal in size: each part holds
    two neighbouring size classes. A part that is still large is dealt out in blocks, and every two
    blocks meet in one task.
    """

    def with_blocks(rows: DataFrame) -> DataFrame:
        blocks = rows.groupBy("_root").agg(F.ceil(F.greatest(
            F.count(F.lit(1)) / (BLOCK_ROWS // 2), F.sum("_n") / (BLOCK_GRAMS // 2))).alias("_blocks"))
        return rows.join(blocks.withColumn("_blocks", F.when(F.col("_blocks") > 2, F.col("_blocks")).otherwise(1)), "_root")

    members = with_blocks(clusters.join(classes, "_set"))
    # Classes are a little wider than the ratio of two linked sets' sizes, so these lie in one or in neighbours.
    own_class = F.floor(F.log("_n") / (1.001 * math.log(100 / percent) if percent < 100 else 1.0))
    part = F.explode(F.when(F.col("_blocks") > 1, F.array(own_class, own_class + 1)).otherwise(F.array(F.lit(-1).cast("long"))))
    members = with_blocks(members.withColumn("_part", part).withColumn("_root", F.xxhash64("_root", "_part"))
                          .drop("_blocks", "_part"))
    own = F.pmod(F.xxhash64("_set"), F.col("_blocks"))
    members = members.select("_node.*", "_set", "_root", own.alias("_own"), "_blocks")
    keyed = source.withColumn("_text_key", F.xxhash64("_text"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in text_runs(batch.column("_text"), lower=True):
                sets = gram_sets(part, size)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = np.concatenate([np.zeros(0, dtype=np.uint64), *sets]).view(np.int64)
                yield _arrays({c: batch.column(c).slice(rows.start, len(sets)) for c in ("_set", "_root", "_own", "_blocks")}
                              | {"_grams": pa.ListArray.from_arrays(pa.array(ends), pa.array(values))})

    sets = (keyed.join(members, ["_id", "_text_key"]).dropDuplicates(["_set", "_root"])
            .select("_set", "_root", "_own", "_blocks", "_text")
            .mapInArrow(collect, "_set long, _root long, _own long, _blocks long, _grams array<long>"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    paired = sets.withColumn("_other", other).select(
        "_set", "_root", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"), "_grams")

    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("_set").combine_chunks()
        lists = group.column("_grams").combine_chunks()
        values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        roots = linked_roots([values[a:b] for a, b in zip(ends, ends[1:])], percent)
        apart = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table({"_a": nodes.take(pa.array(apart)), "_b": nodes.take(pa.array(roots[apart]))})

    return paired.groupBy("_root", "_i", "_j").applyInArrow(compare, "_a long, _b long")
