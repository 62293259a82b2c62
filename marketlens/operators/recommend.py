"""Recommendations: co-purchase similarity, content similarity, hybrid lists for
buyers, popularity lists for cold starts, similar products and trending items.

Only sellable products (active, seller approved) are recommended or compared.

Scale notes
-----------
* Co-purchase pairs come from a self-join of the purchase matrix on customer.
  A customer's basket is split into chunks of ``PAIR_CHUNK`` products and the join
  runs on (customer, chunk, chunk), so the pairs of one very large basket are
  spread over many tasks instead of one.
* A buyer's co-purchase sums are finished where the pairs of a candidate product lie: the pairs are
  laid out by candidate and meet the purchases of a slice of the buyers at a time. The many products
  of purchases and pairs are neither moved nor stored, only each task's best ones per buyer.
* Content scores are never computed for all pairs. With ``t = atan(p)`` a
  content score is ``cos(t_i) cos(t_j) [same category] + sin(t_i) sin(t_j)``, so
  a buyer's content sum for product ``j`` is ``A_g cos(t_j) + B sin(t_j)`` where
  ``A_g`` sums ``cos(t_b)`` over its purchases in ``j``'s category ``g`` and ``B``
  sums ``sin(t_b)`` over all of them. Within a category that peaks at
  ``atan2(B, A_g)`` and falls off with distance in ``t``; across categories it
  grows with ``t``. So the exact top ``n`` lies among the ``n`` nearest price
  ranks on each side of each peak and a short prefix of a per-category top list.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.common import (SNAPSHOT, cumulative_counts, day_of, global_top_n, is_valid, round_even,
                                         top_n, utc_date)
from marketlens.sources.tables import Marketplace

COLLAB_WEIGHT = 0.7
CONTENT_WEIGHT = 0.3
PAIR_CHUNK = 256
LEVEL_BUCKETS = 4096
SLICE_ROWS = 80_000  # purchases that are sent to every task at once
QUARTER_PI = math.pi / 4
TIE_ANGLE = 1.2e-4  # beyond this distance from a product's angle, weighted scores differ at 9 places


def sellable_products(m: Marketplace) -> DataFrame:
    """Active products of approved sellers, with the seller's name."""
    sellers = (m.sellers.filter(F.col("status") == "approved")
               .select(F.col("id").alias("vendor_id"), F.col("business_name").alias("vendor_name")))
    return (m.products.filter(F.col("status") == "active")
            .join(sellers, "vendor_id")
            .select(F.col("id").alias("product_id"), "name", "category", "price", "created_at",
                    "vendor_id", "vendor_name"))


def _buyer_lines(m: Marketplace) -> DataFrame:
    valid = m.orders.filter(is_valid() & F.col("customer_id").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id", "created_at")
    return m.lines.filter(F.col("product_id").isNotNull()).join(valid, "order_id")


def purchase_matrix(m: Marketplace) -> DataFrame:
    """Units per (buyer, sellable product) over valid orders, as sparse rows."""
    sellable = sellable_products(m).select("product_id")
    return (_buyer_lines(m).join(sellable, "product_id", "left_semi")
            .groupBy("customer_id", "product_id")
            .agg(F.sum("quantity").cast("bigint").alias("quantity")))


def cosine_pairs(matrix: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Item-item cosine of quantity vectors: ``(product_id, other_id, score)`` with
    score > 0, both directions, from ``(customer_id, product_id, quantity)`` rows."""
    squares = matrix.groupBy("product_id").agg(F.sum(F.col("quantity").cast("double") ** 2).alias("_squares"))
    sizes = matrix.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_size"))
    # The few purchases bring their products' norms along, so the many pairs need no join.
    chunked = (matrix.join(squares, "product_id").join(sizes, "customer_id")
               .withColumn("_chunks", F.ceil(F.col("_size") / F.lit(chunk)).cast("int"))
               .withColumn("_chunk", F.pmod(F.xxhash64("product_id"), F.col("_chunks")).cast("int")))
    left = (chunked.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
            .select("customer_id", F.col("_chunk").alias("_a"), F.col("_other").alias("_b"),
                    F.col("product_id").alias("_i"), F.col("quantity").alias("_qi"), F.col("_squares").alias("_si")))
    right = (chunked.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
             .select("customer_id", F.col("_other").alias("_a"), F.col("_chunk").alias("_b"),
                     F.col("product_id").alias("_j"), F.col("quantity").alias("_qj"), F.col("_squares").alias("_sj")))
    dots = (left.join(right, ["customer_id", "_a", "_b"])
            .filter(F.col("_i") < F.col("_j"))
            .groupBy("_i", "_j").agg(F.sum(F.col("_qi") * F.col("_qj")).cast("double").alias("_dot"),
                                     F.first("_si").alias("_si"), F.first("_sj").alias("_sj")))
    scored = dots.withColumn("score", F.col("_dot") / (F.sqrt("_si") * F.sqrt("_sj"))).filter(F.col("score") > 0)
    # Each pair is counted once and then given in both directions.
    both = F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_id"), "score")
                     for a, b in (("_i", "_j"), ("_j", "_i"))])
    return scored.select(F.inline(both))


def buyer_slices(purchases: DataFrame, rows: int = SLICE_ROWS) -> list[DataFrame]:
    """The purchases of all buyers in slices of about ``rows`` rows; a buyer's rows stay together."""
    slices = max(1, -(-purchases.count() // rows))
    number = F.pmod(F.xxhash64("customer_id"), F.lit(slices))
    return [purchases.filter(number == i) for i in range(slices)]


def pairs_by_candidate(sims: DataFrame, partitions: int = 64) -> DataFrame:
    """Similar pairs as ``(_b, product_id, _s)``, bought product and candidate, all pairs of a candidate in one task."""
    return (sims.select(F.col("product_id").alias("_b"), F.col("other_id").alias("product_id"), F.col("score").alias("_s"))
            .repartition(partitions, "product_id"))


def neighbour_sums(purchases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Summed similarity ``(customer_id, product_id, collab)`` of each unbought candidate to a buyer's purchases.

    ``purchases`` is one of :func:`buyer_slices`, a bounded broadcast; ``pairs`` come from
    :func:`pairs_by_candidate`, so that every sum is complete without a shuffle.
    """
    mine = F.broadcast(purchases.select("customer_id", F.col("product_id").alias("_b")))
    return (pairs.join(mine, "_b").groupBy("product_id", "customer_id").agg(F.sum("_s").alias("collab"))
            .join(F.broadcast(purchases.select("customer_id", "product_id")), ["customer_id", "product_id"], "left_anti"))


def collab_enabled(m: Marketplace, sellable: DataFrame) -> DataFrame:
    """One row, one flag: co-purchase scoring needs two buyers, of whatever product, and
    two sellable products."""
    buyers = _buyer_lines(m).agg(F.count_distinct("customer_id").alias("_buyers"))
    items = sellable.agg(F.count(F.lit(1)).alias("_items"))
    return buyers.crossJoin(items).select(((F.col("_buyers") >= 2) & (F.col("_items") >= 2)).alias("_collab"))


def copurchase_similarity(m: Marketplace) -> DataFrame:
    """Cosine similarity of sellable products' purchase vectors across buyers."""
    matrix = purchase_matrix(m)
    flag = collab_enabled(m, sellable_products(m))
    return (cosine_pairs(matrix).crossJoin(F.broadcast(flag))
            .filter(F.col("_collab")).drop("_collab"))


def scaled_catalog(sellable: DataFrame) -> DataFrame:
    """Sellable products with min-max scaled price ``p`` (0 if all prices are equal),
    its angle ``t = atan(p)`` and the category (null as Uncategorized)."""
    stats = sellable.agg(F.min(F.col("price").cast("double")).alias("_lo"),
                         F.max(F.col("price").cast("double")).alias("_hi"))
    p = F.when(F.col("_hi") > F.col("_lo"),
               (F.col("price").cast("double") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(0.0)
    return (sellable.crossJoin(F.broadcast(stats))
            .select("product_id", F.coalesce("category", F.lit("Uncategorized")).alias("cat"),
                    p.alias("p"))
            .withColumn("t", F.atan("p")))


def content_score(p_i, cat_i, p_j, cat_j):
    """Cosine of (category one-hot, scaled price) vectors."""
    same = F.when(cat_i == cat_j, F.lit(1.0)).otherwise(F.lit(0.0))
    return (same + p_i * p_j) / F.sqrt((F.lit(1.0) + p_i * p_i) * (F.lit(1.0) + p_j * p_j))


class PriceIndex:
    """Sorted price ranks of the catalogue per category, for nearest-rank lookups.

    Products are ranked within their category by ``(t, id)`` upwards and by
    ``(-t, id)`` downwards. A lookup of angle ``phi`` finds how many products of
    the category lie below it through value buckets of ``t``: the count below a
    bucket is precomputed, and only the distinct price levels inside the one
    bucket are scanned.
    """

    def __init__(self, catalog: DataFrame, buckets: int = LEVEL_BUCKETS):
        self.buckets = buckets
        up = Window.partitionBy("cat").orderBy("t", "product_id")
        down = Window.partitionBy("cat").orderBy(F.desc("t"), "product_id")
        same = Window.partitionBy("cat", "t").orderBy("product_id")
        self.ranked = (catalog.withColumn("up_rank", F.row_number().over(up) - 1)
                       .withColumn("down_rank", F.row_number().over(down) - 1)
                       .withColumn("level_rank", F.row_number().over(same).cast("long")))
        sizes = catalog.groupBy("cat").agg(F.count(F.lit(1)).alias("cat_n"))
        levels = (catalog.groupBy("cat", "t").agg(F.count(F.lit(1)).alias("cnt"))
                  .withColumn("vb", self.bucket(F.col("t"))))
        self.levels = levels
        per_bucket = levels.groupBy("cat", "vb").agg(F.sum("cnt").alias("_in"))
        grid = sizes.select("cat").crossJoin(F.broadcast(
            catalog.sparkSession.range(buckets + 1).select(F.col("id").cast("int").alias("vb"))))
        before = Window.partitionBy("cat").orderBy("vb").rowsBetween(Window.unboundedPreceding, -1)
        self.base = (grid.join(per_bucket, ["cat", "vb"], "left")
                     .withColumn("base", F.coalesce(F.sum("_in").over(before), F.lit(0)))
                     .select("cat", "vb", "base"))
        self.sizes = sizes

    def bucket(self, angle):
        raw = F.floor(angle / F.lit(QUARTER_PI) * F.lit(self.buckets))
        return F.least(F.lit(self.buckets), F.greatest(F.lit(0), raw)).cast("int")

    def nearest(self, queries: DataFrame, keys: list[str], n: int) -> DataFrame:
        """For queries ``(keys..., cat, phi, k)``: the ``n + k`` products of ``cat``
        nearest above and below ``phi`` in rank order, and all that tie with the farthest of
        them. Returns ``(keys..., product_id)``."""
        q = queries.withColumn("vb", self.bucket(F.col("phi")))
        below = (q.alias("q")
                 .join(self.levels.alias("l"),
                       (F.col("q.cat") == F.col("l.cat")) & (F.col("q.vb") == F.col("l.vb"))
                       & (F.col("l.t") < F.col("q.phi")), "left")
                 .groupBy(*[F.col(f"q.{k}") for k in keys], F.col("q.cat"), F.col("q.vb"), F.col("q.k"))
                 .agg(F.coalesce(F.sum("l.cnt"), F.lit(0)).alias("_in")))
        pos = (below.join(self.base, ["cat", "vb"]).join(self.sizes, "cat")
               .withColumn("_up", F.col("base") + F.col("_in"))
               .withColumn("_down", F.col("cat_n") - F.col("_up")))
        width = F.lit(n) + F.col("k") - 1
        ups = (pos.withColumn("up_rank", F.explode(F.sequence(F.col("_up"), F.col("_up") + width)))
               .join(self.ranked.select("cat", "up_rank", "product_id", "t"), ["cat", "up_rank"]))
        downs = (pos.withColumn("down_rank", F.explode(F.sequence(F.col("_down"), F.col("_down") + width)))
                 .join(self.ranked.select("cat", "down_rank", "product_id", "t"), ["cat", "down_rank"]))
        found = ups.select(*keys, "cat", "k", "product_id", F.col("t").alias("_up"), F.lit(None).cast("double").alias("_down"))
        found = found.unionByName(
            downs.select(*keys, "cat", "k", "product_id", F.lit(None).cast("double").alias("_up"), F.col("t").alias("_down")))
        return found.select(*keys, "product_id").unionByName(self._as_good(found, keys, n))

    def _as_good(self, found: DataFrame, keys: list[str], n: int) -> DataFrame:
        """Products just beyond the farthest ones found, whose scores can equal theirs at 9 places.

        Near its peak a score hardly changes with the price, so a product a little farther away may
        win the tie by its id. Of equal prices the lowest ids suffice.
        """
        ends = found.groupBy(*keys, "cat", "k").agg(F.max("_up").alias("_up"), F.min("_down").alias("_down"))
        ends = ends.select(*keys, "cat", "k", F.explode(F.array(
            F.struct(F.col("_up").alias("t"), F.lit(1).alias("way")), F.struct(F.col("_down").alias("t"), F.lit(-1).alias("way"))))
            .alias("_end")).filter(F.col("_end.t").isNotNull())
        ends = ends.withColumn("vb", F.explode(F.array_distinct(F.array(
            self.bucket(F.col("_end.t")), self.bucket(F.col("_end.t") + F.col("_end.way") * TIE_ANGLE)))))
        beyond = (F.col("t") - F.col("_end.t")) * F.col("_end.way")
        levels = (ends.join(self.levels.select("cat", "vb", "t", "cnt"), ["cat", "vb"])
                  .filter((beyond > 0) & (beyond <= TIE_ANGLE))
                  .withColumn("level_rank", F.explode(F.sequence(F.lit(1).cast("long"), F.least("cnt", F.col("k") + n)))))
        return levels.join(self.ranked.select("cat", "t", "level_rank", "product_id"),
                           ["cat", "t", "level_rank"]).select(*keys, "product_id")


def category_top_lists(catalog: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Per category, the ``n`` dearest products (then lowest id) and the ``n``
    lowest ids; each list numbered globally in its own order (at most
    ``categories * n`` rows)."""
    dear = top_n(catalog, ["cat"], [F.desc("t"), F.asc("product_id")], n, "_r")
    dear = dear.withColumn("g_rank", F.row_number().over(Window.orderBy(F.desc("t"), F.asc("product_id"))))
    low = top_n(catalog, ["cat"], [F.asc("product_id")], n, "_r")
    low = low.withColumn("g_rank", F.row_number().over(Window.orderBy(F.asc("product_id"))))
    cols = ["product_id", "cat", "g_rank"]
    return dear.select(cols), low.select(cols)


def content_similarity(m: Marketplace, n: int = 5) -> DataFrame:
    """Each sellable product's ``n`` most similar sellable products by content score
    (> 0 only), ties by other_id."""
    catalog = scaled_catalog(sellable_products(m)).persist()
    index = PriceIndex(catalog)
    queries = catalog.select(F.col("product_id").alias("qid"), "cat", F.col("t").alias("phi"),
                             F.lit(1).alias("k"))
    same = index.nearest(queries, ["qid"], n)
    dear, _ = category_top_lists(catalog, n)
    cross = (catalog.filter(F.col("p") > 0).select(F.col("product_id").alias("qid"), F.col("cat").alias("_own"))
             .crossJoin(F.broadcast(dear.filter(F.col("g_rank") <= 2 * n)))
             .filter(F.col("cat") != F.col("_own")).select("qid", "product_id"))
    cands = same.unionByName(cross).filter(F.col("qid") != F.col("product_id")).distinct()
    a = catalog.select(F.col("product_id").alias("qid"), F.col("cat").alias("_ca"), F.col("p").alias("_pa"))
    b = catalog.select("product_id", F.col("cat").alias("_cb"), F.col("p").alias("_pb"))
    scored = (cands.join(a, "qid").join(b, "product_id")
              .withColumn("score", content_score(F.col("_pa"), F.col("_ca"), F.col("_pb"), F.col("_cb")))
              .filter(F.col("score") > 0))
    ranked = top_n(scored, ["qid"], [F.desc("score"), F.asc("product_id")], n)
    return ranked.select(F.col("qid").alias("product_id"), F.col("rank").cast("int"),
                         F.col("product_id").alias("other_id"), "score")


def buyers_and_purchases(m: Marketplace) -> tuple[DataFrame, DataFrame]:
    """Buyers (customer accounts with a valid line that names a product) and their
    distinct bought product ids."""
    customers = m.accounts.filter(F.col("role") == "customer").select(F.col("id").alias("customer_id"))
    bought = (_buyer_lines(m).select("customer_id", "product_id").distinct()
              .join(customers, "customer_id", "left_semi"))
    return bought.select("customer_id").distinct(), bought


def hybrid_scores(m: Marketplace, n: int = 8) -> DataFrame:
    """Candidate scores ``(customer_id, product_id, score)`` for every buyer, among them its ``n`` best.

    Products with co-purchases and the pruned content candidates are ranked apart. A content candidate
    counts there without its co-purchases; if it has any, its whole score stands in the other list, and
    is the higher one.
    """
    sellable = sellable_products(m)
    catalog = scaled_catalog(sellable).persist()
    flag = F.broadcast(collab_enabled(m, sellable))
    buyers, bought = buyers_and_purchases(m)
    mine = bought.join(catalog.select("product_id", "cat", "p", "t"), "product_id").persist()

    # Content parameters: A per (buyer, category), B per buyer.
    per_cat = mine.groupBy("customer_id", "cat").agg(F.sum(F.cos("t")).alias("A"),
                                                     F.count(F.lit(1)).alias("k"))
    per_buyer = mine.groupBy("customer_id").agg(F.sum(F.sin("t")).alias("B"),
                                                F.count_distinct("cat").alias("_cats"))
    index = PriceIndex(catalog)
    queries = per_cat.join(per_buyer.select("customer_id", "B"), "customer_id").select(
        "customer_id", "cat", F.atan2(F.col("B"), F.col("A")).alias("phi"), "k")
    near = index.nearest(queries, ["customer_id"], n)
    dear, low = category_top_lists(catalog, n)
    prefix = per_buyer.withColumn("_len", F.lit(n) * (F.col("_cats") + 1))
    far_dear = (prefix.filter(F.col("B") > 0)
                .withColumn("g_rank", F.explode(F.sequence(F.lit(1), F.col("_len"))))
                .join(F.broadcast(dear), "g_rank"))
    far_low = (prefix.filter(F.col("B") <= 0)
               .withColumn("g_rank", F.explode(F.sequence(F.lit(1), F.col("_len"))))
               .join(F.broadcast(low), "g_rank"))
    far = (far_dear.unionByName(far_low).select("customer_id", "cat", "product_id")
           .join(per_cat.select("customer_id", "cat"), ["customer_id", "cat"], "left_anti")
           .select("customer_id", "product_id"))
    # Buyers with no sellable purchase still get lowest-id products (all score 0).
    idle = (buyers.join(per_buyer, "customer_id", "left_anti")
            .crossJoin(F.broadcast(low.filter(F.col("g_rank") <= n).select("product_id"))))
    content_cands = (near.unionByName(far).unionByName(idle).distinct()
                     .join(mine, ["customer_id", "product_id"], "left_anti"))

    def score(cands: DataFrame, params: DataFrame) -> DataFrame:
        """The whole score of ``(customer_id, product_id, collab)``, beside the columns of ``params``."""
        scored = (cands.join(catalog.select("product_id", "cat", "t"), "product_id")
                  .join(params, "customer_id", "left").crossJoin(flag))
        a = F.coalesce(F.try_element_at(F.col("_A"), F.col("cat")), F.lit(0.0))
        content = a * F.cos("t") + F.coalesce("B", F.lit(0.0)) * F.sin("t")
        return scored.withColumn("score", F.when(
            F.col("_collab"), F.lit(COLLAB_WEIGHT) * F.col("collab") + F.lit(CONTENT_WEIGHT) * content).otherwise(content))

    def content_params(purchases: DataFrame) -> DataFrame:
        """Per buyer: B and the per-category A as a map, so one join brings both."""
        cats = purchases.groupBy("customer_id", "cat").agg(F.sum(F.cos("t")).alias("A"), F.sum(F.sin("t")).alias("_B"))
        return cats.groupBy("customer_id").agg(
            F.sum("_B").alias("B"), F.map_from_entries(F.collect_list(F.struct("cat", "A"))).alias("_A"))

    columns = ["customer_id", "product_id", "score"]
    found = best_scores(score(content_cands.withColumn("collab", F.lit(0.0)), content_params(mine)), n).select(columns).persist()
    # With n content candidates, only a product that reaches the lowest of them can be among the n best.
    floors = found.groupBy("customer_id").agg(F.when(F.count(F.lit(1)) >= n, F.min(F.round("score", 9))).alias("_floor"))
    pairs = pairs_by_candidate(cosine_pairs(purchase_matrix(m)))
    for part in buyer_slices(mine):
        params = F.broadcast(content_params(part).join(floors, "customer_id", "left"))
        high = score(neighbour_sums(part, pairs), params).filter(
            F.col("_floor").isNull() | (F.round("score", 9) >= F.col("_floor")))
        found = found.unionByName(best_scores(high, n).select(columns))
    return found.groupBy("customer_id", "product_id").agg(F.max("score").alias("score"))


def best_scores(scores: DataFrame, n: int) -> DataFrame:
    """Each buyer's ``n`` highest scores, compared at 9 places, then by the lowest product id."""
    return top_n(scores.withColumn("_key", F.round("score", 9)), ["customer_id"],
                 [F.desc("_key"), F.asc("product_id")], n).drop("_key")


def _present(ranked: DataFrame, sellable: DataFrame) -> DataFrame:
    return (ranked.join(sellable.select("product_id", "name", "category", "price", "vendor_name"), "product_id")
            .select("customer_id", F.col("rank").cast("int"), "product_id", "name", "category", "price",
                    "vendor_name", "score"))


def hybrid_recommendations(m: Marketplace, n: int = 8) -> DataFrame:
    """Each buyer's ``n`` best unbought sellable products: 0.7 co-purchase plus 0.3
    content, summed over its distinct purchases; zero scores are kept."""
    ranked = best_scores(hybrid_scores(m, n), n)
    return _present(ranked.withColumn("score", round_even(F.col("score"), 4)), sellable_products(m))


def popularity(m: Marketplace) -> DataFrame:
    """Valid order lines per product (not units), over lines of known buyers."""
    return _buyer_lines(m).groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))


def cold_start_recommendations(m: Marketplace, n: int = 8) -> DataFrame:
    """The same ``n`` most popular sellable products for every customer who never bought."""
    sellable = sellable_products(m)
    pop = (sellable.select("product_id").join(popularity(m), "product_id", "left")
           .select("product_id", F.coalesce("_lines", F.lit(0)).cast("double").alias("score")))
    top = global_top_n(pop, [F.desc("score"), F.asc("product_id")], n)
    buyers, _ = buyers_and_purchases(m)
    cold = (m.accounts.filter(F.col("role") == "customer").select(F.col("id").alias("customer_id"))
            .join(buyers, "customer_id", "left_anti"))
    # The list has at most n rows: a bounded broadcast.
    return _present(cold.crossJoin(F.broadcast(top)), sellable)


def similar_products(m: Marketplace, n: int = 5) -> DataFrame:
    """Up to ``n`` related products per sellable product: co-purchase neighbours if
    it has any, else content neighbours; rank 0 with nulls when there are none."""
    sellable = sellable_products(m)
    sims = copurchase_similarity(m)
    collab = top_n(sims.withColumn("_key", F.round("score", 12)), ["product_id"],
                   [F.desc("_key"), F.asc("other_id")], n).select(
        "product_id", F.col("rank").cast("int"), "other_id", "score", F.lit("collaborative").alias("method")).persist()
    content = (content_similarity(m, n).join(collab.select("product_id").distinct(), "product_id", "left_anti")
               .withColumn("method", F.lit("content_based")))
    related = collab.unionByName(content)
    names = sellable.select("product_id", F.col("name").alias("product_name"))
    other_names = sellable.select(F.col("product_id").alias("other_id"), F.col("name").alias("other_name"))
    found = related.join(other_names, "other_id", "left").join(names, "product_id")
    empty = (names.join(related.select("product_id").distinct(), "product_id", "left_anti")
             .select("product_id", "product_name", F.lit("content_based").alias("method"),
                     F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("other_id"),
                     F.lit(None).cast("string").alias("other_name"), F.lit(None).cast("double").alias("score")))
    return (found.select("product_id", "product_name", "method", "rank", "other_id", "other_name",
                         round_even(F.col("score"), 4).alias("score"))
            .unionByName(empty))


def trending_products(m: Marketplace, n: int = 8, exclude_cancelled: bool = False) -> DataFrame:
    """Sellable products with the most units ever sold (cancelled lines included
    unless ``exclude_cancelled``), unsold ones as zero, newest first on ties."""
    lines = m.lines.filter(F.col("product_id").isNotNull())
    if exclude_cancelled:
        lines = lines.join(m.orders.filter(is_valid()).select(F.col("id").alias("order_id")), "order_id")
    units = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("_units"))
    sellable = sellable_products(m)
    rows = (sellable.join(units, "product_id", "left")
            .withColumn("units_sold", F.coalesce("_units", F.lit(0).cast("bigint"))))
    top = global_top_n(rows, [F.desc("units_sold"), F.desc("created_at"), F.asc("product_id")], n)
    return top.select("rank", "product_id", "name", "category", "price", "vendor_name", "units_sold")


def recommendation_lists(m: Marketplace, n: int = 8) -> DataFrame:
    """Every customer's stored list: hybrid for buyers, popularity for cold starts."""
    return (hybrid_recommendations(m, n).withColumn("source", F.lit("hybrid"))
            .unionByName(cold_start_recommendations(m, n).withColumn("source", F.lit("cold_start")))
            .select("customer_id", "source", "rank", "product_id", "name", "category", "price",
                    "vendor_name", "score"))


def recommendation_feed(m: Marketplace, stored: DataFrame, trending: DataFrame | None = None) -> DataFrame:
    """What each customer is shown: its stored list, or the trending list."""
    trending = trending if trending is not None else trending_products(m)
    customers = m.accounts.filter(F.col("role") == "customer").select(F.col("id").alias("customer_id"))
    model = (stored.join(customers, "customer_id", "left_semi")
             .select("customer_id", F.lit("model").alias("source"), F.col("rank").cast("int"), "product_id",
                     F.col("score").cast("double")))
    rest = customers.join(stored.select("customer_id").distinct(), "customer_id", "left_anti")
    # The trending list has a fixed size: a bounded broadcast.
    fallback = (rest.crossJoin(F.broadcast(trending.select("rank", "product_id")))
                .select("customer_id", F.lit("trending_fallback").alias("source"), F.col("rank").cast("int"),
                        "product_id", F.lit(None).cast("double").alias("score")))
    return model.unionByName(fallback)


def recommendation_backtest(m: Marketplace, as_of=SNAPSHOT, holdout: int = 14, k: int = 8) -> DataFrame:
    """Holdout precision and recall at ``k`` of pure co-purchase scoring.

    Trained on purchases dated before ``as_of - holdout`` days over every product
    (sellable or not); tested on purchases from then to the as-of date. This scores
    co-purchase alone, not the served hybrid model.
    """
    end = day_of(as_of)
    cutoff = F.date_sub(end, holdout)
    lines = _buyer_lines(m).withColumn("day", utc_date("created_at")).filter(F.col("day") <= end)
    train = lines.filter(F.col("day") < cutoff)
    test = lines.filter(F.col("day") >= cutoff).select("customer_id", "product_id").distinct()
    matrix = train.groupBy("customer_id", "product_id").agg(F.sum("quantity").cast("bigint").alias("quantity"))
    items = matrix.select("product_id").distinct()
    mine = matrix.select("customer_id", "product_id")
    subjects = mine.select("customer_id").distinct().join(test.select("customer_id").distinct(), "customer_id")
    mine_s = mine.join(subjects, "customer_id", "left_semi").persist()
    # Zero-score candidates: the lowest ids the buyer has not bought, from a prefix
    # of the id-ordered training catalogue as long as k plus its basket.
    ordered = (cumulative_counts(items, "product_id")
               .select("product_id", (F.col("_below") + 1).alias("g_rank")))
    basket = mine_s.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_size"))
    zeros = (basket.withColumn("g_rank", F.explode(F.sequence(F.lit(1), F.lit(k) + F.col("_size"))))
             .join(ordered, "g_rank").select("customer_id", "product_id", F.lit(0.0).alias("score"))
             .join(mine_s, ["customer_id", "product_id"], "left_anti"))
    # A product among the lowest ids may have a higher score in the other lists; the highest one is its own.
    pairs = pairs_by_candidate(cosine_pairs(matrix))
    found = zeros
    for part in buyer_slices(mine_s):
        sums = neighbour_sums(part, pairs).withColumnRenamed("collab", "score")
        found = found.unionByName(best_scores(sums, k).drop("rank"))
    top = best_scores(found.groupBy("customer_id", "product_id").agg(F.max("score").alias("score")), k)
    test_n = test.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_test_n"))
    per = (top.join(test.withColumn("_hit", F.lit(1)), ["customer_id", "product_id"], "left")
           .groupBy("customer_id").agg(F.count("_hit").alias("_hits")).join(test_n, "customer_id"))
    n_items = items.agg(F.count(F.lit(1)).alias("_items"))
    agg = per.agg(F.count(F.lit(1)).alias("customers_validated"),
                  F.avg(F.col("_hits") / F.lit(float(k))).alias("_p"),
                  F.avg(F.col("_hits") / F.col("_test_n")).alias("_r"))
    ok = (F.col("customers_validated") > 0) & (F.col("_items") >= 2)
    return agg.crossJoin(n_items).select(
        "customers_validated",
        F.when(ok, round_even(F.col("_p"), 3)).alias("precision_at_k"),
        F.when(ok, round_even(F.col("_r"), 3)).alias("recall_at_k"))


_SELLABLE_SQL = """
sellable AS (
  SELECT p.id AS product_id, p.name, p.category, p.price, p.created_at, s.business_name AS vendor_name
  FROM products p JOIN sellers s ON s.id = p.vendor_id
  WHERE p.status = 'active' AND s.status = 'approved')
"""

PURCHASE_MATRIX_SQL = "WITH " + _SELLABLE_SQL + """
SELECT o.customer_id, l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS quantity
FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
WHERE o.status <> 'cancelled' AND o.customer_id IS NOT NULL
  AND l.product_id IN (SELECT product_id FROM sellable)
GROUP BY 1, 2
"""

COPURCHASE_SIMILARITY_SQL = """
WITH pm AS (""" + PURCHASE_MATRIX_SQL + """),
norms AS (SELECT product_id, sqrt(SUM(CAST(quantity AS DOUBLE) * quantity)) AS nrm FROM pm GROUP BY 1),
dots AS (SELECT a.product_id AS i, b.product_id AS j, SUM(CAST(a.quantity AS DOUBLE) * b.quantity) AS dot
         FROM pm a JOIN pm b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
         GROUP BY 1, 2),
ok AS (SELECT (SELECT COUNT(DISTINCT o.customer_id) FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
           WHERE o.status <> 'cancelled' AND l.product_id IS NOT NULL) >= 2
          AND (SELECT COUNT(*) FROM products p JOIN sellers s ON s.id = p.vendor_id
               WHERE p.status = 'active' AND s.status = 'approved') >= 2 AS flag)
SELECT d.i AS product_id, d.j AS other_id, d.dot / (ni.nrm * nj.nrm) AS score
FROM dots d JOIN norms ni ON ni.product_id = d.i JOIN norms nj ON nj.product_id = d.j, ok
WHERE ok.flag AND d.dot / (ni.nrm * nj.nrm) > 0
"""

CONTENT_SIMILARITY_SQL = "WITH " + _SELLABLE_SQL + """,
st AS (SELECT MIN(CAST(price AS DOUBLE)) AS lo, MAX(CAST(price AS DOUBLE)) AS hi FROM sellable),
c AS (SELECT product_id, COALESCE(category, 'Uncategorized') AS cat,
             CASE WHEN hi > lo THEN (CAST(price AS DOUBLE) - lo) / (hi - lo) ELSE 0.0 END AS p
      FROM sellable, st),
pairs AS (
  SELECT a.product_id, b.product_id AS other_id,
         ((CASE WHEN a.cat = b.cat THEN 1.0 ELSE 0.0 END) + a.p * b.p) / sqrt((1 + a.p * a.p) * (1 + b.p * b.p))
           AS score
  FROM c a JOIN c b ON a.product_id <> b.product_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY score DESC, other_id) AS rank
      FROM pairs WHERE score > 0)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_id, score FROM r WHERE rank <= 5
"""

TRENDING_PRODUCTS_SQL = "WITH " + _SELLABLE_SQL + """,
u AS (SELECT product_id, SUM(quantity) AS units FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COALESCE(u.units, 0) DESC, s.created_at DESC, s.product_id) AS INTEGER)
         AS rank,
       s.product_id, s.name, s.category, s.price, s.vendor_name, CAST(COALESCE(u.units, 0) AS BIGINT) AS units_sold
FROM sellable s LEFT JOIN u ON u.product_id = s.product_id
ORDER BY rank LIMIT 8
"""

COLD_START_RECOMMENDATIONS_SQL = "WITH " + _SELLABLE_SQL + """,
lines AS (SELECT l.product_id, o.customer_id FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
          WHERE o.status <> 'cancelled' AND o.customer_id IS NOT NULL AND l.product_id IS NOT NULL),
buyers AS (SELECT DISTINCT customer_id FROM lines),
pop AS (SELECT product_id, COUNT(*) AS n FROM lines GROUP BY 1),
top AS (SELECT s.*, CAST(COALESCE(pop.n, 0) AS DOUBLE) AS score,
               ROW_NUMBER() OVER (ORDER BY COALESCE(pop.n, 0) DESC, s.product_id) AS rank
        FROM sellable s LEFT JOIN pop ON pop.product_id = s.product_id)
SELECT a.id AS customer_id, CAST(t.rank AS INTEGER) AS rank, t.product_id, t.name, t.category, t.price,
       t.vendor_name, t.score
FROM accounts a CROSS JOIN top t
WHERE a.role = 'customer' AND a.id NOT IN (SELECT customer_id FROM buyers) AND t.rank <= 8
"""

HYBRID_RECOMMENDATIONS_SQL = "WITH " + _SELLABLE_SQL + """,
st AS (SELECT MIN(CAST(price AS DOUBLE)) AS lo, MAX(CAST(price AS DOUBLE)) AS hi FROM sellable),
c AS (SELECT product_id, COALESCE(category, 'Uncategorized') AS cat,
             CASE WHEN hi > lo THEN (CAST(price AS DOUBLE) - lo) / (hi - lo) ELSE 0.0 END AS p
      FROM sellable, st),
lines AS (SELECT l.product_id, o.customer_id, l.quantity FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
          WHERE o.status <> 'cancelled' AND o.customer_id IS NOT NULL AND l.product_id IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, product_id FROM lines
           WHERE customer_id IN (SELECT id FROM accounts WHERE role = 'customer')),
pm AS (SELECT customer_id, product_id, SUM(quantity) AS q FROM lines
       WHERE product_id IN (SELECT product_id FROM sellable) GROUP BY 1, 2),
norms AS (SELECT product_id, sqrt(SUM(CAST(q AS DOUBLE) * q)) AS nrm FROM pm GROUP BY 1),
sims AS (SELECT a.product_id AS i, b.product_id AS j,
                SUM(CAST(a.q AS DOUBLE) * b.q) / (MAX(na.nrm) * MAX(nb.nrm)) AS s
         FROM pm a JOIN pm b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
         JOIN norms na ON na.product_id = a.product_id JOIN norms nb ON nb.product_id = b.product_id
         GROUP BY 1, 2),
flag AS (SELECT (SELECT COUNT(DISTINCT o.customer_id) FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
           WHERE o.status <> 'cancelled' AND l.product_id IS NOT NULL) >= 2 AND (SELECT COUNT(*) FROM sellable) >= 2 AS on_),
mine AS (SELECT b.customer_id, c.product_id, c.cat, c.p FROM bought b JOIN c ON c.product_id = b.product_id),
cand AS (SELECT bu.customer_id, c.product_id, c.cat, c.p
         FROM (SELECT DISTINCT customer_id FROM bought) bu CROSS JOIN c
         WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.customer_id = bu.customer_id AND x.product_id = c.product_id)),
sc AS (
  SELECT cand.customer_id, cand.product_id,
         SUM(CASE WHEN flag.on_ THEN 0.7 * COALESCE(sims.s, 0.0) + 0.3 * (
               ((CASE WHEN mine.cat = cand.cat THEN 1.0 ELSE 0.0 END) + mine.p * cand.p)
               / sqrt((1 + mine.p * mine.p) * (1 + cand.p * cand.p)))
             ELSE ((CASE WHEN mine.cat = cand.cat THEN 1.0 ELSE 0.0 END) + mine.p * cand.p)
               / sqrt((1 + mine.p * mine.p) * (1 + cand.p * cand.p)) END) AS score
  FROM cand LEFT JOIN mine ON mine.customer_id = cand.customer_id
  LEFT JOIN sims ON sims.i = mine.product_id AND sims.j = cand.product_id, flag
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY round(COALESCE(score, 0.0), 9) DESC, product_id)
               AS rank FROM sc)
SELECT r.customer_id, CAST(r.rank AS INTEGER) AS rank, r.product_id, s.name, s.category, s.price, s.vendor_name,
       round_even(COALESCE(r.score, 0.0) * 10000, 0) / 10000 AS score
FROM r JOIN sellable s ON s.product_id = r.product_id
WHERE r.rank <= 8
"""

SIMILAR_PRODUCTS_SQL = "WITH " + _SELLABLE_SQL + """,
cs AS (""" + COPURCHASE_SIMILARITY_SQL + """),
cont AS (""" + CONTENT_SIMILARITY_SQL + """),
collab AS (SELECT product_id, other_id, score,
                  ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY round(score, 12) DESC, other_id) AS r
           FROM cs),
rel AS (
  SELECT product_id, 'collaborative' AS method, r, other_id, score FROM collab WHERE r <= 5
  UNION ALL
  SELECT product_id, 'content_based' AS method, rank AS r, other_id, score FROM cont
  WHERE product_id NOT IN (SELECT product_id FROM cs))
SELECT s.product_id, s.name AS product_name, COALESCE(rel.method, 'content_based') AS method,
       CAST(COALESCE(rel.r, 0) AS INTEGER) AS rank, rel.other_id, o.name AS other_name,
       round_even(rel.score * 10000, 0) / 10000 AS score
FROM sellable s LEFT JOIN rel ON rel.product_id = s.product_id
LEFT JOIN sellable o ON o.product_id = rel.other_id
"""

RECOMMENDATIONS_RUN_SQL = """
SELECT customer_id, 'hybrid' AS source, rank, product_id, name, category, price, vendor_name, score
FROM (""" + HYBRID_RECOMMENDATIONS_SQL + """)
UNION ALL
SELECT customer_id, 'cold_start' AS source, rank, product_id, name, category, price, vendor_name, score
FROM (""" + COLD_START_RECOMMENDATIONS_SQL + ")"

RECOMMENDATION_FEED_SQL = """
WITH stored AS (""" + RECOMMENDATIONS_RUN_SQL + """),
trend AS (""" + TRENDING_PRODUCTS_SQL + """),
people AS (SELECT id AS customer_id FROM accounts WHERE role = 'customer')
SELECT s.customer_id, 'model' AS source, s.rank, s.product_id, s.score
FROM stored s WHERE s.customer_id IN (SELECT customer_id FROM people)
UNION ALL
SELECT p.customer_id, 'trending_fallback' AS source, t.rank, t.product_id, CAST(NULL AS DOUBLE) AS score
FROM people p CROSS JOIN trend t
WHERE p.customer_id NOT IN (SELECT customer_id FROM stored)
"""

RECOMMENDATION_BACKTEST_SQL = """
WITH l AS (
  SELECT o.customer_id, l.product_id, l.quantity, CAST(timezone('UTC', o.created_at) AS DATE) AS d
  FROM order_lines l JOIN vendor_orders o ON o.id = l.order_id
  WHERE o.status <> 'cancelled' AND o.customer_id IS NOT NULL AND l.product_id IS NOT NULL
    AND CAST(timezone('UTC', o.created_at) AS DATE) <= DATE '2025-07-01'),
tr AS (SELECT customer_id, product_id, SUM(quantity) AS q FROM l WHERE d < DATE '2025-06-17' GROUP BY 1, 2),
te AS (SELECT DISTINCT customer_id, product_id FROM l WHERE d >= DATE '2025-06-17'),
items AS (SELECT DISTINCT product_id FROM tr),
norms AS (SELECT product_id, sqrt(SUM(CAST(q AS DOUBLE) * q)) AS nrm FROM tr GROUP BY 1),
sims AS (SELECT a.product_id AS i, b.product_id AS j,
                SUM(CAST(a.q AS DOUBLE) * b.q) / (MAX(na.nrm) * MAX(nb.nrm)) AS s
         FROM tr a JOIN tr b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
         JOIN norms na ON na.product_id = a.product_id JOIN norms nb ON nb.product_id = b.product_id
         GROUP BY 1, 2),
subj AS (SELECT DISTINCT customer_id FROM tr WHERE customer_id IN (SELECT customer_id FROM te)),
cand AS (SELECT s.customer_id, i.product_id FROM subj s CROSS JOIN items i
         WHERE NOT EXISTS (SELECT 1 FROM tr x WHERE x.customer_id = s.customer_id AND x.product_id = i.product_id)),
sc AS (SELECT c.customer_id, c.product_id, COALESCE(SUM(sims.s), 0.0) AS score
       FROM cand c LEFT JOIN tr b ON b.customer_id = c.customer_id
       LEFT JOIN sims ON sims.i = b.product_id AND sims.j = c.product_id
       GROUP BY 1, 2),
top AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                 ORDER BY round(score, 9) DESC, product_id) AS r FROM sc) WHERE r <= 8),
per AS (SELECT t.customer_id,
               COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM te WHERE te.customer_id = t.customer_id
                                              AND te.product_id = t.product_id)) AS hits,
               (SELECT COUNT(*) FROM te WHERE te.customer_id = t.customer_id) AS test_n
        FROM top t GROUP BY t.customer_id),
ok AS (SELECT (SELECT COUNT(*) FROM items) >= 2 AS two)
SELECT COUNT(*) AS customers_validated,
       CASE WHEN COUNT(*) > 0 AND MAX(ok.two) THEN round_even(AVG(hits / 8.0) * 1000, 0) / 1000 END AS precision_at_k,
       CASE WHEN COUNT(*) > 0 AND MAX(ok.two) THEN round_even(AVG(hits / test_n) * 1000, 0) / 1000 END AS recall_at_k
FROM per, ok
"""
