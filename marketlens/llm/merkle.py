"""A Merkle tree over a dataset, with a proof for every row.

Rows are ranked within their group. The digits of a rank, in the base of the tree's fan-out,
say where the row stands in the tree: grouping the last digit away joins siblings under their
parent, and so on for the next digits. Children stay nested in their parent, so one pass back
through the nested rows gives all proofs. This happens in blocks of ``fanout ** levels`` rows;
the blocks' own roots are the leaves of the next tier, and each block, not each row, is joined
to what stands above it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

PROOF = "array<struct<before:string,after:string>>"
KEYS = ("_group", "_n", "_block")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """A digest that tells null from empty text and where each value ends.

    Null counts as ``-``, any other value as its length in UTF-8 bytes, ``:`` and its text.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def ranked(rows: DataFrame, group: str, order: list[str]) -> tuple[DataFrame, int]:
    """The rows with ``_rank`` (from 0) in their group and its size ``_n``, and the largest size.

    Rows are sorted in parallel by ranges. The place of each range's part of a group follows from
    one count for each part, so a group of any size never meets in one task.
    """
    keys = [group, *order, "_tie"]
    placed = (rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
              .sortWithinPartitions(*keys).drop("_tie").withColumn("_at", F.monotonically_increasing_id()))
    placed = stored(placed, "ranked").withColumn("_part", F.shiftright("_at", 33))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
             .select(group, "_part", F.sum("_rows").over(whole).alias("_n"),
                     (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    parts = stored(parts, "parts")
    found = placed.join(parts, [group, "_part"]).withColumn("_rank", F.col("_at") + F.col("_shift"))
    return found.drop("_at", "_part", "_shift"), parts.agg(F.max("_n")).first()[0] or 0


def _nest(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Blocks of nodes as one row each: ``_group, _n, _block, node`` with the children nested in ``node``."""
    digits = [f"_digit{i}" for i in range(levels)]
    level = nodes.select("_group", "_n", F.expr(f"_rank div {fanout ** levels}").alias("_block"),
                         *[F.expr(f"_rank div {fanout ** i} % {fanout}").alias(d) for i, d in enumerate(digits)],
                         F.struct(*[c for c in nodes.columns if c not in KEYS]).alias("node"))
    level = level.repartition("_group", "_block")  # serves every grouping below
    for i in range(levels):
        keys = [*KEYS, *digits[i + 1:]]
        children = F.array_sort(F.collect_list(F.struct(F.col(digits[i]).alias("digit"), "node")),
                                lambda a, b: (a.digit - b.digit).cast("int"))
        level = level.groupBy(*keys).agg(children.alias("children"))
        hashes = F.col("children.node.hash")
        # A group that is down to one node is finished: its root passes up as it is.
        joined = F.when(F.col("_n") > fanout ** i, digest(F.array_join(hashes, ""))).otherwise(F.get(hashes, F.lit(0)))
        level = level.select(*keys, F.struct(joined.alias("hash"), "children").alias("node"))
    return level


def _children(parents: Column, siblings: int, fanout: int) -> Column:
    """The children of all ``parents``, each with the step to its parent before the parent's own proof.

    Groups of no more than ``siblings`` rows had no such step.
    """

    def below(parent: Column) -> Column:
        hashes = parent.node.children.node.hash

        def proven(child: Column, at: Column) -> Column:
            around = F.struct(F.array_join(F.slice(hashes, F.lit(1), at), "").alias("before"),
                              F.array_join(F.slice(hashes, at + 2, F.lit(fanout)), "").alias("after"))
            step = F.when(F.col("_n") > siblings, F.array(around)).otherwise(F.array().cast(PROOF))
            return F.struct(child.node.alias("node"), F.concat(step, parent.proof).alias("proof"))

        return F.transform(parent.node.children, proven)

    return F.flatten(F.transform(parents, below))


def _unnest(fanout: int, levels: int) -> Column:
    """All leaves of a block, each with its siblings from the leaf up to the root."""
    found = F.array(F.struct("node", "proof"))
    for i in reversed(range(levels)):
        found = _children(found, fanout ** i, fanout)
    return found


def _prove(nodes: DataFrame, largest: int, fanout: int, levels: int,
           above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes with their ``proof`` and what ``above`` says of their group.

    ``above`` takes ``_group, _rank, hash`` of the groups' own roots and adds a ``proof`` to them.
    """
    width = fanout ** levels
    blocks = stored(_nest(nodes, fanout, levels), "tree")
    tops = blocks.select("_group", F.ceil(F.col("_n") / width).alias("_n"), F.col("_block").alias("_rank"),
                         F.col("node.hash").alias("hash"))
    tops = _prove(tops, -(-largest // width), fanout, levels, above) if largest > width else above(tops)
    said = [c for c in tops.columns if c not in ("_group", "_n", "_rank", "hash", "proof")]
    tops = tops.select("_group", F.col("_rank").alias("_block"), "proof", *said)
    return (blocks.join(tops, ["_group", "_block"])
            .select("_group", *said, F.explode(_unnest(fanout, levels)).alias("leaf"))
            .select("_group", *said, "leaf.node.*", "leaf.proof"))


def merkle_proofs(rows: DataFrame, leaf: str, group: str, order: list[str], fanout: int = 2,
                  levels: int = 10) -> DataFrame:
    """Each row with its group's ``subroot``, the dataset's ``root`` and its ``proof``.

    ``leaf`` names the column with the row's digest. Within a group, leaves stand in the order of
    ``order``, nulls first, ties by digest; every ``fanout`` consecutive nodes become one, the last
    ones even if fewer, until one is left, the subroot. Subroots, by the group's name in UTF-8 with
    null first, make the root in the same way. ``proof`` lists for every step up the digests
    ``before`` and ``after`` the node, so that :func:`fold` gives the root.

    Repeated rows are leaves of their own, a lone row is its subroot, and an empty table stays
    empty. Columns of the rows named like the new ones are replaced. All columns travel through the
    tree, so pass keys and digests rather than texts.
    """
    made = ("subroot", "root", "proof")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    places = [f"_order{i}" for i in range(len(order))]
    leaves = rows.select(name.alias("_group"), *[F.col(c).alias(p) for c, p in zip(order, places)],
                         F.col(leaf).alias("hash"), F.struct(*[c for c in rows.columns if c not in made]).alias("row"))
    leaves, largest = ranked(stored(leaves, "leaves"), "_group", [*places, "hash"])

    def top(roots: DataFrame) -> DataFrame:
        return roots.withColumns({"root": F.col("hash"), "proof": F.array().cast(PROOF)})

    def over_groups(roots: DataFrame) -> DataFrame:
        together, groups = ranked(roots.select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "hash"),
                                  "_group", ["_name"])
        return _prove(together, groups, fanout, levels, top).select(
            F.col("_name").alias("_group"), F.lit(0).cast("long").alias("_rank"), F.col("hash").alias("subroot"),
            "root", "proof")

    return (_prove(leaves.drop(*places), largest, fanout, levels, over_groups)
            .select("row.*", *made))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step.before, node, step.after))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf upwards and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")
