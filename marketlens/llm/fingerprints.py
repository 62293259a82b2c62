"""Fingerprints of documents that tell how much two versions share.

A text is cut into paragraphs, and their digests go into an invertible Bloom lookup table:
each digest is added to three cells that hold a count, the sum and a checksum of what fell
into them. Subtracting two texts' tables cancels all common paragraphs. Cells with a single
digest left give it away; taking it out of its other cells frees more of them, until the
digests that differ are recovered. If cells stay mixed up, larger tables are tried.

Everything here is a Spark expression. A pair's tables grow by having more of them: a
digest's hash chooses one of several small tables, so the work grows with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARAGRAPH_WORDS = 64  # a paragraph without a place to cut it ends after so many words
CUT_AFTER = "[a-d][.!?]"  # long lines are cut after words that end so
WIDTH = 4  # cells in each third of a fingerprint
DIGESTS_PER_TABLE = 16
WIDTHS = (10, 24)  # cells in each third of the tables that are compared, one try after the other
PEELINGS = 10


def digests(text: str | Column) -> Column:
    """The distinct 64-bit paragraph digests of a text; none for null and empty texts.

    Where a long line is cut depends on its words alone, so an edit costs only its own part.
    """
    pattern = rf"(?:[^ \n]*+(?<!{CUT_AFTER}) ){{0,{PARAGRAPH_WORDS - 1}}}+[^ \n]*+[ \n]?+"
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))
    return F.array_distinct(F.transform(F.filter(pieces, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _entry(digest: Column, count: Column | int, width: int) -> Column:
    """A digest with its checksum and its cell in each third of a table."""
    part = [F.pmod(F.shiftright(digest, 18 * i), F.lit(width)).cast("int") + i * width for i in range(3)]
    count = F.lit(count) if isinstance(count, int) else count
    return F.struct(count.alias("n"), digest.alias("d"), F.xxhash64(digest).alias("c"),
                    *[p.alias(f"p{i}") for i, p in enumerate(part)])


def _add(cells: Column, entries: Column, sign: int) -> Column:
    """Add entries to a table's cells, or with ``sign`` -1 take them out."""

    def one(table: Column, e: Column) -> Column:
        return F.transform(table, lambda cell, i: F.when(
            (i == e.p0) | (i == e.p1) | (i == e.p2),
            F.struct((cell.n + sign * e.n).alias("n"), cell.d.bitwiseXOR(e.d).alias("d"),
                     cell.c.bitwiseXOR(e.c).alias("c"))).otherwise(cell))

    return F.aggregate(entries, cells, one)


def table(found: Column, width: int) -> Column:
    """The table of some digests: three times ``width`` cells ``(n, d, c)``."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("c"))
    return _add(F.array_repeat(empty, 3 * width), F.transform(found, lambda d: _entry(d, 1, width)), 1)


def subtract(a: Column, b: Column) -> Column:
    """The difference of two tables of one width."""
    return F.zip_with(a, b, lambda x, y: F.struct((x.n - y.n).alias("n"), x.d.bitwiseXOR(y.d).alias("d"),
                                                  x.c.bitwiseXOR(y.c).alias("c")))


def peel(cells: Column, width: int) -> Column:
    """The digests in a difference as ``(n, d)``, ``n`` telling the side; null if some stay hidden."""

    def single(table: Column) -> Column:
        return F.array_distinct(F.filter(table, lambda c: (F.abs(c.n) == 1) & (F.xxhash64(c.d) == c.c)))

    def round_of(state: Column, _: Column) -> Column:
        entries = F.transform(single(state.cells), lambda c: _entry(c.d, c.n, width))
        return F.struct(_add(state.cells, entries, -1).alias("cells"),
                        F.concat(state.found, F.transform(single(state.cells), lambda c: F.struct(
                            c.n.alias("n"), c.d.alias("d")))).alias("found"))

    start = F.struct(cells.alias("cells"), F.array().cast("array<struct<n:int,d:bigint>>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELINGS)), start, round_of, lambda state: F.when(
        ~F.exists(state.cells, lambda c: (c.n != 0) | (c.d != 0)), state.found))


def differing(a: Column, b: Column) -> Column:
    """The paragraph digests that only one of two texts has, recovered from their tables.

    Where even the largest table can't be peeled, the digests themselves are compared.
    """
    tables = F.ceil((F.size(a) + F.size(b) + 1) / DIGESTS_PER_TABLE).cast("int")

    def recovered(i: Column) -> Column:
        def own(found: Column) -> Column:
            return F.filter(found, lambda d: F.pmod(F.shiftright(d, 7), tables) == i)

        def exact(one: Column, other: Column, n: int) -> Column:
            return F.transform(F.array_except(own(one), own(other)),
                               lambda d: F.struct(F.lit(n).alias("n"), d.alias("d")))

        tries = [peel(subtract(table(own(a), w), table(own(b), w)), w) for w in WIDTHS]
        return F.coalesce(*tries, F.concat(exact(a, b, 1), exact(b, a, -1)))

    return F.flatten(F.transform(F.sequence(F.lit(0), tables - 1), recovered))


def likeness(a: Column, b: Column) -> Column:
    """Shared paragraphs in all paragraphs of two texts, from 0 to 1; 1 if both have none."""
    both, apart = F.size(a) + F.size(b), F.size(differing(a, b))
    return F.when(both == 0, F.lit(1.0)).otherwise((both - apart) / (both + apart))


def fingerprint(found: Column) -> Column:
    """A short table of fixed size as text: counts and sums of its cells in hexadecimal."""
    return F.array_join(F.transform(table(found, WIDTH), lambda c: F.concat(F.hex(c.n), F.lit("."), F.hex(c.d))), "-")


def with_next(docs: DataFrame, doc_id: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``, the value in the document with the next larger id.

    The last document is followed by the first. Rows are dealt out by ranges of ids, and the
    first document of each range is also sent to the range before it, so one exchange does
    and no task sees more than its range. Null ids come first; equal ids follow each other.
    """
    parts = max(16, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / parts for i in range(1, parts)]
    lowest, cuts = docs.agg(F.min(doc_id), F.percentile_approx(doc_id, shares, max(10_000, 4 * parts))).first()
    starts = sorted({lowest, *(cuts or [])} - {None}) or [0]
    # Two short lists find the range: first a group of ranges, then the range in it.
    step = max(1, round(len(starts) ** 0.5))
    groups = [starts[i:i + step] for i in range(0, len(starts), step)]
    place = F.coalesce(F.col(doc_id), F.lit(starts[0]))
    group = F.size(F.filter(F.array(*[F.lit(g[0]) for g in groups]), lambda s: s <= place))
    own = F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), group)
    spot = F.size(F.filter(own, lambda s: s <= place))
    ranged = docs.withColumn("_range", (group - 1) * step + spot - 1)
    before = F.when(F.col("_range") == 0, len(starts) - 1).otherwise(F.col("_range") - 1)
    first = F.col(doc_id) == F.element_at(own, spot)
    sent = ranged.withColumn("_ranges", F.when(first, F.array("_range", before)).otherwise(F.array("_range")))
    sent = sent.select(*docs.columns, F.posexplode("_ranges").alias("_guest", "_range"))
    order = Window.partitionBy("_range").orderBy("_guest", F.col(doc_id).asc_nulls_first(), *columns)
    return (sent.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .filter("_guest = 0").drop("_guest", "_range"))
