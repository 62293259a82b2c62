"""Packing documents into training sequences of a fixed number of tokens.

Only lengths matter for packing, and there are at most ``capacity`` of them. The counts
of all lengths, a table of bounded size, are packed on the driver by bin completion; the
pieces themselves then find their places in parallel, by their number among the pieces
of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.bpe import encoder, tokenizer_path
from marketlens.llm.tables import keeps_columns

CAPACITY = 2048


def token_pieces(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, separator: int = 0) -> DataFrame:
    """Documents as token pieces: ``doc_id, piece, start, length, ids_crc32``.

    A document is the ids of its text followed by ``separator``; null and empty texts are
    the separator alone. Only documents of more than ``capacity`` ids are cut, into pieces
    of that size and a rest. Rows with equal or null ids are documents of their own.
    """
    file = tokenizer_path(path)
    end = np.array([separator], dtype="<u4").tobytes()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = bpe.encode(text.as_py() or "") + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, n, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_filling(room: int, counts: np.ndarray) -> list[int]:
    """Lengths that fill ``room`` with the least waste, taken from ``counts``.

    Branch and bound over fillings in falling order of length. A branch decides how many
    pieces of one length go in, most first. Its bound is the least waste that the shorter
    lengths can still reach, so only branches that end at the least waste are followed. Of
    these the first has the longest pieces; fillings that put shorter ones in their place are
    dominated by it. One length that fits exactly dominates every other filling.
    """
    if counts[room]:
        return [room] * (room > 0)
    sizes = np.flatnonzero(counts[:room + 1]).tolist()
    # Bit t of reachable[i] tells whether the i shortest lengths can add up to t.
    reachable, within = [1], (1 << room + 1) - 1
    for size in sizes:
        sums, more, step = reachable[-1], min(int(counts[size]), room // size), 1
        while more:
            step = min(step, more)
            sums |= sums << size * step & within
            more, step = more - step, 2 * step
        reachable.append(sums)

    def waste(shortest: int, left: int) -> int:
        return left + 1 - (reachable[shortest] & (1 << left + 1) - 1).bit_length()

    left, chosen, least = room, [], waste(len(sizes), room)
    for i in reversed(range(len(sizes))):
        size = sizes[i]
        most = min(int(counts[size]), left // size)
        n = next(n for n in range(most, -1, -1) if waste(i, left - n * size) == least)
        left, chosen = left - n * size, chosen + [size] * n
    return chosen


def complete_bins(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Pack ``counts[length]`` pieces: ``(lengths with their number, repeats)`` for each filling.

    The largest piece left opens a bin and :func:`best_filling` completes it; the filling
    repeats as long as its lengths last.
    """
    counts, plan = counts.copy(), []
    while (left := np.flatnonzero(counts)).size:
        largest = int(left[-1])
        counts[largest] -= 1
        filling = [largest, *best_filling(capacity - largest, counts)]
        counts[largest] += 1
        need = {size: filling.count(size) for size in filling}
        repeats = min(int(counts[size]) // n for size, n in need.items())
        for size, n in need.items():
            counts[size] -= n * repeats
        plan.append((need, repeats))
    return plan


@keeps_columns
def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Offsets leave no gap and start at 0; no sequence exceeds ``capacity``. Every row gets
    its own place, equal rows too. An empty table stays empty. ``pieces`` is read more than
    once, so it should be a stored table.
    """
    salts = max(64, 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    columns = pieces.columns
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int"))
    groups = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_salt").orderBy(*[c for c in columns if c != "length"])
    ranked = (salted.withColumn("_nth", F.row_number().over(within) - 1).join(groups, ["length", "_salt"])
              .withColumn("_nth", F.col("_nth") + F.col("_before")).select(*columns, "_nth"))

    counts = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in pieces.groupBy("length").count().collect():  # one row for each length
        counts[size] = n
    spans, sequence, used = [], 0, np.zeros(capacity + 1, dtype=np.int64)
    for need, repeats in complete_bins(counts, capacity):
        offset = 0
        for size, n in need.items():
            spans.append((size, used[size], n, sequence, offset))
            used[size] += n * repeats
            offset += size * n
        sequence += repeats
    size, first, each, start, offset = np.array(sorted(spans), dtype=np.int64).reshape(-1, 5).T
    starts = (size << 48) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            nth = batch.column("_nth").to_numpy()
            span = np.searchsorted(starts, (length << 48) + nth, side="right") - 1
            nth = nth - first[span]
            found = {"sequence_id": start[span] + nth // each[span],
                     "offset": offset[span] + nth % each[span] * length}
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found.values())],
                                             names=[*columns, *found])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
