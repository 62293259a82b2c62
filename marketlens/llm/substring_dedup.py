"""Removing passages that an earlier document already holds.

Seeds are short word windows picked by winnowing, so that two documents with 50 words in
common share at least one. Only around seeds that occur in different texts are matches
extended: every full window that holds such a seed is looked up by its hash, to both sides
of the seed, and overlapping repeated windows merge into maximal repeats. A seed shared by
thousands of documents costs a row for each occurrence, never one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import keeps_columns, stored
from marketlens.llm.words import Texts, text_runs

MIN_WORDS = 50
SEED_WORDS = 25


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` successive values, by doubling."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def seeds(texts: Texts, min_words: int, seed_words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(first word, hash)`` of the winnowed windows of ``seed_words`` words.

    The smallest hash of each run of ``min_words`` words is a seed, so equal runs have equal seeds.
    """
    at, found = texts.windows(seed_words)
    span = min_words - seed_words + 1
    if len(at) < span:
        return at[:0], found[:0]
    least = _sliding(found, span, np.minimum)
    doc = texts.doc[at]
    least[doc[:len(least)] != doc[span - 1:]] = 0  # such runs cross into the next document
    edge = np.zeros(span - 1, dtype=np.uint64)
    chosen = _sliding(np.concatenate([edge, least, edge]), span, np.maximum) == found
    return at[chosen], found[chosen]


def _batch(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def repeated_windows(texts: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """``_id, _key, _starts``: where repeated windows start in documents that others precede.

    ``texts`` has ``_id``, ``_text`` and ``_key``, a hash of the text. Equal texts are handled
    through their first document, see :func:`drop_repeats`.
    """

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("_id").to_numpy(), batch.column("_key").to_numpy()
            for rows, part in text_runs(batch.column("_text")):
                at, found = seeds(part, min_words, seed_words)
                doc = part.doc[at]
                yield _batch(["_seed", "_id", "_key", "_at"],
                             [found.view(np.int64), ids[rows][doc], keys[rows][doc],
                              (at - part.first[doc]).astype(np.int32)])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, hits = batch.column("_id").to_numpy(), batch.column("_key").to_numpy(), batch.column("_seeds")
            for rows, part in text_runs(batch.column("_text")):
                at, found = part.windows(min_words)
                own = hits.slice(rows.start, rows.stop - rows.start)
                place = own.flatten().to_numpy() + np.repeat(part.first[:-1], own.value_lengths().to_numpy())
                change = np.zeros(len(part.hash) + 1, dtype=np.int64)  # windows from so many words before a seed on
                first = np.maximum(place - (min_words - seed_words), part.first[part.doc[place]])
                np.add.at(change, first, 1)
                np.add.at(change, place + 1, -1)
                near = np.cumsum(change)[at] > 0
                at, found = at[near], found[near]
                doc = part.doc[at]
                yield _batch(["_window", "_id", "_key", "_at"],
                             [found.view(np.int64), ids[rows][doc], keys[rows][doc],
                              (at - part.first[doc]).astype(np.int32)])

    found = stored(texts.select("_id", "_key", "_text").mapInArrow(
        find_seeds, "_seed long, _id long, _key long, _at int"), "seeds")
    shared = (found.groupBy("_seed").agg(F.min("_key").alias("_low"), F.max("_key").alias("_high"))
              .filter("_low < _high").select("_seed"))
    firsts = texts.groupBy("_key").agg(F.min("_id").alias("_id"))
    near = (found.join(shared, "_seed").groupBy("_id", "_key").agg(F.collect_set("_at").alias("_seeds"))
            .join(firsts, ["_id", "_key"]))
    windows = stored(texts.join(near, ["_id", "_key"]).select("_id", "_key", "_text", "_seeds")
                     .mapInArrow(extend, "_window long, _id long, _key long, _at int"), "windows")
    origin = (windows.groupBy("_window").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
              .filter("_first < _last").select("_window", "_first"))
    return (windows.join(origin, "_window").filter("_id > _first")
            .groupBy("_id", "_key").agg(F.collect_set("_at").alias("_starts")))


@keeps_columns
def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                 seed_words: int = SEED_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_words`` to the documents.

    A word goes if a window of ``min_words`` words around it also starts in a document with
    a smaller id; ``kept_words`` holds the rest, joined by one blank. Words are runs of
    characters other than ASCII white space. All rows stay, repeated ones with equal
    results; texts that are null, empty or shorter than a window lose nothing, and neither
    does a document with a null id. Existing columns of these names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_words")
    keyed = docs.withColumns({"_id": F.col(doc_id).cast("long"), "_key": F.xxhash64(text)})
    texts = keyed.select("_id", "_key", F.col(text).alias("_text")).filter("_id is not null and _text is not null")
    firsts = texts.groupBy("_key").agg(F.min("_id").alias("_first"))
    copies = (texts.select("_id", "_key").distinct().join(firsts, "_key").filter("_id > _first")
              .select("_id", "_key", F.lit(True).alias("_copy")))
    removed = repeated_windows(texts, min_words, seed_words).join(copies, ["_id", "_key"], "full")

    @F.arrow_udf("n_words long, n_removed long, kept_words string")
    def keep(texts: pa.Array, starts: pa.Array, copy: pa.Array) -> pa.Array:
        rows = []
        for value, at, whole in zip(texts, starts, copy):
            words = (value.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, dtype=np.int64)
            if whole.as_py() and len(words) >= min_words:
                gone[0] = 1
            elif at.is_valid:
                first = at.values.to_numpy()
                gone[first] += 1
                gone[first + min_words] -= 1
            stays = np.cumsum(gone[:-1]) == 0
            left = words if stays.all() else [w for w, s in zip(words, stays) if s]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        total, lost, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(total, type=pa.int64()), pa.array(lost, type=pa.int64()), pa.array(kept, type=pa.string())],
            names=["n_words", "n_removed", "kept_words"])

    return (keyed.join(stored(removed, "repeats"), ["_id", "_key"], "left")
            .withColumn("_kept", keep(text, "_starts", "_copy")).select(*docs.columns, "_kept.*"))
