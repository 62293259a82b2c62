"""Repetition rules for text quality.

Rolling hashes of word windows of several lengths, computed in NumPy for whole batches,
show which characters lie in windows that a text holds more than once. Texts that mostly
repeat themselves are rejected, as are very short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.llm.words import Texts, mix, text_runs

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
# Largest share of a text's word characters in repeated windows of so many words, and in repeated lines.
# They are low enough to reject texts that the rule on three-word windows lets pass.
MAX_REPEATED = {5: 0.15, 7: 0.13, 10: 0.1}
MAX_REPEATED_LINES = 0.2
MAX_SYMBOLS_PER_WORD = 0.1
FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "dup_line_chars": "long",
          **{f"dup_chars_{n}": "long" for n in MAX_REPEATED}}


def _per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[offsets])


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether an equal one stands before it, and whether there is any other."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    later, twice = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order], twice[order] = same[:-1], same[:-1] | same[1:]
    return later, twice


def _in_repeated_windows(texts: Texts, size: int) -> np.ndarray:
    """Marks the words inside windows of ``size`` words that their document holds twice or more."""
    at, found = texts.windows(size)
    _, twice = _seen_before(mix(found + texts.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    cover = np.zeros(len(texts.hash) + 1, dtype=np.int64)
    cover[at[twice]] += 1
    np.subtract.at(cover, at[twice] + size, 1)
    return np.cumsum(cover[:-1]) > 0


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    data, offsets, words = texts.data, texts.offsets, texts.first
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    chars = letters[texts.end] - letters[texts.start]
    out = {"n_words": np.diff(words), "word_chars": _per_document(chars, words),
           "n_symbols": _per_document(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8)), offsets),
           "n_repeat_words": _per_document(_in_repeated_windows(texts, REPEAT_WORDS), words)}
    for size in MAX_REPEATED:
        out[f"dup_chars_{size}"] = _per_document(chars * _in_repeated_windows(texts, size), words)
    # Lines with a word, compared as they stand within their document.
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    first, last = np.searchsorted(texts.start, starts), np.searchsorted(texts.start, ends)
    filled = last > first
    starts, ends, first, last = starts[filled], ends[filled], first[filled], last[filled]
    doc = texts.doc[first] if len(first) else first
    later, _ = _seen_before(mix(texts.ranges(starts, ends) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    total = np.concatenate([[0], np.cumsum(chars)])
    n = len(offsets) - 1
    out["n_dup_lines"] = np.bincount(doc[later], minlength=n)
    out["dup_line_chars"] = np.bincount(doc[later], weights=(total[last] - total[first])[later], minlength=n)
    return out


def repetition(text: str | Column) -> Column:
    """Counts of a text's words, symbols and repetitions, as a struct of ``FIELDS``.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words in three-word
    windows found twice or more, ``dup_chars_N`` the characters of words in repeated
    N-word windows, ``dup_line_chars`` those in repeated lines. Null and empty texts count 0.
    """

    @F.arrow_udf(", ".join(f"{k} {v}" for k, v in FIELDS.items()))
    def measure(texts: pa.Array) -> pa.Array:
        runs = [_measure(part) for _, part in text_runs(texts)]
        columns = [np.concatenate([r[k] for r in runs]).astype(np.int64) if runs else [] for k in FIELDS]
        return pa.StructArray.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names=list(FIELDS))

    return measure(text)


def base_failed(m: Column) -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def repeats_too_much(m: Column) -> Column:
    """The coverage rules: too many characters in repeated windows or lines, or too many symbols."""
    over = m.n_symbols > MAX_SYMBOLS_PER_WORD * m.n_words
    over = over | (m.dup_line_chars > MAX_REPEATED_LINES * m.word_chars)
    for size, share in MAX_REPEATED.items():
        over = over | (m[f"dup_chars_{size}"] > share * m.word_chars)
    return over
