"""Personal data in texts: patterns with checks, and a skip-chain random field for what they miss.

Patterns find email addresses, IP addresses, card and phone numbers. A conditional random field
then labels the other words that hold a digit or an ``@``. It joins neighbouring words, and words
anywhere in a document that repeat or resemble each other, so that a number written once in full
also marks its other spellings. Messages passed along these links settle the labels of a document
together. The field is taught by what the patterns find.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
OTHER, UNSURE = -1, -2  # labels of words beside the places in KINDS
SAMPLE_TEXTS = 3000  # distinct texts with a digit or an @ that the field is taught on, at most
SAMPLE_WORDS = 200  # texts with more such words are not used to teach it
ROUNDS = 15  # of message passing
PENALTIES = (0.1, 3.0, 0.1)  # on the weights of shapes, chain and skip links, to keep them small without evidence
PRIOR = 2.0  # log odds that a word of unknown shape is no personal data
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPACE = " \t\n\v\f\r"
MARKED = re.compile(r"[0-9@][^ \t\n\v\f\r]*+")
LETTER = re.compile(r"[^ \t\n\v\f\r]")
EDGES = "\"'`.,;:!?#*$%&|<>[]{}=~^_/\\"
RUN = re.compile(r"[^\W_]+")
LENGTHS = (3, 6, 11, 15, 19)  # digit runs up to these lengths look alike


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = at + 1
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def find_patterns(text: str) -> list[list[tuple[int, int, bool]]]:
    """For each of ``KINDS``, the places ``(start, end, certain)`` in order, none overlapping.

    Addresses with a part over 255 and card numbers with a wrong check digit aren't certain.
    """
    found = [[(*span, True) for span in _emails(text)], [], [], []]
    if any(d in text for d in "0123456789"):
        for m in ADDRESS.finditer(text):
            found[1].append((*m.span(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m.group())) <= 19:
                found[2].append((*m.span(), passes_luhn(digits)))
        for m in PHONE.finditer(text):
            if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
                found[3].append((*m.span(), True))
    return found


def _label(found: list[list[tuple[int, int, bool]]], start: int, end: int) -> int:
    label = OTHER
    for kind, places in enumerate(found):
        at = bisect_left(places, (end,)) - 1  # the last place that starts before the word's end
        if at >= 0 and places[at][1] > start:
            if places[at][2]:
                return kind
            label = UNSURE
    return label


def _shape(word: str) -> str:
    """The word with its letter and digit runs replaced by classes: ``(743)`` and ``(52)`` are alike."""

    def kind(run: re.Match) -> str:
        letters = run.group()
        if letters.isdecimal():
            return next((str(n) for n in LENGTHS if len(letters) <= n), "n")
        return "m" if any(c.isdecimal() for c in letters) else "a"

    return RUN.sub(kind, word)


def _likeness_key(word: str) -> str | None:
    """What two words must share to be linked: their last seven digits, or all letters and digits."""
    bare = "".join(RUN.findall(word)).lower()
    if bare.isdecimal():
        return bare[-7:] if len(bare) >= 7 else None
    return bare if len(bare) >= 5 else None


class Words:
    """The words of a text that hold a digit or an ``@``, with their labels by pattern and their links."""

    def __init__(self, text: str, found: list[list[tuple[int, int, bool]]]):
        self.spans, self.labels, self.shapes = [], [], []
        self.chain, self.skip = [], []  # pairs of word numbers
        first, last = {}, 0
        for m in MARKED.finditer(text):
            start = m.start()
            while start > last and text[start - 1] not in SPACE:
                start -= 1
            word = text[start:m.end()]
            left = start + len(word) - len(word.lstrip(EDGES))
            core, n = word.strip(EDGES), len(self.spans)
            if n and not LETTER.search(text, last, start):
                self.chain.append((n - 1, n))
            key = _likeness_key(core)
            if key is not None and first.setdefault(key, n) != n:
                self.skip.append((first[key], n))
            last = m.end()
            self.spans.append((left, left + len(core)))
            self.labels.append(_label(found, left, left + len(core)))
            self.shapes.append(_shape(core))


class LabelField:
    """Weights of word shapes, and of label pairs on chain and skip links. The last label is ``OTHER``."""

    def __init__(self, shapes: dict[str, int], own: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.shapes, self.own, self.chain, self.skip = shapes, own, chain, skip

    def settle(self, words: Words) -> np.ndarray:
        """The likeliest label of each word after ``ROUNDS`` of messages along all links."""
        labels = np.array(words.labels)
        own = self.own[[self.shapes.get(s, 0) for s in words.shapes]].copy()
        own[:, OTHER] += PRIOR
        sure = labels >= 0
        own[sure] = -50.0
        own[sure, labels[sure]] = 0.0
        links = np.array(words.chain + words.skip, dtype=np.int64).reshape(-1, 2)
        if not len(links):
            return own.argmax(axis=1)
        pair = np.repeat([self.chain, self.skip], [len(words.chain), len(words.skip)], axis=0)
        # Each link carries a message both ways: from source to target with the weights of that direction.
        source, target = np.concatenate([links, links[:, ::-1]]).T
        weights = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            scores = (belief[source] - messages[back])[:, :, None] + weights
            top = scores.max(axis=1)
            messages = top + np.log(np.exp(scores - top[:, None, :]).sum(axis=1))
            messages -= messages.max(axis=1, keepdims=True)
        np.add.at(own, target, messages)
        return own.argmax(axis=1)


def _teach(shape: np.ndarray, label: np.ndarray, chain: np.ndarray, skip: np.ndarray, shapes: int) -> list[np.ndarray]:
    """Weights that make each word's label likeliest given its shape and its linked words' labels.

    Words with a skip link count a second time with that link alone, as shapes that were never
    seen must be labelled by their likes.
    """
    size = len(KINDS) + 1
    words, alike = len(label), np.unique(skip)
    again = np.zeros(words, dtype=np.int64)
    again[alike] = np.arange(words, words + len(alike))
    shape, label = np.append(shape, np.zeros_like(alike)), np.append(label, label[alike])
    skip = np.concatenate([skip, np.stack([skip[:, 0], again[skip[:, 1]]], 1), np.stack([again[skip[:, 0]], skip[:, 1]], 1)])
    chain, skip = (links[(label[links] != UNSURE).all(axis=1)] for links in (chain, skip))
    known = label != UNSURE
    truth = np.where(known, label, OTHER) % size
    weights = [np.zeros((shapes, size)), np.zeros((size, size)), np.zeros((size, size))]
    speed, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, 401):
        own, *pairs = weights
        scores = own[shape]
        scores[:, OTHER] += PRIOR
        for links, pair in zip((chain, skip), pairs):
            a, b = links.T
            np.add.at(scores, b, pair[truth[a]])
            np.add.at(scores, a, pair.T[truth[b]])
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        missing = np.eye(size)[truth] - likely / likely.sum(axis=1, keepdims=True)
        missing[~known] = 0
        slopes = [-rate * w for rate, w in zip(PENALTIES, weights)]
        np.add.at(slopes[0], shape, missing)
        for links, slope in zip((chain, skip), slopes[1:]):
            a, b = links.T
            np.add.at(slope, truth[a], missing[b])
            np.add.at(slope.T, truth[b], missing[a])
        slopes[0][0] = 0  # unknown shapes keep to the prior
        slopes[2] = (slopes[2] + slopes[2].T) / 2
        for w, s, m, v in zip(weights, slopes, speed, spread):
            m += 0.1 * (s - m)
            v += 0.01 * (s * s - v)
            w += 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return weights


def fit_field(docs: DataFrame, text: str = "text") -> LabelField:
    """A field taught on up to ``SAMPLE_TEXTS`` distinct texts, drawn by hash, labelled by the patterns.

    Words of uncertain finds teach nothing. Without any text every word is ``OTHER``.
    """
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("key")).filter(F.col("text").rlike("[0-9@]"))
    drawn = stored(texts.groupBy("key").agg(F.lit(1).alias("one")).orderBy("key").limit(SAMPLE_TEXTS), "drawn")

    @F.arrow_udf("shapes array<string>, labels array<int>, chain array<array<int>>, skip array<array<int>>")
    def examples(column: pa.Array) -> pa.Array:
        found = (Words(t, find_patterns(t)) for t in (value.as_py() for value in column))
        rows = [{"shapes": w.shapes, "labels": w.labels, "chain": w.chain, "skip": w.skip}
                if len(w.spans) <= SAMPLE_WORDS else None for w in found]
        links = pa.list_(pa.list_(pa.int32()))
        return pa.array(rows, pa.struct([("shapes", pa.list_(pa.string())), ("labels", pa.list_(pa.int32())),
                                         ("chain", links), ("skip", links)]))

    sample = (texts.join(F.broadcast(drawn), "key").dropDuplicates(["key"]).select(examples("text").alias("e"), "key")
              .filter(F.col("e").isNotNull()).orderBy("key").select("e.*").collect())
    shapes = {s: n for n, s in enumerate(sorted({s for row in sample for s in row.shapes}), 1)}
    chain, skip, words = [], [], 0
    for row in sample:
        for links, more in ((chain, row.chain), (skip, row.skip)):
            links += [(a + words, b + words) for a, b in more]
        words += len(row.shapes)
    weights = _teach(np.array([shapes[s] for row in sample for s in row.shapes], dtype=np.int64),
                     np.array([n for row in sample for n in row.labels], dtype=np.int64),
                     *(np.array(links, dtype=np.int64).reshape(-1, 2) for links in (chain, skip)), len(shapes) + 1)
    return LabelField(shapes, *weights)


def personal_spans(text: str, field: LabelField) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """``(kind, start, end)`` of what the patterns find, and of that and what the field adds.

    Both are in the order of ``KINDS``, then of places; ends are exclusive. Neighbouring words that
    the field gives the same kind are one span. It adds nothing that overlaps a pattern's find.
    """
    found = find_patterns(text)
    base = [(n, start, end) for n, places in enumerate(found) for start, end, certain in places if certain]
    words = Words(text, found)
    added = []
    if min(words.labels, default=0) < 0:
        joined, before = {b for _, b in words.chain}, None
        for n, (label, old) in enumerate(zip(field.settle(words).tolist(), words.labels)):
            kind = label if old < 0 and label < len(KINDS) else None
            start, end = words.spans[n]
            if kind is not None and kind == before and n in joined:
                added[-1] = (kind, added[-1][1], end)
            elif kind is not None:
                added.append((kind, start, end))
            before = kind
    return tuple([(KINDS[k], start, end) for k, start, end in spans] for spans in (base, sorted(base + added)))


def find_personal_data(text: str | Column, field: LabelField) -> Column:
    """``base`` and ``spans`` of a text, arrays of ``kind, start, end`` as in :func:`personal_spans`.

    Places count code points. Null and empty texts have none; texts of any length are read whole,
    in time that grows in line with them.
    """

    @F.arrow_udf(f"base {SPANS}, spans {SPANS}")
    def find(texts: pa.Array) -> pa.Array:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = []
        for value in texts:
            both = personal_spans(value.as_py() or "", field)
            rows.append({name: [dict(zip(("kind", "start", "end"), s)) for s in spans]
                         for name, spans in zip(("base", "spans"), both)})
        return pa.array(rows, pa.struct([("base", pa.list_(span)), ("spans", pa.list_(span))]))

    return find(text)
