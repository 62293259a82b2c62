"""Finding short licence notices in texts, also where they are misspelt.

A notice with at most ``k`` edits still holds one of any ``k + 1`` pieces of it unchanged.
These pieces are the seeds: one automaton finds them all in a single pass, and only around
them the ``regex`` library verifies the notice with bounded errors and reports its span.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases looked up word for word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices looked up with errors: lower case, words joined by one blank.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
}
CHARS_PER_EDIT = 10  # one edit is allowed for so many characters of a notice
LONGEST = max(map(len, NOTICES)) * (CHARS_PER_EDIT + 1) // CHARS_PER_EDIT  # characters of a notice with its edits
RESULT = ("n_words long, starts array<long>, base_labels array<string>, labels array<string>, score double, "
          "notices array<struct<label string, edits int, first_word long, last_word long, text string>>")
# Letters, digits and all bytes beyond ASCII make words; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


@lru_cache(maxsize=1)
def _searcher() -> tuple[ahocorasick.Automaton, dict]:
    """The seed automaton and each notice's fuzzy pattern."""
    seeds, patterns = {}, {}
    for notice in NOTICES:
        edits = len(notice) // CHARS_PER_EDIT
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        for at, to in zip(cuts, cuts[1:]):
            seeds.setdefault(notice[at:to], []).append((notice, at))
        patterns[notice] = regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={edits}}}"), edits
    automaton = ahocorasick.Automaton()
    for seed, places in seeds.items():
        automaton.add_word(seed, (len(seed), places))
    automaton.make_automaton()
    return automaton, patterns


def _word_numbers(words: str, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The numbers of the words in which spans, given in order of their start, begin and end."""
    before = number = 0
    for at, to in spans:
        number += words.count(" ", before, at)
        before = at
        yield number, number + words.count(" ", at, to)


def find_notices(words: str) -> list[dict]:
    """The notices in a text of lower-case words joined by blanks, by place.

    Neighbouring notices are told apart; where two kinds overlap, the one with fewer edits stands.
    """
    automaton, patterns = _searcher()
    found, searched = {}, {}
    for end, (size, places) in automaton.iter(words):
        for notice, offset in places:
            pattern, edits = patterns[notice]
            seed, last = end + 1 - size, searched.get(notice, 0)
            if seed < last:
                continue  # inside a span that was already reported
            start = seed - offset - edits
            if match := pattern.search(words, max(last, start), min(len(words), start + len(notice) + 2 * edits)):
                searched[notice] = match.end()
                found[match.start(), match.end(), notice] = sum(match.fuzzy_counts)
    ordered = sorted(found.items())
    starts = [at for (at, _, _), _ in ordered]
    kept = []
    for (at, to, notice), edits in ordered:
        near = ordered[bisect_left(starts, at - LONGEST):bisect_left(starts, to)]
        if not any(a < to and at < b and e < edits for (a, b, _), e in near):
            kept.append((at, to, notice, edits))
    numbers = _word_numbers(words, [(at, to) for at, to, *_ in kept])
    return [{"label": NOTICES[notice], "edits": edits, "first_word": first, "last_word": last, "text": words[at:to],
             "score": 1 - edits / len(notice)} for (at, to, notice, edits), (first, last) in zip(kept, numbers)]


def find_phrases(words: str) -> list[tuple[int, str]]:
    """First word and label of every place where a phrase's words stand consecutively."""
    padded, places = f" {words} ", []
    for phrase, label in PHRASES.items():
        at, before, number = padded.find(f" {phrase} "), 0, 0
        while at >= 0:
            number += padded.count(" ", before, at)
            places.append((number, label))
            before, at = at, padded.find(f" {phrase} ", at + 1)
    return sorted(places)


def _scan(text: str | None) -> dict:
    words = (text or "").encode().translate(_WORD_BYTES).split()
    joined = b" ".join(words).decode()
    places, notices = find_phrases(joined), find_notices(joined)
    base = {label for _, label in places}
    return {"n_words": len(words), "starts": [at for at, _ in places], "base_labels": sorted(base),
            "labels": sorted(base | {n["label"] for n in notices}),
            "score": 1.0 if places else max((n["score"] for n in notices), default=0.0),
            "notices": [{k: v for k, v in n.items() if k != "score"} for n in notices]}


def scan_licenses(text: str | Column) -> Column:
    """Licence phrases and notices of a text, as a struct of ``RESULT``.

    ``starts`` holds the first word of every exact phrase; ``notices`` the verified spans
    with their edits. ``score`` is 1 with an exact phrase, else the best notice's share of
    unedited characters, else 0. Null and empty texts have no words and no labels.
    """

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        notice = pa.struct([("label", pa.string()), ("edits", pa.int32()), ("first_word", pa.int64()),
                            ("last_word", pa.int64()), ("text", pa.string())])
        return pa.array([_scan(t.as_py()) for t in texts], type=pa.struct([
            ("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("base_labels", pa.list_(pa.string())),
            ("labels", pa.list_(pa.string())), ("score", pa.float64()), ("notices", pa.list_(notice))]))

    return scan(text)
