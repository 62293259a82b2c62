"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Each distinct word is encoded once per worker: an Aho-Corasick automaton finds the
longest vocabulary token at every position, and a backtracking walk keeps a chain of
tokens in which every neighbouring pair is compatible, that is, merging the two texts
pair by pair in rank order would leave the border between them alone. Such a chain is
the one that the merge rules produce, found without replaying the merges.

Vocabulary files are of the ``tokenizers`` JSON kind: lower-casing, Unicode NFC, white
space dropped, contractions, letter runs, single digits and symbol runs as words, and a
mark on each word's last symbol. Texts outside the Latin range are normalised and cut
by that library itself, so its Unicode tables decide.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_END = "</w>"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Latin letters and common punctuation; other text takes the library's own Unicode tables.
PLAIN = regex.compile(r"[\x00-\x1b\x20-ɏ‐-‧€]*")
CACHED_WORDS = 150_000


def tokenizer_path(path: str | None = None) -> str:
    """The vocabulary file: an explicit path, or the default file in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> str:
    """The letter that stands for each byte in vocabulary files: printable bytes stand
    for themselves, the others for the letters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


class _Memo(dict):
    """A dictionary that fills itself up to ``limit`` entries; what comes later is made anew each time."""

    def __init__(self, make, limit: int = CACHED_WORDS):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class WordEncoder:
    """Encodes and decodes with one vocabulary. Get it from :func:`encoder`."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters = _byte_letters()
        # Inside, a byte is one character and the last byte of a word is shifted by 256.
        self.to_bytes = {ord(c): b for b, c in enumerate(letters)}
        own = {t: i for t, i in vocab.items() if t not in self.special}
        self.ids = {self._inner(t): i for t, i in own.items()}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.rank, self.parts, self.merged = [-1] * size, [None] * size, {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merged.setdefault((a, b), rank)
            if self.parts[whole] is None:
                self.rank[whole], self.parts[whole] = rank, (a, b)
        self.compatible = _Memo(self._compatible)
        self.shorter = _Memo(self._shorter)
        self.text_of = {i: t for t, i in self.ids.items()}
        self.find = ahocorasick.Automaton()
        for text, i in self.ids.items():  # without tokens that merging never ends in
            if self.parts[i] is None or self._compatible(self.parts[i], self.rank[i] - 1):
                self.find.add_word(text, (len(text), i))
        self.find.make_automaton()
        self.words = _Memo(self._encode_plain)
        self.runs = _Memo(lambda w: self._chain(w.encode()), CACHED_WORDS // 2)
        # The decoder's table: all tokens' texts end to end, each with the blank that follows it.
        spelled = [""] * size
        for token, i in [*vocab.items(), *self.special.items()]:
            spelled[i] = token
        pieces = [f"{t} ".encode() for t in spelled]
        self.letters = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def _inner(self, token: str) -> str:
        last = token.endswith(WORD_END) and token != WORD_END
        codes = [self.to_bytes[ord(c)] for c in (token[:-len(WORD_END)] if last else token)]
        codes[-1] += 256 * last
        return "".join(map(chr, codes))

    def _compatible(self, pair: tuple[int, int], until: int | None = None) -> bool:
        """Whether rank-ordered merging, up to rank ``until``, keeps the border between two tokens.

        Undo both tokens' merges from the latest back. While two pieces touch at the
        border, a merge of them would win if it ranks before the merges that take them
        in; on equal rank the leftmost pair goes first.
        """
        left, right = pair
        left_until = right_until = len(self.rank) if until is None else until
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            if self.rank[left] < 0 and self.rank[right] < 0:
                return True
            if self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], self.parts[left][1]
            else:
                right_until, right = self.rank[right], self.parts[right][0]

    def _shorter(self, token: int) -> tuple[int, int] | None:
        """Length and id of the longest token that is a proper beginning of ``token``."""
        text = self.text_of[token]
        return next(((n, self.ids[text[:n]]) for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)

    def _chain(self, raw: bytes) -> bytes:
        """Ids of one word, as little-endian 32-bit integers."""
        text = raw[:-1].decode("latin-1") + chr(raw[-1] + 256)
        greedy = [match[1] for _, match in self.find.iter_long(text)]
        if all(map(self.compatible.__getitem__, pairwise(greedy))):
            return array("I", greedy).tobytes()
        longest = [None] * (len(text) + 1)
        for end, match in self.find.iter(text):
            longest[end + 1 - match[0]] = match  # later ends are longer
        compatible, stop, last = self.compatible, len(text), None
        chain, starts, dead = [], [], set()
        at, match = 0, longest[0]
        while at < stop:
            while match is not None:
                size, token = match
                if (last is None or compatible[last, token]) and at + size not in dead:
                    break
                match = self.shorter[token]
            if match is None:  # nothing fits here: give up this position and shorten the token before it
                dead.add(at)
                at, match = starts.pop(), self.shorter[chain.pop()]
                last = chain[-1] if chain else None
            else:
                chain.append(token)
                starts.append(at)
                at, last = at + size, token
                match = longest[at]
        return array("I", chain).tobytes()

    def _encode_plain(self, word: str) -> bytes:
        """Ids of a run of characters without white space."""
        if word.isalpha():
            return self._chain(word.encode())
        if word[:-1].isalpha() and word[-1] in ".,":
            return self.runs[word[:-1]] + self.runs[word[-1]]
        return b"".join(map(self.runs.__getitem__, WORDS.findall(word)))

    @property
    @lru_cache(maxsize=1)
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _encode_other(self, text: str) -> bytes:
        """Any text: the library normalises it and cuts it into words."""
        words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return b"".join(self._chain(bytes(self.to_bytes[ord(c)] for c in w)) for w, _ in words if w)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if "<|" in text and (parts := self.special_cut.split(text))[1:]:
            return b"".join(np.array([self.special[p]], dtype="<u4").tobytes() if i % 2 else self.encode(p)
                            for i, p in enumerate(parts))
        if text.isascii():
            if not text.isprintable() and any(c in text for c in "\x1c\x1d\x1e\x1f"):
                return self._encode_other(text)
        elif PLAIN.fullmatch(text):
            text = unicodedata.normalize("NFC", text)
        else:
            return self._encode_other(text)
        return b"".join(map(self.words.__getitem__, text.lower().split()))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts joined by blanks, in UTF-8, read from the offset table."""
        tokens = np.frombuffer(ids, dtype="<u4")
        if not len(tokens):
            return b""
        start = self.offsets[tokens]
        size = self.offsets[tokens + 1] - start
        before = np.cumsum(size) - size
        return self.letters[np.repeat(start - before, size) + np.arange(size.sum())][:-1].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The vocabulary's encoder, built once in each Python worker."""
    return WordEncoder(path)


def encode_text(text: str | Column, path: str | None = None) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. Special tokens are not added; where a text
    spells one, it is encoded as that token. Texts may have any length.
    """
    file = tokenizer_path(path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = encoder(file)
        return pa.array((bpe.encode(t.as_py() or "") for t in texts), type=pa.binary())

    return encode(text)


def decode_ids(ids: str | Column, path: str | None = None) -> Column:
    """The text that a packed id column stands for, special tokens included.

    The vocabulary names no decoder, so tokens keep their word-end marks and are joined
    by blanks. Null gives null.
    """
    file = tokenizer_path(path)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        bpe = encoder(file)
        return pa.array((None if not p.is_valid else bpe.decode(p.as_py()).decode() for p in packed),
                        type=pa.string())

    return decode(ids)


def token_count(ids: str | Column) -> Column:
    """Number of tokens in a packed id column."""
    return (F.octet_length(ids) / 4).cast("long")
