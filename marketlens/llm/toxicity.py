"""Toxicity scores from a support vector machine over a subsequence string kernel.

Two words are alike when they share subsequences of three letters, weighted down by the
gaps inside them. Letters put into an insult or left out of it therefore cost little. The
kernel is approximated from landmark words (Nyström), which makes the machine linear; its
weights fold into one table over letter triples, so scoring a word needs no landmark.

Labels mark whole documents, so training first finds which words set toxic documents apart,
then teaches the machine to tell sentences with such words from sentences without.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

SAMPLE_ROWS = 20_000  # labelled documents that the model is fitted on, at most
TRAINING_WORDS = 3_000  # of either kind, at most
LANDMARKS = 600
RIDGE = 1e-4
SUSPICIOUS = 0.2  # decision from which a word counts towards the second measure
ROUNDS = 5  # times that the harmless words most like insults join the training words
LETTERS = 40  # codes for the word's start, a-z and, shared out among the rest, all other letters
DECAY = 0.6
SPAN = 6  # letters that a subsequence may stretch over
MIN_EVIDENCE = 20.0  # likelihood ratio statistic from which a word counts as an insult
CACHED_WORDS = 100_000
OFFSETS = [(i, j, DECAY ** (j + 1)) for j in range(2, SPAN) for i in range(1, j)]
# Letters set apart by single characters, such as "s t u p i d".
SPREAD = regex.compile(r"(?<!\S)(?:\p{L}[^\p{L}\n]){2,}+\p{L}(?!\S)")


def bare(word: str) -> str:
    """A word's letters in lower case; other characters inside it close up."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def sentence_words(text: str) -> set[str]:
    """The distinct words of a text as written; spread-out words are closed up."""
    found = set(text.split())
    found.update("".join(filter(str.isalpha, m)) for m in SPREAD.findall(text))
    return found


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, triple, weight)`` of all gapped letter triples, each word scaled to length 1."""
    codes = np.frombuffer("".join(f"`{w}" for w in words).encode("utf-32-le"), dtype="<u4").astype(np.int64) - 96
    other = (codes < 0) | (codes > 26)
    codes[other] = 27 + codes[other] % (LETTERS - 27)
    sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    parts = []
    for i, j, weight in OFFSETS:
        at = np.flatnonzero(owner[:len(owner) - j] == owner[j:]) if len(owner) > j else np.zeros(0, dtype=np.int64)
        parts.append((owner[at], (codes[at] * LETTERS + codes[at + i]) * LETTERS + codes[at + j],
                      np.full(len(at), weight)))
    who, which, weight = (np.concatenate(p) for p in zip(*parts))
    norm = np.sqrt(np.bincount(who, weights=weight ** 2, minlength=len(words)))
    return who, which, weight / norm[who]


def spectra(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct triples of some words, and each word's weights of them as a dense column."""
    who, which, weight = triples(words)
    found, row = np.unique(which, return_inverse=True)
    out = np.zeros((len(found), len(words)), dtype=np.float32)
    np.add.at(out, (row, who), weight)
    return found, out


def kernel(words: list[str], found: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The kernel between words and the landmarks with the :func:`spectra` ``found, marks``."""
    place = np.full(LETTERS ** 3, -1)
    place[found] = np.arange(len(found))
    out = np.zeros((len(words), marks.shape[1]), dtype=np.float32)
    for at in range(0, len(words), 200):
        who, which, weight = triples(words[at:at + 200])
        order = np.argsort(who, kind="stable")
        order = order[place[which[order]] >= 0]  # no landmark has the other triples
        if len(order):
            own, first = np.unique(who[order], return_index=True)
            out[at + own] = np.add.reduceat(marks[place[which[order]]] * weight[order, None].astype(np.float32), first)
    return out


@dataclass
class ToxicityModel:
    """Weights over letter triples, and the logistic weights of a text's measures."""

    weights: np.ndarray
    bias: float
    scale: tuple[float, ...] = (0.0, 0.0, 0.0, -3.0)

    def decisions(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        who, which, weight = triples(words)
        return np.bincount(who, weights=weight * self.weights[which], minlength=len(words)) + self.bias


def fit_machine(toxic: dict[str, float], clean: list[str], rounds: int = 100) -> ToxicityModel:
    """A linear squared-hinge machine on Nyström features of the two kinds of words.

    ``toxic`` holds the evidence for each word, by which its errors count.
    """
    if not toxic or not clean:
        return HARMLESS
    found, marks = spectra([*[*toxic][:LANDMARKS * 2 // 3], *clean[:LANDMARKS // 3]])
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(float))
    keep = values > 1e-3
    root = vectors[:, keep] / np.sqrt(values[keep])
    words, y = [*toxic, *clean], np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    x = kernel(words, found, marks) @ root
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.fromiter(toxic.values(), dtype=float)
    cost = np.concatenate([weight / weight.sum(), np.full(len(clean), 1 / len(clean))]) * len(y) / 2
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE * len(y))
    for _ in range(rounds):  # Newton steps over the words inside the margin
        inside = y * (x @ w) < 1
        weighted = x[inside] * cost[inside, None]
        new = np.linalg.solve(weighted.T @ x[inside] + np.diag(ridge), weighted.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    weights = np.zeros(LETTERS ** 3)
    weights[found] = marks @ (root @ w[:-1])
    return ToxicityModel(weights, float(w[-1]))


HARMLESS = ToxicityModel(np.zeros(LETTERS ** 3), -1.0)


def word_measures(text: str | Column, model: ToxicityModel) -> Column:
    """A text's strongest decision, its number of suspicious words and of all distinct words.

    The strongest decision lies between -2 and 2, and is -2 for texts without words.
    """
    known: dict[str, float] = {}

    def judge(words: set[str]) -> dict[str, float]:
        new = list(words.difference(known))
        plain = [bare(w) for w in new]
        long = [i for i, w in enumerate(plain) if len(w) > 2]
        found = np.full(len(new), -2.0)
        for i in range(0, len(long), 1024):
            part = long[i:i + 1024]
            found[part] = np.clip(model.decisions([plain[k] for k in part]), -2, 2)
        return dict(zip(new, found.tolist()))

    @F.arrow_udf("top double, suspicious long, words long")
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), 64):
            sets = [sentence_words(t.as_py() or "") for t in texts[at:at + 64]]
            known.update(judge(set().union(*sets)))
            for words in sets:
                found = [known[w] for w in words]
                rows.append((max(found, default=-2.0), sum(d > SUSPICIOUS for d in found), len(found)))
            if len(known) > CACHED_WORDS:
                known.clear()
        top, suspicious, words = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(top, type=pa.float64()), pa.array(suspicious, type=pa.int64()),
                                           pa.array(words, type=pa.int64())], names=["top", "suspicious", "words"])

    return measure(text)


def _evidence(toxic: Column, clean: Column, toxic_docs: int, clean_docs: int) -> Column:
    """Likelihood ratio statistic of a word's share in toxic against clean documents."""
    share = (toxic + clean) / (toxic_docs + clean_docs)

    def gain(seen: Column, docs: int) -> Column:
        own = seen / docs
        return F.when(seen > 0, seen * F.log(own / share)).otherwise(0.0)

    return F.when(toxic / toxic_docs > 5 * clean / clean_docs,
                  2 * (gain(toxic, toxic_docs) + gain(clean, clean_docs))).otherwise(0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, label``, one row each) of ``docs``.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of their ids; equal
    texts count once. Without documents of both labels, or without a word that sets them
    apart, every text scores low.
    """
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)  # so small that every task can hold it
    texts = stored(docs.select("doc_id", F.col(text).alias("_text")).filter(F.col("_text").isNotNull())
                   .join(F.broadcast(sample), "doc_id").dropDuplicates(["_text"]).select("_text", "label"), "labelled")
    counts = dict(texts.groupBy("label").count().collect())
    if not counts.get(0) or not counts.get(1):
        return HARMLESS
    letters = F.regexp_replace(F.lower("_text"), r"[^\p{L}\s]+", "")
    words = (texts.select("label", F.explode(F.array_distinct(F.split(letters, r"\s+"))).alias("word"))
             .filter(F.length("word") > 2).groupBy("word")
             .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    words = stored(words.withColumn("evidence", _evidence(F.col("toxic"), F.col("clean"), counts[1], counts[0])),
                   "words")
    toxic = {r.word: r.evidence for r in words.filter(F.col("evidence") >= MIN_EVIDENCE)
             .orderBy(F.desc("evidence"), "word").limit(TRAINING_WORDS).collect()}
    harmless = words.filter((F.col("clean") > 0) & (F.col("evidence") < MIN_EVIDENCE / 4))
    clean = [r.word for order in (F.desc("clean"), F.xxhash64("word"))
             for r in harmless.orderBy(order, "word").limit(TRAINING_WORDS // 2).collect()]
    model = fit_machine(toxic, clean)
    if model is HARMLESS:
        return model
    for _ in range(ROUNDS):
        nearest = harmless.orderBy(F.desc(_decision("word", model)), "word").limit(TRAINING_WORDS // 3)
        clean = [*dict.fromkeys([*(r.word for r in nearest.collect()), *clean])]
        model = fit_machine(toxic, clean)
    measured = texts.select("label", *_features(word_measures("_text", model))).toPandas()  # sample_rows at most
    model.scale = _logistic(measured.drop(columns="label").to_numpy(), measured["label"].to_numpy().astype(float))
    return model


def _decision(word: str, model: ToxicityModel) -> Column:

    @F.arrow_udf("double")
    def decide(words: pa.Array) -> pa.Array:
        listed = words.to_pylist()
        return pa.array(np.concatenate([np.zeros(0)] + [model.decisions(listed[i:i + 4096])
                                                        for i in range(0, len(listed), 4096)]))

    return decide(word)


def _features(m: Column) -> list[Column]:
    return [m.top.alias("top"), F.log1p(m.suspicious).alias("suspicious"), F.log(m.words + 5).alias("words")]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, ...]:
    """Weights, the shift last, of a logistic regression of 0/1 labels by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, judged by all of its words; low without words."""
    total = F.lit(model.scale[-1])
    for weight, feature in zip(model.scale, _features(word_measures(text, model))):
        total = total + F.lit(weight) * feature
    return 1 / (1 + F.exp(-total))
