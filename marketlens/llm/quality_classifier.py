"""A quality classifier made of readable rules.

Shallow trees over a few statistics of a text propose conjunctions such as "over 0.3
symbols per word and under 4 letters per word". A logistic regression with an L1 penalty
keeps the few that matter, and the result is a plain Spark expression over the statistics.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import Texts, text_runs

SAMPLE_ROWS = 20_000  # labelled rows that the classifier is fitted on, at most
STATISTICS = ("words", "letters_per_word", "symbols_per_word", "marks_per_word", "digits_per_letter",
              "capitals_per_letter", "words_per_line", "repeated_neighbours", "repeated_windows")


def _measure(texts: Texts) -> np.ndarray:
    """A row of ``STATISTICS`` for each document."""
    data, n = texts.data, len(texts.offsets) - 1

    def each(flags: np.ndarray, offsets: np.ndarray = texts.offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    words = np.diff(texts.first)
    capital = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    letter = capital | ((data >= 97) & (data <= 122)) | (data >= 192)
    neighbour = np.zeros(len(texts.hash), dtype=bool)
    neighbour[1:] = (texts.hash[1:] == texts.hash[:-1]) & (texts.doc[1:] == texts.doc[:-1])
    at, key = texts.windows(4)
    key = key ^ (texts.doc[at].astype(np.uint64) << np.uint64(40))
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(texts.hash), dtype=bool)
    again[at[order[1:]]] = key[order[1:]] == key[order[:-1]]
    count = np.maximum(words, 1)
    letters = each(letter)
    columns = [words, letters / count, each(np.isin(data, np.frombuffer(b"#*$%&|<>", dtype=np.uint8))) / count,
               each(np.isin(data, np.frombuffer(b"!?.,;:", dtype=np.uint8))) / count,
               each(digit) / np.maximum(letters, 1), each(capital) / np.maximum(letters, 1),
               words / (each(data == 10) + 1), each(neighbour, texts.first) / count,
               each(again, texts.first) / count]
    return np.column_stack(columns).astype(float).reshape(n, len(STATISTICS))


def statistics(text: str | Column) -> Column:
    """The ``STATISTICS`` of a whole text as a struct of doubles; 0 for null and empty texts."""

    @F.arrow_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, len(STATISTICS)))] + [_measure(part) for _, part in text_runs(texts)])
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(STATISTICS))

    return measure(text)


def tree_rules(description: str) -> set[tuple[tuple[int, str, float], ...]]:
    """The path to every node of a forest, from its printed form.

    A path is a sorted tuple of ``(feature, '<=' or '>', threshold)`` conditions.
    """
    rules, path = set(), []
    for line in description.splitlines():
        if test := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent = len(test[1])
            path = [p for p in path if p[0] < indent]
            path.append((indent, (int(test[2]), test[3], float(test[4]))))
            rules.add(tuple(sorted({p[1] for p in path})))
    return rules


def rule_column(rule: tuple[tuple[int, str, float], ...], features: tuple[str, ...]) -> Column:
    """1 where all conditions of a rule hold, else 0."""
    held = F.lit(True)
    for feature, sign, bound in rule:
        value = F.col(features[feature])
        held = held & (value <= bound if sign == "<=" else value > bound)
    return held.cast("double")


def fit_rules(sample: DataFrame, features: tuple[str, ...] = STATISTICS, trees: int = 12, depth: int = 3,
              penalty: float = 0.001) -> Column:
    """The probability of ``label`` 1 as an expression over the ``features`` columns.

    ``sample`` holds the features and a 0/1 ``label``. With fewer than two labels in it the
    share of ones is the score of every row, 0.5 over no rows.
    """
    sample = sample.select(*features, F.col("label").cast("double").alias("label")).cache()
    try:
        rows, ones = sample.agg(F.count("label"), F.sum("label")).first()
        if not rows or ones in (0, rows):
            return F.lit(ones / rows if rows else 0.5)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7)
        rules = sorted(tree_rules(forest.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(sample)).toDebugString))
        if not rules:
            return F.lit(ones / rows)
        held = sample.select("label", *[rule_column(r, features).alias(f"r{i}") for i, r in enumerate(rules)])
        held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
        total = F.lit(float(lasso.intercept))
        for rule, weight in zip(rules, lasso.coefficients):
            if weight:
                total = total + F.lit(float(weight)) * rule_column(rule, features)
        return 1 / (1 + F.exp(-total))
    finally:
        sample.unpersist()
