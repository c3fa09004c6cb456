"""Toxicity by multiple-instance learning.

Labels exist per document, but offence sits in single sentences. A document counts as a bag of
sentences: each sentence gets a probability from a linear model over its words and word beginnings,
and the document's probability is their noisy-or, ``1 - prod(1 - p)``. Fitting that to document
labels teaches the sentence model which sentences carry the label, so it can point them out.

Null and empty texts have no sentences and score 0. Without any positive label every score is 0.
Texts are read whole. Repeated texts count once in training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import fsum

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (3, 4, 5, 6)
VERDICT = "score double, predicted int, offending array<struct<start:int, end:int, score:double>>"


def word_features(word: str) -> list[str]:
    """The whole word and its beginnings, which carry over to inflected and compound forms."""
    return [f"{word}$", *(word[:n] for n in PREFIXES if len(word) >= n)]


def sentence_features(sentence: str) -> set[str]:
    return {f for w in set(WORD.findall(sentence.lower())) for f in word_features(w)}


@dataclass
class SentenceModel:
    """Weights of word features and the bias every sentence starts from."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -30.0


class _ChunkFeatures(dict):
    """Weighted features of each blank-separated chunk, worked out when first met."""

    LIMIT = 200_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, chunk: str) -> tuple[str, ...]:
        found = tuple(f for w in WORD.findall(chunk) for f in word_features(w) if f in self.weights)
        if len(self) >= self.LIMIT:
            self.clear()
        self[chunk] = found
        return found

    def total(self, sentence: str) -> float:
        """Sum over the distinct features, as the model was fitted; ``fsum`` as sets have no fixed order."""
        return fsum(map(self.weights.__getitem__, set().union(*map(self.__getitem__, set(sentence.lower().split())))))


def score_text(text: str | None, features: _ChunkFeatures, bias: float) -> tuple[float, list[dict]]:
    """Noisy-or over the sentences, and the places of those that are more likely toxic than not."""
    if not text:
        return 0.0, []
    totals = [features.total(s) for s in SENTENCE.findall(text)]
    z = np.array(totals, dtype=np.float64) + bias
    score = float(-np.expm1(-np.logaddexp(0.0, z).sum()))
    if not len(z) or z.max() < 0:
        return score, []
    where = SENTENCE.finditer(text)
    return score, [{"start": m.start(), "end": m.end(), "score": float(1 / (1 + np.exp(-v)))}
                   for m, v in zip(where, z) if v >= 0]


def verdict(model: SentenceModel, text: Column) -> Column:
    """Score, 0/1 decision at one half, and the offending sentences (code point offsets) of a text."""

    @F.pandas_udf(VERDICT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = _ChunkFeatures(model.weights)
        for texts in batches:
            found = [score_text(t, features, model.bias) for t in texts]
            yield pd.DataFrame({"score": [s for s, _ in found], "predicted": [int(s >= 0.5) for s, _ in found],
                                "offending": [o for _, o in found]})

    return judge(text)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", per_class: int = 4000, features: int = 4096, min_docs: int = 5) -> SentenceModel:
    """Learn the sentence model from document labels.

    Trains on at most ``per_class`` documents of each label, taken in hash order; classes are
    weighted back to their true shares. Of all word features those ``features`` are kept that tell
    the classes apart best (chi-squared, at least ``min_docs`` texts), so what reaches the driver is
    bounded. Rows whose label is null or neither 0 nor 1 are ignored.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("y"), F.xxhash64(id_col).alias("h"))
    totals = {r.y: r.n for r in known.groupBy("y").agg(F.count("*").alias("n")).collect()}
    if not totals.get(1):
        return SentenceModel()
    # chosen by id before any text is read: few rows, so the texts stay where they are
    chosen = known.where("y = 1").orderBy("h", "id").limit(per_class).unionByName(
        known.where("y = 0").orderBy("h", "id").limit(per_class))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
              .withColumn("digest", F.md5("text")).dropDuplicates(["y", "digest"]))

    split = F.udf(lambda t: [sorted(sentence_features(s)) for s in SENTENCE.findall(t or "")], "array<array<string>>")
    bags = sample.select("id", "y", split("text").alias("bag")).persist()
    counts = {r.y: r.n for r in bags.groupBy("y").agg(F.count("*").alias("n")).collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    if not pos:
        bags.unpersist()
        return SentenceModel()
    a, b = F.col("a"), F.col("b")
    n = float(pos + neg)
    chi2 = (n * F.pow(a * (neg - b) - b * (pos - a), F.lit(2.0))
            / ((a + b) * (n - a - b + 1e-9) * max(pos, 1) * max(neg, 1)))
    best = (bags.select("y", F.explode(F.array_distinct(F.flatten("bag"))).alias("f"))
            .groupBy("f").agg(F.sum("y").cast("double").alias("a"), F.sum(1 - F.col("y")).cast("double").alias("b"))
            .where(a + b >= min_docs).orderBy(chi2.desc(), "f").limit(features))
    names = [r.f for r in best.select("f").collect()]
    index = {f: i for i, f in enumerate(names)}

    def pick(bag: list[list[str]]) -> tuple[int, bytes, bytes]:
        """Number of sentences; kept features in a row; how many each sentence with any has."""
        kept = [x for s in bag if (x := [index[f] for f in s if f in index])]
        return len(bag), np.array([f for s in kept for f in s], "<i4").tobytes(), np.array([len(s) for s in kept], "<i4").tobytes()

    # packed numbers, as nested lists of them would fill the driver's memory
    picked = F.udf(pick, "n int, kept binary, sizes binary")
    rows = bags.select("y", picked("bag").alias("p")).select("y", "p.*").collect()
    bags.unpersist()
    share = {y: totals[y] / counts[y] for y in counts}
    weights, bias = _fit_noisy_or(rows, len(names), share)
    return SentenceModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-4}, bias)


def _fit_noisy_or(rows: list, n_features: int, share: dict[int, float], steps: int = 300,
                  rate: float = 0.1, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Adam on the likelihood of document labels. Sentences without a kept feature differ only in
    number, so each document carries them as one count."""
    rows = sorted(rows, key=lambda r: (r.y, r.n, r.kept, r.sizes))
    y = np.array([r.y for r in rows], dtype=np.float64)
    weight = np.array([share[r.y] for r in rows])
    weight /= weight.sum()
    with_kept = np.array([len(r.sizes) // 4 for r in rows])
    plain = np.array([r.n for r in rows], dtype=np.float64) - with_kept
    doc_of = np.repeat(np.arange(len(rows)), with_kept)
    sizes = np.frombuffer(b"".join(r.sizes for r in rows), "<i4")
    sentence_of = np.repeat(np.arange(len(sizes)), sizes)
    feature_of = np.frombuffer(b"".join(r.kept for r in rows), "<i4").astype(np.int64)
    theta = np.zeros(n_features + 1)
    theta[-1] = -6.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence_of, theta[feature_of], len(sizes))
        p, p0 = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-theta[-1]))
        total = np.bincount(doc_of, np.logaddexp(0, z), len(rows)) + plain * np.logaddexp(0, theta[-1])
        pull = weight * np.where(y == 1, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0)
        dz = pull[doc_of] * p
        grad = np.append(np.bincount(feature_of, dz[sentence_of], n_features), dz.sum() + (pull * plain).sum() * p0)
        grad[:-1] += decay * theta[:-1] / max(1, n_features) ** 0.5
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
    return theta[:-1], float(theta[-1])
