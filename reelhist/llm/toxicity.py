"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhist.llm.common import prepare, share, text_or_empty

# Bounds of the labelled sample that the model is fitted on.
TOXIC_ROWS = 3_000
CLEAN_ROWS = 6_000
FACTORS = 8
THRESHOLD = 0.7

_TOKEN = re.compile(r"\w+")


def hashed_terms(word: str) -> tuple[int, ...]:
    """Hashes of a word and of its first five letters, which stand for inflected forms."""
    data = word.encode("utf-8", "surrogatepass")
    own = zlib.crc32(data)
    return (own, zlib.crc32(b"^" + word[:5].encode("utf-8", "surrogatepass"))) if len(word) > 5 else (own,)


def words_of(text: str | None) -> set[str]:
    return set(_TOKEN.findall(text.lower())) if text else set()


@dataclass
class FactorizationMachine:
    """``bias + w.x + sum over pairs of <v_i, v_j> x_i x_j`` over the terms present in a text."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def active(self, text: str | None, seen: dict[str, tuple[int, ...]]) -> list[int]:
        out: set[int] = set()
        for word in words_of(text):
            hit = seen.get(word)
            if hit is None:
                hit = tuple(self.terms[h] for h in hashed_terms(word) if h in self.terms)
                if len(seen) >= 200_000:
                    seen.clear()
                seen[word] = hit
            out.update(hit)
        return sorted(out)

    def score(self, active: list[int]) -> float:
        v = self.factors[active]
        pairs = 0.5 * float((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        z = self.bias + float(self.weights[active].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


class Presence:
    """A table of rows by terms that only stores which terms each row holds, for sums over either side."""

    def __init__(self, rows: list[list[int]], terms: int):
        self.shape = len(rows), terms
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.term = np.concatenate([*(np.asarray(r, dtype=np.int64) for r in rows), np.empty(0, np.int64)])
        self.by_term = np.argsort(self.term, kind="stable")

    @staticmethod
    def _sums(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((n, *values.shape[1:]), dtype=np.float32)
        if len(groups):
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            out[groups[starts]] = np.add.reduceat(values, starts, axis=0)
        return out

    def over_terms(self, values: np.ndarray) -> np.ndarray:
        """For each row the sum of its terms' values."""
        return self._sums(values[self.term], self.row, self.shape[0])

    def over_rows(self, values: np.ndarray) -> np.ndarray:
        """For each term the sum of its rows' values."""
        return self._sums(values[self.row[self.by_term]], self.term[self.by_term], self.shape[1])


def fit(rows: list[list[int]], y: np.ndarray, terms: list[int], steps: int = 300, seed: int = 0) -> FactorizationMachine:
    """Logistic loss with Adam over all rows; a light penalty keeps rare terms and pairs small."""
    rng = np.random.default_rng(seed)
    x, n, d = Presence(rows, len(terms)), len(rows), len(terms)
    y = y.astype(np.float32)
    params = [p.astype(np.float32) for p in (np.zeros(1), np.zeros(d), rng.normal(0, 0.01, (d, FACTORS)))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for t in range(1, steps + 1):
        b, w, v = params
        xv = x.over_terms(v)
        z = b[0] + x.over_terms(w - 0.5 * (v ** 2).sum(axis=1)) + 0.5 * (xv ** 2).sum(axis=1)
        g = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / n
        sums = x.over_rows(np.column_stack([g, g[:, None] * xv]))
        grads = [np.array([g.sum()], np.float32), sums[:, 0] + 1e-5 * w, sums[:, 1:] - sums[:, :1] * v + 1e-4 * v]
        for i, grad in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad ** 2
            params[i] = (params[i] - 0.1 * (first[i] / (1 - 0.9 ** t)) / (np.sqrt(second[i] / (1 - 0.999 ** t)) + 1e-8)
                         ).astype(np.float32)
    return FactorizationMachine({t: i for i, t in enumerate(terms)}, float(params[0][0]), params[1], params[2])


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on a bounded sample: at most 3,000 toxic and 6,000 clean rows of ``labels`` (``doc_id, toxic``).

    The sample is the rows with the smallest id hash in each class.  The model takes every term whose
    chi-square with the label is more than chance would give.  The driver gets only each row's terms among these.
    Without toxic or without clean rows there is nothing to tell apart, and every text scores 0.
    """
    spark = prepare(docs.sparkSession)
    rank = F.xxhash64("doc_id")
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = (known.filter("toxic = 1").orderBy(rank, "doc_id").limit(TOXIC_ROWS)
              .unionByName(known.filter("toxic = 0").orderBy(rank, "doc_id").limit(CLEAN_ROWS)))
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(picked), "doc_id")

    def count_terms(batches):
        for pdf in batches:
            bags = [np.array(sorted({h for w in words_of(t) for h in hashed_terms(w)}), dtype=np.int64) for t in pdf["text"]]
            flags = np.repeat(pdf["toxic"].to_numpy(dtype=np.int64), [len(b) for b in bags])
            terms, at = np.unique(np.concatenate([*bags, np.empty(0, np.int64)]), return_inverse=True)
            yield pd.DataFrame({"term": terms, "n": np.bincount(at, minlength=len(terms)),
                                "toxic": np.bincount(at, weights=flags, minlength=len(terms)).astype(np.int64)})

    sizes = {r.toxic: r.n for r in picked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return FactorizationMachine({}, -30.0, np.zeros(0), np.zeros((0, FACTORS)))
    n, t, total = F.col("n"), F.col("toxic"), bad + good
    expected = n * (bad / total)
    spread = expected * (good / total) * (1 - n / (total + 1.0))
    terms = sorted(r.term for r in sample.mapInPandas(count_terms, "term long, n long, toxic long")
                   .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
                   .withColumn("chi", (t - expected) ** 2 / spread).filter((n >= 3) & (F.col("chi") > 15))
                   .select("term").collect())
    model = FactorizationMachine({h: i for i, h in enumerate(terms)}, 0.0, np.zeros(0), np.zeros((0, FACTORS)))
    shared = share(spark, model)

    @F.pandas_udf("array<int>")
    def chosen(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, seen = shared(), {}
        for texts in batches:
            yield texts.map(lambda s: own.active(s, seen))

    rows = sample.select("toxic", chosen("text").alias("active")).collect()
    return fit([r.active for r in rows], np.array([r.toxic for r in rows], dtype=np.float32), terms)


def toxicity_score(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> Column:
    """A column with the probability, 0 to 1, that the text is toxic; null and empty texts get the bias alone."""
    shared = share(prepare(docs.sparkSession), model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own, seen = shared(), {}
        for texts in batches:
            yield texts.map(lambda s: own.score(own.active(s, seen))).astype("float64")

    return score(text_or_empty(text_col))
