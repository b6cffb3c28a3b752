"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhist.llm.common import prepare, share, text_or_empty

ORDER = 4
# Bound of the training sample: documents per language.
SAMPLE_DOCS = 500
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Runs of letters; one that holds only numeric signs, like fractions and circled digits, is no word."""
    return [w for w in _LETTERS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []


def grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 1- to ``ORDER``-grams that end at each letter or word end, and each word's first place.

    Words stand between spaces, so a gram never reaches into the word before.
    """
    gap = " " * (ORDER - 1)
    codes = np.frombuffer((gap + gap.join(words) + gap).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    first = ORDER - 1 + np.concatenate([[0], np.cumsum(lengths + ORDER - 1)[:-1]]) if words else np.empty(0, np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]) if words else np.empty(0, np.int64)
    at = np.repeat(first - starts, lengths + 1) + np.arange(int((lengths + 1).sum()))
    value = codes.astype(np.uint64) + np.uint64(1)
    out, key = [], np.zeros(len(at), dtype=np.uint64)
    power = np.uint64(1)
    with np.errstate(over="ignore"):
        for back in range(ORDER):
            key = key + value[at - back] * power
            power = power * _STEP
            out.append(key)
    return out, starts


@dataclass
class LanguageModel:
    """Sorted gram hashes of each order with log-probabilities, and sorted context hashes with back-off weights."""

    grams: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    floor: float
    reject_above: float = np.inf

    def score(self, keys: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros(len(keys[0]))
        todo = np.arange(len(out))
        for k in range(ORDER - 1, -1, -1):
            at, hit = _find(self.grams[k], keys[k][todo])
            out[todo[hit]] += self.logp[k][at[hit]]
            todo = todo[~hit]
            if k:
                at, hit = _find(self.contexts[k], contexts[k][todo])
                out[todo[hit]] += self.backoff[k][at[hit]]
        out[todo] += self.floor
        return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def contexts_of(keys: list[np.ndarray]) -> list[np.ndarray]:
    """For each order, the hash of the gram without its last letter."""
    with np.errstate(over="ignore"):
        return [k - keys[0] for k in keys]


def fit(texts: list[str]) -> LanguageModel:
    """Counts at the highest order, numbers of distinct left neighbours below it, one discount per order.

    The highest cross-entropy among 99.9% of the training texts, plus a tenth, is where texts are rejected.
    """
    keys, _ = grams([w for t in texts for w in words_of(t)])
    contexts = contexts_of(keys)
    tables = []
    for k in range(ORDER):
        if k == ORDER - 1:
            seen, first, count = np.unique(keys[k], return_index=True, return_counts=True)
        else:
            _, longer = np.unique(keys[k + 1], return_index=True)
            seen, first, count = np.unique(keys[k][longer], return_index=True, return_counts=True)
            first = longer[first]
        tables.append((seen, first, count.astype(float)))
    letters = len(tables[0][0])
    uniform = 1.0 / (letters + 1)
    model = LanguageModel([], [], [], [], 0.0)
    for k, (seen, first, count) in enumerate(tables):
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once + twice else 0.5
        context = contexts[k][first]
        known, at = np.unique(context, return_inverse=True)
        total = np.bincount(at, weights=count)
        weight = discount * np.bincount(at) / total
        if k:
            shorter, hit = _find(model.grams[k - 1], keys[k - 1][first])
            lower = np.where(hit, np.exp(model.logp[k - 1][shorter]), uniform)
        else:
            lower = np.full(len(seen), uniform)
        model.grams.append(seen)
        model.logp.append(np.log((count - discount) / total[at] + weight[at] * lower))
        model.contexts.append(known)
        model.backoff.append(np.log(weight))
        if not k:
            model.floor = float(np.log(weight[0] * uniform))
    own = [cross_entropies([model], t)[0] for t in texts if words_of(t)]
    model.reject_above = float(np.quantile(own, 0.999) * 1.1)
    return model


def cross_entropies(models: list[LanguageModel], text: str) -> np.ndarray:
    keys, _ = grams(words_of(text))
    contexts = contexts_of(keys)
    return np.array([-m.score(keys, contexts).mean() for m in models])


def train(docs: DataFrame) -> dict[str, LanguageModel]:
    """A model per value of ``lang``, from at most 500 documents each: those with the smallest id hash.

    Rows without a language, and languages without a letter in the sample, are left out.
    """
    prepare(docs.sparkSession)
    known = docs.filter("lang is not null and doc_id is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.select("doc_id", "lang").withColumn("n", rank).filter(F.col("n") <= SAMPLE_DOCS)
    picked = picked.select("doc_id").distinct()
    sample = known.select("doc_id", "lang", text_or_empty().alias("text")).join(F.broadcast(picked), "doc_id")

    def fit_group(key, pdf: pd.DataFrame) -> pd.DataFrame:
        texts = [t for t in pdf.sort_values(["doc_id", "text"])["text"] if words_of(t)]
        if not texts:
            return pd.DataFrame({"lang": [], "model": []})
        m = fit(texts)
        flat = [a.tobytes() for part in (m.grams, m.logp, m.contexts, m.backoff) for a in part]
        return pd.DataFrame({"lang": [key[0]], "model": [flat + [np.array([m.floor, m.reject_above]).tobytes()]]})

    models = {}
    for r in sample.groupBy("lang").applyInPandas(fit_group, "lang string, model array<binary>").collect():
        parts = [np.frombuffer(b, dtype=np.uint64 if i // ORDER in (0, 2) else np.float64) for i, b in enumerate(r.model)]
        models[r.lang] = LanguageModel(*(parts[i * ORDER:(i + 1) * ORDER] for i in range(4)), *map(float, parts[-1]))
    return dict(sorted(models.items()))


def language(docs: DataFrame, models: dict[str, LanguageModel], text_col: str = "text") -> Column:
    """A struct column ``lang, score, accepted``.

    ``lang`` has the lowest cross-entropy per letter over the whole text; ties go to the
    first name.  ``score`` is its share among all languages.  ``accepted`` is false where
    even the best model finds the text stranger than its own training texts.  Null texts
    and texts without a letter give ``und``, 0 and false.
    """
    names = list(models)
    shared = share(prepare(docs.sparkSession), list(models.values()))

    def identify(texts: pd.Series, own: list[LanguageModel]) -> pd.DataFrame:
        place: dict[str, int] = {}
        found = [[place.setdefault(w, len(place)) for w in words_of(t)] for t in texts]
        out = [(UNKNOWN, 0.0, False)] * len(found)
        if place and names:
            words = list(place)
            keys, starts = grams(words)
            contexts = contexts_of(keys)
            per_word = np.stack([np.add.reduceat(m.score(keys, contexts), starts) for m in own], axis=1)
            letters = np.fromiter((len(w) + 1 for w in words), dtype=np.int64, count=len(words))
            for i, at in enumerate(found):
                if at:
                    ce = -per_word[at].sum(axis=0) / letters[at].sum()
                    best = int(ce.argmin())
                    share = 1 / np.exp(8 * (ce[best] - ce)).sum()
                    out[i] = (names[best], float(share), bool(ce[best] <= own[best].reject_above))
        return pd.DataFrame(out, columns=["lang", "score", "accepted"])

    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared()
        for texts in batches:
            yield identify(texts, own)

    return identify_all(text_or_empty(text_col))
