"""Draw documents that resemble a target collection, by importance weights over hashed word n-grams.

Texts are handled a batch at a time: joined by a separator that no word holds, searched for
words in one pass, and split again by position.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhist.llm.common import prepare, stage, text_or_empty
from reelhist.operators.ranking import with_place

# Runs of digits, letters and everything beyond ASCII; A to Z are lower-cased before.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATOR = b"\n"
_BLOCK = 1 << 18


def hashed_features(texts: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text numbers and CRC-32 values of all runs of 1 to ``longest`` words, and the text numbers of the words alone.

    Comes in blocks of words, so a very long text does not fill the memory.
    """
    starts = np.cumsum([0] + [len(t) + len(_SEPARATOR) for t in texts[:-1]])
    found = _WORD.finditer(_SEPARATOR.join(texts).lower())
    words, at = [], np.empty(0, np.int64)
    while True:
        kept = len(words)
        block = [(m.start(), m[0]) for m in islice(found, _BLOCK)]
        if not block:
            return
        words += [w for _, w in block]
        at = np.concatenate([at, np.fromiter((p for p, _ in block), np.int64, len(block))])
        text = np.searchsorted(starts, at, side="right") - 1
        owners, values = [], []
        value = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        for n in range(1, longest + 1):
            if n > 1:
                value = np.fromiter((zlib.crc32(b" " + w, int(v)) for w, v in zip(words[n - 1:], value)), np.int64,
                                    max(0, len(words) - n + 1))
            # Runs that end among the words carried over came with the block before.
            first = max(0, kept - n + 1)
            start, end = text[first:len(words) - n + 1], text[first + n - 1:]
            owners.append(start[start == end])
            values.append(value[first:][start == end])
        yield np.concatenate(owners), np.concatenate(values), text[kept:]
        keep = longest - 1
        words, at = words[len(words) - keep:] if keep else [], at[len(at) - keep:] if keep else at[:0]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.large_binary()).to_pylist()


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, values, _ in hashed_features(_texts(batch), longest):
                total += np.bincount(values % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    # One row per bucket: the number of buckets bounds what comes back.
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket frequencies, target to corpus, floored."""
    size, corpus_all, target_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (corpus_all + size) / ((s + 1) * (target_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, those like ``target`` the likelier.

    Returns ``doc_id, n_features, weight, score, rank`` for every document.  ``weight`` is the floored mean of its
    features' gains (0 without any), ``score`` adds Gumbel noise that depends on ``seed`` and ``doc_id`` alone, so taking
    the highest scores samples without replacement in proportion to the weights, and reruns agree.
    ``rank`` is null for documents not drawn.

    Null texts count as empty.  An empty target or corpus is smoothed like any other.  Rows without an id
    share one noise value and come last among ties; rows that share an id share theirs too.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets),
                         bucket_counts(target.select(text_or_empty().alias("text")), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            n, total, n_words = (np.zeros(rows, np.int64) for _ in range(3))
            for text, values, word_text in hashed_features(_texts(batch), longest) if rows else ():
                n += np.bincount(text, minlength=rows)
                n_words += np.bincount(word_text, minlength=rows)
                np.add.at(total, text, gains[values % buckets])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(n_words), pa.array(total // np.maximum(n, 1))],
                                             names=["doc_id", "n_features", "n_words", "weight"])

    weighed = texts.mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stage(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "scored-documents")

    eligible = F.col("n_words") >= min_words
    drawn = percent * scored.filter(eligible).count() // 100
    placed = with_place(scored.filter(eligible), [F.desc("score"), F.asc_nulls_last("doc_id")])
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return placed.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
