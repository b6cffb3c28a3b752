"""Find and cut long byte strings that occur more than once in a corpus.

Every text is parsed into phrases at places that a rolling hash chooses from the text
around them, so equal passages get equal phrases wherever they stand.  Phrases that occur
once are done with at once.  Only the dictionary of distinct phrases that share a core but
differ is looked at start by start, which keeps the work small for repetitive text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhist.llm.common import prepare, stage, text_or_empty
from reelhist.llm.rolling import Rolling, text_bytes

LENGTH = 200
_GRAM = 16
_CHUNK = 1 << 20


def phrases(data: np.ndarray, offsets: np.ndarray, rolling: Rolling, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of starts whose ``length``-byte strings share their trigger: text number, first start, count, two hashes.

    The trigger of a string is the gram with the lowest hash among its first ``reach``
    places.  ``core`` hashes what follows the trigger and lies in each of the run's
    strings; ``whole`` hashes all bytes that the run's strings cover.
    """
    reach = length * 7 // 10
    core = length + 1 - reach
    gram = min(_GRAM, core)
    for begin in range(0, len(data), _CHUNK):
        part = data[begin:begin + _CHUNK + length - 1]
        count = len(part) - length + 1
        if count <= 0:
            break
        at = np.arange(count)
        text = np.searchsorted(offsets[1:], at + begin, side="right")
        inside = at[at + begin + length <= offsets[text + 1]]
        if not len(inside):
            continue
        prefix = rolling.prefix(part)
        places = np.arange(len(part) - gram + 1)
        key = rolling.hash(prefix, places, places + gram) >> np.uint64(22) << np.uint64(22) | places.astype(np.uint64)
        key = np.concatenate([key, np.full(-len(key) % reach + reach, np.iinfo(np.uint64).max)]).reshape(-1, reach)
        ahead = np.minimum.accumulate(key, axis=1).ravel()
        behind = np.minimum.accumulate(key[:, ::-1], axis=1)[:, ::-1].ravel()
        trigger = (np.minimum(behind[inside], ahead[inside + reach - 1]) & np.uint64((1 << 22) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (np.diff(trigger) != 0) | (np.diff(inside) != 1)]))
        size = np.diff(np.concatenate([first, [len(inside)]]))
        start, trigger = inside[first], trigger[first]
        whole = rolling.hash(prefix, start, start + size + length - 1) + size.astype(np.uint64)
        number = text[start]
        yield {"text": number, "start": start + begin - offsets[number], "count": size,
               "core": rolling.hash(prefix, trigger, trigger + core).view(np.int64), "whole": whole.view(np.int64)}


def string_hashes(data: np.ndarray, starts: np.ndarray, rolling: Rolling, length: int) -> np.ndarray:
    """Hashes of the ``length``-byte strings at ``starts``, which ascend."""
    out = []
    for begin in range(0, len(data), _CHUNK):
        here = starts[(starts >= begin) & (starts < begin + _CHUNK)] - begin
        if len(here):
            out.append(rolling.hash(rolling.prefix(data[begin:begin + _CHUNK + length - 1]), here, here + length))
    return np.concatenate(out).view(np.int64) if out else np.empty(0, np.int64)


def repeated_starts(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """Where strings of ``length`` bytes start that also start anywhere else: ``row_key, runs``.

    ``row_key`` is ``row_key(docs)``; ``runs`` lists first starts and counts, in bytes.
    Texts with no such string are left out.
    """
    prepare(docs.sparkSession)
    texts = docs.select(row_key(text_col).alias("row_key"), text_or_empty(text_col).alias("text"))

    def parse(batches):
        rolling = Rolling(_CHUNK + length)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys = batch.column("row_key").to_numpy(zero_copy_only=False)
            for p in phrases(data, offsets, rolling, length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[p["text"]]), pa.array(p["start"].astype(np.int32)), pa.array(p["count"].astype(np.int32)),
                     pa.array(p["core"]), pa.array(p["whole"])], names=["row_key", "start", "count", "core", "whole"])

    parsed = stage(texts.filter(F.octet_length("text") >= length)
                   .mapInArrow(parse, "row_key long, start int, count int, core long, whole long"), "phrases")
    shared = stage(parsed.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
                   .filter("n > 1").select("core", (F.col("a") == F.col("b")).alias("alike")), "shared-phrases")
    found = stage(parsed.join(shared, "core"), "repeated-phrases")
    differing = found.filter("not alike")
    distinct = stage(differing.groupBy("whole").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "start", "count")).alias("at")), "phrase-dictionary")

    asked = distinct.groupBy("at.row_key").agg(
        F.sort_array(F.collect_list(F.struct("at.start", "at.count", (F.col("n") == 1).alias("single")))).alias("asked"))

    def starts(batches):
        rolling = Rolling(_CHUNK + length)
        for pdf in batches:
            rows = []
            for key, text, runs in pdf[["row_key", "text", "asked"]].itertuples(index=False):
                at = np.concatenate([np.arange(r["start"], r["start"] + r["count"]) for r in runs])
                single = np.repeat([r["single"] for r in runs], [r["count"] for r in runs])
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                rows.append((np.full(len(at), key), at, single, string_hashes(data, at, rolling, length)))
            if rows:
                yield pd.DataFrame(dict(zip(("row_key", "start", "single", "string"), map(np.concatenate, zip(*rows)))))

    strings = stage(texts.join(asked, "row_key").mapInPandas(starts, "row_key long, start int, single boolean, string long"),
                    "phrase-strings")
    twice = stage(strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string"), "repeated-strings")
    runs = (found.filter("alike").select("row_key", "start", "count")
            .unionByName(differing.join(distinct.filter("n > 1").select("whole"), "whole").select("row_key", "start", "count"))
            .unionByName(strings.filter("single").drop("single").join(twice, "string").select("row_key", "start", F.lit(1).alias("count"))))
    runs = stage(runs, "repeated-runs")
    return runs.groupBy("row_key").agg(F.collect_list(F.struct("start", "count")).alias("runs"))


def row_key(text_col: str = "text") -> Column:
    """Tells rows apart by id and text; rows equal in both have equal repeats."""
    return F.xxhash64("doc_id", text_or_empty(text_col))


def cut_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """Every row without the bytes that a repeated string of ``length`` bytes covers.

    Returns ``doc_id, n_bytes, n_removed, spans, kept``: ``spans`` are the maximal removed
    runs as ``start, end`` in bytes of the text's UTF-8, ``kept`` the bytes left, which may
    end inside a character.  Strings count in the input, not in what is left, overlap or
    not, in the same text or another, and never reach over texts.  Null counts as empty;
    texts shorter than ``length`` stay whole; repeated rows are copies of each other.
    """
    repeats = stage(repeated_starts(docs, length, text_col), "repeats").withColumnRenamed("row_key", "__key")

    @F.pandas_udf("n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, runs):
            data = text.encode("utf-8", "surrogatepass")
            if own is None or not len(own):
                out.append((len(data), 0, [], data))
                continue
            edges = np.zeros(len(data) + 1, np.int32)
            first = np.fromiter((r["start"] for r in own), np.int64, len(own))
            last = first + np.fromiter((r["count"] for r in own), np.int64, len(own)) + length - 1
            np.add.at(edges, first, 1)
            np.add.at(edges, last, -1)
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            spans = [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)]
            out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "spans", "kept"])

    rows = docs.select("doc_id", text_or_empty(text_col).alias("text"), row_key(text_col).alias("__key"))
    return rows.join(repeats, "__key", "left").select("doc_id", cut("text", "runs").alias("cut")).select("doc_id", "cut.*")
