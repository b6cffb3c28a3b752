"""Near duplicates by the Jaccard similarity of word n-gram sets, joined by vertical partitioning.

All n-grams stand in one global order, common ones last.  Similar sets must share one of
their first n-grams in that order, which gives the candidates.  The order is cut into
fragments; partial overlaps are counted fragment by fragment and summed per pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhist.llm.common import prepare, stage, text_or_empty
from reelhist.llm.components import components
from reelhist.llm.rolling import Rolling, mixed, text_bytes

WORDS = 5
# Bytes of text for each counter of how common n-grams are, and the most counters that are shipped to every task (one byte each).
_BYTES_PER_COUNTER = 128
_MOST_COUNTERS = 1 << 26
_SLICES = 32
_FRAGMENTS = 4
_CELLS = 128
_CHUNK = 1 << 20
# Pairs per open set up to which all that remain are compared at once.
_FEW_PAIRS = 4


def shingle_sets(data: np.ndarray, offsets: np.ndarray, rolling: Rolling, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, the hashes of its distinct word n-grams.

    Words are runs of other than ASCII white space.  A text with fewer words than ``words``
    gives its whole sequence as one; one without a word gives none.
    """
    text = 0
    while text < len(offsets) - 1:
        last = max(text + 1, int(np.searchsorted(offsets, offsets[text] + _CHUNK, side="right")) - 1)
        part, starts = data[offsets[text]:offsets[last]], offsets[text:last + 1] - offsets[text]
        if len(part) > len(rolling.up) - 1:
            rolling = Rolling(len(part), fold=True)
        gap = (part == 32) | ((part >= 9) & (part <= 13))
        ends_here = np.zeros(len(part) + 1, bool)
        ends_here[starts] = True
        before = np.concatenate([[True], gap[:-1]]) | ends_here[:-1] if len(part) else gap
        after = np.concatenate([gap[1:], [True]]) | ends_here[1:] if len(part) else gap
        first, end = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
        word = rolling.hash(rolling.prefix(part), first, end) if len(first) else np.empty(0, np.uint64)
        bounds = np.searchsorted(first, starts)
        grams = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for i in range(words):
            grams = mixed(grams + word[i:i + len(grams)] + np.uint64(i + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for w in word[a:b]:
                    whole = mixed(whole * np.uint64(31) + w)
                yield whole
            else:
                yield np.empty(0, np.uint64)
        text = last


def ordered(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Places in the global order, ascending: how common the n-gram's counter is, then its hash."""
    level = common[grams & np.uint64(len(common) - 1)].astype(np.int64)
    return np.sort(level << 57 | (grams >> np.uint64(7)).astype(np.int64))


def _common_levels(texts: DataFrame) -> np.ndarray:
    """A level from 0 (ordinary) to 63 for each counter, over the n-grams of all texts.

    The counters grow with the corpus, so that few n-grams share one and common n-grams stand out alike at
    every size.  Their number only bears on how many candidates there are, never on the result.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(max(1 << 16, 1 << (size // _BYTES_PER_COUNTER).bit_length()), _MOST_COUNTERS)

    def count(batches):
        rolling, total = Rolling(_CHUNK, fold=True), np.zeros(counters, np.int32)
        for batch in batches:
            for grams in shingle_sets(*text_bytes(batch.column("text")), rolling):
                np.add.at(total, grams & np.uint64(counters - 1), 1)
        if total.any():
            group = TaskContext.get().partitionId() % 64
            parts = [zlib.compress(p.astype(np.int64).tobytes(), 1) for p in total.reshape(_SLICES, -1)]
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(_SLICES), pa.int32()),
                                              "part": pa.array([group] * _SLICES, pa.int32()), "n": parts})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(n), np.int64) for n in pdf["n"])
        return pd.DataFrame({"slice": [pdf["slice"].iloc[0]], "part": [0], "n": [zlib.compress(total.tobytes(), 1)]})

    schema = "slice int, part int, n binary"
    counted = texts.mapInArrow(count, schema).groupBy("slice", "part").applyInPandas(add, schema)
    total = np.zeros((_SLICES, counters // _SLICES), np.float32)
    for r in counted.groupBy("slice").applyInPandas(add, schema).collect():
        total[r.slice] = np.frombuffer(zlib.decompress(r.n), np.int64)
    total = total.ravel()
    ordinary = total.mean() + 4 * np.sqrt(total.mean()) + 4
    return np.clip(np.ceil(4 * np.log2(np.maximum(total, 1) / ordinary)), 0, 63).astype(np.uint8)


def row_key(text_col: str = "text") -> Column:
    """Tells rows apart that share an id, or have none, by their text."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty(text_col))


def near_duplicates(docs: DataFrame, percent: int = 80, text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of distinct five-word shingles, A to Z lower-cased,
    have a Jaccard similarity of ``percent`` or more.  ``component_id`` is the smallest
    ``doc_id`` that links reach.  Documents without words link with nothing.

    Equal sets are one set from the start.  Each n-gram's sets are first compared with the
    one that has fewest rare n-grams before it; what that links is one component.  While many pairs of
    sets from different components could still be similar, each n-gram's sets are compared with
    another one of them.  At last all such pairs that remain are compared, so no link between
    components is lost, while a large family costs its size, not its square.

    Rows without an id link like others but never name a component.  Rows that repeat an id
    are one document each.
    """
    return near_groups(docs, percent, text_col).select("doc_id", "n_shingles", "component_id")


def near_groups(docs: DataFrame, percent: int = 80, text_col: str = "text") -> DataFrame:
    """``near_duplicates`` with each row's ``row_key`` and whether it is the one of its component that is ``kept``."""
    spark = prepare(docs.sparkSession)
    texts = docs.select("doc_id", row_key(text_col).alias("row_key"), text_or_empty(text_col).alias("text"))
    common = spark.sparkContext.broadcast(_common_levels(texts.select("text")))

    def sketch(batches):
        rolling = Rolling(_CHUNK, fold=True)
        for batch in batches:
            sets, sizes, firsts, cells = [], [], [], []
            for grams in shingle_sets(*text_bytes(batch.column("text")), rolling):
                order = ordered(grams, common.value)
                n = len(order)
                sets.append(zlib.crc32(order.tobytes()) << 31 ^ int(order.sum()) if n else None)
                sizes.append(n)
                firsts.append(order[:n + 1 - -(-n * percent // 100)].tobytes() if n else b"")
                cells.append(np.bincount(order & (_CELLS - 1), minlength=_CELLS).astype(np.int32).tobytes() if n else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array([None if s is None else s & (1 << 63) - 1 for s in sets], pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(firsts, pa.binary()), pa.array(cells, pa.binary())],
                names=["doc_id", "row_key", "set_id", "n", "firsts", "cells"])

    texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    rows = stage(texts.mapInArrow(sketch, "doc_id long, row_key long, set_id long, n long, firsts binary, cells binary"),
                 "shingle-sets")
    named = rows.filter("n > 0").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    sets = stage(rows.join(named, ["set_id", "row_key"]).dropDuplicates(["set_id"]), "distinct-sets")

    def postings(batches):
        for pdf in batches:
            grams = [np.frombuffer(f, np.int64) for f in pdf["firsts"]]
            count = [len(g) for g in grams]
            if grams:
                n = np.repeat(pdf["n"].to_numpy(), count)
                yield pd.DataFrame({"gram": np.concatenate(grams), "set_id": np.repeat(pdf["set_id"].to_numpy(), count),
                                    "n": n, "left": n - np.concatenate([np.arange(c) for c in count])})

    posted = sets.select("set_id", "n", "firsts").mapInPandas(postings, "gram long, set_id long, n long, left long")
    hubs = (posted.groupBy("gram").agg(F.count("*").alias("sets"), F.max(F.struct("left", "n", "set_id")).alias("hub"))
            .filter("sets > 1").select("gram", "hub"))
    shared = stage(posted.join(hubs, "gram"), "shared-grams")

    def could_link(left: Column, n: Column, other_left: Column, other_n: Column) -> Column:
        return (100 + percent) * F.least(left, other_left) >= percent * (n + other_n)

    col = F.col
    tried = stage(shared.filter((col("set_id") != col("hub.set_id")) &
                                could_link(col("left"), col("n"), col("hub.left"), col("hub.n")))
                  .select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b"))
                  .distinct(), "candidate-pairs")
    links = _similar(tried, sets, texts, common, percent)

    number, posted = 0, shared
    while True:
        found = stage(components(links), "components")
        placed = (posted.join(found, posted.set_id == found.node, "left")
                  .select("gram", "set_id", "n", "left", F.coalesce("component", "set_id").alias("component")))
        spread = (placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.min("n").alias("least")).filter("low <> high").select("gram", "least"))
        open_rows = stage(placed.join(spread, "gram").filter(could_link(col("left"), col("n"), col("left"), col("least")))
                          .drop("least"), "open-grams")
        # Sets of one component need no comparison, so a joined family leaves hardly any pairs, however large it is.
        per_gram = (open_rows.groupBy("gram", "component").agg(F.count("*").alias("sets")).groupBy("gram")
                    .agg(F.sum("sets").alias("sets"), F.sum(col("sets") * col("sets")).alias("joined"),
                         F.max(F.struct("sets", "component"))["component"].alias("largest")))
        sets_open, pairs_open = per_gram.agg(F.sum("sets"), F.sum((col("sets") * col("sets") - col("joined")) / 2)).first()
        if not sets_open or pairs_open <= _FEW_PAIRS * sets_open:
            break
        # A large family can be in several components yet.  Another set of each n-gram, met by all others, joins most of them.
        number += 1
        hubs = open_rows.groupBy("gram").agg(F.max(F.struct(F.xxhash64("set_id", F.lit(number)).alias("turn"), "set_id", "component",
                                                            "left", "n")).alias("hub"))
        again = (open_rows.join(hubs, "gram").filter((col("component") != col("hub.component")) &
                                                     could_link(col("left"), col("n"), col("hub.left"), col("hub.n")))
                 .select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")).distinct()
                 .join(tried, ["a", "b"], "left_anti"))
        again = stage(again, "candidate-pairs")
        more = _similar(again, sets, texts, common, percent)
        tried = tried.unionByName(again)
        if more.isEmpty():
            break
        links, posted = links.unionByName(more), open_rows.drop("component")

    # One of each such pair is outside the n-gram's largest component, whose sets so never meet each other.
    x, y = open_rows.join(per_gram.select("gram", "largest"), "gram").filter("component <> largest").alias("x"), open_rows.alias("y")
    rest = (x.join(y, (col("x.gram") == col("y.gram")) & (col("x.component") != col("y.component"))
                   & ((col("y.component") == col("x.largest")) | (col("x.set_id") < col("y.set_id")))
                   & could_link(col("x.left"), col("x.n"), col("y.left"), col("y.n")))
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
    rest = stage(rest, "remaining-pairs")
    if not rest.isEmpty():
        more = _similar(rest, sets, texts, common, percent)
        found = stage(components(links.unionByName(more)), "components")

    label = F.coalesce("component", "set_id")
    labelled = rows.select("doc_id", "row_key", "set_id", "n").join(found, rows.set_id == found.node, "left").withColumn("label", label)
    place = F.struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    lowest = stage(labelled.filter("label is not null").groupBy("label").agg(F.min(place).alias("lowest")), "first-documents")
    return labelled.join(lowest, "label", "left").select(
        "doc_id", col("n").alias("n_shingles"), F.coalesce("lowest.doc_id", "doc_id").alias("component_id"),
        "row_key", (col("lowest").isNull() | (col("lowest.row_key") == col("row_key"))).alias("kept"))


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, common, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set ids whose sets reach the threshold, counted exactly.

    Numbers of n-grams per cell bound the overlap from above and rule most pairs out.  For
    the rest, each set's fragments meet and partial overlaps are summed.
    """
    cells = sets.select("set_id", "n", "cells")

    def possible(batches):
        for pdf in batches:
            if len(pdf):
                a, b = (np.frombuffer(b"".join(pdf[c]), np.int32).reshape(len(pdf), -1) for c in ("cells_a", "cells_b"))
                most = np.minimum(a, b).sum(axis=1, dtype=np.int64)
                yield pdf.loc[(100 + percent) * most >= percent * (pdf["n_a"] + pdf["n_b"]), ["a", "b", "n_a", "n_b"]]

    kept = (pairs.join(cells.toDF("a", "n_a", "cells_a"), "a").join(cells.toDF("b", "n_b", "cells_b"), "b")
            .mapInPandas(possible, "a long, b long, n_a long, n_b long"))
    kept = stage(kept, "possible-pairs")
    wanted = kept.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = sets.select("set_id", "row_key", "n").join(wanted, "set_id")

    def cut(batches):
        rolling = Rolling(_CHUNK, fold=True)
        for batch in batches:
            for set_id, n, grams in zip(batch.column("set_id").to_pylist(), batch.column("n").to_pylist(),
                                        shingle_sets(*text_bytes(batch.column("text")), rolling)):
                order = ordered(grams, common.value)
                if len(order) == n and (zlib.crc32(order.tobytes()) << 31 ^ int(order.sum())) & (1 << 63) - 1 == set_id:
                    parts = [order[order & (_FRAGMENTS - 1) == f].tobytes() for f in range(_FRAGMENTS)]
                    yield pa.RecordBatch.from_pydict({"set_id": pa.array([set_id] * _FRAGMENTS, pa.int64()),
                                                      "fragment": pa.array(range(_FRAGMENTS), pa.int32()), "grams": parts})

    fragments = stage(texts.join(wanted, "row_key").select("set_id", "n", "text")
                      .mapInArrow(cut, "set_id long, fragment int, grams binary")
                      .dropDuplicates(["set_id", "fragment"]), "fragments")

    def overlap(batches):
        for pdf in batches:
            n = [len(np.intersect1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True))
                 for x, y in zip(pdf["x"], pdf["y"])]
            yield pdf[["a", "b", "n_a", "n_b"]].assign(n=np.array(n, np.int64))

    both = (kept.join(fragments.toDF("a", "fragment", "x"), "a").join(fragments.toDF("b", "fragment", "y"), ["b", "fragment"])
            .select("a", "b", "n_a", "n_b", "x", "y").mapInPandas(overlap, "a long, b long, n_a long, n_b long, n long"))
    summed = both.groupBy("a", "b", "n_a", "n_b").agg(F.sum("n").alias("n"))
    return stage(summed.filter((100 + percent) * F.col("n") >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"), "links")
