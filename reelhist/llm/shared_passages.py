"""Cut passages that an earlier document already holds: seed and extend on word sequences.

Every window of ``length`` words picks the shorter run of words in it with the lowest hash as
its seed, so equal windows pick equal seeds wherever they stand, and neighbouring windows
mostly pick the same one.  Documents are joined on these seeds, and each match is extended word
by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhist.llm.common import prepare, stage, text_or_empty
from reelhist.llm.rolling import Rolling, mixed, text_bytes

LENGTH = 13
_CHUNK = 1 << 20
_NO_ID = (1 << 63) - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, rolling: Rolling) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and at which word each text starts and the last one ends.

    Texts are hashed block by block; a word that crosses blocks is summed from its parts.
    """
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(~gap & (np.concatenate([[True], gap[:-1]]) | edge[:-1])) if len(data) else np.empty(0, np.int64)
    end = np.flatnonzero(~gap & (np.concatenate([gap[1:], [True]]) | edge[1:])) + 1 if len(data) else first
    total = np.zeros(len(first), np.uint64)
    for at in range(0, len(data), _CHUNK):
        a, b = np.searchsorted(end, at, side="right"), np.searchsorted(first, at + _CHUNK)
        if a == b:
            continue
        prefix = rolling.prefix(data[at:at + _CHUNK])
        start, stop = np.maximum(first[a:b] - at, 0), np.minimum(end[a:b] - at, _CHUNK)
        part = (prefix[stop] - prefix[start]) * rolling.up[start]
        if first[a] < at:
            part[:1] *= np.array([pow(int(rolling.down[1]), int(at - first[a]), 1 << 64)], np.uint64)
        total[a:b] += part
    return mixed(total), np.searchsorted(first, offsets)


def picks(words: np.ndarray, bounds: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``length`` words: its text or -1 if it reaches over texts, the place of its seed, and all hashes of seeds."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = np.zeros(len(words) - seed + 1, np.uint64)
    for i in range(seed):
        grams = mixed(grams + words[i:i + len(grams)] + np.uint64(i + 1))
    lowest, ahead = grams[:count].copy(), np.zeros(count, np.int64)
    # Of equal hashes the first one counts, which equal windows agree on.
    for i in range(1, length - seed + 1):
        lower = grams[i:i + count] < lowest
        ahead[lower] = i
        np.minimum(lowest, grams[i:i + count], out=lowest)
    at = np.arange(count)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
    return np.where(at + length <= bounds[text + 1], text, -1), at + ahead, grams


def seeds(words: np.ndarray, bounds: np.ndarray, length: int, seed: int) -> dict[str, np.ndarray]:
    """The seeds that windows pick: text number, place in ``words`` and hash."""
    text, place, grams = picks(words, bounds, length, seed)
    text, place = text[text >= 0], place[text >= 0]
    new = np.concatenate([[True], np.diff(place) != 0])[:len(place)]
    return {"text": text[new], "place": place[new], "seed": grams[place[new]].view(np.int64)}


def row_key(text_col: str = "text") -> Column:
    """Tells rows apart by id and text; rows equal in both share one result."""
    return F.xxhash64("doc_id", text_or_empty(text_col))


def _flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The elements of all lists one after another, and which list each one is in."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten()


def _fixed(values: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    flat = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(values.shape[1] * values.itemsize), len(values), [None, flat]).cast(pa.binary())


def _around(words: np.ndarray, bounds: np.ndarray, text: np.ndarray, at: np.ndarray, beyond: np.ndarray) -> np.ndarray:
    """``words[at]``; places outside the text hold ``beyond``, which no other text's words match."""
    outside = (at < bounds[text][:, None]) | (at >= bounds[text + 1][:, None])
    return np.where(outside, beyond.view(np.uint64)[:, None], words[np.where(outside, 0, at)])


def _matches(parsed: DataFrame) -> DataFrame:
    """Every place of a seed beside its hub, the place with the smallest id: ``row_key, id, place, hub_key, hub_place, later``.

    Seeds are sorted over all tasks, so that each hub stands before its matches and a seed that very many documents
    hold is spread over several tasks.  A task can't see the hub of the seed it begins with, so each one marks what it
    has of its first seed and the hub of its last; the hubs of these seeds, two per task at most, are found from that.
    """
    order = ["seed", "id", "row_key", "place"]
    schema = "seed long, id long, row_key long, place int, hub_id long, hub_key long, hub_place int, edge boolean"

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin = hub = None
        for batch in batches:
            if not batch.num_rows:
                continue
            col = {c: batch.column(c).to_numpy() for c in order}
            if begin is None:
                begin = col["seed"][0]
            else:
                col = {c: np.concatenate([hub[c], col[c]]) for c in order}
            at = np.arange(len(col["seed"]))
            new = np.concatenate([[True], np.diff(col["seed"]) != 0])
            head = np.maximum.accumulate(np.where(new, at, 0))
            begins = col["seed"] == begin
            out = np.flatnonzero((head != at) | begins)
            # The first row was handed on from the batch before.
            out = out[out > 0] if hub is not None else out
            hub = {c: col[c][head[-1:]] for c in order}
            yield row(col, out, head[out], begins[out])
        if hub is not None:
            yield row(hub, np.zeros(1, int), np.zeros(1, int), np.ones(1, bool))

    def row(col: dict[str, np.ndarray], at: np.ndarray, hub: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        found = [*(col[c][at] for c in order), col["id"][hub], col["row_key"][hub], col["place"][hub], edge]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=[*order, "hub_id", "hub_key", "hub_place", "edge"])

    found = stage(parsed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(match, schema), "seed-matches")
    hubs = found.filter("edge").groupBy("seed").agg(F.min(F.struct("id", "row_key", "place")).alias("hub"))
    hub_id, hub_key, hub_place = (F.coalesce(f"hub.{c}", own) for c, own in (("id", "hub_id"), ("row_key", "hub_key"), ("place", "hub_place")))
    return (found.join(F.broadcast(hubs), "seed", "left").filter((F.col("row_key") != hub_key) | (F.col("place") != hub_place))
            .select("row_key", "id", "place", hub_key.alias("hub_key"), hub_place.alias("hub_place"), (F.col("id") > hub_id).alias("later")))


def held_earlier(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """Passages of ``length`` words or more that a document with a smaller id holds too: ``row_key, spans``.

    Each span is ``start << 32 | end``, in words; spans may overlap.  Documents without one are left out.

    All documents with a seed are matched with one of them, the hub, which has the smallest id.
    Seeds are long enough that those of a shared passage touch, so a passage is one chain of seeds, and
    only its two ends are extended word by word.  A window that sticks out of its chain differs from the hub's; it
    can only equal one that sticks out of another document's chain, so those are joined on all their words.
    A passage that many documents share thus costs its places, never its pairs.
    """
    prepare(docs.sparkSession)
    seed = length // 2 + 1
    side = length - seed
    texts = docs.select(row_key(text_col).alias("row_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"),
                        text_or_empty(text_col).alias("text")).filter(F.octet_length("text") >= 2 * length - 1)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling(_CHUNK)
        for batch in batches:
            words, bounds = word_hashes(*text_bytes(batch.column("text")), rolling)
            found = seeds(words, bounds, length, seed)
            at = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(at), batch.column("id").take(at),
                 pa.array((found["place"] - bounds[found["text"]]).astype(np.int32)), pa.array(found["seed"])],
                names=["row_key", "id", "place", "seed"])

    parsed = stage(texts.mapInArrow(parse, "row_key long, id long, place int, seed long"), "seeds")
    found = _matches(parsed)
    line = ["row_key", "hub_key", "shift"]
    before = F.lag("place").over(Window.partitionBy(*line).orderBy("place"))
    number = F.sum(F.when(F.col("place") - F.col("before") > seed, 1).otherwise(0)).over(Window.partitionBy(*line).orderBy("place"))
    chains = (found.withColumn("shift", F.col("place") - F.col("hub_place")).withColumn("before", before).withColumn("number", number)
              .groupBy(*line, "number").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                            F.min("id").alias("id"), F.min("later").alias("later")))
    chains = stage(chains.withColumns({"hub_first": F.col("first") - F.col("shift"), "hub_last": F.col("last") - F.col("shift")})
                   .drop("shift", "number"), "chains")

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words before and after each asked place of a hub, nearest first."""
        rolling = Rolling(_CHUNK)
        for batch in batches:
            words, bounds = word_hashes(*text_bytes(batch.column("text")), rolling)
            text, place = _flat(batch.column("asked"))
            keys = batch.column("hub_key").to_numpy()[text]
            at = place.to_numpy() + bounds[text]
            left, right = (_around(words, bounds, text, at[:, None] + reach, keys)
                           for reach in (-np.arange(1, side + 1), np.arange(seed, length)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), place, _fixed(left), _fixed(right)], names=["hub_key", "place", "left", "right"])

    asked = (chains.select("hub_key", F.explode(F.array("hub_first", "hub_last")).alias("place"))
             .groupBy("hub_key").agg(F.collect_set("place").alias("asked")))
    sides = (texts.withColumnRenamed("row_key", "hub_key").join(asked, "hub_key").select("hub_key", "asked", "text")
             .mapInArrow(ends, "hub_key long, place int, left binary, right binary"))
    sides = stage(sides.groupBy("hub_key", "place").agg(F.first("left").alias("left"), F.first("right").alias("right")), "hub-sides")
    told = (chains.join(sides.select("hub_key", F.col("place").alias("hub_first"), "left"), ["hub_key", "hub_first"])
            .join(sides.select("hub_key", F.col("place").alias("hub_last"), "right"), ["hub_key", "hub_last"])
            .groupBy("row_key").agg(F.collect_list(F.struct("first", "last", "later", "left", "right")).alias("chains")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages that the hub holds, and the windows that stick out of them, with two hashes of their words."""
        rolling = Rolling(_CHUNK)
        for batch in batches:
            words, bounds = word_hashes(*text_bytes(batch.column("text")), rolling)
            text, chain = _flat(batch.column("chains"))
            if not len(text):
                continue
            first, last, later = (chain.field(c).to_numpy(zero_copy_only=False) for c in ("first", "last", "later"))
            keys, ids = (batch.column(c).to_numpy()[text] for c in ("row_key", "id"))

            def reaches(name: str, place: np.ndarray, step: np.ndarray) -> np.ndarray:
                hub = np.frombuffer(b"".join(chain.field(name).to_pylist()), np.uint64).reshape(len(text), side)
                own = _around(words, bounds, text, (place + bounds[text])[:, None] + step, keys)
                return np.logical_and.accumulate(own == hub, axis=1).sum(axis=1)

            start = first - reaches("left", first, -np.arange(1, side + 1))
            end = last + seed + reaches("right", last, np.arange(seed, length))
            hit = later & (end - start >= length)
            none = np.zeros(int(hit.sum()), np.int64)
            parts = [(keys[hit], start[hit].astype(np.int64) << 32 | end[hit], none, none, none, none.astype(bool))]
            size = np.diff(bounds)[text]
            place = picks(words, bounds, length, seed)[1]
            for at in [*(first - i for i in range(1, side + 1)), *(last - i for i in range(side + 1))]:
                out = np.flatnonzero((at >= 0) & (at + length <= size) & ((at < start) | (at + length > end)))
                # Only with the seed it picks can a window meet its equals.
                own = place[(at + bounds[text])[out]] - bounds[text[out]]
                out = out[(own >= first[out]) & (own <= last[out])]
                window = words[(at + bounds[text])[out][:, None] + np.arange(length)]
                one, two = np.zeros(len(out), np.uint64), np.ones(len(out), np.uint64)
                for i in range(length):
                    one, two = mixed(one * np.uint64(31) + window[:, i]), mixed(two * np.uint64(37) ^ window[:, i])
                begin = at[out].astype(np.int64)
                parts.append((keys[out], begin << 32 | begin + length, ids[out], one.view(np.int64), two.view(np.int64), np.ones(len(out), bool)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                             names=["row_key", "span", "id", "window", "check", "open"])

    spans = stage(texts.join(told, "row_key").mapInArrow(extend, "row_key long, span long, id long, window long, check long, open boolean"),
                  "passages")
    rest = spans.filter("open")
    earliest = (rest.groupBy("window", "check").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                .filter("low < high").select("window", "check", "low"))
    late = rest.join(earliest, ["window", "check"]).filter("id > low")
    return (spans.filter("not open").select("row_key", "span").unionByName(late.select("row_key", "span"))
            .groupBy("row_key").agg(F.collect_set("span").alias("spans")))


def cut_shared(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """Every row without the passages of ``length`` words or more that a document with a smaller id holds too.

    Returns ``doc_id, n_words, n_removed, spans, kept``: ``spans`` are the maximal removed runs as
    ``start, end`` in words, ``kept`` the words left, joined by one space.  Words are runs of other than ASCII
    white space and compare as they are.  Passages count in the input, not in what is left, and never reach
    over documents.  What a document repeats only within itself stays.

    Null counts as empty.  Rows that share an id never take from each other.  Rows without an id come
    after all others, so they lose what others hold but never cause a cut.
    """
    spans = stage(held_earlier(docs, length, text_col), "spans").withColumnRenamed("row_key", "__key")

    @F.pandas_udf("n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, found):
            words = text.encode("utf-8", "surrogatepass").split()
            if own is None or not len(own):
                out.append((len(words), 0, [], b" ".join(words).decode("utf-8", "surrogatepass")))
                continue
            own = np.asarray(own, np.int64)
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, own >> 32, 1)
            np.add.at(edges, own & 0xFFFFFFFF, -1)
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            kept = b" ".join(words[i] for i in np.flatnonzero(~gone)).decode("utf-8", "surrogatepass")
            out.append((len(words), int(gone.sum()), [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)], kept))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "spans", "kept"])

    rows = docs.select("doc_id", text_or_empty(text_col).alias("text"), row_key(text_col).alias("__key"))
    return rows.join(spans, "__key", "left").select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
